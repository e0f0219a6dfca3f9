"""Near-duplicate vectors, found through an inverted multi-index.

A unit vector is cut into halves, and each half has a codebook of its own, so
that two small codebooks make a fine grid of cells. Every vector lies in the
cell of its nearest codewords and is compared with all vectors of the cells
around it: cells are visited in order of their distance, up to a reach that finds
the wanted part of all neighbours. The reach is measured when the codebooks are
fitted, on neighbours made up at the very limit of similarity; closer ones are
found more often. Of two cells one visits the other, never both, so a pair is
compared once.

Codebooks are fitted on a bounded sample; all vectors are indexed and compared.
Equal vectors are one until the end. A cell with more vectors than a task should
hold is cut into parts, and each pair of parts is a task of its own. Tasks return
a count and one link per vector, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.llm.graph import components, kept
from vendra.sources.store import new_run_dir

#: Numbers in the sample on which codebooks are fitted (65,536 vectors of 64).
SAMPLE_NUMBERS = 1 << 22

#: Pairs that are compared at once.
PAIRS = 1 << 22


def vectors(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of length 1 in double precision, cut or filled with zeros to ``width``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = place < width
    out = np.zeros((len(sizes), width))
    out[row[fits], place[fits]] = column.flatten().to_numpy(zero_copy_only=False)[fits]
    out /= np.maximum(np.abs(out).max(axis=1, initial=0), np.finfo(float).tiny)[:, None]
    return out / np.maximum(np.linalg.norm(out, axis=1), np.finfo(float).tiny)[:, None]


def _far(half: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How much farther each codeword is than the nearest one, in squared distance."""
    d = (words**2).sum(axis=1) - 2 * half @ words.T
    return d - d.min(axis=1, keepdims=True)


def _codebook(half: np.ndarray, size: int, rng: np.random.Generator, passes: int = 10) -> np.ndarray:
    """Means of ``size`` clusters."""
    words = half[rng.choice(len(half), size, replace=False)]
    for _ in range(passes):
        near = _far(half, words).argmin(axis=1)
        held = np.bincount(near, minlength=size)
        sums = np.zeros_like(words)
        np.add.at(sums, near, half)
        words = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], words)
    return words


@dataclass
class MultiIndex:
    """Two codebooks and the reach of a search over their grid."""

    books: tuple[np.ndarray, np.ndarray]
    reach: float

    @property
    def width(self) -> int:
        return sum(b.shape[1] for b in self.books)

    def _distances(self, unit: np.ndarray) -> list[np.ndarray]:
        cut = self.books[0].shape[1]
        return [_far(half, words) for half, words in zip((unit[:, :cut], unit[:, cut:]), self.books, strict=True)]

    @classmethod
    def fit(cls, sample: np.ndarray, codewords: int, cosine: float, recall: float, seed: int = 1) -> MultiIndex:
        """Codebooks for unit vectors like ``sample``, and the reach that finds the part ``recall`` of neighbours."""
        rng = np.random.default_rng(seed)
        cut = sample.shape[1] // 2
        size = max(1, min(codewords, len(sample) // 16))
        if size == 1:
            return cls((np.zeros((1, cut)), np.zeros((1, sample.shape[1] - cut))), 0.0)
        index = cls((_codebook(sample[:, :cut], size, rng), _codebook(sample[:, cut:], size, rng)), 0.0)
        # Neighbours at the limit lie on the way from one vector to another, so they vary as the vectors do.
        other = sample[rng.permutation(len(sample))]
        away = other - (other * sample).sum(axis=1, keepdims=True) * sample
        length = np.linalg.norm(away, axis=1)
        here, away = sample[length > 1e-6], away[length > 1e-6] / length[length > 1e-6, None]
        if len(here):
            near = cosine * here + np.sqrt(1 - cosine**2) * away
            steps = np.zeros(len(here))
            for mine, its in zip(index._distances(here), index._distances(near), strict=True):
                steps += mine[np.arange(len(here)), its.argmin(axis=1)]
            index.reach = float(np.quantile(steps, recall))
        return index

    def visits(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each vector's own cell, and the others that it visits as (row, cell).

        Both halves' codewords are sorted by distance, and the two sequences are
        walked together from the nearest cell on, for all vectors at once.
        """
        far = self._distances(unit)
        order = [np.argsort(d, axis=1, kind="stable") for d in far]
        (near_a, near_b), size = (np.take_along_axis(d, o, axis=1) for d, o in zip(far, order, strict=True)), len(self.books[1])
        home = order[0][:, 0] * size + order[1][:, 0]
        rows, cells = [], []
        for i in range(near_a.shape[1]):
            left = np.flatnonzero(near_a[:, i] <= self.reach)
            if not len(left):
                break
            for j in range(near_b.shape[1]):
                left = left[near_a[left, i] + near_b[left, j] <= self.reach]
                if not len(left):
                    break
                rows.append(left)
                cells.append(order[0][left, i] * size + order[1][left, j])
        row, cell = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, cells))
        own = home[row]
        goes = (own != cell) & ((own < cell) == ((own ^ cell) & 1 == 0))
        return home, row[goes], cell[goes]


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each a and b; every member of a group points at its least one."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(root, up := root[root]):
            root = up


def close_pairs(unit: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``left`` and one of ``right`` that are similar enough, each pair once, in blocks."""
    step = max(1, PAIRS // max(1, len(right)))
    for at in range(0, len(left), step):
        a, b = np.nonzero(unit[left[at : at + step]] @ unit[right].T >= cosine)
        a, b = left[at + a], right[b]
        if left is right:
            a, b = a[a < b], b[a < b]
        yield a, b


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(
    rows: DataFrame,
    cosine: float = 0.98,
    recall: float = 0.995,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cell_rows: int = 4096,
    part_rows: int = 16_384,
) -> DataFrame:
    """Link vectors of one label whose cosine is ``cosine`` or more.

    Returns a row per vector: ``id_col``, ``n_links`` (other vectors linked with
    it directly), ``component_id`` (the least id that links reach, itself
    included) and ``kept``, which is true for the vector that stands for its
    group. No pair below the limit is ever linked; at least the part ``recall``
    of those at the limit is found, and more of the closer ones.

    Vectors that are null, empty or zero or hold a null or infinite number, those
    without a label and those of different lengths are linked with nothing.
    Repeated rows are vectors of their own, and linked. A null id stands for its
    own group only if no other id is in it.

    ``cell_rows`` sets how many vectors a cell holds on average, ``part_rows``
    how many a task compares with as many others.
    """
    spark = rows.sparkSession
    given = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    usable = F.col("label").isNotNull() & _usable(F.col("vector"))
    given = given.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    good = given.where("node is not null")

    copies = good.groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least")).where("copies > 1")
    copies = kept(copies)
    marked = good.join(copies, "node", "left")
    several = F.col("copies").isNotNull()
    distinct = marked.where(~several).union(marked.where(several).dropDuplicates(["node"]))
    distinct = distinct.select("node", F.coalesce("least", "id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"), "label", "vector")

    n, width = good.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    part = min(1.0, SAMPLE_NUMBERS / width / max(n, 1))
    sample = good.where(F.pmod(F.xxhash64("id", "node"), F.lit(1 << 30)) < F.lit(part * (1 << 30))).select("vector")
    codewords = math.ceil(math.sqrt(n / cell_rows))
    index = MultiIndex.fit(vectors(sample.toArrow()["vector"], width), codewords, cosine, recall)

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            home, row, cell = index.visits(vectors(b["vector"], index.width))
            every = np.concatenate([home, cell[np.argsort(row, kind="stable")]])
            order = np.argsort(np.concatenate([np.arange(len(home)), np.sort(row)]), kind="stable")
            ends = np.concatenate([[0], np.cumsum(1 + np.bincount(row, minlength=len(home)))])
            cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(every[order], pa.int64()))
            yield pa.RecordBatch.from_arrays([*b.columns, cells], [*b.schema.names, "cells"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    placed = distinct.mapInArrow(indexed, f"{schema}, cells array<bigint>")
    placed = placed.select("*", F.size("vector").alias("width"), F.posexplode("cells").alias("visit", "cell")).drop("cells")

    # Cells that hold or draw too many vectors for one task, with the number of parts for either kind.
    cell = ["label", "width", "cell"]
    at_home = F.count_if(F.col("visit") == 0)
    crowds = placed.groupBy(*cell).agg(at_home.alias("homes"), (F.count("*") - at_home).alias("guests"))
    crowds = crowds.where((F.col("homes") + F.col("guests") > part_rows) & (F.col("homes") > 0))
    parts = lambda c: F.ceil(F.col(c) / part_rows).alias(c)
    path = new_run_dir(spark, "crowded-cells")
    crowds.select(*cell, parts("homes"), parts("guests")).write.parquet(path)
    placed = placed.join(spark.read.parquet(path), cell, "left")

    home, homes, guests = F.col("visit") == 0, F.col("homes"), F.col("guests")
    own = F.when(homes.isNull(), F.when(home, 0).otherwise(1))
    own = own.when(home, F.pmod(F.xxhash64("node"), homes)).otherwise(homes + F.pmod(F.xxhash64("node"), guests))
    task = lambda i, j: F.struct(i.cast("bigint").alias("i"), j.cast("bigint").alias("j"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), homes + guests), lambda k: k < F.when(home, homes + guests).otherwise(homes))
    tasks = F.when(homes.isNull(), F.array(task(F.lit(0), F.lit(0))))
    tasks = tasks.otherwise(F.transform(others, lambda k: task(F.least("own", k), F.greatest("own", k))))
    dealt = placed.withColumn("own", own).select("node", "id", "copies", "vector", "own", *cell, F.inline(tasks))

    def compared(key: tuple, rows: pa.Table) -> pa.Table:
        i, j = (k.as_py() for k in key[-2:])
        unit = vectors(rows["vector"], len(rows["vector"][0]))
        copies, own = rows["copies"].to_numpy().astype(float), rows["own"].to_numpy()
        left, right = np.flatnonzero(own == i), np.flatnonzero(own != i)
        links, root = np.zeros(len(own)), np.arange(len(own))
        for those in [left] * (i == j) + [right] * (len(right) > 0):
            for a, b in close_pairs(unit, left, those, cosine):
                links += np.bincount(a, copies[b], len(own)) + np.bincount(b, copies[a], len(own))
                root = _join(root, a, b)
        some = np.flatnonzero(links)
        node = rows["node"].to_numpy()
        columns = [rows["node"].take(some), rows["id"].take(some), links[some].astype(np.int64), node[root[some]]]
        return pa.table(columns, ["node", "id", "links", "head"])

    kind = given.schema["id"].dataType.simpleString()
    found = kept(dealt.groupBy(*cell, "i", "j").applyInArrow(compared, f"node bigint, id {kind}, links bigint, head bigint"))
    group = components(found.select(F.col("node").alias("a"), F.col("head").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"), F.min("id").alias("id")).join(group, "node")
    least = linked.groupBy("component").agg(F.min("id").alias("first"))
    linked = linked.join(least, "component").select("node", "links", "first")
    known = kept(copies.join(linked, "node", "full").select(
        "node", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("first", "least").alias("first"),
    ))
    # Rows that can't be linked get keys of their own, so that they don't meet in one task.
    keyed = given.select("id", F.col("node").isNotNull().alias("usable"), F.coalesce("node", F.xxhash64("id")).alias("node"))
    first = F.coalesce(F.when(F.col("usable"), F.col("first")), "id")
    return keyed.join(known, "node", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.when(F.col("usable"), F.col("n_links")), F.lit(0)).cast("bigint").alias("n_links"),
        first.alias("component_id"),
        F.col("id").eqNullSafe(first).alias("kept"),
    )

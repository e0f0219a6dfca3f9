"""Groups of near-duplicate texts by the Jaccard similarity of their word n-grams.

The distinct n-grams of the corpus get one global order: rare ones by their
hash, then the most frequent ones. The order is cut into fragments, and each
fragment adds its own part to a pair's overlap:

* The head of a text is the fragment of its first n-grams, long enough that two
  similar texts must share one there. Only heads are shuffled and joined by
  n-gram: where the first n-gram that two texts share stands, and how many they
  share in their heads, bounds the overlap. Most chance pairs fail that bound.
* For the pairs left, the overlap is counted fragment by fragment of the whole
  order, and the parts are summed.

Texts with equal n-gram sets are one node from the start. To group thousands of
near copies without pairing each with each, every node is first compared with
one likely original: edits leave n-grams of their own behind, so the original is
the node whose n-grams are found most often. Later only nodes that are still in
different groups are paired. A pair inside a group can add nothing, so the
groups are exactly those that all pairs would give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendra.llm.frequent import most_frequent
from vendra.llm.graph import components, kept
from vendra.llm.words import Words, batch, blocks, mix, windows

#: N-grams found so often go to the end of the order, the most frequent ones up to the limit. They are
#: counted in the heads of all texts, and behind them where about a million n-grams in a row hold one several
#: times. The table is broadcast (8 bytes each); which n-grams it holds changes the work, never the result.
FREQUENT_FROM, FREQUENT_MOST, FREQUENT_IN_BATCH, MOST_HELD = 50, 1 << 18, 4, 1 << 20

FRAGMENTS = 8

#: Before the texts of candidate pairs are shuffled, others are left out by a hash of their id into so many
#: slots. With more pairs than slots this leaves out few, but never one that is needed.
ID_SLOTS = 1 << 20
_ROWS = 128


def _sets(w: Words, n: int, late: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of each distinct n-gram, in the global order within a text, and the set's size per text."""
    full = np.flatnonzero(w.left >= n)
    rows, grams = [w.texts[full]], [windows(w, n)[full]]
    begin = np.cumsum(w.counts) - w.counts
    for short in range(1, n):
        at = np.flatnonzero(w.counts == short)
        if len(at):
            rows.append(at)
            grams.append(windows(w, short)[begin[at]])
    row, gram = np.concatenate(rows), np.concatenate(grams)
    order = _by_text(row, gram)
    row, gram = row[order], gram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (gram[1:] != gram[:-1])
    row, gram = row[new], gram[new]
    sizes = np.bincount(row, minlength=len(w.counts))
    if late is not None and len(late):
        early = ~_among(late, gram)
        # Early ones keep their order at the front of their text, late ones theirs behind them.
        begin, front = (np.cumsum(sizes) - sizes)[row], np.bincount(row, early, len(sizes)).astype(np.int64)
        before = np.cumsum(early) - early - (np.cumsum(front) - front)[row]
        place = np.where(early, begin + before, np.arange(len(row)) - before + front[row])
        gram[place] = gram.copy()
    return row, gram, sizes


def _among(late: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """Which n-grams are in the sorted table ``late``; only those that share their last bits with one are looked up."""
    last = np.uint64((1 << 20) - 1)
    seen = np.zeros(1 << 20, bool)
    seen[late & last] = True
    hit = seen[gram & last]
    some = gram[hit]
    hit[hit] = late[np.minimum(np.searchsorted(late, some), len(late) - 1)] == some
    return hit


def _by_text(row: np.ndarray, gram: np.ndarray) -> np.ndarray:
    """The order by text and n-gram: one sort of both in 64 bits, unless what that leaves out of the n-gram matters."""
    bits = np.uint64(max(1, int(row.max(initial=0)).bit_length()))
    both = row.astype(np.uint64) << (np.uint64(64) - bits) | gram >> bits
    order = np.argsort(both)
    tied = np.flatnonzero(np.diff(both[order]) == 0)
    if (gram[order[tied]] != gram[order[tied + 1]]).any():
        return np.lexsort((gram, row))
    return order


def _nodes(gram: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number for each distinct set, whatever the order of its members."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(gram * np.uint64(0x9FB21C651E98DF25)))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _head(sizes, percent: int):
    """How many n-grams of a set must be looked at, so that a similar set shares one of them."""
    return sizes - -(-percent * sizes // 100) + 1


def near_duplicates(
    docs: DataFrame,
    n: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts whose word ``n``-gram sets have a Jaccard similarity of ``percent`` % or more.

    Words are runs of anything but ASCII blanks, compared without regard to the
    case of A to Z. A text with fewer words than ``n`` has its whole sequence as
    its one n-gram; a text without words (or null) has none and is linked with
    nothing. Returns ``id_col``, ``n_shingles`` (size of the set) and
    ``component_id``, the least id that links of similar texts reach, itself
    included; one row per input row. Rows with a null id keep a null group.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"], lower=True):
                _, gram, sizes = _sets(w, n)
                node = pa.array(_nodes(gram, sizes), mask=sizes == 0)
                yield batch(id=b["id"][w.first : w.first + len(sizes)], n=sizes.astype(np.int64), node=node)

    def in_head(row: np.ndarray, sizes: np.ndarray, size: np.ndarray) -> np.ndarray:
        return np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < size[row]

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            every, held = [], 0
            for w in blocks(b["text"], lower=True):
                row, gram, sizes = _sets(w, n)
                size = _head(sizes, percent)
                first = in_head(row, sizes, size + size // 2)
                yield batch(gram=gram[first].view(np.int64), times=np.ones(first.sum(), np.int64))
                every.append(gram[~first])
                held += len(every[-1])
                if held >= MOST_HELD or w.first + len(sizes) == b.num_rows:
                    gram, times = np.unique(np.concatenate(every), return_counts=True)
                    often = times >= FREQUENT_IN_BATCH
                    yield batch(gram=gram[often].view(np.int64), times=times[often])
                    every, held = [], 0

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen = np.zeros(0, np.int64)
            for w in blocks(b["text"], lower=True):
                row, gram, sizes = _sets(w, n, late)
                node = _nodes(gram, sizes)
                # Copies have equal heads; a batch sends one, so that a large group of them makes few rows.
                new = np.zeros(len(node), bool)
                new[np.unique(node, return_index=True)[1]] = True
                new &= ~np.isin(node, seen)
                seen = np.concatenate([seen, node[new]])
                first = in_head(row, sizes, _head(sizes, percent)) & new[row]
                place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                own = node[row[first]]
                yield batch(gram=gram[first].view(np.int64), node=own, place=place[first].astype(np.int32))

    member = kept(texts.mapInArrow(members, f"id {kind}, n bigint, node bigint"))
    node = member.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"))

    text = texts.select("text")
    often = text.mapInArrow(counts, "gram bigint, times bigint").groupBy("gram").agg(F.sum("times").alias("times"))
    often = most_frequent(kept(often.where(F.col("times") >= FREQUENT_FROM)), "times", FREQUENT_MOST)
    late = np.sort(often.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))

    head = text.mapInArrow(heads, "gram bigint, node bigint, place int")
    counted = head.withColumn("texts", F.count("*").over(Window.partitionBy("gram")))
    lists = kept(counted.where("texts > 1").distinct())

    def similar(pairs: DataFrame) -> DataFrame:
        """Of the pairs of nodes (a, b, shared), those that are similar enough."""
        a, b = (node.select(F.col("node").alias(x), F.col("id").alias(f"id_{x}"), F.col("n").alias(f"n_{x}")) for x in "ab")
        rest = F.greatest(*(F.ceil(F.lit(percent) * F.col(f"n_{x}") / 100) - 1 for x in "ab"))
        most = F.least(F.col("shared") + rest, "n_a", "n_b")
        need = F.lit(percent) * (F.col("n_a") + F.col("n_b"))
        likely = kept(pairs.join(a, "a").join(b, "b").where(most * (100 + percent) >= need).select("a", "b", "id_a", "id_b"))
        slot = lambda c: F.pmod(F.xxhash64(c), F.lit(ID_SLOTS)).alias("slot")
        slots = likely.select(slot("id_a")).union(likely.select(slot("id_b"))).distinct()
        needed = texts.select("*", slot("id")).join(F.broadcast(slots), "slot", "left_semi")
        for x in "ab":
            likely = likely.join(needed.select(F.col("id").alias(f"id_{x}"), F.col("text").alias(f"text_{x}")), f"id_{x}")
        schema = "a bigint, b bigint, n_a bigint, n_b bigint, parts array<bigint>"
        parts = likely.select("a", "b", "text_a", "text_b").mapInArrow(overlaps, schema)
        common = F.aggregate("parts", F.lit(0).cast("bigint"), lambda s, x: s + x)
        return parts.where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent).select("a", "b")

    def overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, _ROWS):
                b = whole.slice(at, _ROWS)
                all_words = [next(blocks(b[x], lower=True, size=1 << 62)) for x in ("text_a", "text_b")]
                (_, ga, na), (_, gb, nb) = (_sets(w, n) for w in all_words)
                parts = []
                for ea, eb, sa, sb in zip(np.cumsum(na), np.cumsum(nb), na, nb, strict=True):
                    both = np.intersect1d(ga[ea - sa : ea], gb[eb - sb : eb], assume_unique=True)
                    parts.append(np.bincount((both >> np.uint64(61)).astype(np.int64), minlength=FRAGMENTS))
                yield batch(a=b["a"], b=b["b"], n_a=na, n_b=nb, parts=pa.array(parts, pa.list_(pa.int64())))

    # Each node against the likeliest original with which it shares most.
    weight = lists.groupBy("node").agg(F.sum("texts").alias("weight"))
    hub = lists.join(weight, "node").groupBy("gram").agg(F.max(F.struct("weight", "node"))["node"].alias("hub"))
    hubs = lists.join(hub, "gram").where("node <> hub").groupBy("node", "hub").count()
    hubs = hubs.groupBy("node").agg(F.max(F.struct("count", "hub")).alias("h"))
    links = kept(similar(hubs.select(F.col("node").alias("a"), F.col("h.hub").alias("b"), F.col("h.count").alias("shared"))))

    # Then only nodes in different groups: those outside the largest group of a list, against all others in it.
    group = components(links)
    placed = lists.join(group, "node", "left").join(node.select("node", "n"), "node")
    placed = placed.select("gram", "node", "place", "n", F.coalesce("component", "node").alias("grp"))
    size = placed.groupBy("gram", "grp").count().groupBy("gram")
    size = size.agg(F.max(F.struct("count", "grp")).alias("most"), F.count("*").alias("groups"))
    open_ = kept(placed.join(size.where("groups > 1").select("gram", F.col("most.grp").alias("main")), "gram"))
    x, y = open_.where("grp <> main").alias("x"), open_.alias("y")
    apart = F.col("x.grp") != F.col("y.grp")
    once = (F.col("y.grp") == F.col("y.main")) | (F.col("x.node") < F.col("y.node"))
    need = F.lit(percent) * (F.col("x.n") + F.col("y.n"))
    early = F.least(*(F.col(f"{s}.n") - F.col(f"{s}.place") for s in "xy")) * (100 + percent) >= need
    pairs = x.join(y, (F.col("x.gram") == F.col("y.gram")) & apart & once & early)
    pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    own = lists.groupBy("node").agg(F.collect_list("gram").alias("grams"))
    for s in "ab":
        pairs = pairs.join(own.select(F.col("node").alias(s), F.col("grams").alias(f"grams_{s}")), s)
    more = kept(similar(pairs.select("a", "b", F.size(F.array_intersect("grams_a", "grams_b")).alias("shared"))))
    if not more.isEmpty():
        group = components(links.union(more))

    named = node.join(group, "node")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    found = kept(named.join(least, "component").select("node", "component_id"))
    # By a key of its own, so that Spark can split the many copies of one text.
    key = F.bitwise_not("node").alias("key")
    groups = node.join(found, "node", "left").select(key, F.coalesce("component_id", "id").alias("component_id"))
    return member.select("id", "n", key).join(groups, "key", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )

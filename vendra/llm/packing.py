"""Packing texts into training sequences of equal length by conflict-constrained best fit.

Longest texts go first, each into the open sequence with the least room that
still takes it. Open sequences are kept in order of their room, so that one is
found by binary search; if it holds a copy of the text or its source's share of
texts, the search goes on to the next larger room until one fits, or a new
sequence is opened. Copies and sources are bits of one number per sequence, so a
conflict is one "and". A source with more texts than there are sequences has
several bits, as many as texts of it must share a sequence.

Texts are dealt at random into groups of bounded size, which are packed apart:
only ids, lengths and labels are shuffled, never the texts. A group
fills hundreds of sequences, which costs a fraction of a per cent in room
against packing everything at once.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.graph import kept
from vendra.llm.words import batch, blocks, whole

#: Sequences that a group fills, about.
GROUP_SEQUENCES = 500


def best_fit(
    sizes: Sequence[int], labels: Sequence[int], capacity: int, places: Sequence[int] | None = None
) -> tuple[list[int], list[int]]:
    """Sequence and offset for each piece, taken in the given order.

    ``labels`` are bit sets: pieces that share a bit never share a sequence.
    ``places`` are bit sets of which a piece takes one bit that is free in its
    sequence, so a sequence holds at most as many pieces of a set as it has bits.
    """
    rooms: list[tuple[int, int]] = []
    held: list[int] = []
    bins, offsets = [], []
    for size, label, place in zip(sizes, labels, places or [0] * len(sizes), strict=True):
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and ((has := held[rooms[at][1]]) & label or (place and has & place == place)):
            at += 1
        if at < len(rooms):
            room, k = rooms.pop(at)
        else:
            room, k = capacity, len(held)
            held.append(0)
        free = place & ~held[k]
        held[k] |= label | (free & -free)
        bins.append(k)
        offsets.append(capacity - room)
        if room > size:
            insort(rooms, (room - size, k))
    return bins, offsets


def _bits(values: pd.Series) -> list[int]:
    """One bit for each value that occurs twice or more, 0 for the others and for nulls."""
    codes, _ = pd.factorize(values.where(values.duplicated(keep=False)))
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def _places(sources: pd.Series, sequences: int) -> list[int]:
    """For each source as many bits as texts of it must share a sequence; 0 for nulls."""
    codes, names = pd.factorize(sources)
    sizes = -(-np.bincount(codes[codes >= 0], minlength=len(names)) // sequences)
    first = np.cumsum(sizes) - sizes
    bits = [(1 << size) - 1 << at for size, at in zip(sizes.tolist(), first.tolist(), strict=True)]
    return [bits[c] if c >= 0 else 0 for c in codes.tolist()]


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Assign every text to training sequences of ``capacity`` words.

    A text longer than a sequence is cut: its first pieces fill sequences of
    their own and the rest is packed. No sequence holds two texts with the same
    words (in lower case), nor two of one cluster: ``clusters`` has a
    ``component_id`` for each ``id_col``, as ``near_duplicates`` returns them.
    Nor does it hold two texts of one source, unless the source has more texts
    than there are sequences to fill; then they are spread as evenly as that
    number allows. A null source or cluster conflicts with nothing.

    Returns a row per piece: ``id_col``, ``piece`` (from 0), ``first_word`` and
    ``n_words`` (its part of the text), ``sequence_id`` and ``offset`` (its place
    there). Texts without words, null ones included, take no room: one row with 0
    words and no sequence. Repeated rows are packed as often as they occur.
    """
    source = F.col(source_col).cast("string").alias("source")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), source)
    kind = rows.schema["id"].dataType.simpleString()

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"], lower=True):
                part = slice(w.first, w.first + len(w.counts))
                same, n = whole(w).view(np.int64), w.counts.astype(np.int64)
                yield batch(id=b["id"][part], source=b["source"][part], same=same, n=n)

    texts = kept(rows.mapInArrow(measured, f"id {kind}, source string, same bigint, n bigint"))
    sequences = (texts.agg(F.sum("n")).first()[0] or 0) / capacity
    groups = max(1, round(sequences / GROUP_SEQUENCES))

    key = F.xxhash64("id", "same")
    label = lambda c: F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c)
    dealt = texts.select("id", label("source"), "same", "n", key.alias("key"), F.pmod(F.xxhash64(key), F.lit(groups)).alias("grp"))
    if clusters is None:
        dealt = dealt.withColumn("cluster", F.lit(None).cast("bigint"))
    else:
        named = clusters.select(F.col(id_col).alias("id"), F.col("component_id").alias("cluster"))
        named = named.groupBy("id").agg(F.min("cluster").alias("cluster")).select("id", label("cluster"))
        dealt = dealt.join(named, "id", "left")

    def packed(table: pa.Table) -> pa.Table:
        df = table.drop(["id"]).to_pandas()
        rest = df.n % capacity
        order = np.lexsort((df.key, -rest))
        order = order[rest.to_numpy()[order] > 0]
        some = df.iloc[order]
        copies = max(some[c].value_counts().max() if some[c].notna().any() else 1 for c in ("same", "cluster"))
        least = max(-(-int(rest.sum()) // capacity), int(copies))
        places = _places(some.source, max(1, least))
        shift = max(places, default=0).bit_length()
        labels = [a << shift | b << shift + len(some) for a, b in zip(_bits(some.same), _bits(some.cluster), strict=True)]
        bins, offsets = best_fit(rest.iloc[order].tolist(), labels, capacity, places)
        sizes = df.n.to_numpy()[order]
        last = [order, sizes // capacity, sizes % capacity, np.array(bins, np.int64), np.array(offsets, np.int64)]
        full = np.repeat(np.arange(len(df)), df.n // capacity)
        piece = np.arange(len(full)) - np.searchsorted(full, full)
        whole_bins = np.arange(len(full)) + (max(bins) + 1 if bins else 0)
        others = [full, piece, np.full(len(full), capacity), whole_bins, np.zeros(len(full), np.int64)]
        columns = (np.concatenate(x).astype(np.int64) for x in zip(last, others, strict=True))
        row, piece, n, sequence, offset = columns
        first = int(df.grp.iloc[0]) << 32
        columns = [table["id"].take(pa.array(row)), piece, piece * capacity, n, sequence + first, offset]
        return pa.table(columns, ["id", "piece", "first_word", "n_words", "sequence_id", "offset"])

    schema = f"id {kind}, piece bigint, first_word bigint, n_words bigint, sequence_id bigint, offset bigint"
    placed = dealt.where("n > 0").groupBy("grp").applyInArrow(packed, schema)
    none = F.lit(None).cast("bigint")
    zero = F.lit(0).cast("bigint")
    empty = texts.where("n = 0").select("id", zero, zero, zero, none, none)
    return placed.union(empty).withColumnRenamed("id", id_col)

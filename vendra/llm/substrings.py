"""Removing word passages that repeat anywhere in a corpus.

Two equal passages of ``length`` words may start at any place in their texts,
so comparing them means hashing the window at every word. A difference cover
avoids that: it is a set of residues modulo a period such that any two places
become members together after the same shift, less than the period. So texts
are hashed only where the word's place modulo the period is in the cover, over
windows shorter than ``length`` by the largest shift, and two equal passages
always share such an anchor at the same offset.

1. Anchors are hashed and counted over the corpus. Most occur once and go.
2. Texts with repeated anchors extend them to the full windows that contain one,
   which are hashed and counted in turn. First come those that a hash of the
   window itself picks, one in eight: the same ones in every text.
3. Repeated windows among them cover most of what repeats. A text then asks for
   the other windows that hold a word not covered yet, by the repeated anchors
   in them and their distance to each. Every text that has such an anchor sends
   the window there, also if its own words are all covered, and these are
   counted.
4. Words covered by a window that occurs twice or more are removed.

Hashes, not pairs, travel between texts. A passage that a third of all texts
share is recognised where many of them lie together, so that few rows of it have
to meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendra.llm.words import batch, blocks, covered, windows

#: Perfect difference covers: period, then residues.
COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}


#: One in so many windows is counted before the others.
PICKED = 8

#: The part of an anchor's hash that is compared. Anchors only tell which windows to
#: hash, so a chance match costs work but no word, and short hashes take less disk.
ANCHOR_BITS = np.uint64(0xFFFFFFFFFF000000)


def _period(length: int) -> int:
    """The largest period that leaves anchors of at least a third of the passage."""
    return max(p for p in COVERS if length - p + 1 >= max(1, length // 3))


def _anchors(words, period: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Indices and hashes of the anchors of a block of words."""
    member = np.zeros(period, bool)
    member[list(COVERS[period])] = True
    at = np.flatnonzero(member[words.places % period] & (words.left >= size))
    return at, windows(words, size)[at] & ANCHOR_BITS


def _hash_rows(ids: pa.Array, texts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """Rows of (id, key, known) to be counted by key, which is the hash.

    A hash found several times in the block is known to repeat. Its rows have it
    as ``known`` and a small number as their key, which spreads them. One more
    row, with both alike, tells the texts of other blocks. So a passage of very
    many texts sends few rows to one place.
    """
    _, first, place, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    tells = first[times > 1]
    repeats = times[place] > 1
    key = np.concatenate([np.where(repeats, np.arange(len(hashes), dtype=np.uint64), hashes), hashes[tells]])
    every, one = np.concatenate([np.arange(len(hashes)), tells]), np.concatenate([~repeats, np.zeros(len(tells), bool)])
    return batch(id=ids.take(pa.array(texts[every])), key=key.view(np.int64), known=pa.array(hashes[every].view(np.int64), mask=one))


def _flags(found: pa.Array, words, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which (word index, hash) are among the hashes found for the word's text."""
    hit = np.zeros(len(at), bool)
    ends = np.cumsum(words.counts)
    for row in np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False)[words.first : words.first + len(ends)]).tolist():
        known = found[words.first + row].values
        if known is not None and len(known):
            lo, hi = np.searchsorted(at, [ends[row] - words.counts[row], ends[row]])
            hit[lo:hi] = np.isin(hashes[lo:hi], known.to_numpy(zero_copy_only=False).view(np.uint64))
    return hit


def _asking(wanted: np.ndarray, words, at: np.ndarray, period: int) -> np.ndarray:
    """For each anchor, a bit k for a wanted window that begins k words before it."""
    places, bits = words.places[at], np.zeros(len(at), np.int64)
    for k in range(period):
        bits |= (wanted[np.maximum(at - k, 0)] & (places >= k)).astype(np.int64) << k
    return bits


def _asked(asks: pa.Array, words, at: np.ndarray, hashes: np.ndarray, length: int, period: int) -> np.ndarray:
    """Starts of the windows asked for; ``asks`` holds pairs of an anchor's hash and its bits for each text."""
    bits = np.zeros(len(at), np.int64)
    ends = np.cumsum(words.counts)
    for row in np.flatnonzero(asks.is_valid().to_numpy(zero_copy_only=False)[words.first : words.first + len(ends)]).tolist():
        pairs = asks[words.first + row].values.to_numpy(zero_copy_only=False).reshape(-1, 2)
        pairs = pairs[np.argsort(pairs[:, 0])]
        lo, hi = np.searchsorted(at, [ends[row] - words.counts[row], ends[row]])
        own = hashes[lo:hi].view(np.int64)
        found = np.minimum(np.searchsorted(pairs[:, 0], own), len(pairs) - 1)
        bits[lo:hi] = np.where(pairs[found, 0] == own, pairs[found, 1], 0)
    places, wanted = words.places[at], np.zeros(len(words.hashes), bool)
    for k in range(period):
        wanted[at[(bits >> k & 1 > 0) & (places >= k)] - k] = True
    return np.flatnonzero(wanted & (words.left >= length))


def _repeated(rows: DataFrame) -> DataFrame:
    """Per id, those of its hashes that occur twice or more in all rows; these are shuffled once, by their keys."""
    times = F.count("*").over(Window.partitionBy("key"))
    found = rows.withColumn("times", times).where("if(known is null, times > 1, known <> key)")
    return found.groupBy("id").agg(F.collect_set(F.coalesce("known", "key")).alias("found"))


def _asks_by_text(repeated: DataFrame, asks: DataFrame) -> DataFrame:
    """Per id, pairs of hash and bits for those of its repeated anchors that any text asks about."""
    key = F.bitwise_not("hash").alias("key")
    bits = asks.groupBy("hash").agg(F.bit_or("bits").alias("bits")).select(key, "bits")
    rows = repeated.select("id", F.explode("found").alias("hash")).select("id", key)
    pairs = F.collect_list(F.array(F.bitwise_not("key"), "bits"))
    return rows.join(bits, "key").groupBy("id").agg(F.flatten(pairs).alias("found"))


def remove_repeats(
    docs: DataFrame,
    length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop every word that lies in a passage of ``length`` words found more than once.

    Passages are compared word by word as written and judged on the input, not
    on what is left; a repeat within one text counts. Returns one row per input
    row: ``id_col``, ``text`` (the words left, joined by one blank), ``n_words``
    and ``n_removed``. Null and empty texts give an empty text and zeros; rows
    with the same id (null included) are judged as separate texts. Other
    columns of ``docs`` are ignored.
    """
    period = _period(length)
    size = length - period + 1
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"]):
                at, hashes = _anchors(w, period, size)
                yield _hash_rows(b["id"], w.texts[at] + w.first, hashes)

    def extended(b: pa.RecordBatch, w) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Repeated anchors and their hashes, which words begin a window with one, and the hashes of all windows."""
        at, hashes = _anchors(w, period, size)
        known = _flags(b["anchors"], w, at, hashes)
        at, hashes = at[known], hashes[known]
        near = covered(len(w.hashes), np.maximum(at - period + 1, 0), period) & (w.left >= length)
        return at, hashes, near, windows(w, length)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"]):
                _, _, near, full = extended(b, w)
                at = np.flatnonzero(near & (full % np.uint64(PICKED) == 0))
                yield _hash_rows(b["id"], w.texts[at] + w.first, full[at])

    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"]):
                at, hashes, near, full = extended(b, w)
                picked = full % np.uint64(PICKED) == 0
                known = np.flatnonzero(near & picked)
                known = known[_flags(b["picked"], w, known, full[known])]
                bare = np.flatnonzero(~covered(len(near), known, length))
                near &= covered(len(near), np.maximum(bare - length + 1, 0), length) & ~picked
                bits = _asking(near, w, at, period)
                yield batch(hash=hashes[bits != 0].view(np.int64), bits=bits[bits != 0])

    def answering(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"]):
                at = _asked(b["asks"], w, *_anchors(w, period, size), length, period)
                yield _hash_rows(b["id"], w.texts[at] + w.first, windows(w, length)[at])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"]):
                every = np.flatnonzero(w.left >= length)
                full = windows(w, length)[every]
                hit = every[_flags(b["picked"], w, every, full) | _flags(b["others"], w, every, full)]
                yield _cleaned_rows(b["id"], w, covered(len(w.hashes), hit, length))

    # All joins read the texts dealt by id; Spark writes that exchange once.
    hashed = f"id {kind}, key bigint, known bigint"
    repeated = _repeated(texts.mapInArrow(anchors, hashed))
    anchored = _with(texts, repeated, "anchors")
    picked = _repeated(anchored.mapInArrow(first, hashed))
    asks = _with(anchored, picked, "picked").mapInArrow(asking, "hash bigint, bits bigint")
    others = _repeated(_with(texts, _asks_by_text(repeated, asks), "asks").mapInArrow(answering, hashed))
    return (
        _with(_with(texts, picked, "picked"), others, "others")
        .mapInArrow(cleaned, f"id {kind}, text string, n_words bigint, n_removed bigint")
        .withColumnRenamed("id", id_col)
    )


def _with(texts: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """Add the array ``name`` of hashes found for each text, null where there are none."""
    t, f = texts.alias("t"), found.alias("f")
    return t.join(f, F.col("t.id").eqNullSafe(F.col("f.id")), "left").select("t.*", F.col("f.found").alias(name))


def _cleaned_rows(ids: pa.Array, words, gone: np.ndarray) -> pa.RecordBatch:
    """One row per text of the block, without the words that are gone."""
    data, out, removed = words.data.tobytes(), [], []
    ends = np.cumsum(words.counts)
    for lo, hi in zip((ends - words.counts).tolist(), ends.tolist(), strict=True):
        found = data[words.starts[lo] : words.ends[hi - 1]].split() if hi > lo else []
        n_gone = int(np.count_nonzero(gone[lo:hi]))
        out.append(b" ".join(compress(found, (~gone[lo:hi]).tolist()) if n_gone else found))
        removed.append(n_gone)
    return batch(
        id=ids[words.first : words.first + len(out)],
        text=pa.array(out, pa.binary()).cast(pa.string()),
        n_words=words.counts.astype(np.int64),
        n_removed=pa.array(removed, pa.int64()),
    )

"""Finding texts that contain benchmark items, also with some words changed.

An item of m words may differ from its place in a text by a budget of e word
edits (a word replaced, added or left out). Cut into e + 1 pieces, at least one
piece of it must then stand in the text unchanged. So texts are searched for
exact pieces by hash, and only around such hits is the distance to the whole
item computed, with the bit-parallel method of Myers: one step per word of the
text, in which the bits of a number hold a column of the distance table.

Items are the stated query set. They are sent to the tasks in blocks of bounded
size, and texts are neither shuffled nor joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.llm.words import batch, blocks, windows

BLOCK_ITEMS = 50_000


@dataclass
class _Items:
    """Items ready to be searched for."""

    words: list[np.ndarray] = field(default_factory=list)
    budgets: list[int] = field(default_factory=list)
    pieces: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)
    """By length in words: sorted hashes, and the item and offset of each."""


def _prepare(texts: pa.Array, errors: float, min_words: int) -> _Items:
    items, pieces = _Items(), {}
    for w in blocks(texts, lower=True, signs=False):
        starts = np.cumsum(w.counts) - w.counts
        hashes: dict[int, np.ndarray] = {}
        for start, n in zip(starts.tolist(), w.counts.tolist(), strict=True):
            budget = int(errors * n)
            items.words.append(w.hashes[start : start + n])
            items.budgets.append(budget)
            if n < min_words:
                continue
            cuts = np.linspace(0, n, budget + 2).astype(int).tolist()
            for a, b in zip(cuts, cuts[1:], strict=False):
                if b - a not in hashes:
                    hashes[b - a] = windows(w, b - a)
                pieces.setdefault(b - a, []).append((int(hashes[b - a][start + a]), len(items.words) - 1, a))
    for size, found in pieces.items():
        found.sort()
        items.pieces[size] = (np.array([f[0] for f in found], np.uint64), *(np.array([f[k] for f in found]) for k in (1, 2)))
    return items


def distance(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """The least number of edits between the pattern and any part of the text, and where that part ends."""
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    up, down, now, best = full, 0, m, (m, 0)
    for j, word in enumerate(text, 1):
        same = places.get(word, 0)
        flat = (((same & up) + up) ^ up) | same
        rise, fall = (down | ~(flat | up)) & full, up & flat
        now += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        same |= down
        up, down = (fall | ~(same | rise)) & full, rise & same
        if now < best[0]:
            best = (now, j)
    return best


def _search(texts: pa.Array, items: _Items) -> Iterator[tuple[int, int, int, int]]:
    """Row, item, edits and last word of the best place of each item found in each text."""
    filters = {}
    for size, (hashes, _, _) in items.pieces.items():
        filters[size] = np.zeros(1 << 16, bool)
        filters[size][(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
    for w in blocks(texts, lower=True, signs=False):
        ends = np.cumsum(w.counts)
        begun: set[tuple[int, int, int]] = set()
        for size, (hashes, item, offset) in items.pieces.items():
            own = windows(w, size)
            at = np.flatnonzero(filters[size][(own & np.uint64(0xFFFF)).astype(np.int64)])
            at = at[w.left[at] >= size] if len(at) else at
            lo, hi = (np.searchsorted(hashes, own[at], side) for side in ("left", "right"))
            for place, a, b in zip(at[hi > lo].tolist(), lo[hi > lo].tolist(), hi[hi > lo].tolist(), strict=True):
                row = int(np.searchsorted(ends, place, "right"))
                begun.update((row, int(item[k]), place - int(offset[k])) for k in range(a, b))
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for row, k, start in sorted(begun):
            if best.get((row, k), (1,))[0] == 0:
                continue
            spare, first = items.budgets[k], int(ends[row] - w.counts[row])
            lo, hi = max(first, start - spare), min(int(ends[row]), start + len(items.words[k]) + spare)
            edits, end = distance(items.words[k].tolist(), w.hashes[lo:hi].tolist())
            if edits <= spare:
                best[row, k] = min(best.get((row, k), (edits, lo + end - first)), (edits, lo + end - first))
        yield from ((w.first + row, k, edits, end) for (row, k), (edits, end) in best.items())


def _blocks_of(items: DataFrame, id_col: str, text_col: str) -> Iterator[pa.Table]:
    items = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    parts = -(-items.count() // BLOCK_ITEMS)
    for part in range(parts):
        yield items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    errors: float = 0.15,
    min_words: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The benchmark items that each text contains, with at most ``errors`` word edits per word of the item.

    Words are runs of letters and digits without regard to the case of A to Z.
    Items of fewer than ``min_words`` words are not searched for, as they turn
    up by chance; nor are null and empty ones. Returns a row per text and item
    found: ``id_col``, ``item_id``, ``edits`` and ``end_word`` (how many words of
    the text there are up to the end of the passage). Texts without any have no
    row. Repeated texts and items are reported as often as they occur.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kinds = [rows.schema["id"].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()]
    schema = f"id {kinds[0]}, item_id {kinds[1]}, edits int, end_word bigint"
    found = None
    for table in _blocks_of(items, item_id_col, item_text_col):
        hits = rows.mapInArrow(_finder(table, errors, min_words), schema)
        found = hits if found is None else found.union(hits)
    if found is None:
        found = docs.sparkSession.createDataFrame([], schema)
    return found.withColumnRenamed("id", id_col)


def _finder(table: pa.Table, errors: float, min_words: int):
    searched = _prepare(table["text"], errors, min_words)
    item_ids = table["id"].combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            hits = list(_search(b["text"], searched))
            row, item, edits, end = (pa.array([h[k] for h in hits], pa.int64()) for k in range(4))
            yield batch(id=b["id"].take(row), item_id=item_ids.take(item), edits=edits.cast(pa.int32()), end_word=end)

    return run


def drop_leaked(
    docs: DataFrame,
    items: DataFrame,
    errors: float = 0.15,
    min_words: int = 8,
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` whose text holds none of the items, judged as in ``find_leaks``; null texts stay."""
    at = docs.columns.index(text_col)
    for table in _blocks_of(items, "item_id", "text"):
        searched = _prepare(table["text"], errors, min_words)

        def clean(batches: Iterator[pa.RecordBatch], searched: _Items = searched) -> Iterator[pa.RecordBatch]:
            for b in batches:
                keep = np.ones(b.num_rows, bool)
                keep[[h[0] for h in _search(b.column(at), searched)]] = False
                yield b.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs

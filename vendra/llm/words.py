"""Words and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than blank and the control characters 0x09 to
0x0D, so ``"a\\u00a0b"`` is one word. Texts arrive as Arrow arrays; they are cut
into blocks of bounded size (one very long text may exceed it), and each block
gives every word a 64-bit hash that depends on its bytes alone. Hashes of
windows of consecutive words come from running sums, at a constant cost per
word whatever the window's length. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[65:91] += np.uint64(32)
    return mix((codes + np.uint64(1)) * np.uint64(0xA0761D6478BD642F))


_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_SIGN = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_VALUES = {lower: _byte_values(lower) for lower in (False, True)}
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(step: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd number modulo 2**64, and their inverses."""
    have = _POWERS.get(step)
    if have is None or len(have[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (step, pow(step, -1, 1 << 64)):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.cumprod(p))
        have = (made[0], made[1])
        if size <= 8 * BLOCK_BYTES:
            _POWERS[step] = have
    return have


def batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    """An Arrow batch with the columns as named; texts and ids pass as they are."""
    arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()]
    return pa.RecordBatch.from_arrays(arrays, list(columns))


@dataclass
class Words:
    """The words of consecutive texts."""

    first: int
    """Row of the block's first text in its Arrow array."""
    counts: np.ndarray
    """Words per text."""
    hashes: np.ndarray
    data: np.ndarray
    """The block's bytes; word i is ``data[starts[i]:ends[i]]``."""
    starts: np.ndarray
    ends: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """For each word, its text's position in the block."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def places(self) -> np.ndarray:
        """For each word, its position in its text."""
        before = np.cumsum(self.counts) - self.counts
        return np.arange(len(self.hashes)) - np.repeat(before, self.counts)

    @property
    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        after = np.cumsum(self.counts)
        return np.repeat(after, self.counts) - np.arange(len(self.hashes))


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8), at.astype(np.int64)


def blocks(texts: pa.Array, lower: bool = False, size: int = BLOCK_BYTES, signs: bool = True) -> Iterator[Words]:
    """The words of ``texts`` in blocks of about ``size`` bytes.

    ``lower`` ignores the case of A to Z. Without ``signs``, every ASCII
    character but letters and digits separates words.
    """
    data, at = _flat(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield _words(data[at[first] : at[last]], at[first : last + 1] - at[first], first, lower, _SPACE if signs else _SIGN)
        first = last


def _words(data: np.ndarray, at: np.ndarray, first: int, lower: bool, blank: np.ndarray) -> Words:
    n = len(data)
    space = np.ones(n + 2, bool)
    space[1:-1] = blank[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    inside = ~space[1:-1]
    starts = np.flatnonzero(inside & (space[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside & (space[2:] | edge[1:])) + 1
    up, down = _powers(_BYTE_STEP, n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_VALUES[lower][data] * up[:n], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(first, np.diff(np.searchsorted(starts, at)), hashes, data, starts, ends)


def windows(words: Words, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; only right where ``words.left >= length``."""
    h = words.hashes
    n = len(h)
    out = np.zeros(n, np.uint64)
    if n >= length:
        up, down = _powers(_WORD_STEP, n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(h * up[:n], out=sums[1:])
        out[: n - length + 1] = mix((sums[length:] - sums[: n - length + 1]) * down[: n - length + 1] + np.uint64(length))
    return out


def whole(words: Words) -> np.ndarray:
    """A hash of each text's word sequence."""
    up, down = _powers(_WORD_STEP, len(words.hashes) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[: len(words.hashes)])])
    ends = np.cumsum(words.counts)
    return mix((sums[ends] - sums[ends - words.counts]) * down[ends - words.counts] + words.counts.astype(np.uint64))


def covered(n: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of n words lie in a window of ``length`` words that begins at one of ``starts``."""
    step = np.zeros(n + 1, np.int64)
    np.add.at(step, starts, 1)
    np.add.at(step, np.minimum(starts + length, n), -1)
    return np.cumsum(step[:-1]) > 0

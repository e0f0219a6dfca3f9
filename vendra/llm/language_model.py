"""Scoring texts with a maximum-entropy language model trained on the corpus itself.

The probability of a word is that of its class after the words before it, times
that of the word within its class. The commonest words are classes of their own;
all others share a class with those that end alike, and are told apart by their
counts. So the softmax has a few dozen terms instead of millions.

The class depends on the two words before: the last one, both as a pair, and the
one before last with the last one skipped. Each of these features has weights in
two places, which are added:

- A small table that all tasks share. Features pick its rows by their hashes. It
  is trained in rounds over disjoint parts of the texts: every task starts from
  the same weights, updates its own copy by gradient steps over its rows, and
  the copies are averaged in a tree of partial sums.
- Weights of the feature's own, as many as the corpus has features. The words of
  all texts are dealt into parts by the word before them, so a part holds all
  that a feature needs, and the number of parts grows with the corpus. Each part
  fits its weights on top of the shared ones, then gives its words their chances,
  which go back to their texts.

Word counts cover all training texts: the commonest words' counts are sent to the
tasks, and texts meet the counts of all other words in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.llm.frequent import most_frequent
from vendra.llm.graph import kept
from vendra.llm.words import Words, batch, blocks, mix

#: Classes of single words, and classes by the word's end.
SINGLE, ENDINGS = 16, 16
CLASSES = SINGLE + ENDINGS
#: Rows of the shared weight table.
ROWS = 1 << 13
#: Words whose counts are sent to every task; 16 bytes each.
KNOWN_WORDS = 1 << 17
ROUNDS, STEP_WORDS, RATE = 2, 1024, 1.0
#: Bytes of text for each part of the features, and the most words that one context may bring to it.
PART_BYTES, PART_SHARE = 1 << 20, 1 << 15
#: Words that a task deals out at a time.
DEALT_WORDS = 1 << 20
#: Passes over a part, and the strength with which its weights are held near zero.
PASSES, PRIOR = 4, 0.5

#: Stands for the end of a text, and for the places before its start.
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


@dataclass
class Tokens:
    """The words of some texts, each text closed by an end token."""

    hashes: np.ndarray
    endings: np.ndarray
    texts: np.ndarray
    counts: np.ndarray

    def context(self) -> tuple[np.ndarray, np.ndarray]:
        """For each token, 32 bits of the hashes of the last word and of the one before."""
        h = self.hashes
        last, before = np.full((2, len(h)), START, np.uint64)
        last[1:] = h[:-1]
        before[2:] = h[:-2]
        starts = np.cumsum(self.counts) - self.counts
        last[starts] = START
        before[starts] = START
        before[starts[self.counts > 1] + 1] = START
        return last.astype(np.uint32), before.astype(np.uint32)


def features(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Rows of the shared table for each context, one column per feature."""
    last, before = last.astype(np.uint64), before.astype(np.uint64)
    keys = (last * np.uint64(3), mix(before) + last * np.uint64(5), before * np.uint64(7))
    return np.stack([(mix(k) % np.uint64(ROWS)).astype(np.int16) for k in keys], 1)


def tokens(w: Words) -> Tokens:
    after = np.cumsum(w.counts)
    last, size = w.data[w.ends - 1].astype(np.uint64), w.ends - w.starts
    second = np.where(size > 1, w.data[np.maximum(w.ends - 2, 0)], 0).astype(np.uint64)
    endings = (mix(last * np.uint64(256) + second) % np.uint64(ENDINGS)).astype(np.int64)
    counts = w.counts + 1
    texts = np.repeat(np.arange(len(counts)), counts)
    return Tokens(np.insert(w.hashes, after, END), np.insert(endings, after, 0), texts, counts)


def _look_up(keys: np.ndarray, sorted_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in the sorted table, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return at, sorted_keys[at] == keys


@dataclass
class Model:
    """The shared part of the class model; ``single`` holds the sorted hashes of words that are classes of their own."""

    single: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classes(self, t: Tokens) -> np.ndarray:
        at, found = _look_up(t.hashes, self.single)
        return np.where(found, at, SINGLE + t.endings)

    def logits(self, rows: np.ndarray) -> np.ndarray:
        out = self.bias + self.weights[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            out += self.weights[rows[:, k]]
        return out - out.max(1, keepdims=True)

    def learn(self, t: Tokens, squares: np.ndarray) -> None:
        """One pass of gradient steps; ``squares`` keeps each row's sum of squared gradients."""
        every, target = features(*t.context()), self.classes(t)
        for a in range(0, len(target), STEP_WORDS):
            rows, own = every[a : a + STEP_WORDS], target[a : a + STEP_WORDS]
            wrong = np.exp(self.logits(rows))
            wrong /= wrong.sum(1, keepdims=True)
            wrong[np.arange(len(own)), own] -= 1
            flat = rows.ravel()
            order = np.argsort(flat, kind="stable")
            row, first = np.unique(flat[order], return_index=True)
            step = np.add.reduceat(wrong[order // rows.shape[1]], first)
            squares[row] += np.square(step).sum(1)
            self.weights[row] -= np.float32(RATE) * step / np.sqrt(squares[row] + 1)[:, None]


def _changes(keys: np.ndarray) -> np.ndarray:
    """Where a new key begins."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])


def fitted(model: Model, last: np.ndarray, before: np.ndarray, target: np.ndarray, learned: np.ndarray) -> np.ndarray:
    """Log probability (base 10) of each token's class, with weights fitted to the tokens that are ``learned``."""
    pairs, of = np.unique(last.astype(np.uint64) << np.uint64(32) | before, return_inverse=True)
    cells = target * len(pairs) + of
    last, before = (pairs >> np.uint64(32)).astype(np.uint32), pairs.astype(np.uint32)
    # All tables have a row per class and a column per context or word.
    logits = np.ascontiguousarray(model.logits(features(last, before)).T)
    # Contexts that no training text has take part only through the words they share with others.
    seen = np.bincount(cells[learned], minlength=logits.size).astype(np.float32).reshape(logits.shape)
    times = seen.sum(0)
    by_last, order = _changes(last), np.argsort(before, kind="stable")
    of_last = np.repeat(np.arange(len(by_last)), np.diff(by_last, append=len(last)))
    by_before, of_before = _changes(before[order]), np.empty(len(before), np.int64)
    of_before[order] = np.repeat(np.arange(len(by_before)), np.diff(by_before, append=len(before)))
    room, wrong, own = np.empty_like(logits), np.empty_like(logits), np.zeros_like(logits)
    by_word = (
        (by_last, of_last, lambda x: x),
        (by_before, of_before, lambda x: x.take(order, axis=1, out=room[: len(x)], mode="clip")),
    )
    # Three features act at once, and a class's curvature is at most half its context's count.
    bound = lambda n: np.float32(1.5) * n + np.float32(PRIOR)
    weights = [np.zeros((CLASSES, len(first)), np.float32) for first, _, _ in by_word]
    bounds = [bound(np.add.reduceat(ordered(times[None]), first, axis=1)) for first, _, ordered in by_word]
    for _ in range(PASSES):
        np.exp(logits, out=wrong)
        wrong *= -times / wrong.sum(0)
        wrong += seen
        for (first, of_word, ordered), w, b in zip(by_word, weights, bounds, strict=True):
            step = (np.add.reduceat(ordered(wrong), first, axis=1) - np.float32(PRIOR) * w) / b
            w += step
            logits += step.take(of_word, axis=1, out=room, mode="clip")
        np.multiply(own, np.float32(-PRIOR), out=room)
        room += wrong
        room /= bound(times)
        own += room
        logits += room
    logits -= logits.max(0)
    logits -= np.log(np.exp(logits).sum(0))
    return logits.ravel()[cells] / np.float32(np.log(10))


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of ``values`` as binary cells."""
    offsets = np.concatenate([[0], ends * values.itemsize]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(cells: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(cells.to_pylist()), kind)


def _chances(rows: DataFrame, model: Model, log_size: np.ndarray, common: np.ndarray, common_n: np.ndarray, parts: int) -> DataFrame:
    """Per ``key``, how much likelier its text's classes are in their contexts than by their size alone.

    ``common`` holds the sorted hashes (32 bits) of words too common for one part, with their counts.
    """

    def count(words: np.ndarray) -> np.ndarray:
        at, found = _look_up(words, common)
        return np.where(found, common_n[at], 0) if len(common) else np.zeros(len(words), np.int64)

    def dealt(keys: np.ndarray, held: np.ndarray, some: list[tuple[int, Tokens]]) -> pa.RecordBatch:
        """The tokens of some texts by part, and a row that lists the texts."""
        texts = np.concatenate([t.texts + first for first, t in some])
        low, high = texts[0], texts[-1] + 1
        last, before = (np.concatenate(x) for x in zip(*(t.context() for _, t in some), strict=True))
        target = np.concatenate([model.classes(t) for _, t in some]) + 128 * held[texts]
        # A common word's contexts are dealt by the word before it too, and common pairs also by text.
        n = count(last)
        group = last.astype(np.uint64)
        wide = np.flatnonzero(n)
        both = np.minimum(n[wide], count(before[wide]))
        copy = mix(keys[texts[wide]].view(np.uint64)) % (both // PART_SHARE + 1).astype(np.uint64)
        group[wide] += mix(before[wide].astype(np.uint64) + (copy << np.uint64(32)))
        if not len(model.single):
            # Without training texts there are no counts, and no weights to share.
            group = keys[texts].view(np.uint64)
        part = (mix(group) % np.uint64(parts)).astype(np.uint16 if parts <= 1 << 16 else np.int64)
        # Sorted contexts take less room.
        order = np.argsort(last.astype(np.uint64) << np.uint64(32) | before)
        order = order[np.argsort(part[order], kind="stable")]
        part = part[order]
        ends = np.append(np.flatnonzero(np.diff(part)) + 1, len(part))
        packed = lambda x, kind: pa.concat_arrays([_packed(x[order].astype(kind), ends), pa.array([b""], pa.binary())])
        listed = pa.concat_arrays([pa.nulls(len(ends), pa.binary()), pa.array([keys[low:high].tobytes()], pa.binary())])
        own = np.bitwise_xor.reduce(mix(keys[low:high].view(np.uint64) + np.arange(high - low, dtype=np.uint64)))
        return batch(
            part=np.append(part[ends - 1].astype(np.int64), -1 - int(own >> np.uint64(1))),
            sender=np.full(len(ends) + 1, own).view(np.int64),
            keys=listed,
            last=packed(last, np.uint32),
            before=packed(before, np.uint32),
            target=packed(target, np.uint8),
            texts=packed(texts - low, np.uint16),
        )

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Places of texts fit into 16 bits.
        for b in (b.slice(a, 1 << 16) for b in batches for a in range(0, b.num_rows, 1 << 16)):
            keys, held = b["key"].to_numpy(), b["held_out"].to_numpy(zero_copy_only=False)
            some, size = [], 0
            for w in blocks(b["text"], lower=True):
                some.append((w.first, tokens(w)))
                size += len(some[-1][1].hashes)
                if size >= DEALT_WORDS:
                    yield dealt(keys, held, some)
                    some, size = [], 0
            if some:
                yield dealt(keys, held, some)

    def fit(part: pa.Table) -> pa.Table:
        if part["keys"][0].is_valid:
            return part.select(["sender", "keys", "texts"]).append_column("chances", part["texts"])
        target, texts = _unpacked(part["target"], np.uint8), _unpacked(part["texts"], np.uint16)
        own = (target & 127).astype(np.int64)
        chance = fitted(model, _unpacked(part["last"], np.uint32), _unpacked(part["before"], np.uint32), own, target < 128)
        chance = chance - log_size[own]
        # Each sender gets one sum per text.
        sizes = np.array([len(x) for x in part["target"].to_pylist()])
        places = np.repeat(np.arange(len(sizes), dtype=np.int64) << 32, sizes) | texts
        order = np.argsort(places)
        first = _changes(places[order])
        places = places[order[first]]
        ends = np.searchsorted(places >> 32, np.arange(len(sizes)), "right")
        sums = np.add.reduceat(chance[order], first).astype(np.float32)
        columns = [part["sender"], part["keys"], _packed(places.astype(np.uint16), ends), _packed(sums, ends)]
        return pa.table(columns, ["sender", "keys", "texts", "chances"])

    def back(sent: pa.Table) -> pa.Table:
        keys = np.frombuffer(next(k for k in sent["keys"].to_pylist() if k is not None), np.int64)
        sums = np.bincount(_unpacked(sent["texts"], np.uint16), _unpacked(sent["chances"], np.float32), len(keys))
        return pa.table({"key": keys, "chance": sums})

    cells = "last binary, before binary, target binary, texts binary"
    words = rows.select("key", "text", "held_out").mapInArrow(deal, f"part bigint, sender bigint, keys binary, {cells}")
    found = words.groupBy("part").applyInArrow(fit, "sender bigint, keys binary, texts binary, chances binary")
    return found.groupBy("sender").applyInArrow(back, "key bigint, chance double")


def _train(texts: DataFrame, model: Model) -> Model:
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(model.single, model.weights.copy(), model.bias)
        squares, seen = np.zeros(ROWS, np.float32), 0
        for b in batches:
            for w in blocks(b["text"], lower=True):
                t = tokens(w)
                own.learn(t, squares)
                seen += len(t.hashes)
        if seen:
            yield batch(weights=pa.array([(own.weights * np.float32(seen)).tobytes()]), seen=pa.array([seen]))

    for part in range(ROUNDS):
        rows = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == part).select("text")
        copies = rows.mapInArrow(learn, "weights binary, seen bigint").rdd
        copies = copies.map(lambda r: (np.frombuffer(r.weights, np.float32), r.seen))
        total, seen = copies.treeAggregate((np.float32(0), 0), _add, _add)
        if seen:
            model = Model(model.single, (total / np.float32(seen)).reshape(ROWS, CLASSES), model.bias)
    return model


def _common(top: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes (32 bits) and counts of the words that are too common for one part."""
    found = top[top.n > PART_SHARE]
    words, n = found.word.to_numpy(np.int64).view(np.uint64), found.n.to_numpy(np.int64)
    # Every text has one end, and one start.
    words, n = np.append(words, np.full((words == END).sum(), START)), np.append(n, n[words == END])
    words, first = np.unique(words.astype(np.uint32), return_index=True)
    return words, n[first]


def _add(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probabilities (base 10) of all texts, learned from those not ``held_out``.

    Tokens are the words of a text, A to Z in lower case, and one end. Returns a
    row per input row with ``id_col``, ``held_out``, ``n_tokens``, ``n_known``
    (tokens that the training texts hold), ``train_tokens``, ``base_score``, in
    which every token has its smoothed share of all training tokens, and
    ``score``, the model's. Null texts count as empty, a null ``held_out`` as
    false. Without training texts the model gives every class the same chance.
    """
    out = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), out.alias("held_out"))
    rows = rows.withColumn("key", F.xxhash64("id", "text"))
    kind = rows.schema["id"].dataType.simpleString()
    training = rows.where("not held_out").select("text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            parts = [tokens(w) for w in blocks(b["text"], lower=True)]
            if parts:
                word, first, n = np.unique(np.concatenate([t.hashes for t in parts]), return_index=True, return_counts=True)
                ending = np.concatenate([t.endings for t in parts])[first]
                yield batch(word=word.view(np.int64), ending=ending, n=n)

    words = training.mapInArrow(counted, "word bigint, ending bigint, n bigint").groupBy("word")
    words = kept(words.agg(F.first("ending").alias("ending"), F.sum("n").alias("n")))
    top = most_frequent(words, "n", KNOWN_WORDS).toPandas().sort_values(["n", "word"], ascending=[False, True])
    by_ending = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    n_all, n_words = int(by_ending.n.sum()), int(by_ending.words.sum())

    # Each class holds the counts of its words, half a count more for each, and half a count for unseen ones.
    size = np.full(CLASSES, 0.5)
    size[SINGLE + by_ending.ending.to_numpy(np.int64)] += (by_ending.n + 0.5 * by_ending.words).to_numpy(float)
    single = top.head(SINGLE)
    np.subtract.at(size, SINGLE + single.ending.to_numpy(np.int64), single.n.to_numpy(float) + 0.5)
    hashes = single.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    size[: len(order)] = single.n.to_numpy()[order] + 0.5
    # A single word needs no room for unseen ones: its class and its count are the same.
    model = Model(hashes[order], np.zeros((ROWS, CLASSES), np.float32), np.log(size / size.sum()).astype(np.float32))
    model = _train(training, model)

    known = top.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, known_n = known[order], top.n.to_numpy(np.int64)[order]
    log_size, log_known = np.log10(size), np.log10(known_n + 0.5)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for w in blocks(b["text"], lower=True):
                t, part = tokens(w), slice(w.first, w.first + len(w.counts))
                at, found = _look_up(t.hashes, known)
                per_text = lambda x, t=t: np.bincount(t.texts, x, len(t.counts))
                counts = per_text(np.where(found, log_known[at], 0.0) if len(known) else np.zeros(len(at)))
                yield batch(
                    id=b["id"][part],
                    held_out=b["held_out"][part],
                    key=b["key"][part],
                    n_tokens=t.counts.astype(np.int64),
                    n_known=per_text(found).astype(np.int64),
                    counts=counts,
                )

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words not among the commonest, once per text; a row without a word marks each text."""
        for b in batches:
            keys = b["key"].to_numpy(zero_copy_only=False)
            yield batch(key=b["key"], word=pa.nulls(len(keys), pa.int64()), times=np.zeros(len(keys), np.int32))
            for w in blocks(b["text"], lower=True):
                t = tokens(w)
                rare = np.flatnonzero(~_look_up(t.hashes, known)[1])
                own = keys[w.first + t.texts[rare]]
                yield batch(key=own, word=t.hashes[rare].view(np.int64), times=np.ones(len(rare), np.int32))

    rare = rows.select("key", "text").mapInArrow(others, "key bigint, word bigint, times int")
    n = F.coalesce("n", F.lit(0))
    rare = rare.join(words.select("word", "n"), "word", "left").select("key", "times", "n", F.lit(0.0).alias("chance"))
    size_all = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    common, common_n = _common(top)
    chances = _chances(rows, model, log_size, common, common_n, 1 + size_all // PART_BYTES)
    rare = rare.unionByName(chances, allowMissingColumns=True).groupBy("key").agg(
        # Rows that are equal share a key; each has its mark.
        F.sum(F.when(F.col("times") == 0, 1).otherwise(0)).alias("texts"),
        F.sum(F.when((F.col("times") > 0) & (n > 0), 1).otherwise(0)).alias("seen"),
        F.sum(F.when(F.col("times") > 0, F.log10(n + 0.5)).otherwise(0.0)).alias("logs"),
        F.sum("chance").alias("chance"),
    )
    schema = "held_out boolean, key bigint, n_tokens bigint, n_known bigint, counts double"
    table = rows.mapInArrow(scored, f"id {kind}, {schema}")
    total = F.col("counts") + F.col("logs") / F.col("texts")
    return table.join(rare, "key").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("seen") / F.col("texts")).cast("bigint").alias("n_known"),
        F.lit(n_all).cast("bigint").alias("train_tokens"),
        (total - F.col("n_tokens") * float(np.log10(n_all + 0.5 * (n_words + 1)))).alias("base_score"),
        (total + F.col("chance") / F.col("texts")).alias("score"),
    )

import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from vendra.llm.substrings import COVERS, _anchors, remove_repeats
from vendra.llm.words import blocks


def by_all_windows(rows, length):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = []
    for (i, _), w in zip(rows, words, strict=True):
        gone = set()
        for at in range(len(w) - length + 1):
            if seen[tuple(w[at : at + length])] > 1:
                gone.update(range(at, at + length))
        out.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    return sorted(out, key=str)


def test_covers_hold_every_difference():
    for period, members in COVERS.items():
        assert {(a - b) % period for a in members for b in members} == set(range(period))


def test_anchors_take_little_room():
    (words,) = blocks(pa.array([" ".join(f"w{i}" for i in range(20000))]))
    _, hashes = _anchors(words, 21, 15)
    assert len(set(hashes.tolist())) == len(hashes) > 4000
    assert len(zlib.compress(hashes.tobytes())) < 6.5 * len(hashes)


@pytest.mark.parametrize("length", [1, 5, 35])
def test_equals_counting_every_window(spark, length):
    rng = random.Random(length)
    word = lambda: rng.choice(["é", "Ab", "ab", "c d", "x" * 9]) + str(rng.randrange(300))
    passages = [[word() for _ in range(length + extra)] for extra in (0, 1, 20, 60)]
    texts = [None, "", "  \n", "a", " ".join(passages[0]), "same " * 90, "y" * 3000]
    for _ in range(60):
        parts = [[word() for _ in range(rng.randrange(40))], rng.choice(passages), [word() for _ in range(rng.randrange(40))]]
        texts.append(rng.choice([" ", "\n", "\t\r\n"]).join(w for p in parts[: rng.choice([1, 3])] for w in p))
    rows = [(i if i else None, t) for i, t in enumerate([*texts, texts[-1]])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = [tuple(r) for r in remove_repeats(df, length).collect()]
    assert sorted(got, key=str) == by_all_windows(rows, length)


def test_quotes_from_a_copied_text_go_whole(spark):
    rng = random.Random(7)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    copied = words(900)
    quotes = [words(30) + copied[k : k + 50] + words(30) for k in range(40, 840, 40)]
    rows = [(i, " ".join(w)) for i, w in enumerate([copied, copied, *quotes])]
    got = [tuple(r) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 35).collect()]
    assert sorted(got, key=str) == by_all_windows(rows, 35)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([("a", "p q r", 1), ("b", "q r s", 2)], "hash string, found string, id int")
    got = {tuple(r) for r in remove_repeats(df, 2, "hash", "found").collect()}
    assert got == {("a", "p", 3, 2), ("b", "s", 3, 2)}
    assert remove_repeats(df.limit(0), 2, "hash", "found").collect() == []

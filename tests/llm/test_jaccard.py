import random
import re
from collections import defaultdict

import pytest

from vendra.llm import jaccard
from vendra.llm.frequent import most_frequent
from vendra.llm.graph import components
from vendra.llm.jaccard import near_duplicates


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: chr(c + 32) for c in range(65, 91)}))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def by_all_pairs(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_corpus(seed, texts=120):
    """Texts of made-up words: copies, edited copies in chains, shared passages, odd rows."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(400)}"
    passage = [word() for _ in range(40)]
    out = [None, "", " \n\t ", "one", "One", "one two", "one two three é", "a b c d", "A b c D", "x" * 5000]
    while len(out) < texts:
        base = [word() for _ in range(rng.choice([3, 8, 30, 80]))]
        if rng.random() < 0.3:
            base += passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            out.append(" ".join(base))
            base = list(base)
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = word()
    return list(enumerate(out))


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_groups_equal_those_of_all_pairs(spark, seed, n, percent):
    rows = made_up_corpus(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df, n, percent).collect()}
    assert got == by_all_pairs(rows, n, percent)


def test_frequent_ngrams_are_counted_in_all_texts(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(jaccard, "most_frequent", lambda counts, *rest: seen.extend(counts.collect()) or most_frequent(counts, *rest))
    df = spark.createDataFrame([(i, "one two three four" if i < 70 else f"a b c d{i}") for i in range(90)], "doc_id long, text string")
    near_duplicates(df, n=4, percent=85).collect()
    assert [r.times for r in seen] == [70]


def test_other_ids_and_clashing_columns(spark):
    df = spark.createDataFrame([("b", "p q r s t u", 1), ("a", "P q r s t u", 2), (None, None, 3)], "key string, body string, node int")
    got = {(r.key, r.component_id) for r in near_duplicates(df, id_col="key", text_col="body").collect()}
    assert got == {("b", "a"), ("a", "a"), (None, None)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains(spark):
    rng = random.Random(5)
    ids = rng.sample(range(10_000), 300)
    links = [(a, b) for a, b in zip(ids[:100], ids[1:100], strict=False)] + [(ids[150], x) for x in ids[151:200]] + [(7, 7), (None, 3)]
    want = defaultdict(set)
    for part in (ids[:100], ids[150:200]):
        want[min(part)] = set(part)
    got = defaultdict(set)
    for r in components(spark.createDataFrame(links, "a long, b long")).collect():
        got[r.component].add(r.node)
    assert got == want


def test_most_frequent_takes_whole_classes_from_the_top(spark):
    counts = spark.createDataFrame([(k, n) for k, n in enumerate([100, 90, 50, 50, 50, 1, 1])], "key long, n long")
    keys = lambda most: {r.key for r in most_frequent(counts, "n", most).collect()}
    assert keys(7) == set(range(7)) and keys(6) == keys(5) == set(range(5)) and keys(4) == keys(2) == {0, 1} and keys(0) == set()

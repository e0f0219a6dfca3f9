import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from vendra.llm.jaccard import near_duplicates
from vendra.llm.language_model import score
from vendra.llm.leaks import distance, drop_leaked, find_leaks
from vendra.llm.packing import best_fit, pack


def plain_distance(pattern, text):
    """Least edits between the pattern and any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_distance_equals_the_full_table():
    rng = random.Random(7)
    for _ in range(500):
        pattern, text = ([rng.randrange(4) for _ in range(rng.randrange(1, 80))] for _ in range(2))
        assert distance(pattern, text)[0] == plain_distance(pattern, text)


def made_up_leaks():
    """Items of made-up words, and texts with none, one or several of them, changed up to the budget and beyond."""
    rng = random.Random(8)
    word = lambda: f"w{rng.randrange(3000)}"
    items = [[word() for _ in range(rng.choice([9, 20, 45, 90]))] for _ in range(25)]
    texts = []
    for _ in range(250):
        text = [word() for _ in range(rng.randrange(60))]
        for _ in range(rng.choice([0, 1, 1, 2])):
            own = list(rng.choice(items))
            for _ in range(rng.randrange(int(0.25 * len(own)) + 1)):
                at = rng.randrange(len(own))
                own[at : at + rng.randrange(2)] = [word()] * rng.randrange(2)
            text += own + [word() for _ in range(rng.randrange(30))]
        texts.append(text)
    return items, texts


def test_leaks_equal_the_distance_to_every_item(spark):
    items, texts = made_up_leaks()
    want = {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if plain_distance(item, t) <= int(0.15 * len(item))}
    rows = [(i, ", ".join(t).upper()) for i, t in enumerate(texts)] + [(None, None), (-1, ""), (-2, "?!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(98, None), (99, ""), (100, "w1")], "item_id long, text string")
    got = find_leaks(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert all(r.edits == plain_distance(items[r.item_id], texts[r.doc_id]) for r in got)
    left = {r.doc_id for r in drop_leaked(docs, bench).collect()}
    assert left == {i for i, _ in rows} - {i for i, _ in want}
    assert find_leaks(docs, bench.limit(0)).count() == 0 and find_leaks(docs.limit(0), bench).count() == 0


def test_best_fit_takes_the_tightest_sequence_without_conflict():
    bins, offsets = best_fit([6, 7, 3, 3, 4], [1, 2, 2, 1, 0], 10)
    # 3 with label 2 fits 7 exactly but conflicts, so it goes on to 6; the next 3 fills 7.
    assert bins == [0, 1, 0, 1, 2] and offsets == [0, 0, 6, 7, 0]


def test_packing_is_whole_and_free_of_conflicts(spark):
    rng = random.Random(9)
    rows = [(None, None, None), (-1, "", "s"), (-2, "w " * 350, "big")]
    for i in range(900):
        text = " ".join(f"w{rng.randrange(9)}" for _ in range(rng.choice([1, 5, 20, 40, 99, 100, 101])))
        rows.append((i, text if i % 3 else "a copied text", "big" if i % 2 else f"s{i % 40}"))
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n", F.lit(1))
    got = pack(df, capacity=100).collect()
    words = {i: (t or "").split() for i, t, _ in rows}
    sources = {i: s for i, _, s in rows}
    parts, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        parts[r.doc_id].append((r.first_word, r.n_words))
        if r.sequence_id is not None:
            sequences[r.sequence_id].append(r)
    assert {i: len(w) for i, w in words.items()} == {i: sum(n for _, n in p) for i, p in parts.items()}
    for p in parts.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(p), sorted(p)[1:], strict=False))
    for held in sequences.values():
        held.sort(key=lambda r: r.offset)
        assert held[0].offset == 0 and held[-1].offset + held[-1].n_words <= 100
        assert all(a.offset + a.n_words == b.offset for a, b in zip(held, held[1:], strict=False))
        assert max(Counter(" ".join(words[r.doc_id]) for r in held).values()) == 1
        assert max(Counter(sources[r.doc_id] for r in held if sources[r.doc_id] != "big").values(), default=1) == 1
    assert pack(df.limit(0)).collect() == []


def test_near_copies_and_large_sources_are_spread(spark):
    rng = random.Random(12)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    original = words(20)
    rows = [(i, " ".join([*original[:-1], f"edit{i}"]), None) for i in range(30)]
    rows += [(100 + i, " ".join(words(20)), "large" if i < 90 else f"s{i % 4}") for i in range(170)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = pack(df, capacity=100, clusters=near_duplicates(df, n=2, percent=80)).collect()
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append(r.doc_id)
    assert sorted(i for held in sequences.values() for i in held) == [i for i, _, _ in rows]
    sources = {i: s for i, _, s in rows}
    # 200 texts of 20 words need 40 sequences, so three of the 90 must share one.
    for held in sequences.values():
        count = Counter(sources[i] for i in held if sources[i])
        assert sum(i < 100 for i in held) <= 1
        assert count.pop("large", 0) <= 3 and max(count.values(), default=1) == 1
    assert len(sequences) <= 44


def test_small_tables_are_packed_by_the_same_rule(spark):
    for texts in (8, 40):
        rows = [(i, " ".join(f"w{i}x{k}" for k in range(10)), "one") for i in range(texts)]
        got = pack(spark.createDataFrame(rows, "doc_id long, text string, source string"), capacity=100).collect()
        assert len({r.sequence_id for r in got}) == -(-texts // 10)


def made_up_language(rng, n):
    """Two made-up languages of 40 words each; a text sticks to one."""
    own = rng.choice("ab")
    return " ".join(f"{own}{int(rng.random() ** 2 * 40)}{'xyz'[rng.randrange(3)]}{own}" for _ in range(n))


def test_scores(spark):
    rng = random.Random(10)
    rows = [(i, made_up_language(rng, rng.randrange(10, 80))) for i in range(600)] + [(1000, None), (1001, ""), (1002, "Unseen UNSEEN a1xa"), (5, "a1xa"), (5, "a1xa")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    held = F.col("doc_id") % 5 == 2
    got = score(df, held).collect()
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(x for i, t in rows if i % 5 != 2 for x in tokens(t))
    total = sum(counts.values())
    base = lambda t: sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (len(counts) + 1))) for x in tokens(t))
    want = sorted((i, i % 5 == 2, len(tokens(t)), sum(counts[x] > 0 for x in tokens(t)), total, round(base(t), 6)) for i, t in rows)
    assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    # The model learns from texts it has seen that a text keeps to its language.
    unseen = [r for r in got if r.held_out and r.n_tokens > 5]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert gain > 0.05


def test_every_word_has_weights_of_its_own(spark):
    rng = random.Random(13)
    answers = [rng.choice(["yes", "no"]) for _ in range(40000)]
    asked = [k for k in range(len(answers)) for _ in range(5)]
    rng.shuffle(asked)
    rows = [(i, " ".join(f"q{k} {answers[k]}" for k in asked[i * 100 : i * 100 + 100])) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    unseen = score(df, F.col("doc_id") % 5 == 2).where("held_out").agg(F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")).first()
    assert unseen[0] / unseen[1] > 0.33


def test_scores_without_training_texts(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_known, r.train_tokens) for r in score(df, F.lit(True)).collect()}
    assert got == {1: (0, 0), 2: (0, 0)}
    assert score(df.limit(0), F.lit(False)).collect() == []


def test_chances_of_different_texts_stay_below_one(spark):
    rng = random.Random(11)
    texts = [(i, made_up_language(rng, 2)) for i in range(100)]
    every = sorted({w for _, t in texts for w in t.split()})
    probes = [(1000 + k, w) for k, w in enumerate(every)] + [(5000, "")]
    df = spark.createDataFrame([*texts, *probes], "doc_id long, text string")
    got = {r.doc_id: r for r in score(df, F.col("doc_id") >= 1000).collect()}
    assert 0 < sum(10 ** got[i].score for i, _ in probes) <= 1

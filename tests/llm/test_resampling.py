import hashlib
import math
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from vendra.llm.order import numbered
from vendra.llm.resampling import resample


def features(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def by_definition(docs, target, percent, min_words):
    """The draw worked out feature by feature, in one sorted list."""
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    s = Counter(bucket(f) for _, text in docs for f in features(text)[1])
    t = Counter(bucket(f) for text in target for f in features(text)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows, long_enough = {}, []
    for i, text in docs:
        n, found = features(text)
        weight = sum(gain(bucket(f)) for f in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [n, len(found), weight, score, None]
        if n >= min_words:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[: len(long_enough) * percent // 100], 1):
        rows[i][4] = rank
    return {i: tuple(r) for i, r in rows.items()}


def made_up_texts(seed, n):
    rng = random.Random(seed)
    word = lambda: rng.choice(["Red", "blue", "GREEN", "été", "Élan", "x1", "don't", "naïve", "中文", "a b", "3.5", f"w{rng.randrange(50)}"])
    return [rng.choice([" ", "\n", ", ", "\x00"]).join(word() for _ in range(rng.choice([0, 3, 19, 20, 21, 90]))) for _ in range(n)]


def test_draw_equals_its_definition(spark):
    docs = list(enumerate([None, "", "one", "x" * 5000, "word " * 5000, *made_up_texts(1, 300)]))
    target = [None, *made_up_texts(2, 20)]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("pos", F.lit("clash")).repartition(5)
    got = resample(df, spark.createDataFrame([(x,) for x in target], "text string"), percent=30)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == by_definition(docs, target, 30, 20)


def test_documents_like_the_target_are_drawn_first(spark):
    docs = [(i, f"{'ships sail far' if i % 10 == 0 else 'cakes bake slowly'} today and {i} " * 5) for i in range(200)]
    target = spark.createDataFrame([("ships sail far away and ships sail far back",)], "text string")
    drawn = resample(spark.createDataFrame(docs, "doc_id long, text string"), target, percent=10).where("rank is not null")
    assert {r.doc_id for r in drawn.collect()} == set(range(0, 200, 10))


def test_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []
    twice = spark.createDataFrame([("a", "w " * 30)] * 2 + [(None, None)], "key string, body string")
    got = resample(twice, twice, percent=50, id_col="key", text_col="body").collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 0, 1] and {r.weight for r in got if r.key is None} == {0}


def test_rows_are_numbered_within_groups(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaaaab"), rng.randrange(100_000)) for _ in range(3000)]
    got = numbered(spark.createDataFrame(rows, "g string, x long").repartition(7), "g", [F.desc("x")]).collect()
    for g in "ab":
        want = sorted((x for k, x in rows if k == g), reverse=True)
        mine = sorted((r.pos, r.x) for r in got if r.g == g)
        assert mine == list(enumerate(want)) and {r["size"] for r in got if r.g == g} == {len(want)}

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vendra.llm.lines import LineRuns, drop_shared_lines
from vendra.llm.sharding import assign_shards, fill_slots, write_shards
from vendra.llm.urls import Rule, canonical, host_of, judge_urls, listed, path_of

BLANKS = " \t\n\x0b\f\r"


def key(line):
    return line.strip(BLANKS).translate({c: chr(c + 32) for c in range(65, 91)})


def test_shared_lines_equal_a_plain_count(spark):
    rng = random.Random(6)
    line = lambda: rng.choice(["É a", "é a", " Foot ", "foot\r", "\tFOOT", "", "  ", f"l{rng.randrange(200)}", "b" * 40])
    texts = [None, "", "\n", "foot"] + ["\n".join(line() for _ in range(rng.randrange(1, 9))) for _ in range(200)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    docs = Counter(k for _, t, _ in rows for k in {key(x) for x in (t or "").split("\n")})
    want = {}
    for i, t, _ in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if not key(x) or docs[key(x)] < 10]
        want[i] = ("\n".join(left), len(lines), len(lines) - len(left), i)
    df = spark.createDataFrame(rows, "doc_id long, text string, hot long").repartition(3)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.hot) for r in drop_shared_lines(df, min_docs=10, batches=6).collect()}
    assert got == want


def test_copies_stay_whole_where_much_would_go(spark):
    rows = [(i, f"own {i} own text\nfooter") for i in range(12)] + [(20 + i, "a copied text\nfooter") for i in range(12)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_shared_lines(df, most_lost=0.5).collect()}
    assert got[0] == "own 0 own text" and got[20] == "a copied text\nfooter"
    assert drop_shared_lines(df.limit(0)).collect() == []


def test_runs_are_merged_by_level(spark):
    runs = LineRuns(spark, settled_at=3, fanout=2)
    for k in range(5):
        runs.add(spark.createDataFrame([(1,), (10 + k,), (2 + k % 2,)], "line long"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {r.line for r in runs.shared(3).collect()} == {1, 2}
    with pytest.raises(ValueError):
        runs.shared(4)


def test_later_batches_leave_settled_lines_out(spark):
    runs = LineRuns(spark, settled_at=2)
    for batch in ([1, 1, 2], [1, 2, 3, 3], [1, 2, 3]):
        runs.add(spark.createDataFrame([(x,) for x in batch], "line long"))
    stored = [{r.line: r.docs for r in spark.read.parquet(path).collect()} for path in runs.levels[0]]
    assert stored == [{1: 2, 2: 1}, {2: 1, 3: 2}, {2: 1}]
    assert {r.line for r in runs.shared(2).collect()} == {1, 2, 3}


def test_slots_are_even_and_steady():
    names = [f"s{k}" for k in range(10)]
    table = fill_slots(names, 1009)
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and -1 not in sizes
    fewer = fill_slots(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.25 * 1009
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            fill_slots(bad, 1009)
    with pytest.raises(ValueError):
        fill_slots(names, 1000)


def test_shards_of_rows(spark, scratch):
    df = spark.range(3000).select(F.when(F.col("id") > 2, F.col("id")).alias("doc_id"), F.lit("x").alias("shard"))
    got = assign_shards(df, ["a", "b", "c"], slots=1009).collect()
    assert len(got) == 3000 and len({r.shard for r in got if r.doc_id is None}) == 1
    assert min(Counter(r.shard for r in got).values()) > 850
    assert assign_shards(df.withColumnRenamed("doc_id", "slot"), ["a"], "slot").columns == ["slot", "shard"]
    write_shards(df, ["a", "b"], f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out").count() == 3000


def test_parts_of_addresses(spark):
    urls = {
        "http://WWW.A.org/b/c.html?x#y": ("www.a.org", "/b/c.html", "a.org/b/c"),
        "https://a.org": ("a.org", "", "a.org"),
        "https://a.org?u=http://b.c/d": ("a.org", "", "a.org"),
        "x://m.É.org/\n/": ("m.É.org", "/\n/", "É.org/\n"),
        "no address": ("", "", ""),
        None: ("", "", ""),
    }
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    got = {r[0]: tuple(r)[1:] for r in df.select("url", host_of(F.col("url")), path_of(F.col("url")), canonical(F.col("url"))).collect()}
    assert got == urls


def test_rules_then_list(spark):
    rules = [Rule("allow", "org"), Rule("block", "a.org", "/es/"), Rule("block", "com", "/de/")]
    urls = ["http://x.a.org/es/1", "http://a.org/en", "http://ba.org/es/", "http://b.com/de/1", "http://b.com/fr/1.html", "http://b.com/fr/2", "http://org/", None]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit(1))
    unwanted = spark.createDataFrame([("b.com/fr/1",), ("a.org/en",), (None,)], "address string")
    got = [(r.rule, r.verdict) for r in judge_urls(df, rules, unwanted).orderBy("page_id").collect()]
    assert got == [("a.org/es/", "block"), ("org/", "allow"), ("org/", "allow"), ("com/de/", "block"), (None, "block"), (None, "allow"), ("org/", "allow"), (None, "allow")]
    assert judge_urls(df, rules, unwanted.limit(0)).where("verdict = 'block'").count() == 2


def test_filter_finds_exactly_the_listed_keys(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("k"))
    got = listed(keys.union(keys.limit(1)), "k", keys.where("cast(substr(k, 2) as int) % 7 = 0"))
    assert got.where("listed <> (cast(substr(k, 2) as int) % 7 = 0)").count() == 0 and got.count() == 5001


def test_pages_that_the_filter_clears_stay_where_they_are(spark):
    """Of many pages few are listed, and half of those have one address."""
    address = F.when(F.col("id") % 100 == 0, "http://bad.example/x").when(F.col("id") % 50 == 0, F.concat(F.lit("http://bad.example/"), "id"))
    pages = spark.range(0, 100_000, 1, 8).select("id", F.coalesce(address, F.concat(F.lit("http://good.example/"), "id")).alias("url"))
    unwanted = pages.where("id % 50 = 0").select(canonical(F.col("url")).alias("address"))
    got = judge_urls(pages, (), unwanted).groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("n"), F.count_if(F.col("verdict") == "block").alias("bad"))
    rows = got.collect()
    assert sum(r.n for r in rows) == 100_000 and sum(r.bad for r in rows) == 2000 and max(r.n for r in rows) < 20_000

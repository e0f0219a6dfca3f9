import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vendra.operators.sampling import sample_keys, share_weights, weighted_assign


def brute_force_assign(ids, areas, seed):
    """Brute-force draw: walk the cumulative weights in code order for each id."""
    areas = sorted([a for a in areas if (a[1] or 0) > 0], key=lambda a: a[0])
    total = sum(a[1] for a in areas)
    out = {}
    for i in ids:
        u = int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:13], 16) / 16**13
        x, c = u * total, 0
        for code, w in areas:
            c += w
            if c > x:
                out[i] = code
                break
    return out


def test_weighted_assign_matches_brute_force(spark):
    areas = [("00501", 5), ("00100", 0), ("12345", 1), ("99999", None), ("54321", 1000), ("00007", 3)]
    ids = list(range(1, 400)) + [10**11 + 7]
    choices = spark.createDataFrame(areas, "postal_code string, population bigint")
    keys = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = {r.user_id: r.postal_code for r in weighted_assign(keys, "user_id", choices, "population", "postal_code", 42).collect()}
    assert got == brute_force_assign(ids, areas, 42)
    assert "00100" not in got.values() and "99999" not in got.values()


def test_sample_keys_is_repeatable_and_distinct(spark):
    ids = spark.createDataFrame([(i % 50,) for i in range(200)] + [(None,)], "user_id bigint")
    a = sample_keys(ids, "user_id", 10, 7).collect()
    b = sample_keys(ids, "user_id", 10, 7).collect()
    assert a == b and len({r.user_id for r in a}) == 10
    want = sorted(range(50), key=lambda i: (hashlib.md5(f"7:{i}".encode()).hexdigest(), i))[:10]
    assert [r.user_id for r in sorted(a, key=lambda r: r.sample_rank)] == want
    assert sample_keys(ids, "user_id", 1000, 7).count() == 50


def test_shares_decide_between_countries_and_population_within(spark):
    areas = [("1", "A", 900), ("2", "A", 100), ("3", "B", 7), ("4", "B", None), ("5", "C", 5000), ("6", "B", 0)]
    choices = spark.createDataFrame(areas, "code string, country string, people bigint")
    weights = lambda column, shares: {
        r.code: r.share_weight for r in share_weights(choices, column, shares, "people").collect() if r.share_weight
    }
    assert weights("country", {"A": 3, "B": 1, "Z": 5}) == pytest.approx({"1": 2.7, "2": 0.3, "3": 1.0})
    assert weights("country", {"a": 1}) == {"1": 900, "2": 100, "3": 7, "5": 5000}
    with pytest.raises(ValueError):
        weights("country", {"A": -1})
    keys = spark.range(4000).withColumnRenamed("id", "k")
    drawn = weighted_assign(keys, "k", share_weights(choices, "country", {"A": 3, "B": 1}, "people"), "share_weight", "code")
    found = Counter(r.code for r in drawn.collect())
    assert sum(found.values()) == 4000 and set(found) == {"1", "2", "3"}
    assert abs(found["3"] / 4000 - 0.25) < 0.03 and abs(found["2"] / 4000 - 0.075) < 0.02

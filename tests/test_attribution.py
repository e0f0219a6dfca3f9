"""Orders credited to sessions, against a comparison of all pairs."""

import datetime as dt
import random

from pyspark.sql import functions as F

from vendra.plans.attribution import channel_attribution, touches

HOUR = 3_600_000_000
DAY = 24 * HOUR


def test_touches_equal_all_pairs(spark):
    rng = random.Random(2)
    edges = [0, 1, HOUR - 1, HOUR, DAY - 1, DAY]
    when = lambda: rng.randrange(80) * DAY + rng.choice([*edges, rng.randrange(DAY)])
    orders = [(i, rng.choice([1, 1, 2]), when()) for i in range(80)]
    sessions = [(u, t, f"s{i}", rng.choice(["a", "b", None])) for i, (u, t) in enumerate((rng.choice([1, 1, 2, 3]), when()) for _ in range(600))]
    sessions += [(u, t - d, f"edge{i}{d}", "a") for i, u, t in orders[:9] for d in (-1, 0, 30 * DAY, 30 * DAY + 1)]
    got = touches(
        spark.createDataFrame(orders, "order long, user_id long, at long"),
        spark.createDataFrame(sessions, "user_id long, at long, session_id string, source string"), 30,
    ).groupBy("order").agg(F.sum("n").alias("n"), F.min("first.session_id"), F.min("first").alias("first"), F.max("last").alias("last")).collect()
    want = {}
    for i, user, at in orders:
        mine = sorted((t, s) for u, t, s, _ in sessions if u == user and at - 30 * DAY <= t <= at)
        if mine:
            want[i] = (len(mine), mine[0], mine[-1])
    assert {r.order: (r.n, tuple(r["first"])[:2], tuple(r["last"])[:2]) for r in got} == want


def test_busy_customers_make_few_rows(spark):
    orders = spark.createDataFrame([(1, 1, 40 * DAY + HOUR // 2)], "order long, user_id long, at long")
    sessions = spark.range(45 * 24 * 4).select(
        F.lit(1).cast("long").alias("user_id"), (F.col("id") * (HOUR // 4)).alias("at"), F.col("id").cast("string").alias("session_id"), F.lit("a").alias("source")
    )
    got = touches(orders, sessions, 30).collect()
    assert sum(r.n for r in got) == 30 * 24 * 4 + 1 and len(got) <= 6


def test_credits_by_hand(spark):
    day = lambda d, h=0: dt.datetime(2024, 5, d, h)
    orders = [
        (1, 7, day(20), False, 90.0), (1, 7, day(20), False, 90.0),
        (2, 8, day(1), False, None), (3, 7, day(20), True, 50.0), (4, None, day(20), False, 50.0), (5, 9, day(2), False, 10.0),
    ]
    fact = spark.createDataFrame(orders, "order_id long, user_id long, order_created_at timestamp, is_cancelled boolean, total_sale_amount double")
    visits = [("a", 7, day(1), "Email"), ("b", 7, day(20), "Organic"), ("c", 7, day(20), "Email"), ("d", 7, day(21), "Late"), ("e", 8, day(1), "Adwords")]
    sessions = spark.createDataFrame(visits, "session_id string, user_id long, started_at timestamp, traffic_source string")
    got = {r.traffic_source: tuple(r)[2:] for r in channel_attribution(fact, sessions).collect()}
    assert got == {"Email": (90.0, 90.0, 60.0, 1), "Organic": (0.0, 0.0, 30.0, 0), "Adwords": (0.0, 0.0, 0.0, 1), None: (10.0, 10.0, 10.0, 1)}

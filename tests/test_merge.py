import datetime as dt

from pyspark.sql import functions as F

from vendra.operators.merge import cascade_status, incremental_append, incremental_merge, latest_per_key, upsert

T = dt.datetime(2024, 1, 1, 12, 0, 0)
S = dt.timedelta(seconds=1)


def test_incremental_merge_takes_only_strictly_newer(spark):
    target = spark.createDataFrame([(1, T, "old"), (2, T - S, "old")], "k bigint, w timestamp, v string")
    source = spark.createDataFrame(
        [(1, T - S, "a"), (2, T, "b"), (3, T + S, "c"), (4, None, "d")], "k bigint, w timestamp, v string"
    )
    got = sorted(tuple(r) for r in incremental_merge(target, source, "k", "w").collect())
    assert got == [(1, T, "old"), (2, T - S, "old"), (3, T + S, "c")]


def test_incremental_merge_first_run_on_missing_or_empty_target(spark):
    source = spark.createDataFrame([(1, T, "a"), (2, None, "b"), (2, None, "b")], "k bigint, w timestamp, v string")
    assert incremental_merge(None, source, "k", "w").count() == 2
    empty = source.limit(0)
    assert incremental_merge(empty, source, "k", "w").count() == 2


def test_incremental_append_never_duplicates(spark):
    rows = spark.createDataFrame([(1, 1, "x"), (1, 1, "y"), (1, 2, "z")], "o bigint, s int, v string")
    first = incremental_append(None, rows, ["o", "s"])
    assert first.count() == 2
    assert incremental_append(first, rows, ["o", "s"]).count() == 0


def test_upsert_incoming_null_wins(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (2, "b2", "y2")], "id bigint, c1 string, c2 string")
    rows = spark.createDataFrame([(2, None, "z"), (3, "c", "w")], "id bigint, c1 string, c2 string")
    got = sorted(tuple(r) for r in upsert(target, rows, ["id"]).collect())
    assert got == [(1, "a", "x"), (2, None, "z"), (3, "c", "w")]
    single = target.where((F.col("id") == 1) | (F.col("c1") == "b"))
    partial = sorted(tuple(r) for r in upsert(single, rows, ["id"], ["c2"]).collect())
    assert partial == [(1, "a", "x"), (2, "b", "z"), (3, "c", "w")]


def test_latest_per_key_null_lowest(spark):
    df = spark.createDataFrame([(1, None, "n"), (1, T, "t"), (2, None, "m")], "k bigint, ts timestamp, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], [F.col("ts")]).collect())
    assert got == [(1, T, "t"), (2, None, "m")]


def test_cascade_is_idempotent(spark):
    orders = spark.createDataFrame(
        [(1, "Shipped", T, T + S, T + S, None, None), (1, "Complete", T, T + 2 * S, T + S, T + 2 * S, None)],
        "order_id bigint, status string, created_at timestamp, updated_at timestamp, shipped_at timestamp, "
        "delivered_at timestamp, returned_at timestamp",
    )
    items = spark.createDataFrame(
        [(10, 1, "Processing", T, T, None, None, None, 5.0), (11, None, "Processing", T, T, None, None, None, 1.0),
         (12, 9, "Shipped", T, T, None, None, None, 2.0)],
        "id bigint, order_id bigint, status string, created_at timestamp, updated_at timestamp, shipped_at timestamp, "
        "delivered_at timestamp, returned_at timestamp, sale_price double",
    )
    once = cascade_status(items, orders)
    twice = cascade_status(once, orders)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    line = {r.id: r for r in once.collect()}
    assert line[10].status == "Complete" and line[10].delivered_at == T + 2 * S
    assert line[11].status == "Processing" and line[12].status == "Shipped"

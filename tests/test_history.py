import datetime as dt

from pyspark.sql import functions as F

from vendra.functions.columns import to_ts
from vendra.operators.history import keys_with_several_open, point_in_time_join, scd2_check, scd2_timestamp

T0, T1, T2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1), dt.datetime(2024, 9, 1)
SCHEMA = "id bigint, city string, price double, updated_at timestamp"


def users(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_timestamp_strategy_two_runs(spark):
    run1 = users(spark, [(1, "A", 1.0, T0), (2, "B", 1.0, T0), (3, "C", 1.0, T0), (None, "X", 1.0, T0)])
    h1 = scd2_timestamp(None, run1, "id", to_ts("2024-07-01"))
    # user 1 moves with a newer stamp, user 2 moves keeping its stamp, user 3 leaves, user 4 is new
    run2 = users(spark, [(1, "A2", 1.0, T1), (2, "B2", 1.0, T0), (4, "D", 1.0, T1), (1, "A2", 1.0, T1)])
    h2 = scd2_timestamp(h1, run2, "id", to_ts("2024-08-01"))
    rows = sorted(h2.select("id", "city", "valid_from", "valid_to").collect(), key=lambda r: (r.id, r.valid_from))
    assert [tuple(r) for r in rows] == [
        (1, "A", T0, T1),
        (1, "A2", T1, None),
        (2, "B", T0, None),
        (3, "C", T0, dt.datetime(2024, 8, 1)),
        (4, "D", T1, None),
    ]
    assert keys_with_several_open(h2, "id").count() == 0
    # re-running the second run changes nothing
    h3 = scd2_timestamp(h2, run2, "id", to_ts("2024-08-01"))
    assert sorted(map(tuple, h3.collect())) == sorted(map(tuple, h2.collect()))


def test_scd_id_is_md5_of_key_and_start(spark):
    h = scd2_timestamp(None, users(spark, [(7, "A", 1.0, T0)]), "id", to_ts("2024-07-01"))
    want = spark.range(1).select(F.md5(F.lit("7|2024-01-01 00:00:00.000000"))).first()[0]
    assert h.first()["scd_id"] == want


def test_check_strategy_null_safe(spark):
    run1 = users(spark, [(1, "A", None, T0), (2, "B", 2.0, T0)])
    h1 = scd2_check(None, run1, "id", ["city", "price"], to_ts("2024-07-01"))
    run2 = users(spark, [(1, "A", None, T1), (2, "B", 3.0, T1)])
    h2 = scd2_check(h1, run2, "id", ["city", "price"], to_ts("2024-08-01"))
    rows = sorted((r.id, r.price, r.valid_from, r.valid_to) for r in h2.collect())
    run1_ts, run2_ts = dt.datetime(2024, 7, 1), dt.datetime(2024, 8, 1)
    assert rows == sorted([(1, None, run1_ts, None), (2, 2.0, run1_ts, run2_ts), (2, 3.0, run2_ts, None)])


def test_versions_never_overlap_and_point_in_time(spark):
    run1 = users(spark, [(1, "A", 1.0, T0)])
    h = scd2_timestamp(scd2_timestamp(None, run1, "id", to_ts("2024-07-01")),
                       users(spark, [(1, "B", 1.0, T1)]), "id", to_ts("2024-08-01"))
    facts = spark.createDataFrame(
        [(10, 1, T0), (11, 1, dt.datetime(2024, 5, 31)), (12, 1, T1), (13, 1, T2), (14, None, T2), (15, 1, None)],
        "fid bigint, uid bigint, ts timestamp",
    )
    j = point_in_time_join(facts, h, "uid", "id", "ts")
    got = sorted((r.fid, r.city) for r in j.select("fid", "city").collect())
    assert got == [(10, "A"), (11, "A"), (12, "B"), (13, "B"), (14, None), (15, None)]

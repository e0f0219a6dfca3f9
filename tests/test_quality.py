import datetime as dt

from vendra.operators.quality import check_accepted_values, check_not_null, check_unique, null_profile, orphan_values
from vendra.plans import checks


def test_generic_checks_fire(spark):
    df = spark.createDataFrame(
        [(1, "Complete", None), (1, "complete", 2.0), (2, "Lost", 1.0), (None, None, 1.0)],
        "id bigint, status string, cost double",
    )
    assert [tuple(r) for r in check_unique(df, "id").collect()] == [(1, 2)]
    assert check_not_null(df, "cost").count() == 1
    bad = sorted(tuple(r) for r in check_accepted_values(df, "status", checks.ORDER_STATUSES).collect())
    assert bad == [("Lost", 1), ("complete", 1)]
    parent = spark.createDataFrame([(1,)], "id bigint")
    assert [tuple(r) for r in orphan_values(df, "id", parent, "id").collect()] == [(2, 1)]


def test_status_transitions_and_item_counts(spark):
    t = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, "Complete", t, t, None, None, 2), (2, "Shipped", t, t - dt.timedelta(hours=1), None, None, 1),
         (3, "complete", t, t, None, None, 0)],
        "order_id bigint, status string, created_at timestamp, shipped_at timestamp, delivered_at timestamp, "
        "returned_at timestamp, num_of_item bigint",
    )
    items = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, 2), (14, 77)], "order_item_id bigint, order_id bigint")
    assert sorted(r.order_id for r in checks.check_status_transitions(orders).collect()) == [1, 2]
    got = sorted(tuple(r) for r in checks.check_item_counts(orders, items).collect())
    assert got == [(2, 1, 2, -1)]


def test_null_profile_counts_only_nulls(spark):
    df = spark.createDataFrame([("", float("nan")), (None, 1.0), ("a", None)], "s string, d double")
    rows = {r.column_name: (r.row_count, r.null_count, r.null_pct) for r in null_profile(spark, {"t": df}).collect()}
    assert rows == {"s": (3, 1, 33.33), "d": (3, 1, 33.33)}
    empty = null_profile(spark, {"e": df.limit(0)}).collect()
    assert all(r.null_pct is None and r.row_count == 0 for r in empty)

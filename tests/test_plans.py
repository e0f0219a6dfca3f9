"""Plan checks: no Python UDFs, no cartesian products, filters reach the scan."""

import contextlib
import io
import os

import pytest

from vendra import queries as q

PLANNED = ["fact_orders", "daily_kpis", "funnel_daily", "cohort_retention", "user_closest_dc", "session_summary",
           "location_weighted_assign", "check_relationships", "traffic_source_revenue"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_udf_or_cartesian_product(spark, data_dir, name):
    df = getattr(q, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = physical_plan(df)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_interval_filter_is_pushed_to_the_scan(spark, data_dir):
    from pyspark.sql import functions as F

    from vendra.sources.tables import read_source

    df = read_source(spark, os.path.join(data_dir, "sf0.001"), "shop_orders").where(
        (F.col("created_at") >= "2024-01-01") & (F.col("created_at") < "2024-02-01")
    ).select("order_id")
    plan = physical_plan(df)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(created_at" in plan


def test_lines_and_events_are_dealt_once(spark, data_dir):
    """Without broadcasts, as with large tables: units, orders and lines by order; events by session."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        root = os.path.join(data_dir, "sf0.001")
        orders, sessions = (physical_plan(f(spark, root)).split("\n\n")[0] for f in (q.fact_orders, q.session_summary))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    # Lines by unit, units by id, lines by order, orders by order.
    assert orders.count("Exchange") == 4
    assert sessions.count("Exchange") == 1


def test_a_busy_customer_is_spread_over_tasks(spark):
    """Sales lines of which most are of one customer and one product, with broadcasts off."""
    from pyspark.sql import functions as F

    from vendra.plans.marts import fact_sales

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        stamps = ("order_item_created_at", "order_item_updated_at", "order_item_shipped_at", "order_item_delivered_at", "order_item_returned_at")
        key = F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id") % 500)
        lines = spark.range(20_000).repartition(8).select(
            F.col("id").alias("order_item_id"), F.col("id").alias("order_id"), key.alias("user_id"), key.alias("product_id"),
            F.col("id").alias("inventory_item_id"), F.lit("Complete").alias("order_item_status"), F.lit(5.0).alias("sale_price"),
            F.lit(2.0).alias("inventory_cost"), F.lit(1).alias("product_distribution_center_id"),
            *[F.current_timestamp().alias(c) for c in (*stamps, "inventory_created_at", "inventory_sold_at")],
        )
        one = lambda key, *others: spark.range(1000).groupBy(F.col("id").alias(key)).agg(*[F.max(F.lit("x")).alias(c) for c in others])
        none = F.lit(None).cast("timestamp").alias("valid_to")
        products = one("product_id", "product_name", "brand", "category", "department", "distribution_center_name").select("*", F.lit(9.0).alias("retail_price"), none)
        users = one("user_id", "customer_status", "traffic_source", "state", "country").select("*", none)
        sales = fact_sales(lines, products, users)
        assert len(sales.where("customer_status = 'x' and product_brand = 'x'").collect()) == 20_000
        sales.collect()
        assert sales._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin(skew=true)") >= 2
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)

"""Hand-computed cases for the marts, built from small rows."""

import datetime as dt

from pyspark.sql import functions as F

from vendra.plans import intermediate, marts, reports

D = dt.datetime
ORDERS = ("order_id bigint, user_id bigint, status string, gender string, created_at timestamp, updated_at timestamp, "
          "returned_at timestamp, shipped_at timestamp, delivered_at timestamp, num_of_item bigint")
ENRICHED = ("order_item_id bigint, order_id bigint, user_id bigint, product_id bigint, inventory_item_id bigint, "
            "order_item_status string, order_item_created_at timestamp, order_item_updated_at timestamp, "
            "order_item_shipped_at timestamp, order_item_delivered_at timestamp, order_item_returned_at timestamp, "
            "sale_price double, inventory_cost double, inventory_created_at timestamp, inventory_sold_at timestamp, "
            "product_distribution_center_id bigint")


def test_fact_orders_hand_case(spark):
    c, s, d = D(2024, 1, 1), D(2024, 1, 1, 1, 30), D(2024, 1, 2)
    orders = spark.createDataFrame(
        [(1, 5, "Complete", "F", c, d, None, s, d, 2), (2, 5, "Processing", "F", c, c, None, None, None, 1)], ORDERS
    )
    items = spark.createDataFrame(
        [(10, 1, 5, 7, 100, "Complete", c, d, s, d, None, 100.0, 60.0, None, None, 1),
         (11, 1, 5, 7, None, "Complete", c, d, s, d, None, 50.0, None, None, None, None)],
        ENRICHED,
    )
    fo = {r.order_id: r for r in marts.fact_orders(orders, items).collect()}
    o = fo[1]
    assert (o.total_sale_amount, o.total_cost_amount, o.total_profit_amount) == (150.0, 60.0, 40.0)
    assert (o.profit_margin_pct, o.avg_item_price, o.total_items) == (26.67, 75.0, 2)
    assert (o.hours_to_ship, o.hours_in_transit, o.hours_to_deliver) == (1.5, 22.5, 24.0)
    empty = fo[2]
    assert empty.total_items is None and empty.total_sale_amount is None and empty.has_returned_items is False


def test_funnel_hand_case(spark):
    ev = spark.createDataFrame(
        [("a", "product"), ("a", "cart"), ("a", "purchase"), ("b", "product"), ("b", "product"), ("c", "cart"),
         ("d", "home")],
        "session_id string, event_type string",
    ).select(F.lit(D(2024, 1, 1)).alias("created_at"), F.lit("Email").alias("traffic_source"),
             F.lit("Chrome").alias("browser"), "session_id", "event_type")
    r = marts.funnel_daily(ev).first()
    assert (r.total_sessions, r.product_count, r.cart_count, r.purchase_count) == (3, 2, 2, 1)
    assert (r.view_to_cart_rate, r.cart_to_purchase_rate, r.overall_conversion_rate) == (100.0, 50.0, 50.0)


def test_cohort_hand_case(spark):
    rows = [(1, "A", D(2024, 1, 5), 100.0, False), (2, "A", D(2024, 3, 5), 50.0, False),
            (3, "B", D(2024, 1, 9), 20.0, False), (4, "C", D(2024, 1, 9), 70.0, True), (5, "C", D(2024, 2, 2), 30.0, False)]
    fo = spark.createDataFrame(rows, "order_id bigint, u string, order_created_at timestamp, total_sale_amount double, "
                                     "is_cancelled boolean").withColumn("user_id", F.hash("u").cast("long"))
    ret = marts.cohort_retention(intermediate.cohort_users(fo), fo)
    got = sorted((str(r.cohort_month), r.period_number, r.retained_users, r.cohort_size, r.total_revenue,
                  r.retention_rate_pct) for r in ret.collect())
    assert got == [("2024-01-01", 0, 2, 2, 120.0, 100.0), ("2024-01-01", 2, 1, 2, 50.0, 50.0),
                   ("2024-02-01", 0, 1, 1, 30.0, 100.0)]


def test_monthly_growth_skips_gap_months(spark):
    fo = spark.createDataFrame(
        [(1, D(2024, 1, 3).date(), 100.0), (2, D(2024, 2, 3).date(), 0.0), (3, D(2024, 4, 3).date(), 50.0)],
        "order_id bigint, order_date date, total_sale_amount double",
    )
    got = [(str(r.sale_month), r.revenue_growth_pct) for r in reports.monthly_sales_growth(fo).collect()]
    assert got == [("2024-04-01", None), ("2024-02-01", -100.0), ("2024-01-01", None)]


def test_stock_status_and_customer_status(spark):
    hist = spark.createDataFrame(
        [(1, 10.0, 20.0, "n", "b", "c", "d", "s", 1), (2, 10.0, 20.0, "n", "b", "c", "d", "s", 1),
         (3, 10.0, 0.0, "n", "b", "c", "d", "s", 99)],
        "id bigint, cost double, retail_price double, name string, brand string, category string, department string, "
        "sku string, distribution_center_id bigint",
    ).select("*", F.lit("x").alias("scd_id"), F.lit(None).cast("timestamp").alias("valid_from"),
             F.lit(None).cast("timestamp").alias("valid_to"))
    units = spark.createDataFrame([(2, None)] * 9 + [(3, None)] * 10, "product_id bigint, sold_at timestamp")
    dc = spark.createDataFrame([(1, "One", 1.0, 2.0)], "distribution_center_id bigint, name string, latitude double, longitude double")
    dp = {r.product_id: r for r in marts.dim_products(hist, intermediate.inventory_availability(units), dc).collect()}
    assert [dp[i].stock_status for i in (1, 2, 3)] == ["Out of Stock", "Low Stock", "In Stock"]
    assert dp[3].profit_margin_pct is None and dp[3].distribution_center_name is None
    assert dp[1].profit_margin_pct == 50.0 and dp[1].distribution_center_name == "One"


def test_nearest_centre_ties_go_to_smaller_id(spark):
    users = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 1.0)], "user_id bigint, latitude double, longitude double")
    dc = spark.createDataFrame(
        [(5, "E", 0.0, 1.0), (3, "W", 0.0, -1.0), (9, "Nowhere", None, None)],
        "distribution_center_id bigint, name string, latitude double, longitude double",
    )
    rows = intermediate.user_closest_dc(users, dc).collect()
    assert [(r.user_id, r.distribution_center_id, r.dc_name) for r in rows] == [(1, 3, "W")]

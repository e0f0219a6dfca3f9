"""Small made-up rows with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from vendra.operators.history import scd2_check, scd2_timestamp
from vendra.plans import analyses, checks, jobs, marts
from vendra.plans.warehouse import PRODUCT_CHECK_COLUMNS, Warehouse
from vendra.sources.schemas import SCHEMAS
from vendra.sources.store import TableStore
from vendra.sources.tables import SourceTables


def stamp(text):
    return dt.datetime.fromisoformat(text) if text else None


def table(spark, name, *rows):
    """Rows of a raw table from dicts; columns left out are NULL."""
    schema = SCHEMAS[name]
    fields = {f.name: f.dataType.typeName() for f in schema.fields}
    values = [tuple(stamp(r.get(c)) if kind.startswith("timestamp") else r.get(c) for c, kind in fields.items()) for r in rows]
    return spark.createDataFrame(values, schema)


class Tables(SourceTables):
    """Raw tables held in memory."""

    def __init__(self, spark, **rows):
        super().__init__(spark, "")
        self.rows = rows

    def table(self, name):
        return table(self.spark, name, *self.rows.get(name, []))


def shop(spark, **more):
    """One centre, two products, two customers and three orders."""
    rows = {
        "distribution_centers": [{"id": 1, "name": "North", "latitude": 10.0, "longitude": 10.0}],
        "products": [
            {"id": 1, "brand": "A", "retail_price": 20.0, "cost": 5.0, "distribution_center_id": 1, "name": "hat", "category": "hats"},
            {"id": 2, "brand": "B", "retail_price": 10.0, "cost": 6.0, "distribution_center_id": 1, "name": "sock", "category": "socks"},
        ],
        "shop_users": [
            {"id": 1, "latitude": 11.0, "longitude": 10.0, "country": "X", "traffic_source": "Search", "updated_at": "2024-01-01"},
            {"id": 2, "country": "Y", "updated_at": "2024-01-01"},
        ],
        "shop_orders": [
            {"order_id": 1, "user_id": 1, "status": "Complete", "num_of_item": 2, "created_at": "2024-03-01 00:00:00", "updated_at": "2024-03-04", "shipped_at": "2024-03-02", "delivered_at": "2024-03-03 12:00:00"},
            {"order_id": 2, "user_id": 1, "status": "Lost", "num_of_item": 1, "created_at": "2024-03-01 10:00:00", "updated_at": "2024-03-02"},
        ],
        "order_items": [
            {"id": 1, "order_id": 1, "user_id": 1, "product_id": 1, "inventory_item_id": 1, "status": "Complete", "created_at": "2024-03-01", "updated_at": "2024-03-04", "sale_price": 15.0},
            {"id": 2, "order_id": 1, "user_id": 1, "product_id": 2, "inventory_item_id": 2, "status": "Complete", "created_at": "2024-03-01", "updated_at": "2024-03-04", "sale_price": 10.0},
            {"id": 3, "order_id": 2, "user_id": 1, "product_id": 1, "status": "Lost", "created_at": "2024-03-01", "updated_at": "2024-03-02", "sale_price": 8.0},
        ],
        "inventory_items": [
            {"id": 1, "product_id": 1, "cost": 5.0, "created_at": "2024-02-10", "sold_at": "2024-03-01", "product_distribution_center_id": 1},
            {"id": 2, "product_id": 2, "cost": 6.0, "created_at": "2024-03-01", "sold_at": "2024-03-01", "product_distribution_center_id": 1},
            {"id": 3, "product_id": 1, "cost": 5.0, "created_at": "2024-03-22", "product_distribution_center_id": 1},
        ],
    }
    return Tables(spark, **{**rows, **more})


def test_sales_fact_and_marts_of_a_small_shop(spark):
    w = Warehouse(shop(spark), run_ts="2024-04-01")
    sales = {r.order_item_id: r for r in w.fact_sales.collect()}
    assert (sales[1].gross_profit, sales[1].gross_margin_pct, sales[1].discount_amount, sales[1].discount_pct) == (10.0, 66.67, -5.0, 25.0)
    assert (sales[1].product_brand, sales[1].customer_country, sales[1].distribution_center_name) == ("A", "X", "North")
    assert sales[3].cost_of_goods_sold is None and sales[3].gross_profit is None and not sales[3].is_completed
    users = {r.user_id: r for r in w.dim_users.collect()}
    assert users[2].customer_status == "Never Purchased" and users[1].customer_status != "Never Purchased"
    performance = {r.product_id: r for r in w.product_performance.collect()}
    assert set(performance) == {1, 2}
    assert [(r.brand if "brand" in r else r[0]) for r in w.top_brands().collect()] == ["A", "B"]


def test_revenue_check_fires_when_a_join_multiplies_lines(spark):
    src = shop(spark)
    once = Warehouse(src, run_ts="2024-04-01")
    assert once.check_revenue_consistency().count() == 0
    versions = scd2_check(None, src.products, "id", PRODUCT_CHECK_COLUMNS, F.lit("2024-04-01").cast("timestamp"))
    users = scd2_timestamp(None, src.users, "id", F.lit("2024-04-01").cast("timestamp"))
    twice = Warehouse(src, users, versions.union(versions.where("id = 1")))
    got = {r.order_id: r.revenue_diff for r in twice.check_revenue_consistency().collect()}
    assert got == {1: 15.0, 2: 8.0}
    failing, _ = twice.quality_tests()["check_revenue_consistency"]
    assert failing.count() == 2
    assert checks.check_one_current_record(twice.dim_users, twice.dim_products).count() == 1


def test_stock_turnover(spark):
    w = Warehouse(shop(spark))
    got = {(r.product_id, str(r.month)): (r.units_sold, round(r.avg_units_in_stock * 31, 6), r.turnover) for r in analyses.stock_turnover(w.stg_inventory_items, w.stg_order_items, last="2024-04-30").collect()}
    # Product 1: 20 days of February, 10 days of March, all of April; product 2 sold on the day it came.
    assert got == {
        (1, "2024-02-01"): (0, round(20 / 29 * 31, 6), 0.0),
        (1, "2024-03-01"): (2, 10.0, 2 / (10 / 31)),
        (1, "2024-04-01"): (0, 31.0, 0.0),
        (2, "2024-03-01"): (1, 0.0, None),
    }


def test_session_funnel_counts_stages_in_order(spark):
    steps = {
        "whole": ["product", "home", "cart", "purchase"],
        "cart first": ["cart", "product", "purchase"],
        "late view": ["cart", "product", "cart"],
        "no view": ["cart", "purchase"],
        "none": ["home"],
    }
    rows = [(s, kind, k + 1) for s, kinds in steps.items() for k, kind in enumerate(kinds)] + [("unknown", "product", None), ("unknown", "cart", 2)]
    events = spark.createDataFrame([*rows, rows[0]], "session_id string, event_type string, sequence_number int")
    sessions = events.select("session_id").distinct().select("session_id", F.lit("2024-01-01 10:00:00").cast("timestamp").alias("started_at"), F.lit("Email").alias("traffic_source"), F.lit(None).cast("string").alias("browser"))
    (row,) = analyses.session_funnel_ordered(events, sessions).collect()
    assert (row.total_sessions, row.product_count, row.cart_count, row.purchase_count) == (5, 4, 2, 1)
    assert (row.view_to_cart_rate, row.cart_to_purchase_rate, row.overall_conversion_rate) == (50.0, 50.0, 25.0)


def test_calendar_and_daily_report(spark):
    days = {str(r.date_day): r for r in marts.dim_date(spark, "2024-02-28", "2024-03-04").collect()}
    assert list(days) == ["2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02", "2024-03-03"]
    sunday = days["2024-03-03"]
    assert (sunday.day_of_week, sunday.day_name, sunday.is_weekend, sunday.year_quarter, sunday.day_of_year) == (1, "Sunday", True, "2024-Q1", 63)
    w = Warehouse(shop(spark), calendar=("2024-02-28", "2024-03-04"))
    report = analyses.dim_date_report(w.dim_date, w.daily_kpis).collect()
    assert [(str(r.date_day), r.total_orders, r.total_revenue, r.avg_order_value) for r in report[1:3]] == [("2024-02-29", 0, 0.0, None), ("2024-03-01", 2, 33.0, 16.5)]


def test_products_bought_together(spark):
    (row,) = analyses.products_bought_together(Warehouse(shop(spark)).stg_order_items).collect()
    assert tuple(row) == (1, 2, 1, 2, 1, 0.5, 1.0, 1.0)


def test_quarantine_names_every_broken_rule(spark, scratch):
    orders = [
        {"order_id": 1, "status": "Processing", "num_of_item": 0, "created_at": "2024-01-01"},
        {"order_id": 2, "status": "Lost", "num_of_item": 1, "created_at": "2099-01-01"},
        {"order_id": 3, "status": "Complete", "num_of_item": 0, "created_at": "2024-01-01"},
        {"order_id": 3, "status": "Returned", "num_of_item": 0},
    ]
    store = TableStore(spark, scratch)
    judged = jobs.quarantine_orders(store, table(spark, "shop_orders", *orders, orders[0]), table(spark, "order_items"))
    got = {(r.order_id, r.status): r.broken_rules for r in judged.collect()}
    assert got == {
        (1, "Processing"): "",
        (2, "Lost"): "accepted_values,future_date,item_count",
        (3, "Complete"): "unique,not_null,status_transition",
        (3, "Returned"): "unique,not_null,status_transition",
    }
    assert store.read("orders_accepted").count() == 1 and store.read("orders_quarantined").count() == 3


def test_late_orders_join_the_fact_within_the_lookback(spark, scratch):
    order = lambda i, at, status="Shipped": {"order_id": i, "status": status, "created_at": "2024-01-01", "updated_at": at}
    lines = Warehouse(shop(spark)).order_items_enriched
    store = TableStore(spark, scratch)
    first = table(spark, "shop_orders", order(1, "2024-03-01"), order(2, "2024-02-20"))
    jobs.apply_order_changes(store, first, lines)
    later = table(spark, "shop_orders", order(1, "2024-03-05", "Complete"), order(2, "2024-02-20"), order(3, "2024-02-10"), order(4, "2024-01-10"))
    for _ in range(2):
        fact = {r.order_id: (r.order_status, r.total_items) for r in jobs.apply_order_changes(store, later, lines).collect()}
        assert fact == {1: ("Complete", 2), 2: ("Shipped", 1), 3: ("Shipped", None)}
    assert store.read("shop_orders").count() == 3

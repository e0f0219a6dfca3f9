"""The warehouse's data tests: generic rules on staging and six singular checks.

Generic rules (unique keys, not-null, accepted values, relationships) are
declared as data below and evaluated with one scan per staging model. Every
check returns the failing rows; :func:`run_quality_tests` stores each test's
failures as its own table and reports the counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.functions.columns import to_ts
from vendra.operators.quality import check_accepted_values, check_relationships, check_unique, orphan_values

# Staging model -> its key column.
STAGING_KEYS = {
    "stg_users": "user_id",
    "stg_distribution_centers": "distribution_center_id",
    "stg_products": "product_id",
    "stg_inventory_items": "inventory_item_id",
    "stg_events": "event_id",
    "stg_order_items": "order_item_id",
    "stg_orders": "order_id",
}


def _not_null_rules() -> list[tuple[str, str, Column | None]]:
    """(model, column, condition) for the nineteen not-null rules; the condition limits the rows tested."""
    status = F.col("status")
    return [
        *[(model, key, None) for model, key in STAGING_KEYS.items()],
        ("stg_products", "cost", None),
        ("stg_inventory_items", "product_id", None),
        ("stg_events", "sequence_number", None),
        ("stg_events", "session_id", None),
        ("stg_order_items", "order_id", None),
        ("stg_order_items", "user_id", None),
        ("stg_order_items", "product_id", None),
        ("stg_orders", "created_at", None),
        ("stg_orders", "num_of_item", None),
        ("stg_orders", "returned_at", status == "Returned"),
        ("stg_orders", "shipped_at", F.col("delivered_at").isNotNull() | (status == "Shipped")),
        ("stg_orders", "delivered_at", F.col("returned_at").isNotNull() | (status == "Complete")),
    ]


# Accepted values: (model, column, allowed values). Comparison is exact.
ORDER_STATUSES = ("Processing", "Cancelled", "Shipped", "Complete", "Returned")
EVENT_TRAFFIC_SOURCES = ("Adwords", "Organic", "Facebook", "Email", "YouTube")
EVENT_TYPES = ("cancel", "cart", "department", "home", "purchase", "product")
ACCEPTED_VALUES = (
    ("stg_orders", "status", ORDER_STATUSES),
    ("stg_events", "traffic_source", EVENT_TRAFFIC_SOURCES),
    ("stg_events", "event_type", EVENT_TYPES),
)

# Relationships: (child model, child column, parent model, parent column).
RELATIONSHIPS = (
    ("stg_order_items", "order_id", "stg_orders", "order_id"),
    ("stg_order_items", "product_id", "stg_products", "product_id"),
)


def check_unique_keys(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Key values found in more than one row of any staging model."""
    parts = [
        check_unique(staged[model], key).select(
            F.lit(model).alias("model"), F.lit(key).alias("column_name"),
            F.col("value").cast("long").alias("key_value"), "occurrences",
        )
        for model, key in STAGING_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def not_null_violations(staged: Mapping[str, DataFrame]) -> DataFrame:
    """``model, column_name, record_id`` for every row breaking a not-null rule.

    Each model is scanned once: its rules become an array of flags that is
    exploded and filtered, instead of one scan per rule.
    """
    by_model: dict[str, list[tuple[str, Column | None]]] = {}
    for model, col, cond in _not_null_rules():
        by_model.setdefault(model, []).append((col, cond))
    parts = []
    for model, rules in by_model.items():
        df = staged[model]
        flags = F.array(
            *[
                F.struct(
                    F.lit(col).alias("column_name"),
                    (F.col(col).isNull() & (F.coalesce(cond, F.lit(False)) if cond is not None else F.lit(True))).alias("bad"),
                )
                for col, cond in rules
            ]
        )
        parts.append(
            df.select(F.col(STAGING_KEYS[model]).cast("long").alias("record_id"), F.explode(flags).alias("_r"))
            .where(F.col("_r.bad"))
            .select(F.lit(model).alias("model"), F.col("_r.column_name").alias("column_name"), "record_id")
        )
    return reduce(DataFrame.unionByName, parts)


def check_not_null(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of the nineteen not-null rules, counted per rule and record id."""
    return not_null_violations(staged).groupBy("model", "column_name", "record_id").agg(
        F.count(F.lit(1)).alias("violations")
    )


def check_accepted(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the accepted lists, with their row counts."""
    parts = [
        check_accepted_values(staged[model], col, values).select(
            F.lit(model).alias("model"), F.lit(col).alias("column_name"),
            F.col("value").cast("string").alias("value"), "n_records",
        )
        for model, col, values in ACCEPTED_VALUES
    ]
    return reduce(DataFrame.unionByName, parts)


def check_relations(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Order-line foreign keys with no parent, with their row counts."""
    parts = [
        orphan_values(staged[child], col, staged[parent], field).select(
            F.lit(col).alias("column_name"), F.col("value").cast("long").alias("value"), "n_records"
        )
        for child, col, parent, field in RELATIONSHIPS
    ]
    return reduce(DataFrame.unionByName, parts)


def check_future_dates(
    orders: DataFrame, items: DataFrame, users: DataFrame, run_ts: str | Column = "2026-01-10 00:00:00"
) -> DataFrame:
    """Orders, lines and users created strictly after ``run_ts``."""
    now = to_ts(run_ts) if isinstance(run_ts, str) else run_ts

    def late(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.where(F.col("created_at") > now).select(
            F.lit(name).alias("source_table"), F.col(key).alias("record_id"), F.col("created_at").alias("timestamp_value")
        )

    return late(orders, "orders", "order_id").unionByName(late(items, "order_items", "order_item_id")).unionByName(
        late(users, "users", "user_id")
    )


def check_item_counts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose declared item count differs from their number of lines."""
    counts = items.groupBy(F.col("order_id").alias("_oid")).agg(F.count(F.lit(1)).alias("_n"))
    j = orders.where(F.col("num_of_item").isNotNull()).join(counts, F.col("order_id") == F.col("_oid"), "left")
    actual = F.coalesce(F.col("_n"), F.lit(0).cast("long"))
    return j.where(F.col("num_of_item") != actual).select(
        "order_id",
        F.col("num_of_item").cast("long").alias("declared_item_count"),
        actual.alias("actual_item_count"),
        (F.col("num_of_item") - actual).cast("long").alias("discrepancy"),
    )


def check_negative_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Negative sale prices, product costs and retail prices (zero and NULL pass)."""

    def neg(df: DataFrame, name: str, key: str, col: str) -> DataFrame:
        return df.where(F.col(col) < 0).select(
            F.lit(name).alias("source_table"), F.col(key).alias("record_id"), F.col(col).alias("price_value")
        )

    return (
        neg(items, "order_items", "order_item_id", "sale_price")
        .unionByName(neg(products, "products", "product_id", "cost"))
        .unionByName(neg(products, "products", "product_id", "retail_price"))
    )


def check_revenue_consistency(sales: DataFrame, orders_fact: DataFrame, tol: float = 0.01) -> DataFrame:
    """Orders whose line revenue in the sales fact differs from the order fact by more than ``tol``."""
    s = sales.groupBy(F.col("order_id").alias("_oid")).agg(F.sum("sale_price").alias("sales_total_revenue"))
    j = orders_fact.join(s, orders_fact["order_id"] == s["_oid"], "inner")
    diff = F.abs(F.col("sales_total_revenue") - F.col("total_sale_amount"))
    return j.where(diff > tol).select("order_id", "sales_total_revenue", "total_sale_amount", diff.alias("revenue_diff"))


def check_one_current_record(users: DataFrame, products: DataFrame) -> DataFrame:
    """Dimension keys with more than one current version."""

    def several(df: DataFrame, name: str, key: str) -> DataFrame:
        return (
            df.where(F.col("is_current"))
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("current_record_count"))
            .where(F.col("current_record_count") != 1)
            .select(F.lit(name).alias("dimension_table"), F.col(key).cast("string").alias("entity_id"), "current_record_count")
        )

    return several(users, "dim_users", "user_id").unionByName(several(products, "dim_products", "product_id"))


def check_status_transitions(orders: DataFrame) -> DataFrame:
    """Orders whose milestones are out of order or missing for their status."""
    c, s, d, r = (F.col(x) for x in ("created_at", "shipped_at", "delivered_at", "returned_at"))
    status = F.col("status")
    bad = (
        (s < c) | (d < s) | (r < d)
        | ((status == "Complete") & d.isNull())
        | ((status == "Returned") & r.isNull())
    )
    return orders.where(F.coalesce(bad, F.lit(False))).select(
        "order_id", "status", "created_at", "shipped_at", "delivered_at", "returned_at"
    )


# ---------------------------------------------------------------- test run


def quality_tests(
    staged: Mapping[str, DataFrame],
    sales: DataFrame,
    orders_fact: DataFrame,
    dim_users_df: DataFrame,
    dim_products_df: DataFrame,
    run_ts: str | Column = "2026-01-10 00:00:00",
) -> dict[str, tuple[DataFrame, str]]:
    """All 37 tests: name -> (failing rows, how failures are counted: 'rows' or 'sum:<col>')."""
    tests: dict[str, tuple[DataFrame, str]] = {}
    for model, key in STAGING_KEYS.items():
        tests[f"unique_{model}_{key}"] = (check_unique(staged[model], key), "rows")
    for model, col, cond in _not_null_rules():
        df = staged[model]
        bad = F.col(col).isNull() if cond is None else (F.col(col).isNull() & F.coalesce(cond, F.lit(False)))
        tests[f"not_null_{model}_{col}"] = (df.where(bad), "rows")
    for model, col, values in ACCEPTED_VALUES:
        tests[f"accepted_values_{model}_{col}"] = (check_accepted_values(staged[model], col, values), "rows")
    for child, col, parent, field in RELATIONSHIPS:
        tests[f"relationships_{child}_{col}"] = (check_relationships(staged[child], col, staged[parent], field), "rows")
    tests["check_future_dates"] = (
        check_future_dates(staged["stg_orders"], staged["stg_order_items"], staged["stg_users"], run_ts), "rows"
    )
    tests["check_item_counts"] = (check_item_counts(staged["stg_orders"], staged["stg_order_items"]), "rows")
    tests["check_negative_prices"] = (check_negative_prices(staged["stg_order_items"], staged["stg_products"]), "rows")
    tests["check_revenue_consistency"] = (check_revenue_consistency(sales, orders_fact), "rows")
    tests["check_one_current_record"] = (check_one_current_record(dim_users_df, dim_products_df), "rows")
    tests["check_status_transitions"] = (check_status_transitions(staged["stg_orders"]), "rows")
    return tests


def run_quality_tests(
    spark: SparkSession,
    tests: Mapping[str, tuple[DataFrame, str]],
    store,
    parallelism: int = 8,
) -> DataFrame:
    """Store each test's failing rows as its own table (replacing the last run) and count them.

    Tests are independent Spark jobs, so they are submitted from a small
    thread pool and run concurrently on the cluster. Counts are read back
    from the stored tables, so each test's rows are computed once.
    """

    def run(name: str) -> tuple[str, int]:
        df, _ = tests[name]
        store.overwrite(f"test_results/{name}", df)
        return name, store.read(f"test_results/{name}").count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, list(tests)))
    rows = [(name, int(n), n == 0) for name, n in results]
    return spark.createDataFrame(rows, "test_name string, failures bigint, passed boolean")

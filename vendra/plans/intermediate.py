"""Intermediate models between staging and the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendra.functions.columns import month_start
from vendra.operators.nearest import nearest_sites


def order_items_enriched(items: DataFrame, units: DataFrame) -> DataFrame:
    """Order lines with their stock unit's cost, dates and the product's centre.

    A left join on ``inventory_item_id``; stock units are unique by id, so the
    join never multiplies lines. The order header is not joined: it would add
    no column. Lines without a unit match nothing; their own id spreads them
    over all tasks, where they would otherwise meet in one.
    """
    spread = lambda key, row: F.when(key.isNull(), F.xxhash64(row)).otherwise(F.lit(0))
    u = units.select(
        F.col("inventory_item_id").alias("_unit_id"),
        F.col("cost").alias("inventory_cost"),
        F.col("created_at").alias("inventory_created_at"),
        F.col("sold_at").alias("inventory_sold_at"),
        "product_distribution_center_id",
    )
    same_unit = items["inventory_item_id"] == u["_unit_id"]
    same_spread = spread(items["inventory_item_id"], items["order_item_id"]) == spread(u["_unit_id"], u["_unit_id"])
    joined = items.join(u, same_unit & same_spread, "left")
    return joined.select(
        "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id",
        F.col("status").alias("order_item_status"),
        F.col("created_at").alias("order_item_created_at"),
        F.col("updated_at").alias("order_item_updated_at"),
        F.col("shipped_at").alias("order_item_shipped_at"),
        F.col("delivered_at").alias("order_item_delivered_at"),
        F.col("returned_at").alias("order_item_returned_at"),
        "sale_price", "inventory_cost", "inventory_created_at", "inventory_sold_at",
        "product_distribution_center_id",
    )


# Order milestones in lifecycle order: (name, timestamp column, sequence number).
MILESTONES = (
    ("created", "created_at", 1),
    ("shipped", "shipped_at", 2),
    ("delivered", "delivered_at", 3),
    ("returned", "returned_at", 4),
)


def order_lifecycle(orders: DataFrame) -> DataFrame:
    """One row per order and reached milestone, unpivoted in a single scan."""
    steps = F.array(
        *[
            F.struct(F.lit(name).alias("status"), F.col(col).alias("status_at"), F.lit(seq).alias("event_seq"))
            for name, col, seq in MILESTONES
        ]
    )
    return (
        orders.select("order_id", F.col("status").alias("status_order"), F.explode(steps).alias("_m"))
        .where(F.col("_m.status_at").isNotNull())
        .select("order_id", "status_order", "_m.status", "_m.status_at", F.col("_m.event_seq").cast("int").alias("event_seq"))
    )


def inventory_availability(units: DataFrame) -> DataFrame:
    """Per product (NULL included): units still in stock and units sold."""
    return units.groupBy("product_id").agg(
        F.count_if(F.col("sold_at").isNull()).alias("available_quantity"),
        F.count_if(F.col("sold_at").isNotNull()).alias("sold_quantity"),
    )


def user_order_stats(orders: DataFrame) -> DataFrame:
    """Lifetime order totals per user (NULL user included), every status counted.

    Orders are first reduced per (user, order), so the distinct order count is
    a plain count in the second step and a heavy buyer is pre-aggregated
    before the shuffle by user.
    """
    per_order = orders.groupBy("user_id", "order_id").agg(
        F.sum("num_of_item").alias("_items"),
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
    )
    return per_order.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_items").cast("long").alias("total_items"),
        F.min("_first").alias("first_order_at"),
        F.max("_last").alias("last_order_at"),
    )


def user_closest_dc(users: DataFrame, centers: DataFrame) -> DataFrame:
    """The nearest distribution centre of every located user row.

    Centres without coordinates are ignored; equal distances go to the smaller
    centre id (see :mod:`vendra.operators.nearest`).
    """
    located = users.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    best = nearest_sites(located.select("user_id", "latitude", "longitude"), centers, "distribution_center_id", carry=["name"])
    return best.where(F.col("nearest").isNotNull()).select(
        "user_id",
        F.col("nearest.id").alias("distribution_center_id"),
        F.col("nearest.name").alias("dc_name"),
        F.col("nearest.distance").alias("distance_in_kms"),
    )


def cohort_users(fact_orders: DataFrame) -> DataFrame:
    """Each buyer's month of first non-cancelled order (NULL user included)."""
    first = (
        fact_orders.where(~F.col("is_cancelled"))
        .groupBy("user_id")
        .agg(F.min("order_created_at").alias("first_order_at"))
    )
    month = month_start("first_order_at")
    return first.select(
        "user_id",
        "first_order_at",
        month.alias("cohort_month"),
        F.date_format(month, "yyyy-MM").alias("cohort_label"),
        F.year(month).cast("long").alias("cohort_year"),
        F.month(month).cast("long").alias("cohort_month_num"),
    )

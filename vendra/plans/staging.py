"""Staging models: one cleaned view per raw table.

Each model renames the key, types its timestamps with a safe cast (text that
does not read as a timestamp becomes NULL) and drops rows without a key.
Nothing is trimmed, re-cased or de-duplicated here; the checks report those
defects instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ts(name: str) -> Column:
    return F.col(name).try_cast("timestamp").alias(name)


def stg_users(users: DataFrame) -> DataFrame:
    return users.where(F.col("id").isNotNull()).select(
        F.col("id").alias("user_id"),
        "first_name", "last_name", "email", "gender",
        F.col("age").cast("long").alias("age"),
        "state", "street_address", "postal_code", "city", "country",
        "latitude", "longitude", "traffic_source",
        _ts("created_at"), _ts("updated_at"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"),
        "cost", "category", "name", "brand", "retail_price", "department", "sku",
        "distribution_center_id",
    )


def stg_distribution_centers(centers: DataFrame) -> DataFrame:
    return centers.where(F.col("id").isNotNull()).select(
        F.col("id").alias("distribution_center_id"), "name", "latitude", "longitude"
    )


def stg_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_id").isNotNull()).select(
        "order_id", "user_id", "status", "gender",
        _ts("created_at"), _ts("updated_at"), _ts("returned_at"),
        _ts("shipped_at"), _ts("delivered_at"),
        F.col("num_of_item").cast("long").alias("num_of_item"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    return items.where(F.col("id").isNotNull()).select(
        F.col("id").alias("order_item_id"),
        "order_id", "user_id", "product_id", "inventory_item_id", "status",
        _ts("created_at"), _ts("updated_at"), _ts("shipped_at"),
        _ts("delivered_at"), _ts("returned_at"),
        "sale_price",
    )


def stg_inventory_items(units: DataFrame) -> DataFrame:
    return units.where(F.col("id").isNotNull()).select(
        F.col("id").alias("inventory_item_id"),
        "product_id", _ts("created_at"), _ts("sold_at"), "cost",
        "product_category", "product_name", "product_brand", "product_retail_price",
        "product_department", "product_sku", "product_distribution_center_id",
    )


def stg_events(events: DataFrame) -> DataFrame:
    return events.where(F.col("id").isNotNull()).select(
        F.col("id").alias("event_id"),
        "user_id",
        F.col("sequence_number").cast("long").alias("sequence_number"),
        "session_id", _ts("created_at"), "ip_address", "city", "state",
        "postal_code", "browser", "traffic_source", "uri", "event_type",
    )

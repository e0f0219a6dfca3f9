"""Declared schemas of the raw shop tables.

Every raw table is read with one of these schemas instead of relying on
inference, so that a numeric-looking postal code keeps its leading zeros and
every load of a table has the same types. Timestamps are plain ``timestamp``
values read as UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DISTRIBUTION_CENTERS = _schema(("id", _L), ("name", _S), ("latitude", _D), ("longitude", _D))

POSTAL_AREAS = _schema(
    ("postal_code", _S), ("city", _S), ("state", _S), ("country", _S),
    ("latitude", _D), ("longitude", _D), ("population", _L),
)

PRODUCTS = _schema(
    ("id", _L), ("cost", _D), ("category", _S), ("name", _S), ("brand", _S),
    ("retail_price", _D), ("department", _S), ("sku", _S),
    ("distribution_center_id", _L), ("updated_at", _TS),
)

USERS = _schema(
    ("id", _L), ("first_name", _S), ("last_name", _S), ("email", _S), ("age", _I),
    ("gender", _S), ("state", _S), ("street_address", _S), ("postal_code", _S),
    ("city", _S), ("country", _S), ("latitude", _D), ("longitude", _D),
    ("traffic_source", _S), ("created_at", _TS), ("updated_at", _TS),
)

ORDERS = _schema(
    ("order_id", _L), ("user_id", _L), ("status", _S), ("gender", _S),
    ("created_at", _TS), ("updated_at", _TS), ("returned_at", _TS),
    ("shipped_at", _TS), ("delivered_at", _TS), ("num_of_item", _I),
)

ORDER_UPDATES = T.StructType([T.StructField("change_id", _L, True), *ORDERS.fields])

ORDER_ITEMS = _schema(
    ("id", _L), ("order_id", _L), ("user_id", _L), ("product_id", _L),
    ("inventory_item_id", _L), ("status", _S), ("created_at", _TS),
    ("updated_at", _TS), ("shipped_at", _TS), ("delivered_at", _TS),
    ("returned_at", _TS), ("sale_price", _D),
)

INVENTORY_ITEMS = _schema(
    ("id", _L), ("product_id", _L), ("created_at", _TS), ("sold_at", _TS),
    ("cost", _D), ("product_category", _S), ("product_name", _S),
    ("product_brand", _S), ("product_retail_price", _D),
    ("product_department", _S), ("product_sku", _S),
    ("product_distribution_center_id", _L),
)

WEB_EVENTS = _schema(
    ("id", _L), ("user_id", _L), ("sequence_number", _I), ("session_id", _S),
    ("created_at", _TS), ("ip_address", _S), ("city", _S), ("state", _S),
    ("postal_code", _S), ("browser", _S), ("traffic_source", _S), ("uri", _S),
    ("event_type", _S),
)

# Source table name -> declared schema. The seven tables the loads copy come
# first; the change sets and the location weights follow.
SCHEMAS: dict[str, T.StructType] = {
    "distribution_centers": DISTRIBUTION_CENTERS,
    "products": PRODUCTS,
    "shop_users": USERS,
    "shop_orders": ORDERS,
    "inventory_items": INVENTORY_ITEMS,
    "order_items": ORDER_ITEMS,
    "web_events": WEB_EVENTS,
    "product_updates": PRODUCTS,
    "user_updates": USERS,
    "order_updates": ORDER_UPDATES,
    "postal_areas": POSTAL_AREAS,
}

# The seven tables that the raw loads copy, in load order.
LOAD_TABLES = (
    "distribution_centers",
    "products",
    "shop_users",
    "shop_orders",
    "inventory_items",
    "order_items",
    "web_events",
)

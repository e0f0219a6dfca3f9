"""Reading the raw shop tables from a folder of Parquet files.

A source folder holds one ``<table>.parquet`` per table. Each table is read
with its declared schema (columns bound by name), so Parquet pushes filters
and prunes columns at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendra.sources.schemas import SCHEMAS


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: source stamps carry no zone and mean UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type.

    Missing columns become typed NULLs, so a table that lacks ``updated_at``
    still fits its schema.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    use_utc(spark)
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


class SourceTables:
    """Lazily read raw shop tables from one folder; each table is read once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.root, name)

    @cached_property
    def distribution_centers(self) -> DataFrame:
        return self.table("distribution_centers")

    @cached_property
    def postal_areas(self) -> DataFrame:
        return self.table("postal_areas")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def product_updates(self) -> DataFrame:
        return self.table("product_updates")

    @cached_property
    def users(self) -> DataFrame:
        return self.table("shop_users")

    @cached_property
    def user_updates(self) -> DataFrame:
        return self.table("user_updates")

    @cached_property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @cached_property
    def order_updates(self) -> DataFrame:
        return self.table("order_updates")

    @cached_property
    def order_items(self) -> DataFrame:
        return self.table("order_items")

    @cached_property
    def inventory_items(self) -> DataFrame:
        return self.table("inventory_items")

    @cached_property
    def events(self) -> DataFrame:
        return self.table("web_events")

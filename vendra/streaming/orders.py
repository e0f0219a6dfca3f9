"""The order change feed applied as a stream to the orders table.

Every feed row is a full new version of an order. Versions compare by
``updated_at`` (NULL lowest), then origin (a feed row beats a table row),
then ``change_id``; the stored table keeps these ranking columns next to the
order columns. Each micro-batch keeps its winner per order and merges it
with the stored table by the same ranking, which is a ``max`` and therefore
idempotent: a replayed batch changes nothing.

The stored table is split into hash buckets of the order id, one published
part per bucket. A batch reads and rewrites only the buckets its orders fall
in, so its cost follows the batch, not the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendra.operators.merge import latest_per_key
from vendra.sources.store import TableStore

RANK_COLUMNS = ("_origin", "_change_id")

# Hash buckets of the stored orders table.
ORDER_BUCKETS = 16


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")


def ranked(df: DataFrame, origin: int, change_id: str | None) -> DataFrame:
    """Order rows with their ranking columns (origin 0 = table row, 1 = feed row)."""
    change = F.col(change_id) if change_id else F.lit(None).cast("long")
    return df.withColumn("_origin", F.lit(origin)).withColumn("_change_id", change.cast("long"))


def _winners(df: DataFrame) -> DataFrame:
    return latest_per_key(
        df.where(F.col("order_id").isNotNull()),
        ["order_id"],
        [F.col("updated_at"), F.col("_origin"), F.col("_change_id")],
    )


def _publish(store: TableStore, table: str, rows: DataFrame, buckets: int, touched: list[int] | None) -> None:
    rows = rows.withColumn("_bucket", _bucket(buckets))
    if touched is None:
        touched = [r["_bucket"] for r in rows.select("_bucket").distinct().collect()]
    if touched:
        store.replace_partitions(table, rows, "_bucket", [str(b) for b in touched])


def start_orders_table(store: TableStore, table: str, orders: DataFrame, buckets: int = ORDER_BUCKETS) -> None:
    """Publish the initial orders table (one winning row per order), split into hash buckets."""
    winners = _winners(ranked(orders, 0, None))
    store.create(table, winners.schema)
    _publish(store, table, winners, buckets, None)


def stream_upsert_orders(
    spark: SparkSession,
    feed_source: str,
    feed_schema: T.StructType,
    store: TableStore,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    buckets: int = ORDER_BUCKETS,
) -> None:
    """Apply the arrived change files to the stored orders table, then stop.

    ``buckets`` must match the count the table was started with.
    """
    order_cols = [f.name for f in feed_schema.fields if f.name != "change_id"]
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(feed_source)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = _winners(ranked(batch, 1, "change_id").select(*order_cols, *RANK_COLUMNS))
        # the touched bucket numbers: at most ``buckets`` small integers
        touched = [r["_b"] for r in incoming.select(_bucket(buckets).alias("_b")).distinct().collect()]
        if not touched:
            return
        current = store.rows_of_tags(table, [str(b) for b in touched])
        _publish(store, table, _winners(current.unionByName(incoming)), buckets, touched)

    query = (
        feed.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def orders_table(store: TableStore, table: str) -> DataFrame:
    """The stored orders table without its ranking columns."""
    return store.read(table).drop(*RANK_COLUMNS)

"""Carts left without a purchase, kept up to date from the clickstream.

Spark's streaming state holds the cart and product events of every session,
so a repeated delivery changes nothing and a late one is put in its place. What
a batch changes is applied to two stored tables, split by month:

* ``purchases``: who bought when;
* ``abandoned_carts``: carts that no purchase followed in time. A purchase that
  arrives late withdraws its carts, and a cart that moves leaves its old place.

A batch reads and rewrites only the months that its carts and purchases touch.
Both steps give the same tables when a batch is repeated after a failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendra.functions.columns import month_start
from vendra.sources.store import TableStore
from vendra.streaming.events import read_event_stream

CARTS = "session_id string, user_id bigint, cart_at timestamp, cart_events bigint, last_product_id bigint"
PURCHASES = "user_id bigint, purchased_at timestamp"


def viewed_product(uri: Column) -> Column:
    """The number right after the first ``/product/`` of an address, or NULL."""
    return F.regexp_extract(uri, r"(?s)^.*?/product/([0-9]*)", 1).try_cast("bigint")


def session_activity(events: DataFrame) -> DataFrame:
    """Cart events and product views per session and customer, and purchases per customer, session and day."""
    kind = F.col("event_type")
    bought = kind == "purchase"
    wanted = bought | (kind.isin("cart", "product") & F.col("session_id").isNotNull())
    day = F.when(bought, F.to_date("created_at")).alias("purchase_day")
    signed_in = events.where(wanted & F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    of = lambda event_type, *columns: F.collect_set(F.when(kind == event_type, F.struct("created_at", "id", *columns)))
    return signed_in.groupBy("user_id", "session_id", day).agg(
        of("cart").alias("carts"), of("product", viewed_product(F.col("uri")).alias("product_id")).alias("views"), of("purchase").alias("purchases")
    )


def _carts(activity: DataFrame) -> DataFrame:
    at = F.array_max("carts")["created_at"]
    seen = F.array_max(F.filter("views", lambda v: v["created_at"] <= at))
    return activity.where(F.size("carts") > 0).select(
        "session_id", "user_id", at.alias("cart_at"), F.size(F.array_distinct("carts.id")).cast("bigint").alias("cart_events"),
        seen["product_id"].alias("last_product_id"), F.transform("carts", lambda c: month_start(c["created_at"])).alias("months"),
    )


def stream_abandoned_carts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    hours: int = 24,
) -> None:
    """Bring the table ``abandoned_carts`` up to date with the events that arrived under ``source``, then stop.

    A cart is abandoned unless its customer buys anything within ``hours`` hours
    of its last event. Events without a customer or time are ignored. Running it
    again goes on from ``checkpoint``.
    """
    store.create("purchases", T.StructType.fromDDL(PURCHASES))
    store.create("abandoned_carts", T.StructType.fromDDL(CARTS))
    span = F.make_dt_interval(hours=F.lit(hours))

    def reach(unit: str) -> Column:
        """The days or months in which a cart may lie that the purchase follows in time."""
        first, last = (F.trunc(t, "month") if unit == "month" else F.to_date(t) for t in (F.col("purchased_at") - span, F.col("purchased_at")))
        return F.explode(F.sequence(first, last, F.expr(f"interval 1 {unit}"))).alias(unit)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        path = f"{checkpoint}-changes/batch={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        changed = spark.read.schema(batch.schema).parquet(path)
        carts = _carts(changed)
        bought = changed.select("user_id", F.explode("purchases.created_at").alias("purchased_at"))
        # The months are few: as many as the batch spans.
        bought_in = [r.month for r in bought.select(reach("month")).distinct().collect()]
        touched = {*bought_in, *(r.month for r in carts.select(F.explode("months").alias("month")).distinct().collect())}
        if bought_in:
            known = store.rows_of_tags("purchases", bought_in).union(bought).distinct()
            known = known.select("*", reach("month")).where(F.col("month").isin(bought_in))
            store.replace_partitions("purchases", known, "month", bought_in)
        if touched:
            # Carts of this batch may have moved from any month of their events.
            old = store.rows_of_tags("abandoned_carts", touched).join(carts.select("session_id", "user_id"), ["session_id", "user_id"], "left_anti")
            now = old.unionByName(carts.drop("months"))
            purchases = store.rows_of_tags("purchases", touched).select(F.col("user_id").alias("buyer"), "purchased_at", reach("day"))
            in_time = F.col("purchased_at").between(F.col("cart_at"), F.col("cart_at") + span)
            same = (F.col("user_id") == F.col("buyer")) & (F.to_date("cart_at") == F.col("day"))
            left = now.join(purchases, same & in_time, "left_anti").withColumn("month", month_start("cart_at"))
            store.replace_partitions("abandoned_carts", left, "month", touched)

    query = (
        session_activity(read_event_stream(spark, source, schema, max_files_per_trigger))
        .writeStream.outputMode("update")
        .foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

"""Clickstream as a stream of arriving files.

Three jobs read the event folder with Structured Streaming, each resumable
from its checkpoint:

* :func:`ingest_events` appends every arriving row once to the raw events
  folder (the file sink's commit log makes restarts exactly-once).
* :func:`hourly_event_counts` stores what each micro-batch adds to an hour
  under its batch id, so a replayed batch overwrites its own rows instead of
  adding them twice. Late rows simply land in their own hour, and repeated
  deliveries are dropped when the hours are counted.
* :func:`funnel_stream` keeps per-session funnel flags the same way and
  rewrites the funnel rows of the months each batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendra.functions.columns import month_start
from vendra.plans import marts


def read_event_stream(
    spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving under ``source`` with the declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def ingest_events(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append every row that arrived under ``source`` to ``target`` once, then stop.

    Rows are written unchanged: no de-duplication, no reordering. Running it
    again resumes from ``checkpoint`` and only picks up new files.
    """
    stream = read_event_stream(spark, source, schema, max_files_per_trigger)
    query = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    query.awaitTermination()


def read_ingested(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """Rows committed to an ingest target (the sink's log hides partial writes)."""
    return spark.read.schema(schema).parquet(target)


HOURLY_SCHEMA = "window_start timestamp, id bigint, event_type string, session_id string, anonymous boolean"


def hourly_event_counts(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    state: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Store the arrived events under ``state`` with their hour and what is counted of them.

    The stream itself keeps no state.
    """
    events = read_event_stream(spark, source, schema, max_files_per_trigger).where(F.col("created_at").isNotNull())

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("created_at", "1 hour").start.alias("window_start")
        rows = batch.select(hour, "id", "event_type", "session_id", F.col("user_id").isNull().alias("anonymous"))
        rows.write.mode("overwrite").parquet(f"{state}/batch={batch_id}")

    query = (
        events.writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def hourly_counts_table(spark: SparkSession, state: str) -> DataFrame:
    """Current counts per hour and event type: distinct events, their sessions, and events without a customer."""
    stored = spark.read.schema(HOURLY_SCHEMA).parquet(f"{state}/batch=*")
    return stored.groupBy("window_start", "event_type").agg(
        F.count_distinct("id").alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct(F.when(F.col("anonymous"), F.col("id"))).alias("anonymous_events"),
    ).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "event_type", "events", "sessions", "anonymous_events",
    )


FUNNEL_PARTIAL_SCHEMA = (
    "event_creation_date date, traffic_source string, browser string, session_id string, "
    "_has_product boolean, _has_cart boolean, _has_purchase boolean, event_month date"
)

FUNNEL_COLUMNS = (
    "event_creation_date", "traffic_source", "browser", "total_sessions", "product_count", "cart_count",
    "purchase_count", "view_to_cart_rate", "cart_to_purchase_rate", "overall_conversion_rate",
)


def _funnel_from_partials(partials: DataFrame) -> DataFrame:
    sessions = partials.groupBy("event_creation_date", "traffic_source", "browser", "session_id").agg(
        *[F.max(f"_has_{s}").alias(f"_has_{s}") for s in marts.FUNNEL_STAGES]
    )
    return marts.funnel_from_sessions(sessions)


def funnel_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    state: str,
    funnel_table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Maintain the daily funnel table from the arriving event files.

    Each batch stores its per-session stage flags under its batch id, then
    recomputes the funnel rows of the months it touched from those months'
    stored flags and overwrites only their partitions of ``funnel_table``.
    """
    events = read_event_stream(spark, source, schema, max_files_per_trigger)

    def store_batch(batch: DataFrame, batch_id: int) -> None:
        flags = marts.funnel_sessions(batch).withColumn("event_month", month_start("event_creation_date"))
        flags.write.mode("overwrite").partitionBy("event_month").parquet(f"{state}/batch={batch_id}")
        stored = spark.read.schema(FUNNEL_PARTIAL_SCHEMA).option("basePath", state)
        new = stored.parquet(f"{state}/batch={batch_id}")
        months = [r.event_month for r in new.select("event_month").distinct().collect()]
        month = F.col("event_month")
        in_batch = month.isin([m for m in months if m]) | (month.isNull() & F.lit(None in months))
        touched = stored.parquet(f"{state}/batch=*").where(in_batch)
        (
            _funnel_from_partials(touched)
            .withColumn("event_month", month_start("event_creation_date"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_month")
            .parquet(funnel_table)
        )

    query = (
        events.writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def funnel_table_rows(spark: SparkSession, funnel_table: str) -> DataFrame:
    """The maintained funnel table, in its column order."""
    return spark.read.parquet(funnel_table).select(*FUNNEL_COLUMNS)

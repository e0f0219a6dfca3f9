"""Loading headed CSV files into typed raw tables.

Columns are matched by header name, never by position, and typed by the
table's declared schema with safe casts: text stays as written (postal codes
keep their leading zeros), empty strings become NULL, and a value that does
not parse as its type becomes NULL instead of failing the load.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendra.sources.raw import create_raw_tables
from vendra.sources.schemas import LOAD_TABLES, SCHEMAS
from vendra.sources.store import TableStore

log = logging.getLogger(__name__)

# Tables whose missing updated_at is filled from created_at; products get the run time.
UPDATED_FROM_CREATED = ("shop_users", "shop_orders", "order_items")


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field goes on in the next line: its first line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def load_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    column_mapping: dict[str, str] | None = None,
    multi_line: bool | None = None,
) -> tuple[DataFrame, bool]:
    """Read one headed CSV into ``schema``'s columns and types.

    Every field is read as text first (no inference); ``column_mapping``
    renames header names before matching. Missing columns become NULL. With
    ``multi_line``, quoted fields may hold line breaks, but a file is then read
    by one task; unless it is given, it is used only where such fields occur.
    Returns the typed rows and whether the file had an ``updated_at`` column.
    """
    if multi_line is None:
        multi_line = has_line_breaks(spark, path)
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    if column_mapping:
        raw = raw.withColumnsRenamed(column_mapping)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            text = F.nullif(F.col(f"`{f.name}`"), F.lit(""))
            value = text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)
            cols.append(value.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return raw.select(*cols), "updated_at" in present


def csv_path(folder: str, dataset: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{dataset}.{table}.csv"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def load_csv_directory(
    spark: SparkSession,
    folder: str,
    dataset: str,
    store: TableStore,
    run_ts: str,
    tables: Sequence[str] = LOAD_TABLES,
    fail_at_end: bool = True,
) -> DataFrame:
    """Append one ``<dataset>.<table>.csv`` per table to its raw table and report the load.

    Missing raw tables are created empty first. A missing file is skipped; a
    failing table is reported and the load carries on, then the job fails at
    the end. Rows are counted while they are written (one pass per file).
    Returns ``table_name, status, rows_loaded``.
    """
    create_raw_tables(store, tables)
    rows, failed = [], []
    for table in tables:
        path = csv_path(folder, dataset, table)
        if not _exists(spark, path):
            rows.append((table, "skipped", None))
            continue
        try:
            df, has_updated = load_csv(spark, path, SCHEMAS[table])
            if not has_updated and "updated_at" in df.columns:
                if table == "products":
                    df = df.withColumn("updated_at", F.lit(run_ts).cast("timestamp"))
                elif table in UPDATED_FROM_CREATED:
                    df = df.withColumn("updated_at", F.col("created_at"))
            seen = Observation(f"csv_{table}")
            store.append(table, df.observe(seen, F.count(F.lit(1)).alias("rows")))
            rows.append((table, "loaded", int(seen.get["rows"])))
        except Exception as exc:
            log.error("loading %s failed: %s", table, exc)
            failed.append(table)
            rows.append((table, "failed", None))
    report = spark.createDataFrame(rows, "table_name string, status string, rows_loaded bigint")
    if failed and fail_at_end:
        report.show(truncate=False)
        raise RuntimeError(f"CSV load failed for {failed}")
    return report

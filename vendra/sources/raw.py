"""Loads into the raw layer: full, append, write-if-empty, per interval and by time of update.

Each load reads source tables lazily and writes them with Spark; only row
counts come back to the Spark driver, for the load report. Targets live in a
:class:`~vendra.sources.store.TableStore`, so a failed load never leaves a
half-written table visible.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.functions.columns import to_ts
from vendra.operators.buckets import change_keys, replace_by_key
from vendra.operators.merge import latest_per_key
from vendra.operators.sampling import preview
from vendra.sources.schemas import LOAD_TABLES, SCHEMAS
from vendra.sources.store import TableStore

log = logging.getLogger(__name__)

# Tables loaded by creation interval; the others are reloaded whole.
INTERVAL_TABLES = ("shop_users", "shop_orders", "inventory_items", "order_items", "web_events")
FULL_RELOAD_TABLES = ("products", "distribution_centers")

Reader = Callable[[str], DataFrame]


def select_tables(tables: str | Sequence[str], known: Sequence[str] = LOAD_TABLES) -> list[str]:
    """Expand ``'all'`` and validate names; an unknown name is an error."""
    names = list(known) if tables == "all" else ([tables] if isinstance(tables, str) else list(tables))
    unknown = [n for n in names if n not in known]
    if unknown:
        raise ValueError(f"unknown table(s) {unknown}; expected one of {list(known)} or 'all'")
    return names


def create_raw_tables(store: TableStore, tables: Sequence[str] = LOAD_TABLES) -> list[str]:
    """Create every missing raw table empty, with its declared schema; returns the created names."""
    return [name for name in tables if store.create(name, SCHEMAS[name])]


def write_truncate(store: TableStore, name: str, df: DataFrame, skip_empty: bool = True) -> tuple[int, bool]:
    """Replace the table's rows with ``df``; an empty ``df`` is skipped so old rows survive.

    Returns (rows written, skipped).
    """
    n = df.count()
    if n == 0 and skip_empty:
        return 0, True
    store.overwrite(name, df)
    return n, False


def write_append(store: TableStore, name: str, df: DataFrame) -> int:
    """Append ``df`` without de-duplication; returns the rows appended."""
    n = df.count()
    if n:
        store.append(name, df)
    return n


def write_if_empty(store: TableStore, name: str, df: DataFrame) -> tuple[str, int]:
    """Write only into a missing or empty target: ('written'|'refused'|'skipped', rows)."""
    current = store.read_or_none(name)
    if current is not None and not current.isEmpty():
        return "refused", 0
    n = df.count()
    if n == 0:
        return "skipped", 0
    store.overwrite(name, df)
    return "written", n


def full_load(
    spark: SparkSession, read: Reader, store: TableStore, tables: str | Sequence[str] = "all", preview_rows: int = 5
) -> DataFrame:
    """Copy one or all source tables to the raw layer, replacing each target.

    Reports ``table_name, rows_written, skipped``; an empty source is skipped
    and its target keeps its rows. The first rows of each load are logged.
    """
    rows = []
    for name in select_tables(tables):
        n, skipped = write_truncate(store, name, read(name))
        if not skipped:
            log.info("loaded %s: %d rows; first rows %s", name, n, preview(store.read(name), preview_rows))
        rows.append((name, n, skipped))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, skipped boolean")


def append_load(spark: SparkSession, read: Reader, store: TableStore, tables: str | Sequence[str] = "all") -> DataFrame:
    """Append one or all source tables to their raw tables: ``table_name, rows_appended``."""
    rows = [(name, write_append(store, name, read(name))) for name in select_tables(tables)]
    return spark.createDataFrame(rows, "table_name string, rows_appended bigint")


def load_if_empty(spark: SparkSession, read: Reader, store: TableStore, tables: str | Sequence[str] = "all") -> DataFrame:
    """Write each selected table only into an empty target: ``table_name, status, rows_written``.

    Refused tables are logged as errors; their targets keep their rows.
    """
    rows = []
    for name in select_tables(tables):
        status, n = write_if_empty(store, name, read(name))
        if status == "refused":
            log.error("raw table %s already holds rows; load refused", name)
        rows.append((name, status, n))
    return spark.createDataFrame(rows, "table_name string, status string, rows_written bigint")


def _overlapping(store: TableStore, name: str, first: datetime, last: datetime) -> set[str]:
    """Tags of the stored intervals that share an instant with [first, last)."""
    version = store.current(name)
    tags = {p["tag"] for p in version.parts if p.get("tag")} if version else set()
    bounds = {t: [datetime.fromisoformat(x) for x in t.split("/")] for t in tags}
    return {t for t, (a, b) in bounds.items() if a < last and first < b}


def interval_load(
    spark: SparkSession,
    read: Reader,
    store: TableStore,
    start: str,
    end: str,
    created_at: str = "created_at",
) -> DataFrame:
    """Daily incremental load: rows created in ``[start, end)`` for five tables, full reload of two.

    Interval rows are stored under the interval's tag, so re-running the same
    interval, however its bounds are written, replaces them instead of doubling
    them. Of an earlier interval that overlaps this one, only the rows outside
    it stay. The ``created_at`` filter reaches the Parquet scan. Reports
    ``table_name, mode, rows`` (rows held for the interval, or the whole table).
    """
    first, last = datetime.fromisoformat(start), datetime.fromisoformat(end)
    tag = f"{first.isoformat()}/{last.isoformat()}"
    inside = (F.col(created_at) >= to_ts(str(first))) & (F.col(created_at) < to_ts(str(last)))
    rows = []
    for name in INTERVAL_TABLES:
        for other in _overlapping(store, name, first, last) - {tag}:
            store.replace_tagged(name, store.tagged_rows(name, other).where(~inside), other)
        store.replace_tagged(name, read(name).where(inside), tag)
        rows.append((name, "interval", store.tagged_rows(name, tag).count()))
    for name in FULL_RELOAD_TABLES:
        write_truncate(store, name, read(name))
        rows.append((name, "full", store.read(name).count()))
    return spark.createDataFrame(rows, "table_name string, mode string, rows bigint")


def newest_rows(rows: DataFrame, key: str, ties: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL ``key``: the one updated last, then the greatest in ``ties``, whose columns are dropped."""
    latest = latest_per_key(rows.where(F.col(key).isNotNull()), [key], [F.col("updated_at"), *map(F.col, ties)])
    return latest.drop(*ties)


def changes_load(store: TableStore, name: str, key: str, offered: DataFrame, ties: Sequence[str] = ()) -> DataFrame:
    """Bring new keys, and rows updated later than the stored ones, into a raw table with one row per key.

    Rows are compared with the stored row of their own key and not with a
    high-water mark, so an update counts however late it is offered. Of several
    offered rows of a key the one updated last is taken, whole, NULLs included;
    a NULL ``updated_at`` is the earliest. Only the buckets of changed keys are
    written, and a repeated run changes nothing. Returns one row per inserted or
    updated key: ``table_name, record_id, change, old_updated_at, new_updated_at``.
    """
    stored = store.read(name)
    known = stored.select(F.col(key).alias("_key"), F.col("updated_at").alias("_old"))
    new = newest_rows(offered, key, ties).select(*stored.columns)
    later = F.col("updated_at").isNotNull() & (F.col("_old").isNull() | (F.col("updated_at") > F.col("_old")))
    changed = new.join(known, F.col(key) == F.col("_key"), "left").where(F.col("_key").isNull() | later)
    merge = lambda held, rows: replace_by_key(key)(held, rows.drop("_key", "_old"))
    done = change_keys(store, name, key, changed, merge)
    change = F.when(F.col("_key").isNull(), "inserted").otherwise("updated")
    return done.select(
        F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("record_id"), change.alias("change"),
        F.col("_old").cast("timestamp").alias("old_updated_at"), F.col("updated_at").cast("timestamp").alias("new_updated_at"),
    )

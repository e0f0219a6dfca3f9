"""Batch jobs that write tables: snapshots, incremental facts, lifecycle append and refreshes.

Each job computes its tables with the pure model functions and publishes
them through a :class:`~vendra.sources.store.TableStore`; a table becomes
visible only after its data is completely written. Stored tables are read
back for later steps, which also cuts the lineage of long chains.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.functions.columns import to_ts
from vendra.operators.buckets import change_keys, replace_by_key
from vendra.operators.history import apply_versions, assert_one_open, scd2_check, scd2_timestamp
from vendra.operators.merge import incremental_append, incremental_delta
from vendra.plans import analyses, intermediate, marts, staging
from vendra.plans.warehouse import PRODUCT_CHECK_COLUMNS, Warehouse
from vendra.sources.store import TableStore


@dataclass
class SnapshotRun:
    """One snapshot run: the run time and the raw user and product rows it sees."""

    run_ts: str
    users: DataFrame
    products: DataFrame


def _snapshot(store: TableStore, table: str, changes_of: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
    """Add the versions that a run opens or closes to the stored history; only their keys' buckets are written.

    Fails, and publishes nothing, when the result would hold two open versions of one id.
    """
    history = store.read_or_none(table)
    if history is not None and history.isEmpty():
        history = None
    check = lambda written: assert_one_open(written, "id")
    change_keys(store, table, "id", changes_of(history), lambda old, new: apply_versions(old, new, "id"), check=check)
    return store.read(table)


def snapshot_users(store: TableStore, users: DataFrame, run_ts: str, table: str = "snap_users") -> DataFrame:
    """Run the user snapshot (new version when ``updated_at`` advances) and publish it."""
    return _snapshot(store, table, lambda h: scd2_timestamp(h, users, "id", to_ts(run_ts), changes_only=True))


def snapshot_products(store: TableStore, products: DataFrame, run_ts: str, table: str = "snap_products") -> DataFrame:
    """Run the product snapshot (new version when a checked column changes) and publish it."""
    return _snapshot(store, table, lambda h: scd2_check(h, products, "id", PRODUCT_CHECK_COLUMNS, to_ts(run_ts), changes_only=True))


def run_snapshots(store: TableStore, runs: Sequence[SnapshotRun]) -> tuple[DataFrame, DataFrame]:
    """Apply snapshot runs in order; returns the published (user, product) histories."""
    users = products = None
    for run in runs:
        users = snapshot_users(store, run.users, run.run_ts)
        products = snapshot_products(store, run.products, run.run_ts)
    return users, products


def append_lifecycle(store: TableStore, orders: DataFrame, table: str = "order_lifecycle") -> DataFrame:
    """Append the order milestones not yet stored; a milestone is never stored twice."""
    existing = store.read_or_none(table)
    fresh = incremental_append(existing, intermediate.order_lifecycle(orders), ["order_id", "event_seq"])
    store.append(table, fresh)
    return store.read(table)


def merge_fact(
    store: TableStore,
    table: str,
    source: DataFrame,
    key: str,
    watermark: str,
    delta_of: Callable[[Column], DataFrame] | None = None,
) -> DataFrame:
    """Merge ``source`` into the stored fact by the high-water-mark rule; only the changed keys' buckets are written."""
    target = store.read_or_none(table)
    if target is not None and target.isEmpty():
        target = None
    change_keys(store, table, key, incremental_delta(target, source, watermark, delta_of=delta_of), replace_by_key(key))
    return store.read(table)


def fact_orders_delta(w: Warehouse, since: Column) -> DataFrame:
    """Order facts of orders updated after ``since`` only.

    The filter reaches the orders scan, and lines are semi-joined to the
    changed orders before they are aggregated.
    """
    changed = w.stg_orders.where(since.isNull() | (F.col("updated_at") > since))
    lines = w.order_items_enriched.join(changed.select("order_id").distinct(), "order_id", "left_semi")
    return marts.fact_orders(changed, lines, w.loaded_at)


def quarantine_orders(store: TableStore, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Write orders that pass all rules to ``orders_accepted`` and the others, with the rules broken, to ``orders_quarantined``.

    Returns every order row with ``accepted`` and ``broken_rules``, as stored.
    """
    store.overwrite("orders_judged", analyses.order_rules(orders, lines))
    judged = store.read("orders_judged")
    store.overwrite("orders_accepted", judged.where("accepted").drop("accepted", "broken_rules"))
    store.overwrite("orders_quarantined", judged.where("not accepted").drop("accepted"))
    return judged


def apply_order_changes(store: TableStore, orders: DataFrame, enriched: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Upsert raw orders and correct the order fact, looking back for orders that arrive late.

    Of ``orders``, those updated after the newest stored update less
    ``lookback_days`` replace or join the stored ones. A missing or empty table
    takes all of them. Repeating a run changes only ``loaded_at``.
    """
    stored = store.read_or_none("shop_orders")
    newest = stored.agg(F.max("updated_at")).first()[0] if stored is not None else None
    changed = orders if newest is None else orders.where(F.col("updated_at") > F.lit(newest) - F.make_dt_interval(F.lit(lookback_days)))
    ids = changed.select("order_id")
    fact = marts.fact_orders(staging.stg_orders(changed), enriched.join(ids.distinct(), "order_id", "left_semi"))
    for name, rows in (("fact_orders", fact), ("shop_orders", changed)):
        change_keys(store, name, "order_id", rows, replace_by_key("order_id"))
    return store.read("fact_orders")


LIGHT_MARTS = ("dim_date", "dim_users", "dim_products", "fact_orders", "daily_kpis", "funnel_daily", "product_performance")


def daily_refresh(
    spark: SparkSession, w: Warehouse, store: TableStore, runs: Sequence[SnapshotRun] = ()
) -> DataFrame:
    """Rebuild the light marts and everything they read, in dependency order.

    Snapshots run first, then the stored intermediates and the sales fact,
    then each mart; every table is published only once complete. Returns
    ``model, row_count`` per written mart.
    """
    if runs:
        users_h, products_h = run_snapshots(store, runs)
        w = Warehouse(w.sources, users_h, products_h, loaded_at=w.loaded_at, calendar=w.calendar)
    for name, df in (
        ("int_inventory_availability", w.inventory_availability),
        ("int_user_order_stats", w.user_order_stats),
        ("int_user_closest_dc", w.user_closest_dc),
    ):
        store.overwrite(name, df)
    stored = Warehouse(w.sources, w.user_history, w.product_history, loaded_at=w.loaded_at, calendar=w.calendar)
    stored.use("inventory_availability", store.read("int_inventory_availability"))
    stored.use("user_order_stats", store.read("int_user_order_stats"))
    stored.use("user_closest_dc", store.read("int_user_closest_dc"))
    for name in ("dim_users", "dim_products", "fact_orders"):
        store.overwrite(name, stored.mart(name))
        stored.use(name, store.read(name))
    store.overwrite("fact_sales", stored.fact_sales)
    stored.use("fact_sales", store.read("fact_sales"))
    rows = []
    for name in LIGHT_MARTS:
        if name not in ("dim_users", "dim_products", "fact_orders"):
            store.overwrite(name, stored.mart(name))
        rows.append((name, store.read(name).count()))
    return spark.createDataFrame(rows, "model string, row_count bigint")


def weekly_refresh(
    spark: SparkSession, w: Warehouse, store: TableStore, runs: Sequence[SnapshotRun] = ()
) -> DataFrame:
    """Merge the sales fact incrementally and rebuild cohort retention.

    The histories, intermediates and the order fact they read are refreshed
    first. Returns ``model, row_count`` for ``fact_sales`` and
    ``cohort_retention``. Running it twice gives the same tables.
    """
    if runs:
        users_h, products_h = run_snapshots(store, runs)
        w = Warehouse(w.sources, users_h, products_h, loaded_at=w.loaded_at, calendar=w.calendar)
    store.overwrite("fact_orders", w.fact_orders)
    w.use("fact_orders", store.read("fact_orders"))
    sales = merge_fact(store, "fact_sales", w.fact_sales, "order_item_id", "order_item_updated_at")
    store.overwrite("cohort_retention", w.cohort_retention)
    rows = [("fact_sales", sales.count()), ("cohort_retention", store.read("cohort_retention").count())]
    return spark.createDataFrame(rows, "model string, row_count bigint")


DEFAULT_MARTS = (
    "fact_orders", "fact_sales", "dim_users", "dim_products", "daily_kpis", "funnel_daily",
    "product_performance", "cohort_retention",
)


def marts_populated(
    spark: SparkSession, w: Warehouse, names: Sequence[str] = DEFAULT_MARTS, min_rows: int = 1
) -> DataFrame:
    """Row count of each listed mart against a minimum; raises after reporting when any is short.

    All counts run as one Spark job (a union of per-mart counts). A name that
    is no mart counts 0 rows and fails.
    """
    parts = []
    for name in names:
        df = w.mart(name)
        if df is None:
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    counts: dict[str, int] = {}
    if parts:
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        counts = {r["table_name"]: r["row_count"] for r in union.collect()}
    rows = [(n, int(counts.get(n, 0)), counts.get(n, 0) >= min_rows) for n in names]
    report = spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")
    failed = [n for n, _, ok in rows if not ok]
    if failed:
        report.show(truncate=False)
        raise ValueError(f"marts below {min_rows} rows: {failed}")
    return report

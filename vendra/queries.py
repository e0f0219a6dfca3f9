"""Ready-to-run jobs over a folder of raw shop tables.

Every function takes a Spark session and the folder holding the raw tables
(one ``<table>.parquet`` each) and returns the job's result as a DataFrame.
Jobs that write tables put them in a fresh folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.operators.merge import cascade_status, latest_per_key, upsert
from vendra.operators.quality import null_profile as _null_profile
from vendra.operators.quality import row_counts
from vendra.operators.sampling import sample_keys, select_rows, share_weights, weighted_assign
from vendra.plans import analyses, attribution, checks, intermediate, jobs, reports, repurchase
from vendra.plans.warehouse import Warehouse
from vendra.sources import raw
from vendra.sources.schemas import LOAD_TABLES
from vendra.sources.store import TableStore, new_run_dir
from vendra.sources.tables import SourceTables


def warehouse(spark: SparkSession, root: str, store: TableStore | None = None, **kwargs) -> Warehouse:
    """All models over the tables in ``root``, with the user and product histories kept in ``store`` if given.

    One snapshot of the current tables stands in for a history that is not stored.
    """
    if store is not None:
        kwargs |= {"user_history": store.read_or_none("snap_users"), "product_history": store.read_or_none("snap_products")}
    return Warehouse(SourceTables(spark, root), **kwargs)


# ---------------------------------------------------------------- staging


def stg_users(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).stg_users


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).stg_products


def stg_distribution_centers(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).stg_distribution_centers


def stg_orders(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).stg_orders


def stg_order_items(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).stg_order_items


def stg_inventory_items(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).stg_inventory_items


def stg_events(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).stg_events


# ---------------------------------------------------------------- intermediate


def order_items_enriched(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).order_items_enriched


def order_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).order_lifecycle


def inventory_availability(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).inventory_availability


def user_order_stats(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).user_order_stats


def user_closest_dc(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).user_closest_dc


def cohort_users(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).cohort_users


# ---------------------------------------------------------------- marts and reports


def fact_orders(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).fact_orders


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).daily_kpis


def funnel_daily(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).funnel_daily


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).cohort_retention


def retention_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).retention_heatmap()


def retention_at_period(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    return warehouse(spark, root).retention_at_period(n)


def monthly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).monthly_sales_growth()


def monthly_revenue_profit(spark: SparkSession, root: str) -> DataFrame:
    return warehouse(spark, root).monthly_revenue_profit()


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return reports.repeat_purchase_gaps(warehouse(spark, root).fact_orders)


def repeat_purchase_score(spark: SparkSession, root: str, cutoff: str = "2025-07-01 00:00:00") -> DataFrame:
    src = SourceTables(spark, root)
    return repurchase.repeat_purchase_score(src.orders, src.events, cutoff)


def traffic_source_revenue(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return reports.traffic_source_revenue(w.fact_orders, w.stg_users)


def channel_attribution(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    w = warehouse(spark, root)
    return attribution.channel_attribution(w.fact_orders, reports.session_summary(w.stg_events), days)


def approx_delivery_hours_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_delivery_hours_quantiles(warehouse(spark, root).fact_orders)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.session_summary(warehouse(spark, root).stg_events)


def approx_daily_visitors(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_daily_visitors(warehouse(spark, root).stg_events)


def inventory_aging(spark: SparkSession, root: str, as_of: str = "2026-01-01") -> DataFrame:
    return reports.inventory_aging(warehouse(spark, root).stg_inventory_items, as_of)


def centre_monthly_fulfilment(spark: SparkSession, root: str) -> DataFrame:
    # Only the line's stamps and the stock unit's centre are read, so the
    # enriched lines serve instead of the full sales fact.
    w = warehouse(spark, root)
    return reports.centre_monthly_fulfilment(w.order_items_enriched, w.stg_distribution_centers)


def shipping_distance_per_item(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    latest = reports.latest_user_rows(w.stg_users)
    closest = intermediate.user_closest_dc(latest, w.stg_distribution_centers)
    return reports.shipping_distance_per_item(w.order_items_enriched, latest, w.stg_distribution_centers, closest)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar from the year of the first order in 2018 to 2027; it depends on no table."""
    return warehouse(spark, root).dim_date


def dim_date_report(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return analyses.dim_date_report(w.dim_date, w.daily_kpis)


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return analyses.stock_turnover(w.stg_inventory_items, w.stg_order_items)


def session_funnel_ordered(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return analyses.session_funnel_ordered(w.stg_events, reports.session_summary(w.stg_events))


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return analyses.active_customers(w.stg_events, w.stg_orders)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analyses.products_bought_together(warehouse(spark, root).stg_order_items)


def orders_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Split orders into accepted and quarantined ones before the marts read them."""
    src = SourceTables(spark, root)
    judged = jobs.quarantine_orders(_store(spark, "quarantine"), src.orders.where("order_id is not null"), src.order_items)
    return judged.select(
        "order_id", "user_id", "status", F.col("created_at").cast("timestamp"), F.col("updated_at").cast("timestamp"),
        F.col("num_of_item").cast("bigint"), "accepted", "broken_rules",
    )


def orders_as_of(spark: SparkSession, root: str, as_of: str = "2025-07-01 00:00:00") -> DataFrame:
    src = SourceTables(spark, root)
    return reports.orders_as_of(src.orders, src.order_updates, as_of)


# ---------------------------------------------------------------- models on the histories in a store


def dim_users(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return warehouse(spark, root, store).dim_users


def dim_products(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return warehouse(spark, root, store).dim_products


def fact_sales(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return warehouse(spark, root, store).fact_sales


def product_performance(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return warehouse(spark, root, store).product_performance


def top_brands(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return warehouse(spark, root, store).top_brands()


def brand_return_rates(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return reports.brand_return_rates(warehouse(spark, root, store).product_sales)


def category_monthly_sales(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return reports.category_monthly_sales(warehouse(spark, root, store).product_sales)


def customer_revenue_summary(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    w = warehouse(spark, root, store)
    return reports.customer_revenue_summary(w.dim_users, w.fact_orders)


def order_detail_report(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return warehouse(spark, root, store).order_detail_report()


def product_price_history(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    return reports.product_price_history(warehouse(spark, root, store).product_history)


def point_in_time_sales(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    w = warehouse(spark, root, store)
    return reports.point_in_time_sales(w.stg_order_items, w.user_history)


# ---------------------------------------------------------------- checks


def check_one_current_record(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    w = warehouse(spark, root, store)
    return checks.check_one_current_record(w.dim_users, w.dim_products)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique_keys(warehouse(spark, root).staged())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(warehouse(spark, root).staged())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted(warehouse(spark, root).staged())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_relations(warehouse(spark, root).staged())


def check_future_dates(spark: SparkSession, root: str, run_ts: str = "2026-01-10 00:00:00") -> DataFrame:
    w = warehouse(spark, root)
    return checks.check_future_dates(w.stg_orders, w.stg_order_items, w.stg_users, run_ts)


def check_item_counts(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return checks.check_item_counts(w.stg_orders, w.stg_order_items)


def check_negative_prices(spark: SparkSession, root: str) -> DataFrame:
    w = warehouse(spark, root)
    return checks.check_negative_prices(w.stg_order_items, w.stg_products)


def check_revenue_consistency(
    spark: SparkSession, root: str, store: TableStore | None = None, tol: float = 0.01
) -> DataFrame:
    """Guards against joins that multiply lines: reads the sales fact as it is built."""
    return warehouse(spark, root, store).check_revenue_consistency(tol)


def check_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_status_transitions(warehouse(spark, root).stg_orders)


PROFILED_TABLES = (
    "distribution_centers", "postal_areas", "products", "product_updates", "shop_users", "user_updates",
    "shop_orders", "order_updates", "order_items", "inventory_items", "web_events",
)


def null_profile(spark: SparkSession, root: str, tables: Sequence[str] = PROFILED_TABLES) -> DataFrame:
    src = SourceTables(spark, root)
    return _null_profile(spark, {t: src.table(t) for t in tables})


def raw_row_counts(spark: SparkSession, root: str, tables: Sequence[str] = LOAD_TABLES) -> DataFrame:
    src = SourceTables(spark, root)
    return row_counts(spark, {t: src.table(t) for t in tables})


# ---------------------------------------------------------------- keyed updates and lookups


def order_status_cascade(spark: SparkSession, root: str) -> DataFrame:
    src = SourceTables(spark, root)
    return cascade_status(src.order_items, src.orders)


def user_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the user change rows into the users table (incoming NULLs overwrite)."""
    src = SourceTables(spark, root)
    target = src.users.distinct()
    incoming = latest_per_key(src.user_updates.where(F.col("id").isNotNull()), ["id"], [F.col("updated_at")])
    return upsert(target, incoming, ["id"])


DEFAULT_OPEN_STATUSES = ("Processing", "Shipped", "Complete")


def open_orders_lookup(
    spark: SparkSession,
    root: str,
    statuses: Sequence[str] = DEFAULT_OPEN_STATUSES,
    n: int = 1000,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    orders = SourceTables(spark, root).orders
    return select_rows(
        orders,
        columns=columns,
        where=F.col("status").isin(list(statuses)),
        order_by=[F.col("created_at").asc_nulls_last(), F.col("order_id").asc()],
        limit=n,
    )


def user_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    users = SourceTables(spark, root).users
    return sample_keys(users.select(F.col("id").alias("user_id")), "user_id", n, seed)


def location_weighted_assign(
    spark: SparkSession, root: str, seed: int = 42, country: str | None = None
) -> DataFrame:
    """Assign each user a postal area drawn in proportion to population."""
    src = SourceTables(spark, root)
    areas = src.postal_areas
    if country is not None:
        chosen = areas.where(F.col("country") == country)
        if not chosen.isEmpty():
            areas = chosen
    ids = src.users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    drawn = weighted_assign(ids, "user_id", areas, "population", "postal_code", seed)
    return drawn.select("user_id", "postal_code", "city", "state", "country", "latitude", "longitude")


DEFAULT_SHARES = {"Valdoria": 0.75, "Estmark": 0.25}


def location_share_assign(
    spark: SparkSession, root: str, seed: int = 42, column: str = "country", shares: Mapping[str, float] = DEFAULT_SHARES
) -> DataFrame:
    """Assign each user a postal area so that the named countries, states or postal codes get their shares."""
    src = SourceTables(spark, root)
    areas = share_weights(src.postal_areas, column, shares, "population")
    ids = src.users.where(F.col("id").isNotNull()).select(F.col("id").alias("user_id")).distinct()
    drawn = weighted_assign(ids, "user_id", areas, "share_weight", "postal_code", seed)
    return drawn.select("user_id", "postal_code", "city", "state", "country", "latitude", "longitude")


# ---------------------------------------------------------------- loads and appends


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, label))


def order_lifecycle_append(spark: SparkSession, root: str, runs: int = 2) -> DataFrame:
    """Append the order milestones twice into a fresh lifecycle table; no milestone is stored twice."""
    store = _store(spark, "lifecycle")
    orders = warehouse(spark, root).stg_orders
    out = None
    for _ in range(runs):
        out = jobs.append_lifecycle(store, orders)
    return out


def raw_full_load(spark: SparkSession, root: str, tables: str = "all") -> DataFrame:
    src = SourceTables(spark, root)
    return raw.full_load(spark, src.table, _store(spark, "raw"), tables)


def raw_append_load(spark: SparkSession, root: str, tables: str = "all") -> DataFrame:
    src = SourceTables(spark, root)
    return raw.append_load(spark, src.table, _store(spark, "raw"), tables)


def raw_load_if_empty(spark: SparkSession, root: str, tables: str = "all") -> DataFrame:
    src = SourceTables(spark, root)
    return raw.load_if_empty(spark, src.table, _store(spark, "raw"), tables)


def raw_interval_load(
    spark: SparkSession, root: str, start: str = "2025-06-01 00:00:00", end: str = "2025-06-02 00:00:00"
) -> DataFrame:
    """Load one day's interval (rows created in [start, end)) into a fresh raw layer."""
    src = SourceTables(spark, root)
    store = _store(spark, "raw")
    raw.create_raw_tables(store, [*raw.INTERVAL_TABLES, *raw.FULL_RELOAD_TABLES])
    return raw.interval_load(spark, src.table, store, start, end)


def raw_changes_load(spark: SparkSession, root: str) -> DataFrame:
    """Fill the raw users, products and orders, then load what their change feeds hold by time of update."""
    src, store = SourceTables(spark, root), _store(spark, "raw")
    feeds = (
        ("users", "id", src.users, src.user_updates, ()),
        ("products", "id", src.products, src.product_updates, ()),
        ("orders", "order_id", src.orders, src.order_updates, ("change_id",)),
    )
    changes = []
    for name, key, rows, feed, ties in feeds:
        store.overwrite(name, raw.newest_rows(rows, key))
        changes.append(raw.changes_load(store, name, key, feed, ties))
    return reduce(DataFrame.unionByName, changes)

"""The model graph, wired lazily.

:class:`Warehouse` turns a set of raw tables (and, optionally, type-2
histories of users and products) into every model of the warehouse. Each
model is a lazily built DataFrame, so asking for one mart builds one logical
plan over exactly the tables it needs, and Catalyst prunes and pushes down
across the whole chain.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.functions.columns import to_ts
from vendra.operators.history import scd2_check, scd2_timestamp
from vendra.plans import checks, intermediate, marts, reports, staging
from vendra.sources.tables import SourceTables

# Columns whose change opens a new product version.
PRODUCT_CHECK_COLUMNS = (
    "cost", "retail_price", "name", "brand", "category", "department", "sku", "distribution_center_id",
)


class Warehouse:
    """All models over one set of raw tables.

    ``user_history`` / ``product_history`` are snapshot tables (see
    :mod:`vendra.operators.history`); without them a single snapshot run of
    the current raw tables at ``run_ts`` stands in. ``loaded_at`` stamps the
    facts (default: the current time).
    """

    def __init__(
        self,
        sources: SourceTables,
        user_history: DataFrame | None = None,
        product_history: DataFrame | None = None,
        run_ts: str | None = None,
        loaded_at: Column | None = None,
        calendar: tuple[str, str] = ("2018-01-01", "2027-12-31"),
    ):
        self.sources = sources
        self.spark = sources.spark
        self._user_history = user_history
        self._product_history = product_history
        self.run_ts = to_ts(run_ts) if run_ts else F.current_timestamp()
        self.loaded_at = loaded_at
        self.calendar = calendar

    # -- staging
    @cached_property
    def stg_users(self) -> DataFrame:
        return staging.stg_users(self.sources.users)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.sources.products)

    @cached_property
    def stg_distribution_centers(self) -> DataFrame:
        return staging.stg_distribution_centers(self.sources.distribution_centers)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.sources.orders)

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.sources.order_items)

    @cached_property
    def stg_inventory_items(self) -> DataFrame:
        return staging.stg_inventory_items(self.sources.inventory_items)

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.stg_events(self.sources.events)

    def use(self, name: str, df: DataFrame) -> "Warehouse":
        """Serve model ``name`` from ``df`` (e.g. a stored table) instead of rebuilding it.

        Call before any model that reads it is first asked for.
        """
        self.__dict__[name] = df
        return self

    def staged(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in checks.STAGING_KEYS}

    # -- history
    @cached_property
    def user_history(self) -> DataFrame:
        if self._user_history is not None:
            return self._user_history
        return scd2_timestamp(None, self.sources.users, "id", self.run_ts)

    @cached_property
    def product_history(self) -> DataFrame:
        if self._product_history is not None:
            return self._product_history
        return scd2_check(None, self.sources.products, "id", PRODUCT_CHECK_COLUMNS, self.run_ts)

    # -- intermediate
    @cached_property
    def order_items_enriched(self) -> DataFrame:
        return intermediate.order_items_enriched(self.stg_order_items, self.stg_inventory_items)

    @cached_property
    def order_lifecycle(self) -> DataFrame:
        return intermediate.order_lifecycle(self.stg_orders)

    @cached_property
    def inventory_availability(self) -> DataFrame:
        return intermediate.inventory_availability(self.stg_inventory_items)

    @cached_property
    def user_order_stats(self) -> DataFrame:
        return intermediate.user_order_stats(self.stg_orders)

    @cached_property
    def user_closest_dc(self) -> DataFrame:
        return intermediate.user_closest_dc(self.stg_users, self.stg_distribution_centers)

    @cached_property
    def cohort_users(self) -> DataFrame:
        return intermediate.cohort_users(self.fact_orders)

    # -- marts
    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.dim_date(self.spark, *self.calendar)

    @cached_property
    def dim_users(self) -> DataFrame:
        return marts.dim_users(self.user_history, self.user_order_stats, self.user_closest_dc)

    @cached_property
    def dim_products(self) -> DataFrame:
        return marts.dim_products(self.product_history, self.inventory_availability, self.stg_distribution_centers)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return marts.fact_orders(self.stg_orders, self.order_items_enriched, self.loaded_at)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return marts.fact_sales(self.order_items_enriched, self.dim_products, self.dim_users, self.loaded_at)

    @property
    def product_sales(self) -> DataFrame:
        """The sales fact for reports that read no customer column: unless it is there already, it is built without them."""
        if "fact_sales" in self.__dict__:
            return self.fact_sales
        return marts.fact_sales(self.order_items_enriched, self.dim_products, None, self.loaded_at)

    @cached_property
    def daily_kpis(self) -> DataFrame:
        # Sales rows per sale date equal enriched lines per creation date:
        # the sales fact joins one current version per key and never
        # multiplies lines, so the dimension joins are skipped here.
        return marts.daily_kpis(self.fact_orders, self.order_items_enriched)

    @cached_property
    def funnel_daily(self) -> DataFrame:
        return marts.funnel_daily(self.stg_events)

    @cached_property
    def product_performance(self) -> DataFrame:
        return marts.product_performance(self.product_sales, self.dim_products)

    @cached_property
    def cohort_retention(self) -> DataFrame:
        return marts.cohort_retention(self.cohort_users, self.fact_orders)

    # -- reports
    def monthly_sales_growth(self) -> DataFrame:
        return reports.monthly_sales_growth(self.fact_orders)

    def top_brands(self, k: int = 10) -> DataFrame:
        return reports.top_brands(self.product_sales, k)

    def monthly_revenue_profit(self) -> DataFrame:
        return reports.monthly_revenue_profit(self.fact_orders, self.dim_date)

    def order_detail_report(self, current_only: bool = False) -> DataFrame:
        return reports.order_detail_report(self.fact_orders, self.dim_date, self.dim_users, current_only)

    def retention_heatmap(self) -> DataFrame:
        return reports.retention_heatmap(self.cohort_retention)

    def retention_at_period(self, n: int = 3) -> DataFrame:
        return reports.retention_at_period(self.cohort_retention, n)

    # -- checks
    def check_revenue_consistency(self, tol: float = 0.01) -> DataFrame:
        return checks.check_revenue_consistency(self.fact_sales, self.fact_orders, tol)

    def quality_tests(self, run_ts: str = "2026-01-10 00:00:00") -> dict:
        return checks.quality_tests(
            self.staged(), self.fact_sales, self.fact_orders, self.dim_users, self.dim_products, run_ts,
        )

    def mart(self, name: str) -> DataFrame | None:
        """A mart by its model name, or None when there is no such mart."""
        builders = {
            "dim_date": lambda: self.dim_date,
            "dim_users": lambda: self.dim_users,
            "dim_products": lambda: self.dim_products,
            "fact_orders": lambda: self.fact_orders,
            "fact_sales": lambda: self.fact_sales,
            "daily_kpis": lambda: self.daily_kpis,
            "funnel_daily": lambda: self.funnel_daily,
            "product_performance": lambda: self.product_performance,
            "cohort_retention": lambda: self.cohort_retention,
        }
        build = builders.get(name)
        return build() if build else None

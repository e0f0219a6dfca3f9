"""Marts: the star schema (dimensions, facts) and the daily, funnel, product and cohort marts.

Aggregates are computed before they are joined, and bounded dimensions
(calendar, distribution centres) are broadcast by hint; users, orders and
lines grow with the data and are left to sort-merge joins with adaptive
skew handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.functions.columns import (
    day_diff,
    elapsed_hours,
    month_index,
    month_start,
    pct,
    r2,
    safe_div,
    split_key,
    sunday_week,
    whole_hours,
)
from vendra.operators.history import current_rows


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


# ---------------------------------------------------------------- calendar


def dim_date(spark: SparkSession, start: str = "2018-01-01", end: str = "2027-12-31") -> DataFrame:
    """One row per day in ``[start, end)`` with calendar labels.

    ``week_of_year`` counts weeks that start on Sunday (0-53); ``day_of_week``
    is 1 for Sunday. Fiscal year and quarter equal the calendar ones.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.date_sub(F.to_date(F.lit(end)), 1))).alias("date_day")
    )
    d = F.col("date_day")
    return days.select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        sunday_week(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_name_short"),
        F.date_format(d, "yyyy-MM-dd").alias("date_formatted"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
        F.concat(F.lit("W"), sunday_week(d).cast("string"), F.lit("-"), F.year(d).cast("string")).alias("year_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (~F.dayofweek(d).isin(1, 7)).alias("is_weekday"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
    )


# ---------------------------------------------------------------- dimensions


def dim_users(history: DataFrame, order_stats: DataFrame, closest_dc: DataFrame) -> DataFrame:
    """Every user version with today's order totals, nearest centre and status.

    Totals and centre are the same on every version of a user. A user
    repeated in ``closest_dc`` is reduced to one row first.
    """
    closest = closest_dc.groupBy("user_id").agg(
        F.min(F.struct("distance_in_kms", "distribution_center_id", "dc_name")).alias("_c")
    ).select(
        F.col("user_id").alias("_cu"),
        F.col("_c.distribution_center_id").alias("_dc_id"),
        F.col("_c.dc_name").alias("_dc_name"),
        F.col("_c.distance_in_kms").alias("_dc_km"),
    )
    stats = order_stats.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_su"), "total_orders", "total_items", "first_order_at", "last_order_at"
    )
    h = history.join(stats, history["id"] == stats["_su"], "left").join(
        closest, history["id"] == closest["_cu"], "left"
    )
    first, last = F.col("first_order_at"), F.col("last_order_at")
    status = (
        F.when(first == last, "New").when(first != last, "Returning").otherwise("Never Purchased")
    )
    return h.select(
        F.col("scd_id").alias("user_scd_id"),
        F.col("id").alias("user_id"),
        "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        "first_name", "last_name", "email", "gender",
        F.col("age").cast("long").alias("age"),
        "country", "state", "city", "postal_code", "street_address",
        "latitude", "longitude", "traffic_source",
        F.col("created_at").alias("user_created_at"),
        F.col("updated_at").alias("user_updated_at"),
        F.coalesce(F.col("_dc_id"), F.lit(-1).cast("long")).alias("closest_distribution_center_id"),
        F.coalesce(F.col("_dc_name"), F.lit("Unknown")).alias("closest_dc_name"),
        F.col("_dc_km").alias("distance_to_closest_dc_kms"),
        F.coalesce(F.col("total_orders"), F.lit(0).cast("long")).alias("lifetime_orders"),
        F.coalesce(F.col("total_items"), F.lit(0).cast("long")).alias("lifetime_items"),
        first.alias("first_order_at"),
        last.alias("last_order_at"),
        status.alias("customer_status"),
        day_diff(last, first).alias("days_as_customer"),
    )


def dim_products(history: DataFrame, availability: DataFrame, centers: DataFrame) -> DataFrame:
    """Every catalogue version with margin, centre and current stock status."""
    dc = centers.select(
        F.col("distribution_center_id").alias("_dc"),
        F.col("name").alias("distribution_center_name"),
        F.col("latitude").alias("dc_latitude"),
        F.col("longitude").alias("dc_longitude"),
    )
    stock = availability.where(F.col("product_id").isNotNull()).select(
        F.col("product_id").alias("_pid"), "available_quantity", "sold_quantity"
    )
    h = history.join(dc, history["distribution_center_id"] == dc["_dc"], "left").join(
        stock, history["id"] == stock["_pid"], "left"
    )
    avail = F.coalesce(F.col("available_quantity"), F.lit(0).cast("long"))
    sold = F.coalesce(F.col("sold_quantity"), F.lit(0).cast("long"))
    margin = F.col("retail_price") - F.col("cost")
    return h.select(
        F.col("scd_id").alias("product_scd_id"),
        F.col("id").alias("product_id"),
        "valid_from", "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        F.col("name").alias("product_name"),
        "sku", "brand", "category", "department",
        F.col("cost").alias("product_cost"),
        "retail_price",
        margin.alias("profit_margin"),
        pct(margin, F.col("retail_price")).alias("profit_margin_pct"),
        "distribution_center_id", "distribution_center_name", "dc_latitude", "dc_longitude",
        avail.alias("available_quantity"),
        sold.alias("sold_quantity"),
        (avail + sold).alias("total_inventory"),
        F.when(avail == 0, "Out of Stock").when(avail < 10, "Low Stock").otherwise("In Stock").alias("stock_status"),
    )


# ---------------------------------------------------------------- facts


def _loaded_at(loaded_at: Column | None) -> Column:
    return (loaded_at if loaded_at is not None else F.current_timestamp()).cast("timestamp")


def order_line_totals(enriched: DataFrame) -> DataFrame:
    """Per order: line totals, costs, profit and status counts (repeated lines count).

    Lines are first reduced per (order, line id), so ``total_items`` (distinct
    line ids) is a plain count in the second step. An order has few lines, so
    they are dealt by order once, which serves both steps and the join with
    the orders.
    """
    per_line = enriched.repartition("order_id").groupBy("order_id", "order_item_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("sale_price").alias("_sale"),
        F.sum("inventory_cost").alias("_cost"),
        F.sum(F.col("sale_price") - F.col("inventory_cost")).alias("_profit"),
        F.count("sale_price").alias("_priced"),
        F.count_if(F.col("order_item_status") == "Returned").alias("_ret"),
        F.count_if(F.col("order_item_status") == "Cancelled").alias("_can"),
        F.count_if(F.col("order_item_status") == "Complete").alias("_com"),
    )
    return per_line.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("_sale").alias("total_sale_amount"),
        F.sum("_cost").alias("total_cost_amount"),
        F.sum("_profit").alias("total_profit_amount"),
        safe_div(F.sum("_sale"), F.sum("_priced")).alias("avg_item_price"),
        F.sum("_ret").cast("long").alias("returned_items_count"),
        F.sum("_can").cast("long").alias("cancelled_items_count"),
        F.sum("_com").cast("long").alias("completed_items_count"),
    )


def fact_orders(orders: DataFrame, enriched: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One row per staged order row with line totals, lead times and flags.

    Orders without lines get NULL totals and counts. Lead times are whole
    seconds over 3600, rounded to two places.
    """
    totals = order_line_totals(enriched).withColumnRenamed("order_id", "_oid")
    o = orders.join(totals, orders["order_id"] == totals["_oid"], "left")
    status = F.col("status")
    return o.select(
        "order_id", "user_id",
        status.alias("order_status"),
        F.col("gender").alias("customer_gender"),
        F.col("num_of_item").cast("long").alias("order_line_items"),
        F.col("created_at").alias("order_created_at"),
        F.col("updated_at").alias("order_updated_at"),
        F.col("shipped_at").alias("order_shipped_at"),
        F.col("delivered_at").alias("order_delivered_at"),
        F.col("returned_at").alias("order_returned_at"),
        F.to_date("created_at").alias("order_date"),
        F.to_date("shipped_at").alias("shipped_date"),
        F.to_date("delivered_at").alias("delivered_date"),
        "total_items", "total_sale_amount", "total_cost_amount", "total_profit_amount",
        pct(F.col("total_profit_amount"), F.col("total_sale_amount")).alias("profit_margin_pct"),
        "avg_item_price", "returned_items_count", "cancelled_items_count", "completed_items_count",
        elapsed_hours("shipped_at", "created_at").alias("hours_to_ship"),
        elapsed_hours("delivered_at", "shipped_at").alias("hours_in_transit"),
        elapsed_hours("delivered_at", "created_at").alias("hours_to_deliver"),
        _flag(status == "Returned").alias("is_returned"),
        _flag(status == "Cancelled").alias("is_cancelled"),
        _flag(status == "Complete").alias("is_completed"),
        _flag(F.col("returned_items_count") > 0).alias("has_returned_items"),
        _loaded_at(loaded_at).alias("loaded_at"),
    )


def fact_sales(
    enriched: DataFrame,
    products: DataFrame,
    users: DataFrame | None,
    loaded_at: Column | None = None,
) -> DataFrame:
    """One row per order line with profit, discount, lead times and current dimensions.

    ``products`` and ``users`` are the product and user dimensions; only their
    current versions are joined (one per key), so lines never multiply. Without
    ``users``, the customer columns are left out.
    """
    p = current_rows(products).select(
        F.col("product_id").alias("_pid"),
        "product_name",
        F.col("brand").alias("product_brand"),
        F.col("category").alias("product_category"),
        F.col("department").alias("product_department"),
        F.col("retail_price").alias("product_retail_price"),
        F.col("distribution_center_name"),
    )
    j = enriched.join(p, split_key(enriched["product_id"]) == split_key("_pid"), "left")
    customer = []
    if users is not None:
        u = current_rows(users).select(
            F.col("user_id").alias("_uid"),
            "customer_status",
            F.col("traffic_source").alias("customer_traffic_source"),
            F.col("state").alias("customer_state"),
            F.col("country").alias("customer_country"),
        )
        j = j.join(u, split_key(enriched["user_id"]) == split_key("_uid"), "left")
        customer = u.columns[1:]
    price, cost, retail = F.col("sale_price"), F.col("inventory_cost"), F.col("product_retail_price")
    status = F.col("order_item_status")
    return j.select(
        "order_item_id", "order_id", "user_id", "product_id", "inventory_item_id",
        F.to_date("order_item_created_at").alias("sale_date"),
        F.to_date("order_item_shipped_at").alias("shipped_date"),
        F.to_date("order_item_delivered_at").alias("delivered_date"),
        F.col("order_item_created_at").alias("sale_timestamp"),
        "order_item_updated_at", "order_item_shipped_at", "order_item_delivered_at", "order_item_returned_at",
        status.alias("sale_status"),
        "sale_price",
        cost.alias("cost_of_goods_sold"),
        (price - cost).alias("gross_profit"),
        pct(price - cost, price).alias("gross_margin_pct"),
        "product_name", "product_brand", "product_category", "product_department", "product_retail_price",
        (price - retail).alias("discount_amount"),
        F.when(retail > 0, pct(retail - price, retail)).otherwise(F.lit(0.0)).alias("discount_pct"),
        *customer,
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        "distribution_center_name",
        "inventory_created_at", "inventory_sold_at",
        day_diff("inventory_sold_at", "inventory_created_at").alias("days_in_inventory"),
        whole_hours("order_item_shipped_at", "order_item_created_at").alias("hours_to_ship"),
        whole_hours("order_item_delivered_at", "order_item_shipped_at").alias("hours_in_transit"),
        whole_hours("order_item_delivered_at", "order_item_created_at").alias("hours_to_deliver"),
        _flag(status == "Returned").alias("is_returned"),
        _flag(status == "Cancelled").alias("is_cancelled"),
        _flag(status == "Complete").alias("is_completed"),
        _flag(price < retail).alias("is_discounted"),
        _loaded_at(loaded_at).alias("loaded_at"),
    )


# ---------------------------------------------------------------- marts


def daily_kpis(orders_fact: DataFrame, sales_lines: DataFrame) -> DataFrame:
    """Daily totals over all order statuses; days without orders are absent.

    ``sales_lines`` is the sales fact (or the enriched lines it is built
    from): its rows per sale date give ``total_units_sold``.
    """
    day = orders_fact.groupBy(F.col("order_date").alias("date")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("total_sale_amount").alias("total_revenue"),
        F.sum("total_cost_amount").alias("total_cost"),
        F.sum("total_profit_amount").alias("total_profit"),
        F.sum("returned_items_count").cast("long").alias("total_returned_items"),
    )
    date_col = "sale_date" if "sale_date" in sales_lines.columns else None
    sale_date = F.col(date_col) if date_col else F.to_date("order_item_created_at")
    units = (
        sales_lines.select(sale_date.alias("_d"))
        .where(F.col("_d").isNotNull())
        .groupBy("_d")
        .agg(F.count(F.lit(1)).alias("total_units_sold"))
    )
    j = day.join(units, day["date"] == units["_d"], "left")
    return j.select(
        "date", "total_orders", "unique_customers", "total_revenue", "total_cost", "total_profit",
        "total_returned_items", "total_units_sold",
        r2(safe_div("total_revenue", "total_orders")).alias("avg_order_value"),
        pct(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
    )


# Event types that make up the funnel stages, in stage order.
FUNNEL_STAGES = ("product", "cart", "purchase")


def funnel_sessions(events: DataFrame) -> DataFrame:
    """Per (day, source, browser, session): which funnel stages the session reached.

    This first reduction is partitioned by session as well, so a popular
    source or browser never concentrates in one task; it is also the unit the
    streaming funnel stores.
    """
    et = F.col("event_type")
    return (
        events.where(et.isin(*FUNNEL_STAGES))
        .groupBy(
            F.to_date("created_at").alias("event_creation_date"), "traffic_source", "browser", "session_id"
        )
        .agg(*[F.max(et == s).alias(f"_has_{s}") for s in FUNNEL_STAGES])
    )


def funnel_from_sessions(sessions: DataFrame) -> DataFrame:
    """Funnel counts and rates per (day, source, browser) from per-session stage flags."""
    s = F.col("session_id").isNotNull()
    g = sessions.groupBy("event_creation_date", "traffic_source", "browser").agg(
        F.count_if(s).alias("total_sessions"),
        *[F.count_if(s & F.col(f"_has_{st}")).alias(f"{st}_count") for st in FUNNEL_STAGES],
    )
    return g.select(
        "event_creation_date", "traffic_source", "browser", "total_sessions",
        "product_count", "cart_count", "purchase_count",
        pct(F.col("cart_count"), F.col("product_count")).alias("view_to_cart_rate"),
        pct(F.col("purchase_count"), F.col("cart_count")).alias("cart_to_purchase_rate"),
        pct(F.col("purchase_count"), F.col("product_count")).alias("overall_conversion_rate"),
    )


def funnel_daily(events: DataFrame) -> DataFrame:
    """Daily funnel per traffic source and browser over staged events.

    Stages are unordered, so rates can pass 100; a session crossing midnight
    counts on both days. Counting is two plain aggregations (per session, then
    per group) rather than several distinct counts.
    """
    return funnel_from_sessions(funnel_sessions(events))


def product_performance(sales: DataFrame, products: DataFrame, count_returns: bool = False) -> DataFrame:
    """Per current product: completed-sales totals and stock, zero-filled.

    Returns are counted among completed sales, so ``returned_units`` is 0 by
    construction; ``count_returns=True`` counts returned sales instead (also
    included in the totals).
    """
    keep = F.col("is_completed") | F.col("is_returned") if count_returns else F.col("is_completed")
    s = sales.where(keep)
    g = s.groupBy(F.col("product_id").alias("_pid")).agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("order_item_id").alias("total_units_sold"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("sale_price").alias("total_revenue"),
        F.sum("cost_of_goods_sold").alias("total_cogs"),
        F.sum("gross_profit").alias("total_gross_profit"),
        F.count_if(F.col("is_discounted")).alias("discounted_sales_count"),
        F.sum(F.when(F.col("is_discounted"), F.col("discount_amount"))).alias("total_discount_amount"),
        F.count_if(F.col("is_returned")).alias("returned_units"),
        F.count(F.lit(1)).alias("_rows"),
    )
    p = current_rows(products)
    j = p.join(g, p["product_id"] == g["_pid"], "left")
    zl, zd = F.lit(0).cast("long"), F.lit(0.0)
    return j.select(
        "product_id", "product_name", "sku", "brand", "category", "department",
        "product_cost", "retail_price",
        F.col("available_quantity").alias("current_stock"),
        F.col("sold_quantity").alias("lifetime_sold_quantity"),
        "stock_status",
        F.coalesce("total_orders", zl).alias("total_orders"),
        F.coalesce("total_units_sold", zl).alias("total_units_sold"),
        F.coalesce("unique_customers", zl).alias("unique_customers"),
        F.coalesce("total_revenue", zd).alias("total_revenue"),
        F.coalesce("total_cogs", zd).alias("total_cogs"),
        F.coalesce("total_gross_profit", zd).alias("total_gross_profit"),
        F.coalesce("discounted_sales_count", zl).alias("discounted_sales_count"),
        F.coalesce("total_discount_amount", zd).alias("total_discount_amount"),
        F.coalesce("returned_units", zl).alias("returned_units"),
        F.coalesce(pct(F.col("returned_units"), F.col("_rows")), zd).alias("return_rate_pct"),
        "distribution_center_id", "distribution_center_name",
    )


def cohort_retention(cohorts: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Monthly cohorts: active users, revenue and orders in each later month.

    Activity is aggregated per user and month before the join to the cohorts,
    and the join is an equi-join on the user with ``activity >= cohort`` as a
    residual condition.
    """
    size = (
        cohorts.where(F.col("user_id").isNotNull() & F.col("cohort_month").isNotNull())
        .groupBy("cohort_month")
        .agg(F.count_distinct("user_id").alias("cohort_size"))
    )
    activity = (
        orders_fact.where(~F.col("is_cancelled") & F.col("user_id").isNotNull())
        .select("user_id", "order_id", "total_sale_amount", month_start("order_created_at").alias("activity_month"))
        .where(F.col("activity_month").isNotNull())
        .groupBy("user_id", "activity_month")
        .agg(
            F.sum("total_sale_amount").alias("_revenue"),
            F.count_distinct("order_id").alias("_orders"),
        )
    )
    c = cohorts.where(F.col("user_id").isNotNull() & F.col("cohort_month").isNotNull()).select(
        F.col("user_id").alias("_cu"), "cohort_month", "cohort_label", "cohort_year", "cohort_month_num"
    )
    j = c.join(
        activity, (c["_cu"] == activity["user_id"]) & (activity["activity_month"] >= c["cohort_month"]), "inner"
    )
    per = j.groupBy("cohort_month", "cohort_label", "cohort_year", "cohort_month_num", "activity_month").agg(
        F.count_distinct("user_id").alias("retained_users"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("_rev"),
        F.sum("_orders").cast("long").alias("total_orders"),
    )
    out = per.join(size, "cohort_month")
    return out.select(
        "cohort_month", "cohort_label", "cohort_year", "cohort_month_num", "activity_month",
        month_index("activity_month", "cohort_month").alias("period_number"),
        "cohort_size", "retained_users",
        pct(F.col("retained_users"), F.col("cohort_size")).alias("retention_rate_pct"),
        r2("_rev").alias("total_revenue"),
        r2(safe_div("_rev", "retained_users")).alias("revenue_per_retained_user"),
        r2(safe_div("_rev", "cohort_size")).alias("revenue_per_cohort_user"),
        "total_orders",
        r2(safe_div("total_orders", "retained_users")).alias("orders_per_retained_user"),
    )

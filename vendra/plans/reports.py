"""Reports and analyses over the marts.

Besides the standard sales reports this module holds the operational
analyses of the shop: category and centre performance, return rates,
customer revenue, repeat purchases, sessions, shipping distance, stock
aging, approximate traffic and delivery-time quantiles, and point-in-time
reconstructions of orders and customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendra.functions.columns import day_diff, distance_km, month_start, pct, r2, safe_div, split_key, to_ts
from vendra.operators.history import current_rows, point_in_time_join
from vendra.operators.merge import latest_per_key


def monthly_sales_growth(orders_fact: DataFrame) -> DataFrame:
    """Monthly revenue and orders (all statuses) with growth against the previous month that has orders.

    The months table is tiny (one row per month), so the ``lag`` window over
    it runs in one partition by design.
    """
    monthly = orders_fact.groupBy(month_start("order_date").alias("sale_month")).agg(
        F.sum("total_sale_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    w = Window.orderBy(F.col("sale_month").asc_nulls_first())
    prev_rev, prev_ord = F.lag("revenue").over(w), F.lag("orders").over(w)
    return monthly.select(
        "sale_month",
        "revenue",
        pct(F.col("revenue") - prev_rev, prev_rev).alias("revenue_growth_pct"),
        "orders",
        pct(F.col("orders") - prev_ord, prev_ord).alias("orders_growth_pct"),
    ).orderBy(F.col("sale_month").desc_nulls_last())


def top_brands(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` brands with the highest completed revenue (ties by brand, NULL last)."""
    g = sales.where(F.col("is_completed")).groupBy("product_brand").agg(
        F.sum("sale_price").alias("total_revenue"),
        F.sum("gross_profit").alias("total_profit"),
        F.count(F.lit(1)).alias("units_sold"),
    )
    return (
        g.select(
            "product_brand", "total_revenue", "total_profit", "units_sold",
            pct(F.col("total_profit"), F.col("total_revenue")).alias("profit_margin_pct"),
        )
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_brand").asc_nulls_last())
        .limit(k)
    )


def monthly_revenue_profit(orders_fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Revenue and profit per calendar month label; dates outside the calendar form one NULL group."""
    cal = calendar.select(F.col("date_day").alias("_day"), "year_month")
    j = orders_fact.join(F.broadcast(cal), orders_fact["order_date"] == cal["_day"], "left")
    return (
        j.groupBy("year_month")
        .agg(F.sum("total_sale_amount").alias("total_revenue"), F.sum("total_profit_amount").alias("total_profit"))
        .orderBy(F.col("year_month").asc_nulls_first())
    )


def order_detail_report(
    orders_fact: DataFrame, calendar: DataFrame, users: DataFrame, current_only: bool = False
) -> DataFrame:
    """Order listing with calendar labels and customer attributes.

    Each order meets every version of its user, so it repeats once per
    version; ``current_only=True`` keeps the current version only.
    """
    cal = calendar.select(F.col("date_day").alias("_day"), "year_month", "year_quarter")
    u = current_rows(users) if current_only else users
    u = u.select(F.col("user_id").alias("_uid"), F.col("country").alias("customer_country"), F.col("traffic_source"))
    j = orders_fact.join(F.broadcast(cal), orders_fact["order_date"] == cal["_day"], "left").join(
        u, orders_fact["user_id"] == u["_uid"], "left"
    )
    return j.select(
        "order_id", "order_date", "year_month", "year_quarter", "total_sale_amount",
        "total_profit_amount", "hours_to_deliver", "customer_country", "traffic_source", "order_status",
    )


def retention_heatmap(retention: DataFrame) -> DataFrame:
    """Cohort x period retention grid; cells without activity are absent."""
    return retention.select("cohort_label", "period_number", "retention_rate_pct").orderBy(
        "cohort_label", "period_number"
    )


def retention_at_period(retention: DataFrame, n: int = 3) -> DataFrame:
    """Per cohort: its size and retention at period ``n`` (NULL without activity then)."""
    return retention.groupBy("cohort_label").agg(
        F.max("cohort_size").alias("cohort_size"),
        F.max(F.when(F.col("period_number") == n, F.col("retention_rate_pct"))).alias("m3_retention"),
    )


# ---------------------------------------------------------------- sales analyses


def category_monthly_sales(sales: DataFrame) -> DataFrame:
    """Monthly completed revenue, profit, units and orders by department and category."""
    return sales.where(F.col("is_completed")).groupBy(
        month_start("sale_date").alias("sale_month"), "product_department", "product_category"
    ).agg(
        F.sum("sale_price").alias("revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        F.count(F.lit(1)).alias("units"),
        F.count_distinct("order_id").alias("orders"),
        r2(F.avg("discount_pct")).alias("avg_discount_pct"),
    )


def brand_return_rates(sales: DataFrame) -> DataFrame:
    """Return rate per brand over completed and returned sales."""
    s = sales.where(F.col("sale_status").isin("Complete", "Returned"))
    g = s.groupBy("product_brand").agg(
        F.count(F.lit(1)).alias("sold_units"),
        F.count_if(F.col("is_returned")).alias("returned_units"),
        F.sum(F.when(F.col("is_returned"), F.col("sale_price"))).alias("_ret_rev"),
    )
    return g.select(
        "product_brand", "sold_units", "returned_units",
        pct(F.col("returned_units"), F.col("sold_units")).alias("return_rate_pct"),
        F.coalesce(F.col("_ret_rev"), F.lit(0.0)).alias("returned_revenue"),
    )


def centre_monthly_fulfilment(lines: DataFrame, centers: DataFrame) -> DataFrame:
    """Monthly fulfilment per distribution centre of the stock unit.

    ``lines`` is the sales fact or the enriched lines: only the line's own
    stamps, status and the unit's centre are read, so no dimension is needed.
    """
    if "sale_date" not in lines.columns:
        lines = lines.select(
            F.col("product_distribution_center_id").alias("distribution_center_id"),
            F.to_date("order_item_created_at").alias("sale_date"),
            "order_item_shipped_at", "order_item_delivered_at",
            F.coalesce(F.col("order_item_status") == "Returned", F.lit(False)).alias("is_returned"),
            F.timestamp_diff("HOUR", F.col("order_item_created_at"), F.col("order_item_shipped_at"))
            .cast("double").alias("hours_to_ship"),
        )
    g = lines.groupBy("distribution_center_id", month_start("sale_date").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("order_item_shipped_at").alias("shipped_lines"),
        F.count("order_item_delivered_at").alias("delivered_lines"),
        F.count_if(F.col("is_returned")).alias("returned_lines"),
        r2(F.avg("hours_to_ship")).alias("avg_hours_to_ship"),
    )
    dc = centers.select(F.col("distribution_center_id").alias("_dc"), F.col("name").alias("centre_name"))
    j = g.join(dc, g["distribution_center_id"] == dc["_dc"], "left")
    return j.select(
        "distribution_center_id", "sale_month", "centre_name", "lines", "shipped_lines",
        "delivered_lines", "returned_lines", "avg_hours_to_ship",
    )


def latest_user_rows(users: DataFrame) -> DataFrame:
    """The staged row with the greatest ``updated_at`` per user id."""
    return latest_per_key(users.where(F.col("user_id").isNotNull()), ["user_id"], [F.col("updated_at")])


def traffic_source_revenue(orders_fact: DataFrame, users: DataFrame) -> DataFrame:
    """Monthly revenue, orders and buyers by the customer's acquisition source (non-cancelled orders)."""
    src = latest_user_rows(users.select("user_id", "updated_at", "traffic_source")).select(
        F.col("user_id").alias("_uid"), "traffic_source"
    )
    o = orders_fact.where(~F.col("is_cancelled"))
    j = o.join(src, split_key(o["user_id"]) == split_key("_uid"), "left")
    g = j.groupBy(month_start("order_date").alias("order_month"), "traffic_source").agg(
        F.sum("total_sale_amount").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
    )
    return g.select(
        "order_month", "traffic_source", "revenue", "orders", "buyers",
        r2(safe_div("revenue", "buyers")).alias("revenue_per_buyer"),
    )


def customer_revenue_summary(users: DataFrame, orders_fact: DataFrame) -> DataFrame:
    """Per current customer: status, country, source, non-cancelled orders, revenue and AOV."""
    o = orders_fact.where(~F.col("is_cancelled") & F.col("user_id").isNotNull())
    per_order = o.groupBy("user_id", "order_id").agg(
        F.sum("total_sale_amount").alias("_rev"), F.max("order_date").alias("_last")
    )
    per_user = per_order.groupBy(F.col("user_id").alias("_uid")).agg(
        F.count(F.lit(1)).alias("_orders"),
        F.sum("_rev").alias("_revenue"),
        F.max("_last").alias("last_order_date"),
    )
    cur = current_rows(users)
    j = cur.join(per_user, cur["user_id"] == per_user["_uid"], "left")
    orders = F.coalesce(F.col("_orders"), F.lit(0).cast("long"))
    revenue = F.coalesce(F.col("_revenue"), F.lit(0.0))
    return j.select(
        "user_id", "customer_status", "country", "traffic_source",
        orders.alias("orders"),
        revenue.alias("revenue"),
        r2(safe_div(revenue, orders)).alias("avg_order_value"),
        "last_order_date",
    )


def repeat_purchase_gaps(orders_fact: DataFrame) -> DataFrame:
    """Each buyer's non-cancelled orders numbered in time order, with days since the previous one.

    The window is partitioned by user. A buyer's orders are few compared with
    the table, and Spark's window operator spills to disk, so even a very
    heavy buyer is processed without holding its orders in memory.
    """
    o = (
        orders_fact.where(
            ~F.col("is_cancelled") & F.col("user_id").isNotNull() & F.col("order_created_at").isNotNull()
        )
        .groupBy("user_id", "order_id")
        .agg(F.min("order_created_at").alias("order_created_at"))
    )
    w = Window.partitionBy("user_id").orderBy("order_created_at", "order_id")
    prev_id, prev_at = F.lag("order_id").over(w), F.lag("order_created_at").over(w)
    return o.select(
        "user_id", "order_id", "order_created_at",
        F.row_number().over(w).cast("long").alias("order_number"),
        prev_id.alias("prev_order_id"),
        prev_at.alias("prev_order_created_at"),
        day_diff(F.col("order_created_at"), prev_at).alias("days_since_prev"),
    )


# ---------------------------------------------------------------- clickstream


def session_summary(events: DataFrame) -> DataFrame:
    """One row per session: span, distinct events, first source and browser, stages reached.

    Events are first reduced per (session, event id), which removes repeated
    deliveries, then per session. A session is short, also a crawler's, so the
    events are dealt by session once for both steps.
    """
    et = F.col("event_type")
    per_event = events.where(F.col("session_id").isNotNull()).repartition("session_id").groupBy("session_id", "event_id").agg(
        F.min("created_at").alias("_first"),
        F.max("created_at").alias("_last"),
        F.min("user_id").alias("_user"),
        F.min(F.struct("created_at", "traffic_source", "browser")).alias("_src"),
        *[F.max(et == s).alias(f"_has_{s}") for s in ("product", "cart", "purchase")],
    )
    dated = F.struct(
        F.col("_src.created_at").isNull().alias("_undated"),
        F.col("_src.created_at").alias("created_at"),
        F.col("event_id"),
        F.col("_src.traffic_source").alias("traffic_source"),
        F.col("_src.browser").alias("browser"),
    )
    s = per_event.groupBy("session_id").agg(
        F.min("_first").alias("started_at"),
        F.max("_last").alias("ended_at"),
        F.min("_user").alias("user_id"),
        F.count(F.lit(1)).alias("event_count"),
        F.min(dated).alias("_origin"),
        *[F.coalesce(F.max(f"_has_{st}"), F.lit(False)).alias(f"reached_{st}") for st in ("product", "cart", "purchase")],
    )
    return s.select(
        "session_id", "user_id", "started_at", "ended_at",
        F.timestamp_diff("SECOND", F.col("started_at"), F.col("ended_at")).alias("duration_seconds"),
        "event_count",
        F.col("_origin.traffic_source").alias("traffic_source"),
        F.col("_origin.browser").alias("browser"),
        "reached_product", "reached_cart", "reached_purchase",
        (F.to_date("started_at") != F.to_date("ended_at")).alias("crosses_midnight"),
    )


def approx_daily_visitors(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct sessions and signed-in visitors per day and source.

    HyperLogLog sketches (Apache DataSketches, 2^14 registers, about 0.8%
    standard error) merge across partitions without a shuffle of raw keys.
    For small groups the sketch is in its exact list/set mode, and the
    estimate is rounded to a whole count.
    """
    g = events.where(F.col("created_at").isNotNull()).groupBy(
        F.to_date("created_at").alias("event_date"), "traffic_source"
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_agg("session_id", lg_config_k).alias("_s"),
        F.hll_sketch_agg("user_id", lg_config_k).alias("_u"),
    )
    return g.select(
        "event_date", "traffic_source", "events",
        F.round(F.hll_sketch_estimate("_s")).cast("double").alias("approx_sessions"),
        F.round(F.hll_sketch_estimate("_u")).cast("double").alias("approx_users"),
    )


def approx_delivery_hours_quantiles(orders_fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery hours per order month.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and returns values that occur in the group.
    """
    q = F.percentile_approx("hours_to_deliver", [0.5, 0.9, 0.99], accuracy)
    g = orders_fact.where(F.col("hours_to_deliver").isNotNull()).groupBy(
        month_start("order_date").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("n_orders"), q.alias("_q"))
    return g.select(
        "order_month", "n_orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


# ---------------------------------------------------------------- stock and distance


# Stock age buckets: (label, lowest age in days, highest age in days), inclusive.
AGE_BUCKETS = (("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365))


def inventory_aging(units: DataFrame, as_of: str = "2026-01-01") -> DataFrame:
    """Unsold stock per centre and age bucket, with cost and retail value."""
    age = F.datediff(F.to_date(F.lit(as_of)), F.to_date("created_at"))
    bucket = F.when(age.isNull(), F.lit(None).cast("string")).when(age < 0, "future")
    for label, lo, hi in AGE_BUCKETS:
        bucket = bucket.when(age.between(lo, hi), label)
    bucket = bucket.otherwise(">365")
    return (
        units.where(F.col("sold_at").isNull())
        .groupBy(F.col("product_distribution_center_id").alias("distribution_center_id"), bucket.alias("age_bucket"))
        .agg(
            F.count(F.lit(1)).alias("units"),
            F.sum("cost").alias("stock_cost"),
            F.sum("product_retail_price").alias("retail_value"),
        )
    )


def shipping_distance_per_item(
    enriched: DataFrame, users: DataFrame, centers: DataFrame, closest: DataFrame
) -> DataFrame:
    """Per sold line with a fulfilling centre: distance to it versus the nearest centre.

    ``closest`` is the nearest-centre table of the latest user rows.
    """
    latest = latest_user_rows(users.select("user_id", "updated_at", "latitude", "longitude")).select(
        F.col("user_id").alias("_uid"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    near = closest.groupBy(F.col("user_id").alias("_cu")).agg(
        F.min(F.struct("distance_in_kms", "distribution_center_id")).alias("_n")
    )
    dc = centers.select(F.col("distribution_center_id").alias("_dc"), F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon"))
    lines = enriched.where(F.col("product_distribution_center_id").isNotNull())
    j = (
        lines.join(latest.join(near, F.col("_uid") == F.col("_cu"), "full"), split_key(lines["user_id"]) == split_key(F.coalesce("_uid", "_cu")), "left")
        .join(dc, lines["product_distribution_center_id"] == dc["_dc"], "left")
    )
    fulfil = distance_km(F.col("_lon"), F.col("_lat"), F.col("_dlon"), F.col("_dlat"))
    return j.select(
        "order_item_id", "user_id",
        F.col("product_distribution_center_id").alias("distribution_center_id"),
        fulfil.alias("fulfil_km"),
        F.col("_n.distribution_center_id").alias("closest_distribution_center_id"),
        F.col("_n.distance_in_kms").alias("closest_km"),
        (fulfil - F.col("_n.distance_in_kms")).alias("extra_km"),
    )


# ---------------------------------------------------------------- point in time


def orders_as_of(orders: DataFrame, changes: DataFrame, as_of: str | Column = "2025-07-01 00:00:00") -> DataFrame:
    """Every order as it stood at ``as_of``, from the orders table and its change feed.

    Candidates are versions stamped at or before ``as_of``. The winner per
    order has the greatest ``updated_at``; on a tie a feed row beats a table
    row and a greater ``change_id`` beats a smaller one.
    """
    cut = to_ts(as_of) if isinstance(as_of, str) else as_of
    cols = orders.columns
    base = orders.select(*cols, F.lit(0).alias("_src"), F.lit(None).cast("long").alias("_change"))
    feed = changes.select(*cols, F.lit(1).alias("_src"), F.col("change_id").alias("_change"))
    cand = base.unionByName(feed).where(F.col("updated_at").isNotNull() & (F.col("updated_at") <= cut))
    latest = latest_per_key(cand, ["order_id"], [F.col("updated_at"), F.col("_src"), F.col("_change")])
    return latest.select(*cols)


def point_in_time_sales(items: DataFrame, user_history: DataFrame) -> DataFrame:
    """Order lines with the customer's attributes as they were at the moment of sale."""
    h = user_history.select(
        F.col("id").alias("_hid"), "valid_from", "valid_to",
        F.col("scd_id").alias("user_scd_id"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("country").alias("customer_country"),
        F.col("traffic_source").alias("customer_traffic_source"),
    )
    j = point_in_time_join(items, h, "user_id", "_hid", "created_at")
    return j.select(
        "order_item_id", "user_id",
        F.col("created_at").alias("sale_timestamp"),
        "sale_price", "user_scd_id", "customer_city", "customer_state", "customer_country",
        "customer_traffic_source",
    )


def product_price_history(product_history: DataFrame) -> DataFrame:
    """Retail price per product version with the previous version's price and the change."""
    w = Window.partitionBy("id").orderBy("valid_from")
    prev = F.lag("retail_price").over(w)
    return product_history.select(
        F.col("id").alias("product_id"), "valid_from", "valid_to", "retail_price",
        prev.alias("prev_retail_price"),
        pct(F.col("retail_price") - prev, prev).alias("price_change_pct"),
    )

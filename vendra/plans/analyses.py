"""Operational analyses over the staged tables: stock, sessions, baskets, and the gate for bad orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendra.functions.columns import month_start, pct, safe_div, to_ts
from vendra.operators.rolling import rolling_distinct
from vendra.plans.checks import ORDER_STATUSES, _not_null_rules
from vendra.plans.marts import FUNNEL_STAGES


def stock_turnover(units: DataFrame, lines: DataFrame, first: str = "2019-01-01", last: str = "2025-12-31") -> DataFrame:
    """Per product and month, units sold over average units in stock.

    A unit is in stock from its creation date up to the day before its sale.
    Units are first reduced to arrivals and departures per product and month;
    running totals over a product's months then give its stock on every day,
    so no row is made per unit and month.
    """
    start, end = F.lit(first).cast("date"), F.date_add(F.lit(last).cast("date"), 1)
    came = F.greatest(F.to_date("created_at"), start)
    went = F.coalesce(F.to_date("sold_at"), end)
    stays = units.where(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
    stays = stays.select("product_id", came.alias("came"), F.least(went, end).alias("went")).where("came < went")
    move = lambda day, n: F.struct(F.col(day).alias("day"), F.lit(n).alias("n"))
    moves = stays.select("product_id", F.explode(F.array(move("came", 1), move("went", -1))).alias("m"))
    rest = F.datediff(F.last_day("m.day"), "m.day") + 1
    moved = moves.groupBy("product_id", month_start("m.day").alias("month")).agg(
        F.sum("m.n").alias("change"), F.sum(F.col("m.n") * rest).alias("partial")
    )
    sale = month_start("created_at")
    sold = (
        lines.where(F.col("product_id").isNotNull() & (F.to_date("created_at") >= start) & (F.to_date("created_at") < end))
        .select("product_id", sale.alias("month"), "order_item_id")
        .distinct()
        .groupBy("product_id", "month")
        .agg(F.count(F.lit(1)).alias("units_sold"))
    )
    products = moved.select("product_id").union(sold.select("product_id")).distinct()
    every = F.sequence(start, F.date_sub(end, 1), F.expr("interval 1 month"))
    months = products.select("product_id", F.explode(every).alias("month"))
    before = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    days = F.dayofmonth(F.last_day("month"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    held = zero(F.sum("change").over(before)) * days + zero("partial")
    full = months.join(moved, ["product_id", "month"], "left").join(sold, ["product_id", "month"], "left")
    out = full.select("product_id", "month", zero("units_sold").alias("units_sold"), (held / days).alias("avg_units_in_stock"))
    out = out.where("units_sold > 0 or avg_units_in_stock > 0")
    return out.withColumn("turnover", safe_div("units_sold", "avg_units_in_stock"))


def session_funnel_ordered(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Daily funnel in which a stage counts only after the stage before it in the session.

    ``sessions`` (the session summary) gives each session's day, source and
    browser. A cart must follow the first product view, and a purchase such a
    cart; a NULL ``sequence_number`` follows nothing.
    """
    kind, at = F.col("event_type"), F.col("sequence_number")
    rows = events.where(F.col("session_id").isNotNull() & kind.isin(*FUNNEL_STAGES))
    rows = rows.select("session_id", "event_type", "sequence_number")
    whole = Window.partitionBy("session_id")
    viewed = F.min(F.when(kind == "product", at)).over(whole)
    bought = F.max(F.when(kind == "purchase", at)).over(whole)
    cart = (kind == "cart") & (at > F.col("viewed"))
    reached = (
        rows.select("*", viewed.alias("viewed"), bought.alias("bought"))
        .groupBy("session_id")
        .agg(
            F.max(kind == "product").alias("product"),
            F.max(F.coalesce(cart, F.lit(False))).alias("cart"),
            F.max(F.coalesce(cart & (at < F.col("bought")), F.lit(False))).alias("purchase"),
        )
    )
    day = F.to_date("started_at").alias("session_date")
    counts = reached.join(sessions.select("session_id", day, "traffic_source", "browser"), "session_id")
    counts = counts.groupBy("session_date", "traffic_source", "browser").agg(
        F.count(F.lit(1)).alias("total_sessions"), *[F.count_if(F.col(s)).alias(f"{s}_count") for s in FUNNEL_STAGES]
    )
    return counts.select(
        "*",
        pct(F.col("cart_count"), F.col("product_count")).alias("view_to_cart_rate"),
        pct(F.col("purchase_count"), F.col("cart_count")).alias("cart_to_purchase_rate"),
        pct(F.col("purchase_count"), F.col("product_count")).alias("overall_conversion_rate"),
    )


def dim_date_report(calendar: DataFrame, kpis: DataFrame) -> DataFrame:
    """Daily KPIs on every day of the calendar; days without orders have zero counts and sums."""
    counts = ("total_orders", "unique_customers", "total_returned_items", "total_units_sold")
    sums = ("total_revenue", "total_cost", "total_profit")
    joined = calendar.join(kpis, calendar["date_day"] == kpis["date"], "left").na.fill(0, [*counts, *sums])
    return joined.select(
        "date_day", "year_month", "year_quarter", "day_name", "is_weekend", "total_orders", "unique_customers", *sums,
        "total_returned_items", "total_units_sold", "avg_order_value", "profit_margin_pct",
    ).orderBy("date_day")


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, with confidence both ways and lift over chance.

    Orders hold a few products each; pairs are counted before they are shuffled.
    """
    held = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    a, b = (held.select("order_id", F.col("product_id").alias(f"product_{s}")) for s in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("orders_together"))
    for s in "ab":
        own = single.select(F.col("product_id").alias(f"product_{s}"), F.col("orders").alias(f"orders_{s}"))
        pairs = pairs.join(own, f"product_{s}")
    total = held.groupBy("order_id").count().agg(F.count(F.lit(1)).alias("n"))
    together, n_a, n_b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return pairs.join(F.broadcast(total)).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / n_a).alias("confidence_a_to_b"),
        (together / n_b).alias("confidence_b_to_a"),
        (together * F.col("n") / (n_a * n_b)).alias("lift"),
    )


def order_rules(orders: DataFrame, lines: DataFrame, run_ts: str | Column = "2026-01-10 00:00:00") -> DataFrame:
    """Every distinct order row with ``broken_rules``, the names of the rules it breaks, and ``accepted``.

    The rules are those of the data tests on orders; '' means that none is broken.
    """
    now = to_ts(run_ts) if isinstance(run_ts, str) else run_ts
    found = lines.distinct().groupBy(F.col("order_id").alias("_oid")).agg(F.count(F.lit(1)).alias("_lines"))
    rows = orders.distinct().withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("order_id")))
    rows = rows.join(found, rows["order_id"] == found["_oid"], "left")
    c, s, d, r = (F.col(x) for x in ("created_at", "shipped_at", "delivered_at", "returned_at"))
    status = F.col("status")
    missing = F.lit(False)
    for model, column, when in _not_null_rules():
        if model == "stg_orders":
            missing |= F.col(column).isNull() & (F.lit(True) if when is None else F.coalesce(when, F.lit(False)))
    disorder = (s < c) | (d < s) | (r < d) | ((status == "Complete") & d.isNull()) | ((status == "Returned") & r.isNull())
    rules = {
        "unique": F.col("_rows") > 1,
        "not_null": missing,
        "accepted_values": ~status.isin(*ORDER_STATUSES),
        "future_date": c > now,
        "item_count": F.col("num_of_item") != F.coalesce("_lines", F.lit(0)),
        "status_transition": disorder,
    }
    broken = F.concat_ws(",", *[F.when(rule, name) for name, rule in rules.items()])
    return rows.select(*orders.columns, broken.alias("broken_rules"), (broken == "").alias("accepted"))


def active_customers(events: DataFrame, orders: DataFrame, first: str = "2019-01-01", last: str = "2025-12-31") -> DataFrame:
    """Distinct visitors and buyers of each day and of the 7 and 30 days that end with it.

    Buyers are customers with an order that was not cancelled. Every day of the
    calendar has a row.
    """
    lengths = lambda name: {f"{name}_{n}d": n for n in (1, 7, 30)}
    bought = orders.where(~F.col("status").eqNullSafe("Cancelled"))
    count = lambda df, name: rolling_distinct(
        df.select("user_id", F.to_date("created_at").alias("day")), "user_id", "day", lengths(name), first, last
    )
    return count(events, "visitors").join(count(bought, "buyers"), "day")

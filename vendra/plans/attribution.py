"""Crediting order revenue to the customer's sessions before the order.

An order is matched with its sessions of the last days by three joins instead of
one over all pairs. Whole days inside the order's window come from counts per
day, whole hours of the two days at its ends from counts per hour, and only in
the two hours at its ends are sessions compared one by one. The counts of a
longer period are joined as one list per source and summed at once, so an order
makes a few rows per source however busy its customer is, and every join has a
period of time in its key, which spreads a busy customer over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.functions.columns import month_start

_SECOND = 1_000_000
_HOUR = 3600 * _SECOND
_DAY = 24 * _HOUR

#: Each step counts sessions by its first period and joins them by its second, in microseconds.
_STEPS = ((_DAY, 32 * _DAY), (_HOUR, _DAY), (1, _HOUR))


def _period(at: Column, length: int) -> Column:
    return F.floor(at / length) if length > 1 else at


def touches(orders: DataFrame, sessions: DataFrame, days: int) -> DataFrame:
    """Counts of each order's sessions within ``days`` days before it, both ends included.

    ``orders`` has ``order`` (any key), ``user_id`` and ``at``; ``sessions`` has
    ``user_id``, ``at``, ``session_id`` and ``source``; both times are in
    microseconds. Returns rows of ``order``, ``source``, ``n`` and the earliest
    and latest session among them as structs ``first`` and ``last``. An order
    may have several rows of one source.
    """
    begin, end = F.col("at") - days * _DAY, F.col("at") + 1
    found = []
    for k, (size, key) in enumerate(_STEPS):
        session = F.struct("at", "session_id", "source")
        periods = (_period(F.col("at"), length).alias(c) for c, length in (("piece", size), ("key", key)))
        counts = sessions.select("user_id", "at", "session_id", "source", *periods)
        counts = counts.repartition("user_id", "key").groupBy("user_id", "key", "source", "piece").agg(
            F.count("*").alias("n"), F.min(session).alias("first"), F.max(session).alias("last")
        )
        counts = counts.groupBy("user_id", "key", "source").agg(F.collect_list(F.struct("piece", "n", "first", "last")).alias("pieces"))
        ends = F.array_distinct(F.array(_period(begin, key), _period(end - 1, key)))
        keys = F.sequence(F.array_min(ends), F.array_max(ends)) if k == 0 else ends
        asked = orders.select("order", "user_id", begin.alias("begin"), end.alias("end"), F.explode(keys).alias("key"))

        def taken(p: Column) -> Column:
            inside = lambda length: (_period(p["piece"] * size, length) * length >= F.col("begin")) & (
                (_period(p["piece"] * size, length) + 1) * length <= F.col("end")
            )
            # What a longer period holds has been counted.
            return inside(size) & ~inside(key) if k else inside(size)

        pieces = asked.join(counts, ["user_id", "key"]).select("order", "source", F.filter("pieces", taken).alias("pieces"))
        found.append(pieces.where(F.size("pieces") > 0).select(
            "order", "source", F.aggregate("pieces.n", F.lit(0).cast("bigint"), lambda s, n: s + n).alias("n"),
            F.array_min("pieces.first").alias("first"), F.array_max("pieces.last").alias("last"),
        ))
    return reduce(DataFrame.union, found)


def channel_attribution(orders_fact: DataFrame, sessions: DataFrame, days: int = 30) -> DataFrame:
    """Monthly revenue of orders that were not cancelled by the traffic source that led to them.

    The source of the first session in the ``days`` days before an order gets
    its revenue as first touch, that of the last session as last touch, and for
    the linear figure all sessions share it equally. Orders without a session
    go to the NULL source.
    """
    known = ~F.col("is_cancelled") & F.col("order_id").isNotNull() & F.col("user_id").isNotNull() & F.col("order_created_at").isNotNull()
    orders = orders_fact.where(known).groupBy("order_id", "user_id", "order_created_at").agg(
        F.coalesce(F.max("total_sale_amount"), F.lit(0.0)).alias("revenue")
    )
    orders = orders.select(
        F.struct("order_id", "user_id", "order_created_at").alias("order"), "user_id", F.unix_micros("order_created_at").alias("at"), "revenue"
    ).repartition("order")  # read by every step, and once more for orders without a session
    visits = sessions.where(F.col("user_id").isNotNull() & F.col("started_at").isNotNull()).select(
        "user_id", F.unix_micros("started_at").alias("at"), "session_id", F.col("traffic_source").alias("source")
    )
    found = touches(orders, visits, days).groupBy("order").agg(
        F.sum("n").alias("n"), F.min("first")["source"].alias("first"), F.max("last")["source"].alias("last"),
        F.collect_list(F.struct("source", "n")).alias("sources"),
    )
    per_order = orders.select("order", "revenue").join(found, "order", "left")
    revenue, zero = F.col("revenue"), F.lit(0.0)
    credit = lambda source, first, last, linear, orders: F.struct(
        source.alias("traffic_source"), first.alias("first"), last.alias("last"), linear.alias("linear"), F.lit(orders).alias("orders")
    )
    ends = F.array(credit(F.col("first"), revenue, zero, zero, 0), credit(F.col("last"), zero, revenue, zero, 1))
    shares = F.transform("sources", lambda s: credit(s["source"], zero, zero, revenue * s["n"] / F.col("n"), 0))
    alone = F.array(credit(F.lit(None).cast("string"), zero, zero, revenue, 0))
    credits = F.concat(ends, F.when(F.size("sources") > 0, shares).otherwise(alone))
    return per_order.select(month_start("order.order_created_at").alias("order_month"), F.inline(credits)).groupBy("order_month", "traffic_source").agg(
        F.sum("first").alias("first_touch_revenue"), F.sum("last").alias("last_touch_revenue"),
        F.sum("linear").alias("linear_revenue"), F.sum("orders").cast("bigint").alias("last_touch_orders"),
    )

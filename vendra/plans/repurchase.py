"""How likely each past buyer is to order again, learned from earlier behaviour.

Time before the cutoff is cut into spans as long as the one to be predicted. A
buyer's orders and visits are reduced to one entry per span, from which the
features of any earlier moment follow. The model learns from the moments one to
four spans before the cutoff, each with the span after it as the outcome, and
then scores the cutoff itself. Nothing from the cutoff on enters a score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.functions.columns import to_ts

#: Earlier moments to learn from; four spans of 90 days see every season once.
MOMENTS = 4

_DAY = 86_400

_FEATURES = (
    "orders", "orders_lately", "orders_this_year", "days_since_order", "days_since_first", "pace",
    "visits_lately", "visits_this_year", "days_since_visit",
)


def _activity(rows: DataFrame, cutoff: Column, days: int, count: str, last: str) -> DataFrame:
    """Per customer and span before the cutoff (0 is the latest): how many rows of ``at``, and the first and last."""
    before = F.unix_timestamp(cutoff) - F.unix_timestamp("at")
    return rows.where(F.col("at") < cutoff).groupBy("user_id", F.floor((before - 1) / (days * _DAY)).alias("span")).agg(
        F.count("*").alias(count), F.max(F.unix_timestamp("at")).alias(last), F.min(F.unix_timestamp("at")).alias(f"first_{last}")
    )


def _features(moment: Column, spans: Column) -> list[Column]:
    """What is known of a buyer at ``moment`` spans before the cutoff; times count from there."""
    past = F.filter(spans, lambda s: s["span"] >= moment)
    lately = F.filter(past, lambda s: s["span"] == moment)
    year = F.filter(past, lambda s: s["span"] < moment + 4)
    total = lambda of, c: F.aggregate(of, F.lit(0).cast("bigint"), lambda n, s: n + F.coalesce(s[c], F.lit(0)))
    since = lambda c, pick: (F.col("now") - F.coalesce(pick(F.transform(past, lambda s: s[c])), F.col("now") - 3650 * _DAY)) / _DAY
    orders, last, first = total(past, "orders"), since("ordered", F.array_max), since("first_ordered", F.array_min)
    values = (
        orders, total(lately, "orders"), total(year, "orders"), last, first, last * orders / (first + 1),
        total(lately, "visits"), total(year, "visits"), since("visited", F.array_max),
    )
    return [F.log1p(F.greatest(v, F.lit(0))).alias(name) for name, v in zip(_FEATURES, values, strict=True)]


def repeat_purchase_score(orders: DataFrame, events: DataFrame, cutoff: str, days: int = 90) -> DataFrame:
    """Score every customer who ordered before ``cutoff`` by the chance of an order in the ``days`` days after it.

    ``orders`` and ``events`` are raw rows; cancelled orders and rows without a
    customer or time don't count. Returns ``user_id``, ``orders_before``,
    ``ordered_again`` (what came of it, as far as the table shows) and ``score``.
    Where the past shows only one outcome, all scores are the share seen there.
    """
    at = to_ts(cutoff)
    real = F.col("user_id").isNotNull() & F.col("created_at").isNotNull()
    placed = orders.where(real & ~F.col("status").eqNullSafe("Cancelled")).select("user_id", "order_id", F.col("created_at").alias("at"))
    after = (F.col("at") >= at) & (F.col("at") < at + F.make_dt_interval(F.lit(days)))
    again = placed.where(after).select("user_id").distinct().withColumn("again", F.lit(True))

    once = placed.where(F.col("at") < at).groupBy("user_id", "order_id").agg(F.min("at").alias("at"))
    bought = _activity(once, at, days, "orders", "ordered")
    seen = _activity(events.where(real).select("user_id", F.col("created_at").alias("at")), at, days, "visits", "visited")
    spans = bought.join(seen, ["user_id", "span"], "full").groupBy("user_id").agg(
        F.collect_list(F.struct("span", "orders", "ordered", "first_ordered", "visits", "visited")).alias("spans"), F.sum("orders").alias("orders_before")
    )
    buyers = spans.where("orders_before > 0")

    moments = buyers.select("user_id", "orders_before", "spans", F.explode(F.array(*map(F.lit, range(MOMENTS + 1)))).alias("moment"))
    moments = moments.withColumn("now", F.unix_timestamp(at) - F.col("moment") * days * _DAY)
    next_span = F.exists("spans", lambda s: (s["span"] == F.col("moment") - 1) & (s["orders"] > 0))
    known = moments.select("user_id", "orders_before", "moment", F.coalesce(next_span, F.lit(False)).cast("double").alias("label"), *_features(F.col("moment"), F.col("spans")))
    known = VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(known.where("orders > 0"))

    past, now = known.where("moment > 0"), known.where("moment = 0")
    n, positive = past.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if 0 < positive < n:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(past.select("features", "label"))
        scored = model.transform(now).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = now.withColumn("score", F.lit(positive / n if n else 0.0))
    return scored.join(again, "user_id", "left").select("user_id", "orders_before", F.coalesce("again", F.lit(False)).alias("ordered_again"), "score")

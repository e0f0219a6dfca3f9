"""Distinct counts over sliding windows of days.

Counts per day can't be added up, because someone active on two days would
count twice. Here each active day of a key instead extends the time in which the
key counts, until the key's next active day takes over. The starts and ends of
these spells do add up: a running total over the calendar gives every day's
count, from one shuffle by key and without a copy of the activity per window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_distinct(activity: DataFrame, key: str, day: str, lengths: Mapping[str, int], first: str, last: str) -> DataFrame:
    """Distinct keys active in the days that end with each day from ``first`` to ``last``.

    ``lengths`` maps an output column to its window's number of days. Rows
    without a key or day count nowhere, repeated rows count once, and a day
    without activity reads 0. Returns ``day`` and the columns of ``lengths``.
    """
    begin, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    known = activity.select(F.col(key).alias("key"), F.col(day).alias("day")).where(F.col("key").isNotNull())
    known = known.where(F.col("day").between(F.date_sub(begin, max(lengths.values()) - 1), end)).distinct()
    following = F.lead("day").over(Window.partitionBy("key").orderBy("day"))
    spells = known.select("day", following.alias("following"))

    def move(at, n):
        return F.struct(at.alias("day"), *[n(c).cast("bigint").alias(c) for c in lengths])

    one = lambda c: lambda name: F.lit(int(name == c))
    minus = lambda c: lambda name: F.lit(-int(name == c))
    # least() skips nulls, so the last spell of a key ends with its window.
    ends = [move(F.least("following", F.date_add("day", n)), minus(c)) for c, n in lengths.items()]
    starts = [move(F.col("day"), one(c)) for c in lengths]
    moves = spells.select(F.inline(F.array(*starts, *ends)))
    totals = [F.sum(c).alias(c) for c in lengths]
    calendar = moves.sparkSession.range(1).select(F.explode(F.sequence(begin, end)).alias("day"))
    calendar = calendar.select("day", *[F.lit(0).cast("bigint").alias(c) for c in lengths])
    # One row per day of the calendar is left, so a single task can add them up.
    per_day = moves.groupBy("day").agg(*totals).unionByName(calendar).groupBy("day").agg(*totals)
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("day", *[F.sum(c).over(so_far).alias(c) for c in lengths]).where(F.col("day").between(begin, end))

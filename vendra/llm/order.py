"""Numbering rows in a total order without one task that sees them all."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vendra.llm.graph import kept


def numbered(df: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """Add ``pos``, each row's place from 0 among the rows of its group, and ``size``, the rows of the group.

    The rows are dealt to ranges of (group, order), so that a large group covers
    many ranges. Rows are counted within their range; what stands before it is
    added from the counts of the ranges, one row per range and group. ``group``
    may not be null. Rows that are equal in ``order`` are numbered in any order.
    """
    ranged = kept(df.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()))
    here = Window.partitionBy("_range", group)
    placed = ranged.withColumn("pos", F.row_number().over(here.orderBy(*order)).cast("bigint"))
    counts = ranged.groupBy("_range", group).agg(F.count("*").alias("rows"))
    every = Window.partitionBy(group)
    before = F.sum("rows").over(every.orderBy("_range")) - F.col("rows")
    offsets = counts.select("_range", group, before.alias("_before"), F.sum("rows").over(every).alias("size"))
    return placed.join(offsets, ["_range", group]).withColumn("pos", F.col("pos") - 1 + F.col("_before")).drop("_range", "_before")

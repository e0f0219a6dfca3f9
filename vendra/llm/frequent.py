"""Choosing the most frequent keys of a large table of counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size classes for each doubling of a count.
CLASSES = 16


def most_frequent(counts: DataFrame, column: str, most: int) -> DataFrame:
    """The rows with the greatest ``column``, at most ``most`` of them.

    Counts are put into size classes, and whole classes are taken from the top
    down, so that only as many rows as are returned leave the tasks. ``counts``
    is read twice and should be stored.
    """
    size = F.floor(F.log2(column) * CLASSES)
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("keys")).orderBy(F.desc("size")).collect()
    taken, least = 0, None
    for r in sizes:
        taken += r["keys"]
        if taken > most:
            break
        least = r["size"]
    return counts.where(F.lit(False) if least is None else size >= least)

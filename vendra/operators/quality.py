"""Generic data-quality operators.

Each check returns the violating rows (or values with counts) as a DataFrame;
an empty result means the check passed. Grouped checks aggregate before they
shuffle, so a single hot value costs one partial count per partition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vendra.functions.columns import r2, safe_div


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` found in more than one row: ``value, occurrences``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str, where: Column | None = None) -> DataFrame:
    """Rows where ``col`` is NULL, optionally only among rows matching ``where``."""
    cond = F.col(col).isNull()
    if where is not None:
        cond = F.coalesce(where, F.lit(False)) & cond
    return df.where(cond)


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Values outside ``values`` (exact comparison; NULL passes): ``value, n_records``."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no equal ``field`` in the parent."""
    parents = parent.select(F.col(field).alias("_parent")).where(F.col("_parent").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(parents, F.col(col) == F.col("_parent"), "left_anti")


def orphan_values(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Failing foreign-key values with their child row counts: ``value, n_records``.

    Children are counted per value first, so the anti-join shuffles one row
    per distinct value instead of every child row.
    """
    counted = child.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return counted.join(parents, "value", "left_anti")


def check_min_rows(df: DataFrame, min_rows: int = 1, name: str = "table") -> int:
    """Row count of ``df``; raises when it is below ``min_rows``."""
    n = df.count()
    if n < min_rows:
        raise ValueError(f"{name} holds {n} rows, fewer than the minimum {min_rows}")
    return n


def row_counts(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for every table, computed in one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    if not parts:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return reduce(DataFrame.unionByName, parts)


def null_profile(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL count per column of every table: a warning report that never fails.

    One aggregate per table counts all columns in a single scan; the union runs
    as one job. An empty string or NaN is a value, not NULL.
    """
    parts = []
    for name, df in tables.items():
        # As SQL text, a table's many expressions reach Spark in one call.
        names = [c.replace("`", "``") for c in df.columns]
        counts = df.selectExpr("count(1) AS _rows", *[f"count_if(`{c}` IS NULL) AS _n{i}" for i, c in enumerate(names)])
        labels = [c.replace("\\", "\\\\").replace("'", "\\'") for c in df.columns]
        pairs = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(labels))
        stacked = counts.selectExpr("_rows AS row_count", f"stack({len(names)}, {pairs}) AS (column_name, null_count)")
        parts.append(stacked.select(F.lit(name).alias("table_name"), "column_name", "row_count", "null_count"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, row_count bigint, null_count bigint, null_pct double")
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("null_pct", r2(safe_div(F.lit(100.0) * F.col("null_count"), F.col("row_count"))))

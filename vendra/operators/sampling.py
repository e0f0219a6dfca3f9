"""Lookups, previews, repeatable samples and weighted location draws.

Samples use a seeded MD5 of the key instead of a random generator, so the same
seed and data give the same rows on any cluster, and a key repeated in the
input can never enter twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from vendra.functions.columns import safe_div


def select_rows(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    where: Column | None = None,
    order_by: Sequence[Column] = (),
    limit: int | None = None,
) -> DataFrame:
    """Parameterised lookup: filter, order, keep up to ``limit`` rows, project."""
    out = df if where is None else df.where(where)
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out.select(*(columns or df.columns))


def preview(df: DataFrame, n: int = 5) -> list:
    """The first ``n`` rows of a table, for logging after a load."""
    return df.limit(n).collect()


def seeded_hash(seed: int | str, key: Column) -> Column:
    """Lower-hex MD5 of ``'<seed>:<key>'``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def sample_keys(df: DataFrame, key: str, n: int, seed: int | str = 42) -> DataFrame:
    """The ``n`` distinct non-NULL keys with the smallest seeded hash, ranked 1..n.

    Ties on the hash go to the smaller key. Spark keeps only the top ``n`` per
    partition before the final merge, so the sort never sees the whole table.
    """
    keys = df.where(F.col(key).isNotNull()).select(key).distinct()
    hashed = keys.select(F.col(key), seeded_hash(seed, F.col(key)).alias("_h"))
    top = hashed.orderBy("_h", key).limit(n)
    rank = F.row_number().over(Window.orderBy("_h", key)).cast("long")
    return top.select(F.col(key), rank.alias("sample_rank"))


def unit_draw(seed: int | str, key: Column) -> Column:
    """Repeatable draw in [0, 1): the first 13 hex digits of the seeded MD5 over 16^13."""
    head = F.substring(seeded_hash(seed, key), 1, 13)
    return F.conv(head, 16, 10).cast("long").cast("double") / F.lit(float(16**13))


# Buckets of the weight axis used to turn the range lookup into an equi-join.
DRAW_BUCKETS = 4096


def share_weights(
    choices: DataFrame, column: str, shares: Mapping[str, float], weight: str, out: str = "share_weight"
) -> DataFrame:
    """The choices whose ``column`` is named in ``shares``, weighted so that each name gets its share of the draws.

    Within a name, draws follow ``weight``. Only the proportion of the shares
    matters. If no choice has any of the names, all choices are returned with
    their own weight. Adds the column ``out``.
    """
    if any(not 0 <= s < float("inf") for s in shares.values()):
        raise ValueError(f"shares must be finite and at least 0: {dict(shares)}")
    named = choices.where(F.col(column).isin(list(shares)))
    if named.isEmpty():
        return choices.withColumn(out, F.col(weight).cast("double"))
    share = F.coalesce(*[F.when(F.col(column) == name, F.lit(float(s))) for name, s in shares.items()])
    total = F.sum(F.greatest(F.col(weight), F.lit(0))).over(Window.partitionBy(column))
    return named.withColumn(out, safe_div(share * F.col(weight), total))


def weighted_assign(
    keys: DataFrame,
    key: str,
    choices: DataFrame,
    weight: str,
    order_by: str,
    seed: int | str = 42,
    buckets: int = DRAW_BUCKETS,
) -> DataFrame:
    """Draw one choice per key with probability proportional to ``weight``.

    Choices are ordered by ``order_by`` with cumulative weights C_i and total
    P; key k with draw u gets the first choice with ``C_i > u * P``. Choices of
    zero or NULL weight are never drawn. The range lookup runs as an equi-join
    on weight buckets (each choice is repeated over the buckets its interval
    touches), followed by the exact interval test, so no key is compared with
    every choice. One task adds up the weights, so choices should be a dimension
    such as postal areas; Spark broadcasts them only if they are small.
    """
    kind = "double" if isinstance(choices.schema[weight].dataType, FractionalType) else "long"
    by = Window.orderBy(order_by)
    running = by.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = (
        choices.withColumn("_w", F.col(weight).cast(kind))
        .where(F.col("_w") > 0)
        .withColumn("_hi", F.sum("_w").over(running))
        .withColumn("_lo", F.coalesce(F.lag("_hi").over(by), F.lit(0).cast(kind)))
        .withColumn("_total", F.max("_hi").over(everything))
    )
    b = F.lit(buckets)
    first_b = F.greatest(F.lit(0), F.floor(F.col("_lo") * b / F.col("_total")).cast("int") - 1)
    last_b = F.least(b - 1, F.floor(F.col("_hi") * b / F.col("_total")).cast("int") + 1)
    spread = cum.withColumn("_bucket", F.explode(F.sequence(first_b, last_b)))

    u = unit_draw(seed, F.col(key))
    draws = keys.select(F.col(key), u.alias("_u")).withColumn(
        "_bucket", F.least(b - 1, F.floor(F.col("_u") * b).cast("int"))
    )
    joined = draws.join(spread, "_bucket").where(
        (F.col("_lo").cast("double") <= F.col("_u") * F.col("_total"))
        & (F.col("_u") * F.col("_total") < F.col("_hi").cast("double"))
    )
    return joined.drop("_bucket", "_u", "_w", "_hi", "_lo", "_total")

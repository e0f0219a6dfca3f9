"""Keyed merges: latest version per key, incremental merge and append, upsert.

All of them are joins and aggregations that Spark partitions by key. Picking
the latest row per key uses ``max`` over a struct, which aggregates partially
on the map side, so a key holding a large share of the rows never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_by`` tuple.

    NULL ranks lowest in every ordering column. Exact repeats collapse into one
    row; between different rows tied on ``order_by`` the choice is
    deterministic (the greatest remaining column values win).
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[o.alias(f"_order{i}") for i, o in enumerate(order_by)],
        *[F.col(c).alias(c) for c in others],
    )
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"_latest.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def incremental_delta(
    target: DataFrame | None,
    source: DataFrame,
    watermark: str,
    ignore: Sequence[str] = ("loaded_at",),
    delta_of: Callable[[Column], DataFrame] | None = None,
) -> DataFrame:
    """The source rows newer than the target's high-water mark.

    The high-water mark M is the greatest ``watermark`` in the target. The
    delta holds source rows with ``watermark > M`` (strictly; NULL, tied and
    older stamps are skipped). A missing or empty target (NULL M) is a first
    run: every source row is taken. Rows equal in every column except
    ``ignore`` are kept once. ``delta_of(M)``, when given, builds the delta
    directly (it must return exactly the source rows newer than M, or all of
    them when M is NULL), so only changed keys are computed.
    """
    dedupe_cols = [c for c in source.columns if c not in set(ignore)]
    if target is None:
        return source.dropDuplicates(dedupe_cols)
    hwm = target.agg(F.max(watermark)).scalar()
    newer = delta_of(hwm) if delta_of is not None else source.where(hwm.isNull() | (F.col(watermark) > hwm))
    return newer.select(*source.columns).dropDuplicates(dedupe_cols)


def incremental_merge(
    target: DataFrame | None,
    source: DataFrame,
    key: str,
    watermark: str,
    ignore: Sequence[str] = ("loaded_at",),
    delta_of: Callable[[Column], DataFrame] | None = None,
) -> DataFrame:
    """The target with the rows of :func:`incremental_delta` in place of all rows that have their keys."""
    delta = incremental_delta(target, source, watermark, ignore, delta_of)
    if target is None:
        return delta
    return target.join(delta.select(key).distinct(), key, "left_anti").unionByName(delta)


def incremental_append(target: DataFrame | None, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows to append so that no key tuple is stored twice.

    Within ``rows`` one row per key is kept; rows whose key is already in the
    target are dropped. Returns only the new rows (the caller appends them).
    """
    keys = list(keys)
    fresh = rows.dropDuplicates(keys)
    if target is None:
        return fresh
    return fresh.join(target.select(*keys).distinct(), keys, "left_anti")


def upsert(
    target: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    update_fields: Sequence[str] | None = None,
) -> DataFrame:
    """Insert new keys and overwrite ``update_fields`` of existing ones.

    ``update_fields`` defaults to every non-key column of ``rows``. An incoming
    NULL overwrites the stored value. Where the target repeats a key, the
    incoming row replaces all its rows if every column is updated; otherwise
    each keeps its own other columns. Rows with a NULL key never match, so they are inserted. ``rows``
    must hold at most one row per key (see :func:`latest_per_key`).
    """
    keys = list(keys)
    non_keys = [c for c in rows.columns if c not in keys]
    fields = list(non_keys if update_fields is None else update_fields)
    has_key = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        has_key = has_key & F.col(k).isNotNull()
    incoming_keys = rows.select(*keys).where(has_key).distinct()
    untouched = target.join(incoming_keys, keys, "left_anti")
    if set(fields) == set(non_keys) and set(target.columns) == set(rows.columns):
        return untouched.unionByName(rows.select(*target.columns))
    t, r = target.alias("t"), rows.alias("r")
    matched = t.join(r, keys, "inner").select(
        *[F.col(k) for k in keys],
        *[(F.col(f"r.{c}") if c in fields else F.col(f"t.{c}")).alias(c) for c in target.columns if c not in keys],
    )
    inserted = rows.join(target.select(*keys).distinct(), keys, "left_anti")
    return untouched.unionByName(matched.select(*target.columns)).unionByName(
        inserted, allowMissingColumns=True
    ).select(*target.columns)


ORDER_STAMPS = ("status", "created_at", "updated_at", "shipped_at", "delivered_at", "returned_at")


def cascade_status(items: DataFrame, orders: DataFrame, fields: Sequence[str] = ORDER_STAMPS) -> DataFrame:
    """Copy each order's current status and milestone stamps down to its lines.

    The current order row is the one with the greatest ``updated_at``. Lines
    whose order is missing, or whose ``order_id`` is NULL, are unchanged.
    Applying it twice equals applying it once.
    """
    fields = list(fields)
    current = latest_per_key(
        orders.where(F.col("order_id").isNotNull()).select("order_id", *fields),
        ["order_id"],
        [F.col("updated_at")],
    ).select(F.col("order_id").alias("_oid"), *[F.col(c).alias(f"_o_{c}") for c in fields], F.lit(True).alias("_hit"))
    joined = items.join(current, items["order_id"] == current["_oid"], "left")
    out = []
    for c in items.columns:
        if c in fields:
            out.append(F.when(F.col("_hit"), F.col(f"_o_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(items[c])
    return joined.select(*out)

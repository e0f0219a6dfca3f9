"""Type-2 history (slowly changing dimensions) as pure DataFrame functions.

A history table holds the source columns plus four metadata columns:
``scd_id`` (MD5 of key and start), ``scd_updated_at``, ``valid_from`` and
``valid_to`` (NULL while the version is open). One snapshot run joins the
open versions with the new source on the key (a full outer join, partitioned
by key), and turns every key into at most two rows: the old version, closed
or kept, and a new open version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.operators.merge import latest_per_key

META_COLUMNS = ("scd_id", "scd_updated_at", "valid_from", "valid_to")

# Text form of a version start inside the scd_id hash.
SCD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def scd_id(key: Column, valid_from: Column) -> Column:
    """Lower-hex MD5 of ``key|valid_from`` (an empty string stands for a NULL start)."""
    start = F.coalesce(F.date_format(valid_from, SCD_TIME_FORMAT), F.lit(""))
    return F.md5(F.concat(key.cast("string"), F.lit("|"), start))


def current_rows(history: DataFrame, valid_to: str = "valid_to") -> DataFrame:
    """The open version of each key."""
    return history.where(F.col(valid_to).isNull())


def _open_versions(source: DataFrame, key: str, start: Column, stamp: Column) -> DataFrame:
    return source.select(
        *source.columns,
        scd_id(F.col(key), start).alias("scd_id"),
        stamp.alias("scd_updated_at"),
        start.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )


def _snapshot(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    run_ts: Column,
    strategy: str,
    updated_at: str,
    check_cols: Sequence[str],
    changes_only: bool = False,
) -> DataFrame:
    src_cols = source.columns
    source = source.where(F.col(key).isNotNull())
    source = latest_per_key(source, [key], [F.col(updated_at)])
    if strategy == "timestamp":
        start, stamp = F.col(updated_at), F.col(updated_at)
    else:
        start, stamp = run_ts, run_ts
    if history is None:
        return _open_versions(source, key, start, stamp)

    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull())
    h = open_.select(*[F.col(c).alias(f"h_{c}") for c in history.columns])
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in src_cols], F.lit(True).alias("s_present"))
    j = h.join(s, h[f"h_{key}"] == s[f"s_{key}"], "full_outer")

    in_h = F.col(f"h_{key}").isNotNull()
    in_s = F.col("s_present").isNotNull()
    s_t = F.col(f"s_{updated_at}")
    if strategy == "timestamp":
        changed = s_t > F.col("h_valid_from")
        new_start = s_t
        new_stamp = s_t
        close_at = s_t
    else:
        diffs = [~F.col(f"h_{c}").eqNullSafe(F.col(f"s_{c}")) for c in check_cols]
        changed = diffs[0]
        for d in diffs[1:]:
            changed = changed | d
        new_start = run_ts
        new_stamp = run_ts
        close_at = run_ts
    changed = F.coalesce(changed, F.lit(False))

    def old_version(valid_to: Column) -> Column:
        return F.struct(
            *[F.col(f"h_{c}").alias(c) for c in src_cols],
            F.col("h_scd_id").alias("scd_id"),
            F.col("h_scd_updated_at").alias("scd_updated_at"),
            F.col("h_valid_from").alias("valid_from"),
            valid_to.cast("timestamp").alias("valid_to"),
        )

    new_version = F.struct(
        *[F.col(f"s_{c}").alias(c) for c in src_cols],
        scd_id(F.col(f"s_{key}"), new_start).alias("scd_id"),
        new_stamp.cast("timestamp").alias("scd_updated_at"),
        new_start.cast("timestamp").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
    )
    versions = (
        F.when(in_h & ~in_s, F.array(old_version(run_ts)))
        .when(~in_h & in_s, F.array(new_version))
        .when(changed, F.array(old_version(close_at), new_version))
    )
    if not changes_only:
        versions = versions.otherwise(F.array(old_version(F.lit(None))))
    out_cols = [*src_cols, *META_COLUMNS]
    moved = j.select(F.explode(versions).alias("v")).select(*[F.col(f"v.{c}").alias(c) for c in out_cols])
    return moved if changes_only else closed.select(*out_cols).unionByName(moved)


def scd2_timestamp(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    run_ts: Column,
    updated_at: str = "updated_at",
    changes_only: bool = False,
) -> DataFrame:
    """One snapshot run that opens a version when ``updated_at`` advances.

    Per key: no open version opens ``[t, NULL)`` with ``t`` the source
    ``updated_at``; an open version with ``t > valid_from`` is closed at ``t``
    and a new one opened; edits that keep ``updated_at`` are ignored; an open
    version whose key left the source is closed at ``run_ts``. The source is
    reduced to the row with the greatest ``updated_at`` per non-NULL key.
    ``changes_only`` returns just the versions that the run opens or closes, for
    :func:`apply_versions`.
    """
    return _snapshot(history, source, key, run_ts, "timestamp", updated_at, (), changes_only)


def scd2_check(
    history: DataFrame | None,
    source: DataFrame,
    key: str,
    check_cols: Sequence[str],
    run_ts: Column,
    updated_at: str = "updated_at",
    changes_only: bool = False,
) -> DataFrame:
    """One snapshot run that opens a version when any checked column changes.

    Columns compare NULL-safely. New and changed versions start at
    ``run_ts``; ``scd_updated_at`` is the run time; an open version whose key
    left the source is closed at ``run_ts``.
    """
    return _snapshot(history, source, key, run_ts, "check", updated_at, check_cols, changes_only)


def apply_versions(history: DataFrame | None, changes: DataFrame, key: str) -> DataFrame:
    """The history after a run, from the versions that the run opened or closed: they replace the open ones of their keys."""
    if history is None:
        return changes
    moved = changes.select(F.col(key).alias("_moved")).distinct()
    open_moved = (F.col(key) == F.col("_moved")) & F.col("valid_to").isNull()
    return history.join(moved, open_moved, "left_anti").unionByName(changes)


def keys_with_several_open(history: DataFrame, key: str) -> DataFrame:
    """Keys that have more than one open version (must be empty)."""
    return (
        history.where(F.col("valid_to").isNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("open_versions"))
        .where(F.col("open_versions") > 1)
    )


def assert_one_open(history: DataFrame, key: str) -> None:
    """Raise when a key has two open versions; runs one small aggregate job."""
    bad = keys_with_several_open(history, key).limit(5).collect()
    if bad:
        raise ValueError(f"history has several open versions for {key} values {[r[key] for r in bad]}")


def point_in_time_join(
    fact: DataFrame,
    history: DataFrame,
    fact_key: str,
    history_key: str,
    ts: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
) -> DataFrame:
    """Left-join each fact row to the version valid at its timestamp.

    A version matches when ``valid_from <= ts < valid_to`` (a NULL
    ``valid_to`` is open-ended). The join is an equi-join on the key with the
    range as a residual condition, so Spark partitions both sides by key.
    """
    f, h = fact.alias("f"), history.alias("h")
    cond = (
        (F.col(f"f.{fact_key}") == F.col(f"h.{history_key}"))
        & (F.col(f"h.{valid_from}") <= F.col(f"f.{ts}"))
        & (F.col(f"h.{valid_to}").isNull() | (F.col(f"f.{ts}") < F.col(f"h.{valid_to}")))
    )
    return f.join(h, cond, "left")

"""Stored tables split by key, so that a change rewrites only the parts it falls in.

A row lies in a bucket by the hash of its key, and every bucket is a part of the
published table. Bucket names carry the number of buckets; a table that was
stored in one piece, or with another number, is split anew on its next change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendra.sources.store import TableStore, shared_work_dir

BUCKETS = 32


def bucket_of(key: str, buckets: int) -> Column:
    return F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"-of-{buckets}"))


def change_keys(
    store: TableStore,
    name: str,
    key: str,
    changes: DataFrame,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    buckets: int = BUCKETS,
    check: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Publish ``merge(stored, changes)`` for the buckets in which ``changes`` has keys; all others stay as they are.

    ``stored`` holds the rows of those buckets, or is None while the table has
    none at all. ``changes`` is worked out once and returned. ``check`` may reject
    the new rows before they are published.
    """
    shared_work_dir(store.spark)
    changes = changes.checkpoint()
    version = store.current(name)
    parts = [] if version is None else version.parts
    split = all((p["tag"] or "").endswith(f"-of-{buckets}") for p in parts)
    touched = None
    if version is not None and split:
        touched = [r[0] for r in changes.select(bucket_of(key, buckets)).distinct().collect()]
        if not touched:
            return changes
    stored = None if not parts else store.read(name) if touched is None else store.rows_of_tags(name, touched)
    rows = merge(stored, changes)
    store.replace_partitions(name, rows.withColumn("_bucket", bucket_of(key, buckets)), "_bucket", touched, check)
    return changes


def replace_by_key(key: str) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """A merge in which the changed rows take the place of all stored rows with their keys."""

    def merge(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
        if stored is None:
            return changes
        return stored.join(changes.select(key).distinct(), key, "left_anti").unionByName(changes)

    return merge

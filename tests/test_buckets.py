"""Changes to stored tables rewrite only the buckets of the changed keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vendra.operators.buckets import change_keys, replace_by_key
from vendra.operators.history import scd2_timestamp
from vendra.functions.columns import to_ts
from vendra.plans.jobs import merge_fact, snapshot_users
from vendra.sources.store import TableStore

DAY = dt.datetime(2024, 1, 1)


def paths(store, name):
    return {p["tag"]: p["path"] for p in store.current(name).parts}


def moved(before, after):
    return {tag for tag in before.keys() | after.keys() if before.get(tag) != after.get(tag)}


def test_a_small_update_leaves_other_buckets_alone(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit(DAY).alias("at"), F.lit("old").alias("v"))
    merge_fact(store, "fact", rows, "k", "at")
    before = paths(store, "fact")
    late = spark.createDataFrame([(5, DAY + dt.timedelta(days=1), "new"), (5, DAY + dt.timedelta(days=1), "twin"), (2000, DAY + dt.timedelta(days=1), "new")], rows.schema)
    merge_fact(store, "fact", rows.union(late), "k", "at")
    assert len(before) == 32 and 1 <= len(moved(before, paths(store, "fact"))) <= 2
    got = store.read("fact")
    assert got.count() == 1002 and {r.v for r in got.where("k in (5, 2000)").collect()} == {"new", "twin"}
    merge_fact(store, "fact", rows, "k", "at")
    assert store.read("fact").count() == 1002


def test_histories_write_only_changed_ids(spark, scratch):
    store = TableStore(spark, scratch)
    users = spark.range(500).select("id", F.lit(DAY).alias("updated_at"), F.lit("a").alias("city"))
    snapshot_users(store, users, "2024-01-02")
    before = paths(store, "snap_users")
    later = users.where("id <> 8").withColumn("updated_at", F.when(F.col("id") == 7, DAY + dt.timedelta(days=5)).otherwise(F.col("updated_at")))
    got = snapshot_users(store, later, "2024-02-01")
    assert len(moved(before, paths(store, "snap_users"))) <= 2
    want = scd2_timestamp(scd2_timestamp(None, users, "id", to_ts("2024-01-02")), later, "id", to_ts("2024-02-01"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(got.columns).collect()), key=str)


def test_tables_stored_in_one_piece_are_split(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(k, "old") for k in range(50)] + [(None, "old")], "k long, v string")
    store.overwrite("t", rows)
    change_keys(store, "t", "k", spark.createDataFrame([(3, "new")], rows.schema), replace_by_key("k"), buckets=4)
    assert set(paths(store, "t")) == {f"{i}-of-4" for i in range(4)}
    assert {(r.k, r.v) for r in store.read("t").collect()} == {(k, "new" if k == 3 else "old") for k in [*range(50), None]}


def test_rejected_rows_are_not_published(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, "a")], "k long, v string")

    def reject(written):
        assert written.count() == 1
        raise ValueError("no")

    with pytest.raises(ValueError, match="no"):
        change_keys(store, "t", "k", rows, replace_by_key("k"), check=reject)
    assert not store.exists("t")

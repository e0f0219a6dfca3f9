import datetime as dt
import os

from pyspark.sql import functions as F

from vendra.sources import raw
from vendra.sources.csv_ingest import has_line_breaks, load_csv, load_csv_directory
from vendra.sources.schemas import SCHEMAS, USERS
from vendra.sources.store import TableStore


def test_store_publishes_versions(spark, scratch):
    store = TableStore(spark, scratch)
    a = spark.createDataFrame([(1,), (2,)], "x bigint")
    store.overwrite("t", a)
    store.append("t", a)
    assert store.read("t").count() == 4
    store.overwrite("t", a.limit(1))
    assert store.read("t").count() == 1
    store.replace_tagged("t", a, "day1")
    store.replace_tagged("t", a, "day1")
    assert store.read("t").count() == 3 and store.tagged_rows("t", "day1").count() == 2


def test_full_append_and_if_empty_loads(spark, scratch):
    src = {"products": spark.createDataFrame([(1, 2.0), (1, 2.0)], "id bigint, cost double"),
           "shop_users": spark.createDataFrame([], "id bigint, cost double")}
    store = TableStore(spark, scratch)
    report = {r.table_name: (r.rows_written, r.skipped)
              for r in raw.full_load(spark, src.__getitem__, store, ["products", "shop_users"]).collect()}
    assert report == {"products": (2, False), "shop_users": (0, True)}
    raw.append_load(spark, src.__getitem__, store, ["products"])
    raw.append_load(spark, src.__getitem__, store, ["products"])
    assert store.read("products").count() == 6
    status = {r.table_name: r.status for r in raw.load_if_empty(spark, src.__getitem__, store, ["products", "shop_users"]).collect()}
    assert status == {"products": "refused", "shop_users": "skipped"}
    assert store.read("products").count() == 6


def test_interval_load_rerun_replaces(spark, data_dir, scratch):
    from vendra.sources.tables import SourceTables

    src = SourceTables(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, scratch)
    first = {r.table_name: r.rows for r in raw.interval_load(spark, src.table, store, "2024-01-01", "2024-02-01").collect()}
    again = {r.table_name: r.rows for r in raw.interval_load(spark, src.table, store, "2024-01-01", "2024-02-01").collect()}
    assert first == again
    want = src.orders.where((F.col("created_at") >= "2024-01-01") & (F.col("created_at") < "2024-02-01")).count()
    assert first["shop_orders"] == want and store.read("shop_orders").count() == want


def test_csv_round_trip(spark, scratch):
    # made-up rows for the test: a postal code with leading zeros, blanks and a bad number
    rows = [(1, "F", "0042", "", "12"), (2, "M", "00501", "Oslo", "x"), (2, "M", "00501", "Oslo", "x")]
    spark.createDataFrame(rows, "id string, gender string, postal_code string, city string, age string").write.option(
        "header", True
    ).csv(f"{scratch}/files/demo.shop_users.csv")
    store = TableStore(spark, f"{scratch}/raw")
    report = {r.table_name: (r.status, r.rows_loaded) for r in
              load_csv_directory(spark, f"{scratch}/files", "demo", store, "2026-01-01", tables=["shop_users", "products"]).collect()}
    assert report == {"shop_users": ("loaded", 3), "products": ("skipped", None)}
    got = sorted(tuple(r) for r in store.read("shop_users").select("id", "postal_code", "city", "age").collect())
    assert got == [(1, "0042", None, 12), (2, "00501", "Oslo", None), (2, "00501", "Oslo", None)]
    assert store.read("shop_users").schema == SCHEMAS["shop_users"]


def test_csv_fields_may_hold_line_breaks(spark, scratch):
    """A made-up address of two lines stays one row; files without such fields are still read in parts."""
    header = ",".join(f.name for f in USERS.fields)
    row = lambda i, street: f'{i},Ann,"O""Neil, B.",,,F,,{street},01234,,,,,,,2024-01-01 00:00:00'
    for name, street in (("broken", '"1 High St\nFlat 2"'), ("plain", '"1 ""High"" St"')):
        with open(f"{scratch}/{name}.csv", "w") as f:
            f.write("\n".join([header, row(1, street), row(2, "x")]) + "\n")
    df, has_updated = load_csv(spark, f"{scratch}/broken.csv", USERS)
    assert has_updated and [(r.id, r.street_address, r.postal_code, r.last_name) for r in df.orderBy("id").collect()] == [
        (1, "1 High St\nFlat 2", "01234", "O\"Neil, B."), (2, "x", "01234", "O\"Neil, B."),
    ]
    assert has_line_breaks(spark, f"{scratch}/broken.csv") and not has_line_breaks(spark, f"{scratch}/plain.csv")
    assert load_csv(spark, f"{scratch}/plain.csv", USERS)[0].orderBy("id").first().street_address == '1 "High" St'


def test_changes_load_takes_later_rows_of_any_age(spark, scratch):
    at = lambda day: day and dt.datetime(2024, 1, day)
    table = lambda rows: spark.createDataFrame([(k, v, at(d), c) for k, v, d, c in rows], "k bigint, v string, updated_at timestamp, c bigint")
    store = TableStore(spark, scratch)
    store.overwrite("t", table([(1, "a", 20, 0), (2, "b", 3, 0), (3, "c", None, 0), (4, "d", None, 0), (5, "e", 9, 0)]).drop("c"))
    # Key 2 changed before the newest stored update; 4 and 5 have nothing later; 6 is new, without a time.
    offered = table([(2, "old", 4, 9), (2, None, 5, 2), (2, "x", 5, 1), (3, "C", 1, 1), (4, "D", None, 1), (5, "E", 9, 1),
                     (6, "f", None, 1), (6, "f", None, 1), (None, "n", 30, 1)])
    got = sorted(tuple(r)[1:] for r in raw.changes_load(store, "t", "k", offered, ["c"]).collect())
    assert got == [(2, "updated", at(3), at(5)), (3, "updated", None, at(1)), (6, "inserted", None, None)]
    rows = {r.k: r.v for r in store.read("t").collect()}
    assert rows == {1: "a", 2: None, 3: "C", 4: "d", 5: "e", 6: "f"} and store.read("t").count() == 6
    before = store.current("t")
    assert raw.changes_load(store, "t", "k", offered, ["c"]).count() == 0 and store.current("t") == before

"""Streams must end equal to the batch result across a stop and restart."""

import datetime as dt

from pyspark.sql import functions as F

from vendra.plans import marts
from vendra.sources.schemas import ORDER_UPDATES, ORDERS, WEB_EVENTS
from vendra.sources.store import TableStore
from vendra.streaming import events as ev
from vendra.streaming import orders as os_stream

D = dt.datetime


def event_rows():
    # made-up clickstream rows: a repeat delivery, a late row, an anonymous visitor
    base = dict(sequence_number=1, ip_address="ip", city="c", state="s", postal_code="p", uri="/")
    rows = [
        (1, 5, "s1", D(2024, 1, 1, 10, 5), "Chrome", "Email", "product"),
        (2, 5, "s1", D(2024, 1, 1, 10, 6), "Chrome", "Email", "cart"),
        (3, None, "s2", D(2024, 1, 1, 11, 0), "Safari", "Organic", "product"),
        (4, 6, "s3", D(2024, 1, 2, 0, 1), "Chrome", "Email", "purchase"),
    ]
    late = [(5, 5, "s1", D(2024, 1, 1, 10, 50), "Chrome", "Email", "purchase"), rows[0]]
    cols = ["id", "user_id", "session_id", "created_at", "browser", "traffic_source", "event_type"]
    as_dicts = lambda rs: [dict(zip(cols, r), **base) for r in rs]
    return as_dicts(rows), as_dicts(late)


def write(spark, rows, path):
    spark.createDataFrame(rows, WEB_EVENTS).coalesce(1).write.parquet(path)


def test_event_streams_survive_restart(spark, scratch):
    first, late = event_rows()
    write(spark, first, f"{scratch}/in/a")
    src = f"{scratch}/in/*/*.parquet"
    ev.ingest_events(spark, src, WEB_EVENTS, f"{scratch}/raw", f"{scratch}/ck1")
    ev.hourly_event_counts(spark, src, WEB_EVENTS, f"{scratch}/hstate", f"{scratch}/ck2")
    ev.funnel_stream(spark, src, WEB_EVENTS, f"{scratch}/fstate", f"{scratch}/funnel", f"{scratch}/ck3")
    write(spark, late, f"{scratch}/in/b")
    ev.ingest_events(spark, src, WEB_EVENTS, f"{scratch}/raw", f"{scratch}/ck1")
    ev.hourly_event_counts(spark, src, WEB_EVENTS, f"{scratch}/hstate", f"{scratch}/ck2")
    ev.funnel_stream(spark, src, WEB_EVENTS, f"{scratch}/fstate", f"{scratch}/funnel", f"{scratch}/ck3")

    everything = spark.createDataFrame(first + late, WEB_EVENTS)
    assert ev.read_ingested(spark, f"{scratch}/raw", WEB_EVENTS).count() == 6

    hourly = {(r.window_start, r.event_type): (r.events, r.sessions, r.anonymous_events)
              for r in ev.hourly_counts_table(spark, f"{scratch}/hstate").collect()}
    assert hourly[(D(2024, 1, 1, 10), "product")] == (1, 1, 0)
    assert hourly[(D(2024, 1, 1, 10), "purchase")] == (1, 1, 0)
    assert hourly[(D(2024, 1, 1, 11), "product")] == (1, 1, 1)

    batch = marts.funnel_daily(everything.withColumnRenamed("id", "event_id"))
    streamed = ev.funnel_table_rows(spark, f"{scratch}/funnel")
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, streamed.collect()))


def test_hourly_counts_take_each_type_for_itself(spark, scratch):
    """An id seen with two types counts in both; rows without an id add sessions but no events."""
    at = D(2024, 1, 1, 10, 5)
    rows = [(1, 5, "s1", "cart"), (1, 5, "s1", "cart"), (1, None, "s1", "product"), (None, None, "s2", "product"), (2, 5, None, None)]
    base = dict(sequence_number=1, ip_address="ip", city="c", state="s", postal_code="p", uri="/", created_at=at, browser="b", traffic_source="Email")
    write(spark, [dict(id=i, user_id=u, session_id=s, event_type=t, **base) for i, u, s, t in rows], f"{scratch}/in/a")
    ev.hourly_event_counts(spark, f"{scratch}/in/*/*.parquet", WEB_EVENTS, f"{scratch}/state", f"{scratch}/ck")
    got = {r.event_type: (r.events, r.sessions, r.anonymous_events) for r in ev.hourly_counts_table(spark, f"{scratch}/state").collect()}
    assert got == {"cart": (1, 1, 0), "product": (1, 2, 1), None: (1, 0, 0)}


def test_order_upsert_stream(spark, scratch):
    t = D(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, 7, "Processing", "F", t, t, None, None, None, 1), (2, 8, "Shipped", "M", t, t, None, t, None, 1)], ORDERS
    )
    feed1 = [(10, 1, 7, "Shipped", "F", t, t + dt.timedelta(days=1), None, t, None, 1),
             (11, 3, 9, "Processing", "M", t, t, None, None, None, 2)]
    feed2 = [(12, 1, 7, "Complete", "F", t, t + dt.timedelta(days=2), None, t, t, 1),
             (9, 2, 8, "Returned", "M", t, t, t, t, t, 1)]
    store = TableStore(spark, f"{scratch}/tables")
    os_stream.start_orders_table(store, "orders", orders)
    spark.createDataFrame(feed1, ORDER_UPDATES).write.parquet(f"{scratch}/feed/a")
    src = f"{scratch}/feed/*/*.parquet"
    os_stream.stream_upsert_orders(spark, src, ORDER_UPDATES, store, "orders", f"{scratch}/ck")
    spark.createDataFrame(feed2, ORDER_UPDATES).write.parquet(f"{scratch}/feed/b")
    os_stream.stream_upsert_orders(spark, src, ORDER_UPDATES, store, "orders", f"{scratch}/ck")
    got = {r.order_id: r.status for r in os_stream.orders_table(store, "orders").collect()}
    # order 2: a feed row with the same updated_at beats the table row
    assert got == {1: "Complete", 2: "Returned", 3: "Processing"}

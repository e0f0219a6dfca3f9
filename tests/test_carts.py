"""Abandoned carts over made-up clickstream rows that arrive in three batches."""

import datetime as dt

from vendra.sources.schemas import WEB_EVENTS
from vendra.sources.store import TableStore
from vendra.streaming.carts import stream_abandoned_carts

D = dt.datetime


def arrive(spark, folder, name, rows):
    base = dict(sequence_number=1, ip_address="ip", city="c", state="s", postal_code="p", browser="b", traffic_source="Email")
    columns = ("id", "user_id", "session_id", "created_at", "event_type", "uri")
    made = [dict(zip(columns, r, strict=True), **base) for r in rows]
    spark.createDataFrame(made, WEB_EVENTS).coalesce(1).write.parquet(f"{folder}/{name}")


def test_late_purchases_withdraw_carts(spark, scratch):
    store = TableStore(spark, f"{scratch}/tables")

    def run():
        stream_abandoned_carts(spark, f"{scratch}/in/*/*.parquet", WEB_EVENTS, store, f"{scratch}/checkpoint")
        return {(r.session_id, r.user_id): (r.cart_at, r.cart_events, r.last_product_id) for r in store.read("abandoned_carts").collect()}

    noon = D(2024, 3, 1, 12)
    cart = (3, 1, "s1", noon, "cart", "/cart")
    arrive(spark, f"{scratch}/in", "a", [
        (1, 1, "s1", D(2024, 3, 1, 11), "product", "/product/11"),
        (2, 1, "s1", noon, "product", "/product/12?from=/product/9"),
        cart, cart,
        (4, 1, "s1", D(2024, 3, 1, 13), "product", "/product/13"),
        (5, 2, "s2", noon, "cart", "/cart"),
        (6, 2, None, D(2024, 3, 2, 12), "purchase", "/purchase"),
        (7, 3, "s3", noon, "cart", "/cart"),
        (8, 3, "s4", D(2024, 3, 2, 12, 0, 1), "purchase", "/purchase"),
        (9, None, "s5", noon, "cart", "/cart"), (10, 4, None, noon, "cart", "/cart"), (11, 4, "s6", None, "cart", "/cart"),
        (12, 4, "s7", noon, "cart", "/cart"), (13, 5, "s7", noon, "Cart", "/cart"), (14, 4, "s7", D(2024, 3, 1, 9), "product", "/product/x"),
    ])
    assert run() == {("s1", 1): (noon, 1, 12), ("s3", 3): (noon, 1, None), ("s7", 4): (noon, 1, None)}

    # A later cart event moves the cart to the next day, and a purchase arrives days late for another one.
    arrive(spark, f"{scratch}/in", "b", [
        (15, 1, "s1", D(2024, 3, 2, 1), "cart", "/cart"), cart,
        (16, 4, "s9", D(2024, 3, 1, 12, 30), "purchase", "/purchase"),
    ])
    assert run() == {("s1", 1): (D(2024, 3, 2, 1), 2, 13), ("s3", 3): (noon, 1, None)}

    # The only carts left on both days are bought after all.
    arrive(spark, f"{scratch}/in", "c", [(17, 1, "s1", D(2024, 3, 3, 1), "purchase", "/p"), (18, 3, "s3", noon, "purchase", "/p")])
    assert run() == {} and run() == {}

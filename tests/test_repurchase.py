"""Repeat-purchase scores on made-up buyers, of whom some order every month and others once."""

import datetime as dt
import random

from vendra.plans.repurchase import repeat_purchase_score

CUTOFF = dt.datetime(2025, 7, 1)
ORDERS = "order_id long, user_id long, status string, created_at timestamp"
EVENTS = "user_id long, created_at timestamp"


def made_up_shop(buyers=300):
    rng = random.Random(7)
    orders, events = [], []
    for user in range(buyers):
        regular = user % 3 == 0
        at = dt.datetime(2023, 1, 1) + dt.timedelta(days=rng.randrange(700))
        while at < dt.datetime(2026, 1, 1):
            orders.append((len(orders), user, "Complete", at))
            events.append((user, at - dt.timedelta(hours=1)))
            if not regular and rng.random() < 0.9:
                break
            at += dt.timedelta(days=rng.randrange(10, 50) if regular else rng.randrange(1, 900))
    return orders, events


def scores(spark, orders, events):
    df = repeat_purchase_score(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(events, EVENTS), str(CUTOFF))
    return {r.user_id: r for r in df.collect()}


def test_scores_tell_regular_buyers_and_ignore_what_comes_later(spark):
    orders, events = made_up_shop()
    odd = [(-1, None, "Complete", CUTOFF), (-2, 900, "Cancelled", dt.datetime(2025, 1, 1)), (-3, 901, None, dt.datetime(2025, 1, 1)), (-4, 902, "Shipped", None)]
    got = scores(spark, orders + odd, events)
    end = CUTOFF + dt.timedelta(days=90)
    assert set(got) == {u for _, u, _, at in orders if at < CUTOFF} | {901}
    for user, r in got.items():
        mine = [at for _, u, _, at in orders if u == user]
        assert r.orders_before == max(1, sum(at < CUTOFF for at in mine)) and r.ordered_again == any(CUTOFF <= at < end for at in mine)
    again, others = ([r.score for r in got.values() if r.ordered_again is x] for x in (True, False))
    assert sum(a > b for a in again for b in others) > 0.9 * len(again) * len(others)
    assert abs(sum(again + others) - len(again)) < 0.05 * len(got)

    earlier = scores(spark, [o for o in orders if o[3] < CUTOFF] + odd[1:3] + [(-9, 5, "Complete", CUTOFF)], [e for e in events if e[1] < CUTOFF])
    assert all(abs(earlier[u].score - r.score) < 1e-6 for u, r in got.items())


def test_a_past_with_one_outcome_gives_one_score(spark):
    day = dt.datetime(2025, 6, 1)
    got = scores(spark, [(1, 1, "Complete", day), (1, 1, "Complete", day), (2, 2, "Complete", day)], [(1, day)])
    assert {(u, r.orders_before, r.ordered_again, r.score) for u, r in got.items()} == {(1, 1, False, 0.0), (2, 1, False, 0.0)}
    assert scores(spark, [], []) == {}

"""Jobs on accounts and buyers, on rows whose results are worked out by hand. All rows are made up for the tests."""

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.operators import accounts, buyers, conversions
from martlet.operators import sessions as S
from tests.builders import event, events_df, micros, order, orders_df, params

SHOP = ("com.example.grocer", "2.0.0")
USERS = "_id STRING, phone STRING, email STRING, created_at TIMESTAMP"
DEVICES = "user_pseudo_id STRING, user_id STRING"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def at(hour, minute=0, day=10):
    return micros(2024, 5, day, hour, minute, 0)


def shop_event(ts, name, user="d1", **kv):
    return event(ts, name, user=user, app=SHOP, plist=params(**kv))


def push_open(ts, campaign, user="d1"):
    return shop_event(ts, "deeplink", user, after_push="1", **({"utm_campaign": campaign} if campaign else {}))


@pytest.fixture(scope="module")
def pushes(spark):
    """One day of two devices; the purchases name orders o1 to o4 and one that does not exist."""
    events = [
        push_open(at(8), "sale"), push_open(at(8, 5), "sale"), push_open(at(8, 10), None),
        shop_event(at(8), "purchase", order_id="o4"),  # not later than the open
        shop_event(at(8, 7), "purchase", order_id="o1"), shop_event(at(8, 7), "purchase", order_id="o1"),
        shop_event(at(8, 20), "purchase", order_id="o2"), shop_event(at(8, 21), "purchase"),
        push_open(at(12), "sale"), shop_event(at(12, 1), "purchase", order_id="o1"),  # a later session, the same order
        push_open(at(15), "sale"), shop_event(at(15, 31), "purchase", order_id="o3"),  # silence of 31 minutes parts them
        push_open(at(9), "sale", "d2"), shop_event(at(9, 1), "purchase", "d2", order_id="gone"),
    ]
    traffic = S.keep_app_traffic(events_df(spark, events + [events[0]]), app_ids=SHOP[:1])
    instants = S.session_instants(traffic.select(S.USER, S.TS))
    return conversions.opens_and_purchases(S.attach_sessions(traffic, instants, "UTC"), "exampleapp:").cache()


@pytest.fixture(scope="module")
def orders(spark):
    when = dt.datetime(2024, 5, 10, 9)
    stored = [
        order("o1", "u1", when, total="10.50"), order("o1", "u1", when, total="12.00"), order("o1", "u1", when, state="processing", total="99.00"),
        order("o2", "u2", when, state="cancelled", total="7.00"), order("o3", "u1", when, total="5.00"), order("o4", "u1", when, total="1.00"),
    ]
    return orders_df(spark, stored).cache()


def test_an_order_counts_once_for_a_campaign_and_day(pushes, orders):
    day = dt.date(2024, 5, 10)
    assert rows(conversions.push_conversion_to_purchase(pushes, orders)) == [
        # Sessions of "sale": 8:00, 12:00, 15:00 and 9:00 on the other device; all but the third bought.
        (day, "sale", 4, 3, 0.75, Decimal("12.00")),
        # Only o2 and the purchase without an order follow the open without a campaign, and o2 was not delivered.
        (day, None, 1, 1, 1.0, Decimal("0.00")),
    ]


def test_sessions_belong_to_all_accounts_of_the_device_and_purchases_to_the_buyer(spark, pushes, orders):
    devices = spark.createDataFrame([("d1", "u1"), ("d1", "u1"), ("d1", "u2"), ("d2", "u3"), ("d2", "removed"), ("d2", None)], DEVICES)
    users = spark.createDataFrame([(u, None, None, None) for u in ("u1", "u2", "u3")], USERS)
    snapshots = spark.createDataFrame(
        [("u1", dt.date(2024, 5, 9), "7 group"), ("u2", dt.date(2024, 5, 10), "1 group")], "user_id STRING, execution_date DATE, type STRING"
    )
    # d1 has three sessions. u1 buys in those of 8:00 and 12:00, u2 only in the first; u2 has no segment yet the day before.
    assert rows(conversions.push_response_by_segment(pushes, devices, users, snapshots, orders)) == [
        ("7 group", 1, 3, 2, 2 / 3), ("no orders", 2, 4, 1, 0.25),
    ]


def test_audit_keeps_unmatched_orders_and_events(spark):
    day = lambda n: dt.date(2024, 5, n)
    events = [(day(1), "a"), (day(1), "a"), (day(2), None), (day(2), "x"), (day(3), "b"), (day(2), None)]
    stored = [(day(1), "a"), (day(1), "b"), (day(1), "b"), (day(1), "c"), (day(4), "d")]
    found = conversions.purchase_tracking_audit(
        spark.createDataFrame(events, "local_date DATE, order_id STRING"), spark.createDataFrame(stored, "local_date DATE, _id STRING")
    )
    assert rows(found) == [
        (day(1), 3, 2, 2 / 3, 2, 0, 0), (day(2), 0, 0, None, 3, 2, 1), (day(3), 0, 0, None, 1, 0, 0), (day(4), 1, 0, 0.0, 0, 0, 0),
    ]


def test_accounts_are_linked_through_chains_of_shared_values(spark):
    users = [
        ("u5", "+999501112222", None), ("u1", "0501112222", "A@x.org "), ("u3", None, " a@X.org"),  # phone, then email
        ("u2", None, None), ("u4", " ", ""), ("u6", " ", ""), ("u7", "", " "), ("u8", None, "b@x.org"),
    ]
    devices = [("d1", "u3"), ("d1", "u2"), ("d2", "removed"), ("d2", "u8"), ("d3", "removed"), ("d3", "u7"), (" ", "u4"), (" ", "u6")]
    lines = '[{"product_id": "box"}]'
    when = dt.datetime(2024, 5, 1)
    stored = [order("o1", "u5", when, lines=lines), order("o1", "u5", when, lines=lines), order("o2", "u2", when, lines=lines)]
    stored += [order("o3", "u1", when, lines=lines, state="cancelled"), order("o4", "u1", when), order("o5", None, when, lines=lines)]
    found = accounts.linked_accounts(
        spark.createDataFrame([(*u, None) for u in users], USERS), spark.createDataFrame(devices * 2, DEVICES), orders_df(spark, stored), "box"
    )
    chain = [(u, "u1", 4, 2) for u in ("u1", "u2", "u3", "u5")]
    assert rows(found) == sorted(chain + [(u, u, 1, 0) for u in ("u4", "u6", "u7", "u8")])


def test_app_funnel_counts_steps_within_thirty_days_of_signup(spark):
    signup = dt.datetime(2024, 4, 10, 12)
    start = micros(2024, 4, 10, 12, 0, 0)
    hour = 3_600_000_000
    attribution = [("u1", signup, "ads", "a"), ("u1", signup, "ads", "b"), ("u2", signup, "ads", "a"), ("u3", signup, None, None)]
    events = [
        shop_event(start - 1, "screen_view", firebase_screen="/categories"), shop_event(start, "add_to_card"),
        shop_event(start + 720 * hour, "screen_view", firebase_screen="/categories"), shop_event(start + 5 * hour, "purchase", order_id="o1"),
        shop_event(start + 720 * hour - 1, "screen_view", "d2", firebase_screen="/categories"), shop_event(start + hour, "screen_view", "d3"),
    ]
    devices = [("d1", "u1"), ("d1", "u2"), ("d2", "u2"), ("d9", "u3")]
    found = accounts.acquisition_app_funnel(
        spark.createDataFrame(attribution, "user_id STRING, created_at_user TIMESTAMP, media_source STRING, campaign STRING"),
        spark.createDataFrame(devices * 2, DEVICES), events_df(spark, events * 2), orders_df(spark, [order("o1", "u2", signup)]),
    )
    # u1 only opened the app and filled a cart; u2 also browsed in the last microsecond and placed the order.
    assert rows(found) == [("ads", "a", 2, 2, 1, 2, 1), ("ads", "b", 1, 1, 0, 1, 0), (None, None, 1, 0, 0, 0, 0)]


def test_cohorts_by_week_of_the_first_order(spark):
    when = lambda *d: dt.datetime(2024, *d)
    stored = [
        order("a", "u1", when(5, 4, 21), total="1.00"),  # Sunday 5 May, 01:00 in Dubai
        order("b", "u1", when(5, 5), total="2.00"), order("b", "u1", when(5, 5), total="2.00"), order("c", "u1", when(5, 19, 10), total=None),
        order("d", "u2", when(5, 11, 19), total="4.00"), order("e", "u3", when(5, 11, 20), total="8.00"), order("f", None, when(5, 1)),
    ]
    week = lambda n: dt.date(2024, 5, n)
    assert rows(buyers.buyer_retention_cohorts(orders_df(spark, stored), "Asia/Dubai")) == [
        (week(12), 0, 1, 1, 1, Decimal("8.00"), 1.0), (week(5), 0, 2, 2, 3, Decimal("9.00"), 1.0), (week(5), 2, 2, 1, 1, None, 0.5),
    ]


def test_products_bought_together(spark):
    baskets = {"o1": "aab", "o2": "ab", "o3": "ac", "o4": "d"}
    lines = [(o, p) for o, products in baskets.items() for p in products] + [("o5", None), ("o1", "a")]
    found = buyers.product_affinity(spark.createDataFrame(lines, "order_id STRING, product_id STRING"))
    assert rows(found) == [("a", "b", 3, 2, 2, 2 / 3, 1.0, 4 / 3), ("a", "c", 3, 1, 1, 1 / 3, 1.0, 4 / 3)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin[^\n]*order_id", plan) and not re.search(r"BroadcastHashJoin[^\n]*order_id", plan)  # orders stay off the driver


def test_scores_ignore_later_orders_and_rank_loyal_buyers_first(spark):
    as_of, stored = dt.date(2024, 5, 31), []
    for n in range(60):
        every = 7 if n % 2 else 90  # loyal buyers order each week, the others four times a year
        stored += [order(f"{n}-{k}", f"u{n}", dt.datetime(2024, 7, 10) - dt.timedelta(days=k + n % 7)) for k in range(0, 500, every)]
    table = orders_df(spark, stored)
    scores = {r.user_id: r.score for r in buyers.repurchase_scores(table, as_of, "Asia/Dubai").collect()}
    assert len(scores) == 60 and all(0 <= s <= 1 for s in scores.values())
    assert min(s for u, s in scores.items() if int(u[1:]) % 2) > max(s for u, s in scores.items() if not int(u[1:]) % 2)
    without = buyers.repurchase_scores(table.where(F.col("created_at") < "2024-05-31 20:00:00"), as_of, "Asia/Dubai").collect()
    assert {r.user_id: r.score for r in without} == pytest.approx(scores, abs=1e-6)
    assert buyers.repurchase_scores(table.limit(0), as_of, "Asia/Dubai").count() == 0
    assert [r.score for r in buyers.repurchase_scores(table.limit(1), dt.date(2024, 8, 1), "Asia/Dubai").collect()] != [None]


def test_next_steps_within_and_across_buckets(spark):
    steps = [
        ("s1", at(8), "b"), ("s1", at(8), "a"), ("s1", at(8), "a"),  # a tie, and a repeated row
        ("s1", at(8, 59), "a"), ("s1", at(11), "b"), ("s1", at(11, 1), None),
        ("s2", at(9), "b"),
    ]
    found = S.session_next_steps(spark.createDataFrame(steps, f"session_id STRING, {S.TS} BIGINT, step STRING"))
    # s1: a b a b, s2: b
    assert rows(found) == sorted([("a", "b", 2, 1, 1.0), ("b", "a", 1, 1, 1 / 3), ("b", None, 2, 2, 2 / 3)], key=str)


def test_welcome_offer_payback(spark):
    def lines(product, price, cost=1, quantity=2):
        return json.dumps([{"product_id": product, "price_per_unit": price, "cost_price": cost, "quantity": quantity}])

    start = dt.datetime(2024, 3, 10, 9)
    later = start + dt.timedelta(hours=1440)
    stored = [
        order("o1", "u1", start, lines=lines("box", 5), num=1), order("o1", "u1", start, lines=lines("box", 5), num=1),
        order("o2", "u1", later, lines=lines("x", 10), num=2), order("o3", "u1", later + dt.timedelta(seconds=1), lines=lines("x", 99)),
        order("o5", "u2", start, lines=lines("x", 4, None)), order("o6", "u2", start, lines=lines("box", 3)),  # a tie: o5 is the first
        order("o7", "u3", start, lines="[]"), order("o8", "u3", start, state="cancelled", lines=lines("box", 3)),
        order("o9", "u4", dt.datetime(2024, 2, 1), lines=lines("box", 3)), order("p1", "u4", start, lines=lines("box", 3)),
        order("p2", None, start, lines=lines("box", 3)),
    ]
    found = buyers.welcome_offer_payback(orders_df(spark, stored), "box", dt.date(2024, 3, 1), dt.date(2024, 5, 1), "Asia/Dubai")
    assert rows(found) == [
        (False, 2, 1, 0.5, 3, 14.0, 4.0, 2.0),
        (True, 1, 1, 1.0, 2, 30.0, 26.0, 26.0),
    ]

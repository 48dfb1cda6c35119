"""The core marts on small tables whose results are worked out by hand. All rows are made up for the tests."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from martlet.operators import acquisition as A
from martlet.operators import funnel as U
from martlet.operators import sales as L
from martlet.plans import acquisition, sales
from tests.builders import event, events_df, micros, order, orders_df, params

USERS = "_id STRING, created_at TIMESTAMP, phone STRING, email STRING, first_name STRING, last_name STRING"
FORMS = "contact STRING, promoter STRING, your_area STRING, your_squad STRING, timestamp TIMESTAMP_NTZ"
INSTALLS = (
    "event_value STRING, event_name STRING, event_time TIMESTAMP, install_time TIMESTAMP, "
    "media_source STRING, channel STRING, campaign STRING"
)
DUBAI = "Asia/Dubai"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def when(*args):
    return dt.datetime(2024, *args)


def table(spark, folder, name, values, schema):
    spark.createDataFrame(values, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def acquired(spark, tmp_path_factory):
    """Users who signed up on 10 May at 08:00 UTC, which is noon in Dubai."""
    folder = str(tmp_path_factory.mktemp("acquired"))
    phones = {"form": "+999500000001", "band": "0500000002", "late": "500000003", "sameday": "500000004", "restricted": "500000005",
              "tie": "500000006", "second": "500000007", "paid": None, "organic": "500000009"}
    table(spark, folder, "app_users", [(u, when(5, 10, 8), p, None, None, None) for u, p in phones.items()], USERS)
    noon = when(5, 10, 12)
    day, second = dt.timedelta(days=1), dt.timedelta(seconds=1)
    forms = [
        ("500000001", "PR-1", "north", "red", noon), ("500000001", "PR-1", "north", "red", noon + day),  # a later repeat
        ("+999 500000002", "PR-2", "south", None, noon - day),  # exactly 24 hours before
        ("500000003", "PR-3", "east", "blue", noon + day + second),  # too late by a second
        ("500000004", "PR-4", "west", "green", noon), ("500000005", "PR-5", None, "gold", noon),
        ("500000006", "PR-6", "a", "b", noon), ("500000006", "PR-7", "a", "b", noon),
        ("500000007", "PR-8", "a", "b", noon - 3 * day), ("500000007", "PR-9", "a", "b", noon),  # only the first form counts
        (None, "PR-0", "a", "b", noon), ("500000009", "PR-0", "a", "b", None),
    ]
    table(spark, folder, "promo_forms", forms, FORMS)
    install = lambda user, time, source, campaign: (json.dumps({"af_customer_id": user}), "open", time, time, source, "ch", campaign)
    ios = [
        install("sameday", when(5, 10, 20), "ads", "c4"), install("restricted", when(5, 1), "restricted", "c5"),
        install("paid", when(5, 9), "ads", "first"), install("paid", when(5, 9), "ads", "first"), install("paid", when(5, 20), "other", "again"),
        install({"id": "organic"}, when(5, 1), "ads", "x"), install(None, when(5, 1), "ads", "x"),
    ]
    table(spark, folder, "install_events_ios", ios, INSTALLS)
    table(spark, folder, "install_events_android", [install("paid", when(5, 9), "ads", "first"), ("{", *ios[0][1:])], INSTALLS)
    return folder


def test_each_user_gets_promoter_install_or_organic(spark, acquired):
    found = acquisition.user_attribution_mart(spark, acquired).drop("created_at_user", "phone")
    offline, noon = "Offline_Promo_Base", when(5, 10, 12)
    assert rows(found) == sorted([
        ("form", noon, offline, "north", "red"),
        ("band", when(5, 9, 12), offline, "south", None),
        ("late", None, "Organic", None, None),
        ("sameday", when(5, 10, 20), "ads", "c4", "ch"),  # an install on the form's day wins
        ("restricted", noon, offline, "c5", "gold"),  # no area on the form, so the install's campaign
        ("tie", noon, offline, "a", "b"), ("tie", noon, offline, "a", "b"),
        ("second", None, "Organic", None, None),
        ("paid", when(5, 9), "ads", "first", "ch"), ("paid", when(5, 9), "ads", "first", "ch"),  # once from each feed
        ("organic", None, "Organic", None, None),
    ], key=str)


def test_payloads_that_name_no_customer_are_dropped(spark):
    values = ['{"af_customer_id": "a"}', '{"af_customer_id": 7}', '{"af_customer_id": {"x": 1}}', '{"af_customer_id": null}', "{}", "{", None]
    feed = spark.createDataFrame([(v, "e", when(5, 1), when(5, 1), None, None, None) for v in values], INSTALLS)
    found = A.install_identities(feed, "ios").collect()
    assert sorted([r.customer_id for r in found], key=str) == ["7", None, "a"] and {r.platform for r in found} == {"ios"}


def test_value_and_early_spend_of_sources(spark):
    signup = when(5, 1)
    attribution = spark.createDataFrame(
        [("u1", signup, "ads", "c", "x"), ("u1", signup, "ads", "c", "x"), ("u2", signup, "ads", "c", "x"), ("u3", signup, None, None, None)],
        "user_id STRING, created_at_user TIMESTAMP, media_source STRING, campaign STRING, channel STRING",
    )
    stored = [
        order("a", "u1", when(5, 1), total="1.00"), order("a", "u1", when(5, 1), total="1.00"), order("b", "u1", when(5, 8), total="2.00"),
        order("c", "u1", when(5, 31), total="4.00"), order("d", "u1", when(4, 30), total="8.00"), order("e", "u2", when(5, 2), "cancelled"),
    ]
    orders = orders_df(spark, stored)
    money = Decimal
    assert rows(A.acquisition_source_value(attribution, orders)) == [
        ("ads", "c", "x", 2, 1, 4, money("16.00")), (None, None, None, 1, 0, 0, None),
    ]
    # The seventh day ends where b begins, the thirtieth where c begins; d came before the signup.
    assert rows(A.acquisition_cohort_spend(attribution, orders)) == [
        ("ads", "c", "x", 2, 1, 2, money("2.00"), money("4.00")), (None, None, None, 1, 0, 0, None, None),
    ]


def test_promoters_get_the_users_whose_form_decides(spark):
    form = lambda user, promoter, install: (user, promoter, when(5, 2), install, "ads")
    users = [form("u1", "pr-1 ", None), form("u2", "PR-1", when(5, 3)), form("u3", "PR-1", when(5, 1)), form("u4", None, None)]
    table_ = spark.createDataFrame(users, "user_id STRING, promoter STRING, timestamp TIMESTAMP_NTZ, install_time TIMESTAMP, media_source STRING")
    orders = orders_df(spark, [order("a", "u2", when(5, 5), total="3.00"), order("b", "u3", when(5, 5), total="9.00")])
    assert rows(A.promoter_performance(table_, orders)) == [("PR-1", 2, 1, 1, Decimal("3.00"))]


def test_funnel_steps_of_new_devices(spark):
    friday = micros(2024, 5, 2, 20, 0, 0)  # midnight of Friday 3 May in Dubai
    hour = 3_600_000_000
    step = lambda user, name, after=1, touch=friday, **kv: event(friday + after * hour, name, user=user, first_touch=touch, plist=params(**kv))
    events = [
        step("d1", "welcome_offer_show"), step("d1", "welcome_offer_show"), step("d1", "screen_view", firebase_screen="/categories"),
        step("d1", "screen_view", firebase_screen="/home"), step("d1", "add_to_card"), step("d1", "purchase", order_id="box"),
        step("d2", "purchase", order_id="plain"), step("d2", "purchase", order_id="open"), step("d2", "purchase", order_id="unknown"),
        step("d3", "purchase"), step("d3", "add_to_cart", after=7 * 24 - 1), step("d3", "welcome_offer_claim_click", after=7 * 24),  # the next week
        step("d4", "screen_view", touch=friday - 1, firebase_screen="/categories"), step("d5", "add_to_cart", touch=None), step("d1", "first_open"),
    ]
    orders = [
        order("box", "u", when(5, 3), lines='[{"product_id": "P"}]'), order("box", "u", when(5, 3), "processing", lines='[{"product_id": "P"}]'),
        order("plain", "u", when(5, 3), lines=None), order("open", "u", when(5, 3), "processing", lines='[{"product_id": "P"}]'),
    ]
    flags = U.order_promo_flags(orders_df(spark, orders), "P")
    assert rows(flags) == sorted([("box", "delivered", "1", "1"), ("box", "processing", "1", None), ("plain", "delivered", "0", "0"), ("open", "processing", "1", None)])
    flagged = U.event_order_flags(events_df(spark, events), flags, DUBAI)
    # Each purchase meets the delivered rows and, apart from them, all rows of its order.
    bought = flagged.where("event_name = 'purchase'").select("order_id", "wp_success_flg", "wp_all_flg")
    assert rows(bought) == sorted([("box", "1", "1"), ("box", "1", "1"), ("plain", "0", "0"), ("open", None, "1"), ("unknown", None, None), (None, None, None)], key=str)
    labelled = U.label_funnel_events(flagged)
    labels = {tuple(r)[3:] for r in labelled.where("user_pseudo_id = 'd2'").collect()}
    assert labels == {
        ("purchase_without_wp_delivered", "purchase_without_wp_all", "purchase_all", "purchase_all_delivered"),
        ("purchase", "purchase_wp_all", "purchase_all", "purchase"), ("purchase", "purchase", "purchase", "purchase"),
    }
    counts = U.count_funnel_steps(U.first_week_cohort_events(labelled))
    # shown, clicked, offer bought (d1, d2), offer delivered (d1), showcase (d1), cart (d1, d3), bought (d1, d2), delivered (d1, d2)
    week = dt.date(2024, 5, 3)
    assert rows(counts.where("week = '2024-05-03'")) == [(week, 1, 0, 2, 1, 1, 2, 2, 2)]
    (shown,) = U.funnel_rates(counts.where("week = '2024-05-03'")).collect()
    assert tuple(shown)[1:9] == (1, None, 2, 1, 1, 2, 2, 2)
    assert tuple(shown)[9:] == (None, None, 200.0, 200.0, 100.0, 200.0, 100.0)


def test_category_names_come_from_the_parent_if_it_has_a_title(spark):
    title = lambda name: json.dumps({"en": name, "ar": "x"})
    tree = [
        ("root", None, title('The "Fresh" shop'), False), ("leaf", "root", title("Fruit"), False), ("gone", "root", title("Old"), True),
        ("unknown", "root", title("New"), None), ("orphan", "missing", title("Alone"), False), ("dead", None, title("Closed"), True),
        ("child", "dead", title("Left"), False), ("untitled", None, None, False), ("below", "untitled", title("Own"), False), ("bare", "root", '{"ar": "x"}', False),
    ]
    found = L.category_dimension(spark.createDataFrame(tree, "_id STRING, parent_id STRING, title STRING, is_deleted BOOLEAN"))
    assert rows(found) == sorted([
        ("root", None, "The Fresh shop"), ("leaf", "Fruit", "The Fresh shop"), ("orphan", None, "Alone"), ("child", "Left", "Closed"),
        ("untitled", None, None), ("below", None, "Own"), ("bare", None, "The Fresh shop"),
    ], key=str)


def test_subcategory_lists_are_split_as_text(spark):
    lists = {"two": '["a","b"]', "space": '["a", "b"]', "none": "[]", "null": None, "one": '["a"]'}
    products = spark.createDataFrame(list(lists.items()), "_id STRING, subcategories STRING")
    assert rows(L.product_subcategories(products)) == [("none", "[]"), ("one", "a"), ("space", 'a", "b'), ("two", "a"), ("two", "b")]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """One buyer with three delivered orders; the first one is stored twice."""
    folder = str(tmp_path_factory.mktemp("shop"))
    line = lambda product, price, quantity, cost, **more: {"product_id": product, "price_per_unit": price, "quantity": quantity, "cost_price": cost, **more}
    first = json.dumps([line("p1", "2.5", 4, 1.5, sale=False, source="app"), line("p1", 2.5, 1, 1.5, sale=None)])
    stored = [
        order("a", "u", when(5, 4, 21), num=1, lines=first, location="l1", promo=""), order("a", "u", when(5, 4, 21), num=1, lines=first, location="l1", promo=""),
        order("b", "u", when(5, 13), num=2, lines=json.dumps([line("p2", 3, 2, None, sale={"x": 1})]), location="l9"),
        order("c", "u", when(5, 14), num=3, lines="[]"), order("d", "u", when(5, 1), "cancelled", num=4, lines=first),
    ]
    orders_df(spark, stored).write.parquet(f"{folder}/shop_orders.parquet")
    products = [("p1", "S1", '["c1","c2"]', False), ("p2", "S1", '["c1"]', True)]
    table(spark, folder, "products", products, "_id STRING, sku STRING, subcategories STRING, is_deleted BOOLEAN")
    title = lambda name: json.dumps({"en": name})
    tree = [("c0", None, title("Food"), False), ("c1", "c0", title("Fruit"), False)]
    table(spark, folder, "categories", tree, "_id STRING, parent_id STRING, title STRING, is_deleted BOOLEAN")
    table(spark, folder, "locations", [("l1", "DXB", "Dubai")], "_id STRING, location_code STRING, city STRING")
    return folder


def test_sales_mart_lines(spark, shop):
    found = sales.sku_sales_mart(spark, shop)
    first = found.where("order_id = 'a'").drop("number_order", "preceding_date_purchase", "repeat_purchase_flg").collect()
    # Two stored copies with two lines each, times two copies met by order number, times two subcategories.
    assert len(first) == 16
    sunday = dt.date(2024, 5, 5)
    values = lambda quantity, source, flag, sub, category: (
        "a", when(5, 5, 1), sunday, sunday, dt.date(2024, 5, 12), sunday, "S1", 1, "u", sub, category, "DXB",
        2.5, quantity, 2.5 * quantity, 1.5, 1.5 * quantity, 1.0, flag, "", 1, source,
    )
    assert {tuple(r) for r in first} == {
        values(q, s, f, *c) for q, s, f in ((4, "app", 1), (1, None, 0)) for c in (("Fruit", "Food"), (None, None))
    }
    # Only the very first line of p1 is new.
    repeats = found.where("order_id = 'a'").groupBy("repeat_purchase_flg", "preceding_date_purchase").count()
    assert rows(repeats) == [("New", None, 4), ("Repeat", sunday, 12)]
    second = found.where("order_id = 'b'").collect()
    # A deleted product keeps its SKU and loses its category; an object as sale is no value.
    (b,) = second
    assert (b.number_order, b.sku, b.first_sku_week, b.sub_category, b.category, b.location_code) == (3, "S1", sunday, None, None, None)
    assert (b.pseudo_price_per_unit, b.total_cost_price_per_unit, b.pseudo_margin, b.sale_flg, b.promo_flg, b.repeat_purchase_flg) == (3.0, None, None, 0, 0, "New")
    (c,) = found.where("order_id = 'c'").collect()
    assert (c.number_order, c.sku, c.quantity, c.repeat_purchase_flg) == (4, None, None, "New")


def test_category_sales_count_a_line_for_each_copy_and_subcategory(spark, shop):
    week = lambda n: dt.date(2024, 5, n)
    assert rows(sales.category_weekly_sales(spark, shop)) == sorted([
        (week(5), "Food", "Fruit", 8, 20, 50.0, 20.0), (week(5), None, None, 8, 20, 50.0, 20.0), (week(12), None, None, 2, 2, 6.0, None),
    ], key=str)


def test_share_of_buyers_who_bought_the_sku_in_an_earlier_week(spark):
    bought = [("u1", 6), ("u1", 7), ("u2", 7), ("u1", 13), ("u3", 13), (None, 13)]
    lines = L.order_lines(orders_df(spark, [order(f"o{n}", u, when(5, d), lines='[{"product_id": "p"}]') for n, (u, d) in enumerate(bought)]))
    products = spark.createDataFrame([("p", "S")], "_id STRING, sku STRING")
    assert rows(L.sku_weekly_repeat_rate(lines, products, DUBAI)) == [("S", dt.date(2024, 5, 12), 2, 1, 0.5), ("S", dt.date(2024, 5, 5), 2, 0, 0.0)]

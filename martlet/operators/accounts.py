"""Groups of accounts that belong together, and what they do in the app after signup.

Accounts are told apart by id, but one person may hold several: they share a phone, an email or a device. A shared value links
each of its accounts to the smallest one only, so a value that very many accounts share (a junk phone, an automated device)
gives one link an account and never a list of pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import event_param
from martlet.operators.components import connected_components
from martlet.operators.funnel import DELIVERED, SHOWCASE_SCREEN

MICROS_PER_DAY = 86_400_000_000
CART_EVENTS = ("add_to_cart", "add_to_card")


def account_links(users: DataFrame, devices: DataFrame, key_length: int = 9) -> DataFrame:
    """``(a, b)``: accounts ``a`` that share a value with ``b``, the smallest account that has it.

    Values are the last ``key_length`` characters of the phone as stored, the email without outer spaces and in lower case, and the
    device. Missing and blank values link nobody, and neither do sign-ins of accounts that ``users`` no longer has.
    """
    known = users.select(F.col("_id").alias("user_id"))
    value = lambda kind, text: users.select(F.lit(kind).alias("kind"), text.alias("value"), F.col("_id").alias("user_id"))
    shared = [
        value("phone", F.right("phone", F.lit(key_length))),
        value("email", F.lower(F.trim("email"))),
        devices.select(F.lit("device").alias("kind"), F.col("user_pseudo_id").alias("value"), "user_id").join(known, "user_id").select("kind", "value", "user_id"),
    ]
    held = reduce(DataFrame.unionByName, shared).where(F.trim("value") != "").distinct()
    smallest = held.groupBy("kind", "value").agg(F.min("user_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    return held.join(smallest, ["kind", "value"]).select(F.col("user_id").alias("a"), "b")


def linked_accounts(users: DataFrame, devices: DataFrame, orders: DataFrame, product_id: Column | str) -> DataFrame:
    """Each account with its group, the group's size and its delivered orders of the welcome offer.

    ``group_id`` is the smallest account that can be reached over shared values. ``welcome_orders`` counts distinct delivered orders of
    the group whose raw line text contains ``product_id``.
    """
    groups = connected_components(account_links(users, devices))
    placed = users.select(F.col("_id").alias("user_id")).join(groups.withColumnsRenamed({"a": "user_id", "b": "_group"}), "user_id", "left")
    placed = placed.select("user_id", F.coalesce("_group", "user_id").alias("group_id"))
    offer = F.lit(product_id) if isinstance(product_id, str) else product_id
    bought = orders.where((F.col("state") == DELIVERED) & F.col("line_items").contains(offer)).select("user_id", "_id").distinct()
    welcome = bought.join(placed, "user_id").groupBy("group_id").agg(F.count_distinct("_id").alias("welcome_orders"))
    sizes = placed.groupBy("group_id").agg(F.count("*").alias("accounts")).join(welcome, "group_id", "left")
    return placed.join(sizes, "group_id").select("user_id", "group_id", "accounts", F.coalesce("welcome_orders", F.lit(0)).alias("welcome_orders"))


def device_days(events: DataFrame) -> DataFrame:
    """Per device and day since the epoch, the first and last time of each funnel step (NULL if there was none).

    A period of more than a day holds an event of the step exactly if one of its days has a last time at or after the start and
    a first time before the end. So one row a day stands for all events of a busy device.
    """
    name, ts = F.col("event_name"), F.col("event_timestamp")
    steps = {
        "active": F.lit(True),
        "showcase": (name == "screen_view") & (event_param("firebase_screen") == SHOWCASE_SCREEN),
        "add_to_cart": name.isin(*CART_EVENTS),
    }
    times = [f(F.when(hit, ts)).alias(f"{step}_{end}") for step, hit in steps.items() for end, f in (("first", F.min), ("last", F.max))]
    return events.groupBy("user_pseudo_id", F.floor(ts / MICROS_PER_DAY).alias("day")).agg(*times)


def acquisition_app_funnel(
    attribution: DataFrame, devices: DataFrame, events: DataFrame, orders: DataFrame, days: int = 30
) -> DataFrame:
    """New accounts per source and campaign, and how many were active, browsed, filled a cart and bought within ``days`` of signup.

    ``attribution`` has one or more rows an account; an account counts in each of its groups, and NULL is a value. ``events`` are those of the
    shop app. An event counts for every account that ever signed in on its device; a purchase only for the account that placed
    the order. Steps are independent of each other.
    """
    groups = ["media_source", "campaign"]
    members = attribution.select(*groups, "user_id").distinct()
    start = F.unix_micros("created_at_user")
    signups = attribution.select("user_id", start.alias("_start"), (start + days * MICROS_PER_DAY).alias("_end")).distinct()
    used = devices.select("user_pseudo_id", "user_id").distinct().join(signups, "user_id")
    seen = used.join(device_days(events), "user_pseudo_id")
    steps = ("active", "showcase", "add_to_cart")
    inside = lambda step: (F.col(f"{step}_last") >= F.col("_start")) & (F.col(f"{step}_first") < F.col("_end"))
    flags = seen.select("user_id", *[F.coalesce(inside(s), F.lit(False)).alias(s) for s in steps], F.lit(False).alias("purchase"))
    placed = orders.select(F.col("_id").alias("order_id"), "user_id").distinct()
    bought = events.where(F.col("event_name") == "purchase").select("user_pseudo_id", "event_timestamp", event_param("order_id").alias("order_id"))
    bought = bought.join(placed, "order_id").join(used, ["user_pseudo_id", "user_id"])
    bought = bought.where((F.col("event_timestamp") >= F.col("_start")) & (F.col("event_timestamp") < F.col("_end")))
    flags = flags.unionByName(bought.select("user_id", *[F.lit(False).alias(s) for s in steps], F.lit(True).alias("purchase")))
    reached = flags.groupBy("user_id").agg(*[F.max(s).alias(s) for s in (*steps, "purchase")])
    return members.join(reached, "user_id", "left").groupBy(*groups).agg(
        F.count("*").alias("users"), *[F.count_if(s).alias(s) for s in (*steps, "purchase")]
    )

"""What shop pushes bring: purchases after a push open in the same session, per campaign and per customer segment.

Purchases are matched with the first open of a campaign in their session, so the work grows with the campaigns and orders of a
session, not with its opens and events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions import event_param
from martlet.operators.push import select_push_opens

NO_ORDERS = "no orders"


def opens_and_purchases(sessionized: DataFrame, link_prefix: str) -> DataFrame:
    """Push opens and purchase events of sessions: ``kind`` is ``open`` (with its campaign) or ``purchase`` (with its order)."""
    columns = ["local_date", "session_id", "user_pseudo_id", "event_timestamp"]
    none = F.lit(None).cast("string")
    opens = select_push_opens(sessionized, link_prefix).select(*columns, "utm_campaign", none.alias("order_id"), F.lit("open").alias("kind"))
    bought = sessionized.where(F.col("event_name") == "purchase")
    return opens.unionByName(bought.select(*columns, none.alias("utm_campaign"), event_param("order_id").alias("order_id"), F.lit("purchase").alias("kind")))


def credited_purchases(rows: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(first opens, purchases)``: the first open of each session and ``by``, and the orders bought strictly after it.

    ``rows`` come from :func:`opens_and_purchases`. Purchases without an order id are kept with a NULL one.
    """
    session = ["local_date", "session_id", "user_pseudo_id"]
    opens = rows.where(F.col("kind") == "open").groupBy(*session, *by).agg(F.min("event_timestamp").alias("_opened"))
    bought = rows.where(F.col("kind") == "purchase").groupBy("session_id", "order_id").agg(F.max("event_timestamp").alias("_bought"))
    return opens, opens.join(bought, "session_id").where(F.col("_bought") > F.col("_opened"))


def push_conversion_to_purchase(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions opened by each campaign a day, those that led to a purchase, and the delivered revenue of the orders bought.

    A session counts for each campaign that opened it. Each order counts once for a campaign and day, at the greatest total among its
    delivered rows; without one it adds nothing.
    """
    keys = ["local_date", "utm_campaign"]
    opens, bought = credited_purchases(rows, ["utm_campaign"])
    totals = orders.where((F.col("state") == "delivered") & F.col("total").isNotNull())
    totals = totals.groupBy(F.col("_id").alias("order_id")).agg(F.max("total").alias("total"))
    zero, nothing = F.lit(0).cast("bigint"), F.lit(None).cast("decimal(28,2)")
    parts = [
        opens.groupBy(*keys).agg(F.count("*").alias("push_sessions"), zero.alias("purchase_sessions"), nothing.alias("revenue")),
        bought.select(*keys, "session_id").distinct().groupBy(*keys).agg(
            zero.alias("push_sessions"), F.count("*").alias("purchase_sessions"), nothing.alias("revenue")
        ),
        bought.select(*keys, "order_id").distinct().join(totals, "order_id").groupBy(*keys).agg(
            zero.alias("push_sessions"), zero.alias("purchase_sessions"), F.sum("total").cast("decimal(28,2)").alias("revenue")
        ),
    ]
    merged = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy(*keys).agg(
        F.sum("push_sessions").alias("push_sessions"), F.sum("purchase_sessions").alias("purchase_sessions"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    share = F.col("purchase_sessions") / F.col("push_sessions")
    return merged.select(*keys, "push_sessions", "purchase_sessions", share.alias("purchase_share"), "revenue")


def push_response_by_segment(
    rows: DataFrame, devices: DataFrame, users: DataFrame, snapshots: DataFrame, orders: DataFrame
) -> DataFrame:
    """How the accounts of each RFM segment respond to pushes.

    A session with a push open belongs to every account in ``users`` that signed in on its device. Its segment is that of
    the day before in ``snapshots`` (``user_id, execution_date, type``), or ``no orders``. A session counts as a purchase of an account if that account's
    own order is bought after the session's first open.

    Sessions are counted per device and day before accounts join, so a device with many sessions and many accounts gives one row a day and account.
    """
    opens, bought = credited_purchases(rows, [])
    accounts = devices.select("user_pseudo_id", "user_id").distinct().join(users.select(F.col("_id").alias("user_id")), "user_id")
    visits = opens.groupBy("user_pseudo_id", "local_date").agg(F.count("*").alias("push_sessions")).join(accounts, "user_pseudo_id")
    owners = orders.select(F.col("_id").alias("order_id"), "user_id").distinct()
    own = bought.join(owners, "order_id").join(accounts, ["user_pseudo_id", "user_id"])
    own = own.select("user_id", "local_date", "session_id").distinct().groupBy("user_id", "local_date").agg(F.count("*").alias("purchase_sessions"))
    days = visits.groupBy("user_id", "local_date").agg(F.sum("push_sessions").alias("push_sessions")).join(own, ["user_id", "local_date"], "left")
    before = snapshots.select("user_id", F.date_add("execution_date", 1).alias("local_date"), "type").distinct()
    days = days.join(before, ["user_id", "local_date"], "left").withColumn("segment", F.coalesce("type", F.lit(NO_ORDERS)))
    per_account = days.groupBy("segment", "user_id").agg(
        F.sum("push_sessions").alias("push_sessions"), F.coalesce(F.sum("purchase_sessions"), F.lit(0)).alias("purchase_sessions")
    )
    total = per_account.groupBy("segment").agg(
        F.count("*").alias("accounts"), F.sum("push_sessions").alias("push_sessions"), F.sum("purchase_sessions").alias("purchase_sessions")
    )
    return total.withColumn("purchase_share", F.col("purchase_sessions") / F.col("push_sessions"))


def purchase_tracking_audit(purchases: DataFrame, orders: DataFrame) -> DataFrame:
    """Per day, how many orders a purchase event names, and how many purchase events name no order or an unknown one.

    ``purchases`` has ``local_date`` and ``order_id`` of every purchase event, ``orders`` has ``local_date`` and ``_id`` of every order row. Both sides keep
    their unmatched rows. Events are counted with repeats, orders once; an order may be named by an event of any day.
    """
    named = purchases.where(F.col("order_id").isNotNull()).select(F.col("order_id").alias("_id")).distinct().withColumn("named", F.lit(1))
    known = orders.select(F.col("_id").alias("order_id")).distinct().withColumn("known", F.lit(1))
    placed = orders.select("local_date", "_id").distinct().join(named, "_id", "left")
    placed = placed.groupBy("local_date").agg(F.count("*").alias("orders"), F.count("named").alias("tracked_orders"))
    # Many events may lack an order id or repeat one: they are counted before the join.
    events = purchases.groupBy("local_date", "order_id").agg(F.count("*").alias("n")).join(known, "order_id", "left")
    count = lambda hit: F.sum(F.when(hit, F.col("n")).otherwise(0))
    events = events.groupBy("local_date").agg(
        F.sum("n").alias("purchase_events"), count(F.col("order_id").isNull()).alias("no_order_id"),
        count(F.col("order_id").isNotNull() & F.col("known").isNull()).alias("unknown_order"),
    )
    both = placed.join(events, "local_date", "full").fillna(0)
    share = F.try_divide(F.col("tracked_orders"), F.col("orders"))
    return both.select("local_date", "orders", "tracked_orders", share.alias("tracked_share"), "purchase_events", "no_order_id", "unknown_order")

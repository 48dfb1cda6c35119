"""Jobs on accounts and buyers: what pushes and sources bring, who belongs together, and who comes back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import event_param, instant_from_micros, local_date
from martlet.operators import accounts, buyers, conversions
from martlet.operators import push as P
from martlet.operators import sales as L
from martlet.operators import sessions as S
from martlet.operators.funnel import welcome_product_id
from martlet.plans import acquisition, push, rfm
from martlet.sources import materialize, read_table, scan_event_range

TZ = "Asia/Dubai"
SHOP_APP = "com.example.grocer"


def _shop_push_rows(spark: SparkSession, tables_dir: str, start, as_of, tz: str, gap_minutes: int) -> DataFrame:
    """Push opens and purchases of shop app sessions; sessions are cut over app events and deep links together."""
    columns = ["event_date", S.TS, "event_name", S.USER, "platform", "app_info", "event_params"]
    events = [scan_event_range(read_table(spark, tables_dir, name), start, as_of).select(*columns) for name in ("app_events", "shop_deeplinks")]
    traffic = S.keep_app_traffic(events[0].unionByName(events[1]), app_ids=(SHOP_APP,))
    instants = S.session_instants(traffic.select(S.USER, S.TS), gap_minutes, push.BUCKET_MINUTES)
    rows = traffic.where(F.col("event_name").isin(P.OPEN_EVENT_NAME, "purchase"))
    return materialize(conversions.opens_and_purchases(S.attach_sessions(rows, instants, tz), P.APP_LINK_PREFIX))


def push_conversion_to_purchase(
    spark: SparkSession, tables_dir: str, start=push.START, as_of=push.AS_OF, tz=push.TZ, gap_minutes=push.GAP_MINUTES
) -> DataFrame:
    """Share of push-opened shop sessions that end in a purchase, and their revenue, per campaign and day."""
    rows = _shop_push_rows(spark, tables_dir, start, as_of, tz, gap_minutes)
    return conversions.push_conversion_to_purchase(rows, read_table(spark, tables_dir, "shop_orders"))


def push_response_by_segment(
    spark: SparkSession, tables_dir: str, first=dt.date(2024, 5, 14), last=dt.date(2024, 6, 15), start=push.START, as_of=push.AS_OF
) -> DataFrame:
    """Response to shop pushes from ``first`` to ``last`` by the RFM segment that an account had the day before."""
    rows = _shop_push_rows(spark, tables_dir, start, as_of, push.TZ, push.GAP_MINUTES)
    return conversions.push_response_by_segment(
        rows.where(F.col("local_date").between(F.lit(first), F.lit(last))),
        read_table(spark, tables_dir, "device_accounts"),
        read_table(spark, tables_dir, "app_users"),
        rfm.rfm_history_rows(spark, tables_dir, first - dt.timedelta(days=1), last),
        read_table(spark, tables_dir, "shop_orders"),
    )


def acquisition_app_funnel(
    spark: SparkSession, tables_dir: str, first=dt.date(2024, 3, 1), last=dt.date(2024, 5, 31), days: int = 30, tz=TZ
) -> DataFrame:
    """Shop app funnel of the accounts that signed up from ``first`` to ``last``, per acquisition source and campaign."""
    attribution = acquisition.user_attribution_mart(spark, tables_dir)
    events = read_table(spark, tables_dir, "app_events").where(F.col("app_info.id") == SHOP_APP)
    return accounts.acquisition_app_funnel(
        materialize(attribution.where(local_date("created_at_user", tz).between(F.lit(first), F.lit(last)))),
        read_table(spark, tables_dir, "device_accounts"),
        events,
        read_table(spark, tables_dir, "shop_orders"),
        days,
    )


def linked_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that share a phone, email or device, with the welcome offers that each group has taken."""
    return accounts.linked_accounts(
        read_table(spark, tables_dir, "app_users"),
        read_table(spark, tables_dir, "device_accounts"),
        read_table(spark, tables_dir, "shop_orders"),
        welcome_product_id(read_table(spark, tables_dir, "products")),
    )


def purchase_tracking_audit(
    spark: SparkSession, tables_dir: str, first=dt.date(2024, 3, 1), last=dt.date(2024, 6, 30), tz=TZ
) -> DataFrame:
    """Purchase events of the apps against shop orders, per day from ``first`` to ``last``."""
    bought = read_table(spark, tables_dir, "app_events").where(F.col("event_name") == "purchase")
    orders = read_table(spark, tables_dir, "shop_orders")
    audit = conversions.purchase_tracking_audit(
        bought.select(local_date(instant_from_micros(S.TS), tz).alias("local_date"), event_param("order_id").alias("order_id")),
        orders.select(local_date("created_at", tz).alias("local_date"), "_id"),
    )
    return audit.where(F.col("local_date").between(F.lit(first), F.lit(last)))


def buyer_retention_cohorts(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """Weekly retention and spend by the week of the first delivered order."""
    return buyers.buyer_retention_cohorts(L.delivered_orders(read_table(spark, tables_dir, "shop_orders")), tz)


def product_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products bought together in delivered orders."""
    return buyers.product_affinity(L.order_lines(L.delivered_orders(read_table(spark, tables_dir, "shop_orders"))))


def repurchase_scores(spark: SparkSession, tables_dir: str, as_of=dt.date(2024, 5, 31), tz=TZ) -> DataFrame:
    """Each buyer's chance of a delivered order in the four weeks after ``as_of``."""
    return buyers.repurchase_scores(L.delivered_orders(read_table(spark, tables_dir, "shop_orders")), as_of, tz)


def welcome_offer_payback(
    spark: SparkSession, tables_dir: str, first=dt.date(2024, 3, 1), last=dt.date(2024, 5, 1), tz=TZ
) -> DataFrame:
    """Whether buyers won with the welcome offer from ``first`` to ``last`` come back and earn its cost within 60 days."""
    product = welcome_product_id(read_table(spark, tables_dir, "products"))
    return buyers.welcome_offer_payback(read_table(spark, tables_dir, "shop_orders"), product, first, last, tz)

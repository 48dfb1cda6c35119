"""Weekly new-device funnel and its building blocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import instant_from_micros, local_date
from martlet.operators import funnel as U
from martlet.sources import read_table, scan_event_lookback
from martlet.sources.tables import APP_EVENT_COLUMNS

AS_OF = dt.date(2024, 7, 1)
LOOKBACK_DAYS = 45
TZ = "Asia/Dubai"


def scan_event_lookback_query(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=LOOKBACK_DAYS) -> DataFrame:
    """Event rows of shards after ``as_of - days``, with no upper bound."""
    events = read_table(spark, tables_dir, "app_events")
    return scan_event_lookback(events, as_of, days).select(*APP_EVENT_COLUMNS)


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = read_table(spark, tables_dir, "shop_orders")
    products = read_table(spark, tables_dir, "products")
    return U.order_promo_flags(orders, U.welcome_product_id(products))


def order_promo_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Welcome-offer flags of every order row, for all states and for delivered ones."""
    return _flags(spark, tables_dir)


def event_order_flags(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=LOOKBACK_DAYS, tz=TZ) -> DataFrame:
    """Funnel events with weeks and their purchase's order flags."""
    events = scan_event_lookback(read_table(spark, tables_dir, "app_events"), as_of, days)
    return U.event_order_flags(events, _flags(spark, tables_dir), tz)


def label_funnel_events(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=LOOKBACK_DAYS, tz=TZ) -> DataFrame:
    """Funnel events with their step labels."""
    return U.label_funnel_events(event_order_flags(spark, tables_dir, as_of, days, tz))


def first_week_cohort_events(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=LOOKBACK_DAYS, tz=TZ) -> DataFrame:
    """Labelled funnel events inside the device's first-touch week."""
    return U.first_week_cohort_events(label_funnel_events(spark, tables_dir, as_of, days, tz))


def count_funnel_steps(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=LOOKBACK_DAYS, tz=TZ) -> DataFrame:
    """Exact distinct-device counts of the eight funnel steps per week."""
    return U.count_funnel_steps(first_week_cohort_events(spark, tables_dir, as_of, days, tz))


def cohort_funnel_mart(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=LOOKBACK_DAYS, tz=TZ) -> DataFrame:
    """Weekly funnel: eight step counts and seven conversion rates."""
    return U.funnel_rates(count_funnel_steps(spark, tables_dir, as_of, days, tz))


def cohort_funnel_approx(spark: SparkSession, tables_dir: str, as_of=AS_OF, days=LOOKBACK_DAYS, tz=TZ) -> DataFrame:
    """Weekly funnel step counts with sketch-estimated distinct devices."""
    return U.count_funnel_steps_approx(first_week_cohort_events(spark, tables_dir, as_of, days, tz))


def cohort_week_sizes(spark: SparkSession, tables_dir: str, tz=TZ) -> DataFrame:
    """App instances per first-touch week and app."""
    return U.cohort_week_sizes(read_table(spark, tables_dir, "app_events"), tz)


def daily_active_devices_approx(spark: SparkSession, tables_dir: str, tz=TZ, lg_entries: int = 14) -> DataFrame:
    """Sketch-estimated daily active devices and exact event counts per app and platform."""
    events = read_table(spark, tables_dir, "app_events")
    rows = events.select(
        local_date(instant_from_micros("event_timestamp"), tz).alias("local_date"),
        F.col("app_info.id").alias("app_id"),
        "platform",
        "user_pseudo_id",
    )
    return rows.groupBy("local_date", "app_id", "platform").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_pseudo_id", lg_entries)).cast("double").alias("devices"),
        F.count(F.lit(1)).alias("events"),
    )

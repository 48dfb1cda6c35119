"""User acquisition attribution and its building blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators import acquisition as A
from martlet.sources import read_table

TZ = "Asia/Dubai"
BAND_HOURS = 24
FEEDS = (("ios", "install_events_ios"), ("android", "install_events_android"))


def form_contact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promoter forms with a contact, keyed by its last nine characters."""
    return A.form_contact_keys(read_table(spark, tables_dir, "promo_forms"))


def collapse_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated promoter forms collapsed to their earliest filing time."""
    return A.collapse_forms(form_contact_keys(spark, tables_dir))


def first_promo_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact key's first forms, ties kept."""
    return A.first_promo_forms(collapse_forms(spark, tables_dir))


def match_forms_to_users(spark: SparkSession, tables_dir: str, tz=TZ, band_hours=BAND_HOURS) -> DataFrame:
    """Users with the first forms filed for their phone around signup."""
    users = read_table(spark, tables_dir, "app_users")
    return A.match_forms_to_users(users, first_promo_forms(spark, tables_dir), tz, band_hours)


def install_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution-feed rows that name a customer, from both feeds."""
    parts = [A.install_identities(read_table(spark, tables_dir, t), p) for p, t in FEEDS]
    return parts[0].unionByName(parts[1])


def _distinct_per_feed(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [
        A.distinct_installs(A.install_identities(read_table(spark, tables_dir, t), p))
        for p, t in FEEDS
    ]


def distinct_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct installs per feed and customer."""
    parts = _distinct_per_feed(spark, tables_dir)
    return parts[0].unionByName(parts[1])


def union_install_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' distinct installs stacked without cross-feed deduplication."""
    return A.union_install_feeds(*_distinct_per_feed(spark, tables_dir))


def first_installs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's earliest installs, ties kept."""
    return A.first_installs(union_install_feeds(spark, tables_dir))


def users_with_first_install(spark: SparkSession, tables_dir: str, tz=TZ, band_hours=BAND_HOURS) -> DataFrame:
    """User and form rows with the user's earliest installs attached."""
    return A.users_with_first_install(
        match_forms_to_users(spark, tables_dir, tz, band_hours), first_installs(spark, tables_dir)
    )


def user_attribution_mart(spark: SparkSession, tables_dir: str, tz=TZ, band_hours=BAND_HOURS) -> DataFrame:
    """Acquisition source, install time, campaign and channel of every user."""
    return A.resolve_attribution(users_with_first_install(spark, tables_dir, tz, band_hours))


def attribution_source_summary(spark: SparkSession, tables_dir: str, tz=TZ, band_hours=BAND_HOURS) -> DataFrame:
    """Users and attribution rows per resolved acquisition source."""
    return A.attribution_source_summary(user_attribution_mart(spark, tables_dir, tz, band_hours))


def acquisition_source_value(spark: SparkSession, tables_dir: str, tz=TZ, band_hours=BAND_HOURS) -> DataFrame:
    """What each acquisition source brought: users, buyers, delivered orders and spend."""
    return A.acquisition_source_value(
        user_attribution_mart(spark, tables_dir, tz, band_hours), read_table(spark, tables_dir, "shop_orders")
    )


def acquisition_cohort_spend(spark: SparkSession, tables_dir: str, tz=TZ, band_hours=BAND_HOURS) -> DataFrame:
    """Delivered spend in the first 7 and 30 days after signup per source, campaign and channel."""
    return A.acquisition_cohort_spend(
        user_attribution_mart(spark, tables_dir, tz, band_hours), read_table(spark, tables_dir, "shop_orders")
    )


def promoter_performance(spark: SparkSession, tables_dir: str, tz=TZ, band_hours=BAND_HOURS) -> DataFrame:
    """Users credited to each street promoter and what they went on to buy."""
    return A.promoter_performance(
        users_with_first_install(spark, tables_dir, tz, band_hours), read_table(spark, tables_dir, "shop_orders")
    )


"""Push-notification attribution dashboard and its building blocks."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import event_param
from martlet.operators import push as P
from martlet.operators import sessions as S
from martlet.sources import (
    file_names,
    materialize,
    output_dir,
    read_table,
    replace_days,
    scan_event_range,
    touch,
)
from martlet.sources.tables import as_date

START = dt.date(2024, 3, 1)
AS_OF = dt.date(2024, 6, 16)
TZ = "Asia/Almaty"
GAP_MINUTES = 30
BUCKET_MINUTES = 60
RELEVANT_EVENTS = (P.OPEN_EVENT_NAME, *P.ACTION_EVENT_NAMES)


def _traffic(spark: SparkSession, tables_dir: str, start, as_of) -> DataFrame:
    events = read_table(spark, tables_dir, "app_events")
    return S.keep_app_traffic(scan_event_range(events, start, as_of))


def _sessionized_relevant(traffic: DataFrame, tz: str, gap_minutes: int, bucket_minutes: int) -> DataFrame:
    """Opens and action events with session ids; sessions are cut over all traffic."""
    instants = S.session_instants(
        traffic.select(S.USER, S.TS), gap_minutes, bucket_minutes
    )
    rows = traffic.where(F.col("event_name").isin(*RELEVANT_EVENTS)).select(
        "event_date", S.TS, "event_name", S.USER, "platform", "event_params"
    )
    return S.attach_sessions(rows, instants, tz)


def _opens_and_actions(traffic, tz, gap_minutes, bucket_minutes, link_prefix):
    """Opens and actions, from one saved pass over the sessionized rows."""
    sessionized = _sessionized_relevant(traffic, tz, gap_minutes, bucket_minutes)
    opens = P.select_push_opens(sessionized, link_prefix).withColumn("_kind", F.lit("open"))
    actions = P.classify_actions(sessionized)
    both = materialize(
        opens.select(
            "_kind", "local_date", "session_id", "user_pseudo_id", "platform", "event_timestamp",
            "utm_source", "utm_medium", "utm_campaign", "push_service", F.lit(None).cast("string").alias("action"),
        ).unionByName(
            actions.select(
                F.lit("action").alias("_kind"), "local_date", "session_id", "user_pseudo_id", "platform",
                "event_timestamp", *[F.lit(None).cast("string").alias(c) for c in
                                     ("utm_source", "utm_medium", "utm_campaign", "push_service")], "action",
            )
        )
    )
    opens = both.where(F.col("_kind") == "open").drop("_kind", "action")
    actions = both.where(F.col("_kind") == "action").select(
        "local_date", "session_id", "user_pseudo_id", "platform", "event_timestamp", "action"
    )
    return opens, actions


def scan_event_range_query(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF
) -> DataFrame:
    """Event export rows of shards ``[start, as_of - 1]``."""
    return scan_event_range(read_table(spark, tables_dir, "app_events"), start, as_of)


def extract_event_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every event row with the parameters the jobs read as text columns."""
    return S.extract_event_params(read_table(spark, tables_dir, "app_events"))


def filter_app_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile release-build events of the classifieds apps."""
    return S.filter_app_traffic(read_table(spark, tables_dir, "app_events"))


def flag_session_starts(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, gap_minutes=GAP_MINUTES
) -> DataFrame:
    """Session start flags per distinct device instant of the attribution traffic."""
    traffic = _traffic(spark, tables_dir, start, as_of).select(S.USER, S.TS)
    return S.flag_session_starts(traffic, gap_minutes, BUCKET_MINUTES)


def sessionize_events(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ, gap_minutes=GAP_MINUTES
) -> DataFrame:
    """Attribution traffic rows with local date, session counter and session id."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    return S.sessionize_events(traffic, tz, gap_minutes, BUCKET_MINUTES)


def session_daily_summary(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ, gap_minutes=GAP_MINUTES
) -> DataFrame:
    """Sessions, devices and events per local day and platform."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    instants = S.session_instants(traffic.select(S.USER, S.TS), gap_minutes, BUCKET_MINUTES)
    platforms = traffic.groupBy(S.USER, S.TS, "platform").agg(F.count(F.lit(1)).alias("n"))
    return S.session_daily_summary(instants, tz, platforms)


def session_length_distribution(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ, gap_minutes=GAP_MINUTES
) -> DataFrame:
    """Sessions, devices and events per local day, platform and session length band.

    Shows how long sessions run under the chosen gap, the input for tuning it.
    """
    traffic = _traffic(spark, tables_dir, start, as_of)
    instants = S.session_instants(traffic.select(S.USER, S.TS), gap_minutes, BUCKET_MINUTES)
    platforms = traffic.groupBy(S.USER, S.TS, "platform").agg(F.count(F.lit(1)).alias("n"))
    return S.session_length_distribution(instants, tz, platforms)


def session_next_steps(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ, gap_minutes=GAP_MINUTES
) -> DataFrame:
    """Which step follows which in app sessions, and where sessions end.

    A step is the screen of a screen view, else the name of the event. Events that the app sends by itself are no steps.
    """
    traffic = _traffic(spark, tables_dir, start, as_of)
    instants = S.session_instants(traffic.select(S.USER, S.TS), gap_minutes, BUCKET_MINUTES)
    screen = F.when(F.col("event_name") == "screen_view", event_param("firebase_screen"))
    steps = traffic.where(~F.col("event_name").isin("session_start", "user_engagement"))
    steps = steps.select(S.USER, S.TS, F.coalesce(screen, "event_name").alias("step"))
    return S.session_next_steps(S.attach_sessions(steps, instants, tz))


def select_push_opens(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ,
    gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX,
) -> DataFrame:
    """Push opens with campaign tags and provider."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    return P.select_push_opens(_sessionized_relevant(traffic, tz, gap_minutes, BUCKET_MINUTES), link_prefix)


def classify_actions(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ, gap_minutes=GAP_MINUTES
) -> DataFrame:
    """Session events tagged with the action types they count as."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    return P.classify_actions(_sessionized_relevant(traffic, tz, gap_minutes, BUCKET_MINUTES))


def push_action_pairs(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ,
    gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX,
) -> DataFrame:
    """Every (action, earlier push open in the same session) pair."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    opens, actions = _opens_and_actions(traffic, tz, gap_minutes, BUCKET_MINUTES, link_prefix)
    return P.push_action_pairs(actions, opens)


def count_users_and_hits(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ,
    gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX,
) -> DataFrame:
    """Distinct devices and credited pairs per action type and key."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    opens, actions = _opens_and_actions(traffic, tz, gap_minutes, BUCKET_MINUTES, link_prefix)
    return P.count_users_and_hits(actions, opens, BUCKET_MINUTES)


def push_users_approx(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ,
    gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX,
) -> DataFrame:
    """Credited pairs per action and key with sketch-estimated devices."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    opens, actions = _opens_and_actions(traffic, tz, gap_minutes, BUCKET_MINUTES, link_prefix)
    return P.count_users_and_hits_approx(actions, opens, BUCKET_MINUTES)


def push_open_daily_counts(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ,
    gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX,
) -> DataFrame:
    """Push opens, devices and sessions per day, platform, provider and campaign."""
    traffic = _traffic(spark, tables_dir, start, as_of)
    opens = P.select_push_opens(_sessionized_relevant(traffic, tz, gap_minutes, BUCKET_MINUTES), link_prefix)
    return P.push_open_daily_counts(opens)


def push_attribution_counts(
    events: DataFrame, start, as_of, tz=TZ, gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX
) -> DataFrame:
    """Action-type counts of the dashboard from raw events (before merging)."""
    traffic = S.keep_app_traffic(scan_event_range(events, start, as_of))
    opens, actions = _opens_and_actions(traffic, tz, gap_minutes, BUCKET_MINUTES, link_prefix)
    return P.count_users_and_hits(actions, opens, BUCKET_MINUTES)


def push_attribution_mart(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ,
    gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX,
) -> DataFrame:
    """The dashboard: devices and hits of five actions after a push open, chained merge."""
    events = read_table(spark, tables_dir, "app_events")
    counts = push_attribution_counts(events, start, as_of, tz, gap_minutes, link_prefix)
    return P.merge_chained(counts)


def push_attribution_keyed(
    spark: SparkSession, tables_dir: str, start=START, as_of=AS_OF, tz=TZ,
    gap_minutes=GAP_MINUTES, link_prefix=P.APP_LINK_PREFIX,
) -> DataFrame:
    """The dashboard with exactly one row per six-part key."""
    events = read_table(spark, tables_dir, "app_events")
    counts = push_attribution_counts(events, start, as_of, tz, gap_minutes, link_prefix)
    return P.merge_keyed(counts)


def push_attribution_incremental(
    spark: SparkSession,
    tables_dir: str,
    as_of=AS_OF,
    window_days: int = 4,
    tz=TZ,
    gap_minutes=GAP_MINUTES,
    link_prefix=P.APP_LINK_PREFIX,
    mart_path: str | None = None,
) -> DataFrame:
    """Daily refresh: recompute the last ``window_days`` local days and replace them.

    Shards from ``as_of - (window_days + 1)`` are read: the extra day gives
    sessions that started before the window their earlier events (local days
    run ahead of the export day, and late uploads land in later shards). The
    recomputed local days replace those of the mart table at ``mart_path``. Days
    that a run for a later ``as_of`` has written stay as they are, since that run
    read more of their shards; so runs may come in any order and may be repeated.
    Returns the recomputed rows.
    """
    as_of = as_date(as_of)
    first_day = as_of - dt.timedelta(days=window_days)
    events = read_table(spark, tables_dir, "app_events")
    counts = push_attribution_counts(
        events, first_day - dt.timedelta(days=1), as_of, tz, gap_minutes, link_prefix
    )
    rows = materialize(P.merge_chained(counts.where(F.col("local_date") >= F.lit(first_day))))
    path = output_dir(spark, "push_attribution_mart", mart_path)
    runs = posixpath.join(path, "_runs")
    later = [name.split("_") for name in file_names(spark, runs)]
    later = [as_date(first) for first, until in later if as_date(until) > as_of]
    last_day = min([as_of + dt.timedelta(days=1), *[day - dt.timedelta(days=1) for day in later]])
    if last_day >= first_day:
        replace_days(rows, path, "local_date", first_day, last_day)
    touch(spark, posixpath.join(runs, f"{first_day}_{as_of}"))
    return rows.select(*P.KEYS, *P.METRIC_COLUMNS)

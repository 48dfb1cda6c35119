"""App traffic selection, parameter extraction and sessionization.

A device's session starts at its first event and at any event that follows
more than ``gap_minutes`` whole minutes of silence (so with a 30-minute gap,
30:59 continues a session and 31:00 starts one). Events at the same instant
always share a session. The session id is ``<local date>-<device>-<n>``,
where ``n`` counts the device's session starts so far; a session that
crosses local midnight keeps its counter but gets a second id.

Sessionization works on distinct ``(device, instant)`` pairs, which removes
repeated rows before any ordering, and uses the bucketed windows of
:mod:`martlet.operators.windows`, so a device that sends a large share of all
traffic is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions import event_param, instant_from_micros, local_date
from martlet.operators.windows import BUCKET, earlier_buckets, with_bucket

# Mobile platforms and release app ids counted as classifieds-app traffic.
MOBILE_PLATFORMS = ("ANDROID", "IOS")
CLASSIFIEDS_APP_IDS = ("com.example.classifieds", "com.example.classifieds.lite")

# Event parameters read by the reporting jobs.
EVENT_PARAM_KEYS = (
    "after_push",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "link",
    "message_source",
    "firebase_screen",
    "order_id",
)

MICROS_PER_MINUTE = 60_000_000
USER = "user_pseudo_id"
TS = "event_timestamp"


def extract_event_params(events: DataFrame, keys: Sequence[str] = EVENT_PARAM_KEYS) -> DataFrame:
    """One row per event with the text value of each parameter in ``keys`` as a column."""
    return events.select(
        "event_date",
        TS,
        "event_name",
        USER,
        *[event_param(k).alias(k) for k in keys],
    )


def keep_app_traffic(
    events: DataFrame,
    platforms: Sequence[str] = MOBILE_PLATFORMS,
    app_ids: Sequence[str] = CLASSIFIEDS_APP_IDS,
) -> DataFrame:
    """Events of the given platforms and apps from release builds (all columns kept).

    Debug builds (a version containing ``debug``) and events without a
    version are dropped.
    """
    version = F.col("app_info.version")
    return events.where(
        F.col("platform").isin(*platforms)
        & F.col("app_info.id").isin(*app_ids)
        & version.isNotNull()
        & ~version.contains("debug")
    )


def filter_app_traffic(
    events: DataFrame,
    platforms: Sequence[str] = MOBILE_PLATFORMS,
    app_ids: Sequence[str] = CLASSIFIEDS_APP_IDS,
) -> DataFrame:
    """:func:`keep_app_traffic` with ``app_info`` flattened into ``app_id`` and ``app_version``."""
    return keep_app_traffic(events, platforms, app_ids).select(
        "event_date",
        TS,
        "event_name",
        USER,
        "platform",
        F.col("app_info.id").alias("app_id"),
        F.col("app_info.version").alias("app_version"),
    )


def session_instants(
    traffic: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60
) -> DataFrame:
    """Distinct ``(user_pseudo_id, event_timestamp)`` with session start flag and counter.

    Columns: ``user_pseudo_id, event_timestamp, n_rows, start_session, session_n``.
    ``n_rows`` counts the input rows at the instant; ``start_session`` is 1 for a
    device's first instant or one at least ``gap_minutes + 1`` whole minutes
    after the previous instant; ``session_n`` is the number of start instants
    at or before this one.

    Each device's instants are cut into ``bucket_minutes`` buckets. Within a
    bucket a window finds the previous instant; only a bucket's first instant
    needs the previous bucket, whose last instant and start count come from a
    per-bucket summary (one row per device and bucket) ordered per device.
    """
    gap = F.lit((gap_minutes + 1) * MICROS_PER_MINUTE)
    # One shuffle on (device, bucket) serves both the dedup to instants and the
    # in-bucket window: a partitioning on (device, bucket) also clusters
    # (device, bucket, instant).
    instants = (
        with_bucket(traffic.select(USER, TS), TS, bucket_minutes * MICROS_PER_MINUTE)
        # Joins filter NULL keys on their own, but only in one of the two branches that read the instants; with the
        # filter in both, they share one scan and one shuffle.
        .where(F.col(USER).isNotNull() & F.col(BUCKET).isNotNull())
        .repartition(USER, BUCKET)
        .groupBy(USER, BUCKET, TS)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    in_bucket = Window.partitionBy(USER, BUCKET).orderBy(TS)
    stepped = instants.withColumn("_inner_prev", F.lag(TS).over(in_bucket))
    inner_start = (F.col("_inner_prev").isNotNull() & (F.col(TS) - F.col("_inner_prev") >= gap)).cast("int")
    per_bucket = stepped.groupBy(USER, BUCKET).agg(
        F.min(TS).alias("_first_ts"),
        F.max(TS).alias("_last_ts"),
        F.sum(inner_start).alias("_inner_starts"),
    )
    by_bucket = Window.partitionBy(USER).orderBy(BUCKET)
    prior_last = F.lag("_last_ts").over(by_bucket)
    summary = per_bucket.select(
        USER, BUCKET, "_first_ts", "_inner_starts", prior_last.alias("_prior_last")
    ).select(
        USER,
        BUCKET,
        "_prior_last",
        (
            F.col("_inner_starts")
            + (F.col("_prior_last").isNull() | (F.col("_first_ts") - F.col("_prior_last") >= gap)).cast("int")
        ).alias("_bucket_starts"),
    )
    summary = summary.select(
        USER,
        BUCKET,
        "_prior_last",
        F.coalesce(F.sum("_bucket_starts").over(earlier_buckets(BUCKET, [USER])), F.lit(0)).alias(
            "_prior_starts"
        ),
    )
    prev = F.coalesce(F.col("_inner_prev"), F.col("_prior_last"))
    flagged = stepped.join(summary, [USER, BUCKET]).withColumn(
        "start_session", F.when(prev.isNull() | (F.col(TS) - prev >= gap), 1).otherwise(0).cast("int")
    )
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.select(
        USER,
        TS,
        "n_rows",
        "start_session",
        (F.col("_prior_starts") + F.sum("start_session").over(running)).cast("long").alias("session_n"),
    )


def flag_session_starts(
    traffic: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60
) -> DataFrame:
    """Per distinct device instant: rows at that instant and whether a session starts there."""
    return session_instants(traffic, gap_minutes, bucket_minutes).select(
        USER, TS, "n_rows", "start_session"
    )


def session_id(local_day: F.Column, user: F.Column, counter: F.Column) -> F.Column:
    """``YYYY-MM-DD-<device>-<counter>``."""
    return F.concat(
        F.date_format(local_day, "yyyy-MM-dd"), F.lit("-"), user, F.lit("-"), counter.cast("string")
    )


def attach_sessions(rows: DataFrame, instants: DataFrame, tz: str) -> DataFrame:
    """Adds ``local_date``, ``session_n`` and ``session_id`` to traffic rows.

    ``instants`` comes from :func:`session_instants` over the same traffic (or
    a superset of it); ``rows`` may be any subset of that traffic.
    """
    joined = rows.join(instants.select(USER, TS, "session_n"), [USER, TS])
    day = local_date(instant_from_micros(TS), tz)
    return joined.withColumn("local_date", day).withColumn(
        "session_id", session_id(F.col("local_date"), F.col(USER), F.col("session_n"))
    )


def sessionize_events(
    traffic: DataFrame, tz: str = "Asia/Almaty", gap_minutes: int = 30, bucket_minutes: int = 60
) -> DataFrame:
    """Every traffic row with its local date, session counter and session id."""
    instants = session_instants(traffic, gap_minutes, bucket_minutes)
    return attach_sessions(traffic, instants, tz).select(
        "event_date",
        TS,
        "event_name",
        USER,
        "platform",
        "local_date",
        "session_n",
        "session_id",
        "event_params",
    )


def session_daily_summary(instants: DataFrame, tz: str, platforms: DataFrame) -> DataFrame:
    """Sessions, devices and events per local day and platform.

    ``instants`` are :func:`session_instants` rows; ``platforms`` maps each
    ``(user_pseudo_id, event_timestamp)`` to the platforms of its rows with the
    row count per platform (columns ``user_pseudo_id, event_timestamp,
    platform, n``). Distinct counts are taken in nested steps (session within
    device within day) instead of several distinct aggregates at once.
    """
    day = local_date(instant_from_micros(TS), tz)
    per_row = platforms.join(instants.select(USER, TS, "session_n"), [USER, TS]).withColumn(
        "local_date", day
    )
    per_session = per_row.groupBy("local_date", "platform", USER, "session_n").agg(
        F.sum("n").alias("events")
    )
    per_device = per_session.groupBy("local_date", "platform", USER).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events")
    )
    return per_device.groupBy("local_date", "platform").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("events").cast("long").alias("events"),
    )


# Session length bands in whole minutes from first to last event: (label, lower bound).
SESSION_LENGTH_BANDS = (
    ("0m", 0),
    ("1-4m", 1),
    ("5-14m", 5),
    ("15-29m", 15),
    ("30-59m", 30),
    ("60m+", 60),
)


def session_length_distribution(instants: DataFrame, tz: str, platforms: DataFrame) -> DataFrame:
    """Sessions, devices and events per local day, platform and session length band.

    A session is a device's run with one counter on one local day (a session
    crossing midnight counts on each day, as its ids do). Its length is the
    whole minutes from its first to its last event on that day. Inputs are
    those of :func:`session_daily_summary`.
    """
    day = local_date(instant_from_micros(TS), tz)
    per_row = platforms.join(instants.select(USER, TS, "session_n"), [USER, TS]).withColumn("local_date", day)
    per_session = per_row.groupBy("local_date", "platform", USER, "session_n").agg(
        F.sum("n").alias("events"),
        F.floor((F.max(TS) - F.min(TS)) / F.lit(MICROS_PER_MINUTE)).alias("_minutes"),
    )
    band = None
    for label, low in reversed(SESSION_LENGTH_BANDS):
        band = F.when(F.col("_minutes") >= low, F.lit(label)) if band is None else band.when(
            F.col("_minutes") >= low, F.lit(label)
        )
    banded = per_session.withColumn("length_band", band)
    per_device = banded.groupBy("local_date", "platform", "length_band", USER).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").alias("events")
    )
    return per_device.groupBy("local_date", "platform", "length_band").agg(
        F.sum("sessions").cast("long").alias("sessions"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("events").cast("long").alias("events"),
    )


def session_next_steps(rows: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """How often each step of a session is followed by each other one; ``next_step`` is NULL where the session ends.

    ``rows`` has ``session_id``, the event time and ``step``. Repeated rows count once, steps at the same instant follow each
    other by code point, and rows without a step are left out. Long sessions are cut into buckets of time: only the
    last step of a bucket looks at the first one of the next.
    """
    steps = rows.where("step is not null").select("session_id", F.col(TS).alias("at"), "step").distinct()
    steps = steps.withColumn("bucket", F.floor(F.col("at") / (bucket_minutes * 60_000_000)))
    within = Window.partitionBy("session_id", "bucket").orderBy("at", "step")
    steps = steps.withColumn("later", F.lead("step").over(within))
    firsts = steps.groupBy("session_id", "bucket").agg(F.min_by("step", F.struct("at", "step")).alias("first"))
    after = F.lead("first").over(Window.partitionBy("session_id").orderBy("bucket"))
    firsts = firsts.select("session_id", "bucket", after.alias("after"))
    found = steps.join(firsts, ["session_id", "bucket"]).withColumn("next_step", F.coalesce("later", "after"))
    found = found.groupBy("session_id", "step", "next_step").agg(F.count(F.lit(1)).alias("n"))
    found = found.groupBy("step", "next_step").agg(F.sum("n").alias("transitions"), F.count(F.lit(1)).alias("sessions"))
    share = F.col("transitions") / F.sum("transitions").over(Window.partitionBy("step"))
    return found.withColumn("share", share)

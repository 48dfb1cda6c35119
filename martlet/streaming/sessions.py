"""Sessionization and push attribution maintained over the event stream.

Events arrive in any order: a late event can merge two sessions of its device
and so shift the session counter of every later event of that device. A
batch therefore recomputes every local day from the earliest local day ``L``
among its rows onwards, and replaces those days in the result; days before
``L`` cannot change, because an event's session flag and counter depend only
on the device's earlier events.

To resume the counters at ``L`` without rereading history, the stream keeps
one row per device and local day (last instant, last session counter). The
device's last instant before ``L`` is fed to the batch sessionization as the
device's first instant; counters found after it are shifted by the counter it
had. Cost per batch is the traffic from ``L`` on, which for exports that
arrive roughly in time order (late uploads lag by days) is a few days.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions import instant_from_micros, local_date
from martlet.operators import push as P
from martlet.operators import sessions as S
from martlet.plans import push as push_plan
from martlet.sources import APP_EVENTS_SCHEMA, output_dir, path_exists, scan_event_range
from martlet.sources.tables import table_path
from martlet.streaming.core import (
    BATCH,
    add_to_store,
    file_stream,
    read_result,
    read_store,
    replace_partitions,
    run_until_caught_up,
    stream_folders,
)

USER, TS = S.USER, S.TS
PARAMS_TYPE = (
    "ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, int_value: BIGINT, double_value: DOUBLE>>>"
)
STORE_SCHEMA = (
    f"event_date DATE, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, platform STRING, "
    f"event_params {PARAMS_TYPE}, batch_id BIGINT, _day DATE"
)
INSTANTS_SCHEMA = "user_pseudo_id STRING, event_timestamp BIGINT, session_n BIGINT, local_date DATE"
DEVICE_DAYS_SCHEMA = "user_pseudo_id STRING, last_ts BIGINT, last_n BIGINT, local_date DATE"
SESSION_SCHEMA = (
    f"event_date DATE, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, platform STRING, "
    f"session_n BIGINT, session_id STRING, event_params {PARAMS_TYPE}, local_date DATE"
)
SESSION_COLUMNS = [
    "event_date", TS, "event_name", USER, "platform", "local_date", "session_n", "session_id", "event_params",
]
KEYED_SCHEMA = (
    "platform STRING, push_service STRING, utm_source STRING, utm_medium STRING, utm_campaign STRING, "
    + ", ".join(f"{m} BIGINT" for m in P.METRIC_COLUMNS)
    + ", local_date DATE"
)
MICROS_PER_DAY = 86_400_000_000


class SessionState:
    """Folders of a sessionizing stream below ``root``."""

    def __init__(self, root: str):
        folders = stream_folders(root)
        self.checkpoint = folders["checkpoint"]
        self.store = folders["store"]
        self.result = folders["result"]
        self.instants = posixpath.join(root, "_instants")
        self.device_days = posixpath.join(root, "_device_days")
        self.counts = posixpath.join(root, "counts")


def _resume_points(spark: SparkSession, state: SessionState, first_day: dt.date) -> DataFrame:
    """Per device: last instant before ``first_day`` and its session counter."""
    schema = f"{USER} STRING, _prior_ts BIGINT, _prior_n BIGINT"
    if not path_exists(spark, state.device_days):
        return spark.createDataFrame([], schema)
    days = read_store(spark, state.device_days, DEVICE_DAYS_SCHEMA)
    # Counters never decrease with time, so the latest day holds both maxima.
    return days.where(F.col("local_date") < F.lit(first_day)).groupBy(USER).agg(
        F.max("last_ts").alias("_prior_ts"), F.max("last_n").alias("_prior_n")
    )


def sessionize_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    state: SessionState,
    start,
    as_of,
    tz: str,
    gap_minutes: int,
    bucket_minutes: int,
    keep_events: Sequence[str] | None = None,
) -> dt.date | None:
    """Adds a batch of raw events and replaces the result days it can change.

    Returns the first replaced local day, or ``None`` when the batch held no
    traffic of the range.
    """
    traffic = S.keep_app_traffic(scan_event_range(batch, start, as_of)).select(
        "event_date", TS, "event_name", USER, "platform", "event_params",
        F.date_from_unix_date(F.floor(F.col(TS) / MICROS_PER_DAY).cast("int")).alias("_day"),
    )
    add_to_store(traffic, state.store, batch_id, ["_day"])
    stored = read_store(spark, state.store, STORE_SCHEMA)
    day_of = local_date(instant_from_micros(TS), tz)
    first_day = stored.where(F.col(BATCH) == batch_id).agg(F.min(day_of)).first()[0]
    if first_day is None:
        return None
    # A local day starts less than a day away from the UTC day: prune the store by UTC day.
    rows = (
        stored.where(F.col("_day") >= F.lit(first_day - dt.timedelta(days=1)))
        .withColumn("local_date", day_of)
        .where(F.col("local_date") >= F.lit(first_day))
    )
    prior = _resume_points(spark, state, first_day)
    seeds = rows.select(USER, TS).unionByName(prior.select(USER, F.col("_prior_ts").alias(TS)))
    instants = (
        S.session_instants(seeds, gap_minutes, bucket_minutes)
        .join(prior, USER, "left")
        .where(F.col("_prior_ts").isNull() | (F.col(TS) > F.col("_prior_ts")))
        .select(
            USER,
            TS,
            F.when(F.col("_prior_n").isNull(), F.col("session_n"))
            .otherwise(F.col("session_n") - 1 + F.col("_prior_n"))
            .alias("session_n"),
            day_of.alias("local_date"),
        )
    )
    replace_partitions(instants, state.instants, "local_date")
    fresh = read_store(spark, state.instants, INSTANTS_SCHEMA).where(F.col("local_date") >= F.lit(first_day))
    device_days = fresh.groupBy(USER, "local_date").agg(
        F.max(TS).alias("last_ts"), F.max("session_n").alias("last_n")
    )
    replace_partitions(device_days, state.device_days, "local_date")
    if keep_events is not None:
        rows = rows.where(F.col("event_name").isin(*keep_events))
    sessionized = rows.join(fresh.select(USER, TS, "session_n"), [USER, TS]).withColumn(
        "session_id", S.session_id(F.col("local_date"), F.col(USER), F.col("session_n"))
    )
    replace_partitions(
        sessionized.select(*[c for c in SESSION_COLUMNS if c != "local_date"], "local_date"),
        state.result,
        "local_date",
    )
    return first_day


def sessionize_events_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source_path: str | None = None,
    start=push_plan.START,
    as_of=push_plan.AS_OF,
    tz: str = push_plan.TZ,
    gap_minutes: int = push_plan.GAP_MINUTES,
    bucket_minutes: int = push_plan.BUCKET_MINUTES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Sessionizes the attribution traffic as export files arrive.

    The result table (partitioned by local day) holds every traffic row of
    the range with its session counter and id; after the last batch it equals
    the batch sessionization of all rows received. Returns the result table.
    """
    state = SessionState(output_dir(spark, "sessionize_events_stream", out_dir))
    source = file_stream(
        spark, source_path or table_path(tables_dir, "app_events"), APP_EVENTS_SCHEMA, max_files_per_trigger
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        sessionize_batch(spark, batch, batch_id, state, start, as_of, tz, gap_minutes, bucket_minutes)

    run_until_caught_up(source, process, state.checkpoint)
    return read_result(spark, state.result, SESSION_SCHEMA, SESSION_COLUMNS)


def push_attribution_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source_path: str | None = None,
    start=push_plan.START,
    as_of=push_plan.AS_OF,
    tz: str = push_plan.TZ,
    gap_minutes: int = push_plan.GAP_MINUTES,
    link_prefix: str = P.APP_LINK_PREFIX,
    bucket_minutes: int = push_plan.BUCKET_MINUTES,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the keyed push attribution counts current as events arrive.

    Sessions are cut over all traffic, but only opens and action events are
    kept with their session ids. Pairs never cross a local day (the session
    id embeds it), so the counts of a day depend on that day's sessionized
    rows only: each batch recounts the days it replaced. Returns the counts
    table, one row per six-part key.
    """
    state = SessionState(output_dir(spark, "push_attribution_stream", out_dir))
    source = file_stream(
        spark, source_path or table_path(tables_dir, "app_events"), APP_EVENTS_SCHEMA, max_files_per_trigger
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        first_day = sessionize_batch(
            spark, batch, batch_id, state, start, as_of, tz, gap_minutes, bucket_minutes,
            keep_events=push_plan.RELEVANT_EVENTS,
        )
        if first_day is None:
            return
        sessionized = read_store(spark, state.result, SESSION_SCHEMA).where(
            F.col("local_date") >= F.lit(first_day)
        )
        opens = P.select_push_opens(sessionized, link_prefix)
        actions = P.classify_actions(sessionized)
        counts = P.merge_keyed(P.count_users_and_hits(actions, opens, bucket_minutes))
        keyed_columns = [c.split()[0] for c in KEYED_SCHEMA.split(", ")]
        replace_partitions(counts.select(*keyed_columns), state.counts, "local_date")

    run_until_caught_up(source, process, state.checkpoint)
    return read_result(spark, state.counts, KEYED_SCHEMA, [*P.KEYS, *P.METRIC_COLUMNS])

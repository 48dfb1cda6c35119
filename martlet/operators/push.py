"""Push-notification attribution.

An *open* is a ``deeplink`` event that came from a push (``after_push = '1'``)
or carries an app-scheme link. An *action* is one of five overlapping user
actions. Each action is credited to **every** open that happened strictly
earlier in the same session, so hits count (action, open) pairs and equal
instants never pair.

:func:`count_users_and_hits` counts those pairs without building them: a
running sum gives each open the number of later actions of each type in its
session, so the work grows with opens plus actions, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions import event_param
from martlet.operators.windows import sum_up_to, with_bucket

# Push provider labels for after_push = '1' and after_push = '0'.
PUSH_PROVIDERS = ("AppMetrica", "OneSignal_")
APP_LINK_PREFIX = "exampleapp:"

# Action types in the order the dashboard merges them.
ACTIONS = ("phone", "message", "new_ad", "view_ad", "contact")
# Output metric columns of the dashboard, in order.
METRIC_COLUMNS = (
    "phone_users",
    "phone_hits",
    "message_users",
    "message_hits",
    "contact_users",
    "contact_hits",
    "new_ad_hits",
    "new_ad_users",
    "view_ad_users",
    "view_ad_hits",
)
KEYS = ("platform", "push_service", "local_date", "utm_source", "utm_medium", "utm_campaign")
TAGS = ("push_service", "utm_source", "utm_medium", "utm_campaign")
ACTION_EVENT_NAMES = ("view_ad", "phone_show", "message_send", "new_advert_success")
OPEN_EVENT_NAME = "deeplink"
MICROS_PER_MINUTE = 60_000_000


def select_push_opens(
    sessionized: DataFrame,
    link_prefix: str = APP_LINK_PREFIX,
    providers: Sequence[str] = PUSH_PROVIDERS,
) -> DataFrame:
    """Opens that came from a push, with campaign tags and push provider."""
    after_push = event_param("after_push")
    return sessionized.where(
        (F.col("event_name") == OPEN_EVENT_NAME)
        & ((after_push == "1") | event_param("link").startswith(link_prefix))
    ).select(
        "local_date",
        "session_id",
        "user_pseudo_id",
        "platform",
        "event_timestamp",
        event_param("utm_source").alias("utm_source"),
        event_param("utm_medium").alias("utm_medium"),
        event_param("utm_campaign").alias("utm_campaign"),
        F.when(after_push == "1", F.lit(providers[0]))
        .when(after_push == "0", F.lit(providers[1]))
        .alias("push_service"),
    )


def classify_actions(sessionized: DataFrame) -> DataFrame:
    """One row per (event, action type it matches); rows matching nothing are dropped.

    ``view_ad``: a ``view_ad`` event; ``phone``: ``phone_show``; ``message``:
    ``message_send`` with message source exactly ``advert``; ``contact``:
    phone or message; ``new_ad``: ``new_advert_success``.
    """
    name = F.col("event_name")
    phone = name == "phone_show"
    message = (name == "message_send") & (event_param("message_source") == "advert")
    tags = F.array_compact(
        F.array(
            F.when(name == "view_ad", F.lit("view_ad")),
            F.when(phone, F.lit("phone")),
            F.when(message, F.lit("message")),
            F.when(phone | message, F.lit("contact")),
            F.when(name == "new_advert_success", F.lit("new_ad")),
        )
    )
    return sessionized.select(
        "local_date",
        "session_id",
        "user_pseudo_id",
        "platform",
        "event_timestamp",
        F.explode(tags).alias("action"),
    )


def push_action_pairs(actions: DataFrame, opens: DataFrame) -> DataFrame:
    """Every (action, strictly earlier open of the same session) pair.

    The output is as large as the number of pairs; dashboards should use
    :func:`count_users_and_hits`, which counts pairs without listing them.
    """
    a = actions.alias("a")
    o = opens.alias("o")
    return a.join(
        o,
        (F.col("a.session_id") == F.col("o.session_id"))
        & (F.col("o.event_timestamp") < F.col("a.event_timestamp")),
    ).select(
        F.col("a.action").alias("action"),
        F.col("a.local_date").alias("local_date"),
        F.col("a.platform").alias("platform"),
        F.col("a.user_pseudo_id").alias("user_pseudo_id"),
        F.col("a.session_id").alias("session_id"),
        F.col("a.event_timestamp").alias("event_timestamp"),
        F.col("o.event_timestamp").alias("open_timestamp"),
        F.col("o.push_service").alias("push_service"),
        F.col("o.utm_source").alias("utm_source"),
        F.col("o.utm_medium").alias("utm_medium"),
        F.col("o.utm_campaign").alias("utm_campaign"),
    )


def credited_opens(actions: DataFrame, opens: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Each open with the actions of its session that came strictly later, per action type and platform.

    Columns: ``action, local_date, platform, user_pseudo_id, push_service, utm_source, utm_medium, utm_campaign, hits``
    with ``hits`` > 0. The sum of ``hits`` is the number of rows of the pair table. An open meets one row for each action type and
    platform of its session, so the work grows with opens plus actions, however many campaigns a session has.
    """
    group = ["session_id", "platform", "action"]
    done = actions.select(*group, "local_date", "user_pseudo_id", "event_timestamp")
    totals = done.groupBy(*group, "local_date", "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("_all"), F.max("event_timestamp").alias("_last")
    )
    tag = F.struct(*[F.col(t) for t in TAGS]).alias("_tag")
    # Opens after the last action of a type cannot earn it anything.
    waiting = opens.select("session_id", tag, "event_timestamp").join(totals, "session_id").where("event_timestamp < _last")
    timeline = waiting.withColumn("_n", F.lit(0).cast("long")).unionByName(
        done.select(*group, "event_timestamp", F.lit(1).cast("long").alias("_n")), allowMissingColumns=True
    )
    timeline = with_bucket(timeline, "event_timestamp", bucket_minutes * MICROS_PER_MINUTE)
    summed = sum_up_to(timeline, group, "event_timestamp", "_n", "_before", inclusive=True)
    return summed.where(F.col("_tag").isNotNull() & (F.col("_all") > F.col("_before"))).select(
        "action",
        "local_date",
        "platform",
        "user_pseudo_id",
        *[F.col("_tag")[t].alias(t) for t in TAGS],
        (F.col("_all") - F.col("_before")).alias("hits"),
    )


def count_users_and_hits(
    actions: DataFrame, opens: DataFrame, bucket_minutes: int = 60
) -> DataFrame:
    """Distinct devices and credited pairs per action type and six-part key.

    Exact: devices are deduplicated per group before counting, so one hot
    device costs one row per group after the map-side partial aggregation.
    """
    credited = credited_opens(actions, opens, bucket_minutes)
    group = ["action", *KEYS]
    per_device = credited.groupBy(*group, "user_pseudo_id").agg(
        F.sum("hits").alias("hits")
    )
    return per_device.groupBy(*group).agg(
        F.count(F.lit(1)).alias("users"), F.sum("hits").cast("long").alias("hits")
    ).select("action", "platform", "push_service", "local_date", "utm_source", "utm_medium", "utm_campaign", "users", "hits")


def count_users_and_hits_approx(
    actions: DataFrame, opens: DataFrame, bucket_minutes: int = 60, lg_entries: int = 14
) -> DataFrame:
    """As :func:`count_users_and_hits`, with devices estimated by a theta sketch.

    The sketch is exact while a group has fewer than ``2**lg_entries``
    devices and has a relative standard error of about ``2**(-lg_entries/2)``
    beyond; it skips the per-device shuffle of the exact count.
    """
    credited = credited_opens(actions, opens, bucket_minutes)
    group = ["action", *KEYS]
    return credited.groupBy(*group).agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("user_pseudo_id", lg_entries))
        .cast("double")
        .alias("users"),
        F.sum("hits").cast("long").alias("hits"),
    ).select("action", "platform", "push_service", "local_date", "utm_source", "utm_medium", "utm_campaign", "users", "hits")


def merge_chained(counts: DataFrame) -> DataFrame:
    """The dashboard's chained merge of the five action slices.

    The dashboard joins the slices in the order phone, message, new_ad,
    view_ad, contact with full outer joins, each on equality of all six keys
    with the *previous* slice's keys only (NULL never matches). For one key
    that yields one row per maximal run of consecutive slices holding the key
    (phone, view_ad and contact give two rows: phone; view_ad + contact), and
    one row per slice when any key part is NULL. Missing metrics stay NULL.

    Computed from the one-row-per-key table without any join: each key row is
    expanded into its runs.
    """
    keyed = merge_keyed(counts)
    present = [F.col(f"{a}_hits").isNotNull() for a in ACTIONS]
    any_null = F.lit(False)
    for k in KEYS:
        any_null = any_null | F.col(k).isNull()
    runs = []
    for i in range(len(ACTIONS)):
        starts = present[i] if i == 0 else present[i] & (any_null | ~present[i - 1])
        chained = F.lit(True)
        members = {}
        for s, action in enumerate(ACTIONS):
            if s < i:
                members[action] = F.lit(False)
            elif s == i:
                members[action] = F.lit(True)
            else:
                chained = chained & present[s]
                members[action] = ~any_null & chained
        fields = []
        for metric in METRIC_COLUMNS:
            action = metric.rsplit("_", 1)[0]
            fields.append(F.when(members[action], F.col(metric)).alias(metric))
        runs.append(F.when(starts, F.struct(*fields)))
    exploded = keyed.select(*KEYS, F.explode(F.array_compact(F.array(*runs))).alias("_run"))
    return exploded.select(*KEYS, *[F.col(f"_run.{m}").alias(m) for m in METRIC_COLUMNS])


def merge_keyed(counts: DataFrame) -> DataFrame:
    """One row per six-part key (NULL is a value), each slice's metrics side by side."""
    aggs = []
    for action in ACTIONS:
        hit = F.col("action") == action
        aggs.append(F.max(F.when(hit, F.col("users"))).alias(f"{action}_users"))
        aggs.append(F.max(F.when(hit, F.col("hits"))).alias(f"{action}_hits"))
    return counts.groupBy(*KEYS).agg(*aggs).select(*KEYS, *METRIC_COLUMNS)


def push_open_daily_counts(opens: DataFrame) -> DataFrame:
    """Opens, devices and sessions per local day, platform, provider and campaign."""
    group = ["local_date", "platform", "push_service", "utm_campaign"]
    per_session = opens.groupBy(*group, "user_pseudo_id", "session_id").agg(
        F.count(F.lit(1)).alias("opens")
    )
    per_device = per_session.groupBy(*group, "user_pseudo_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("opens").alias("opens")
    )
    return per_device.groupBy(*group).agg(
        F.sum("opens").cast("long").alias("opens"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("sessions").cast("long").alias("sessions"),
    )


__all__ = [
    "select_push_opens",
    "classify_actions",
    "push_action_pairs",
    "credited_opens",
    "count_users_and_hits",
    "count_users_and_hits_approx",
    "merge_chained",
    "merge_keyed",
    "push_open_daily_counts",
]

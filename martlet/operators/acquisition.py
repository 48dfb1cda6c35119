"""First-touch acquisition source: street promoter, paid install or organic.

Promoter forms are matched to users by the last nine characters of the
phone as typed, within a band around the signup time; paid installs come
from two attribution feeds whose JSON payload names the customer. "First"
always keeps ties and is computed as an aggregate joined back on
``(key, earliest time)``, which needs no per-key window and so stays
balanced when one key holds many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions import local_datetime, parse_json_or_null, utc_date, wall_clock_as_utc
from martlet.functions.json import field, json_scalar_text

FORM_COLUMNS = ("contact_key", "contact", "promoter", "your_area", "your_squad", "timestamp")
INSTALL_COLUMNS = ("customer_id", "install_time", "media_source", "channel", "campaign")
OFFLINE_SOURCE = "Offline_Promo_Base"
ORGANIC_SOURCE = "Organic"
RESTRICTED_SOURCE = "restricted"


def form_contact_keys(forms: DataFrame, key_length: int = 9) -> DataFrame:
    """Forms with a contact, keyed by the contact's last ``key_length`` characters as stored."""
    return forms.where(F.col("contact").isNotNull()).select(
        F.right(F.col("contact"), F.lit(key_length)).alias("contact_key"),
        "contact",
        "promoter",
        "your_area",
        "your_squad",
        "timestamp",
    )


def collapse_forms(keyed_forms: DataFrame) -> DataFrame:
    """Earliest filing time per (key, contact, promoter, area, squad); NULL is a value."""
    return keyed_forms.groupBy(*FORM_COLUMNS[:-1]).agg(F.min("timestamp").alias("timestamp"))


def first_promo_forms(collapsed: DataFrame) -> DataFrame:
    """Collapsed forms at the earliest time of their contact key, ties kept.

    Forms without a time never qualify.
    """
    earliest = collapsed.groupBy("contact_key").agg(F.min("timestamp").alias("timestamp"))
    return collapsed.join(earliest, ["contact_key", "timestamp"]).select(*FORM_COLUMNS)


def match_forms_to_users(
    users: DataFrame,
    first_forms: DataFrame,
    tz: str = "Asia/Dubai",
    band_hours: int = 24,
    key_length: int = 9,
) -> DataFrame:
    """Every user with the first forms filed for their phone within the band around signup.

    The signup instant, read as wall-clock time in ``tz``, must lie within
    ``band_hours`` of the form's (wall-clock) time, both ends inclusive. A user
    without a match keeps one row with NULL form columns.
    """
    u = users.select(
        F.col("_id").alias("user_id"),
        F.col("created_at").alias("created_at_user"),
        "phone",
        F.right(F.col("phone"), F.lit(key_length)).alias("_phone_key"),
        local_datetime("created_at", tz).alias("_signup_local"),
    )
    band = F.make_dt_interval(hours=F.lit(band_hours))
    cond = (
        (F.col("_phone_key") == F.col("contact_key"))
        & (F.col("_signup_local") >= F.col("timestamp") - band)
        & (F.col("_signup_local") <= F.col("timestamp") + band)
    )
    return u.join(first_forms, cond, "left").select(
        "user_id", "created_at_user", "phone", *FORM_COLUMNS
    )


def install_identities(feed: DataFrame, platform: str) -> DataFrame:
    """Feed rows whose JSON payload holds a non-null ``af_customer_id``.

    ``customer_id`` is the value as text when it is a JSON scalar, NULL when it
    is an object or array (such rows are kept but never match a user).
    """
    payload = parse_json_or_null("event_value")
    cid = field(payload, "af_customer_id")
    return (
        feed.withColumn("_cid", cid)
        .where(F.col("_cid").isNotNull() & ~F.is_variant_null(F.col("_cid")))
        .select(
            F.lit(platform).alias("platform"),
            json_scalar_text(F.col("_cid")).alias("customer_id"),
            "event_name",
            "event_time",
            "install_time",
            "media_source",
            "channel",
            "campaign",
        )
    )


def distinct_installs(identities: DataFrame) -> DataFrame:
    """Distinct installs per feed (``platform``) and customer; NULL is a value."""
    return identities.select("platform", *INSTALL_COLUMNS).distinct()


def union_install_feeds(*installs: DataFrame) -> DataFrame:
    """Stacks feeds' distinct installs with no cross-feed deduplication."""
    out = None
    for df in installs:
        part = df.select(*INSTALL_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def first_installs(installs: DataFrame) -> DataFrame:
    """Installs at their customer's earliest install time, ties kept (NULL id is a group)."""
    earliest = installs.groupBy("customer_id").agg(F.min("install_time").alias("_first"))
    i = installs.alias("i")
    e = earliest.alias("e")
    return i.join(
        e,
        F.col("i.customer_id").eqNullSafe(F.col("e.customer_id"))
        & (F.col("i.install_time") == F.col("e._first")),
    ).select(*[F.col(f"i.{c}").alias(c) for c in INSTALL_COLUMNS])


def users_with_first_install(matched: DataFrame, firsts: DataFrame) -> DataFrame:
    """User/form rows with each of the user's earliest installs (or one row of NULLs)."""
    f = firsts.withColumnRenamed("customer_id", "_customer_id")
    return matched.join(f, F.col("user_id") == F.col("_customer_id"), "left").select(
        "user_id",
        "created_at_user",
        "phone",
        "promoter",
        "your_area",
        "your_squad",
        "timestamp",
        "install_time",
        "media_source",
        "channel",
        "campaign",
    )


def offline_credit(guard: str) -> F.Column:
    """Whether a user/form/install row credits field ``guard`` to the promoter form.

    Holds when ``guard`` is set and the form's date is before the install's
    UTC date, or there is no install, or the install source is ``restricted``.
    """
    form_day = F.to_date(F.col("timestamp"))
    install_day = utc_date("install_time")
    reason = (
        (form_day < install_day)
        | F.col("install_time").isNull()
        | (F.col("media_source") == RESTRICTED_SOURCE)
    )
    return F.col(guard).isNotNull() & F.coalesce(reason, F.lit(False))


def resolve_attribution(rows: DataFrame) -> DataFrame:
    """Chooses the offline, paid or organic value of each attributed field.

    ``offline(g)`` holds when column ``g`` is set and the form's date is before
    the install's UTC date, or there is no install, or the install source is
    ``restricted``. Each field has its own guard, so a row can mix sources.
    """
    def offline(guard: str) -> F.Column:
        return offline_credit(guard)

    return rows.select(
        "user_id",
        "created_at_user",
        "phone",
        F.when(offline("promoter"), wall_clock_as_utc("timestamp"))
        .otherwise(F.col("install_time"))
        .alias("install_time"),
        F.when(offline("promoter"), F.lit(OFFLINE_SOURCE))
        .when(F.col("promoter").isNull() & F.col("media_source").isNull(), F.lit(ORGANIC_SOURCE))
        .otherwise(F.col("media_source"))
        .alias("media_source"),
        F.when(offline("your_area"), F.col("your_area"))
        .otherwise(F.col("campaign"))
        .alias("campaign"),
        F.when(offline("your_squad"), F.col("your_squad"))
        .otherwise(F.col("channel"))
        .alias("channel"),
    )


def attribution_source_summary(attribution: DataFrame) -> DataFrame:
    """Distinct users and attribution rows per resolved source (NULL is a value)."""
    per_user = attribution.groupBy("media_source", "user_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return per_user.groupBy("media_source").agg(
        F.count("user_id").alias("users"), F.sum("_rows").cast("long").alias("attribution_rows")
    )


def acquisition_source_value(attribution: DataFrame, orders: DataFrame) -> DataFrame:
    """Users, buyers, delivered orders and delivered spend per source, campaign and channel.

    A user counts once per ``(media_source, campaign, channel)`` group it has
    attribution rows in (NULL is a value). Orders are delivered rows: distinct
    order ids per user, and every delivered row's total (a repeated document
    counts twice, as in the RFM metrics). Buyers are users with at least one
    delivered order. Orders are reduced to one row per user before the join,
    so a user with many orders costs one row in the join.
    """
    groups = ["media_source", "campaign", "channel"]
    users = attribution.select(*groups, "user_id").distinct()
    per_user = (
        orders.where(F.col("state") == "delivered")
        .groupBy("user_id")
        .agg(F.count_distinct("_id").alias("_orders"), F.sum("total").alias("_spend"))
    )
    joined = users.join(per_user, "user_id", "left")
    return joined.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("_orders") > 0, F.lit(1))).alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("delivered_orders"),
        F.sum("_spend").cast("decimal(28,2)").alias("delivered_total"),
    )


def acquisition_cohort_spend(attribution: DataFrame, orders: DataFrame) -> DataFrame:
    """Early value of each acquisition group: delivered spend in the first 7 and 30 days after signup.

    Per ``(media_source, campaign, channel)`` (NULL is a value): users,
    buyers and distinct delivered orders within 30 days, and delivered spend
    (every delivered row's total) within 7 and within 30 days. A window
    starts at the signup instant and excludes its end; orders placed before
    signup do not count. Each user's orders are summed before the groups are
    formed, so a user with many orders costs one row per group.
    """
    groups = ["media_source", "campaign", "channel"]
    users = attribution.select(*groups, "user_id", "created_at_user").distinct()
    signups = users.select("user_id", "created_at_user").distinct()
    delivered = orders.where(F.col("state") == "delivered").select(
        F.col("user_id").alias("_o_user"), "_id", "total", "created_at"
    )
    since = F.col("created_at") - F.col("created_at_user")
    in_7 = (since >= F.expr("INTERVAL 0 DAYS")) & (since < F.expr("INTERVAL 7 DAYS"))
    in_30 = (since >= F.expr("INTERVAL 0 DAYS")) & (since < F.expr("INTERVAL 30 DAYS"))
    per_user = (
        signups.join(delivered, F.col("user_id") == F.col("_o_user"))
        .where(in_30)
        .groupBy("user_id", "created_at_user")
        .agg(
            F.count_distinct("_id").alias("_orders_30d"),
            F.sum(F.when(in_7, F.col("total"))).alias("_spend_7d"),
            F.sum("total").alias("_spend_30d"),
        )
    )
    joined = users.join(per_user, ["user_id", "created_at_user"], "left")
    return joined.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("_orders_30d") > 0, F.lit(1))).alias("buyers_30d"),
        F.coalesce(F.sum("_orders_30d"), F.lit(0)).cast("long").alias("orders_30d"),
        F.sum("_spend_7d").cast("decimal(28,2)").alias("spend_7d"),
        F.sum("_spend_30d").cast("decimal(28,2)").alias("spend_30d"),
    )


def promoter_performance(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Users, buyers, delivered orders and delivered spend per street promoter.

    ``rows`` are user/form/install rows (:func:`users_with_first_install`);
    a user counts for a promoter when the attribution credits the promoter
    field to the form (:func:`offline_credit`). Promoter codes are compared
    trimmed and upper-cased, so ``'pr-014 '`` and ``'PR-014'`` are one
    promoter. Orders count as in :func:`acquisition_source_value`.
    """
    credited = rows.where(offline_credit("promoter")).select(
        F.upper(F.trim(F.col("promoter"))).alias("promoter"), "user_id"
    ).distinct()
    per_user = (
        orders.where(F.col("state") == "delivered")
        .groupBy("user_id")
        .agg(F.count_distinct("_id").alias("_orders"), F.sum("total").alias("_spend"))
    )
    return credited.join(per_user, "user_id", "left").groupBy("promoter").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("_orders") > 0, F.lit(1))).alias("buyers"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("long").alias("delivered_orders"),
        F.sum("_spend").cast("decimal(28,2)").alias("delivered_total"),
    )


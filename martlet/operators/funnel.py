"""Weekly new-device funnel.

Events are labelled with funnel steps, kept only in the device's first-touch
week, and counted as independent distinct-device counts per week (steps are
not ordered, so later counts can exceed earlier ones). Purchases are tied to
orders through the ``order_id`` event parameter; the welcome-offer product is
recognised by its id appearing in the order's raw line text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions import event_param, instant_from_micros, local_date, week_start

FUNNEL_EVENT_NAMES = (
    "first_open",
    "welcome_offer_show",
    "welcome_offer_claim_click",
    "screen_view",
    "add_to_cart",
    "add_to_card",
    "purchase",
)
STEP_COLUMNS = (
    "welcome_offer_show",
    "welcome_offer_claim_click",
    "first_purchase_wp",
    "first_purchase_wp_delivered",
    "showcase",
    "add_to_cart",
    "purchase_all",
    "purchase_all_delivered",
)
# Counts shown as NULL instead of 0 in the dashboard.
WELCOME_COLUMNS = STEP_COLUMNS[:4]
# Conversion rates: (name, numerator, denominator).
RATES = (
    ("wp_offer_to_click", "welcome_offer_claim_click", "welcome_offer_show"),
    ("wp_click_to_purchase", "first_purchase_wp", "welcome_offer_claim_click"),
    ("wp_offer_to_purchase", "first_purchase_wp", "welcome_offer_show"),
    ("main_to_add_cart", "add_to_cart", "showcase"),
    ("add_cart_to_purchase", "purchase_all", "add_to_cart"),
    ("main_to_purchase", "purchase_all", "showcase"),
    ("part_failed_delivered", "purchase_all_delivered", "purchase_all"),
)
SHOWCASE_SCREEN = "/categories"
WELCOME_PRODUCT_SKU = "WP-STARTER-BOX"
DELIVERED = "delivered"


def welcome_product_id(products: DataFrame, sku: str = WELCOME_PRODUCT_SKU) -> Column:
    """Scalar subquery: the ``_id`` of the catalogue product with ``sku``."""
    return products.where(F.col("sku") == sku).select(F.min("_id")).scalar()


def order_promo_flags(orders: DataFrame, product_id: Column | str) -> DataFrame:
    """Per order row: ``'1'`` if its raw line text contains the product id, else ``'0'``.

    ``wp_success_flg`` repeats the flag for delivered rows and is NULL otherwise.
    """
    pid = F.lit(product_id) if isinstance(product_id, str) else product_id
    flag = F.when(F.col("line_items").contains(pid), F.lit("1")).otherwise(F.lit("0"))
    return orders.select(
        F.col("_id").alias("order_id"),
        "state",
        flag.alias("wp_all_flg"),
        F.when(F.col("state") == DELIVERED, flag).alias("wp_success_flg"),
    )


def funnel_event_rows(events: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Funnel events with their calendar week, first-touch week, screen and order id."""
    week = week_start(local_date(instant_from_micros("event_timestamp"), tz), "friday")
    first_week = week_start(
        local_date(instant_from_micros("user_first_touch_timestamp"), tz), "friday"
    )
    return events.where(F.col("event_name").isin(*FUNNEL_EVENT_NAMES)).select(
        week.alias("week"),
        first_week.alias("week_first_open"),
        "user_pseudo_id",
        "event_name",
        event_param("firebase_screen").alias("firebase_screen"),
        event_param("order_id").alias("order_id"),
    )


def attach_order_flags(rows: DataFrame, flags: DataFrame) -> DataFrame:
    """:func:`funnel_event_rows` with the order flags of their purchase.

    Each row meets the delivered flag rows and, separately, all flag rows of
    its ``order_id``; ``k`` and ``m`` matches give ``max(k,1) * max(m,1)``
    rows. The flags are gathered per order once (an order has a handful of
    stored copies), so the order text is scanned a single time and each
    event joins one row per order; exploding the two lists gives the
    product. Rows without an order id skip the join entirely, so the many
    events without one never meet in a single join partition.
    """
    per_order = flags.groupBy(F.col("order_id").alias("_o_id")).agg(
        F.collect_list("wp_success_flg").alias("_delivered"),
        F.collect_list("wp_all_flg").alias("_every"),
    )
    with_id = (
        rows.where(F.col("order_id").isNotNull())
        .join(per_order, F.col("order_id") == F.col("_o_id"), "left")
        .withColumn("wp_success_flg", F.explode_outer("_delivered"))
        .withColumn("wp_all_flg", F.explode_outer("_every"))
        .drop("_o_id", "_delivered", "_every")
    )
    without_id = rows.where(F.col("order_id").isNull()).select(
        "*",
        F.lit(None).cast("string").alias("wp_success_flg"),
        F.lit(None).cast("string").alias("wp_all_flg"),
    )
    return with_id.unionByName(without_id)


def event_order_flags(events: DataFrame, flags: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Funnel events with their calendar weeks and the order flags of their purchase."""
    return attach_order_flags(funnel_event_rows(events, tz), flags)


def label_funnel_events(flagged: DataFrame) -> DataFrame:
    """Step labels from event name, screen and order flags."""
    name = F.col("event_name")
    purchase = name == "purchase"
    success = F.col("wp_success_flg")
    every = F.col("wp_all_flg")
    step = (
        F.when((name == "screen_view") & (F.col("firebase_screen") == SHOWCASE_SCREEN), F.lit("showcase"))
        .when(purchase & (success == "1"), F.lit("purchase_wp_delivered"))
        .when(purchase & (success == "0"), F.lit("purchase_without_wp_delivered"))
        .otherwise(name)
    )
    step_all = (
        F.when(purchase & (every == "1"), F.lit("purchase_wp_all"))
        .when(purchase & (every == "0"), F.lit("purchase_without_wp_all"))
        .otherwise(name)
    )
    step_any = F.when(purchase & every.isNotNull(), F.lit("purchase_all")).otherwise(name)
    step_delivered = F.when(purchase & success.isNotNull(), F.lit("purchase_all_delivered")).otherwise(name)
    return flagged.select(
        "week",
        "week_first_open",
        "user_pseudo_id",
        step.alias("step"),
        step_all.alias("step_all"),
        step_any.alias("step_any"),
        step_delivered.alias("step_delivered"),
    )


def first_week_cohort_events(labelled: DataFrame) -> DataFrame:
    """Labelled events in the device's first-touch week."""
    return labelled.where(F.col("week") == F.col("week_first_open"))


def _step_conditions() -> dict[str, Column]:
    step, step_all = F.col("step"), F.col("step_all")
    return {
        "welcome_offer_show": step == "welcome_offer_show",
        "welcome_offer_claim_click": step == "welcome_offer_claim_click",
        "first_purchase_wp": step_all == "purchase_wp_all",
        "first_purchase_wp_delivered": step == "purchase_wp_delivered",
        "showcase": step == "showcase",
        "add_to_cart": step_all.isin("add_to_cart", "add_to_card"),
        "purchase_all": F.col("step_any") == "purchase_all",
        "purchase_all_delivered": F.col("step_delivered") == "purchase_all_delivered",
    }


def count_funnel_steps(cohort: DataFrame) -> DataFrame:
    """Eight exact distinct-device counts per week.

    Each device is reduced to one row per week with a 0/1 flag per step
    (map-side partial aggregation absorbs a hot device), then flags are
    summed per week: no multi-column distinct aggregate, no row expansion.
    """
    conds = _step_conditions()
    per_device = cohort.groupBy("week", "user_pseudo_id").agg(
        *[F.max(F.when(c, 1).otherwise(0)).alias(n) for n, c in conds.items()]
    )
    return per_device.groupBy("week").agg(
        *[F.sum(n).cast("long").alias(n) for n in STEP_COLUMNS]
    )


def count_funnel_steps_approx(cohort: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Per-week step counts as theta-sketch estimates (exact below ``2**lg_entries``)."""
    conds = _step_conditions()
    return cohort.groupBy("week").agg(
        *[
            F.theta_sketch_estimate(
                F.theta_sketch_agg(F.when(c, F.col("user_pseudo_id")), lg_entries)
            )
            .cast("double")
            .alias(n)
            for n, c in conds.items()
        ]
    )


def funnel_rates(counts: DataFrame) -> DataFrame:
    """Dashboard form: welcome counts of 0 shown as NULL, then seven percentages.

    Rates are ``numerator / denominator * 100`` as unrounded doubles, NULL when
    either side is NULL or the denominator is 0, and may exceed 100.
    ``part_failed_delivered`` is the delivered share of purchases, despite its name.
    """
    shown = counts.select(
        "week",
        *[
            F.nullif(F.col(c), F.lit(0)).alias(c) if c in WELCOME_COLUMNS else F.col(c)
            for c in STEP_COLUMNS
        ],
    )
    return shown.select(
        "*",
        *[
            (F.try_divide(F.col(num), F.col(den)) * F.lit(100)).cast("double").alias(name)
            for name, num, den in RATES
        ],
    )


def cohort_week_sizes(events: DataFrame, tz: str = "Asia/Dubai") -> DataFrame:
    """Distinct devices per first-touch Friday week and app id."""
    first = instant_from_micros("user_first_touch_timestamp")
    rows = events.where(F.col("user_first_touch_timestamp").isNotNull()).select(
        week_start(local_date(first, tz), "friday").alias("first_touch_week"),
        F.col("app_info.id").alias("app_id"),
        "user_pseudo_id",
    )
    return rows.groupBy("first_touch_week", "app_id").agg(
        F.count_distinct("user_pseudo_id").alias("devices")
    )

"""Weekly first-week funnel and first paid installs maintained over streams."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import acquisition as A
from martlet.operators import funnel as U
from martlet.operators.windows import null_safe_join
from martlet.sources import APP_EVENTS_SCHEMA, SHOP_ORDERS_SCHEMA, output_dir, path_exists, read_table
from martlet.sources.tables import table_path
from martlet.streaming.core import (
    BATCH,
    BUCKET,
    add_to_store,
    file_stream,
    key_bucket,
    read_result,
    read_store,
    remove_folder,
    replace_partitions,
    run_until_caught_up,
    staged,
    stream_folders,
    touched,
)

FUNNEL_EVENT_SCHEMA = (
    "week_first_open DATE, user_pseudo_id STRING, event_name STRING, firebase_screen STRING, "
    "order_id STRING, batch_id BIGINT, week DATE"
)
ORDER_FLAG_SCHEMA = "order_id STRING, state STRING, wp_all_flg STRING, wp_success_flg STRING, batch_id BIGINT, bucket INT"
PURCHASE_REF_SCHEMA = "order_id STRING, week DATE, batch_id BIGINT, bucket INT"
FUNNEL_COLUMNS = ["week", *U.STEP_COLUMNS, *[name for name, _, _ in U.RATES]]
FUNNEL_SCHEMA = ", ".join(
    [*(f"{c} BIGINT" for c in U.STEP_COLUMNS), *(f"{name} DOUBLE" for name, _, _ in U.RATES), "week DATE"]
)
INSTALL_FEED_SCHEMA = (
    "event_value STRING, event_name STRING, event_time TIMESTAMP, install_time TIMESTAMP, "
    "media_source STRING, channel STRING, campaign STRING"
)
FIRST_INSTALL_SCHEMA = (
    "platform STRING, customer_id STRING, install_time TIMESTAMP, media_source STRING, channel STRING, "
    "campaign STRING, bucket INT"
)
FEEDS = (("ios", "install_events_ios"), ("android", "install_events_android"))


def cohort_funnel_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    events_path: str | None = None,
    orders_path: str | None = None,
    tz: str = "Asia/Dubai",
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps the weekly first-week funnel current over the event and order streams.

    Both streams feed one query (one ``foreachBatch``), so event and order
    rows of a batch are merged together. Only funnel events inside their
    device's first-touch week are kept, with the week as store partition;
    orders are reduced to their welcome-offer flags (the product id comes
    from the static catalogue), bucketed by order id. A purchase event's
    order id is also kept by order bucket, so an order arriving after its
    purchase finds the weeks it changes without scanning events. A batch
    recounts the weeks of its events and the weeks whose purchases its
    orders complete. Returns the funnel table, one row per week.
    """
    root = output_dir(spark, "cohort_funnel_stream", out_dir)
    folders = stream_folders(root)
    event_store = posixpath.join(folders["store"], "events")
    order_store = posixpath.join(folders["store"], "orders")
    ref_store = posixpath.join(folders["store"], "purchases")
    products = read_table(spark, tables_dir, "products")

    events = file_stream(
        spark, events_path or table_path(tables_dir, "app_events"), APP_EVENTS_SCHEMA, max_files_per_trigger
    )
    orders = file_stream(
        spark, orders_path or table_path(tables_dir, "shop_orders"), SHOP_ORDERS_SCHEMA, max_files_per_trigger
    )
    no_text = F.lit(None).cast("string")
    event_rows = U.funnel_event_rows(events, tz).where(F.col("week") == F.col("week_first_open"))
    source = event_rows.select(
        F.lit("event").alias("kind"), *event_rows.columns, no_text.alias("state"), no_text.alias("line_items")
    ).unionByName(
        orders.select(
            F.lit("order").alias("kind"),
            F.lit(None).cast("date").alias("week"),
            F.lit(None).cast("date").alias("week_first_open"),
            no_text.alias("user_pseudo_id"),
            no_text.alias("event_name"),
            no_text.alias("firebase_screen"),
            F.col("_id").alias("order_id"),
            "state",
            "line_items",
        )
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        new_events = batch.where(F.col("kind") == "event").select(
            "week", "week_first_open", "user_pseudo_id", "event_name", "firebase_screen", "order_id"
        )
        new_flags = U.order_promo_flags(
            batch.where(F.col("kind") == "order").select(F.col("order_id").alias("_id"), "state", "line_items"),
            U.welcome_product_id(products),
        ).withColumn(BUCKET, key_bucket(["order_id"], buckets))
        add_to_store(new_events, event_store, batch_id, ["week"])
        add_to_store(new_flags, order_store, batch_id, [BUCKET])
        refs = new_events.where(F.col("order_id").isNotNull()).select(
            "order_id", "week", key_bucket(["order_id"], buckets).alias(BUCKET)
        )
        add_to_store(refs, ref_store, batch_id, [BUCKET])

        stored_flags = read_store(spark, order_store, ORDER_FLAG_SCHEMA)
        fresh_orders = stored_flags.where(F.col(BATCH) == batch_id)
        weeks = set(touched(read_store(spark, event_store, FUNNEL_EVENT_SCHEMA).where(F.col(BATCH) == batch_id), "week"))
        order_buckets = touched(fresh_orders, BUCKET)
        if order_buckets:
            completed = (
                read_store(spark, ref_store, PURCHASE_REF_SCHEMA)
                .where(F.col(BUCKET).isin(order_buckets))
                .join(fresh_orders.select("order_id").distinct(), "order_id", "left_semi")
            )
            weeks |= set(touched(completed, "week"))
        if not weeks:
            return
        cohort = read_store(spark, event_store, FUNNEL_EVENT_SCHEMA).where(F.col("week").isin(sorted(weeks)))
        flags = stored_flags.select("order_id", "state", "wp_all_flg", "wp_success_flg")
        labelled = U.label_funnel_events(U.attach_order_flags(cohort, flags))
        funnel = U.funnel_rates(U.count_funnel_steps(labelled))
        replace_partitions(funnel.select(*FUNNEL_COLUMNS[1:], "week"), folders["result"], "week")

    run_until_caught_up(source, process, folders["checkpoint"])
    return read_result(spark, folders["result"], FUNNEL_SCHEMA, FUNNEL_COLUMNS)


def first_install_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ios_path: str | None = None,
    android_path: str | None = None,
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps each customer's earliest paid installs current as both feeds arrive.

    Only rows at a customer's earliest install time matter, and the earliest
    rows of all data are the earliest among (earliest rows so far) and (the
    batch's earliest rows). So the result table itself is the state: a batch
    reduces its feed rows to distinct installs per feed at each customer's
    earliest time, reads the result buckets its customers fall in, and
    replaces them with the earliest rows of both. Rows keep their feed, so an
    install seen again in the same feed is not added twice, while the same
    install in both feeds stays twice. Merging is idempotent, so a replayed
    batch changes nothing. An earlier install arriving late replaces the
    customer's previous rows. Returns the result table.
    """
    root = output_dir(spark, "first_install_stream", out_dir)
    folders = stream_folders(root)
    paths = {"ios": ios_path, "android": android_path}
    feeds = [
        A.install_identities(
            file_stream(spark, paths[p] or table_path(tables_dir, t), INSTALL_FEED_SCHEMA, max_files_per_trigger), p
        )
        for p, t in FEEDS
    ]
    source = feeds[0].unionByName(feeds[1])
    feed_columns = ["platform", *A.INSTALL_COLUMNS]

    def earliest(rows: DataFrame) -> DataFrame:
        distinct = rows.select(*feed_columns).distinct()
        first_time = distinct.groupBy("customer_id").agg(F.min("install_time").alias("_first"))
        return null_safe_join(distinct, first_time, ["customer_id"]).where(
            F.col("install_time") == F.col("_first")
        ).drop("_first")

    def process(batch: DataFrame, batch_id: int) -> None:
        staging = posixpath.join(root, "_staging", str(batch_id))
        fresh = staged(
            earliest(batch).withColumn(BUCKET, key_bucket(["customer_id"], buckets)), posixpath.join(staging, "batch")
        )
        hit = touched(fresh, BUCKET)
        if hit:
            rows = fresh.drop(BUCKET)
            if path_exists(spark, folders["result"]):
                current = read_store(spark, folders["result"], FIRST_INSTALL_SCHEMA).where(F.col(BUCKET).isin(hit))
                rows = rows.unionByName(current.drop(BUCKET))
            merged = staged(
                earliest(rows).withColumn(BUCKET, key_bucket(["customer_id"], buckets)),
                posixpath.join(staging, "merged"),
            )
            replace_partitions(merged, folders["result"], BUCKET)
        remove_folder(spark, staging)

    run_until_caught_up(source, process, folders["checkpoint"])
    return read_result(spark, folders["result"], FIRST_INSTALL_SCHEMA, list(A.INSTALL_COLUMNS))

"""Streams over the replicated order documents: order lines and running RFM metrics."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import rfm as R
from martlet.operators import sales as L
from martlet.operators.windows import null_safe_join
from martlet.sources import SHOP_ORDERS_SCHEMA, output_dir, path_exists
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

ORDER_LINE_SCHEMA = (
    "order_id STRING, order_num BIGINT, user_id STRING, location_id STRING, created_at TIMESTAMP, "
    "promo STRING, pos INT, product_id STRING, price_per_unit DOUBLE, quantity BIGINT, "
    "cost_price DOUBLE, sale STRING, source STRING"
)
ORDER_LINE_COLUMNS = [c.split()[0] for c in ORDER_LINE_SCHEMA.split(", ")]

APPLIED = "applied_batch"
SEEN_ID_SCHEMA = "user_id STRING, _id STRING, batch_id BIGINT, bucket INT"
RFM_STATE_SCHEMA = (
    "user_id STRING, last_order_day DATE, cnt_orders BIGINT, total DECIMAL(28,2), applied_batch BIGINT, bucket INT"
)
RFM_COLUMNS = ["user_id", "last_order_day", "cnt_orders", "total"]


def order_lines_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Appends the lines of delivered orders to ``<out_dir>/result`` as documents arrive.

    The transformation is row-local (filter and explode), so the stream
    appends straight to a parquet folder; the file sink's log and the
    checkpoint make each input file's lines appear exactly once, also after a
    restart. ``source_path`` is the folder the documents land in (the
    ``shop_orders`` table by default). Returns the output folder's rows.
    """
    root = output_dir(spark, "order_lines_stream", out_dir)
    folders = stream_folders(root)
    source = file_stream(
        spark, source_path or table_path(tables_dir, "shop_orders"), SHOP_ORDERS_SCHEMA, max_files_per_trigger
    )
    lines = L.order_lines(L.delivered_orders(source))
    query = (
        lines.writeStream.format("parquet")
        .option("path", folders["result"])
        .option("checkpointLocation", folders["checkpoint"])
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_result(spark, folders["result"], ORDER_LINE_SCHEMA, ORDER_LINE_COLUMNS)


def rfm_metrics_stream(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    source_path: str | None = None,
    tz: str = "Asia/Dubai",
    buckets: int = 64,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keeps per-user delivered order metrics current as order documents arrive.

    The result table (one row per user, bucketed by user) is the state, with
    the id of the last batch applied to each bucket. A batch adds, per user,
    its delivered spend (every row, repeats included), its latest delivered
    day, and the number of delivered order ids not seen in any earlier batch;
    earlier ids come from a narrow index of ``(user_id, _id)`` kept per
    bucket and batch. Buckets already carrying this batch's id were updated
    before a stop and are skipped when the batch is replayed, so nothing is
    counted twice. Returns the result table: one row per user, NULL included.
    """
    root = output_dir(spark, "rfm_metrics_stream", out_dir)
    folders = stream_folders(root)
    index = posixpath.join(root, "_seen_ids")
    source = file_stream(
        spark, source_path or table_path(tables_dir, "shop_orders"), SHOP_ORDERS_SCHEMA, max_files_per_trigger
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        staging = posixpath.join(root, "_staging", str(batch_id))
        rows = staged(
            R.order_metric_rows(batch, tz).withColumn(BUCKET, key_bucket(["user_id"], buckets)),
            posixpath.join(staging, "rows"),
        )
        pending = set(touched(rows, BUCKET))
        has_result = path_exists(spark, folders["result"])
        if has_result and pending:
            current = read_store(spark, folders["result"], RFM_STATE_SCHEMA).where(F.col(BUCKET).isin(sorted(pending)))
            pending -= set(touched(current.where(F.col(APPLIED) >= batch_id), BUCKET))
        if pending:
            mine = rows.where(F.col(BUCKET).isin(sorted(pending)))
            ids = mine.where(F.col("state") == R.DELIVERED).select("user_id", "_id", BUCKET).distinct()
            if path_exists(spark, index):
                seen = read_store(spark, index, SEEN_ID_SCHEMA).where(
                    F.col(BUCKET).isin(sorted(pending)) & (F.col(BATCH) < batch_id)
                )
                ids = null_safe_join(ids, seen.select("user_id", "_id", BUCKET), ["user_id", "_id", BUCKET], "left_anti")
            ids = staged(ids, posixpath.join(staging, "new_ids"))
            add_to_store(ids, index, batch_id, [BUCKET])
            delivered = F.col("state") == R.DELIVERED
            batch_metrics = mine.groupBy("user_id").agg(
                F.max(F.when(delivered, F.col("_day"))).alias("last_order_day"),
                F.sum(F.when(delivered, F.col("total"))).alias("total"),
            )
            step = null_safe_join(
                batch_metrics,
                ids.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt_orders")),
                ["user_id"],
                "left",
            ).select("user_id", "last_order_day", F.coalesce("cnt_orders", F.lit(0)).alias("cnt_orders"), "total")
            if has_result:
                before = read_store(spark, folders["result"], RFM_STATE_SCHEMA).where(F.col(BUCKET).isin(sorted(pending)))
                step = step.unionByName(before.select("user_id", "last_order_day", "cnt_orders", "total"))
            merged = step.groupBy("user_id").agg(
                F.max("last_order_day").alias("last_order_day"),
                F.sum("cnt_orders").cast("long").alias("cnt_orders"),
                F.sum("total").cast("decimal(28,2)").alias("total"),
            ).select(
                *RFM_COLUMNS,
                F.lit(batch_id).cast("long").alias(APPLIED),
                key_bucket(["user_id"], buckets).alias(BUCKET),
            )
            replace_partitions(staged(merged, posixpath.join(staging, "merged")), folders["result"], BUCKET)
        remove_folder(spark, staging)

    run_until_caught_up(source, process, folders["checkpoint"], None)
    return read_result(spark, folders["result"], RFM_STATE_SCHEMA, RFM_COLUMNS)

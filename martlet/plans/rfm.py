"""RFM metrics, daily snapshots and the segment history report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import rfm as R
from martlet.sources import output_dir, read_table, read_written, replace_days, write_partitions
from martlet.sources.tables import as_date

DAY = dt.date(2024, 6, 30)
START = dt.date(2024, 5, 13)
END = dt.date(2024, 7, 1)
TZ = "Asia/Dubai"


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_users")


def _report(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_written(spark, path, schema).select(*R.SNAPSHOT_COLUMNS)


def rfm_metrics_as_of(spark: SparkSession, tables_dir: str, day=DAY, tz=TZ) -> DataFrame:
    """Per-user delivered order metrics up to and including ``day``."""
    return R.rfm_metrics_as_of(_orders(spark, tables_dir), day, tz)


def rfm_metrics_history(spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ) -> DataFrame:
    """Buyers' as-of-day order metrics for every day of ``[start, end)``."""
    return R.rfm_metrics_history(_orders(spark, tables_dir), start, end, tz)


def user_snapshot_days(spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ) -> DataFrame:
    """User and snapshot-day grid from each user's signup day."""
    return R.user_snapshot_days(_users(spark, tables_dir), start, end, tz)


def rfm_daily_snapshot(
    spark: SparkSession, tables_dir: str, day=DAY, tz=TZ, report_path: str | None = None, bands: R.Bands = R.Bands()
) -> DataFrame:
    """Scores and segments every buyer on ``day`` and appends them to the report table.

    Returns the report table's rows for ``day``.
    """
    rows = R.rfm_daily_snapshot(_orders(spark, tables_dir), _users(spark, tables_dir), day, tz, bands)
    path = output_dir(spark, "rfm_report", report_path)
    write_partitions(rows, path, "execution_date", mode="append")
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    return _report(spark, path, rows.schema).where(F.col("execution_date") == F.lit(d))


def rfm_history_rows(
    spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ, bands: R.Bands = R.Bands()
) -> DataFrame:
    """Scored snapshots of ``[start, end)`` computed in one pass (not written)."""
    return R.rfm_history(_orders(spark, tables_dir), _users(spark, tables_dir), start, end, tz, bands)


def rfm_history_mart(
    spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ,
    report_path: str | None = None, mode: str = "append", bands: R.Bands = R.Bands(),
) -> DataFrame:
    """Writes the daily RFM history of ``[start, end)`` to the report table.

    ``mode="append"`` adds the days (a second run adds a second copy);
    ``mode="replace"`` overwrites exactly the days of the range and leaves
    other days alone, so reruns and restarts converge to one copy per day.
    Returns the report table's contents.
    """
    rows = rfm_history_rows(spark, tables_dir, start, end, tz, bands)
    path = output_dir(spark, "rfm_report", report_path)
    if mode == "replace":
        replace_days(rows, path, "execution_date", as_date(start), as_date(end) - dt.timedelta(days=1))
    else:
        write_partitions(rows, path, "execution_date", mode=mode)
    return _report(spark, path, rows.schema)


def rfm_history_replace(
    spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ, report_path: str | None = None
) -> DataFrame:
    """Rerun-safe backfill of the RFM history: the range's days are overwritten."""
    return rfm_history_mart(spark, tables_dir, start, end, tz, report_path, mode="replace")


def rfm_segment_daily_counts(spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ) -> DataFrame:
    """Buyers per segment and snapshot day."""
    return R.rfm_segment_daily_counts(rfm_history_rows(spark, tables_dir, start, end, tz))


def rfm_segment_value(spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ) -> DataFrame:
    """Buyers, delivered orders and delivered spend per segment and snapshot day."""
    return R.rfm_segment_value(_orders(spark, tables_dir), _users(spark, tables_dir), start, end, tz)


def rfm_band_impact(
    spark: SparkSession, tables_dir: str, day=DAY, tz=TZ, proposed: R.Bands = R.Bands(days=(45, 14), orders=(3, 8), spend=(100, 250))
) -> DataFrame:
    """How buyers and spend would move between segments under the ``proposed`` limits, before they are adopted."""
    return R.rfm_band_impact(_orders(spark, tables_dir), _users(spark, tables_dir), day, proposed, tz)


def rfm_segment_transitions(spark: SparkSession, tables_dir: str, start=START, end=END, tz=TZ) -> DataFrame:
    """Day-over-day segment changes of buyers within the range."""
    return R.rfm_segment_transitions(rfm_history_rows(spark, tables_dir, start, end, tz), start)

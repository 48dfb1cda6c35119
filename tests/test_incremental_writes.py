"""Rerun safety of the jobs that write into existing tables."""

import datetime as dt
import os
from collections import Counter

from martlet.plans import push, rfm
from tests.compare import spark_rows


def test_push_refresh_replaces_only_its_days_and_reruns_change_nothing(spark, tables_dir, scratch_dir):
    mart = os.path.join(scratch_dir, "push_mart")
    first = dt.date(2024, 6, 10)
    push.push_attribution_incremental(spark, tables_dir, as_of=first, mart_path=mart)
    after_first = Counter(spark.read.parquet(mart).collect())
    push.push_attribution_incremental(spark, tables_dir, as_of=first, mart_path=mart)
    assert Counter(spark.read.parquet(mart).collect()) == after_first

    later = dt.date(2024, 6, 16)
    window_start = later - dt.timedelta(days=4)
    push.push_attribution_incremental(spark, tables_dir, as_of=later, mart_path=mart)
    table = Counter(spark.read.parquet(mart).collect())
    kept = Counter({r: n for r, n in after_first.items() if r.local_date < window_start})
    assert Counter({r: n for r, n in table.items() if r.local_date < window_start}) == kept
    assert {r.local_date for r in table} >= {r.local_date for r in after_first}
    assert any(r.local_date >= window_start for r in table)


def test_rfm_backfill_rerun_leaves_one_snapshot_per_day(spark, tables_dir, scratch_dir):
    report = os.path.join(scratch_dir, "rfm")
    start, end = dt.date(2024, 6, 20), dt.date(2024, 6, 25)
    once = spark_rows(rfm.rfm_history_replace(spark, tables_dir, start=start, end=end, report_path=report))
    twice = spark_rows(rfm.rfm_history_replace(spark, tables_dir, start=start, end=end, report_path=report))
    assert once == twice
    appended = os.path.join(scratch_dir, "rfm_appended")
    rfm.rfm_history_mart(spark, tables_dir, start=start, end=end, report_path=appended)
    doubled = spark_rows(rfm.rfm_history_mart(spark, tables_dir, start=start, end=end, report_path=appended))
    assert doubled == once + once

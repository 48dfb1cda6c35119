"""Marts and loaders keep what they have stored: replays, short lookbacks, empty days and later loads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martlet.functions import local_datetime
from martlet.functions.calendar import wall_clock_as_utc
from martlet.operators import sales
from martlet.plans import loading, push, refresh, rfm
from martlet.sources import APP_EVENTS_SCHEMA, SHOP_ORDERS_SCHEMA, replace_days
from tests.builders import event, micros, order, orders_df
from tests.compare import spark_rows


def table(spark, path):
    return sorted(map(str, spark.read.parquet(path).collect()))


def test_replaying_older_push_days_leaves_the_mart_as_it_was(spark, tables_dir, scratch_dir):
    mart = os.path.join(scratch_dir, "push")
    push.push_attribution_incremental(spark, tables_dir, as_of=dt.date(2024, 6, 16), mart_path=mart)
    before = table(spark, mart)
    push.push_attribution_incremental(spark, tables_dir, as_of=dt.date(2024, 6, 14), mart_path=mart)
    days = spark.read.parquet(mart).where("local_date >= '2024-06-12'")
    assert sorted(map(str, days.collect())) == before


def test_refreshing_successive_days_never_lowers_a_stored_week(spark, tables_dir, scratch_dir):
    path = os.path.join(scratch_dir, "funnel")
    refresh._write_funnel(spark, tables_dir, dt.date(2024, 6, 20), path, None)
    first = {r.week: r.add_to_cart or 0 for r in spark.read.parquet(path).collect()}
    refresh._write_funnel(spark, tables_dir, dt.date(2024, 7, 1), path, dt.date(2024, 6, 20))
    after = {r.week: r.add_to_cart or 0 for r in spark.read.parquet(path).collect()}
    assert first and all(after[week] >= count for week, count in first.items())


def test_a_replaced_day_without_rows_is_empty_and_other_days_stay(spark, scratch_dir):
    path = os.path.join(scratch_dir, "days")
    day = lambda n: dt.date(2024, 1, n)
    rows = lambda *days: spark.createDataFrame([(d, 1) for d in days], "day DATE, n INT")
    replace_days(rows(day(1), day(2), day(3)), path, "day", day(1), day(3))
    replace_days(rows(day(3)), path, "day", day(2), day(3))
    assert sorted(r.day for r in spark.read.parquet(path).collect()) == [day(1), day(3)]


def test_reports_on_days_without_buyers_have_no_rows(spark, tables_dir, scratch_dir):
    early = dt.date(2001, 1, 1)
    assert rfm.rfm_daily_snapshot(spark, tables_dir, day=early, report_path=f"{scratch_dir}/a").count() == 0
    assert push.push_attribution_incremental(spark, tables_dir, as_of=early, mart_path=f"{scratch_dir}/b").count() == 0


def test_loading_a_second_day_keeps_rejected_rows_and_reloading_does_not_double_them(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    for n in (1, 2, 2):
        rows = [event(micros(2024, 4, n, 10, 0, 0), "view_ad", user=None), event(micros(2024, 4, n, 10, 0, 0), "view_ad")]
        folder = os.path.join(scratch_dir, f"in{n}")
        spark.createDataFrame(rows, APP_EVENTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/app_events.parquet")
        loading.load_app_events(spark, folder, out)
    assert spark.read.parquet(f"{out}/quarantine").count() == 2


# Deliberately broken order lines, made up for the test.
LINES = {
    "good": ('[{"product_id": "p1", "quantity": 2}]', "p1"),
    "repeated_key": ('[{"product_id": "p0", "product_id": "p1", "quantity": 2}]', "p1"),
    "junk_after": ('[{"product_id": "p1"}] junk', None),
    "second_array": ('[{"product_id": "p1"}][{"product_id": "p2"}]', None),
    "truncated": ('[{"product_id": "p1", "quan', None),
}


@pytest.mark.parametrize("name", LINES)
def test_order_lines_are_read_only_from_exactly_one_array(spark, name):
    text, product = LINES[name]
    lines = sales.order_lines(orders_df(spark, [order(name, "u", dt.datetime(2024, 4, 1), lines=text)])).collect()
    assert [r.product_id for r in lines] == [product]


def test_loader_sets_aside_all_but_exactly_one_array(spark, scratch_dir):
    rows = [order(k, "u", dt.datetime(2024, 4, 1), lines=v[0]) for k, v in LINES.items()]
    spark.createDataFrame(rows, SHOP_ORDERS_SCHEMA).write.parquet(f"{scratch_dir}/in/shop_orders.parquet")
    kept = loading.load_shop_orders(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()
    assert sorted(r._id for r in kept) == ["good", "repeated_key"]


def test_local_times_do_not_depend_on_a_session_zone_with_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        hours = spark.range(5, 7).select(F.timestamp_micros(F.lit(1730592000000000) + F.col("id") * 3600000000).alias("t"))
        local = local_datetime("t", "Asia/Dubai")
        got = hours.select(local.cast("string").alias("l"), F.unix_micros(wall_clock_as_utc(local)).alias("u")).collect()
        assert [r.l for r in got] == ["2024-11-03 09:00:00", "2024-11-03 10:00:00"]
        assert [r.u for r in got] == [1730624400000000, 1730628000000000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

"""Loaders with quarantine, and the resumable daily refresh."""

import datetime as dt
import os

from martlet.plans import loading, refresh
from martlet.sources import APP_EVENTS_SCHEMA, SHOP_ORDERS_SCHEMA
from tests.builders import event, micros, order


def write_input(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_events_missing_a_required_field_are_quarantined_with_the_field_named(spark, scratch_dir):
    t = micros(2024, 4, 1, 10, 0, 0)
    good = event(t, "view_ad")
    late = event(t, "view_ad", day=dt.date(2024, 4, 3))
    no_user = event(t, "view_ad", user=None)
    no_name_no_ts = (dt.date(2024, 4, 1), None, None, "d2", None, "IOS", None, [])
    rows = [good, good, late, no_user, no_name_no_ts]
    tables = os.path.join(scratch_dir, "in")
    write_input(spark, tables, "app_events", rows, APP_EVENTS_SCHEMA)
    out = os.path.join(scratch_dir, "out")
    loaded = loading.load_app_events(spark, tables, out)
    assert loaded.count() == 3
    assert sorted(r.event_date for r in loaded.collect()) == [dt.date(2024, 4, 1)] * 2 + [dt.date(2024, 4, 3)]
    folders = sorted(f for f in os.listdir(os.path.join(out, "table")) if f.startswith("event_date="))
    assert folders == ["event_date=2024-04-01", "event_date=2024-04-03"]
    reasons = sorted(r.quarantine_reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect())
    assert reasons == ["missing:event_timestamp,event_name", "missing:user_pseudo_id"]
    # Loading the same export again replaces its days instead of adding a copy.
    assert loading.load_app_events(spark, tables, out).count() == 3


def test_orders_with_line_text_that_is_not_a_json_array_are_set_aside(spark, scratch_dir):
    created = dt.datetime(2024, 4, 1, 10, 0)
    lines = {
        "array": '[{"product_id": "p1", "quantity": 1}]',
        "empty": "[]",
        "null_text": None,
        "truncated": '[{"product_id": "p1", "quan',
        "object": '{"product_id": "p1"}',
        "json_null": "null",
        "scalar": "42",
    }
    rows = [order(k, "u1", created, lines=v) for k, v in lines.items()]
    rows.append(rows[0])
    tables = os.path.join(scratch_dir, "in")
    write_input(spark, tables, "shop_orders", rows, SHOP_ORDERS_SCHEMA)
    out = os.path.join(scratch_dir, "out")
    kept = sorted(r._id for r in loading.load_shop_orders(spark, tables, out).collect())
    assert kept == ["array", "array", "empty", "null_text"]
    set_aside = spark.read.parquet(os.path.join(out, "quarantine"))
    assert sorted(r._id for r in set_aside.collect()) == ["json_null", "object", "scalar", "truncated"]


def test_refresh_writes_five_marts_once_and_resumes_after_a_stop(spark, tables_dir, scratch_dir):
    root = os.path.join(scratch_dir, "marts")
    calls = []
    original = refresh.WRITERS["cohort_funnel"]

    def stopped(*args):
        calls.append(args)
        raise RuntimeError("stopped")

    refresh.WRITERS["cohort_funnel"] = stopped
    try:
        try:
            refresh.refresh_marts(spark, tables_dir, root=root)
        except RuntimeError:
            pass
    finally:
        refresh.WRITERS["cohort_funnel"] = original
    done = sorted(f for f in os.listdir(os.path.join(root, "_progress", "2024-07-01")) if not f.startswith("."))
    assert done == ["push_attribution", "user_attribution"]
    report = {r.mart: r for r in refresh.daily_marts_refresh(spark, tables_dir, root=root).collect()}
    assert [m for m in refresh.MARTS if report[m].written_now] == ["cohort_funnel", "rfm_report", "sku_sales"]
    assert all(r.rows > 0 for r in report.values())
    again = {r.mart: r for r in refresh.daily_marts_refresh(spark, tables_dir, root=root).collect()}
    assert not any(r.written_now for r in again.values())
    assert {m: r.rows for m, r in again.items()} == {m: r.rows for m, r in report.items()}

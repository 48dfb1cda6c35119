"""Streams over files that arrive in parts, out of time order, across restarts.

Each test splits a table of the sf0.01 folder into parts, lets the stream
process some of them, stops, adds the rest and resumes from the same
checkpoint. The final result must equal the batch job over the whole table.
"""

import datetime as dt
import os
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from martlet.plans import acquisition, funnel, push, rfm, sales
from martlet.streaming import cohorts, orders, sessions
from tests.compare import diff, spark_rows


def new_folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def land(table: pa.Table, folder: str, name: str, mask) -> None:
    """Drops the rows of ``table`` selected by ``mask`` into ``folder`` as one file."""
    pq.write_table(table.filter(pa.array(np.asarray(mask, dtype=bool))), os.path.join(folder, name))


def assert_same(got, expected):
    g, e = spark_rows(got), spark_rows(expected)
    assert g == e, diff(e, g)


@pytest.fixture(scope="module")
def event_parts(tables_dir):
    """Four-week parts in time order; a tenth of the rows from May on arrive last."""
    table = pq.read_table(os.path.join(tables_dir, "app_events.parquet"))
    rng = np.random.default_rng(11)
    days = np.array([(d - dt.date(2024, 3, 1)).days for d in table["event_date"].to_pylist()])
    may_on = pc.greater_equal(table["event_date"], pa.scalar(dt.date(2024, 5, 1))).to_numpy(zero_copy_only=False)
    late = (rng.random(table.num_rows) < 0.1) & may_on
    block = days // 28
    parts = [(f"part-{b:02d}.parquet", (block == b) & ~late) for b in sorted(set(block))]
    parts.append(("part-late.parquet", late))
    return table, parts


def run_in_two_goes(stream, table, parts, spark, tables_dir, **kw):
    landing, out = new_folder(), new_folder()
    half = len(parts) // 2
    for name, mask in parts[:half]:
        land(table, landing, name, mask)
    stream(spark, tables_dir, out_dir=out, source_path=landing, max_files_per_trigger=1, **kw)
    for name, mask in parts[half:]:
        land(table, landing, name, mask)
    return stream(spark, tables_dir, out_dir=out, source_path=landing, max_files_per_trigger=2, **kw)


def test_sessionize_stream_equals_batch_after_late_rows_and_a_restart(spark, tables_dir, event_parts):
    table, parts = event_parts
    got = run_in_two_goes(sessions.sessionize_events_stream, table, parts, spark, tables_dir)
    assert_same(got, push.sessionize_events(spark, tables_dir))


def test_push_stream_equals_keyed_dashboard_after_late_rows_and_a_restart(spark, tables_dir, event_parts):
    table, parts = event_parts
    got = run_in_two_goes(sessions.push_attribution_stream, table, parts, spark, tables_dir)
    assert_same(got, push.push_attribution_keyed(spark, tables_dir))


def test_funnel_stream_counts_orders_that_arrive_after_their_purchase(spark, tables_dir):
    events = pq.read_table(os.path.join(tables_dir, "app_events.parquet"))
    shop = pq.read_table(os.path.join(tables_dir, "shop_orders.parquet"))
    ev_landing, ord_landing, out = new_folder(), new_folder(), new_folder()
    rng = np.random.default_rng(5)
    first = rng.random(events.num_rows) < 0.5
    land(events, ev_landing, "events-1.parquet", first)
    cohorts.cohort_funnel_stream(spark, tables_dir, out_dir=out, events_path=ev_landing, orders_path=ord_landing)
    land(events, ev_landing, "events-2.parquet", ~first)
    got = cohorts.cohort_funnel_stream(spark, tables_dir, out_dir=out, events_path=ev_landing, orders_path=ord_landing)
    before = {r.week: r.purchase_all for r in got.collect()}
    land(shop, ord_landing, "orders-1.parquet", np.ones(shop.num_rows, dtype=bool))
    got = cohorts.cohort_funnel_stream(spark, tables_dir, out_dir=out, events_path=ev_landing, orders_path=ord_landing)
    assert_same(got, funnel.cohort_funnel_mart(spark, tables_dir, days=100_000))
    after = {r.week: r.purchase_all for r in got.collect()}
    assert sum(before.values()) == 0 < sum(after.values())


def test_first_install_stream_replaces_rows_when_an_earlier_install_arrives(spark, tables_dir):
    out = new_folder()
    landings = {"ios": new_folder(), "android": new_folder()}
    for platform, name in cohorts.FEEDS:
        feed = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
        times = feed["install_time"].cast(pa.int64()).to_numpy(zero_copy_only=False)
        later = times >= np.median(times)
        land(feed, landings[platform], "later.parquet", later)
    kw = dict(out_dir=out, ios_path=landings["ios"], android_path=landings["android"])
    cohorts.first_install_stream(spark, tables_dir, **kw)
    for platform, name in cohorts.FEEDS:
        feed = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
        times = feed["install_time"].cast(pa.int64()).to_numpy(zero_copy_only=False)
        land(feed, landings[platform], "earlier.parquet", times < np.median(times))
    got = cohorts.first_install_stream(spark, tables_dir, **kw)
    assert_same(got, acquisition.first_installs(spark, tables_dir))


def test_rfm_stream_counts_repeated_documents_across_batches(spark, tables_dir):
    shop = pq.read_table(os.path.join(tables_dir, "shop_orders.parquet"))
    landing, out = new_folder(), new_folder()
    part = np.random.default_rng(2).integers(0, 3, shop.num_rows)
    land(shop, landing, "orders-0.parquet", part == 0)
    orders.rfm_metrics_stream(spark, tables_dir, out_dir=out, source_path=landing)
    land(shop, landing, "orders-1.parquet", part == 1)
    land(shop, landing, "orders-2.parquet", part == 2)
    got = orders.rfm_metrics_stream(spark, tables_dir, out_dir=out, source_path=landing, max_files_per_trigger=1)
    assert_same(got, rfm.rfm_metrics_as_of(spark, tables_dir, day=dt.date(9999, 12, 31)))


def test_order_lines_stream_resumes_without_duplicates(spark, tables_dir):
    shop = pq.read_table(os.path.join(tables_dir, "shop_orders.parquet"))
    landing, out = new_folder(), new_folder()
    first = np.random.default_rng(4).random(shop.num_rows) < 0.5
    land(shop, landing, "orders-1.parquet", first)
    n1 = orders.order_lines_stream(spark, tables_dir, out_dir=out, source_path=landing).count()
    assert orders.order_lines_stream(spark, tables_dir, out_dir=out, source_path=landing).count() == n1
    land(shop, landing, "orders-2.parquet", ~first)
    got = orders.order_lines_stream(spark, tables_dir, out_dir=out, source_path=landing)
    assert_same(got, sales.order_lines(spark, tables_dir))


def forget_last_commit(out_dir: str) -> None:
    """Makes the stream replay its last batch, as after a stop between writing and committing."""
    commits = os.path.join(out_dir, "_checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_replayed_batches_are_not_counted_twice(spark, tables_dir):
    shop = pq.read_table(os.path.join(tables_dir, "shop_orders.parquet"))
    landing = new_folder()
    part = np.random.default_rng(8).integers(0, 2, shop.num_rows)
    land(shop, landing, "orders-0.parquet", part == 0)
    land(shop, landing, "orders-1.parquet", part == 1)
    rfm_out, lines_out = new_folder(), new_folder()
    for _ in range(2):
        orders.rfm_metrics_stream(spark, tables_dir, out_dir=rfm_out, source_path=landing, max_files_per_trigger=1)
        orders.order_lines_stream(spark, tables_dir, out_dir=lines_out, source_path=landing, max_files_per_trigger=1)
        forget_last_commit(rfm_out)
        forget_last_commit(lines_out)
    got = orders.rfm_metrics_stream(spark, tables_dir, out_dir=rfm_out, source_path=landing)
    assert_same(got, rfm.rfm_metrics_as_of(spark, tables_dir, day=dt.date(9999, 12, 31)))
    got = orders.order_lines_stream(spark, tables_dir, out_dir=lines_out, source_path=landing)
    assert_same(got, sales.order_lines(spark, tables_dir))


def test_replayed_funnel_and_install_batches_leave_the_results_unchanged(spark, tables_dir):
    events = pq.read_table(os.path.join(tables_dir, "app_events.parquet"))
    shop = pq.read_table(os.path.join(tables_dir, "shop_orders.parquet"))
    ev_landing, ord_landing, funnel_out = new_folder(), new_folder(), new_folder()
    half = np.random.default_rng(6).random(events.num_rows) < 0.5
    land(events, ev_landing, "events-1.parquet", half)
    land(events, ev_landing, "events-2.parquet", ~half)
    land(shop, ord_landing, "orders.parquet", np.ones(shop.num_rows, dtype=bool))
    kw = dict(out_dir=funnel_out, events_path=ev_landing, orders_path=ord_landing, max_files_per_trigger=1)
    cohorts.cohort_funnel_stream(spark, tables_dir, **kw)
    forget_last_commit(funnel_out)
    got = cohorts.cohort_funnel_stream(spark, tables_dir, **kw)
    assert_same(got, funnel.cohort_funnel_mart(spark, tables_dir, days=100_000))

    install_out = new_folder()
    landings = {"ios": new_folder(), "android": new_folder()}
    for platform, name in cohorts.FEEDS:
        feed = pq.read_table(os.path.join(tables_dir, f"{name}.parquet"))
        part = np.random.default_rng(7).integers(0, 2, feed.num_rows)
        land(feed, landings[platform], "a.parquet", part == 0)
        land(feed, landings[platform], "b.parquet", part == 1)
    kw = dict(out_dir=install_out, ios_path=landings["ios"], android_path=landings["android"], max_files_per_trigger=1)
    cohorts.first_install_stream(spark, tables_dir, **kw)
    forget_last_commit(install_out)
    got = cohorts.first_install_stream(spark, tables_dir, **kw)
    assert_same(got, acquisition.first_installs(spark, tables_dir))


def test_replayed_session_batch_leaves_the_sessions_unchanged(spark, tables_dir, event_parts):
    table, parts = event_parts
    landing, out = new_folder(), new_folder()
    for name, mask in parts:
        land(table, landing, name, mask)
    sessions.sessionize_events_stream(spark, tables_dir, out_dir=out, source_path=landing, max_files_per_trigger=3)
    forget_last_commit(out)
    got = sessions.sessionize_events_stream(spark, tables_dir, out_dir=out, source_path=landing, max_files_per_trigger=3)
    assert_same(got, push.sessionize_events(spark, tables_dir))

"""The first build of the marts, refreshes after a stop or a pause, and reloaded event days."""

import datetime as dt
import os
import threading

import pytest
from pyspark.sql import functions as F

from martlet.plans import funnel, loading, push, refresh, rfm
from martlet.sources import APP_EVENTS_SCHEMA, TableSet, read_table, write_partitions
from tests.builders import event, micros
from tests.compare import spark_rows

DAYS = {"push_attribution": "local_date", "cohort_funnel": "week", "rfm_report": "execution_date"}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def days_of(spark, root, mart):
    return {r[0] for r in spark.read.parquet(os.path.join(root, mart)).select(DAYS[mart]).distinct().collect()}


def loaded(spark, out):
    """``{event day: (usable rows, rejected rows)}`` of a loaded event table."""
    counts = {}
    for place, folder in enumerate(("table", "quarantine")):
        for r in spark.read.parquet(os.path.join(out, folder)).groupBy("event_date").count().collect():
            counts.setdefault(r.event_date, [0, 0])[place] = r["count"]
    return {day: tuple(n) for day, n in counts.items()}


def load(spark, scratch_dir, name, rows):
    folder = os.path.join(scratch_dir, name)
    spark.createDataFrame(rows, APP_EVENTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/app_events.parquet")
    return loading.load_app_events(spark, folder, os.path.join(scratch_dir, "out")).count()


def test_a_reload_replaces_exactly_the_days_it_brings(spark, scratch_dir):
    out, day = os.path.join(scratch_dir, "out"), lambda n: dt.date(2024, 4, n)
    on = lambda n, **changed: event(micros(2024, 4, n, 10, 0, 0), "view_ad", day=day(n), **changed)
    undated = (None, *on(1)[1:])
    assert load(spark, scratch_dir, "first", [on(1), on(1), on(2), on(2, user=None), on(3), undated]) == 4
    assert loaded(spark, out) == {day(1): (2, 0), day(2): (1, 1), day(3): (1, 0), None: (0, 1)}
    # The second export mends day 2, has no usable row for day 3, and another row without a day.
    second = [on(2), on(2), on(3, user=None), undated]
    for _ in range(2):
        assert load(spark, scratch_dir, "second", second) == 4
        assert loaded(spark, out) == {day(1): (2, 0), day(2): (2, 0), day(3): (0, 1), None: (0, 2)}


def test_the_push_mart_follows_reloaded_days_also_after_a_stop(spark, small, scratch_dir, monkeypatch):
    """The second export lacks half of the events of two days; the first run that loads it stops before it updates the mart."""
    events = read_table(spark, small, "app_events", APP_EVENTS_SCHEMA)
    some = events.where("event_date IN ('2024-05-06', '2024-05-07') AND event_timestamp % 2 = 0")
    for name, rows in (("first", events), ("second", some)):
        rows.write.parquet(f"{scratch_dir}/{name}/app_events.parquet")
    out, mart = f"{scratch_dir}/out", f"{scratch_dir}/mart"
    loading.reload_event_days(spark, f"{scratch_dir}/first", out, mart)
    with monkeypatch.context() as patch:
        patch.setattr(push, "push_attribution_counts", None)
        with pytest.raises(TypeError):
            loading.reload_event_days(spark, f"{scratch_dir}/second", out, mart)
    loading.reload_event_days(spark, f"{scratch_dir}/second", out, mart)
    tables = TableSet(small, {"app_events": (f"{out}/table", APP_EVENTS_SCHEMA)})
    full = push.push_attribution_keyed(spark, tables)
    assert spark_rows(spark.read.parquet(mart).select(*full.columns)) == spark_rows(full)


def test_marts_without_a_marker_get_their_full_history(spark, small, scratch_dir):
    """A stopped write has left one old day in each folder and no marker."""
    old = dt.date(2024, 6, 28)
    for mart, column in DAYS.items():
        job = {"push_attribution": push.push_attribution_mart, "cohort_funnel": funnel.cohort_funnel_mart, "rfm_report": rfm.rfm_history_rows}[mart]
        write_partitions(job(spark, small).limit(1).withColumn(column, F.lit(old)), os.path.join(scratch_dir, mart), column)
    refresh.refresh_marts(spark, small, root=scratch_dir)
    assert len(days_of(spark, scratch_dir, "rfm_report")) == 49
    assert min(days_of(spark, scratch_dir, "push_attribution")) < dt.date(2024, 3, 10)
    assert min(days_of(spark, scratch_dir, "cohort_funnel")) < dt.date(2024, 3, 10)


def test_a_refresh_after_a_pause_fills_the_days_in_between(spark, small, scratch_dir):
    for day in (dt.date(2024, 6, 3), dt.date(2024, 6, 20)):
        refresh.refresh_marts(spark, small, as_of=day, root=scratch_dir)
    snapshots = days_of(spark, scratch_dir, "rfm_report")
    assert {dt.date(2024, 6, n) for n in range(1, 20)} <= snapshots and max(snapshots) == dt.date(2024, 6, 19)
    counts = push.push_attribution_mart(spark, small, as_of=dt.date(2024, 6, 20)).where("local_date > '2024-06-02' AND local_date < '2024-06-19'")
    stored = spark.read.parquet(os.path.join(scratch_dir, "push_attribution")).where("local_date > '2024-06-02' AND local_date < '2024-06-19'")
    assert stored.count() == counts.count() > 0


def test_first_build_resumes_and_leaves_one_copy_for_the_daily_refresh(spark, small, scratch_dir, monkeypatch):
    first_rows, seen = refresh.first_rows, []

    def stopped(session, tables, mart):
        seen.append(mart)
        if mart == "cohort_funnel":
            raise RuntimeError("stopped")
        return first_rows(session, tables, mart)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "first_rows", stopped)
        with pytest.raises(RuntimeError):
            refresh.marts_first_build(spark, small, scratch_dir)
    assert seen == ["push_attribution", "user_attribution", "cohort_funnel"]
    built = {r.mart: r for r in refresh.marts_first_build(spark, small, scratch_dir).collect()}
    assert list(built) == ["push_attribution_mart", "user_attribution_mart", "cohort_funnel_mart", "rfm_history_mart", "sku_sales_mart"]
    assert (built["rfm_history_mart"].first_day, built["rfm_history_mart"].last_day) == (dt.date(2024, 5, 13), dt.date(2024, 6, 30))
    assert built["user_attribution_mart"].first_day is None
    assert built["push_attribution_mart"].n_rows == push.push_attribution_mart(spark, small).count()
    # Orders whose lines are no JSON array are set aside, so the sales mart has only lines of the others.
    aside = spark.read.parquet(os.path.join(scratch_dir, "_loaded", "shop_orders", "quarantine")).select("_id").distinct()
    sold = spark.read.parquet(os.path.join(scratch_dir, "sku_sales"))
    assert sold.join(aside, sold.order_id == aside["_id"]).count() == 0
    before = days_of(spark, scratch_dir, "rfm_report")
    refresh.refresh_marts(spark, small, as_of=dt.date(2024, 7, 2), root=scratch_dir)
    assert days_of(spark, scratch_dir, "rfm_report") == before | {dt.date(2024, 7, 1)}
    assert days_of(spark, scratch_dir, "push_attribution") >= {built["push_attribution_mart"].first_day}


def test_first_build_writes_marts_side_by_side(spark, small, scratch_dir, monkeypatch):
    """The first two writes wait for each other, which only works if both are under way."""
    write, both = refresh.write_first, threading.Barrier(2)

    def met(rows, root, mart):
        if mart in ("push_attribution", "user_attribution"):
            both.wait(timeout=120)
        write(rows, root, mart)

    monkeypatch.setattr(refresh, "write_first", met)
    built = refresh.marts_first_build(spark, small, scratch_dir).collect()
    assert all(refresh.last_refresh(spark, scratch_dir, mart) for mart in refresh.MARTS) and len(built) == 5


def test_first_build_of_empty_tables_reports_empty_marts(spark, small, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    for name in ("app_events", "shop_orders", "app_users", "promo_forms", "install_events_ios", "install_events_android", "products", "categories", "locations"):
        read_table(spark, small, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    built = refresh.marts_first_build(spark, folder, os.path.join(scratch_dir, "out")).collect()
    assert [(r.n_rows, r.first_day, r.last_day) for r in built] == [(0, None, None)] * 5

"""Physical plans keep the properties the jobs rely on at scale.

Scans of the event export carry the day range as pushed filters and read
only the columns a job uses; no job plans a nested-loop or cartesian join.
"""

import re

import pytest

from martlet.plans.catalog import JOBS


@pytest.fixture(autouse=True)
def full_scan_details(spark):
    """Scan descriptions are cut at 100 characters by default; show them whole."""
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(plan: str, table: str) -> list[str]:
    return [s for s in re.findall(r"FileScan parquet [^\n]*", plan) if f"{table}.parquet" in s]


def test_event_range_reaches_the_parquet_reader(spark, tables_dir):
    plan = executed_plan(JOBS["sessionize_events"](spark, tables_dir))
    event_scans = scans(plan, "app_events")
    assert event_scans
    for scan in event_scans:
        assert "GreaterThanOrEqual(event_date,2024-03-01)" in scan
        assert "LessThanOrEqual(event_date,2024-06-15)" in scan
        assert "user_first_touch_timestamp" not in scan.split("ReadSchema")[-1]


def test_session_starts_and_sales_read_their_rows_once(spark, tables_dir):
    starts, sales = (JOBS[name](spark, tables_dir) for name in ("flag_session_starts", "category_weekly_sales"))
    assert starts.count() > 0 and sales.count() > 0
    for df, table, most in ((starts, "app_events", 1), (sales, "shop_orders", 2)):  # the orders once for lines, once for copies
        df.collect()
        final = executed_plan(df).split("== Initial Plan ==")[0]
        assert len(scans(final, table)) == most


def test_funnel_lookback_reaches_the_parquet_reader(spark, tables_dir):
    plan = executed_plan(JOBS["first_week_cohort_events"](spark, tables_dir))
    for scan in scans(plan, "app_events"):
        assert "GreaterThan(event_date,2024-05-17)" in scan


def test_order_lines_read_only_the_columns_they_use(spark, tables_dir):
    plan = executed_plan(JOBS["order_lines"](spark, tables_dir))
    (scan,) = scans(plan, "shop_orders")
    read = scan.split("ReadSchema:")[-1]
    assert "line_items" in read and "total" not in read
    assert "EqualTo(state,delivered)" in scan


@pytest.mark.parametrize(
    "name",
    ["user_attribution_mart", "cohort_funnel_mart", "sku_sales_mart", "rfm_segment_daily_counts", "session_daily_summary"],
)
def test_no_nested_loop_or_cartesian_joins(spark, tables_dir, name):
    plan = executed_plan(JOBS[name](spark, tables_dir))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan

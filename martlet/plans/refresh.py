"""First build and daily refresh of the five reporting marts.

Each mart is written to its own folder below ``root``:

* ``push_attribution``  the last few local days recomputed and replaced
  (partitioned by ``local_date``), so late uploads are picked up;
* ``user_attribution``  recomputed and replaced as a whole;
* ``cohort_funnel``     the weeks that lie wholly inside the funnel's lookback
  replaced (partitioned by ``week``), older weeks kept;
* ``rfm_report``        the snapshots since the last refresh replaced
  (partitioned by ``execution_date``), earlier snapshots kept;
* ``sku_sales``         recomputed and replaced as a whole.

After a mart is written, a marker ``_progress/<as_of>/<mart>`` is created. It is the only proof that the mart is there: a
mart without any marker gets its full history, whatever a stopped write has left in its folder, and a mart whose last marker is
some days old gets the days in between as well. A rerun for the same day skips the marts that have a marker, so a run
that was stopped part-way resumes with the first unfinished mart. Every write replaces what it covers, so running a mart twice leaves one copy.

Without an explicit ``root`` the marts go below the work root in a folder
named after the input folder, so different inputs never share marts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import rfm as R
from martlet.plans import acquisition, funnel, loading, push, rfm, sales
from martlet.sources import (
    APP_EVENTS_SCHEMA,
    SHOP_ORDERS_SCHEMA,
    TableSet,
    file_names,
    output_dir,
    path_exists,
    read_table,
    replace_days,
    touch,
    work_root,
    write_partitions,
)
from martlet.sources.tables import as_date

AS_OF = dt.date(2024, 7, 1)
ALL_DAYS = 36_500
MARTS = ("push_attribution", "user_attribution", "cohort_funnel", "rfm_report", "sku_sales")


def last_refresh(spark: SparkSession, root: str, mart: str) -> dt.date | None:
    """The latest day for which ``mart`` was written completely; None if it never was."""
    days = [d for d in file_names(spark, posixpath.join(root, "_progress")) if not d.startswith(".")]
    done = [d for d in days if path_exists(spark, posixpath.join(root, "_progress", d, mart))]
    return as_date(max(done)) if done else None


def _write_push(spark: SparkSession, tables_dir: str, as_of: dt.date, path: str, last: dt.date | None) -> None:
    since = push.START if last is None else last - dt.timedelta(days=4)
    push.push_attribution_incremental(spark, tables_dir, as_of=as_of, mart_path=path, window_days=max(4, (as_of - since).days))


def _write_users(spark: SparkSession, tables_dir: str, as_of: dt.date, path: str, last: dt.date | None) -> None:
    acquisition.user_attribution_mart(spark, tables_dir).write.mode("overwrite").parquet(path)


def _write_funnel(spark: SparkSession, tables_dir: str, as_of: dt.date, path: str, last: dt.date | None) -> None:
    if last is None:
        rows = funnel.cohort_funnel_mart(spark, tables_dir, as_of=as_of, days=ALL_DAYS)
    else:
        days = funnel.LOOKBACK_DAYS + max(0, (as_of - last).days)
        # The first shard read is the day after as_of - days; local days may begin in the shard before.
        complete = as_of - dt.timedelta(days=days - 2)
        rows = funnel.cohort_funnel_mart(spark, tables_dir, as_of=as_of, days=days).where(F.col("week") >= F.lit(complete))
    write_partitions(rows, path, "week", mode="replace")


def _write_rfm(spark: SparkSession, tables_dir: str, as_of: dt.date, path: str, last: dt.date | None) -> None:
    final = as_of - dt.timedelta(days=1)
    first = min(rfm.START if last is None else last, final)
    if first == final:
        rows = R.rfm_daily_snapshot(read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "app_users"), final, rfm.TZ)
    else:
        rows = rfm.rfm_history_rows(spark, tables_dir, first, as_of)
    replace_days(rows, path, "execution_date", first, final)


def _write_sales(spark: SparkSession, tables_dir: str, as_of: dt.date, path: str, last: dt.date | None) -> None:
    sales.sku_sales_mart(spark, tables_dir).write.mode("overwrite").parquet(path)


WRITERS: dict[str, Callable[[SparkSession, str, dt.date, str, dt.date | None], None]] = {
    "push_attribution": _write_push,
    "user_attribution": _write_users,
    "cohort_funnel": _write_funnel,
    "rfm_report": _write_rfm,
    "sku_sales": _write_sales,
}


def default_root(spark: SparkSession, tables_dir: str) -> str:
    """Marts folder used when none is given: one per input folder, below the work root."""
    digest = hashlib.sha1(str(tables_dir).rstrip("/").encode()).hexdigest()[:12]
    return posixpath.join(work_root(spark), "martlet", "marts", digest)


def refresh_marts(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, root: str | None = None
) -> list[tuple[str, str, bool]]:
    """Writes the marts not yet done for ``as_of``; returns ``(mart, path, written_now)``."""
    as_of = as_date(as_of)
    root = root or default_root(spark, tables_dir)
    done = []
    for mart in MARTS:
        path = posixpath.join(root, mart)
        marker = posixpath.join(root, "_progress", as_of.isoformat(), mart)
        written = not path_exists(spark, marker)
        if written:
            WRITERS[mart](spark, tables_dir, as_of, path, last_refresh(spark, root, mart))
            touch(spark, marker)
        done.append((mart, path, written))
    return done


def daily_marts_refresh(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, root: str | None = None
) -> DataFrame:
    """Refreshes the five marts for ``as_of`` and reports each mart's table.

    Columns: ``mart, as_of, path, written_now, rows`` where ``rows`` is the
    row count of the mart's table after the refresh.
    """
    as_of = as_date(as_of)
    report = []
    for mart, path, written in refresh_marts(spark, tables_dir, as_of, root):
        count = spark.read.parquet(path).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        report.append(
            count.select(
                F.lit(mart).alias("mart"),
                F.lit(as_of).alias("as_of"),
                F.lit(path).alias("path"),
                F.lit(written).alias("written_now"),
                "rows",
            )
        )
    out = report[0]
    for part in report[1:]:
        out = out.unionByName(part)
    return out


# The first build writes each mart with the period of its own report: (name in the summary, as-of day, day column).
FIRST_BUILD = {
    "push_attribution": ("push_attribution_mart", push.AS_OF, "local_date"),
    "user_attribution": ("user_attribution_mart", AS_OF, None),
    "cohort_funnel": ("cohort_funnel_mart", funnel.AS_OF, "week"),
    "rfm_report": ("rfm_history_mart", rfm.END, "execution_date"),
    "sku_sales": ("sku_sales_mart", AS_OF, "date"),
}


def first_rows(spark: SparkSession, tables: TableSet, mart: str) -> DataFrame:
    """All rows of a mart's report with its default period."""
    jobs = {
        "push_attribution": push.push_attribution_mart,
        "user_attribution": acquisition.user_attribution_mart,
        "cohort_funnel": funnel.cohort_funnel_mart,
        "rfm_report": rfm.rfm_history_rows,
        "sku_sales": sales.sku_sales_mart,
    }
    return jobs[mart](spark, tables)


def load_raw_tables(spark: SparkSession, tables_dir: str, root: str) -> TableSet:
    """Loads events and orders below ``root``, once; returns the tables with the loaded ones in place of the raw ones."""
    folder = lambda name: posixpath.join(root, "_loaded", name)
    for name, load in (("app_events", loading.load_app_events), ("shop_orders", loading.load_shop_orders)):
        marker = posixpath.join(root, "_loaded", f"_{name}_done")
        if not path_exists(spark, marker):
            load(spark, tables_dir, folder(name))
            touch(spark, marker)
    schemas = {"app_events": APP_EVENTS_SCHEMA, "shop_orders": SHOP_ORDERS_SCHEMA}
    return TableSet(tables_dir, {name: (posixpath.join(folder(name), "table"), schema) for name, schema in schemas.items()})


def write_first(rows: DataFrame, root: str, mart: str) -> None:
    """Makes ``rows`` the whole content of a mart and marks it as complete."""
    spark, path, (_, as_of, day) = rows.sparkSession, posixpath.join(root, mart), FIRST_BUILD[mart]
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(day) if day in ("local_date", "week", "execution_date") else writer).parquet(path)
    if mart == "push_attribution":  # later runs for older days must not replace what this one has read in full
        touch(spark, posixpath.join(path, "_runs", f"{push.START}_{as_of}"))
    touch(spark, posixpath.join(root, "_progress", as_of.isoformat(), mart))


def marts_first_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Builds the five marts from raw tables for the first time, below ``root`` (by default a new folder).

    Events and orders are loaded first, with unusable rows set aside and a reason; the marts read only rows that passed. Each
    mart replaces whatever its folder holds and gets its marker once it is complete. The marts do not depend on each other, so they are
    written side by side: tasks of the next ones take the cores that the last tasks of a stage leave idle. A run that was stopped goes on with
    the steps without a marker, so it ends with one copy of each mart; ``refresh_marts`` with the same ``root`` continues from there.

    Columns: ``mart, n_rows, first_day, last_day``, one row a mart; the days are NULL for a mart without days or without rows.
    """
    root = output_dir(spark, "marts", root)
    tables = load_raw_tables(spark, tables_dir, root)
    with ThreadPoolExecutor(len(FIRST_BUILD)) as pool:
        writes = [
            pool.submit(inheritable_thread_target(write_first), first_rows(spark, tables, mart), root, mart)
            for mart in FIRST_BUILD
            if last_refresh(spark, root, mart) is None
        ]
    for write in writes:
        write.result()
    report = [
        stored_days(spark, posixpath.join(root, mart), day).select(F.lit(name).alias("mart"), "n_rows", "first_day", "last_day")
        for mart, (name, _, day) in FIRST_BUILD.items()
    ]
    return reduce(DataFrame.unionByName, report)


def stored_days(spark: SparkSession, path: str, day: str | None) -> DataFrame:
    """Rows, first and last ``day`` of a written table; a partitioned table without rows has no files to read."""
    if all(name.startswith(("_", ".")) for name in file_names(spark, path)):
        return spark.createDataFrame([(0, None, None)], "n_rows BIGINT, first_day DATE, last_day DATE")
    value = F.col(day) if day else F.lit(None).cast("date")
    return spark.read.parquet(path).agg(F.count("*").alias("n_rows"), F.min(value).alias("first_day"), F.max(value).alias("last_day"))

"""Loading the raw event export and the replicated order documents."""

from __future__ import annotations

import datetime as dt
import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martlet.functions import instant_from_micros, local_date
from martlet.operators import push as P
from martlet.plans import push
from martlet.sources import (
    APP_EVENTS_SCHEMA,
    SHOP_ORDERS_SCHEMA,
    file_names,
    materialize,
    output_dir,
    read_table,
    read_written,
    replace_parts,
    touch,
)
from martlet.sources.loaders import (
    REQUIRED_EVENT_FIELDS,
    invalid_json_array_reason,
    load_days_with_quarantine,
    load_with_quarantine,
    missing_fields_reason,
)
from martlet.sources.tables import APP_EVENT_COLUMNS

SHOP_ORDER_COLUMNS = (
    "_id", "order_num", "user_id", "location_id", "state", "created_at", "total", "promo", "line_items",
)


def load_app_events(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "replace"
) -> DataFrame:
    """Loads the event export into a table partitioned by export day.

    Rows missing ``event_date``, ``event_timestamp``, ``event_name`` or
    ``user_pseudo_id`` go to ``<out_dir>/quarantine`` with the missing
    fields named. All other rows are written unchanged, repeats kept, to
    ``<out_dir>/table`` under their own ``event_date`` (late uploads keep
    their export day). A later load into the same ``out_dir`` replaces the days
    that it brings, in both places, and keeps the others; rejected rows
    without a day are replaced only by a load from the same folder. Returns the loaded table.
    """
    raw = read_table(spark, tables_dir, "app_events", APP_EVENTS_SCHEMA)
    root = output_dir(spark, "app_events_load", out_dir)
    table = posixpath.join(root, "table")
    load_days_with_quarantine(
        raw,
        missing_fields_reason(REQUIRED_EVENT_FIELDS),
        table,
        posixpath.join(root, "quarantine"),
        day="event_date",
        load=hashlib.sha1(str(tables_dir).rstrip("/").encode()).hexdigest()[:12],
        mode=mode,
    )
    return spark.read.schema(APP_EVENTS_SCHEMA).parquet(table).select(*APP_EVENT_COLUMNS)


def load_shop_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, mode: str = "replace"
) -> DataFrame:
    """Loads the order documents, setting aside rows whose line list is not a JSON array.

    NULL and ``[]`` line lists are kept; repeated and stale copies of a
    document are kept as replicated. Returns the loaded table.
    """
    raw = read_table(spark, tables_dir, "shop_orders", SHOP_ORDERS_SCHEMA)
    root = output_dir(spark, "shop_orders_load", out_dir)
    table = posixpath.join(root, "table")
    load_with_quarantine(
        raw,
        invalid_json_array_reason("line_items"),
        table,
        posixpath.join(root, "quarantine"),
        mode=mode,
    )
    return spark.read.schema(SHOP_ORDERS_SCHEMA).parquet(table).select(*SHOP_ORDER_COLUMNS)


def _local_days(events: DataFrame, tz: str) -> set[str]:
    """Local days on which the events of a table happened (at most one row a day reaches the driver)."""
    day = local_date(instant_from_micros("event_timestamp"), tz)
    return {str(r[0]) for r in events.where("event_timestamp IS NOT NULL").select(day).distinct().collect()}


def reload_event_days(spark: SparkSession, export_dir: str, loaded_dir: str, mart_path: str) -> DataFrame:
    """Loads an export of event days into ``loaded_dir`` and brings the push mart at ``mart_path`` up to date.

    The days that the export brings are replaced in the event table and in its quarantine. The mart (one row per key, partitioned by
    ``local_date``) is recomputed for the local days on which their old or new events happened: its counts for a day depend on the events of
    that day alone. Those days are noted below ``mart_path`` before anything is replaced, so a run after a stop recomputes them too.

    Returns ``event_date, n_rows, n_quarantined`` for each day in the event table or in quarantine.
    """
    table, notes = posixpath.join(loaded_dir, "table"), posixpath.join(mart_path, "_reloads")
    export = read_table(spark, export_dir, "app_events", APP_EVENTS_SCHEMA)
    days = [r[0] for r in export.select("event_date").distinct().collect() if r[0] is not None]
    fields = StructType.fromDDL(APP_EVENTS_SCHEMA)
    old = read_written(spark, table, fields).where(F.col("event_date").isin(days))
    changed = _local_days(export, push.TZ) | _local_days(old, push.TZ)
    note = posixpath.join(notes, uuid.uuid4().hex)
    for day in sorted(changed):
        touch(spark, posixpath.join(note, day))
    load_app_events(spark, export_dir, loaded_dir)

    earlier = {name: file_names(spark, posixpath.join(notes, name)) for name in file_names(spark, notes)}
    unfinished = {name: found for name, found in earlier.items() if "_done" not in found}
    changed = {day for found in unfinished.values() for day in found if not day.startswith((".", "_"))}
    events = spark.read.schema(APP_EVENTS_SCHEMA).parquet(table)
    happened = local_date(instant_from_micros("event_timestamp"), push.TZ)
    again = events.where(happened.isin([dt.date.fromisoformat(d) for d in changed]))
    counts = push.push_attribution_counts(again, push.START, push.AS_OF)
    replace_parts(materialize(P.merge_keyed(counts)), mart_path, "local_date", changed.__contains__)
    for name in unfinished:
        touch(spark, posixpath.join(notes, name, "_done"))

    sides = [(events, "n_rows"), (read_written(spark, posixpath.join(loaded_dir, "quarantine"), fields), "n_quarantined")]
    counted = [rows.select("event_date", *[F.lit(int(c == column)).alias(c) for _, c in sides]) for rows, column in sides]
    both = counted[0].unionByName(counted[1]).groupBy("event_date")
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for _, c in sides])

"""Table readers and the date-range scans of the event export.

Tables live in one folder as ``<name>.parquet`` (a file or a folder of
parquet parts, possibly partitioned). Scans are declarative: filters on
``event_date`` reach the parquet reader as pushed filters or partition
filters, so only the shards inside the range are read.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared schema of the app event export (nested parameters included).
APP_EVENTS_SCHEMA = (
    "event_date DATE, event_timestamp BIGINT, event_name STRING, user_pseudo_id STRING, "
    "user_first_touch_timestamp BIGINT, platform STRING, "
    "app_info STRUCT<id: STRING, version: STRING>, "
    "event_params ARRAY<STRUCT<key: STRING, value: STRUCT<string_value: STRING, "
    "int_value: BIGINT, double_value: DOUBLE>>>"
)

# Declared schema of the replicated order documents.
SHOP_ORDERS_SCHEMA = (
    "_id STRING, order_num BIGINT, user_id STRING, location_id STRING, state STRING, "
    "created_at TIMESTAMP, total DECIMAL(18,2), promo STRING, line_items STRING"
)

APP_EVENT_COLUMNS = [
    "event_date",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_first_touch_timestamp",
    "platform",
    "app_info",
    "event_params",
]


@dataclass(frozen=True)
class TableSet:
    """A folder of tables in which some tables come from elsewhere.

    Jobs take it in place of a folder. ``moved`` maps a table's name to ``(path, declared schema)``, for example of its loaded
    form, so the jobs read the rows that passed the loader instead of the raw ones.
    """

    folder: str
    moved: dict[str, tuple[str, str]] = field(default_factory=dict)


def table_path(tables_dir: str | TableSet, name: str) -> str:
    if isinstance(tables_dir, TableSet):
        if name in tables_dir.moved:
            return tables_dir.moved[name][0]
        tables_dir = tables_dir.folder
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str | TableSet, name: str, schema: str | None = None) -> DataFrame:
    """Reads table ``name`` from ``tables_dir``, optionally with a declared schema."""
    if isinstance(tables_dir, TableSet) and name in tables_dir.moved:
        schema = schema or tables_dir.moved[name][1]
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def scan_event_range(events: DataFrame, start: dt.date | str, as_of: dt.date | str) -> DataFrame:
    """Event rows whose export day lies in ``[start, as_of - 1 day]``, both ends inclusive.

    Rows are chosen by ``event_date`` only, so late uploads follow their shard.
    """
    last = as_date(as_of) - dt.timedelta(days=1)
    return events.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(last)))


def scan_event_lookback(events: DataFrame, as_of: dt.date | str, days: int = 45) -> DataFrame:
    """Event rows whose export day is strictly after ``as_of - days``, with no upper bound.

    Shards dated on or after ``as_of`` (late uploads) are included.
    """
    first_excluded = as_date(as_of) - dt.timedelta(days=days)
    return events.where(F.col("event_date") > F.lit(first_excluded))

"""Loading raw exports into clean tables, with unusable rows set aside.

A loader reads its input with the declared schema, so a file with a missing
or retyped column fails fast instead of silently producing NULLs. Each row
gets a rejection reason (NULL for usable rows). Usable rows are written,
unchanged, to the table folder; rejected rows go to a quarantine folder with
their reason so they can be inspected and replayed.

The two writes are separate jobs over the same declared scan. The quarantine
filter on NULL required fields is pushed to the parquet reader, which skips
row groups whose statistics show no NULLs, so that second pass reads little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.functions.json import parse_json_or_null
from martlet.sources.sinks import file_names, replace_parts, write_partitions

REASON = "quarantine_reason"
PART = "part"

# Columns without which an app event row cannot be used.
REQUIRED_EVENT_FIELDS = ("event_date", "event_timestamp", "event_name", "user_pseudo_id")


def missing_fields_reason(fields: Sequence[str]) -> Column:
    """``missing:<a>,<b>`` naming the NULL fields among ``fields``, or NULL if none is NULL."""
    names = F.concat_ws(",", *[F.when(F.col(f).isNull(), F.lit(f)) for f in fields])
    return F.when(names != "", F.concat(F.lit("missing:"), names))


def invalid_json_array_reason(column: str) -> Column:
    """``invalid_json_array`` when ``column`` holds text that is not a valid JSON array.

    NULL text is not rejected; JSON values other than arrays (objects,
    scalars, ``null``) and unparsable text are.
    """
    parsed = parse_json_or_null(column)
    is_array = F.coalesce(F.schema_of_variant(parsed).startswith("ARRAY"), F.lit(False))
    return F.when(F.col(column).isNotNull() & ~is_array, F.lit("invalid_json_array"))


def split_by_reason(rows: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    """``(usable rows, rejected rows with a quarantine_reason column)``."""
    columns = rows.columns
    tagged = rows.withColumn(REASON, reason)
    return tagged.where(F.col(REASON).isNull()).select(*columns), tagged.where(F.col(REASON).isNotNull())


def load_with_quarantine(rows: DataFrame, reason: Column, table_path: str, quarantine_path: str, mode: str = "replace") -> None:
    """Writes usable rows to the folder ``table_path`` and rejected rows to ``quarantine_path``.

    ``mode`` ``replace`` makes the rows the content of both folders; ``append`` adds them.
    """
    good, bad = split_by_reason(rows, reason)
    for part, path in ((good, table_path), (bad, quarantine_path)):
        part.write.mode("overwrite" if mode == "replace" else "append").parquet(path)


def load_days_with_quarantine(
    rows: DataFrame, reason: Column, table_path: str, quarantine_path: str, day: str, load: str, mode: str = "replace"
) -> None:
    """Loads the days that ``rows`` bring into a table partitioned by ``day`` and into its quarantine.

    In ``replace`` mode both places hold afterwards, for each day that is brought, exactly what these rows say: a mended day loses its old
    rejected rows, and a day without a usable row left loses its old usable ones. Other days stay. Rejected rows without a day
    belong to their ``load``: the same load replaces them, other loads keep them. ``append`` adds the rows to both.

    The quarantine is partitioned by ``part``, the day or ``load-<load>``, and keeps the column ``day``.
    """
    good, bad = split_by_reason(rows, reason)
    undated = f"load-{load}"
    bad = bad.withColumn(PART, F.coalesce(F.col(day).cast("string"), F.lit(undated)))
    if mode == "append":
        write_partitions(good, table_path, day, mode=mode)
        write_partitions(bad, quarantine_path, PART, mode=mode)
        return
    brought = set()
    if any(file_names(rows.sparkSession, path) for path in (table_path, quarantine_path)):  # else there is nothing to replace
        brought = {str(r[0]) for r in rows.select(day).distinct().collect() if r[0] is not None}  # one row a day
    replace_parts(good, table_path, day, brought.__contains__)
    replace_parts(bad, quarantine_path, PART, (brought | {undated}).__contains__)

"""Reading the input tables, loading raw exports and writing partitioned tables."""

from martlet.sources.tables import (
    APP_EVENTS_SCHEMA,
    SHOP_ORDERS_SCHEMA,
    TableSet,
    read_table,
    scan_event_lookback,
    scan_event_range,
)
from martlet.sources.sinks import (
    file_names,
    materialize,
    output_dir,
    path_exists,
    read_written,
    replace_days,
    replace_parts,
    touch,
    work_root,
    write_partitions,
)

__all__ = [
    "APP_EVENTS_SCHEMA",
    "SHOP_ORDERS_SCHEMA",
    "TableSet",
    "read_table",
    "scan_event_lookback",
    "scan_event_range",
    "file_names",
    "materialize",
    "output_dir",
    "path_exists",
    "read_written",
    "replace_days",
    "replace_parts",
    "touch",
    "work_root",
    "write_partitions",
]

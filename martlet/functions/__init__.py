"""Column expressions shared by the operators."""

from martlet.functions.calendar import (
    instant_from_micros,
    local_date,
    local_datetime,
    utc_date,
    wall_clock_as_utc,
    week_start,
)
from martlet.functions.params import event_param
from martlet.functions.json import json_scalar_text, parse_json_or_null

__all__ = [
    "instant_from_micros",
    "local_date",
    "local_datetime",
    "utc_date",
    "wall_clock_as_utc",
    "week_start",
    "event_param",
    "json_scalar_text",
    "parse_json_or_null",
]

"""Lookup of key/value event parameters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_param(key: str, params: str = "event_params") -> Column:
    """Text value of the first parameter whose key equals ``key`` exactly.

    NULL when no element has the key or when that first element has no text
    value; later elements with the same key are ignored and integer or double
    values are never converted.
    """
    first = F.get(F.filter(F.col(params), lambda p: p["key"] == F.lit(key)), 0)
    return first["value"]["string_value"]

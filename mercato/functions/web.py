"""Nested web-analytics helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_param(params, key: str, field: str = "int_value") -> Column:
    """Value of the first element of an ARRAY<STRUCT<key, value>> whose key matches."""
    params = F.col(params) if isinstance(params, str) else params
    hit = F.filter(params, lambda p: p["key"] == F.lit(key))
    return F.get(hit, 0)["value"][field]

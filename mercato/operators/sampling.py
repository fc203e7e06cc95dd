"""Repeatable sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, fraction: float, salt: str = "") -> DataFrame:
    """Rows whose key hashes into the first ``fraction`` of 10,000 buckets: the same
    keys are kept on every run and on every partitioning, unlike ``sample``."""
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit(salt)), F.lit(10_000))
    return df.where(bucket < F.lit(int(round(fraction * 10_000))))

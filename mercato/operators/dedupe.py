"""Latest-row-per-key deduplication.

Uses ``row_number() == 1`` over a key window; Catalyst plans it with a
``WindowGroupLimit`` before the shuffle, so a key with many copies is cut to
one row per map task before it reaches its reducer. For that, each task sorts
the whole of its input split. Feeds whose keys seldom repeat gain nothing from
it; for them, rows are sorted only after the shuffle, in partitions of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ord(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c).desc()


def dedupe_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence, few_copies: bool = False) -> DataFrame:
    """Keep one row per ``keys``: the first in ``order_by`` (strings mean descending).
    ``few_copies`` says that most keys have one row only."""
    w = Window.partitionBy(*keys).orderBy(*[_ord(c) for c in order_by])
    if few_copies:  # the first row is the one without a row before it
        return df.withColumn("_before", F.lag(F.lit(True)).over(w)).where(F.col("_before").isNull()).drop("_before")
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


LATEST_LOAD = ("_loaded_at", "_file_name", "_file_row_number")

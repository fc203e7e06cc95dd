"""Exact global ranks without a single-task window.

An unpartitioned ``Window.orderBy`` pulls every row into one task. Here rows are
ranged over partitions by value and tie-breakers, numbered inside each partition, and
shifted by the number of rows in the partitions before. Rows that share a value may
so lie in several partitions, however many they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.sources.tables import materialize

ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in its lower 33 bits


def in_order(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Rows ranged and sorted by ``order``, with ``_part`` and their 0-based ``_row`` in it.

    The result is checkpointed: ranges come from a sample, so a second run could
    deal the rows out differently. Sampling reads ``df`` once more, so store a costly one first.
    """
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return materialize(ranged.withColumns({"_part": F.spark_partition_id(), "_row": row}))


def global_position(
    df: DataFrame, value: Column, tie_breakers: Sequence[Column] = (), method: str = "row_number", n_buckets: int | None = None
) -> DataFrame:
    """Add ``_pos`` (1-based global row_number or rank by ``value`` ascending, then
    ``tie_breakers``) and ``_n`` (total rows).

    With ``method="rank"`` only ``value`` decides the rank, and tie-breakers merely let
    equal values spread over partitions. ``n_buckets`` is the number of partitions,
    by default the session's. Equal rows are numbered in any order.
    """
    rows = in_order(df.withColumn("_v", value), [F.col("_v"), *tie_breakers], n_buckets)
    parts = rows.groupBy("_part").agg(
        F.count("*").alias("_cnt"), F.min_by(F.struct("_v"), "_row").alias("_first"), F.max_by(F.struct("_v"), "_row").alias("_last")
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = parts.withColumns({"_off": F.coalesce(F.sum("_cnt").over(before), F.lit(0)), "_n": F.sum("_cnt").over(Window.partitionBy())})
    if method == "row_number":
        ranked = rows.join(F.broadcast(parts.select("_part", "_off", "_n")), "_part")
        return ranked.withColumn("_pos", F.col("_off") + F.col("_row") + 1).drop("_v", "_part", "_row", "_off")
    # A value at a partition's start may begin in an earlier one, as that one's last value.
    inside = rows.withColumn("_local", F.rank().over(Window.partitionBy("_part").orderBy("_v")))
    last = inside.groupBy("_part").agg(F.max("_local").alias("_local"))
    begins = parts.join(last, "_part").groupBy(F.col("_last").alias("_value")).agg(F.min(F.col("_off") + F.col("_local")).alias("_begin"))
    parts = parts.join(begins, parts["_first"].eqNullSafe(begins["_value"]), "left").select("_part", "_off", "_n", "_first", "_begin")
    ranked = inside.join(F.broadcast(parts), "_part")
    position = F.col("_off") + F.col("_local")
    at_start = F.struct("_v").eqNullSafe(F.col("_first"))
    ranked = ranked.withColumn("_pos", F.when(at_start, F.least(position, "_begin")).otherwise(position))
    return ranked.drop("_v", "_part", "_row", "_local", "_off", "_first", "_begin")


def ntile_from_position(pos: Column, n: Column, k: int) -> Column:
    """ntile(k) from a 1-based position: the first (n mod k) tiles hold one extra row."""
    q = F.floor(n / k)
    rem = n - q * k
    big = q + 1
    in_big = pos <= big * rem
    return F.when(in_big, F.floor((pos - 1) / big) + 1).otherwise(
        rem + F.floor((pos - big * rem - 1) / F.greatest(q, F.lit(1))) + 1
    ).cast("int")


def percent_rank_from_rank(rank: Column, n: Column) -> Column:
    return F.when(n <= 1, F.lit(0.0)).otherwise((rank - 1) / (n - 1)).cast("double")

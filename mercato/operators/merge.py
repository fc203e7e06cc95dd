"""Set-based table changes computed as DataFrames (Parquet has no MERGE).

The caller writes the result to a fresh location (or overwrites touched
partitions), never over the path being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None
) -> DataFrame:
    """Matched keys take ``update_cols`` from ``source`` (every column when None);
    unmatched source rows are inserted; other target rows stay. ``source`` must
    hold one row per key."""
    keys = list(keys)
    cols = target.columns
    if update_cols is None:
        kept = target.join(source.select(*keys), keys, "left_anti")
        return kept.unionByName(source.select(*cols))
    upd = set(update_cols)
    s = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in update_cols], F.lit(True).alias("_hit"))
    t = target.join(s, keys, "left")
    merged = t.select(
        *[
            (F.when(F.col("_hit"), F.col(f"_src_{c}")).otherwise(F.col(c)) if c in upd else F.col(c)).alias(c)
            for c in cols
        ]
    )
    inserted = source.join(target.select(*keys), keys, "left_anti").select(*cols)
    return merged.unionByName(inserted)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose key is not in target are appended."""
    new = source.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new.select(*target.columns))


def delete_where(df: DataFrame, cond) -> DataFrame:
    """Delete rows where ``cond`` is true; rows where it is NULL are kept."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, cond, values: dict) -> DataFrame:
    """Set-based update: columns in ``values`` take the new value where ``cond`` is true."""
    hit = F.coalesce(cond, F.lit(False))
    out = df
    for c, v in values.items():
        v = v if hasattr(v, "alias") else F.lit(v)
        out = out.withColumn(c, F.when(hit, v).otherwise(F.col(c)))
    return out

"""Join patterns of a star schema.

* ``as_of_join``: equi-join plus ``valid_from <= ts < valid_to`` (point in time).
* ``lookback_join``: equi-join plus ``ts - window <= other_ts < ts``.
* ``lookup_or_default``: left join whose miss maps to an unknown member.

A NULL join key never matches, but in a shuffled join every NULL key hashes to
the same reducer (anonymous shoppers are a large share of store baskets). The
key is therefore salted: a NULL becomes one of many values that no dimension
key can equal (they start with a control character), spread by a hash of the
row, so NULL-key rows flow through the join evenly and still miss. The plan
stays a single linear join. Strategy is left to Catalyst/AQE: small dimensions
become broadcast hash joins once their runtime size is known; large ones stay
sort-merge with skew splitting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SALT_PREFIX = "\u0001null-"
SALT_BUCKETS = 4096


def salted_key(key: Column, *spread: Column) -> Column:
    """``key``, or for NULL a non-matching value spread over ``SALT_BUCKETS``."""
    salt = F.pmod(F.xxhash64(*spread), F.lit(SALT_BUCKETS)) if spread else F.lit(0)
    return F.coalesce(key, F.concat(F.lit(NULL_SALT_PREFIX), salt.cast("string")))


def _fill(out: DataFrame, take: dict[str, str], defaults: dict) -> DataFrame:
    for dst in take.values():
        if dst in defaults:
            out = out.withColumn(dst, F.coalesce(F.col(dst), F.lit(defaults[dst])))
    return out


def as_of_join(
    left: DataFrame,
    dim: DataFrame,
    left_key: str,
    dim_key: str,
    ts: str,
    take: dict[str, str],
    defaults: dict | None = None,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    copies: int = 1,
) -> DataFrame:
    """Left as-of lookup: attach ``take`` (dim column -> output name) from the version
    of ``dim`` valid at ``left[ts]``; ``defaults`` fills misses. With ``copies`` of the
    dimension, rows of one frequent key are spread over that many tasks by ``ts``."""
    d = dim.select(
        F.col(dim_key).alias("_dk"),
        F.col(valid_from).alias("_vf"),
        F.col(valid_to).alias("_vt"),
        *[F.col(src).alias(dst) for src, dst in take.items()],
    )
    lf = left.withColumn("_lk", salted_key(F.col(left_key), F.col(ts)))
    cond = (lf["_lk"] == d["_dk"]) & (d["_vf"] <= lf[ts]) & (lf[ts] < d["_vt"])
    if copies > 1:
        d = d.crossJoin(F.broadcast(left.sparkSession.range(copies).select(F.col("id").alias("_copy"))))
        cond &= F.pmod(F.xxhash64(lf[ts]), F.lit(copies)) == d["_copy"]
    out = lf.join(d, cond, "left").drop("_dk", "_vf", "_vt", "_lk", "_copy")
    return _fill(out, take, defaults or {})


def lookup_or_default(
    left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, take: dict[str, str], defaults: dict | None = None,
    spread: Sequence[str] = (), small: bool = False,
) -> DataFrame:
    """Left equi-join to a unique-key dimension; misses get ``defaults``. A ``small``
    dimension, whose size does not follow the number of rows, goes to every worker."""
    d = dim.select(F.col(dim_key).alias("_dk"), *[F.col(src).alias(dst) for src, dst in take.items()])
    if small:
        return _fill(left.join(F.broadcast(d), left[left_key] == d["_dk"], "left").drop("_dk"), take, defaults or {})
    lf = left.withColumn("_lk", salted_key(F.col(left_key), *[F.col(c) for c in spread]))
    out = lf.join(d, lf["_lk"] == d["_dk"], "left").drop("_dk", "_lk")
    return _fill(out, take, defaults or {})


def member_join(fact: DataFrame, dim: DataFrame, key: str, spread: str, unknown: str = "-1", copies: int = 64) -> DataFrame:
    """Inner join on a surrogate key. Rows of the ``unknown`` member, often a large share of
    a fact, are spread over ``copies`` of that one member by the column ``spread``."""
    of_unknown = F.col(key) == unknown
    members = dim.withColumn("_copy", F.explode(F.when(of_unknown, F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0)))))
    copy = F.when(of_unknown, F.pmod(F.xxhash64(spread), F.lit(copies)).cast("int")).otherwise(0)
    return fact.withColumn("_copy", copy).join(members, [key, "_copy"]).drop("_copy")


def lookback_join(
    left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, days: int, right_cols: Sequence[str]
) -> DataFrame:
    """Left interval join: right rows of the same key with
    ``left_ts - days <= right_ts < left_ts``; unmatched left rows stay with NULLs
    (``right_ts`` comes back as ``_rts``)."""
    r = right.select(F.col(key).alias("_rk"), F.col(right_ts).alias("_rts"), *right_cols)
    lf = left.withColumn("_lk", salted_key(F.col(key), F.col(left_ts)))
    cond = (
        (lf["_lk"] == r["_rk"])
        & (r["_rts"] >= lf[left_ts] - F.expr(f"INTERVAL {int(days)} DAYS"))
        & (r["_rts"] < lf[left_ts])
    )
    return lf.join(r, cond, "left").drop("_rk", "_lk")


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate such as the
    latest sale date) to every row. The one-row side is broadcast, so the scalar is
    computed in the same job as ``df`` without a second pass over its input."""
    return df.crossJoin(F.broadcast(one_row.limit(1)))

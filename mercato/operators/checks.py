"""Generic data-quality checks. Each returns its failing rows: empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, cols: Sequence[str], files_col: str | None = None) -> DataFrame:
    """Keys held by more than one row (rows with a NULL key part are ignored)."""
    rows = df
    for c in cols:
        rows = rows.where(F.col(c).isNotNull())
    aggs = [F.count(F.lit(1)).alias("copies")]
    if files_col:
        aggs.append(F.sort_array(F.collect_set(files_col)).alias("files"))
    return rows.groupBy(*cols).agg(*aggs).where(F.col("copies") > 1)


def check_not_null(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    return df.where(F.col(col).isNull()).select(F.lit(f"not_null:{col}").alias("test"), *keys)


def check_accepted(df: DataFrame, col: str, values: Sequence, keys: Sequence[str]) -> DataFrame:
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).select(F.lit(f"accepted:{col}").alias("test"), *keys)


def check_expression(df: DataFrame, name: str, failing: Column, keys: Sequence[str]) -> DataFrame:
    """Rows where ``failing`` is true (NULL breaks no rule)."""
    return df.where(F.coalesce(failing, F.lit(False))).select(F.lit(name).alias("test"), *keys)


def check_relationship(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str) -> DataFrame:
    """Child key values with no parent row, with their row counts."""
    p = parent.select(F.col(parent_col).alias("_pk")).distinct()
    orphans = child.where(F.col(child_col).isNotNull()).join(p, F.col(child_col) == F.col("_pk"), "left_anti")
    return orphans.groupBy(F.col(child_col).alias("value")).agg(F.count(F.lit(1)).alias("orphan_rows"))


def check_one_current(dim: DataFrame, key: str) -> DataFrame:
    return (
        dim.groupBy(F.col(key).alias("natural_key"))
        .agg(F.count_if(F.col("is_current")).alias("current_rows"))
        .where(F.col("current_rows") != 1)
    )


def overlapping_versions(dim: DataFrame, key: str) -> DataFrame:
    """Pairs of versions of a key whose half-open validity intervals overlap.

    A key's versions overlap exactly when, in start order, some version starts
    before the latest end seen so far. That test is one window pass per key; only
    the keys that fail it are self-joined to list their overlapping pairs, so a
    well-formed dimension never pairs any versions.
    """
    from pyspark.sql import Window

    v = dim.select(key, "valid_from", "valid_to")
    w = Window.partitionBy(key).orderBy("valid_from", "valid_to").rowsBetween(Window.unboundedPreceding, -1)
    flagged = v.withColumn("_reach", F.max("valid_to").over(w))
    bad_keys = flagged.where(F.col("_reach") > F.col("valid_from")).select(key).distinct()
    suspects = v.join(bad_keys, key, "left_semi")
    a, b = suspects.alias("a"), suspects.alias("b")
    return a.join(
        b,
        (F.col(f"a.{key}") == F.col(f"b.{key}"))
        & (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.col("b.valid_from") < F.col("a.valid_to")),
    ).select(
        F.col(f"a.{key}").alias(key),
        F.col("a.valid_from").alias("a_valid_from"),
        F.col("a.valid_to").alias("a_valid_to"),
        F.col("b.valid_from").alias("b_valid_from"),
        F.col("b.valid_to").alias("b_valid_to"),
    )


def check_contract(df: DataFrame, contract: Sequence[tuple[str, str]], not_null: Sequence[str]) -> DataFrame:
    """Missing, extra and mistyped columns, and NULL counts of required columns."""
    spark = df.sparkSession
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected = dict(contract)
    rows = []
    for name, t in expected.items():
        if name not in actual:
            rows.append(("missing_column", name, t))
        elif actual[name] != t:
            rows.append(("type_mismatch", name, actual[name]))
    for name in actual:
        if name not in expected:
            rows.append(("extra_column", name, actual[name]))
    schema_rows = spark.createDataFrame(rows, "kind string, column_name string, detail string")
    present = [c for c in not_null if c in actual]
    if not present:
        return schema_rows
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    nulls = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in present]))
    ).where("n > 0").select(F.lit("null_value").alias("kind"), "column_name", F.col("n").cast("string").alias("detail"))
    return schema_rows.unionByName(nulls)

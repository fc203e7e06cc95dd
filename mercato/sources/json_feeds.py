"""Semi-structured (NDJSON) feeds and schema discovery.

Each landed line is kept as text in ``v``; it is parsed into a VARIANT so new
keys never break a load. Lines that are not exactly one JSON object (or that
repeat a key) go to a quarantine with their raw text and lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINEAGE = ["_file_name", "_file_row_number", "_loaded_at"]
_VIEW_IDS = itertools.count()

_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


_LINE_END = '"end of the landed line"'


def parsed_lines(raw: DataFrame) -> DataFrame:
    """Landed lines as ``_p`` VARIANT, raw_text, lineage and ``_good``: whether a line is one JSON object.

    The parser ignores text after a complete value. Each line is therefore read as the
    first of two items of an array; only a line that is one value by itself leaves
    exactly the other item after it."""
    both = F.try_parse_json(F.concat(F.lit("["), F.col("v"), F.lit(f",{_LINE_END}]")))
    alone = F.try_variant_get(both, "$[1]", "string") == _LINE_END.strip('"')
    return raw.select(
        F.when(alone, F.try_variant_get(both, "$[0]", "variant")).alias("_p"),
        F.col("v").alias("raw_text"),
        *LINEAGE,
    ).withColumn("_good", F.coalesce(F.schema_of_variant(F.col("_p")).startswith("OBJECT"), F.lit(False)))


def parse_json_feed(raw: DataFrame) -> DataFrame:
    """Good lines as ``v VARIANT`` with lineage."""
    return parsed_lines(raw).where("_good").select(F.col("_p").alias("v"), *LINEAGE)


def json_quarantine(raw: DataFrame) -> DataFrame:
    """Bad lines with their raw text and lineage."""
    return parsed_lines(raw).where(~F.col("_good")).select("raw_text", *LINEAGE)


def jstr(path: str) -> Column:
    """String field of ``v`` (numbers and booleans rendered as text); missing is NULL."""
    return F.try_variant_get(F.col("v"), f"$.{path}", "string")


def jget(path: str, type_name: str) -> Column:
    return F.try_variant_get(F.col("v"), f"$.{path}", type_name)


def parse_ntz(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as TIMESTAMP_NTZ; NULL when not a real time."""
    t = F.trim(text)
    return F.when(t.rlike(_TS), t.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_DATE), t.try_cast("date"))


def _value_type(value: Column) -> Column:
    s = F.schema_of_variant(value)
    return (
        F.when(s == "STRING", "string")
        .when(s.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
        .when(s.startswith("DECIMAL") | s.isin("DOUBLE", "FLOAT"), "decimal")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .when(s == "VOID", "null")
        .otherwise(F.lower(s))
    )


def discover_paths(parsed: DataFrame, max_depth: int = 4) -> DataFrame:
    """Every distinct (path, value type) at depth 1..max_depth with the number of lines holding it.

    Keys join with '.', array elements appear as '[]'. Each level is one
    ``variant_explode_outer`` (a generator, no shuffle); only the final
    aggregate shuffles.
    """
    lines = parsed.select(F.struct(*LINEAGE).alias("_line"), F.col("v").alias("_val"), F.lit(None).cast("string").alias("_path"))
    found = []
    level = lines
    for _ in range(max_depth):
        nested = level.where(
            F.schema_of_variant("_val").startswith("OBJECT") | F.schema_of_variant("_val").startswith("ARRAY")
        )
        level = _explode_level(nested)
        found.append(level)
    out = found[0]
    for f in found[1:]:
        out = out.unionByName(f)
    return (
        out.select("_line", F.col("_path").alias("path"), _value_type(F.col("_val")).alias("value_type"))
        .distinct()
        .groupBy("path", "value_type")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def _explode_level(level: DataFrame) -> DataFrame:
    spark = level.sparkSession
    name = f"_mercato_level_{next(_VIEW_IDS)}"
    level.createOrReplaceTempView(name)
    return spark.sql(
        f"""
        SELECT l._line,
               CASE WHEN e.key IS NULL THEN concat_ws('.', l._path, '[]')
                    ELSE concat_ws('.', l._path, e.key) END AS _path,
               e.value AS _val
        FROM {name} l, LATERAL variant_explode(l._val) AS e
        """
    )


def infer_columns(df: DataFrame, exclude=("_file_name", "_file_row_number", "_loaded_at")) -> DataFrame:
    """Column, Spark type, nullability and the number of files holding a non-NULL value.

    Aggregates once per file first (map-side), then over the per-file flags.
    """
    cols = [f for f in df.schema.fields if f.name not in exclude]
    per_file = df.groupBy("_file_name").agg(
        *[F.max(F.col(f.name).isNotNull().cast("int")).alias(f"p_{i}") for i, f in enumerate(cols)],
        *[F.max(F.col(f.name).isNull().cast("int")).alias(f"n_{i}") for i, f in enumerate(cols)],
    )
    totals = per_file.agg(
        *[F.sum(f"p_{i}").alias(f"p_{i}") for i in range(len(cols))],
        *[F.max(f"n_{i}").alias(f"n_{i}") for i in range(len(cols))],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                (F.coalesce(F.col(f"n_{i}"), F.lit(0)) > 0).alias("nullable"),
                F.coalesce(F.col(f"p_{i}"), F.lit(0)).cast("bigint").alias("file_count"),
            )
            for i, f in enumerate(cols)
        ]
    )
    return totals.select(F.inline(rows))

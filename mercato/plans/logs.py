"""Analytics over the warehouse access and query log: PII access audit, write
audit, slow queries, hourly load, credit usage, storage, and layout depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.joins import attach_scalars

PII_COLUMNS = ("email", "phone", "first_name", "last_name", "birth_date")

_OBJ = "array<struct<objectName:string,objectDomain:string,columns:array<struct<columnName:string>>>>"
_POL = "array<struct<policyName:string,policyKind:string,objectName:string,columnName:string>>"


def _json_array(col: str, schema: str) -> F.Column:
    return F.coalesce(F.from_json(F.col(col), schema), F.array().cast(schema))


def pii_access_audit(log: DataFrame) -> DataFrame:
    acc = log.select(
        "query_id", "user_name", "role_name", "query_start_time",
        F.explode(_json_array("base_objects_accessed", _OBJ)).alias("o"),
        _json_array("policies_referenced", _POL).alias("pols"),
    ).select(
        "query_id", "user_name", "role_name", "query_start_time", "pols",
        F.lower(F.col("o.objectName")).alias("object_name"),
        F.explode(F.coalesce(F.col("o.columns"), F.array().cast("array<struct<columnName:string>>"))).alias("c"),
    ).select(
        "query_id", "user_name", "role_name", "query_start_time", "pols", "object_name",
        F.lower(F.col("c.columnName")).alias("column_name"),
    ).where(F.col("column_name").isin(*PII_COLUMNS))
    applied = F.exists(
        "pols",
        lambda p: (F.lower(p["objectName"]) == F.col("object_name")) & (F.lower(p["columnName"]) == F.col("column_name")),
    )
    return acc.groupBy("query_id", "object_name", "column_name").agg(
        F.first("user_name").alias("user_name"),
        F.first("role_name").alias("role_name"),
        F.first("query_start_time").alias("query_start_time"),
        F.max(F.coalesce(applied, F.lit(False))).alias("policy_applied"),
    )


def write_audit(log: DataFrame) -> DataFrame:
    mods = log.select(
        "query_id", "user_name", "role_name", "query_start_time",
        F.explode(_json_array("objects_modified", "array<struct<objectName:string,objectDomain:string>>")).alias("o"),
    ).select("query_id", "user_name", "role_name", "query_start_time", F.lower(F.col("o.objectName")).alias("object_name"))
    return mods.groupBy("object_name", "user_name", "role_name").agg(
        F.count_distinct("query_id").alias("writes"), F.max("query_start_time").alias("last_write")
    )


def _pruning(log) -> F.Column:
    return F.when(
        F.col("partitions_scanned").isNull() | F.col("partitions_total").isNull() | (F.col("partitions_total") == 0), None
    ).otherwise(F.col("partitions_scanned") / F.col("partitions_total"))


def query_hotspots(log: DataFrame, k: int = 20) -> DataFrame:
    return log.orderBy(F.col("execution_ms").desc_nulls_last(), "query_id").limit(k).select(
        "query_id", "user_name", "warehouse_name", "execution_ms", "queued_ms", "bytes_scanned",
        (F.col("bytes_spilled") > 0).alias("spilled"), _pruning(log).cast("double").alias("pruning_ratio"),
    )


def hourly_load(log: DataFrame) -> DataFrame:
    poor = (F.col("partitions_total") >= 100) & (F.col("partitions_scanned") > 0.8 * F.col("partitions_total"))
    return log.groupBy(F.date_trunc("hour", "query_start_time").alias("load_hour"), "warehouse_name").agg(
        F.count(F.lit(1)).alias("queries"),
        F.avg("queued_ms").cast("double").alias("avg_queued_ms"),
        F.count_if(F.col("bytes_spilled") > 0).alias("spilling"),
        F.count_if(F.coalesce(poor, F.lit(False))).alias("poor_pruning"),
    )


def usage_rollup(log: DataFrame, since="2025-01-01 00:00:00") -> DataFrame:
    rows = log.where(F.col("query_start_time") >= F.lit(since).cast("timestamp"))
    return rows.groupBy(F.to_date("query_start_time").alias("usage_date"), "warehouse_name", "role_name").agg(
        F.sum("credits_used").cast("double").alias("credits"), F.count(F.lit(1)).alias("queries")
    )


def largest_tables(storage: DataFrame, k: int = 20) -> DataFrame:
    """Live tables with the most active plus retained bytes; dropped tables never appear."""
    sizes = {"active_gb": "active_bytes", "time_travel_gb": "time_travel_bytes", "failsafe_gb": "failsafe_bytes"}
    held = {c: F.coalesce(F.col(c), F.lit(0)) for c in sizes.values()}
    top = storage.where(~F.col("deleted")).withColumns(held).orderBy(F.expr(" + ".join(held)).desc(), "table_id").limit(k)
    billion = F.lit(1_000_000_000).cast("decimal(10,0)")
    return top.select(
        "table_id",
        F.concat_ws(".", "table_catalog", "table_schema", "table_name").alias("full_name"),
        *[F.round(F.col(c).cast("decimal(19,0)") / billion, 2).cast("decimal(18,2)").alias(gb) for gb, c in sizes.items()],
        _yes_no("is_transient").alias("is_transient"),
    )


def _yes_no(col: str) -> F.Column:
    return F.when(F.col(col) == "YES", True).when(F.col(col) == "NO", False)


def recent_logins(logins: DataFrame, now: str, days: int = 7) -> DataFrame:
    """Attempts to log in during the ``days`` before ``now``, failed ones included."""
    end = F.lit(now).cast("timestamp")
    rows = logins.where((F.col("event_timestamp") > end - F.make_dt_interval(F.lit(days))) & (F.col("event_timestamp") <= end))
    return rows.select(
        "event_id", "event_timestamp", F.lower("user_name").alias("user_name"), "first_authentication_factor",
        "second_authentication_factor", "client_ip", "reported_client_type", _yes_no("is_success").alias("succeeded"),
    )


def table_lineage(log: DataFrame) -> DataFrame:
    """Table-level lineage from the access history: a query that reads X and
    modifies Y makes Y a direct dependent of X. One row per (upstream, downstream)
    with the number of such queries and the latest one."""
    q = log.select(
        "query_id", "query_start_time",
        F.transform(_json_array("base_objects_accessed", _OBJ), lambda o: F.lower(o["objectName"])).alias("reads"),
        F.transform(
            _json_array("objects_modified", "array<struct<objectName:string,objectDomain:string>>"), lambda o: F.lower(o["objectName"])
        ).alias("writes"),
    ).where((F.size("reads") > 0) & (F.size("writes") > 0))
    # pairs are formed inside one query's own short object lists
    edges = q.select("query_id", "query_start_time", F.explode(F.array_distinct("reads")).alias("upstream"), "writes").select(
        "query_id", "query_start_time", "upstream", F.explode(F.array_distinct("writes")).alias("downstream")
    ).where(F.col("upstream") != F.col("downstream"))
    return edges.groupBy("upstream", "downstream").agg(
        F.count_distinct("query_id").alias("queries"), F.max("query_start_time").alias("last_seen")
    )


def dependents(log: DataFrame, table: str) -> DataFrame:
    """Direct dependents of one table."""
    return table_lineage(log).where(F.col("upstream") == table.lower())


def _ordinal(c: F.Column, data_type) -> F.Column:
    name = data_type.typeName()
    if name == "date":
        return F.unix_date(c).cast("double")
    if name.startswith("timestamp"):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    return c.cast("double")


def _count_before(points: DataFrame, queries: DataFrame, strict: bool) -> DataFrame:
    """For each query (file_path, _q), the number of points ``_p`` below it
    (``< _q`` when strict, else ``<= _q``), from distributed global positions:
    position among points and queries together minus position among queries."""
    from mercato.operators.ranking import global_position

    # at equal values a query sorts first when points must be strictly below it
    q_kind, p_kind = (0, 1) if strict else (1, 0)
    union = points.select(F.lit(None).cast("string").alias("file_path"), F.col("_p").alias("_x"), F.lit(p_kind).alias("_k")).unionByName(
        queries.select("file_path", F.col("_q").alias("_x"), F.lit(q_kind).alias("_k"))
    )
    both = global_position(union, F.col("_x"), [F.col("_k"), F.col("file_path")]).where(F.col("_k") == q_kind)
    among = global_position(queries.withColumnRenamed("_q", "_x"), F.col("_x"), [F.col("file_path")]).select(
        "file_path", F.col("_pos").alias("_qpos")
    )
    return both.join(among, "file_path").select("file_path", (F.col("_pos") - F.col("_qpos")).alias("_before"))


def layout_overlap(table: DataFrame, col: str = "sale_date") -> DataFrame:
    """Clustering depth of a written table: for each data file, how many files'
    [min, max] ranges of ``col`` overlap its own (itself included), summarised as
    file count, mean and max depth.

    depth(f) = files - #(files ending before f starts) - #(files starting after f
    ends); both counts come from distributed ranks over the per-file bounds, so no
    file is compared with every other file.
    """
    dtype = table.schema[col].dataType
    files = table.select(F.col("_metadata.file_path").alias("file_path"), _ordinal(F.col(col), dtype).alias("_v")).where(
        F.col("_v").isNotNull()
    ).groupBy("file_path").agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    n = files.agg(F.count(F.lit(1)).alias("_files"))
    ends_before = _count_before(files.select(F.col("hi").alias("_p")), files.select("file_path", F.col("lo").alias("_q")), True)
    starts_upto = _count_before(files.select(F.col("lo").alias("_p")), files.select("file_path", F.col("hi").alias("_q")), False)
    depth = (
        ends_before.withColumnRenamed("_before", "_eb")
        .join(starts_upto.withColumnRenamed("_before", "_su"), "file_path")
        .transform(lambda d: attach_scalars(d, n))
        .select("file_path", (F.col("_su") - F.col("_eb")).alias("overlapping_files"))
    )
    return depth.agg(
        F.count(F.lit(1)).alias("files"),
        F.avg("overlapping_files").cast("double").alias("mean_depth"),
        F.max("overlapping_files").alias("max_depth"),
    )


def layout_summary(fact: DataFrame, layout: str) -> DataFrame:
    """Rows, net amount, files and mean overlap of a written sales fact. A file without
    any sale date overlaps only itself."""
    totals = fact.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("net_amount").cast("decimal(18,2)").alias("net_amount"),
        F.count_distinct("_metadata.file_path").alias("files"),
    )
    dated = layout_overlap(fact).select(F.col("files").alias("dated"), "mean_depth")
    overlap = (F.coalesce(F.col("dated") * F.col("mean_depth"), F.lit(0.0)) + F.col("files") - F.col("dated")) / F.col("files")
    return attach_scalars(totals, dated).select(
        F.lit(layout).alias("layout"), "row_count", "net_amount", "files", overlap.alias("mean_overlap")
    )


# Independent SQL (DuckDB dialect) for the log jobs; tests compare the jobs with it.
QUERY_HOTSPOTS_SQL = """
SELECT query_id, user_name, warehouse_name, execution_ms, queued_ms, bytes_scanned,
       bytes_spilled > 0 AS spilled,
       CASE WHEN partitions_scanned IS NULL OR partitions_total IS NULL OR partitions_total = 0 THEN NULL
            ELSE partitions_scanned::DOUBLE / partitions_total END AS pruning_ratio
FROM access_log
ORDER BY execution_ms DESC NULLS LAST, query_id
LIMIT 20
"""

USAGE_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', query_start_time) AS DATE) AS usage_date, warehouse_name, role_name,
       sum(credits_used)::DOUBLE AS credits, count(*) AS queries
FROM access_log
WHERE query_start_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY ALL
"""

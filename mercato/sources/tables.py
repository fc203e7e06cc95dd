"""Access to landed tables and to a writable work area.

Landed tables are Parquet datasets named ``<name>.parquet`` under a base
folder. Written tables go under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from mercato.functions.keys import shuffled_with_packed_keys

NO_DATE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows without a partition value


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    When the setting is absent on a local session (tests, notebooks) a fresh
    folder is created and registered; a cluster session must name one.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running write jobs")
    d = tempfile.mkdtemp(prefix="mercato-")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, run-unique folder under the shared folder for one job's tables."""
    return f"{shared_dir(spark)}/mercato/{label}-{uuid.uuid4().hex[:12]}"


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``; none if it does not exist."""
    if not table_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()]


def write_parquet(df: DataFrame, path: str, partition_by=(), mode: str = "overwrite") -> None:
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    spark = df.sparkSession
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df.write.mode("overwrite").partitionBy(partition_col).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)


def gathered(df: DataFrame, partition_col: str) -> DataFrame:
    """Rows of one ``partition_col`` value together for a partitioned write; adaptive
    execution splits a large value over several tasks and merges small ones."""
    return shuffled_with_packed_keys(df, lambda rows: rows.hint("rebalance", partition_col))


def write_clustered(df: DataFrame, path: str, partition_col: str, cluster_cols=(), mode: str = "overwrite") -> None:
    """Write partitioned by ``partition_col`` with rows sorted by ``cluster_cols`` inside
    each file, so range filters skip whole folders and Parquet row groups."""
    out = gathered(df, partition_col)
    if cluster_cols:
        out = out.sortWithinPartitions(partition_col, *cluster_cols)
    out.write.mode(mode).option("compression", "snappy").partitionBy(partition_col).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: cuts lineage, so later passes
    (quantile sampling, ranking, iterative pruning) read the stored rows instead of
    recomputing the upstream pipeline, and survive executor loss."""
    spark = df.sparkSession
    d = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return df.checkpoint(eager=True)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder and return the written table, so that a job which
    reads the rows more than once does not compute them again."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def evolve_schema(old: DataFrame, new: DataFrame) -> DataFrame:
    """Union of two versions of a feed by column name: columns added later are NULL
    in older rows; renames and type changes are not inferred."""
    return old.unionByName(new, allowMissingColumns=True)


def read_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when the folder is missing or holds no data yet."""
    from pyspark.errors import AnalysisException

    if not table_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def list_landed_files(spark: SparkSession, path: str, pattern: str | None = None, modified_after=None) -> DataFrame:
    """Files under a landing folder (recursively) with size and modification time,
    optionally kept by a regular expression on the full path and by age. Uses the
    binaryFile source without selecting ``content``, so no file body is read."""
    from pyspark.sql import functions as F

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        .select("path", "length", "modificationTime")
    )
    if pattern is not None:
        files = files.where(F.col("path").rlike(pattern))
    if modified_after is not None:
        files = files.where(F.col("modificationTime") > F.lit(modified_after).cast("timestamp"))
    return files

"""Reading landed files with their lineage: file, row number in it, and load time.

Files lie anywhere below a landing folder; their names are their paths below it.
A row's number counts from 1 over the whole file, however many tasks read it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.sources.tables import list_landed_files, materialize


def name_below(landing: str, path: Column | None = None) -> Column:
    """A file's path below the landing folder, by default that of the file a row comes from."""
    folder = "/" + landing.partition("://")[2].partition("/")[2] if "://" in landing else landing.removeprefix("file:")
    if path is None:
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    folder = folder.rstrip("/") + "/"
    return F.substring(path, F.instr(path, F.lit(folder)) + len(folder), F.length(path))


def new_files(spark: SparkSession, landing: str, ledger: DataFrame | None) -> list[str]:
    """Paths of the landed files whose names the ledger lacks, from a listing alone."""
    files = list_landed_files(spark, landing).select("path", name_below(landing, F.col("path")).alias("_file_name"))
    if ledger is not None:
        files = files.join(ledger.where("status != 'ABORTED'"), "_file_name", "left_anti")
    return sorted(r["path"] for r in files.select("path").collect())  # one for each file that has just landed


def with_lineage(rows: DataFrame, landing: str, loaded_at: dt.datetime) -> DataFrame:
    """Add _file_name, _file_row_number and _loaded_at to rows as a text or CSV source reads them.

    Each task numbers its own split of a file. The splits before it then add the number of
    their rows. Rows are stored in between, since a second scan may split files elsewhere.
    """
    own = F.monotonically_increasing_id()
    read = rows.select("*", name_below(landing).alias("_file_name"), F.col("_metadata.file_block_start").alias("_split"), own.alias("_id"))
    read = materialize(read)
    splits = read.groupBy("_file_name", "_split").agg(F.min("_id").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    number = F.col("_id") - F.col("_first") + F.col("_before") + 1
    return read.join(splits, ["_file_name", "_split"]).select(
        *rows.columns, "_file_name", number.alias("_file_row_number"), F.lit(loaded_at).cast("timestamp").alias("_loaded_at")
    )


def date_of_path(file_name: str = "_file_name") -> Column:
    """The date in a path's ``dt=`` part, or null."""
    return F.regexp_extract(file_name, r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")


def read_csv_feed(spark: SparkSession, paths: Sequence[str], columns: Sequence[str], landing: str, loaded_at: dt.datetime) -> DataFrame:
    """Text columns of CSV files by position, with lineage; the header line is skipped.

    Header names and further columns are ignored. Quoted values may hold commas, quotes (doubled)
    and line breaks, so one task reads a file from its start to its end.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema).options(header=True, multiLine=True, escape='"', recursiveFileLookup=True)
    return with_lineage(reader.csv(list(paths)), landing, loaded_at)


def read_ndjson_feed(spark: SparkSession, paths: Sequence[str], landing: str, loaded_at: dt.datetime) -> DataFrame:
    """Each line as text ``v``, empty ones included, with lineage."""
    lines = spark.read.option("recursiveFileLookup", True).text(list(paths)).withColumnRenamed("value", "v")
    return with_lineage(lines, landing, loaded_at)


def read_parquet_feed(spark: SparkSession, paths: Sequence[str], landing: str, loaded_at: dt.datetime) -> DataFrame:
    """All columns that any of the files has, by lower-case name, with lineage.

    A file's columns may stand in any order and case; one that it lacks is null.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    fields: dict[str, T.StructField] = {}
    for field in reader.option("mergeSchema", True).parquet(*paths).schema:
        fields.setdefault(field.name.lower(), T.StructField(field.name.lower(), field.dataType))
    rows = reader.schema(T.StructType(list(fields.values()))).parquet(*paths)
    return rows.select(
        "*", name_below(landing).alias("_file_name"), (F.col("_metadata.row_index") + 1).alias("_file_row_number"),
        F.lit(loaded_at).cast("timestamp").alias("_loaded_at"),
    )

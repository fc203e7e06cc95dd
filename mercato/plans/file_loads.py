"""Loads of landed CSV, JSON-lines and Parquet files into raw tables.

Each load takes the files that its ledger does not know yet. Rows go to a folder of the
run, named after the run's files, and the ledger is written last: a run that broke
off is repeated under the same name and replaces its own rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.incremental import load_pos_files, loaded_pos_rows
from mercato.sources.files import date_of_path, new_files, read_csv_feed, read_ndjson_feed, read_parquet_feed
from mercato.sources.json_feeds import LINEAGE, json_quarantine, parse_json_feed
from mercato.sources.landing import POS_COLUMNS
from mercato.sources.tables import read_if_any, write_parquet

# Landing folders whose feeds go by another name.
FEED_OF_FOLDER = {"crm_customers": "customer_changes", "ads": "ad_stats"}


def run_name(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(paths).encode()).hexdigest()[:16]


def load_csv(spark: SparkSession, landing: str, table_path: str, ledger_path: str, mode: str = "skip_file") -> int:
    """Load new till files from CSV; returns how many files were new. Modes as in ``landing.file_outcomes``."""
    paths = new_files(spark, landing, read_if_any(spark, ledger_path))
    if paths:
        rows = read_csv_feed(spark, paths, [c for c, _ in POS_COLUMNS], landing, dt.datetime.now())
        load_pos_files(rows.withColumn("dt", date_of_path()), table_path, ledger_path, mode)
    return len(paths)


def csv_rows(spark: SparkSession, table_path: str, ledger_path: str) -> DataFrame:
    return loaded_pos_rows(spark, table_path, ledger_path).select(*(c for c, _ in POS_COLUMNS), "dt", *LINEAGE)


def write_ledger(rows: DataFrame, failed, ledger_path: str, run: str) -> None:
    counted = rows.groupBy("_file_name").agg(
        F.count("*").alias("rows_parsed"), F.count_if(failed).alias("rows_failed"), F.max("_loaded_at").alias("last_load_time")
    )
    status = F.when(F.col("rows_failed") == 0, "LOADED").otherwise("PARTIALLY_LOADED")
    write_parquet(counted.withColumn("status", status), f"{ledger_path}/run={run}")


def load_ndjson(spark: SparkSession, landing: str, table_path: str, quarantine_path: str, ledger_path: str) -> int:
    """Load new JSON-lines files of all feeds below ``landing``; returns how many were new.

    Lines that are one JSON object go to the table as VARIANT, all others to the
    quarantine as text. The first folder of a file's path tells its feed.
    """
    paths = new_files(spark, landing, read_if_any(spark, ledger_path))
    if not paths:
        return 0
    run, folder = run_name(paths), F.substring_index("_file_name", "/", 1)
    feed = reduce(lambda other, named: F.when(folder == named[0], named[1]).otherwise(other), FEED_OF_FOLDER.items(), folder).alias("feed")
    lines = read_ndjson_feed(spark, paths, landing, dt.datetime.now())
    write_parquet(parse_json_feed(lines).select(feed, "v", *LINEAGE), f"{table_path}/run={run}")
    write_parquet(json_quarantine(lines).select(feed, "raw_text", *LINEAGE), f"{quarantine_path}/run={run}")
    bad = spark.read.parquet(f"{quarantine_path}/run={run}").select("_file_name", "_loaded_at", F.lit(True).alias("bad"))
    good = spark.read.parquet(f"{table_path}/run={run}").select("_file_name", "_loaded_at", F.lit(False).alias("bad"))
    write_ledger(good.unionByName(bad), F.col("bad"), ledger_path, run)
    return len(paths)


def load_parquet(spark: SparkSession, landing: str, table_path: str, ledger_path: str) -> int:
    """Load new Parquet files by column name; returns how many were new.

    A column that the table lacks is added to it and is null in older rows.
    """
    paths = new_files(spark, landing, read_if_any(spark, ledger_path))
    if paths:
        run = run_name(paths)
        write_parquet(read_parquet_feed(spark, paths, landing, dt.datetime.now()), f"{table_path}/run={run}")
        write_ledger(spark.read.parquet(f"{table_path}/run={run}"), F.lit(False), ledger_path, run)
    return len(paths)


def loaded_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """All runs' rows, with every column that any run has."""
    return spark.read.option("mergeSchema", True).parquet(table_path).drop("run")

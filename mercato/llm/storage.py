"""Intermediate tables in the cluster's shared folder, and the size of batches sent to Python."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.tables import shared_dir


def work_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/mercato/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    Later steps read the table again instead of recomputing it, also after an
    executor is lost.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def limit_batches(spark: SparkSession, rows: int = 1000, size: str = "2m") -> None:
    """Send at most ``rows`` texts or ``size`` bytes at once to Python in this session, so
    that batches of long texts fit beside an executor's heap. A smaller number of rows and
    any size but Spark's own default stay."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    spark.conf.set(setting, str(min(now, rows) if now > 0 else rows))
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting) in (f"{1 << 26}b", "-1"):
        spark.conf.set(setting, size)

"""Removal of lines that earlier documents already hold.

The hashes of all lines seen so far are kept in sorted runs. A new batch of
documents is anti-joined with the runs and adds the hashes that are new to it as
a run of its own. Once enough runs of a level have gathered, they are merged into
one run of the next level, so the number of runs stays logarithmic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.storage import stored, work_path

BLANK = b" \t\n\v\f\r"
HASH = ["high", "low"]


def line_hashes(text: str | None, min_chars: int) -> np.ndarray:
    """128-bit hash of each line's key as two integers, and whether the key counts.

    A line's key is the line without blanks at its ends, with A to Z in lower case.
    """
    keys = [line.strip(BLANK) for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]
    found = np.zeros((len(keys), 3), np.int64)
    found[:, :2] = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), np.int64).reshape(-1, 2)
    found[:, 2] = [len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars) for k in keys]
    return found


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row for each document and distinct line of at least ``min_chars`` characters."""
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(c, T.LongType()) for c in HASH)])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_hashes(t, min_chars) for t in batch.column(1).to_pylist()]
            found = [np.unique(f[f[:, 2] == 1, :2], axis=0) for f in found]
            hashes = np.concatenate([np.zeros((0, 2), np.int64), *found])
            row = np.repeat(np.arange(len(found)), [len(f) for f in found])
            columns = [batch.column(0).take(pa.array(row)), pa.array(hashes[:, 0]), pa.array(hashes[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=["id", *HASH])

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(keys, schema)


class LineRuns:
    """Levelled runs of the line hashes of all batches so far."""

    def __init__(self, spark: SparkSession, fanout: int = 4):
        self.spark, self.fanout = spark, fanout
        self.levels: list[list[DataFrame]] = []

    def seen(self) -> DataFrame:
        found = self.spark.createDataFrame([], "high long, low long")
        for run in (run for level in self.levels for run in level):
            found = found.unionByName(run)
        return found

    def write_run(self, hashes: DataFrame) -> DataFrame:
        return stored(hashes.repartitionByRange(*HASH).sortWithinPartitions(*HASH), "line-run")

    def add(self, batch: DataFrame) -> DataFrame:
        """Take in a batch's ``line_keys`` and return those whose lines must go.

        A line stays in the smallest id of the first batch that holds it.
        """
        owners = batch.groupBy(*HASH).agg(F.min("id").alias("owner"), F.count("*").alias("n"))
        owners = owners.join(self.seen().withColumn("old", F.lit(True)), HASH, "left")
        owners = stored(owners, "line-owners")
        contested = owners.where("old or n > 1")
        repeated = batch.join(contested, HASH).where("old or not (id <=> owner)").select("id", *HASH)
        repeated = stored(repeated, "repeated-lines")
        self.insert(self.write_run(owners.where("old is null").select(*HASH)), 0)
        return repeated

    def insert(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self.insert(self.write_run(merged), level + 1)


def without_lines(text: str | None, dropped: np.ndarray | None) -> tuple[str | None, int, int]:
    """The text without the lines of these hashes, its lines before, and those dropped."""
    if text is None or dropped is None or not len(dropped):
        return text, (text or "").count("\n") + 1, 0
    lines = text.split("\n")
    hashes = line_hashes(text, 0)
    gone = np.isin(hashes[:, 1], dropped)
    return "\n".join(line for line, out in zip(lines, gone.tolist()) if not out), len(lines), int(gone.sum())


def kept_text(text: str, dropped: str) -> Column:
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, hashes in batches:
            rows = [without_lines(t, h) for t, h in zip(texts, hashes)]
            yield pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    return kept(text, dropped)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, batches: int = 4
) -> DataFrame:
    """Drop every line whose key another document with a smaller id holds.

    Adds the column ``lines``: a struct of the kept text, n_lines (before dropping)
    and n_dropped. The documents go through the runs in ``batches`` ranges of
    ascending id. Keys under ``min_chars`` characters always stay, as do repeats
    within a document. A null text stays null and counts as one empty line. Rows
    that share an id are one document; null ids come after all others.
    """
    spark = docs.sparkSession
    keys = line_keys(docs, id_col, text_col, min_chars)
    shares = [i / batches for i in range(1, batches)]
    bounds = docs.select(F.percentile_approx(id_col, shares, 1000)).first()[0] or []
    number = sum([F.when(F.col("id") > b, 1).otherwise(0) for b in bounds], F.lit(0))
    path = work_path(spark, "line-keys")
    keys.withColumn("batch", F.when(F.col("id").isNull(), batches).otherwise(number)).write.partitionBy("batch").parquet(path)
    runs = LineRuns(spark)
    stored_keys = spark.read.schema(T.StructType([*keys.schema, T.StructField("batch", T.IntegerType())])).parquet(path)
    repeated = None
    for i in range(batches + 1):
        batch = stored_keys.where(F.col("batch") == i).drop("batch")
        if i < batches or not batch.isEmpty():
            found = runs.add(batch)
            repeated = found if repeated is None else repeated.unionByName(found)
    # Within one document the lower half of the hash tells its lines apart.
    by_doc = repeated.groupBy(F.col("id").alias("_repeated_in")).agg(F.collect_list("low").alias("_repeated"))
    joined = docs.join(by_doc, F.col(id_col).eqNullSafe(F.col("_repeated_in")), "left")
    return joined.withColumn("lines", kept_text(text_col, "_repeated")).drop("_repeated_in", "_repeated")

"""Turns the raw ``documents`` table into token ids for training.

Each stage takes the session, the documents kept so far and the folder of the landed
tables. ``run`` writes every stage's result to the shared folder before the next one
reads it, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import byte_bpe, decontaminate, language, line_dedup, simhash
from mercato.llm.queries import vocabulary_file
from mercato.llm.storage import limit_batches, stored
from mercato.sources.tables import read_table


def packed(docs: DataFrame) -> DataFrame:
    """Columns doc_id, text and a struct of all others, so that no name clashes with an operator's own."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("doc"))


def unpacked(rows: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The packed rows with their former columns, some of them changed."""
    own = {c: F.col("doc").getField(c) for c in columns if c != "text"} | {"text": F.col("text")} | changed
    return rows.select(*(own[c].alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with its main language; those without any letter go.

    If no document has a label to learn languages from, all with a letter stay as they are.
    """
    limit_batches(spark)
    model = language.fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.withColumn("lang", language.language("text", model)["language"]).where(F.col("lang") != language.UNDETERMINED)


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds, and documents left without text."""
    limit_batches(spark)
    text = F.col("lines.text")
    kept = line_dedup.drop_repeated_lines(packed(docs)).where((F.col("lines.n_dropped") == 0) | (F.trim(text) != ""))
    return unpacked(kept, docs.columns, text=text, n_chars=F.length(text).cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    limit_batches(spark)
    # Ids may be missing or repeated, so every row is stored with a number of its own.
    rows = stored(packed(docs).withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(rows.select("row", "text"), id_col="row", shingle_words=4, max_bits=4)
    members = groups.select("row", "component_id").join(rows.select("row", "doc_id"), "row")
    first = F.coalesce(F.min_by("row", "doc_id"), F.min("row")).alias("first")
    shared = members.groupBy("component_id").agg(first, F.count("*").alias("n")).where("n > 1")
    others = members.join(shared, "component_id").where("row != first").select("row")
    return unpacked(rows.join(others, "row", "left_anti"), docs.columns)


def no_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words or more in a row of a benchmark item."""
    rows = packed(docs).withColumn("digest", F.md5("text"))  # equal texts hold the same passages, and ids may be missing
    found = decontaminate.find_benchmark_passages(rows, read_table(spark, sf_dir, "benchmark"), id_col="digest", keep=["text", "doc"])
    return unpacked(found.where("n_hit = 0"), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    limit_batches(spark)
    definition = byte_bpe.read_definition(spark, vocabulary_file("byte_bpe_50k.json", None))
    encoded = docs.select("doc_id", "lang", "source", byte_bpe.encode("text", definition).alias("ids"))
    return encoded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language", known_language),
    ("repeated lines", unique_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", no_benchmark_passages),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

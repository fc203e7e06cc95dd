"""The corpus operators applied to the landed ``documents`` table.

Each function takes the session and the folder of the tables, and returns one row for
each document. Functions that encode text also take the folder of vocabulary files,
by default the one that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (
    byte_bpe,
    decontaminate,
    domain_score,
    language,
    licenses,
    line_dedup,
    nearest_vectors,
    packed_ids,
    resampling,
    sharding,
    simhash,
)
from mercato.llm.storage import limit_batches, work_path
from mercato.sources.tables import read_table


def vocabulary_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sha256(text: str | Column) -> Column:
    return F.sha2(text, 256)


def shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards with near equal bytes, words and rows; equal texts stay together."""
    placed = sharding.shard_documents(read_table(spark, base_dir, "documents"), n_shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "words"
    )


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence family of every document."""
    docs = read_table(spark, base_dir, "documents")
    return licenses.find_licenses(docs, licenses.fit_classifier(docs))


def quality_domain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much closer each document is to those labelled as good than to the corpus."""
    limit_batches(spark)
    good = read_table(spark, base_dir, "labels").where("quality = 1")
    return domain_score.score_documents(read_table(spark, base_dir, "documents"), good)


def byte_bpe_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    limit_batches(spark)
    definition = byte_bpe.read_definition(spark, vocabulary_file("byte_bpe_50k.json", tokenizer_dir))
    encoded = read_table(spark, base_dir, "documents").select("doc_id", byte_bpe.encode("text", definition).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha256("ids").alias("ids_sha256"),
        sha256(byte_bpe.decode("ids", definition)).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    limit_batches(spark)
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    labelled = docs.select("doc_id", held_out.alias("held_out"), language.language("text", model).alias("found"))
    return labelled.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.spans")


def packed_token_ids(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids in packs and read them back."""
    limit_batches(spark)
    definition = byte_bpe.read_definition(spark, vocabulary_file("word_bpe_49k.json", tokenizer_dir))
    path = work_path(spark, "packed-ids")
    packed_ids.write_packed_ids(read_table(spark, base_dir, "documents"), definition, path, end_id=1)
    return packed_ids.read_packed_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without lines that earlier documents hold."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents")).select("doc_id", "lines.*")
    return kept.select("doc_id", "n_lines", "n_dropped", sha256(F.coalesce("text", F.lit(""))).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = decontaminate.find_benchmark_passages(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), sha256(items).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that they resemble the benchmark's texts."""
    limit_batches(spark)
    return resampling.resample(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    limit_batches(spark)
    embeddings = read_table(spark, base_dir, "embeddings")
    return nearest_vectors.nearest(embeddings, embeddings.where("vec_id % 50 = 0"), k=5)

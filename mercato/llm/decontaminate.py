"""Detection of benchmark passages in training documents.

The n-grams of all benchmark items form a set of hashes. Every window of words of
every document is looked up in it, and a hit counts only if its words are those of
the benchmark. All work is done by Spark's own expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: digits, letters and all other characters beyond ASCII, with
    A to Z in lower case."""
    ascii_lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(ascii_lower)
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), BETWEEN_WORDS), "")


def windows(word_list: str, length: int) -> Column:
    """Array of the hashes of all windows of ``length`` words, from a column of word hashes."""
    n = F.size(word_list) - (length - 1)
    starts = F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(word_list, i, length)))


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """Distinct windows: hash, length and words, each with the ids of its items."""
    items = benchmark.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(n))
    found = items.select(
        "item", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("i"), "words"
    ).select("item", "length", F.slice("words", F.col("i"), F.col("length")).alias("window"))
    hashed = F.xxhash64(F.transform("window", lambda w: F.xxhash64(w)))
    return found.groupBy(hashed.alias("hash"), "length", "window").agg(F.collect_set("item").alias("items"))


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = 10,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Words of each document that lie in a window of ``n`` words of a benchmark item.

    An item of fewer words is one window. Returns ``id_col``, n_words, n_hit (words
    inside any such window), items (the ids of the items found) and the columns ``keep`` of
    ``docs``, one row for each row of ``docs``. Null texts have no words; rows that share an id share their hits.

    The benchmark's windows are broadcast by Spark if their stored size allows it and
    joined by a shuffle otherwise. Documents meet their hits as plain texts, which take
    half the room of their words.
    """
    known = stored(benchmark_windows(benchmark, item_col, item_text_col, n), "benchmark-windows")
    lengths = sorted(r["length"] for r in known.select("length").distinct().collect())  # n values at most
    hits = None
    own = {c: "text" if c == text_col else f"kept_{i}" for i, c in enumerate(keep)}
    others = [F.col(c).alias(name) for c, name in own.items() if c != text_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *others)
    hashed = texts.select("id", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    for length in lengths:
        scanned = hashed.select("id", F.posexplode(windows("hashes", length)).alias("start", "hash"))
        found = scanned.join(known.where(F.col("length") == length), "hash").select("id", "start", "window", "items")
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = hashed.select("id", F.lit(0).alias("start"), F.array().cast("array<string>").alias("window"), F.array().cast(known.schema["items"].dataType).alias("items")).limit(0)
    hit = F.struct("start", "window", "items")
    by_doc = stored(hits.groupBy(F.col("id").alias("hit_id")).agg(F.collect_set(hit).alias("hits")), "benchmark-hits")

    met = texts.join(by_doc, F.col("id").eqNullSafe(F.col("hit_id")), "left").withColumn("words", words(F.col("text")))
    checked = met.select(
        "id",
        *own.values(),
        F.size("words").alias("n_words"),
        F.filter(
            F.coalesce("hits", F.array().cast(by_doc.schema["hits"].dataType)),
            lambda h: F.slice("words", h["start"] + 1, F.size(h["window"])) == h["window"],
        ).alias("hits"),
    )
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["window"]) - 1)))
    return checked.select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"]))).alias("items"),
        *(F.col(name).alias(c) for c, name in own.items()),
    )

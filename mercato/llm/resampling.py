"""Draws the documents that resemble a target distribution, by importance weights.

Words and word pairs are counted in hash buckets, over the corpus and over the target
texts. A document's weight is the mean gain of its features' buckets: how much more
likely they are in the target. Noise that follows a Gumbel distribution is added, so
that taking the highest scores draws documents with probabilities that follow their
weights, without replacement.

The cutoff is found without sorting all scores. Each partition names the median of its
remaining scores; the median of these, weighted by how many scores remain, cuts off at
least a quarter of them. Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import stored
from mercato.operators.ranking import ROW_BITS, global_position

LONG_WORD = 64
SLICE_BYTES = 1 << 21


@cache
def byte_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte: its lower case, whether it is part of a word, its CRC-32 remainder."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    word = np.zeros(256, bool)
    word[48:58] = word[97:123] = word[128:] = True
    remainder = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        remainder = np.where(remainder & 1, np.uint32(0xEDB88320) ^ (remainder >> np.uint32(1)), remainder >> np.uint32(1))
    return lower, word, remainder


def checksums(data: np.ndarray, start: np.ndarray, length: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each range of ``data``, going on from the checksums ``before``."""
    table = byte_tables()[2]
    falling = -np.minimum(length, LONG_WORD + 1).astype(np.int8)
    order = np.argsort(falling, kind="stable")
    falling, start, length, crc = falling[order], start[order], length[order], ~before[order]
    for i in range(min(LONG_WORD, int(length.max(initial=0)))):
        n = np.searchsorted(falling, np.int8(-i))  # ranges longer than i
        crc[:n] = table[(crc[:n] ^ data[start[:n] + i]) & np.uint32(255)] ^ (crc[:n] >> np.uint32(8))
    crc = ~crc
    for i in np.flatnonzero(length > LONG_WORD):
        crc[i] = zlib.crc32(data[start[i] + LONG_WORD : start[i] + length[i]], int(crc[i]))
    found = np.empty_like(crc)
    found[order] = crc
    return found


def features(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all texts' words, those of all word pairs, and each text's number of words."""
    lower, is_word, remainder = byte_tables()
    data = lower[np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)]
    change = np.flatnonzero(np.diff(is_word[data].view(np.int8))) + 1
    start, length = change[::2], change[1::2] - change[::2]
    bounds = np.searchsorted(start, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    n_words = np.diff(bounds)
    words = checksums(data, start, length, np.zeros(len(start), np.uint32))
    follows = np.ones(len(start), bool)
    follows[bounds[:-1][n_words > 0]] = False  # the first word of a text
    second = np.flatnonzero(follows)
    state = ~words[second - 1]
    with_space = ~(remainder[(state ^ np.uint32(32)) & np.uint32(255)] ^ (state >> np.uint32(8)))
    pairs = checksums(data, start[second], length[second], with_space)
    return words % np.uint32(buckets), pairs % np.uint32(buckets), n_words


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values``; runs may be empty."""
    total, ends = np.concatenate([[0], np.cumsum(values)]), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def slices(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """Runs of texts of a few megabytes each."""
    some, size = [], 0
    for text in texts:
        some.append(text or b"")
        size += len(some[-1])
        if size > SLICE_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def bucket_counts(texts: DataFrame, text_col: str, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for some in slices(batch.column(0).to_pylist()):
                words, pairs, _ = features(some, buckets)
                total += np.bincount(words, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in counted.collect():  # one row for each bucket at most
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket's log share in the target exceeds that in the corpus."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weight(text: str | Column, gains: np.ndarray) -> Column:
    """Struct of n_features, n_words and weight (the mean gain, rounded down; 0 without features)."""

    @F.pandas_udf("n_features long, n_words long, weight long")
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [np.zeros((0, 3), np.int64)]
            for some in slices(texts.tolist()):
                words, pairs, n_words = features(some, len(gains))
                n_pairs = np.maximum(n_words - 1, 0)
                gain = sums(gains[words], n_words) + sums(gains[pairs], n_pairs)
                rows.append(np.stack([n_words + n_pairs, n_words, gain // np.maximum(n_words + n_pairs, 1)], 1))
            yield pd.DataFrame(np.concatenate(rows), columns=["n_features", "n_words", "weight"])

    return weighed(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def gumbel_noise(id_: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that the seed and the id decide."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def up_to(score: int, id_: object, with_last: bool) -> Column:
    """Whether a row comes before this score and id, by falling score, then id (null last)."""
    same = F.col("id").eqNullSafe(F.lit(id_))
    smaller = F.col("id").isNotNull() if id_ is None else F.coalesce(F.col("id") < F.lit(id_), F.lit(False))
    return (F.col("score") > score) | ((F.col("score") == score) & ((same | smaller) if with_last else smaller))


def highest(scores: DataFrame, k: int, sorted_at_once: int = 10_000) -> Column:
    """Condition on score and id that the ``k`` highest scores meet, and rows equal to the last of them.

    Every partition is sorted once. A round then reads one median of each partition and
    counts what comes before the median of these medians, weighted by the number of rows
    that remain. The last ``sorted_at_once`` candidates are sorted together.
    """
    key = [F.col("score").desc(), F.col("id").asc_nulls_last()]
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    table = scores.select("score", "id").sortWithinPartitions(*key).withColumns({"part": F.spark_partition_id(), "row": row})
    table = stored(table, "sorted-scores")
    left = {part: (0, n) for part, n in table.groupBy("part").count().collect()}  # where the k-th may be
    if k <= 0 or k >= sum(n for _, n in left.values()):
        return F.lit(k > 0)

    def remaining() -> DataFrame:
        ranges = [(part, first, last) for part, (first, last) in left.items() if first < last]
        ranges = table.sparkSession.createDataFrame(ranges, "part int, first long, last long")  # a row for each partition
        return table.join(F.broadcast(ranges), "part").where("row >= first and row < last")

    while (n := sum(last - first for first, last in left.values())) > sorted_at_once:
        medians = remaining().where("row = (first + last) div 2").withColumn("n", F.col("last") - F.col("first")).orderBy(*key).collect()
        median = medians[int(np.searchsorted(np.cumsum([m["n"] for m in medians]), n / 2))]
        before, with_last = (up_to(median["score"], median["id"], w) for w in (False, True))
        counts = remaining().groupBy("part").agg(F.count_if(before), F.count_if(with_last)).collect()
        n_before, n_with = (sum(c[i] for c in counts) for i in (1, 2))
        if n_before < k <= n_with:
            return with_last
        for part, own_before, own_with in counts:
            first, last = left[part]
            left[part] = (first, first + own_before) if k <= n_before else (first + own_with, last)
        if k > n_before:
            k -= n_with
    last = remaining().orderBy(*key).select("score", "id").limit(k).collect()[-1]
    return up_to(last["score"], last["id"], True)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, guided by the ``target`` texts.

    Returns ``id_col``, n_features, weight, score and rank for every row. Rank counts the
    drawn ones from 1, by falling score, then id (null last); it is null for the others.
    A null text has no words. Rows that share an id share their noise, and each of them
    counts. Without documents the result is empty; without target texts all weights
    follow the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))
    scored = docs.select(F.col(id_col).alias("id"), weight(text_col, gains).alias("found")).select("id", "found.*")
    scored = stored(scored.withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)), "scores")
    eligible = F.col("n_words") >= min_words
    k = percent * scored.where(eligible).count() // 100
    drawn = eligible & highest(scored.where(eligible), k)
    winners = global_position(scored.where(drawn), -F.col("score"), [F.col("id").asc_nulls_last()])
    winners = winners.withColumn("rank", F.when(F.col("_pos") <= k, F.col("_pos")))
    found = winners.drop("_pos", "_n").unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return found.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")

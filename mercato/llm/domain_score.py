"""Scores how much a document resembles a target domain, by cross-entropy difference.

Two bigram models share their vocabulary and smoothing: one of the target documents and
one of about as many tokens from all documents, drawn by a hash of their ids. A document's
score is the mean over its tokens of the target model's loss less the background model's:
the lower, the closer to the target.

Both models keep every word and bigram of their documents, however rare, so they grow with
the target and no machine holds them whole. Texts are gathered in chunks of about a million tokens.
A chunk sends its own counts, in one piece for each range of keys, to where that range
is added up over all chunks, and gets the sums of its own keys back. A key is thus
sent once for each chunk that holds it, so very common bigrams crowd no task.

Keys are 63-bit hashes of words and bigrams; a few among billions may share one.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from mercato.llm.storage import stored

TOKEN = re.compile(r"\w+|[^\w\s]+")
START = np.uint64(0x2545F4914F6CDD1D)  # stands for the word before a text's first
LEAST_RANGES = 64
RANGE_TOKENS = 2_000_000


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: small numbers compress well so."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def word_hashes(words: list[str]) -> np.ndarray:
    return np.frombuffer(b"".join(hashlib.blake2b(w.encode(), digest_size=8).digest() for w in words), "<u8")


def references(words: np.ndarray, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending keys of a chunk, and where each token's word, the word before it (as
    such) and their bigram stand among them. Only keys of words are odd."""
    n = len(words)
    before = np.concatenate([[n], tokens[:-1]])[: len(tokens)]
    before[(np.cumsum(lengths) - lengths)[lengths > 0]] = n
    pairs, pair = np.unique(before * (n + 1) + tokens, return_inverse=True)
    hashes = np.append(words, START)
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    of_pairs = mixed[pairs // (n + 1)] + hashes[pairs % (n + 1)] * np.uint64(0xC2B2AE3D27D4EB4F)
    keys = np.concatenate([words | np.uint64(1), (np.concatenate([mixed, of_pairs]) >> np.uint64(1)) << np.uint64(1)])
    order = np.argsort(keys)
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    at = np.empty((3, len(tokens)), np.uint32)  # filled one by one, as a chunk's arrays are large
    at[0], at[1], at[2] = rank[tokens], rank[n:][before], rank[2 * n + 1 :][pair]
    return keys[order], at


def count_keys(at: np.ndarray, chosen: np.ndarray, n_keys: int) -> np.ndarray:
    """How often the chosen tokens refer to each key."""
    counts = np.zeros(n_keys, "<u4")
    for row in at:
        counts += np.bincount(row[chosen], minlength=n_keys).astype("<u4")
    return counts


def background_draw(id_: Column) -> Column:
    """A number from 0 to 1 for each id; the smallest ones make up the background sample."""
    return F.pmod(F.xxhash64(id_), F.lit(1 << 30)) / (1 << 30)


def add_counts(pieces: pa.Table) -> pa.Table:
    """Sums of one range of keys over all chunks, for each chunk in the order of its own keys."""
    ends = np.cumsum([len(k.as_buffer()) // 8 for k in pieces["keys"]])
    own = np.empty(ends[-1], "<u8")
    for k, part in zip(pieces["keys"], np.split(own, ends[:-1])):
        np.cumsum(unpacked(k.as_buffer(), "<u8"), out=part)
    order = np.argsort(own)
    own = own[order]
    new = np.diff(own, prepend=~own[:1]) != 0
    n_words = np.zeros(len(ends), np.int64)
    n_words[0] = (own[new] & np.uint64(1)).sum()
    del own
    at = np.empty(len(order), np.uint32)  # where each chunk's keys stand among all
    at[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    n_keys = int(new.sum())
    del order, new
    sums = {}
    for model in ("target", "background"):
        total = np.zeros(n_keys, "<i8")
        parts = np.split(at, ends[:-1])
        for counts, part in zip(pieces[model], parts):
            np.add.at(total, part, unpacked(counts.as_buffer(), "<u4"))
        sums[model] = pa.array([packed(total[part]) for part in parts], pa.binary())
    return pa.table({"chunk": pieces["chunk"], "range": pieces["range"], **sums, "n_words": n_words})


def score_documents(
    docs: DataFrame,
    target: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    weight: float = 0.7,
    chunk_tokens: int = 1_000_000,
) -> DataFrame:
    """Cross-entropy difference of every document.

    ``target`` holds the ids of the target domain's documents. A token's probability is
    ``weight`` times its share after the word before it, and for the rest its share of
    all tokens, with one added to every word's count; after a word that a model has not
    seen, the latter alone. Returns ``id_col``, in_target, n_tokens, target_loss,
    background_loss and difference (null for a null or empty text), one row for each row
    of ``docs``. An empty target makes its model uniform.
    """
    id_type = docs.schema[id_col].dataType
    chunk_schema = T.StructType.fromDDL(
        "chunk long, n_tokens long, n_target long, in_target array<boolean>, draws array<double>, lengths array<long>, words binary, tokens binary"
    ).add("ids", T.ArrayType(id_type))
    chunk_arrow = to_arrow_schema(chunk_schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        known: defaultdict[str, int] = defaultdict()
        known.default_factory = known.__len__
        ids, in_target, draws, lengths, tokens = [], [], [], [], array("I")

        def chunk() -> pa.RecordBatch:
            row = {"chunk": number, "ids": ids, "in_target": in_target, "draws": draws, "lengths": lengths, "n_tokens": len(tokens)}
            row |= {"n_target": sum(n for n, t in zip(lengths, in_target) if t), "words": word_hashes(list(known)).tobytes()}
            return pa.RecordBatch.from_pylist([row | {"tokens": packed(np.array(tokens, "<u4"))}], schema=chunk_arrow)

        for batch in batches:
            for id_, text, chosen, draw in zip(*(c.to_pylist() for c in batch.columns)):
                before = len(tokens)
                tokens.extend(map(known.__getitem__, TOKEN.findall(text or "")))
                ids.append(id_)
                in_target.append(chosen)
                draws.append(draw)
                lengths.append(len(tokens) - before)
                if len(tokens) >= chunk_tokens:
                    yield chunk()
                    number += 1
                    known.clear()
                    ids, in_target, draws, lengths, tokens = [], [], [], [], array("I")
        if ids:
            yield chunk()

    chosen = target.select(F.col(id_col).alias("id")).where("id is not null").distinct().withColumn("in_target", F.lit(True))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(chosen, "id", "left")
    texts = texts.select("id", "text", F.coalesce("in_target", F.lit(False)).alias("in_target"), background_draw(F.col("id")).alias("draw"))
    chunks = stored(texts.mapInArrow(gather, chunk_schema), "token-chunks")
    n_target, n_tokens = (n or 0 for n in chunks.agg(F.sum("n_target"), F.sum("n_tokens")).first())
    share = n_target / max(n_tokens, 1)
    drawn = F.zip_with("lengths", "draws", lambda length, draw: F.when(draw < share, length).otherwise(0))
    n_background = chunks.agg(F.sum(F.aggregate(drawn, F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    totals = np.array([n_target, n_background], float)
    n_ranges = max(LEAST_RANGES, n_tokens // RANGE_TOKENS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                number, in_target, draws, lengths, words, tokens = (batch.column(c)[i].as_py() for c in range(6))
                keys, at = references(np.frombuffer(words, "<u8"), unpacked(tokens, "<u4").astype(np.int64), np.array(lengths))
                models = (np.array(in_target, bool), np.array(draws, float) < share)
                counts = [count_keys(at, np.repeat(m, lengths), len(keys)) for m in models]
                range_of = (keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)
                ranges, first = np.unique(range_of, return_index=True)
                steps = np.diff(keys, prepend=np.uint64(0))  # smaller numbers than the keys
                steps[first] = keys[first]
                pieces = [pa.array([packed(p) for p in np.split(a, first[1:])], pa.binary()) for a in (steps, *counts)]
                yield pa.RecordBatch.from_arrays([pa.array([number] * len(ranges), pa.int64()), pa.array(ranges.astype(np.int64)), *pieces], ["chunk", "range", "keys", "target", "background"])

    pieces = chunks.select("chunk", "in_target", "draws", "lengths", "words", "tokens").mapInArrow(
        count, "chunk long, range long, keys binary, target binary, background binary"
    )
    counted = pieces.groupBy("range").applyInArrow(add_counts, "chunk long, range long, target binary, background binary, n_words long")
    counted = stored(counted, "bigram-counts")
    n_words = counted.agg(F.sum("n_words")).first()[0] or 0

    scored_schema = T.StructType([T.StructField(id_col, id_type)])
    for field in T.StructType.fromDDL("in_target boolean, n_tokens long, target_loss double, background_loss double"):
        scored_schema.add(field)
    scored_arrow = to_arrow_schema(scored_schema)

    def score(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        row, counts = {c: chunk[c][0] for c in chunk.column_names}, counts.sort_by("range")
        lengths = row["lengths"].values.to_numpy()
        _, at = references(np.frombuffer(row["words"].as_py(), "<u8"), unpacked(row["tokens"].as_py(), "<u4").astype(np.int64), lengths)
        filled = lengths > 0
        losses = []
        for model, total in zip(("target", "background"), totals):
            n = np.concatenate([unpacked(c, "<i8") for c in counts[model].to_pylist()])
            word, before, pair = n[at]
            alone = (word + 1) / (total + n_words)
            loss = -np.log(np.where(before > 0, weight * pair / np.maximum(before, 1) + (1 - weight) * alone, alone))
            mean = np.zeros(len(lengths))
            if filled.any():
                mean[filled] = np.add.reduceat(loss, (np.cumsum(lengths) - lengths)[filled]) / lengths[filled]
            losses.append(pa.array(mean, mask=~filled))
        return pa.Table.from_arrays([row["ids"].values, row["in_target"].values, row["lengths"].values, *losses], schema=scored_arrow)

    own = chunks.select("chunk", "ids", "in_target", "lengths", "words", "tokens").groupBy("chunk")
    scored = own.cogroup(counted.drop("n_words").groupBy("chunk")).applyInArrow(score, scored_schema)
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))

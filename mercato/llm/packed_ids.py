"""Token ids on disk, each document readable by itself.

Documents lie in ascending id order in packs of bounded size. Every document's ids
are compressed as a frame of their own with a zstandard dictionary that all packs
share, so short documents compress well too. A pack keeps the dictionary's hash and
the offset of every frame; reading one document takes one pack and one frame.

Packs are rows of a Parquet table, and so live in any store that Spark reaches.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PACK_BYTES = 4 << 20
SEPARATORS = re.compile("[\x1c-\x1f\x85]")
MARKS = ".,!?;:%&*$#|"  # never in one token with a letter or digit before them


class WordIds(dict):
    """Ids of each stretch of text between white space, found with the tokenizers library.

    Valid for lower-case vocabularies whose tokens never span white space or join a word
    with the marks after it. Starts anew when full.
    """

    def __init__(self, definition: str, most: int = 500_000):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_str(definition), most
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, parts: set[str]) -> None:
        """Take in the ids of new stretches; the library sees each word without its marks once."""
        cores = {p: core for p in parts if (core := p.rstrip(MARKS)) != p and core[-1:].lower().isalnum()}
        pieces = {*parts.difference(cores), *cores.values(), *(p[len(core) :] for p, core in cores.items())}
        new = [p for p in pieces if p not in self]
        for start in range(0, len(new), 5000):  # what the library returns takes much more memory than the ids
            some = new[start : start + 5000]
            for piece, found in zip(some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                self[piece] = array("I", found.ids).tobytes()
        for p, core in cores.items():
            self[p] = self[core] + self[p[len(core) :]]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for start in range(0, len(texts), 200):
            parts = [split_words(t or "") for t in texts[start : start + 200]]
            if len(self) > self.most:
                self.clear()
            self.learn({p for p in set(chain.from_iterable(parts)) if p not in self})
            found += [np.frombuffer(b"".join(map(self.__getitem__, text)), np.uint32) for text in parts]
        return found


def split_words(text: str) -> list[str]:
    """Stretches between white space, A to Z in lower case as the vocabulary has them."""
    if "<|" in text or SEPARATORS.search(text):  # names of special tokens, or characters at which only str.split cuts
        return [text]
    return (text.lower() if text.isascii() else text.encode("utf-8", "replace").lower().decode()).split()


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    return WordIds(definition)


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Dictionary for frames like ``samples``; their plain bytes if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return (bytes(8) + b"".join(samples))[-size:]


def digest(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def write_packed_ids(
    docs: DataFrame,
    definition: Broadcast,
    path: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_documents: int = 2_000,
    dictionary_bytes: int = 64 << 10,
) -> None:
    """Encode every whole text, append ``end_id``, and write the packs under ``path``.

    The dictionary is trained on about ``sample_documents`` documents, chosen by a
    hash of their id. A null text is written as an empty one. Rows that share an id
    follow each other; null ids come first.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    share = min(1.0, sample_documents / max(1, rows.select("id").count()))

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = word_ids(definition.value).encode(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_pydict({"ids": pa.array([narrow(np.append(i, end_id)) for i in ids], pa.binary())})

    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    first_bytes = F.substring("ids", 1, 16 << 10)  # of the sample only: enough to learn common sequences
    learned = sample.mapInArrow(serialized, "ids binary").select(first_bytes.alias("ids")).toPandas()["ids"]
    dictionary = train_dictionary([bytes(i) for i in learned], dictionary_bytes)
    name = digest(dictionary)
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, dictionary binary").coalesce(1).write.parquet(f"{path}/dictionary")

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        part, number, before = TaskContext.get().partitionId(), 0, 0
        frames, ids_of, counts, size = [], [], [], 0

        def pack() -> pa.RecordBatch:
            offsets = np.cumsum([0, *map(len, frames)])
            row = {"part": part, "pack": number, "dictionary": name, "start": before, "ids": ids_of, "n_tokens": counts, "offsets": offsets, "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for id_, ids in zip(batch.column(0).to_pylist(), word_ids(definition.value).encode(batch.column(1).to_pylist())):
                frames.append(compressor.compress(narrow(np.append(ids, end_id))))
                ids_of.append(id_)
                counts.append(len(ids) + 1)
                size += len(frames[-1])
                if size >= PACK_BYTES:
                    yield pack()
                    number, before = number + 1, before + sum(counts)
                    frames, ids_of, counts, size = [], [], [], 0
        if frames:
            yield pack()

    id_type = docs.schema[id_col].dataType
    schema = T.StructType.fromDDL("part int, pack int, dictionary string, start long, n_tokens array<long>, offsets array<long>, frames binary")
    schema = schema.add("ids", T.ArrayType(id_type))
    arrow = to_arrow_schema(schema)
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(packs, schema).write.parquet(f"{path}/packs")


def narrow(ids: np.ndarray) -> bytes:
    """A width byte, then the ids in two bytes each if they all fit, else in four."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\x04" + ids.astype("<u4").tobytes()


def wide(frame: bytes) -> bytes:
    """Ids of a decompressed frame as little-endian unsigned 32-bit integers."""
    return np.frombuffer(frame, f"<u{frame[0]}", offset=1).astype("<u4").tobytes()


def read_packed_ids(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """All documents of packs written under ``path``: ``id_col``, start (ids of all
    documents before it), n_tokens and ids (little-endian unsigned 32-bit integers)."""
    packs = spark.read.parquet(f"{path}/packs")
    dictionaries = {r["hash"]: bytes(r["dictionary"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    if any(digest(d) != h for h, d in dictionaries.items()):
        raise ValueError(f"a dictionary under {path} does not match its hash")
    # One row for each written partition, in id order: ids are ascending across partitions.
    ends = packs.select("part", F.col("ids")[0].alias("first"), F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    parts = ends.groupBy("part").agg(F.min("first").alias("first"), F.sum("n").alias("n"), F.max(F.col("first").isNull()).alias("has_null")).collect()
    before, total = {}, 0
    for p in sorted(parts, key=lambda p: (not p["has_null"], p["first"] if p["first"] is not None else 0)):
        before[p["part"]], total = total, total + p["n"]
    id_type = packs.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField(id_col, id_type), *T.StructType.fromDDL("start long, n_tokens long, ids binary")])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {h: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(d)) for h, d in dictionaries.items()}
        for batch in batches:
            for pack in range(batch.num_rows):
                row = {c: batch.column(c)[pack] for c in batch.schema.names}
                reader, frames = readers[row["dictionary"].as_py()], memoryview(row["frames"].as_buffer())
                offsets, n = row["offsets"].as_py(), np.array(row["n_tokens"].as_py(), np.int64)
                start = before[row["part"].as_py()] + row["start"].as_py() + np.cumsum(n) - n
                for at in range(0, len(n), 1000):
                    some = slice(at, at + 1000)
                    ids = [wide(reader.decompress(frames[a:b])) for a, b in zip(offsets[some], offsets[at + 1 : at + 1001])]
                    columns = [row["ids"].values[some], pa.array(start[some]), pa.array(n[some]), pa.array(ids, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return packs.mapInArrow(documents, schema)


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """Ids of one document: finds its pack, then decompresses its frame alone."""
    found = spark.read.parquet(f"{path}/packs").where(F.array_contains("ids", F.lit(doc_id)))
    at = F.array_position("ids", F.lit(doc_id)).cast("int")
    frame = F.substring(F.col("frames"), F.element_at("offsets", at).cast("int") + 1, (F.element_at("offsets", at + 1) - F.element_at("offsets", at)).cast("int"))
    row = found.select("dictionary", frame.alias("frame")).first()
    if row is None:
        return None
    dictionary = spark.read.parquet(f"{path}/dictionary").where(F.col("hash") == row["dictionary"]).first()["dictionary"]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(dictionary)))
    return np.frombuffer(wide(reader.decompress(bytes(row["frame"]))), "<u4")

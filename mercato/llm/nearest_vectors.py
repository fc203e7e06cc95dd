"""Nearest vectors by cosine, through a forest of sorted hash strings.

A tree hashes each vector to a string of bits, one for the side of each of its random
planes, and keeps the strings in a sorted array. Near vectors share long prefixes, and
all vectors with one prefix lie side by side. A search descends to the longest prefix
that it shares with any string, then ascends in all trees at once, bit by bit, until
enough candidates have gathered. These are compared by their exact cosine.

How many candidates are enough depends on the data: clustered vectors need few, evenly
spread ones most of a block. ``fit_forest`` measures it on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

BITS = 64
TILE = 1 << 21  # scores held at once
ROUNDING = 1e-5  # more than single precision can be off


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(1, keepdims=True, initial=0).astype(np.float64)
    scaled = vectors / largest
    return (scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))).astype(np.float32)


@dataclass(frozen=True)
class Best:
    """The best matches so far: query's number, id of the match, score; sorted, ``k`` for each query."""

    query: np.ndarray
    id: np.ndarray
    score: np.ndarray

    @staticmethod
    def none() -> Best:
        return Best(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def merged(self, others: list[Best], k: int) -> Best:
        query, id_, score = (np.concatenate([getattr(b, c) for b in (self, *others)]) for c in ("query", "id", "score"))
        order = np.lexsort((-score, id_, query))
        repeated = (np.diff(query[order], prepend=-1) == 0) & (np.diff(id_[order], prepend=0) == 0)
        order = order[~repeated]
        order = order[np.lexsort((id_[order], -score[order], query[order]))]
        query, id_, score = query[order], id_[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        return Best(query[rank < k], id_[rank < k], score[rank < k])


@dataclass(frozen=True)
class Forest:
    """Random planes of each tree, and the candidates to gather as a share of the rows searched."""

    planes: np.ndarray  # trees x dimensions x BITS
    share: float = 1.0

    @staticmethod
    def seeded(trees: int, dimensions: int, seed: int) -> Forest:
        return Forest(np.random.default_rng(seed).normal(size=(trees, dimensions, BITS)).astype(np.float32))

    def strings(self, units: np.ndarray) -> np.ndarray:
        """Each tree's hash strings, as integers whose highest bit comes first."""
        sides = np.stack([units @ tree > 0 for tree in self.planes])
        return np.packbits(sides, axis=-1).view(">u8")[..., 0].astype(np.uint64)


@dataclass(frozen=True)
class Block:
    """Some vectors and, for each tree, their hash strings in ascending order."""

    ids: np.ndarray
    vectors: np.ndarray
    strings: np.ndarray
    order: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray, forest: Forest) -> Block:
        strings = forest.strings(unit(vectors))
        order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        return Block(ids, vectors, np.take_along_axis(strings, order, 1), order)

    def ranges(self, wanted: np.ndarray, level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings that share the first ``level`` bits with each wanted one begin and end."""
        rest = np.where(level == 0, np.uint64(2**64 - 1), (np.uint64(1) << (BITS - np.maximum(level, 1)).astype(np.uint64)) - np.uint64(1))
        first = np.stack([np.searchsorted(own, w & ~rest, "left") for own, w in zip(self.strings, wanted)])
        return first, np.stack([np.searchsorted(own, w | rest, "right") for own, w in zip(self.strings, wanted)])

    def ascend(self, wanted: np.ndarray, enough: float) -> np.ndarray:
        """The longest prefix length at which all trees together hold enough candidates."""
        low, high = np.zeros(wanted.shape[1], np.int64), np.full(wanted.shape[1], BITS)
        while (low < high).any():  # fewer bits never hold fewer candidates
            middle = (low + high + 1) // 2
            first, last = self.ranges(wanted, middle)
            holds = (last - first).sum(0) >= enough
            low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
        return low

    def search(self, queries: Queries, forest: Forest, k: int, best: Best) -> Best:
        """``best`` with this block's candidates of each query."""
        level = self.ascend(queries.strings, max(forest.share * len(self.ids), 50 * k))
        first, last = self.ranges(queries.strings, level)
        own = np.unique(self.ids[np.isin(self.ids, queries.ids)], return_counts=True)[1].max(initial=0)
        units = unit(self.vectors)
        for tree, order in enumerate(self.order):
            use = np.flatnonzero((last[tree] > first[tree]) & ((level > 0) | (tree == 0)))  # all trees' roots hold the same
            spans, group = np.unique(np.stack([first[tree, use], last[tree, use]]), axis=1, return_inverse=True)
            by_group = np.split(use[np.argsort(group, kind="stable")], np.cumsum(np.bincount(group, minlength=spans.shape[1]))[:-1])
            for (a, b), members in zip(spans.T, by_group):
                rows, found = order[a:b], []
                slab = units[rows]
                for i in range(0, len(members), step := max(1, TILE // len(rows))):
                    some = members[i : i + step]
                    near = queries.units[some] @ slab.T
                    if len(rows) > k + own:
                        least = np.partition(near, -k - own, axis=1)[:, -k - own, None] - ROUNDING
                        query, row = np.nonzero(near >= least)
                    else:
                        query, row = np.indices(near.shape).reshape(2, -1)
                    query, row = some[query], rows[row]
                    other = queries.ids[query] != self.ids[row]
                    query, row = query[other], row[other]
                    found.append(Best(query, self.ids[row], cosines(queries.vectors[query], self.vectors[row])))
                best = best.merged(found, k)
        return best


@dataclass(frozen=True)
class Queries:
    ids: np.ndarray
    vectors: np.ndarray
    units: np.ndarray
    strings: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, vectors: np.ndarray, forest: Forest) -> Queries:
        units = unit(vectors)
        return Queries(ids, vectors, units, forest.strings(units))


def usable(df: DataFrame, id_col: str, vector_col: str) -> tuple[DataFrame, int, int]:
    """Columns id and vector of the rows that can be compared, their dimensions and number."""
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.where(F.col(id_col).isNotNull() & whole & F.exists(vector_col, lambda x: x != 0))
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    dimensions, n = sizes[0] if sizes else (1, 0)
    return rows.where(F.size("vector") == dimensions), dimensions, n


def arrays(table: pa.Table | pa.RecordBatch, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = table.column("vector")
    flat = (vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors).flatten()
    return table.column("id").to_numpy(), flat.to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def fit_forest(
    rows: DataFrame, n: int, dimensions: int, k: int, recall: float, trees: int, seed: int, sample_rows: int = 10_000, sample_queries: int = 200
) -> Forest:
    """Planes, and the smallest share of candidates with which a sample's searches reach ``recall``.

    The sample holds about ``sample_rows`` rows, chosen by a hash, and never twice as many.
    In a larger table the nearest vectors are nearer still, so they are found more often.
    """
    forest = Forest.seeded(trees, dimensions, seed)
    chosen = F.pmod(F.xxhash64("id", "vector"), F.lit(10**9)) < 1e9 * min(1.0, sample_rows / max(n, 1))
    ids, vectors = arrays(rows.where(chosen).limit(2 * sample_rows).toArrow(), dimensions)
    if not len(ids):
        return forest
    block, queries = Block.of(ids, vectors, forest), Queries.of(ids[:sample_queries], vectors[:sample_queries], forest)
    true = block.search(queries, Forest(forest.planes, float("inf")), k, Best.none())
    true = set(zip(true.query.tolist(), true.id.tolist()))
    shares = [trees * 0.8**i for i in range(32)]
    low, high = 0, len(shares) - 1
    while low < high:
        middle = (low + high + 1) // 2
        found = block.search(queries, Forest(forest.planes, shares[middle]), k, Best.none())
        reached = len(true & set(zip(found.query.tolist(), found.id.tolist()))) >= recall * len(true)
        low, high = (middle, high) if reached else (low, middle - 1)
    return Forest(forest.planes, shares[low])


def write_index(rows: DataFrame, forest: Forest, dimensions: int, block_rows: int) -> DataFrame:
    """One row for each block of vectors, with every tree's sorted strings."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(parts: list) -> pa.RecordBatch:
            block = Block.of(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), forest)
            columns = {"ids": block.ids, "vectors": block.vectors, "strings": block.strings, "tree_order": block.order}
            return pa.RecordBatch.from_pydict({name: pa.array([x.tobytes()], pa.binary()) for name, x in columns.items()})

        parts, size = [], 0
        for batch in batches:
            for i in range(0, batch.num_rows, block_rows):
                parts.append(arrays(batch.slice(i, block_rows), dimensions))
                size += len(parts[-1][0])
                if size >= block_rows:
                    yield packed(parts)
                    parts, size = [], 0
        if size:
            yield packed(parts)

    return stored(rows.mapInArrow(pack, "ids binary, vectors binary, strings binary, tree_order binary"), "vector-index")


def nearest(
    df: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.95, trees: int = 8, seed: int = 1,
    id_col: str = "vec_id", vector_col: str = "embedding", block_rows: int = 16_384, queries_at_once: int = 32_768,
) -> DataFrame:
    """The ``k`` nearest rows of ``df`` found for each row of ``queries``, by cosine.

    Returns query_id, rank (from 1), ``id_col`` and score; ties go to the smaller id, and
    a query never finds its own id. Rows take no part if id or vector is null, if the vector is zero or
    holds a null or non-finite number, or if it has another length than most. Rows that
    share an id count as one, at their best score. About ``recall`` of the true nearest
    are found. Ids must be integers.

    All vectors are indexed once, in blocks of ``block_rows``. Queries are sent to every
    block, ``queries_at_once`` in one pass over the index; tasks return their best
    ``k`` of each query only.
    """
    spark = df.sparkSession
    rows, dimensions, n = usable(df, id_col, vector_col)
    forest = fit_forest(rows, n, dimensions, k, recall, trees, seed)
    index = write_index(rows, forest, dimensions, block_rows)
    number = np.float64 if dict(rows.dtypes)["vector"] == "array<double>" else np.float32
    wanted, wanted_dimensions, n_wanted = usable(queries, id_col, vector_col)
    found = spark.createDataFrame([], "query_id long, id long, score double")
    passes = -(-n_wanted // queries_at_once) if dimensions == wanted_dimensions else 0
    for i in range(passes):
        chunk = wanted.where(F.pmod(F.xxhash64("id", "vector"), F.lit(passes)) == i)
        asked = spark.sparkContext.broadcast(arrays(chunk.toArrow(), dimensions))

        def search(batches: Iterator[pa.RecordBatch], asked=asked) -> Iterator[pa.RecordBatch]:
            own, best = Queries.of(*asked.value, forest), Best.none()
            for batch in batches:
                for row in range(batch.num_rows):
                    ids, vectors, strings, order = (np.frombuffer(batch.column(c)[row].as_buffer(), t) for c, t in enumerate((np.int64, number, np.uint64, np.int32)))
                    block = Block(ids, vectors.reshape(-1, dimensions), strings.reshape(trees, -1), order.reshape(trees, -1))
                    best = block.search(own, forest, k, best)
            yield pa.RecordBatch.from_pydict({"query_id": own.ids[best.query], "id": best.id, "score": best.score})

        found = found.unionByName(stored(index.mapInArrow(search, found.schema), "nearest-vectors"))
        asked.unpersist()
    single = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return single.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

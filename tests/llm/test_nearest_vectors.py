"""Nearest vectors against brute force, over made-up vectors."""

import numpy as np

from mercato.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<float>, id int, rank string, score string"  # the last three clash with results


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], None, None, None) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_force(vectors, queries, k):
    x = vectors.astype(np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for q in queries:
        score = x @ x[q]
        order = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-round(score[i], 12), i))
        found[q] = [(i, score[i]) for i in order[:k]]
    return found


def by_query(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    return found


def test_recall_on_spread_and_on_clustered_vectors(spark):
    draw = np.random.default_rng(4)
    spread = draw.normal(size=(6000, 32))
    centres = draw.normal(size=(60, 32))
    clustered = centres[draw.integers(60, size=6000)] + draw.normal(size=(6000, 32)) * 0.1
    for vectors in (spread, clustered):
        df = table(spark, vectors)
        found = by_query(nearest(df, df.where("vec_id % 50 = 0"), block_rows=1500, queries_at_once=70))
        true = brute_force(vectors, range(0, 6000, 50), 5)
        hits = [len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in true]
        assert found.keys() == true.keys() and sum(hits) >= 0.9 * 5 * len(true)
        scores = {(q, i): s for q in true for i, s in true[q]}
        assert all(abs(s - scores.get((q, i), s)) < 1e-12 for q in found for i, s in found[q])


def test_copies_come_by_smallest_id(spark):
    vectors = np.concatenate([np.tile([[1.0, 2.0, 3.0]], (400, 1)), np.random.default_rng(1).normal(size=(100, 3))])
    found = by_query(nearest(table(spark, vectors), table(spark, vectors[:3]), block_rows=64))
    assert [[i for i, _ in found[q]] for q in range(3)] == [[1, 2, 3, 4, 5], [0, 2, 3, 4, 5], [0, 1, 3, 4, 5]]


def test_odd_rows_take_no_part(spark):
    vectors = [[1, 0], [0, 1], [1, 1], None, [0, 0], [None, 1], [float("nan"), 1], [float("inf"), 1], [1, 2, 3], [1, 0]]
    df = table(spark, vectors, [0, 1, 2, 3, 4, 5, 6, 7, 8, None])
    found = by_query(nearest(df, df))
    assert {q: [i for i, _ in f] for q, f in found.items()} == {0: [2, 1], 1: [2, 0], 2: [0, 1]}
    repeated = df.unionByName(df)
    assert by_query(nearest(repeated, df)) == found
    assert nearest(df.limit(0), df).count() == nearest(df, df.limit(0)).count() == 0

"""Importance resampling against a plain version, over made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from mercato.llm.resampling import highest, resample

LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string, id int, rank int"  # the last three clash with results


def made_up_texts():
    draw = random.Random(3)
    words = ["the", "Of", "harbour", "ÉTÉ", "7seas", "stone-cold", "x" * 70, "y" * 64, "日本語", "map"]
    texts = [draw.choice([" ", ", ", "\n"]).join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(150)]
    return [*texts, None, "", " ", "?!", "one", texts[0], texts[0], "z" * 100_000, "stone " * 20_000]


def buckets_of(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOW))
    return [zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)


def test_draw_equals_a_plain_version(spark):
    texts, target = made_up_texts(), ["the harbour of stone", None, "map map map 日本語"]
    docs = spark.createDataFrame([(i * 3, t, None, None, None) for i, t in enumerate(texts)], SCHEMA).repartition(4)
    found = {r["doc_id"]: tuple(r)[1:] for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    corpus, wanted = (Counter(b for t in some for b in buckets_of(t)[0]) for some in (texts, target))
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    scores = {}
    for i, text in enumerate(texts):
        own, n_words = buckets_of(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{i * 3}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scores[i * 3] = (len(own), weight, score, n_words >= 20)
    ranked = sorted((i for i, x in scores.items() if x[3]), key=lambda i: (-scores[i][2], i))
    rank = {i: n for n, i in enumerate(ranked[: len(ranked) * 25 // 100], 1)}
    assert found == {i: (*x[:3], rank.get(i)) for i, x in scores.items()}


@pytest.mark.parametrize("k", [0, 1, 7, 250, 499, 500, 900, 2000])
def test_cutoff_among_ties_and_repeated_rows(spark, k):
    draw = random.Random(k)
    rows = [(draw.choice([1, 5, 5, 5, draw.randint(-50, 50)]), draw.choice([None, draw.randint(0, 300)])) for _ in range(900)]
    df = spark.createDataFrame(rows, "score long, id long").repartition(6)
    order = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or 0))
    expected = order[:k]
    expected += [r for r in order[k:] if expected and r == expected[-1]]
    assert Counter(map(tuple, df.where(highest(df, k, sorted_at_once=5)).collect())) == Counter(expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).count() == 0
    some = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert {r["rank"] for r in resample(some, none).collect()} == {None}

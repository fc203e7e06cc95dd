"""Operators on documents against plain Python versions, over small made-up rows."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from mercato.llm import byte_bpe, decontaminate, domain_score, language, licenses, line_dedup, packed_ids, queries, sharding, simhash, spot_signatures
from mercato.llm.components import connected_components
from mercato.llm.storage import work_path

SCHEMA = "doc_id long, text string, lang string, shard int, fingerprint string, id long"  # the last three clash with results
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts():
    draw = random.Random(5)
    words = ["the", "of", "harbour", "Lantern", "river", "stone", "and", "quiet", "Été", "éTÉ", "map", "seven"]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(40)]
    texts += [None, "", " ", "\n\n", "12 !!", "shared line here\nown words", " SHARED line here\t\nshort\nshort", texts[0], texts[0], texts[1] + " map"]
    return texts + ["stone " * 5000, "x" * 3000, "日本語 テキスト", "<|endoftext|> end"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7, t, "en" if t else None, None, None, None) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def test_shards_are_gapless_and_even(spark, docs):
    found = sharding.shard_documents(docs, 3).collect()
    assert len(found) == docs.count()
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    texts = texts_of(docs)
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in found)
    assert sharding.shard_documents(docs.limit(0), 3).count() == 0


def test_words_are_counted_without_spaces(spark):
    texts = {"日本語テキスト": 7, "river\tstone\nmap  7": 4, "Été, été!": 2, "": 0}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["words"] for r in sharding.shard_documents(rows, 2).orderBy("doc_id").collect()] == list(texts.values())


def test_a_group_larger_than_a_shard_is_spread(spark):
    copies = spark.range(900).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 600, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = [r["count"] for r in sharding.shard_documents(copies, 3).groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 30


def test_byte_bpe_equals_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    definition = byte_bpe.read_definition(spark, path)
    ids = docs.select("doc_id", byte_bpe.encode("text", definition).alias("ids"))
    found, texts = by_id(ids.withColumn("back", byte_bpe.decode("ids", definition))), texts_of(docs)
    for i, text in texts.items():
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == reference.encode(text or "", add_special_tokens=False).ids
        assert found[i]["back"] == (text or "")


def test_packed_ids_come_back_in_order(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference, packs = tokenizers.Tokenizer.from_file(path), work_path(spark, "test-packs")
    packed_ids.write_packed_ids(docs, byte_bpe.read_definition(spark, path), packs, end_id=1)
    found, start = by_id(packed_ids.read_packed_ids(spark, packs)), 0
    for i, text in sorted(texts_of(docs).items()):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 1]
        assert (found[i]["start"], np.frombuffer(found[i]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    assert packed_ids.read_document(spark, packs, 7).tolist() == np.frombuffer(found[7]["ids"], "<u4").tolist()
    assert packed_ids.read_document(spark, packs, 8) is None


def test_texts_to_pack_are_encoded_in_small_batches(spark, docs, tmp_path):
    pytest.importorskip("tokenizers")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    try:
        spark.conf.set(setting, "10000")
        assert queries.packed_token_ids(spark, str(tmp_path)).count() == docs.count()
        assert int(spark.conf.get(setting)) <= 1000
    finally:
        spark.conf.set(setting, before)


def test_viterbi_equals_every_sequence_tried():
    scores, penalty = np.random.default_rng(3).normal(size=(9, 3)).astype(np.float32), 0.8
    labels = language.best_labels(scores, np.array([4, 0, 5]), penalty)
    for first, last in ((0, 4), (4, 9)):
        total = lambda way: sum(scores[first + i, k] for i, k in enumerate(way)) - penalty * sum(a != b for a, b in zip(way, way[1:]))
        ways = np.stack(np.meshgrid(*[range(3)] * (last - first)), -1).reshape(-1, last - first)
        assert total(labels[first:last]) == pytest.approx(max(map(total, ways.tolist())), abs=1e-4)


def test_mixed_text_gets_a_span_for_each_language(spark):
    rows = [("the river and the stone were quiet", "en"), ("der Fluss und die Steine waren still", "de"), ("тихая река и камни", "ru")] * 3
    model = language.fit_languages(spark.createDataFrame([*rows, (None, "en"), ("x", None)], "text string, lang string"))
    mixed = "the river and the stone der Fluss und die Steine река"
    found = language.label_texts([mixed, None, "12 !", ""], model, 5.0)
    assert [mixed[a:b] for a, b, _ in found["spans"][0]] == ["the river and the stone", "der Fluss und die Steine", "река"]
    assert found["language"].tolist()[1:] == ["und"] * 3


def test_rare_languages_are_learned_beside_a_large_one(spark):
    rows = [(i, f"the river and stone {i}", "en") for i in range(3000)] + [(3000, "der Fluss", "de"), (3001, "тихая река", "ru")]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample_documents=20)
    assert model.languages == ("de", "en", "ru")
    copies = spark.createDataFrame([(i, "one text", "en") for i in range(3000)], "doc_id long, text string, lang string")
    assert language.fit_languages(copies, sample_documents=20).languages == ("en",)


def test_unlabelled_documents_with_letters_stay(spark, docs):
    kept = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in texts_of(docs).items() if any(map(str.isalpha, t or ""))}


def test_lines_stay_in_the_smallest_document(spark, docs):
    texts, owner = dict(sorted(texts_of(docs).items())), {}
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOW)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    found = by_id(line_dedup.drop_repeated_lines(docs))
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        assert (found[i]["lines"]["text"] or "", found[i]["lines"]["n_dropped"]) == ("\n".join(kept), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_benchmark_words_equal_a_plain_scan(spark, docs):
    texts = texts_of(docs)
    bench = {1: " ".join((texts[14] or "").split()[2:25]), 2: "日本語", 3: None, 4: "!!"}
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOW))
    windows = defaultdict(set)
    for item, text in bench.items():
        for i in range(max(1, len(words(text)) - 9)) if words(text) else ():
            windows[tuple(words(text)[i : i + 10])].add(item)
    found = by_id(decontaminate.find_benchmark_passages(docs, spark.createDataFrame(list(bench.items()), "item_id long, text string")))
    for i, text in texts.items():
        own, hit, items = words(text), set(), set()
        for window, of in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    items |= of
        assert (found[i]["n_words"], found[i]["n_hit"], set(found[i]["items"])) == (len(own), len(hit), items)


def test_documents_meet_their_benchmark_hits_as_plain_texts(spark):
    passage = "one two three four five six seven eight nine ten"
    benchmark = spark.createDataFrame([("b", passage)], "item_id string, text string")
    rows = spark.createDataFrame([(1, f"Zero {passage}", "x"), (1, "other", "y"), (None, None, "z")], "doc_id long, text string, n_hit string")
    found = decontaminate.find_benchmark_passages(rows.withColumnRenamed("n_hit", "own"), benchmark, keep=["own", "text"])
    assert {(r["own"], r["text"], r["n_words"]) for r in found.collect()} == {("x", f"Zero {passage}", 11), ("y", "other", 1), ("z", None, 0)}
    above, below = found._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter")
    assert "split(" in above and "split(" not in below


@pytest.mark.parametrize("crowd", [64, 1])
def test_simhash_groups_equal_all_pairs(spark, crowd):
    base = 0x0123456789ABCDEF
    values = sorted({base ^ (1 << a) ^ (1 << b) ^ (extra << 20) for a in range(0, 60, 9) for b in range(3, 64, 13) for extra in (0, 63, 4095)})
    fps = spark.createDataFrame([(v - (1 << 64) if v >> 63 else v,) for v in values], "fp long")
    group = {r["fp"]: r["fp"] for r in fps.collect()}
    near = [(a, b) for a in group for b in group if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 4]
    for _ in group:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    found = {r["node"]: r["component"] for r in connected_components(simhash.link_fingerprints(fps, 4, crowd)).collect()}
    assert {v: found.get(v, v) for v in group} == group


def test_simhash_signatures_are_not_broadcast(spark):
    fps = spark.range(100).select(F.xxhash64("id").alias("fp"))
    plan = simhash.link_fingerprints(fps, 4, 64)._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "Inner" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_simhash_counts_bits_of_repeated_shingles():
    text = "A b c d A b c d"
    shingles = [" ".join(text.lower().split()[i : i + 4]) for i in range(5)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.simhash(text, 4) & (1 << 64) - 1 == expected and simhash.simhash(None, 4) == simhash.simhash(" \n", 4) == 0


def test_spots_are_chains_after_common_words(spark, docs):
    common = {*spot_signatures.COMMON_WORDS, *".!?|\n"}
    made_up = spark.createDataFrame([(900, "The old and grey harbour. Stone map of the quiet river"), (901, "the of and")], "doc_id long, text string")
    rows = docs.select("doc_id", "text").union(made_up)
    for doc_id, text, n in rows.select("doc_id", "text", F.size(spot_signatures.spots(F.col("text")))).collect():
        words, after_common = [], True
        for token in re.findall(r"[^\W\d_]+|[.!?|\n]", (text or "").lower()):
            if token not in common:
                words.append((token, after_common))
            after_common = token in common
        chains = {(a, b) for (a, opens), (b, _) in zip(words, words[1:]) if opens}
        letters = re.search(r"[^\W\d_]", text or "")
        assert n == (len(chains) or bool(letters)), doc_id


def test_similar_fingerprints_equal_all_pairs(spark, docs):
    pairs, members = spot_signatures.similar_documents(docs, least=0.6)
    spots = {r["doc_id"]: frozenset(r["s"]) for r in docs.select("doc_id", spot_signatures.spots(F.col("text")).alias("s")).collect()}
    first = {s: min(i for i in spots if spots[i] == s) for s in spots.values()}
    expected = {(first[a], first[b]) for a in first for b in first if first[a] < first[b] and a and b and len(a & b) / len(a | b) >= 0.6}
    assert {(r["a"], r["b"]) for r in pairs.collect()} == expected
    assert {r["doc_id"]: r["class_id"] for r in members.collect()} == {i: first[s] for i, s in spots.items()}


def test_target_documents_score_lower(spark, docs):
    texts = spark.createDataFrame([(i, "stone river map" if i % 2 else "quiet harbour lantern") for i in range(60)] + [(99, None)], "doc_id long, text string")
    found = by_id(domain_score.score_documents(texts, texts.where("doc_id < 30 and doc_id % 2 = 1")))
    assert found[41]["difference"] < 0 < found[40]["difference"] and found[99]["difference"] is None


@pytest.mark.parametrize("chunk_tokens", [50, 1_000_000])
def test_domain_scores_count_every_bigram(spark, docs, chunk_tokens):
    tokens = {i: re.findall(r"\w+|[^\w\s]+", t or "") for i, t in texts_of(docs).items()}
    chosen, losses = set(sorted(tokens)[3:12]), {i: [] for i in tokens}
    n_words = len({w for own in tokens.values() for w in own})
    share = sum(len(tokens[i]) for i in chosen) / sum(map(len, tokens.values()))
    background = {r[0] for r in docs.where(domain_score.background_draw(F.col("doc_id")) < share).select("doc_id").collect()}
    for members in (chosen, background):
        pairs = Counter(p for i in members for p in zip([None, *tokens[i]], tokens[i]))
        words, before = Counter(), Counter()
        for (a, b), n in pairs.items():
            words[b] += n
            before[a] += n
        for i, own in tokens.items():
            alone = [(words[w] + 1) / (words.total() + n_words) for w in own]
            p = [0.7 * pairs[a, b] / before[a] + 0.3 * s if before[a] else s for a, b, s in zip([None, *own], own, alone)]
            losses[i].append(-np.log(p).mean() if own else None)
    target = docs.where(F.col("doc_id").isin(list(chosen)))
    found = by_id(domain_score.score_documents(docs, target, chunk_tokens=chunk_tokens))
    assert len(found) == len(tokens)
    for i, own in tokens.items():
        assert (found[i]["n_tokens"], found[i]["in_target"]) == (len(own), i in chosen)
        assert [found[i]["target_loss"], found[i]["background_loss"]] == (pytest.approx(losses[i]) if own else [None, None])


def test_keys_of_a_chunk_take_little_memory():
    draw = np.random.default_rng(5)
    words, tokens = draw.integers(0, 1 << 63, 20_000).astype("<u8"), draw.integers(0, 20_000, 200_000)
    tracemalloc.start()
    try:
        domain_score.references(words, tokens, np.full(400, 500))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * len(tokens)


def test_counts_of_a_key_that_a_chunk_holds_twice_are_added():
    def row(chunk, keys, counts):
        steps = np.diff(np.array(keys, "<u8"), prepend=np.uint64(0))
        counts = domain_score.packed(np.array(counts, "<u4"))
        return {"chunk": chunk, "range": 0, "keys": domain_score.packed(steps), "target": counts, "background": counts}

    found = domain_score.add_counts(pa.Table.from_pylist([row(1, [3, 3, 8], [1, 2, 4]), row(2, [3, 9], [5, 6])]))
    assert [domain_score.unpacked(t, "<i8").tolist() for t in found["target"].to_pylist()] == [[8, 8, 4], [8, 6]]
    assert found["n_words"].to_pylist() == [2, 0]


def test_licence_notices_are_named(spark, docs):
    notices = ["Some words here. Released under the MIT License. The river is quiet.", "licensed under CC BY-NC 4.0.", "All rights reserved.", "The stone is old.", None]
    classifier = licenses.fit_classifier(docs)
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(rows, classifier))
    assert [found[i]["license"] for i in range(5)] == ["mit", "cc-by-nc", "unknown", "none", "none"]


def test_reworded_and_wrapped_notices_are_named(spark, docs):
    notices = {  # made up for the test, but for the last, a common file header
        "Distributed under the MIT License.": ["mit"],
        "This software is available under the MIT License.": ["mit"],
        "Licensed under the BSD 2-Clause License.": ["bsd"],
        "Licensed under the GNU General Public License v3.0.": ["gpl"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["apache", "mit"],
        "The river is quiet\nReleased under CC BY-SA 4.0\nThe stone is old": ["cc-by-sa"],
        "Licensed under the Harbour Source License, version 1": ["unknown"],
        "She left with the map of the river": [],
        "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version.": ["lgpl"],
    }
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = by_id(licenses.find_licenses(rows, licenses.fit_classifier(docs)))
    assert {text: found[i]["licenses"] for i, text in enumerate(notices)} == notices

"""Balanced sharding by vector bin packing.

Documents with equal texts form a group. Groups are placed one after another,
largest first, each on the shard whose residual capacity in bytes, words and
rows has the highest dot product with the group's own needs.

Billions of groups cannot be placed one by one, so small groups are first
hashed into a fixed number of bundles, and a bundle is placed as a whole. A group
larger than the mean bundle is placed on its own, and one larger than half a
shard is spread over several shards. The driver sees at most a few rows for each
bundle, whatever the size of the corpus.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import stored

UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
WORD = rf"[{UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]+"


def place(needs: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each row of ``needs`` (share of the total in each dimension)."""
    residual = np.full((n_shards, needs.shape[1]), 1.0 / n_shards)
    shard = np.zeros(len(needs), dtype=np.int64)
    for i in np.argsort(-needs.max(axis=1), kind="stable"):
        shard[i] = best = int(np.argmax(residual @ needs[i]))
        residual[best] -= needs[i]
    return shard


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: Column | None = None,
    bundles: int = 8192,
) -> DataFrame:
    """Assign every row to one of ``n_shards`` shards of near equal size.

    Returns ``id_col``, size (UTF-8 bytes plus 1), words (runs of letters and
    digits, and each character of scripts without spaces, unless a column is given), text_crc32, shard and slot, the row's gapless
    position in its shard. A null text counts as an empty one; repeated rows and
    null ids are placed like any others; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    if words is None:
        words = F.regexp_count(text, F.lit(WORD))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            words.cast("long").alias("words"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_group"),
        ),
        "shard-rows",
    )
    sums = [F.sum("size").alias("size"), F.sum("words").alias("words"), F.count("*").alias("n")]
    total = rows.agg(*sums).first()
    totals = np.maximum([total["size"] or 0, total["words"] or 0, total["n"]], 1).astype(float)

    share = F.greatest(*[F.col(c) / F.lit(float(t)) for c, t in zip(("size", "words", "n"), totals)])
    large = rows.groupBy("text_group").agg(*sums).where(share > 1.0 / bundles).select("text_group", share.alias("share")).collect()
    cells, first = [], bundles
    for g in sorted(large, key=lambda g: g["text_group"]):
        n = math.ceil(g["share"] * bundles)
        cells.append((g["text_group"], first, n))
        first += n
    split = spark.createDataFrame(cells, "text_group long, first_cell int, n_cells int")
    own_cell = F.col("first_cell") + F.pmod(F.xxhash64("id"), F.col("n_cells"))
    rows = rows.join(F.broadcast(split), "text_group", "left").withColumn(
        "cell", F.coalesce(own_cell, F.pmod("text_group", F.lit(bundles))).cast("int")
    )

    counted = sorted(rows.groupBy("cell").agg(*sums).collect(), key=lambda c: c["cell"])
    whole = {}  # cells of one group that fits on a shard go there together
    for g, (_, start, n) in zip(sorted(large, key=lambda g: g["text_group"]), cells):
        if g["share"] <= 0.5 / n_shards:
            whole.update(dict.fromkeys(range(start, start + n), start))
    units: dict[int, np.ndarray] = {}
    for c in counted:
        key = whole.get(c["cell"], c["cell"])
        units[key] = units.get(key, np.zeros(3)) + np.array([c["size"], c["words"], c["n"]]) / totals
    shard_of = dict(zip(units, place(np.array(list(units.values())).reshape(-1, 3), n_shards).tolist()))
    placed, used = [], [0] * n_shards
    for c in counted:
        shard = shard_of[whole.get(c["cell"], c["cell"])]
        placed.append((c["cell"], shard, used[shard]))
        used[shard] += c["n"]
    places = spark.createDataFrame(placed, "cell int, shard int, first_slot long")
    in_cell = F.row_number().over(Window.partitionBy("cell").orderBy("id"))
    return rows.join(F.broadcast(places), "cell").select(
        F.col("id").alias(id_col), "size", "words", "text_crc32", "shard", (F.col("first_slot") + in_cell - 1).alias("slot")
    )

"""Near-duplicate documents by SimHash with deletion-variant signatures.

Two 64-bit fingerprints that differ in at most k bits are cut into k // 2 + 1
segments (two at least), so that one segment differs in at most one bit. Each fingerprint is
indexed under every segment with every single bit left out; fingerprints that
share such a signature are compared in full.

A signature that very many fingerprints share would compare too many pairs. Its
members are linked through midpoints instead: fingerprints at distance k or less
have a common point within k / 2 bits of both, and a point has a fixed number of
neighbours at most. This is exact, and linear in the number of members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.components import connected_components
from mercato.llm.storage import stored

BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """Fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # of bytes: ASCII only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        part = words[start : start + BLOCK + shingle_words - 1]
        if len(part) > shingle_words:
            shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        else:
            shingles = [b" ".join(part)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: str | Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column over shingles of words, repeats included."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def segment_signatures(fp: Column, max_bits: int) -> Column:
    """Array of signatures: each segment with each of its bits left out.

    A signature is one long: the rest of the segment, then the position of the bit that
    was left out. Segments have 32 bits at most, so both fit.
    """
    n = max(2, max_bits // 2 + 1)
    cuts = [round(64 * i / n) for i in range(n + 1)]
    found = []
    for low, high in zip(cuts, cuts[1:]):
        for bit in range(low, high):
            others = ((1 << (high - low)) - 1) & ~(1 << (bit - low))
            rest = F.shiftrightunsigned(fp, low).bitwiseAND(F.lit(others).cast("long"))
            found.append(F.shiftleft(rest, 6).bitwiseOR(F.lit(bit).cast("long")))
    return F.array(*found)


def midpoints(fp: Column, radius: int) -> Column:
    """Array of all values within ``radius`` bits of a fingerprint."""
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    masks = [signed(sum(1 << b for b in bits)) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return F.transform(F.lit(masks), lambda mask: fp.bitwiseXOR(mask))


def link_fingerprints(fps: DataFrame, max_bits: int, crowd: int) -> DataFrame:
    """Links a, b between distinct values of column ``fp``, enough to connect all
    that are within ``max_bits`` bits of each other."""
    signatures = fps.select("fp", F.explode(segment_signatures(F.col("fp"), max_bits)).alias("signature"))
    crowded = stored(signatures.groupBy("signature").count().where(F.col("count") > crowd).select("signature"), "crowded")
    alone = signatures.join(crowded, "signature", "left_anti")
    # Size estimates leave out that each fingerprint becomes many signatures, so a broadcast would not fit.
    other = alone.withColumnRenamed("fp", "other").hint("merge")
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits
    compared = alone.join(other, "signature").where((F.col("fp") < F.col("other")) & near)
    compared = compared.select(F.col("fp").alias("a"), F.col("other").alias("b"))

    members = signatures.join(crowded, "signature", "left_semi").select("fp").distinct()
    around = members.select("fp", F.explode(midpoints(F.col("fp"), max_bits // 2)).alias("point"))
    previous = F.lag("fp").over(Window.partitionBy("point").orderBy("fp"))
    chained = around.select(previous.alias("a"), F.col("fp").alias("b")).where("a is not null")
    return compared.unionByName(chained).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    crowd: int = 64,
) -> DataFrame:
    """Fingerprint of every row and the smallest id it is linked to, itself included.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits (an
    even number), directly or through others. Texts without words have fingerprint
    0. Returns ``id_col``, fingerprint (long) and component_id, one row for each
    row of ``docs``; a null id is never the smallest unless its group has no other.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even")
    rows = stored(docs.select(F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("fp")), "fingerprints")
    groups = stored(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "fingerprint-groups")
    components = connected_components(link_fingerprints(groups, max_bits, crowd))
    linked = groups.join(components, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component")
    )
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = linked.join(smallest, "component").select("fp", "component_id")
    return rows.join(labels, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")

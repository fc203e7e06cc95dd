"""Surrogate keys and hash keys.

Keys are deterministic functions of business values, so a rebuild from the
same landing data yields the same keys (no sequences, no monotonically
increasing ids).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_SENTINEL = "_null_"
TS_TEXT = "yyyy-MM-dd HH:mm:ss.SSS"


def _as_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_SENTINEL))


def surrogate_key(*cols) -> Column:
    """Hex MD5 over the pipe-joined values; NULL is a fixed sentinel so keys never collapse."""
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        parts.append(_as_text(c))
    return F.md5(F.concat_ws("|", *parts))


def version_key(key_col, valid_from_col) -> Column:
    """Key of one Type 2 version: natural key and the version start as text."""
    key_col = F.col(key_col) if isinstance(key_col, str) else key_col
    valid_from_col = F.col(valid_from_col) if isinstance(valid_from_col, str) else valid_from_col
    return surrogate_key(key_col, F.date_format(valid_from_col, TS_TEXT))


def packed_key(key) -> Column:
    """A hex MD5 as its 16 bytes, half as large; any other text follows 17 zero bytes."""
    key = F.col(key) if isinstance(key, str) else key
    raw = F.unhex(key)
    return F.when((F.length(key) == 32) & (F.lower(F.hex(raw)) == key), raw).otherwise(F.concat(F.lit(bytes(17)), key.cast("binary")))


def unpacked_key(packed) -> Column:
    """The text that ``packed_key`` packed."""
    packed = F.col(packed) if isinstance(packed, str) else packed
    return F.when(F.octet_length(packed) == 16, F.lower(F.hex(packed))).otherwise(F.substring(packed, 18, 1 << 30).cast("string"))


def shuffled_with_packed_keys(df: DataFrame, shuffle: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``shuffle`` applied to ``df`` while its surrogate keys, which hardly compress, are packed."""
    keys = [name for name, kind in df.dtypes if kind == "string" and name.endswith(("_sk", "_line_key"))]
    return shuffle(df.withColumns({k: packed_key(k) for k in keys})).withColumns({k: unpacked_key(k) for k in keys}) if keys else shuffle(df)


def binary_hash_key(*cols) -> Column:
    """16-byte MD5 (BINARY) over the pipe-joined values, as used by vault hubs and links."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.unhex(F.md5(F.concat_ws("|", *parts)))


def attribute_hash(*cols) -> Column:
    """Change-detection hash where NULL and '' are treated alike."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def date_key(c) -> Column:
    """yyyyMMdd as a BIGINT."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "yyyyMMdd").cast("bigint")

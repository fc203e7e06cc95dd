"""Exact byte-pair encoding in linear time, and decoding through an offset table.

An Aho-Corasick automaton finds every vocabulary entry inside a piece of text.
The encoder takes the longest entry at each position and steps back to a shorter
one where two neighbours could not stand side by side: the merge rules, applied in
order, would have joined their parts across the boundary. What is left is the
one sequence that the merge rules themselves produce.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Unicode white space, written for a character class.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Text between white space, with the one space before it, can be encoded by itself.
UNIT = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
NEVER = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes
    for themselves, the others, in order, for code points from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Entries of a byte-level vocabulary in the tokenizers library's format."""

    def __init__(self, definition: str):
        self.spec = json.loads(definition)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.words = {w: i for w, i in self.spec["model"]["vocab"].items() if w not in self.special}
        self.entries = {i: bytes(letters[c] for c in w) for w, i in self.words.items()}
        self.size = max([*self.entries, *self.special.values()], default=-1) + 1


class Decoder:
    """All entries in one byte string, with the offset and length of each."""

    def __init__(self, definition: str):
        vocabulary = Vocabulary(definition)
        named = vocabulary.entries | {i: text.encode() for text, i in vocabulary.special.items()}
        entries = [named.get(i, b"") for i in range(vocabulary.size)]
        self.entry_bytes = np.frombuffer(b"".join(entries), np.uint8)
        self.lengths = np.array([len(e) for e in entries], np.int64)
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def decode(self, ids: bytes | None) -> str:
        """Text of ids in the form that the encoder returns."""
        tokens = np.frombuffer(ids or b"", "<u4")
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        where = np.repeat(self.offsets[tokens] - ends + lengths, lengths)
        where += np.arange(len(where))
        return self.entry_bytes[where].tobytes().decode("utf-8", "replace")


class Encoder:
    """Exact encoder; remembers up to ``max_cached`` words and pairs."""

    def __init__(self, definition: str, max_cached: int = 300_000):
        vocabulary = Vocabulary(definition)
        self.special, words, size = vocabulary.special, vocabulary.words, vocabulary.size
        self.ids = {b: i for i, b in vocabulary.entries.items()}
        self.made, self.left, self.right = [-1] * size, list(range(size)), list(range(size))
        self.merge_rank: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(vocabulary.spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            left, right, joined = words[a], words[b], words[a + b]
            self.merge_rank[left, right] = rank
            if self.made[joined] < 0:
                self.made[joined], self.left[joined], self.right[joined] = rank, left, right

        self.automaton = ahocorasick.Automaton()
        for b, i in self.ids.items():
            self.automaton.add_word(b.decode("latin-1"), (len(b), i))
        self.automaton.make_automaton()

        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.pairs: dict[tuple[int, int], bool] = {}
        self.units = UnitCache(self, max_cached)
        self.max_cached = max_cached

    def compatible(self, a: int, b: int) -> bool:
        """Whether the merge rules leave ``a`` and ``b`` side by side.

        Undoes the later of the two entries' merges step by step. At each step the
        parts next to the boundary must not have a merge that comes before the
        ones that took them into their own entries.
        """
        known = self.pairs.get((a, b))
        if known is not None:
            return known
        key, a_until, b_until = (a, b), NEVER, NEVER
        while True:
            rank = self.merge_rank.get((a, b), NEVER)
            if rank < a_until and rank <= b_until:
                found = False
                break
            if self.made[a] < 0 and self.made[b] < 0:
                found = True
                break
            if self.made[a] > self.made[b]:
                a_until, a = self.made[a], self.right[a]
            else:
                b_until, b = self.made[b], self.left[b]
        if len(self.pairs) >= self.max_cached:
            self.pairs.clear()
        self.pairs[key] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ids.get(piece)
        if whole is not None:
            return [whole]
        n = len(piece)
        entries: list[list[tuple[int, int]]] = [[] for _ in range(n + 1)]  # by start, shortest first
        for end, entry in self.automaton.iter(piece.decode("latin-1")):
            entries[end - entry[0] + 1].append(entry)
        dead = bytearray(n + 1)  # positions from which the rest cannot be encoded
        tokens: list[int] = []
        taken: list[tuple[int, int]] = []  # where each token starts, and which entry it is there
        at, choice = 0, len(entries[0]) - 1
        while at < n:
            while choice >= 0:
                length, token = entries[at][choice]
                if not dead[at + length] and (not tokens or self.compatible(tokens[-1], token)):
                    break
                choice -= 1
            if choice >= 0:
                tokens.append(token)
                taken.append((at, choice))
                at += length
                choice = len(entries[at]) - 1
            elif not tokens:
                raise ValueError("the vocabulary does not cover every byte")
            else:
                dead[at] = 1
                tokens.pop()
                at, choice = taken.pop()
        return tokens

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for null or empty text."""
        if not text:
            return b""
        if self.split_special is None or not any(s in text for s in self.special):
            return b"".join(map(self.units.__getitem__, UNIT.findall(text)))
        parts = self.split_special.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if k % 2 else b"".join(map(self.units.__getitem__, UNIT.findall(p)))
            for k, p in enumerate(parts)
        )


class UnitCache(dict):
    """Ids of the units met so far; starts anew when it is full."""

    def __init__(self, bpe: Encoder, most: int):
        super().__init__()
        self.bpe, self.most = bpe, most

    def __missing__(self, unit: str) -> bytes:
        ids = [i for p in PIECE.findall(unit) for i in self.bpe.encode_piece(p.encode("utf-8", "replace"))]
        found = np.array(ids, "<u4").tobytes()
        if len(unit) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[unit] = found
        return found


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder for each vocabulary in a Python process."""
    return Encoder(definition)


@lru_cache(maxsize=2)
def decoder(definition: str) -> Decoder:
    return Decoder(definition)


def read_definition(spark: SparkSession, path: str) -> Broadcast:
    """The vocabulary file's text, sent to every executor (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: str | Column, definition: Broadcast) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Names of special tokens in a text become
    those tokens, as in the tokenizers library.
    """

    @F.pandas_udf("binary")
    def encoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(definition.value)
        for texts in batches:
            yield pd.Series([bpe.encode(t) for t in texts], dtype=object)

    return encoded(text)


def decode(ids: str | Column, definition: Broadcast) -> Column:
    """Text of a column of packed ids; empty for null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = decoder(definition.value)
        for packed in batches:
            yield pd.Series([table.decode(i) for i in packed], dtype=object)

    return decoded(ids)

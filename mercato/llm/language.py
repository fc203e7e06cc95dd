"""Language labels for spans of mixed-language text.

A word's script narrows the candidate languages. Each candidate scores the word by
its character trigrams, and the Viterbi algorithm finds the sequence of languages
with the best total score, where every change of language costs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 16
UNDETERMINED = "und"
CHUNK = 1 << 20
IMPOSSIBLE = -1e4

# First and last code points of the main scripts.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F), (0x8A0, 0x8FF)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2A6DF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7A3)],
}


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, its lower case, its script's number."""
    letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x3000):
        if len(small := chr(c).lower()) == 1:
            lower[c] = ord(small)
    script = np.zeros(0x110000, np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    return letter, lower, script


@dataclass(frozen=True)
class Words:
    """All words of some texts in a row: first and last-plus-one character, and text."""

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> Words:
        """Texts are joined by one character that is no letter."""
        codes = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le", "replace"), np.uint32)
        change = np.flatnonzero(np.diff(character_tables()[0][codes].view(np.int8))) + 1
        return Words(codes, change[::2], change[1::2])

    def chunks(self) -> Iterator[tuple[int, int]]:
        """Ranges of words that span about CHUNK characters each."""
        first = 0
        while first < len(self.start):
            last = max(first + 1, int(np.searchsorted(self.start, self.start[first] + CHUNK)))
            yield first, last
            first = last

    def trigrams(self, first: int, last: int) -> np.ndarray:
        """Bucket of the trigram around each letter of a range of words."""
        letter, lower, _ = character_tables()
        codes = self.codes[self.start[first] - 1 : self.end[last - 1] + 1]
        is_letter = letter[codes]
        c = np.where(is_letter, lower[codes], 0).astype(np.uint32)
        mixed = c[:-2] * np.uint32(0x9E3779B1) + c[1:-1] * np.uint32(0x85EBCA6B) + c[2:] * np.uint32(0xC2B2AE35)
        return (mixed >> np.uint32(32 - BUCKET_BITS))[is_letter[1:-1]]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_share: np.ndarray  # of each trigram bucket, by language
    uses_script: np.ndarray  # by script and language

    def word_scores(self, words: Words) -> np.ndarray:
        scores = np.zeros((len(words.start), len(self.languages)), np.float32)
        lengths = words.end - words.start
        for first, last in words.chunks():
            own = lengths[first:last]
            letters = self.log_share[words.trigrams(first, last)]
            scores[first:last] = np.add.reduceat(letters, np.cumsum(own) - own, axis=0)
        script = character_tables()[2][words.codes[words.start]]
        scores[~self.uses_script[script]] += IMPOSSIBLE
        return scores


def count_letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts by language; scripts are counted under negative buckets."""
    for batch in batches:
        frame = batch.to_pandas()
        for language, group in frame.groupby("language"):
            words = Words.of(group["text"].tolist())
            counts = np.zeros(1 << BUCKET_BITS, np.int64)
            for first, last in words.chunks():
                counts += np.bincount(words.trigrams(first, last), minlength=len(counts))
            scripts = np.bincount(character_tables()[2][words.codes[words.start]], minlength=len(SCRIPTS) + 1)
            used, scripts_used = np.flatnonzero(counts), np.flatnonzero(scripts)
            buckets = np.concatenate([used, -1 - scripts_used])
            n = np.concatenate([counts[used], scripts[scripts_used]])
            yield pa.RecordBatch.from_pydict({"language": [language] * len(n), "bucket": buckets, "n": n})


def fit_languages(
    docs: DataFrame, text_col: str = "text", language_col: str = "lang", sample_documents: int = 20_000, most_languages: int = 1000
) -> LanguageModel:
    """Learn every language that labels a document with letters.

    Fits on all documents of a language with up to ``sample_documents`` of them, and on
    about that many of any other, drawn at random. Only text and label are read. Rows
    without a letter or a label are left out. A column with more than
    ``most_languages`` different labels is refused: it holds something else.
    """
    labelled = docs.select(F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    labelled = labelled.where(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = labelled.groupBy("language").count().limit(most_languages + 1).collect()
    if len(sizes) > most_languages:
        raise ValueError(f"{language_col} has more than {most_languages} different labels")
    sizes = docs.sparkSession.createDataFrame(sizes, "language string, n long")
    chosen = labelled.join(F.broadcast(sizes), "language").where(F.rand(7) * F.col("n") < sample_documents).select("language", "text")
    counts = (
        chosen.mapInArrow(count_letters, "language string, bucket long, n long")
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = tuple(sorted(counts["language"].unique()))
    table = np.zeros((1 << BUCKET_BITS, len(languages)))
    scripts = np.zeros((len(SCRIPTS) + 1, len(languages)))
    column = counts["language"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    bucket, n = counts["bucket"].to_numpy(np.int64), counts["n"].to_numpy(float)
    table[bucket[bucket >= 0], column[bucket >= 0]] = n[bucket >= 0]
    scripts[-1 - bucket[bucket < 0], column[bucket < 0]] = n[bucket < 0]
    log_share = np.log((table + 0.5) / (table + 0.5).sum(0))
    uses = scripts >= 0.01 * scripts.sum(0)
    uses[~uses.any(1)] = True  # a script that no language uses tells nothing
    return LanguageModel(languages, log_share.astype(np.float32), uses)


def best_labels(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of several texts at once.

    ``scores`` holds all texts' words in a row, ``lengths`` their numbers of words.
    """
    n, k = scores.shape
    first = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")  # texts longer than i words
    first = first[order]
    came = np.zeros((n, k), np.uint8 if k < 256 else np.int32)  # label of the word before, on the best way here
    own = np.arange(k)
    total = np.zeros((len(lengths), k), np.float32)
    for i, m in enumerate(active):
        at, before = first[:m] + i, total[:m]
        top = before.argmax(1)
        changed = before[np.arange(m), top] - penalty
        stays = before >= changed[:, None]
        came[at] = np.where(stays, own, top[:, None])
        total[:m] = np.where(stays, before, changed[:, None]) + scores[at]
        total[:m] -= total[:m].max(1, keepdims=True)
    labels = np.zeros(n, np.int64)
    state = total.argmax(1)
    for i in range(len(active) - 1, -1, -1):
        m = active[i]
        at = first[:m] + i
        labels[at] = state[:m]
        state[:m] = came[at, state[:m]]
    return labels


def label_texts(texts: list[str | None], model: LanguageModel, penalty: float) -> pd.DataFrame:
    """Main language, its share of the letters, and the spans of each text."""
    texts = [t or "" for t in texts]
    words = Words.of(texts)
    text_start = np.cumsum([1, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(words.start, text_start)
    n_words = np.diff(bounds)
    found = pd.DataFrame({"language": UNDETERMINED, "score": 0.0, "spans": [[] for _ in texts]}, index=range(len(texts)))
    if not model.languages or not len(words.start):
        return found
    labels = best_labels(model.word_scores(words), n_words, penalty)
    text_of = np.repeat(np.arange(len(texts)), n_words)
    letters = np.zeros((len(texts), len(model.languages)))
    np.add.at(letters, (text_of, labels), words.end - words.start)
    named = n_words > 0
    names = np.array(model.languages, dtype=object)
    found.loc[named, "language"] = names[letters.argmax(1)[named]]
    found.loc[named, "score"] = letters.max(1)[named] / letters.sum(1)[named]
    new = np.flatnonzero(np.diff(text_of, prepend=-1) | np.diff(labels, prepend=-1))
    last = np.append(new[1:], len(labels)) - 1
    begin, end = words.start[new] - text_start[text_of[new]], words.end[last] - text_start[text_of[new]]
    for text, *span in zip(text_of[new].tolist(), begin.tolist(), end.tolist(), names[labels[new]]):
        found.at[text, "spans"].append(tuple(span))
    return found


def language(text: str | Column, model: LanguageModel, penalty: float = 12.0) -> Column:
    """Struct of language, score and spans for a text column.

    ``language`` labels most letters and ``score`` is its share of them; a text that
    is null or has no letter is ``und`` with score 0. ``spans`` lists start, end (in
    characters) and language of each stretch in one language.
    """

    @F.pandas_udf("language string, score double, spans array<struct<start: int, end: int, language: string>>")
    def labelled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield label_texts(texts.tolist(), model, penalty)

    return labelled.asNondeterministic()(text)  # else Spark may run it once for each use

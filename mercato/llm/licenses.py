"""Finds licence notices in documents and names the licence family.

A logistic regression over words and word pairs gives every paragraph a licence
family, ``unknown`` for other licence text, or ``none``. Licence text belongs to
the families whose own names or phrases it holds, however the rest is worded. Without any,
the given family is accepted only above a probability calibrated on held-out paragraphs,
and if the paragraph also holds most word pairs of one of the family's templates; otherwise
it becomes ``unknown``.
Scoring runs in Spark's own expressions and its machine-learning library.
"""

from __future__ import annotations

import random
import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NONE, UNKNOWN = "none", "unknown"

# Notices and characteristic sentences of each licence family.
TEMPLATES = {
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT license",
        "This project is licensed under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Released under the Apache License 2.0",
        "you may not use this file except in compliance with the License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU GPL version 2 or later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "public-domain": [
        "Released under CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    UNKNOWN: [
        "All rights reserved",
        "Licensed under the terms of the vendor's end user license agreement",
        "This software is proprietary and may not be copied or redistributed without written consent",
        "Licensed under the Community Source License, version 1",
        "Use of this material is subject to the license agreement",
        "Distributed under a custom license, see the file for its terms",
        "Permission to reproduce this article must be obtained from the publisher",
    ],
}

# What only notices of one family say, as patterns over lower-case words with single spaces.
NAMES = {
    "mit": r"\b(mit|expat) licen[sc]e|\bidentifier (.{0,40} )?mit\b|\bunder (the )?(terms of )?(the )?mit\b"
    r"|hereby granted free of charge to any person obtaining a copy|this permission notice shall be included",
    "apache": r"\bapache (software )?licen[sc]e|\bapache (v|version )?[12]\b",
    "gpl": r"\bgnu general public|(?<!lesser |library |affero )\bgeneral public licen[sc]e|\bgpl(v?\d)?\b",
    "lgpl": r"\b(lesser|library) general public|\blgpl(v?\d)?\b",
    "agpl": r"\baffero general public|\bagpl(v?\d)?\b",
    "bsd": r"\bbsd (licen[sc]e|style|\d|two|three)|\b(\d clause|new|simplified|modified) bsd\b"
    r"|redistribution and use in source and binary forms|endorse or promote products derived from this software",
    "mpl": r"\bmozilla public licen[sc]e|\bmpl (v|version )?\d",
    "cc-by": r"\bcc by\b(?! (sa|nc|nd)\b)|\bcreative commons attribution\b(?! (share|non|no))",
    "cc-by-sa": r"\bcc by sa\b|\bcommons attribution share ?alike",
    "cc-by-nc": r"\bcc by nc\b|\bcommons attribution non ?commercial",
    "public-domain": r"\bcc0\b|\bunlicense\b|\b(in|into|to) the public domain|\bwaived all copyright",
}
# Words that make a paragraph with such a name a notice, whatever else it speaks of.
GRANT = r"\b((licen[sc]ed|released|distributed|available) under|released into|dedicated to|spdx license identifier)\b"


def paragraphs(text: Column) -> Column:
    """Array of a text's paragraphs: cut at blank lines, ends of sentences, and before a
    capital after a line whose last sign is none that a wrapped sentence has there."""
    return F.split(text, r"(?<=[.!?])\s+|\n\s*\n|(?<=[^\p{L}\p{N}\s,;:()\[\]/&'\"-])\n(?=\p{Lu})")


def word_list(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def word_pairs(words: Column) -> Column:
    return F.when(F.size(words) > 1, F.array_distinct(F.zip_with(
        F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1), lambda a, b: F.concat_ws(" ", a, b)
    ))).otherwise(words)


def training_rows(background: list[str], seed: int) -> list[tuple[str, str, bool]]:
    """Label, text and whether the row is held out: templates as they stand, with words
    lost, and inside other text; and the other texts by themselves."""
    draw = random.Random(seed)
    rows = [(NONE, text) for text in background]
    for family, templates in TEMPLATES.items():
        for template in templates:
            for copy in range(30):
                words = [w for w in template.split() if copy % 3 == 0 or draw.random() > 0.08]
                around = [draw.choice(background).split() if background and copy % 2 else [] for _ in range(2)]
                rows.append((family, " ".join([*around[0][-20:], *words, *around[1][:60]])))
    return [(label, text, draw.random() < 0.3) for label, text in rows]


class LicenseClassifier:
    """Fitted classifier with its calibrated acceptance threshold."""

    def __init__(self, model: PipelineModel, labels: list[str], threshold: float):
        self.model, self.labels, self.threshold = model, labels, threshold

    def scored(self, rows: DataFrame) -> DataFrame:
        """Adds label, its probability and those of all labels to rows with a column ``words``."""
        found = self.model.transform(rows).withColumn("_p", vector_to_array("probability"))
        probability = F.array_max("_p")
        label = F.element_at(F.lit(self.labels), F.array_position("_p", probability).cast("int"))
        return found.withColumn("label", label).withColumn("p", probability).select(*rows.columns, "label", "p", F.col("_p").alias("chances"))


def fit_classifier(docs: DataFrame, text_col: str = "text", sample_paragraphs: int = 3_000, seed: int = 7) -> LicenseClassifier:
    """Train on the templates and on at most ``sample_paragraphs`` paragraphs of the corpus
    that do not speak of licences, taken from documents chosen by a hash of their text."""
    share = min(1.0, sample_paragraphs / max(1, docs.count()))
    chosen = docs.where(F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = chosen.select(F.explode(F.slice(F.shuffle(paragraphs(F.col(text_col)), seed), 1, 3)).alias("text")).limit(sample_paragraphs)
    speaks = re.compile("licen[sc]|copyright|rights reserved|redistribut|public domain", re.I)
    background = sorted(r["text"][:1000] for r in sample.collect() if not speaks.search(r["text"]))
    rows = docs.sparkSession.createDataFrame(training_rows(background, seed), "name string, text string, held_out boolean")
    rows = rows.withColumn("words", word_list(F.col("text"))).coalesce(4).cache()
    known = StringIndexer(inputCol="name", outputCol="number", stringOrderType="alphabetAsc").fit(rows)
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        CountVectorizer(inputCol="words", outputCol="word_vector", binary=True, minDF=10),
        CountVectorizer(inputCol="pairs", outputCol="pair_vector", binary=True, minDF=10),
        VectorAssembler(inputCols=["word_vector", "pair_vector"], outputCol="vector"),
        LogisticRegression(featuresCol="vector", labelCol="number", regParam=0.001, elasticNetParam=0.5, standardization=False, maxIter=60),
    ]
    model = Pipeline(stages=stages).fit(known.transform(rows.where("not held_out")))
    fitted = LicenseClassifier(model, list(known.labels), 0.0)
    wrong = fitted.scored(rows.where("held_out").select("name", "words")).where(F.col("label") != F.col("name"))
    wrong = wrong.where(~F.col("label").isin(NONE, UNKNOWN)).agg(F.percentile("p", F.lit(0.9))).first()[0]
    rows.unpersist()
    return LicenseClassifier(model, list(known.labels), max(0.5, wrong or 0.0))


def find_licenses(
    docs: DataFrame, classifier: LicenseClassifier, id_col: str = "doc_id", text_col: str = "text", least_overlap: float = 0.8
) -> DataFrame:
    """Licence families named in each document.

    Returns ``id_col``, license (the surest family; ``unknown`` if there is other licence
    text only, ``none`` if there is none), score (its probability, null for ``none``),
    licenses (all families found) and notices (their paragraphs), one row for each row
    of ``docs``. A null or empty text has none; rows that share an id share their notices.
    """
    spark = docs.sparkSession
    parts = docs.select(F.col(id_col).alias("id"), F.explode(paragraphs(F.col(text_col))).alias("notice"))
    parts = parts.withColumn("words", word_list(F.col("notice")))
    said = F.array_join("words", " ")
    found = classifier.scored(parts).where((F.col("label") != NONE) | said.rlike(GRANT))
    found = found.withColumn("named", F.array_compact(F.array(*[F.when(said.rlike(own), F.lit(family)) for family, own in NAMES.items()])))
    found = found.where((F.col("label") != NONE) | (F.size("named") > 0))

    templates = spark.createDataFrame([(f, t) for f, ts in TEMPLATES.items() if f != UNKNOWN for t in ts], "label string, template string")
    templates = templates.groupBy("label").agg(F.collect_list(word_pairs(word_list(F.col("template")))).alias("templates"))
    pairs = word_pairs(F.col("words"))
    overlap = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, pairs)) / F.size(t)))
    confirmed = (F.col("p") >= classifier.threshold) & (overlap >= least_overlap)
    found = found.join(F.broadcast(templates), "label", "left")
    chance = lambda family: F.element_at("chances", F.array_position(F.lit(classifier.labels), family).cast("int"))
    by_name = F.transform("named", lambda family: F.struct(family.alias("label"), chance(family).alias("p")))
    by_template = F.array(F.struct(F.when(confirmed, F.col("label")).otherwise(UNKNOWN).alias("label"), F.col("p").alias("p")))
    found = found.select("id", "notice", F.inline(F.when(F.size("named") > 0, by_name).otherwise(by_template)))

    best = F.max_by(F.struct("label", "p"), F.struct(F.col("label") != UNKNOWN, "p", "label"))
    by_doc = found.groupBy(F.col("id").alias("found_in")).agg(
        best.alias("best"), F.array_sort(F.collect_set("label")).alias("licenses"), F.array_sort(F.collect_set("notice")).alias("notices")
    )
    joined = docs.select(F.col(id_col).alias("id")).join(by_doc, F.col("id").eqNullSafe(F.col("found_in")), "left")
    empty = F.array().cast("array<string>")
    return joined.select(
        F.col("id").alias(id_col), F.coalesce("best.label", F.lit(NONE)).alias("license"), F.col("best.p").alias("score"),
        F.coalesce("licenses", empty).alias("licenses"), F.coalesce("notices", empty).alias("notices"),
    )

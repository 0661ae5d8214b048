"""Licence notices in documents: a trained classifier, confirmed by comparison with templates.

Paragraphs are judged sentence by sentence.  Sparse counts of words and word pairs go
into a multinomial logistic regression over licences, each version being a class of its own,
and an ``unknown`` class.  It is trained here on sentences of the licence texts, shortened or
extended, and on the ways in which authors name a licence.  A licence
needs at least the probability that separates licences from unknown sentences in the
variants held back from training; below it the notice is ``unknown``.  A predicted
licence is confirmed if a template of it shares enough of its word runs.

Only sentences with a word that every notice and licence passage has are judged (``HINT``).
Null and empty texts have none, and repeated rows each report their notices.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm.storage import prepare

UNKNOWN = "unknown"
#: How authors name each licence; a GPL notice without a version is a class of its own.
NAMES = {
    "MIT": ["MIT License", "MIT licence terms"],
    "Apache-1.1": ["Apache Software License, Version 1.1", "Apache License 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "GPL": ["GNU General Public License", "GNU GPL"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL, version 2", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL, version 3", "GPLv3 license"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL, version 2.1", "LGPLv2.1 license"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL, version 3", "LGPLv3 license"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL, version 3", "AGPLv3 license"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0 license"],
    "BSD": ["BSD-style license", "BSD license", "3-clause BSD license"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    UNKNOWN: ["terms in the enclosed agreement", "Banana Public License", "license of the house", "rules of the club", "Sunday Software Licence, version 2"],
}
#: Sentences around a name; the last three are held back from training.
FRAMES = [
    "{}.", "Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Photo: {}.", "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.", "A small tool, under the {}, for all to use.",
    "The files here are available under the {}.", "Text and code: {}, see below.", "It is published under a {}.",
]
HELD_FRAMES = 3
#: Sentences of the licence texts and of the notices they ask for.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    ],
    "Apache-1.1": ["This product includes software developed by the Apache Software Foundation (http://www.apache.org/)."],
    "Apache-2.0": [
        "You may not use this file except in compliance with the Apache License.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an as is basis, without warranties or conditions of any kind.",
    ],
    "GPL": ["You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."],
    "GPL-2.0": ["You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "GPL-3.0": ["You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "LGPL-2.1": ["You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "LGPL-3.0": ["You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "AGPL-3.0": ["You can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD": [
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "proprietary": ["All rights reserved.", "Copyright by the author, all rights reserved."],
    UNKNOWN: [
        "This license was issued by the city for the sale of food.",
        "He lost his driving license in spring and asked for permission to ride.",
        "The copyright of songs is a matter for the courts.",
        "She has a poetic license to say so.",
        "A fishing license is needed north of the lake.",
        "The license plate of the car was not readable.",
        "Permission is not granted by the guard to enter.",
        "The washing machine has a warranty of two years.",
        "The reserved table is by the window on the right.",
    ],
}
LICENCES = list(dict.fromkeys([*PASSAGES, *NAMES]))
#: Words of which each notice and passage has one; the short names count in capitals only.
HINT = (
    r"(?i)licen[cs]e|copyright|rights reserved|permission is|creative commons|redistribut|warrant(?:y|ies)|software foundation"
    r"|(?<![\p{L}\p{N}])(?:(?-i:MIT|BSD|[AL]?GPL|MPL|EPL|ISC|CC0|SPDX)(?!\p{L}|-\p{L})|(?-i:[AL]?GPLv)|CC[ -]BY|Apache[ -][12])"
)
TOKENS = r"[^\p{L}\p{N}.+-]+|[.](?![0-9])"
FEATURES = 1 << 13
#: Share of a template's word runs that a sentence must have.
MIN_OVERLAP = 0.5
#: A sentence with so many runs of a template may be a part of it, as lines of wrapped licence texts are; then the share of its own runs counts.
PART_RUNS = 5


def spdx(licence: str) -> list[str]:
    """The machine-readable notice of a licence that has one."""
    return [] if licence in (UNKNOWN, "proprietary", "GPL", "BSD") else [f"SPDX-License-Identifier: {licence}"]


def template_pairs(notice: str) -> list[str]:
    """Neighbouring words of a notice, in lower case."""
    words = [w for w in re.split(r"[^\w.+-]+|[.](?![0-9])", notice.lower()) if w]
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def variants() -> list[tuple[str, str, bool]]:
    """``licence, sentence, held back``: each name in each frame, each passage whole, shortened at either end, and with words around it."""
    out = []
    around = ["the report of last year", "see below", "chapter two and more", "notes on the text"]
    for licence in LICENCES:
        for k, frame in enumerate(FRAMES):
            out += [(licence, frame.format(name), k >= len(FRAMES) - HELD_FRAMES) for name in NAMES.get(licence, [])]
        for k, notice in enumerate([*PASSAGES.get(licence, []), *spdx(licence)]):
            parts = notice.split()
            cut = max(1, len(parts) // 8) if len(parts) > 5 else 0
            forms = [notice, notice.upper(), " ".join(parts[cut:]), " ".join(parts[: len(parts) - cut])]
            forms += [f"{around[k % 4]} {notice}", f"{notice} {around[(k + 1) % 4]}", f"{around[(k + 2) % 4]} {notice} {around[(k + 3) % 4]}"]
            out += [(licence, form, j in (3, 5)) for j, form in enumerate(forms)]
    return out


def probabilities(model: PipelineModel, sentences: DataFrame) -> DataFrame:
    """``sentences`` (``sentence``, more) with their ``tokens``, most likely ``guess`` and its probability ``p``."""
    names = F.array(*[F.lit(f) for f in LICENCES])
    scored = model.transform(sentences).withColumn("chances", vector_to_array("probability"))
    return scored.select(
        *sentences.columns, "tokens", F.element_at(names, F.col("prediction").cast("int") + 1).alias("guess"), F.array_max("chances").alias("p")
    )


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier and the least probability at which a family counts."""
    families = LICENCES
    rows = [(float(families.index(f)), s, held) for f, s, held in variants()]
    rows = spark.createDataFrame(rows, "label double, sentence string, held boolean").coalesce(1)
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="sentence", outputCol="tokens", pattern=TOKENS),
        NGram(n=2, inputCol="tokens", outputCol="pairs"),
        HashingTF(numFeatures=FEATURES, inputCol="tokens", outputCol="by_word", binary=True),
        HashingTF(numFeatures=FEATURES, inputCol="pairs", outputCol="by_pair", binary=True),
        VectorAssembler(inputCols=["by_word", "by_pair"], outputCol="features"),
        LogisticRegression(regParam=0.002, maxIter=60, family="multinomial"),
    ]).fit(rows.where("NOT held"))
    scored = probabilities(model, rows.where("held"))
    names = F.array(*[F.lit(f) for f in families])
    right = F.element_at(names, F.col("label").cast("int") + 1) == F.col("guess")
    is_unknown = F.col("label") == families.index(UNKNOWN)
    low, high = scored.agg(
        F.min(F.when(right & ~is_unknown, F.col("p"))), F.max(F.when(~right & is_unknown, F.col("p")))
    ).first()
    return model, min(((high or 0.0) + (low or 1.0)) / 2, 0.9)


def runs(tokens: Column) -> Column:
    """Pairs of neighbouring words; a single word stands for itself."""
    pairs = F.zip_with(tokens, F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(pairs)


def find_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, sentence, family, probability, overlap`` for every licence notice of ``docs``."""
    spark = docs.sparkSession
    model, least = train(spark)
    sentences = (
        docs.where(F.col("text").rlike(HINT))
        .select(F.col("doc_id").cast("long"), F.posexplode(F.split("text", "\n", -1)).alias("paragraph", "line"))
        .where(F.col("line").rlike(HINT))
        .select("doc_id", "paragraph", F.explode(F.split("line", r"(?<=[.!?])\s+", -1)).alias("sentence"))
        .where(F.col("sentence").rlike(HINT))
    )
    found = probabilities(model, sentences)
    templates = F.create_map(*[
        part
        for licence in LICENCES if licence != UNKNOWN
        for part in (F.lit(licence), F.array(*[
            F.array(*map(F.lit, pairs))
            for pairs in map(template_pairs, [*NAMES.get(licence, []), *PASSAGES.get(licence, []), *spdx(licence)]) if pairs
        ]))
    ])

    def overlap(template: Column) -> Column:
        common, size = F.size(F.array_intersect(template, F.col("runs"))), F.size(template)
        return common / F.when(common >= PART_RUNS, F.least(size, F.size("runs"))).otherwise(size)

    shares = F.transform(F.try_element_at(templates, F.col("guess")), overlap)
    best = F.coalesce(F.array_max(shares), F.lit(0.0))
    confirmed = (F.col("p") >= least) & (F.col("overlap") >= MIN_OVERLAP)
    return (
        found.withColumn("runs", runs(F.col("tokens"))).withColumn("overlap", best)
        .select("doc_id", "paragraph", "sentence", F.when(confirmed, F.col("guess")).otherwise(UNKNOWN).alias("family"), F.col("p").alias("probability"), "overlap")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the documents of the folder."""
    prepare(spark)
    return find_notices(spark.read.parquet(f"{folder}/documents.parquet"))

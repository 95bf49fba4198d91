"""Find licence notices in documents with a trained paragraph classifier.

Paragraphs become sparse counts of words and word pairs. A multinomial logistic regression, trained
on parts of the families' usual notices and on ordinary paragraphs, gives each licence family a
probability. The bar that a probability has to pass is set on held-out ordinary paragraphs, so that
few of them pass; below it the family is unknown. Notices whose telling words are replaced, those that
no other family has, teach it that licences it doesn't know are unknown too. A passing paragraph must
also share enough words with a notice of its family, telling ones among them. All of it runs as DataFrame and Spark ML operations.
"""

from __future__ import annotations

import re
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.staging import stage

#: Usual notices of each family. They serve as training text and as templates.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "This project is released under the Apache License 2.0.", "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license.", "Released under the BSD 3-Clause License.", "SPDX-License-Identifier: BSD-3-Clause"],
    "creative-commons": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
                         "Text is available under the Creative Commons Attribution-ShareAlike License.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY 4.0."],
    "eclipse": ["Licensed under the Eclipse Public License 2.0.", "SPDX-License-Identifier: EPL-2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
            "Released under the GNU GPL version 2 or later.", "SPDX-License-Identifier: GPL-3.0-or-later"],
    "mit": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
            "Licensed under the MIT License.", "SPDX-License-Identifier: MIT"],
    "mozilla": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0.",
                "SPDX-License-Identifier: MPL-2.0"],
}
FAMILIES = sorted(NOTICES)
UNKNOWN = len(FAMILIES)
SLOTS = 1 << 13
#: Documents that ordinary paragraphs are taken from, about.
SAMPLE_DOCUMENTS = 8000
#: Ordinary paragraphs that the classifier is trained on and its bar is set on, at most.
SAMPLE_PARAGRAPHS = 8000
#: Share of held-out ordinary paragraphs that may pass the bar.
FALSE_SHARE = 0.001
#: Least share of a notice's words that a paragraph must have to confirm its family.
CONFIRMED = 0.6
#: Least share of a notice's telling words that a paragraph must have.
TELLING = 0.5
#: A line is joined with those after it up to so many characters: a long notice that starts within a line.
RUN_CHARACTERS = 300


def _words(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda w: w != "")


def _with_features(paragraphs: DataFrame) -> DataFrame:
    """Add the paragraph's words, and counts of words and word pairs in hashed slots."""

    def grams(words: Column) -> Column:
        pairs = F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
        return F.struct(words.alias("words"), F.concat(words, pairs).alias("grams"))

    split = paragraphs.withColumn("_split", F.transform(F.array(_words(F.col("paragraph"))), grams)[0])  # the words are split once
    split = split.withColumns({"words": F.col("_split.words"), "grams": F.col("_split.grams")}).drop("_split")
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=SLOTS, binary=True).transform(split)


def _notice_words(notice: str) -> list[str]:
    return [w for w in re.split(r"[^\w.]+|\.(?=\s|$)", notice.lower()) if w]


def _telling_words(family: str, notice: str) -> list[str]:
    """Different words of a notice that no other family's notices have."""
    others = {w for name in FAMILIES if name != family for other in NOTICES[name] for w in _notice_words(other)}
    return sorted(set(_notice_words(notice)) - others)


def _unknown_notices() -> list[str]:
    """The notices as an unknown licence would word them: other words in place of the telling ones."""
    found = []
    for family in FAMILIES:
        for notice in NOTICES[family]:
            telling = _telling_words(family, notice)
            found.append(" ".join(f"other{telling.index(w)}" if w in telling else w for w in _notice_words(notice)))
    return found


def _needed_words() -> str:
    """Pattern of words of which every paragraph that confirms a notice has at least one."""
    needed = set()
    for notice in sum(NOTICES.values(), []):
        words = sorted(set(_notice_words(notice)), key=lambda w: (-len(w), w))
        needed.update(words[:len(words) - ceil(CONFIRMED * len(words)) + 1])
    return "|".join(re.escape(w) for w in sorted(needed))


def paragraphs_of(docs: DataFrame, text: str) -> DataFrame:
    """A row for each line with a word, and one for each run of short lines from a line on.

    A notice may be wrapped over several lines. Runs end at lines without words.
    """
    lines = F.split(F.col(text), "\n")
    has_words = lambda line: line.rlike(r"[\p{L}\p{N}]")

    def with_run(all_lines: Column) -> Column:
        def add(run: Column, line: Column) -> Column:
            longer = ~run["ended"] & (F.length(run["text"]) < RUN_CHARACTERS) & has_words(line)
            return F.struct(F.when(longer, F.concat_ws(" ", run["text"], line)).otherwise(run["text"]).alias("text"), (~longer).alias("ended"))

        def run_from(line: Column, i: Column) -> Column:
            run = F.aggregate(F.slice(all_lines, i + 2, F.lit(30)), F.struct(line.alias("text"), F.lit(False).alias("ended")), add)["text"]
            return F.when(has_words(line), F.array_distinct(F.array(line, F.when(F.length(line) < RUN_CHARACTERS, run).otherwise(line))))

        return F.flatten(F.filter(F.transform(all_lines, run_from), lambda found: found.isNotNull()))

    return docs.withColumn("paragraph", F.explode(F.transform(F.array(lines), with_run)[0]))  # the lines are split once


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(i, notice, _telling_words(family, notice)) for i, family in enumerate(FAMILIES) for notice in NOTICES[family]]
    return spark.createDataFrame(rows, "family int, notice string, telling array<string>")


def train(docs: DataFrame, text: str = "text") -> tuple[LogisticRegressionModel, float]:
    """The classifier and the bar that its probabilities have to pass."""
    unknown = docs.sparkSession.createDataFrame([(UNKNOWN, notice) for notice in _unknown_notices()], "family int, notice string")
    notices = _notices(docs.sparkSession).select("family", "notice").union(unknown)
    around = notices.crossJoin(docs.sparkSession.createDataFrame([("", ""), ("Copyright 2024 the authors. ", ""), ("", " See the LICENSE file for details."), ("Note: ", " All rights reserved.")], "before string, after string"))
    known = around.select(F.col("family").cast("double").alias("label"), F.concat("before", "notice", "after").alias("paragraph"), F.lit(True).alias("notice"))
    legal = r"(?i)licen[cs]e|copyright|redistribut|public domain|permission is"
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, docs.count()))
    chosen = docs.select(text).filter(F.shiftrightunsigned(F.xxhash64(text), 33) <= int(share * 2 ** 31)).distinct()  # a text that many rows have counts once
    ordinary = paragraphs_of(chosen, text).select("paragraph").filter(~F.col("paragraph").rlike(legal))
    ordinary = stage(ordinary.select("paragraph", F.xxhash64("paragraph").alias("h")).orderBy("h").limit(SAMPLE_PARAGRAPHS), "ordinary-paragraphs")
    trained_on = ordinary.filter("h % 2 = 0").select(F.lit(float(UNKNOWN)).alias("label"), "paragraph", F.lit(False).alias("notice"))
    examples = stage(_with_features(known.union(trained_on)).select("label", "features", F.when((F.col("label") < UNKNOWN) | F.col("notice"), 20.0).otherwise(1.0).alias("weight")), "licence-examples").coalesce(2)  # a few thousand rows
    model = LogisticRegression(maxIter=25, regParam=1e-3, weightCol="weight", family="multinomial").fit(examples)
    held_out = model.transform(_with_features(ordinary.filter("h % 2 != 0")))
    best = F.array_max(F.slice(vector_to_array("probability"), 1, UNKNOWN))
    bar = held_out.agg(F.percentile(best, F.lit(1 - FALSE_SHARE))).first()[0]
    return model, max(0.5, bar or 0.0)


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document row's key and ``licences``, the sorted families of its notices.

    Null and empty texts have none. Repeated rows have equal results. Every line and every run of short
    lines is a paragraph and is read whole; those too far from all notices to be confirmed aren't scored.
    """
    model, bar = train(docs, text)
    rows = docs.select(F.xxhash64(key, text).alias("doc_key"), F.col(key), F.col(text))
    probability = vector_to_array("probability")
    near = lambda column: F.lower(column).rlike(_needed_words())
    paragraphs = paragraphs_of(rows.filter(near(text)), text).select("doc_key", "paragraph").filter(near("paragraph"))
    scored = model.transform(_with_features(paragraphs)).select("doc_key", "words", F.slice(probability, 1, UNKNOWN).alias("p"))
    passed = scored.withColumn("best", F.array_max("p")).filter(F.col("best") >= bar).select("doc_key", "words", (F.array_position("p", F.col("best")) - 1).alias("family"))
    templates = _notices(docs.sparkSession).select("family", "telling", F.array_distinct(_words(F.col("notice"))).alias("template"))
    shared = F.size(F.array_intersect("words", "template")) / F.size("template")
    told = F.size(F.array_intersect("words", "telling")) >= TELLING * F.size("telling")
    families = F.array(*[F.lit(f) for f in FAMILIES])
    found = (passed.join(F.broadcast(templates), "family").filter((shared >= CONFIRMED) & told)  # as many rows as there are notices
             .groupBy("doc_key").agg(F.array_sort(F.collect_set(F.get(families, F.col("family").cast("int")))).alias("licences")))
    found = stage(found, "licences")
    return rows.select("doc_key", key).join(found, "doc_key", "left").select(key, F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document names."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))

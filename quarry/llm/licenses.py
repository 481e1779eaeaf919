"""Find licence statements in documents and name the licence family.

Each paragraph (a line, together with those that it was wrapped over) is classified by logistic regression over its one- and
two-word runs.  It is trained on the notices below, whole, in part and inside
other text, against ordinary paragraphs of the corpus; an L1 penalty keeps only
runs that tell families apart.  A second, one-variable regression, fitted to
examples the first has not seen, turns a family's lead over "unknown" into a
chance of being right.  Every family that reaches ``CERTAIN`` is kept if the
paragraph also shares most words of one of its notices.  As notices of different
families are much alike, all but the likeliest family must be named as well.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpointed

CORPUS_DOCUMENTS = 750  # about so many are read for
CORPUS_PARAGRAPHS = 3_000  # ordinary paragraphs to train on
FEATURES = 1 << 14
CERTAIN = 0.5
SHARED_WORDS = 0.6
UNKNOWN = "unknown"
WRAPPED = 45, 120  # characters in a line that may go on in the next
_MARKS = " \t\r#*/;-"  # around blank lines in comments

# usual notices of each licence family
NOTICES = {
    "agpl": (
        "licensed under the GNU Affero General Public License version 3",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "apache": (
        "licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "bsd": (
        "released under the BSD license",
        "licensed under the 3-clause BSD License",
        "redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    "cc-by": (
        "licensed under CC BY 4.0",
        "this work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "cc-by-nc": (
        "licensed under CC BY-NC 4.0",
        "this work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "cc-by-sa": (
        "licensed under CC BY-SA 4.0",
        "this work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "gpl": (
        "licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "lgpl": (
        "licensed under the GNU Lesser General Public License version 2.1",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "mit": (
        "released under the MIT License",
        "licensed under the MIT license",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files, to deal in the software without restriction",
        "SPDX-License-Identifier: MIT",
    ),
    "mpl": (
        "licensed under the Mozilla Public License, version 2.0",
        "this source code form is subject to the terms of the Mozilla Public License",
    ),
    "public-domain": (
        "this work is dedicated to the public domain under CC0 1.0 Universal",
        "this is free and unencumbered software released into the public domain",
    ),
    # sentences that only sound like a notice
    UNKNOWN: (
        "you need a driving license to rent a car in this country",
        "the restaurant lost its license after the new version of the law",
        "the general public was not free to enter the foundation",
        "she was released under strict conditions and left without permission",
        "all rights reserved, no part may be copied without written permission",
    ),
}

# one or two words that name a family and no other
NAMES = {
    "agpl": ("gnu affero",),
    "apache": ("apache", "apache.org", "apache-2.0"),
    "bsd": ("bsd", "binary forms"),
    "cc-by": ("by 4.0", "attribution 4.0"),
    "cc-by-nc": ("by-nc", "attribution-noncommercial"),
    "cc-by-sa": ("by-sa", "attribution-sharealike"),
    "gpl": ("gnu general", "gpl-3.0-or-later"),
    "lgpl": ("gnu lesser",),
    "mit": ("mit", "hereby granted"),
    "mpl": ("mozilla",),
    "public-domain": ("cc0", "public domain"),
}


@dataclass
class LicenseModel:
    pipeline: PipelineModel
    families: list[str]
    slope: float
    offset: float


def words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and inner dots and hyphens."""
    # possessive, so that a word of any length is matched without recursion
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"), F.lit(0))


def _unwrapped(lines: Column) -> Column:
    """The number of each paragraph's first line, and its text.

    A line goes on in the next one if it is about as long as wrapped lines are
    and does not end a sentence, unless the next is blank but for comment marks.
    """

    def starts(goes_on: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(goes_on) - 1), lambda i: (i == 0) | ~F.get(goes_on, i - 1))

    def blank(line: Column) -> Column:
        return F.trim(line, F.lit(_MARKS)) == ""

    def joined(own: Column) -> Column:
        goes_on = F.transform(own, lambda line, i: F.length(line).between(*WRAPPED) & ~F.right(F.rtrim(line), F.lit(1)).isin(*".!?:;") & ~blank(
            F.coalesce(F.get(own, i + 1), F.lit(""))
        ))
        return _let(_let(goes_on, starts), lambda first: F.transform(first, lambda start, k: F.struct(
            start.alias("number"),
            F.array_join(F.slice(own, start + 1, F.coalesce(F.get(first, k + 1), F.size(own)) - start), " ").alias("paragraph"),
        )))

    return _let(lines, joined)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, the number of the paragraph's first line, and its words; blank ones are left out."""
    found = docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.inline(_unwrapped(F.split("text", "\n"))))
    return found.where("trim(paragraph) != ''").select("doc_id", "text_hash", "number", words(F.col("paragraph")).alias("words"))


def examples(docs: DataFrame) -> DataFrame:
    """Labelled paragraphs: ``family``, ``words`` and ``held_out``, which is for calibration.

    Ordinary paragraphs come from documents chosen by their hashes.
    """
    spark = docs.sparkSession
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    notices = spark.createDataFrame(rows, "family string, notice string").select("family", words(F.col("notice")).alias("notice"))
    every = max(1, docs.count() // CORPUS_DOCUMENTS)
    plain = paragraphs(docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(every)) == 0))
    plain = plain.orderBy(F.xxhash64("words"), "words").limit(CORPUS_PARAGRAPHS)
    # a paragraph that holds the longer part of a notice is no example of ordinary text
    shared = F.size(F.array_intersect("words", "notice")) / F.size(F.array_distinct("notice"))
    notice_like = notices.where(F.col("family") != UNKNOWN).withColumnRenamed("family", "known")
    plain = checkpointed(plain.join(F.broadcast(notice_like), shared >= SHARED_WORDS, "left_anti").select("words"))
    around = plain.orderBy(F.xxhash64("words", F.lit(1))).limit(60).select(F.slice("words", 1, 30).alias("around"))
    around = around.withColumn("copy", F.monotonically_increasing_id())
    # every notice inside 60 different texts, every third time without its first or last words
    inside = notices.join(F.broadcast(around)).select(
        "family",
        F.when(F.col("copy") % 3 == 0, F.expr("slice(notice, 1, int(ceil(size(notice) * 0.8)))"))
        .when(F.col("copy") % 3 == 1, F.expr("slice(notice, 1 + int(size(notice) * 0.2), size(notice))"))
        .otherwise(F.col("notice"))
        .alias("notice"),
        F.when(F.col("copy") % 2 == 0, F.col("around")).otherwise(F.slice("around", 1, 3)).alias("around"),
    )
    licensed = inside.select("family", F.concat("notice", "around").alias("words"))
    licensed = licensed.unionByName(notices.select("family", F.col("notice").alias("words")))
    both = licensed.unionByName(plain.select(F.lit(UNKNOWN).alias("family"), "words"))
    return both.withColumn("held_out", F.pmod(F.xxhash64("words"), F.lit(4)) == 0)


def learn(docs: DataFrame) -> LicenseModel:
    """Fit the classifier and its calibration with ordinary paragraphs of ``docs``."""
    families = sorted(NOTICES)
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = checkpointed(examples(docs).select("words", "held_out", number.cast("double").alias("label")))
    stages = [
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS runs FROM __THIS__"),
        HashingTF(inputCol="runs", outputCol="features", numFeatures=FEATURES, binary=True),
    ]
    features = PipelineModel(stages)
    regression = LogisticRegression(regParam=1e-3, elasticNetParam=1.0, maxIter=30, family="multinomial")
    fitted = regression.fit(features.transform(rows.where("NOT held_out")).select("label", "features"))
    pipeline = PipelineModel([*stages, fitted])
    unseen = pipeline.transform(rows.where("held_out")).select("label", F.inline(_leads(families))).where("likeliest")
    right = unseen.select((F.col("candidate") == F.col("label")).cast("double").alias("label"), array_to_vector(F.array("lead")).alias("features"))
    calibration = LogisticRegression(regParam=1e-2).fit(right)
    return LicenseModel(pipeline, families, float(calibration.coefficients[0]), float(calibration.intercept))


def _leads(families: list[str]) -> Column:
    """An array with each known family's number as ``candidate``, its ``lead``, and whether it is the ``likeliest``.

    The lead is the log-odds against "unknown".
    """
    unknown = families.index(UNKNOWN)
    known = [i for i in range(len(families)) if i != unknown]

    def leads(margins: Column) -> Column:
        best = F.array_max(F.array(*[F.struct(margins[i].alias("margin"), F.lit(i).alias("i")) for i in known]))["i"]
        return F.array(*[
            F.struct(F.lit(i).alias("candidate"), (margins[i] - margins[unknown]).alias("lead"), (best == i).alias("likeliest"))
            for i in known
        ])

    return F.flatten(F.transform(F.array(vector_to_array("rawPrediction")), leads))


def find_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """``doc_id``, ``text_hash``, paragraph ``number``, ``family`` and ``certainty`` of each confirmed statement."""
    # filtering inside the array scores each paragraph once; a later filter would be pushed down and score it again
    least = math.log(CERTAIN / (1 - CERTAIN))
    sure = F.filter(_leads(model.families), lambda found: found["lead"] * model.slope + model.offset >= least)
    likely = model.pipeline.transform(paragraphs(docs)).select("doc_id", "text_hash", "number", "words", F.inline(sure))
    certainty = 1 / (1 + F.exp(-(F.col("lead") * model.slope + model.offset)))
    likely = likely.select("doc_id", "text_hash", "number", "words", "candidate", "likeliest", certainty.alias("certainty"))
    rows = [(model.families.index(f), f, n, NAMES[f]) for f, notices in NOTICES.items() if f != UNKNOWN for n in notices]
    notices = docs.sparkSession.createDataFrame(rows, "candidate int, family string, notice string, names array<string>")
    notices = notices.select("candidate", "family", "names", F.array_distinct(words(F.col("notice"))).alias("notice"))
    shared = F.size(F.array_intersect("words", "notice")) / F.size("notice") >= SHARED_WORDS
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    named = F.exists("names", lambda name: F.contains(line, F.concat(F.lit(" "), name, F.lit(" "))))
    confirmed = likely.join(F.broadcast(notices), "candidate").where(shared & (F.col("likeliest") | named))
    return confirmed.groupBy("doc_id", "text_hash", "number", "family").agg(F.max("certainty").alias("certainty"))


def scan(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Every row's ``doc_id``, its licence ``families`` in order of name, and the ``statements`` they come from.

    A statement has the ``paragraph`` (number of its first line, from 0), ``family`` and
    ``certainty``.  Rows without one, null and empty texts included, have empty arrays.
    """
    found = find_licenses(docs, model or learn(docs)).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_set("family")).alias("families"),
        F.sort_array(F.collect_list(F.struct(F.col("number").alias("paragraph"), "family", "certainty"))).alias("statements"),
    )
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    same = rows.doc_id.eqNullSafe(found.found_id) & (rows.text_hash == found.found_hash)
    filled = [F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("families", "statements")]
    return rows.join(found, same, "left").select("doc_id", *filled)

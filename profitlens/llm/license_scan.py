"""Licence notices in documents, found by a trained paragraph classifier.

A multinomial logistic regression on word pairs and triples names a paragraph's
licence family or calls it unknown. A comparison with the family's notices
confirms each prediction. Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Names by which short notices call each licence.
NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0 license"],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache License 2.0"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["CC0 1.0 Universal"],
    "GPL": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0 license", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL v3", "LGPL-3.0 license"],
    "MIT": ["MIT License"],
    "MPL": ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
}
# Sentences that open or make up each licence's standard notice.
HEADERS = {
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "Apache": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "CC0": ["Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["Proprietary and confidential. Unauthorized copying of this file is strictly prohibited."],
    "reserved": ["All rights reserved."],
}
PREPOSITIONS = ("under", "under the")  # before a licence's name: released, licensed, available or distributed under it
NOTICES = {family: [*(f"{start} {name}" for name in NAMES.get(family, ()) for start in PREPOSITIONS), *HEADERS.get(family, ())] for family in sorted({*NAMES, *HEADERS})}
# Words that say nothing about licences on their own.
COMMON_WORDS = "a and any are as by for free in is it may not of or that the this to under use with without work you".split()
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]
UNKNOWN_WEIGHT = 1000  # most that all paragraphs of the corpus weigh together in training; the notices weigh about as much
LEAST_COVER = 0.6  # share of a notice's word pairs that confirms its family


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """Distinct word pairs and triples."""
    pairs = F.zip_with(words, F.slice(words, 2, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))
    pairs = F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    triples = F.zip_with(pairs, F.slice(words, 3, 1_000_000_000), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(pairs, F.slice(triples, 1, F.greatest(F.size(words) - 2, F.lit(0)))))


@dataclass
class LicenseModel:
    """The classifier, the notices' runs, the words that tell of a licence, and the chance from which a family is believed."""

    counter: CountVectorizerModel
    classifier: LogisticRegressionModel
    notices: list[tuple[str, list[str]]]
    anchors: list[str]
    least_chance: float

    def scored(self, paragraphs: DataFrame) -> DataFrame:
        """Add the likeliest family (unknown aside) and its chance to paragraphs with ``runs``."""
        chances = vector_to_array("probability")
        families = F.slice(F.arrays_zip(chances.alias("chance"), F.array(*map(F.lit, FAMILIES)).alias("family")), 2, len(FAMILIES))
        best = F.array_max(families)
        scored = self.classifier.transform(self.counter.transform(paragraphs))
        return scored.withColumn("best", best).withColumn("family", F.col("best.family")).withColumn("chance", F.col("best.chance")).drop("best", "features", "rawPrediction", "probability", "prediction")


def _notices(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(notice).alias("text")) for family, notices in NOTICES.items() for notice in notices]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def _paragraphs(documents: DataFrame, anchors: list[str], notices: list[tuple[str, list[str]]]) -> DataFrame:
    """Paragraphs with a telling word; all others share no run with any notice.

    A line goes on with the next one if the words around the break are a pair
    of some notice, so a wrapped notice is one paragraph at any line width.
    """
    pairs = sorted({run for _, runs in notices for run in runs if run.count(" ") == 1})

    def goes_on(above: Column, line: Column) -> Column:
        last = F.regexp_extract(above, "(?i)(?<![a-z0-9])([a-z0-9]++)[^a-z0-9]*+$", 1)
        return F.lower(F.concat_ws(" ", last, F.regexp_extract(line, "(?i)^[^a-z0-9]*+([a-z0-9]++)", 1))).isin(pairs)

    lines = F.split("text", "\n")
    numbered = F.transform(lines, lambda line, i: F.struct(i.alias("number"), line.alias("text")))
    parts = F.zip_with(F.concat(F.array(F.lit("")), lines), numbered, lambda above, own: F.concat(F.when(goes_on(above, own["text"]), " ").otherwise(F.concat(F.lit("\n"), own["number"], F.lit("\t"))), own["text"]))
    paragraphs = documents.select("doc_id", F.explode(F.split(F.array_join(parts, ""), "\n")).alias("numbered")).where("numbered <> ''")
    split = paragraphs.select("doc_id", F.substring_index("numbered", "\t", 1).cast("int").alias("paragraph"), F.expr("substring(numbered, locate('\t', numbered) + 1)").alias("text"))
    return split.withColumn("words", _words(F.col("text"))).where(F.arrays_overlap("words", F.array(*map(F.lit, anchors))))


def _cover(runs: Column, notices: list[tuple[str, list[str]]], family: Column | None = None) -> Column:
    """The largest share of a notice (of one family, if given) that ``runs`` hold."""
    shares = [F.size(F.array_intersect(F.array(*map(F.lit, own)), runs)) / len(own) for _, own in notices]
    return F.greatest(F.lit(0.0), *(share if family is None else F.when(family == name, share) for (name, _), share in zip(notices, shares)))


def train_license_model(documents: DataFrame) -> LicenseModel:
    """Fit the classifier on notices, whole and with words left out, and on paragraphs that cover no notice.

    The unknown class comes from all paragraphs with a telling word and from
    notices read backwards. The classifier sees nothing of a paragraph but the
    runs it shares with notices, so paragraphs that agree in them are one
    training row with their number as its weight. Half of the paragraphs are held out: a family
    is believed from the chance that 99 % of those stay below.
    """
    spark = documents.sparkSession
    notices = _notices(spark).withColumn("words", _words(F.col("text")))
    own = [(r["family"], r["runs"]) for r in notices.select("family", _runs(F.col("words")).alias("runs")).collect()]  # of the notices above
    anchors = {word for _, runs in own for run in runs for word in run.split() if word not in COMMON_WORDS and not word.isdigit()}
    runs = sorted({run for _, runs in own for run in runs if anchors & set(run.split())})
    gap = F.explode(F.sequence(F.lit(-1), F.size("words") - 1))
    known = notices.withColumn("gap", gap).select("family", F.filter("words", lambda w, i: i != F.col("gap")).alias("words"))
    backwards = notices.select(F.lit(UNKNOWN).alias("family"), F.reverse("words").alias("words"))
    shared = F.array_sort(F.filter(_runs(F.col("words")), lambda run: run.isin(sorted({run for _, runs in own for run in runs}))))
    others = _paragraphs(documents, sorted(anchors), own).groupBy(shared.alias("runs"), (F.xxhash64("text") % 2 == 0).alias("held_out")).agg(F.count("*").alias("paragraphs")).cache()
    # Cached before the filter, which would otherwise run on every paragraph rather than once per set of runs.
    unlicensed = others.where(_cover(F.col("runs"), own) < 0.3)
    learned = unlicensed.where("not held_out")
    weight = min(1.0, UNKNOWN_WEIGHT / (learned.agg(F.sum("paragraphs")).first()[0] or 1))
    written = known.unionAll(backwards).select("family", _runs(F.col("words")).alias("runs"), F.lit(1.0).alias("weight")).coalesce(1)
    rows = written.unionAll(learned.select(F.lit(UNKNOWN), "runs", F.col("paragraphs") * weight))
    label = F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1
    counter = CountVectorizerModel.from_vocabulary(runs, inputCol="runs", outputCol="features")
    training = counter.transform(rows.select(label.cast("double").alias("label"), "runs", "weight")).cache()
    classifier = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial", weightCol="weight").fit(training)
    training.unpersist()
    model = LicenseModel(counter, classifier, own, sorted(anchors), 0.5)
    held_out = model.scored(unlicensed.where("held_out").select("runs", "paragraphs"))
    model.least_chance = max(0.5, held_out.agg(F.percentile("chance", 0.99, F.col("paragraphs"))).first()[0] or 0.0)
    others.unpersist()
    return model


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Rows (doc_id, paragraph, family, chance, cover) for every paragraph that states a licence.

    Paragraphs are the lines of a text, from 0; a notice wrapped over several
    lines is one paragraph with the number of its first. A paragraph that looks like a
    licence but covers under LEAST_COVER of every notice of its family is
    reported as unknown. A plain reservation of all rights is proprietary, unless
    the document states another licence: it then belongs to that notice and
    is left out. Documents without such paragraphs, null and empty
    texts give no rows; repeated rows are scanned one by one; other columns
    are ignored.
    """
    paragraphs = _paragraphs(documents, model.anchors, model.notices).select("doc_id", "paragraph", _runs(F.col("words")).alias("runs"))
    found = model.scored(paragraphs).where(F.col("chance") >= model.least_chance).withColumn("cover", _cover(F.col("runs"), model.notices, F.col("family")))
    named = found.select("doc_id", "paragraph", F.when(F.col("cover") >= LEAST_COVER, F.col("family")).otherwise(UNKNOWN).alias("family"), "chance", "cover")
    licensed = F.max(~F.col("family").isin("reserved", "proprietary", UNKNOWN)).over(Window.partitionBy("doc_id"))
    kept = named.withColumn("licensed", licensed).where(~F.col("licensed") | (F.col("family") != "reserved")).drop("licensed")
    return kept.withColumn("family", F.when(F.col("family") == "reserved", "proprietary").otherwise(F.col("family")))

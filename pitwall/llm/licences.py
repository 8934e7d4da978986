"""Licence notices in documents, by a trained paragraph classifier and a comparison with templates.

A multinomial logistic regression over hashed word n-grams is trained on the licence templates, each in
several cuts, and on distinct paragraphs of the corpus that resemble none of them. All paragraphs are scored once; the
few that look like a licence are stored. From those among them that resemble no template comes the probability
from which a family is believed, so that only a small share of all paragraphs can pass by mistake. A prediction
counts only if the paragraph also shares enough words with a template of its family.

Everything runs as DataFrame expressions and Spark ML's own transformers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators.partitions import stage

#: Common notices of each licence family.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "Licensed under the Apache License, Version 2.0.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
            "Distributed under the BSD 3-Clause License."],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "This work is licensed under the GNU General Public License, version 3.", "Licensed under the GPL, version 2 or later."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
             "Licensed under the GNU Lesser General Public License, version 2.1."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "creative-commons": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.",
                         "Licensed under CC BY-NC 4.0.", "Licensed under CC BY-SA 4.0.", "This text is available under the Creative Commons Attribution-ShareAlike License."],
    "public-domain": ["This is free and unencumbered software released into the public domain.",
                      "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0."],
}
UNKNOWN = "unknown"
#: Distinct paragraphs of the corpus, at most, that the unknown class is trained on.
SAMPLE = 2000
#: Unknown paragraphs that may pass for a licence before the comparison with templates, as a share of all paragraphs.
FALSE_SHARE = 0.001
#: Least probability of a licence.
LEAST_CHANCE = 0.5
#: Least share of words in common with a template, of the shorter of the two.
LIKENESS = 0.7
FEATURES = 1 << 14


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def _likeness(words: Column, families: list[str]) -> Column:
    """The most that a paragraph shares with one template of the families, by distinct words."""
    shares = []
    for template in (t for family in families for t in TEMPLATES[family]):
        known = F.array_distinct(_words(F.lit(template)))
        shares.append(F.size(F.array_intersect(words, known)) / F.greatest(F.lit(1), F.least(F.size(F.array_distinct(words)), F.size(known))))
    return F.array_max(F.array(*shares))


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its line number), text and words of each line that has a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return lines.withColumn("words", _words(F.col("text"))).filter(F.size("words") > 0)


@dataclass
class LicenceModel:
    stages: PipelineModel
    families: list[str]


def _features() -> PipelineModel:
    tf = lambda column: HashingTF(inputCol=column, outputCol=f"{column}_tf", numFeatures=FEATURES, binary=True)
    return PipelineModel([NGram(n=2, inputCol="words", outputCol="pairs"), SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"), tf("grams")])


def train(docs: DataFrame) -> LicenceModel:
    """Fit the classifier to the templates and to up to SAMPLE distinct paragraphs of `docs`, taken by hash."""
    spark = docs.sparkSession
    families = [UNKNOWN, *TEMPLATES]
    notices = spark.createDataFrame([(float(families.index(f)), t) for f, texts in TEMPLATES.items() for t in texts], "label double, text string")
    # Each notice is learned whole and without its first or last words.
    words = notices.withColumn("words", _words(F.col("text"))).withColumn("cut", F.explode(F.array(*map(F.lit, range(-2, 3)))))
    known = words.select("label", F.slice("words", F.greatest(F.lit(1), F.col("cut") + 1), F.greatest(F.lit(2), F.size("words") - F.abs("cut"))).alias("words"))
    strange = _likeness(F.col("words"), list(TEMPLATES)) < LIKENESS / 2
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text")).filter(F.col("text").rlike(r"[\p{L}\p{N}]")).withColumn("order", F.xxhash64("text"))
    last = lines.select("order").distinct().orderBy("order").limit(SAMPLE).agg(F.max("order")).first()[0]
    unknown = (lines.filter(F.col("order") <= F.lit(last)).dropDuplicates(["order"]).withColumn("words", _words(F.col("text")))
               .filter(strange).select(F.lit(0.0).alias("label"), "words").checkpoint())
    features = _features()
    data = features.transform(known.unionByName(unknown).withColumn("weight", F.when(F.col("label") == 0, 0.2).otherwise(1.0)).coalesce(2))
    model = LogisticRegression(featuresCol="grams_tf", weightCol="weight", family="multinomial", regParam=0.001, maxIter=40, probabilityCol="chances",
                               rawPredictionCol="scores").fit(data)
    stages = PipelineModel([*features.stages, model])
    return LicenceModel(stages, families[: model.numClasses])


def _threshold(candidates: DataFrame, paragraphs: int) -> float:
    """The chance that only FALSE_SHARE of all paragraphs reach without resembling a template, LEAST_CHANCE at least."""
    unlike = candidates.filter(F.col("closest") < LIKENESS / 2)
    found, allowed = unlike.count(), paragraphs * FALSE_SHARE
    if found <= allowed:
        return LEAST_CHANCE
    return unlike.agg(F.percentile_approx("licence", 1 - allowed / found, 10_000)).first()[0]


def licence_notices(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """doc_id, paragraph, family, chance and likeness of each paragraph of `docs` that is a licence notice.

    Paragraphs are lines, counted from 0. Those that the classifier gives to no family, or that share too few
    words with its templates, have no row; nor have null and empty texts. Repeated rows are each scanned.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    model = model or train(docs)
    scored = model.stages.transform(paragraphs(docs)).select("doc_id", "paragraph", "words", "prediction", vector_to_array("chances").alias("chances"))
    likely = (scored.withColumn("licence", 1 - F.col("chances")[0]).filter((F.col("prediction") > 0) & (F.col("licence") >= LEAST_CHANCE))
              .withColumn("closest", _likeness(F.col("words"), list(TEMPLATES))))
    candidates, _ = stage(docs.sparkSession, likely, "licence-candidates")
    # Lines with a letter or digit are those that have a word.
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).filter(F.col("line").rlike(r"[\p{L}\p{N}]")).count()
    family = F.element_at(F.array(*map(F.lit, model.families)), F.col("prediction").cast("int") + 1)
    likeness = F.coalesce(*[F.when(F.col("family") == f, _likeness(F.col("words"), [f])) for f in TEMPLATES])
    return (candidates.filter(F.col("licence") >= _threshold(candidates, lines))
            .select("doc_id", "paragraph", "words", family.alias("family"), F.col("chances")[F.col("prediction").cast("int")].alias("chance"))
            .withColumn("likeness", likeness).filter(F.col("likeness") >= LIKENESS).drop("words"))

"""Licence notices in documents: a paragraph classifier, confirmed by templates.

A multinomial logistic regression over hashed words and word pairs tells licence
families apart. It learns from the notices below and from a bounded sample of the
corpus' own paragraphs as the class ``unknown``. How far a family must lead over
``unknown`` is calibrated on notices and paragraphs kept out of that fit, among them
those that speak of licences but grant none. A family counts only if its calibrated
probability reaches ``MIN_PROBABILITY`` and the paragraph holds most word pairs of
one of its templates. All steps are DataFrame functions and Spark's own
feature and regression stages; no Python runs on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostersnap.sources.workspace import new_work_dir

#: Sentences by which each family of licences is usually recognised.
TEMPLATES = {
    "apache": ["licensed under the apache license version 2.0", "apache license version 2.0 january 2004", "license identifier apache 2.0"],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "license identifier mit",
    ],
    "gpl": ["gnu general public license", "this program is free software you can redistribute it and or modify it", "license identifier gpl"],
    "lgpl": ["gnu lesser general public license", "license identifier lgpl"],
    "agpl": ["gnu affero general public license", "license identifier agpl"],
    "isc": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "license identifier isc"],
    "boost": ["distributed under the boost software license version 1.0", "license identifier bsl 1.0"],
    "bsd": ["bsd 3 clause license", "license identifier bsd", "redistribution and use in source and binary forms with or without modification are permitted"],
    "mpl": ["subject to the terms of the mozilla public license", "license identifier mpl 2.0"],
    "creative_commons": ["licensed under cc by 4.0", "licensed under cc by nc 4.0", "licensed under a creative commons attribution license"],
}
#: Sentences that speak of licences but grant none.
OTHER_SENTENCES = [
    "the driver must carry a valid license at all times",
    "the city renewed the license of the restaurant",
    "all rights reserved",
    "this work is under review",
]
OPENINGS = ["", "this work is ", "this software is ", "the code is ", "this file is "]
#: Kept out of the fit, for calibration: other openings of notices, and other sentences that grant nothing.
HELD_OUT_OPENINGS = ["all files here are ", "the text below is "]
HELD_OUT_SENTENCES = [
    "the museum charges a license fee for each picture",
    "copyright law protects software and music",
    "ask the owner for permission before you enter",
    "the general public may visit the version on display free of charge",
]
SAMPLE_PARAGRAPHS = 2000
FEATURES = 1 << 14
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.6


def paragraph_words(text: Column) -> Column:
    """Lower-case words; digits may hold points, as in version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\d+(?:\.\d+)*|\p{L}+"), F.lit(0))


def word_pairs(words: Column) -> Column:
    return F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, paragraph)``: the lines of each text that aren't blank."""
    lines = F.split(F.coalesce("text", F.lit("")), "\n")
    return docs.select("doc_id", F.explode(lines).alias("paragraph")).filter(F.trim("paragraph") != "")


def _vectors(rows: DataFrame) -> DataFrame:
    # The outer transform binds the words once per paragraph; else they would be found again for each use.
    grams = F.transform(F.array(paragraph_words(F.col("paragraph"))), lambda words: F.concat(words, word_pairs(words)))[0]
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(rows.withColumn("grams", grams))


@dataclass(frozen=True)
class LicenceModel:
    """The classifier, and the slope and offset that turn a family's lead over ``unknown`` into a probability."""

    classifier: LogisticRegressionModel
    slope: float
    offset: float

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` of paragraphs with their word pairs, best family (by number), ``lead`` and ``probability``."""
        scored = self.classifier.transform(_vectors(rows))

        def decide(raw: Column) -> Column:
            known = F.slice(raw, 1, len(TEMPLATES))
            best = F.array_max(known)
            return F.struct((F.array_position(known, best) - 1).alias("best"), (best - raw[len(TEMPLATES)]).alias("lead"))

        # Bound once as well: a filter on the probability would run the classifier for each use.
        decided = F.transform(F.array(vector_to_array("rawPrediction")), decide)[0].alias("decided")
        judged = scored.select(*rows.columns, "grams", decided).select(*rows.columns, "grams", "decided.*")
        return judged.withColumn("probability", 1 / (1 + F.exp(-(F.col("lead") * self.slope + self.offset))))


def template_share(family: Column) -> Column:
    """Largest share of the word pairs of a template of ``family`` that the paragraph holds."""
    share = F.lit(0.0)
    for i, templates in enumerate(TEMPLATES.values()):
        for template in templates:
            words = template.split()
            pairs = F.array(*[F.lit(f"{a} {b}") for a, b in zip(words, words[1:], strict=False)])
            found = F.size(F.array_intersect("grams", pairs)) / F.size(F.array_distinct(pairs))
            share = F.greatest(share, F.when(family == i, found).otherwise(0.0))
    return share


def sample_paragraphs(docs: DataFrame) -> DataFrame:
    """``(paragraph, cue)``: at most ``SAMPLE_PARAGRAPHS`` each with and without a word typical of licences."""
    cue = F.lower("paragraph").rlike("licen[cs]e|copyright|permission|redistribut")
    marked = paragraphs(docs).select("paragraph", cue.alias("cue"))
    # Written before features are made of it, so each task passes on only its first paragraphs.
    path = f"{new_work_dir(docs.sparkSession, 'licences')}/sample"
    for wanted in (F.col("cue"), ~F.col("cue")):
        marked.filter(wanted).orderBy(F.xxhash64("paragraph"), "paragraph").limit(SAMPLE_PARAGRAPHS).write.mode("append").parquet(path)
    return docs.sparkSession.read.parquet(path)


def train(docs: DataFrame) -> LicenceModel:
    """Fit on the notices and sampled paragraphs without licence words; calibrate on held-out ones and those with such words."""
    spark, unknown = docs.sparkSession, float(len(TEMPLATES))
    notices = [(t, float(i)) for i, ts in enumerate(TEMPLATES.values()) for t in ts]
    rows = [(o + t, label) for t, label in [*notices, *[(t, unknown) for t in OTHER_SENTENCES]] for o in OPENINGS]
    sample = sample_paragraphs(docs)
    known = spark.createDataFrame(rows, "paragraph string, label double").withColumn("weight", F.lit(10.0))
    data = known.union(sample.filter("not cue").select("paragraph", F.lit(unknown), F.lit(1.0)))
    classifier = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=60, weightCol="weight").fit(_vectors(data))

    held_out = [(o + t, 1.0) for t, _ in notices for o in HELD_OUT_OPENINGS] + [(t, 0.0) for t in HELD_OUT_SENTENCES]
    mentions = sample.filter("cue").select("paragraph", F.lit(0.0).alias("label"))
    judged = LicenceModel(classifier, 1.0, 0.0).transform(spark.createDataFrame(held_out, "paragraph string, label double").union(mentions))
    # A sampled paragraph that holds a template may be a notice, so it teaches nothing here.
    clear = judged.filter((F.col("label") == 1) | (template_share(F.col("best")) < MIN_TEMPLATE_SHARE))
    leads = clear.select("label", array_to_vector(F.array("lead")).alias("features"))
    calibration = LogisticRegression(family="binomial", regParam=1e-3).fit(leads)
    return LicenceModel(classifier, float(calibration.coefficients[0]), float(calibration.intercept))


def find_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """``(doc_id, family, probability, paragraph)`` of every confirmed notice; null and empty texts have none."""
    scored = (model or train(docs)).transform(paragraphs(docs)).filter(F.col("probability") >= MIN_PROBABILITY)
    family = F.element_at(F.array(*map(F.lit, TEMPLATES)), F.col("best").cast("int") + 1)
    confirmed = scored.filter(template_share(F.col("best")) >= MIN_TEMPLATE_SHARE)
    return confirmed.select("doc_id", family.alias("family"), "probability", "paragraph")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence families that each document names; an empty list if it names none."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_licences(docs).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("family")).alias("families"), F.count("*").alias("n_notices")
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("families", F.array().cast("array<string>")).alias("families"), F.coalesce("n_notices", F.lit(0)).alias("n_notices")
    )

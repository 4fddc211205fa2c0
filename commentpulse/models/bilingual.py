"""Sentiment for comments in several languages: recognise the language, then use its own model.

The language model is a logistic regression over hashed words; each language has a
sentiment model of the same shape.  All are Spark ML pipelines, saved in one folder::

    folder/language    folder/sentiment/lang=en    folder/sentiment/lang=it
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions.text import TERM_PATTERN
from commentpulse.session import list_dir, spread

_FEATURES = 1 << 16
_REG = 0.5  # words are many and texts few


def _classifier(label: str, output: str) -> Pipeline:
    """Words of ``text`` (each counted once) to a class number in ``output``."""
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol=f"{output}_words", pattern=TERM_PATTERN, gaps=False),
        HashingTF(inputCol=f"{output}_words", outputCol=f"{output}_features", numFeatures=_FEATURES, binary=True),
        LogisticRegression(featuresCol=f"{output}_features", labelCol=label, predictionCol=output, regParam=_REG,
                           rawPredictionCol=f"{output}_raw", probabilityCol=f"{output}_probability")])


def fit_language(training: DataFrame) -> PipelineModel:
    """Learn ``lang`` from the texts where it is known; the model adds ``found_lang``."""
    known = training.where("lang is not null and text is not null")
    names = StringIndexer(inputCol="lang", outputCol="lang_number", stringOrderType="alphabetAsc").fit(known)
    model = _classifier("lang_number", "found").fit(names.transform(known))
    return PipelineModel(model.stages + [IndexToString(inputCol="found", outputCol="found_lang", labels=names.labels)])


def fit_and_save(training: DataFrame, folder: str) -> None:
    """Fit the language model and one sentiment model per language, and save them.

    Texts without a language count for the one that is recognised.  Every language
    needs texts with a sentiment label.
    """
    training = spread(training)
    language = fit_language(training)
    language.write().save(f"{folder}/language")
    texts = language.transform(training.where("positive is not null and text is not null")).select(
        "text", "positive", F.coalesce("lang", "found_lang").alias("lang")).cache()
    for lang in language.stages[-1].getLabels():  # a handful
        _classifier("positive", "mood").fit(texts.where(F.col("lang") == lang)).write().save(f"{folder}/sentiment/lang={lang}")
    texts.unpersist()


def label(comments: DataFrame, folder: str, text_col: str = "content") -> DataFrame:
    """Add ``lang`` and ``prediction`` ('positive' or 'negative') with the models saved in ``folder``.

    NULL text gets NULL for both; empty text gets labels.
    """
    spark: SparkSession = comments.sparkSession
    kept = comments.columns
    given = spread(comments).select(F.struct(*kept).alias("row"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = PipelineModel.load(f"{folder}/language").transform(given).select("row", "text", "found_lang")
    parts = []
    for name in list_dir(spark, f"{folder}/sentiment"):
        own = found.where(F.col("found_lang") == name.removeprefix("lang="))
        parts.append(PipelineModel.load(f"{folder}/sentiment/{name}").transform(own).select("row", "found_lang", "mood"))
    there = F.col(f"row.{text_col}").isNotNull()
    return reduce(DataFrame.unionByName, parts).select(
        "row.*", F.when(there, F.col("found_lang")).alias("lang"),
        F.when(there, F.when(F.col("mood") == 1.0, "positive").otherwise("negative")).alias("prediction"))


def held_out_accuracy(training: DataFrame, folder: str, fold: int = 0) -> DataFrame:
    """Fit on four fifths of the texts and measure on the rest (the given ``fold``), per language.

    One row per ``true_lang``: n, lang_right, mood_right and the share of the most common
    label (majority).  Texts with equal wording fall on the same side.
    """
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    fit_and_save(training.where(part != fold), folder)
    rest = (training.where(part == fold).where("lang is not null and positive is not null")
            .select("text", "positive", F.col("lang").alias("true_lang")))
    right = (F.col("prediction") == "positive") == (F.col("positive") == 1.0)
    positive = F.avg("positive")
    return label(rest, folder, "text").groupBy("true_lang").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("lang") == F.col("true_lang")).cast("int")).alias("lang_right"),
        F.avg(right.cast("int")).alias("mood_right"), F.greatest(positive, 1 - positive).alias("majority"))

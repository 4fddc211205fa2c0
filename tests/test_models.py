"""Trained models and the supplied-model runner: laws rather than fixed values."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from commentpulse.models.scoring import KeywordSentimentModel, label_with_model, predict_series


class _Counting:
    """A made-up model that records batch sizes."""

    def __init__(self):
        self.sizes = []

    def predict(self, texts):
        self.sizes.append(len(texts))
        return ["x"] * len(texts)


def test_runner_skips_null_and_bounds_batches():
    model = _Counting()
    out = predict_series(pd.Series(["a", None, "b", "c", None, "d", "e"]), model, batch_size=2)
    assert out.tolist() == ["x", None, "x", "x", None, "x", "x"]
    assert model.sizes == [2, 2, 1]


def test_runner_checks_output_length():
    class Short:
        def predict(self, texts):
            return texts[:-1]

    with pytest.raises(ValueError):
        predict_series(pd.Series(["a", "b"]), Short(), batch_size=8)


def test_runner_on_spark(spark):
    df = spark.createDataFrame([("bello, grazie!",), ("che schifo",), (None,)], "content string")
    got = {r["content"]: r["prediction"] for r in
           label_with_model(df, "content", KeywordSentimentModel).collect()}
    assert got == {"bello, grazie!": "positive", "che schifo": "negative", None: None}

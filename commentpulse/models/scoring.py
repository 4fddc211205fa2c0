"""Label text with a caller-supplied pretrained model, in batches on the workers.

A model is anything with ``predict(list[str]) -> list[str]``.  The caller
passes a zero-argument *factory* rather than a model: the factory is shipped to
the executors and called once per Python worker, so a large model is loaded
where it runs instead of being pickled from the driver with every task.
Texts reach the model in Arrow batches of at most ``batch_size``; NULL texts
are skipped and get a NULL label.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.session import ship_package, spread

_MODELS: dict[str, object] = {}


def _model(key: str, factory: Callable[[], object]):
    """The model of one labelling call, loaded once per Python worker."""
    if key not in _MODELS:
        _MODELS[key] = factory()
    return _MODELS[key]


def predict_series(texts: pd.Series, model, batch_size: int) -> pd.Series:
    """Labels for a pandas Series of texts; NULL text gives NULL and is never sent."""
    out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
    present = texts.notna()
    todo = texts[present].tolist()
    labels: list = []
    for i in range(0, len(todo), batch_size):
        chunk = todo[i:i + batch_size]
        got = list(model.predict(chunk))
        if len(got) != len(chunk):
            raise ValueError(f"model returned {len(got)} labels for {len(chunk)} texts")
        labels.extend(got)
    out[present] = labels
    return out


def label_with_model(df: DataFrame, text_col: str, factory: Callable[[], object],
                     out_col: str = "prediction", batch_size: int = 64) -> DataFrame:
    """Add ``out_col``: the model's label for ``text_col``, NULL for NULL text."""
    ship_package(df.sparkSession)
    key = uuid.uuid4().hex

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(key, factory)
        for texts in batches:
            yield predict_series(texts, model, batch_size)

    return spread(df).withColumn(out_col, run(F.col(text_col)))


class KeywordSentimentModel:
    """A stand-in sentiment model: counts a few polar words in Italian and English.

    It exists to exercise the runner where no pretrained network is
    installed; it says nothing about accuracy.
    """

    # Polar words the stand-in counts (Italian and English).
    POSITIVE = ("bello", "bella", "grazie", "ottimo", "fantastico", "geniale", "love", "great",
                "good", "nice", "amazing", "best", "happy", "awesome")
    NEGATIVE = ("brutto", "odio", "pessimo", "noioso", "triste", "schifo", "hate", "bad",
                "awful", "boring", "worst", "terrible", "sad", "angry")

    def predict(self, texts: list[str]) -> list[str]:
        out = []
        for t in texts:
            words = t.lower().split()
            pos = sum(w.strip(".,!?") in self.POSITIVE for w in words)
            neg = sum(w.strip(".,!?") in self.NEGATIVE for w in words)
            out.append("positive" if pos >= neg else "negative")
        return out


class KeywordEmotionModel:
    """A stand-in emotion model (anger, fear, joy, sadness) built on a few cue words."""

    # Cue words per emotion (Italian and English).
    CUES = {
        "anger": ("rabbia", "odio", "arrabbiato", "angry", "hate", "furious"),
        "fear": ("paura", "spaventoso", "terrore", "scary", "afraid", "fear"),
        "joy": ("felice", "bello", "grazie", "happy", "love", "great"),
        "sadness": ("triste", "tristezza", "piango", "sad", "cry", "miss"),
    }

    def predict(self, texts: list[str]) -> list[str]:
        out = []
        for t in texts:
            words = [w.strip(".,!?") for w in t.lower().split()]
            scores = {e: sum(w in cues for w in words) for e, cues in self.CUES.items()}
            out.append(max(sorted(scores), key=lambda e: scores[e]) if any(scores.values()) else "joy")
        return out

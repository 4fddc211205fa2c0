"""The language and sentiment models: held-out accuracy, and labels for odd texts."""

from __future__ import annotations

import os

from commentpulse.models import bilingual
from commentpulse.sources.tables import read_table


def test_models_are_right_on_held_out_texts(spark, tmp_path):
    training = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "training_comments")
    rows = bilingual.held_out_accuracy(training, f"{tmp_path}/models", fold=1).collect()
    assert {r["true_lang"] for r in rows} == {"en", "it"}
    for r in rows:
        assert r["lang_right"] >= 0.95 and r["mood_right"] >= r["majority"] + 0.1, r


def test_models_are_fitted_on_all_cores(spark, tmp_path, monkeypatch):
    parts, fit = [], bilingual.fit_language
    monkeypatch.setattr(bilingual, "fit_language", lambda rows: parts.append(rows.rdd.getNumPartitions()) or fit(rows))
    rows = [(f"{'una bella' if i % 2 else 'one nice'} word {i % 3}", "it" if i % 2 else "en", float(i % 3 == 0)) for i in range(60)]
    bilingual.fit_and_save(spark.createDataFrame(rows, "text string, lang string, positive double").coalesce(1), str(tmp_path))
    assert parts == [spark.sparkContext.defaultParallelism]

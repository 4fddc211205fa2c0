"""All stages of the corpus pipeline, one after another, on a small folder of tables."""

from __future__ import annotations

import os

import corpus_pipeline
from commentpulse.llm.exchange import read_rows


def test_every_stage_takes_effect_and_keeps_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_rows(spark, folder, "documents", *corpus_pipeline.COLUMNS)
    rows, toxic = {"": docs.count()}, {r[0] for r in read_rows(spark, folder, "labels", "doc_id", "toxic").where("toxic = 1").collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.settle(stage(spark, docs, folder), "test-stage")
        rows[name] = docs.count()
        if name != "packing":
            assert docs.columns == list(corpus_pipeline.COLUMNS)
        if name == "toxicity":
            assert toxic.isdisjoint(r[0] for r in docs.select("doc_id").collect())
        if name == "mixing":
            mixed = {r[0] for r in docs.select("doc_id").distinct().collect()}
    assert rows[""] > rows["toxicity"] > rows["near duplicates"] == rows["personal data"] > 0.5 * rows[""]
    assert rows["mixing"] > rows["personal data"]
    assert {r[0] for r in docs.select("doc_id").distinct().collect()} == mixed

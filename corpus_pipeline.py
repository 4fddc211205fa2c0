"""Turn a table of raw documents into packed training sequences.

Five stages run in order, each on all that the one before it kept: toxic
documents go, one document of every near-duplicate group stays, personal data
is masked, the sources are mixed to their target weights, and the mix is packed
into sequences of token ids.  ``run`` writes every stage's result as Parquet in the
session's shared checkpoint folder and reads it back, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse.llm.exchange import read_rows, settle
from commentpulse.llm.mixing import mix_documents
from commentpulse.llm.near_duplicates import drop_near_duplicates
from commentpulse.llm.packing import default_tokenizer, pack_documents
from commentpulse.llm.personal_data import mask_personal_data
from commentpulse.llm.toxicity import drop_toxic

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, or a label, calls toxic."""
    return drop_toxic(docs, read_rows(spark, sf_dir, "labels", "doc_id", "toxic"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask addresses, numbers and credentials in the texts."""
    return mask_personal_data(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut documents so that every source has its target share."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    docs = read_rows(spark, sf_dir, "documents", *COLUMNS)
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

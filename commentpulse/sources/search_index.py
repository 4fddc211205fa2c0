"""The stored search index over comments, extended as comments are added.

Every addition is one folder of postings, sorted by term so that a search reads
only the parts of the files that hold its terms, and one of comments.  A manifest
names the folders in use with their numbers of comments and terms.  Comments are
numbered; ``next_id`` is above all numbers in use.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.operators import search
from commentpulse.schemas import COMMENT_STORE
from commentpulse.sources import manifests

_COMMENT = "id bigint, key binary, n_terms int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in COMMENT_STORE)
_POSTING = "term string, id bigint, f int, n_terms int"


def _read(spark: SparkSession, path: str, parts: list[dict], kind: str, schema: str) -> DataFrame:
    folders = [f"{path}/{p['folder']}/{kind}" for p in parts]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def add(store: DataFrame, path: str) -> None:
    """Index the comments of ``store``; rows that are indexed already change nothing.

    The index at ``path`` is created if absent.
    """
    spark, path = store.sparkSession, path.rstrip("/")
    state = manifests.current(spark, path) or {"parts": [], "next_id": 0}
    parts, next_id = state["parts"], state["next_id"]
    known = _read(spark, path, parts, "comments", _COMMENT).select("key")
    fresh = search.indexed_comments(store).join(known, "key", "left_anti").withColumn("id", F.monotonically_increasing_id() + next_id)
    folder = f"data/write={uuid.uuid4().hex}"
    fresh.write.parquet(f"{path}/{folder}/comments")
    fresh = _read(spark, path, [{"folder": folder}], "comments", _COMMENT)
    # The id splits a term that very many comments hold over several files.
    (search.postings(fresh).repartitionByRange("term", "id").sortWithinPartitions("term", "id")
     .write.parquet(f"{path}/{folder}/postings"))
    comments, terms, last = fresh.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0)), F.max("id")).first()
    manifests.publish(spark, path, {"parts": parts + [{"folder": folder, "comments": comments, "terms": terms}],
                                    "next_id": next_id if last is None else last + 1})


def find(spark: SparkSession, path: str, searches: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` best comments for each search, read from the index at ``path``."""
    path = path.rstrip("/")
    state = manifests.current(spark, path)
    if state is None:
        raise ValueError(f"no search index at {path}; add comments first")
    parts = state["parts"]
    comments = _read(spark, path, parts, "comments", _COMMENT)
    wanted = search.search_terms(comments, searches)
    terms = [r["term"] for r in wanted.select("term").distinct().collect()]  # the searches' own words
    found = _read(spark, path, parts, "postings", _POSTING).where(F.col("term").isin(terms))
    return search.best_matches(found, comments, wanted, sum(p["comments"] for p in parts), sum(p["terms"] for p in parts), k)

"""A stored table of every version of each comment, extended as pages arrive.

An update writes the versions that it closes and the latest version of every
comment into one new folder.  Closed versions stay where they are; the latest ones
are taken from the newest folder alone.  ``manifests`` names the folders in use.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.operators.history import comment_versions
from commentpulse.operators.incremental import page_entries
from commentpulse.session import list_dir
from commentpulse.sources import manifests
from commentpulse.sources.store import ensure_table

_POLLS = "video_id string, last_poll_ts timestamp"


def _read(spark: SparkSession, folders: list[str], schema=schemas.COMMENT_VERSIONS) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all comments in the current state of the table."""
    path = path.rstrip("/")
    state = manifests.current(spark, path)
    if state is None:
        raise ValueError(f"no history at {path}; extend it with pages first")
    return _read(spark, [f"{path}/{f}" for f in state["closed"] + state["latest"]])


def extend(pages: DataFrame, path: str) -> None:
    """Add what ``pages`` show to the history at ``path``, which is created if absent.

    Pages are added in the order of their polls, all rows of one poll together.  Pages that are
    not later than the last one added for their video are skipped, so a repeated
    update changes nothing.
    """
    spark, path = pages.sparkSession, path.rstrip("/")
    ensure_table(spark, path, schemas.COMMENT_VERSIONS)
    state = manifests.current(spark, path) or {"closed": [], "latest": [], "polls": []}
    seen = _read(spark, [f"{path}/{f}" for f in state["polls"]], _POLLS)
    later = (pages.join(seen, "video_id", "left").where("last_poll_ts is null or poll_ts > last_poll_ts").drop("last_poll_ts"))
    latest = _read(spark, [f"{path}/{f}" for f in state["latest"]])
    folder = f"data/write={uuid.uuid4().hex}"
    (comment_versions(page_entries(later), latest).withColumn("closed", F.col("valid_to").isNotNull())
     .write.partitionBy("closed").parquet(f"{path}/{folder}/versions"))
    (seen.unionByName(later.select("video_id", F.col("poll_ts").alias("last_poll_ts")))
     .groupBy("video_id").agg(F.max("last_poll_ts").alias("last_poll_ts")).write.parquet(f"{path}/{folder}/polls"))
    made = list_dir(spark, f"{path}/{folder}/versions")
    manifests.publish(spark, path, {
        "closed": state["closed"] + [f"{folder}/versions/{n}" for n in made if n == "closed=true"],
        "latest": [f"{folder}/versions/{n}" for n in made if n == "closed=false"],
        "polls": [f"{folder}/polls"]})

"""A stored table that is merged into by comment id, one bucket at a time.

Rows are cut into buckets by a hash of their comment id, and a merge writes only
the buckets that it touches.  Each merge publishes a manifest that names, for
every bucket, the folder that holds it, so readers see the table before or after
a merge and never a mix.  Folders of earlier versions stay for readers still on
them.  Within a bucket, rows are partitioned by ``created_date``.

::

    table/manifests/000000000000007.json    {"0": "data/write=4f..", "1": "data/write=9a.."}
    table/data/write=4f../bucket=0/created_date=2026-03-02/part-....parquet

A table has one writer at a time; a second one that publishes the same version
number fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.session import list_dir
from commentpulse.sources import manifests
from commentpulse.sources.store import ensure_table

PLACE = ["msg_partition", "msg_offset"]
ROW = schemas.MERGED_STORE
COLUMNS = ROW.fieldNames()
ROWS_PER_BUCKET = 5_000_000


def bucket_of(buckets: int) -> Column:
    """A row's bucket: by comment id; without one, by message position, or by content for old rows."""
    own = F.when(F.col("comment_id").isNotNull(), F.xxhash64("comment_id")).when(
        F.col("msg_offset").isNotNull(), F.xxhash64(*PLACE)).otherwise(F.xxhash64("content", "author", "created_at"))
    return F.pmod(own, F.lit(buckets)).cast("int")


def manifest(spark: SparkSession, path: str) -> dict[int, str | None]:
    """Folder of every bucket in the current version (None while a bucket is empty)."""
    folders = manifests.current(spark, path)
    if folders is None:
        raise ValueError(f"no table at {path}; create it first")
    return {int(b): folder for b, folder in folders.items()}


def _write(rows: DataFrame, path: str, buckets: int) -> tuple[str, set[int]]:
    """Write rows into a new data folder; returns it with the buckets that have rows."""
    folder = f"data/write={uuid.uuid4().hex}"
    (rows.select(*COLUMNS).withColumn("bucket", bucket_of(buckets)).hint("rebalance", "bucket")
     .write.partitionBy("bucket", "created_date").parquet(f"{path}/{folder}"))
    names = list_dir(rows.sparkSession, f"{path}/{folder}")
    return folder, {int(n.split("=")[1]) for n in names if n.startswith("bucket=")}


def create(rows: DataFrame, path: str, buckets: int | None = None) -> None:
    """Write an existing comment store as the table's first version.

    More buckets make a small merge cheaper, but leave more and smaller files, one per
    bucket and day.  The default is a bucket for every five million rows; give a number
    for a table that starts small and will grow.
    """
    path = path.rstrip("/")
    ensure_table(rows.sparkSession, path, ROW)
    if manifests.current(rows.sparkSession, path) is not None:
        raise ValueError(f"there is a table at {path} already")
    buckets = buckets or 1 + rows.count() // ROWS_PER_BUCKET
    missing = [F.lit(None).cast(ROW[c].dataType).alias(c) for c in COLUMNS if c not in rows.columns]
    folder, filled = _write(rows.select("*", *missing), path, buckets)
    manifests.publish(rows.sparkSession, path, {b: folder if b in filled else None for b in range(buckets)})


def _read(spark: SparkSession, path: str, folders: dict[int, str | None]) -> DataFrame:
    paths = [f"{path}/{folder}/bucket={b}" for b, folder in folders.items() if folder]
    if not paths:
        return spark.createDataFrame([], ROW)
    return spark.read.schema(ROW).option("basePath", f"{path}/data").parquet(*paths).select(*COLUMNS)


def read(spark: SparkSession, path: str) -> DataFrame:
    """The current version of the table."""
    path = path.rstrip("/")
    return _read(spark, path, manifest(spark, path))


def merged(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows with labelled messages merged in.

    A message row replaces every stored row of its comment id, unless one from a later
    position is stored; a message without comment id is kept once per position.  Other
    stored rows stay, as often as they occur.  The result depends only on which messages
    were merged, not on their order or repetition.
    """
    no_id = F.col("comment_id").isNull()
    newest = (stored.where("msg_offset is not null").unionByName(incoming.select(*COLUMNS))
              .groupBy("comment_id", *[F.when(no_id, F.col(c)).alias(f"_{c}") for c in PLACE])
              .agg(F.max_by(F.struct(*COLUMNS), F.struct(*PLACE)).alias("row")).select("row.*"))
    named = newest.where(~no_id).select("comment_id")
    return stored.where("msg_offset is null").join(named, "comment_id", "left_anti").select(*COLUMNS).unionByName(newest)


def merge(incoming: DataFrame, path: str) -> set[int]:
    """Merge labelled messages into the table and return the buckets that were written."""
    spark, path = incoming.sparkSession, path.rstrip("/")
    folders = manifest(spark, path)
    incoming = incoming.select(*COLUMNS)
    touched = {r[0] for r in incoming.select(bucket_of(len(folders))).distinct().collect()}
    if not touched:
        return touched
    stored = _read(spark, path, {b: folders[b] for b in touched})
    folder, filled = _write(merged(stored, incoming), path, len(folders))
    if not filled <= touched:
        raise RuntimeError("a merged row left its bucket")
    manifests.publish(spark, path, folders | dict.fromkeys(filled, folder))
    return touched

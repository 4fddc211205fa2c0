"""The comment store and other result tables kept as Parquet folders.

Two layouts are used:

* **Appended** tables (the main stream's store) are written by Spark's file
  sink.  Its commit log makes every micro-batch visible exactly once, and the
  table is partitioned by ``created_date`` so time filters prune folders.
* **Replaced** tables (a rescored store, a compacted store, the catalog) are
  written whole into a new version folder; the version becomes current when
  its ``_COMMITTED`` marker appears, so readers see the old or the new version
  and never a mix.  Old versions are left in place for readers still on them.

A table records its schema in ``_schema.json`` when first created; writing
rows of another schema into it fails instead of mixing shapes.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from commentpulse.session import list_dir, path_exists, read_text, touch

SCHEMA_FILE = "_schema.json"
COMMITTED = "_COMMITTED"
VERSION_PREFIX = "v="


class SchemaMismatch(RuntimeError):
    """An existing table holds a different schema from the one being written."""


def _schema_json(schema: T.StructType) -> str:
    """Column names and types; nullability is not part of a table's identity."""
    return json.dumps([[f.name, f.dataType.simpleString()] for f in schema.fields])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create the table's schema record if absent; fail if it records another schema."""
    marker = f"{path.rstrip('/')}/{SCHEMA_FILE}"
    existing = read_text(spark, marker)
    wanted = _schema_json(schema)
    if existing is None:
        fs_path = spark._jvm.org.apache.hadoop.fs.Path(marker)
        fs = fs_path.getFileSystem(spark._jsc.hadoopConfiguration())
        out = fs.create(fs_path, False)
        try:
            out.write(bytearray(wanted.encode("utf-8")))
        finally:
            out.close()
        return
    if json.loads(existing) != json.loads(wanted):
        raise SchemaMismatch(f"table at {path} has schema {existing}, not {wanted}")


def as_struct(spark: SparkSession, schema: T.StructType | str) -> T.StructType:
    """A schema given as DDL text or as a StructType, as a StructType."""
    return schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema


def read_appended(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table written by the streaming file sink (committed batches only)."""
    schema = as_struct(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _versions(spark: SparkSession, path: str) -> list[str]:
    names = [n for n in list_dir(spark, path) if n.startswith(VERSION_PREFIX)]
    return sorted(n for n in names if path_exists(spark, f"{path}/{n}/{COMMITTED}"))


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = _versions(spark, path)
    return f"{path.rstrip('/')}/{versions[-1]}" if versions else None


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the table's new current version and return its folder."""
    spark = df.sparkSession
    path = path.rstrip("/")
    ensure_table(spark, path, df.schema)
    version = f"{path}/{VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    if partition_by:
        # Group rows of a partition value into few tasks so each folder gets few
        # files; adaptive execution splits a value that holds too many rows.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    touch(spark, f"{version}/{COMMITTED}")
    return version


def read_current(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The current version of a replaced table (empty when none is committed yet)."""
    schema = as_struct(spark, schema)
    version = current_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version).select(*schema.fieldNames())


BATCH_PREFIX = "batch="
BASE_PREFIX = "base="  # the sum of all batches up to the one it names


def write_batch(df: DataFrame, root: str, batch_id: int) -> str:
    """Write one micro-batch's output into its own folder and mark it committed.

    A batch that is retried writes a second folder for the same id; readers
    take one committed folder per id, so each batch counts exactly once.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    ensure_table(spark, root, df.schema)
    folder = f"{root}/{BATCH_PREFIX}{batch_id:012d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(folder)
    touch(spark, f"{folder}/{COMMITTED}")
    return folder


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """The folders that together hold every committed batch once: the latest folded
    base, if any, and one folder for each batch after it."""
    root = root.rstrip("/")
    names = sorted(list_dir(spark, root))
    base = next((n for n in reversed(names) if n.startswith(BASE_PREFIX) and path_exists(spark, f"{root}/{n}/{COMMITTED}")), None)
    folded = base[len(BASE_PREFIX):].split("-")[0] if base else ""
    chosen: dict[str, str] = {}
    for name in names:
        batch = name[len(BATCH_PREFIX):].split("-")[0]
        if (name.startswith(BATCH_PREFIX) and batch > folded and batch not in chosen
                and path_exists(spark, f"{root}/{name}/{COMMITTED}")):
            chosen[batch] = f"{root}/{name}"
    return ([f"{root}/{base}"] if base else []) + [chosen[b] for b in sorted(chosen)]


def fold_batches(spark: SparkSession, root: str, schema: T.StructType | str, fold: Callable[[DataFrame], DataFrame],
                 every: int = 20) -> bool:
    """Once ``every`` batches have gathered since the last fold, write them and the base as one new base.

    ``fold`` sums partial results up and keeps their schema.  Readers open at most ``every``
    batches and a base, however many batches there have been; a reader that has chosen
    its folders is not disturbed, since no folder is changed or removed.
    """
    folders = committed_batches(spark, root)
    if len(folders) <= every:
        return False
    last = folders[-1].rpartition("/")[2][len(BATCH_PREFIX):].split("-")[0]
    folder = f"{root.rstrip('/')}/{BASE_PREFIX}{last}-{uuid.uuid4().hex[:8]}"
    fold(spark.read.schema(as_struct(spark, schema)).parquet(*folders)).write.parquet(folder)
    touch(spark, f"{folder}/{COMMITTED}")
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType | str) -> DataFrame:
    """All committed micro-batch outputs under ``root`` as one table."""
    folders = committed_batches(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)

"""Writing intermediate tables to the shared folder, and running numpy on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from commentpulse.session import settle, ship_package, use_utc
from commentpulse.sources.tables import table_path

__all__ = ["SMALL_BATCH", "bounded", "map_batches", "read_rows", "settle"]

SMALL_BATCH = 8 << 20  # for steps that need several times their input


def read_rows(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of a folder."""
    use_utc(spark)
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name)).select(*columns)


def bounded(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most about ``max_bytes`` each, or of one row."""
    if batch.nbytes <= max_bytes or batch.num_rows < 2:
        yield batch
    else:
        cut = batch.num_rows // 2
        for part in (batch.slice(0, cut), batch.slice(cut)):
            yield from bounded(part, max_bytes)


def map_batches(df: DataFrame, step: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str,
                max_bytes: int = 24 << 20) -> DataFrame:
    """Apply ``step`` to Arrow batches of at most about ``max_bytes``; longer batches are halved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, max_bytes):
                if part.num_rows and (made := step(part)) is not None:
                    yield made

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)

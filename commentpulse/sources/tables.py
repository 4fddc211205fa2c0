"""Read the package's Parquet tables with their fixed schemas, in batch or as a stream.

A folder of tables holds one ``<name>.parquet`` file or directory per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse import schemas
from commentpulse.session import hadoop_fs, ship_package, use_utc


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table; filters and projections push into the Parquet reader."""
    use_utc(spark)
    ship_package(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream: every file that lands under its name is a new input.

    The stream watches the folder and keeps only the table's own files, so a
    table may be a single file or a directory of parts that grows over time.
    """
    use_utc(spark)
    ship_package(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def read_json_records(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stored API responses kept as JSON files (one object per line), read with the
    schema of the named table: ``channel_listings`` for search responses,
    ``comment_pages`` for comment fetches.  A response that is not valid JSON
    becomes a row of NULLs, which downstream code treats as a failed fetch."""
    use_utc(spark)
    return (spark.read.schema(schemas.TABLES[name])
            .option("mode", "PERMISSIVE").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
            .json(path))


def stream_json_records(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The same responses as a stream: every new JSON file in ``folder`` is read once."""
    use_utc(spark)
    return spark.readStream.schema(schemas.TABLES[name]).json(folder)

"""Line-oriented files: JSON-lines records in, text lines in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.functions import records
from commentpulse.schemas import WIRE_FIELDS


def jsonl_records(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split JSON lines (column ``value``) into wire records and quarantined lines.

    A line that is one JSON object becomes a record with the fixed wire schema;
    every other line (empty, truncated, not JSON, an array) is kept aside with
    the reason.  Works on a batch or a stream of lines.
    """
    text = F.col("value")
    parsed = lines.withColumn("_rec", records.decode_record(text)).withColumn(
        "_ok", records.is_object(text, F.col("_rec")))
    good = parsed.where(F.col("_ok")).select(
        *[F.col(f"_rec.{c}").alias(c) for c in ["comment_id"] + [f for f in WIRE_FIELDS
                                                                   if f != "comment_id"]])
    reason = (F.when(F.length(text) == 0, "empty")
              .when(~records.is_json(text), "not_json").otherwise("not_object"))
    bad = parsed.where(~F.col("_ok")).select(text.alias("line"), reason.alias("fault"))
    return good, bad


def read_jsonl(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files as (wire records, quarantined lines)."""
    return jsonl_records(spark.read.text(path))


def stream_text_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each line of every new file in ``folder`` as one row (``value``), as a stream.

    The checkpoint of the query that consumes it records which files were
    read, so a restart does not read them again.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one UTF-8 line per row of ``column`` (NULL rows are skipped)."""
    (df.where(F.col(column).isNotNull()).select(F.col(column).cast("string").alias("value"))
     .write.mode("errorifexists").text(path))


def write_jsonl(wire: DataFrame, path: str) -> None:
    """Write wire records as UTF-8 JSON lines, keeping NULL fields as ``null``."""
    write_text_lines(wire.select(records.encode_record(WIRE_FIELDS).alias("value")), path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))

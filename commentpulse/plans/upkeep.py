"""Named store-upkeep jobs: compaction, restoring video ids, and exporting the topic as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse import schemas
from commentpulse.operators.relink import relink_videos
from commentpulse.operators.reports import compact
from commentpulse.session import work_dir
from commentpulse.sources import files, store
from commentpulse.sources.tables import read_table


def store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the store into a new version partitioned by date and read it back.

    Readers switch from the old version to the new one at the commit marker,
    so every date partition is replaced at once.
    """
    out = work_dir(spark, "store_compaction")
    compacted = compact(read_table(spark, tables_dir, "comment_index"))
    store.replace_table(compacted.select(*schemas.STORE_COLUMNS), f"{out}/store",
                        partition_by=["created_date"])
    return store.read_current(spark, f"{out}/store", schemas.COMMENT_STORE)


def store_video_relink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore missing video ids, and replace the stored table with the result at once."""
    out = f"{work_dir(spark, 'store_video_relink')}/store"
    tables = [read_table(spark, tables_dir, t) for t in ("comment_index", "channel_listings", "video_catalog")]
    linked = relink_videos(*tables)
    store.replace_table(linked, out, partition_by=["created_date"])
    return store.read_current(spark, out, linked.schema)


def text_line_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every message value as one UTF-8 line and read the lines back."""
    out = work_dir(spark, "text_line_sink")
    files.write_text_lines(read_table(spark, tables_dir, "wire_messages"), f"{out}/lines")
    return files.read_text_lines(spark, f"{out}/lines")


TEXT_LINE_SINK_SQL = "SELECT decode(value) AS line FROM wire_messages WHERE value IS NOT NULL"

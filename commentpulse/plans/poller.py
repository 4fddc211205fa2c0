"""Named poller jobs: settings, catalog upkeep and new-comment extraction in batch."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.operators import catalog as cat
from commentpulse.operators import incremental as inc
from commentpulse.session import work_dir
from commentpulse.sources import files, store
from commentpulse.sources.tables import read_table


def watch_settings_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.watch_settings(read_table(spark, tables_dir, "watch_channels"))


def latest_videos(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return cat.latest_videos(read_table(spark, tables_dir, "channel_listings"), n)


def channel_title_attach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.channel_titles(read_table(spark, tables_dir, "channel_listings"))


def new_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.new_videos(read_table(spark, tables_dir, "channel_listings"),
                          read_table(spark, tables_dir, "video_catalog"))


def tracked_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.tracked_comments(read_table(spark, tables_dir, "comment_pages"),
                                read_table(spark, tables_dir, "video_catalog"),
                                read_table(spark, tables_dir, "channel_listings"))


def video_title_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.video_title_changes(read_table(spark, tables_dir, "channel_listings"))


CATALOG_SCHEMA = "video_id string, video_title string, channel_id string, first_seen timestamp"


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the refreshed catalog, publish it as the table's new version and read it back."""
    out = work_dir(spark, "catalog_refresh")
    refreshed = cat.refresh_catalog(read_table(spark, tables_dir, "video_catalog"),
                                    read_table(spark, tables_dir, "channel_listings"))
    store.replace_table(refreshed, f"{out}/catalog")
    return store.read_current(spark, f"{out}/catalog", refreshed.schema)


def ingest_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.ingest_gaps(read_table(spark, tables_dir, "comment_pages"))


def new_comments_high_water(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.high_water_emissions(read_table(spark, tables_dir, "comment_pages"))


def wire_records(emitted: DataFrame, listings: DataFrame) -> DataFrame:
    """Emitted comments as wire records, with the channel's display title."""
    titles = cat.channel_titles(listings).select("channel_id", F.col("channel_title").alias("channel"))
    return (emitted.join(titles, "channel_id", "left")
            .select(*[F.col(c) for c in schemas.WIRE_FIELDS]))


def run_comment_ingest(spark: SparkSession, tables_dir: str, state_dir: str) -> DataFrame:
    """One run of the poller in batch, continuing from the cursors in ``state_dir``.

    New comments are written as UTF-8 JSON lines under ``state_dir/wire`` (one
    folder per run) and the cursors as the next version of ``state_dir/cursors``,
    so a later run over newer snapshots picks up where this one stopped.
    """
    pages = read_table(spark, tables_dir, "comment_pages")
    settings = cat.watch_settings(read_table(spark, tables_dir, "watch_channels"))
    prior = None
    if store.current_version(spark, f"{state_dir}/cursors") is not None:
        prior = store.read_current(spark, f"{state_dir}/cursors", inc.CURSOR_SCHEMA)
    emitted = inc.cursor_emissions(pages, settings, read_table(spark, tables_dir, "video_catalog"),
                                   prior).cache()
    run_id = uuid.uuid4().hex
    files.write_jsonl(wire_records(emitted, read_table(spark, tables_dir, "channel_listings")),
                      f"{state_dir}/wire/{run_id}")
    store.replace_table(inc.next_cursors(pages, prior), f"{state_dir}/cursors")
    return emitted


def comment_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A first batch run of the poller over all stored snapshots."""
    return run_comment_ingest(spark, tables_dir, work_dir(spark, "comment_ingest"))

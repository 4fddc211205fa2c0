"""Video ids for stored comments that were written without one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.operators.catalog import listing_items, video_items
from commentpulse.schemas import STORE_COLUMNS


def titled_videos(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """(video_title, channel, found_id) for each title under each name its channel has had.

    ``found_id`` is the only video that fits, or NULL when several do.
    """
    titles = (catalog.select("channel_id", "video_title", "video_id")
              .unionByName(video_items(listings).select("channel_id", F.col("title").alias("video_title"), "video_id"))
              .where("video_title is not null").distinct())
    names = listing_items(listings).select("channel_id", F.col("channel_title").alias("channel")).where("channel is not null").distinct()
    one = F.min("video_id")
    return (titles.join(names, "channel_id").groupBy("video_title", "channel")
            .agg(F.when(one == F.max("video_id"), one).alias("found_id")))


def relink_videos(store: DataFrame, listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """The store with missing video ids filled in where title and channel name fit exactly one video.

    ``link`` says what happened: kept, found, ambiguous or unknown.  Titles and names are compared
    exactly, and NULL fits nothing.  Relinking the result again changes no id.
    """
    missing = store.where("video_id is null").join(
        titled_videos(listings, catalog).withColumn("known", F.lit(True)), ["video_title", "channel"], "left")
    link = F.when(F.col("found_id").isNotNull(), "found").when(F.col("known"), "ambiguous").otherwise("unknown")
    filled = missing.withColumn("link", link).withColumn("video_id", F.col("found_id"))
    return (store.where("video_id is not null").select(*STORE_COLUMNS, F.lit("kept").alias("link"))
            .unionByName(filled.select(*STORE_COLUMNS, "link")))


STORE_VIDEO_RELINK_SQL = """
WITH items AS (SELECT channel_id, unnest(items) AS i FROM channel_listings),
titles AS (SELECT video_title AS title, channel_id, video_id FROM video_catalog
           UNION SELECT i.snippet.title, channel_id, i.id.videoId FROM items
           WHERE i.id.kind = 'media#video' AND i.id.videoId IS NOT NULL),
names AS (SELECT DISTINCT channel_id, i.snippet.channelTitle AS name FROM items WHERE i.snippet.channelTitle IS NOT NULL),
fits AS (SELECT title, name, count(DISTINCT video_id) AS n, min(video_id) AS id
         FROM titles JOIN names USING (channel_id) GROUP BY title, name)
SELECT comment_id, CASE WHEN video_id IS NULL AND n = 1 THEN id ELSE video_id END AS video_id, created_at, content, author,
       prediction, video_title, channel, created_date,
       CASE WHEN video_id IS NOT NULL THEN 'kept' WHEN n = 1 THEN 'found' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS link
FROM comment_index LEFT JOIN fits ON title = video_title AND name = channel
"""

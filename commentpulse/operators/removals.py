"""Comments that vanished from their video between polls."""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.operators.incremental import PAGE_SIZE, page_entries
from commentpulse.session import ship_package

_FOUND = "video_id string, comment_id string, missing_at timestamp"


def _first_lower(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk each video backwards in time and give every comment the next page that reaches below its date.

    Of the later pages, only those matter that reach lower than every page between, so
    the pages kept are sorted by reach, the nearest last.
    """
    video, lows, times = None, [], []
    for rows in batches:
        found = []
        for video_id, at, comment_id, reach, is_page in zip(*(rows[c] for c in ("video_id", "at", "comment_id", "reach", "is_page"))):
            if video_id != video:
                video, lows, times = video_id, [], []
            place = bisect_left(lows, reach)
            if is_page:
                lows[place:], times[place:] = [reach], [at]
            elif place:
                found.append((video_id, comment_id, times[place - 1]))
        yield pd.DataFrame(found, columns=["video_id", "comment_id", "missing_at"])


def removed_comments(pages: DataFrame) -> DataFrame:
    """Comments that a later page should have shown but didn't, with their last known text.

    A page shows a video's newest comments.  One with free places, or with an older comment on
    it, must show every comment that still stands; a comment that was merely pushed off a
    full page is not removed, nor is one that comes back.  Failed polls prove nothing.
    Pages and comments are not joined with each other: one pass over each video's pages in
    time order, streamed through a task, finds the page for all its comments.
    """
    ship_package(pages.sparkSession)
    lowest_date, everything = F.lit(-sys.float_info.max), F.lit(float("-inf"))
    reach = F.when(F.size("comments") < PAGE_SIZE, everything).otherwise(
        F.array_min(F.transform("comments", lambda c: c["comment_publish_date"])))
    proofs = (pages.where(F.size("comments") > 0).select("video_id", "poll_ts", reach.alias("reach"))
              .groupBy("video_id", F.col("poll_ts").alias("at")).agg(F.coalesce(F.min("reach"), F.lit(float("inf"))).alias("reach")))
    last = (page_entries(pages).groupBy("video_id", "comment_id")
            .agg(F.max_by(F.struct("poll_ts", "author", "content", "publish"), "poll_ts").alias("last"))
            .select("video_id", "comment_id", "last.*"))
    # Most comments are on their video's last page or were pushed off; they need no search.
    later = Window.partitionBy("video_id").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    lowest = proofs.select("video_id", F.col("at").alias("poll_ts"), F.min("reach").over(later).alias("lowest"))
    gone = last.join(lowest, ["video_id", "poll_ts"], "left").where(F.col("lowest") < F.coalesce("publish", lowest_date))
    asked = gone.select("video_id", F.col("poll_ts").alias("at"), "comment_id", F.coalesce("publish", lowest_date).alias("reach"), F.lit(False).alias("is_page"))
    walked = proofs.withColumn("comment_id", F.lit(None).cast("string")).withColumn("is_page", F.lit(True)).unionByName(asked)
    missing = (walked.repartition("video_id").sortWithinPartitions("video_id", F.desc("at"), "is_page")
               .select("video_id", "at", "comment_id", "reach", "is_page").mapInPandas(_first_lower, _FOUND))
    return gone.join(missing, ["video_id", "comment_id"]).select(
        "video_id", "comment_id", "author", "content", F.timestamp_seconds(F.floor("publish")).alias("published_at"),
        F.col("poll_ts").alias("last_seen"), "missing_at")


REMOVED_COMMENT_REPORT_SQL = """
WITH e AS (SELECT video_id, poll_ts, unnest(comments) AS c FROM comment_pages),
shown AS (SELECT video_id, poll_ts, c.comment_id AS comment_id, min(c.commenter_channel_display_name) AS author,
                 min(c.text) AS content, min(c.comment_publish_date) AS publish
          FROM e WHERE c.comment_id IS NOT NULL GROUP BY ALL),
last AS (SELECT * FROM shown
         QUALIFY row_number() OVER (PARTITION BY video_id, comment_id ORDER BY poll_ts DESC) = 1),
pages AS (SELECT video_id, poll_ts, len(comments) AS n,
                 list_min(list_transform(comments, lambda x: x.comment_publish_date)) AS oldest
          FROM comment_pages WHERE len(comments) > 0)
SELECT l.video_id, l.comment_id, any_value(l.author) AS author, any_value(l.content) AS content,
       make_timestamp(CAST(floor(any_value(l.publish)) AS BIGINT) * 1000000) AS published_at,
       any_value(l.poll_ts) AS last_seen, min(p.poll_ts) AS missing_at
FROM last l JOIN pages p ON p.video_id = l.video_id AND p.poll_ts > l.poll_ts AND (p.n < 20 OR p.oldest < l.publish)
GROUP BY l.video_id, l.comment_id
"""

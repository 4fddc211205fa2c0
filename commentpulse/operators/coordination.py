"""Authors who keep turning up together: brigades and networks of fake accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.operators.graph import components
from commentpulse.session import settle


def meetings(pages: DataFrame, minutes: int, n: int) -> DataFrame:
    """Pairs of authors (one < two) and each video on which both commented within ``minutes``.

    Only authors seen on at least ``n`` videos are compared, since no others can meet that often.
    Comments are put into spans a little longer than ``minutes``, so each is compared
    with its own span and the next one, not with the whole video.
    """
    seen = (pages.select("video_id", F.explode("comments").alias("c"))
            .select("video_id", F.col("c.commenter_channel_display_name").alias("author"), F.col("c.comment_publish_date").alias("at"))
            .where("author is not null and at is not null").distinct())
    often = seen.groupBy("author").agg(F.countDistinct("video_id").alias("n")).where(F.col("n") >= n).select("author")
    seconds = 60.0 * minutes
    seen = seen.join(often, "author", "left_semi").withColumn("span", F.floor(F.col("at") / (seconds + 1)))
    earlier = seen.select("video_id", F.col("author").alias("first"), F.col("at").alias("start"),
                          F.explode(F.array("span", F.col("span") + 1)).alias("span"))
    close = (F.col("at") >= F.col("start")) & (F.col("at") - F.col("start") <= seconds) & (F.col("author") != F.col("first"))
    return (earlier.join(seen, ["video_id", "span"]).where(close)
            .select("video_id", F.least("first", "author").alias("one"), F.greatest("first", "author").alias("two")).distinct())


def coordinated_authors(pages: DataFrame, minutes: int = 10, n: int = 3) -> DataFrame:
    """Groups of authors linked by commenting within ``minutes`` of each other on ``n`` or more videos.

    One row per linked author: its group (named by the smallest author), the group's size, how many
    authors it is linked to, and on how many videos it met any of them.
    """
    met = settle(meetings(pages, minutes, n), "meetings")
    links = settle(met.groupBy("one", "two").count().where(F.col("count") >= n).select("one", "two"), "links")
    both = F.explode(F.array(F.struct(F.col("one").alias("author"), F.col("two").alias("other")),
                             F.struct(F.col("two").alias("author"), F.col("one").alias("other")))).alias("p")
    own = (met.join(links, ["one", "two"]).select("video_id", both).groupBy("p.author")
           .agg(F.countDistinct("p.other").alias("n_links"), F.countDistinct("video_id").alias("n_videos")))
    groups = components(links.select(F.col("one").alias("a"), F.col("two").alias("b"))).select(
        F.col("node").alias("author"), F.col("component").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (groups.join(sizes, "group_id").join(own, "author")
            .select("author", "group_id", "group_size", "n_links", "n_videos"))


COORDINATED_AUTHORS_SQL = """
WITH RECURSIVE entries AS (SELECT video_id, unnest(comments) AS c FROM comment_pages),
seen AS (SELECT DISTINCT video_id, c.commenter_channel_display_name AS author, c.comment_publish_date AS at
         FROM entries WHERE c.commenter_channel_display_name IS NOT NULL AND c.comment_publish_date IS NOT NULL),
met AS (SELECT DISTINCT a.video_id, a.author, b.author AS other
        FROM seen a JOIN seen b ON a.video_id = b.video_id AND a.author <> b.author AND abs(a.at - b.at) <= 600),
links AS (SELECT author, other FROM met GROUP BY ALL HAVING count(*) >= 3),
reach AS (SELECT author, other FROM links UNION SELECT r.author, l.other FROM reach r JOIN links l ON l.author = r.other),
groups AS (SELECT author, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY author)
SELECT author, any_value(group_id) AS group_id, any_value(group_size) AS group_size,
       count(DISTINCT other) AS n_links, count(DISTINCT video_id) AS n_videos
FROM met JOIN links USING (author, other) JOIN groups USING (author) GROUP BY author
"""

"""What a comment said before it was edited: its versions across page snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.schemas import COMMENT_VERSIONS


def comment_versions(entries: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Every version of each comment of ``entries`` (one row per video, poll and comment).

    A version begins at the first page that shows the comment and wherever text or author
    differ from the page before that shows it.  NULL equals NULL; a return to an earlier
    text is a new version.  ``latest`` holds the versions at which an earlier run stopped;
    they are continued, and returned as well.  A comment's rows are the polls
    that showed it, which end when newer comments push it off the page.
    """
    shown = entries.select("video_id", "comment_id", F.lit(None).cast("int").alias("version"), "content", "author",
                           F.col("poll_ts").alias("valid_from"))
    if latest is not None:
        shown = shown.unionByName(latest.select(*shown.columns))
    each = Window.partitionBy("video_id", "comment_id").orderBy("valid_from")
    text = F.struct("content", "author")
    changed = (F.row_number().over(each) == 1) | ~text.eqNullSafe(F.lag(text).over(each))
    number = F.coalesce(F.first("version").over(each), F.lit(1)) + F.row_number().over(each) - 1
    return (shown.withColumn("_changed", changed).where("_changed")
            .withColumn("_number", number.cast("int")).withColumn("valid_to", F.lead("valid_from").over(each))
            .withColumn("version", F.col("_number")).select(*COMMENT_VERSIONS.fieldNames()))


COMMENT_EDIT_HISTORY_SQL = """
WITH entries AS (SELECT video_id, poll_ts, unnest(comments) AS c FROM thread_pages),
shown AS (SELECT video_id, poll_ts, c.comment_id AS comment_id, min(c.text) AS content,
                 min(c.commenter_channel_display_name) AS author
          FROM entries WHERE c.comment_id IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, row_number() OVER w = 1 OR content IS DISTINCT FROM lag(content) OVER w
                     OR author IS DISTINCT FROM lag(author) OVER w AS changed
           FROM shown WINDOW w AS (PARTITION BY video_id, comment_id ORDER BY poll_ts))
SELECT video_id, comment_id, CAST(row_number() OVER w AS INTEGER) AS version, content, author,
       poll_ts AS valid_from, lead(poll_ts) OVER w AS valid_to
FROM marked WHERE changed WINDOW w AS (PARTITION BY video_id, comment_id ORDER BY poll_ts)
"""

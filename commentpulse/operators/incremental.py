"""Picking new comments out of repeated page snapshots.

A page is one poll of a video: its newest comments, newest first, or NULL /
empty when the fetch failed.  Two rules decide what is new.

**Cursor rule** (what the poller does).  The cursor is the first comment id
of the previous poll's page, NULL after a failed poll or before the first.
With a NULL cursor the page is emitted only when backfill is on, and then
only comments published strictly after the cutoff; a cursor at the page head
emits nothing; a cursor further down emits the comments above it; a cursor
missing from the page emits the whole page.  Because the next cursor is
always the page head, the cursor is simply ``lag(head)`` over a video's polls:
the batch form needs no recursion and no Python.

**High-water rule** (never repeats).  Keep the newest publish time seen and
the ids seen at that time; a comment is new when it is newer than that time,
or equal to it and unseen.  A comment can only qualify on its first
appearance, so the batch form compares each comment's first appearance with
the running maximum of the earlier polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.functions.records import epoch_text, epoch_timestamp
from commentpulse.operators.catalog import first_titles, listed_polls

PAGE_SIZE = 20


def polls(pages: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Distinct polls with the page head and the cursor carried in from the previous poll.

    The window is per video and ordered by poll time; a video's history grows
    with how long it is followed, not with the size of the table.  ``prior``
    (video_id, last_poll_ts, cursor) is where an earlier run stopped: its
    cursor feeds a video's first poll here, and polls it already saw are
    skipped.
    """
    # Partitioning by video once serves both the de-duplication and the window.
    distinct = pages.select("video_id", "poll_ts", "comments").repartition("video_id").distinct()
    carried = F.lit(None).cast("string")
    if prior is not None:
        distinct = (distinct.join(prior.select("video_id", "last_poll_ts",
                                               F.col("cursor").alias("_prior")), "video_id", "left")
                    .where(F.col("last_poll_ts").isNull() | (F.col("poll_ts") > F.col("last_poll_ts")))
                    .drop("last_poll_ts"))
        carried = F.col("_prior")
    failed = F.col("comments").isNull() | (F.size("comments") == 0)
    head = F.when(~failed, F.col("comments")[0]["comment_id"])
    w = Window.partitionBy("video_id").orderBy("poll_ts")
    cursor = F.when(F.row_number().over(w) == 1, carried).otherwise(F.lag("head").over(w))
    out = (distinct.withColumn("failed", failed).withColumn("head", head)
           .withColumn("cursor", cursor)
           .withColumn("cursor_pos", F.when(
               ~F.col("failed") & F.col("cursor").isNotNull(),
               F.array_position(F.transform("comments", lambda c: c["comment_id"]),
                                F.col("cursor")))))
    return out.drop("_prior") if prior is not None else out


def _emit_condition(pos: Column, publish: Column) -> Column:
    """Whether the comment at 1-based ``pos`` is emitted, given the poll's cursor columns."""
    cutoff_ok = F.col("cutoff").isNull() | (publish > F.unix_micros("cutoff") / F.lit(1e6))
    return (F.when(F.col("cursor").isNull(), F.coalesce(F.col("backfill"), F.lit(False)) & cutoff_ok)
            .when(F.col("cursor_pos") == 0, F.lit(True))
            .otherwise(pos < F.col("cursor_pos")))


def channel_rules(settings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog video: its channel, backfill flag and cutoff (backfill off when unknown)."""
    return (catalog.select("video_id", "video_title", "channel_id")
            .join(settings.select("channel_id", "backfill", "cutoff"), "channel_id", "left"))


def cursor_emissions(pages: DataFrame, settings: DataFrame, catalog: DataFrame,
                     prior: DataFrame | None = None) -> DataFrame:
    """Comments each poll emits under the cursor rule, as wire-record fields.

    ``prior`` holds the cursors an earlier run left (see :func:`next_cursors`).
    """
    rules = channel_rules(settings, catalog)
    p = polls(pages, prior).where(~F.col("failed")).join(rules, "video_id", "left")
    exploded = p.select("*", F.posexplode("comments").alias("_i", "c"))
    keep = _emit_condition(F.col("_i") + 1, F.col("c.comment_publish_date"))
    return exploded.where(keep).select(
        "video_id", "poll_ts", F.col("c.comment_id").alias("comment_id"),
        F.col("c.text").alias("content"),
        F.col("c.commenter_channel_display_name").alias("author"),
        epoch_text(F.col("c.comment_publish_date")).alias("created_at"),
        "video_title", "channel_id")


CURSOR_SCHEMA = "video_id string, last_poll_ts timestamp, cursor string"


def next_cursors(pages: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Per video, the cursor to carry into the next run: the last poll's head (NULL if it failed).

    Videos this run did not poll keep the cursor of ``prior``.
    """
    p = polls(pages, prior)
    now = (p.groupBy("video_id").agg(F.max_by(F.struct("poll_ts", "head"), "poll_ts").alias("_l"))
           .select("video_id", F.col("_l.poll_ts").alias("last_poll_ts"),
                   F.col("_l.head").alias("cursor")))
    if prior is None:
        return now
    kept = prior.select("video_id", "last_poll_ts", "cursor").join(now, "video_id", "left_anti")
    return now.unionByName(kept)


COMMENT_INGEST_SQL = r"""
WITH d AS (SELECT DISTINCT video_id, poll_ts, comments FROM comment_pages),
p AS (SELECT *, CASE WHEN comments IS NOT NULL AND len(comments) > 0 THEN comments[1].comment_id END AS head
      FROM d),
c AS (SELECT *, lag(head) OVER (PARTITION BY video_id ORDER BY poll_ts) AS cursor FROM p),
s AS (
  SELECT channel_id,
         CASE WHEN send_old_comments IS NULL THEN false
              WHEN lower(trim(send_old_comments)) IN ('true', '1', 'yes') THEN true ELSE false END AS backfill,
         CASE WHEN regexp_matches(trim(cutoff),
                                  '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
              THEN try_strptime(trim(cutoff), '%d/%m/%Y %H:%M:%S') END AS cutoff
  FROM watch_channels),
r AS (SELECT v.video_id, v.video_title, v.channel_id, s.backfill, s.cutoff
      FROM video_catalog v LEFT JOIN s ON v.channel_id = s.channel_id),
e AS (SELECT c.video_id, c.poll_ts, c.cursor, r.video_title, r.channel_id, r.backfill, r.cutoff,
             unnest(c.comments) AS cm, unnest(generate_series(1, len(c.comments))) AS pos,
             list_position(list_transform(c.comments, lambda x: x.comment_id), c.cursor) AS cpos
      FROM c LEFT JOIN r ON c.video_id = r.video_id
      WHERE c.comments IS NOT NULL AND len(c.comments) > 0)
SELECT video_id, poll_ts, cm.comment_id AS comment_id, cm.text AS content,
       cm.commenter_channel_display_name AS author,
       strftime(make_timestamp(CAST(floor(cm.comment_publish_date) AS BIGINT) * 1000000),
                '%Y-%m-%d %H:%M:%S') AS created_at,
       video_title, channel_id
FROM e
WHERE CASE WHEN cursor IS NULL THEN coalesce(backfill, false)
                AND (cutoff IS NULL OR cm.comment_publish_date > epoch_us(cutoff) / 1e6)
           WHEN coalesce(cpos, 0) = 0 THEN true
           ELSE pos < cpos END
"""


def ingest_gaps(pages: DataFrame) -> DataFrame:
    """Per video: polls, failed polls, lost cursors, full pages without the cursor, comments seen."""
    p = polls(pages)
    lost = ~F.col("failed") & F.col("cursor").isNotNull() & (F.col("cursor_pos") == 0)
    full_blind = (~F.col("failed") & (F.size("comments") == PAGE_SIZE)
                  & (F.coalesce(F.col("cursor_pos"), F.lit(0)) == 0))
    per_poll = p.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count(F.when(F.col("failed"), 1)).alias("n_failed"),
        F.count(F.when(lost, 1)).alias("n_cursor_lost"),
        F.count(F.when(full_blind, 1)).alias("n_full_pages"))
    seen = (pages.select("video_id", F.explode("comments.comment_id").alias("comment_id"))
            .groupBy("video_id").agg(F.countDistinct("comment_id").alias("n_distinct_comments")))
    return (per_poll.join(seen, "video_id", "left")
            .select("video_id", "n_polls", "n_failed", "n_cursor_lost", "n_full_pages",
                    F.coalesce("n_distinct_comments", F.lit(0)).cast("bigint")
                    .alias("n_distinct_comments")))


INGEST_GAP_REPORT_SQL = """
WITH d AS (SELECT DISTINCT video_id, poll_ts, comments FROM comment_pages),
p AS (SELECT *, comments IS NULL OR len(comments) = 0 AS failed,
             CASE WHEN comments IS NOT NULL AND len(comments) > 0 THEN comments[1].comment_id END AS head
      FROM d),
c AS (SELECT *, lag(head) OVER (PARTITION BY video_id ORDER BY poll_ts) AS cursor FROM p),
q AS (SELECT *, CASE WHEN NOT failed AND cursor IS NOT NULL
                     THEN list_position(list_transform(comments, lambda x: x.comment_id), cursor) END AS cpos
      FROM c),
g AS (SELECT video_id, count(*) AS n_polls, count(*) FILTER (WHERE failed) AS n_failed,
             count(*) FILTER (WHERE NOT failed AND cursor IS NOT NULL AND coalesce(cpos, 0) = 0) AS n_cursor_lost,
             count(*) FILTER (WHERE NOT failed AND len(comments) = 20 AND coalesce(cpos, 0) = 0) AS n_full_pages
      FROM q GROUP BY video_id),
ids AS (SELECT video_id, count(DISTINCT cm.comment_id) AS n
        FROM (SELECT video_id, unnest(comments) AS cm FROM comment_pages) GROUP BY video_id)
SELECT g.video_id, CAST(n_polls AS BIGINT) AS n_polls, CAST(n_failed AS BIGINT) AS n_failed,
       CAST(n_cursor_lost AS BIGINT) AS n_cursor_lost, CAST(n_full_pages AS BIGINT) AS n_full_pages,
       CAST(coalesce(ids.n, 0) AS BIGINT) AS n_distinct_comments
FROM g LEFT JOIN ids ON g.video_id = ids.video_id
"""


def page_entries(pages: DataFrame, *more: str, dated: bool = False) -> DataFrame:
    """One row per video, poll and comment that a page shows: content, author, publish and ``more`` fields.

    All rows of a video at one poll form one page; where they give a comment several
    values, each column takes its smallest non-NULL one.  Entries without an id are left out,
    with ``dated`` also those without a publish date.
    """
    fields = {"text": "content", "commenter_channel_display_name": "author", "comment_publish_date": "publish"} | {m: m for m in more}
    return (pages.select("video_id", "poll_ts", F.explode("comments").alias("c"))
            .where("c.comment_id is not null and c.comment_publish_date is not null" if dated else "c.comment_id is not null")
            .groupBy("video_id", "poll_ts", F.col("c.comment_id").alias("comment_id"))
            .agg(*[F.min(f"c.{source}").alias(name) for source, name in fields.items()]))


def first_qualifying(entries: DataFrame) -> DataFrame:
    """Each comment of :func:`page_entries` once, at the poll where it first appears, if it is
    not older than the newest comment of the video's earlier polls."""
    page_max = entries.groupBy("video_id", "poll_ts").agg(F.max("publish").alias("page_max"))
    w = Window.partitionBy("video_id").orderBy("poll_ts").rowsBetween(Window.unboundedPreceding, -1)
    prior = page_max.withColumn("prior_max", F.max("page_max").over(w)).drop("page_max")
    first = (entries.groupBy("video_id", "comment_id")
             .agg(F.min_by(F.struct("poll_ts", "content", "author", "publish"), "poll_ts").alias("_f"))
             .select("video_id", "comment_id", "_f.*"))
    return (first.join(prior, ["video_id", "poll_ts"])
            .where(F.col("prior_max").isNull() | (F.col("publish") >= F.col("prior_max"))).drop("prior_max"))


def high_water_emissions(pages: DataFrame) -> DataFrame:
    """The new comments of every poll by the high-water rule."""
    return first_qualifying(page_entries(pages, dated=True)).select(
        "video_id", "comment_id", "poll_ts", "content", "author", epoch_timestamp(F.col("publish")).alias("publish_time"))


def refresh_cycle(pages: DataFrame, listings: DataFrame) -> DataFrame:
    """New comments by the high-water rule over the pages of videos that were listed when polled."""
    listed = listed_polls(pages.select("video_id", "poll_ts").distinct(), listings)
    entries = page_entries(pages.join(listed, ["video_id", "poll_ts"], "left_semi"), dated=True)
    return first_qualifying(entries).join(first_titles(listings).select("video_id", "video_title"), "video_id", "left").select(
        "video_id", "comment_id", "poll_ts", "content", "author", F.timestamp_seconds(F.floor("publish")).alias("created_at"), "video_title")


REFRESH_CYCLE_INGEST_SQL = """
WITH l AS (SELECT channel_id, poll_ts, items FROM channel_listings),
items AS (SELECT channel_id, poll_ts, unnest(items) AS item FROM l),
v AS (SELECT channel_id, poll_ts, item.id.videoId AS video_id, item.snippet.title AS title FROM items
      WHERE item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL),
polls AS (SELECT DISTINCT video_id, poll_ts FROM comment_pages),
current AS (SELECT p.video_id, p.poll_ts, l.channel_id, max(l.poll_ts) AS listed_at
            FROM polls p JOIN l ON l.poll_ts <= p.poll_ts GROUP BY ALL),
kept AS (SELECT DISTINCT c.video_id, c.poll_ts FROM current c
         JOIN v ON v.channel_id = c.channel_id AND v.poll_ts = c.listed_at AND v.video_id = c.video_id),
e AS (SELECT video_id, poll_ts, unnest(comments) AS c FROM comment_pages SEMI JOIN kept USING (video_id, poll_ts)),
shown AS (SELECT video_id, poll_ts, c.comment_id AS comment_id, min(c.text) AS content,
                 min(c.commenter_channel_display_name) AS author, min(c.comment_publish_date) AS publish
          FROM e WHERE c.comment_id IS NOT NULL AND c.comment_publish_date IS NOT NULL GROUP BY ALL),
first AS (SELECT * FROM shown QUALIFY row_number() OVER (PARTITION BY video_id, comment_id ORDER BY poll_ts) = 1),
seen AS (SELECT DISTINCT video_id, poll_ts,
                max(publish) OVER (PARTITION BY video_id ORDER BY poll_ts RANGE BETWEEN UNBOUNDED PRECEDING
                                   AND INTERVAL 1 MICROSECOND PRECEDING) AS before FROM shown),
titles AS (SELECT video_id, min(title) AS video_title FROM v
           WHERE poll_ts = (SELECT min(poll_ts) FROM v w WHERE w.video_id = v.video_id) GROUP BY video_id)
SELECT f.video_id, f.comment_id, f.poll_ts, f.content, f.author,
       make_timestamp(CAST(floor(f.publish) AS BIGINT) * 1000000) AS created_at, t.video_title
FROM first f JOIN seen s USING (video_id, poll_ts) LEFT JOIN titles t ON t.video_id = f.video_id
WHERE s.before IS NULL OR f.publish >= s.before
"""

"""Channels, listings and the video catalog.

Listings are stored channel search responses (newest item first).  The
operators here turn them into the poller's decisions: which videos to follow,
which are new, what each channel is called, and which titles changed.  All of
them are joins and aggregations keyed by channel or video; an item array is
exploded only after the listings have been narrowed to the rows that matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VIDEO_KIND = "media#video"

_INT_SHAPE = r"^[+-]?[0-9]+$"
_DECIMAL_SHAPE = r"^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_CUTOFF_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"
CUTOFF_FORMAT = "d/M/yyyy H:m:s"
TRUE_WORDS = ("true", "1", "yes")
FALSE_WORDS = ("false", "0", "no", "")


def parse_listing_size(raw: Column) -> Column:
    """Listing size: an integer from 1 to 50, else NULL."""
    t = F.trim(raw)
    n = F.when(t.rlike(_INT_SHAPE), t.try_cast("int"))
    return F.when((n >= 1) & (n <= 50), n)


def parse_flag(raw: Column) -> Column:
    """Backfill flag: 'true', '1', 'yes' are true; 'false', '0', 'no', empty, NULL false."""
    t = F.lower(F.trim(raw))
    return (F.when(raw.isNull(), False).when(t.isin(*TRUE_WORDS), True)
            .when(t.isin(*FALSE_WORDS), False))


def parse_cutoff(raw: Column) -> Column:
    """Day-first ``d/m/Y H:M:S`` (leading zeros optional) as a UTC instant, else NULL."""
    t = F.trim(raw)
    return F.when(t.rlike(_CUTOFF_SHAPE), F.try_to_timestamp(t, F.lit(CUTOFF_FORMAT)))


def parse_minutes(raw: Column) -> Column:
    """Poll interval: a positive decimal number of minutes, else NULL."""
    t = F.trim(raw)
    x = F.when(t.rlike(_DECIMAL_SHAPE), t.try_cast("double"))
    return F.when(x > 0, x)


def watch_settings(channels: DataFrame) -> DataFrame:
    """Typed poller settings per channel, with ``valid`` false when a given value is unreadable."""
    typed = channels.select(
        "channel_id",
        parse_listing_size(F.col("max_video_results")).alias("max_video_results"),
        parse_flag(F.col("send_old_comments")).alias("backfill"),
        parse_cutoff(F.col("cutoff")).alias("cutoff"),
        parse_minutes(F.col("waiting_minutes")).alias("waiting_minutes"),
        *[F.col(c).alias(f"_raw_{c}") for c in
          ("max_video_results", "send_old_comments", "cutoff", "waiting_minutes")])

    def given(c: str) -> Column:
        return F.col(f"_raw_{c}").isNotNull() & (F.trim(F.col(f"_raw_{c}")) != "")

    bad = (given("max_video_results") & F.col("max_video_results").isNull()) \
        | (given("send_old_comments") & F.col("backfill").isNull()) \
        | (given("cutoff") & F.col("cutoff").isNull()) \
        | (given("waiting_minutes") & F.col("waiting_minutes").isNull())
    return typed.select("channel_id", "max_video_results", "backfill", "cutoff",
                        "waiting_minutes", (~bad).alias("valid"))


WATCH_SETTINGS_PARSE_SQL = r"""
WITH t AS (SELECT channel_id, trim(max_video_results) AS m, send_old_comments AS b_raw,
                  lower(trim(send_old_comments)) AS b, trim(cutoff) AS c, trim(waiting_minutes) AS w,
                  max_video_results AS m_raw, cutoff AS c_raw, waiting_minutes AS w_raw
           FROM watch_channels),
p AS (SELECT channel_id,
             CASE WHEN regexp_matches(m, '^[+-]?[0-9]+$') AND TRY_CAST(m AS INTEGER) BETWEEN 1 AND 50
                  THEN TRY_CAST(m AS INTEGER) END AS max_video_results,
             CASE WHEN b_raw IS NULL THEN false WHEN b IN ('true', '1', 'yes') THEN true
                  WHEN b IN ('false', '0', 'no', '') THEN false END AS backfill,
             CASE WHEN regexp_matches(c, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$')
                  THEN try_strptime(c, '%d/%m/%Y %H:%M:%S') END AS cutoff,
             CASE WHEN regexp_matches(w, '^[+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST(w AS DOUBLE) > 0
                  THEN TRY_CAST(w AS DOUBLE) END AS waiting_minutes,
             m_raw, b_raw, c_raw, w_raw
      FROM t)
SELECT channel_id, max_video_results, backfill, cutoff, waiting_minutes,
       NOT ((coalesce(trim(m_raw), '') <> '' AND max_video_results IS NULL)
            OR (coalesce(trim(b_raw), '') <> '' AND backfill IS NULL)
            OR (coalesce(trim(c_raw), '') <> '' AND cutoff IS NULL)
            OR (coalesce(trim(w_raw), '') <> '' AND waiting_minutes IS NULL)) AS valid
FROM p
"""


def _successful(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("items").isNotNull() & (F.size("items") > 0))


def latest_successful(listings: DataFrame) -> DataFrame:
    """Each channel's listing rows at its latest poll with a non-empty item array.

    The latest time per channel is a small aggregate (one row per channel),
    joined back to pick the rows; no window sorts a busy channel's history.
    """
    ok = _successful(listings)
    last = ok.groupBy("channel_id").agg(F.max("poll_ts").alias("poll_ts"))
    return ok.join(last, ["channel_id", "poll_ts"], "left_semi")


def listing_items(listings: DataFrame) -> DataFrame:
    """One row per listing item with its 1-based array position."""
    return listings.select(
        "channel_id", "poll_ts",
        F.posexplode("items").alias("_pos", "item")).select(
        "channel_id", "poll_ts", (F.col("_pos") + 1).alias("pos"),
        F.col("item.id.kind").alias("kind"), F.col("item.id.videoId").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.channelTitle").alias("channel_title"),
        F.col("item.snippet.publishedAt").alias("published_at"), "item")


def video_items(listings: DataFrame) -> DataFrame:
    """Listing items that are videos with an id."""
    return (listing_items(_successful(listings))
            .where((F.col("kind") == VIDEO_KIND) & F.col("video_id").isNotNull()))


def latest_videos(listings: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` items per channel from its latest successful listing, then videos only.

    Items of several rows at that poll are pooled, equal items once; the rank
    counts every item, so non-video items still take a place before they are
    dropped, as the poller's request limit does.
    """
    items = (listing_items(latest_successful(listings))
             .groupBy("channel_id", "item")
             .agg(F.min("pos").alias("pos")))
    w = Window.partitionBy("channel_id").orderBy(
        F.col("item.snippet.publishedAt").desc_nulls_last(), F.col("pos").asc(),
        F.col("item.id.videoId").asc_nulls_last(), F.col("item.snippet.title").asc_nulls_last())
    ranked = items.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return (ranked.where((F.col("item.id.kind") == VIDEO_KIND) & F.col("item.id.videoId").isNotNull())
            .select("channel_id", F.col("item.id.videoId").alias("video_id"),
                    F.col("item.snippet.title").alias("video_title"),
                    F.col("item.snippet.publishedAt").alias("published_at"),
                    F.col("rank").cast("int")))


LATEST_VIDEOS_SQL = """
WITH ok AS (SELECT * FROM channel_listings WHERE items IS NOT NULL AND len(items) > 0),
last AS (SELECT channel_id, max(poll_ts) AS poll_ts FROM ok GROUP BY channel_id),
rows AS (SELECT ok.* FROM ok JOIN last USING (channel_id, poll_ts)),
it AS (SELECT channel_id, unnest(items) AS item, unnest(generate_series(1, len(items))) AS pos FROM rows),
pooled AS (SELECT channel_id, item, min(pos) AS pos FROM it GROUP BY channel_id, item),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY item.snippet.publishedAt DESC NULLS LAST,
                 pos, item.id.videoId NULLS LAST, item.snippet.title NULLS LAST) AS rank FROM pooled)
SELECT channel_id, item.id.videoId AS video_id, item.snippet.title AS video_title,
       item.snippet.publishedAt AS published_at, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 10 AND item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL
"""


def channel_titles(listings: DataFrame) -> DataFrame:
    """Each channel's title from the first item of its latest successful listing."""
    rows = latest_successful(listings).select(
        "channel_id", "poll_ts", F.col("items")[0]["snippet"]["channelTitle"].alias("t"))
    return rows.groupBy("channel_id").agg(
        F.min("t").alias("channel_title"), F.max("poll_ts").alias("as_of"))


CHANNEL_TITLE_ATTACH_SQL = """
WITH ok AS (SELECT * FROM channel_listings WHERE items IS NOT NULL AND len(items) > 0),
last AS (SELECT channel_id, max(poll_ts) AS poll_ts FROM ok GROUP BY channel_id)
SELECT channel_id, min(items[1].snippet.channelTitle) AS channel_title, max(poll_ts) AS as_of
FROM ok JOIN last USING (channel_id, poll_ts) GROUP BY channel_id
"""


def _first_sightings(items: DataFrame) -> DataFrame:
    """Per video: the earliest poll showing it, the smallest channel then title (NULLs last) there."""
    first = F.min(F.struct(
        F.col("poll_ts"), F.col("channel_id"), F.col("title").isNull().alias("_tnull"),
        F.col("title")))
    return (items.groupBy("video_id").agg(first.alias("_f"))
            .select("video_id", F.col("_f.channel_id").alias("channel_id"),
                    F.col("_f.title").alias("video_title"), F.col("_f.poll_ts").alias("first_seen")))


def new_videos(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Videos that listings show and the catalog does not hold yet."""
    items = video_items(listings).join(catalog.select("video_id"), "video_id", "left_anti")
    return _first_sightings(items)


NEW_VIDEOS_SQL = """
WITH it AS (SELECT channel_id, poll_ts, unnest(items) AS item FROM channel_listings),
v AS (SELECT channel_id, poll_ts, item.id.videoId AS video_id, item.snippet.title AS title
      FROM it WHERE item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL
        AND item.id.videoId NOT IN (SELECT video_id FROM video_catalog)),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY poll_ts, channel_id,
                                   title ASC NULLS LAST) AS rk FROM v)
SELECT video_id, channel_id, title AS video_title, poll_ts AS first_seen FROM r WHERE rk = 1
"""


def tracked_comments(pages: DataFrame, catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Comment page rows of videos in the catalog or in a listing (failed polls included)."""
    tracked = catalog.select("video_id").unionByName(
        video_items(listings).select("video_id")).distinct()
    size = F.when(F.col("comments").isNull(), 0).otherwise(F.size("comments"))
    return (pages.join(tracked, "video_id", "left_semi")
            .select("video_id", "poll_ts", size.cast("int").alias("n_comments")))


TRACKED_COMMENTS_SQL = """
WITH it AS (SELECT unnest(items) AS item FROM channel_listings),
t AS (SELECT video_id FROM video_catalog
      UNION SELECT item.id.videoId FROM it WHERE item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL)
SELECT video_id, poll_ts, CAST(coalesce(len(comments), 0) AS INTEGER) AS n_comments
FROM comment_pages WHERE video_id IN (SELECT video_id FROM t)
"""


def first_titles(listings: DataFrame) -> DataFrame:
    """Per listed video: the smallest title and channel at the earliest poll that shows it."""
    at_poll = (video_items(listings).groupBy("video_id", "poll_ts")
               .agg(F.min("title").alias("title"), F.min("channel_id").alias("channel_id")))
    first = at_poll.groupBy("video_id").agg(F.min_by(F.struct("title", "channel_id", "poll_ts"), "poll_ts").alias("_f"))
    return first.select("video_id", F.col("_f.title").alias("video_title"), F.col("_f.channel_id").alias("channel_id"),
                        F.col("_f.poll_ts").alias("first_seen"))


def listed_polls(polls: DataFrame, listings: DataFrame) -> DataFrame:
    """The polls (video_id, poll_ts) of videos that some channel's current listing held at that time.

    A channel's current listing is its latest at or before the poll; a failed one lists
    nothing.  Each listing opens a span for its videos that the channel's next one closes.
    Spans and polls of a video are then passed through in time order, counting open spans,
    so the work grows with their number and not with their product.
    """
    times = listings.select("channel_id", "poll_ts").distinct().withColumn(
        "until", F.lead("poll_ts").over(Window.partitionBy("channel_id").orderBy("poll_ts")))
    spans = video_items(listings).select("channel_id", "poll_ts", "video_id").distinct().join(times, ["channel_id", "poll_ts"])
    ends = F.array(F.struct(F.col("poll_ts").alias("at"), F.lit(1).alias("open")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("open")))
    changes = (spans.select("video_id", F.explode(ends).alias("e")).select("video_id", "e.*").where("at is not null")
               .groupBy("video_id", "at").agg(F.sum("open").alias("open")))
    steps = changes.withColumn("polled", F.lit(False)).unionByName(
        polls.select("video_id", F.col("poll_ts").alias("at"), F.lit(0).cast("long").alias("open"), F.lit(True).alias("polled")))
    now = F.sum("open").over(Window.partitionBy("video_id").orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    return steps.withColumn("now", now).where("polled and now > 0").select("video_id", F.col("at").alias("poll_ts"))


def refresh_catalog(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """The catalog plus every video first seen in listings; first titles win, none removed."""
    listed = first_titles(listings)
    first_seen = listed.select("video_id", "first_seen")
    known = (catalog.select("video_id", "video_title", "channel_id")
             .join(first_seen, "video_id", "left"))
    only_listed = listed.join(catalog.select("video_id"), "video_id", "left_anti")
    return known.unionByName(only_listed)


CATALOG_REFRESH_SQL = """
WITH it AS (SELECT channel_id, poll_ts, unnest(items) AS item FROM channel_listings),
v AS (SELECT channel_id, poll_ts, item.id.videoId AS video_id, item.snippet.title AS title
      FROM it WHERE item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL),
fs AS (SELECT video_id, min(poll_ts) AS first_seen FROM v GROUP BY video_id),
firsts AS (SELECT v.* FROM v JOIN fs ON v.video_id = fs.video_id AND v.poll_ts = fs.first_seen),
l AS (SELECT video_id, min(channel_id) AS channel_id, min(title) AS video_title
      FROM firsts GROUP BY video_id)
SELECT c.video_id, c.video_title, c.channel_id, fs.first_seen
FROM video_catalog c LEFT JOIN fs ON c.video_id = fs.video_id
UNION ALL
SELECT l.video_id, l.video_title, l.channel_id, fs.first_seen
FROM l JOIN fs ON l.video_id = fs.video_id
WHERE l.video_id NOT IN (SELECT video_id FROM video_catalog)
"""


def video_title_changes(listings: DataFrame) -> DataFrame:
    """Videos whose listed title changed, with the first and latest titles."""
    items = video_items(listings).where(F.col("title").isNotNull())
    agg = items.groupBy("video_id").agg(
        F.min(F.struct("poll_ts", "title")).alias("_first"),
        F.min(F.struct((-F.unix_micros("poll_ts")).alias("k"), F.col("title"))).alias("_last"),
        F.countDistinct("title").alias("n_titles"),
        F.min("poll_ts").alias("first_seen"), F.max("poll_ts").alias("last_seen"))
    return (agg.where(F.col("n_titles") > 1)
            .select("video_id", F.col("_first.title").alias("first_title"),
                    F.col("_last.title").alias("latest_title"), "n_titles", "first_seen",
                    "last_seen"))


VIDEO_TITLE_CHANGES_SQL = """
WITH it AS (SELECT poll_ts, unnest(items) AS item FROM channel_listings),
v AS (SELECT poll_ts, item.id.videoId AS video_id, item.snippet.title AS title
      FROM it WHERE item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL
        AND item.snippet.title IS NOT NULL),
a AS (SELECT video_id, count(DISTINCT title) AS n_titles, min(poll_ts) AS first_seen,
             max(poll_ts) AS last_seen,
             arg_min(title, (poll_ts, title)) AS first_title,
             arg_min(title, (-epoch_us(poll_ts), title)) AS latest_title
      FROM v GROUP BY video_id)
SELECT video_id, first_title, latest_title, CAST(n_titles AS BIGINT) AS n_titles, first_seen, last_seen
FROM a WHERE n_titles > 1
"""

"""Moderation and housekeeping reports over the labelled comment store.

These read the same store as the panels.  Where a report says that exact
repeated rows count once, the rows are de-duplicated with a shuffle hashed on
every column, which spreads a hot video or author evenly across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.functions.ratios import percent
from commentpulse.operators.catalog import video_items
from commentpulse.operators.dashboard import labelled_share


def sentiment_trend_daily(store: DataFrame) -> DataFrame:
    """Per channel and day, each label's count and percentage of that day's labelled rows."""
    rows = store.where(F.col("created_date").isNotNull())
    return labelled_share(rows, ["channel", "created_date"])


SENTIMENT_TREND_DAILY_SQL = """
WITH c AS (SELECT channel, created_date, prediction, count(*) AS n FROM comment_index
           WHERE created_date IS NOT NULL AND prediction IS NOT NULL GROUP BY ALL)
SELECT channel, created_date, prediction, CAST(n AS BIGINT) AS n,
       round(CAST(n AS DOUBLE) * 10000.0 /
             CAST(sum(n) OVER (PARTITION BY channel, created_date) AS DOUBLE)) / 100.0 AS pct
FROM c
"""


def author_sentiment_profile(store: DataFrame) -> DataFrame:
    """Per exact author: comments, label counts, videos, first and last time, negative share."""
    rows = store.where(F.col("author").isNotNull()).distinct()
    pred = F.col("prediction")
    prof = rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pred == "positive", 1)).alias("n_positive"),
        F.count(F.when(pred == "negative", 1)).alias("n_negative"),
        F.count(F.when(~pred.isin("positive", "negative"), 1)).alias("n_other"),
        F.count(F.when(pred.isNull(), 1)).alias("n_unlabelled"),
        F.countDistinct("video_id").alias("n_videos"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))
    labelled = F.col("n") - F.col("n_unlabelled")
    return prof.withColumn("negative_pct", percent(F.col("n_negative"), labelled))


AUTHOR_SENTIMENT_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM comment_index WHERE author IS NOT NULL),
     p AS (SELECT author, count(*) AS n,
                  count(*) FILTER (WHERE prediction = 'positive') AS n_positive,
                  count(*) FILTER (WHERE prediction = 'negative') AS n_negative,
                  count(*) FILTER (WHERE prediction NOT IN ('positive', 'negative')) AS n_other,
                  count(*) FILTER (WHERE prediction IS NULL) AS n_unlabelled,
                  count(DISTINCT video_id) AS n_videos,
                  min(created_at) AS first_at, max(created_at) AS last_at
           FROM d GROUP BY author)
SELECT author, CAST(n AS BIGINT) AS n, CAST(n_positive AS BIGINT) AS n_positive,
       CAST(n_negative AS BIGINT) AS n_negative, CAST(n_other AS BIGINT) AS n_other,
       CAST(n_unlabelled AS BIGINT) AS n_unlabelled, CAST(n_videos AS BIGINT) AS n_videos,
       first_at, last_at,
       CASE WHEN n - n_unlabelled = 0 THEN NULL
            ELSE round(CAST(n_negative AS DOUBLE) * 10000.0 / CAST(n - n_unlabelled AS DOUBLE)) / 100.0
       END AS negative_pct
FROM p
"""


def negative_comment_feed(store: DataFrame, channel: str | None = None,
                          video_id: str | None = None, n: int = 100) -> DataFrame:
    """Newest distinct negative comments of one channel or video, with each author's
    number of distinct negative comments anywhere in the store."""
    if (channel is None) == (video_id is None):
        raise ValueError("give exactly one of channel or video_id")
    negatives = (store.where((F.col("prediction") == "negative") & F.col("created_at").isNotNull())
                 .distinct())
    scope = (F.col("channel") == channel) if channel is not None else (F.col("video_id") == video_id)
    order = [F.col("created_at").desc(), F.col("comment_id").asc_nulls_last(),
             F.col("content").asc_nulls_last(), F.col("author").asc_nulls_last(),
             F.col("video_id").asc_nulls_last(), F.col("video_title").asc_nulls_last(),
             F.col("channel").asc_nulls_last(), F.col("created_date").asc_nulls_last()]
    page = negatives.where(scope).orderBy(*order).limit(n)
    per_author = (negatives.where(F.col("author").isNotNull())
                  .groupBy("author").agg(F.count(F.lit(1)).alias("author_negatives")))
    # The page holds at most n rows, so its authors' counts are fetched with a
    # semi-join instead of shipping every author's count.
    wanted = per_author.join(page.select("author").distinct(), "author", "left_semi")
    return (page.join(wanted, "author", "left")
            .select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
                    "created_at", "comment_id", "video_id", "author", "content",
                    "author_negatives"))


NEGATIVE_COMMENT_FEED_SQL = """
WITH neg AS (SELECT DISTINCT * FROM comment_index
             WHERE prediction = 'negative' AND created_at IS NOT NULL),
     a AS (SELECT author, count(*) AS author_negatives FROM neg
           WHERE author IS NOT NULL GROUP BY author),
     page AS (SELECT * FROM neg WHERE channel = 'Lulu Channel'
              ORDER BY created_at DESC, comment_id ASC NULLS LAST, content ASC NULLS LAST,
                       author ASC NULLS LAST, video_id ASC NULLS LAST, video_title ASC NULLS LAST,
                       channel ASC NULLS LAST, created_date ASC NULLS LAST
              LIMIT 100)
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, comment_id ASC NULLS LAST,
            content ASC NULLS LAST, page.author ASC NULLS LAST, video_id ASC NULLS LAST,
            video_title ASC NULLS LAST, channel ASC NULLS LAST, created_date ASC NULLS LAST) AS BIGINT)
         AS position,
       created_at, comment_id, video_id, page.author, content,
       CAST(a.author_negatives AS BIGINT) AS author_negatives
FROM page LEFT JOIN a ON page.author = a.author
"""


def channel_daily_summary(store: DataFrame) -> DataFrame:
    """Per channel and day over distinct rows: comments, commenters, videos, label counts."""
    rows = store.where(F.col("created_date").isNotNull()).distinct()
    return rows.groupBy("channel", "created_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("author").alias("n_authors"),
        F.countDistinct("video_id").alias("n_videos"),
        F.count(F.when(F.col("prediction") == "positive", 1)).alias("n_positive"),
        F.count(F.when(F.col("prediction") == "negative", 1)).alias("n_negative"))


CHANNEL_DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM comment_index WHERE created_date IS NOT NULL)
SELECT channel, created_date, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT author) AS BIGINT) AS n_authors,
       CAST(count(DISTINCT video_id) AS BIGINT) AS n_videos,
       CAST(count(*) FILTER (WHERE prediction = 'positive') AS BIGINT) AS n_positive,
       CAST(count(*) FILTER (WHERE prediction = 'negative') AS BIGINT) AS n_negative
FROM d GROUP BY channel, created_date
"""


def duplicate_write_report(store: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows, extra copies, and comment ids with conflicting rows."""
    copies = store.groupBy(*store.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = copies.groupBy("created_date").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
    conflicting = (copies.where(F.col("comment_id").isNotNull())
                   .groupBy("created_date", "comment_id").agg(F.count(F.lit(1)).alias("_versions"))
                   .where(F.col("_versions") > 1)
                   .groupBy("created_date").agg(F.count(F.lit(1)).alias("n_ids_conflicting")))
    return (per_day.join(conflicting, per_day["created_date"].eqNullSafe(conflicting["created_date"]),
                         "left")
            .select(per_day["created_date"],
                    per_day["n_rows"].cast("bigint").alias("n_rows"),
                    per_day["n_distinct_rows"].cast("bigint").alias("n_distinct_rows"),
                    (per_day["n_rows"] - per_day["n_distinct_rows"]).cast("bigint")
                    .alias("n_extra_copies"),
                    F.coalesce(conflicting["n_ids_conflicting"], F.lit(0)).cast("bigint")
                    .alias("n_ids_conflicting")))


DUPLICATE_WRITE_REPORT_SQL = """
WITH d AS (SELECT created_date, sum(copies) AS n_rows, count(*) AS n_distinct_rows
           FROM (SELECT *, count(*) AS copies FROM comment_index GROUP BY ALL) GROUP BY created_date),
     v AS (SELECT created_date, comment_id, count(*) AS versions
           FROM (SELECT DISTINCT * FROM comment_index) WHERE comment_id IS NOT NULL
           GROUP BY created_date, comment_id),
     k AS (SELECT created_date, count(*) FILTER (WHERE versions > 1) AS n_ids_conflicting
           FROM v GROUP BY created_date)
SELECT d.created_date, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct_rows AS BIGINT) AS n_distinct_rows,
       CAST(n_rows - n_distinct_rows AS BIGINT) AS n_extra_copies,
       CAST(coalesce(k.n_ids_conflicting, 0) AS BIGINT) AS n_ids_conflicting
FROM d LEFT JOIN k ON d.created_date IS NOT DISTINCT FROM k.created_date
"""


def store_with_catalog(store: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each stored comment with its catalog entry, keeping comments of unknown videos.

    The catalog has one row per video.  Spark broadcasts it when its measured
    size is under the broadcast threshold and otherwise shuffles both sides;
    adaptive execution splits the hot video's partition if it is skewed.
    """
    cat = catalog.select("video_id", F.col("video_title").alias("catalog_title"),
                         "channel_id", F.lit(True).alias("_hit"))
    joined = store.select("comment_id", "video_id", "created_at", "video_title").join(
        cat, "video_id", "left")
    differs = (F.when(F.col("video_title").isNotNull() & F.col("catalog_title").isNotNull(),
                      F.col("video_title") != F.col("catalog_title")))
    return joined.select("comment_id", "video_id", "created_at", "video_title", "catalog_title",
                         "channel_id", F.coalesce("_hit", F.lit(False)).alias("in_catalog"),
                         differs.alias("title_differs"))


STORE_WITH_CATALOG_SQL = """
SELECT s.comment_id, s.video_id, s.created_at, s.video_title, c.video_title AS catalog_title,
       c.channel_id, c.video_id IS NOT NULL AS in_catalog,
       CASE WHEN s.video_title IS NOT NULL AND c.video_title IS NOT NULL
            THEN s.video_title <> c.video_title END AS title_differs
FROM comment_index s LEFT JOIN video_catalog c ON s.video_id = c.video_id
"""


def compact(store: DataFrame) -> DataFrame:
    """One row per comment id, and one per distinct legacy row without an id.

    Among differing rows of one id the kept row has the latest created_at
    (NULL lowest), then the smallest content, then the smallest prediction
    (NULLs last); the remaining columns only break exact ties.  Rows with an id
    are reduced by an aggregation keyed on the id, whose partial step runs
    before the shuffle; legacy rows are de-duplicated on all columns so that
    the NULL id never becomes one hot key.
    """
    cols = store.columns
    keyed = store.where(F.col("comment_id").isNotNull())
    legacy = store.where(F.col("comment_id").isNull()).distinct()

    def nulls_last(c: str):
        return [F.col(c).isNull(), F.col(c)]

    # Smallest struct wins: latest non-NULL time first, then content and
    # prediction ascending with NULLs last, then the other columns.
    preference = F.struct(
        F.col("created_at").isNull().alias("k0"),
        (-F.unix_micros("created_at")).alias("k1"),
        *[e.alias(f"k{2 + i}") for i, e in enumerate(
            nulls_last("content") + nulls_last("prediction") + nulls_last("author")
            + nulls_last("video_id") + nulls_last("video_title") + nulls_last("channel")
            + nulls_last("created_date"))],
        F.struct(*cols).alias("row"))
    best = (keyed.groupBy("comment_id").agg(F.min(preference).alias("_best"))
            .select([F.col(f"_best.row.{c}").alias(c) for c in cols]))
    return best.unionByName(legacy)


STORE_COMPACTION_SQL = """
WITH d AS (SELECT DISTINCT * FROM comment_index),
     r AS (SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY created_at DESC NULLS LAST,
                  content ASC NULLS LAST, prediction ASC NULLS LAST, author ASC NULLS LAST,
                  video_id ASC NULLS LAST, video_title ASC NULLS LAST, channel ASC NULLS LAST,
                  created_date ASC NULLS LAST) AS rk
           FROM d WHERE comment_id IS NOT NULL)
SELECT comment_id, video_id, created_at, content, author, prediction, video_title, channel, created_date
FROM r WHERE rk = 1
UNION ALL
SELECT * FROM d WHERE comment_id IS NULL
"""


def negative_spike_report(store: DataFrame, days: int = 7, min_labelled: int = 20,
                          jump_points: float = 20.0) -> DataFrame:
    """Days on which a video's negative share jumps above its own recent level.

    Per video and day: labelled comments, negative ones, the negative share,
    and the share over the video's previous ``days`` days.  ``spike`` is true
    when the day has at least ``min_labelled`` labelled comments and its share
    exceeds the trailing share by more than ``jump_points`` percentage points.
    Days are aggregated first, so the per-video window runs over one row per
    day, however many comments a hot video gets.
    """
    daily = (store.where(F.col("video_id").isNotNull() & F.col("created_date").isNotNull()
                         & F.col("prediction").isNotNull())
             .groupBy("video_id", "created_date")
             .agg(F.count(F.lit(1)).alias("n_labelled"),
                  F.count(F.when(F.col("prediction") == "negative", 1)).alias("n_negative")))
    day_no = F.datediff("created_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("video_id").orderBy(day_no).rangeBetween(-days, -1)
    trailing_n = F.sum("n_labelled").over(w)
    trailing_neg = F.sum("n_negative").over(w)
    out = daily.select(
        "video_id", "created_date", F.col("n_labelled").cast("bigint"),
        F.col("n_negative").cast("bigint"),
        percent(F.col("n_negative"), F.col("n_labelled")).alias("negative_pct"),
        percent(trailing_neg, trailing_n).alias("trailing_pct"))
    spike = ((F.col("n_labelled") >= min_labelled) & F.col("trailing_pct").isNotNull()
             & (F.col("negative_pct") - F.col("trailing_pct") > jump_points))
    return out.withColumn("spike", spike)


NEGATIVE_SPIKE_REPORT_SQL = """
WITH d AS (SELECT video_id, created_date, count(*) AS n_labelled,
                  count(*) FILTER (WHERE prediction = 'negative') AS n_negative
           FROM comment_index
           WHERE video_id IS NOT NULL AND created_date IS NOT NULL AND prediction IS NOT NULL
           GROUP BY video_id, created_date),
t AS (SELECT d.*,
             (SELECT sum(p.n_labelled) FROM d p WHERE p.video_id = d.video_id
                AND p.created_date >= d.created_date - 7 AND p.created_date < d.created_date) AS tn,
             (SELECT sum(p.n_negative) FROM d p WHERE p.video_id = d.video_id
                AND p.created_date >= d.created_date - 7 AND p.created_date < d.created_date) AS tneg
      FROM d),
r AS (SELECT video_id, created_date, CAST(n_labelled AS BIGINT) AS n_labelled,
             CAST(n_negative AS BIGINT) AS n_negative,
             round(CAST(n_negative AS DOUBLE) * 10000.0 / CAST(n_labelled AS DOUBLE)) / 100.0 AS negative_pct,
             CASE WHEN tn IS NULL OR tn = 0 THEN NULL
                  ELSE round(CAST(tneg AS DOUBLE) * 10000.0 / CAST(tn AS DOUBLE)) / 100.0 END AS trailing_pct
      FROM t)
SELECT *, coalesce(n_labelled >= 20 AND trailing_pct IS NOT NULL AND negative_pct - trailing_pct > 20.0,
                   false) AS spike
FROM r
"""


def author_burst_report(store: DataFrame, min_comments: int = 5) -> DataFrame:
    """Authors who post at least ``min_comments`` distinct comments on one video within
    one clock hour: a sign of spam or of a heated thread worth a moderator's look."""
    rows = (store.where(F.col("author").isNotNull() & F.col("video_id").isNotNull()
                        & F.col("created_at").isNotNull())
            .select("author", "video_id", F.date_trunc("hour", "created_at").alias("hour"),
                    "comment_id", "content", "prediction", "created_at").distinct())
    return (rows.groupBy("author", "video_id", "hour")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("prediction") == "negative", 1)).alias("n_negative"))
            .where(F.col("n") >= min_comments))


AUTHOR_BURST_REPORT_SQL = """
WITH d AS (SELECT DISTINCT author, video_id, date_trunc('hour', created_at) AS hour, comment_id,
                  content, prediction, created_at
           FROM comment_index
           WHERE author IS NOT NULL AND video_id IS NOT NULL AND created_at IS NOT NULL)
SELECT author, video_id, hour, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE prediction = 'negative') AS BIGINT) AS n_negative
FROM d GROUP BY author, video_id, hour HAVING count(*) >= 5
"""


def comment_velocity_alerts(store: DataFrame, window_minutes: int = 10, trailing: int = 6,
                            min_comments: int = 20, factor: float = 3.0) -> DataFrame:
    """Per video and ``window_minutes`` window: comments, the average of the previous
    ``trailing`` windows (empty windows count as zero), and ``burst`` when the window
    has at least ``min_comments`` comments and more than ``factor`` times that average.

    A burst of 20 or more between two polls overflows a comment page, so these
    are the windows where new comments may have been missed.  Windows are
    counted first; the per-video window then runs over one row per busy window.
    """
    seconds = window_minutes * 60
    bucket = F.floor(F.unix_seconds("created_at") / F.lit(seconds)).cast("bigint")
    counts = (store.where(F.col("video_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("video_id", bucket.alias("_b"))
              .agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("video_id").orderBy("_b").rangeBetween(-trailing, -1)
    before = F.coalesce(F.sum("n").over(w), F.lit(0))
    return counts.select(
        "video_id", F.timestamp_seconds(F.col("_b") * F.lit(seconds)).alias("window_start"),
        F.col("n").cast("bigint"),
        (F.round(before.cast("double") * F.lit(100.0) / F.lit(float(trailing)), 0) / F.lit(100.0))
        .alias("trailing_avg"),
        ((F.col("n") >= min_comments)
         & (F.col("n") * F.lit(trailing) > F.lit(factor) * before)).alias("burst"))


COMMENT_VELOCITY_ALERTS_SQL = """
WITH c AS (SELECT video_id, CAST(floor(epoch(created_at) / 600) AS BIGINT) AS b, count(*) AS n
           FROM comment_index WHERE video_id IS NOT NULL AND created_at IS NOT NULL
           GROUP BY 1, 2),
t AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY video_id ORDER BY b
                                      RANGE BETWEEN 6 PRECEDING AND 1 PRECEDING), 0) AS before
      FROM c)
SELECT video_id, make_timestamp(b * 600 * 1000000) AS window_start, CAST(n AS BIGINT) AS n,
       round(CAST(before AS DOUBLE) * 100.0 / 6.0) / 100.0 AS trailing_avg,
       n >= 20 AND n * 6 > 3.0 * before AS burst
FROM t
"""


COMPARED_VIDEOS = 10


def video_launches(listings: DataFrame, comments: DataFrame) -> DataFrame:
    """Each listed video's first 24 hours, and its place among its channel's ten latest videos until then.

    Comments are matched by video and day, so a long-running video's later comments
    are never compared with its launch.  Exact repeats of a comment row count once.
    """
    videos = (video_items(listings).where("published_at is not null").groupBy("video_id")
              .agg(F.min("channel_id").alias("channel_id"), F.min("published_at").alias("published_at")))
    ends = F.col("published_at") + F.expr("interval 24 hours")
    days = videos.select("video_id", "published_at", ends.alias("ends"),
                         F.explode(F.sequence(F.to_date("published_at"), F.to_date(ends))).alias("day"))
    first_day = (comments.where("video_id is not null and created_at is not null").withColumn("day", F.to_date("created_at"))
                 .join(days, ["video_id", "day"]).where("created_at >= published_at and created_at < ends")
                 .select(*comments.columns).distinct())
    counts = first_day.groupBy("video_id").agg(
        F.count("*").alias("n_comments"), *[F.count_if(F.col("prediction") == p).alias(f"n_{p}") for p in ("positive", "negative")])
    numbers = ["n_comments", "n_positive", "n_negative"]
    recent = Window.partitionBy("channel_id").orderBy("published_at", "video_id").rowsBetween(1 - COMPARED_VIDEOS, 0)
    return (videos.join(counts, "video_id", "left").na.fill(0, numbers)
            .withColumn("compared", F.collect_list("n_comments").over(recent))
            .select("video_id", "channel_id", "published_at", *numbers, F.size("compared").alias("n_compared"),
                    (1 + F.size(F.filter("compared", lambda n: n > F.col("n_comments")))).alias("place")))


VIDEO_LAUNCH_REPORT_SQL = """
WITH items AS (SELECT channel_id, unnest(items) AS item FROM channel_listings),
v AS (SELECT item.id.videoId AS video_id, min(channel_id) AS channel_id, min(item.snippet.publishedAt) AS published_at
      FROM items WHERE item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL AND item.snippet.publishedAt IS NOT NULL
      GROUP BY 1),
c AS (SELECT DISTINCT * FROM comment_index),
n AS (SELECT v.*, count(c.created_at) AS n_comments, count(*) FILTER (WHERE c.prediction = 'positive') AS n_positive,
             count(*) FILTER (WHERE c.prediction = 'negative') AS n_negative
      FROM v LEFT JOIN c ON c.video_id = v.video_id AND c.created_at >= v.published_at
                        AND c.created_at < v.published_at + INTERVAL 24 HOUR GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY channel_id ORDER BY published_at, video_id) AS k FROM n)
SELECT a.video_id, a.channel_id, a.published_at, a.n_comments, a.n_positive, a.n_negative,
       CAST(count(*) AS INTEGER) AS n_compared, CAST(1 + count(*) FILTER (WHERE b.n_comments > a.n_comments) AS INTEGER) AS place
FROM r a JOIN r b ON b.channel_id = a.channel_id AND b.k BETWEEN a.k - 9 AND a.k GROUP BY ALL
"""

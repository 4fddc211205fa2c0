"""Dashboard panels and browsing over the labelled comment store.

Every function takes the store as a DataFrame (batch or, where noted, a
stream) and returns a small result.  Aggregations are plain ``groupBy`` so
Spark combines partial counts on the map side before shuffling; that keeps a
hot video, author or word from landing whole in one task.  Top-k results use
``orderBy().limit()``, which Spark plans as a per-partition top-k
(``TakeOrderedAndProject``) instead of a global sort.

Each panel has a SQL statement beside it that states the same result over a
view named ``comment_index``; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.functions.ratios import percent, share
from commentpulse.functions.text import query_terms, text_terms
from commentpulse.session import spread

TERMS_SQL = r"regexp_extract_all(lower(content), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*')"


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(value).cast("timestamp")


def time_range_filter(store: DataFrame, start: str | dt.datetime | None,
                      end: str | dt.datetime | None) -> DataFrame:
    """Rows with ``start <= created_at < end``; NULL created_at never matches.

    A predicate on the ``created_date`` partition column is added so that a
    store partitioned by date reads only the partitions that can hold a match.
    Rows whose date is NULL are kept for the exact check, because such a
    partition may still hold rows with a time.
    """
    cond = F.col("created_at").isNotNull()
    date_cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("created_at") >= _ts(start))
        date_cond = date_cond & (F.col("created_date") >= F.to_date(_ts(start)))
    if end is not None:
        cond = cond & (F.col("created_at") < _ts(end))
        last_instant = _ts(end) - F.expr("INTERVAL 1 MICROSECOND")
        date_cond = date_cond & (F.col("created_date") <= F.to_date(last_instant))
    return store.where(F.col("created_date").isNull() | date_cond).where(cond)


TIME_RANGE_FILTER_SQL = """
SELECT * FROM comment_index
WHERE created_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'
  AND created_at <  TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""


def sentiment_share(store: DataFrame, start=None, end=None) -> DataFrame:
    """Count and percentage of comments per sentiment label (NULL labels left out)."""
    if start is not None or end is not None:
        store = time_range_filter(store, start, end)
    counts = (store.where(F.col("prediction").isNotNull())
              .groupBy("prediction").agg(F.count(F.lit(1)).alias("n")))
    # One row per label: the global window sees only a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("prediction", "n", percent(F.col("n"), total).alias("pct"))


SENTIMENT_SHARE_SQL = """
WITH c AS (SELECT prediction, count(*) AS n FROM comment_index
           WHERE prediction IS NOT NULL GROUP BY prediction)
SELECT prediction, CAST(n AS BIGINT) AS n,
       round(CAST(n AS DOUBLE) * 10000.0 / CAST(sum(n) OVER () AS DOUBLE)) / 100.0 AS pct
FROM c
"""


def _hour(c: Column) -> Column:
    return F.date_trunc("hour", c)


def comments_per_hour(store: DataFrame, start=None, end=None) -> DataFrame:
    """Comments per UTC clock hour, with hours that have none filled by zero.

    Hourly counts are aggregated once; each counted hour then fills in the
    empty hours up to the next counted one.  That last step sees one row per
    counted hour in time order, so its size follows the time span, not the
    data.  With a range, both ends of the range are added as empty hours.
    """
    rows = store.where(F.col("created_at").isNotNull())
    if start is not None or end is not None:
        rows = time_range_filter(rows, start, end)
    counts = rows.groupBy(_hour(F.col("created_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    if start is not None and end is not None:
        edges = rows.sparkSession.range(1).select(F.explode(F.array(
            _hour(_ts(start)), _hour(_ts(end) - F.expr("INTERVAL 1 MICROSECOND")))).alias("hour"),
            F.lit(0).cast("bigint").alias("n"))
        counts = counts.unionByName(edges).groupBy("hour").agg(F.sum("n").alias("n"))
    following = F.lead("hour").over(Window.orderBy("hour"))
    filled = counts.select(
        "hour", "n", F.coalesce(following - F.expr("INTERVAL 1 HOUR"), F.col("hour")).alias("_last"))
    return filled.select(
        F.explode(F.sequence("hour", "_last", F.expr("INTERVAL 1 HOUR"))).alias("_h"), "hour", "n"
    ).select(F.col("_h").alias("hour"),
             F.when(F.col("_h") == F.col("hour"), F.col("n")).otherwise(0).cast("bigint").alias("n"))


COMMENTS_PER_HOUR_SQL = """
WITH c AS (SELECT date_trunc('hour', created_at) AS hour, count(*) AS n
           FROM comment_index WHERE created_at IS NOT NULL GROUP BY 1),
     b AS (SELECT min(hour) AS lo, max(hour) AS hi FROM c),
     s AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b)
SELECT s.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM s LEFT JOIN c USING (hour)
"""


def term_counts(store: DataFrame) -> DataFrame:
    """Per term: rows holding it at least once, and all its occurrences.

    Each row contributes one (term, occurrence) entry per word plus one
    (term, comment) entry per distinct word, in a single pass over the text;
    one aggregation keyed by term, whose partial step runs before the shuffle,
    yields both counts, so a common word moves as one partial count per task.
    """
    terms = text_terms(F.col("content"))
    entries = F.concat(
        F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"),
                                              F.lit(0).alias("com"))),
        F.transform(F.array_distinct(terms),
                    lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"),
                                       F.lit(1).alias("com"))))
    return (spread(store.where(F.col("content").isNotNull()).select("content"))
            .select(F.explode(entries).alias("e"))
            .groupBy(F.col("e.term").alias("term"))
            .agg(F.sum("e.com").cast("bigint").alias("n_comments"),
                 F.sum("e.occ").cast("bigint").alias("n_occurrences")))


def _ranked(top: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number the rows of an already limited result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_words(store: DataFrame, k: int = 50) -> DataFrame:
    """The k terms held by the most comments, ties by occurrences then term."""
    order = [F.desc("n_comments"), F.desc("n_occurrences"), F.asc("term")]
    top = term_counts(store).orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "term", "n_comments", "n_occurrences")


TOP_WORDS_SQL = f"""
WITH t AS (SELECT row_number() OVER () AS rid, {TERMS_SQL} AS terms
           FROM comment_index WHERE content IS NOT NULL),
     occ AS (SELECT unnest(terms) AS term, rid FROM t),
     agg AS (SELECT term, count(DISTINCT rid) AS n_comments, count(*) AS n_occurrences
             FROM occ GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY n_comments DESC, n_occurrences DESC, term) AS INTEGER) AS rank,
       term, CAST(n_comments AS BIGINT) AS n_comments, CAST(n_occurrences AS BIGINT) AS n_occurrences
FROM agg ORDER BY n_comments DESC, n_occurrences DESC, term LIMIT 50
"""


def tag_clouds(store: DataFrame, k: int = 20, stop_words: Sequence[str] = ()) -> DataFrame:
    """Per video and sentiment, the ``k`` terms held by the most comments, with their share of the comments.

    ``stop_words`` are left out, ignoring their case; ties go to the smaller term.
    """
    cloud = ["video_id", "prediction"]
    used = store.where("video_id is not null and prediction is not null and content is not null").select(*cloud, "content")
    dropped = [w.lower() for w in stop_words]
    # Each task counts its own terms in memory before they are brought together.
    terms = spread(used, 200_000).select(*cloud, F.explode(F.array_distinct(text_terms(F.col("content")))).alias("term"))
    counts = terms.where(~F.col("term").isin(dropped)).groupBy(*cloud, "term").agg(F.count(F.lit(1)).alias("n_comments"))
    rank = F.row_number().over(Window.partitionBy(*cloud).orderBy(F.desc("n_comments"), "term"))
    totals = used.groupBy(*cloud).agg(F.count(F.lit(1)).alias("n"))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k).join(totals, cloud)
            .select(*cloud, "rank", "term", "n_comments", (F.col("n_comments") / F.col("n")).alias("share")))


def top_authors(store: DataFrame, k: int = 20) -> DataFrame:
    """The k authors with the most comments, by exact display name."""
    order = [F.desc("n"), F.asc("author")]
    counts = (store.where(F.col("author").isNotNull())
              .groupBy("author").agg(F.count(F.lit(1)).alias("n")))
    return _ranked(counts.orderBy(*order).limit(k), order).select("rank", "author", "n")


TOP_AUTHORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, author) AS INTEGER) AS rank, author, n
FROM (SELECT author, CAST(count(*) AS BIGINT) AS n FROM comment_index
      WHERE author IS NOT NULL GROUP BY author)
ORDER BY n DESC, author LIMIT 20
"""


def comment_count(store: DataFrame) -> DataFrame:
    """Rows and distinct comment ids per video."""
    return (store.where(F.col("video_id").isNotNull())
            .groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.countDistinct("comment_id").alias("n_distinct")))


COMMENT_COUNT_SQL = """
SELECT video_id, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT comment_id) AS BIGINT) AS n_distinct
FROM comment_index WHERE video_id IS NOT NULL GROUP BY video_id
"""


def labelled_share(store: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rows per (*by, prediction) and their percentage within each ``by`` group."""
    counts = (store.where(F.col("prediction").isNotNull())
              .groupBy(*by, "prediction").agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.select(*by, "prediction", "n", percent(F.col("n"), total).alias("pct"))


def reaction_by_video(store: DataFrame) -> DataFrame:
    """Sentiment share per channel and video id (never by title)."""
    return labelled_share(store.where(F.col("video_id").isNotNull()), ["channel", "video_id"])


REACTION_BY_VIDEO_SQL = """
WITH c AS (SELECT channel, video_id, prediction, count(*) AS n FROM comment_index
           WHERE video_id IS NOT NULL AND prediction IS NOT NULL
           GROUP BY channel, video_id, prediction)
SELECT channel, video_id, prediction, CAST(n AS BIGINT) AS n,
       round(CAST(n AS DOUBLE) * 10000.0 /
             CAST(sum(n) OVER (PARTITION BY channel, video_id) AS DOUBLE)) / 100.0 AS pct
FROM c
"""

FEED_COLUMNS = ["created_at", "comment_id", "video_id", "author", "content",
                "prediction", "video_title", "channel"]


def comment_feed(store: DataFrame, offset: int = 0, n: int = 50, start=None,
                 end=None) -> DataFrame:
    """One page of comments, newest first; rows without a time come last."""
    if start is not None or end is not None:
        store = time_range_filter(store, start, end)
    order = [F.col("created_at").desc_nulls_last(), F.col("comment_id").asc_nulls_last(),
             F.col("content").asc_nulls_last(), F.col("author").asc_nulls_last(),
             F.col("video_id").asc_nulls_last(), F.col("prediction").asc_nulls_last(),
             F.col("video_title").asc_nulls_last(), F.col("channel").asc_nulls_last()]
    page = store.select(*FEED_COLUMNS).orderBy(*order).offset(offset).limit(n)
    position = (F.row_number().over(Window.orderBy(*order)) + F.lit(offset)).cast("bigint")
    return page.select(position.alias("position"), *FEED_COLUMNS)


COMMENT_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, comment_id ASC NULLS LAST,
             content ASC NULLS LAST, author ASC NULLS LAST, video_id ASC NULLS LAST,
             prediction ASC NULLS LAST, video_title ASC NULLS LAST, channel ASC NULLS LAST) AS BIGINT)
       AS position,
       created_at, comment_id, video_id, author, content, prediction, video_title, channel
FROM comment_index
ORDER BY position LIMIT 50
"""

KEYWORD_FIELDS = ("author", "video_title", "channel")


def keyword_filter(store: DataFrame, field: str, values: Sequence[str]) -> DataFrame:
    """Rows whose author, video title or channel equals one of ``values`` exactly."""
    if field not in KEYWORD_FIELDS:
        raise ValueError(f"field must be one of {KEYWORD_FIELDS}, not {field!r}")
    return store.where(F.col(field).isin(list(values)))


KEYWORD_FILTER_SQL = """
SELECT * FROM comment_index WHERE channel IN ('Lulu Channel', 'Canale Zosagu')
"""


def text_match(store: DataFrame, query: str, mode: str = "any") -> DataFrame:
    """Rows whose content holds any (or all) of the query's terms; unranked."""
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    wanted = query_terms(query)
    terms = text_terms(F.col("content"))
    if mode == "any":
        hit = F.arrays_overlap(terms, wanted)
    else:
        hit = F.forall(wanted, lambda q: F.array_contains(terms, q))
    return store.where(F.col("content").isNotNull() & (F.size(wanted) > 0) & hit)


TEXT_MATCH_SQL = f"""
SELECT * FROM comment_index
WHERE content IS NOT NULL
  AND list_has_any({TERMS_SQL}, ['bello', 'love'])
"""


def text_terms_table(store: DataFrame) -> DataFrame:
    """Each comment's lower-case word terms, in text order with repeats."""
    terms = text_terms(F.col("content"))
    return (store.where(F.col("content").isNotNull())
            .select("comment_id", terms.alias("terms"))
            .withColumn("n_terms", F.size("terms").cast("int")))


TEXT_TERMS_SQL = f"""
SELECT comment_id, {TERMS_SQL} AS terms, CAST(len({TERMS_SQL}) AS INTEGER) AS n_terms
FROM comment_index WHERE content IS NOT NULL
"""


def comments_per_hour_by_video(store: DataFrame) -> DataFrame:
    """Comments per video and UTC hour, with the video's share of that hour."""
    per = (store.where(F.col("created_at").isNotNull())
           .groupBy("video_id", _hour(F.col("created_at")).alias("hour"))
           .agg(F.count(F.lit(1)).alias("n")))
    hour_total = F.sum("n").over(Window.partitionBy("hour"))
    return (per.select("video_id", "hour", "n", share(F.col("n"), hour_total, 4).alias("share_of_hour"))
            .where(F.col("video_id").isNotNull()))


COMMENTS_PER_HOUR_BY_VIDEO_SQL = """
WITH c AS (SELECT video_id, date_trunc('hour', created_at) AS hour, count(*) AS n
           FROM comment_index WHERE created_at IS NOT NULL GROUP BY 1, 2),
     s AS (SELECT video_id, hour, n,
                  round(CAST(n AS DOUBLE) * 10000.0 /
                        CAST(sum(n) OVER (PARTITION BY hour) AS DOUBLE)) / 10000.0 AS share_of_hour
           FROM c)
SELECT video_id, hour, CAST(n AS BIGINT) AS n, share_of_hour FROM s WHERE video_id IS NOT NULL
"""


def keyword_sentiment_share(store: DataFrame, query: str, mode: str = "any") -> DataFrame:
    """Sentiment share among comments that mention the query's words."""
    return sentiment_share(text_match(store, query, mode))


KEYWORD_SENTIMENT_SHARE_SQL = f"""
WITH m AS (SELECT prediction FROM comment_index
           WHERE content IS NOT NULL AND list_has_any({TERMS_SQL}, ['bello', 'love'])),
     c AS (SELECT prediction, count(*) AS n FROM m WHERE prediction IS NOT NULL GROUP BY 1)
SELECT prediction, CAST(n AS BIGINT) AS n,
       round(CAST(n AS DOUBLE) * 10000.0 / CAST(sum(n) OVER () AS DOUBLE)) / 100.0 AS pct
FROM c
"""

_STORE_ORDER = ["created_at", "comment_id", "content", "author", "video_title",
                "prediction", "channel", "created_date"]


def latest_comments(store: DataFrame, n: int = 20) -> DataFrame:
    """The newest ``n`` distinct comments of each video.

    ``dense_rank`` gives exact repeats one rank, so a ``<= n`` filter keeps at
    most ``n`` distinct rows per video; Spark applies that limit inside each
    input partition before the shuffle (WindowGroupLimit), so a hot video
    sends at most ``n`` rows per partition, never all of its comments.
    """
    order = [F.col("created_at").desc(), F.col("comment_id").desc_nulls_last(),
             F.col("content").asc_nulls_last(), F.col("author").asc_nulls_last(),
             F.col("video_title").asc_nulls_last(), F.col("prediction").asc_nulls_last(),
             F.col("channel").asc_nulls_last(), F.col("created_date").asc_nulls_last()]
    w = Window.partitionBy("video_id").orderBy(*order)
    top = (store.where(F.col("video_id").isNotNull() & F.col("created_at").isNotNull())
           .withColumn("_r", F.dense_rank().over(w))
           .where(F.col("_r") <= n)
           .dropDuplicates(["video_id", "_r"]))
    return top.select("video_id", F.col("_r").cast("int").alias("rank"), "comment_id",
                      "created_at", "author", "content", "prediction")


LATEST_COMMENTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM comment_index
           WHERE video_id IS NOT NULL AND created_at IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY created_at DESC,
                  comment_id DESC NULLS LAST, content ASC NULLS LAST, author ASC NULLS LAST,
                  video_title ASC NULLS LAST, prediction ASC NULLS LAST, channel ASC NULLS LAST,
                  created_date ASC NULLS LAST) AS rk FROM d)
SELECT video_id, CAST(rk AS INTEGER) AS rank, comment_id, created_at, author, content, prediction
FROM r WHERE rk <= 20
"""

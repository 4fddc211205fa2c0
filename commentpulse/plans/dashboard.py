"""Named dashboard and report jobs over a folder of tables.

Each function takes a session and the folder holding the tables, reads what
it needs with the fixed schemas and returns the result DataFrame.  Parameters
that a moderator would choose (a time range, a channel, search words) are
keyword arguments with the defaults used for the standing reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse.models.training import ENGLISH_STOP_WORDS
from commentpulse.operators import approx, dashboard, lexicon_reports, reports
from commentpulse.sources.tables import read_table

DEFAULT_RANGE = ("2026-03-15 00:00:00", "2026-04-01 00:00:00")
DEFAULT_CHANNELS = ("Lulu Channel", "Canale Zosagu")
DEFAULT_QUERY = "bello love"
DEFAULT_FEED_CHANNEL = "Lulu Channel"


def _store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comment_index")


def sentiment_share(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return dashboard.sentiment_share(_store(spark, tables_dir), start, end)


def comments_per_hour(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    return dashboard.comments_per_hour(_store(spark, tables_dir), start, end)


def top_words(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    return dashboard.top_words(_store(spark, tables_dir), k)


def top_authors(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return dashboard.top_authors(_store(spark, tables_dir), k)


def comment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.comment_count(_store(spark, tables_dir))


def reaction_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.reaction_by_video(_store(spark, tables_dir))


def comment_feed(spark: SparkSession, tables_dir: str, offset: int = 0, n: int = 50,
                 start=None, end=None) -> DataFrame:
    return dashboard.comment_feed(_store(spark, tables_dir), offset, n, start, end)


def keyword_filter(spark: SparkSession, tables_dir: str, field: str = "channel",
                   values=DEFAULT_CHANNELS) -> DataFrame:
    return dashboard.keyword_filter(_store(spark, tables_dir), field, values)


def text_match(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
               mode: str = "any") -> DataFrame:
    return dashboard.text_match(_store(spark, tables_dir), query, mode)


def text_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.text_terms_table(_store(spark, tables_dir))


def time_range_filter(spark: SparkSession, tables_dir: str, start=DEFAULT_RANGE[0],
                      end=DEFAULT_RANGE[1]) -> DataFrame:
    return dashboard.time_range_filter(_store(spark, tables_dir), start, end)


def comments_per_hour_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dashboard.comments_per_hour_by_video(_store(spark, tables_dir))


def keyword_sentiment_share(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY,
                            mode: str = "any") -> DataFrame:
    return dashboard.keyword_sentiment_share(_store(spark, tables_dir), query, mode)


def latest_comments(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return dashboard.latest_comments(_store(spark, tables_dir), n)


def sentiment_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.sentiment_trend_daily(_store(spark, tables_dir))


def author_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.author_sentiment_profile(_store(spark, tables_dir))


def negative_comment_feed(spark: SparkSession, tables_dir: str,
                          channel: str | None = DEFAULT_FEED_CHANNEL,
                          video_id: str | None = None, n: int = 100) -> DataFrame:
    return reports.negative_comment_feed(_store(spark, tables_dir), channel, video_id, n)


def channel_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_daily_summary(_store(spark, tables_dir))


def duplicate_write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_write_report(_store(spark, tables_dir))


def store_with_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.store_with_catalog(_store(spark, tables_dir),
                                      read_table(spark, tables_dir, "video_catalog"))


def approx_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_authors(_store(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    return approx.approx_top_words(_store(spark, tables_dir), k)


def approx_content_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_content_length_quantiles(_store(spark, tables_dir))


def lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_reports.lexicon_sentiment(_store(spark, tables_dir),
                                             read_table(spark, tables_dir, "sentiment_lexicon"))


def prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lexicon_reports.prediction_agreement(_store(spark, tables_dir),
                                                read_table(spark, tables_dir, "sentiment_lexicon"))


def negative_spike_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.negative_spike_report(_store(spark, tables_dir))


def author_burst_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.author_burst_report(_store(spark, tables_dir))


def comment_velocity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.comment_velocity_alerts(_store(spark, tables_dir))


def reaction_tag_cloud(spark: SparkSession, tables_dir: str, k: int = 20, stop_words=tuple(ENGLISH_STOP_WORDS)) -> DataFrame:
    """What the pleased and the displeased viewers of each video write about."""
    return dashboard.tag_clouds(_store(spark, tables_dir), k, stop_words)


REACTION_TAG_CLOUD_SQL = f"""
WITH u AS (SELECT row_number() OVER () AS id, video_id, prediction, {dashboard.TERMS_SQL} AS terms FROM comment_index
           WHERE video_id IS NOT NULL AND prediction IS NOT NULL AND content IS NOT NULL),
n AS (SELECT video_id, prediction, count(*) AS n FROM u GROUP BY ALL),
t AS (SELECT id, video_id, prediction, unnest(list_distinct(terms)) AS term FROM u),
c AS (SELECT video_id, prediction, term, count(*) AS n_comments FROM t
      WHERE term NOT IN ({", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)}) GROUP BY ALL)
SELECT video_id, prediction, CAST(row_number() OVER w AS INTEGER) AS rank, term, n_comments, n_comments / n AS share
FROM c JOIN n USING (video_id, prediction)
WINDOW w AS (PARTITION BY video_id, prediction ORDER BY n_comments DESC, term)
QUALIFY rank <= 20
"""

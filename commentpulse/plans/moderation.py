"""Named jobs for moderators: threads, removed and edited comments, authors who act together,
search, refresh cycles and video launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse.functions.lexicon import score_comments
from commentpulse.operators import coordination, incremental, removals, reports, search, threads
from commentpulse.session import work_dir
from commentpulse.sources import history, search_index
from commentpulse.sources.tables import read_table


def author_reply_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return threads.author_replies(read_table(spark, tables_dir, "thread_pages"))


def thread_heat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How large, deep and negative every comment thread became."""
    members = threads.thread_roots(threads.known_comments(read_table(spark, tables_dir, "thread_pages")))
    return threads.thread_heat(score_comments(members, read_table(spark, tables_dir, "sentiment_lexicon")))


def removed_comment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return removals.removed_comments(read_table(spark, tables_dir, "comment_pages"))


def refresh_cycle_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.refresh_cycle(read_table(spark, tables_dir, "comment_pages"), read_table(spark, tables_dir, "channel_listings"))


def video_launch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.video_launches(read_table(spark, tables_dir, "channel_listings"), read_table(spark, tables_dir, "comment_index"))


def comment_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each comment to a history table and return it."""
    out = work_dir(spark, "comment_edit_history")
    history.extend(read_table(spark, tables_dir, "thread_pages"), out)
    return history.read(spark, out)


def coordinated_authors(spark: SparkSession, tables_dir: str, minutes: int = 10, n: int = 3) -> DataFrame:
    return coordination.coordinated_authors(read_table(spark, tables_dir, "comment_pages"), minutes, n)


def comment_search_index(spark: SparkSession, tables_dir: str, searches=search.DEFAULT_SEARCHES, k: int = 10) -> DataFrame:
    """Index the store's comments and answer the searches from the index, best matches first."""
    out = work_dir(spark, "comment_search_index")
    search_index.add(read_table(spark, tables_dir, "comment_index"), out)
    return search_index.find(spark, out, searches, k)

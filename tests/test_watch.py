"""The stream from pages to labelled store: equal to the batch rule in any batching, and across restarts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.functions.lexicon import load_lexicon, with_lexicon_score
from commentpulse.operators import incremental
from commentpulse.operators.catalog import refresh_catalog
from commentpulse.plans import streams
from commentpulse.sources import store
from commentpulse.sources.tables import read_table
from commentpulse.sources.topic import read_folder
from commentpulse.streaming import panels, watch
from commentpulse.streaming.sentiment import run_until_done
from conftest import spark_rows

VIDEOS = "video_id string, video_title string, channel string"


def _expected(spark, tables):
    """The batch rule's comments with their labels and catalog entries."""
    found = incremental.high_water_emissions(read_table(spark, tables, "comment_pages"))
    labelled = with_lexicon_score(found, "content", load_lexicon(read_table(spark, tables, "sentiment_lexicon")))
    catalog = refresh_catalog(read_table(spark, tables, "video_catalog"), read_table(spark, tables, "channel_listings"))
    created = F.date_trunc("second", "publish_time")
    return labelled.join(catalog, "video_id", "left").select(
        "video_id", "comment_id", created.alias("created_at"), F.to_date(created).alias("created_date"), "content", "author",
        F.col("label").alias("prediction"), "video_title", "channel_id")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_watch_stream_equals_the_batch_rule(spark, request, which):
    tables = request.getfixturevalue(which)
    assert spark_rows(streams.audience_watch_stream(spark, tables)) == spark_rows(_expected(spark, tables))


def test_restarts_lose_and_repeat_nothing(spark, odd_dir, tmp_path):
    pages = read_table(spark, odd_dir, "comment_pages")
    lexicon = load_lexicon(read_table(spark, odd_dir, "sentiment_lexicon"))
    times = [r[0] for r in pages.select("poll_ts").distinct().orderBy("poll_ts").collect()]
    edges = [times[len(times) * i // 4] for i in range(4)] + [times[-1] + dt.timedelta(seconds=1)]
    videos = spark.createDataFrame([], VIDEOS)
    for i, (start, stop) in enumerate(zip(edges, edges[1:])):
        pages.where((F.col("poll_ts") >= start) & (F.col("poll_ts") < stop)).coalesce(1).write.parquet(str(tmp_path / f"pages/{i}"))
        arrived = spark.readStream.schema(schemas.COMMENT_PAGES).option("recursiveFileLookup", "true").parquet(str(tmp_path / "pages"))
        run_until_done([watch.start_new_comments(arrived, videos, {"folder": str(tmp_path / "topic")}, str(tmp_path / "found"))])
        if i % 2:  # labelling pauses for a while and catches up
            run_until_done(watch.start_labelling(spark, lexicon, str(tmp_path / "topic"), str(tmp_path)))
            run_until_done([watch.start_stored_reaction(spark, str(tmp_path / "store"), str(tmp_path / "counts"), str(tmp_path / "counted"))])
    stored = store.read_appended(spark, str(tmp_path / "store"), schemas.SCORED_MESSAGES)
    columns = ["video_id", "comment_id", "created_at", "content", "author", "prediction"]
    expected = _expected(spark, odd_dir)
    assert spark_rows(stored.select(columns)) == spark_rows(expected.select(columns))
    assert stored.select("msg_partition", "msg_offset").distinct().count() == stored.count()
    counted = panels.read_live_reaction(spark, str(tmp_path / "counts")).groupBy("video_id").agg(F.sum("n"))
    labelled = expected.where("prediction is not null and video_id is not null")
    assert spark_rows(counted) == spark_rows(labelled.groupBy("video_id").count())


def test_one_poll_in_several_batches_and_failed_polls(spark, tmp_path):
    def page(hour, *comments):
        entries = [(i, "v", "hi", "ann", publish) for i, publish in comments]
        return "v", dt.datetime(2026, 3, 2, hour), entries or None

    batches = [[page(1, ("a", 10.0), ("b", 12.0))], [page(1, ("c", 12.0), ("d", 11.0), ("a", 10.0))], [page(2)],
               [page(3, ("b", 12.0), ("e", 12.0), ("late", 11.5))], [page(4, ("f", None), (None, 20.0), ("g", 13.0))]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.COMMENT_PAGES).coalesce(1).write.parquet(str(tmp_path / f"pages/{i}"))
        arrived = spark.readStream.schema(schemas.COMMENT_PAGES).option("recursiveFileLookup", "true").parquet(str(tmp_path / "pages"))
        run_until_done([watch.start_new_comments(arrived, spark.createDataFrame([], VIDEOS), {"folder": str(tmp_path / "topic")},
                                                 str(tmp_path / "found"))])
    messages = read_folder(spark, str(tmp_path / "topic"))
    ids = [r[0] for r in messages.orderBy("offset").select(F.get_json_object(F.col("value").cast("string"), "$.comment_id")).collect()]
    assert (sorted(ids[:2]), sorted(ids[2:4]), ids[4:]) == (["a", "b"], ["c", "d"], ["e", "g"])


def test_trained_model_labels_the_topic(spark, odd_dir):
    labelled = streams.trained_model_stream(spark, odd_dir)
    plain = streams.sentiment_stream_supplied_model(spark, odd_dir)
    columns = [c for c in schemas.SCORED_COLUMNS if c != "prediction"]
    assert spark_rows(labelled.select(columns)) == spark_rows(plain.select(columns))
    assert labelled.where(F.col("content").isNull() != F.col("prediction").isNull()).count() == 0
    assert labelled.groupBy("content").agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0

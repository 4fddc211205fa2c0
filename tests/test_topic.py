"""Decoding and labelling topic messages, in batch and as a stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.functions.lexicon import load_lexicon
from commentpulse.operators import messages as msg
from commentpulse.plans import topic
from commentpulse.sources import buckets
from commentpulse.sources.store import read_batches
from commentpulse.sources.tables import read_table
from commentpulse.sources.topic import folder_stream
from commentpulse.streaming.sentiment import run_until_done, start_sentiment_stream, start_store_merge
from conftest import assert_same, duck, spark_rows

SCORED_COLS = schemas.SCORED_COLUMNS


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_replay_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    got = topic.topic_replay_rescore(spark, tables).select(*SCORED_COLS)
    assert_same(got, duck(tables), msg.LABELLED_MESSAGES_SQL)


def test_stream_equals_replay(spark, odd_dir):
    streamed = topic.sentiment_stream(spark, odd_dir).select(*SCORED_COLS)
    replayed = topic.topic_replay_rescore(spark, odd_dir).select(*SCORED_COLS)
    assert spark_rows(streamed) == spark_rows(replayed)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_reports_match_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    assert_same(topic.malformed_message_report(spark, tables), con, msg.MALFORMED_MESSAGE_REPORT_SQL)
    assert_same(topic.late_arrival_report(spark, tables), con, msg.LATE_ARRIVAL_REPORT_SQL)


def test_upsert_matches_sql(spark, odd_dir):
    assert_same(topic.store_upsert(spark, odd_dir), duck(odd_dir), msg.STORE_UPSERT_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_merge_into_the_existing_store_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(topic.store_merge_topic(spark, tables), duck(tables), msg.STORE_MERGE_TOPIC_SQL)


def test_merge_survives_replays_in_other_batches(spark, odd_dir, tmp_path):
    lexicon, store = load_lexicon(read_table(spark, odd_dir, "sentiment_lexicon")), str(tmp_path / "store")
    read_table(spark, odd_dir, "wire_messages").repartition(3).write.parquet(str(tmp_path / "topic"))
    buckets.create(read_table(spark, odd_dir, "comment_index"), store, buckets=3)
    for run, files in (("first", 1), ("replay", 2)):
        run_until_done([start_store_merge(folder_stream(spark, str(tmp_path / "topic"), max_files_per_trigger=files),
                                          lexicon, store, str(tmp_path / f"{run}-quarantine"), str(tmp_path / run))])
        assert_same(buckets.read(spark, store), duck(odd_dir), msg.STORE_MERGE_TOPIC_SQL)
        rejected = read_batches(spark, str(tmp_path / f"{run}-quarantine"), schemas.QUARANTINE)
        assert rejected.count() == msg.quarantine(read_table(spark, odd_dir, "wire_messages")).count()


def _stored(comment_id, day, content, place=(None, None)):
    when = dt.datetime(2026, 3, day, 12)
    return comment_id, "v", when, content, "ann", "neutral", "title", "channel", when.date(), *place


def test_a_merge_writes_only_the_buckets_it_touches(spark, tmp_path):
    path = str(tmp_path / "store")
    old = [_stored(f"c{i}", 2, "old") for i in range(40)] + [_stored("c1", 2, "old"), _stored(None, 2, "legacy"), _stored(None, 2, "legacy")]
    buckets.create(spark.createDataFrame(old, schemas.MERGED_STORE), path, buckets=8)
    before = buckets.manifest(spark, path)
    news = spark.createDataFrame([_stored("c1", 5, "newer", (0, 7)), _stored("c1", 4, "older", (0, 3))], schemas.MERGED_STORE)
    touched = buckets.merge(news, path)
    after = buckets.manifest(spark, path)
    assert len(touched) == 1 and {b for b in after if after[b] != before[b]} == touched
    for _ in range(2):
        rows = buckets.read(spark, path).collect()
        assert len(rows) == 42  # both rows of c1 gave way to one, on another day; repeated legacy rows stay
        assert [(r.content, r.created_date, r.msg_offset) for r in rows if r.comment_id == "c1"] == [("newer", dt.date(2026, 3, 5), 7)]
        buckets.merge(news.where("msg_offset = 3"), path)  # an older message again changes nothing
    assert buckets.merge(news.limit(0), path) == set()
    with pytest.raises(ValueError):
        buckets.create(news, path)


def _messages(spark, payloads):
    rows = [(None, None if p is None else p.encode("utf-8"), "t", 0, i, f"2026-03-02 10:{i:02d}:00", 0)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint, ts string, timestampType int") \
        .withColumn("timestamp", F.col("ts").cast("timestamp")).drop("ts")


def test_decoder_edge_cases(spark):
    # Payloads made up for the test, including broken ones.
    payloads = ['{"content": "ok", "created_at": "2026-03-02 10:00:00", "author": 97}',
                '{"Content": "wrong case"}', '[{"content": "array"}]', '{"content": "trunc',
                '', None, '<html>502</html>', '{"content": null, "created_at": "2026-02-31 10:00:00"}',
                '{"content": "a"} trailing']
    df = _messages(spark, payloads)
    dec = {r["msg_offset"]: r for r in msg.decoded(df).collect()}
    assert sorted(dec) == [0, 1, 7]
    assert dec[0]["author"] == "97" and dec[0]["created_at"] is not None
    assert dec[1]["content"] is None
    assert dec[7]["created_at"] is None
    faults = {r["msg_offset"]: r["fault"] for r in msg.quarantine(df).collect()}
    assert faults == {2: "not_object", 3: "not_json", 4: "empty", 5: "null", 6: "not_json",
                      8: "not_json"}


def test_text_after_an_object_is_rejected(spark):
    # Payloads made up for the test: each fits one way of wrapping a JSON value, but is no single object.
    payloads = ['{"content": "a"}, "b": {}', '{"content": "a"}}', '{"content": "a"} }, {', '{"content": "a"}, {}',
                ' {"content": "},"} ', '{"content": {"a": {}}}']
    df = _messages(spark, payloads)
    assert {r["msg_offset"]: r["content"] for r in msg.decoded(df).collect()} == {4: "},", 5: '{"a":{}}'}
    assert {r["fault"] for r in msg.quarantine(df).collect()} == {"not_json"}


def test_a_message_is_parsed_once(spark):
    plan = msg.decoded(_messages(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(comment_id") == 1


def test_a_day_of_the_store_gets_few_files(spark, tmp_path):
    # Comments made up for the test.
    rows = [f'{{"content": "bello {i}", "created_at": "2026-03-0{1 + i % 2} 10:00:00"}}' for i in range(40)]
    _messages(spark, rows).repartition(8).write.parquet(str(tmp_path / "topic"))
    lexicon = [("bello", "word", 2.0)]
    # Small splits: every file is read by a task of its own.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        run_until_done(start_sentiment_stream(folder_stream(spark, str(tmp_path / "topic")), lexicon, str(tmp_path / "store"),
                                              str(tmp_path / "quarantine"), str(tmp_path / "checkpoints")))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(list((tmp_path / "store").glob("created_date=*/*.parquet"))) == 2
    assert spark.read.parquet(str(tmp_path / "store")).where("prediction = 'positive'").count() == 40


def test_json_responses_round_trip(spark, odd_dir, tmp_path):
    from commentpulse.sources.tables import read_json_records, read_table

    for name in ("channel_listings", "comment_pages"):
        df = read_table(spark, odd_dir, name)
        df.write.json(str(tmp_path / name))
        back = read_json_records(spark, str(tmp_path / name), name)
        assert spark_rows(back) == spark_rows(df)


def test_result_projection_shapes(spark, odd_dir):
    rows = topic.topic_replay_rescore(spark, odd_dir)
    assert msg.result_project(rows, keep_ids=False).columns == msg.RESULT_COLUMNS
    assert msg.result_project(rows).columns == schemas.STORE_COLUMNS


def test_key_value_decoding(spark):
    df = _messages(spark, ['{"content": "x"}', None])
    got = msg.decode_key_value(df).collect()
    assert [(r["key"], r["value"]) for r in got] == [(None, '{"content": "x"}'), (None, None)]


def test_relay_message_shape(spark):
    import json

    from commentpulse.sources.topic import relay_messages

    # Made-up wire records: one with every field, one with a NULL title and no id.
    wire = spark.createDataFrame(
        [("ciao", "v1", "T", "ada", "2026-03-02 10:00:00", "Ch", "c1"),
         ("hi", "v2", None, "bob", "2026-03-02 11:00:00", "Ch", None)],
        schemas.WIRE_RECORD)
    rows = relay_messages(wire).collect()
    assert all(r["key"] is None and r["topic"] == "video-comments" for r in rows)
    payloads = sorted((json.loads(bytes(r["value"]).decode("utf-8")) for r in rows),
                      key=lambda p: p["video_id"])
    assert payloads[0] == {"content": "ciao", "video_id": "v1", "video_title": "T", "author": "ada",
                           "created_at": "2026-03-02 10:00:00", "channel": "Ch", "comment_id": "c1",
                           "@version": "1"}
    assert payloads[1]["video_title"] is None and "video_title" in payloads[1]
    assert "comment_id" not in payloads[1] and payloads[1]["@version"] == "1"

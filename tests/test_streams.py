"""Streaming jobs: equal to their batch forms, across batches and restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.operators import catalog as cat
from commentpulse.operators import dashboard, incremental
from commentpulse.operators.messages import drop_relay_copies, keep_copies
from commentpulse.plans import streams
from commentpulse.sources import store
from commentpulse.sources.tables import read_table
from commentpulse.sources.topic import read_folder
from commentpulse.streaming import keyed, panels
from commentpulse.streaming.sentiment import run_until_done
from conftest import assert_same, duck


def _brute_dedup(rows):
    """Walk messages in (timestamp, partition, offset) order keeping a copy unless the
    last kept copy of the same bytes is at most ten minutes older."""
    last = {}
    kept = []
    for part, off, ts, value in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if value is None:
            kept.append((part, off))
            continue
        prev = last.get(value)
        if prev is not None and (ts - prev) <= dt.timedelta(minutes=10):
            continue
        last[value] = ts
        kept.append((part, off))
    return sorted(kept)


def test_dedup_equals_brute_force(spark, odd_dir):
    con = duck(odd_dir)
    raw = con.execute('SELECT "partition", "offset", "timestamp", value FROM wire_messages').fetchall()
    want = _brute_dedup([(p, o, t, v) for p, o, t, v in raw])
    streamed = sorted((r[0], r[1]) for r in streams.stream_message_dedup(spark, odd_dir)
                      .select("partition", "offset").collect())
    batch = sorted((r[0], r[1]) for r in drop_relay_copies(read_table(spark, odd_dir, "wire_messages"))
                   .select("partition", "offset").collect())
    assert streamed == want
    assert batch == want


def test_dedup_chain_by_hand(spark):
    # Made-up copies of one payload 0, 6, 12 and 30 minutes apart: 0 kept, 6 dropped,
    # 12 kept (12 minutes after the last kept copy), 30 kept.
    base = dt.datetime(2026, 3, 2, 10, 0)
    rows = [(None, b"same", "t", 0, i, base + dt.timedelta(minutes=m), 0)
            for i, m in enumerate([0, 6, 12, 30])]
    df = spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)
    kept = sorted(r["offset"] for r in drop_relay_copies(df).collect())
    assert kept == [0, 2, 3]


def test_live_panels_equal_batch(spark, small_dir):
    con = duck(small_dir)
    assert_same(streams.live_dashboard(spark, small_dir), con, panels.LIVE_DASHBOARD_SQL)
    assert_same(streams.live_reaction_by_video(spark, small_dir), con,
                dashboard.REACTION_BY_VIDEO_SQL)
    assert_same(streams.live_hourly_by_sentiment(spark, small_dir), con,
                panels.LIVE_HOURLY_BY_SENTIMENT_SQL)


def _split_by_time(spark, tables_dir, name, ts_col, parts, folder):
    """Write a table as several files, each a later slice of time, into ``folder``."""
    df = read_table(spark, tables_dir, name)
    lo, hi = df.agg(F.min(ts_col), F.max(ts_col)).first()
    step = (hi - lo) / parts
    for i in range(parts):
        a, b = lo + step * i, (lo + step * (i + 1) if i < parts - 1 else hi + dt.timedelta(seconds=1))
        df.where((F.col(ts_col) >= a) & (F.col(ts_col) < b)).coalesce(1).write.parquet(
            f"{folder}/part{i}")


def test_cursor_stream_equals_batch_across_batches_and_restart(spark, odd_dir):
    tmp = tempfile.mkdtemp(prefix="run-")
    _split_by_time(spark, odd_dir, "comment_pages", "poll_ts", 4, f"{tmp}/slices")
    settings = cat.watch_settings(read_table(spark, odd_dir, "watch_channels"))
    catalog = read_table(spark, odd_dir, "video_catalog")

    def run(upto):
        src = (spark.readStream.schema(schemas.COMMENT_PAGES).option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", "true").parquet(f"{tmp}/feed"))
        q = keyed.start_comment_ingest_stream(src, settings, catalog, f"{tmp}/out", f"{tmp}/ck")
        run_until_done([q])

    os.makedirs(f"{tmp}/feed")
    for i in range(4):
        os.rename(f"{tmp}/slices/part{i}", f"{tmp}/feed/part{i}")
        if i in (1, 3):
            run(i)
    got = spark.read.schema(keyed.INGEST_OUTPUT).parquet(f"{tmp}/out")
    assert_same(got, duck(odd_dir), incremental.COMMENT_INGEST_SQL)


def test_catalog_stream_equals_batch(spark, odd_dir):
    assert_same(streams.catalog_stream(spark, odd_dir), duck(odd_dir), keyed.CATALOG_STREAM_SQL)


def test_watermarked_hours_are_final_counts(spark, small_dir):
    got = {r["hour"]: r["n"] for r in streams.hourly_counts_watermarked(spark, small_dir).collect()}
    assert got, "some hours close within the data"
    # Every emitted hour is closed: its count never exceeds the full count of that hour.
    from commentpulse.operators.messages import decoded
    full = {r["hour"]: r["count"] for r in decoded(read_table(spark, small_dir, "wire_messages"))
            .where(F.col("created_at").isNotNull())
            .groupBy(F.date_trunc("hour", "created_at").alias("hour")).count().collect()}
    assert all(n <= full[h] for h, n in got.items())


def test_ingest_stream_publishes_each_emitted_comment(spark, odd_dir):
    emitted = streams.comment_ingest_stream(spark, odd_dir)
    root = emitted.inputFiles()[0].split("/emitted/")[0]
    topic_rows = read_folder(spark, f"{root}/topic")
    parsed = topic_rows.select(F.from_json(F.col("value").cast("string"),
                                           "comment_id string, video_id string, `@version` string").alias("r"),
                               "key")
    assert parsed.where(F.col("key").isNotNull()).count() == 0
    got = sorted((r["r"]["video_id"], r["r"]["comment_id"]) for r in parsed.collect())
    want = sorted((r["video_id"], r["comment_id"]) for r in emitted.collect())
    assert got == want
    assert {r["r"]["@version"] for r in parsed.collect()} == {"1"}


def test_watermark_closes_hours_and_drops_later_rows(spark):
    # Made-up messages: the first slice runs to 12:30; the second brings a comment
    # from 10:15 (later than the one-hour allowance) and one from 14:05.
    tmp = tempfile.mkdtemp(prefix="run-")

    def slice_(i, times):
        rows = [(None, ('{"content": "x", "created_at": "%s"}' % t).encode(), "t", 0, i * 100 + k,
                 dt.datetime(2026, 3, 2, 15, 0), 0) for k, t in enumerate(times)]
        spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.parquet(f"{tmp}/s{i}")
        for name in os.listdir(f"{tmp}/s{i}"):
            if name.startswith("part-"):
                os.rename(f"{tmp}/s{i}/{name}", f"{tmp}/feed/s{i}-{name}")

    os.makedirs(f"{tmp}/feed")
    slice_(0, ["2026-03-02 10:05:00", "2026-03-02 10:50:00", "2026-03-02 11:10:00",
               "2026-03-02 12:30:00"])

    def run():
        src = spark.readStream.schema(schemas.TOPIC_MESSAGES).parquet(f"{tmp}/feed")
        run_until_done([panels.start_hourly_watermarked(src, f"{tmp}/out", f"{tmp}/ck")])

    run()
    slice_(1, ["2026-03-02 10:15:00", "2026-03-02 14:05:00"])
    run()
    got = {r["hour"].hour: r["n"] for r in
           spark.read.schema(panels.WATERMARKED_SCHEMA).parquet(f"{tmp}/out").collect()}
    # The watermark ends at 14:05 - 1 h = 13:05: hours 10 to 12 are closed, the late
    # 10:15 comment is dropped (hour 10 keeps 2), and hour 14 is still open.
    assert got == {10: 2, 11: 1, 12: 1}


def test_dedup_compares_late_copies_with_each_other():
    # Made-up copies of one payload: 10:00 and 11:00 first, then those of a partition two hours behind.
    kept = {}

    def flags(*minutes):
        return keep_copies(pd.DataFrame({"_h": "same", "_us": [m * 60_000_000 for m in minutes]}), kept)

    assert flags(600, 660) == [True, True]
    assert flags(480, 485, 595, 605, 630) == [True, False, False, False, True]
    assert flags(475, 500) == [False, True]


def test_dedup_state_carries_across_batches(spark):
    # Made-up copies of one payload: 10:00 in the first slice; 10:05 (a copy within
    # ten minutes, dropped) and 10:20 (kept) in the second, read after a restart.
    tmp = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{tmp}/feed")

    def slice_(i, minutes):
        rows = [(None, b"same payload", "t", 0, i * 10 + k,
                 dt.datetime(2026, 3, 2, 10, 0) + dt.timedelta(minutes=m), 0)
                for k, m in enumerate(minutes)]
        spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).coalesce(1).write.parquet(f"{tmp}/s{i}")
        for name in os.listdir(f"{tmp}/s{i}"):
            if name.startswith("part-"):
                os.rename(f"{tmp}/s{i}/{name}", f"{tmp}/feed/s{i}-{name}")

    def run():
        src = spark.readStream.schema(schemas.TOPIC_MESSAGES).parquet(f"{tmp}/feed")
        run_until_done(keyed.start_message_dedup(src, f"{tmp}/out", f"{tmp}/ck"))

    slice_(0, [0])
    run()
    slice_(1, [5, 20])
    run()
    kept = sorted(r["offset"] for r in
                  spark.read.schema(keyed.DEDUP_OUTPUT).parquet(f"{tmp}/out/kept").collect())
    assert kept == [0, 11]


def test_payloads_with_invalid_bytes_pass_the_dedup(spark, tmp_path):
    at = dt.datetime(2026, 3, 2, 10)
    rows = [(None, value, "t", 0, i, at + dt.timedelta(minutes=i), 0) for i, value in enumerate([b"caf\xe9", b"caf\xe9", b"\xff{}"])]
    spark.createDataFrame(rows, schemas.TOPIC_MESSAGES).write.parquet(str(tmp_path / "wire_messages.parquet"))
    for kept in (streams.stream_message_dedup(spark, str(tmp_path)),
                 drop_relay_copies(read_table(spark, str(tmp_path), "wire_messages"))):
        assert sorted((r["offset"], r["value"]) for r in kept.collect()) == [(0, "caf\ufffd"), (2, "\ufffd{}")]


def test_dedup_state_expires():
    from types import SimpleNamespace

    from commentpulse.operators.messages import dedup_state_step

    state = SimpleNamespace(exists=False)

    def update(value):
        state.exists, state.get = True, value

    state.update = update
    for minute, held in ((0, 1), (15, 2), (21, 2), (60, 1)):
        batch = pd.DataFrame({"partition": [0], "offset": [minute], "value": ["x"], "_h": [f"h{minute}"],
                              "timestamp": [pd.Timestamp(2026, 3, 2) + pd.Timedelta(minutes=minute)]})
        assert len(list(dedup_state_step((0,), iter([batch]), state))) == 1
        assert len(state.get[0]) == held


def test_panels_are_folded_and_stay_right(spark, tmp_path):
    root, schema = str(tmp_path / "partials"), panels.PARTIAL_SCHEMA
    for batch_id in range(12):
        counts = spark.createDataFrame([("word", f"w{batch_id % 3}", 1)], schema)
        store.write_batch(counts, root, batch_id)
        store.write_batch(counts, root, batch_id)  # a retried batch
        store.fold_batches(spark, root, schema, panels._totals, every=4)
        assert len(store.committed_batches(spark, root)) <= 5
        assert store.read_batches(spark, root, schema).agg(F.sum("n")).first()[0] == batch_id + 1
    assert {r["item"]: r["n"] for r in panels.read_live_dashboard(spark, root).collect()} == {"w0": 4, "w1": 4, "w2": 4}


def test_console_tap_fetches_only_the_printed_messages(spark, small_dir, capsys):
    streams.console_tap(spark, small_dir)
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and "only showing top 10 rows" in printed

"""The store: schema guard, atomic versions, and micro-batch outputs counted once."""

from __future__ import annotations

import os
import tempfile

import pytest

from commentpulse import schemas
from commentpulse.functions.lexicon import load_lexicon
from commentpulse.sources import store
from commentpulse.sources.tables import read_table, stream_table
from commentpulse.streaming.sentiment import start_sentiment_stream
from conftest import spark_rows


def test_schema_guard(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    a = spark.createDataFrame([(1, "x")], "id int, v string")
    store.ensure_table(spark, path, a.schema)
    store.ensure_table(spark, path, a.schema)
    b = spark.createDataFrame([(1, 2)], "id int, v int")
    with pytest.raises(store.SchemaMismatch):
        store.ensure_table(spark, path, b.schema)


def test_replace_reads_latest_version_only(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    first = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    second = spark.createDataFrame([(3, "c")], "id int, v string")
    v1 = store.replace_table(first, path)
    v2 = store.replace_table(second, path)
    assert v1 != v2 and os.path.isdir(v1)
    assert spark_rows(store.read_current(spark, path, first.schema)) == [(3, "c")]


def test_uncommitted_version_is_invisible(spark):
    path = tempfile.mkdtemp(prefix="run-") + "/t"
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    store.replace_table(df, path)
    # A version folder without its commit marker, as a crashed writer leaves it.
    df.write.parquet(f"{path}/{store.VERSION_PREFIX}999999999999999-crashed")
    assert spark_rows(store.read_current(spark, path, df.schema)) == [(1, "a")]


def test_retried_batch_counts_once(spark):
    root = tempfile.mkdtemp(prefix="run-") + "/partials"
    df = spark.createDataFrame([("w", 2)], "item string, n bigint")
    store.write_batch(df, root, 7)
    store.write_batch(df, root, 7)
    store.write_batch(df, root, 8)
    assert spark_rows(store.read_batches(spark, root, df.schema)) == [("w", 2), ("w", 2)]


def test_main_job_refuses_a_store_of_another_schema(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="run-")
    other = spark.createDataFrame([(1,)], "id int")
    store.ensure_table(spark, f"{out}/store", other.schema)
    lex = load_lexicon(read_table(spark, odd_dir, "sentiment_lexicon"))
    with pytest.raises(store.SchemaMismatch):
        start_sentiment_stream(stream_table(spark, odd_dir, "wire_messages"), lex,
                               f"{out}/store", f"{out}/quarantine", f"{out}/ck")


def test_time_filter_prunes_date_partitions(spark, odd_dir):
    import contextlib
    import io

    from commentpulse.operators.dashboard import time_range_filter

    path = tempfile.mkdtemp(prefix="run-") + "/store"
    store.replace_table(read_table(spark, odd_dir, "comment_index"), path, partition_by=["created_date"])
    current = store.read_current(spark, path, schemas.COMMENT_STORE)
    picked = time_range_filter(current, "2026-03-15 00:00:00", "2026-03-17 00:00:00")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        picked.explain("formatted")
    plan = buf.getvalue()
    assert "PartitionFilters: [" in plan and "created_date" in plan.split("PartitionFilters: [")[1]
    every = spark_rows(time_range_filter(read_table(spark, odd_dir, "comment_index"),
                                         "2026-03-15 00:00:00", "2026-03-17 00:00:00")
                       .select(*schemas.STORE_COLUMNS))
    assert spark_rows(picked.select(*schemas.STORE_COLUMNS)) == every


def test_package_bundle_holds_every_module(spark, monkeypatch):
    import zipfile

    import commentpulse
    from commentpulse import session

    shipped = []
    monkeypatch.setattr(session, "_SHIPPED", set())
    monkeypatch.setattr(spark.sparkContext, "addPyFile", lambda path: shipped.append(path))
    session.ship_package(spark)
    session.ship_package(spark)
    assert len(shipped) == 1
    names = set(zipfile.ZipFile(shipped[0]).namelist())
    root = os.path.dirname(commentpulse.__file__)
    for dirpath, _, files in os.walk(root):
        for f in files:
            if f.endswith(".py"):
                rel = os.path.relpath(os.path.join(dirpath, f), os.path.dirname(root))
                assert rel in names

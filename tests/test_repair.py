"""Lenient reading of faulty messages; all payloads here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from commentpulse import schemas
from commentpulse.functions.lexicon import load_lexicon
from commentpulse.operators import messages as msg
from commentpulse.operators import repair
from commentpulse.plans import topic
from commentpulse.sources import store
from commentpulse.sources.tables import read_table
from conftest import spark_rows

NOON = dt.datetime(2026, 3, 2, 12)
TIME = '"created_at": "2026-03-02 12:00:00"'
FAULTY = {  # payload: (content, created_at, author) after repair, or None where nothing is gained
    '{"content": "fine", %s}' % TIME: None,
    '[{"content": "a, b", %s, "author": 7}]' % TIME: ("a, b", NOON, "7"),
    '[{"content": "a"}, {"content": "b"}]': None,
    '["content"]': None,
    '{"content": "cut, here", %s, "author": "an' % TIME: ("cut, here", NOON, None),
    '{"content": "no comma': None,
    '{"author": "x", "content": "cu': None,
    '{"Content": "case", %s}' % TIME: ("case", NOON, None),
    '{"Content": "two", "CONTENT": "keys", %s}' % TIME: None,
    '{"content": null, "Content": "given", %s}' % TIME: None,
    '{"content": "iso", "created_at": "2026-03-02T14:00:00.987+0200"}': ("iso", NOON, None),
    '{"content": "zulu", "created_at": "2026-03-02T12:00:00Z"}': ("zulu", NOON, None),
    '{"content": "never", "created_at": "2026-02-31T12:00:00Z"}': None,
    "<html>busy</html>": None, "": None, "{": None, "{,": None,
}


def _messages(spark, payloads):
    rows = [(None, p, "t", 0, i, NOON, 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.TOPIC_MESSAGES)


def test_each_fault_is_repaired_or_left(spark):
    payloads = [bytearray(p.encode()) for p in FAULTY] + [None, bytearray(b'[{"content": "\xff"}]')]
    got = {r["msg_offset"]: (r["content"], r["created_at"], r["author"])
           for r in repair.repaired_messages(_messages(spark, payloads), [("fine", "word", 2.0)]).collect()}
    assert got == {i: want for i, want in enumerate(FAULTY.values()) if want}


def test_repairing_twice_leaves_the_same_store_and_quarantine(spark, small_dir, tmp_path):
    messages, lexicon = read_table(spark, small_dir, "wire_messages"), load_lexicon(read_table(spark, small_dir, "sentiment_lexicon"))
    paths = f"{tmp_path}/store", f"{tmp_path}/quarantine"
    store.replace_table(msg.label_messages(messages, lexicon), paths[0], partition_by=["created_date"])
    store.replace_table(msg.quarantine(messages), paths[1])
    read = lambda: [spark_rows(store.read_current(spark, p, s)) for p, s in zip(paths, (schemas.SCORED_MESSAGES, schemas.QUARANTINE))]
    before = read()
    repaired = spark_rows(topic.repair_tables(messages, lexicon, *paths))
    once = read()
    assert repaired and set(repaired) <= set(once[0])
    assert len(once[0]) + len(once[1]) == len(before[0]) + len(before[1]) and len(once[1]) < len(before[1])
    topic.repair_tables(messages, lexicon, *paths)
    assert read() == once

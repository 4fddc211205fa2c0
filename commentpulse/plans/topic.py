"""Named jobs over the comment topic: the main stream, replays and topic reports.

Where a job runs as a stream, the named function starts it over the topic
stand-in folder with an ``availableNow`` trigger, waits for it to drain, and
returns the table it wrote.  Outputs and checkpoints go under the session's
checkpoint folder, one fresh folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commentpulse import schemas
from commentpulse.functions.lexicon import load_lexicon
from commentpulse.operators import messages as msg
from commentpulse.operators import repair
from commentpulse.session import settle, work_dir
from commentpulse.sources import buckets, store
from commentpulse.sources.tables import read_table, stream_table
from commentpulse.streaming.sentiment import run_until_done, start_sentiment_stream, start_store_merge


def _lexicon(spark: SparkSession, tables_dir: str):
    return load_lexicon(read_table(spark, tables_dir, "sentiment_lexicon"))


def sentiment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the main job over the whole topic and return the store it appended to."""
    out = work_dir(spark, "sentiment_stream")
    queries = start_sentiment_stream(stream_table(spark, tables_dir, "wire_messages"),
                                     _lexicon(spark, tables_dir), f"{out}/store",
                                     f"{out}/quarantine", f"{out}/checkpoints")
    run_until_done(queries)
    return store.read_appended(spark, f"{out}/store", schemas.SCORED_MESSAGES)


def topic_replay_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode and label the whole topic in one batch and replace the store with it."""
    out = work_dir(spark, "topic_replay_rescore")
    messages = read_table(spark, tables_dir, "wire_messages")
    scored = msg.label_messages(messages, _lexicon(spark, tables_dir))
    store.replace_table(scored, f"{out}/store", partition_by=["created_date"])
    store.replace_table(msg.quarantine(messages), f"{out}/quarantine")
    return store.read_current(spark, f"{out}/store", schemas.SCORED_MESSAGES)


def repair_tables(messages: DataFrame, lexicon, store_path: str, quarantine_path: str) -> DataFrame:
    """Put repaired messages into the store and take them out of the quarantine; returns their rows.

    Both tables are replaced as a whole, the store first.  Running it again leaves the same tables.
    """
    spark = messages.sparkSession
    repaired = settle(repair.repaired_messages(messages, lexicon), "repaired")
    stored = store.read_current(spark, store_path, schemas.SCORED_MESSAGES)
    store.replace_table(repair.with_repairs(stored, repaired), store_path, partition_by=["created_date"])
    left = store.read_current(spark, quarantine_path, schemas.QUARANTINE).join(repaired.select(*repair.PLACE), repair.PLACE, "left_anti")
    store.replace_table(left.select(*schemas.QUARANTINE.fieldNames()), quarantine_path)
    return repaired


def message_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover comments from faulty messages, so that a relay fault loses no reaction."""
    out = work_dir(spark, "message_repair")
    messages, lexicon = read_table(spark, tables_dir, "wire_messages"), _lexicon(spark, tables_dir)
    store.replace_table(msg.label_messages(messages, lexicon), f"{out}/store", partition_by=["created_date"])
    store.replace_table(msg.quarantine(messages), f"{out}/quarantine")
    return repair_tables(messages, lexicon, f"{out}/store", f"{out}/quarantine")


def malformed_message_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.malformed_message_report(read_table(spark, tables_dir, "wire_messages"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return msg.late_arrival_report(read_table(spark, tables_dir, "wire_messages"))


def _merge_topic(spark: SparkSession, tables_dir: str, existing: DataFrame, job: str) -> DataFrame:
    """Create a bucketed store from ``existing``, merge the topic into it and return the store."""
    out = work_dir(spark, job)
    buckets.create(existing, f"{out}/store")
    run_until_done([start_store_merge(stream_table(spark, tables_dir, "wire_messages"), _lexicon(spark, tables_dir),
                                      f"{out}/store", f"{out}/quarantine", f"{out}/checkpoint")])
    return buckets.read(spark, f"{out}/store")


def store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the labelled topic into a new store keyed by comment id and read it back."""
    empty = spark.createDataFrame([], schemas.MERGED_STORE)
    return _merge_topic(spark, tables_dir, empty, "store_upsert").select(*schemas.SCORED_COLUMNS)


def store_merge_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the topic into the comment store that exists already, so that replayed and
    resent messages update comments instead of piling up."""
    return _merge_topic(spark, tables_dir, read_table(spark, tables_dir, "comment_index"), "store_merge_topic")

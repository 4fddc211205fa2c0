"""The main job: topic in, labelled comments appended to the store.

Two streaming queries share one source.  The first decodes each message,
labels it and appends it to the store through the file sink, partitioned by
``created_date``; the second keeps the messages that cannot be decoded in a
quarantine table with their position and raw bytes.  Both sinks commit each
micro-batch exactly once against their own checkpoint, so a restart neither
loses nor repeats rows.  Neither query keeps state: each task decodes and
scores its own slice of the topic.  The labelled rows are then brought together
by date, so that a day gets a few large files and not one from every task;
adaptive execution splits a day that holds too many rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from commentpulse import schemas
from commentpulse.operators.messages import classify, decoded, label_messages, label_rows, quarantine, rejected_rows, typed_rows
from commentpulse.sources import buckets
from commentpulse.sources.store import ensure_table, write_batch


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_sentiment_stream(messages: DataFrame, lexicon_entries, store_path: str,
                           quarantine_path: str, checkpoint_dir: str,
                           trigger: dict | None = None,
                           label: Callable[[DataFrame], DataFrame] | None = None,
                           sink_format: str = "parquet", sink_options: dict | None = None
                           ) -> list[StreamingQuery]:
    """Start the store and quarantine queries over a stream of topic messages.

    ``label`` replaces the lexicon with another scorer: a function from the
    decoded rows (with ``content``) to the same rows with a ``prediction``.
    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default
    processes what is available and stops.  ``sink_format`` names another
    streaming sink for the store (a search-index connector, say, with its
    options and ``store_path`` as its resource); the default is the
    date-partitioned Parquet store.
    """
    spark = messages.sparkSession
    to_files = sink_format == "parquet"
    if to_files:
        ensure_table(spark, store_path, schemas.SCORED_MESSAGES)
    ensure_table(spark, quarantine_path, schemas.QUARANTINE)
    if label is None:
        scored = label_messages(messages, lexicon_entries)
    else:
        scored = label(decoded(messages)).select(*schemas.SCORED_COLUMNS)
    if to_files:
        scored = scored.hint("rebalance", "created_date")
    writer = (scored.writeStream.format(sink_format).outputMode("append")
              .options(**(sink_options or {}))
              .option("checkpointLocation", f"{checkpoint_dir}/store"))
    if to_files:
        writer = writer.partitionBy("created_date")
    store_q = _trigger(writer, trigger).start(store_path)
    quarantine_q = _trigger(
        quarantine(messages).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine"), trigger).start(quarantine_path)
    return [store_q, quarantine_q]


def start_store_merge(messages: DataFrame, lexicon_entries, store_path: str, quarantine_path: str,
                      checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge every micro-batch of labelled messages into a bucketed store by comment id.

    The store must exist (``buckets.create``).  A batch is decoded once for the store
    and the quarantine, and rewrites only the buckets that its comments fall into.  A
    batch that is run again after a failure leaves the same rows.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        classified = classify(batch).persist()
        labelled = label_rows(typed_rows(classified), lexicon_entries).persist()
        try:
            buckets.merge(labelled, store_path)
            write_batch(rejected_rows(classified), quarantine_path, batch_id)
        finally:
            labelled.unpersist()
            classified.unpersist()

    return _trigger(messages.writeStream.foreachBatch(merge)
                    .option("checkpointLocation", checkpoint_dir), trigger).start()


def run_until_done(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries (``availableNow``) and surface any failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

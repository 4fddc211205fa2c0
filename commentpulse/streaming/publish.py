"""Publish wire records to the comment topic as a stream.

Reads a stream of wire records (for instance the poller's emitted comments,
read back from their table as a file stream) and writes one JSON message per
record with no key.  With ``servers`` the messages go to Kafka (at least once,
like any Kafka producer; consumers de-duplicate on ``comment_id``); otherwise
they land in a topic folder, one slice of Parquet files for each micro-batch, exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from commentpulse.session import make_dir
from commentpulse.sources.topic import DEFAULT_TOPIC, publish_slice, relay_messages


def start_publish(wire: DataFrame, checkpoint: str, folder: str | None = None,
                  servers: str | None = None, topic: str = DEFAULT_TOPIC,
                  trigger: dict | None = None) -> StreamingQuery:
    trig = trigger or {"availableNow": True}
    if servers:
        return (relay_messages(wire, topic).select("key", "value").writeStream.format("kafka")
                .option("kafka.bootstrap.servers", servers).option("topic", topic)
                .option("checkpointLocation", checkpoint).trigger(**trig).start())
    if folder is None:
        raise ValueError("give a topic folder or Kafka servers")
    make_dir(wire.sparkSession, folder)
    return (wire.writeStream.foreachBatch(lambda batch, batch_id: publish_slice(relay_messages(batch, topic), folder, batch_id))
            .option("checkpointLocation", checkpoint).trigger(**trig).start())

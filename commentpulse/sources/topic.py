"""The comment topic: read it live or from its first offset, and publish to it.

On a cluster the topic is a Kafka topic read through Spark's Kafka source
(``spark-sql-kafka`` on the classpath).  Where no broker is reachable, a folder
of Parquet files with the Kafka source's columns stands in for it: each file
landing there is a slice of the topic, read in arrival order.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.functions import records
from commentpulse.session import list_dir, publish_path, use_utc

DEFAULT_TOPIC = "video-comments"
RELAY_VERSION = "1"


def kafka_stream(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC,
                 starting_offsets: str = "earliest", min_partitions: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream, from its first offset unless told otherwise.

    ``min_partitions`` splits large topic partitions across more tasks, so
    scoring is not bound to the topic's partition count.
    """
    use_utc(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def kafka_replay(spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The whole topic, first offset to latest, as a batch for reprocessing."""
    use_utc(spark)
    return (spark.read.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load())


def folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of topic slices (Parquet, Kafka source columns) read as a stream."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TOPIC_MESSAGES).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All messages of a topic folder as a batch."""
    use_utc(spark)
    return spark.read.schema(schemas.TOPIC_MESSAGES).option("recursiveFileLookup", "true").parquet(folder)


def relay_messages(wire: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Wire records as topic messages: no key, JSON value with the relay's ``@version``.

    NULL fields are written as ``null``; ``comment_id`` is written only when set.
    """
    base = [c for c in schemas.WIRE_FIELDS if c != "comment_id"]
    with_id = records.encode_record(base + ["comment_id"], {"@version": F.lit(RELAY_VERSION)})
    without_id = records.encode_record(base, {"@version": F.lit(RELAY_VERSION)})
    value = F.when(F.col("comment_id").isNotNull(), with_id).otherwise(without_id)
    return wire.select(F.lit(None).cast("binary").alias("key"),
                       F.encode(value, "UTF-8").alias("value"), F.lit(topic).alias("topic"))


def publish_kafka(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Write a batch of messages (``key``, ``value``) to a Kafka topic."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def publish_slice(messages: DataFrame, folder: str, batch_id: int) -> None:
    """Add a micro-batch of messages to a topic folder as one slice, at offsets after the last one.

    The slice appears whole or not at all, and a batch that is run again after it was
    published adds nothing.  Offsets grow with time and may leave gaps.  A folder has
    one publishing stream.
    """
    spark, folder = messages.sparkSession, folder.rstrip("/")
    slices = sorted(n for n in list_dir(spark, folder) if n.startswith("slice-"))
    if any(n.startswith(f"slice-{batch_id:012d}-") for n in slices):
        return
    start, draft = int(slices[-1].split("-")[2]) if slices else 0, f"{folder}/_{uuid.uuid4().hex}"
    (messages.withColumn("partition", F.lit(0)).withColumn("offset", F.monotonically_increasing_id() + start)
     .withColumn("timestamp", F.current_timestamp()).withColumn("timestampType", F.lit(0))
     .select(*schemas.TOPIC_MESSAGES.fieldNames()).write.parquet(draft))
    last = spark.read.schema(schemas.TOPIC_MESSAGES).parquet(draft).agg(F.max("offset")).first()[0]
    publish_path(spark, draft, f"{folder}/slice-{batch_id:012d}-{start if last is None else last + 1}")

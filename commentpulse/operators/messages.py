"""Topic messages: decode, label, quarantine, and reports on what arrives.

Every function here is a per-message projection or filter (no shuffle) unless
it says otherwise, so the same code runs on a batch replay of the topic and on
the live stream.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentpulse.functions import records
from commentpulse.functions.lexicon import with_lexicon_score
from commentpulse.operators.lexicon_reports import lexicon_labels_sql
from commentpulse.schemas import SCORED_COLUMNS, STORE_COLUMNS
from commentpulse.session import ship_package


def classify(messages: DataFrame) -> DataFrame:
    """Messages with their payload text, parsed record and whether they can be decoded."""
    text = F.col("_text")
    # Spark repeats an expression in every filter and column that uses it, but not an exploded one: each message is parsed once.
    return (messages.withColumn("_text", records.payload_text(F.col("value")))
            .withColumn("_wrapped", F.explode(F.array(records.wrapped_record(text))))
            .withColumn("_rec", F.col("_wrapped.v"))
            .withColumn("_decodable", F.col("value").isNotNull() & (F.length("value") > 0)
                        & records.is_text(F.col("value")) & records.is_wrapped_object(text, F.col("_wrapped")))
            .drop("_wrapped"))


def decoded(messages: DataFrame) -> DataFrame:
    """One typed row per message that is a JSON object, keyed by its position."""
    return typed_rows(classify(messages))


def typed_rows(classified: DataFrame) -> DataFrame:
    """The decodable messages of :func:`classify` as typed rows."""
    c = classified.where(F.col("_decodable"))
    created = records.parse_wire_time(F.col("_rec.created_at"))
    return c.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("_rec.comment_id").alias("comment_id"), F.col("_rec.video_id").alias("video_id"),
        created.alias("created_at"), F.to_date(created).alias("created_date"),
        F.col("_rec.content").alias("content"), F.col("_rec.author").alias("author"),
        F.col("_rec.video_title").alias("video_title"), F.col("_rec.channel").alias("channel"),
        F.col("timestamp").alias("msg_timestamp"))


def label_messages(messages: DataFrame, lexicon_entries) -> DataFrame:
    """Decode and label: the rows the main job appends to the store."""
    return label_rows(decoded(messages), lexicon_entries)


def label_rows(rows: DataFrame, lexicon_entries) -> DataFrame:
    """Typed message rows with the lexicon rule's label for their content."""
    rows = with_lexicon_score(rows, "content", lexicon_entries)
    return rows.withColumnRenamed("label", "prediction").select(*SCORED_COLUMNS)


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that are not a JSON object, with their position, fault and raw bytes."""
    return rejected_rows(classify(messages))


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The undecodable messages of :func:`classify` with their fault."""
    c = classified.where(~F.col("_decodable"))
    fault = (F.when(F.col("value").isNull(), "null")
             .when(F.length("value") == 0, "empty")
             .when(~records.is_text(F.col("value")) | ~records.is_json(F.col("_text")), "not_json")
             .otherwise("not_object"))
    return c.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                    "timestamp", fault.alias("fault"), "value")


def decode_key_value(messages: DataFrame) -> DataFrame:
    """Message key and value as UTF-8 text, as a key/value stream is printed or relayed."""
    return messages.select(records.payload_text(F.col("key")).alias("key"),
                           records.payload_text(F.col("value")).alias("value"))


RESULT_COLUMNS = ["created_at", "content", "author", "prediction", "video_title", "channel"]


def result_project(scored: DataFrame, keep_ids: bool = True) -> DataFrame:
    """The stored columns in their fixed order; without ``keep_ids`` only the six
    columns of the original result (no comment or video id, no date)."""
    if keep_ids:
        return scored.select(*STORE_COLUMNS)
    return scored.select(*RESULT_COLUMNS)


def as_store_rows(scored: DataFrame) -> DataFrame:
    """Scored messages in the store's column order (dropping the message position)."""
    return scored.select(*STORE_COLUMNS)


def malformed_message_report(messages: DataFrame) -> DataFrame:
    """Per UTC day of arrival and fault, the number of messages the decoder cannot use."""
    text = records.payload_text(F.col("value"))
    faults = messages.select(
        F.to_date("timestamp").alias("day"),
        records.fault(F.col("value"), text, records.decode_record(text)).alias("fault"))
    return (faults.where(F.col("fault") != "ok")
            .groupBy("day", "fault").agg(F.count(F.lit(1)).alias("n")))


MALFORMED_MESSAGE_REPORT_SQL = r"""
WITH m AS (SELECT CAST("timestamp" AS DATE) AS day, value, decode(value) AS t
           FROM wire_messages),
f AS (
  SELECT day,
         CASE WHEN value IS NULL THEN 'null'
              WHEN octet_length(value) = 0 THEN 'empty'
              WHEN NOT json_valid(t) THEN 'not_json'
              WHEN json_type(t) <> 'OBJECT' THEN 'not_object'
              WHEN NOT list_contains(json_keys(t), 'content') THEN 'no_content'
              WHEN json_extract_string(t, '$.created_at') IS NULL
                   OR NOT regexp_matches(json_extract_string(t, '$.created_at'),
                                         '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
                   OR try_strptime(json_extract_string(t, '$.created_at'), '%Y-%m-%d %H:%M:%S') IS NULL
                THEN 'bad_time'
              ELSE 'ok' END AS fault
  FROM m)
SELECT day, fault, CAST(count(*) AS BIGINT) AS n FROM f WHERE fault <> 'ok' GROUP BY day, fault
"""


def late_arrival_report(messages: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: decoded comments, how many came late and how late."""
    rows = decoded(messages).where(F.col("created_at").isNotNull())
    lag = F.floor((F.unix_micros("msg_timestamp") - F.unix_micros("created_at")) / F.lit(1_000_000))
    return (rows.select(F.date_trunc("hour", "msg_timestamp").alias("arrival_hour"),
                        lag.alias("lag"))
            .groupBy("arrival_hour")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("lag") > 3600, 1)).alias("n_late"),
                 F.count(F.when(F.col("lag") > 86400, 1)).alias("n_very_late"),
                 F.count(F.when(F.col("lag") < 0, 1)).alias("n_ahead"),
                 F.max("lag").cast("bigint").alias("max_lag_seconds")))


# Decoded messages in SQL: JSON objects only, fields as text, the time strictly parsed.
DECODED_MESSAGES_CTE = r"""
WITH m AS (SELECT "partition" AS msg_partition, "offset" AS msg_offset, "timestamp" AS msg_timestamp,
                  decode(value) AS t
           FROM wire_messages WHERE value IS NOT NULL AND octet_length(value) > 0),
o AS (SELECT * FROM m WHERE json_valid(t) AND json_type(t) = 'OBJECT'),
decoded AS (
  SELECT msg_partition, msg_offset, msg_timestamp,
         json_extract_string(t, '$.comment_id') AS comment_id,
         json_extract_string(t, '$.video_id') AS video_id,
         CASE WHEN regexp_matches(json_extract_string(t, '$.created_at'),
                                  '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$')
              THEN CAST(try_strptime(json_extract_string(t, '$.created_at'), '%Y-%m-%d %H:%M:%S')
                        AS TIMESTAMP) END AS created_at,
         json_extract_string(t, '$.content') AS content,
         json_extract_string(t, '$.author') AS author,
         json_extract_string(t, '$.video_title') AS video_title,
         json_extract_string(t, '$.channel') AS channel
  FROM o)
"""

LATE_ARRIVAL_REPORT_SQL = DECODED_MESSAGES_CTE + """,
l AS (SELECT date_trunc('hour', msg_timestamp) AS arrival_hour,
             CAST(floor((epoch_us(msg_timestamp) - epoch_us(created_at)) / 1000000.0) AS BIGINT) AS lag
      FROM decoded WHERE created_at IS NOT NULL)
SELECT arrival_hour, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE lag > 3600) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS n_very_late,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS n_ahead,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY arrival_hour
"""


_CARRIED = ["msg_partition", "msg_offset", "comment_id", "video_id", "created_at", "author",
            "video_title", "channel"]

# The main job's rows for the whole topic: decoded objects labelled by the lexicon rule.
LABELLED_MESSAGES_SQL = DECODED_MESSAGES_CTE + ", " + lexicon_labels_sql("decoded", _CARRIED) + """
SELECT msg_partition, msg_offset, comment_id, video_id, created_at, CAST(created_at AS DATE) AS created_date,
       content, author, label AS prediction, video_title, channel
FROM labelled
"""

# Upsert by comment id: the row from the latest position per id, every row without one.
STORE_UPSERT_SQL = "WITH rows AS (" + LABELLED_MESSAGES_SQL + """),
ranked AS (SELECT *, row_number() OVER (PARTITION BY comment_id
                                        ORDER BY msg_partition DESC, msg_offset DESC) AS rk
           FROM rows WHERE comment_id IS NOT NULL)
SELECT msg_partition, msg_offset, comment_id, video_id, created_at, created_date, content, author,
       prediction, video_title, channel FROM ranked WHERE rk = 1
UNION ALL
SELECT * FROM rows WHERE comment_id IS NULL
"""


# The comment store after the topic was merged into it: messages replace the stored rows of their comment ids.
STORE_MERGE_TOPIC_SQL = "WITH merged AS (" + STORE_UPSERT_SQL + """)
SELECT comment_id, video_id, created_at, content, author, prediction, video_title, channel, created_date,
       msg_partition, msg_offset FROM merged
UNION ALL
SELECT comment_id, video_id, created_at, content, author, prediction, video_title, channel, created_date, NULL, NULL
FROM comment_index
WHERE comment_id IS NULL OR comment_id NOT IN (SELECT comment_id FROM merged WHERE comment_id IS NOT NULL)
"""

DEDUP_WINDOW_SECONDS = 600
# How far behind the newest messages a partition may lag and still have its copies found.
DEDUP_LAG_SECONDS = 600

DEDUP_OUTPUT = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()), T.StructField("value", T.StringType())])


def keep_copies(pdf: pd.DataFrame, kept: dict[str, list[int]]) -> list[bool]:
    """Keep flags for messages in arrival order (timestamp, partition, offset).

    ``kept`` maps a payload hash to the sorted times (microseconds) of its kept
    copies and is updated in place.  A message is a copy when the nearest kept
    one, earlier or later, is at most the window away.
    """
    window = DEDUP_WINDOW_SECONDS * 1_000_000
    keep = []
    for h, t in zip(pdf["_h"], pdf["_us"]):
        times = kept.setdefault(h, [])
        at = bisect_left(times, t)
        keep.append(all(abs(t - near) > window for near in times[max(at - 1, 0):at + 1]))
        if keep[-1]:
            times.insert(at, t)
    return keep


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.assign(_us=pdf["timestamp"].astype("int64") // 1000)
    return pdf.sort_values(["_us", "partition", "offset"], kind="stable")


def _keep_in_order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk a partition sorted by (payload hash, arrival) and keep the first copies.

    Only the current payload's last kept time is remembered, so memory does
    not grow with the number of copies of a payload.
    """
    window = DEDUP_WINDOW_SECONDS * 1_000_000
    current, last = None, None
    for pdf in batches:
        times = (pdf["timestamp"].astype("int64") // 1000).tolist()
        keep = []
        for h, t in zip(pdf["_h"].tolist(), times):
            if h != current:
                current, last = h, None
            if last is not None and t - last <= window:
                keep.append(False)
            else:
                keep.append(True)
                last = t
        yield pdf[keep][["partition", "offset", "timestamp", "value"]]


DEDUP_BUCKETS = 1024


def hashed_payloads(messages: DataFrame) -> DataFrame:
    """Payload text, its SHA-256 and a bucket of that hash (NULL payloads have neither)."""
    return messages.select(
        "partition", "offset", "timestamp", records.payload_text(F.col("value")).alias("value"),
        F.sha2(F.col("value"), 256).alias("_h"),
        F.pmod(F.xxhash64(F.col("value")), F.lit(DEDUP_BUCKETS)).alias("_bucket"))


def drop_relay_copies(messages: DataFrame) -> DataFrame:
    """Batch form of the relay de-duplication.

    Messages are partitioned by payload hash and sorted by hash and arrival
    within each partition; each task then walks its rows in order.  The rule
    is sequential per payload, so all copies of one payload pass through one
    task, but as a sorted stream of Arrow batches (the sort spills to disk),
    never as one in-memory group.
    """
    ship_package(messages.sparkSession)
    rows = hashed_payloads(messages)
    nulls = rows.where(F.col("_h").isNull()).select("partition", "offset", "timestamp", "value")
    ordered = (rows.where(F.col("_h").isNotNull()).repartition("_h")
               .sortWithinPartitions("_h", "timestamp", "partition", "offset")
               .select("partition", "offset", "timestamp", "value", "_h"))
    kept = ordered.mapInPandas(_keep_in_order, DEDUP_OUTPUT)
    return kept.unionByName(nulls)


DEDUP_STATE = "hashes array<string>, kept_us array<bigint>"  # a hash stands once for each kept time


def dedup_state_step(key, batches: Iterator[pd.DataFrame], state):
    """Streaming step for one hash bucket.

    The state holds, for each payload of the bucket, the times of its kept copies.  A time
    goes once the bucket's newest message is further ahead than the window and the lag
    together, so the state stays bounded by some minutes of traffic.
    """
    kept: dict[str, list[int]] = {}
    if state.exists:
        for h, t in zip(*state.get):
            kept.setdefault(h, []).append(t)
    newest = max((times[-1] for times in kept.values()), default=0)
    frames = list(batches)
    out = None
    if frames:
        pdf = _ordered(pd.concat(frames))
        out = pdf[keep_copies(pdf, kept)][["partition", "offset", "timestamp", "value"]]
        newest = max(newest, int(pdf["_us"].iloc[-1]))
    horizon_us = newest - (DEDUP_WINDOW_SECONDS + DEDUP_LAG_SECONDS) * 1_000_000
    held = [(h, int(t)) for h, times in kept.items() for t in times if t >= horizon_us]
    if held:
        state.update(tuple(list(x) for x in zip(*held)))
    else:
        state.remove()
    if out is not None and len(out):
        yield out

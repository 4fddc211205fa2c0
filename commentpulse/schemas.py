"""Explicit schemas for every table, message and record the package reads or writes.

Schemas are never inferred: a reader that meets a file of another shape fails
early instead of silently producing NULL columns.
"""

from pyspark.sql import types as T

S, TS, D, DBL = T.StringType(), T.TimestampType(), T.DateType(), T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Poller settings, one row per watched channel, as raw environment strings.
WATCH_CHANNELS = _struct(
    ("channel_id", S), ("max_video_results", S), ("send_old_comments", S),
    ("cutoff", S), ("waiting_minutes", S))

# The initial catalog of known videos.
VIDEO_CATALOG = _struct(("video_id", S), ("video_title", S), ("channel_id", S))

LISTING_ITEM = _struct(
    ("id", _struct(("kind", S), ("videoId", S))),
    ("snippet", _struct(("title", S), ("channelTitle", S), ("publishedAt", TS))))

# A stored channel search response, newest item first.
CHANNEL_LISTINGS = _struct(
    ("channel_id", S), ("poll_ts", TS), ("items", T.ArrayType(LISTING_ITEM, True)))

PAGE_COMMENT = _struct(
    ("comment_id", S), ("video_id", S), ("text", S),
    ("commenter_channel_display_name", S), ("comment_publish_date", DBL))

# A stored comment fetch: the newest comments of one video at poll time, newest first.
COMMENT_PAGES = _struct(
    ("video_id", S), ("poll_ts", TS), ("comments", T.ArrayType(PAGE_COMMENT, True)))

# As a comment page, with the comment that each entry answers (NULL for a top-level comment).
THREAD_PAGES = _struct(
    ("video_id", S), ("poll_ts", TS), ("comments", T.ArrayType(_struct(
        *[(f.name, f.dataType) for f in PAGE_COMMENT.fields], ("parent_comment_id", S)), True)))

# The shape of a message-broker record as Spark's Kafka source returns it.
TOPIC_MESSAGES = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", T.IntegerType()), ("offset", T.LongType()), ("timestamp", TS),
    ("timestampType", T.IntegerType()))

# The JSON record the poller sends for each new comment.  created_at is text,
# 'yyyy-MM-dd HH:mm:ss' in UTC; comment_id is optional.
WIRE_RECORD = _struct(
    ("content", S), ("video_id", S), ("video_title", S), ("author", S),
    ("created_at", S), ("channel", S), ("comment_id", S))

WIRE_FIELDS = [f.name for f in WIRE_RECORD.fields]

# The labelled comment store the dashboards read, partitioned by created_date.
COMMENT_STORE = _struct(
    ("comment_id", S), ("video_id", S), ("created_at", TS), ("content", S),
    ("author", S), ("prediction", S), ("video_title", S), ("channel", S),
    ("created_date", D))

STORE_COLUMNS = [f.name for f in COMMENT_STORE.fields]

# What the main stream job appends: the store columns plus the message position.
SCORED_MESSAGES = _struct(
    ("msg_partition", T.IntegerType()), ("msg_offset", T.LongType()),
    ("comment_id", S), ("video_id", S), ("created_at", TS), ("created_date", D),
    ("content", S), ("author", S), ("prediction", S), ("video_title", S),
    ("channel", S))

SCORED_COLUMNS = [f.name for f in SCORED_MESSAGES.fields]

# A stored comment with the topic position it was last merged from (NULL for rows older than the topic).
MERGED_STORE = T.StructType(COMMENT_STORE.fields + SCORED_MESSAGES.fields[:2])

# One version of a comment's text and author; valid_to is NULL for the latest.
COMMENT_VERSIONS = _struct(
    ("video_id", S), ("comment_id", S), ("version", T.IntegerType()), ("content", S),
    ("author", S), ("valid_from", TS), ("valid_to", TS))

# Messages the decoder cannot use, with their position and raw bytes.
QUARANTINE = _struct(
    ("msg_partition", T.IntegerType()), ("msg_offset", T.LongType()),
    ("timestamp", TS), ("fault", S), ("value", T.BinaryType()))

# Labelled texts for training a sentiment model.
TRAINING_COMMENTS = _struct(
    ("sample_id", T.LongType()), ("text", S), ("positive", DBL), ("lang", S))

# Term valences for rule-based scoring.
SENTIMENT_LEXICON = _struct(("term", S), ("valence", DBL), ("kind", S), ("lang", S))

TABLES = {
    "watch_channels": WATCH_CHANNELS,
    "video_catalog": VIDEO_CATALOG,
    "channel_listings": CHANNEL_LISTINGS,
    "comment_pages": COMMENT_PAGES,
    "thread_pages": THREAD_PAGES,
    "wire_messages": TOPIC_MESSAGES,
    "comment_index": COMMENT_STORE,
    "training_comments": TRAINING_COMMENTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

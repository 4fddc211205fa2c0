"""The whole path from arriving comment pages to labelled, stored comments.

Three streams follow each other, each from its own checkpoint: new comments are
picked out of the pages and published to the topic; the topic's messages are
decoded, labelled and stored; stored comments are counted per video.  Between
them lie the topic and the store, so any of them can stop and go on later.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from commentpulse import schemas
from commentpulse.functions.records import epoch_text
from commentpulse.session import ship_package
from commentpulse.sources.topic import folder_stream
from commentpulse.streaming.panels import start_live_reaction
from commentpulse.streaming.publish import start_publish
from commentpulse.streaming.sentiment import start_sentiment_stream

NEW_COMMENT = "video_id string, comment_id string, content string, author string, publish double"
# The newest publish time seen and the ids seen at that time: before the last poll, and with it.
NEWEST_STATE = "poll_us long, before double, before_ids array<string>, newest double, newest_ids array<string>, sent array<string>"
_COLUMNS = {"content": "text", "author": "commenter_channel_display_name", "publish": "comment_publish_date"}


def merge_entries(pages) -> dict[str, dict]:
    """The comments of one poll's page rows by id; each column takes its smallest non-NULL value."""
    merged: dict[str, dict] = {}
    for entry in (c for page in pages if page is not None for c in page if c is not None):
        if entry["comment_id"] is None or entry["comment_publish_date"] is None:
            continue
        known = merged.setdefault(entry["comment_id"], dict.fromkeys(_COLUMNS))
        for name, source in _COLUMNS.items():
            if entry[source] is not None and (known[name] is None or entry[source] < known[name]):
                known[name] = entry[source]
    return merged


def _new_comments(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Emit a video's comments that are newer than all seen before, or as new and unseen.

    Polls of one time may arrive in several micro-batches: they are held against what was
    seen before that time, and ``sent`` keeps their comments from going out twice.
    """
    poll, before, before_ids, newest, newest_ids, sent = state.get if state.exists else (None, None, [], None, [], [])
    found = []
    rows = pd.concat(batches)
    for at, pages in rows["comments"].groupby(rows["poll_ts"].astype("datetime64[us]").astype("int64"), sort=True):
        entries = merge_entries(pages)
        if at != poll:
            poll, before, before_ids, sent = at, newest, newest_ids, []
        fresh = {i: c for i, c in entries.items() if i not in sent and (
            before is None or c["publish"] > before or (c["publish"] == before and i not in before_ids))}
        found += [(key[0], i, c["content"], c["author"], c["publish"]) for i, c in fresh.items()]
        sent = [*sent, *fresh]
        top = max((c["publish"] for c in entries.values()), default=None)
        if top is not None and (newest is None or top >= newest):
            ids = {i for i, c in entries.items() if c["publish"] == top}
            newest, newest_ids = top, sorted(ids.union(newest_ids) if top == newest else ids)
    state.update((int(poll), before, list(before_ids), newest, list(newest_ids), list(sent)))
    if found:
        yield pd.DataFrame(found, columns=["video_id", "comment_id", "content", "author", "publish"])


def start_new_comments(pages: DataFrame, videos: DataFrame, topic: dict, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Publish every video's new comments to the topic, each once, whatever polls fail.

    Pages are expected in order of their poll time.  State is a few ids per video, and failed
    polls don't change it.  ``videos`` (video_id, video_title, channel) describes the
    comments' videos; ``topic`` holds :func:`start_publish`'s ``folder`` or ``servers``.
    """
    ship_package(pages.sparkSession)
    found = (pages.where(F.size("comments") > 0).select("video_id", "poll_ts", "comments").groupBy("video_id")
             .applyInPandasWithState(_new_comments, NEW_COMMENT, NEWEST_STATE, "append", GroupStateTimeout.NoTimeout))
    wire = (found.withColumn("created_at", epoch_text(F.col("publish"))).join(videos, "video_id", "left")
            .select(*schemas.WIRE_FIELDS))
    return start_publish(wire, checkpoint, trigger=trigger, **topic)


def start_stored_reaction(spark, store_path: str, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Count stored comments per video and label as they arrive; read with ``panels.read_live_reaction``."""
    stored = spark.readStream.schema(schemas.SCORED_MESSAGES).parquet(store_path)
    return start_live_reaction(stored, out, checkpoint, trigger)


def start_labelling(spark, lexicon_entries, topic_folder: str, root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Label and store the messages of a topic folder under ``root``."""
    return start_sentiment_stream(folder_stream(spark, topic_folder), lexicon_entries, f"{root}/store", f"{root}/quarantine",
                                  f"{root}/checkpoints", trigger)

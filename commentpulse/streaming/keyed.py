"""Streams that keep a small state per key across micro-batches.

Each uses ``applyInPandasWithState``: Spark shuffles a micro-batch by key,
hands every key's new rows to a Python function with that key's state, and
checkpoints the state with the query, so a restart resumes where the last
committed batch left off.  State is one small row per key (a video, or a
payload hash); the rows of one key within one micro-batch are what that key
received since the last batch, never its whole history.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from commentpulse.operators import catalog as cat
from commentpulse.operators.incremental import channel_rules
from commentpulse.session import ship_package
from commentpulse.operators.messages import DEDUP_OUTPUT, DEDUP_STATE, hashed_payloads, dedup_state_step

# --- catalog stream: each video once, at its first sighting -------------------------------

CATALOG_OUTPUT = "video_id string, channel_id string, video_title string, first_seen timestamp"
SEEN_STATE = "seen boolean"


def _first_sighting(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    frames = [f for f in batches]
    if state.exists or not frames:
        return
    pdf = pd.concat(frames)
    pdf = pdf.assign(_tnull=pdf["title"].isna()).sort_values(
        ["poll_ts", "channel_id", "_tnull", "title"], kind="stable")
    first = pdf.iloc[0]
    state.update((True,))
    yield pd.DataFrame({"video_id": [key[0]], "channel_id": [first["channel_id"]],
                        "video_title": [first["title"]], "first_seen": [first["poll_ts"]]})


def start_catalog_stream(listings: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append each video to the catalog table the first time any listing shows it."""
    ship_package(listings.sparkSession)
    items = cat.video_items(listings).select("video_id", "poll_ts", "channel_id", "title")
    found = items.groupBy("video_id").applyInPandasWithState(
        _first_sighting, CATALOG_OUTPUT, SEEN_STATE, "append", GroupStateTimeout.NoTimeout)
    return (found.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(out))


CATALOG_STREAM_SQL = """
WITH it AS (SELECT channel_id, poll_ts, unnest(items) AS item FROM channel_listings),
v AS (SELECT channel_id, poll_ts, item.id.videoId AS video_id, item.snippet.title AS title
      FROM it WHERE item.id.kind = 'media#video' AND item.id.videoId IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY poll_ts, channel_id,
                                   title ASC NULLS LAST) AS rk FROM v)
SELECT video_id, channel_id, title AS video_title, poll_ts AS first_seen FROM r WHERE rk = 1
"""

# --- relay de-duplication: drop copies within ten minutes of the last kept copy ------------

def start_message_dedup(messages: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep one copy of a payload per ten minutes of event time; NULL payloads all pass.

    Payloads are grouped into hash buckets; each bucket's state remembers the
    payloads it kept in the last twenty minutes of event time, so a partition that
    lags behind the others by up to ten loses no first copy and gains no second one.
    """
    ship_package(messages.sparkSession)
    rows = hashed_payloads(messages.withWatermark("timestamp", "10 minutes"))
    nulls = rows.where(F.col("_h").isNull()).drop("_h", "_bucket")
    kept = (rows.where(F.col("_h").isNotNull())
            .groupBy("_bucket").applyInPandasWithState(
                dedup_state_step, DEDUP_OUTPUT, DEDUP_STATE, "append",
                GroupStateTimeout.NoTimeout))
    trig = trigger or {"availableNow": True}
    q1 = (kept.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/kept").trigger(**trig).start(f"{out}/kept"))
    q2 = (nulls.writeStream.format("parquet").outputMode("append")
          .option("checkpointLocation", f"{checkpoint}/nulls").trigger(**trig).start(f"{out}/nulls"))
    return [q1, q2]


# --- cursor stream: the poller's cursor rule across micro-batches --------------------------

INGEST_OUTPUT = ("video_id string, poll_ts timestamp, comment_id string, content string, "
                 "author string, created_at string, video_title string, channel_id string")
CURSOR_STATE = "last_poll_us long, cursor string"


def _wire_time(seconds) -> str | None:
    if seconds is None or (isinstance(seconds, float) and math.isnan(seconds)):
        return None
    return dt.datetime.fromtimestamp(math.floor(seconds), dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def emit_page(comments, cursor, backfill, cutoff_s) -> list:
    """Comments one page emits under the cursor rule (comments are newest first)."""
    if comments is None or len(comments) == 0:
        return []
    if cursor is None:
        if not backfill:
            return []
        return [c for c in comments
                if cutoff_s is None or (c["comment_publish_date"] is not None
                                        and c["comment_publish_date"] > cutoff_s)]
    ids = [c["comment_id"] for c in comments]
    if cursor not in ids:
        return list(comments)
    return list(comments[:ids.index(cursor)])


def _cursor_step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    last_us, cursor = state.get if state.exists else (None, None)
    frames = [f for f in batches]
    if not frames:
        return
    pdf = pd.concat(frames)
    pdf = pdf.assign(_us=pdf["poll_ts"].astype("int64") // 1000).sort_values("_us", kind="stable")
    out = []
    for _, row in pdf.iterrows():
        if last_us is not None and row["_us"] <= last_us:
            continue  # an older (or repeated) poll: ignored
        comments = row["comments"]
        cutoff = row["cutoff"]
        cutoff_s = None if cutoff is None or pd.isna(cutoff) else pd.Timestamp(cutoff).timestamp()
        backfill = bool(row["backfill"]) if row["backfill"] is not None and not pd.isna(row["backfill"]) else False
        for c in emit_page(comments, cursor, backfill, cutoff_s):
            out.append((key[0], row["poll_ts"], c["comment_id"], c["text"],
                        c["commenter_channel_display_name"], _wire_time(c["comment_publish_date"]),
                        row["video_title"], row["channel_id"]))
        failed = comments is None or len(comments) == 0
        cursor = None if failed else comments[0]["comment_id"]
        last_us = int(row["_us"])
    state.update((last_us, cursor))
    if out:
        yield pd.DataFrame(out, columns=["video_id", "poll_ts", "comment_id", "content", "author",
                                         "created_at", "video_title", "channel_id"])


def start_comment_ingest_stream(pages: DataFrame, settings: DataFrame, catalog: DataFrame,
                                out: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Emit new comments from a stream of page snapshots, keeping a cursor per video.

    Each video's channel rules (backfill, cutoff, title) come from a
    stream-static join with the catalog and settings tables.
    """
    ship_package(pages.sparkSession)
    rules = channel_rules(settings, catalog)
    enriched = pages.join(rules, "video_id", "left").select(
        "video_id", "poll_ts", "comments", "video_title", "channel_id", "backfill", "cutoff")
    emitted = enriched.groupBy("video_id").applyInPandasWithState(
        _cursor_step, INGEST_OUTPUT, CURSOR_STATE, "append", GroupStateTimeout.NoTimeout)
    return (emitted.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(out))

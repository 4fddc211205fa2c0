"""Named streaming jobs over tables read as streams.

Each function starts its query over a table folder read as a file stream,
lets it drain with an ``availableNow`` trigger (a live deployment passes a
processing-time trigger instead and keeps it running), and returns what the
query wrote.  Outputs and checkpoints live in a fresh folder under the
session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.functions.lexicon import load_lexicon
from commentpulse.models import training as tr
from commentpulse.models.scoring import KeywordSentimentModel, label_with_model
from commentpulse.operators import catalog as cat
from commentpulse.operators.messages import decoded
from commentpulse.session import work_dir
from commentpulse.sources import store
from commentpulse.sources.tables import read_table, stream_table
from commentpulse.plans.poller import wire_records
from commentpulse.streaming import keyed, panels, watch
from commentpulse.streaming.publish import start_publish
from commentpulse.streaming.sentiment import run_until_done, start_sentiment_stream


def live_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "live_dashboard")
    q = panels.start_live_dashboard(stream_table(spark, tables_dir, "comment_index"),
                                    f"{out}/partials", f"{out}/checkpoint")
    run_until_done([q])
    return panels.read_live_dashboard(spark, f"{out}/partials")


def live_reaction_by_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "live_reaction_by_video")
    q = panels.start_live_reaction(stream_table(spark, tables_dir, "comment_index"),
                                   f"{out}/partials", f"{out}/checkpoint")
    run_until_done([q])
    return panels.read_live_reaction(spark, f"{out}/partials")


def live_hourly_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "live_hourly_by_sentiment")
    q = panels.start_live_hourly(stream_table(spark, tables_dir, "comment_index"),
                                 f"{out}/hourly", f"{out}/checkpoint")
    run_until_done([q])
    return panels.read_live_hourly(spark, f"{out}/hourly")


def catalog_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "catalog_stream")
    q = keyed.start_catalog_stream(stream_table(spark, tables_dir, "channel_listings"),
                                   f"{out}/new_videos", f"{out}/checkpoint")
    run_until_done([q])
    return spark.read.schema(keyed.CATALOG_OUTPUT).parquet(f"{out}/new_videos")


def stream_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_message_dedup")
    qs = keyed.start_message_dedup(stream_table(spark, tables_dir, "wire_messages"),
                                   f"{out}/messages", f"{out}/checkpoint")
    run_until_done(qs)
    schema = keyed.DEDUP_OUTPUT
    return (spark.read.schema(schema).parquet(f"{out}/messages/kept")
            .unionByName(spark.read.schema(schema).parquet(f"{out}/messages/nulls")))


def comment_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poller as a stream: emit new comments per video cursor, then publish them
    to the topic (a topic folder here) as JSON messages."""
    out = work_dir(spark, "comment_ingest_stream")
    settings = cat.watch_settings(read_table(spark, tables_dir, "watch_channels"))
    q = keyed.start_comment_ingest_stream(
        stream_table(spark, tables_dir, "comment_pages"), settings,
        read_table(spark, tables_dir, "video_catalog"), f"{out}/emitted", f"{out}/checkpoint")
    run_until_done([q])
    emitted_stream = spark.readStream.schema(keyed.INGEST_OUTPUT).parquet(f"{out}/emitted")
    wire = wire_records(emitted_stream, read_table(spark, tables_dir, "channel_listings"))
    run_until_done([start_publish(wire, f"{out}/publish_checkpoint", folder=f"{out}/topic")])
    return spark.read.schema(keyed.INGEST_OUTPUT).parquet(f"{out}/emitted")


def audience_watch_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole project as streams: find new comments on arriving pages, send them to
    the topic, label and store each exactly once, and keep counts per video readable."""
    out = work_dir(spark, "audience_watch_stream")
    listings = read_table(spark, tables_dir, "channel_listings")
    catalog = cat.refresh_catalog(read_table(spark, tables_dir, "video_catalog"), listings)
    titles = cat.channel_titles(listings).select("channel_id", F.col("channel_title").alias("channel"))
    run_until_done([watch.start_new_comments(
        stream_table(spark, tables_dir, "comment_pages"), catalog.join(titles, "channel_id", "left").select("video_id", "video_title", "channel"),
        {"folder": f"{out}/topic"}, f"{out}/pages_checkpoint")])
    lexicon = load_lexicon(read_table(spark, tables_dir, "sentiment_lexicon"))
    run_until_done(watch.start_labelling(spark, lexicon, f"{out}/topic", out))
    run_until_done([watch.start_stored_reaction(spark, f"{out}/store", f"{out}/reaction", f"{out}/reaction_checkpoint")])
    stored = store.read_appended(spark, f"{out}/store", schemas.SCORED_MESSAGES)
    return stored.drop("video_title").join(catalog, "video_id", "left").select(
        "video_id", "comment_id", "created_at", "created_date", "content", "author", "prediction", "video_title", "channel_id")


def trained_model_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the four-stage text model, save it, and let the reloaded model label the topic into the store."""
    out = work_dir(spark, "trained_model_stream")
    model = tr.pinned_model(spark, f"{out}/checkpoints", lambda: tr.fit(
        tr.word_vector_pipeline(), read_table(spark, tables_dir, "training_comments")))
    run_until_done(start_sentiment_stream(
        stream_table(spark, tables_dir, "wire_messages"), None, f"{out}/store", f"{out}/quarantine", f"{out}/checkpoints",
        label=lambda rows: tr.score(model, rows, "content", rows.columns)))
    return store.read_appended(spark, f"{out}/store", schemas.SCORED_MESSAGES)


def hourly_counts_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly comment counts over the topic that close an hour one hour of event time
    after it ends; rows later than that are dropped."""
    out = work_dir(spark, "hourly_counts_watermarked")
    q = panels.start_hourly_watermarked(stream_table(spark, tables_dir, "wire_messages"),
                                        f"{out}/hourly", f"{out}/checkpoint")
    run_until_done([q])
    return spark.read.schema(panels.WATERMARKED_SCHEMA).parquet(f"{out}/hourly")


def console_tap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the decoded topic and its schema to the console while the stream runs."""
    out = work_dir(spark, "console_tap")
    rows = decoded(stream_table(spark, tables_dir, "wire_messages"))
    rows.printSchema()

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.show(10, truncate=False)  # fetches these rows only; the console sink gathers the whole batch first

    q = (rows.writeStream.foreachBatch(show).option("checkpointLocation", f"{out}/checkpoint")
         .trigger(availableNow=True).start())
    run_until_done([q])
    return decoded(read_table(spark, tables_dir, "wire_messages"))


def sentiment_stream_supplied_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main job with a caller's model in place of the lexicon.

    The model here is the package's keyword stand-in, which shows the wiring;
    a deployment passes the factory of its own pretrained classifier.
    """
    out = work_dir(spark, "sentiment_stream_supplied_model")

    def label(rows: DataFrame) -> DataFrame:
        return label_with_model(rows, "content", KeywordSentimentModel, "prediction")

    qs = start_sentiment_stream(stream_table(spark, tables_dir, "wire_messages"), None,
                                f"{out}/store", f"{out}/quarantine", f"{out}/checkpoints",
                                label=label)
    run_until_done(qs)
    return store.read_appended(spark, f"{out}/store", schemas.SCORED_MESSAGES)

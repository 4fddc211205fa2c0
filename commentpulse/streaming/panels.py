"""Live dashboard panels kept current while labelled comments stream into the store.

Word and author counts have unbounded keys, so they are not kept as streaming
state.  Each micro-batch instead writes its own partial counts (one committed
folder per batch id) and a panel is the sum of all committed partials when it
is read: the stream holds no state, retries never double count, and panels
can be read at any moment while the stream runs.  From time to time the writer
folds all partials into one base, so reading costs the same however long the
stream has run.  Hourly counts per label
have a small key space (hours x labels) and use Spark's own stateful
aggregation instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from commentpulse.functions.ratios import percent, share
from commentpulse.functions.text import text_terms
from commentpulse.operators.messages import decoded
from commentpulse.sources import store

PARTIAL_SCHEMA = "panel string, item string, n bigint"
REACTION_SCHEMA = "channel string, video_id string, prediction string, n bigint"
HOURLY_SCHEMA = "hour timestamp, prediction string, n bigint"
TOP_K = 20


def panel_partials(rows: DataFrame) -> DataFrame:
    """One batch's counts for the four panels, in long form (panel, item, n), from one pass over its rows."""
    hour = F.date_format(F.date_trunc("hour", "created_at"), "yyyy-MM-dd HH:00")
    words = F.coalesce(F.array_distinct(text_terms(F.col("content"))), F.array().cast("array<string>"))

    def entries(panel: str, items):
        return F.transform(items, lambda item: F.struct(F.lit(panel).alias("panel"), item.alias("item")))

    counted = F.concat(*[entries(panel, items) for panel, items in (
        ("sentiment", F.array("prediction")), ("hour", F.array(hour)), ("author", F.array("author")), ("word", words))])
    return (rows.select(F.explode(counted).alias("e")).select("e.*").where("item is not null")
            .groupBy("panel", "item").agg(F.count(F.lit(1)).alias("n")))


def _totals(partials: DataFrame) -> DataFrame:
    """Sum partial counts over all their other columns."""
    return partials.groupBy(*[c for c in partials.columns if c != "n"]).agg(F.sum("n").cast("bigint").alias("n"))


def _write_partials(partials: DataFrame, out: str, batch_id: int) -> None:
    store.write_batch(partials, out, batch_id)
    store.fold_batches(partials.sparkSession, out, partials.schema, _totals)


def start_live_dashboard(comments: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's panel partials under ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_partials(panel_partials(batch), out, batch_id)

    return (comments.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_live_dashboard(spark: SparkSession, out: str, k: int = TOP_K) -> DataFrame:
    """The four panels from all committed partials: shares, hours, top words, top authors."""
    totals = _totals(store.read_batches(spark, out, PARTIAL_SCHEMA))
    senti = totals.where(F.col("panel") == "sentiment")
    senti = senti.select("panel", "item", "n",
                         share(F.col("n"), F.sum("n").over(Window.partitionBy())).alias("share"))
    hours = totals.where(F.col("panel") == "hour").select("panel", "item", "n",
                                                          F.lit(None).cast("double").alias("share"))

    def top(panel: str) -> DataFrame:
        return (totals.where(F.col("panel") == panel).orderBy(F.desc("n"), F.asc("item")).limit(k)
                .select("panel", "item", "n", F.lit(None).cast("double").alias("share")))

    return senti.unionByName(hours).unionByName(top("word")).unionByName(top("author"))


LIVE_DASHBOARD_SQL = r"""
WITH s AS (SELECT 'sentiment' AS panel, prediction AS item, count(*) AS n FROM comment_index
           WHERE prediction IS NOT NULL GROUP BY prediction),
h AS (SELECT 'hour' AS panel, strftime(date_trunc('hour', created_at), '%Y-%m-%d %H:00') AS item,
             count(*) AS n FROM comment_index WHERE created_at IS NOT NULL GROUP BY 2),
t AS (SELECT row_number() OVER () AS rid,
             regexp_extract_all(lower(content), '[\p{L}\p{N}]+(?:[''’][\p{L}\p{N}]+)*') AS terms
      FROM comment_index WHERE content IS NOT NULL),
w AS (SELECT 'word' AS panel, term AS item, count(DISTINCT rid) AS n
      FROM (SELECT rid, unnest(terms) AS term FROM t) GROUP BY term
      ORDER BY n DESC, item LIMIT 20),
a AS (SELECT 'author' AS panel, author AS item, count(*) AS n FROM comment_index
      WHERE author IS NOT NULL GROUP BY author ORDER BY n DESC, item LIMIT 20)
SELECT panel, item, CAST(n AS BIGINT) AS n,
       round(CAST(n AS DOUBLE) * 10000.0 / CAST(sum(n) OVER () AS DOUBLE)) / 10000.0 AS share
FROM s
UNION ALL SELECT panel, item, CAST(n AS BIGINT), CAST(NULL AS DOUBLE) FROM h
UNION ALL SELECT panel, item, CAST(n AS BIGINT), CAST(NULL AS DOUBLE) FROM w
UNION ALL SELECT panel, item, CAST(n AS BIGINT), CAST(NULL AS DOUBLE) FROM a
"""


def reaction_partials(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("video_id").isNotNull() & F.col("prediction").isNotNull())
            .groupBy("channel", "video_id", "prediction").agg(F.count(F.lit(1)).alias("n")))


def start_live_reaction(comments: DataFrame, out: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch's per-video label counts under ``out``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_partials(reaction_partials(batch), out, batch_id)

    return (comments.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_live_reaction(spark: SparkSession, out: str) -> DataFrame:
    """Per (channel, video, label): the summed count and its share of the video's rows."""
    totals = _totals(store.read_batches(spark, out, REACTION_SCHEMA))
    video_total = F.sum("n").over(Window.partitionBy("channel", "video_id"))
    return totals.select("channel", "video_id", "prediction", "n",
                         percent(F.col("n"), video_total).alias("pct"))


def start_live_hourly(comments: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Hourly counts per label as a stateful aggregation without a lateness limit.

    The key space is hours times labels, so the whole result is rewritten as
    the table's next version after every micro-batch (complete mode).
    """
    counts = (comments.where(F.col("created_at").isNotNull() & F.col("prediction").isNotNull())
              .groupBy(F.date_trunc("hour", "created_at").alias("hour"), "prediction")
              .agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.replace_table(batch.select("hour", "prediction", F.col("n").cast("bigint")), out)

    return (counts.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_live_hourly(spark: SparkSession, out: str) -> DataFrame:
    return store.read_current(spark, out, HOURLY_SCHEMA)


LIVE_HOURLY_BY_SENTIMENT_SQL = """
SELECT date_trunc('hour', created_at) AS hour, prediction, CAST(count(*) AS BIGINT) AS n
FROM comment_index WHERE created_at IS NOT NULL AND prediction IS NOT NULL
GROUP BY 1, 2
"""


def start_hourly_watermarked(messages: DataFrame, out: str, checkpoint: str,
                             lateness: str = "1 hour", trigger: dict | None = None) -> StreamingQuery:
    """Hourly comment counts over decoded topic messages, closed ``lateness`` after each
    hour ends (event time); a comment later than that is dropped.  Closed hours are
    appended once and never change, and the state holds only the open hours."""
    rows = decoded(messages).where(F.col("created_at").isNotNull())
    counts = (rows.withWatermark("created_at", lateness)
              .groupBy(F.window("created_at", "1 hour"))
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("window.start").alias("hour"), F.col("n").cast("bigint")))
    return (counts.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start(out))


WATERMARKED_SCHEMA = "hour timestamp, n bigint"

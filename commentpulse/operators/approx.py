"""Approximate aggregates whose memory per task stays bounded at any data size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentpulse.functions.text import code_point_length, text_terms
from commentpulse.session import checkpoint_root, ship_package, spread

# Groups whose sketch estimate is at or below this are recounted exactly.  The
# sketch's error near 100 is a few percent, so every group with fewer than 100
# distinct authors falls under the line.
EXACT_BELOW_ESTIMATE = 200


def approx_distinct_authors(store: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct authors per video and day, exact for small groups.

    Every group gets a HyperLogLog++ estimate: each task ships one fixed-size
    sketch per group, however many comments the group has.  Groups whose
    estimate is small are then recounted exactly from their distinct
    (video, day, author) triples, which are few by construction; large groups,
    such as the hot video's days, never go through the exact path.
    """
    rows = store.where(F.col("video_id").isNotNull() & F.col("created_date").isNotNull())
    keys = ["video_id", "created_date"]
    checkpoint_root(store.sparkSession)
    # One row per (video, day): small next to the comments.  It is written to
    # the checkpoint folder once, so the scan that computes it is not repeated
    # for the two uses below.
    est = rows.groupBy(*keys).agg(
        F.approx_count_distinct("author", rsd).alias("_est"),
        F.count(F.lit(1)).alias("n_rows")).checkpoint()
    small = est.where(F.col("_est") <= EXACT_BELOW_ESTIMATE).select(*keys)
    exact = (rows.where(F.col("author").isNotNull())
             .join(small, keys, "left_semi")
             .select(*keys, "author").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("_exact")))
    return (est.join(exact, keys, "left")
            .select(*keys,
                    F.when(F.col("_est") <= EXACT_BELOW_ESTIMATE,
                           F.coalesce("_exact", F.lit(0)))
                    .otherwise(F.col("_est")).cast("bigint").alias("n_authors_est"),
                    F.col("n_rows").cast("bigint")))


APPROX_DISTINCT_AUTHORS_EXACT_SQL = """
SELECT video_id, created_date, CAST(count(DISTINCT author) AS BIGINT) AS n_authors_est,
       CAST(count(*) AS BIGINT) AS n_rows
FROM comment_index WHERE video_id IS NOT NULL AND created_date IS NOT NULL
GROUP BY video_id, created_date
"""

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("c", T.LongType()),
    T.StructField("slack", T.LongType()), T.StructField("rows", T.LongType())])


def _local_heavy_terms(relative_error: float):
    """Per partition: exact term counts, keeping only terms above an error budget.

    A term counted ``c`` times in a partition of ``rows`` comments is sent on
    when ``c > slack = floor(relative_error * rows)``; a term that is not sent
    occurred at most ``slack`` times there.  One extra row per partition
    (``term`` NULL) carries the partition's slack and row count.  Memory is the
    partition's vocabulary, not its rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for terms in pdf["terms"]:
                counts.update(terms)
        slack = int(relative_error * rows)
        kept = [(t, c) for t, c in counts.items() if c > slack]
        yield pd.DataFrame({
            "term": [t for t, _ in kept] + [None],
            "c": [c for _, c in kept] + [0],
            "slack": [slack] * len(kept) + [slack],
            "rows": [0] * len(kept) + [rows]})
    return run


def approx_top_words(store: DataFrame, k: int = 100, relative_error: float = 0.0005) -> DataFrame:
    """The k most common terms by comments holding them, with upper-bound counts.

    ``n_est`` is never below the true count and exceeds it by at most
    ``relative_error * N`` (N rows with content): a term not sent from a
    partition is charged that partition's slack.  Any term whose count is
    above ``relative_error * N`` is sent from at least one partition, so every
    clearly frequent term is a candidate.  Only heavy terms leave each task.
    """
    ship_package(store.sparkSession)
    per_comment = spread(store.where(F.col("content").isNotNull()).select("content")).select(
        F.array_distinct(text_terms(F.col("content"))).alias("terms"))
    summaries = per_comment.mapInPandas(_local_heavy_terms(relative_error), _SUMMARY_SCHEMA)
    # One row per candidate term plus one (term NULL) holding the summed slack
    # of all partitions.  Candidates are terms above the error budget in some
    # partition, at most 1 / relative_error per partition and in practice a
    # shared vocabulary, so the global window below sees a small table.
    merged = summaries.groupBy("term").agg(F.sum("c").alias("c"), F.sum("slack").alias("slack"))
    total_slack = F.sum(F.when(F.col("term").isNull(), F.col("slack"))).over(Window.partitionBy())
    est = merged.select("term", (F.col("c") + total_slack - F.col("slack")).cast("bigint")
                        .alias("n_est")).where(F.col("term").isNotNull())
    return est.orderBy(F.desc("n_est"), F.asc("term")).limit(k)


def approx_content_length_quantiles(store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 99th percentile of comment length (code points) per channel.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group and task,
    with rank error at most n / accuracy; the maximum is exact.
    """
    length = code_point_length(F.col("content"))
    q = F.percentile_approx(length, [0.25, 0.5, 0.75, 0.99], accuracy)
    return (store.where(F.col("content").isNotNull())
            .groupBy("channel")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max(length).alias("max_len"))
            .select("channel", "n",
                    *[F.col("_q")[i].cast("int").alias(name)
                      for i, name in enumerate(["p25", "p50", "p75", "p99"])],
                    F.col("max_len").cast("int")))

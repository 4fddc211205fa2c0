"""Lexicon labels for stored comments, and how they compare with the stored labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.functions.lexicon import score_comments
from commentpulse.functions.ratios import percent


def lexicon_sentiment(store: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Rule-based score and label for every stored comment (NULL for NULL text)."""
    return score_comments(store.select("comment_id", "content"), lexicon)


def lexicon_labels_sql(source: str, carry: list[str]) -> str:
    """CTEs ending in ``labelled``: the rule stated independently in SQL.

    Tokens are unnested with positions, matched with a join and looked back
    on with window functions.  ``carry`` columns of ``source`` are kept.
    """
    kept = ", ".join(carry)
    kept_b = ", ".join(f"b.{c}" for c in carry)
    return rf"""
base AS (
  SELECT row_number() OVER () AS rid, {kept}, content,
         regexp_extract_all(content, '[\p{{L}}\p{{N}}]+(?:[''’][\p{{L}}\p{{N}}]+)*') AS toks
  FROM {source}),
toks AS (
  SELECT rid, unnest(toks) AS tok, unnest(generate_series(1, len(toks))) AS pos
  FROM base WHERE content IS NOT NULL AND len(toks) > 0),
k AS (
  SELECT t.rid, t.pos, t.tok, l.kind, l.valence
  FROM toks t LEFT JOIN sentiment_lexicon l ON l.term = lower(t.tok)),
w AS (
  SELECT k.*, b.content,
         lag(kind, 1) OVER (PARTITION BY k.rid ORDER BY pos) AS k1,
         lag(kind, 2) OVER (PARTITION BY k.rid ORDER BY pos) AS k2,
         lag(kind, 3) OVER (PARTITION BY k.rid ORDER BY pos) AS k3,
         min(CASE WHEN kind = 'contrast' THEN pos END) OVER (PARTITION BY k.rid) AS fc
  FROM k JOIN base b ON b.rid = k.rid),
v1 AS (
  SELECT *, CASE WHEN tok = upper(tok) AND tok <> lower(tok) AND regexp_matches(content, '\p{{Ll}}')
                 THEN valence + CAST(sign(valence) AS DOUBLE) * CAST(0.7 AS DOUBLE)
                 ELSE valence END AS a
  FROM w WHERE kind = 'word'),
v2 AS (
  SELECT *, CASE WHEN coalesce(k1 = 'intensifier', false)
                 THEN a + CAST(sign(a) AS DOUBLE) * CAST(0.3 AS DOUBLE) ELSE a END AS b
  FROM v1),
v3 AS (
  SELECT *, CASE WHEN coalesce(k1 = 'negator', false) OR coalesce(k2 = 'negator', false)
                      OR coalesce(k3 = 'negator', false)
                 THEN b * CAST(-0.75 AS DOUBLE) ELSE b END AS c
  FROM v2),
v4 AS (
  SELECT rid, CAST(round(CASE WHEN fc IS NULL THEN c
                              WHEN pos < fc THEN c * CAST(0.5 AS DOUBLE)
                              ELSE c * CAST(1.5 AS DOUBLE) END * CAST(10000 AS DOUBLE)) AS BIGINT) AS u
  FROM v3),
s AS (SELECT rid, sum(u) AS units FROM v4 GROUP BY rid),
f AS (
  SELECT {kept_b}, b.content, coalesce(s.units, 0) AS units,
         least(length(b.content) - length(replace(b.content, '!', '')), 4) AS ex
  FROM base b LEFT JOIN s ON s.rid = b.rid),
g AS (
  SELECT {kept}, content,
         CASE WHEN content IS NULL THEN NULL
              ELSE (CASE WHEN units <> 0 THEN units + CAST(sign(units) AS BIGINT) * ex * 3000
                         ELSE units END) / CAST(10000 AS DOUBLE) END AS s
  FROM f),
h AS (SELECT {kept}, content, s / sqrt(s * s + CAST(15 AS DOUBLE)) AS score FROM g),
labelled AS (
  SELECT {kept}, content, score,
         CASE WHEN score >= 0.05 THEN 'positive' WHEN score <= -0.05 THEN 'negative'
              WHEN score IS NOT NULL THEN 'neutral' END AS label
  FROM h)
"""


LEXICON_SENTIMENT_SQL = ("WITH " + lexicon_labels_sql("comment_index", ["comment_id", "prediction"])
                         + "SELECT comment_id, content, score, label FROM labelled\n")


def prediction_agreement(store: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Stored label against lexicon label: counts and share within each stored label."""
    scored = score_comments(store.where(F.col("content").isNotNull()).select("prediction", "content"),
                            lexicon)
    counts = (scored.groupBy(F.col("prediction").alias("stored"), F.col("label").alias("lexicon"))
              .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy("stored"))
    return counts.select("stored", "lexicon", "n", percent(F.col("n"), total).alias("pct_of_stored"))


PREDICTION_AGREEMENT_SQL = "WITH " + lexicon_labels_sql("comment_index", ["comment_id", "prediction"]) + """,
c AS (SELECT prediction AS stored, label AS lexicon, count(*) AS n FROM labelled
      WHERE content IS NOT NULL GROUP BY ALL)
SELECT stored, lexicon, CAST(n AS BIGINT) AS n,
       round(CAST(n AS DOUBLE) * 10000.0 / CAST(sum(n) OVER (PARTITION BY stored) AS DOUBLE)) / 100.0
         AS pct_of_stored
FROM c
"""

"""Ranked search over stored comments: index rows, and scoring with them.

The index has one row per term and comment (a posting) with the number of times the
comment holds the term, and one row per comment.  A comment's score is the sum,
over the search's terms that it holds, of::

    ln(1 + (N - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * L / A))

with N comments, d of them holding the term, f its occurrences in this comment, L
the comment's terms and A the mean of L.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commentpulse.functions.text import text_terms
from commentpulse.operators.dashboard import TERMS_SQL
from commentpulse.schemas import STORE_COLUMNS
from commentpulse.session import spread

DEFAULT_SEARCHES = ("grazie per la ricetta", "boring voice", "non so perché")
_JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def indexed_comments(store: DataFrame) -> DataFrame:
    """Comments with text, equal rows once: ``key`` (a digest of the whole row), n_terms and the store's columns."""
    row = F.unhex(F.md5(F.to_json(F.struct(*STORE_COLUMNS), _JSON)))
    return (spread(store.where("content is not null").select(*STORE_COLUMNS)).withColumn("key", row)
            .dropDuplicates(["key"]).withColumn("n_terms", F.size(text_terms(F.col("content")))))


def postings(comments: DataFrame) -> DataFrame:
    """(term, id, f, n_terms) for each term that a comment holds.

    Equal terms stand next to each other in a comment's sorted terms, so they are counted
    where the comment is read.
    """
    rows = comments.where("n_terms > 0").select("id", "n_terms", F.array_sort(text_terms(F.col("content"))).alias("terms"))
    first = F.filter(F.sequence(F.lit(0), F.col("n_terms")), lambda i: (i == 0) | (i == F.col("n_terms"))
                     | (F.get("terms", i) != F.get("terms", i - 1)))
    rows = rows.select("id", "n_terms", "terms", first.alias("first"))
    counted = F.transform(F.slice("first", 1, F.size("first") - 1), lambda at, j: F.struct(
        F.get("terms", at).alias("term"), (F.get("first", j + 1) - at).alias("f")))
    return rows.select("id", "n_terms", F.explode(counted).alias("t")).select("t.term", "id", "t.f", "n_terms")


def search_terms(store: DataFrame, searches: Sequence[str]) -> DataFrame:
    """(search, term) for the distinct terms of each distinct search."""
    given = store.sparkSession.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    return given.select("search", F.explode(F.array_distinct(text_terms(F.col("search")))).alias("term"))


def best_matches(found: DataFrame, comments: DataFrame, wanted: DataFrame, n_comments: int, all_terms: int, k: int) -> DataFrame:
    """The ``k`` best comments of each search, numbered by ``position``.

    ``found`` are the postings of the searches' terms.  Scores are compared after rounding to
    six decimals; equal ones are ordered by comment_id, content, author and created_at.
    """
    held = found.groupBy("term").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (F.lit(n_comments) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    length = F.col("n_terms") / F.lit(max(all_terms, 1) / max(n_comments, 1))
    weight = rarity * 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * length))
    scores = (found.join(F.broadcast(wanted.join(held, "term")), "term")  # as many rows as the searches have terms
              .groupBy("search", "id").agg(F.round(F.sum(weight), 6).alias("score")))
    each = Window.partitionBy("search")
    # Only comments that reach the k-th score are looked up; all that share it compete for the last places.
    near = scores.withColumn("_place", F.rank().over(each.orderBy(F.desc("score")))).where(F.col("_place") <= k)
    order = [F.desc("score"), *[F.asc_nulls_last(c) for c in ("comment_id", "content", "author", "created_at")]]
    return (near.join(comments, "id").withColumn("position", F.row_number().over(each.orderBy(*order))).where(F.col("position") <= k)
            .select("search", "position", "score", "comment_id", "content", "author", "created_at"))


COMMENT_SEARCH_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS id, *, {TERMS_SQL} AS terms
           FROM (SELECT DISTINCT * FROM comment_index WHERE content IS NOT NULL)),
s AS (SELECT search, unnest(list_distinct({TERMS_SQL.replace('content', 'search')})) AS term
      FROM (VALUES {', '.join(f"('{s}')" for s in DEFAULT_SEARCHES)}) v(search)),
p AS (SELECT id, term, count(*) AS f, any_value(n) AS l
      FROM (SELECT id, unnest(terms) AS term, len(terms) AS n FROM c) GROUP BY id, term),
d AS (SELECT term, count(*) AS d FROM p GROUP BY term),
t AS (SELECT count(*) AS n, avg(len(terms)) AS a FROM c),
r AS (SELECT search, id, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / a))), 6) AS score
      FROM s JOIN p USING (term) JOIN d USING (term), t GROUP BY search, id)
SELECT search, CAST(row_number() OVER w AS INTEGER) AS position, score, comment_id, content, author, created_at
FROM r JOIN c USING (id)
WINDOW w AS (PARTITION BY search ORDER BY score DESC, comment_id NULLS LAST, content, author NULLS LAST, created_at NULLS LAST)
QUALIFY position <= 10
"""

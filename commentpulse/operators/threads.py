"""Who answers whom: comment threads put together from page snapshots that include replies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commentpulse.operators.incremental import page_entries
from commentpulse.operators.lexicon_reports import lexicon_labels_sql
from commentpulse.session import checkpoint_root, settle


def known_comments(pages: DataFrame) -> DataFrame:
    """Every comment once, as the latest page that shows it gives it: video_id, comment_id,
    author, parent_comment_id, content.  Where entries of that poll differ, each column
    takes its smallest non-NULL value."""
    latest = (page_entries(pages, "parent_comment_id").groupBy("video_id", "comment_id")
              .agg(F.max_by(F.struct("author", "parent_comment_id", "content"), "poll_ts").alias("last")))
    return latest.select("video_id", "comment_id", "last.*")


def author_replies(pages: DataFrame) -> DataFrame:
    """Per video, how often each author answers each other author, and how often that is returned.

    Replies to comments that no page shows, unnamed authors and answers to oneself are left out.
    """
    comments = settle(known_comments(pages).drop("content"), "comments")  # used twice
    answered = comments.select("video_id", F.col("comment_id").alias("parent_comment_id"), F.col("author").alias("answered_author"))
    replies = comments.join(answered, ["video_id", "parent_comment_id"]).where("author <> answered_author")
    # Both directions of a pair meet in one group, so the counts need no second join.
    one, two = F.least("author", "answered_author"), F.greatest("author", "answered_author")
    pairs = replies.groupBy("video_id", one.alias("one"), two.alias("two")).agg(
        F.count_if(F.col("author") < F.col("answered_author")).alias("forth"), F.count_if(F.col("author") > F.col("answered_author")).alias("back"))

    def direction(author: str, other: str, n: str, returned: str):
        return F.struct(F.col(author).alias("author"), F.col(other).alias("answered_author"),
                        F.col(n).alias("n_replies"), F.col(returned).alias("n_returned"))

    both = F.array(direction("one", "two", "forth", "back"), direction("two", "one", "back", "forth"))
    return pairs.select("video_id", F.explode(both).alias("pair")).select("video_id", "pair.*").where("n_replies > 0")


_KNOWN_COMMENTS_CTE = """
entries AS (SELECT video_id, poll_ts, unnest(comments) AS c FROM thread_pages),
shown AS (SELECT video_id, poll_ts, c.comment_id AS comment_id, min(c.commenter_channel_display_name) AS author,
                 min(c.parent_comment_id) AS parent, min(c.text) AS content
          FROM entries WHERE c.comment_id IS NOT NULL GROUP BY ALL),
known AS (SELECT * FROM shown
          QUALIFY row_number() OVER (PARTITION BY video_id, comment_id ORDER BY poll_ts DESC) = 1)
"""

AUTHOR_REPLY_GRAPH_SQL = "WITH " + _KNOWN_COMMENTS_CTE + """,
g AS (SELECT r.video_id, r.author, p.author AS answered_author, count(*) AS n
      FROM known r JOIN known p ON p.video_id = r.video_id AND p.comment_id = r.parent
      WHERE r.author <> p.author GROUP BY ALL)
SELECT g.video_id, g.author, g.answered_author, g.n AS n_replies, coalesce(b.n, 0) AS n_returned
FROM g LEFT JOIN g b ON b.video_id = g.video_id AND b.author = g.answered_author AND b.answered_author = g.author
"""


def thread_roots(comments: DataFrame) -> DataFrame:
    """Every comment with its thread's root and the number of steps up to it: adds root_id, steps.

    A root has no parent, or one that no page shows.  Each pass doubles the distance that
    a comment looks up, so a chain of n replies takes about log2(n) passes.  Comments whose
    parents lead into a circle never reach a root and are left out.
    """
    checkpoint_root(comments.sparkSession)
    comments = settle(comments, "comments")  # used three times
    shown = comments.select("video_id", F.col("comment_id").alias("parent_comment_id"), F.lit(True).alias("shown"))
    top = F.col("shown").isNull()
    links = (comments.join(shown, ["video_id", "parent_comment_id"], "left")
             .select("video_id", "comment_id", F.when(top, F.col("comment_id")).otherwise(F.col("parent_comment_id")).alias("up"),
                     F.when(top, 0).otherwise(1).alias("steps"), top.alias("done"))).checkpoint()
    left = links.where("not done").count()
    while left:
        above = links.select("video_id", F.col("comment_id").alias("up"), F.col("up").alias("further"),
                             F.col("steps").alias("more"), F.col("done").alias("reached"))
        moved = (links.where("not done").join(above, ["video_id", "up"])
                 .select("video_id", "comment_id", F.col("further").alias("up"), (F.col("steps") + F.col("more")).alias("steps"),
                         F.col("reached").alias("done")))
        links = links.where("done").unionByName(moved).checkpoint()
        before, left = left, links.where("not done").count()
        if left == before:  # only circles are left: on any chain, the next comment up is resolved first
            break
    roots = links.where("done").select("video_id", "comment_id", F.col("up").alias("root_id"), "steps")
    return comments.join(roots, ["video_id", "comment_id"])


def thread_heat(labelled: DataFrame) -> DataFrame:
    """Per thread with replies: its size, depth, authors and negative comments.

    ``labelled`` holds the comments of :func:`thread_roots` with a sentiment ``label``.
    """
    return (labelled.groupBy("video_id", "root_id")
            .agg(F.count_if(F.col("steps") > 0).alias("n_replies"), F.max("steps").alias("depth"),
                 F.countDistinct("author").alias("n_authors"), F.count_if(F.col("label") == "negative").alias("n_negative"))
            .where("n_replies > 0"))


THREAD_HEAT_REPORT_SQL = "WITH RECURSIVE " + _KNOWN_COMMENTS_CTE + ", " + lexicon_labels_sql("known", ["video_id", "comment_id"]) + """,
threads AS (
  SELECT k.video_id, k.comment_id AS root_id, k.comment_id, 0 AS steps FROM known k
  WHERE NOT EXISTS (SELECT 1 FROM known p WHERE p.video_id = k.video_id AND p.comment_id = k.parent)
  UNION ALL
  SELECT t.video_id, t.root_id, k.comment_id, t.steps + 1
  FROM threads t JOIN known k ON k.video_id = t.video_id AND k.parent = t.comment_id)
SELECT t.video_id, t.root_id, count(*) - 1 AS n_replies, max(t.steps) AS depth,
       count(DISTINCT k.author) AS n_authors, count(*) FILTER (WHERE l.label = 'negative') AS n_negative
FROM threads t JOIN known k USING (video_id, comment_id) JOIN labelled l USING (video_id, comment_id)
GROUP BY ALL HAVING count(*) > 1
"""

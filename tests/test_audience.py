"""Edit history, coordinated authors, search, tag clouds and restored video ids: against SQL,
and on rows made up for each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from commentpulse import schemas, session
from commentpulse.operators import coordination, dashboard, history, relink, search
from commentpulse.plans import dashboard as panels
from commentpulse.plans import moderation, upkeep
from commentpulse.sources import history as stored_history
from commentpulse.sources import search_index
from conftest import assert_same, duck, spark_rows

START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (panels.reaction_tag_cloud, panels.REACTION_TAG_CLOUD_SQL),
    (moderation.comment_edit_history, history.COMMENT_EDIT_HISTORY_SQL),
    (moderation.coordinated_authors, coordination.COORDINATED_AUTHORS_SQL),
    (moderation.comment_search_index, search.COMMENT_SEARCH_SQL),
    (upkeep.store_video_relink, relink.STORE_VIDEO_RELINK_SQL)])
def test_jobs_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def _page(hour: int, *comments, video: str = "v"):
    """A made-up page row; comments are (id, text, author)."""
    return video, START + dt.timedelta(hours=hour), [(i, video, text, author, 1.0, None) for i, text, author in comments]


EDITS = [_page(1, ("a", "one", "ann"), ("b", None, None)), _page(2, ("a", "two", "ann")), _page(3, ("b", None, None)),
         _page(4, ("a", "one", "ann"), ("b", "x", None)), _page(5, ("a", "one", "Ann"), ("c", "new", "cy"))]


def test_every_edit_begins_a_version_and_a_return_is_a_new_one(spark, tmp_path):
    stored_history.extend(spark.createDataFrame(EDITS, schemas.THREAD_PAGES), f"{tmp_path}/h")
    got = [(r[1], r[2], r[3], r[4], r[5].hour, r[6] and r[6].hour) for r in spark_rows(stored_history.read(spark, f"{tmp_path}/h"))]
    assert sorted(got, key=str) == sorted([
        ("a", 1, "one", "ann", 1, 2), ("a", 2, "two", "ann", 2, 4), ("a", 3, "one", "ann", 4, 5), ("a", 4, "one", "Ann", 5, None),
        ("b", 1, None, None, 1, 4), ("b", 2, "x", None, 4, None), ("c", 1, "new", "cy", 5, None)], key=str)


@pytest.mark.parametrize("cuts", [(1, 3), (2,), (1, 2, 3, 4)])
def test_history_is_the_same_however_pages_arrive(spark, tmp_path, cuts):
    pages = lambda rows: spark.createDataFrame(rows, schemas.THREAD_PAGES)
    stored_history.extend(pages(EDITS), f"{tmp_path}/whole")
    for start, end in zip((0, *cuts), (*cuts, len(EDITS))):
        stored_history.extend(pages(EDITS[start:end]), f"{tmp_path}/parts")
    stored_history.extend(pages(EDITS[:3]), f"{tmp_path}/parts")  # a repeated update
    assert spark_rows(stored_history.read(spark, f"{tmp_path}/parts")) == spark_rows(stored_history.read(spark, f"{tmp_path}/whole"))


def test_authors_are_linked_by_meeting_on_enough_videos(spark):
    def page(video, *visits):
        return video, START, [(f"{video}{i}", video, "hi", author, at) for i, (author, at) in enumerate(visits)]

    pages = [page("v1", ("a", 0.0), ("b", 600.0), ("c", 1200.1), (None, 1.0)), page("v2", ("a", 50.0), ("b", 10.0), ("c", 5000.0)),
             page("v3", ("b", 0.0), ("c", 0.0), ("d", 0.0)), page("v4", ("b", 9.0), ("c", 0.0), ("A", None), ("d", 9999.0))]
    rows = spark.createDataFrame(pages + pages[:1], schemas.COMMENT_PAGES)
    # a and b meet on v1 and v2, b and c on v3 and v4; a and c, 1200 s apart, never do.
    assert spark_rows(coordination.coordinated_authors(rows, n=2)) == [("a", "a", 3, 1, 2), ("b", "a", 3, 2, 4), ("c", "a", 3, 1, 2)]
    assert coordination.coordinated_authors(rows, n=3).count() == 0


def _stored(spark, rows):
    """Made-up store rows from (comment_id, content)."""
    return spark.createDataFrame([(i, "v", START, text, "ann", "positive", "t", "c", START.date()) for i, text in rows], schemas.COMMENT_STORE)


def test_an_extended_index_answers_like_a_new_one(spark, tmp_path):
    rows = [("a", "Good soup"), ("b", "good good bread"), ("c", None), ("d", ""), ("e", "soup, soup and more soup"), (None, "bread")]
    rows += [(f"t{i}", "tie here") for i in range(5)]
    search_index.add(_stored(spark, rows + rows[:2]), f"{tmp_path}/whole")
    for part in (rows[:2], rows[1:7], rows[7:], rows[:3]):
        search_index.add(_stored(spark, part), f"{tmp_path}/parts")
    asked = ("SOUP", "good bread good", "tie", "absent", "")
    found = spark_rows(search_index.find(spark, f"{tmp_path}/parts", asked, k=3))
    assert found == spark_rows(search_index.find(spark, f"{tmp_path}/whole", asked, k=3))
    assert [(r[0], r[1], r[3]) for r in found] == [
        ("SOUP", 1, "e"), ("SOUP", 2, "a"), ("good bread good", 1, "b"), ("good bread good", 2, None), ("good bread good", 3, "a"),
        ("tie", 1, "t0"), ("tie", 2, "t1"), ("tie", 3, "t2")]


def test_stop_words_leave_other_counts_alone(spark):
    store = _stored(spark, [("a", "The soup the SOUP"), ("b", "soup I'll"), ("c", "!")])
    plain = {r["term"]: r["n_comments"] for r in dashboard.tag_clouds(store).collect()}
    assert plain == {"the": 1, "soup": 2, "i'll": 1}
    assert [(r["rank"], r["term"], r["share"]) for r in dashboard.tag_clouds(store, stop_words=["THE", "I'll"]).collect()] == [(1, "soup", 2 / 3)]


def test_relinking_twice_changes_no_id(spark, small_dir):
    from commentpulse.sources.tables import read_table

    store, listings, catalog = (read_table(spark, small_dir, t) for t in ("comment_index", "channel_listings", "video_catalog"))
    once = relink.relink_videos(store, listings, catalog)
    again = relink.relink_videos(once.select(*schemas.STORE_COLUMNS), listings, catalog)
    assert spark_rows(again.drop("link")) == spark_rows(once.drop("link"))
    assert once.where("link = 'found'").count() > 0


def test_terms_are_counted_where_a_comment_is_read(spark):
    rows = spark.createDataFrame([(1, 5, "b a B, c a"), (2, 0, "!"), (3, 1, "a")], "id long, n_terms int, content string")
    found = search.postings(rows)
    assert sorted(map(tuple, found.collect())) == [("a", 1, 2, 5), ("a", 3, 1, 1), ("b", 1, 2, 5), ("c", 1, 1, 5)]
    assert "Exchange" not in found._jdf.queryExecution().toString()


def test_tag_clouds_count_terms_in_parts_of_bounded_size(spark):
    rows = spark.range(0, 1000, 1, 4)
    assert session.spread(rows, 100).rdd.getNumPartitions() == 10
    assert session.spread(rows).rdd.getNumPartitions() == 4

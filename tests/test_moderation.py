"""Threads, removed comments, refresh cycles and launches: against SQL, and on rows made up for each rule."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentpulse import schemas
from commentpulse.operators import incremental, removals, reports, threads
from commentpulse.plans import moderation
from conftest import assert_same, duck

START = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (moderation.author_reply_graph, threads.AUTHOR_REPLY_GRAPH_SQL),
    (moderation.thread_heat_report, threads.THREAD_HEAT_REPORT_SQL),
    (moderation.removed_comment_report, removals.REMOVED_COMMENT_REPORT_SQL),
    (moderation.refresh_cycle_ingest, incremental.REFRESH_CYCLE_INGEST_SQL),
    (moderation.video_launch_report, reports.VIDEO_LAUNCH_REPORT_SQL)])
def test_reports_match_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def _page(hour: float, comments, video: str = "v"):
    """A page row; comments are (id, publish, author, text[, parent])."""
    entries = None if comments is None else [
        (c[0], video, c[3] if len(c) > 3 else "hi", c[2] if len(c) > 2 else "ann", c[1], *c[4:5]) for c in comments]
    return video, _at(hour), entries


def _threads(spark, parents: dict[str, str | None], authors: dict[str, str | None] | None = None):
    entries = [(i, 1.0, (authors or {}).get(i, "ann"), "hi", up) for i, up in parents.items()]
    return threads.known_comments(spark.createDataFrame([_page(1, entries)], schemas.THREAD_PAGES))


def test_a_long_chain_is_resolved_and_circles_belong_to_no_thread(spark):
    chain = {f"c{i}": f"c{i - 1}" if i else None for i in range(600)}
    circle = {"x": "y", "y": "z", "z": "x", "tail": "x", "self": "self"}
    lost = {"orphan": "never-shown", "reply": "orphan"}
    found = {r.comment_id: (r.root_id, r.steps) for r in threads.thread_roots(_threads(spark, chain | circle | lost)).collect()}
    assert found == {f"c{i}": ("c0", i) for i in range(600)} | {"orphan": ("orphan", 0), "reply": ("orphan", 1)}


def test_replies_are_counted_in_both_directions(spark):
    parents = {"a1": None, "b1": "a1", "b2": "a1", "a2": "b1", "a3": "a1", "n": "a1", "m": "n"}
    authors = {"a1": "Ann", "a2": "Ann", "a3": "Ann", "b1": "Bo", "b2": "Bo", "n": None, "m": "Bo"}
    entries = [(i, 1.0, authors[i], "hi", up) for i, up in parents.items()]
    pages = spark.createDataFrame([_page(2, entries), _page(2, entries), _page(1, [("b1", 1.0, "Old name", "hi", None)])], schemas.THREAD_PAGES)
    assert sorted(tuple(r) for r in threads.author_replies(pages).collect()) == [("v", "Ann", "Bo", 1, 2), ("v", "Bo", "Ann", 2, 1)]


def test_pushed_off_and_returning_comments_are_not_removed(spark):
    full = [(f"n{i}", 100.0 + i) for i in range(20)]
    pages = [_page(1, [("old", 1.0), ("gone", 2.0), ("back", 3.0)]), _page(2, None), _page(3, []),
             _page(4, [("old", 1.0), ("back", 3.0)]), _page(5, full), _page(6, full)]
    found = removals.removed_comments(spark.createDataFrame(pages, schemas.COMMENT_PAGES)).collect()
    assert [(r.comment_id, r.last_seen, r.missing_at) for r in found] == [("gone", _at(1), _at(4))]
    # Once a page of the video has room again, the comments that were pushed off should be back.
    pages.append(_page(7, [*full[1:], ("back", 3.0)]))
    pages.append(_page(8, full[:5]))
    found = removals.removed_comments(spark.createDataFrame(pages, schemas.COMMENT_PAGES)).collect()
    missing = {r.comment_id: (r.last_seen, r.missing_at) for r in found}
    assert missing == {"gone": (_at(1), _at(4)), "old": (_at(4), _at(8)), "back": (_at(7), _at(8)),
                       **{f"n{i}": (_at(7), _at(8)) for i in range(5, 20)}}


def _listing(hour: float, channel: str, *videos: str, kind: str = "media#video", failed: bool = False):
    items = None if failed else [((kind, v), (f"{v} at {hour}", "Channel", START)) for v in videos]
    return channel, _at(hour), items


def test_only_currently_listed_videos_are_followed(spark):
    listings = spark.createDataFrame([
        _listing(1, "k", "v", "w"), _listing(3, "k", failed=True), _listing(5, "k", "v"), _listing(7, "k", "w"),
        _listing(7, "k", "v", kind="media#playlist")], schemas.CHANNEL_LISTINGS)
    pages = spark.createDataFrame([_page(h, [(f"c{h}", float(h))]) for h in (0, 1, 2, 3, 4, 5, 6, 7, 8)], schemas.COMMENT_PAGES)
    found = incremental.refresh_cycle(pages, listings).collect()
    assert sorted((r.comment_id, r.video_title) for r in found) == [(f"c{h}", "v at 1") for h in (1, 2, 5, 6)]


def test_launch_counts_and_places(spark):
    def item(video, hour):
        return ("media#video", video), (video, "Channel", _at(hour))

    listings = spark.createDataFrame([("k", _at(99), [item("a", 0), item("b", 1), item("c", 2)])], schemas.CHANNEL_LISTINGS)

    def comment(i, video, hour, label="positive"):
        return str(i), video, _at(hour), "hi", "ann", label, "t", "Channel", _at(hour).date()

    rows = [comment(1, "a", 0), comment(1, "a", 0), comment(2, "a", 23.99, "negative"), comment(3, "a", 24),
            comment(4, "b", 0.5), comment(5, "b", 2, None), comment(6, None, 2)]
    found = reports.video_launches(listings, spark.createDataFrame(rows, schemas.COMMENT_STORE)).collect()
    assert sorted((r.video_id, r.n_comments, r.n_positive, r.n_negative, r.n_compared, r.place) for r in found) == [
        ("a", 2, 1, 1, 1, 1), ("b", 1, 0, 0, 2, 2), ("c", 0, 0, 0, 3, 3)]


def test_threads_read_their_comments_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(text):
        seen.add(1)
        return text

    rows = [("v", f"c{i}", f"c{i - 1}" if i else None, "ann") for i in range(6)]
    comments = spark.createDataFrame(rows, "video_id string, comment_id string, parent_comment_id string, author string").withColumn(
        "comment_id", read("comment_id"))
    assert {(r["root_id"], r["steps"]) for r in threads.thread_roots(comments).collect()} == {("c0", i) for i in range(6)}
    assert seen.value == 6

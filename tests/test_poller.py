"""Poller jobs: settings, catalog and the two new-comment rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from commentpulse.operators import catalog as cat
from commentpulse.operators import incremental as inc
from commentpulse.plans import poller
from commentpulse.sources.tables import read_table
from conftest import assert_same, duck, spark_rows

CASES = [
    (poller.watch_settings_parse, cat.WATCH_SETTINGS_PARSE_SQL),
    (poller.latest_videos, cat.LATEST_VIDEOS_SQL),
    (poller.channel_title_attach, cat.CHANNEL_TITLE_ATTACH_SQL),
    (poller.new_videos, cat.NEW_VIDEOS_SQL),
    (poller.tracked_comments, cat.TRACKED_COMMENTS_SQL),
    (poller.catalog_refresh, cat.CATALOG_REFRESH_SQL),
    (poller.video_title_changes, cat.VIDEO_TITLE_CHANGES_SQL),
    (poller.ingest_gap_report, inc.INGEST_GAP_REPORT_SQL),
    (poller.comment_ingest, inc.COMMENT_INGEST_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_settings_parse_by_hand(spark):
    # Made-up raw settings, good and bad.
    rows = [("a", " 15", "True", "3/2/2026 4:5:6", "0.5"), ("b", "ten", "", None, "-1"),
            ("c", None, None, "31/02/2026 10:00:00", None), ("d", "51", "maybe", "2026-02-03 10:00:00", "")]
    df = spark.createDataFrame(rows, "channel_id string, max_video_results string, "
                                     "send_old_comments string, cutoff string, waiting_minutes string")
    got = {r["channel_id"]: r for r in cat.watch_settings(df).collect()}
    assert got["a"]["max_video_results"] == 15 and got["a"]["backfill"] is True
    assert got["a"]["cutoff"] == dt.datetime(2026, 2, 3, 4, 5, 6) and got["a"]["valid"] is True
    assert got["b"]["max_video_results"] is None and got["b"]["backfill"] is False
    assert got["b"]["valid"] is False
    assert got["c"]["cutoff"] is None and got["c"]["valid"] is False
    assert got["d"]["backfill"] is None and got["d"]["valid"] is False


def _trace_pages(spark):
    """One video, page size 3; c1..c9 published one minute apart (made-up ids)."""
    t0 = 1772000000.0

    def c(i):
        return (f"c{i}", "v", f"text {i}", f"user{i}", t0 + 60 * i)

    pages = [[c(3), c(2), c(1)], [c(3), c(2), c(1)], [c(4), c(3), c(2)], [c(3), c(2), c(1)],
             [c(8), c(7), c(6)], None, [c(9), c(8), c(7)]]
    rows = [("v", dt.datetime(2026, 3, 1, 0, 0) + dt.timedelta(hours=k), p) for k, p in enumerate(pages)]
    schema = ("video_id string, poll_ts timestamp, comments array<struct<comment_id:string,"
              "video_id:string,text:string,commenter_channel_display_name:string,"
              "comment_publish_date:double>>")
    return spark.createDataFrame(rows, schema), t0


@pytest.mark.parametrize("backfill,expected", [
    (True, [["c3"], [], ["c4"], ["c3", "c2", "c1"], ["c8", "c7", "c6"], [], ["c9", "c8", "c7"]]),
    (False, [[], [], ["c4"], ["c3", "c2", "c1"], ["c8", "c7", "c6"], [], []]),
])
def test_cursor_rule_trace(spark, backfill, expected):
    pages, t0 = _trace_pages(spark)
    cutoff = dt.datetime.fromtimestamp(t0 + 120, dt.timezone.utc).replace(tzinfo=None)
    settings = spark.createDataFrame([("ch", backfill, cutoff)],
                                     "channel_id string, backfill boolean, cutoff timestamp")
    catalog = spark.createDataFrame([("v", "title", "ch")], "video_id string, video_title string, "
                                                            "channel_id string")
    got = inc.cursor_emissions(pages, settings, catalog).collect()
    by_poll: dict = {}
    for r in got:
        by_poll.setdefault(r["poll_ts"].hour, []).append(r["comment_id"])
    for k, ids in enumerate(expected):
        assert sorted(by_poll.get(k, [])) == sorted(ids), (k, by_poll.get(k))


def test_high_water_trace(spark):
    pages, _ = _trace_pages(spark)
    got = {r["comment_id"]: r["poll_ts"].hour for r in inc.high_water_emissions(pages).collect()}
    assert got == {"c1": 0, "c2": 0, "c3": 0, "c4": 2, "c6": 4, "c7": 4, "c8": 4, "c9": 6}


def _simulate_high_water(rows):
    """Brute force: walk each video's polls in order with the two-part state."""
    out = {}
    by_video: dict = {}
    for video, poll_ts, comments in rows:
        by_video.setdefault(video, []).append((poll_ts, comments))
    for video, polls in by_video.items():
        best, seen = None, set()
        for poll_ts, comments in sorted(polls, key=lambda p: p[0]):
            if not comments:
                continue
            page = [c for c in comments]
            for c in page:
                cid, t = c["comment_id"], c["comment_publish_date"]
                if cid is None or t is None or (video, cid) in out:
                    continue
                if best is None or t > best or (t == best and cid not in seen):
                    out[(video, cid)] = poll_ts
            times = [c["comment_publish_date"] for c in page if c["comment_publish_date"] is not None]
            if times:
                m = max(times)
                if best is None or m > best:
                    best, seen = m, set()
                if m == best:
                    seen |= {c["comment_id"] for c in page if c["comment_publish_date"] == best}
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_high_water_equals_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    con = duck(tables)
    raw = con.execute("SELECT video_id, poll_ts, comments FROM comment_pages").fetchall()
    rows = [(v, p.replace(tzinfo=None), c) for v, p, c in raw]
    want = _simulate_high_water(rows)
    got = {(r["video_id"], r["comment_id"]): r["poll_ts"]
           for r in poller.new_comments_high_water(spark, tables).collect()}
    assert got == want
    assert len(spark_rows(poller.new_comments_high_water(spark, tables).select("comment_id"))) == len(got)


def test_cursor_carries_across_runs(spark, odd_dir):
    pages = read_table(spark, odd_dir, "comment_pages")
    settings = cat.watch_settings(read_table(spark, odd_dir, "watch_channels"))
    catalog = read_table(spark, odd_dir, "video_catalog")
    cut = pages.agg(F.expr("percentile_approx(unix_micros(poll_ts), 0.5)")).first()[0]
    first = pages.where(F.unix_micros("poll_ts") <= cut)
    second = pages.where(F.unix_micros("poll_ts") > cut)
    prior = inc.next_cursors(first)
    split = inc.cursor_emissions(first, settings, catalog).unionByName(
        inc.cursor_emissions(second, settings, catalog, prior))
    whole = inc.cursor_emissions(pages, settings, catalog)
    assert spark_rows(split) == spark_rows(whole)
    # A run over pages it has already seen emits nothing new.
    again = inc.cursor_emissions(pages, settings, catalog, inc.next_cursors(pages))
    assert again.count() == 0

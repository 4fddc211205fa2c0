"""Panels and reports agree with their SQL statements, on clean and on odd tables."""

from __future__ import annotations

import pytest

from commentpulse.operators import approx, dashboard, reports
from commentpulse.plans import dashboard as plans
from conftest import assert_same, duck, duck_rows, spark_rows

CASES = [
    (plans.sentiment_share, dashboard.SENTIMENT_SHARE_SQL),
    (plans.comments_per_hour, dashboard.COMMENTS_PER_HOUR_SQL),
    (plans.top_words, dashboard.TOP_WORDS_SQL),
    (plans.top_authors, dashboard.TOP_AUTHORS_SQL),
    (plans.comment_count, dashboard.COMMENT_COUNT_SQL),
    (plans.reaction_by_video, dashboard.REACTION_BY_VIDEO_SQL),
    (plans.comment_feed, dashboard.COMMENT_FEED_SQL),
    (plans.keyword_filter, dashboard.KEYWORD_FILTER_SQL),
    (plans.text_match, dashboard.TEXT_MATCH_SQL),
    (plans.text_terms, dashboard.TEXT_TERMS_SQL),
    (plans.time_range_filter, dashboard.TIME_RANGE_FILTER_SQL),
    (plans.comments_per_hour_by_video, dashboard.COMMENTS_PER_HOUR_BY_VIDEO_SQL),
    (plans.keyword_sentiment_share, dashboard.KEYWORD_SENTIMENT_SHARE_SQL),
    (plans.latest_comments, dashboard.LATEST_COMMENTS_SQL),
    (plans.sentiment_trend_daily, reports.SENTIMENT_TREND_DAILY_SQL),
    (plans.author_sentiment_profile, reports.AUTHOR_SENTIMENT_PROFILE_SQL),
    (plans.negative_comment_feed, reports.NEGATIVE_COMMENT_FEED_SQL),
    (plans.channel_daily_summary, reports.CHANNEL_DAILY_SUMMARY_SQL),
    (plans.duplicate_write_report, reports.DUPLICATE_WRITE_REPORT_SQL),
    (plans.store_with_catalog, reports.STORE_WITH_CATALOG_SQL),
    (plans.negative_spike_report, reports.NEGATIVE_SPIKE_REPORT_SQL),
    (plans.author_burst_report, reports.AUTHOR_BURST_REPORT_SQL),
    (plans.comment_velocity_alerts, reports.COMMENT_VELOCITY_ALERTS_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables), sql)


def test_compaction_matches_sql(spark, odd_dir):
    from commentpulse.sources.tables import read_table
    out = reports.compact(read_table(spark, odd_dir, "comment_index"))
    assert_same(out, duck(odd_dir), reports.STORE_COMPACTION_SQL)
    # Compacting a compacted store changes nothing.
    assert spark_rows(reports.compact(out)) == spark_rows(out)


def test_hours_split_at_the_hour(spark):
    df = spark.createDataFrame(
        [("2026-03-02 10:59:59",), ("2026-03-02 11:00:00",), ("2026-03-02 13:10:00",)], "t string"
    ).selectExpr("CAST(t AS TIMESTAMP) AS created_at")
    rows = spark_rows(dashboard.comments_per_hour(df))
    assert [r[1] for r in rows] == [1, 1, 0, 1]


def test_word_counted_once_per_comment(spark):
    df = spark.createDataFrame([("wow Wow WOW",), (None,), ("",)], "content string")
    rows = spark_rows(dashboard.term_counts(df))
    assert rows == [("wow", 1, 3)]


def test_text_match_modes(spark):
    df = spark.createDataFrame(
        [("Bello, davvero!",), ("bello video",), ("nothing here",), (None,)], "content string")
    assert dashboard.text_match(df, "BELLO video", "any").count() == 2
    assert dashboard.text_match(df, "BELLO video", "all").count() == 1
    assert dashboard.text_match(df, "!!", "any").count() == 0


def test_time_range_keeps_rows_without_date(spark):
    df = spark.createDataFrame(
        [("2026-03-15 00:00:00", None), ("2026-04-01 00:00:00", "2026-04-01"),
         ("2026-03-31 23:59:59", "2026-03-31"), (None, "2026-03-20")],
        "t string, d string").selectExpr("CAST(t AS TIMESTAMP) AS created_at",
                                          "CAST(d AS DATE) AS created_date")
    out = dashboard.time_range_filter(df, "2026-03-15 00:00:00", "2026-04-01 00:00:00")
    assert out.count() == 2


def test_approx_distinct_authors_bounds(spark, small_dir):
    exact = {(r[0], r[1]): r[2] for r in duck_rows(duck(small_dir),
                                                   approx.APPROX_DISTINCT_AUTHORS_EXACT_SQL)}
    got = plans.approx_distinct_authors(spark, small_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        true = exact[(r["video_id"], r["created_date"])]
        if true < 100:
            assert r["n_authors_est"] == true
        else:
            assert abs(r["n_authors_est"] - true) <= 0.15 * true


def test_approx_top_words_bounds(spark, small_dir):
    con = duck(small_dir)
    truth = dict(con.execute(f"""
        SELECT term, count(*) FROM (SELECT DISTINCT rid, unnest(t) AS term FROM
          (SELECT row_number() OVER () AS rid, {dashboard.TERMS_SQL} AS t
           FROM comment_index WHERE content IS NOT NULL)) GROUP BY term""").fetchall())
    n = con.execute("SELECT count(*) FROM comment_index WHERE content IS NOT NULL").fetchone()[0]
    got = plans.approx_top_words(spark, small_dir).collect()
    assert len(got) == 100
    for r in got:
        assert truth[r["term"]] <= r["n_est"] <= truth[r["term"]] + 0.001 * n
    hundredth = sorted(truth.values(), reverse=True)[99]
    names = {r["term"] for r in got}
    for term, c in truth.items():
        if c > hundredth + 0.002 * n:
            assert term in names


def test_length_quantiles_bounds(spark, odd_dir):
    con = duck(odd_dir)
    lengths: dict = {}
    for ch, ln in con.execute(
            "SELECT channel, length(content) FROM comment_index WHERE content IS NOT NULL").fetchall():
        lengths.setdefault(ch, []).append(ln)
    for r in plans.approx_content_length_quantiles(spark, odd_dir).collect():
        vals = sorted(lengths[r["channel"]])
        assert r["n"] == len(vals) and r["max_len"] == vals[-1]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            est = r[name]
            lo = sum(1 for v in vals if v < est)
            hi = sum(1 for v in vals if v <= est)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_hours_fill_the_whole_range(spark):
    df = spark.createDataFrame([("2026-03-02 11:30:00",), ("2026-03-02 11:40:00",)], "t string") \
        .selectExpr("CAST(t AS TIMESTAMP) AS created_at", "CAST(NULL AS DATE) AS created_date")
    rows = spark_rows(dashboard.comments_per_hour(df, "2026-03-02 09:15:00", "2026-03-02 14:00:00"))
    assert [(r[0].hour, r[1]) for r in rows] == [(9, 0), (10, 0), (11, 2), (12, 0), (13, 0)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_panels_stay_in_the_jvm(spark, small_dir, job, sql):
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, small_dir).explain("formatted")
    plan = buf.getvalue()
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_feed_pages_line_up(spark, odd_dir):
    from commentpulse.sources.tables import read_table

    store = read_table(spark, odd_dir, "comment_index")
    whole = spark_rows(dashboard.comment_feed(store, 0, 15))
    page = spark_rows(dashboard.comment_feed(store, 10, 5))
    assert page == whole[10:15]
    assert [r[0] for r in page] == [11, 12, 13, 14, 15]


def test_ranged_panels_match_sql(spark, odd_dir):
    from commentpulse.sources.tables import read_table

    store = read_table(spark, odd_dir, "comment_index")
    start, end = "2026-03-10 06:00:00", "2026-03-12 18:00:00"
    rng = ("created_at >= TIMESTAMPTZ '2026-03-10 06:00:00+00' "
           "AND created_at < TIMESTAMPTZ '2026-03-12 18:00:00+00'")
    con = duck(odd_dir)
    assert_same(dashboard.sentiment_share(store, start, end), con, f"""
        WITH c AS (SELECT prediction, count(*) AS n FROM comment_index
                   WHERE prediction IS NOT NULL AND {rng} GROUP BY prediction)
        SELECT prediction, CAST(n AS BIGINT),
               round(CAST(n AS DOUBLE) * 10000.0 / CAST(sum(n) OVER () AS DOUBLE)) / 100.0 FROM c""")
    assert_same(dashboard.comments_per_hour(store, start, end), con, f"""
        WITH s AS (SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-10 06:00:00+00',
                                                 TIMESTAMPTZ '2026-03-12 17:00:00+00',
                                                 INTERVAL 1 HOUR)) AS hour),
             c AS (SELECT date_trunc('hour', created_at) AS hour, count(*) AS n FROM comment_index
                   WHERE {rng} GROUP BY 1)
        SELECT s.hour, CAST(coalesce(c.n, 0) AS BIGINT) FROM s LEFT JOIN c USING (hour)""")

"""The lexicon rule: both forms agree with each other and with the SQL statement."""

from __future__ import annotations

import pytest

from commentpulse.functions.lexicon import lexicon_score_join, score_comments
from commentpulse.operators import lexicon_reports
from commentpulse.plans import dashboard as plans
from commentpulse.sources.tables import read_table
from conftest import assert_same, duck, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_lexicon_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(plans.lexicon_sentiment(spark, tables), duck(tables),
                lexicon_reports.LEXICON_SENTIMENT_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_agreement_matches_sql(spark, request, which):
    tables = request.getfixturevalue(which)
    assert_same(plans.prediction_agreement(spark, tables), duck(tables),
                lexicon_reports.PREDICTION_AGREEMENT_SQL)


def test_join_form_equals_inline_form(spark, odd_dir):
    store = read_table(spark, odd_dir, "comment_index").select("comment_id", "content")
    lex = read_table(spark, odd_dir, "sentiment_lexicon")
    assert spark_rows(lexicon_score_join(store, lex)) == spark_rows(score_comments(store, lex))


def _lexicon(spark):
    rows = [("good", 2.0, "word"), ("bad", -2.5, "word"), ("very", 0.3, "intensifier"),
            ("not", -0.75, "negator"), ("but", 1.5, "contrast"), ("bello", 2.0, "word")]
    return spark.createDataFrame([(t, v, k, "en") for t, v, k in rows],
                                 "term string, valence double, kind string, lang string")


def test_rule_by_hand(spark):
    lex = _lexicon(spark)
    texts = ["good", "very good", "not good", "GOOD stuff", "GOOD", "good but bad", "good!!",
             "nothing", "", None, "not a very good", "Bello, non è bello"]
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    got = {r["content"]: (r["score"], r["label"]) for r in score_comments(df, lex).collect()}

    def norm(s):
        return s / (s * s + 15) ** 0.5

    assert got["good"][0] == pytest.approx(norm(2.0))
    assert got["very good"][0] == pytest.approx(norm(2.3))
    assert got["not good"][0] == pytest.approx(norm(-1.5))
    assert got["GOOD stuff"][0] == pytest.approx(norm(2.7))
    assert got["GOOD"][0] == pytest.approx(norm(2.0))  # no lower-case letter in the text
    assert got["good but bad"][0] == pytest.approx(norm(1.0 - 3.75))
    assert got["good!!"][0] == pytest.approx(norm(2.6))
    assert got["nothing"] == (0.0, "neutral")
    assert got[""] == (0.0, "neutral")
    assert got[None] == (None, None)
    assert got["not a very good"][0] == pytest.approx(norm(-0.75 * 2.3))
    assert got["Bello, non è bello"][0] == pytest.approx(norm(4.0))

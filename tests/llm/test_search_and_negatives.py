"""Ranked text search and hard negatives against plain restatements of their rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commentpulse.llm.best import NONE, BestPerRow
from commentpulse.llm.hard_negatives import hard_negatives, strassen
from commentpulse.llm.ranked_search import ranked_search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = {i: i + 32 for i in range(65, 91)}


def _terms(text: str | None) -> list[str]:
    return _TERM.findall((text or "").translate(_LOWER))


def _ranking(texts: dict[int, str | None], items: dict[int, str | None], k: int) -> set[tuple]:
    counts = {i: Counter(_terms(t)) for i, t in texts.items()}
    n_docs, total = sum(map(bool, counts.values())), sum(sum(c.values()) for c in counts.values())
    held = Counter(t for c in counts.values() for t in c)
    found = set()
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 50 + 50 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(_terms(text)) if c[t])
            scores += [(-score, doc)] if score > 0 else []
        found |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return found


def _search(spark, texts: dict, items: dict, k: int) -> set[tuple]:
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, terms string")
    asked = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id long, text string, score int")
    return {tuple(r) for r in ranked_search(docs, asked, k).collect()}


def test_search_equals_a_plain_ranking_of_all_documents(spark):
    draw = random.Random(3)
    words = ["The", "the", "THE", "più", "naïve", "x1", "1", "été été", "cat", "cats", "con-cat", "ÀB", "日本", "a_b", "\x85z", "[q]"]
    texts = {i: draw.choice([" ", "\n", "  ", "-"]).join(draw.choices(words, k=draw.choice([1, 4, 30]))) for i in range(120)}
    texts |= {200: None, 201: "", 202: "...", 203: "cat " * 50_000, 204: texts[3], 205: texts[3]}
    items = {1: "the cat", 2: "più 日本 x1", 3: None, 4: "!!", 5: "missing", 6: "CAT cat cats été àb Àb"}
    expected = _ranking(texts, items, 7)
    assert {r[0] for r in expected} == {1, 2, 6}
    assert _search(spark, texts, items, 7) == expected


def test_search_over_empty_tables_and_without_any_term(spark):
    assert _search(spark, {}, {1: "cat"}, 3) == set()
    assert _search(spark, {1: "cat"}, {}, 3) == set()
    assert _search(spark, {1: None, 2: "?"}, {1: "cat"}, 3) == set()


def test_search_in_several_blocks_of_items_gives_the_same(spark, monkeypatch):
    texts, items = {i: f"red {i % 4} green {i % 3}" for i in range(30)}, {i: f"red {i}" for i in range(5)}
    whole = _search(spark, texts, items, 4)
    monkeypatch.setattr("commentpulse.llm.ranked_search._BLOCK_BYTES", 1)
    assert _search(spark, texts, items, 4) == whole == _ranking(texts, items, 4)


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 90), st.integers(1, 90), st.integers(1, 90), st.integers(0, 9))
def test_strassen_is_exact_for_any_shape(m, k, n, seed):
    draw = np.random.default_rng(seed)
    a, b = draw.integers(-(1 << 20), 1 << 20, (m, k)), draw.integers(-(1 << 20), 1 << 20, (k, n))
    assert (strassen(a, b) == a @ b).all()


def test_best_per_row_keeps_small_ids_among_ties():
    best = BestPerRow(2, 2)
    best.add(np.array([[5, 5, 5], [1, NONE, 2]]), np.array([9, 4, 7]))
    best.add(np.array([[5, 6], [NONE, NONE]]), np.array([1, 8]))
    assert list(zip(*(x.tolist() for x in best.result()))) == [(0, 6, 8), (0, 5, 1), (1, 2, 7), (1, 1, 9)]


def _plain_negatives(rows: list[tuple], every: int) -> set[tuple]:
    fit = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
           if label is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, label, vector in fit:
        if anchor % every:
            continue
        scores = [(-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in fit if i != anchor]
        scores.sort()
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            window = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            found |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(window, 1)}
    return found


@pytest.mark.parametrize("width", [3, 70])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, width):
    draw = np.random.default_rng(width)
    centre = draw.normal(size=width)
    rows = [(i, (centre + draw.normal(size=width)).astype(np.float32).tolist(), i % 4) for i in range(300)]
    rows += [(400, None, 1), (401, [None] * width, 1), (402, [math.nan] * width, 1), (403, [math.inf] * width, 1), (404, rows[0][1], None),
             (405, [], 1), (406, [0.0] * width, 2), *((i, rows[5][1], 1) for i in range(410, 430))]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, score string")
    expected = _plain_negatives(rows, 10)
    assert len(expected) > 100
    monkeypatch.setattr("commentpulse.llm.hard_negatives._ANCHORS", 12)  # several blocks
    assert {tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0).collect()} == expected


def test_hard_negatives_of_an_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(table, F.col("vec_id") % 10 == 0).collect() == []

"""Operators on texts against brute force, with small made-up rows: nulls, empty texts, copies, ties."""

import os
import random
import re
from collections import Counter
from math import log10

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from commentpulse.llm import exchange, language_model, mixing, near_duplicates, packing, personal_data, repeated_passages, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, letters: str = "abcdefghij") -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choices(letters, k=r.randint(1, 4))) for _ in range(n)]


def test_personal_data_matches_plain_patterns():
    r = random.Random(1)
    for _ in range(5000):
        text = "".join(r.choice("a@.1 -+(5é_%2") for _ in range(r.randint(0, 40)))
        emails = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert sorted(s for s in personal_data.base_spans(text) if s[1] == 0) == emails


def test_masking_keeps_clean_texts(docs):
    # Addresses and keys are made up for the test.
    texts = ["write to ann@mail.example.com now", "clean text, version 3.", None, "", 'token = "0123456789abcdef0123456789abcdef"']
    out = [r.text for r in personal_data.mask_personal_data(docs(texts)).orderBy("doc_id").collect()]
    assert out == ["write to <EMAIL> now", *texts[1:4], 'token = "<SECRET>"']


def test_near_duplicates_match_brute_force(docs):
    base, r = prose(3, 200), random.Random(4)
    texts = [None, "", "two words", "Two  words", " ".join(prose(9, 80))]
    for i in range(60):
        words = list(base)
        for _ in range(r.randint(0, 8)):
            words[r.randrange(200)] = f"x{i}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in (WORD.findall((t or "").lower()) for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = near_duplicates.near_duplicate_groups(docs(texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def _clusters(n: int, size: int = 8) -> list[str]:
    """Texts made up of a long common template, words of their cluster and words of their own:
    similar by about 0.80 within a cluster and 0.70 across."""
    template = [f"t{i}" for i in range(165)]
    return [" ".join([*template, *(f"c{at // size}w{i}" for i in range(16)), *(f"own{at}w{i}" for i in range(17))]) for at in range(n)]


def test_every_cluster_within_one_template_keeps_one_text(docs):
    rows = near_duplicates.near_duplicate_groups(docs(_clusters(1600))).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(0, 1600, 8))


def test_near_duplicates_are_found_among_texts_of_one_template(docs):
    # 300 pairs 0.78 similar; any other two texts share only the template and are 0.70 similar.
    template, n = prose(8, 200), 300
    texts = [" ".join([*template, *(f"p{i % n}w{k}" for k in range(12)), *(f"t{i}w{k}" for k in range(30))]) for i in range(2 * n)]
    rows = near_duplicates.near_duplicate_groups(docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i % n for i in range(2 * n)}


def test_all_copies_of_one_text_are_found_however_many(docs):
    # Each copy is 0.76 similar to the original, which lies in their middle, and about 0.57 to any other copy.
    base, r, texts = prose(11, 150), random.Random(12), []
    for i in range(2001):
        words = list(base)
        for k in range(0 if i == 1000 else 4):
            words[5 + 36 * k + r.randrange(30)] = f"own{i}w{k}"
        texts.append(" ".join(words))
    rows = near_duplicates.near_duplicate_groups(docs(texts)).collect()
    assert {r.component_id for r in rows} == {0}


@pytest.mark.parametrize("crowded", [2, 8000])
def test_repeated_passages_match_brute_force(docs, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "_CROWDED", crowded)
    base, r = prose(5, 300, "ab"), random.Random(6)
    texts = [None, "", "x " * 200] + [" ".join(base[a:a + r.randint(0, 90)] + [str(i)] * (i % 40)) for i in range(80) for a in [r.randint(0, 250)]]
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    expected = {}
    for i, w in enumerate(words):
        keep = [True] * len(w)
        for at in range(len(w) - 34):
            if seen[tuple(w[at:at + 35])] > 1:
                keep[at:at + 35] = [False] * 35
        expected[i] = " ".join(x for x, k in zip(w, keep) if k)
    assert {r.doc_id: r.text for r in repeated_passages.remove_repeated_passages(docs(texts)).collect()} == expected


def test_language_model_base_score_is_exact(docs):
    texts = [None, "", "The the cat", *(" ".join(prose(i % 7, 50)) for i in range(20))]
    rows = language_model.score_texts(docs(texts), F.col("doc_id") % 3 != 0, filter_bytes=1 << 20).collect()
    tokens = [[*WORD.findall((t or "").lower()), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 3 for w in own)
    scale = sum(counts.values()) + len(counts) + 1
    for r in rows:
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / scale) for w in tokens[r.doc_id]))
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(w in counts for w in tokens[r.doc_id]))


def test_language_model_keeps_counts_apart_with_small_stretches(docs):
    texts = [" ".join(prose(i, 400)) for i in range(40)]
    small, large = ({r.doc_id: r.score / r.n_tokens for r in language_model.score_texts(docs(texts), F.col("doc_id") % 4 != 0, size).collect()}
                    for size in (1 << 12, 1 << 24))
    assert small == pytest.approx(large, abs=0.02)
    unseen = [small[i] for i in small if i % 4 == 0]
    assert max(unseen) < min(small[i] for i in small if i % 4)


def test_language_model_sends_a_common_word_once_for_many_texts():
    texts = pa.record_batch({"doc_id": pa.array(range(500)), "text": pa.array([f"the w{i}" for i in range(500)]), "learn": pa.array([i % 5 > 0 for i in range(500)])})
    sent = language_model._send_grams(language_model._pack_texts(texts), 8).to_pandas()
    times = language_model._join(sent["word_times"], "uint32")
    assert len(times) == 502 and sorted(times)[-2:] == [400, 400]  # 500 own words, "the" and the end of a text


def test_language_model_holds_few_packed_texts_at_once(docs, monkeypatch):
    stored = {}

    def settle(df, name, **options):
        stored[name] = exchange.settle(df, name, **options)
        return stored[name]

    monkeypatch.setattr(language_model, "settle", settle)
    monkeypatch.setattr(language_model, "map_batches", lambda df, step, schema, size: exchange.map_batches(df, step, schema, 1))
    language_model.score_texts(docs([" ".join(prose(i, 50)) for i in range(12)]).coalesce(1), F.lit(True)).collect()
    files = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in stored["batches"].inputFiles()]
    assert sum(f.num_rows for f in files) == 12
    assert max(f.row_group(i).num_rows for f in files for i in range(f.num_row_groups)) <= 4


def test_mix_meets_targets_and_repeats_no_document_too_often(docs):
    texts = [None, "", *(" ".join(prose(i, 40 * (i % 9))) for i in range(60))]
    rows = mixing.plan_mix(docs(texts)).groupBy("doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    by_target = Counter()
    for r in rows:
        assert r.taken <= 2 * r["size"]
        by_target[r.target] += r.taken
    assert len(rows) == len(texts) and all(abs(t - n) <= 1 for t, n in by_target.items())


def test_mix_with_clashing_columns_and_repeated_rows(docs):
    texts = [" ".join(prose(i, 100)) for i in range(9)]
    table = docs(texts).selectExpr("*", "1 as slot", "2 as kept", "'x' as row", "3 as size", "4 as taken")
    mixed = mixing.mix_documents(table)
    assert mixed.columns == table.columns
    once = Counter(r.doc_id for r in mixed.collect())
    assert Counter(r.doc_id for r in mixing.mix_documents(table.unionByName(table)).collect()) == {i: 2 * n for i, n in once.items()}


def test_scores_do_not_depend_on_how_texts_are_dealt(docs):
    texts = docs([" ".join(prose(i, 60)) for i in range(12)])
    twice = texts.unionByName(texts).coalesce(1), texts.unionByName(texts)  # two batches begin with one doc_id
    one, other = (sorted((r.doc_id, round(r.base_score, 6)) for r in language_model.score_texts(t, F.lit(True), 1 << 20).collect()) for t in twice)
    assert one == other


def test_addresses_with_very_many_zeros():
    text = "0" * 5000 + ".1.2.3 and 1.2.3." + "0" * 5000 + "7 but 1.2.3.400 and 0.0.0.0"
    spans = [s for s in personal_data.base_spans(text) if s[1] == 1]
    assert [text[a:b][-7:] for a, _, b in spans] == ["0.1.2.3", "0000007", "0.0.0.0"]


def test_packing_loses_no_token(docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    texts = [None, "", "It's ½ a_-b <|endoftext|>", "ΟΔΟΣ é\x1c\x85", *(" ".join(prose(i, 300 * i)) for i in range(12))]
    rows = packing.pack_documents(docs(texts), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = [t for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start) for t in r.ids]
        assert own == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= packing.SEQUENCE


def test_toxicity_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity.toxicity_scores(spark, folder).where("held_out")
    rows = scores.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    found = [r.predicted for r in rows if r.toxic == 1]
    false = [r.predicted for r in rows if r.toxic == 0]
    assert sum(found) >= 0.9 * len(found) and sum(false) <= 0.05 * len(false)


def test_empty_tables(docs):
    none = docs([])
    labels = none.select("doc_id", F.lit(1).alias("toxic"))
    for made in (near_duplicates.near_duplicate_groups(none), repeated_passages.remove_repeated_passages(none), mixing.mix_documents(none),
                 personal_data.mask_personal_data(none), packing.pack_documents(none, packing.default_tokenizer()),
                 toxicity.drop_toxic(none, labels), language_model.score_texts(none, F.lit(True), 1 << 20)):
        assert made.count() == 0

"""Encoding by shared chunks against the tokenizer itself."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from commentpulse.llm.chunk_encoding import common_chunks, encode_documents, encode_texts
from commentpulse.llm.packing import WordTokenizer, default_tokenizer


@pytest.fixture(scope="module")
def prose() -> str:
    draw = random.Random(5)
    parts = ["il", "più", "don't", "WE'VE", "naïve", "x1", "42", "été", "日本語", "🙂", "a_b", "ΣΑΣ", "İ", "<|endoftext|>", "--", "..."]
    return "".join(draw.choice(parts) * draw.choice([1, 1, 2]) + draw.choice([" ", " ", "\n", "  ", " ", ""]) for _ in range(12_000))


def test_ids_and_decoded_texts_equal_the_tokenizers(spark, docs, prose):
    texts = [None, "", " ", "word", prose, prose[700:30_000], "x" + prose[:9_000], prose[:9_000], prose[:9_000],
             "y" * 20_000, "ab " * 9_000, "́ " + prose[:2_000]]
    whole = Tokenizer.from_file(default_tokenizer())
    found = {r.doc_id: r for r in encode_documents(docs(texts).repartition(3), default_tokenizer()).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == whole.decode(ids, skip_special_tokens=False)


def test_a_passage_is_cut_alike_and_encoded_once(docs, prose):
    with open(default_tokenizer(), encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    known = {}
    encode_texts(pa.array([prose[:20_000]]), tokenizer, known, {})
    before = len(known)
    assert before > 10
    encode_texts(pa.array(["Something else before it. " + prose[:20_000]]), tokenizer, known, {})
    assert len(known) <= before + 2  # only the first chunk is new


def test_common_chunks_are_those_that_occur_again(spark, docs, prose):
    with open(default_tokenizer(), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    assert common_chunks(docs([prose[:9_000], prose[9_000:12_000]]), definition) == {}
    assert len(common_chunks(docs([prose[:9_000], "x " + prose[:9_000], "y"]).repartition(3), definition)) > 3


def test_a_cut_that_changes_distant_words_is_given_up(prose):
    with open(default_tokenizer(), encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    whole, plain = tokenizer.encode_all([prose])[0], tokenizer.encode_all

    def fickle(texts):  # made up for the test: short pieces of text get other ids
        return [np.maximum(ids - 1, 0) if len(text) < 60 else ids for text, ids in zip(texts, plain(texts))]

    tokenizer.encode_all = fickle
    assert np.array_equal(encode_texts(pa.array([prose]), tokenizer, {}, {})[0], whole)


def test_repeated_rows_and_an_empty_table(spark, docs):
    twice = docs(["one two"]).unionByName(docs(["one two"]))
    assert len(encode_documents(twice, default_tokenizer()).collect()) == 2
    assert encode_documents(docs(["one"]).limit(0), default_tokenizer()).collect() == []

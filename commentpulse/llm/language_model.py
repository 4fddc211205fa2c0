"""Score texts with a bigram language model held in a log-frequency Bloom filter.

An n-gram's count is quantised to a level on a logarithmic scale, and the pairs
(n-gram, 1) to (n-gram, level) are put into the filter.  Probing the levels in turn
until one is absent gives the count back, at most a little too high.

The filter is cut into stretches by n-gram hash.  Each stretch is sized for the n-grams
it holds, so false counts are as rare in a large corpus as in a small one, and there are
as many stretches as the corpus needs.  Batches of texts send their n-grams to the
stretches and get the levels back, so no task ever holds the whole filter.  A word that
stands in every text is one entry per batch, with its count summed beforehand.  The exact
counts of single words are sent back with the levels.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.exchange import map_batches, read_rows, settle
from commentpulse.llm.wordhash import hash_words, mix, random_odds

_LEVELS, _BASE = 24, 2.0
_HASHES, _ENTRY_BITS = 3, 12.4  # an absent n-gram passes a probe one time in a hundred
_END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
_BIGRAM = 0.4  # weight of the bigram estimate where the first word is known


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after every text, and the owner of each token."""
    words = hash_words(texts)
    return np.insert(words.hashes, words.bounds[1:], _END), np.repeat(np.arange(len(texts)), np.diff(words.bounds) + 1)


def _bigrams(tokens: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word with the word before it in the same text, and the later word's position."""
    at = np.flatnonzero(owner[1:] == owner[:-1]) + 1
    return mix(tokens[at - 1] * np.uint64(0xD6E8FEB86659FD93) + tokens[at]), at


def _bits(grams: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit positions of every n-gram at one level."""
    seeds = mix(grams ^ random_odds(_LEVELS + 1, 5)[level])
    return np.stack([(seeds * f >> np.uint64(20)) % np.uint64(size) for f in random_odds(_HASHES, 21)]).astype(np.int64)


class CountFilter:
    """Quantised counts of distinct n-grams; ``data`` has one bit per position."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        levels = np.where(counts > 0, np.minimum(1 + np.floor(np.log2(np.maximum(counts, 1))), _LEVELS), 0)
        self.size = 64 + int(_ENTRY_BITS * levels.sum())
        bits = np.zeros(self.size, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            bits[_bits(grams[levels >= level], level, self.size)] = True
        self.data = np.packbits(bits, bitorder="little")

    def levels(self, grams: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(grams), np.uint8), np.arange(len(grams))
        for level in range(1, _LEVELS + 1):
            at = _bits(grams[left], level, self.size)
            left = left[(self.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0)]
            if not len(left):
                break
            found[left] = level
        return found


# Middle of each level.
_COUNTS = np.array([0.0, 1.0, *(1.4 * _BASE ** np.arange(1, _LEVELS))])


def _pack_texts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row for the whole batch, known by a random number."""
    bounds = pa.array([0, batch.num_rows], pa.int32())
    return pa.record_batch({"batch": pa.array([uuid.uuid4().int >> 65], pa.int64()), **{
        name: pa.ListArray.from_arrays(bounds, batch[name]) for name in ("doc_id", "text", "learn")}})


def _send_grams(batch: pa.RecordBatch, stretches: int) -> pa.RecordBatch:
    """Every packed batch's distinct words and bigrams by stretch, with their training counts."""
    rows = []
    for key, texts, learn in zip(batch["batch"].to_pylist(), batch["text"], batch["learn"]):
        tokens, owner = _tokens(texts.values)
        pairs, later = _bigrams(tokens, owner)
        learn, columns = learn.values.to_numpy(zero_copy_only=False).astype(bool)[owner], []
        for grams, weight in ((tokens, learn), (pairs, learn[later])):
            names, at = np.unique(grams, return_inverse=True)
            cuts = np.searchsorted((names >> np.uint64(32)) * np.uint64(stretches) >> np.uint64(32), np.arange(stretches + 1))
            times = np.bincount(at, weight, len(names)).astype(np.uint32)
            columns += [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])] for x in (names, times)]
        rows += [(key, i, *x) for i, x in enumerate(zip(*columns)) if x[0] or x[2]]
    names = ("batch", "stretch", "words", "word_times", "pairs", "pair_times")
    kinds = (pa.int64(), pa.int32(), *[pa.binary()] * 4)
    return pa.record_batch({n: pa.array(x, k) for n, k, x in zip(names, kinds, zip(*rows))})


def _join(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


def _split(values: np.ndarray, column: pd.Series) -> list[bytes]:
    """Bytes of ``values`` for each row of a column of packed 64-bit n-grams."""
    return [x.tobytes() for x in np.split(values, np.cumsum(column.map(len).to_numpy() // 8)[:-1])]


def _probe(group: pd.DataFrame) -> pd.DataFrame:
    """Build one stretch of the filter and look up what every batch has sent to it."""
    words, pairs = _join(group["words"], np.uint64), _join(group["pairs"], np.uint64)
    names, at = np.unique(np.concatenate([words, pairs]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([_join(group["word_times"], np.uint32), _join(group["pair_times"], np.uint32)]), len(names))
    levels, single = CountFilter(names, counts).levels(names)[at], counts[np.unique(at[:len(words)])]
    first = np.arange(len(group)) == 0  # carries the stretch's totals
    return pd.DataFrame({"batch": group["batch"], "stretch": group["stretch"], "total": first * int(single.sum()), "distinct": first * int((single > 0).sum()),
                         "exact": _split(counts[at[:len(words)]].astype(np.int64), group["words"]), "words": _split(levels[:len(words)], group["words"]), "pairs": _split(levels[len(words):], group["pairs"])})


def score_texts(documents: DataFrame, learn: Column, filter_bytes: int = 16 << 20) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every text.

    The rows where ``learn`` holds are the training texts.  ``base_score`` is the log10
    probability by add-one smoothed word counts, ``score`` by the bigram model.
    Null and empty texts consist of the end token.  ``filter_bytes`` bounds a
    stretch of the filter; a larger corpus gets more stretches.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text", learn.alias("learn"))
    # A text of n bytes has at most n + 2 words, ends and bigrams; each takes under two bytes of filter.
    entries = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 2)).first()[0] or 0
    stretches = max(64, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-2 * entries // filter_bytes))
    batches = settle(map_batches(texts, _pack_texts, "batch long, doc_id array<long>, text array<string>, learn array<boolean>", 6 << 20), "batches", rows_at_once=4)
    sent = map_batches(batches, lambda batch: _send_grams(batch, stretches),
                       "batch long, stretch int, words binary, word_times binary, pairs binary, pair_times binary", 6 << 20)
    levels = settle(sent.groupBy("stretch").applyInPandas(
        _probe, "batch long, stretch int, total long, distinct long, exact binary, words binary, pairs binary"), "levels")
    n, v = levels.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def score(packed: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("stretch")
        single, double = (_COUNTS[np.frombuffer(b"".join(found[c].to_pylist()), np.uint8)] for c in ("words", "pairs"))
        ids, texts = (packed[c].combine_chunks().flatten() for c in ("doc_id", "text"))
        tokens, owner = _tokens(texts)
        at = np.unique(tokens, return_inverse=True)[1]
        single, exact = single[at], np.frombuffer(b"".join(found["exact"].to_pylist()), np.int64)[at]
        chance = (single + 1) / (n + v + 1)
        pairs, later = _bigrams(tokens, owner)
        double, before = double[np.unique(pairs, return_inverse=True)[1]], single[later - 1]
        known = before > 0
        ratio = np.minimum(double, before)[known] / before[known]
        chance[later[known]] = _BIGRAM * ratio + (1 - _BIGRAM) * chance[later[known]]
        return pa.table({"doc_id": ids, "n_tokens": np.bincount(owner, minlength=len(ids)).astype(np.int64),
                         "n_known": np.bincount(owner, exact > 0, len(ids)).astype(np.int64),
                         "base_score": np.bincount(owner, np.log10((exact + 1) / (n + v + 1)), len(ids)),
                         "score": np.bincount(owner, np.log10(chance), len(ids))})

    scored = (batches.select("batch", "doc_id", "text").groupBy("batch")
              .cogroup(levels.select("batch", "stretch", "exact", "words", "pairs").groupBy("batch"))
              .applyInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double"))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one seventh of the ids, by hash, is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_texts(read_rows(spark, tables_dir, "documents", "doc_id", "text"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Rank documents for search items by scanning every text with one automaton of all the items' terms.

There is no index of the documents.  An Aho-Corasick automaton holds every item
term between two guard spaces, so it finds whole terms only, and counts them in
one walk over the text; each term leads to the items that ask for it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentpulse.llm.best import NONE, BestPerRow
from commentpulse.llm.exchange import map_batches, read_rows, settle
from commentpulse.llm.wordhash import text_bytes, word_starts

BEST = 50
_BLOCK_BYTES = 4 << 20  # of item text that one automaton holds
_CELLS = 4_000_000
_COUNTS = "doc_id long, n long, terms array<int>, times array<long>"
_RESULT = "item_id long, rank int, doc_id long, score long"

# ASCII letters fold to lower case, digits and all bytes above ASCII stay, the rest separates terms.
_FOLD = np.array([b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_FOLD[65:91] += 32


def fold(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes with single-byte spaces for separators, and where each text starts and ends."""
    data, bounds = text_bytes(texts)
    return _FOLD[data], bounds


def term_numbers(folded: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many terms each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(word_starts(folded != 32, bounds))])[bounds])


class ItemTerms:
    """The distinct terms of a block of items, and the items that each term belongs to."""

    def __init__(self, items: list[tuple[int | None, list[str]]]):
        self.item_ids, owners = [i for i, _ in items], {}
        for at, (_, texts) in enumerate(items):
            folded, _ = fold(pa.array([" ".join(texts)]))
            for term in set(folded.tobytes().split()):
                owners.setdefault(term, []).append(at)
        self.terms = sorted(owners)
        self.sizes = np.array([len(owners[t]) for t in self.terms], np.int64)
        self.owners = np.array([at for t in self.terms for at in owners[t]], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def automaton(self) -> ahocorasick.Automaton:
        made = ahocorasick.Automaton()
        for at, term in enumerate(self.terms):
            made.add_word(f" {term.decode('latin-1')} ", at)
        made.make_automaton()
        return made


@lru_cache(maxsize=1)
def _automaton(terms) -> ahocorasick.Automaton:
    """Built once per Python worker from the broadcast terms."""
    return terms.value.automaton()


def count_terms(documents: DataFrame, terms) -> DataFrame:
    """(doc_id, n, terms, times): each text's number of terms, and how often the broadcast terms stand in it."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        folded, bounds = fold(batch["text"])
        automaton, found = _automaton(terms), []
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            text = f" {folded[a:b].tobytes().decode('latin-1')} "  # one character per byte
            found.append(Counter(map(itemgetter(1), automaton.iter(text))))
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        keys, times = (pa.array([x for f in found for x in part(f)], kind)
                       for part, kind in ((dict.keys, pa.int32()), (dict.values, pa.int64())))
        return pa.record_batch({"doc_id": batch["doc_id"], "n": pa.array(term_numbers(folded, bounds), pa.int64()),
                                "terms": pa.ListArray.from_arrays(ends, keys), "times": pa.ListArray.from_arrays(ends, times)})

    return map_batches(documents, count, _COUNTS, 8 << 20)


def _score(counts: DataFrame, terms, weights: np.ndarray, n_documents: int, n_terms: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item within every task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = terms.value
        items = len(own.item_ids)
        best = BestPerRow(items, k)
        step = max(1, _CELLS // max(items, len(own.owners)))
        for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
            n = batch["n"].to_numpy()
            sizes = batch["terms"].value_lengths().to_numpy()
            term, times = (batch[c].flatten().to_numpy() for c in ("terms", "times"))
            document = np.repeat(np.arange(len(n)), sizes)
            length = 50 + 50 * n * n_documents // n_terms
            gain = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[document]))
            reach = own.sizes[term]
            at = np.repeat(own.starts[term] - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
            cell = own.owners[at] * len(n) + np.repeat(document, reach)
            # Sums stay far below 2 ** 53, so adding them as doubles is exact.
            scores = np.bincount(cell, np.repeat(gain, reach), items * len(n)).astype(np.int64).reshape(items, len(n))
            scores[scores == 0] = NONE
            best.add(scores, batch["doc_id"].to_numpy())
        item, score, ids = best.result()
        yield pa.record_batch({"item_id": pa.array([own.item_ids[i] for i in item.tolist()], pa.int64()),
                               "doc_id": pa.array(ids, pa.int64()), "score": pa.array(score, pa.int64())})

    return counts.mapInArrow(run, "item_id long, doc_id long, score long")


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[str]]]]:
    """The items in blocks of bounded text, read one partition at a time."""
    block, size = [], 0
    for item_id, texts in items.groupBy("item_id").agg(F.collect_set("text")).toLocalIterator():
        block.append((item_id, texts))
        size += sum(map(len, texts)) + 100
        if size > _BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def ranked_search(documents: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents of every item.

    Terms are runs of ASCII letters, digits and characters above ASCII; A-Z are
    folded to lower case.  Rare terms weigh more, repeats count ever less, and long
    documents are held back; all sums are integers.  Equal scores go to the smaller
    doc_id.  Documents without an id take no part; null and empty texts are never
    found.  Repeated document rows are ranked one by one.  Rows of one item_id (null
    included) form one item, and an item without terms finds nothing.  Items are
    taken in blocks of bounded size, each with its own scan of the documents.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text").where("doc_id is not null")
    found = spark.createDataFrame([], _RESULT)
    for block in _item_blocks(items.select("item_id", "text")):
        own = ItemTerms(block)
        terms = spark.sparkContext.broadcast(own)
        counts = settle(count_terms(documents, terms), "term-counts")
        n_documents, n_terms = counts.select(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n_documents or not own.terms:
            continue
        held = np.zeros(len(own.terms), np.int64)
        for term, number in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held[term] = number  # one row per item term
        weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * d + 1))) for d in held.tolist()], np.int64)
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        found = found.unionByName(
            _score(counts, terms, weights, n_documents, n_terms, k).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return found


def ranked_search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, over the whole corpus."""
    return ranked_search(read_rows(spark, tables_dir, "documents", "doc_id", "text"),
                         read_rows(spark, tables_dir, "benchmark", "item_id", "text"))

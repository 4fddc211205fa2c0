"""Pack tokenised documents into training sequences of a fixed length with little padding.

Harmonic packing: a piece longer than 1/(j+1) of a sequence and at most 1/j
belongs to class j, and every j pieces of a class fill one sequence, so workers
fill sequences without looking for room.  Documents are cut so that pieces
nearly fill their class's share.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentpulse.llm.exchange import bounded, read_rows, settle
from commentpulse.session import ship_package

SEQUENCE = 4096
END_OF_TEXT = 2
_FULL_ENOUGH = 0.97  # of a class's share of a sequence
_SMALL_CLASS = 16  # pieces this small waste little whatever their length
# The tokenizer's word rule, and a faster form of it for texts without odd characters.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_PLAIN_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
_MOST_CACHED = 1_000_000


@lru_cache(maxsize=1)
def _odd_characters() -> frozenset[str]:
    """Numbers that aren't decimal digits, and control characters that Python calls white space."""
    numbers = (chr(i) for i in range(sys.maxunicode + 1) if chr(i).isnumeric() and not chr(i).isdecimal())
    return frozenset(numbers) | frozenset("\x1c\x1d\x1e\x1f")


class WordTokenizer:
    """Token ids of whole texts by a BPE tokenizer with word-end marks, encoding each distinct word once.

    Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for t, i in vocabulary.items() if t.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.bounds = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        parts = [" ".join(words[at:at + 5000]) for at in range(0, len(words), 5000)]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)])
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) != len(words):
            raise ValueError("the tokenizer doesn't mark the end of every word")
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.bounds = np.concatenate([self.bounds, stops + len(self.ids)])
        self.ids = np.concatenate([self.ids, ids])

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        split = []
        for text in texts:
            if "<|" in text or "Σ" in text or "İ" in text:  # marks of its own; letters whose lower case depends
                split.append(None)
                continue
            text = unicodedata.normalize("NFC", text).lower()
            split.append((_PLAIN_PIECE if _odd_characters().isdisjoint(text) else _PIECE).findall(text))
        words = list(chain.from_iterable(filter(None, split)))
        if len(self.known) > _MOST_CACHED:
            self._forget()
        if new := set(words).difference(self.known):
            self._learn(sorted(new))
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.bounds[at + 1] - self.bounds[at]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.bounds[at] - stops[:-1], sizes)]
        found, word = [], 0
        for text, own in zip(texts, split):
            if own is None:
                found.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32))
            else:
                found.append(ids[stops[word]:stops[word + len(own)]])
                word += len(own)
        return found


@lru_cache(maxsize=1)
def shared_tokenizer(definition: str) -> WordTokenizer:
    """One per Python worker, so that later tasks know the words of earlier ones."""
    return WordTokenizer(definition)


def cut_lengths(n: int) -> list[tuple[int, int]]:
    """(length, class) of the pieces of a document of ``n`` tokens, in order."""
    pieces = [(SEQUENCE, 1)] * (n // SEQUENCE)
    n %= SEQUENCE
    while n:
        j = SEQUENCE // n
        if j >= _SMALL_CLASS or n * j >= _FULL_ENOUGH * SEQUENCE:
            return [*pieces, (n, j)]
        pieces.append((SEQUENCE // (j + 1), j + 1))
        n -= SEQUENCE // (j + 1)
    return pieces


def tokenised_pieces(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Cut every document's token ids (with the end id) into classed pieces; a null text has only the end id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, part = shared_tokenizer(definition.value), Counter(), TaskContext.get().partitionId()
        for batch in (part for whole in batches for part in bounded(whole, 4 << 20)):
            for at in range(0, batch.num_rows, 500):
                rows, ids = [], []
                texts = [t or "" for t in batch["text"].slice(at, 500).to_pylist()]
                for doc_id, tokens in zip(batch["doc_id"].slice(at, 500).to_pylist(), tokenizer.encode_all(texts)):
                    tokens, start = np.append(tokens, np.int32(END_OF_TEXT)), 0
                    for length, kind in cut_lengths(len(tokens)):
                        own = tokens[start:start + length]
                        rows.append((doc_id, start, length, zlib.crc32(own.astype("<u4")), len(tokens), kind, part, seen[kind]))
                        start, seen[kind] = start + length, seen[kind] + 1
                    ids.append(tokens)
                columns = dict(zip(("doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "part", "place"),
                                   (pa.array(c, pa.int64()) for c in zip(*rows))))
                columns["ids"] = pa.ListArray.from_arrays(
                    np.cumsum([0, *(r[2] for r in rows)]).astype(np.int32), np.concatenate(ids).astype(np.int32))
                yield pa.record_batch(columns)

    ship_package(documents.sparkSession)
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class long, part long, place long, ids array<int>")


def _fit_rest(rest: pd.DataFrame) -> pd.DataFrame:
    """First-fit, longest first, for the few pieces that fill no whole sequence of their class."""
    rest = rest.sort_values(["length", "class", "rank"], ascending=[False, True, True]).reset_index(drop=True)
    room, chosen, slots = [], [], []
    for length in rest["length"]:
        at = next((i for i, (free, _) in enumerate(room) if free >= length), len(room))
        if at == len(room):
            room.append((SEQUENCE, 0))
        chosen.append(at)
        slots.append(room[at][1])
        room[at] = (room[at][0] - length, room[at][1] + 1)
    return rest.assign(sequence_id=chosen, slot=slots)[["class", "rank", "sequence_id", "slot"]]


def pack_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Every piece with its place: (doc_id, start, length, ids_crc32, doc_tokens, ids, sequence_id, offset).

    Each token id lies in exactly one piece; the pieces of a sequence follow
    each other without gaps from offset 0.  Repeated documents are packed each time.
    """
    pieces = settle(tokenised_pieces(documents, tokenizer_file), "pieces")
    counts = pieces.groupBy("class", "part").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("class")
    # Stored, so that Spark knows its size: while it is small, the join leaves the token ids where they are.
    counts = settle(counts.select("class", "part", F.sum("n").over(by_class).alias("total"),
                                  (F.sum("n").over(by_class.orderBy("part")) - F.col("n")).alias("before")), "counts")
    ranked = pieces.join(counts, ["class", "part"]).withColumn("rank", F.col("place") + F.col("before"))
    whole = F.floor(F.col("rank") / F.col("class")) < F.floor(F.col("total") / F.col("class"))
    # Fewer than j pieces of each class j are left: some thousands at most, at any input size.
    rest = (ranked.where(~whole).select("class", "rank", "length").groupBy()
            .applyInPandas(_fit_rest, "class long, rank long, sequence_id long, slot long"))
    own_id = F.col("class") * F.lit(1 << 40) + F.floor(F.col("rank") / F.col("class"))
    placed = ranked.where(whole).withColumns({"sequence_id": own_id, "slot": F.col("rank") % F.col("class")}).unionByName(
        ranked.where(~whole).join(rest, ["class", "rank"]).select(*ranked.columns, "sequence_id", "slot"))
    before = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "sequence_id",
                         (F.sum("length").over(before) - F.col("length")).alias("offset"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(read_rows(spark, tables_dir, "documents", "doc_id", "text"), default_tokenizer()).drop("ids")

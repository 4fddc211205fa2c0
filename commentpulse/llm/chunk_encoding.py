"""Encode texts with a BPE tokenizer, reusing the ids of chunks that documents share, and decode them again.

A rolling hash over the last 32 bytes decides where a text is cut, so equal
passages are cut alike wherever they stand.  The chunks that most documents share
are encoded once for all and broadcast; every task keeps the others that it
meets.  The words around each cut are encoded again in one piece, which replaces
what the two chunks have there; where the words further out differ from the
chunks', the two chunks are encoded as one.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.exchange import SMALL_BATCH, bounded, map_batches, read_rows
from commentpulse.llm.packing import WordTokenizer, default_tokenizer, shared_tokenizer
from commentpulse.llm.wordhash import SPACE, mix, text_bytes, word_starts
from commentpulse.session import ship_package

_BITS = 10  # a cut every 1,024 bytes on average
_LEAST = 256  # bytes between cuts
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
_COMMON = 16_384  # chunks whose ids are broadcast, about a kilobyte each
_MOST_KNOWN = 50_000  # chunks that a task keeps


def rolling_hash(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes that end at each byte; older bytes are shifted out."""
    rolled = _GEAR[data]
    for shift in (1, 2, 4, 8, 16):
        rolled[shift:] += rolled[:-shift] << np.uint32(shift)
    return rolled


class Cut(NamedTuple):
    at: int
    first: int  # the words from here
    last: int  # to here are encoded again


def find_cuts(data: np.ndarray, bounds: np.ndarray) -> list[list[Cut]]:
    """Where to cut each text: at whole characters, with a full word to each side that no other cut touches."""
    found = [[] for _ in bounds[1:]]
    starts = np.flatnonzero(word_starts(~SPACE[data], bounds))
    at = np.flatnonzero(rolling_hash(data)[:-1] >> np.uint32(32 - _BITS) == 0) + 1
    at = at[data[at] & 0xC0 != 0x80]
    word = np.searchsorted(starts, at)
    at, word = (x[(word >= 2) & (word + 1 < len(starts))] for x in (at, word))
    text = np.searchsorted(bounds, at, side="right") - 1
    first, last = starts[word - 2], starts[word + 1]
    own = (first >= bounds[text]) & (last < bounds[text + 1])
    for i, cut in zip(text[own].tolist(), map(Cut, *(x[own].tolist() for x in (at, first, last)))):
        before = found[i][-1] if found[i] else Cut(int(bounds[i]), 0, int(bounds[i]))
        if cut.at - before.at >= _LEAST and cut.first >= before.last:
            found[i].append(cut)
    return found


def _agree(tokenizer: WordTokenizer, tail: np.ndarray, head: np.ndarray, joint: np.ndarray) -> bool:
    """Whether the outermost words around a cut come out as they do in their own chunks."""
    first, last = np.flatnonzero(tokenizer.ends[tail]), np.flatnonzero(tokenizer.ends[head][:-1])
    if not len(first):
        return False
    word, start = first[0] + 1, last[-1] + 1 if len(last) else 0
    return np.array_equal(joint[:word], tail[:word]) and np.array_equal(joint[start - len(head):], head[start:])


def _chunks(bounds: np.ndarray, cuts: list[list[Cut]]) -> list[list[tuple[int, int]]]:
    """Start and end of every chunk of every text; an empty text has one empty chunk."""
    edges = ([a, *(c.at for c in own), b] for a, b, own in zip(bounds[:-1].tolist(), bounds[1:].tolist(), cuts))
    return [list(zip(e[:-1], e[1:])) for e in edges]


def _digest(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16).digest()


def encode_texts(texts: pa.Array, tokenizer: WordTokenizer, known: dict[bytes, np.ndarray], common: dict[bytes, np.ndarray]) -> list[np.ndarray]:
    """The token ids of every text; chunks that are in neither dictionary are encoded and added to ``known``."""
    data, bounds = text_bytes(texts)
    cuts, done, todo = find_cuts(data, bounds), [None] * len(texts), list(range(len(texts)))

    def encode(spans: list[tuple[int, int]]) -> list[np.ndarray]:
        return tokenizer.encode_all([data[a:b].tobytes().decode() for a, b in spans])

    while todo:
        chunks = _chunks(bounds, cuts)
        names = {span: _digest(data[slice(*span)].tobytes()) for i in todo for span in chunks[i]}
        new = {name: span for span, name in names.items() if name not in common and name not in known}
        known.update(zip(new, encode(list(new.values()))))
        joints = iter(encode([s for i in todo for c in cuts[i] for s in ((c.first, c.at), (c.at, c.last), (c.first, c.last))]))
        again = []
        for i in todo:
            ids = [common[name] if (name := names[span]) in common else known[name] for span in chunks[i]]
            parts, head, agreed = [], 0, []
            for cut, own, after in zip(cuts[i], ids, ids[1:]):
                left, right, joint = next(joints), next(joints), next(joints)
                if (_agree(tokenizer, left, right, joint) and np.array_equal(own[len(own) - len(left):], left)
                        and np.array_equal(after[:len(right)], right)):
                    agreed.append(cut)
                parts += [own[head:len(own) - len(left)], joint]
                head = len(right)
            if len(agreed) == len(cuts[i]):
                done[i] = np.concatenate([*parts, ids[-1][head:]])
            else:
                cuts[i] = agreed
                again.append(i)
        todo = again
    return done


def common_chunks(documents: DataFrame, definition) -> dict[bytes, np.ndarray]:
    """The ids of the chunks that occur most often, more than once at least, by their digests."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = text_bytes(batch["text"])
        found = Counter(_digest(data[a:b].tobytes()) for own in _chunks(bounds, find_cuts(data, bounds)) for a, b in own)
        return pa.record_batch({"chunk": pa.array(found, pa.binary()), "n": pa.array(found.values(), pa.int64())})

    counts = map_batches(documents, count, "chunk binary, n long", 4 << 20).groupBy("chunk").agg(F.sum("n").alias("n")).where("n > 1")
    names = documents.sparkSession.sparkContext.broadcast({r.chunk for r in counts.orderBy(F.desc("n"), "chunk").limit(_COMMON).collect()})

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = set(names.value)
        for batch in (part for whole in batches for part in bounded(whole, 4 << 20)):
            data, bounds = text_bytes(batch["text"])
            found = {}
            for a, b in (span for own in _chunks(bounds, find_cuts(data, bounds)) for span in own):
                if (name := _digest(text := data[a:b].tobytes())) in wanted:
                    wanted.remove(name)
                    found[name] = text.decode()
            yield pa.record_batch({"chunk": pa.array(found, pa.binary()), "text": pa.array(found.values(), pa.string())})

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = shared_tokenizer(definition.value).encode_all(batch["text"].to_pylist())
        return pa.record_batch({"chunk": batch["chunk"], "ids": pa.array([i.tobytes() for i in ids], pa.binary())})

    texts = documents.mapInArrow(pick, "chunk binary, text string").dropDuplicates(["chunk"])
    return {bytes(r.chunk): np.frombuffer(r.ids, np.int32) for r in map_batches(texts, encode, "chunk binary, ids binary", SMALL_BATCH).collect()}


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document row.

    ``ids`` are the token ids of the whole text without special tokens, as little-endian
    unsigned 32-bit integers; ``decoded`` is the text that the tokenizer makes of them.
    A null text is an empty one and has no ids.  Rows with a repeated or null doc_id are
    encoded one by one.  The tokenizer must mark the end of every word.
    """
    spark, documents = documents.sparkSession, documents.select("doc_id", "text")
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    common = spark.sparkContext.broadcast(common_chunks(documents, definition))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = shared_tokenizer(definition.value), {}
        for batch in (part for whole in batches for part in bounded(whole, 2 << 20) if part.num_rows):
            ids = encode_texts(batch["text"], tokenizer, known, common.value)
            decoded = [tokenizer.tokenizer.decode(i.tolist(), skip_special_tokens=False) for i in ids]
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
                                   "decoded": pa.array(decoded, pa.string())})
            if len(known) > _MOST_KNOWN:
                known.clear()

    return documents.mapInArrow(run, "doc_id long, ids binary, decoded string")


def chunk_encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    encoded = encode_documents(read_rows(spark, tables_dir, "documents", "doc_id", "text"), default_tokenizer())
    return encoded.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))

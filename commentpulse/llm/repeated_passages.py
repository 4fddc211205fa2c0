"""Remove passages of 35 and more words that also stand elsewhere in the corpus.

Every window of 35 words has an anchor, the smallest hash among its runs of
eight words, and equal windows have equal anchors.  Consecutive windows with one
anchor form a segment.  Segments whose anchor stands nowhere else are done at once, equal
segments are repeated as a whole, and one of each different text per anchor goes to a
reference shard.  There a suffix automaton of the shard's texts, with the number
of places where each state ends, is walked by the same texts: a match of 35 words that ends
in more than one place is a repeated window.  Shards are dealt by anchor, so
each text meets only the automaton that can match it.  An anchor with more
different texts than an automaton should hold has its windows counted by hash instead.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.exchange import map_batches, read_rows, settle
from commentpulse.llm.wordhash import _powers, hash_words, mix, rolling

WINDOW, _ANCHOR = 35, 8
_CROWDED = 8000  # different texts around one anchor; beyond it windows are matched by their hashes
_SEGMENT = "doc_id long, start int, windows int, how int"


class SuffixAutomaton:
    """All substrings of the added sequences, and in how many places each ends."""

    def __init__(self):
        self.next, self.link, self.length, self.ends = [{}], [-1], [0], [0]

    def _state(self, length: int, follow: dict, link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(0)
        return len(self.next) - 1

    def _split(self, p: int, word: int) -> int:
        """The state for the longest string at ``p`` plus ``word``, made by copying if needed."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word], p = copy, self.link[p]
        return copy

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word)
            else:
                p, last = last, self._state(self.length[last] + 1, {}, 0)
                while p >= 0 and word not in self.next[p]:
                    self.next[p][word], p = last, self.link[p]
                if p >= 0:
                    self.link[last] = self._split(p, word)
            self.ends[last] += 1

    def count(self) -> None:
        """Pass the places of longer strings on to their suffixes, once all sequences are in."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] += self.ends[state]

    def repeated(self, words: list[int], size: int) -> list[int]:
        """Starts of the ``size``-word windows of an added sequence that end in more than one place."""
        state, found = 0, []
        for i, word in enumerate(words):
            state = self.next[state][word]
            while self.length[self.link[state]] >= size:
                state = self.link[state]
            if i + 1 >= size and self.ends[state] > 1:
                found.append(i + 1 - size)
        return found


def _segments(words) -> tuple[np.ndarray, ...]:
    """(text, first word, windows, anchor, digest) of every segment of a batch of texts.

    The number of windows is negative where the anchor stands in the segment more than
    once, so that the segment may repeat its own windows."""
    n = len(words.hashes) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, np.uint64 if i > 2 else np.int64) for i in range(5))
    anchors = low = rolling(words.hashes, _ANCHOR)
    for step in (1, 2, 4, 8, WINDOW - _ANCHOR + 1 - 16):
        low = np.minimum(low[:-step], low[step:])
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    whole = np.flatnonzero(owner[:n] == owner[WINDOW - 1:])
    if not len(whole):
        return tuple(np.zeros(0, np.uint64 if i > 2 else np.int64) for i in range(5))
    new = np.flatnonzero(np.r_[True, (low[whole][1:] != low[whole][:-1]) | (owner[whole][1:] != owner[whole][:-1])])
    first, size = whole[new], np.diff(np.r_[new, len(whole)])
    up, down = _powers(1 << (len(words.hashes)).bit_length())
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[:len(words.hashes)], dtype=np.uint64)])
    digest = mix((sums[first + size + WINDOW - 1] - sums[first]) * down[first] + size.astype(np.uint64))
    reach = size + WINDOW - _ANCHOR
    start = np.cumsum(reach) - reach
    inside = anchors[np.repeat(first - start, reach) + np.arange(reach.sum())] == np.repeat(low[first], reach)
    text, often = owner[first], np.add.reduceat(inside, start, dtype=np.int64) > 1
    return text, first - words.bounds[text], np.where(often, -size, size), low[first], digest


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """For one range of anchors: 0 marks repeated segments, 1 and 2 those to compare in a shard."""
    anchor, digest = (np.concatenate([np.frombuffer(x, np.uint64) for x in group[c]]) for c in ("anchor", "digest"))
    doc = np.concatenate([np.frombuffer(x, np.int64) for x in group["doc_id"]])
    start, size = (np.concatenate([np.frombuffer(x, np.int32) for x in group[c]]) for c in ("start", "windows"))
    order = np.lexsort((start, doc, digest, anchor))
    anchor, digest, doc, start, size = (x[order] for x in (anchor, digest, doc, start, size))
    text_first = np.r_[True, (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])]
    text, place = np.cumsum(text_first) - 1, np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]]) - 1
    copies, different = np.bincount(text)[text], np.bincount(place, text_first)[place]
    ask, size = text_first & ((different > 1) | (size < 0)), np.abs(size)
    parts = [(copies > 1, np.zeros(len(doc), np.int32)), (ask, np.where(different > _CROWDED, 2, 1))]
    return pd.concat([pd.DataFrame({"doc_id": doc[m], "start": start[m], "windows": size[m], "how": how[m]}) for m, how in parts])


def _walk(group: pd.DataFrame) -> pd.DataFrame:
    """Build one shard's automaton and find the repeated windows of its own texts."""
    automaton, rows = SuffixAutomaton(), []
    texts = [np.frombuffer(x, np.int64).tolist() for x in group["words"]]
    for text in texts:
        automaton.add(text)
    automaton.count()
    for doc, start, text in zip(group["doc_id"], group["start"], texts):
        found = np.array(automaton.repeated(text, WINDOW), np.int64)
        for run in np.split(found, np.flatnonzero(np.diff(found) > 1) + 1) if len(found) else ():
            rows.append((doc, start + run[0], len(run), 0))
    return pd.DataFrame(rows, columns=["doc_id", "start", "windows", "how"]).astype("int64")


def repeated_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, start, windows): runs of word windows that also start elsewhere; doc_id is unique."""
    parts = max(64, 2 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, start, size, anchor, digest = _segments(hash_words(batch["text"], lower=False))
        part = ((anchor ^ (anchor << np.uint64(32))) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        cuts = np.searchsorted(part[order], np.arange(parts + 1).astype(np.uint64))
        used = [(p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        columns = {"doc_id": batch["doc_id"].to_numpy()[text], "start": start.astype(np.int32), "windows": size.astype(np.int32), "anchor": anchor, "digest": digest}
        return pa.record_batch({"part": pa.array([p for p, _, _ in used], pa.int32()), **{
            name: pa.array([x[order[a:b]].tobytes() for _, a, b in used], pa.binary()) for name, x in columns.items()}})

    def fetch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, rows = hash_words(batch["text"], lower=False), []
        windows = rolling(words.hashes, WINDOW)
        anchors = rolling(words.hashes, _ANCHOR)
        for doc, at, asks in zip(batch["doc_id"].to_pylist(), words.bounds.tolist(), batch["asks"].to_pylist()):
            for ask in asks:
                first, n = at + ask["start"], ask["windows"]
                if ask["how"] == 1:
                    key = anchors[first:first + WINDOW - _ANCHOR + 1].min()
                    rows.append((key, doc, ask["start"], words.hashes[first:first + n + WINDOW - 1].tobytes()))
                else:
                    rows += [(windows[first + i], doc, ask["start"] + i, None) for i in range(n)]
        key, doc, start, text = zip(*rows)
        return pa.record_batch({"key": np.array(key, np.uint64).view(np.int64), "doc_id": pa.array(doc, pa.int64()),
                                "start": pa.array(start, pa.int64()), "words": pa.array(text, pa.binary())})

    texts = documents.select("doc_id", "text")
    segments = settle(map_batches(texts, cut, "part int, doc_id binary, start binary, windows binary, anchor binary, digest binary")
                      .groupBy("part").applyInPandas(_compare, _SEGMENT), "segments")
    asks = segments.where("how > 0").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "how")).alias("asks"))
    pieces = settle(map_batches(texts.join(asks, "doc_id"), fetch, "key long, doc_id long, start long, words binary", 12 << 20), "pieces")
    crowded = pieces.where("words is null").select("key", "doc_id", "start")
    often = crowded.groupBy("key").count().where("count > 1").select("key")
    single = crowded.join(often, "key").select("doc_id", "start", F.lit(1).alias("windows"))
    pieces = pieces.where("words is not null")
    shards = max(64, pieces.count() // 3000)
    found = pieces.groupBy(F.pmod(F.xxhash64("key"), F.lit(shards)).alias("shard")).applyInPandas(_walk, _SEGMENT)
    return segments.where("how = 0").unionByName(found).select("doc_id", "start", "windows").unionByName(single)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, text): the words that no repeated window covers, joined by single spaces.

    All copies of a passage go, also the first.  Null texts have no words."""
    runs = repeated_windows(documents).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))

    def remove(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, found in zip(batch["text"], batch["runs"].to_pylist()):
            words = text.as_py().encode().split() if text.is_valid else []
            keep = np.ones(len(words), bool)
            for run in found or ():
                keep[run["start"]:run["start"] + run["windows"] + WINDOW - 1] = False
            kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        total, removed, kept = zip(*rows)
        return pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "text": pa.array(kept, pa.string())})

    return map_batches(documents.select("doc_id", "text").join(runs, "doc_id", "left"), remove, "doc_id long, n_words long, n_removed long, text string")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many were removed, and a digest of the text that stays."""
    cleaned = remove_repeated_passages(read_rows(spark, tables_dir, "documents", "doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))

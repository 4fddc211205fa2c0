"""Hard negatives for contrastive training: differently labelled vectors that score close to an anchor's positives.

Anchors and candidates meet in tiles of exact integers that are multiplied by
Strassen's recursion.  Every task keeps only the best few of each anchor, and
those of all tasks are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentpulse.llm.best import NONE, BestPerRow
from commentpulse.llm.exchange import read_rows

POSITIVES, NEGATIVES = 5, 3
_BASE = 32  # no side of a product this small is halved further
_ANCHORS = 4096  # that are broadcast at a time
_TILE = 1 << 21  # scores in a tile


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices of any shape, with seven half-sized products a level."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= _BASE:
        return np.einsum("ij,jk->ik", a, b)  # several times faster than @ for integers
    a, b = np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11)
    p3, p4 = strassen(a11, b12 - b22), strassen(a22, b21 - b11)
    p5, p6, p7 = strassen(a11 + a12, b22), strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


def scaled(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """floor(256 * x) of every component, one row per vector; shorter vectors end in zeros."""
    sizes, flat = vectors.value_lengths().to_numpy(), np.floor(256 * vectors.flatten().to_numpy().astype(np.float64)).astype(np.int64)
    width = max(width or 0, int(sizes.max(initial=0)))
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


class _Anchors:
    """One block of anchors, ordered by label."""

    def __init__(self, rows: pa.Table):
        rows = rows.combine_chunks().sort_by("label")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = scaled(pa.concat_arrays(rows["embedding"].chunks))


def _tiles(batches: Iterator[pa.RecordBatch], anchors: _Anchors) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, vectors) of the candidates, so many at a time that their scores fill one tile."""
    step = max(64, _TILE // len(anchors.ids))
    for batch in (b.slice(at, step) for b in batches for at in range(0, b.num_rows, step)):
        yield batch["vec_id"].to_numpy(), batch["label"].to_numpy(), scaled(batch["embedding"], anchors.vectors.shape[1])


def _product(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    if candidates.shape[1] > anchors.shape[1]:  # an anchor's missing components are zeros
        candidates = candidates[:, :anchors.shape[1]]
    return strassen(anchors, candidates.T)


def _positives(candidates: DataFrame, block, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = block.value
        best = BestPerRow(len(own.ids), k)
        for ids, labels, vectors in _tiles(batches, own):
            scores = np.full((len(own.ids), len(ids)), NONE)
            for label in np.unique(labels):
                here, first, last = np.flatnonzero(labels == label), *np.searchsorted(own.labels, [label, label + 1])
                if first < last:
                    scores[first:last, here] = _product(own.vectors[first:last], vectors[here])
            scores[own.ids[:, None] == ids] = NONE
            best.add(scores, ids)
        at, score, ids = best.result()
        yield pa.record_batch({"anchor_id": own.ids[at], "positive_id": ids, "positive_score": score})

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return (candidates.mapInArrow(run, "anchor_id long, positive_id long, positive_score long")
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))


def _negatives(candidates: DataFrame, block, windows, k: int) -> DataFrame:
    """``windows``: (anchor position, lowest, highest score) of every anchor and positive, in the order of their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, (at, low, high) = block.value, windows.value
        best = BestPerRow(len(at), k)
        for ids, labels, vectors in _tiles(batches, own):
            scores = _product(own.vectors, vectors)
            scores[own.labels[:, None] == labels] = NONE
            mine = scores[at]
            mine[(mine < low[:, None]) | (mine > high[:, None])] = NONE
            best.add(mine, ids)
        pair, score, ids = best.result()
        yield pa.record_batch({"pair": pair, "negative_id": ids, "negative_score": score})

    order = Window.partitionBy("pair").orderBy(F.desc("negative_score"), "negative_id")
    return (candidates.mapInArrow(run, "pair long, negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row that ``anchors`` picks.

    A score is the inner product of the vectors' components, each taken as
    floor(256 * x); sums must stay within 63 bits.  An anchor's positives are its
    highest-scoring other rows of the same label; for each of them, the negatives are
    the highest-scoring rows of other labels with a score between 50 % and 95 % of the
    positive's.  Equal scores go to the smaller vec_id.  Rows without an id or label, and
    vectors that are null, empty or hold null or non-finite components take no part; a
    shorter vector counts as ending in zeros.  A repeated row is a candidate each time,
    but an anchor once.
    Anchors are broadcast in blocks of bounded size, each meeting all rows; the candidates
    stay where they are read, in one task per core, so that few partial results arise.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
            .select("vec_id", F.col("label").cast("long").alias("label"), "embedding"))
    chosen = rows.where(anchors).dropDuplicates(["vec_id"])
    number = chosen.count()
    blocks = -(-number // _ANCHORS)
    candidates = rows.coalesce(max(1, spark.sparkContext.defaultParallelism))
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in range(blocks):
        own = _Anchors(chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == part).toArrow())
        if not len(own.ids):
            continue
        block = spark.sparkContext.broadcast(own)
        pairs = _positives(candidates, block, positives).drop("place").toPandas()  # a few rows per anchor of the block
        score, order = pairs["positive_score"].to_numpy(), np.argsort(own.ids)
        at = order[np.searchsorted(own.ids, pairs["anchor_id"], sorter=order)]
        windows = spark.sparkContext.broadcast((at, -(-score // 2), 95 * score // 100))
        known = spark.createDataFrame(pairs.assign(pair=range(len(pairs))), "anchor_id long, positive_id long, positive_score long, pair long")
        found = found.unionByName(_negatives(candidates, block, windows, negatives).join(known, "pair").select(*found.columns))
    return found


def hard_negative_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth vector.  A seventh of the labels is moved on by one, as noise."""
    rows = read_rows(spark, tables_dir, "embeddings", "vec_id", "embedding", "label")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 50 == 0)

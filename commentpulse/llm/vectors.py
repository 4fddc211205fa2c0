"""Near-duplicate groups and nearest neighbours among embedding vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentpulse.llm.best import NONE, BestPerRow
from commentpulse.llm.exchange import map_batches, read_rows, settle
from commentpulse.operators.graph import components
from commentpulse.llm.wordhash import mix, random_odds

COSINE = 0.93
_TABLES, _PROBES, _SCALE = 10, 12, 1.2
_BLOCK = 3000
_PAIRS = 50_000
_QUERIES = 1024  # that are broadcast at a time
_FAR = np.float64(1e150).view(np.int64)


def usable(vector: str = "embedding") -> Column:
    """Neither null nor zero, and every component a finite number."""
    infinite = float("inf")
    return (F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
            & F.exists(vector, lambda x: x != 0))


def _matrix(column) -> np.ndarray:
    return np.array([np.asarray(v, np.float64) for v in column])


# The 240 shortest vectors of the E8 lattice lead from a point to its nearest neighbours.
def _roots() -> np.ndarray:
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i in range(8) for j in range(i) for a, b in product((1, -1), repeat=2)]
    half = [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(whole + half, float)


def nearest_lattice_point(y: np.ndarray) -> np.ndarray:
    """Decode rows of 8 numbers to the closest E8 point: integers, or all halves, with an even sum."""

    def even(x: np.ndarray) -> np.ndarray:
        near = np.rint(x)
        odd = np.flatnonzero(near.sum(axis=1) % 2)
        worst = np.abs(x - near)[odd].argmax(axis=1)
        near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
        return near

    one, two = even(y), even(y - 0.5) + 0.5
    return np.where((((y - one) ** 2).sum(1) <= ((y - two) ** 2).sum(1))[:, None], one, two)


def _cells(unit: np.ndarray) -> np.ndarray:
    """(rows, tables, 1 + probes) cell keys: a vector's own cell first, then its nearest neighbours."""
    roots, found = _roots(), []
    for table in range(_TABLES):
        turn = np.random.default_rng(table).normal(size=(unit.shape[1], 8)) * _SCALE
        y = unit @ turn
        own = nearest_lattice_point(y)
        near = np.argsort(-((y - own) @ roots.T) * 2 + (roots**2).sum(1), axis=1, kind="stable")[:, :_PROBES]
        points = np.concatenate([own[:, None], own[:, None] + roots[near]], axis=1)
        doubled = np.rint(points * 2).astype(np.int64).view(np.uint64)
        found.append(mix((doubled * random_odds(8, table)).sum(axis=2, dtype=np.uint64)).view(np.int64) >> 32)
    return np.stack(found, axis=1).astype(np.int32)


def _linked(group: pd.DataFrame) -> pd.DataFrame:
    """Compare visitors with residents, cell by cell; a linked pair counts in one cell of one table only."""
    names, rows = np.unique(group["node"], return_index=True)
    ask, own = group[group["asks"]], group[~group["asks"]].sort_values("meeting")
    known = group.iloc[rows]
    cells, copies, unit = np.stack(known["cells"]).reshape(len(names), _TABLES, -1), known["copies"].to_numpy(), _unit(known["embedding"])
    asking, resident = np.searchsorted(names, ask["node"]), np.searchsorted(names, own["node"])
    first = np.searchsorted(own["meeting"], ask["meeting"])
    reach = np.searchsorted(own["meeting"], ask["meeting"], side="right") - first
    tables, stops, parts, at = ask["table"].to_numpy(), np.cumsum(reach), [np.zeros((2, 0), np.int64)], 0
    while at < len(ask):
        end = max(at + 1, int(np.searchsorted(stops, (stops[at - 1] if at else 0) + _PAIRS, side="right")))
        size = reach[at:end]
        a, table = np.repeat(asking[at:end], size), np.repeat(tables[at:end], size)
        b = resident[np.repeat(first[at:end] - np.cumsum(size) + size, size) + np.arange(size.sum())]
        close = (np.einsum("ij,ij->i", unit[a], unit[b]) >= COSINE) & (a != b)
        a, b, table, at = a[close], b[close], table[close], end
        forth, back = (cells[a] == cells[b][:, :, :1]).any(2), (cells[b] == cells[a][:, :, :1]).any(2)
        here = np.arange(len(a))
        new = ((forth | back).argmax(1) == table) & (~back[here, table] | (a < b))
        parts.append(np.stack([a[new], b[new]]))
    x, y = np.concatenate(parts, axis=1)
    n = (np.bincount(x, copies[y], len(names)) + np.bincount(y, copies[x], len(names))).astype(np.int64)
    low = np.arange(len(names))
    while len(x):  # hand the smallest node along the links until it has reached everyone
        before = low.copy()
        np.minimum.at(low, x, low[y])
        np.minimum.at(low, y, low[x])
        low = low[low]
        if (low == before).all():
            break
    return pd.DataFrame({"node": names, "other": names[low], "n": n})[n > 0]


def _unit(column) -> np.ndarray:
    x = _matrix(column)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def vector_groups(vectors: DataFrame) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors of one label with a cosine of at least 0.93 are linked.

    Random projections to eight dimensions are decoded to E8 lattice points in
    several tables; a vector meets those in its own cell and in the nearest
    cells around it.  Unusable vectors and those without a label have no links.
    Equal vectors are collapsed first; crowded cells are compared in blocks.
    """
    fit = vectors.where(F.col("label").isNotNull() & usable())
    distinct = settle(fit.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = _cells(_unit(batch["embedding"].to_numpy(zero_copy_only=False)))
        return pa.record_batch({"label": batch["label"].cast(pa.int64()), "node": batch["node"], "copies": batch["copies"],
                                "embedding": batch["embedding"], "cells": pa.array(list(cells.reshape(len(cells), -1)))})

    placed = settle(map_batches(distinct, place, "label long, node long, copies long, embedding array<float>, cells array<int>", 1 << 20), "cells")
    key = ["label", "table", "cell"]
    seats = placed.select("label", "node", F.posexplode("cells").alias("at", "cell")).select(
        "label", "node", "cell", F.floor(F.col("at") / (1 + _PROBES)).cast("int").alias("table"), (F.col("at") % (1 + _PROBES) == 0).alias("own"))
    crowd = seats.groupBy(*key).agg(F.count("*").alias("size"), F.max("own").alias("lived_in")).where("size > 1 and lived_in")
    blocks = F.ceil(F.col("size") / _BLOCK).cast("int")
    mine, others = F.pmod(F.xxhash64("node"), "blocks").cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    seats = seats.join(crowd, key).withColumn("blocks", blocks)
    meetings = (seats.select(*key, "node", F.lit(True).alias("asks"), mine.alias("block_a"), others.alias("block_b"))
                .unionByName(seats.where("own").select(*key, "node", F.lit(False).alias("asks"), others.alias("block_a"), mine.alias("block_b"))))
    meetings = settle(meetings.select("node", "table", "asks", F.xxhash64(*key, "block_a", "block_b").alias("meeting")), "meetings")
    batches = max(64, meetings.count() // 8000)  # many small cells share a batch of bounded size
    found = settle(meetings.join(placed.drop("label"), "node").groupBy(F.pmod("meeting", F.lit(batches)).alias("batch"))
                   .applyInPandas(_linked, "node long, other long, n long"), "links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    result = (distinct.join(counts, "node", "left").join(groups, "node", "left")
              .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id", "label", "embedding").join(result, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def vector_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of every vector of the corpus."""
    return vector_groups(read_rows(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))


class ProjectionForest:
    """Trees that halve a sample of vectors by random projections, level by level.

    ``depth`` levels give ``2 ** depth`` leaves per tree."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 5):
        random = np.random.default_rng(seed)
        self.depth, self.normals = depth, random.normal(size=(trees, depth, sample.shape[1])) / np.sqrt(sample.shape[1])
        self.cuts = np.zeros((trees, 1 << depth))  # node i has the children 2i and 2i + 1, from 1
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(depth):
                side = sample @ self.normals[tree, level]
                for n in range(1 << level, 2 << level):
                    inside = side[node == n]
                    self.cuts[tree, n] = np.median(inside) if len(inside) else 0.0
                node = 2 * node + (side > self.cuts[tree, node])

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """(rows, trees): the leaf of every vector in every tree."""
        node = np.ones((len(x), len(self.cuts)), np.int64)
        for tree, level in product(range(len(self.cuts)), range(self.depth)):
            node[:, tree] = 2 * node[:, tree] + (x @ self.normals[tree, level] > self.cuts[tree, node[:, tree]])
        return node - (1 << self.depth)

    def search(self, x: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The ``most`` leaves nearest to one vector, over all trees through one priority queue."""
        side, queue, found = self.normals @ x, [(0.0, t, 1) for t in range(len(self.cuts))], []
        while queue and len(found) < most:
            far, tree, node = heapq.heappop(queue)
            while node < 1 << self.depth:
                gap = side[tree, node.bit_length() - 1] - self.cuts[tree, node]
                heapq.heappush(queue, (far + gap * gap, tree, 2 * node + int(gap <= 0)))
                node = 2 * node + int(gap > 0)
            found.append((tree, node - (1 << self.depth)))
        return found


class _Queries:
    """One block of query vectors with the leaves that each of them visits."""

    def __init__(self, rows: pa.Table, forest: ProjectionForest, visits: int):
        self.ids, self.forest = rows["vec_id"].to_numpy(), forest
        self.vectors = _matrix(rows["embedding"].to_pylist())
        self.visited = np.zeros((len(forest.cuts), len(self.ids), 1 << forest.depth), bool)
        for i, x in enumerate(self.vectors):
            tree, leaf = np.array(forest.search(x, visits)).T
            self.visited[tree, i, leaf] = True

    def distances(self, ids: np.ndarray, x: np.ndarray, k: int, known: np.ndarray) -> np.ndarray:
        """(queries, rows): exact distances of those rows that may be among the ``k`` nearest,
        given the distance that is ``known`` to be enough; infinity elsewhere."""
        reached = np.zeros((len(self.ids), len(ids)), bool)
        for tree, leaf in enumerate(self.forest.leaves(x).T):
            reached |= self.visited[tree][:, leaf]
        reached &= self.ids[:, None] != ids
        sizes = (self.vectors**2).sum(1)[:, None] + (x**2).sum(1)
        far, error = sizes - 2 * self.vectors @ x.T, 1e-12 * sizes
        enough = known**2 * (1 + 1e-12)
        if len(ids) > k:
            enough = np.minimum(enough, np.partition(np.where(reached, far + error, np.inf), k - 1, axis=1)[:, k - 1])
        query, row = np.nonzero(reached & (far - error <= enough[:, None]))
        out = np.full(far.shape, np.inf)
        out[query, row] = np.sqrt(((self.vectors[query] - x[row]) ** 2).sum(axis=1))
        return out


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 10, trees: int = 4, leaf: int = 256,
                    share: float = 0.25, sample: int = 20_000) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of every query row, by Euclidean distance.

    The forest is fitted on at most ``sample`` rows, and every row is searched through it.
    A search visits ``share`` of all leaves: neighbours of weakly structured
    vectors are spread over many leaves.  Ties go to the smaller vec_id.
    Unusable vectors take no part.  Queries are broadcast in blocks of bounded size;
    every task reranks the rows in their leaves and passes on its ``k`` best only.
    """
    spark, result = vectors.sparkSession, "query_id long, vec_id long, score double"
    fit = vectors.where(usable()).select("vec_id", "embedding")
    n = fit.count()
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not n:
        return found
    picked = _matrix([r[0] for r in fit.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").collect()])
    depth = max(0, min(int(np.log2(n / leaf)) if n > leaf else 0, int(np.log2(len(picked) / 4)) if len(picked) > 4 else 0))
    forest, visits = ProjectionForest(picked, trees, depth), max(trees, round(share * trees * 2**depth))
    asked = fit.where(queries)
    blocks = -(-asked.count() // _QUERIES)
    rows = fit.coalesce(max(1, spark.sparkContext.defaultParallelism))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = block.value
            best = BestPerRow(len(own.ids), k)
            for batch in (b.slice(at, 2048) for b in batches for at in range(0, b.num_rows, 2048)):
                known = np.where(best.floor > NONE + 1, -best.floor, _FAR).view(np.float64)
                far = own.distances(batch["vec_id"].to_numpy(), _matrix(batch["embedding"].to_pylist()), k, known)
                # The bits of positive doubles are ordered as the numbers are.
                best.add(np.where(far < np.inf, -far.view(np.int64), NONE), batch["vec_id"].to_numpy())
            at, score, ids = best.result()
            yield pa.record_batch({"query_id": own.ids[at], "vec_id": ids, "score": (-score).view(np.float64)})

        return (rows.mapInArrow(run, result).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    for part in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == part).toArrow()
        if len(block):
            found = found.unionByName(search(spark.sparkContext.broadcast(_Queries(block, forest, visits))))
    return found


def nearest_vector_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_vectors(read_rows(spark, tables_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)

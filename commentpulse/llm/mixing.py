"""Mix the documents of several sources to target weights, in a fixed, evenly spread order.

The points of the golden-ratio sequence fall through the sources' cumulative
target shares, which names a source for every slot of the mix.  A slot's rank
among its source's slots picks one block of that source's shuffled words; all
blocks hold the same number of words, and a source that is wanted more than
once starts over with its first block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from commentpulse.llm.exchange import SMALL_BATCH, map_batches, read_rows, settle
from commentpulse.llm.wordhash import hash_words

WEIGHTS = (3.0, 1.0, 2.0)
EPOCHS = 1.5  # words of the mix for every word of the corpus
MOST_REPEATS = 2.0
BLOCK = 256
_CHUNK = 1 << 16
_DOCS_PER_BUCKET = 2000


def share_out(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Split ``total`` by weight with no part above ``most`` times its size; the excess
    goes to the other parts by weight until none is above."""
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    left = min(total, most * sum(sizes))
    while free:
        weight = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / weight >= most * sizes[i]}
        for i in over or free:
            targets[i] = most * sizes[i] if over else left * weights[i] / weight
        if not over:
            break
        left, free = left - sum(targets[i] for i in over), free - over
    return targets


def _schedule(spark: SparkSession, quotas: list[int]) -> DataFrame:
    """(slot, source, rank): every source i gets exactly the ranks 0 to quotas[i] - 1."""
    total = sum(quotas)
    reach = np.cumsum(quotas) / max(total, 1)

    def sources(start: int) -> np.ndarray:
        slots = np.arange(start, min(start + _CHUNK, total), dtype=np.uint64)
        points = (slots * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(11)) / float(1 << 53)  # i * golden ratio, mod 1
        return np.minimum(np.searchsorted(reach, points, side="right"), len(quotas) - 1)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [np.bincount(sources(s), minlength=len(quotas)) for s in batch["id"].to_pylist()]
        n = len(quotas)
        return pa.record_batch({"start": np.repeat(batch["id"].to_numpy(), n), "source": np.tile(np.arange(n), len(counts)),
                                "n": np.concatenate(counts).astype(np.int64)})

    def rank(batch: pa.RecordBatch) -> pa.RecordBatch:
        parts = []
        for start, before in zip(batch["start"].to_pylist(), batch["before"].to_pylist()):
            source, ranks = sources(start), None
            order = np.argsort(source, kind="stable")
            first = np.searchsorted(source[order], np.arange(len(quotas)))
            ranks = np.empty(len(source), np.int64)
            ranks[order] = np.arange(len(source)) - first[source[order]] + np.array(before)[source[order]]
            parts.append((np.arange(start, start + len(source)), source, ranks))
        slot, source, ranks = map(np.concatenate, zip(*parts))
        return pa.record_batch({"slot": slot, "source": source, "rank": ranks})

    chunks = settle(map_batches(spark.range(0, total, _CHUNK), count, "start long, source long, n long"), "slots")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("start").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    offsets = (chunks.withColumn("before", before).groupBy("start")
               .agg(F.transform(F.array_sort(F.collect_list(F.struct("source", "before"))), lambda x: x["before"]).alias("before")))
    spread = map_batches(offsets, rank, "slot long, source long, rank long")
    quota = F.element_at(F.array(*map(F.lit, quotas)).cast("array<long>"), F.col("source").cast("int") + 1)
    # The sequence can leave a source a few slots short or over: surplus slots stay
    # empty, and what is missing closes the mix.
    short = (chunks.groupBy("source").agg(F.sum("n").alias("n")).where(F.col("n") < quota)
             .select("source", F.explode(F.sequence("n", quota - 1)).alias("rank"))
             .select((F.lit(total) + F.col("rank")).alias("slot"), "source", "rank"))
    return spread.where(F.col("rank") < quota).unionByName(short)


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: float = EPOCHS) -> DataFrame:
    """(doc_id, size, source_size, target, epoch, taken, slot): one row per document and pass over its source.

    ``taken`` words (the first ones) of the document enter the mix at ``slot``; a document
    not taken at all has one row with 0 and a null slot.  Sources are ordered by
    code point with null last, and take ``weights`` in turn.  Their totals, one
    row per source, pass through the driver.  Null texts have no words.
    """
    spark = documents.sparkSession

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"doc_id": batch["doc_id"], "source": batch["source"],
                                "size": np.diff(hash_words(batch["text"]).bounds)})

    sizes = settle(map_batches(documents.select("doc_id", "source", "text"), count,
                               "doc_id long, source string, size long", SMALL_BATCH), "sizes")
    sizes = sizes.groupBy("doc_id").agg(F.max_by(F.struct("source", "size"), F.struct("size", "source")).alias("row")).select("doc_id", "row.*")
    totals = sorted(sizes.groupBy("source").agg(F.sum("size"), F.count("*")).collect(), key=lambda r: (r[0] is None, r[0] or ""))
    if not totals:
        return spark.createDataFrame([], "doc_id long, size long, source_size long, target double, epoch long, taken long, slot long")
    words = [r[1] for r in totals]
    targets = share_out(words, [weights[i % len(weights)] for i in range(len(words))], epochs * sum(words))
    goals = [min(round(t), int(MOST_REPEATS * n)) for t, n in zip(targets, words)]
    blocks = [-(-n // BLOCK) for n in words]
    quotas = [(g // n) * b + -(-(g % n) // BLOCK) if n else 0 for g, n, b in zip(goals, words, blocks)]
    sources = F.broadcast(spark.createDataFrame(
        [(i, r[0], n, t, g, max(b, 1)) for i, (r, n, t, g, b) in enumerate(zip(totals, words, targets, goals, blocks))],
        "s long, name string, source_size long, target double, goal long, blocks long"))

    # Each document's place in its source's shuffled line of words: within a hash
    # bucket first, then by the totals of the buckets before it.
    buckets = max(1, sum(r[2] for r in totals) // _DOCS_PER_BUCKET)
    order = F.xxhash64("doc_id")
    rows = (sizes.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("h", order).withColumn("bucket", F.pmod("h", F.lit(buckets))))
    line = Window.partitionBy("s", "bucket").orderBy("h", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    starts = rows.groupBy("s", "bucket").agg(F.sum("size").alias("n")).select(
        "s", "bucket", (F.sum("n").over(Window.partitionBy("s").orderBy("bucket")) - F.col("n")).alias("offset"))
    placed = settle(rows.withColumn("at", F.sum("size").over(line) - F.col("size")).join(starts, ["s", "bucket"])
                    .select("doc_id", "size", "s", "source_size", "target", (F.col("at") + F.col("offset")).alias("at")), "places")

    end = F.col("at") + F.col("size")
    pieces = (placed.where("size > 0").select("doc_id", "s", "at", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("at") / BLOCK), F.floor((end - 1) / BLOCK))).alias("block")))
    slots = (_schedule(spark, quotas).withColumnRenamed("source", "s").join(sources, "s")
             .withColumn("block", F.col("rank") % F.col("blocks")).withColumn("epoch", F.floor(F.col("rank") / F.col("blocks")))
             .select("s", "block", "epoch", "slot", (F.col("goal") - F.col("epoch") * F.col("source_size")).alias("stop")))
    taken = F.greatest(F.lit(0), F.least("end", (F.col("block") + 1) * BLOCK, "stop") - F.greatest("at", F.col("block") * BLOCK))
    used = (pieces.join(slots, ["s", "block"]).withColumn("taken", taken).where("taken > 0")
            .groupBy("doc_id", "epoch").agg(F.sum("taken").alias("taken"), F.min("slot").alias("slot")))
    return placed.select("doc_id", "size", "source_size", "target").join(used, "doc_id", "left").fillna(0, ["taken", "epoch"])


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words the mix takes of it."""
    plan = plan_mix(read_rows(spark, tables_dir, "documents", "doc_id", "source", "text"))
    return plan.groupBy("doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mix itself, in its order, with the documents' own columns.

    A document taken twice has two rows; where a source's target ends inside a
    document, its text stops after the last taken word and ``n_chars`` follows.
    Rows with one doc_id are one document to the plan, of the longest row's size, and
    each of them enters the mix wherever it does; rows without an id are left out."""
    names, schema = documents.columns, documents.schema
    plan = plan_mix(documents).where("taken > 0").select("doc_id", "slot", F.when(
        F.col("taken") < F.col("size"), F.col("taken")).alias("kept"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns, texts = dict(zip(names, batch["row"].flatten())), None
        for i in np.flatnonzero(batch["kept"].is_valid()):
            texts = texts or columns["text"].to_pylist()
            words = hash_words(columns["text"].slice(i, 1))
            texts[i] = words.data[:words.ends[:batch["kept"][i].as_py()].max(initial=0)].tobytes().decode()
        if texts:
            columns["text"] = pa.array(texts, columns["text"].type)
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts]).cast(columns["n_chars"].type)
        return pa.record_batch(columns)

    rows = documents.select("doc_id", F.struct(*names).alias("row"))  # apart from the plan's columns, whatever their names
    ordered = rows.join(plan, "doc_id").repartitionByRange("slot").sortWithinPartitions("slot", "doc_id")
    return map_batches(ordered.select("row", "kept"), cut, schema, SMALL_BATCH)

"""Groups of near-duplicate documents, found with an LSH forest over MinHash signatures.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75.  Every distinct set gets one sort label per tree,
made of six short MinHash values.  In each tree's sorted order, the documents
next to each other share the longest label prefixes, so a neighbour is compared
at whatever depth its region needs: two values where texts are sparse, all six
within a large group of near copies.  Each set has a fixed number of neighbours, so
candidates grow with the documents and never with the square of a group.
In a long chain of nearest neighbours, such as the copies of one text or of one template,
a partner may lie beyond the neighbours.  Each text of such a chain is compared with the
most usual one, and those that this leaves apart meet the texts that differ from the
usual set in the same shingles.
Candidates are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commentpulse.llm.exchange import SMALL_BATCH, map_batches, read_rows, settle
from commentpulse.llm.wordhash import hash_words, random_odds, shingle_sets
from commentpulse.operators.graph import components

SIMILARITY = 75  # percent
_TREES, _DEPTH, _BITS, _SKETCH = 20, 6, 10, 64
_NEIGHBOURS = 5
_VOTERS, _TOGETHER = 15, 2000  # texts that decide on a chain's usual set; texts of a chain compared with it in one task
_LEAST_ESTIMATE = 0.53  # four standard deviations of a 64-value estimate below the threshold
_FACTORS = random_odds(_TREES * _DEPTH, 11)[:, None]
_ROW = "a long, b long, estimate float, nearest boolean, tree int, label long, sketch binary"


def _minima(shingles: np.ndarray, factors: np.ndarray = _FACTORS) -> np.ndarray:
    """One minimum per hash function, a bounded stretch of the set at a time."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 2048):
        low = np.minimum(low, (shingles[at:at + 2048] * factors).min(axis=1))
    return low


def _sign(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for shingles in shingle_sets(hash_words(batch["text"])):
        if not len(shingles):
            rows.append((0, 0, 0, None, None))
            continue
        low = _minima(shingles) * np.uint64(0x9E3779B97F4A7C15)  # minima are small; spread them
        parts = (low >> np.uint64(64 - _BITS)).astype(np.int64).reshape(_TREES, _DEPTH)
        labels = (parts << np.arange(_BITS * (_DEPTH - 1), -1, -_BITS)).sum(axis=1)
        digest = np.array([shingles.sum(dtype=np.uint64), (shingles * (shingles >> np.uint64(7))).sum(dtype=np.uint64)])
        rows.append((len(shingles), *digest.view(np.int64).tolist(), labels,
                     (low[:_SKETCH] >> np.uint64(20)).astype(np.uint8).tobytes()))
    size, one, two, labels, sketch = zip(*rows)
    return pa.record_batch({"doc_id": batch["doc_id"], "n_shingles": pa.array(size, pa.int64()),
                            "set_a": pa.array(one, pa.int64()), "set_b": pa.array(two, pa.int64()),
                            "labels": pa.array(labels, pa.list_(pa.int64())), "sketch": pa.array(sketch, pa.binary())})


def _neighbour_pairs(batches: Iterator[pa.RecordBatch], edges: bool = True) -> Iterator[pa.RecordBatch]:
    """Pairs of rows close to each other in a sorted partition, and with ``edges`` its
    first and last rows (b null), whose other neighbours lie in the next partitions.
    ``nearest`` marks each row's pair with the closest similar row before it."""
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("estimate", pa.float32()), ("nearest", pa.bool_()), ("tree", pa.int32()),
                        ("label", pa.int64()), ("sketch", pa.binary())])
    carried, first = None, True
    for batch in batches:
        table = pa.Table.from_batches([batch.select(["tree", "label", "a", "sketch"])])
        if first and edges:
            yield _edge_rows(table.slice(0, _NEIGHBOURS), schema)
        first = False
        if carried is not None:
            table = pa.concat_tables([carried, table])
        table = table.combine_chunks()
        known = 0 if carried is None else len(carried)
        tree, label, ids = (table[c].to_numpy() for c in ("tree", "label", "a"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, _SKETCH)
        matched = np.zeros(len(ids), bool)
        for step in range(1, _NEIGHBOURS + 1):
            second = np.arange(max(known, step), len(ids))
            one = second - step
            near = (tree[one] == tree[second]) & (label[one] >> _BITS * (_DEPTH - 1) == label[second] >> _BITS * (_DEPTH - 1))
            one, second = one[near], second[near]
            estimate = (sketch[one] == sketch[second]).mean(axis=1) if len(one) else np.zeros(0)
            good = (estimate >= _LEAST_ESTIMATE) & (ids[one] != ids[second])
            nearest = ~matched[second[good]]
            matched[second[good]] = True
            one, second, estimate = ids[one[good]], ids[second[good]], estimate[good]
            none = pa.nulls(len(one))
            yield pa.record_batch([np.minimum(one, second), np.maximum(one, second), estimate.astype(np.float32), nearest,
                                   none.cast(pa.int32()), none.cast(pa.int64()), none.cast(pa.binary())], schema=schema)
        carried = table.slice(max(0, len(table) - _NEIGHBOURS))
    if carried is not None and edges:
        yield _edge_rows(carried, schema)


def _edge_rows(table: pa.Table, schema: pa.Schema) -> pa.RecordBatch:
    table = table.combine_chunks()
    column = {c: pa.concat_arrays(table[c].chunks) for c in ("a", "tree", "label", "sketch")}
    none = pa.nulls(len(table))
    return pa.record_batch([column["a"], none.cast(pa.int64()), none.cast(pa.float32()), none.cast(pa.bool_()), column["tree"],
                            column["label"], column["sketch"]], schema=schema)


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """Pairs (a < b, estimate, nearest) of neighbours in any tree; ``signed`` has a, labels and sketch."""
    order = ["tree", "label", "a"]
    rows = signed.select("a", "sketch", F.posexplode("labels").alias("tree", "label"))
    found = settle(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .mapInArrow(_neighbour_pairs, _ROW), "neighbours")
    # Rows at partition edges: a handful per partition, whatever the partitions hold.
    across = (found.where("b is null").select(*order, "sketch").distinct().coalesce(1).sortWithinPartitions(*order)
              .mapInArrow(lambda rows: _neighbour_pairs(rows, edges=False), _ROW))
    return (found.where("b is not null").unionByName(across)
            .groupBy("a", "b").agg(F.max("estimate").alias("estimate"), F.max("nearest").alias("nearest")))


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Mark the elements of the sorted set ``x`` that the sorted set ``y`` holds."""
    return y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x if len(y) else np.zeros(len(x), bool)


def _usual_set(group: pd.DataFrame) -> pd.DataFrame:
    """The shingles that most of a chain's texts hold."""
    values, count = np.unique(np.concatenate([np.frombuffer(s, np.uint64) for s in group["shingles"]]), return_counts=True)
    return pd.DataFrame({"chain": group["chain"][:1], "centre": [values[2 * count > len(group)].tobytes()]})


def _differences(batch: pa.RecordBatch) -> pa.RecordBatch:
    """How similar each set is to the usual one of its chain, and the shingles that only one of the two holds."""
    rows = []
    for x, y in zip(batch["shingles"], batch["centre"]):
        x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
        both = _common(x, y)
        other = np.concatenate([x[~both], y[~_common(y, x)]])
        rows.append((both.sum() / (both.sum() + len(other)), len(other), other.tobytes()))
    near, size, other = zip(*rows)
    return pa.record_batch({"node": batch["node"], "chain": batch["chain"], "near": pa.array(near, pa.float64()),
                            "size": pa.array(size, pa.int64()), "other": pa.array(other, pa.binary())})


def long_chains(chains: DataFrame, sets: DataFrame) -> DataFrame:
    """(node, chain, near, size, other) for the texts of chains longer than the neighbourhood: their
    similarity to the chain's usual set, and their differences from it.

    The usual set is what most of ``_VOTERS`` texts of the chain hold; it only guides the search.
    """
    sizes = chains.groupBy("chain").agg((F.count("*") / _TOGETHER).cast("int").alias("more"), F.count("*").alias("n"))
    members = settle(chains.join(sizes.where(F.col("n") > _NEIGHBOURS + 1), "chain").select(
        "node", "chain", "more", F.pmod(F.xxhash64("node"), F.col("more") + 1).cast("int").alias("share")), "long-chains")
    turn = F.row_number().over(Window.partitionBy("chain").orderBy(F.xxhash64("node"), "node"))
    voters = members.select("node", "chain", turn.alias("turn")).where(F.col("turn") <= _VOTERS).select("node", "chain")
    usual = (sets.join(voters, "node").select("chain", "shingles").groupBy("chain").applyInPandas(_usual_set, "chain long, centre binary")
             .join(members.select("chain", "more").distinct(), "chain")
             .select("chain", "centre", F.explode(F.sequence(F.lit(0), "more")).alias("share")))  # a very long chain takes several tasks
    beside = sets.join(members.drop("more"), "node").join(usual, ["chain", "share"])
    return settle(map_batches(beside.select("node", "chain", "shingles", "centre"), _differences,
                              "node long, chain long, near double, size long, other binary", SMALL_BATCH), "differences")


def _meet(group: pd.DataFrame) -> pd.DataFrame:
    """Pairs of texts of different groups at most two places apart among those that differ in a shingle of one hash range."""
    shingles, keys, ids, groups = (np.frombuffer(b"".join(group[c]), t) for c, t in (
        ("shingles", np.uint64), ("keys", np.uint64), ("ids", np.int64), ("groups", np.int64)))
    order = np.lexsort((ids, keys, shingles))
    shingles, ids, groups, found = shingles[order], ids[order], groups[order], [np.zeros((0, 2), np.int64)]
    for step in range(1, min(3, len(ids))):
        apart = (shingles[step:] == shingles[:-step]) & (groups[step:] != groups[:-step])
        found.append(np.unique(np.sort(np.stack([ids[:-step][apart], ids[step:][apart]], axis=1), axis=1), axis=0))
    a, b = np.concatenate(found).T
    return pd.DataFrame({"a": a, "b": b}).drop_duplicates()


def differing_pairs(differences: DataFrame, signed: DataFrame) -> DataFrame:
    """Pairs (a < b) of texts of different groups that differ from the usual set of their chain in the same shingle.

    ``differences`` has node, group, size and other.  A text that is not linked to one close to the usual set
    can only be linked to texts that share differences with it, however long the chain is.  Where many texts
    share one, those that share more of them come next to each other.
    """
    total = differences.agg(F.sum("size")).first()[0] or 0
    parts = max(64, 2 * int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions")), total >> 20)

    def send(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in batch["other"]]
        keys = [_minima(x, _FACTORS[:16])[(x >> np.uint64(7)) % np.uint64(16)] for x in sets]
        size, shingles, keys = [len(x) for x in sets], np.concatenate(sets), np.concatenate(keys)
        order = np.argsort(shingles, kind="stable")
        columns = {"shingles": shingles, "keys": keys, "ids": np.repeat(batch["node"].to_numpy(), size),
                   "groups": np.repeat(batch["group"].to_numpy(), size)}
        cuts = np.searchsorted((shingles[order] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
        return pa.record_batch({"part": pa.array(range(parts), pa.int32()), **{
            name: pa.array([x[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for name, x in columns.items()}})

    def estimate(batch: pa.RecordBatch) -> pa.RecordBatch:
        one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, _SKETCH) for c in ("one", "two"))
        return pa.record_batch({"a": batch["a"], "b": batch["b"], "estimate": (one == two).mean(axis=1).astype(np.float32)})

    met = (map_batches(differences.where("size > 0").select("node", "group", "other"), send,
                       "part int, shingles binary, keys binary, ids binary, groups binary", 6 << 20)
           .groupBy("part").applyInPandas(_meet, "a long, b long").distinct())
    sketches = signed.select("a", F.col("sketch").alias("one"))
    both = met.join(sketches, "a").join(sketches.select(F.col("a").alias("b"), F.col("one").alias("two")), "b")
    return (map_batches(both, estimate, "a long, b long, estimate float", SMALL_BATCH)
            .where(F.col("estimate") >= _LEAST_ESTIMATE).select("a", "b"))


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``linked`` to the pairs (a, b): whether the full sets are similar enough."""

    def compare(batch: pa.RecordBatch) -> pa.RecordBatch:
        linked = []
        for x, y in zip(batch["one"], batch["two"]):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = int((_common(x, y) if len(x) < len(y) else _common(y, x)).sum())
            linked.append(100 * common >= SIMILARITY * (len(x) + len(y) - common))
        return pa.record_batch({"a": batch["a"], "b": batch["b"], "linked": pa.array(linked, pa.bool_())})

    joined = (pairs.select("a", "b").join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("two")), "b")
              .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("one")), "a"))
    return map_batches(joined.select("a", "b", "one", "two"), compare, "a long, b long, linked boolean", SMALL_BATCH)


def _close_ties(pairs: DataFrame) -> DataFrame:
    """Two pairs (a, b) per text: with its most similar partner and with one picked by hash.

    Within a group of near copies, two random partners each are enough to chain nearly all
    members, so the graph has as many edges as texts however many partners they have.
    """
    ends = pairs.select("estimate", F.xxhash64("a", "b").alias("order"), F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("other")), F.struct(F.col("b").alias("node"), F.col("a").alias("other")))).alias("e"))
    picked = ends.groupBy("e.node").agg(F.max_by("e.other", F.struct("estimate", "order")).alias("closest"),
                                        F.min_by("e.other", "order").alias("any"))
    return picked.select(F.col("node").alias("a"), F.explode(F.array("closest", "any")).alias("b"))


def _pack_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
    packed = [s.tobytes() for s in shingle_sets(hash_words(batch["text"]))]
    return pa.record_batch({"node": batch["doc_id"], "shingles": pa.array(packed, pa.binary())})


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document; ids are unique longs.

    ``component_id`` is the smallest doc_id that can be reached over links, and
    ``kept`` marks that document.  A text with fewer than five words is one
    shingle of all its words; null texts and texts without words are linked with
    nothing.  Equal sets are collapsed first, so copies cost nothing further.
    """
    signed = settle(map_batches(
        documents.select("doc_id", "text"), _sign,
        "doc_id long, n_shingles long, set_a long, set_b long, labels array<long>, sketch binary", SMALL_BATCH), "signatures")
    key = ["n_shingles", "set_a", "set_b"]
    distinct = settle(signed.where("n_shingles > 0").groupBy(*key).agg(
        F.min("doc_id").alias("a"), F.first("labels").alias("labels"), F.first("sketch").alias("sketch")), "distinct")
    pairs = settle(candidate_pairs(distinct), "pairs")
    chains = settle(components(_close_ties(pairs.where("nearest"))).select("node", F.col("component").alias("chain")), "chains")
    paired = settle(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    sets = settle(map_batches(documents.select("doc_id", "text").join(paired, "doc_id", "left_semi"),
                              _pack_sets, "node long, shingles binary", SMALL_BATCH), "sets")

    # A long chain of near copies is mostly joined through its most usual text.
    members = long_chains(chains, sets)
    hubs = members.groupBy("chain").agg(F.max_by("node", F.struct("near", -F.col("node"))).alias("hub"))
    central = settle(_confirm(members.join(hubs, "chain").where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")), sets)
                     .where("linked").select("a", "b"), "central")
    # Who is linked to that text is in its group; pairs within a group need no further look.
    group = central.select(F.col("a").alias("node"), F.col("b").alias("group"))
    apart = differing_pairs(members.join(group, "node", "left").withColumn("group", F.coalesce("group", "node")), distinct)
    rest = (pairs.select("a", "b").join(group.select(F.col("node").alias("a"), F.col("group").alias("group_a")), "a", "left")
            .join(group.select(F.col("node").alias("b"), F.col("group").alias("group_b")), "b", "left")
            .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
    links = central.unionByName(_confirm(rest.unionByName(apart).distinct(), sets).where("linked").select("a", "b"))
    groups = components(links).select(F.col("node").alias("a"), "component")
    found = distinct.select(*key, "a").join(groups, "a", "left").select(*key, F.coalesce("component", "a").alias("group_id"))
    component = F.coalesce("group_id", "doc_id")
    return (signed.select("doc_id", *key).join(found, key, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document of the corpus."""
    return near_duplicate_groups(read_rows(spark, tables_dir, "documents", "doc_id", "text"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """Keep the document of smallest doc_id of every group, with its own columns."""
    kept = near_duplicate_groups(documents).where("kept").select("doc_id")
    return documents.join(kept, "doc_id", "left_semi").select(documents.columns)

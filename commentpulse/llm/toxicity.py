"""Find toxic documents from confirmed examples plus unlabelled text.

Only some toxic documents are ever confirmed, so text without that label is
unlabelled, not clean.  A logistic classifier over hashed word features is
trained with the non-negative positive-unlabelled risk: the loss of calling
unlabelled text clean, less the share of it that the class prior says is
toxic, never below zero.  The fit runs in numpy on a bounded sample; scoring
runs over every whole text on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.exchange import map_batches, read_rows
from commentpulse.llm.wordhash import hash_words, mix, random_odds

_BUCKETS = 1 << 18
_BATCH_BYTES = 4 << 20  # features take some 20 bytes of memory for each byte of text
TOXIC_AT = 0.7
_LEAST_SHARE = 0.03  # of the confirmed texts that must hold a feature
_LEAST_LIFT = 2.0  # how much more often than unlabelled texts they must hold it


class ToxicityModel(NamedTuple):
    weights: np.ndarray  # float32, one per feature bucket
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of every text and their bounds: each word, and its
    first four and six bytes, which words with other endings share."""
    words = hash_words(texts)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    padded[(padded >= 65) & (padded <= 90)] += 32
    prefix, found = np.zeros(len(words.hashes), np.uint64), [words.hashes]
    for j in range(6):
        inside = words.starts + j < words.ends
        prefix += np.where(inside, padded[words.starts + j], 0).astype(np.uint64) << np.uint64(8 * j)
        if j in (3, 5):
            found.append(mix(prefix + np.uint64((j + 1) << 56)))
    buckets = (np.stack(found, axis=1) >> np.uint64(46)).astype(np.int32)
    sets = [np.unique(buckets[a:b]) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    return (np.concatenate(sets) if sets else np.zeros(0, np.int32),
            np.cumsum([0, *map(len, sets)], dtype=np.int64))


def _logits(features: np.ndarray, bounds: np.ndarray, model: ToxicityModel) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(model.weights[features], dtype=np.float64)])
    return sums[bounds[1:]] - sums[bounds[:-1]] + model.bias


def _without_copies(sets: list[np.ndarray], bands: int = 8, rows: int = 7) -> list[int]:
    """Positions of the sets that are no near copies of earlier ones.

    In a small sample, the copies of one toxic text would make its ordinary words
    look toxic.  Sets that agree in all minimum hashes of any band count as copies."""
    factors, seen, kept = random_odds(rows * bands, 31)[:, None], set(), []
    for i, own in enumerate(sets):
        low = (own.astype(np.uint64) * factors >> np.uint64(20)).min(axis=1, initial=1 << 44).reshape(bands, rows)
        keys = {(b, *row) for b, row in enumerate(low.tolist())}
        if seen.isdisjoint(keys):
            kept.append(i)
        seen |= keys
    return kept


def _standing_out(features: np.ndarray, owner: np.ndarray, positive: np.ndarray, least: float) -> np.ndarray:
    """Buckets that more confirmed texts hold than chance explains, by ``least`` deviations.

    At the start of training the risk's gradient for a feature is its share in the
    unlabelled texts less its share in the confirmed ones; features whose
    gradient is sampling noise stay out of the model, so that long texts don't
    gather noise."""
    seen = np.bincount(features[positive[owner]], minlength=_BUCKETS)
    due = np.bincount(features[~positive[owner]], minlength=_BUCKETS) * (positive.sum() / max((~positive).sum(), 1))
    return ((seen - due) / np.sqrt(due + 1) >= least) & (seen >= _LEAST_SHARE * positive.sum()) & (seen >= _LEAST_LIFT * due)


def fit_positive_unlabelled(features: np.ndarray, bounds: np.ndarray, positive: np.ndarray, prior: float,
                            epochs: int = 300, rate: float = 0.1, decay: float = 1e-4,
                            least: float = 4.0) -> ToxicityModel:
    """Minimise ``prior * loss(P, toxic) + max(0, loss(U, clean) - prior * loss(P, clean))``.

    ``positive`` marks the confirmed texts; all others are unlabelled.
    """
    prior = min(max(prior, 1e-4), 0.95)
    owner = np.repeat(np.arange(len(positive)), np.diff(bounds))
    use = _standing_out(features, owner, positive, least)
    kept = use[features]
    bounds, features, owner = np.concatenate([[0], np.cumsum(kept)])[bounds], features[kept], owner[kept]
    n_p, n_u = max(positive.sum(), 1), max((~positive).sum(), 1)
    w, bias = np.zeros(_BUCKETS), float(np.log(prior / (1 - prior)))
    mean, square = np.zeros(_BUCKETS + 1), np.zeros(_BUCKETS + 1)
    for step in range(1, epochs + 1):
        z = np.clip(_logits(features, bounds, ToxicityModel(w, bias)), -30, 30)
        p = 1 / (1 + np.exp(-z))
        called_toxic = np.logaddexp(0, z)  # the loss of the answer "clean"
        if called_toxic[~positive].sum() / n_u >= prior * called_toxic[positive].sum() / n_p:
            pull = np.where(positive, -prior / n_p, p / n_u)
        else:  # the clean part fits the sample better than it can in truth: step back
            pull = np.where(positive, prior * p / n_p, -p / n_u)
        gradient = np.append(np.bincount(features, pull[owner], _BUCKETS) + decay * w, pull.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        w, bias = w - move[:-1], bias - move[-1]
    return ToxicityModel(w.astype(np.float32), float(bias))


def train_toxicity(documents: DataFrame, labels: DataFrame, learn: Column | None = None,
                   max_positive: int = 4000, max_unlabelled: int = 8000) -> ToxicityModel:
    """Fit on at most ``max_positive`` confirmed toxic and ``max_unlabelled`` other documents.

    Both samples are the rows of smallest id hash, so reruns agree.  ``learn``
    (a condition on doc_id) limits the rows whose labels and texts may be used.
    The class prior is the toxic share of the labelled rows.  Without any toxic
    label every text scores near zero.  Null labels, and labels of missing
    documents, are ignored; rows repeated in ``labels`` count once.
    """
    learn = F.lit(True) if learn is None else learn
    order = F.xxhash64(F.col("doc_id"), F.lit(3))
    known = labels.where(learn & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id").orderBy(order, "doc_id").limit(max_positive)
    rest = documents.where(learn).select("doc_id").orderBy(order, "doc_id").limit(max_unlabelled)
    sample = toxic.withColumn("positive", F.lit(True)).unionByName(
        rest.join(toxic, "doc_id", "left_anti").withColumn("positive", F.lit(False)))

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        features, bounds = _features(batch["text"])
        return pa.record_batch({"positive": batch["positive"], "features": pa.array(
            [features[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())})

    rows = map_batches(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                       .select("text", "positive"), pack, "positive boolean, features binary", _BATCH_BYTES).toArrow()
    packed = sorted(zip(rows["positive"].to_pylist(), rows["features"].to_pylist()), reverse=True)
    kept = _without_copies([np.frombuffer(x, np.int32) for _, x in packed])
    sets, positive = [np.frombuffer(packed[i][1], np.int32) for i in kept], np.array([packed[i][0] for i in kept], bool)
    if not positive.any():
        return ToxicityModel(np.zeros(_BUCKETS, np.float32), -5.0)
    return fit_positive_unlabelled(np.concatenate(sets), np.cumsum([0, *map(len, sets)]), positive, share)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to the key and text of every document: (doc_id, toxicity).

    Null and empty texts get the score of a text without words.
    """

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        z = np.clip(_logits(*_features(batch["text"]), model), -30, 30)
        return pa.record_batch({"doc_id": batch["doc_id"], "toxicity": 1 / (1 + np.exp(-z))})

    return map_batches(documents.select("doc_id", "text"), score, "doc_id long, toxicity double", _BATCH_BYTES)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; one third of the ids, by hash, is held out from training."""
    documents = read_rows(spark, tables_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_toxicity(documents, read_rows(spark, tables_dir, "labels", "doc_id", "toxic"), ~held_out)
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_AT).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that the classifier doesn't call toxic, with their own columns.

    Confirmed toxic documents go too.  Rows with a null doc_id are kept or
    dropped by their text like any other.
    """
    model = train_toxicity(documents, labels)
    columns = documents.columns
    schema = documents.schema

    def keep(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(_logits(*_features(batch["text"]), model) < np.log(TOXIC_AT / (1 - TOXIC_AT))))

    confirmed = labels.where("toxic = 1").select("doc_id").distinct()
    return map_batches(documents, keep, schema, _BATCH_BYTES).join(confirmed, "doc_id", "left_anti").select(columns)

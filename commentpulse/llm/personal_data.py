"""Find and mask personal data: e-mail and IP addresses, card and phone numbers, credentials.

Exact patterns find the *base* spans, which always stay.  Looser candidates
(phone numbers without a country code, keys, tokens, passwords) are judged by
weak supervision: a format labeler, a gazetteer of field names, a context
labeler and a character-mix labeler vote on every candidate;
expectation-maximisation estimates from the agreement of all votes how far each
can be trusted; and a logistic classifier trained on the resulting
probabilities decides which candidates are spans.  Votes are counted over the
whole corpus as at most a few thousand patterns, so only counts reach the driver.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commentpulse.llm.exchange import SMALL_BATCH, map_batches, read_rows, settle

KINDS = ("email", "ip", "card", "phone", "secret")
_LOCAL = "".join(map(chr, (*range(48, 58), *range(65, 91), *range(97, 123)))) + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_LOOSE_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{2,4}\)?(?:[ .-]{1,2}[0-9]{2,4}){2,4}(?![0-9])")
_LOOSE_SECRET = re.compile(r"(?<![A-Za-z0-9])(?=[A-Za-z]{0,40}[0-9])[A-Za-z0-9_]{16,}+")
_FORMATS = {"phone": re.compile(r"\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}"),
            "secret": re.compile(r"A[KS]IA[A-Z0-9]{16}|[0-9a-f]{16,}|gh[a-z]_[A-Za-z0-9]{30,}|AIza[A-Za-z0-9_]{30,}")}
# Names of fields that hold personal data, and words that come before harmless numbers.
_FIELDS = re.compile(r"(?i)\b(?:password|passwd|pwd|token|secret|key|apikey|bearer|auth|phone|tel|mobile|fax|call|"
                     r"card|account|mail|contact|ip|ssn)\b")
_HARMLESS = re.compile(r"(?i)\b(?:version|licen[cs]e|isbn|issn|doi|page|chapter|commit|build|sha1|sha256|md5)\W*$")
_ALNUM_RUNS = re.compile(r"[0-9]+|[a-z]+|[A-Z]+")
_SPANS = "array<struct<start:int,kind:int,end:int,pattern:int>>"


class Candidate(NamedTuple):
    start: int
    kind: int  # position in KINDS
    end: int
    pattern: int  # votes and traits as bits; 0 for a base span's decision to stay


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the exactly defined spans, leftmost and non-overlapping per kind.

    Works in time linear in the text, also on very long runs of digits or letters."""
    found, last, done = [], -1, 0
    at = text.find("@")
    while at >= 0:
        before = text[max(done, last + 1):at]
        local = len(before) - len(before.rstrip(_LOCAL))
        if local and (domain := _DOMAIN.match(text, at + 1)):
            found.append((at - local, 0, done := domain.end()))
        last, at = at, text.find("@", at + 1)
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and _luhn(digits):
                    found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _votes(text: str, kind: int, start: int, end: int, base: bool) -> int:
    """Pack the labelers' votes (0 abstains, 1 no, 2 yes) and the candidate's traits."""
    span, before = text[start:end], text[max(0, start - 30):start]
    rule = _FORMATS.get(KINDS[kind])
    runs = len(_ALNUM_RUNS.findall(span))
    votes = (2 if base or rule and rule.fullmatch(span) else 1,
             2 if _FIELDS.search(before) else 0,
             1 if _HARMLESS.search(before) else 2 if before.rstrip("\"' ")[-1:] in ("=", ":") else 0,
             2 if runs >= 5 or kind != 4 and runs >= 3 else 1)
    packed = 0
    for vote in votes:
        packed = packed * 4 + vote
    return ((packed * 8 + kind) * 4 + min(len(span) // 12, 3)) * 2 + base


def find_candidates(text: str | None) -> list[Candidate]:
    """Base spans and loose candidates that overlap none of them, by start and kind."""
    if not text:
        return []
    base = base_spans(text)
    found = [Candidate(s, k, e, _votes(text, k, s, e, True)) for s, k, e in base]
    if _DIGIT.search(text):
        taken = sorted((s, e) for s, _, e in base)
        loose = [(m.start(), 4, m.end()) for m in _LOOSE_SECRET.finditer(text)]
        loose += [(m.start(), 3, m.end()) for m in _LOOSE_PHONE.finditer(text)
                  if 9 <= sum(map(str.isdigit, m[0])) <= 12]
        at, reach = 0, 0
        for s, k, e in sorted(loose):
            while at < len(taken) and taken[at][0] < e:
                reach, at = max(reach, taken[at][1]), at + 1
            if s >= reach:
                found.append(Candidate(s, k, e, _votes(text, k, s, e, False)))
                reach = e
    return sorted(found)


def _unpack(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Votes (n x 4), one-hot traits, and whether the span is a base one."""
    votes = np.stack([patterns >> shift & 3 for shift in (12, 10, 8, 6)], axis=1)
    traits = np.concatenate([np.eye(8)[patterns >> 3 & 7], np.eye(4)[patterns >> 1 & 3]], axis=1)
    return votes, traits, (patterns & 1).astype(bool)


def estimate_reliability(votes: np.ndarray, sure: np.ndarray, counts: np.ndarray, passes: int = 50) -> np.ndarray:
    """Probability that each vote pattern is personal data, by expectation-maximisation.

    Starts from the majority of the votes; ``sure`` patterns stay at 1."""
    yes, no = (votes == 2).sum(1), (votes == 1).sum(1)
    belief = np.where(sure, 1.0, (yes + 0.5) / (yes + no + 1))
    for _ in range(passes):
        prior = np.clip((belief * counts).sum() / counts.sum(), 0.01, 0.99)
        log_odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for j in range(votes.shape[1]):
            table = np.stack([np.bincount(votes[:, j], counts * side, 3) + 1 for side in (belief, 1 - belief)])
            table /= table.sum(axis=1, keepdims=True)
            log_odds += np.log(table[0] / table[1])[votes[:, j]]
        belief = np.where(sure, 1.0, 1 / (1 + np.exp(-np.clip(log_odds, -30, 30))))
    return belief


def train_span_classifier(patterns: np.ndarray, counts: np.ndarray, steps: int = 400) -> set[int]:
    """The patterns that a logistic classifier, trained on the estimated probabilities, calls personal data."""
    if not len(patterns):
        return set()
    votes, traits, base = _unpack(patterns)
    belief = estimate_reliability(votes, base, counts.astype(float))
    x = np.concatenate([np.eye(3)[votes].reshape(len(votes), -1), traits, np.ones((len(votes), 1))], axis=1)
    weight, w = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(steps):
        w += 2.0 * (x.T @ (weight * (belief - 1 / (1 + np.exp(-x @ w)))) - 1e-4 * w)
    return {int(p) for p, z, b in zip(patterns, x @ w, base) if z >= 0 or b}


def _count_patterns(spans: DataFrame) -> set[int]:
    rows = spans.select(F.explode("spans.pattern").alias("p")).groupBy("p").count().orderBy("p").collect()
    return train_span_classifier(np.array([r[0] for r in rows], np.int64), np.array([r[1] for r in rows]))


def personal_spans(documents: DataFrame) -> DataFrame:
    """All personal data of every document: (doc_id, spans of start, kind, end, pattern).

    Null and empty texts have no spans; repeated rows each keep their own result."""

    def detect(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[c._asdict() for c in find_candidates(t)] for t in batch["text"].to_pylist()]
        kind = pa.list_(pa.struct([(f, pa.int32()) for f in Candidate._fields]))
        return pa.record_batch({"doc_id": batch["doc_id"], "spans": pa.array(found, kind)})

    found = settle(map_batches(documents.select("doc_id", "text"), detect, f"doc_id long, spans {_SPANS}", SMALL_BATCH), "spans")
    accepted = F.array(*[F.lit(p) for p in sorted(_count_patterns(found))]).cast("array<int>")
    return found.withColumn("spans", F.filter("spans", lambda s: F.array_contains(accepted, s["pattern"])))


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind, such as ``<EMAIL>``; other columns stay.

    ``n_chars``, where present, follows the new text.  Overlapping spans are masked as one."""

    def patterns(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch({"p": pa.array([[c.pattern for c in find_candidates(t)]
                                               for t in batch["text"].to_pylist()], pa.list_(pa.int32()))})

    votes = map_batches(documents.select("text"), patterns, "p array<int>", SMALL_BATCH)
    accepted = _count_patterns(votes.select(F.transform("p", lambda p: F.struct(p.alias("pattern"))).alias("spans")))
    names, schema = documents.columns, documents.schema

    def mask(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch["text"].to_pylist()
        for i, text in enumerate(texts):
            parts, at = [], 0
            for c in find_candidates(text):
                if c.pattern in accepted and c.end > at:
                    if c.start >= at:
                        parts += [text[at:c.start], f"<{KINDS[c.kind].upper()}>"]
                    at = c.end
            if parts:
                texts[i] = "".join(parts) + text[at:]
        columns = dict(zip(names, batch.columns))
        columns["text"] = pa.array(texts, batch["text"].type)
        if "n_chars" in columns:
            columns["n_chars"] = pa.array([None if t is None else len(t) for t in texts]).cast(batch["n_chars"].type)
        return pa.record_batch(columns)

    return map_batches(documents, mask, schema, SMALL_BATCH)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many base spans of each kind, a digest of them, and all spans."""
    spans = personal_spans(read_rows(spark, tables_dir, "documents", "doc_id", "text"))
    base = F.filter("spans", lambda s: s["pattern"] % 2 == 1)
    kinds = F.array(*map(F.lit, KINDS))

    def counted(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    def listed(items):
        return F.array_join(F.transform(items, lambda s: F.concat_ws(
            ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    return spans.select(
        "doc_id", *[counted(k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""Rule-based sentiment from a term-valence lexicon, in the style of VADER.

For each token of kind ``word`` with valence ``v``:

1. add 0.7 to ``|v|`` when the token is all capitals and the text has a lower-case letter;
2. add 0.3 to ``|v|`` when the token right before it is an intensifier;
3. multiply by -0.75 when any of the three tokens before it is a negator;
4. when the text holds a contrast word, multiply by 0.5 before the first one and 1.5 after it.

The sum ``s`` gains 0.3 in magnitude per '!' (at most four) when it is not 0,
and the score is ``s / sqrt(s*s + 15)``: positive at 0.05 or more, negative at
-0.05 or less, otherwise neutral.  NULL text gives a NULL score and label.

Per-token contributions are summed as integers in units of 1e-4, so the score
does not depend on the order in which an engine adds them up.

Two equivalent forms are offered.  ``with_lexicon_score`` ships a lexicon of
checked size to the tasks and scores each Arrow batch in place: no shuffle,
and it works on streams.  ``lexicon_score_join`` matches tokens to the lexicon
with a join, for a lexicon of any size.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commentpulse.functions.text import words
from commentpulse.session import ship_package, spread

# Weights of the rule (published VADER constants).
CAPS_BOOST = 0.7
INTENSIFIER_BOOST = 0.3
NEGATION_FACTOR = -0.75
NEGATION_WINDOW = 3
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAMATION_BOOST = 0.3
MAX_EXCLAMATIONS = 4
NORMALIZE_ALPHA = 15.0
POSITIVE_AT = 0.05
NEGATIVE_AT = -0.05

SCALE = 10000  # contributions are summed in units of 1e-4

# Largest lexicon shipped to every task; larger ones use the join form.
MAX_SHIPPED_TERMS = 20000


def load_lexicon(lexicon: DataFrame, max_terms: int = MAX_SHIPPED_TERMS) -> list[tuple[str, str, float]]:
    """Fetch a small lexicon as (term, kind, valence), first lang wins on repeats.

    Raises ``ValueError`` when the lexicon is larger than ``max_terms``; use
    :func:`lexicon_score_join` for such lexicons.
    """
    rows = (lexicon.select(F.lower("term").alias("term"), "kind", "valence", "lang")
            .where(F.col("term").isNotNull() & F.col("kind").isNotNull())
            .limit(max_terms + 1).collect())
    if len(rows) > max_terms:
        raise ValueError(f"lexicon has more than {max_terms} terms; use lexicon_score_join")
    chosen: dict[str, tuple[str, float]] = {}
    for r in sorted(rows, key=lambda r: (r["term"], r["lang"] or "")):
        chosen.setdefault(r["term"], (r["kind"], float(r["valence"] or 0.0)))
    return [(t, k, v) for t, (k, v) in sorted(chosen.items())]


def _exclamations(text: Column) -> Column:
    return F.least(F.length(text) - F.length(F.regexp_replace(text, "!", "")),
                   F.lit(MAX_EXCLAMATIONS))


def _finish(text: Column, total_units: Column) -> tuple[Column, Column]:
    """Exclamation boost, normalisation and label from the summed units."""
    boosted = F.when(total_units != 0,
                     total_units + F.signum(total_units).cast("bigint")
                     * _exclamations(text) * F.lit(int(EXCLAMATION_BOOST * SCALE)))
    s = F.coalesce(boosted, total_units) / F.lit(float(SCALE))
    score = s / F.sqrt(s * s + F.lit(NORMALIZE_ALPHA))
    score = F.when(text.isNotNull(), score)
    label = (F.when(score >= POSITIVE_AT, "positive")
             .when(score <= NEGATIVE_AT, "negative")
             .when(score.isNotNull(), "neutral"))
    return score, label


def _word_units(tok: Column, kind: Column, valence: Column, has_lower: Column,
                prev_intensifier: Column, negated: Column, pos: Column,
                first_contrast: Column) -> Column:
    """One word token's contribution in units of 1e-4 (0 for other tokens)."""
    caps = (tok == F.upper(tok)) & (tok != F.lower(tok)) & has_lower
    v1 = F.when(caps, valence + F.signum(valence) * F.lit(CAPS_BOOST)).otherwise(valence)
    v2 = F.when(prev_intensifier, v1 + F.signum(v1) * F.lit(INTENSIFIER_BOOST)).otherwise(v1)
    v3 = F.when(negated, v2 * F.lit(NEGATION_FACTOR)).otherwise(v2)
    v4 = (F.when(first_contrast <= 0, v3)
          .when(pos < first_contrast, v3 * F.lit(BEFORE_CONTRAST))
          .otherwise(v3 * F.lit(AFTER_CONTRAST)))
    return F.when(kind == "word", F.round(v4 * F.lit(float(SCALE)), 0).cast("bigint")).otherwise(
        F.lit(0).cast("bigint"))


def _round_half_up(x: float) -> int:
    return int(math.copysign(math.floor(abs(x) + 0.5), x))


def _sign(x: float) -> float:
    return 0.0 if x == 0 else math.copysign(1.0, x)


def score_tokens(toks: list[str], ltoks: list[str], has_lower: bool, n_bang: int,
                 lex: dict[str, tuple[str, float]]) -> float:
    """The rule for one text, given its tokens as found and lower-cased."""
    kinds = {i: lex[t][0] for i, t in enumerate(ltoks) if t in lex}
    if "word" not in kinds.values():
        return 0.0
    first_contrast = next((i + 1 for i, kind in kinds.items() if kind == "contrast"), 0)
    units = 0
    for i, kind in kinds.items():
        if kind != "word":
            continue
        v = lex[ltoks[i]][1]
        tok = toks[i]
        if has_lower and tok == tok.upper() and tok != tok.lower():
            v = v + _sign(v) * CAPS_BOOST
        if kinds.get(i - 1) == "intensifier":
            v = v + _sign(v) * INTENSIFIER_BOOST
        if any(kinds.get(j) == "negator" for j in range(i - NEGATION_WINDOW, i)):
            v = v * NEGATION_FACTOR
        if first_contrast > 0:
            v = v * (BEFORE_CONTRAST if i + 1 < first_contrast else AFTER_CONTRAST)
        units += _round_half_up(v * SCALE)
    if units != 0:
        units += int(_sign(units)) * min(n_bang, MAX_EXCLAMATIONS) * int(EXCLAMATION_BOOST * SCALE)
    s = units / float(SCALE)
    return s / math.sqrt(s * s + NORMALIZE_ALPHA)


def label_of(score: float | None) -> str | None:
    if score is None:
        return None
    if score >= POSITIVE_AT:
        return "positive"
    if score <= NEGATIVE_AT:
        return "negative"
    return "neutral"


_SCORED = "struct<score:double,label:string>"


def _score_udf(lex: dict[str, tuple[str, float]]):
    @F.pandas_udf(_SCORED)
    def score_batch(toks: pd.Series, ltoks: pd.Series, has_lower: pd.Series,
                    n_bang: pd.Series) -> pd.DataFrame:
        scores = [None if t is None else score_tokens(t.split(), lt.split(), bool(h), int(b), lex)
                  for t, lt, h, b in zip(toks, ltoks, has_lower, n_bang)]
        return pd.DataFrame({"score": scores, "label": [label_of(x) for x in scores]})
    return score_batch


def with_lexicon_score(df: DataFrame, text_col: str,
                       entries: list[tuple[str, str, float]]) -> DataFrame:
    """Add ``score`` and ``label`` for ``text_col`` with a small lexicon shipped to tasks.

    Spark finds the tokens, lower-cases them and checks the text for a
    lower-case letter and counts '!' (all JVM expressions); an Arrow-batched
    pandas UDF then applies the rule with a dictionary lookup per token.
    Nothing is shuffled, so the same function serves a stream.
    """
    ship_package(df.sparkSession)
    lex = {t: (k, v) for t, k, v in entries}
    text = F.col(text_col)
    toks = F.array_join(words(text), " ")  # no token holds a space; one string is cheaper to hand over than a list
    ltoks = F.lower(toks)
    has_lower = F.coalesce(text.rlike(r"\p{Ll}"), F.lit(False))
    n_bang = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))), F.lit(0))
    scored = _score_udf(lex)(toks, ltoks, has_lower, n_bang)
    return (spread(df).withColumn("_scored", scored)
            .withColumn("score", F.col("_scored.score"))
            .withColumn("label", F.col("_scored.label"))
            .drop("_scored"))


def score_comments(df: DataFrame, lexicon: DataFrame, text_col: str = "content") -> DataFrame:
    """Add ``score`` and ``label`` to ``df``, choosing the form by lexicon size."""
    try:
        entries = load_lexicon(lexicon)
    except ValueError:
        return lexicon_score_join(df, lexicon, text_col)
    return with_lexicon_score(df, text_col, entries)


def lexicon_score_join(df: DataFrame, lexicon: DataFrame, text_col: str = "content") -> DataFrame:
    """The same rule for a lexicon of any size, matching tokens with a join.

    Tokens are exploded with their positions and joined to the lexicon (Spark
    broadcasts the lexicon when it is small enough and shuffles otherwise);
    only matched tokens are gathered back per row, so a row's list is bounded
    by its own length.  Rows are tagged with an id to bring the scores home.
    """
    lex = (lexicon.select(F.lower("term").alias("term"), "kind", "valence", "lang")
           .groupBy("term").agg(F.min_by(F.struct("kind", "valence"), F.coalesce("lang", F.lit("")))
                                .alias("e"))
           .select("term", "e.kind", "e.valence"))
    rows = df.withColumn("_rid", F.monotonically_increasing_id())
    toks = rows.select("_rid", F.posexplode(words(F.col(text_col))).alias("_i", "_tok"))
    matched = (toks.join(lex, F.lower(toks["_tok"]) == lex["term"])
               .groupBy("_rid")
               .agg(F.collect_list(F.struct(F.col("_i").alias("i"), F.col("_tok").alias("tok"),
                                            "kind", "valence")).alias("_m")))
    scored = rows.join(matched, "_rid", "left")
    m = F.coalesce(F.col("_m"), F.array().cast(
        "array<struct<i:int,tok:string,kind:string,valence:double>>"))
    text = F.col(text_col)
    has_lower = text.rlike(r"\p{Ll}")
    contrasts = F.transform(F.filter(m, lambda x: x["kind"] == "contrast"), lambda x: x["i"] + 1)
    first_contrast = F.coalesce(F.array_min(contrasts), F.lit(0))

    def units(x: Column) -> Column:
        prev_int = F.exists(m, lambda y: (y["i"] == x["i"] - 1) & (y["kind"] == "intensifier"))
        negated = F.exists(m, lambda y: (y["kind"] == "negator") & (y["i"] < x["i"])
                           & (y["i"] >= x["i"] - NEGATION_WINDOW))
        return _word_units(x["tok"], x["kind"], x["valence"], has_lower, prev_int, negated,
                           x["i"] + 1, first_contrast)

    total = F.aggregate(F.transform(m, units), F.lit(0).cast("bigint"), lambda a, b: a + b)
    score, label = _finish(text, total)
    return scored.withColumn("score", score).withColumn("label", label).drop("_rid", "_m")

"""Text expressions: word terms for panels and search, and tokens for the trained model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A term is a run of Unicode letters or digits, optionally joined by single
# apostrophes (ASCII ' or U+2019) followed by more letters or digits.
# Combining marks are neither letters nor digits, so they split a word.
TERM_PATTERN = r"[\p{L}\p{N}]+(?:['’][\p{L}\p{N}]+)*"


def words(text: Column) -> Column:
    """Tokens of ``text`` in text order with repeats, case kept; NULL for NULL text."""
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def text_terms(text: Column) -> Column:
    """Lower-case word terms of ``text`` in text order, with repeats.

    Empty text gives an empty array and NULL text gives NULL.  This is the unit
    of the word panels and of text search.
    """
    return words(F.lower(text))


def query_terms(query: str) -> Column:
    """The distinct terms of a search query, as a literal array column."""
    return F.array_distinct(text_terms(F.lit(query)))


def code_point_length(text: Column) -> Column:
    """Number of Unicode code points (Spark's ``length`` counts code points too)."""
    return F.length(text)

"""Words and word shingles of an Arrow column of texts as 64-bit hashes, in numpy.

A word is a run of bytes other than space and 0x09-0x0D.  All work is on the
column's byte buffer, a bounded stretch at a time, so memory per byte of text
is constant however long a text is.  Null texts have no words.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STRETCH = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_odds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _ODD + np.uint64(seed)) | np.uint64(1)


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, all words of all texts in order
    bounds: np.ndarray  # int64, text i has words bounds[i]:bounds[i + 1]
    starts: np.ndarray  # int64, byte position of each word in ``data``
    ends: np.ndarray
    data: np.ndarray  # uint8, the texts' bytes, one after another


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = 0xD1342543DE82EF95, pow(0xD1342543DE82EF95, -1, 1 << 64)
    up, down = np.full(n, base, np.uint64), np.full(n, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if lower:
        values[65:91] = values[97:123]
    return values


SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def word_starts(inside: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark the first byte of every run of ``inside`` bytes; runs end with their text."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]  # texts touch without a space
    first[starts] = inside[starts]
    return first


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes one after another, and where each text starts and ends."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def hash_words(texts: pa.Array, lower: bool = True) -> Words:
    """Hash every word; ``lower`` folds A-Z (only) to lower case first."""
    data, bounds = text_bytes(texts)
    values, found = _byte_values(lower), []
    at = 0
    while at < len(data):
        end = min(at + _STRETCH, len(data))
        while end < len(data) and not SPACE[data[end]]:  # never cut inside a word
            gap = SPACE[data[end:end + 4096]]
            end += int(gap.argmax()) if gap.any() else len(gap)
        part = data[at:end]
        inside = ~SPACE[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = bounds[np.searchsorted(bounds, at):np.searchsorted(bounds, end)] - at  # texts touch without a space
        first[cuts] = inside[cuts]
        cuts = cuts[cuts > 0] - 1
        last[cuts] = inside[cuts]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(max(_STRETCH + 65536, 1 << (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * up[:len(part)], out=sums[1:])
        found.append((mix((sums[ends] - sums[starts]) * down[starts]), starts + at, ends + at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*found)) if found else (
        np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    return Words(hashes, np.searchsorted(starts, bounds).astype(np.int64), starts, ends, data)


def rolling(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive words (of the whole array; callers respect text bounds)."""
    n = max(len(hashes) - k + 1, 0)
    total = np.zeros(n, np.uint64)
    for j, factor in enumerate(random_odds(k, 7)):
        total += hashes[j:j + n] * factor
    return mix(total)


def shingle_sets(words: Words, k: int = 5):
    """Yield each text's distinct ``k``-word shingles, sorted; a text with fewer words
    gives its whole sequence as one shingle, a text without words an empty set."""
    grams = rolling(words.hashes, k)
    for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if b - a >= k:
            yield np.unique(grams[a:b - k + 1])
        elif b > a:
            short = np.sum(words.hashes[a:b] * random_odds(b - a, 7), dtype=np.uint64)
            yield mix(np.array([short + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)

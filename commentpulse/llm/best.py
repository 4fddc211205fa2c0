"""The best-scored columns of every row over a stream of score tiles, in bounded memory."""

from __future__ import annotations

import numpy as np

NONE = np.iinfo(np.int64).min  # marks a cell that may not be chosen
_PENDING = 1 << 20


class BestPerRow:
    """The ``k`` highest (score, id) of each row; equal scores go to the smaller id.

    Results of several instances can be merged: the best of all are among the best of each."""

    def __init__(self, rows: int, k: int):
        self.k, self.floor = k, np.full(rows, NONE + 1)
        self.found, self.pending = [], 0

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer a tile: ``scores`` (rows x columns, int64, ``NONE`` where forbidden) for the columns' ``ids``."""
        good = scores >= self.floor[:, None]
        if scores.shape[1] > self.k and np.count_nonzero(good) > 4 * self.k * len(scores):
            edge = np.partition(scores, -self.k, axis=1)[:, -self.k]
            good = scores >= np.maximum(edge, self.floor)[:, None]
        row, column = np.nonzero(good)
        self.found.append((row, scores[row, column], ids[column]))
        self.pending += len(row)
        if self.pending > _PENDING:
            self.result()

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, score, id) of all that were kept, best first within a row."""
        row, score, ids = (np.concatenate(x) for x in zip(*self.found)) if self.found else (np.zeros(0, np.int64),) * 3
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        last = place == self.k - 1
        self.floor[row[last]] = score[last]
        kept = place < self.k
        self.found, self.pending = [(row[kept], score[kept], ids[kept])], 0
        return self.found[0]

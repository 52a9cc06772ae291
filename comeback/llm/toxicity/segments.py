"""Maximal-scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class Segment(NamedTuple):
    """The items from `first` to `last` inclusive, and the sum of their scores."""

    first: int
    last: int
    score: float


def maximal_segments(positives: Iterable[tuple[int, float, float]]) -> list[Segment]:
    """Find all maximal-scoring segments in one linear scan (Ruzzo and Tompa, 1999).

    These are the highest-scoring segment and, recursively, those to its left and right. Each starts
    and ends with a positive item, so the input lists only those items, as tuples of position,
    cumulative score before the item and cumulative score after it.
    """
    # Each candidate holds its first and last positions, the cumulative scores at its start and end,
    # and the index of the nearest earlier candidate that starts at a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    for pos, start_total, end_total in positives:
        first, prev_lower = pos, len(stack) - 1
        while True:
            while prev_lower >= 0 and stack[prev_lower][2] >= start_total:
                prev_lower = stack[prev_lower][4]
            if prev_lower < 0 or stack[prev_lower][3] >= end_total:
                break
            merge_index = prev_lower
            first, _, start_total, _, prev_lower = stack[merge_index]
            del stack[merge_index:]
        stack.append((first, pos, start_total, end_total, prev_lower))
    return [
        Segment(first, last, end_total - start_total)
        for first, last, start_total, end_total, _ in stack
    ]


@dataclass(frozen=True)
class GumbelDistribution:
    """Null distribution of the maximum segment score in clean text.

    Clean text of n words is expected to have `exp(log_k) * n * exp(-decay * s)` segments scoring
    above s. The maximum then follows a Gumbel distribution whose location depends on n (Karlin and
    Altschul, 1990), so a longer text needs a higher score to be equally significant.
    """

    decay: float
    log_k: float

    @classmethod
    def fit(cls, clean_scores: np.ndarray, n_clean_words: int) -> Self:
        """Fit to the upper half of the clean segment scores. Exact log-odds decay at rate 1."""
        threshold = float(np.median(clean_scores)) if len(clean_scores) else 0.0
        excess = clean_scores[clean_scores >= threshold] - threshold
        decay = min(1.0, (len(excess) + 1) / (float(excess.sum()) + 1))
        return cls(
            decay, math.log((len(excess) + 1) / (n_clean_words + 1)) + decay * threshold
        )

    def p_value(self, score: float, n_words: int) -> float:
        """Return the probability that `n_words` of clean text have a segment reaching `score`."""
        return -math.expm1(-math.exp(-self._normalized(score, n_words)))

    def surprise(self, scores: Sequence[float], n_words: int) -> float:
        """Approximate the joint surprisal (-log p) of a text's top segments; 0 if it has none."""
        if not scores:
            return 0.0
        best, *others = sorted(
            (self._normalized(s, n_words) for s in scores), reverse=True
        )
        return float(np.logaddexp(0, best + sum(max(other, 0) for other in others)))

    def _normalized(self, score: float, n_words: int) -> float:
        return self.decay * score - self.log_k - math.log(n_words)

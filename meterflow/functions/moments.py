"""Compute the mean and standard deviation of a window by merging moments of smaller windows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import sqrt


class Moments(NamedTuple):
    """The mean of ``n`` values and the sum of their squared deviations from it."""

    n: int
    mean: Column
    squares: Column | float = 0.0

    @property
    def std(self) -> Column:
        """The sample standard deviation."""
        return sqrt(self.squares / (self.n - 1))


def merge_moments(parts: Sequence[Moments]) -> Moments:
    """Merge partial moments. The result is null if any part is null.

    Means are shifted by the first part's mean. This avoids the catastrophic cancellation of raw
    sums of squares and gives exactly zero variance for equal values.
    """
    base_mean = parts[0].mean
    n = sum(part.n for part in parts)
    deltas = [(part.n, part.mean - base_mean) for part in parts[1:]]
    total_delta = sum(size * delta for size, delta in deltas)
    ss_between = (
        sum(size * delta * delta for size, delta in deltas)
        - total_delta * total_delta / n
    )
    return Moments(
        n, base_mean + total_delta / n, sum(part.squares for part in parts) + ss_between
    )

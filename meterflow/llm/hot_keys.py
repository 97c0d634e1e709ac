"""Salted joins between a skewed DataFrame and a lookup table with one row per key.

The rows of a hot key are spread over several salt values and its lookup row is replicated for each,
so no task gets them all, with or without adaptive execution. Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

# Caps both the number of hot keys and the total number of extra lookup rows. Each salt bucket or
# unsalted key then holds at most about 0.1% of the rows, or ``MIN_ROWS_PER_SALT`` if that is more.
MAX_HOT_KEYS = 1_024
MIN_ROWS_PER_SALT = 256


@dataclass(frozen=True)
class HotKeys:
    """Salting plan in which ``lanes`` maps each hot key's hash to its number of salt values.

    Salting affects only partitioning, never the join result, so approximate sizes are enough.
    """

    lanes: Mapping[int, int]

    @staticmethod
    def of(sizes: DataFrame, key: str, size: str = "count") -> HotKeys:
        """Allocate salt values in proportion to ``size``, given one row per ``key``."""
        candidates = sizes.filter(col(size) > MIN_ROWS_PER_SALT).select(
            xxhash64(key).alias("hash"), size
        )
        row_counts = dict(candidates.orderBy(desc(size), "hash").take(MAX_HOT_KEYS))
        rows_per_salt = max(MIN_ROWS_PER_SALT, sum(row_counts.values()) / MAX_HOT_KEYS)
        salt_counts = {
            key_hash: math.ceil(n / rows_per_salt) for key_hash, n in row_counts.items()
        }
        return HotKeys(
            {key_hash: count for key_hash, count in salt_counts.items() if count > 1}
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: str,
        how: str = "inner",
        *,
        spread_by: str,
    ) -> DataFrame:
        """Return the ``inner`` or ``left`` join of ``df`` and ``lookup`` on ``key``.

        The salt is derived from the ``spread_by`` column, so it is stable across task retries.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a {how} join can't be salted")
        if not self.lanes:
            return df.join(lookup, key, how)
        n_salts = self._lane_count(key)
        salted = df.withColumn("_lane", pmod(xxhash64(spread_by), n_salts).cast("int"))
        replicated = lookup.withColumn("_lane", explode(sequence(lit(0), n_salts - 1)))
        return salted.join(replicated, [key, "_lane"], how).drop("_lane")

    def _lane_count(self, key: str) -> Column:
        """Return the key's salt count. Map lookups are linear, so check set membership first."""
        key_hash = xxhash64(key)
        salt_counts = map_from_arrays(
            lit(list(self.lanes)), lit(list(self.lanes.values()))
        )
        return when(key_hash.isin(*self.lanes), salt_counts[key_hash]).otherwise(1)

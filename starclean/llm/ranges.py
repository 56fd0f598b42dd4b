"""Balanced range partitioning on ``doc_id``, with boundaries computed before the shuffle.

Spark's built-in range partitioning evaluates its input twice and does not expose its boundaries.
These boundaries depend only on the IDs, so a retried task assigns each row to the same range, and
adjacent ranges can be looked up.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, get, lit, split, when

_SAMPLES_PER_RANGE = 20


@dataclass(frozen=True)
class IdRanges:
    """Inclusive upper bounds of the ID ranges, ascending. Null IDs belong to the first range."""

    limits: list[int]

    @classmethod
    def of(cls, docs: DataFrame, n_ranges: int) -> Self:
        """Build about ``n_ranges`` ranges, sampling 20 IDs for each. Every bound is an existing ID."""
        [(n_ids, max_id)] = docs.agg(count("doc_id"), F.max("doc_id")).collect()
        if not n_ids:
            return cls([])
        fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_ids)
        sampled_rows = (
            docs.select("doc_id").dropna().sample(fraction=fraction, seed=0).collect()
        )
        split_points = sorted(row.doc_id for row in sampled_rows)[
            _SAMPLES_PER_RANGE - 1 :: _SAMPLES_PER_RANGE
        ]
        return cls(sorted({*split_points, max_id}))

    def __len__(self) -> int:
        return max(len(self.limits), 1)

    def limit(self, range_idx: Column) -> Column:
        """Return the inclusive upper bound of the range at the given zero-based index."""
        # One string literal is far cheaper to plan than a literal for each of thousands of ranges.
        bounds = split(lit(",".join(map(str, self.limits))), ",")
        return get(bounds.try_cast("array<bigint>"), range_idx)

    def number(self, doc_id: Column) -> Column:
        """Return the index of the range containing ``doc_id``, using binary search."""

        def advance(low: Column, step: Column) -> Column:
            return when(self.limit(low + step - 1) < doc_id, low + step).otherwise(low)

        steps = [1 << power for power in reversed(range(len(self).bit_length()))]
        return aggregate(lit(steps), lit(0), advance)

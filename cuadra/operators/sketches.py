"""Approximate aggregates with stated error bounds.

Both are Spark built-ins that merge fixed-size sketches map-side, so a
group holding a third of all rows costs one sketch per task, not its rows:

- distinct counts: HyperLogLog++ (``approx_count_distinct``); relative
  standard deviation ``rsd``; small groups are counted exactly by the
  sparse representation.
- quantiles: Greenwald-Khanna (``percentile_approx``); the returned value's
  rank is within ``n / accuracy`` of the requested rank, and it is always
  one of the group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1% relative standard deviation: a 10% error is a 10-sigma event.
DISTINCT_RSD = 0.01
# Rank error at most n / 10,000 (0.01% of the group).
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, rsd: float = DISTINCT_RSD) -> Column:
    return F.approx_count_distinct(c, rsd)


def approx_quantiles(c: Column | str, probabilities: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """An array with one value per probability."""
    return F.percentile_approx(c, list(probabilities), accuracy)

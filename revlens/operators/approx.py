"""Approximate distinct counts and quantiles with bounded error.

Both use mergeable sketches (HyperLogLog++ and Greenwald-Khanna), built partially in
each task and merged after the shuffle, so memory per group is fixed however hot the
group is.

A sketch has a fixed size per group (about 13 KB at 1% error), so it pays off for few,
large groups such as days. For many small groups such as businesses, the exact
two-level distinct count is cheaper: each task forwards its distinct (key, value) pairs,
which are never more than its rows, instead of one sketch per key it has seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; for large groups 1% stays
# well inside a 5% error bound. In a group of under 20 values a single hash collision already
# exceeds it, so small groups should be counted exactly.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, key: str, value: str, out: str = "reviewers_estimate",
                      rsd: float | None = DISTINCT_RSD) -> DataFrame:
    """Per non-null ``key``: estimated number of distinct non-null ``value`` (0 when none).

    ``rsd=None`` counts exactly (a valid estimate with zero error).
    """
    measure = F.count_distinct(value) if rsd is None else F.approx_count_distinct(value, rsd)
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(measure.cast("double").alias(out)))


def stars_quantiles_by_state(businesses: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per state over rated rows (stars neither null nor NaN): rated_rows, p50 and p90."""
    rated = businesses.where(F.col("stars").isNotNull() & ~F.isnan("stars"))
    q = F.percentile_approx("stars", [0.5, 0.9], accuracy)
    return (rated.groupBy("state")
            .agg(F.count(F.lit(1)).alias("rated_rows"), q.alias("_q"))
            .select("state", "rated_rows", F.col("_q")[0].cast("float").alias("p50"),
                    F.col("_q")[1].cast("float").alias("p90")))

"""Approximate aggregates that stay cheap over the whole history.

Both sketches are mergeable: every task builds a partial sketch per group and
only the sketches are shuffled, so one snapshot holding a large share of the
rows never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch; one percent keeps
# every estimate well inside a five percent error.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(rows: DataFrame, group: str, value: F.Column, name: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null ``value`` per ``group`` (HyperLogLog++)."""
    return rows.groupBy(group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles(
    rows: DataFrame,
    group: str,
    value: F.Column,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Count of non-null ``value`` and its approximate quantiles per ``group``."""
    summary = rows.groupBy(group).agg(
        F.count(value).cast("bigint").alias("n"),
        F.percentile_approx(value, list(quantiles), accuracy).alias("_q"),
    )
    return summary.select(group, "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])

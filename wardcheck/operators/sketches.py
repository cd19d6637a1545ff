"""Approximate profiles: distinct counts and quantiles per group, at bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts use theta sketches of 2 ** SKETCH_BITS hashes: exact up to that many
# values, with a relative standard error of about 1.1% beyond.
SKETCH_BITS = 13
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group_cols: list[str], value_col: str,
                    count_alias: str = "rows", distinct_alias: str = "distinct") -> DataFrame:
    """Per group: exact row count and an estimate of distinct ``value_col``.

    Each task keeps one small sketch per group; they are merged in one shuffle.
    """
    sketch = F.theta_sketch_estimate(F.theta_sketch_agg(value_col, SKETCH_BITS))
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).cast("bigint").alias(count_alias),
                                       F.coalesce(sketch, F.lit(0)).cast("bigint").alias(distinct_alias))


def approx_quantiles(df: DataFrame, group_cols: list[str], value_col: str,
                     quantiles: dict[str, float], count_alias: str = "n") -> DataFrame:
    """Per group: exact count and approximate quantiles that are values of the group.

    ``percentile_approx`` keeps a mergeable summary per group and task; its answer is
    an element of the group whose rank is within ``n / QUANTILE_ACCURACY`` of the
    requested rank.
    """
    qs = list(quantiles.values())
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("bigint").alias(count_alias),
        F.percentile_approx(value_col, qs, QUANTILE_ACCURACY).alias("_q"))
    return agg.select(*group_cols, count_alias,
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)])

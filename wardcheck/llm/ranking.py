"""Keeping the best results of searches whose parts ran in different tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = 64


def best_rows(found: DataFrame, query_column: str, order: list[Column], tie: str, k: int) -> DataFrame:
    """The first ``k`` rows of each query with their ``rank`` from 1.

    Each query's rows are first reduced in ``PARTS`` parts by the hash of ``tie``, so the last step
    reads no more than ``PARTS * k`` rows of a query, however many tasks found them.
    """
    part = Window.partitionBy(query_column, "part").orderBy(*order)
    reduced = found.withColumn("part", F.pmod(F.xxhash64(tie), F.lit(PARTS))) \
        .withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k).drop("part", "rank")
    return reduced.withColumn("rank", F.row_number().over(Window.partitionBy(query_column).orderBy(*order))) \
        .where(F.col("rank") <= k)

"""Dense surrogate keys without gathering rows in one task.

``row_number()`` over an unpartitioned window would move every new row into a single
task, and ``monotonically_increasing_id()`` alone is neither dense nor repeatable.
Instead the rows are range-partitioned on a total order, sorted inside each range and
checkpointed, so that the partitioning is fixed; each row's position inside its range
plus the sizes of the ranges before it gives its rank in the total order.  The result
is the same for any number of partitions and on every run, because the rank depends
only on the order, and rows that tie on every column are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark import StorageLevel
from pyspark.sql import functions as F

from wardcheck.workspace import checkpoint_dir

# monotonically_increasing_id() keeps the row number within a partition in its lower
# 33 bits (the partition index sits above them).
_ROW_BITS_MASK = (1 << 33) - 1


def assign_dense_ids(df: DataFrame, order_columns: list[str], start_after, id_column: str = "id",
                     num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``start_after + 1 .. start_after + n`` in the order of
    ``order_columns`` (ascending, nulls first), which should cover every column so
    that the order is total up to identical rows.

    ``start_after`` is a number or a one-row scalar column (e.g. the current maximum id).
    The returned frame is backed by a reliable checkpoint, so lost executors do not
    change the numbering.
    """
    checkpoint_dir(df.sparkSession)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_first(c) for c in order_columns]
    # Range bounds are sampled from the input: keep it so the sample does not recompute it.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranged = kept.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    kept.unpersist()
    return _number(ranged, start_after, id_column)


def new_rows_in_order(df: DataFrame, known: DataFrame, key: list[str], further_order: list[str]) -> DataFrame:
    """The rows of ``df`` whose ``key`` no row of ``known`` has, in ranges sorted by ``key`` and then ``further_order``.

    Rows and known keys are dealt out together by ranges of the key.  So the one shuffle that the order
    needs also brings equal keys together, and no join has to shuffle the rows before.  A null never matches.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = df.withColumn("_known", F.lit(False)).unionByName(
        known.select(*key).dropna().withColumn("_known", F.lit(True)), allowMissingColumns=True)
    same_key = Window.partitionBy(*key).orderBy(*further_order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    order = [F.asc_nulls_first(c) for c in [*key, *further_order]]
    return (both.repartitionByRange(n, *order[:len(key)])
            .withColumn("_known", F.max("_known").over(same_key)).where(~F.col("_known")).drop("_known")
            .sortWithinPartitions(*order))


def number_new_rows(df: DataFrame, known: DataFrame, key: list[str], further_order: list[str], start_after,
                    id_column: str = "id") -> DataFrame:
    """``new_rows_in_order`` with the ids that ``assign_dense_ids`` gives in the same order.

    Range bounds are sampled from ``df``, so it is read twice and should be stored."""
    checkpoint_dir(df.sparkSession)
    return _number(new_rows_in_order(df, known, key, further_order).checkpoint(eager=True), start_after, id_column)


def _number(ranged: DataFrame, start_after, id_column: str) -> DataFrame:
    """Number the rows of a checkpointed frame in the order of its partitions."""
    local = (ranged
             .withColumn("_part", F.spark_partition_id())
             .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS_MASK))))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so one ordered window over it is cheap.
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(id_column, (base + F.col("_offset") + F.col("_pos") + 1).cast("bigint"))
            .drop("_part", "_pos", "_offset"))


def max_id(table: DataFrame, id_column: str = "id"):
    """The largest id of a table as a scalar column; 0 for an empty table."""
    return table.select(F.coalesce(F.max(id_column), F.lit(0)).cast("bigint")).scalar()

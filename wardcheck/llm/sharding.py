"""Shuffling a corpus into shards of equal row counts.

The shuffle is external and takes two passes.  The first scatters the records over buckets
by a seeded hash of their position; a bucket is meant to fit in a task's memory.  The second
permutes each bucket with the Fisher-Yates shuffle of ``pyspark.sql.functions.shuffle`` and
writes it.  Read in bucket order, the written records are one random order of the corpus,
which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcheck.workspace import new_workspace

BUCKET_BYTES = 8 << 20


def byte_size(text: str | Column) -> Column:
    """UTF-8 bytes of a text plus one for its end; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(records: DataFrame, shards: int, size: Column, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``shard`` (0 to ``shards - 1``), ``slot`` (from 0, without gaps) and ``record``, the
    whole input row as a struct, so that its columns may have any name.

    ``size`` gives the bytes of a record; buckets hold about ``bucket_bytes``.  Equal rows are
    scattered like all others.  The permuted buckets are written once to the workspace, which
    fixes the order: a lost executor can't change it afterwards.
    """
    spark = records.sparkSession
    total = records.select(F.sum(size)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    folder = new_workspace(spark, "shuffled")
    record = F.struct(F.monotonically_increasing_id().alias("position"),
                      F.struct(*[F.col(f"`{c}`") for c in records.columns]).alias("record"))
    scattered = (records.select(record.alias("item"))
                 .withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "item.position"), F.lit(buckets)))
                 .repartition(buckets, "bucket"))
    # Sorted by position first, the permutation depends on the seed and not on arrival order.
    permuted = (scattered.groupBy("bucket").agg(F.sort_array(F.collect_list("item")).alias("items"))
                .select("bucket", F.posexplode(F.shuffle("items", seed)).alias("place", "item"))
                .select("bucket", "place", "item.record"))
    permuted.write.parquet(folder)

    written = spark.read.parquet(folder)
    # One row for each bucket.
    counts = written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"),
                            F.sum("n").over(Window.partitionBy()).alias("rows"))
    rank = F.col("offset") + F.col("place")
    shard = F.floor(rank * shards / F.col("rows"))
    first = F.expr(f"(shard * rows + {shards} - 1) div {shards}")
    return (written.join(F.broadcast(offsets), "bucket")
            .select(rank.alias("rank"), "rows", "record",
                    F.expr(f"((offset + place) * {shards}) div rows").alias("shard"))
            .select(F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot"), "record"))

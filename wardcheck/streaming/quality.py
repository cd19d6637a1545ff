"""Watching the quality of staged visits while they arrive.

Each batch adds what it contributes to every check: rows and violations for each month, and the visit
keys that no earlier batch had.  Sums over all batches give the state so far, so reading it never touches
the visits again, late ones count in their own month, and neither order nor cut of the stream matters.  A
batch repeated after a crash replaces its own contribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardcheck.functions import count_where, month_key, status
from wardcheck.plans.warehouse import VISIT_FEED
from wardcheck.sources import path_exists
from wardcheck.streaming.visits import FILES_PER_BATCH, read_visit_stream
from wardcheck.workspace import checkpoint_dir

KEY = ["patient_id", "facility_id", "visit_timestamp"]
_COUNTS = "visit_month string, check_name string, column_name string, checked_rows long, violations long, batch long"


def _fresh_keys(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The distinct visit keys of a batch that no earlier batch had."""
    spark, keys = batch.sparkSession, batch.select(*KEY).distinct()
    if not path_exists(spark, f"{root}/keys"):
        return keys
    stored = spark.read.schema(batch.select(*KEY).schema.add("batch", "long")).parquet(f"{root}/keys")
    # Only keys of the batch's time range can be equal; the bounds reach the scan.
    time = F.col("visit_timestamp")
    first, last = (keys.select(f("visit_timestamp")).scalar() for f in (F.min, F.max))
    near = stored.where((F.col("batch") < batch_id) & (time.between(first, last) | time.isNull()))
    # Keys are compared as structs, in which nulls are equal.
    return keys.select(F.struct(*KEY).alias("key")).join(near.select(F.struct(*KEY).alias("key")), "key", "left_anti").select("key.*")


def add_quality_batch(batch: DataFrame, root: str, batch_id: int, bounds: dict[str, tuple]) -> None:
    """Write what a batch contributes to each check."""
    month = month_key("visit_timestamp").alias("visit_month")
    _fresh_keys(batch, root, batch_id).sortWithinPartitions("visit_timestamp") \
        .write.mode("overwrite").parquet(f"{root}/keys/batch={batch_id}")
    fresh = batch.sparkSession.read.schema(batch.select(*KEY).schema).parquet(f"{root}/keys/batch={batch_id}")

    broken: dict[tuple[str, str], Column] = {("not_null", c): F.col(c).isNull() for c in VISIT_FEED.names}
    broken |= {("value_range", c): ~F.col(c).between(*limits) for c, limits in bounds.items()}
    names = [*broken, ("unique", ",".join(KEY))]
    # Every row counts as a surplus copy, less the keys that are new.
    rows = batch.groupBy(month).agg(F.count(F.lit(1)).alias("checked_rows"), F.array(
        *[count_where(c) for c in broken.values()], F.count(F.lit(1))).alias("violations"))
    new = fresh.groupBy(month).agg(F.lit(0).cast("long").alias("checked_rows"), F.array(
        *[F.lit(0).cast("long")] * len(broken), -F.count(F.lit(1))).alias("violations"))
    check = F.array(*[F.struct(F.lit(check).alias("check_name"), F.lit(column).alias("column_name"),
                               F.col("violations")[i].alias("violations")) for i, (check, column) in enumerate(names)])
    rows.unionByName(new).select("visit_month", "checked_rows", F.explode(check).alias("c")) \
        .groupBy("visit_month", "c.check_name", "c.column_name") \
        .agg(F.sum("checked_rows").alias("checked_rows"), F.sum("c.violations").alias("violations")) \
        .coalesce(1).write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}")


def start_quality_monitor(spark: SparkSession, source: str, root: str, bounds: dict[str, tuple], available_now: bool = True,
                          max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start watching the staged visits of ``source``; progress and results are kept under ``root``.

    ``bounds`` has the smallest and largest plausible value of measures; missing ones pass.
    """
    checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_quality_batch(batch, root, batch_id, bounds)

    writer = read_visit_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(handle) \
        .option("checkpointLocation", f"{root}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_quality(spark: SparkSession, root: str) -> DataFrame:
    """``visit_month, check_name, column_name, checked_rows, violations, status`` of all visits so far."""
    return spark.read.schema(_COUNTS).parquet(f"{root}/counts").groupBy("visit_month", "check_name", "column_name") \
        .agg(F.sum("checked_rows").alias("checked_rows"), F.sum("violations").alias("violations")) \
        .withColumn("status", status(F.col("violations")))

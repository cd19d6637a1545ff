"""Streaming loads: the insert-only visit merge and the average-time mart, kept current
from staged visits as they arrive.

Both read Parquet files as a Structured Streaming file source and keep their progress
in a checkpoint location, so a restarted query resumes where it stopped.  Batches are
written with ``foreachBatch`` in ways that are safe to repeat: the merge inserts only
keys absent from the table (so a batch replayed after a crash inserts nothing twice),
and the mart rewrites the full current value of each touched day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardcheck.functions import mean_half_up, month_key, ntz, to_day
from wardcheck.operators.keys import assign_dense_ids, max_id
from wardcheck.operators.merge import new_key_rows, split_valid
from wardcheck.plans.loading import VISIT_KEY, resolve_visit_keys
from wardcheck.plans.marts import MART_SPECS
from wardcheck.plans.warehouse import AVG_MART, RESOLVED_VISIT_CONSTRAINTS, VISIT_FEED
from wardcheck.sources import ParquetTable, path_exists, write_partitioned
from wardcheck.workspace import checkpoint_dir

# Each batch costs a look at the target table, so it should bring many files.
FILES_PER_BATCH = 200


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isDirectory(p))


def read_visit_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Staged visits as a stream from a Parquet folder, or from a single Parquet file."""
    reader = spark.readStream.schema(VISIT_FEED).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def merge_visit_batch(batch: DataFrame, facilities: DataFrame, patients: DataFrame,
                      visits: ParquetTable, quarantine: str, batch_id: int,
                      date_scope: str | _dt.date) -> None:
    """Merge one batch of staged visits into the visits table, insert-only.

    Visits are resolved and validated as in the batch merge; each key new to the table
    is inserted once per batch, so across batches every key is inserted at most once.
    Quarantined rows are written per batch, overwriting, so a replay adds no copies.
    """
    spark = batch.sparkSession
    resolved, unresolved = resolve_visit_keys(batch, facilities, patients, date_scope)
    valid, rejected = split_valid(resolved, RESOLVED_VISIT_CONSTRAINTS)
    target = visits.read(spark)
    # Only visits of the batch's time range can have its keys; the bounds reach the scan.
    first, last = valid.agg(F.min("visit_timestamp").cast("string"), F.max("visit_timestamp").cast("string")).first()
    near = target.where(F.col("visit_timestamp").between(ntz(first), ntz(last))) if first else target.limit(0)
    fresh = new_key_rows(valid.dropDuplicates(VISIT_KEY), near, [(k, k) for k in VISIT_KEY])
    order = ["visit_timestamp", "facility_id", "patient_id", "treatment_cost", "duration_minutes"]
    inserted = assign_dense_ids(fresh, order, max_id(target))
    rejected.write.mode("overwrite").parquet(f"{quarantine}/invalid/batch={batch_id}")
    unresolved.write.mode("overwrite").parquet(f"{quarantine}/unresolved/batch={batch_id}")
    visits.append(inserted)


def start_visit_merge(spark: SparkSession, source: str, facilities: DataFrame, patients: DataFrame,
                      visits: ParquetTable, quarantine: str, checkpoint: str,
                      date_scope: str | _dt.date, available_now: bool = True,
                      max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start the streaming insert-only merge of staged visits into ``visits``."""
    checkpoint_dir(spark)
    stream = read_visit_stream(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_visit_batch(batch, facilities, patients, visits, quarantine, batch_id, date_scope)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def publish_day_averages(batch: DataFrame, mart_path: str) -> None:
    """Write updated (type, day) averages into the partitioned mart.

    ``batch`` holds the running totals of the groups changed by the last micro-batch.
    Each touched month is rewritten whole: stored rows of untouched groups are kept,
    updated groups replaced; other months are not rewritten.
    """
    spark = batch.sparkSession
    spec = MART_SPECS[AVG_MART]
    updated = batch.select("facility_type", "visit_date",
                           mean_half_up(F.col("_total"), F.col("_n")).alias("avg_time_spent")) \
        .withColumn(spec.partition_column, month_key("visit_date"))
    if path_exists(spark, mart_path):
        months = updated.select(spec.partition_column).distinct()
        stored = spark.read.parquet(mart_path).join(months, spec.partition_column, "left_semi")
        kept = stored.join(updated.select("facility_type", "visit_date"),
                           ["facility_type", "visit_date"], "left_anti")
        merged = kept.select(*updated.columns).unionByName(updated)
    else:
        merged = updated
    # Materialise before overwriting the partitions the rows were read from.
    merged = merged.checkpoint(eager=True)
    write_partitioned(merged, mart_path, spec.partition_column, list(spec.keys))


def start_day_averages(spark: SparkSession, source: str, facilities: DataFrame, mart_path: str,
                       checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int = FILES_PER_BATCH) -> StreamingQuery:
    """Start keeping the average-time mart current from streamed staged visits.

    Visits match facilities on ``facility_id = external_id``.  The aggregation keeps
    a running sum and count per (type, day) in the state store without a watermark:
    late visits update their day whenever they arrive.  The state holds one entry per
    facility type and day, which does not grow with the number of visits.
    """
    checkpoint_dir(spark)
    stream = read_visit_stream(spark, source, max_files_per_trigger)
    types = facilities.select(F.col("external_id").alias("_ext"), "facility_type")
    rows = stream.join(types, stream["facility_id"] == F.col("_ext"), "inner") \
        .where(F.col("facility_type").isNotNull())
    totals = rows.groupBy("facility_type", to_day("visit_timestamp").alias("visit_date")).agg(
        F.sum(F.col("duration_minutes").cast("bigint")).alias("_total"),
        F.count("duration_minutes").alias("_n"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Publishing reads the batch several times; its aggregation should run once.
        batch.persist()
        try:
            publish_day_averages(batch, mart_path)
        finally:
            batch.unpersist()

    writer = (totals.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

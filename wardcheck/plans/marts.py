"""The three aggregate marts, their as-shipped variants, publishing and the report.

Marts are built from the normalised layer:

* average visit time per facility type and day (rounded half away from zero),
* total treatment cost per facility type and patient full name,
* shortest visit per facility name and day.

The *as-shipped* variants reproduce the defects planted in the original pipeline
(filters that drop rows, masked names, negated totals, duplicated rows) so that the
checks can be shown to catch them.  Joins leave it to adaptive execution to broadcast a
side by its size.  Both time marts follow from one aggregate by facility and day, so
publishing them reads the visits once for both.  Every aggregation combines partially inside each
task before its shuffle, so a facility holding a large share of the visits is
pre-aggregated where it is read.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.functions import (full_name_clean, full_name_concat, mean_half_even, mean_half_up,
                                 month_key, ntz, to_day, underscore_key)
from wardcheck.operators.contract import Rule, evaluate_rules
from wardcheck.operators.transforms import (filter_after_timestamp, filter_in_list,
                                            filter_trailing_days)
from wardcheck.plans.warehouse import AVG_MART, COST_MART, MIN_MART
from wardcheck.sources import ParquetTable, Releases, write_partitioned
from wardcheck.workspace import written

# Defect filters of the as-shipped average mart: a lower time bound, and three of the
# four facility types (Urgent Care is left out).
SHIPPED_AFTER = "2000-11-01 00:00:00"
SHIPPED_TYPES = ["Hospital", "Clinic", "Specialty Center"]
# As-shipped cost mart: names are masked for patient ids up to this one; Clinic totals
# are negated.  As-shipped minimum mart: Clinic rows appear a second time.
SHIPPED_MASKED_MAX_ID = 15
CLINIC = "Clinic"

REPORT_DAYS = 7
REPORT_HEADERS = {"facility_type": "Facility Type", "visit_date": "Visit Date",
                  "avg_time_spent": "Average Time Spent"}


def visits_with_facility(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    """Visits joined to their facility (inner, on ``facility_id = id``)."""
    f = facilities.select(F.col("id").alias("_fid"), "facility_name", "facility_type")
    return visits.join(f, visits["facility_id"] == f["_fid"], "inner").drop("_fid")


def visits_with_patient(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Visits joined to their patient (inner, on ``patient_id = id``)."""
    p = patients.select(F.col("id").alias("_pid"), "first_name", "last_name")
    return visits.join(p, visits["patient_id"] == p["_pid"], "inner")


def _avg_mart(rows: DataFrame, rounding: str = "half_up") -> DataFrame:
    mean = mean_half_up if rounding == "half_up" else mean_half_even
    grouped = rows.groupBy("facility_type", to_day("visit_timestamp").alias("visit_date")).agg(
        F.sum(F.col("duration_minutes").cast("bigint")).alias("_total"),
        F.count("duration_minutes").alias("_n"))
    return grouped.select("facility_type", "visit_date",
                          mean(F.col("_total"), F.col("_n")).alias("avg_time_spent"))


def avg_time_input(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    return visits_with_facility(visits, facilities).where(F.col("facility_type").isNotNull())


def avg_time_by_type_date(visits: DataFrame, facilities: DataFrame,
                          rounding: str = "half_up") -> DataFrame:
    """``facility_type, visit_date, avg_time_spent decimal(23,2)``.

    The mean of ``duration_minutes`` over every visit of the type and day (nulls
    ignored), rounded to two decimals from the exact quotient; ``rounding`` is
    ``half_up`` (away from zero) or ``half_even``.
    """
    return _avg_mart(avg_time_input(visits, facilities), rounding)


def avg_time_as_shipped(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    """The average mart with its two planted filters (time bound, three types)."""
    rows = visits_with_facility(filter_after_timestamp(visits, "visit_timestamp", SHIPPED_AFTER),
                                facilities)
    return _avg_mart(filter_in_list(rows, "facility_type", SHIPPED_TYPES))


def sum_cost_input(visits: DataFrame, facilities: DataFrame, patients: DataFrame) -> DataFrame:
    rows = visits_with_patient(visits_with_facility(visits, facilities), patients)
    return (rows.where(F.col("facility_type").isNotNull())
            .withColumn("full_name", full_name_clean("first_name", "last_name")))


def sum_cost_by_type_patient(visits: DataFrame, facilities: DataFrame,
                             patients: DataFrame) -> DataFrame:
    """``facility_type, full_name, sum_treatment_cost decimal(20,2)``; namesakes merge."""
    return (sum_cost_input(visits, facilities, patients)
            .groupBy("facility_type", "full_name")
            .agg(F.sum("treatment_cost").alias("sum_treatment_cost")))


def sum_cost_as_shipped(visits: DataFrame, facilities: DataFrame, patients: DataFrame) -> DataFrame:
    """The cost mart with masked names for the first patient ids and negated Clinic totals."""
    rows = visits_with_patient(visits_with_facility(visits, facilities), patients)
    name = F.when(F.col("_pid") <= SHIPPED_MASKED_MAX_ID, F.lit(None).cast("string")) \
        .otherwise(full_name_concat("first_name", "last_name"))
    total = F.sum("treatment_cost")
    return (rows.withColumn("full_name", name)
            .groupBy("facility_type", "full_name")
            .agg(F.when(F.col("facility_type") == CLINIC, -total).otherwise(total)
                 .cast("decimal(20,2)").alias("sum_treatment_cost")))


def min_time_input(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    return visits_with_facility(visits, facilities).where(F.col("facility_name").isNotNull())


def _min_mart(rows: DataFrame) -> DataFrame:
    return (rows.groupBy("facility_name", to_day("visit_timestamp").alias("visit_date"))
            .agg(F.min("duration_minutes").alias("min_time_spent")))


def min_time_by_name_date(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    """``facility_name, visit_date, min_time_spent int``; facilities sharing a name merge."""
    return _min_mart(min_time_input(visits, facilities))


def min_time_as_shipped(visits: DataFrame, facilities: DataFrame) -> DataFrame:
    """The minimum mart followed by a second block over Clinic facilities only."""
    rows = visits_with_facility(visits, facilities)
    return _min_mart(rows).unionByName(_min_mart(rows.where(F.col("facility_type") == CLINIC)))


@dataclass(frozen=True)
class MartSpec:
    name: str
    partition_column: str
    source_column: str
    derive: object
    keys: tuple[str, ...]


MART_SPECS = {
    AVG_MART: MartSpec(AVG_MART, "partition_date", "visit_date", month_key,
                       ("facility_type", "visit_date")),
    COST_MART: MartSpec(COST_MART, "facility_type_partition", "facility_type", underscore_key,
                        ("facility_type", "full_name")),
    MIN_MART: MartSpec(MIN_MART, "partition_date", "visit_date", month_key,
                       ("facility_name", "visit_date")),
}


def with_partition(mart: DataFrame, name: str) -> DataFrame:
    """The mart with its partition column derived from its source column."""
    spec = MART_SPECS[name]
    return mart.withColumn(spec.partition_column, spec.derive(F.col(spec.source_column)))


def facility_days(visits: DataFrame) -> DataFrame:
    """Per facility and day: the sum, number and minimum of the known visit durations."""
    return visits.groupBy("facility_id", to_day("visit_timestamp").alias("visit_date")).agg(
        F.sum(F.col("duration_minutes").cast("bigint")).alias("total"), F.count("duration_minutes").alias("n"),
        F.min("duration_minutes").alias("least"))


def correct_marts(visits: DataFrame, facilities: DataFrame, patients: DataFrame, days: DataFrame | None = None
                  ) -> dict[str, DataFrame]:
    """The three marts; ``days`` is the result of ``facility_days`` where it is stored already."""
    known = visits_with_facility(facility_days(visits) if days is None else days, facilities)
    avg = known.where(F.col("facility_type").isNotNull()).groupBy("facility_type", "visit_date") \
        .agg(mean_half_up(F.sum("total"), F.sum("n")).alias("avg_time_spent"))
    least = known.where(F.col("facility_name").isNotNull()).groupBy("facility_name", "visit_date") \
        .agg(F.min("least").alias("min_time_spent"))
    return {AVG_MART: avg, COST_MART: sum_cost_by_type_patient(visits, facilities, patients), MIN_MART: least}


def shipped_marts(visits: DataFrame, facilities: DataFrame, patients: DataFrame
                  ) -> dict[str, DataFrame]:
    return {AVG_MART: avg_time_as_shipped(visits, facilities),
            COST_MART: sum_cost_as_shipped(visits, facilities, patients),
            MIN_MART: min_time_as_shipped(visits, facilities)}


def publish(marts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each mart under ``root/<name>`` partitioned by its partition column.

    Partitions present in the new rows replace the stored ones; other stored partitions
    survive.  Returns ``mart, partition_value, rows`` for the partitions written.  Each
    mart is kept (memory, then disk) while it is written and counted, so it is computed
    once; the per-partition counts are one row per partition value.
    """
    spark = next(iter(marts.values())).sparkSession
    root, summaries = root.rstrip("/"), []
    for name, mart in marts.items():
        spec = MART_SPECS[name]
        data = with_partition(mart, name).persist(StorageLevel.MEMORY_AND_DISK)
        write_partitioned(data, f"{root}/{name}", spec.partition_column, list(spec.keys))
        counts = (data.groupBy(F.col(spec.partition_column).alias("partition_value"))
                  .agg(F.count(F.lit(1)).cast("bigint").alias("rows")).collect())
        data.unpersist()
        summaries += [(name, r.partition_value, r.rows) for r in counts]
        _set_live(spark, root, name, hidden_partitions(spark, root, name) & {r.partition_value or "" for r in counts}, True)
    return spark.createDataFrame(summaries, "mart string, partition_value string, rows bigint")


def _partition_log(spark, root: str, name: str) -> ParquetTable:
    schema = spark.createDataFrame([], "change long, partition_value string, live boolean").schema
    return ParquetTable(f"{root.rstrip('/')}/_partitions/{name}", schema)


def hidden_partitions(spark, root: str, name: str) -> set[str]:
    """Stored partitions that no longer belong to a published mart."""
    latest = _partition_log(spark, root, name).read(spark).groupBy("partition_value").agg(F.max_by("live", "change").alias("live"))
    return {r["partition_value"] for r in latest.where("not live").collect()}


def _set_live(spark, root: str, name: str, partitions: set[str], live: bool) -> None:
    if partitions:
        log = _partition_log(spark, root, name)
        change = (log.read(spark).agg(F.max("change")).first()[0] or 0) + 1
        log.append(spark.createDataFrame([(change, p, live) for p in sorted(partitions)], log.schema).coalesce(1))


def read_published(spark, root: str, name: str) -> DataFrame:
    """A published mart read back without its hidden partitions, columns in mart order with the
    partition column last."""
    mart, hidden = read_mart(spark, f"{root.rstrip('/')}/{name}", name), hidden_partitions(spark, root, name)
    return mart.where(~_partition_value(name).isin(sorted(hidden))) if hidden else mart


def _partition_value(name: str) -> Column:
    """The mart's partition column; a null value and an empty one lie in the same folder."""
    return F.coalesce(F.col(MART_SPECS[name].partition_column), F.lit(""))


def update_published(marts: dict[str, DataFrame], root: str) -> DataFrame:
    """Make the marts published under ``root`` equal to ``marts``.

    Only partitions in which a row is new, gone or has another figure are written, all others stay as
    they are stored; a partition left without rows is hidden from readers.  Returns those rows as
    ``dataset, facility, visit_date, full_name, old_figure, new_figure, was_published, is_published``.
    """
    spark, changes = next(iter(marts.values())).sparkSession, []
    for name, mart in marts.items():
        spec = MART_SPECS[name]
        (figure,) = (c for c in mart.columns if c not in spec.keys)
        new = written(with_partition(mart, name), "mart")
        # Keys are compared as structs, in which nulls are equal.
        key = F.struct(*spec.keys).alias("key")
        before, after = (df.select(key, F.col(figure).cast("decimal(23,2)").alias(f"{age}_figure"), F.lit(True).alias(flag))
                         for df, age, flag in ((read_published(spark, root, name), "old", "was_published"),
                                               (new, "new", "is_published")))
        same = F.col("was_published") & F.col("is_published") & F.col("old_figure").eqNullSafe(F.col("new_figure"))
        changed = written(before.join(after, "key", "full").where(~F.coalesce(same, F.lit(False))), "changes")
        touched = {r[0] for r in with_partition(changed.select("key.*"), name).select(_partition_value(name)).distinct().collect()}
        if touched:
            fresh = publish({name: new.where(_partition_value(name).isin(sorted(touched))).select(*mart.columns)}, root)
            _set_live(spark, root, name, touched - {r.partition_value or "" for r in fresh.collect()}, False)

        def part(column: str, kind: str) -> Column:
            return (F.col(f"key.{column}") if column in spec.keys else F.lit(None)).cast(kind).alias(column)

        changes.append(changed.select(
            F.lit(name).alias("dataset"), F.col(f"key.{spec.keys[0]}").alias("facility"), part("visit_date", "date"),
            part("full_name", "string"), "old_figure", "new_figure",
            *[F.coalesce(c, F.lit(False)).alias(c) for c in ("was_published", "is_published")]))
    return reduce(DataFrame.unionByName, changes)


def read_mart(spark, path: str, name: str) -> DataFrame:
    """The mart that lies in the folder ``path``."""
    partition = MART_SPECS[name].partition_column
    # Partition values are text, also where they look like numbers.
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name == partition else f
                           for f in spark.read.parquet(path).schema])
    return spark.read.schema(schema).parquet(path)


def publish_checked(marts: dict[str, DataFrame], rules: list[Rule], releases: Releases) -> DataFrame:
    """Publish those marts that break none of their rules, all at once.

    Each mart is written to a folder that no reader knows, and its rules are evaluated on what was written;
    the number of rows is compared with the mart as computed.  A mart with a failed rule is held back:
    readers keep its earlier version.  Skipped rules hold nothing back.

    Returns ``dataset, failed_rules, published, published_rows`` (of the version that readers see; 0 where
    there is none).
    """
    spark = next(iter(marts.values())).sparkSession
    failed, passed = {}, {}
    for name, mart in marts.items():
        spec, folder = MART_SPECS[name], releases.new_folder(name)
        data = with_partition(mart, name).persist(StorageLevel.MEMORY_AND_DISK)
        write_partitioned(data, folder, spec.partition_column, list(spec.keys))
        own = [r for r in rules if r.dataset == name]
        failed[name] = evaluate_rules(read_mart(spark, folder, name), own, data).where("status = 'failed'").count()
        data.unpersist()
        if not failed[name]:
            passed[name] = folder
    releases.release(spark, passed)
    current = releases.current(spark)
    return spark.createDataFrame(
        [(name, failed[name], name in passed, read_mart(spark, current[name], name).count() if name in current else 0)
         for name in marts], "dataset string, failed_rules bigint, published boolean, published_rows bigint")


def report_week_visits(visits: DataFrame, facilities: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """The visits behind the report: those of the ``days`` days ending with the latest visit to a
    facility with a type.  The bound is on the raw timestamp, so the scan skips older data."""
    latest = avg_time_input(visits, facilities).select(F.max("visit_timestamp").cast("date")).scalar()
    return visits.where(F.col("visit_timestamp") >= F.date_sub(latest, days - 1).cast("timestamp_ntz"))


def last_week_report(avg_mart: DataFrame, days: int = REPORT_DAYS) -> DataFrame:
    """``report_rank, facility_type, visit_date (yyyy-MM-dd), avg_time_spent``.

    Rows of the ``days`` days ending at the mart's latest date, newest day first and
    types in descending order.  The kept rows are at most ``days`` times the number of
    facility types, so numbering them in one ordered window is cheap.
    """
    week = filter_trailing_days(avg_mart, "visit_date", days)
    order = Window.orderBy(F.desc("visit_date"), F.desc("facility_type"))
    return week.select(F.row_number().over(order).cast("bigint").alias("report_rank"),
                       "facility_type", F.date_format("visit_date", "yyyy-MM-dd").alias("visit_date"),
                       "avg_time_spent")


def report_chart_minimums(report: DataFrame) -> DataFrame:
    """Per facility type of the report: smallest daily average and its share of the chart.

    The share divides by the sum over all types, taken as a scalar subquery of the
    (small) per-type table rather than a join.
    """
    mins = report.groupBy("facility_type").agg(F.min("avg_time_spent").alias("min_avg_time_spent"))
    total = mins.select(F.sum("min_avg_time_spent").cast("double")).scalar()
    return mins.select("facility_type", "min_avg_time_spent",
                       (F.col("min_avg_time_spent").cast("double") / total).alias("share"))


def with_display_headers(report: DataFrame) -> DataFrame:
    """The report table with the headers it is displayed with."""
    return report.select(*[F.col(c).alias(h) for c, h in REPORT_HEADERS.items()])


def refresh_months(visits: DataFrame, facilities: DataFrame, root: str, first_month: str,
                   last_month: str) -> DataFrame:
    """Recompute the average mart for whole months ``first_month..last_month`` (``yyyy-MM``)
    and replace only those stored partitions under ``root``.

    The month range becomes a time bound on the visits, which reaches the Parquet scan,
    so only the refreshed months are read and aggregated.  A month that lost all its visits is hidden
    from readers; its files stay.
    """
    spark = visits.sparkSession
    start = _dt.date.fromisoformat(f"{first_month}-01")
    y, m = (int(x) for x in last_month.split("-"))
    end = _dt.date(y + (m == 12), m % 12 + 1, 1)
    scoped = visits.where((F.col("visit_timestamp") >= ntz(start)) & (F.col("visit_timestamp") < ntz(end)))
    fresh = publish({AVG_MART: avg_time_by_type_date(scoped, facilities)}, root)
    stored = read_published(spark, root, AVG_MART).where(F.col("partition_date").between(first_month, last_month))
    months = {r[0] for r in stored.select("partition_date").distinct().collect()}
    _set_live(spark, root, AVG_MART, months - {r.partition_value for r in fresh.collect()}, False)
    return fresh

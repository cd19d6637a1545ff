"""Loading the warehouse: staging, insert-only merges into the normalised layer, deletes
and the daily batch run.

The normalised tables are append-only Parquet tables.  Each merge validates the staged
rows against the table's constraints (invalid rows go to a quarantine folder,
rewritten on every run), inserts the valid rows whose natural key is new with dense
ids above the table's maximum, and appends them.  Dimensions are merged before visits,
so visits resolve against the freshly merged dimensions.  A rerun with the same inputs
inserts nothing, and an interrupted run is finished by running it again from the start.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcheck.operators.merge import (cascade_delete, merge_insert_only, new_key_rows, redirect,
                                       resolve_keys, split_valid, survivors)
from wardcheck.operators.keys import assign_dense_ids, max_id, number_new_rows
from wardcheck.operators.transforms import filter_date_scope
from wardcheck.plans import marts as M
from wardcheck.plans.warehouse import (FACILITIES, FACILITIES_SCHEMA, FACILITY_CONSTRAINTS,
                                       FACILITY_FEED, PATIENT_CONSTRAINTS, PATIENT_FEED, PATIENTS,
                                       PATIENTS_SCHEMA, RESOLVED_VISIT_CONSTRAINTS, SCHEMAS,
                                       SRC_FACILITIES, SRC_PATIENTS, SRC_VISITS, STAGING_TABLES,
                                       VISIT_FEED, VISITS, VISITS_SCHEMA)
from wardcheck.sources import ParquetTable, write_csv
from wardcheck.workspace import written

VISIT_KEY = ["facility_id", "patient_id", "visit_timestamp"]


@dataclass(frozen=True)
class NormalisedTables:
    """The three normalised tables and the folder for quarantined rows."""

    facilities: ParquetTable
    patients: ParquetTable
    visits: ParquetTable
    quarantine: str

    @staticmethod
    def at(root: str, base_files: dict[str, str] | None = None) -> "NormalisedTables":
        """Tables under ``root``; ``base_files`` maps a table name to read-only Parquet
        holding its rows from earlier loads."""
        base = base_files or {}
        root = root.rstrip("/")

        def table(name, schema):
            return ParquetTable(f"{root}/{name}", schema,
                                (base[name],) if name in base else ())

        return NormalisedTables(table(FACILITIES, FACILITIES_SCHEMA),
                                table(PATIENTS, PATIENTS_SCHEMA),
                                table(VISITS, VISITS_SCHEMA), f"{root}/_quarantine")

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame, DataFrame]:
        return (self.facilities.read(spark), self.patients.read(spark), self.visits.read(spark))


def _staging_log(spark: SparkSession, root: str) -> ParquetTable:
    return ParquetTable(f"{root.rstrip('/')}/_finished_runs", spark.createDataFrame([], "run string").schema)


def staging_tables(spark: SparkSession, root: str) -> dict[str, ParquetTable]:
    """The staging tables with the rows of all finished staging runs.

    Each run writes to folders of its own, which belong to the tables once the run is in the log."""
    root = root.rstrip("/")
    runs = sorted(r["run"] for r in _staging_log(spark, root).read(spark).collect())
    return {name: ParquetTable(f"{root}/{name}", SCHEMAS[name], tuple(f"{root}/_runs/{run}/{name}" for run in runs))
            for name in STAGING_TABLES}


def stage_source_tables(spark: SparkSession, feeds: dict[str, DataFrame], root: str) -> DataFrame:
    """Create the three staging tables if absent and append every feed row unchanged,
    but only while the staging visits table is empty.

    Rows staged earlier stay.  All three feeds become visible at once, at the end of the run, so
    a run that stopped leaves nothing behind for readers and is simply repeated.
    Returns ``table_name, rows_loaded, rows_total`` per staging table.
    """
    for table in staging_tables(spark, root).values():
        table.create_if_absent(spark)
    load = staging_tables(spark, root)[SRC_VISITS].is_empty(spark)
    run = uuid.uuid4().hex
    added = {name: ParquetTable(f"{root.rstrip('/')}/_runs/{run}/{name}", SCHEMAS[name]) for name in STAGING_TABLES}
    if load:
        for name, table in added.items():
            table.append(feeds[name])
        _staging_log(spark, root).append(spark.createDataFrame([(run,)], "run string"))
    tables, out = staging_tables(spark, root), None
    for name in STAGING_TABLES:
        loaded = added[name].read(spark).select(F.count(F.lit(1))).scalar() if load else F.lit(0)
        row = (tables[name].read(spark).agg(F.count(F.lit(1)).cast("bigint").alias("rows_total"))
               .select(F.lit(name).alias("table_name"), loaded.cast("bigint").alias("rows_loaded"),
                       "rows_total"))
        out = row if out is None else out.unionByName(row)
    return out


def _quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def merge_facilities(spark: SparkSession, staged: DataFrame, tables: NormalisedTables) -> DataFrame:
    """Insert-only merge of staged facilities on ``facility_id = external_id``.

    Returns the inserted rows (``facilities`` schema).
    """
    target = tables.facilities.read(spark)
    inserted, rejected = merge_insert_only(
        staged.select(*FACILITY_FEED.names), target, [("facility_id", "external_id")],
        FACILITY_CONSTRAINTS, FACILITY_FEED.names)
    _quarantine(rejected, f"{tables.quarantine}/{FACILITIES}")
    rows = inserted.withColumnRenamed("facility_id", "external_id").select(*FACILITIES_SCHEMA.names)
    tables.facilities.append(rows)
    return rows


def merge_patients(spark: SparkSession, staged: DataFrame, tables: NormalisedTables) -> DataFrame:
    """Insert-only merge of staged patients on ``patient_id = external_id``."""
    target = tables.patients.read(spark)
    inserted, rejected = merge_insert_only(
        staged.select(*PATIENT_FEED.names), target, [("patient_id", "external_id")],
        PATIENT_CONSTRAINTS, PATIENT_FEED.names)
    _quarantine(rejected, f"{tables.quarantine}/{PATIENTS}")
    rows = inserted.withColumnRenamed("patient_id", "external_id").select(*PATIENTS_SCHEMA.names)
    tables.patients.append(rows)
    return rows


def resolve_visit_keys(staged_visits: DataFrame, facilities: DataFrame, patients: DataFrame,
                       date_scope: str | _dt.date) -> tuple[DataFrame, DataFrame]:
    """Staged visits up to ``date_scope`` with surrogate ids, and the unresolved ones.

    Visits match facilities on ``facility_id = external_id`` and patients on
    ``patient_id = external_id`` like inner joins.  The second frame lists each
    visit that misses a dimension with ``unresolved`` naming the failing side(s).
    """
    scoped = filter_date_scope(staged_visits.select(*VISIT_FEED.names), "visit_timestamp", date_scope)
    resolved, unresolved = resolve_keys(scoped, [
        ("facility_id", facilities, "external_id", "id"),
        ("patient_id", patients, "external_id", "id")])
    return resolved.select("facility_id", "patient_id", "visit_timestamp", "treatment_cost",
                           "duration_minutes"), unresolved


def merge_visits(spark: SparkSession, staged_visits: DataFrame, tables: NormalisedTables,
                 date_scope: str | _dt.date) -> DataFrame:
    """Insert-only merge of resolved staged visits on (facility, patient, timestamp).

    Candidates with a null measure are quarantined, as are unresolved visits.  Returns
    the inserted rows (``visits`` schema).
    """
    facilities, patients, target = tables.read(spark)
    # Known visits can only have times that the batch has; the bounds reach the scan of the target.
    first, last = filter_date_scope(staged_visits, "visit_timestamp", date_scope).agg(
        F.min("visit_timestamp"), F.max("visit_timestamp")).first()
    known = target.select(*VISIT_KEY).where(F.col("visit_timestamp").between(F.lit(first), F.lit(last)))
    candidates, unresolved = resolve_visit_keys(staged_visits, facilities, patients, date_scope)
    valid, rejected = split_valid(candidates, RESOLVED_VISIT_CONSTRAINTS)
    inserted = number_new_rows(valid, known, ["visit_timestamp", "facility_id", "patient_id"],
                               ["treatment_cost", "duration_minutes"], max_id(target))
    _quarantine(rejected, f"{tables.quarantine}/{VISITS}")
    _quarantine(unresolved, f"{tables.quarantine}/unresolved_{VISITS}")
    rows = inserted.select(*VISITS_SCHEMA.names)
    tables.visits.append(rows)
    return rows


def load_normalized(spark: SparkSession, staging: dict[str, DataFrame], tables: NormalisedTables,
                    date_scope: str | _dt.date) -> None:
    """Merge facilities, then patients, then visits up to ``date_scope``.

    Each step reads the tables as the previous step left them; the run is safe to
    repeat and finishes an interrupted run without inserting anything twice.
    """
    merge_facilities(spark, staging[SRC_FACILITIES], tables)
    merge_patients(spark, staging[SRC_PATIENTS], tables)
    merge_visits(spark, staging[SRC_VISITS], tables, date_scope)


def visits_in_natural_keys(visits: DataFrame, facilities: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per visit with the natural ids of its facility and patient.

    Surrogate ids are unique in each dimension, so left joins keep exactly one row per
    visit (with null natural ids for dangling references).
    """
    f = facilities.select(F.col("id").alias("_fid"), F.col("external_id").alias("facility_external_id"))
    p = patients.select(F.col("id").alias("_pid"), F.col("external_id").alias("patient_external_id"))
    joined = (visits.join(f, visits["facility_id"] == F.col("_fid"), "left")
              .join(p, visits["patient_id"] == F.col("_pid"), "left"))
    return joined.select("facility_external_id", "patient_external_id", "visit_timestamp",
                         "treatment_cost", "duration_minutes")


def assign_patient_keys(staged_patients: DataFrame, patients: DataFrame) -> DataFrame:
    """``external_id, id`` for every staged patient row whose natural key is new.

    Ids run densely from the table's maximum plus one; the assignment depends only on
    the rows, not on partitioning.  The patients table is not changed.
    """
    fresh = new_key_rows(staged_patients.select(*PATIENT_FEED.names), patients,
                         [("patient_id", "external_id")])
    ids = assign_dense_ids(fresh, PATIENT_FEED.names, max_id(patients))
    return ids.select(F.col("patient_id").alias("external_id"), "id")


def delete_patients(spark: SparkSession, patients: DataFrame, visits: DataFrame,
                    deleted_ids: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Delete patients and, in cascade, all their visits; write both new tables.

    Returns ``(patients, visits)`` read back from ``root``.
    """
    kept_patients, (kept_visits,) = cascade_delete(patients, [(visits, "patient_id")], deleted_ids)
    kept_patients.write.parquet(f"{root}/{PATIENTS}")
    kept_visits.write.parquet(f"{root}/{VISITS}")
    return spark.read.parquet(f"{root}/{PATIENTS}"), spark.read.parquet(f"{root}/{VISITS}")


def repair_repeated_keys(spark: SparkSession, tables: NormalisedTables, root: str) -> NormalisedTables:
    """Write the tables to ``root`` with one row for each natural key and return them.

    Of facilities with the same ``external_id`` the one with the smallest id stays, likewise of patients.
    Visits of removed rows move to the row that stays.  Of visits then equal in facility, patient and time
    the one with the smallest id stays; the files of the visits also hold ``merged_rows``, how many became
    one.  Visits of an unknown facility or patient stay as they are.
    """
    facilities, patients, visits = tables.read(spark)
    moved = []
    for name, table in ((FACILITIES, facilities), (PATIENTS, patients)):
        gone = written(survivors(table, "external_id"), f"removed-{name}")
        table.join(gone, table["id"] == gone["removed"], "left_anti").write.parquet(f"{root}/{name}")
        moved.append(gone)
    repaired = NormalisedTables.at(root)
    known_facilities, known_patients, _ = repaired.read(spark)
    current = redirect(redirect(visits, "facility_id", moved[0]), "patient_id", moved[1])
    known = current.join(known_facilities.select(F.col("id").alias("facility_id"), F.lit(True).alias("_f")), "facility_id", "left") \
        .join(known_patients.select(F.col("id").alias("patient_id"), F.lit(True).alias("_p")), "patient_id", "left")
    # A visit of an unknown facility or patient forms a group of its own.
    alone = F.when(F.col("_f").isNull() | F.col("_p").isNull(), F.col("id"))
    row = F.struct("id", "treatment_cost", "duration_minutes")
    merged = known.groupBy(*VISIT_KEY, alone.alias("_alone")).agg(F.min(row).alias("v"), F.count(F.lit(1)).alias("merged_rows"))
    merged.select("v.id", *VISIT_KEY, "v.treatment_cost", "v.duration_minutes", "merged_rows").write.parquet(f"{root}/{VISITS}")
    return repaired


def run_daily_load(spark: SparkSession, feeds: dict[str, DataFrame], root: str,
                   tables: NormalisedTables, date_scope: str | _dt.date) -> DataFrame:
    """The whole batch run: stage if empty, load, publish the marts, write the report.

    A failing stage raises, so no later stage publishes stale data.  Returns the
    published average-time mart read back.
    """
    staging_root = f"{root}/staging"
    stage_source_tables(spark, feeds, staging_root).collect()
    staged = {name: t.read(spark) for name, t in staging_tables(spark, staging_root).items()}
    load_normalized(spark, staged, tables, date_scope)
    facilities, patients, visits = tables.read(spark)
    marts_root = f"{root}/marts"
    M.publish(M.correct_marts(visits, facilities, patients), marts_root).collect()
    avg = M.read_published(spark, marts_root, M.AVG_MART)
    report = M.last_week_report(avg.drop("partition_date"))
    write_csv(M.with_display_headers(report.orderBy("report_rank")).coalesce(1), f"{root}/report")
    return avg

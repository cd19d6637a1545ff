"""Runnable jobs over a warehouse folder.

Every job takes a ``SparkSession`` and the folder holding the warehouse tables (one
``<table>.parquet`` per table) and returns a DataFrame.  Jobs that write (staging,
merges, published marts, reports, quarantines) write into a fresh folder of the
session's workspace (see ``wardcheck.workspace``), never into the input folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.functions import count_where, month_key, status, strip_ws
from wardcheck.operators import checks as C
from wardcheck.operators import diff as D
from wardcheck.operators import markup as X
from wardcheck.operators.components import connected_components, star_edges
from wardcheck.operators.contract import RESULT_SCHEMA, evaluate_rules, load_rules
from wardcheck.operators.merge import constraint_rejects, constraint_summary
from wardcheck.operators.sketches import approx_distinct, approx_quantiles
from wardcheck.operators.transforms import (filter_by_date_column, filter_date_scope, filter_in_list,
                                            first_k)
from wardcheck.plans import audit as A
from wardcheck.plans import loading as L
from wardcheck.plans import marts as M
from wardcheck.plans import reports as R
from wardcheck.plans import warehouse as W
from wardcheck.sources import Releases, read_csv, read_table, write_csv
from wardcheck.streaming import quality as Q
from wardcheck.streaming import visits as S
from wardcheck.workspace import lasting_folder, new_workspace, written

# Cutoff day of the normalised loads and of the layer checks that compare with them.
LOAD_DATE_SCOPE = "2026-12-31"
# Cutoff day of the standalone date-scope slice and day of the mart day slice.
SLICE_DATE_SCOPE = "2009-12-31"
SLICE_DAY = "2009-12-31"
# Bounds of plausible staged visit measures (inclusive).
VISIT_BOUNDS = {"treatment_cost": (Decimal("50.00"), Decimal("5000.00")),
                "duration_minutes": (15, 60)}
# The contract tags a mart run selects.
CONTRACT_TAGS = ["smoke", "data_quality", "data_completeness"]
# Address pattern an e-mail must match as a whole (letters and digits in any script).
EMAIL_PATTERN = r"^[\w\.-]+@[\w\.-]+\.\w+$"
ROSTER = "roster"


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return W.load(spark, folder, name)


def _layers(spark: SparkSession, folder: str):
    return (_t(spark, folder, W.FACILITIES), _t(spark, folder, W.PATIENTS), _t(spark, folder, W.VISITS))


def _feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: _t(spark, folder, name) for name in W.STAGING_TABLES}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _base_files(folder: str) -> dict[str, str]:
    return {name: W.table_file(folder, name) for name in W.NORMALISED_TABLES}


# --- layer checks -----------------------------------------------------------------

def layer_row_counts(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Row counts of each staging table (visits cut to the date scope) against its
    normalised table."""
    f, p, v = _layers(spark, folder)
    src = _feeds(spark, folder)
    scoped = filter_date_scope(src[W.SRC_VISITS], "visit_timestamp", date_scope)
    return _union([C.count_comparison(W.FACILITIES, src[W.SRC_FACILITIES], f),
                   C.count_comparison(W.PATIENTS, src[W.SRC_PATIENTS], p),
                   C.count_comparison(W.VISITS, scoped, v)])


def _missing_layer_keys(spark: SparkSession, folder: str, date_scope: str) -> dict[str, DataFrame]:
    f, p, v = _layers(spark, folder)
    src = _feeds(spark, folder)
    natural = L.visits_in_natural_keys(v, f, p).select(
        F.col("patient_external_id").alias("patient_id"),
        F.col("facility_external_id").alias("facility_id"), "visit_timestamp")
    scoped = filter_date_scope(src[W.SRC_VISITS], "visit_timestamp", date_scope)
    return {
        W.FACILITIES: C.missing_keys(src[W.SRC_FACILITIES], f, [("facility_id", "external_id")]),
        W.PATIENTS: C.missing_keys(src[W.SRC_PATIENTS], p, [("patient_id", "external_id")]),
        W.VISITS: C.missing_keys(scoped, natural, [("patient_id", "patient_id"),
                                                   ("facility_id", "facility_id"),
                                                   ("visit_timestamp", "visit_timestamp")]),
    }


def layer_key_alignment(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Staged natural keys (facilities, patients, visits in scope) that did not reach
    the normalised layer; visits are mapped back to natural ids first."""
    missing = _missing_layer_keys(spark, folder, date_scope)
    null_l, null_ts = F.lit(None).cast("bigint"), F.lit(None).cast("timestamp_ntz")
    return _union([
        missing[W.FACILITIES].select(F.lit(W.FACILITIES).alias("table_name"), null_l.alias("patient_id"),
                                     "facility_id", null_ts.alias("visit_timestamp")),
        missing[W.PATIENTS].select(F.lit(W.PATIENTS).alias("table_name"), "patient_id",
                                   null_l.alias("facility_id"), null_ts.alias("visit_timestamp")),
        missing[W.VISITS].select(F.lit(W.VISITS).alias("table_name"), "patient_id", "facility_id",
                                 "visit_timestamp"),
    ])


def missing_visit_keys_sample(spark: SparkSession, folder: str,
                              date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """The five smallest staged visit keys in scope missing from the normalised layer."""
    missing = _missing_layer_keys(spark, folder, date_scope)[W.VISITS]
    return first_k(missing, ["patient_id", "facility_id", "visit_timestamp"], 5).select(
        "rank", "patient_id", "facility_id", "visit_timestamp")


def visit_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised visits sharing the merge key (patient, facility, timestamp)."""
    return C.duplicate_rows(_t(spark, folder, W.VISITS),
                            ["patient_id", "facility_id", "visit_timestamp"])


def source_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated rows and repeated natural keys in each staging feed."""
    out = []
    for name, df in _feeds(spark, folder).items():
        keyed = C.surplus_copies(df, W.NATURAL_KEYS[name]).select("violations").scalar()
        out.append(C.surplus_copies(df).select(
            F.lit(name).alias("table_name"), F.col("violations").alias("duplicate_rows"),
            keyed.alias("duplicate_keys")))
    return _union(out)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values (null, or NaN in floating columns) of every column of the six
    staging and normalised tables."""
    names = list(W.STAGING_TABLES) + list(W.NORMALISED_TABLES)
    return _union([C.null_profile(_t(spark, folder, n), n) for n in names])


def visit_value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Staged visit measures below or above their plausible ranges; nulls pass."""
    return C.value_ranges(_t(spark, folder, W.SRC_VISITS), VISIT_BOUNDS)


def facility_type_allowed(spark: SparkSession, folder: str) -> DataFrame:
    """Staged facility types outside the four allowed values (exact; null fails)."""
    return C.allowed_value_offenders(_t(spark, folder, W.SRC_FACILITIES), "facility_type",
                                     W.FACILITY_TYPES)


def visit_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Visits pointing at a missing patient or facility, in staging and normalised
    layers.  The orphan rows are written; the summary counts them per reference."""
    f, p, v = _layers(spark, folder)
    src = _feeds(spark, folder)
    checks = [
        ("src", "facility_id", src[W.SRC_VISITS], src[W.SRC_FACILITIES], "facility_id"),
        ("src", "patient_id", src[W.SRC_VISITS], src[W.SRC_PATIENTS], "patient_id"),
        ("nf3", "facility_id", v.drop("id"), f, "id"),
        ("nf3", "patient_id", v.drop("id"), p, "id"),
    ]
    orphans = _union([C.foreign_key_orphans(child, fk, parent, pk)
                      .select(F.lit(layer).alias("layer"), F.lit(fk).alias("column_name"),
                              *W.VISIT_FEED.names)
                      for layer, fk, child, parent, pk in checks])
    path = f"{new_workspace(spark, 'orphans')}/visit_orphans"
    orphans.write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path).groupBy("layer", "column_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("orphans"))
    pairs = spark.createDataFrame([(c[0], c[1]) for c in checks], "layer string, column_name string")
    joined = pairs.join(counts, ["layer", "column_name"], "left")
    n = F.coalesce(F.col("orphans"), F.lit(0)).cast("bigint")
    return joined.select("layer", "column_name", n.alias("orphans"), status(n).alias("status"))


def visit_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, time span and missing measures of the staged visits feed, in one pass."""
    v = _t(spark, folder, W.SRC_VISITS)
    return v.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 F.min("visit_timestamp").alias("first_visit"),
                 F.max("visit_timestamp").alias("last_visit"),
                 count_where(F.col("facility_id").isNull()).alias("null_facility_id"),
                 count_where(F.col("treatment_cost").isNull()).alias("null_treatment_cost"),
                 count_where(F.col("duration_minutes").isNull()).alias("null_duration_minutes"))


def source_constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows breaking the normalised tables' constraints, per table, rule and
    column; the breaking rows are written to a quarantine table."""
    feeds = _feeds(spark, folder)
    rejects = _union([constraint_rejects(feeds[n], n, W.STAGED_CONSTRAINTS[n])
                      for n in W.STAGING_TABLES])
    rejects.write.mode("overwrite").parquet(f"{new_workspace(spark, 'constraints')}/quarantine")
    out = _union([constraint_summary(feeds[n], n, W.STAGED_CONSTRAINTS[n]) for n in W.STAGING_TABLES])
    return out.withColumn("status", status(F.col("violations")))


def layer_check_suite(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Relational-layer suite: non-empty tables, row counts, key alignment and unique
    visit keys, one row per check and table."""
    rows = []
    for name in list(W.STAGING_TABLES) + list(W.NORMALISED_TABLES):
        rows.append(C.not_empty(_t(spark, folder, name)).select(
            F.lit("not_empty").alias("check_name"), F.lit(name).alias("table_name"), "violations"))
    counts = layer_row_counts(spark, folder, date_scope).select(
        F.lit("row_count").alias("check_name"), "table_name",
        F.abs(F.col("source_rows") - F.col("target_rows")).cast("bigint").alias("violations"))
    rows.append(counts)
    for name, missing in _missing_layer_keys(spark, folder, date_scope).items():
        rows.append(missing.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit("key_alignment").alias("check_name"), F.lit(name).alias("table_name"), "violations"))
    rows.append(C.surplus_copies(_t(spark, folder, W.VISITS),
                                 ["patient_id", "facility_id", "visit_timestamp"]).select(
        F.lit("unique_key").alias("check_name"), F.lit(W.VISITS).alias("table_name"), "violations"))
    return _union(rows).withColumn("status", status(F.col("violations")))


def visits_in_date_scope(spark: SparkSession, folder: str, date_scope: str = SLICE_DATE_SCOPE) -> DataFrame:
    """Staged visits up to and including the cutoff day (the slice every load takes)."""
    return filter_date_scope(_t(spark, folder, W.SRC_VISITS), "visit_timestamp", date_scope)


def enrich_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised visits with facility and patient attributes; visits whose facility or
    patient is missing are kept with null attributes."""
    f, p, v = _layers(spark, folder)
    fd = f.select(F.col("id").alias("_fid"), "facility_name", "facility_type")
    pd_ = p.select(F.col("id").alias("_pid"), "first_name", "last_name")
    joined = (v.join(fd, v["facility_id"] == fd["_fid"], "left")
              .join(pd_, v["patient_id"] == pd_["_pid"], "left"))
    return joined.select("id", "visit_timestamp", "treatment_cost", "duration_minutes",
                         "facility_name", "facility_type", "first_name", "last_name")


def monthly_visit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Visits, total cost and distinct patients per facility and month, for an operations
    review; visits of an unknown facility count, without a name."""
    f, _, v = _layers(spark, folder)
    months = v.groupBy("facility_id", F.date_format("visit_timestamp", "yyyy-MM").alias("visit_month")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("treatment_cost").cast("decimal(20,2)").alias("total_cost"),
        F.countDistinct("patient_id").alias("distinct_patients"))
    names = f.select(F.col("id").alias("facility_id"), "facility_name")
    return months.join(names, "facility_id", "left").select(
        "facility_id", "facility_name", "visit_month", "visits", "total_cost", "distinct_patients")


def patient_returns(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Per facility and month: visits, and how many of them the same patient followed with a
    later visit to any facility within ``days``."""
    _, _, v = _layers(spark, folder)
    # One row per patient and instant, so the next row is the next later visit.
    order = Window.partitionBy("patient_id").orderBy("visit_timestamp")
    instants = v.select("patient_id", "visit_timestamp").distinct() \
        .withColumn("next", F.lead("visit_timestamp").over(order))
    soon = F.col("next") <= F.col("visit_timestamp") + F.expr(f"INTERVAL '{days}' DAY")
    return (v.join(instants, ["patient_id", "visit_timestamp"])
            .groupBy("facility_id", F.date_format("visit_timestamp", "yyyy-MM").alias("visit_month"))
            .agg(F.count(F.lit(1)).alias("visits"), F.count_if(soon).alias("returned_visits")))


# --- loading ----------------------------------------------------------------------

def stage_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create the staging tables in a fresh location and load the raw feeds into them
    (only while staging visits is empty)."""
    root = new_workspace(spark, "staging")
    return L.stage_source_tables(spark, _feeds(spark, folder), root)


def merge_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """The facilities table after an insert-only merge of the staged facilities."""
    tables = L.NormalisedTables.at(new_workspace(spark, "merge-facilities"), _base_files(folder))
    L.merge_facilities(spark, _t(spark, folder, W.SRC_FACILITIES), tables)
    return tables.facilities.read(spark)


def merge_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The patients table after an insert-only merge of the staged patients."""
    tables = L.NormalisedTables.at(new_workspace(spark, "merge-patients"), _base_files(folder))
    L.merge_patients(spark, _t(spark, folder, W.SRC_PATIENTS), tables)
    return tables.patients.read(spark)


def resolve_visit_keys(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Staged visits in scope with surrogate ids; unresolved visits are written with
    the side that failed."""
    f, p, _ = _layers(spark, folder)
    resolved, unresolved = L.resolve_visit_keys(_t(spark, folder, W.SRC_VISITS), f, p, date_scope)
    unresolved.write.mode("overwrite").parquet(f"{new_workspace(spark, 'resolve')}/unresolved_visits")
    return resolved


def merge_visits(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Visits inserted by an insert-only merge of the resolved staged visits."""
    tables = L.NormalisedTables.at(new_workspace(spark, "merge-visits"), _base_files(folder))
    return L.merge_visits(spark, _t(spark, folder, W.SRC_VISITS), tables, date_scope)


def load_normalized(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """The visits table after a full normalised load, in natural keys."""
    tables = L.NormalisedTables.at(new_workspace(spark, "load"), _base_files(folder))
    L.load_normalized(spark, _feeds(spark, folder), tables, date_scope)
    f, p, v = tables.read(spark)
    return L.visits_in_natural_keys(v, f, p)


def deduplicate_warehouse(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """The visits after a load and a repair of facilities, patients and visits that it holds more than once."""
    tables = L.NormalisedTables.at(new_workspace(spark, "load"), _base_files(folder))
    L.load_normalized(spark, _feeds(spark, folder), tables, date_scope)
    root = new_workspace(spark, "repaired")
    f, p, _ = L.repair_repeated_keys(spark, tables, root).read(spark)
    visits = spark.read.parquet(f"{root}/{W.VISITS}")
    return visits.join(f.select(F.col("id").alias("facility_id"), F.col("external_id").alias("facility_external_id")), "facility_id") \
        .join(p.select(F.col("id").alias("patient_id"), F.col("external_id").alias("patient_external_id")), "patient_id") \
        .select("facility_external_id", "patient_external_id", "visit_timestamp", "treatment_cost", "duration_minutes", "merged_rows")


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense new surrogate ids for staged patient rows with unseen natural keys."""
    return L.assign_patient_keys(_t(spark, folder, W.SRC_PATIENTS), _t(spark, folder, W.PATIENTS))


def run_daily_load(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """The whole batch run; returns the published average-time mart."""
    root = new_workspace(spark, "daily")
    tables = L.NormalisedTables.at(f"{root}/normalised", _base_files(folder))
    return L.run_daily_load(spark, _feeds(spark, folder), root, tables, date_scope)


def load_run_log(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE,
                 log: str | None = None) -> DataFrame:
    """What each stage of a normalised load did, also added to the lasting log."""
    tables = L.NormalisedTables.at(new_workspace(spark, "logged-load"), _base_files(folder))
    return A.load_with_log(spark, _feeds(spark, folder), tables, date_scope, log or lasting_folder(spark, "load-log"))


def _judged_load(spark: SparkSession, folder: str, date_scope: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The staged rows with the rules they break, and the visits table, after a normalised load."""
    tables = L.NormalisedTables.at(new_workspace(spark, "judged-load"), _base_files(folder))
    L.load_normalized(spark, _feeds(spark, folder), tables, date_scope)
    f, p, v = tables.read(spark)
    return A.judge_staging(_feeds(spark, folder), f, p, date_scope), v


def quarantine_report(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE,
                      log: str | None = None) -> DataFrame:
    """Every staged row that a normalised load turned away, with the rules it breaks; the rows are
    also added to a lasting log."""
    judged, _ = _judged_load(spark, folder, date_scope)
    return A.keep_in_log(A.rejected_rows(judged), log or lasting_folder(spark, "quarantine-log"), A.new_load_run())


def reconcile_monthly_costs(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Treatment cost per month as staged, rejected and loaded, to find lost or doubled money."""
    judged, visits = _judged_load(spark, folder, date_scope)
    return A.monthly_costs(judged[W.SRC_VISITS], visits)


# --- marts ------------------------------------------------------------------------

def avg_time_by_type_date(spark: SparkSession, folder: str) -> DataFrame:
    """Mean visit duration (2 decimals, half away from zero) per facility type and day."""
    f, _, v = _layers(spark, folder)
    return M.avg_time_by_type_date(v, f)


def sum_cost_by_type_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Total treatment cost per facility type and patient full name."""
    f, p, v = _layers(spark, folder)
    return M.sum_cost_by_type_patient(v, f, p)


def min_time_by_name_date(spark: SparkSession, folder: str) -> DataFrame:
    """Shortest visit per facility name and day."""
    f, _, v = _layers(spark, folder)
    return M.min_time_by_name_date(v, f)


def avg_time_as_shipped(spark: SparkSession, folder: str) -> DataFrame:
    f, _, v = _layers(spark, folder)
    return M.avg_time_as_shipped(v, f)


def sum_cost_as_shipped(spark: SparkSession, folder: str) -> DataFrame:
    f, p, v = _layers(spark, folder)
    return M.sum_cost_as_shipped(v, f, p)


def min_time_as_shipped(spark: SparkSession, folder: str) -> DataFrame:
    f, _, v = _layers(spark, folder)
    return M.min_time_as_shipped(v, f)


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three correct marts as partitioned datasets; rows per partition."""
    f, p, v = _layers(spark, folder)
    return M.publish(M.correct_marts(v, f, p, written(M.facility_days(v))), new_workspace(spark, "marts"))


def load_and_publish_checked(spark: SparkSession, folder: str, releases: Releases, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Load the feeds, rebuild the three marts and publish those that pass their stored rules;
    readers keep the earlier version of the others."""
    tables = L.NormalisedTables.at(new_workspace(spark, "checked-load"), _base_files(folder))
    L.load_normalized(spark, _feeds(spark, folder), tables, date_scope)
    f, p, v = tables.read(spark)
    rules = load_rules(_t_rules(spark, folder), list(W.MARTS), CONTRACT_TAGS)
    return M.publish_checked(M.correct_marts(v, f, p, written(M.facility_days(v))), rules, releases)


def load_and_restate(spark: SparkSession, folder: str, marts_root: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Load the feeds, bring the marts published under ``marts_root`` up to date and list every figure that
    readers have seen and that is different now."""
    tables = L.NormalisedTables.at(new_workspace(spark, "restating-load"), _base_files(folder))
    L.load_normalized(spark, _feeds(spark, folder), tables, date_scope)
    f, p, v = tables.read(spark)
    changes = M.update_published(M.correct_marts(v, f, p, written(M.facility_days(v))), marts_root)
    return changes.where("was_published and is_published").drop("was_published", "is_published")


def publish_marts_as_shipped(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three as-shipped marts as partitioned datasets; rows per partition."""
    f, p, v = _layers(spark, folder)
    return M.publish(M.shipped_marts(v, f, p), new_workspace(spark, "marts-shipped"))


def _published(spark: SparkSession, folder: str, shipped: bool) -> tuple[dict, dict]:
    """(published marts read back, correct marts recomputed in memory)."""
    f, p, v = _layers(spark, folder)
    root = new_workspace(spark, "marts-shipped" if shipped else "marts")
    correct = M.correct_marts(v, f, p)
    M.publish(M.shipped_marts(v, f, p) if shipped else correct, root).collect()
    return {n: M.read_published(spark, root, n) for n in W.MARTS}, correct


def _contract_results(spark: SparkSession, folder: str, shipped: bool, label: str) -> DataFrame:
    """Evaluate the stored mart rules on the published marts; the results are written
    and read back.  Each published mart is read from storage once and kept while all of
    its rules run."""
    published, correct = _published(spark, folder, shipped)
    published = {n: df.persist(StorageLevel.MEMORY_AND_DISK) for n, df in published.items()}
    rules = load_rules(_t_rules(spark, folder), list(W.MARTS), CONTRACT_TAGS)
    frames = [evaluate_rules(published[n], [r for r in rules if r.dataset == n], correct[n])
              for n in W.MARTS if any(r.dataset == n for r in rules)]
    out = _union(frames) if frames else spark.createDataFrame([], RESULT_SCHEMA)
    if shipped:
        for n in W.MARTS:
            cols = list(correct[n].columns)
            diff = D.missing_unexpected(correct[n], published[n].select(*cols), cols)
            out = out.unionByName(diff.select(
                F.lit(None).cast("bigint").alias("rule_id"), F.lit(n).alias("dataset"),
                F.lit("recomputation").alias("check_name"), F.lit(None).cast("string").alias("column_name"),
                (F.col("missing_rows") + F.col("unexpected_rows")).alias("violations"),
                status(F.col("missing_rows") + F.col("unexpected_rows")).alias("status")))
    path = f"{new_workspace(spark, label)}/results"
    out.write.mode("overwrite").parquet(path)
    for df in published.values():
        df.unpersist()
    return spark.read.parquet(path)


def _t_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "quality_rules")


def run_mart_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Stored quality rules of the three published correct marts, one row per rule;
    the result table is written and read back."""
    return _contract_results(spark, folder, shipped=False, label="contract")


def mart_defect_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rules and the recomputation check on the as-shipped marts."""
    return _contract_results(spark, folder, shipped=True, label="defect-matrix")


def mart_recomputation_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows missing from and unexpected in each as-shipped mart against its recomputation."""
    f, p, v = _layers(spark, folder)
    correct, shipped = M.correct_marts(v, f, p), M.shipped_marts(v, f, p)
    return _union([D.recomputation_summary(n, correct[n], shipped[n], list(correct[n].columns))
                   for n in W.MARTS])


def mart_rows_multiset_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose number of copies differs between the correct and as-shipped minimum marts."""
    f, _, v = _layers(spark, folder)
    return D.multiset_differences(M.min_time_by_name_date(v, f), M.min_time_as_shipped(v, f))


def compare_mart_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cell differences between the average mart and a copy rounded half to even."""
    f, _, v = _layers(spark, folder)
    expected = M.avg_time_by_type_date(v, f)
    actual = M.avg_time_by_type_date(v, f, rounding="half_even")
    return D.compare_datasets(expected, actual, ["facility_type", "visit_date"])


def _published_columns(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Column names of each mart as published (partition column last); schema only."""
    f, p, v = _layers(spark, folder)
    marts = M.correct_marts(v, f, p)
    return {n: list(marts[n].columns) + [M.MART_SPECS[n].partition_column] for n in W.MARTS}


def mapping_columns_exist(spark: SparkSession, folder: str) -> DataFrame:
    """Mapping rules whose source column is not in the normalised layer or whose target
    column is not in its published mart; one row per rule and failing side."""
    rules = read_table(spark, folder, "mapping_rules")
    f, p, v = _layers(spark, folder)
    sources = sorted(set(f.columns) | set(p.columns) | set(v.columns))
    src = spark.createDataFrame([(c,) for c in sources], "source_column string")
    tgt = spark.createDataFrame([(d, c) for d, cols in _published_columns(spark, folder).items()
                                 for c in cols], "dataset string, target_column string")
    bad_src = rules.join(src, "source_column", "left_anti").select("rule_id", F.lit("source").alias("side"))
    bad_tgt = rules.join(tgt, ["dataset", "target_column"], "left_anti").select(
        "rule_id", F.lit("target").alias("side"))
    return bad_src.unionByName(bad_tgt)


def mart_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per mart named by the mapping rules, the target columns it lacks."""
    rules = read_table(spark, folder, "mapping_rules")
    tgt = spark.createDataFrame([(d, c) for d, cols in _published_columns(spark, folder).items()
                                 for c in cols], "dataset string, target_column string")
    return (rules.select("dataset", "target_column").distinct()
            .join(tgt, ["dataset", "target_column"], "left_anti")
            .select("dataset", F.col("target_column").alias("column_name")))


def passthrough_values_match(spark: SparkSession, folder: str) -> DataFrame:
    """For mapping rules without transformation, compare the distinct values of the
    source column (over the rows the mart aggregates, cast to the target's type) with
    the distinct values of the mart column.

    One row per rule: ``rule_id, dataset, source_column, target_column,
    missing_in_target, unexpected_in_target, status`` (``skipped`` when a column is
    absent).
    """
    f, p, v = _layers(spark, folder)
    inputs = {W.AVG_MART: M.avg_time_input(v, f), W.COST_MART: M.sum_cost_input(v, f, p),
              W.MIN_MART: M.min_time_input(v, f)}
    root = new_workspace(spark, "passthrough")
    M.publish(M.correct_marts(v, f, p), root).collect()
    marts = {n: M.read_published(spark, root, n) for n in inputs}
    return compare_passthrough(spark, folder, inputs, marts)


def compare_passthrough(spark: SparkSession, folder: str, inputs: dict[str, DataFrame],
                        marts: dict[str, DataFrame]) -> DataFrame:
    """``passthrough_values_match`` for given source rows and published marts."""
    rules = (read_table(spark, folder, "mapping_rules").where(F.col("transformation") == "none")
             .orderBy("rule_id").collect())
    out = []
    for r in rules:
        head = [F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.lit(r["dataset"]).alias("dataset"),
                F.lit(r["source_column"]).alias("source_column"),
                F.lit(r["target_column"]).alias("target_column")]
        src, mart = inputs.get(r["dataset"]), marts.get(r["dataset"])
        if src is None or r["source_column"] not in src.columns or r["target_column"] not in mart.columns:
            out.append(spark.range(1).select(*head, F.lit(None).cast("bigint").alias("missing_in_target"),
                                             F.lit(None).cast("bigint").alias("unexpected_in_target"),
                                             F.lit("skipped").alias("status")))
            continue
        target_type = mart.schema[r["target_column"]].dataType
        s = src.select(F.col(r["source_column"]).try_cast(target_type).alias("value"))
        t = mart.select(F.col(r["target_column"]).alias("value"))
        counts = D.copy_counts(s.distinct(), t.distinct(), ["value"])
        missing = count_where((F.col("expected_copies") > 0) & (F.col("actual_copies") == 0))
        extra = count_where((F.col("actual_copies") > 0) & (F.col("expected_copies") == 0))
        out.append(counts.agg(missing.alias("m"), extra.alias("x")).select(
            *head, F.col("m").alias("missing_in_target"), F.col("x").alias("unexpected_in_target"),
            status(F.col("m") + F.col("x")).alias("status")))
    if not out:
        return spark.createDataFrame([], "rule_id bigint, dataset string, source_column string, target_column string, "
                                         "missing_in_target bigint, unexpected_in_target bigint, status string")
    return _union(out)


def mart_partition_check(spark: SparkSession, folder: str) -> DataFrame:
    """Published (as-shipped) mart rows whose partition value differs from its derivation."""
    published, _ = _published(spark, folder, shipped=True)
    out = []
    for n in W.MARTS:
        spec, df = M.MART_SPECS[n], published[n]
        if spec.partition_column in df.columns:
            bad = ~spec.derive(F.col(spec.source_column)).eqNullSafe(F.col(spec.partition_column).cast("string"))
            agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), count_where(bad).alias("mismatches"))
        else:
            agg = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).withColumn("mismatches", F.col("rows"))
        out.append(agg.select(F.lit(n).alias("mart"), "rows", "mismatches",
                              status(F.col("mismatches")).alias("status")))
    return _union(out)


def mart_day_slice(spark: SparkSession, folder: str, day: str = SLICE_DAY,
                   date_column: str | None = None) -> DataFrame:
    """One day of the minimum-time mart with its partition column; the date column is
    the named one or the first whose name contains 'date'."""
    f, _, v = _layers(spark, folder)
    mart = M.with_partition(M.min_time_by_name_date(v, f), W.MIN_MART)
    return filter_by_date_column(mart, day, date_column)


# --- reports ----------------------------------------------------------------------

def last_week_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report table of the seven days ending at the mart's latest date; it is also
    written as CSV with its display headers."""
    f, _, v = _layers(spark, folder)
    report = M.last_week_report(M.avg_time_by_type_date(M.report_week_visits(v, f), f))
    write_csv(M.with_display_headers(report.orderBy("report_rank")).coalesce(1),
              f"{new_workspace(spark, 'report')}/last_week")
    return report


def compare_exported_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in which the report exported from the as-shipped mart differs from the correct mart."""
    f, _, v = _layers(spark, folder)
    shipped_facilities = filter_in_list(f, "facility_type", M.SHIPPED_TYPES)
    shipped = M.avg_time_as_shipped(M.report_week_visits(v, shipped_facilities), f)
    path = f"{new_workspace(spark, 'exported-report')}/last_week"
    write_csv(M.with_display_headers(M.last_week_report(shipped)).coalesce(1), path)
    correct = M.last_week_report(M.avg_time_by_type_date(M.report_week_visits(v, f), f))
    return R.compare_exported_report(spark, path, correct)


def report_chart_minimums(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest daily average per facility type over the report week, with its share."""
    f, _, v = _layers(spark, folder)
    return M.report_chart_minimums(M.last_week_report(M.avg_time_by_type_date(M.report_week_visits(v, f), f)))


def _snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return X.distinct_documents(read_table(spark, folder, "report_snapshots"))


def extract_report_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Texts of the report table's cell nodes per snapshot, in document order."""
    return X.extract_cells(_snapshots(spark, folder))


def rebuild_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's report table rebuilt from its cells; rejected documents are
    written with their reason."""
    cells, rejected = X.rebuild_tables(_snapshots(spark, folder), 3)
    rejected.write.mode("overwrite").parquet(f"{new_workspace(spark, 'rebuild')}/rejected")
    return cells


def extract_chart_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The doughnut chart's segments per snapshot: path data and fill colour."""
    return X.chart_segments(_snapshots(spark, folder))


def extract_chart_data_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the ``#chart-data-table`` HTML table per snapshot."""
    return X.chart_data_rows(_snapshots(spark, folder))


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Each readable snapshot's table as CSV lines, also written as one file per document."""
    lines = X.csv_lines(_snapshots(spark, folder), 3)
    write_document_csv(lines, f"{new_workspace(spark, 'report-csv')}/tables")
    return lines


def write_document_csv(lines: DataFrame, path: str) -> None:
    """Write ``doc_id, line_no, line`` rows as one CSV file per document under
    ``path/doc_id=<id>/``, lines in order, overwriting."""
    (lines.repartition("doc_id").sortWithinPartitions("doc_id", "line_no")
     .select("doc_id", "line").write.mode("overwrite").partitionBy("doc_id").text(path))


def reconcile_report_with_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between each rendered report's table and the average-time mart."""
    f, _, v = _layers(spark, folder)
    return R.reconcile_reports(read_table(spark, folder, "report_snapshots"),
                               M.avg_time_by_type_date(v, f))


def report_snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot: rendered time, readability, data rows and latest report date."""
    return R.snapshot_history(read_table(spark, folder, "report_snapshots"))


def report_figure_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Figures that a rendered report shows differently from the report before it."""
    return R.figure_changes(read_table(spark, folder, "report_snapshots"))


# --- roster -----------------------------------------------------------------------

ROSTER_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                              T.StructField("age", T.IntegerType()), T.StructField("email", T.StringType()),
                              T.StructField("is_active", T.BooleanType())])


def _roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROSTER)


def roster_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The roster written as headed CSV and read back with inferred types."""
    path = f"{new_workspace(spark, 'roster-csv')}/roster"
    write_csv(_roster(spark, folder), path)
    back = read_csv(spark, path)
    return back.select(*[F.col(fld.name).cast(fld.dataType).alias(fld.name) for fld in ROSTER_SCHEMA])


def roster_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows occurring more than once (all columns, null equals null)."""
    return C.duplicate_rows(_roster(spark, folder))


def roster_age_between(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose age is missing or outside 0 to 100."""
    return C.between_failures(_roster(spark, folder), "age", 0, 100)


def roster_email_format(spark: SparkSession, folder: str) -> DataFrame:
    """Roster rows whose e-mail is missing or not of the form word@word.word."""
    return C.regex_failures(_roster(spark, folder), "email", EMAIL_PATTERN)


def _schema_rule(spark: SparkSession, folder: str) -> DataFrame:
    return _t_rules(spark, folder).where(
        (F.col("dataset") == ROSTER) & (F.col("check_name") == "schema")).select("allowed_values")


def roster_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Positions where the roster's column names differ from the stored schema rule."""
    return C.schema_differences(spark, _roster(spark, folder).columns, _schema_rule(spark, folder),
                                "allowed_values")


def roster_expected_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per listed expectation: roster rows with the expected flag and without it."""
    return C.expected_values(_roster(spark, folder), read_table(spark, folder, "roster_expectations"),
                             "id", "is_active", "expected_is_active")


def roster_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All roster checks from the stored rules and expectations, one row per check."""
    roster = _roster(spark, folder)
    rules = load_rules(_t_rules(spark, folder), [ROSTER])
    stored = evaluate_rules(roster, [r for r in rules if r.check_name in
                                     ("unique", "between", "regex", "schema")])
    not_empty = C.not_empty(roster).select(F.lit("not_empty").alias("check_name"), "violations")
    expected = roster_expected_status(spark, folder).agg(
        count_where(F.col("status") != "passed").alias("violations")).select(
        F.lit("expected_values").alias("check_name"), "violations")
    out = _union([not_empty, stored.select("check_name", "violations"), expected])
    return out.withColumn("status", status(F.col("violations")))


# --- profiles ---------------------------------------------------------------------

def _typed_visits(spark: SparkSession, folder: str) -> DataFrame:
    f, _, v = _layers(spark, folder)
    return (M.visits_with_facility(v, f).where(F.col("facility_type").isNotNull())
            .withColumn("month", month_key("visit_timestamp")))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of visit duration per type and month."""
    rows = _typed_visits(spark, folder).where(F.col("duration_minutes").isNotNull())
    return approx_quantiles(rows, ["facility_type", "month"], "duration_minutes",
                            {"p50": 0.5, "p90": 0.9})


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and approximate distinct patients per facility type and month."""
    return approx_distinct(_typed_visits(spark, folder), ["facility_type", "month"], "patient_id",
                           "visits", "patients")


def _person_keys() -> Column:
    """What two rows of one person share: names and birth date after trimming and ignoring case, or
    the exact address; null where a part is missing."""
    first, last = F.lower(strip_ws("first_name")), F.lower(strip_ws("last_name"))
    name_key = F.when(first.isNotNull() & last.isNotNull() & F.col("date_of_birth").isNotNull(),
                      F.to_json(F.array(F.lit("name"), first, last, F.col("date_of_birth").cast("string"))))
    addr_key = F.when(F.col("address").isNotNull(), F.to_json(F.array(F.lit("address"), F.col("address"))))
    return F.array(name_key, addr_key)


def patient_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Staged patient ids that likely denote one person: connected components of shared
    (name, birth date) after trimming and ignoring case, or shared exact address."""
    src = _t(spark, folder, W.SRC_PATIENTS)
    links = src.select("patient_id", F.explode(_person_keys()).alias("key"))
    comps = connected_components(star_edges(links, "patient_id", "key"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("patient_id"), F.col("component").alias("cluster_id"), "cluster_size")


def match_partner_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Which patients of a partner practice are one person, and which are known already.

    ``patient_id`` is the partner's numbering; ``known_id`` is the smallest ``patients.id`` of the person."""
    def links(table: DataFrame, id_column: str, source: int) -> DataFrame:
        # Partner records come first in the order of nodes.
        node = F.struct(F.lit(source).alias("source"), F.col(id_column).alias("id"))
        return table.select(node.alias("node"), F.explode(_person_keys()).alias("key"))

    partner = _t(spark, folder, W.PARTNER_PATIENTS)
    found = connected_components(star_edges(
        links(partner, "patient_id", 0).unionByName(links(_t(spark, folder, W.PATIENTS), "id", 1)), "node", "key"))
    of, known = F.when(F.col("node.source") == 0, F.col("node.id")), F.when(F.col("node.source") == 1, F.col("node.id"))
    persons = written(found.groupBy("component").agg(F.min(of).alias("person_id"), F.count(of).alias("partner_ids"),
                                                     F.min(known).alias("known_id")))
    members = found.where("node.source = 0").select(F.col("node.id").alias("patient_id"), "component").join(persons, "component")
    return partner.select("patient_id").distinct().join(members, "patient_id", "left").select(
        "patient_id", F.coalesce("person_id", "patient_id").alias("person_id"),
        F.coalesce("partner_ids", F.lit(1)).cast("bigint").alias("partner_ids"), "known_id")


def latest_patient_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged patient id: distinct versions sent, whether the target holds it and
    whether the target row matches none of the versions."""
    src = _t(spark, folder, W.SRC_PATIENTS)
    target = _t(spark, folder, W.PATIENTS)
    attrs = ["first_name", "last_name", "date_of_birth", "address"]
    versions = src.dropDuplicates()
    counts = versions.groupBy("patient_id").agg(F.count(F.lit(1)).cast("bigint").alias("versions"))
    t = target.select(F.col("external_id").alias("_tid"), *[F.col(a).alias(f"_t_{a}") for a in attrs])
    known = t.select(F.col("_tid").alias("patient_id")).distinct().withColumn("in_target", F.lit(True))
    cond = [versions["patient_id"] == t["_tid"]] + [versions[a].eqNullSafe(t[f"_t_{a}"]) for a in attrs]
    matched = (versions.join(t, cond, "left_semi").select("patient_id").distinct()
               .withColumn("_matched", F.lit(True)))
    out = counts.join(known, "patient_id", "left").join(matched, "patient_id", "left")
    in_target = F.coalesce(F.col("in_target"), F.lit(False))
    return out.select("patient_id", "versions", in_target.alias("in_target"),
                      (in_target & F.col("_matched").isNull()).alias("differs_from_target"))


# --- streaming --------------------------------------------------------------------

def stream_visit_merge(spark: SparkSession, folder: str, date_scope: str = LOAD_DATE_SCOPE) -> DataFrame:
    """Stream the staged visits into the visits table, insert-only; the inserted rows."""
    root = new_workspace(spark, "stream-merge")
    f, p, _ = _layers(spark, folder)
    tables = L.NormalisedTables.at(root, _base_files(folder))
    inserted = L.ParquetTable(tables.visits.location, W.VISITS_SCHEMA)
    inserted.create_if_absent(spark)
    query = S.start_visit_merge(spark, W.table_file(folder, W.SRC_VISITS), f, p, tables.visits,
                                f"{root}/_quarantine", f"{root}/_progress", date_scope)
    query.awaitTermination()
    return inserted.read(spark)


def stream_daily_type_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the average-time mart current from the streamed staged visits; the mart."""
    root = new_workspace(spark, "stream-mart")
    mart = f"{root}/{W.AVG_MART}"
    query = S.start_day_averages(spark, W.table_file(folder, W.SRC_VISITS), _t(spark, folder, W.FACILITIES),
                                 mart, f"{root}/_progress")
    query.awaitTermination()
    return spark.read.parquet(mart).select("facility_type", "visit_date", "avg_time_spent")


def monitor_visit_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Violations for each month and check after all staged visits have streamed in."""
    root = new_workspace(spark, "visit-quality")
    Q.start_quality_monitor(spark, W.table_file(folder, W.SRC_VISITS), root, VISIT_BOUNDS).awaitTermination()
    return Q.read_quality(spark, root)

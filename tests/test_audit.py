"""Rejected rows and the log of a load, on the awkward tables and on small hand-made ones."""

from __future__ import annotations

import datetime as dt

from locations import data_dir
from wardcheck.plans import audit, jobs, loading
from wardcheck.plans import warehouse as W
from wardcheck.workspace import new_workspace

NOON = dt.datetime(2020, 1, 1, 12)


def test_rejected_rows_list_all_broken_rules(spark):
    staging = {
        W.SRC_FACILITIES: spark.createDataFrame([(1, "n" * 101, "Clinic", None, "c", "s"), (2, "n", "Clinic", "a", "c", "s")],
                                                W.FACILITY_FEED),
        W.SRC_PATIENTS: spark.createDataFrame([], W.PATIENT_FEED),
        W.SRC_VISITS: spark.createDataFrame([(5, 2, NOON, None, 20), (6, None, NOON, None, 20), (6, None, NOON, None, 20),
                                             (6, 9, dt.datetime(2030, 1, 1), None, 20)], W.VISIT_FEED)}
    facilities = spark.createDataFrame([(1, 2, "n", "Clinic", "a", "c", "s")] * 2, W.FACILITIES_SCHEMA)
    patients = spark.createDataFrame([(1, 5, "f", "l", dt.date(2000, 1, 1), "a")], W.PATIENTS_SCHEMA)
    found = audit.rejected_rows(audit.judge_staging(staging, facilities, patients, "2026-12-31")).collect()
    unknown = (W.SRC_VISITS, None, 6, NOON, ("facility_id:not_null", "patient_id:unknown_id", "treatment_cost:not_null"))
    assert sorted(((*r[:4], tuple(r[4])) for r in found), key=str) == sorted([
        (W.SRC_FACILITIES, 1, None, None, ("address:not_null", "facility_name:max_length")),
        (W.SRC_VISITS, 2, 5, NOON, ("treatment_cost:not_null",)), unknown, unknown], key=str)


def test_a_second_load_inserts_nothing_and_the_log_keeps_both(spark):
    folder, root = data_dir("odd"), new_workspace(spark, "audit")
    staging = {n: W.load(spark, folder, n) for n in W.STAGING_TABLES}
    tables = loading.NormalisedTables.at(f"{root}/tables", {n: W.table_file(folder, n) for n in W.NORMALISED_TABLES})
    runs = [audit.load_with_log(spark, staging, tables, "2026-12-31", f"{root}/log").collect() for _ in range(2)]
    first, second = ({r.stage: r for r in run} for run in runs)
    for stage in (W.FACILITIES, W.PATIENTS, W.VISITS):
        a, b = first[stage], second[stage]
        assert a.staged_rows == a.merged_rows + a.quarantined_rows and a.duration_seconds >= 0
        assert (a.staged_rows, a.quarantined_rows) == (b.staged_rows, b.quarantined_rows)
        assert a.inserted_rows > 0 and b.inserted_rows == 0
    history = spark.read.parquet(f"{root}/log")
    assert history.count() == 6 and history.select("load_run").distinct().count() == 2
    rejected = jobs.quarantine_report(spark, folder, log=f"{root}/rejected").groupBy("table_name").count().collect()
    assert {r.table_name: r["count"] for r in rejected} == {
        f"src_generated_{s}": r.quarantined_rows for s, r in first.items() if r.quarantined_rows}

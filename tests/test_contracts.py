"""The mart contract with violations counted by hand, and months that lose their visits."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from wardcheck.plans import jobs
from wardcheck.plans import marts as M
from wardcheck.plans import warehouse as W
from wardcheck.workspace import new_workspace

T = dt.datetime
RULES = ("rule_id long, dataset string, check_name string, column_name string, min_value double, max_value double, "
         "allowed_values array<string>, derivation string, tags array<string>")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented tables.  The hospital has one visit before November 2000 and one later; the clinic, the
    urgent care and a facility of another type have one each."""
    root = str(tmp_path_factory.mktemp("contract"))
    cost, tags = Decimal("60.00"), ["smoke"]
    tables = {
        W.FACILITIES: [(1, 11, "H", "Hospital", "a", "c", "s"), (2, 12, "C", "Clinic", "a", "c", "s"),
                       (3, 13, "U", "Urgent Care", "a", "c", "s"), (4, 14, "T", "Telehealth", "a", "c", "s")],
        W.PATIENTS: [(i, 20 + i, "A", f"B{i}", dt.date(1980, 1, 1), "x") for i in (1, 16, 17)],
        W.VISITS: [(1, 1, 1, T(2000, 10, 1), cost, 10), (2, 1, 16, T(2001, 1, 1), cost, 20), (3, 2, 16, T(2001, 1, 1), cost, 30),
                   (4, 3, 17, T(2001, 1, 2), cost, 90), (5, 4, 17, T(2001, 1, 3), cost, 40)]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, W.SCHEMAS[name]).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame([
        (1, W.AVG_MART, "allowed_values", "facility_type", None, None, W.FACILITY_TYPES, None, tags),
        (2, W.AVG_MART, "value_range", "avg_time_spent", 15.0, 60.0, None, None, tags),
        (3, W.AVG_MART, "row_count", None, None, None, None, None, tags),
        (4, W.AVG_MART, "partition", "partition_date", None, None, None, "month:visit_date", tags),
        (5, W.COST_MART, "value_range", "sum_treatment_cost", 0.0, None, None, None, tags),
        (6, W.COST_MART, "not_null", "full_name", None, None, None, None, tags),
        (7, W.MIN_MART, "unique", "facility_name,visit_date", None, None, None, None, tags),
        (8, W.MIN_MART, "not_null", "no_such_column", None, None, None, None, tags),
        (9, W.MIN_MART, "not_empty", None, None, None, None, None, ["other"]),
    ], RULES).write.parquet(f"{root}/quality_rules.parquet")
    return root


def found(df):
    return {(r.rule_id or r.dataset): (r.violations, r.status) for r in df.collect()}


def test_correct_marts_break_only_rules_that_the_visits_break(spark, folder):
    assert found(jobs.run_mart_contract(spark, folder)) == {
        1: (1, "failed"),  # Telehealth
        2: (2, "failed"),  # means of 10 and 90 minutes
        3: (0, "passed"), 4: (0, "passed"), 5: (0, "passed"), 6: (0, "passed"), 7: (0, "passed"), 8: (None, "skipped")}


def test_each_planted_defect_is_caught(spark, folder):
    assert found(jobs.mart_defect_matrix(spark, folder)) == {
        1: (0, "passed"), 2: (0, "passed"),
        3: (3, "failed"),  # the early visit, Urgent Care and Telehealth are filtered out
        4: (0, "passed"),
        5: (1, "failed"),  # the clinic's negated total
        6: (1, "failed"),  # the masked name of patient 1
        7: (1, "failed"),  # the clinic's repeated row
        8: (None, "skipped"),
        W.AVG_MART: (3, "failed"), W.COST_MART: (4, "failed"), W.MIN_MART: (1, "failed")}


def test_a_refreshed_month_without_visits_vanishes_until_it_has_some_again(spark, folder):
    f, v = W.load(spark, folder, W.FACILITIES), W.load(spark, folder, W.VISITS)
    root = new_workspace(spark, "t-months")
    M.publish({W.AVG_MART: M.avg_time_by_type_date(v, f)}, root).collect()

    def months():
        return sorted({r.partition_date for r in M.read_published(spark, root, W.AVG_MART).collect()})

    M.refresh_months(v.where("id != 1"), f, root, "2000-09", "2000-12")
    assert months() == ["2001-01"]
    M.refresh_months(v, f, root, "2000-10", "2000-10")
    assert months() == ["2000-10", "2001-01"]

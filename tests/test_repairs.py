"""Repairing repeated keys, publishing only marts that pass, and matching patient lists."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from locations import data_dir
from wardcheck.operators.contract import Rule
from wardcheck.plans import jobs
from wardcheck.plans import loading as L
from wardcheck.plans import marts as M
from wardcheck.plans import warehouse as W
from wardcheck.sources import Releases
from wardcheck.workspace import new_workspace

T = dt.datetime


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_rows_are_merged_into_the_first(spark):
    # Invented tables: facility 11 and patient 21 are there twice, visit 5 has no facility.
    born = dt.date(1980, 1, 1)
    root = new_workspace(spark, "t-repair")
    tables = L.NormalisedTables.at(root)
    tables.facilities.append(spark.createDataFrame([(i, e, "N", "Clinic", "a", "c", "s") for i, e in ((1, 11), (2, 11), (3, 12))], W.FACILITIES_SCHEMA))
    tables.patients.append(spark.createDataFrame([(i, e, "A", "B", born, "x") for i, e in ((1, 21), (2, 21), (3, 22))], W.PATIENTS_SCHEMA))
    day, cost = T(2020, 1, 1), Decimal("60.00")
    tables.visits.append(spark.createDataFrame([
        (1, 2, 2, day, cost, 1), (2, 1, 2, day, Decimal("70.00"), 2), (3, 2, 1, day, cost, 3), (4, 3, 2, day, cost, 4),
        (5, 9, 2, day, cost, 5), (6, 9, 1, day, cost, 6), (7, 1, 3, day, cost, 7)], W.VISITS_SCHEMA))
    once = L.repair_repeated_keys(spark, tables, new_workspace(spark, "t-repaired"))
    f, p, v = once.read(spark)
    assert [r[0] for r in rows_of(f)] == [1, 3] and [r[0] for r in rows_of(p)] == [1, 3]
    assert [r[:3] + r[5:] for r in rows_of(v)] == [(1, 1, 1, 1), (4, 3, 1, 4), (5, 9, 1, 5), (6, 9, 1, 6), (7, 1, 3, 7)]
    twice = L.repair_repeated_keys(spark, once, new_workspace(spark, "t-repaired"))
    assert [rows_of(t) for t in twice.read(spark)] == [rows_of(t) for t in (f, p, v)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_repaired_warehouse_keeps_every_key_and_takes_no_row_twice(spark, scale):
    folder = data_dir(scale)
    feeds = {n: W.load(spark, folder, n) for n in W.STAGING_TABLES}
    tables = L.NormalisedTables.at(new_workspace(spark, "t-load"), {n: W.table_file(folder, n) for n in W.NORMALISED_TABLES})
    L.load_normalized(spark, feeds, tables, jobs.LOAD_DATE_SCOPE)
    f, p, v = tables.read(spark)
    before = L.visits_in_natural_keys(v, f, p).dropna(subset=["facility_external_id", "patient_external_id"])
    key = ["facility_external_id", "patient_external_id", "visit_timestamp"]
    after = jobs.deduplicate_warehouse(spark, folder).cache()
    assert rows_of(after.select(*key)) == rows_of(before.select(*key).distinct())
    repaired = L.repair_repeated_keys(spark, tables, new_workspace(spark, "t-repaired"))
    counts = [t.count() for t in repaired.read(spark)]
    assert after.agg(F.sum("merged_rows")).first()[0] == v.join(f, v.facility_id == f.id, "left_semi").join(p, v.patient_id == p.id, "left_semi").count()
    L.load_normalized(spark, feeds, repaired, jobs.LOAD_DATE_SCOPE)
    assert [t.count() for t in repaired.read(spark)] == counts


def test_a_mart_that_fails_a_rule_keeps_its_earlier_version(spark):
    f = spark.createDataFrame([(1, 11, "North", "Clinic", "a", "c", "s")], W.FACILITIES_SCHEMA)
    p = spark.createDataFrame([(1, 21, "A", "B", dt.date(1980, 1, 1), "x")], W.PATIENTS_SCHEMA)
    old = spark.createDataFrame([(1, 1, 1, T(2020, 1, 1), Decimal("60.00"), 20)], W.VISITS_SCHEMA)
    new = old.unionByName(spark.createDataFrame([(2, 1, 1, T(2020, 2, 1), Decimal("60.00"), 90)], W.VISITS_SCHEMA))
    releases = Releases(new_workspace(spark, "t-releases"))
    rules = [Rule(1, W.AVG_MART, "value_range", "avg_time_spent", 0.0, 60.0), Rule(2, W.MIN_MART, "not_null", "missing_column"),
             Rule(3, W.MIN_MART, "row_count"), Rule(4, W.MIN_MART, "not_empty")]
    first = M.publish_checked(M.correct_marts(old, f, p), rules, releases)
    assert rows_of(first) == sorted((n, 0, True, 1) for n in W.MARTS)
    held = releases.current(spark)[W.AVG_MART]
    for _ in range(2):
        second = {r.dataset: tuple(r)[1:] for r in M.publish_checked(M.correct_marts(new, f, p), rules, releases).collect()}
        assert second == {W.AVG_MART: (1, False, 1), W.COST_MART: (0, True, 1), W.MIN_MART: (0, True, 2)}
        assert releases.current(spark)[W.AVG_MART] == held
    assert [r.avg_time_spent for r in M.read_mart(spark, held, W.AVG_MART).collect()] == [Decimal("20.00")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_partner_patients_are_matched_over_any_distance(spark, scale):
    folder = data_dir(scale)
    parent, keys = {}, defaultdict(list)

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for source, table, column in ((0, W.PARTNER_PATIENTS, "patient_id"), (1, W.PATIENTS, "id")):
        for r in W.load(spark, folder, table).collect():
            node = (source, r[column])
            parent.setdefault(node, node)
            if None not in (r.first_name, r.last_name, r.date_of_birth):
                keys[r.first_name.strip().lower(), r.last_name.strip().lower(), r.date_of_birth].append(node)
            if r.address is not None:
                keys[r.address].append(node)
    for nodes in keys.values():
        for node in nodes:
            a, b = sorted((find(node), find(nodes[0])))
            parent[b] = a
    persons = defaultdict(list)
    for node in parent:
        persons[find(node)].append(node)
    expected = []
    for members in persons.values():
        ids, known = [i for s, i in members if s == 0], [i for s, i in members if s == 1]
        expected += [(i, min(ids), len(ids), min(known, default=None)) for i in ids]
    assert rows_of(jobs.match_partner_patients(spark, folder)) == sorted(expected, key=repr)

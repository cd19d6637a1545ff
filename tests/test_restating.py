"""Updating published marts, erasing patients, taking loads back, watched streams and changed reports."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from locations import data_dir
from wardcheck.plans import corrections, jobs
from wardcheck.plans import loading as L
from wardcheck.plans import marts as M
from wardcheck.plans import reports as R
from wardcheck.plans import warehouse as W
from wardcheck.sources import read_table
from wardcheck.streaming import quality as Q
from wardcheck.workspace import new_workspace


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def layers(spark, folder):
    return [W.load(spark, folder, n) for n in W.NORMALISED_TABLES]


def published(spark, root):
    return {n: {tuple(r)[:2]: r[2] for r in M.read_published(spark, root, n).select(*M.MART_SPECS[n].keys, F.col(c)).collect()}
            for n, c in ((W.AVG_MART, "avg_time_spent"), (W.COST_MART, "sum_treatment_cost"), (W.MIN_MART, "min_time_spent"))}


@pytest.mark.parametrize("scale", ["odd"])
def test_a_load_lists_the_figures_it_changed_once(spark, scale):
    folder, root = data_dir(scale), new_workspace(spark, "t-restated")
    f, p, v = layers(spark, folder)
    M.publish(M.correct_marts(v, f, p), root)
    before = published(spark, root)
    listed = jobs.load_and_restate(spark, folder, root).collect()
    after = published(spark, root)
    expected = {(n, *key, Decimal(old), Decimal(after[n][key])) for n, mart in before.items() for key, old in mart.items()
                if old != after[n][key]}
    assert expected and len(listed) == len(expected)
    assert {(r.dataset, r.facility, r.visit_date or r.full_name, r.old_figure, r.new_figure) for r in listed} == expected
    assert jobs.load_and_restate(spark, folder, root).isEmpty()


def test_only_changed_partitions_are_written_and_empty_ones_vanish(spark):
    # Made-up visits in three months; the second changes and the third loses its only visit.
    f = spark.createDataFrame([(1, 11, "North", "Clinic", "a", "c", "s")], W.FACILITIES_SCHEMA)
    p = spark.createDataFrame([(1, 21, "A", "B", dt.date(1980, 1, 1), "x")], W.PATIENTS_SCHEMA)

    def marts(durations):
        return M.correct_marts(spark.createDataFrame([(m, 1, 1, dt.datetime(2020, m, 1), Decimal("60.00"), d)
                                                      for m, d in durations.items()], W.VISITS_SCHEMA), f, p)

    root = new_workspace(spark, "t-partitions")
    M.publish(marts({1: 20, 2: 30, 3: 40}), root)

    def files():
        return {r[0]: r[1] for r in M.read_mart(spark, f"{root}/{W.AVG_MART}", W.AVG_MART).select("partition_date", F.input_file_name()).collect()}

    first = files()
    changes = M.update_published(marts({1: 20, 2: 35}), root).where(F.col("dataset") == W.AVG_MART)
    assert rows_of(changes.select("visit_date", "old_figure", "new_figure", "is_published")) == [
        (dt.date(2020, 2, 1), Decimal("30.00"), Decimal("35.00"), True), (dt.date(2020, 3, 1), Decimal("40.00"), None, False)]
    second = files()
    assert {m for m in first if first[m] != second[m]} == {"2020-02"}
    assert len(published(spark, root)[W.AVG_MART]) == 2
    M.update_published(marts({1: 20, 2: 35, 3: 40}), root)
    assert len(published(spark, root)[W.AVG_MART]) == 3


@pytest.mark.parametrize("scale", ["odd"])
def test_erased_patients_stay_away(spark, scale):
    folder, marts, root = data_dir(scale), new_workspace(spark, "t-marts"), new_workspace(spark, "t-erased")
    tables = {n: W.load(spark, folder, n) for n in (*W.NORMALISED_TABLES, *W.STAGING_TABLES)}
    f, p, v = layers(spark, folder)
    M.publish(M.correct_marts(v, f, p), marts)
    before = published(spark, marts)
    ids = tables[W.SRC_PATIENTS].select("patient_id").union(p.select("external_id")).where("patient_id % 10 = 0")
    result = {r.dataset: tuple(r)[1:] for r in corrections.erase_patients(tables, ids, root, marts).collect()}
    gone = {r[0] for r in ids.collect()}
    gone_rows = {r.id for r in p.collect() if r.external_id in gone}
    kept = {n: spark.read.parquet(f"{root}/{n}") for n in (W.SRC_PATIENTS, W.SRC_VISITS, W.PATIENTS, W.VISITS)}
    for name, column, out in ((W.SRC_PATIENTS, "patient_id", gone), (W.SRC_VISITS, "patient_id", gone),
                              (W.PATIENTS, "external_id", gone), (W.VISITS, "patient_id", gone_rows)):
        expected = [tuple(r) for r in tables[name].collect() if r[column] not in out]
        assert rows_of(kept[name]) == sorted(expected, key=repr)
        assert result[name] == (tables[name].count(), len(expected), 0)
    fresh_root = new_workspace(spark, "t-fresh")
    M.publish(M.correct_marts(kept[W.VISITS], f, kept[W.PATIENTS]), fresh_root)
    after = published(spark, marts)
    assert after == published(spark, fresh_root)
    for n in W.MARTS:
        assert result[n] == (len(before[n]), len(after[n]), sum(before[n][k] != x for k, x in after[n].items()))
    again = corrections.erase_patients({**tables, **kept}, ids, new_workspace(spark, "t-again"), marts)
    assert all(r.rows_before == r.rows_after and r.restated_rows == 0 for r in again.collect())
    loaded = L.NormalisedTables.at(root, {W.FACILITIES: W.table_file(folder, W.FACILITIES)})
    L.load_normalized(spark, {**tables, **kept}, loaded, jobs.LOAD_DATE_SCOPE)
    assert not gone & {r.external_id for r in loaded.patients.read(spark).collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_a_load_is_taken_back_under_a_later_one(spark, scale):
    folder = data_dir(scale)
    given = {n: W.table_file(folder, n) for n in W.NORMALISED_TABLES}
    tables = L.NormalisedTables.at(new_workspace(spark, "t-loads"), given)
    feeds = {n: W.load(spark, folder, n) for n in W.STAGING_TABLES}
    log = corrections.LoadLog(new_workspace(spark, "t-log"))
    states = [tables.visits.read(spark).collect()]
    for name, scope in (("first", "2015-12-31"), ("second", jobs.LOAD_DATE_SCOPE)):
        log.load(spark, name, feeds, tables, scope)
        states.append(tables.visits.read(spark).collect())
    with pytest.raises(ValueError):
        log.load(spark, "first", feeds, tables, "2015-12-31")
    with pytest.raises(ValueError):
        log.undo(spark, "third", tables, new_workspace(spark, "t-undone"))

    def natural(t):
        f, p, v = t.read(spark)
        return Counter(map(tuple, L.visits_in_natural_keys(v, f, p).collect()))

    full = natural(tables)
    undone = log.undo(spark, "first", tables, new_workspace(spark, "t-undone"))
    given_rows, first, second = (Counter(map(tuple, s)) for s in states)
    assert first != given_rows
    f, p, v = undone.read(spark)
    assert Counter(map(tuple, v.collect())) == second - (first - given_rows)
    known = {r.id for r in f.collect()}, {r.id for r in p.collect()}
    assert all(r[1] in known[0] and r[2] in known[1] for r in (second - first))
    assert log.undo(spark, "first", undone, new_workspace(spark, "t-undone")) is undone
    L.load_normalized(spark, feeds, undone, jobs.LOAD_DATE_SCOPE)
    assert natural(undone) == full


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_watched_visits_give_the_same_counts_however_they_arrive(spark, scale):
    folder, source, root = data_dir(scale), new_workspace(spark, "t-feed"), new_workspace(spark, "t-quality")
    visits = W.load(spark, folder, W.SRC_VISITS)
    cut = F.xxhash64(F.struct("*"), F.rand(3)) % 2 == 0
    visits.where(cut).coalesce(1).write.parquet(source)
    # Stopped after the first files and started again; copies of a visit arrive in different batches.
    Q.start_quality_monitor(spark, source, root, jobs.VISIT_BOUNDS, max_files_per_trigger=1).awaitTermination()
    visits.where(~cut).repartition(2).write.mode("append").parquet(source)
    visits.limit(50).coalesce(1).write.mode("append").parquet(source)
    Q.start_quality_monitor(spark, source, root, jobs.VISIT_BOUNDS, max_files_per_trigger=1).awaitTermination()
    expected, copies, n = Counter(), Counter(), Counter()
    low, high = jobs.VISIT_BOUNDS["treatment_cost"]
    for r in spark.read.parquet(source).collect():
        month = r.visit_timestamp.strftime("%Y-%m")
        n[month] += 1
        for c in W.VISIT_FEED.names:
            expected[month, "not_null", c] += r[c] is None
        expected[month, "value_range", "treatment_cost"] += r.treatment_cost is not None and not low <= r.treatment_cost <= high
        expected[month, "value_range", "duration_minutes"] += r.duration_minutes is not None and not 15 <= r.duration_minutes <= 60
        key = r.patient_id, r.facility_id, r.visit_timestamp
        expected[month, "unique", "patient_id,facility_id,visit_timestamp"] += key in copies
        copies[key] += 1
    assert rows_of(Q.read_quality(spark, root)) == sorted(
        ((*k, n[k[0]], x, "failed" if x else "passed") for k, x in expected.items()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_a_figure_is_compared_with_the_latest_report_that_shows_it(spark, scale):
    folder = data_dir(scale)
    cells = defaultdict(lambda: defaultdict(dict))
    for r in jobs.rebuild_report_tables(spark, folder).collect():
        cells[r.doc_id][r.row_index][r.column_index] = r.value
    times = dict(read_table(spark, folder, "report_snapshots").select("doc_id", "rendered_at").collect())
    last, expected = {}, set()
    for doc in sorted(cells, key=lambda d: (times[d], d)):
        shown = defaultdict(list)
        for row in cells[doc].values():
            try:
                shown[" ".join(row[0].split()), dt.date.fromisoformat(row[1])].append(Decimal(row[2]))
            except (ValueError, ArithmeticError):
                continue
        for key, values in shown.items():
            if len(values) == 1:
                if key in last and last[key][1] != values[0]:
                    expected.add((doc, *key, values[0], *last[key]))
                last[key] = doc, values[0]
    assert expected
    assert set(map(tuple, R.figure_changes(read_table(spark, folder, "report_snapshots")).collect())) == expected

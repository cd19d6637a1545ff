"""Loading: dense keys, insert-only merges, laws of repeated and staged loads, deletes,
staging, publishing and the streaming merge, on small hand-built warehouses."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wardcheck.operators.keys import assign_dense_ids, new_rows_in_order, number_new_rows
from wardcheck.operators.merge import new_key_rows
from wardcheck.plans import jobs
from wardcheck.plans import loading as L
from wardcheck.plans import marts as M
from wardcheck.plans import warehouse as W
from wardcheck.sources import ParquetTable
from wardcheck.workspace import new_workspace

T = dt.datetime


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, W.SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture()
def warehouse(spark, tmp_path):
    """Invented feeds and tables, made up for the test.  Natural ids are shifted from
    surrogate ids, so mixing them up shows."""
    folder = str(tmp_path / "wh")
    _write(spark, folder, W.SRC_FACILITIES, [
        (101, "North", "Hospital", "1 Main\nTown", "C", "S"),
        (102, "South", "Clinic", "2 Main\nTown", "C", "S"),
        (103, "East", "Urgent Care", "3 Main\nTown", "C", "S"),
        (103, "East", "Urgent Care", "3 Main\nTown", "C", "S"),      # exact repeat of a new key
        (101, "North renamed", "Hospital", "1 Main\nTown", "C", "S"),  # known key, changed name
        (104, "X" * 101, "Clinic", "4 Main", "C", "S"),              # name too long
        (105, "West", "Clinic", None, "C", "S"),                     # null address
    ])
    _write(spark, folder, W.SRC_PATIENTS, [
        (501, "Ann", "Lee", dt.date(1980, 1, 1), "A st"),
        (502, "Bo", "Ng", dt.date(1990, 2, 2), "B st"),
        (503, "Cy", "Ode", dt.date(1970, 3, 3), "C st"),
        (503, "Cy", "Ode", dt.date(1970, 3, 3), "C st new"),          # new key re-sent with new address
        (504, None, "Pak", dt.date(1960, 4, 4), "D st"),             # null first name
    ])
    _write(spark, folder, W.SRC_VISITS, [
        (501, 101, T(2009, 5, 1, 10), Decimal("100.00"), 30),   # already loaded
        (502, 102, T(2011, 1, 1, 9), Decimal("60.00"), 20),
        (502, 102, T(2011, 1, 1, 9), Decimal("70.00"), 25),     # same key, other measures
        (503, 103, T(2012, 6, 1, 8), Decimal("80.00"), 40),     # two facility rows times two patient rows
        (501, 101, T(2026, 12, 31, 23, 59, 59), Decimal("90.00"), 15),
        (501, 101, T(2027, 1, 1, 0, 0, 0), Decimal("90.00"), 15),  # after the cutoff
        (999, 101, T(2015, 1, 1), Decimal("55.00"), 16),        # unknown patient
        (502, None, T(2015, 1, 2), Decimal("55.00"), 16),       # null facility
        (501, 102, T(2016, 1, 1), None, 16),                    # null cost
    ])
    _write(spark, folder, W.FACILITIES, [(7, 101, "North", "Hospital", "1 Main\nTown", "C", "S")])
    _write(spark, folder, W.PATIENTS, [(3, 501, "Ann", "Lee", dt.date(1980, 1, 1), "A st")])
    _write(spark, folder, W.VISITS, [(40, 7, 3, T(2009, 5, 1, 10), Decimal("100.00"), 30)])
    return folder


def test_dense_ids_do_not_depend_on_partitioning(spark):
    rows = [(i % 7, f"n{i % 5}") for i in range(200)] + [(None, None)]
    df = spark.createDataFrame(rows, "k long, s string")
    results = []
    for n in (1, 3, 8):
        out = assign_dense_ids(df.repartition(n), ["k", "s"], 10, num_partitions=n)
        results.append(sorted((r.k if r.k is not None else -1, r.s or "", r.id) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    assert sorted(r[2] for r in results[0]) == list(range(11, 11 + len(rows)))


def test_new_rows_are_found_and_numbered_with_one_shuffle(spark):
    rows = [(i % 40, f"n{i % 3}", i % 5) for i in range(300)] + [(None, "n1", 2), (7, None, None)]
    df = spark.createDataFrame(rows, "k long, s string, v int").repartition(3)
    known = spark.createDataFrame([(i, "n1") for i in range(0, 60, 2)] * 2 + [(None, "n1"), (7, None)], "k long, s string")
    expected = assign_dense_ids(new_key_rows(df, known, [("k", "k"), ("s", "s")]), ["k", "s", "v"], 10)
    numbered = number_new_rows(df, known, ["k", "s"], ["v"], 10)
    assert Counter(map(tuple, numbered.collect())) == Counter(map(tuple, expected.collect()))
    stored = df.localCheckpoint()
    plan = new_rows_in_order(stored, known, ["k", "s"], ["v"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan


def test_merge_facilities_inserts_new_keys_only(spark, warehouse):
    out = jobs.merge_facilities(spark, warehouse)
    rows = sorted((r.external_id, r.facility_name) for r in out.collect())
    assert rows == [(101, "North"), (102, "South"), (103, "East"), (103, "East")]
    ids = [r.id for r in out.collect()]
    assert len(set(ids)) == len(ids) and min(i for i in ids if i != 7) > 7


def test_merge_patients_keeps_both_versions_of_a_new_key(spark, warehouse):
    out = jobs.merge_patients(spark, warehouse).collect()
    assert Counter(r.external_id for r in out) == Counter({501: 1, 502: 1, 503: 2})


def test_resolve_lists_unresolved_sides(spark, warehouse):
    f, p = W.load(spark, warehouse, W.FACILITIES), W.load(spark, warehouse, W.PATIENTS)
    resolved, unresolved = L.resolve_visit_keys(W.load(spark, warehouse, W.SRC_VISITS), f, p, "2026-12-31")
    assert sorted((r.facility_id, r.patient_id) for r in resolved.collect()) == [(7, 3), (7, 3)]
    sides = Counter(tuple(r.unresolved) for r in unresolved.collect())
    assert sides[("facility_id",)] == 1 and sides[("patient_id",)] == 1 and sides[("facility_id", "patient_id")] == 4


def _natural(df):
    return Counter(tuple(r) for r in df.collect())


def test_load_is_idempotent_and_cutoffs_compose(spark, warehouse):
    root = new_workspace(spark, "t-load")
    tables = L.NormalisedTables.at(root, {n: W.table_file(warehouse, n) for n in W.NORMALISED_TABLES})
    feeds = {n: W.load(spark, warehouse, n) for n in W.STAGING_TABLES}
    L.load_normalized(spark, feeds, tables, "2026-12-31")
    first = _natural(L.visits_in_natural_keys(*_fpv(spark, tables)))
    L.load_normalized(spark, feeds, tables, "2026-12-31")
    second = _natural(L.visits_in_natural_keys(*_fpv(spark, tables)))
    assert first == second
    # 503's visit resolves to both facility rows of 103 times both patient rows of 503;
    # the null cost, the unknown ids and the visit after the cutoff are left out.
    assert sum(first.values()) == 1 + 2 + 4 + 1
    assert (101, 501, T(2026, 12, 31, 23, 59, 59), Decimal("90.00"), 15) in first
    assert all(k[2] < T(2027, 1, 1) for k in first)

    staged = L.NormalisedTables.at(new_workspace(spark, "t-load2"),
                                   {n: W.table_file(warehouse, n) for n in W.NORMALISED_TABLES})
    L.load_normalized(spark, feeds, staged, "2011-12-31")
    L.load_normalized(spark, feeds, staged, "2026-12-31")
    assert _natural(L.visits_in_natural_keys(*_fpv(spark, staged))) == first
    ids = [r.id for r in staged.visits.read(spark).collect()]
    assert len(ids) == len(set(ids))


def _fpv(spark, tables):
    f, p, v = tables.read(spark)
    return v, f, p


def test_assign_surrogate_keys_is_dense_above_max(spark, warehouse):
    out = jobs.assign_surrogate_keys(spark, warehouse).collect()
    assert sorted(r.id for r in out) == [4, 5, 6, 7]
    assert Counter(r.external_id for r in out) == Counter({502: 1, 503: 2, 504: 1})


def test_cascade_delete_keeps_visits_of_unknown_patients(spark, tmp_path):
    patients = spark.createDataFrame([(1, 11, "a", "b", dt.date(2000, 1, 1), "x"),
                                      (2, 12, "c", "d", dt.date(2000, 1, 1), "y")], W.PATIENTS_SCHEMA)
    visits = spark.createDataFrame([(1, 1, 1, T(2009, 1, 1), Decimal("1.00"), 1),
                                    (2, 1, 2, T(2009, 1, 2), Decimal("1.00"), 1),
                                    (3, 1, 9, T(2009, 1, 3), Decimal("1.00"), 1)], W.VISITS_SCHEMA)
    deleted = spark.createDataFrame([(2,)], "id long")
    p, v = L.delete_patients(spark, patients, visits, deleted, str(tmp_path / "del"))
    assert [r.id for r in p.collect()] == [1]
    assert sorted(r.id for r in v.collect()) == [1, 3]


def test_staging_loads_once(spark, warehouse):
    feeds = {n: W.load(spark, warehouse, n) for n in W.STAGING_TABLES}
    root = new_workspace(spark, "t-stage")
    first = {r.table_name: (r.rows_loaded, r.rows_total) for r in L.stage_source_tables(spark, feeds, root).collect()}
    assert first[W.SRC_VISITS] == (9, 9) and first[W.SRC_FACILITIES] == (7, 7)
    again = {r.table_name: (r.rows_loaded, r.rows_total) for r in L.stage_source_tables(spark, feeds, root).collect()}
    assert again[W.SRC_VISITS] == (0, 9) and again[W.SRC_PATIENTS] == (0, 5)


def test_publishing_replaces_only_written_months(spark, tmp_path):
    root = str(tmp_path / "marts")
    mart = spark.createDataFrame([("Clinic", dt.date(2009, 5, 1), Decimal("1.00")),
                                  ("Clinic", dt.date(2009, 6, 1), Decimal("2.00"))],
                                 "facility_type string, visit_date date, avg_time_spent decimal(23,2)")
    M.publish({W.AVG_MART: mart}, root).collect()
    june = spark.createDataFrame([("Clinic", dt.date(2009, 6, 2), Decimal("3.00"))], mart.schema)
    written = M.publish({W.AVG_MART: june}, root).collect()
    assert [(r.partition_value, r.rows) for r in written] == [("2009-06", 1)]
    back = sorted((r.visit_date, r.partition_date) for r in M.read_published(spark, root, W.AVG_MART).collect())
    assert back == [(dt.date(2009, 5, 1), "2009-05"), (dt.date(2009, 6, 2), "2009-06")]


def test_stream_merge_inserts_each_new_key_once_across_restarts(spark, warehouse, tmp_path):
    from wardcheck.streaming import visits as S
    src = str(tmp_path / "stream_src")
    visits = W.load(spark, warehouse, W.SRC_VISITS)
    # Two files arriving one after the other; the second repeats a key of the first.
    visits.where(F.col("visit_timestamp") >= T(2026, 1, 1)).coalesce(1).write.parquet(src)
    f, p = W.load(spark, warehouse, W.FACILITIES), W.load(spark, warehouse, W.PATIENTS)
    root = new_workspace(spark, "t-stream")
    table = ParquetTable(f"{root}/visits", W.VISITS_SCHEMA, (W.table_file(warehouse, W.VISITS),))
    q = S.start_visit_merge(spark, src, f, p, table, f"{root}/q", f"{root}/progress", "2026-12-31")
    q.awaitTermination()
    visits.coalesce(1).write.mode("append").parquet(src)
    q = S.start_visit_merge(spark, src, f, p, table, f"{root}/q", f"{root}/progress", "2026-12-31")
    q.awaitTermination()
    rows = table.read(spark).collect()
    keys = Counter((r.facility_id, r.patient_id, r.visit_timestamp) for r in rows)
    assert max(keys.values()) == 1
    assert (7, 3, T(2026, 12, 31, 23, 59, 59)) in keys and len(rows) == 2
    # A restart with nothing new changes nothing.
    q = S.start_visit_merge(spark, src, f, p, table, f"{root}/q", f"{root}/progress", "2026-12-31")
    q.awaitTermination()
    assert table.read(spark).count() == 2


def test_stream_day_averages_resume_and_update_late_days(spark, tmp_path):
    from wardcheck.streaming import visits as S
    # Invented facilities and visits, made up for the test.
    facilities = spark.createDataFrame([(1, 11, "A", "Clinic", "x", "c", "s"),
                                        (2, 12, "B", None, "x", "c", "s")], W.FACILITIES_SCHEMA)
    first = [(1, 11, T(2024, 1, 1, 9), Decimal("1.00"), 10), (1, 11, T(2024, 1, 1, 10), Decimal("1.00"), 13),
             (1, 12, T(2024, 1, 1, 11), Decimal("1.00"), 50), (1, 99, T(2024, 1, 1, 11), Decimal("1.00"), 50)]
    late = [(2, 11, T(2024, 1, 1, 12), Decimal("1.00"), 20), (2, 11, T(2024, 2, 3, 12), Decimal("1.00"), None),
            (2, 11, T(2024, 2, 4, 12), Decimal("1.00"), 31)]
    src = str(tmp_path / "src")
    spark.createDataFrame(first, W.VISIT_FEED).coalesce(1).write.parquet(src)
    root = new_workspace(spark, "t-stream-avg")
    mart, progress = f"{root}/mart", f"{root}/progress"
    S.start_day_averages(spark, src, facilities, mart, progress).awaitTermination()
    after_first = {(r.facility_type, r.visit_date): r.avg_time_spent for r in spark.read.parquet(mart).collect()}
    assert after_first == {("Clinic", dt.date(2024, 1, 1)): Decimal("11.50")}
    spark.createDataFrame(late, W.VISIT_FEED).coalesce(1).write.mode("append").parquet(src)
    S.start_day_averages(spark, src, facilities, mart, progress).awaitTermination()
    final = {(r.facility_type, r.visit_date, r.partition_date): r.avg_time_spent
             for r in spark.read.parquet(mart).collect()}
    assert final == {("Clinic", dt.date(2024, 1, 1), "2024-01"): Decimal("14.33"),
                     ("Clinic", dt.date(2024, 2, 3), "2024-02"): None,
                     ("Clinic", dt.date(2024, 2, 4), "2024-02"): Decimal("31.00")}

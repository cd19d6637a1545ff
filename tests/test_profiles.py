"""Profiles and clustering against exact brute-force answers; CSV round trip."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from locations import data_dir
from wardcheck.operators.components import connected_components, star_edges
from wardcheck.operators.sketches import approx_distinct, approx_quantiles
from wardcheck.plans import jobs
from wardcheck.plans import marts as M
from wardcheck.plans import warehouse as W


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # A long chain (many rounds of propagation), a hot key shared by a third of the
    # nodes, and random small groups.
    links = [(i, f"chain{i // 2}") for i in range(1, 200)] + [(i, f"chain{(i + 1) // 2}") for i in range(1, 200)]
    links += [(i, "hot") for i in range(300, 600)]
    links += [(rng.randrange(600, 900), f"g{rng.randrange(60)}") for _ in range(400)]
    links += [(5000, None)]
    df = spark.createDataFrame(links, "node long, key string")
    got = {r.node: r.component for r in connected_components(star_edges(df, "node", "key")).collect()}
    by_key = defaultdict(set)
    for n, k in links:
        if k is not None:
            by_key[k].add(n)
    pairs = [(min(g), n) for g in by_key.values() for n in g if len(g) > 1]
    expected = {n: c for n, c in _union_find(pairs).items()}
    assert got == expected


def test_patient_clusters_on_built_feed(spark, tmp_path):
    folder = str(tmp_path / "wh")
    # Invented patients, made up for the test.
    rows = [(1, " Ann", "LEE", dt.date(1980, 1, 1), "a"), (2, "ann", "Lee ", dt.date(1980, 1, 1), "b"),
            (3, "Zed", "Q", dt.date(1990, 1, 1), "b"), (4, "Ann", "Lee", None, "c"),
            (5, "Ann", "Lee", None, "c"), (6, None, "X", dt.date(1990, 1, 1), None), (6, "Y", "Z", None, "d"),
            (7, "Solo", "One", dt.date(2000, 1, 1), "e")]
    spark.createDataFrame(rows, W.PATIENT_FEED).write.parquet(f"{folder}/{W.SRC_PATIENTS}.parquet")
    out = {r.patient_id: (r.cluster_id, r.cluster_size)
           for r in jobs.patient_duplicate_clusters(spark, folder).collect()}
    assert out == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_distinct_estimates_are_exact_when_small_and_close_when_large(spark):
    rows = [("big", i % 20000) for i in range(60000)] + [("small", i % 57) for i in range(1000)] + \
        [("nulls", None), ("nulls", 1)]
    df = spark.createDataFrame(rows, "g string, v long")
    out = {r.g: (r.rows, r.distinct) for r in approx_distinct(df, ["g"], "v").collect()}
    assert out["small"] == (1000, 57) and out["nulls"] == (2, 1)
    assert out["big"][0] == 60000 and abs(out["big"][1] - 20000) <= 0.05 * 20000


def test_quantiles_are_group_values_within_the_rank_error(spark):
    rng = random.Random(3)
    rows = [("a", rng.randrange(0, 500)) for _ in range(5000)] + [("b", v) for v in (5, 1, 3)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r for r in approx_quantiles(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).collect()}
    for g in ("a", "b"):
        values = sorted(v for k, v in rows if k == g)
        n = len(values)
        assert got[g].n == n
        for name, q in (("p50", 0.5), ("p90", 0.9)):
            v = getattr(got[g], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_profile_jobs_on_given_tables(spark):
    folder = data_dir("sf0.01")
    f, v = W.load(spark, folder, W.FACILITIES), W.load(spark, folder, W.VISITS)
    rows = M.visits_with_facility(v, f).where(F.col("facility_type").isNotNull()).select(
        "facility_type", F.date_format("visit_timestamp", "yyyy-MM").alias("month"), "patient_id").collect()
    exact = defaultdict(set)
    counts = Counter()
    for r in rows:
        exact[(r.facility_type, r.month)].add(r.patient_id)
        counts[(r.facility_type, r.month)] += 1
    for r in jobs.approx_distinct_patients(spark, folder).collect():
        key = (r.facility_type, r.month)
        assert r.visits == counts[key]
        true = len(exact[key])
        assert r.patients == true if true < 100 else abs(r.patients - true) <= 0.05 * true


def test_roster_round_trip_keeps_rows_nulls_and_spaces(spark):
    folder = data_dir("odd")
    roster = jobs._roster(spark, folder)
    back = jobs.roster_csv_roundtrip(spark, folder)
    assert back.dtypes == roster.dtypes
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in roster.collect())


def test_roster_suite_agrees_with_the_single_checks(spark):
    folder = data_dir("odd")
    suite = {r.check_name: r.violations for r in jobs.roster_check_suite(spark, folder).collect()}
    dups = jobs.roster_duplicate_rows(spark, folder).collect()
    assert suite["unique"] == sum(r.copies - 1 for r in dups)
    assert suite["between"] == jobs.roster_age_between(spark, folder).count()
    assert suite["regex"] == jobs.roster_email_format(spark, folder).count()
    assert suite["schema"] == jobs.roster_schema_check(spark, folder).count()
    assert suite["expected_values"] == jobs.roster_expected_status(spark, folder).where(
        F.col("status") != "passed").count()
    assert suite["not_empty"] == 0 and len(suite) == 6


def test_duration_quantiles_on_given_tables(spark):
    folder = data_dir("sf0.01")
    f, v = W.load(spark, folder, W.FACILITIES), W.load(spark, folder, W.VISITS)
    rows = M.visits_with_facility(v, f).where(F.col("facility_type").isNotNull()
                                              & F.col("duration_minutes").isNotNull()).select(
        "facility_type", F.date_format("visit_timestamp", "yyyy-MM").alias("month"), "duration_minutes").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.facility_type, r.month)].append(r.duration_minutes)
    out = jobs.approx_duration_quantiles(spark, folder).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.facility_type, r.month)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)

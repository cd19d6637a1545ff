"""Generated feeds are repeatable, partition-independent and within their ranges, and
a daily run loads them into empty normalised tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from wardcheck.plans import generate as G
from wardcheck.plans import loading as L
from wardcheck.plans import warehouse as W
from wardcheck.workspace import new_workspace


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_generation_does_not_depend_on_partitioning(spark):
    base = _bag(G.generate_visits(spark, "2020-01-01", "2020-03-31"))
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        single = _bag(G.generate_visits(spark, "2020-01-01", "2020-03-31"))
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    assert base == single
    assert _bag(G.generate_patients(spark)) == _bag(G.generate_patients(spark))


def test_generated_values_stay_in_range(spark):
    visits = G.generate_visits(spark, "2000-01-01", "2000-12-31")
    per_day = visits.groupBy(F.to_date("visit_timestamp").alias("d")).count().collect()
    assert len(per_day) == 366 and all(7 <= r["count"] <= 10 for r in per_day)
    stats = visits.agg(F.min("treatment_cost"), F.max("treatment_cost"), F.min("duration_minutes"),
                       F.max("duration_minutes"), F.min("patient_id"), F.max("patient_id"),
                       F.min("facility_id"), F.max("facility_id")).first()
    assert Decimal("50.00") <= stats[0] and stats[1] <= Decimal("5000.00")
    assert 15 <= stats[2] and stats[3] <= 60 and stats[4] >= 1 and stats[5] <= 30
    assert stats[6] >= 1 and stats[7] <= 4
    patients = G.generate_patients(spark, 30, "2025-01-01").collect()
    ages = [(dt.date(2025, 1, 1) - r.date_of_birth).days / 365.25 for r in patients]
    assert len(patients) == 30 and min(ages) >= 17.9 and max(ages) <= 100.1
    facilities = G.generate_facilities(spark).collect()
    assert [r.facility_type for r in facilities] == W.FACILITY_TYPES
    assert len({(r.city, r.state) for r in facilities}) == 1


def test_daily_run_on_generated_feeds(spark):
    feeds = {W.SRC_FACILITIES: G.generate_facilities(spark), W.SRC_PATIENTS: G.generate_patients(spark),
             W.SRC_VISITS: G.generate_visits(spark, "2024-01-01", "2024-03-31")}
    root = new_workspace(spark, "t-generated")
    tables = L.NormalisedTables.at(f"{root}/normalised")
    avg = L.run_daily_load(spark, feeds, root, tables, "2024-02-29")
    visits = tables.visits.read(spark)
    expected = feeds[W.SRC_VISITS].where(F.col("visit_timestamp") < F.lit("2024-03-01").cast("timestamp_ntz"))
    assert visits.count() == expected.count()
    assert avg.select("visit_date").distinct().count() == 60
    first = _bag(avg)
    again = L.run_daily_load(spark, feeds, root, tables, "2024-02-29")
    assert _bag(again) == first

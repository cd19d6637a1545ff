"""Comparisons, round trips and restarts with awkward values, against hand-made expectations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from locations import data_dir
from wardcheck.operators.diff import compare_datasets
from wardcheck.operators.sketches import approx_distinct
from wardcheck.plans import jobs, loading, marts
from wardcheck.plans import warehouse as W
from wardcheck.sources import ParquetTable, read_csv, write_csv
from wardcheck.workspace import new_workspace

SCHEMA = "k string, x double"


def differences(spark, expected, actual):
    found = compare_datasets(spark.createDataFrame(expected, SCHEMA), spark.createDataFrame(actual, SCHEMA), ["k"])
    return {tuple(r) for r in found.collect()}


def test_nan_and_infinity_only_equal_themselves(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", nan), ("b", inf), ("c", nan), ("d", inf)]
    assert differences(spark, rows, [("a", 5.0), ("b", 5.0), ("c", nan), ("d", inf)]) == {
        ("cell", "a", "x", "NaN", "5.0"), ("cell", "b", "x", "Infinity", "5.0")}


def test_a_key_of_one_side_is_reported_with_null_values(spark):
    assert differences(spark, [("a", None)], [("b", None)]) == {("cell", "a", "x", None, None), ("cell", "b", "x", None, None)}


def test_repeated_null_keys_are_duplicates_and_row_counts_come_first(spark):
    rows = [(None, 1.0), (None, 2.0), ("a", 1.0)]
    assert differences(spark, rows, rows) == {("duplicate_key", None, None, None, None)}
    assert differences(spark, rows, rows[:1]) == {("row_count", None, None, "3", "1")}


def test_csv_keeps_empty_strings_apart_from_nulls(spark):
    rows = [(1, ""), (2, None), (3, " x ")]
    path = new_workspace(spark, "csv")
    write_csv(spark.createDataFrame(rows, "id int, name string"), path)
    assert sorted(tuple(r) for r in read_csv(spark, path).collect()) == rows


def test_distinct_counts_are_exact_for_small_groups(spark):
    df = spark.range(5000).select((F.col("id") % 2).alias("g"), (F.col("id") % 1000).alias("v"))
    assert {tuple(r) for r in approx_distinct(df, ["g"], "v").collect()} == {(0, 2500, 500), (1, 2500, 500)}


def test_numeric_partition_values_stay_text(spark):
    cost = spark.createDataFrame([("007", "A B", 1)], "facility_type string, full_name string, n int") \
        .select("facility_type", "full_name", F.col("n").cast("decimal(20,2)").alias("sum_treatment_cost"))
    root = new_workspace(spark, "marts")
    marts.publish({W.COST_MART: cost}, root).collect()
    partition = marts.MART_SPECS[W.COST_MART].partition_column
    assert [r[partition] for r in marts.read_published(spark, root, W.COST_MART).collect()] == ["007"]


@pytest.mark.parametrize("stop_after", range(4))
def test_staging_resumes_after_a_stop_and_keeps_earlier_rows(spark, monkeypatch, stop_after):
    folder = data_dir("odd")
    feeds = {n: W.load(spark, folder, n) for n in W.STAGING_TABLES}
    root = new_workspace(spark, "staging")
    loading.staging_tables(spark, root)[W.SRC_FACILITIES].append(feeds[W.SRC_FACILITIES])
    append, written = ParquetTable.append, []

    def stopping(table, df):
        if len(written) == stop_after:
            raise RuntimeError("stopped")
        written.append(table)
        append(table, df)

    # After the three feeds comes the log, so the last stop is just before the end.
    monkeypatch.setattr(ParquetTable, "append", stopping)
    with pytest.raises(RuntimeError):
        loading.stage_source_tables(spark, feeds, root)
    monkeypatch.undo()
    rows = {n: df.count() for n, df in feeds.items()}
    for loaded in (rows, dict.fromkeys(rows, 0)):
        counted = {r.table_name: (r.rows_loaded, r.rows_total) for r in loading.stage_source_tables(spark, feeds, root).collect()}
        assert counted == {n: (loaded[n], k * (1 + (n == W.SRC_FACILITIES))) for n, k in rows.items()}


def test_a_changed_published_value_is_found(spark):
    folder = data_dir("odd")
    f, v = W.load(spark, folder, W.FACILITIES), W.load(spark, folder, W.VISITS)
    p = W.load(spark, folder, W.PATIENTS)
    inputs = {W.AVG_MART: marts.avg_time_input(v, f), W.COST_MART: marts.sum_cost_input(v, f, p),
              W.MIN_MART: marts.min_time_input(v, f)}
    good = {n: marts.with_partition(m, n) for n, m in marts.correct_marts(v, f, p).items()}
    bad = {n: m.withColumn("facility_type", F.lit("Changed")) if "facility_type" in m.columns else m for n, m in good.items()}
    status = [{r.rule_id: r.status for r in jobs.compare_passthrough(spark, folder, inputs, m).collect()} for m in (good, bad)]
    assert status[0] != status[1]

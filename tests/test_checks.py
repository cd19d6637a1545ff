"""Every check with a passing and a failing case, with exact violation counts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardcheck.operators import checks as C
from wardcheck.operators import diff as D
from wardcheck.operators.contract import Rule, evaluate_rules


def test_duplicates_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, "a"), (None, "a"), (1, "b")], "k int, v string")
    assert C.surplus_copies(df, ["k"]).first().violations == 1
    assert C.surplus_copies(spark.createDataFrame([(1,), (2,)], "k int")).first().violations == 0


def test_null_profile_counts_nan_and_passes_empty_tables(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), None), (None, "x")], "x double, s string")
    rows = {r.column_name: r for r in C.null_profile(df, "t").collect()}
    assert rows["x"].nulls == 2 and rows["x"].status == "failed"
    assert rows["s"].nulls == 1
    empty = C.null_profile(spark.createDataFrame([], "x double"), "t").first()
    assert (empty.nulls, empty.status) == (0, "passed")


def test_value_ranges_let_nulls_and_nan_pass(spark):
    df = spark.createDataFrame([(10.0, Decimal("49.99")), (None, None), (float("nan"), Decimal("5000.00")),
                                (70.0, Decimal("5000.01"))], "d double, c decimal(10,2)")
    out = {r.column_name: r for r in C.value_ranges(df, {"d": (15, 60), "c": (Decimal("50.00"),
                                                                               Decimal("5000.00"))}).collect()}
    assert (out["d"].below, out["d"].above) == (1, 1)
    assert (out["c"].below, out["c"].above) == (1, 1)


def test_allowed_values_and_between_fail_nulls(spark):
    df = spark.createDataFrame([("Clinic",), ("clinic",), (None,), ("Clinic ",)], "t string")
    offenders = {r.t: r.rows for r in C.allowed_value_offenders(df, "t", ["Clinic"]).collect()}
    assert offenders == {"clinic": 1, None: 1, "Clinic ": 1}
    assert C.allowed_value_offenders(df, "t", ["Clinic", "clinic", "Clinic ", None]).count() == 0
    ages = spark.createDataFrame([(0,), (100,), (101,), (-1,), (None,)], "age int")
    assert C.between_failures(ages, "age", 0, 100).count() == 3


def test_regex_is_unicode_and_whole_value(spark):
    # Invented addresses for the test.
    emails = ["ana@mail.org", "zoë.ünal@mail.org", "no-at-sign.org", "a@b@c.org", "a b@c.org",
              "a@nodot", "a@b.c\n", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    bad = {r.email for r in C.regex_failures(df, "email", r"^[\w\.-]+@[\w\.-]+\.\w+$").collect()}
    assert bad == {"no-at-sign.org", "a@b@c.org", "a b@c.org", "a@nodot", "a@b.c\n", None}


def test_schema_differences_by_position(spark):
    expected = spark.createDataFrame([(["id", "name", "age"],)], "cols array<string>")
    diffs = C.schema_differences(spark, ["id", "nom", "age", "extra"], expected, "cols").collect()
    assert sorted((r.position, r.expected, r.actual) for r in diffs) == [(2, "name", "nom"), (4, None, "extra")]


def test_foreign_keys_and_missing_keys(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1,), (3,), (3,), (None,)], "pid long")
    assert C.foreign_key_orphans(child, "pid", parent, "id").count() == 2
    src = spark.createDataFrame([(1, None), (2, 5), (2, 5)], "a long, b long")
    tgt = spark.createDataFrame([(1, None)], "a long, b long")
    assert [tuple(r) for r in C.missing_keys(src, tgt, [("a", "a"), ("b", "b")]).collect()] == [(2, 5)]


def test_expected_values_status(spark):
    roster = spark.createDataFrame([(1, False), (1, True), (2, False), (3, None)], "id long, is_active boolean")
    exp = spark.createDataFrame([(1, True), (2, False), (2, False), (3, True), (9, True)],
                                "id long, expected_is_active boolean")
    out = {(r.id, r.expected_is_active): (r.matching_rows, r.mismatching_rows, r.status)
           for r in C.expected_values(roster, exp, "id", "is_active", "expected_is_active").collect()}
    assert out == {(1, True): (1, 1, "failed"), (2, False): (1, 0, "passed"), (3, True): (0, 1, "failed"),
                   (9, True): (0, 0, "missing")}


def test_counts_equal_but_multisets_differ(spark):
    a = spark.createDataFrame([("a",), ("a",), ("b",)], "v string")
    b = spark.createDataFrame([("a",), ("b",), ("b",)], "v string")
    assert C.count_comparison("t", a, b).first().status == "passed"
    diff = D.missing_unexpected(a, b).first()
    assert (diff.missing_rows, diff.unexpected_rows) == (1, 1)
    assert C.not_empty(a).first().violations == 0
    assert C.not_empty(spark.createDataFrame([], "v string")).first().violations == 1


def test_compare_datasets_structure_then_cells(spark):
    e = spark.createDataFrame([("x", 1.0), ("y", 2.0)], "k string, v double")
    a = spark.createDataFrame([("x", 1.0 + 1e-9), ("y", 2.5)], "k string, v double")
    cells = D.compare_datasets(e, a, ["k"]).collect()
    assert [(r.kind, r.k, r.expected, r.actual) for r in cells] == [("cell", "y", "2.0", "2.5")]
    shorter = spark.createDataFrame([("x", 1.0)], "k string, v double")
    kinds = [r.kind for r in D.compare_datasets(e, shorter, ["k"]).collect()]
    assert kinds == ["row_count"]
    renamed = a.withColumnRenamed("v", "w")
    kinds = sorted(r.kind for r in D.compare_datasets(e, renamed, ["k"]).collect())
    assert kinds == ["extra_column", "missing_column"]


def test_contract_fuses_rules_and_skips_missing_columns(spark):
    mart = spark.createDataFrame([("Clinic", dt.date(2025, 1, 2), -1.0, "2025-01"),
                                  ("Clinic", dt.date(2025, 1, 2), 20.0, "2025-02"),
                                  (None, dt.date(2025, 2, 3), None, "2025-02")],
                                 "facility_type string, visit_date date, v double, partition_date string")
    rules = [Rule(1, "m", "not_empty"), Rule(2, "m", "not_null", "facility_type"),
             Rule(3, "m", "unique", "facility_type,visit_date"),
             Rule(4, "m", "allowed_values", "facility_type", allowed_values=("Clinic",)),
             Rule(5, "m", "value_range", "v", min_value=0.0), Rule(6, "m", "partition", "partition_date",
                                                                   derivation="month:visit_date"),
             Rule(7, "m", "not_null", "absent"), Rule(8, "m", "row_count"),
             Rule(9, "m", "partition", None, derivation="month:visit_date")]
    reference = mart.limit(1)
    out = {r.rule_id: (r.violations, r.status) for r in evaluate_rules(mart, rules, reference).collect()}
    assert out == {1: (0, "passed"), 2: (1, "failed"), 3: (1, "failed"), 4: (1, "failed"), 5: (1, "failed"),
                   6: (1, "failed"), 7: (None, "skipped"), 8: (2, "failed"), 9: (None, "skipped")}
    empty = spark.createDataFrame([], mart.schema)
    out = {r.rule_id: r.violations for r in evaluate_rules(empty, rules[:6]).collect()}
    assert out == {1: 1, 2: 0, 3: 0, 4: 0, 5: 0, 6: 0}


def test_contract_row_rules_take_one_scan(spark):
    mart = spark.range(10).select(F.col("id").cast("double").alias("v"), F.lit("a").alias("t"))
    rules = [Rule(1, "m", "not_null", "v"), Rule(2, "m", "value_range", "v", 0.0, 5.0),
             Rule(3, "m", "allowed_values", "t", allowed_values=("a",))]
    plan = evaluate_rules(mart, rules)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") == 1


def test_passthrough_mismatches_by_key(spark):
    src = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0)], "k int, x string, y double")
    tgt = spark.createDataFrame([(1, "a", 1.0), (2, "B", None), (4, "d", 4.0)], "k int, x2 string, y2 double")
    out = {(r.source_column, r.target_column): r.mismatches
           for r in D.passthrough_mismatches(src, tgt, ["k"], [("x", "x2"), ("y", "y2")]).collect()}
    assert out == {("x", "x2"): 3, ("y", "y2"): 2}


def test_optional_parquet_read(spark, tmp_path):
    from wardcheck.sources import read_parquet_optional
    assert read_parquet_optional(spark, str(tmp_path / "absent")) is None
    spark.range(3).write.parquet(str(tmp_path / "present"))
    assert read_parquet_optional(spark, str(tmp_path / "present")).count() == 3

"""Column expressions and row filters on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from wardcheck.functions import (csv_field, decimal_text, full_name_clean, full_name_concat,
                                 html_unescape, mean_half_even, mean_half_up, month_key, strip_ws,
                                 underscore_key)
from wardcheck.operators.transforms import (coerce_columns, filter_after_timestamp, filter_by_date_column,
                                            filter_date_scope, filter_trailing_days, first_k,
                                            select_rename, stringify_columns)


def test_means_round_half_up_on_exact_quotient(spark):
    df = spark.createDataFrame([(297, 8), (41, 40), (6031, 201), (-297, 8), (5, 0), (1, 3)], "s long, n long")
    out = df.select(mean_half_up(F.col("s"), F.col("n")).alias("up"),
                    mean_half_even(F.col("s"), F.col("n")).alias("even")).collect()
    assert [r.up for r in out] == [Decimal("37.13"), Decimal("1.03"), Decimal("30.00"), Decimal("-37.13"),
                                   None, Decimal("0.33")]
    assert [r.even for r in out] == [Decimal("37.12"), Decimal("1.02"), Decimal("30.00"), Decimal("-37.12"),
                                     None, Decimal("0.33")]


def test_means_of_large_groups_are_not_rounded_twice(spark):
    # 2,000,001 visits whose mean lies a hair below a rounding tie.
    n = 2_000_001
    s = 37 * n + n // 8 - 1
    row = spark.createDataFrame([(s, n)], "s long, n long").select(
        mean_half_up(F.col("s"), F.col("n")).alias("m")).first()
    exact = Decimal(s) / Decimal(n)
    assert row.m == exact.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def test_keys_names_and_text(spark):
    # Invented names, made up for the test.
    df = spark.createDataFrame([("Urgent Care", dt.date(2025, 11, 2), " Ann", "Lee\t"),
                                (None, dt.date(2025, 1, 31), None, "Ng")],
                               "t string, d date, first string, last string")
    out = df.select(underscore_key("t").alias("u"), month_key("d").alias("m"),
                    full_name_clean("first", "last").alias("clean"),
                    full_name_concat("first", "last").alias("raw")).collect()
    assert out[0].u == "Urgent_Care" and out[1].u is None
    assert [r.m for r in out] == ["2025-11", "2025-01"]
    assert [r.clean for r in out] == ["Ann Lee", "Ng"]
    assert [r.raw for r in out] == [" Ann Lee\t", " Ng"]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    df = spark.createDataFrame([(" \t a  b 　\n",), ("",), (None,)], "s string")
    assert [r.s for r in df.select(strip_ws("s").alias("s")).collect()] == ["a  b", "", None]


def test_entities_decode_once(spark):
    df = spark.createDataFrame([("a&amp;lt;b &lt;c&gt; &quot;q&quot; it&#39;s&nbsp;x",)], "s string")
    assert df.select(html_unescape("s").alias("s")).first().s == "a&lt;b <c> \"q\" it's x"


def test_csv_fields_and_decimal_text(spark):
    df = spark.createDataFrame([("plain", Decimal("58.00")), ('a,"b"', Decimal("37.50")),
                                ("line\nbreak", Decimal("100.00"))], "s string, d decimal(23,2)")
    out = df.select(csv_field("s").alias("f"), decimal_text("d").alias("t")).collect()
    assert [r.f for r in out] == ["plain", '"a,""b"""', '"line\nbreak"']
    assert [r.t for r in out] == ["58", "37.5", "100"]


def test_time_filters(spark):
    rows = [(dt.datetime(2000, 11, 1, 0, 0, 0),), (dt.datetime(2000, 11, 1, 0, 0, 1),),
            (dt.datetime(2009, 12, 31, 23, 59, 59),), (dt.datetime(2010, 1, 1, 0, 0, 0),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    after = [r.ts for r in filter_after_timestamp(df, "ts", "2000-11-01 00:00:00").collect()]
    assert dt.datetime(2000, 11, 1) not in after and dt.datetime(2000, 11, 1, 0, 0, 1) in after
    scoped = [r.ts for r in filter_date_scope(df, "ts", "2009-12-31").collect()]
    assert dt.datetime(2009, 12, 31, 23, 59, 59) in scoped and dt.datetime(2010, 1, 1) not in scoped


def test_date_scope_filter_reaches_the_scan(spark, tmp_path):
    path = str(tmp_path / "v")
    spark.createDataFrame([(dt.datetime(2009, 1, 1),)], "ts timestamp_ntz").write.parquet(path)
    plan = filter_date_scope(spark.read.parquet(path), "ts", "2009-12-31")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters" in plan and "LessThan(ts" in plan


def test_trailing_days_and_day_slice(spark):
    days = [dt.date(2025, 11, d) for d in range(10, 23)]
    df = spark.createDataFrame([(d, "x") for d in days], "visit_date date, k string")
    kept = sorted(r.visit_date for r in filter_trailing_days(df, "visit_date", 7).collect())
    assert kept == days[-7:]
    assert filter_by_date_column(df, "2025-11-12").count() == 1
    ts = spark.createDataFrame([(dt.datetime(2025, 11, 12, 13, 0),)], "Event_DATE timestamp_ntz")
    assert filter_by_date_column(ts, "2025-11-12").count() == 1
    text = spark.createDataFrame([("2025-11-12",)], "k string")
    assert filter_by_date_column(text, "2025-11-12", "k").count() == 1


def test_coercions_rename_stringify_and_first_k(spark):
    df = spark.createDataFrame([("3.0", "x ", None), ("3.7", " y", 1.5), ("abc", "z", 2.0)],
                               "n string, s string, f double")
    coerced = coerce_columns(df, {"n": "int", "missing": "int", "f": "float"}).collect()
    assert [r.n for r in coerced] == [3, None, None]
    renamed = select_rename(df, {"s": "name", "n": "number"})
    assert renamed.columns == ["name", "number"]
    assert [r.f for r in stringify_columns(df).collect()] == ["", "1.5", "2.0"]
    ranked = first_k(spark.createDataFrame([(3,), (None,), (1,), (2,)], "k int"), ["k"], 3).collect()
    assert [(r.rank, r.k) for r in ranked] == [(1, 1), (2, 2), (3, 3)]

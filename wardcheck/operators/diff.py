"""Dataset comparisons: multiset row differences and keyed cell differences.

Rows are never compared by position: Spark frames have no order.  Exact equality is a
multiset comparison of whole rows; tolerant comparison needs a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.functions import status

# The float tolerance of the comparisons: |a - e| <= ATOL + RTOL * |e|.
RTOL = 1e-5
ATOL = 1e-8


def copy_counts(expected: DataFrame, actual: DataFrame, columns: list[str] | None = None
                ) -> DataFrame:
    """Per distinct row (null equals null): ``expected_copies`` and ``actual_copies``.

    One shuffle of the tagged union; partial aggregation collapses repeats in each task.
    """
    cols = columns or expected.columns
    e = expected.select(*cols, F.lit(1).alias("_e"), F.lit(0).alias("_a"))
    a = actual.select(*cols, F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    return (e.unionByName(a).groupBy(*cols)
            .agg(F.sum("_e").cast("bigint").alias("expected_copies"),
                 F.sum("_a").cast("bigint").alias("actual_copies")))


def multiset_differences(expected: DataFrame, actual: DataFrame,
                         columns: list[str] | None = None) -> DataFrame:
    """Distinct rows whose number of copies differs between the two sides."""
    return copy_counts(expected, actual, columns).where(
        F.col("expected_copies") != F.col("actual_copies"))


def missing_unexpected(expected: DataFrame, actual: DataFrame,
                       columns: list[str] | None = None) -> DataFrame:
    """One row: ``missing_rows`` (expected copies without an actual copy) and
    ``unexpected_rows`` (actual copies without an expected copy)."""
    counts = copy_counts(expected, actual, columns)
    diff = F.col("expected_copies") - F.col("actual_copies")
    return counts.agg(
        F.coalesce(F.sum(F.greatest(diff, F.lit(0))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.greatest(-diff, F.lit(0))), F.lit(0)).cast("bigint").alias("unexpected_rows"))


def recomputation_summary(name: str, expected: DataFrame, actual: DataFrame,
                          columns: list[str]) -> DataFrame:
    s = missing_unexpected(expected, actual, columns)
    return s.select(F.lit(name).alias("mart"), "missing_rows", "unexpected_rows",
                    status(F.col("missing_rows") + F.col("unexpected_rows")).alias("status"))


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                           T.DoubleType, T.DecimalType))


def _differs(e: F.Column, a: F.Column, numeric: bool) -> F.Column:
    """Numbers are equal within the tolerance; NaN and infinities only equal themselves."""
    if not numeric:
        return ~e.eqNullSafe(a)
    ed, ad = e.cast("double"), a.cast("double")
    close = (F.abs(ed) < F.lit(float("inf"))) & (F.abs(ad - ed) <= F.lit(ATOL) + F.lit(RTOL) * F.abs(ed))
    return ~(ed.eqNullSafe(ad) | F.coalesce(close, F.lit(False)))


def compare_datasets(expected: DataFrame, actual: DataFrame, keys: list[str]) -> DataFrame:
    """Structural and cell-level differences of two datasets.

    Structure first: ``missing_column`` / ``extra_column`` per column name, else
    ``row_count`` when the counts differ.  Only when the structure matches are rows
    matched on ``keys`` (null equals null) and each differing value reported as kind
    ``cell``; numbers differ when they are further apart than ``ATOL + RTOL *
    |expected|``, or when exactly one is null.  A key that one side lacks is reported for
    every column, also where the value is null.  Keys held by several rows on either side
    are reported as ``duplicate_key`` instead.

    Both sides are grouped by key in one shuffle, which also gives the counts.
    Output: ``kind, <keys...>, column_name, expected, actual`` with values as text.
    """
    text = F.lit(None).cast("string")
    different = [("missing_column", c) for c in expected.columns if c not in actual.columns]
    different += [("extra_column", c) for c in actual.columns if c not in expected.columns]
    if different:
        key_types = [T.StructField(k, expected.schema[k].dataType) for k in keys]
        texts = [T.StructField(n, T.StringType()) for n in ("column_name", "expected", "actual")]
        return expected.sparkSession.createDataFrame(
            [(kind, *([None] * len(keys)), c, None, None) for kind, c in different],
            T.StructType([T.StructField("kind", T.StringType()), *key_types, *texts]))

    values = [c for c in expected.columns if c not in keys]
    # Value columns get plain names, so that none can clash with those used here.
    e = expected.select(*keys, F.struct(F.lit(1).alias("there"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(values)])
                        .alias("_e"))
    a = actual.select(*keys, F.struct(F.lit(1).alias("there"), *[F.col(c).alias(f"v{i}") for i, c in enumerate(values)])
                      .alias("_a"))
    grouped = e.unionByName(a, allowMissingColumns=True) \
        .groupBy(*keys).agg(F.count("_e").alias("_ne"), F.count("_a").alias("_na"),
                            F.first("_e", ignorenulls=True).alias("_e"), F.first("_a", ignorenulls=True).alias("_a"))
    totals = grouped.agg(F.coalesce(F.sum("_ne"), F.lit(0)).alias("e"), F.coalesce(F.sum("_na"), F.lit(0)).alias("a"))
    counts = totals.where("e != a").select(
        F.lit("row_count").alias("kind"), *[F.lit(None).cast(expected.schema[k].dataType).alias(k) for k in keys],
        text.alias("column_name"), F.col("e").cast("string").alias("expected"), F.col("a").cast("string").alias("actual"))

    one_sided = (F.col("_ne") == 0) | (F.col("_na") == 0)
    cells = []
    for i, c in enumerate(values):
        numeric = _numeric(expected.schema[c].dataType) and _numeric(actual.schema[c].dataType)
        ev, av = F.col(f"_e.v{i}"), F.col(f"_a.v{i}")
        cells.append(F.when(one_sided | _differs(ev, av, numeric), F.struct(
            F.lit("cell").alias("kind"), F.lit(c).alias("column_name"), ev.cast("string").alias("expected"),
            av.cast("string").alias("actual"))))
    repeated = F.struct(F.lit("duplicate_key").alias("kind"), text.alias("column_name"), text.alias("expected"),
                        text.alias("actual"))
    found = F.when((F.col("_ne") > 1) | (F.col("_na") > 1), F.array(repeated)) \
        .otherwise(F.filter(F.array(*cells), lambda x: x.isNotNull()))
    same_size = totals.select(F.col("e") == F.col("a")).scalar()
    rows = grouped.where(same_size).select(*keys, F.explode(found).alias("_d"))
    return rows.select("_d.kind", *keys, "_d.column_name", "_d.expected", "_d.actual").unionByName(counts)


def passthrough_mismatches(source: DataFrame, target: DataFrame, keys: list[str],
                           rules: list[tuple[str, str]]) -> DataFrame:
    """Per ``(source_column, target_column)`` rule: rows whose values differ when the two
    frames are matched on ``keys`` (full outer join, null-safe on values).

    A key present on one side only counts as a mismatch for every rule.  Output:
    ``source_column, target_column, mismatches``, one row per rule, in one pass over
    the join.
    """
    s = source.select(*keys, *[F.col(c).alias(f"_s{i}") for i, (c, _) in enumerate(rules)])
    t = target.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                      *[F.col(c).alias(f"_t{i}") for i, (_, c) in enumerate(rules)])
    cond = None
    for k in keys:
        c = s[k].eqNullSafe(t[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = s.join(t, cond, "full")
    counts = joined.agg(*[F.coalesce(F.sum(F.when(~F.col(f"_s{i}").eqNullSafe(F.col(f"_t{i}")), 1)
                                           .otherwise(0)), F.lit(0)).cast("bigint").alias(f"_m{i}")
                          for i in range(len(rules))])
    pairs = ", ".join(f"'{a}', '{b}', _m{i}" for i, (a, b) in enumerate(rules))
    return counts.selectExpr(f"stack({len(rules)}, {pairs}) as (source_column, target_column, mismatches)")

"""Data-quality checks over any DataFrame.

Each check returns a lazy DataFrame: either the offending rows or values (empty means the
check passes) or a summary with a ``violations`` count.  Counting checks over many
columns are fused into a single aggregate, so they scan the data once; nothing is
collected to the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.functions import count_where, is_missing, status


def _stack(df: DataFrame, names: list[str], value_exprs: list[F.Column], key: str,
           value: str) -> DataFrame:
    """Unpivot one aggregate row into ``(key, value)`` rows."""
    agg = df.agg(*[e.alias(f"_v{i}") for i, e in enumerate(value_exprs)])
    pairs = ", ".join(f"'{n}', _v{i}" for i, n in enumerate(names))
    return agg.selectExpr(f"stack({len(names)}, {pairs}) as ({key}, {value})")


def duplicate_rows(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per key (or whole row) held more than once, with ``copies``.

    Nulls are equal to each other.  Partial aggregation counts copies inside each task
    first, so a key held by a large share of the rows does not overload one task.
    """
    cols = keys or df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def surplus_copies(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row with ``violations`` = second and later copies of each key."""
    dups = duplicate_rows(df, keys)
    return dups.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint")
                    .alias("violations"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, nulls, status)`` per column; NaN counts as missing."""
    fields = df.schema.fields
    out = _stack(df, [f.name for f in fields],
                 [count_where(is_missing(f.name, f.dataType)) for f in fields],
                 "column_name", "nulls")
    return out.select(F.lit(table_name).alias("table_name"), "column_name",
                      F.col("nulls").cast("bigint").alias("nulls"), status(F.col("nulls")).alias("status"))


def value_ranges(df: DataFrame, bounds: dict[str, tuple[object, object]]) -> DataFrame:
    """``(column_name, below, above, status)`` for inclusive bounds; nulls pass.

    A bound of None is not checked.  NaN is neither below nor above.
    """
    names, exprs = [], []
    for name, (lo, hi) in bounds.items():
        c = F.col(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast("double"))
        below = count_where(c < F.lit(lo)) if lo is not None else F.lit(0).cast("bigint")
        above = count_where(c > F.lit(hi)) if hi is not None else F.lit(0).cast("bigint")
        names.append(name)
        exprs.append(F.struct(below.alias("below"), above.alias("above")))
    out = _stack(df, names, exprs, "column_name", "r")
    return out.select("column_name", F.col("r.below").alias("below"), F.col("r.above").alias("above"),
                      status(F.col("r.below") + F.col("r.above")).alias("status"))


def allowed_value_offenders(df: DataFrame, column: str, allowed: list) -> DataFrame:
    """Distinct values outside ``allowed`` with their row counts; null fails unless listed."""
    values = [v for v in allowed if v is not None]
    null_ok = any(v is None for v in allowed)
    ok = F.coalesce(F.col(column).isin(values), F.lit(null_ok))
    return df.where(~ok).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def between_failures(df: DataFrame, column: str, low, high) -> DataFrame:
    """Rows whose value is missing or outside ``[low, high]``: nulls fail."""
    c = F.col(column)
    return df.where(~F.coalesce(c.between(F.lit(low), F.lit(high)), F.lit(False)))


def full_match_pattern(pattern: str) -> str:
    """A regular expression compiled with Unicode classes that must match the whole value.

    ``\\w`` and friends cover non-ASCII letters and digits, and a final ``$`` means the
    very end of the value, not the end before a trailing newline.
    """
    body = pattern[1:] if pattern.startswith("^") else pattern
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    return f"(?U)^(?:{body})\\z"


def regex_failures(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Rows whose value is missing or does not match ``pattern`` as a whole."""
    return df.where(~F.coalesce(F.col(column).rlike(full_match_pattern(pattern)), F.lit(False)))


def schema_differences(spark: SparkSession, actual: list[str], expected: DataFrame,
                       list_column: str) -> DataFrame:
    """Positions (1-based) where ordered column names differ from an expected list.

    ``expected`` is a one-row frame holding the list in ``list_column``; the actual
    names come from a schema, which is metadata and small.
    """
    exp = expected.select(F.posexplode(list_column).alias("pos", "expected")) \
        .select((F.col("pos") + 1).cast("int").alias("position"), "expected")
    act = spark.createDataFrame([(i + 1, n) for i, n in enumerate(actual)],
                                "position int, actual string")
    joined = exp.join(act, "position", "full")
    return (joined.where(~F.col("expected").eqNullSafe(F.col("actual")))
            .select("position", "expected", "actual"))


def foreign_key_orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null reference has no parent row."""
    keys = parent.select(F.col(pk).alias("_pk"))
    return child.where(F.col(fk).isNotNull()).join(keys, F.col(fk) == keys["_pk"], "left_anti")


def missing_keys(source: DataFrame, target: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Distinct source keys absent from the target, comparing null-safely.

    ``pairs`` maps source key columns to target key columns; one direction only.
    """
    src = source.select(*[F.col(s) for s, _ in pairs]).distinct()
    tgt = target.select(*[F.col(t).alias(f"_t{i}") for i, (_, t) in enumerate(pairs)])
    cond = None
    for i, (s, _) in enumerate(pairs):
        c = src[s].eqNullSafe(tgt[f"_t{i}"])
        cond = c if cond is None else cond & c
    return src.join(tgt, cond, "left_anti")


def expected_values(df: DataFrame, expectations: DataFrame, key: str, column: str,
                    expected_column: str) -> DataFrame:
    """Per distinct expectation: matching and mismatching rows and a status.

    ``passed`` when some row with the key has the expected value (null-safe) and none
    differs; ``missing`` when no row has the key; otherwise ``failed``.
    """
    exp = expectations.select(key, expected_column).distinct()
    rows = df.select(F.col(key).alias("_k"), F.col(column).alias("_v"))
    joined = exp.join(rows, exp[key] == rows["_k"], "left")
    match = F.col("_v").eqNullSafe(F.col(expected_column))
    out = joined.groupBy(key, expected_column).agg(
        count_where(F.col("_k").isNotNull() & match).alias("matching_rows"),
        count_where(F.col("_k").isNotNull() & ~match).alias("mismatching_rows"))
    return out.withColumn(
        "status",
        F.when((F.col("matching_rows") == 0) & (F.col("mismatching_rows") == 0), F.lit("missing"))
        .when((F.col("matching_rows") > 0) & (F.col("mismatching_rows") == 0), F.lit("passed"))
        .otherwise(F.lit("failed")))


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def count_comparison(name: str, source: DataFrame, target: DataFrame) -> DataFrame:
    """``(table_name, source_rows, target_rows, status)`` for two row counts.

    Both counts come from one aggregate over the tagged union of the two inputs, which
    reads no columns at all.
    """
    tagged = (source.select(F.lit(1).alias("_s"), F.lit(0).alias("_t"))
              .unionByName(target.select(F.lit(0).alias("_s"), F.lit(1).alias("_t"))))
    counts = tagged.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("source_rows"),
                        F.coalesce(F.sum("_t"), F.lit(0)).cast("bigint").alias("target_rows"))
    return counts.select(F.lit(name).alias("table_name"), "source_rows", "target_rows",
                         F.when(F.col("source_rows") == F.col("target_rows"), F.lit("passed"))
                         .otherwise(F.lit("failed")).alias("status"))


def not_empty(df: DataFrame) -> DataFrame:
    """One row with ``violations`` 1 when ``df`` has no rows; reads at most one row."""
    return df.limit(1).agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint")
                           .alias("violations"))


def missing_columns(columns: list[str], required: list[str]) -> list[str]:
    """Required names absent from ``columns`` (exact comparison), in required order."""
    present = set(columns)
    seen, out = set(), []
    for name in required:
        if name not in present and name not in seen:
            seen.add(name)
            out.append(name)
    return out


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def column_ref(name: str) -> F.Column:
    """A column reference that also works for names with spaces or dots."""
    return F.col(name if _IDENT.match(name) else f"`{name}`")

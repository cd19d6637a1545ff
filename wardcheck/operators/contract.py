"""Rule contracts: evaluate stored quality rules of a dataset as passed, failed or skipped.

Rules live in a configuration table (``rule_id, dataset, check_name, column_name,
min_value, max_value, allowed_values, derivation, tags``).  All row-level rules of a
dataset are compiled into the expressions of **one** aggregate, so the dataset is
scanned once for them; key uniqueness needs its own grouping and a row-count rule
compares with a reference dataset.  A rule naming a column the dataset lacks, or
missing the column, derivation or pattern its check needs, is ``skipped`` with null
violations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.functions import count_where, is_missing, month_key, underscore_key
from wardcheck.operators.checks import column_ref, full_match_pattern

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])


@dataclass(frozen=True)
class Rule:
    rule_id: int | None
    dataset: str
    check_name: str
    column_name: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed_values: tuple | None = None
    derivation: str | None = None

    def incomplete(self) -> bool:
        """True when the rule lacks what its check needs (a column, a derivation or a
        pattern); such a rule cannot be evaluated and is skipped."""
        needs_column = self.check_name in ("not_null", "allowed_values", "value_range", "between",
                                           "regex", "partition")
        if needs_column and not self.column_name:
            return True
        if self.check_name == "partition" and (not self.derivation or ":" not in self.derivation):
            return True
        return self.check_name == "regex" and not self.derivation

    def columns(self) -> list[str]:
        """Every column the rule reads."""
        cols = []
        if self.column_name and self.check_name != "schema":
            cols += [c.strip() for c in self.column_name.split(",")]
        if self.check_name == "partition" and self.derivation and ":" in self.derivation:
            cols.append(self.derivation.split(":", 1)[1])
        return cols


def load_rules(rules: DataFrame, datasets: list[str], tags: list[str] | None = None) -> list[Rule]:
    """Rules of the given datasets whose tags overlap ``tags`` (all rules if None).

    The rules table is configuration of bounded size, so it is collected.
    """
    selected = rules.where(F.col("dataset").isin(datasets))
    if tags is not None:
        selected = selected.where(F.arrays_overlap("tags", F.array(*[F.lit(t) for t in tags])))
    out = []
    for r in selected.orderBy("rule_id").collect():
        out.append(Rule(r["rule_id"], r["dataset"], r["check_name"], r["column_name"],
                        r["min_value"], r["max_value"],
                        tuple(r["allowed_values"]) if r["allowed_values"] is not None else None,
                        r["derivation"]))
    return out


def _derived(derivation: str) -> F.Column:
    kind, source = derivation.split(":", 1)
    if kind == "month":
        return month_key(column_ref(source))
    if kind == "underscore":
        return underscore_key(column_ref(source))
    raise ValueError(f"unknown derivation {derivation!r}")


def _row_rule_expr(rule: Rule, df: DataFrame) -> F.Column | None:
    """Aggregate expression counting the rule's violations, or None if not row-level."""
    name = rule.check_name
    if name == "not_empty":
        return F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).cast("bigint")
    if name == "not_null":
        return count_where(is_missing(column_ref(rule.column_name),
                                      df.schema[rule.column_name].dataType))
    if name == "allowed_values":
        values = [v for v in (rule.allowed_values or ()) if v is not None]
        null_ok = any(v is None for v in (rule.allowed_values or ()))
        return count_where(~F.coalesce(column_ref(rule.column_name).isin(values), F.lit(null_ok)))
    if name == "value_range":
        c = column_ref(rule.column_name).cast("double")
        c = F.nanvl(c, F.lit(None).cast("double"))
        expr = F.lit(0).cast("bigint")
        if rule.min_value is not None:
            expr = expr + count_where(c < F.lit(rule.min_value))
        if rule.max_value is not None:
            expr = expr + count_where(c > F.lit(rule.max_value))
        return expr
    if name == "between":
        c = column_ref(rule.column_name)
        lo = F.lit(rule.min_value) if rule.min_value is not None else None
        hi = F.lit(rule.max_value) if rule.max_value is not None else None
        inside = F.lit(True)
        if lo is not None:
            inside = inside & (c >= lo)
        if hi is not None:
            inside = inside & (c <= hi)
        return count_where(~F.coalesce(inside & c.isNotNull(), F.lit(False)))
    if name == "regex":
        pattern = full_match_pattern(rule.derivation)
        return count_where(~F.coalesce(column_ref(rule.column_name).rlike(pattern), F.lit(False)))
    if name == "partition":
        part = column_ref(rule.column_name).cast("string")
        return count_where(~_derived(rule.derivation).eqNullSafe(part))
    return None


def _schema_violations(rule: Rule, df: DataFrame) -> int:
    expected = list(rule.allowed_values or ())
    actual = df.columns
    n = max(len(expected), len(actual))
    return sum(1 for i in range(n)
               if (expected[i] if i < len(expected) else None) != (actual[i] if i < len(actual) else None))


def _result(rule: Rule, violations: F.Column) -> F.Column:
    return F.struct(F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                    F.lit(rule.dataset).alias("dataset"), F.lit(rule.check_name).alias("check_name"),
                    F.lit(rule.column_name).cast("string").alias("column_name"),
                    violations.cast("bigint").alias("violations"))


def evaluate_rules(df: DataFrame, rules: list[Rule], reference: DataFrame | None = None
                   ) -> DataFrame:
    """One result row per rule: ``rule_id, dataset, check_name, column_name, violations,
    status``.

    ``reference`` is the dataset a ``row_count`` rule compares with (for a mart, the
    mart recomputed from its sources).
    """
    spark = df.sparkSession
    fused, parts = [], []
    for rule in rules:
        if rule.incomplete() or any(c not in df.columns for c in rule.columns()):
            parts.append(spark.range(1).select(_result(rule, F.lit(None)).alias("r")))
            continue
        if rule.check_name == "schema":
            parts.append(spark.range(1).select(_result(rule, F.lit(_schema_violations(rule, df))).alias("r")))
            continue
        if rule.check_name == "unique":
            keys = rule.columns() or df.columns
            dups = (df.groupBy(*[column_ref(k) for k in keys]).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1))
            parts.append(dups.agg(_result(rule, F.coalesce(F.sum(F.col("_n") - 1), F.lit(0))).alias("r")))
            continue
        if rule.check_name == "row_count":
            if reference is None:
                parts.append(spark.range(1).select(_result(rule, F.lit(None)).alias("r")))
                continue
            tagged = (df.select(F.lit(1).alias("_d"), F.lit(0).alias("_x"))
                      .unionByName(reference.select(F.lit(0).alias("_d"), F.lit(1).alias("_x"))))
            diff = F.abs(F.coalesce(F.sum("_d"), F.lit(0)) - F.coalesce(F.sum("_x"), F.lit(0)))
            parts.append(tagged.agg(_result(rule, diff).alias("r")))
            continue
        expr = _row_rule_expr(rule, df)
        if expr is None:
            raise ValueError(f"unknown check {rule.check_name!r}")
        fused.append(_result(rule, expr))
    if fused:
        # Every row-level rule of the dataset in one aggregate: a single scan.
        parts.insert(0, df.agg(F.array(*fused).alias("_all")).select(F.explode("_all").alias("r")))
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "r.rule_id", "r.dataset", "r.check_name", "r.column_name", "r.violations",
        F.when(F.col("r.violations").isNull(), F.lit("skipped"))
        .when(F.col("r.violations") == 0, F.lit("passed")).otherwise(F.lit("failed")).alias("status"))

"""Insert-only merges, key resolution, validation before append and cascading deletes.

A merge compares the batch with the target *as it was before the merge*: a new key sent
twice in one batch is inserted twice, and rows of keys already present are ignored even
when their attributes changed.  A separate duplicate check reports such repeats; the
merge never drops them silently.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardcheck.functions import count_where
from wardcheck.operators.keys import assign_dense_ids, max_id
from wardcheck.workspace import checkpoint_dir


@dataclass(frozen=True)
class Constraints:
    """Column rules a table enforces on insert: not-null columns and character limits."""

    not_null: tuple[str, ...]
    max_length: tuple[tuple[str, int], ...] = ()

    def violations(self) -> list[tuple[str, str, object]]:
        """(rule, column, predicate) triples; a predicate is true on a breaking row."""
        out = [("not_null", c, F.col(c).isNull()) for c in self.not_null]
        # A null counts only under not_null, so the length predicate is false on null.
        out += [("max_length", c, F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)))
                for c, n in self.max_length]
        return out

    def valid(self) -> F.Column:
        cond = F.lit(True)
        for _, _, broken in self.violations():
            cond = cond & ~broken
        return cond


def split_valid(df: DataFrame, constraints: Constraints) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with the list of broken ``rule:column``)."""
    reasons = F.filter(F.array(*[F.when(p, F.lit(f"{r}:{c}")) for r, c, p in
                                 constraints.violations()]), lambda x: x.isNotNull())
    valid = df.where(constraints.valid())
    rejected = df.where(~constraints.valid()).withColumn("broken_rules", reasons)
    return valid, rejected


def constraint_summary(df: DataFrame, table_name: str, constraints: Constraints) -> DataFrame:
    """One row per rule and column with its number of breaking rows, in one pass."""
    rules = constraints.violations()
    counts = df.agg(*[count_where(p).alias(f"_{i}") for i, (_, _, p) in enumerate(rules)])
    stack = ", ".join(f"'{r}', '{c}', _{i}" for i, (r, c, _) in enumerate(rules))
    return counts.selectExpr(
        f"stack({len(rules)}, {stack}) as (rule, column_name, violations)"
    ).select(F.lit(table_name).alias("table_name"), "rule", "column_name", "violations")


def constraint_rejects(df: DataFrame, table_name: str, constraints: Constraints) -> DataFrame:
    """Every breaking row once per rule it breaks, tagged with table, rule and column."""
    tagged = df.withColumn("_broken", F.array(*[
        F.when(p, F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name")))
        for r, c, p in constraints.violations()]))
    return (tagged.select("*", F.explode(F.filter("_broken", lambda x: x.isNotNull())).alias("_b"))
            .select(F.lit(table_name).alias("table_name"), "_b.rule", "_b.column_name",
                    F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
            )


def new_key_rows(batch: DataFrame, target: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
    """Batch rows whose key matches no target row (``left_anti``, null never matches).

    An anti-join does not need distinct keys, and with plain shuffles on both sides
    adaptive execution can broadcast a small target or split a frequent key.
    """
    target_keys = target.select(*[F.col(t).alias(b) for b, t in keys])
    return batch.join(target_keys, [b for b, _ in keys], "left_anti")


def merge_insert_only(batch: DataFrame, target: DataFrame, keys: list[tuple[str, str]],
                      constraints: Constraints, order_columns: list[str],
                      id_column: str = "id") -> tuple[DataFrame, DataFrame]:
    """Rows to append to ``target`` and rows quarantined, for an insert-only merge.

    ``keys`` pairs batch columns with target columns.  Valid batch rows with an unseen
    key get dense new ids above the target's maximum, in ``order_columns`` order.
    """
    valid, rejected = split_valid(batch, constraints)
    fresh = new_key_rows(valid, target, keys)
    inserted = assign_dense_ids(fresh, order_columns, max_id(target, id_column), id_column)
    return inserted, rejected


def resolve_keys(facts: DataFrame, dimensions: list[tuple[str, DataFrame, str, str]],
                 materialize: bool = True) -> tuple[DataFrame, DataFrame]:
    """Swap natural ids for surrogate ids, like inner joins, and list the unresolved rows.

    ``dimensions`` holds ``(fact column, dimension, natural key column, surrogate id
    column)``.  A natural id held by two dimension rows yields one row per match; a
    null id never matches.  The second frame lists each fact row that misses some
    dimension once, with ``unresolved`` naming the failing fact columns.

    One left join per dimension serves both outputs, so the facts are joined only once
    per dimension.  The last dimension is joined first: name the largest last, and the facts
    are shuffled for it before further columns make them wider.  Each fact row is tagged
    first, so that a row repeated by a multiple match on one side is listed once when the
    other side fails.  With ``materialize`` the joined rows are checkpointed once, so the resolved rows, the
    unresolved list and later validation do not repeat the joins.
    """
    joined = facts.withColumn("_row", F.monotonically_increasing_id())
    found = [(fact_col, F.col(f"_s{i}")) for i, (fact_col, *_) in enumerate(dimensions)]
    for i, (fact_col, dim, natural, surrogate) in reversed(list(enumerate(dimensions))):
        pairs = dim.select(F.col(natural).alias(f"_n{i}"), F.col(surrogate).alias(f"_s{i}"))
        joined = joined.join(pairs, joined[fact_col] == pairs[f"_n{i}"], "left").drop(f"_n{i}")
    all_found = F.lit(True)
    for _, s in found:
        all_found = all_found & s.isNotNull()
    # Only unresolved rows are listed with their natural ids; the others needn't store them.
    joined = joined.withColumns({c: F.when(~all_found, F.col(c)) for c, _ in found})
    if materialize:
        checkpoint_dir(facts.sparkSession)
        joined = joined.checkpoint(eager=True)
    resolved = joined.where(all_found).select(
        *[next((s.alias(c) for fc, s in found if fc == c), F.col(c)) for c in facts.columns])
    missing = F.filter(F.array(*[F.when(s.isNull(), F.lit(fc)) for fc, s in found]), lambda x: x.isNotNull())
    unresolved = (joined.where(~all_found).dropDuplicates(["_row"])
                  .select(*facts.columns, missing.alias("unresolved")))
    return resolved, unresolved


def survivors(dimension: DataFrame, natural_key: str, id_column: str = "id") -> DataFrame:
    """``removed, kept``: for each row whose natural key another row holds with a smaller id, both ids.

    Null keys are never repeated."""
    smallest = dimension.groupBy(F.col(natural_key).alias("_key")).agg(F.min(id_column).alias("kept"))
    return dimension.join(smallest, F.col(natural_key) == F.col("_key")).where(F.col(id_column) > F.col("kept")) \
        .select(F.col(id_column).alias("removed"), "kept")


def redirect(facts: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """``facts`` with the ids of removed rows in ``column`` replaced by those that were kept."""
    joined = facts.join(moved, facts[column] == moved["removed"], "left")
    return joined.select(*[F.coalesce("kept", c).alias(c) if c == column else c for c in facts.columns])


def cascade_delete(parent: DataFrame, children: list[tuple[DataFrame, str]],
                   deleted_keys: DataFrame, parent_key: str = "id") -> tuple[DataFrame, list[DataFrame]]:
    """Remove parent rows whose key is in ``deleted_keys`` and every child row that
    points at them; children of unknown parents are kept."""
    keys = deleted_keys.select(F.col(deleted_keys.columns[0]).alias("_deleted"))
    kept_parent = parent.join(keys, parent[parent_key] == keys["_deleted"], "left_anti")
    kept_children = [child.join(keys, child[fk] == keys["_deleted"], "left_anti")
                     for child, fk in children]
    return kept_parent, kept_children

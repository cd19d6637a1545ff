"""Following up a load: which staged rows it turned away, what each stage did, and whether the
money adds up month by month.

Reports that must outlast a run go to a log folder, one sub-folder for each run, so runs never
overwrite or block each other and the whole history reads as one dataset with ``load_run``.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcheck.operators.merge import Constraints
from wardcheck.operators.transforms import filter_date_scope
from wardcheck.plans import loading as L
from wardcheck.plans import warehouse as W
from wardcheck.workspace import checkpoint_dir

MONEY = "decimal(20,2)"


def new_load_run() -> str:
    """A label for one load run; it never looks like a number, so it stays text as a partition value."""
    return f"load-{uuid.uuid4().hex}"


def keep_in_log(df: DataFrame, log: str, load_run: str) -> DataFrame:
    """Add a run's rows to the log and return them as stored, led by ``load_run``."""
    path = f"{log.rstrip('/')}/load_run={load_run}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(F.lit(load_run).alias("load_run"), *df.columns)


def broken_rules(constraints: Constraints, further: tuple[tuple[str, str, Column], ...] = ()) -> Column:
    """The rules a row breaks as ``column:rule``, sorted; an empty array for a valid row."""
    rules = [*constraints.violations(), *further]
    return F.array_sort(F.array_compact(F.array(*[F.when(p, F.lit(f"{c}:{r}")) for r, c, p in rules])))


def judge_visits(staged: DataFrame, facilities: DataFrame, patients: DataFrame,
                 date_scope: str | _dt.date) -> DataFrame:
    """Staged visits up to ``date_scope`` with their ``broken_rules``, each row once.

    The ids that no dimension row has are few and written first.  The visits then join them
    plainly, so the ids can be broadcast by size and a frequent id can be split.
    """
    checkpoint_dir(staged.sparkSession)
    visits = judged = filter_date_scope(staged.select(*W.VISIT_FEED.names), "visit_timestamp", date_scope)
    unknown = []
    for column, dimension in (("facility_id", facilities), ("patient_id", patients)):
        name = f"_unknown_{column}"
        ids = visits.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct() \
            .join(dimension.select(F.col("external_id").alias(name)), name, "left_anti").checkpoint()
        judged = judged.join(ids, F.col(column) == F.col(name), "left")
        unknown.append(("unknown_id", column, F.col(name).isNotNull()))
    return judged.select(*visits.columns, broken_rules(W.VISIT_CONSTRAINTS, tuple(unknown)).alias("broken_rules"))


def judge_staging(staging: dict[str, DataFrame], facilities: DataFrame, patients: DataFrame,
                  date_scope: str | _dt.date) -> dict[str, DataFrame]:
    """Every staging table's rows with their ``broken_rules``, against the dimensions as merged."""
    judged = {name: staging[name].withColumn("broken_rules", broken_rules(W.STAGED_CONSTRAINTS[name]))
              for name in (W.SRC_FACILITIES, W.SRC_PATIENTS)}
    return judged | {W.SRC_VISITS: judge_visits(staging[W.SRC_VISITS], facilities, patients, date_scope)}


def rejected_rows(judged: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, the row's natural ids and time (null where its table has none) and its
    ``broken_rules``, for each row that breaks one."""
    out = None
    for name, rows in judged.items():
        values = [(F.col(c) if c in rows.columns else F.lit(None)).cast(W.VISIT_FEED[c].dataType).alias(c)
                  for c in ("facility_id", "patient_id", "visit_timestamp")]
        part = rows.where(F.size("broken_rules") > 0).select(F.lit(name).alias("table_name"), *values, "broken_rules")
        out = part if out is None else out.unionByName(part)
    return out


def load_with_log(spark: SparkSession, staging: dict[str, DataFrame], tables: L.NormalisedTables,
                  date_scope: str | _dt.date, log: str) -> DataFrame:
    """Load the normalised layer and log what each stage did.

    Per stage: rows staged (visits up to ``date_scope``), merged (valid rows, new or known),
    inserted and quarantined, and the elapsed seconds.  Staged rows are the merged and the
    quarantined ones; a visit whose id two dimension rows hold is inserted for each.
    """
    stages = [(W.FACILITIES, W.SRC_FACILITIES, tables.facilities, L.merge_facilities, ()),
              (W.PATIENTS, W.SRC_PATIENTS, tables.patients, L.merge_patients, ()),
              (W.VISITS, W.SRC_VISITS, tables.visits, L.merge_visits, (date_scope,))]
    done = []
    for stage, source, table, merge, scope in stages:
        before, start = table.read(spark).count(), time.monotonic()
        merge(spark, staging[source], tables, *scope)
        done.append((stage, source, table.read(spark).count() - before, time.monotonic() - start))
    judged = judge_staging(staging, tables.facilities.read(spark), tables.patients.read(spark), date_scope)
    rows = []
    for stage, source, inserted, seconds in done:
        staged, rejected = judged[source].agg(F.count(F.lit(1)), F.count_if(F.size("broken_rules") > 0)).first()
        rows.append((stage, staged, staged - rejected, inserted, rejected, seconds))
    report = spark.createDataFrame(rows, "stage string, staged_rows bigint, merged_rows bigint, inserted_rows bigint, "
                                         "quarantined_rows bigint, duration_seconds double")
    return keep_in_log(report.coalesce(1), log, new_load_run())


def monthly_costs(judged_visits: DataFrame, visits: DataFrame) -> DataFrame:
    """Per month of the visits: rows and cost staged, rejected and loaded, and the gap between the
    loaded cost and what staging should have added.  Missing costs and sides count as 0."""
    def total(condition: Column | None = None) -> Column:
        cost = F.col("treatment_cost") if condition is None else F.when(condition, F.col("treatment_cost"))
        return F.sum(cost).cast(MONEY)

    month, rejected = F.date_format("visit_timestamp", "yyyy-MM").alias("visit_month"), F.size("broken_rules") > 0
    staged = judged_visits.groupBy(month).agg(
        F.count(F.lit(1)).alias("staged_rows"), total().alias("staged_cost"),
        F.count_if(rejected).alias("rejected_rows"), total(rejected).alias("rejected_cost"))
    loaded = visits.groupBy(month).agg(F.count(F.lit(1)).alias("loaded_rows"), total().alias("loaded_cost"))
    both = staged.join(loaded, "visit_month", "full").na.fill(0)
    gap = F.col("loaded_cost") - (F.col("staged_cost") - F.col("rejected_cost"))
    return both.select("visit_month", "staged_rows", "staged_cost", "rejected_rows", "rejected_cost", "loaded_rows",
                       "loaded_cost", gap.cast(MONEY).alias("cost_gap"))

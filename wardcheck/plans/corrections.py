"""Correcting a warehouse after the fact: erasing patients and taking back a whole load.

Tables are never changed in place.  The corrected ones are written to a new folder, so readers of the
old ones aren't disturbed and a run that stopped is simply repeated.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcheck.functions import count_where
from wardcheck.plans import marts as M
from wardcheck.plans.loading import NormalisedTables, delete_patients, load_normalized
from wardcheck.plans.warehouse import FACILITIES, NORMALISED_TABLES, PATIENTS, SRC_PATIENTS, SRC_VISITS, VISITS
from wardcheck.sources import ParquetTable
from wardcheck.workspace import written


def erase_patients(tables: dict[str, DataFrame], erased: DataFrame, root: str, marts_root: str) -> DataFrame:
    """Erase patients from staging, the normalised layer and the marts published under ``marts_root``.

    ``erased`` has their natural ids as ``patient_id``.  The staged patients and visits and the normalised
    patients and visits are written to ``root`` without them, so a later load can't bring them back.  The
    costs of a namesake who stays are kept.  Returns ``dataset, rows_before, rows_after, restated_rows``;
    the last counts mart rows that stay with another figure.
    """
    spark = erased.sparkSession
    ids = written(erased.select("patient_id").distinct(), "erased")
    for name in (SRC_PATIENTS, SRC_VISITS):
        tables[name].join(ids, "patient_id", "left_anti").select(*tables[name].columns).write.parquet(f"{root}/{name}")
    gone = tables[PATIENTS].join(ids, F.col("external_id") == ids["patient_id"], "left_semi").select("id")
    delete_patients(spark, tables[PATIENTS], tables[VISITS], gone, root)
    kept = {name: spark.read.schema(tables[name].schema).parquet(f"{root}/{name}")
            for name in (SRC_PATIENTS, SRC_VISITS, PATIENTS, VISITS)}

    def sizes(before: DataFrame, name: str) -> DataFrame:
        return before.agg(F.count(F.lit(1)).alias("rows_before")).select(F.lit(name).alias("dataset"), "rows_before")

    published = {name: written(sizes(M.read_published(spark, marts_root, name), name)) for name in M.MART_SPECS}
    days = written(M.facility_days(kept[VISITS]))
    changes = M.update_published(M.correct_marts(kept[VISITS], tables[FACILITIES], kept[PATIENTS], days), marts_root)
    restated = changes.groupBy("dataset").agg(count_where(F.col("was_published") & F.col("is_published")).alias("restated_rows"))
    before = [sizes(tables[name], name) for name in kept] + list(published.values())
    after = [df.agg(F.count(F.lit(1)).alias("rows_after")).select(F.lit(name).alias("dataset"), "rows_after")
             for name, df in [*kept.items(), *((n, M.read_published(spark, marts_root, n)) for n in published)]]
    return reduce(DataFrame.unionByName, before).join(reduce(DataFrame.unionByName, after), "dataset") \
        .join(restated, "dataset", "left") \
        .select("dataset", "rows_before", "rows_after", F.coalesce("restated_rows", F.lit(0)).cast("bigint").alias("restated_rows"))


@dataclass(frozen=True)
class LoadLog:
    """Which surrogate ids each load gave to the rows that it inserted.

    Ids are dense and rise from load to load, so two numbers for each table tell a load's rows from all
    others.  Loads have names of their own, and only one runs at a time.
    """

    root: str

    def _table(self, spark: SparkSession) -> ParquetTable:
        return ParquetTable(self.root, spark.createDataFrame([], "load string, table_name string, above long, last long, undone boolean").schema)

    def _add(self, spark: SparkSession, rows: list[tuple]) -> None:
        log = self._table(spark)
        log.append(spark.createDataFrame(rows, log.schema).coalesce(1))

    def load(self, spark: SparkSession, name: str, staging: dict[str, DataFrame], tables: NormalisedTables,
             date_scope: str | _dt.date) -> None:
        """Load the normalised layer and note what was inserted.

        The first ids are noted before the load, so one that stopped is finished under the same name.
        """
        def highest() -> list[int]:
            return [table.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for table in tables.read(spark)]

        if self._table(spark).read(spark).where((F.col("load") == name) & (F.col("last").isNotNull() | F.col("undone"))).count():
            raise ValueError(f"there was a load {name!r} already")
        self._add(spark, [(name, table, above, None, False) for table, above in zip(NORMALISED_TABLES, highest())])
        load_normalized(spark, staging, tables, date_scope)
        self._add(spark, [(name, table, None, last, False) for table, last in zip(NORMALISED_TABLES, highest())])

    def undo(self, spark: SparkSession, name: str, tables: NormalisedTables, root: str) -> NormalisedTables:
        """The tables without the rows of one load, written to ``root``; later loads stay.

        Facilities and patients that a remaining visit points to stay as well.  A load that was undone
        before changes nothing: the given tables are returned.
        """
        noted = self._table(spark).read(spark).where(F.col("load") == name).groupBy("table_name").agg(
            F.min("above").alias("above"), F.max("last").alias("last"), F.max("undone").alias("undone"))
        bounds = {r.table_name: r for r in noted.collect()}
        if not bounds or any(r.last is None for r in bounds.values()):
            raise ValueError(f"there was no finished load {name!r}")
        if any(r.undone for r in bounds.values()):
            return tables
        facilities, patients, visits = tables.read(spark)

        def inserted(table: str):
            return (F.col("id") > bounds[table].above) & (F.col("id") <= bounds[table].last)

        visits.where(~inserted(VISITS)).write.parquet(f"{root}/{VISITS}")
        corrected = NormalisedTables.at(root)
        remaining = corrected.visits.read(spark)
        for table, rows, column in ((FACILITIES, facilities, "facility_id"), (PATIENTS, patients, "patient_id")):
            used = remaining.select(F.col(column).alias("id")).distinct()
            rows.where(~inserted(table)).unionByName(rows.where(inserted(table)).join(used, "id", "left_semi").select(*rows.columns)) \
                .write.parquet(f"{root}/{table}")
        self._add(spark, [(name, table, None, None, True) for table in bounds])
        return corrected

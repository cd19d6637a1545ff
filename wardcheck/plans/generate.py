"""Repeatable synthetic feeds for trying the warehouse without source systems.

Every random value is a hash of ``(seed, field, row key)``, so the feeds are the same
on every run and for any number of partitions, and rows are produced by ``spark.range``
on the executors rather than built on the driver.  Defaults follow the original
generator: 30 patients aged 18 to 100, one facility per facility type sharing one city
and state, and 7 to 10 visits on every day of an inclusive range, at any second of the
day, with a cost of 50.00 to 5000.00 and a duration of 15 to 60 minutes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcheck.functions import int_div
from wardcheck.plans.warehouse import (FACILITY_FEED, FACILITY_TYPES, PATIENT_FEED, SRC_FACILITIES,
                                       SRC_PATIENTS, SRC_VISITS, VISIT_FEED)
from wardcheck.sources import conform

# Invented given names, family names and street names used to compose generated people
# and addresses.
FIRST_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Edda", "Femi", "Greta", "Hugo", "Ines", "Jonas",
               "Kira", "Lev", "Mira", "Nils", "Olga", "Pavel", "Quinn", "Rosa", "Sami", "Tove"]
LAST_NAMES = ["Arden", "Brook", "Calder", "Dunmore", "Ellery", "Fairley", "Garrow", "Hollins",
              "Ivers", "Jessop", "Kells", "Lorne", "Marsh", "Norland", "Orme", "Pryce"]
STREETS = ["Alder Road", "Birch Lane", "Cedar Street", "Elm Avenue", "Maple Court", "Oak Drive"]
CITY, STATE = "Riverton", "North Province"

DEFAULT_SEED = 42
SECONDS_PER_DAY = 86_400


def draw(seed: int, field: str, key: Column) -> Column:
    """A repeatable non-negative 32-bit draw for a row key."""
    k = F.concat_ws("|", F.lit(str(seed)), F.lit(field), key.cast("string"))
    return F.conv(F.substring(F.md5(k), 1, 8), 16, 10).cast("bigint")


def _pick(values: list[str], d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.pmod(d, F.lit(len(values))) + 1).cast("int"))


def generate_facilities(spark: SparkSession, types: list[str] | None = None,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """One facility per type, ids from 1, all in one city and state."""
    types = types or FACILITY_TYPES
    ids = spark.range(1, len(types) + 1)
    key = F.col("id")
    return conform(ids.select(
        key.alias("facility_id"),
        F.concat(_pick(LAST_NAMES, draw(seed, "facility_name", key)), F.lit(" "),
                 _pick(types, key - 1)).alias("facility_name"),
        _pick(types, key - 1).alias("facility_type"),
        F.concat((draw(seed, "facility_no", key) % 9000 + 100).cast("string"), F.lit(" "),
                 _pick(STREETS, draw(seed, "facility_street", key)), F.lit("\n"), F.lit(CITY)).alias("address"),
        F.lit(CITY).alias("city"), F.lit(STATE).alias("state")), FACILITY_FEED)


def generate_patients(spark: SparkSession, n: int = 30, as_of: str | _dt.date = "2025-01-01",
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Patients ``1..n`` aged 18 to 100 on ``as_of``, with a two-line address."""
    as_of = _dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    key = F.col("id")
    age_days = F.lit(18 * 365) + F.pmod(draw(seed, "age", key), F.lit(82 * 365 + 1))
    return conform(spark.range(1, n + 1).select(
        key.alias("patient_id"),
        _pick(FIRST_NAMES, draw(seed, "first_name", key)).alias("first_name"),
        _pick(LAST_NAMES, draw(seed, "last_name", key)).alias("last_name"),
        F.date_sub(F.lit(as_of), age_days.cast("int")).alias("date_of_birth"),
        F.concat((draw(seed, "house", key) % 9000 + 100).cast("string"), F.lit(" "),
                 _pick(STREETS, draw(seed, "street", key)), F.lit("\n"), F.lit(CITY)).alias("address")),
        PATIENT_FEED)


def generate_visits(spark: SparkSession, start: str | _dt.date = "2000-01-01",
                    end: str | _dt.date = "2030-01-01", patients: int = 30, facilities: int = 4,
                    min_per_day: int = 7, max_per_day: int = 10, seed: int = DEFAULT_SEED) -> DataFrame:
    """Visits on every day of ``start..end`` (inclusive): ``min..max`` per day at a
    uniform second of the day, for a uniform patient and facility."""
    start = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    end = _dt.date.fromisoformat(end) if isinstance(end, str) else end
    days = spark.range(0, (end - start).days + 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"), F.col("id").alias("day_no"))
    per_day = F.lit(min_per_day) + F.pmod(draw(seed, "visits_per_day", F.col("day_no")),
                                          F.lit(max_per_day - min_per_day + 1))
    visits = days.select("day", F.explode(F.sequence(F.lit(1), per_day.cast("int"))).alias("n"),
                         "day_no")
    key = F.concat_ws(":", F.col("day_no").cast("string"), F.col("n").cast("string"))
    second = F.pmod(draw(seed, "second", key), F.lit(SECONDS_PER_DAY))
    ts = F.make_timestamp_ntz(F.year("day"), F.month("day"), F.dayofmonth("day"),
                              int_div(second, F.lit(3600)).cast("int"),
                              F.pmod(int_div(second, F.lit(60)), F.lit(60)).cast("int"),
                              F.pmod(second, F.lit(60)).cast("int"))
    cents = F.lit(5000) + F.pmod(draw(seed, "cost", key), F.lit(500_000 - 5000 + 1))
    return conform(visits.select(
        (F.pmod(draw(seed, "patient", key), F.lit(patients)) + 1).alias("patient_id"),
        (F.pmod(draw(seed, "facility", key), F.lit(facilities)) + 1).alias("facility_id"),
        ts.alias("visit_timestamp"),
        (cents.cast("decimal(12,0)") / 100).cast("decimal(10,2)").alias("treatment_cost"),
        (F.lit(15) + F.pmod(draw(seed, "duration", key), F.lit(46))).alias("duration_minutes")),
        VISIT_FEED)


def generate_feeds(spark: SparkSession, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """The three staging feeds with the default sizes, ready for ``stage_source_tables``."""
    return {SRC_FACILITIES: generate_facilities(spark, seed=seed),
            SRC_PATIENTS: generate_patients(spark, seed=seed),
            SRC_VISITS: generate_visits(spark, seed=seed)}

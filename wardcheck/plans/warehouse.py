"""The healthcare-visits warehouse: table names, schemas and insert constraints.

Layers: raw staging feeds (``src_generated_*``), the normalised layer (``facilities``,
``patients``, ``visits`` with surrogate ``id`` and natural ``external_id``), and three
aggregate marts published as partitioned Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wardcheck.operators.merge import Constraints
from wardcheck.sources import conform, read_table

SRC_FACILITIES = "src_generated_facilities"
SRC_PATIENTS = "src_generated_patients"
SRC_VISITS = "src_generated_visits"
PARTNER_PATIENTS = "src_partner_patients"
FACILITIES = "facilities"
PATIENTS = "patients"
VISITS = "visits"

STAGING_TABLES = (SRC_FACILITIES, SRC_PATIENTS, SRC_VISITS)
NORMALISED_TABLES = (FACILITIES, PATIENTS, VISITS)

# Published mart names.
AVG_MART = "facility_type_avg_time_spent_per_visit_date"
COST_MART = "patient_sum_treatment_cost_per_facility_type"
MIN_MART = "facility_name_min_time_spent_per_visit_date"
MARTS = (AVG_MART, COST_MART, MIN_MART)

# The four facility types a facility may have.
FACILITY_TYPES = ["Hospital", "Clinic", "Urgent Care", "Specialty Center"]

_S, _L, _I = T.StringType(), T.LongType(), T.IntegerType()
_COST = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


FACILITY_FEED = _schema(("facility_id", _L), ("facility_name", _S), ("facility_type", _S),
                        ("address", _S), ("city", _S), ("state", _S))
PATIENT_FEED = _schema(("patient_id", _L), ("first_name", _S), ("last_name", _S),
                       ("date_of_birth", T.DateType()), ("address", _S))
VISIT_FEED = _schema(("patient_id", _L), ("facility_id", _L), ("visit_timestamp", T.TimestampNTZType()),
                     ("treatment_cost", _COST), ("duration_minutes", _I))
FACILITIES_SCHEMA = _schema(("id", _L), ("external_id", _L), ("facility_name", _S),
                            ("facility_type", _S), ("address", _S), ("city", _S), ("state", _S))
PATIENTS_SCHEMA = _schema(("id", _L), ("external_id", _L), ("first_name", _S), ("last_name", _S),
                          ("date_of_birth", T.DateType()), ("address", _S))
VISITS_SCHEMA = _schema(("id", _L), ("facility_id", _L), ("patient_id", _L),
                        ("visit_timestamp", T.TimestampNTZType()), ("treatment_cost", _COST),
                        ("duration_minutes", _I))

SCHEMAS = {SRC_FACILITIES: FACILITY_FEED, SRC_PATIENTS: PATIENT_FEED, SRC_VISITS: VISIT_FEED,
           PARTNER_PATIENTS: PATIENT_FEED,
           FACILITIES: FACILITIES_SCHEMA, PATIENTS: PATIENTS_SCHEMA, VISITS: VISITS_SCHEMA}

# Insert constraints of the normalised tables, checked on staged rows: every column
# NOT NULL, and the character limits of the VARCHAR columns.
FACILITY_CONSTRAINTS = Constraints(
    not_null=tuple(FACILITY_FEED.names),
    max_length=(("facility_name", 100), ("facility_type", 50), ("city", 50), ("state", 50)))
PATIENT_CONSTRAINTS = Constraints(
    not_null=tuple(PATIENT_FEED.names),
    max_length=(("first_name", 50), ("last_name", 50)))
VISIT_CONSTRAINTS = Constraints(not_null=tuple(VISIT_FEED.names))
# Resolved visits carry surrogate ids from the dimensions; only measures can be null.
RESOLVED_VISIT_CONSTRAINTS = Constraints(not_null=("treatment_cost", "duration_minutes"))

STAGED_CONSTRAINTS = {SRC_FACILITIES: FACILITY_CONSTRAINTS, SRC_PATIENTS: PATIENT_CONSTRAINTS,
                      SRC_VISITS: VISIT_CONSTRAINTS}

# Natural keys of the feeds.
NATURAL_KEYS = {SRC_FACILITIES: ["facility_id"], SRC_PATIENTS: ["patient_id"],
                SRC_VISITS: ["patient_id", "facility_id", "visit_timestamp"]}


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A warehouse table from ``folder``, with its declared column types."""
    return conform(read_table(spark, folder, name), SCHEMAS[name])


def table_file(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"

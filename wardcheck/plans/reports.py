"""Rendered reports: rebuilding their tables, tracking snapshots and reconciling them
with the average-time mart.

Snapshots are rows ``(doc_id, rendered_at, report_path, html)``; rows sharing a
``doc_id`` are copies of one document.  Each document's table is rebuilt from its own
cell array, so parsing needs no shuffle; only the comparison with the mart joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.functions import WHITESPACE_CLASS, decimal_text
from wardcheck.operators.diff import ATOL, RTOL, multiset_differences
from wardcheck.operators.markup import distinct_documents, document_columns
from wardcheck.operators.transforms import clean_frame
from wardcheck.plans.marts import REPORT_DAYS, REPORT_HEADERS
from wardcheck.sources import read_csv
from wardcheck.workspace import checkpoint_dir

TYPE_HEADER = REPORT_HEADERS["facility_type"]
DATE_HEADER = REPORT_HEADERS["visit_date"]
AVG_HEADER = REPORT_HEADERS["avg_time_spent"]


def _parse_date(c: F.Column) -> F.Column:
    return F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def _column(headers: str, columns: str, header: str) -> F.Column:
    """The values of the column whose header is ``header`` (null if there is none)."""
    idx = F.array_position(F.col(headers), header)
    return F.when(idx > 0, F.try_element_at(F.col(columns), idx.cast("int")))


def snapshot_history(snapshots: DataFrame, num_columns: int = 3) -> DataFrame:
    """``doc_id, rendered_at, readable, data_rows, latest_date`` per distinct document."""
    docs = snapshots.dropDuplicates(["doc_id"])
    cols = document_columns(docs, num_columns, keep=("rendered_at",))
    dates = _column("headers", "columns", DATE_HEADER)
    latest = F.array_max(F.filter(F.transform(dates, _parse_date), lambda d: d.isNotNull()))
    return (cols.select("doc_id", "rendered_at", F.col("readable"),
                    F.when(F.col("readable"), F.size(F.col("columns")[0])).otherwise(0)
                    .cast("int").alias("data_rows"),
                    F.when(F.col("readable"), latest).alias("latest_date")))


def typed_documents(docs: DataFrame, num_columns: int = 3) -> DataFrame:
    """``doc_id, ok, rows``: each document's report rows typed in one pass.

    ``rows`` is an array of ``(facility_type, visit_date, report_avg)``; ``ok`` is false
    for documents that are rejected, lack one of the headers or hold a value that does
    not parse.  The result is checkpointed: it is small next to the markup, and every
    later step reads it instead of parsing the markup again.
    """
    cols = document_columns(docs, num_columns)
    typ, day, avg = (_column("headers", "columns", h) for h in (TYPE_HEADER, DATE_HEADER, AVG_HEADER))
    zipped = F.arrays_zip(typ.alias("t"), day.alias("d"), avg.alias("a"))
    typed = F.transform(zipped, lambda r: F.struct(
        r["t"].alias("facility_type"), _parse_date(r["d"]).alias("visit_date"),
        r["a"].try_cast("decimal(38,10)").alias("report_avg")))
    has_all = typ.isNotNull() & day.isNotNull() & avg.isNotNull()
    out = cols.select("doc_id", F.when(F.col("readable") & has_all, typed).alias("rows"))
    parsed = F.forall("rows", lambda r: r["visit_date"].isNotNull() & r["report_avg"].isNotNull())
    out = out.select("doc_id", F.coalesce(F.col("rows").isNotNull() & parsed, F.lit(False)).alias("ok"),
                     "rows")
    checkpoint_dir(docs.sparkSession)
    return out.checkpoint(eager=True)


def figure_changes(snapshots: DataFrame) -> DataFrame:
    """Averages that a report shows differently from the latest earlier report that shows them.

    A report's three columns are facility type, visit date and average.  Reports are ordered by the time they
    were rendered, then by ``doc_id``.  Runs of white space in a type count as one space.  Rows whose date or
    number can't be read are left out, and so are figures that one report shows more than once.
    """
    cols = document_columns(distinct_documents(snapshots), keep=("rendered_at",)).where("readable")
    shown = cols.select("doc_id", "rendered_at", F.explode(F.arrays_zip(*[F.col("columns")[i].alias(n) for i, n in enumerate("tda")])).alias("r"))
    average = F.when(F.col("r.a").rlike(r"\A[+-]?[0-9]+(\.[0-9]{0,2})?\z"), F.col("r.a").try_cast("decimal(23,2)"))
    day = F.when(F.col("r.d").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), _parse_date(F.col("r.d")))
    rows = shown.select("doc_id", "rendered_at", F.regexp_replace("r.t", f"{WHITESPACE_CLASS}+", " ").alias("facility_type"),
                        day.alias("visit_date"), average.alias("average")).dropna(subset=["visit_date", "average"])
    single = rows.groupBy("doc_id", "rendered_at", "facility_type", "visit_date") \
        .agg(F.min("average").alias("average"), F.count(F.lit(1)).alias("times")).where("times = 1")
    earlier = Window.partitionBy("facility_type", "visit_date").orderBy("rendered_at", "doc_id")
    return single.select("doc_id", "facility_type", "visit_date", "average", F.lag("doc_id").over(earlier).alias("previous_doc_id"),
                         F.lag("average").over(earlier).alias("previous_average")).where("average <> previous_average")


def reconcile_reports(snapshots: DataFrame, avg_mart: DataFrame, num_columns: int = 3,
                      days: int = REPORT_DAYS) -> DataFrame:
    """Differences between each report's table and the mart rows behind it.

    The mart side of a document is the mart's rows in the ``days`` days ending at the
    document's latest visit date.  Kinds: ``missing_in_mart``, ``missing_in_report``,
    ``value_differs`` (beyond the float tolerance), ``duplicate_key`` (one row per key
    listed twice in a report) and ``unreadable`` (one row per document).
    """
    typed = typed_documents(snapshots.dropDuplicates(["doc_id"]), num_columns)
    rows = typed.where("ok").select("doc_id", F.explode("rows").alias("r")).select("doc_id", "r.*")
    unreadable = typed.where(~F.col("ok")).select("doc_id")
    keys = ["doc_id", "facility_type", "visit_date"]
    dup_keys = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    single = rows.join(dup_keys, keys, "left_anti").withColumn("_in_report", F.lit(True))
    # Each document's week: at most `days` dates per document, joined to the mart by date.
    weeks = (rows.groupBy("doc_id").agg(F.max("visit_date").alias("_latest"))
             .select("doc_id", F.explode(F.sequence(F.date_sub("_latest", days - 1), F.col("_latest")))
                     .alias("visit_date")))
    mart = avg_mart.select("facility_type", "visit_date",
                           F.col("avg_time_spent").alias("mart_avg"))
    mart_side = weeks.join(mart, "visit_date")
    # Keys listed twice are reported as duplicates, not as missing from the report.
    mart_side = mart_side.join(dup_keys, keys, "left_anti").withColumn("_in_mart", F.lit(True))
    joined = single.join(mart_side, keys, "full")
    far = (F.abs(F.col("report_avg").cast("double") - F.col("mart_avg").cast("double"))
           > F.lit(ATOL) + F.lit(RTOL) * F.abs(F.col("mart_avg").cast("double")))
    one_null = F.col("report_avg").isNull() != F.col("mart_avg").isNull()
    kind = (F.when(F.col("_in_mart").isNull(), F.lit("missing_in_mart"))
            .when(F.col("_in_report").isNull(), F.lit("missing_in_report"))
            .when(one_null | F.coalesce(far, F.lit(False)), F.lit("value_differs")))
    diffs = joined.select(
        "doc_id", kind.alias("kind"), "facility_type", "visit_date",
        decimal_text("report_avg").alias("report_value"),
        decimal_text("mart_avg").alias("mart_value")).where(F.col("kind").isNotNull())
    dups = dup_keys.select("doc_id", F.lit("duplicate_key").alias("kind"), "facility_type",
                           "visit_date", F.lit(None).cast("string").alias("report_value"),
                           F.lit(None).cast("string").alias("mart_value"))
    bad = unreadable.select("doc_id", F.lit("unreadable").alias("kind"),
                            F.lit(None).cast("string").alias("facility_type"),
                            F.lit(None).cast("date").alias("visit_date"),
                            F.lit(None).cast("string").alias("report_value"),
                            F.lit(None).cast("string").alias("mart_value"))
    return diffs.unionByName(dups).unionByName(bad)


def compare_exported_report(spark: SparkSession, path: str, expected: DataFrame) -> DataFrame:
    """Rows that an exported report and the ``expected`` one hold in different numbers.

    Both lose the white space around cells; dates compare as dates and averages as numbers, so
    neither order nor formatting counts.
    """
    def typed(report: DataFrame) -> DataFrame:
        return clean_frame(report).select("facility_type", F.to_date("visit_date").alias("visit_date"),
                                          F.col("avg_time_spent").cast("decimal(23,2)").alias("avg_time_spent"))

    text = T.StructType([T.StructField(h, T.StringType()) for h in REPORT_HEADERS.values()])
    exported = read_csv(spark, path, text).toDF(*REPORT_HEADERS)
    return multiset_differences(typed(exported), typed(expected)) \
        .withColumnsRenamed({"expected_copies": "report_copies", "actual_copies": "mart_copies"})

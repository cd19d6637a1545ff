"""Row filters, projections, joins and orderings used throughout the pipeline."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.functions import as_date, day_after, ntz, strip_ws


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by ``{old: new}`` and keep only the mapped columns, in mapping order.

    Fails when a mapped column is missing.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def filter_date_scope(df: DataFrame, ts_column: str, date_scope: str | _dt.date) -> DataFrame:
    """Rows dated on or before ``date_scope``: ``ts < midnight after date_scope``.

    The bound is a literal on the raw column, so it reaches the Parquet scan.
    """
    return df.where(F.col(ts_column) < day_after(date_scope))


def filter_before_day(df: DataFrame, ts_column: str, day: str | _dt.date) -> DataFrame:
    """Rows strictly before midnight at the start of ``day``."""
    return df.where(F.col(ts_column) < ntz(as_date(day)))


def filter_after_timestamp(df: DataFrame, ts_column: str, bound: str) -> DataFrame:
    """Rows strictly after a timestamp: exactly ``bound`` is dropped."""
    return df.where(F.col(ts_column) > F.lit(bound).cast("timestamp_ntz"))


def filter_in_list(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose value equals one of ``values`` exactly; null never matches."""
    return df.where(F.col(column).isin(values))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == F.lit(value))


def filter_trailing_days(df: DataFrame, date_column: str, days: int = 7) -> DataFrame:
    """Rows of the ``days`` calendar days ending at the data's own latest date."""
    latest = df.select(F.max(date_column)).scalar()
    return df.where(F.col(date_column) >= F.date_sub(latest, days - 1))


def find_date_column(schema: T.StructType, date_column: str | None = None) -> str:
    """The named column, else the first whose name contains ``date`` in any case."""
    if date_column is not None:
        if date_column not in schema.names:
            raise ValueError(f"column {date_column!r} not found")
        return date_column
    for name in schema.names:
        if "date" in name.lower():
            return name
    raise ValueError("no column name contains 'date'")


def filter_by_date_column(df: DataFrame, day: str | _dt.date,
                          date_column: str | None = None) -> DataFrame:
    """Rows of one day in the named (or found) date column.

    Dates and timestamps match by calendar day, other types by their string form.
    """
    name = find_date_column(df.schema, date_column)
    data_type = df.schema[name].dataType
    if isinstance(data_type, T.DateType):
        return df.where(F.col(name) == F.lit(as_date(day)))
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        d = as_date(day)
        return df.where((F.col(name) >= ntz(d)) & (F.col(name) < day_after(d)))
    text = day if isinstance(day, str) else day.isoformat()
    return df.where(F.col(name).cast("string") == F.lit(text))


def coerce_columns(df: DataFrame, coercions: dict[str, str]) -> DataFrame:
    """Cast columns to ``datetime``, ``float`` or ``int``; absent columns are skipped.

    Numbers that do not parse become null.  ``int`` accepts whole values such as
    ``'3.0'`` and turns fractions such as ``3.7`` into null rather than truncating.
    """
    out = df
    for name, kind in coercions.items():
        if name not in df.columns:
            continue
        c = F.col(name)
        if kind == "datetime":
            out = out.withColumn(name, c.cast("timestamp_ntz"))
        elif kind == "float":
            out = out.withColumn(name, c.try_cast("double"))
        elif kind == "int":
            d = c.try_cast("decimal(38,10)")
            out = out.withColumn(name, F.when(d == F.floor(d), d.try_cast("bigint")))
        else:
            raise ValueError(f"unknown coercion {kind!r}")
    return out


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every cell as stripped text; null becomes the empty string."""
    return df.select(*[F.coalesce(strip_ws(F.col(c).cast("string")), F.lit("")).alias(c)
                       for c in df.columns])


def clean_frame(df: DataFrame) -> DataFrame:
    """Strip column names and string cells; zoned timestamps become naive UTC."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = strip_ws(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = F.to_utc_timestamp(c, F.current_timezone()).cast("timestamp_ntz")
        exprs.append(c.alias(f.name.strip()))
    return df.select(*exprs)


def canonical_sort(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Columns in name order, rows by ``keys`` (or all columns), nulls last; for output."""
    cols = sorted(df.columns)
    order = keys or cols
    return df.select(*cols).orderBy(*[F.asc_nulls_last(c) for c in order])


def first_k(df: DataFrame, keys: list[str], k: int = 5, rank_column: str = "rank") -> DataFrame:
    """The ``k`` smallest rows by ``keys`` (ascending, nulls last) with their rank.

    Each task keeps only its own top ``k`` before the final ordering, so the data is
    never gathered in one place.
    """
    order = [F.asc_nulls_last(c) for c in keys]
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)).cast("int"))


def union_all(*dfs: DataFrame) -> DataFrame:
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b`` (null equals null)."""
    return a.subtract(b)


def global_aggregates(df: DataFrame, date_column: str, null_column: str) -> DataFrame:
    """Row count, latest date and null count of one column, in one pass."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.max(date_column).alias("latest"),
                  F.count_if(F.col(null_column).isNull()).alias("nulls"))


def null_safe_join_condition(left: DataFrame, right: DataFrame,
                             pairs: list[tuple[str, str]]) -> Column:
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond

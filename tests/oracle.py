"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["src_generated_facilities", "src_generated_patients", "src_generated_visits", "facilities",
          "patients", "visits", "report_snapshots", "roster", "roster_expectations", "mapping_rules",
          "quality_rules"]


def duck(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def bag(cols: list[str], rows) -> Counter:
    return Counter(tuple(norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols))
                   for r in rows)


def assert_same(df, folder: str, sql: str) -> None:
    cols, expected = duck(folder, sql)
    assert [c for c in df.columns] == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    e, a = bag(cols, expected), bag(cols, actual)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"missing {sum(missing.values())}: {list(missing)[:5]}; extra {sum(extra.values())}: {list(extra)[:5]}")

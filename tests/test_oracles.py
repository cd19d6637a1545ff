"""Each job with an SQL statement of its result matches DuckDB on the same tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from oracle import assert_same
from locations import data_dir
from wardcheck.plans import jobs

SQL = sorted((Path(jobs.__file__).parent / "sql").glob("*.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", SQL, ids=[p.stem for p in SQL])
def test_job_matches_sql(spark, sql_file, scale):
    folder = data_dir(scale)
    df = getattr(jobs, sql_file.stem)(spark, folder)
    assert_same(df, folder, sql_file.read_text())

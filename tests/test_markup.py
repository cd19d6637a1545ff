"""Report extraction against a brute-force parse with Python's HTML parser, report
tables rebuilt from markup made of mart rows, and the report reconciliation."""

from __future__ import annotations

import csv
import datetime as dt
import io
import unicodedata
from decimal import Decimal
from html.parser import HTMLParser

from pyspark.sql import functions as F

from locations import data_dir
from wardcheck.plans import jobs
from wardcheck.plans import reports as R
from wardcheck.sources import read_table


class _Brute(HTMLParser):
    """Collects cell texts, surface paths and chart-table rows the slow, obvious way."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cells, self.paths, self.rows = [], [], []
        self._text = None
        self._in_table = False
        self._row = None
        self._td = None
        self._tr_index = -1

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        classes = (a.get("class") or "").split()
        if tag == "text" and "cell-text" in classes:
            self._text = []
        elif tag == "path" and "surface" in classes:
            style = a.get("style")
            fill = None
            if style:
                for part in style.split(";"):
                    if ":" in part and part.split(":", 1)[0].strip() == "fill":
                        fill = part.split(":", 1)[1].strip()
            self.paths.append((a.get("d"), fill))
        elif tag == "table" and a.get("id") == "chart-data-table":
            self._in_table = True
        elif tag == "tr" and self._in_table:
            self._tr_index += 1
            self._row = []
        elif tag == "td" and self._row is not None:
            self._td = []

    def handle_endtag(self, tag):
        if tag == "text" and self._text is not None:
            self.cells.append("".join(self._text))
            self._text = None
        elif tag == "td" and self._td is not None:
            self._row.append("".join(self._td))
            self._td = None
        elif tag == "tr" and self._row is not None:
            if self._row:
                self.rows.append((self._tr_index, self._row))
            self._row = None
        elif tag == "table":
            self._in_table = False

    def handle_data(self, data):
        if self._text is not None:
            self._text.append(data)
        if self._td is not None:
            self._td.append(data)


def _brute(html: str) -> _Brute:
    b = _Brute()
    b.feed(html)
    return b


# Unicode white space: TAB..CR, NEXT LINE and every separator character.
_WS = "".join(ch for ch in map(chr, range(0x3001))
              if ch in "\t\n\x0b\x0c\r\x85" or unicodedata.category(ch).startswith("Z"))


def _strip(s: str) -> str:
    return s.strip(_WS)


def _render(rows, doc_id):
    """Markup of a report table laid out column by column, header last (made up for the test)."""
    cols = [[r[0] for r in rows] + ["Facility Type"], [r[1] for r in rows] + ["Visit Date"],
            [r[2] for r in rows] + ["Average Time Spent"]]
    cells = "".join(f'<g class="cell"><text class="cell-text" x="0">{v}</text></g>' for c in cols for v in c)
    return (doc_id, dt.datetime(2025, 1, 1), f"reports/r{doc_id}.html",
            f"<html><body><svg><g class=\"table\">{cells}</g></svg></body></html>")


def test_reconcile_finds_only_the_changed_cell(spark):
    mart = spark.createDataFrame(
        [("Clinic", dt.date(2025, 3, d), Decimal(f"{20 + d}.50")) for d in range(1, 11)]
        + [("Hospital", dt.date(2025, 3, d), Decimal(f"{30 + d}.00")) for d in range(1, 11)],
        "facility_type string, visit_date date, avg_time_spent decimal(23,2)")
    week = [(t, f"2025-03-{d:02d}", str(v).rstrip("0").rstrip(".")) for t, day, v in
            [(r.facility_type, r.visit_date, r.avg_time_spent) for r in mart.collect()]
            for d in [day.day] if d >= 4]
    good = _render(week, 1)
    changed = [(t, d, "99" if (t, d) == ("Clinic", "2025-03-10") else v) for t, d, v in week]
    missing_row = [w for w in week if w[:2] != ("Hospital", "2025-03-05")]
    snaps = spark.createDataFrame([good, _render(changed, 2), _render(missing_row, 3),
                                   _render(week[:-1] + [("Clinic", "2025-03-10", "oops")], 4),
                                   (5, dt.datetime(2025, 1, 1), "r5", "<html></html>")],
                                  "doc_id long, rendered_at timestamp_ntz, report_path string, html string")
    out = sorted((r.doc_id, r.kind, r.facility_type, r.visit_date, r.report_value, r.mart_value)
                 for r in R.reconcile_reports(snaps, mart).collect())
    assert out == [(2, "value_differs", "Clinic", dt.date(2025, 3, 10), "99", "30.5"),
                   (3, "missing_in_report", "Hospital", dt.date(2025, 3, 5), None, "35"),
                   (4, "unreadable", None, None, None, None),
                   (5, "unreadable", None, None, None, None)]
    hist = {r.doc_id: (r.readable, r.data_rows, r.latest_date) for r in R.snapshot_history(snaps).collect()}
    assert hist[1] == (True, 14, dt.date(2025, 3, 10)) and hist[5] == (False, 0, None)


def test_report_jobs_run_on_the_snapshots(spark):
    folder = data_dir("sf0.01")
    hist = jobs.report_snapshot_history(spark, folder).collect()
    assert len(hist) == len({r.doc_id for r in read_table(spark, folder, "report_snapshots").collect()})
    kinds = {r.kind for r in jobs.reconcile_report_with_mart(spark, folder).collect()}
    assert kinds <= {"missing_in_mart", "missing_in_report", "value_differs", "duplicate_key", "unreadable"}
    assert jobs.export_report_csv(spark, folder).where(F.col("line_no") == 1).count() == \
        sum(1 for r in hist if r.readable)

"""Verdicts on URLs, learned from made-up sites whose names tell what they offer."""

from __future__ import annotations

import itertools

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from brute import folder_of
from wardcheck.llm import jobs, url_filter

UNWANTED, WANTED = ["casino", "poker", "pills", "lottery"], ["library", "museum", "school", "garden"]
SCHEMA = "url_id long, url string, allowed boolean, site string, label int, row int"


def reviewed(names=("best", "city", "my", "top", "old")):
    """Five sites for each word, with two pages each."""
    return [(f"https://www.{a}-{word}.example.com/en/{page}", word in WANTED)
            for word, a, page in itertools.product(UNWANTED + WANTED, names, (1, 2))]


def table(spark, rows):
    return spark.createDataFrame([(i, *row, "x", 1, 2) for i, row in enumerate(rows)], SCHEMA)


def test_rules_come_before_trained_verdicts(spark):
    urls = {"https://m.grand-casino.example.com/en/1": "block", "http://new-library.example.com/en/2": "allow",
            "http://a.Example.NET/en/x?y": "allow", "http://b.net/": "block", "https://x.org/fr/1": "allow",
            "http://example.com/de/": "block", f"http://new-library.example.com/{'long/' * 20_000}": "allow"}
    odd = [None, "no url", ""]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate([*urls, *odd, *urls])],
                                  "page_id long, url string, host string, verdict string")
    folder = folder_of(pages=pages, labelled_urls=table(spark, reviewed()))
    rows = {r.page_id: r for r in jobs.page_verdicts(spark, folder).collect()}
    assert [rows[i].verdict for i in range(len(urls))] == list(urls.values())
    assert [rows[i + len(urls) + len(odd)].verdict for i in range(len(urls))] == list(urls.values())
    assert (rows[2].host, rows[2].path, rows[2].rule) == ("a.example.net", "/en/x", "example.net/en/")
    assert all((rows[i].host, rows[i].path, rows[i].rule) == ("", "", None) for i in range(len(urls), len(urls) + len(odd)))


def test_a_table_without_labels_blocks_nothing_but_by_rule(spark):
    pages = spark.createDataFrame([(1, "http://big-casino.example.com/"), (2, "http://b.net/")], "page_id long, url string")
    folder = folder_of(pages=pages, labelled_urls=table(spark, reviewed()).limit(0))
    assert {r.page_id: r.verdict for r in jobs.page_verdicts(spark, folder).collect()} == {1: "allow", 2: "block"}
    assert jobs.url_labels(spark, folder).isEmpty()


def test_sites_are_judged_without_their_own_labels(spark):
    site = "my-casino.example.com"
    further = [(f"http://{site}/both", True), (f"http://{site}/both", False), ("HTTP://M.My-Casino.example.com:80/x", None),
               ("no site", True), ("no site", True)]
    rows = reviewed() + further
    # The same with all labels of one site turned round.
    turned = [(u, (None if a is None else not a) if site in u.lower() else a) for u, a in rows]
    found = [{r.url: r for r in jobs.url_labels(spark, folder_of(labelled_urls=table(spark, r))).collect()}
             for r in (rows, turned)]
    assert set(found[0]) == {u for u, _ in rows} and len(found[0]) == len(reviewed()) + 3
    assert found[0][f"http://{site}/both"].label is None and found[0]["no site"].site == ""
    assert found[0]["HTTP://M.My-Casino.example.com:80/x"].site == site
    own = [u for u, r in found[0].items() if r.site == site]
    assert len(own) == 4 and all(found[0][u].verdict == found[1][u].verdict for u in own)
    right = [r.verdict == r.label for r in found[0].values() if r.label is not None]
    assert sum(right) >= 0.9 * len(right)


@pytest.mark.parametrize("allowed", [True, False])
def test_a_single_label_is_every_verdict(spark, allowed):
    rows = url_filter.reviewed_urls(table(spark, [(u, allowed) for u, _ in reviewed(("a",))]))
    assert url_filter.judge_unseen_sites(rows).where(F.col("verdict") != allowed).isEmpty()


def test_the_kept_model_judges_like_the_trained_one(spark, tmp_path):
    model = url_filter.train_url_model(url_filter.training_urls(url_filter.reviewed_urls(table(spark, reviewed()))))
    model.save(str(tmp_path / "model"))
    pages = spark.createDataFrame([(1, "http://big-poker.example.com/")], "page_id long, url string")
    verdicts = [url_filter.judge_urls(pages, "page_id", "url", m).first().verdict
                for m in (model, PipelineModel.load(str(tmp_path / "model")))]
    assert verdicts == ["block", "block"]

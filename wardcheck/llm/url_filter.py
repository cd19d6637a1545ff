"""Deciding by its URL whether a page may enter the corpus.

Rules name a host and a path and hold for all subdomains.  Where none fits, logistic regression
on hashed character n-grams of host and path decides; it learns from reviewed URLs, and how well is
measured on sites that it did not learn from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcheck.workspace import written

FEATURES = 1 << 16
NGRAMS = (3, 4, 5)
#: (host, path) and verdict; the longest rule that fits wins.
RULES = {
    ("net", "/"): "block",
    ("example.net", "/en/"): "allow",
    ("example.com", "/de/"): "block",
    ("org", "/fr/"): "allow",
}
#: Digits that stand for letters in disguised names, and these letters.
DISGUISES = ("013457", "oieast")
FOLDS = 5


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path; both empty for null and for a url without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: dict[tuple[str, str], str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or nulls; of equally long ones the last in ``rules``."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for (h, p), v in sorted(rules.items(), key=lambda r: len("".join(r[0]))):
        fits = ((host == h) | host.endswith(f".{h}")) & path.startswith(p)
        rule, verdict = F.when(fits, h + p).otherwise(rule), F.when(fits, v).otherwise(verdict)
    return rule, verdict


def character_ngrams(text: Column, sizes: tuple[int, ...] = NGRAMS) -> Column:
    """All character n-grams of ``text``; a text shorter than n has none."""
    # A lookahead finds one at each place, in time that grows with the length of the text alone.
    return F.flatten(F.array(*[F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in sizes]))


def site_of(url: Column) -> Column:
    """The host in lower case without a port or one leading ``www.``, ``m.`` or ``blog.``; empty without ``//``."""
    return F.regexp_replace(F.lower(F.regexp_extract(url, r"(?s)\A.*?//([^/?#:]*)", 1)), r"\A(www|m|blog)\.", "")


def with_ngrams(urls: DataFrame, url_column: str) -> DataFrame:
    """Add the character n-grams of host and path, also for a url without a scheme."""
    bare = F.regexp_replace(F.lower(F.trim(F.coalesce(F.col(url_column), F.lit("")))), r"\A[^/?#]*//", "")
    bare = F.regexp_replace(bare, r"\A(www|m|blog)\.", "")
    pattern = r"(?s)\A([^/?#:]*)(?::[0-9]*)?([^?#]*)"
    host = F.translate(F.regexp_extract(bare, pattern, 1), *DISGUISES)
    # Digits of a page number say nothing about a site.
    path = F.regexp_replace(F.regexp_extract(bare, pattern, 2), "[0-9]+", "0")
    of_host = character_ngrams(F.concat(F.lit("^"), host, F.lit("$")))
    of_path = F.transform(character_ngrams(F.concat(path, F.lit("$"))), lambda g: F.concat(F.lit("/"), g))
    return urls.withColumn("_ngrams", F.concat(of_host, of_path))


def _features(features: int) -> HashingTF:
    return HashingTF(numFeatures=features, binary=True, inputCol="_ngrams", outputCol="_features")


def _classifier() -> LogisticRegression:
    return LogisticRegression(featuresCol="_features", labelCol="blocked", probabilityCol="_probability",
                              rawPredictionCol="_raw", predictionCol="_predicted", maxIter=60, regParam=0.02)


def train_url_model(labelled: DataFrame, features: int = FEATURES) -> PipelineModel:
    """Fit the classifier to ``url`` and ``blocked`` (1.0 or 0.0); without any row it blocks nothing."""
    if labelled.isEmpty():
        labelled = labelled.sparkSession.createDataFrame([("", 0.0)], "url string, blocked double")
    return Pipeline(stages=[_features(features), _classifier()]).fit(with_ngrams(labelled, "url"))


def reviewed_urls(labelled: DataFrame) -> DataFrame:
    """``url``, ``site`` and ``label`` of each distinct url of ``labelled`` (``url``, ``allowed``).

    A url without an allowed value, or with both, has a null label."""
    both = F.min("allowed") != F.max("allowed")
    return labelled.groupBy("url").agg(F.when(~both, F.min("allowed")).alias("label")) \
        .select("url", F.coalesce(site_of(F.col("url")), F.lit("")).alias("site"), "label")


def training_urls(reviewed: DataFrame) -> DataFrame:
    """``url`` and ``blocked`` of the reviewed urls that have a label."""
    return reviewed.where("label is not null").select("url", F.when(F.col("label"), 0.0).otherwise(1.0).alias("blocked"))


def judge_unseen_sites(reviewed: DataFrame, folds: int = FOLDS, features: int = FEATURES) -> DataFrame:
    """Add ``verdict``, whether a page may be kept, learned from the labels of other sites alone.

    Sites are dealt into ``folds`` parts by their name; each part is judged by a model of the others.  If these
    have only one label or none, the verdict is that label, or true.
    """
    fold = F.pmod(F.crc32("site"), F.lit(folds)).cast("int").alias("fold")
    blocked = F.when(F.col("label"), 0.0).when(~F.col("label"), 1.0).alias("blocked")
    # Sorted, so that sums, and with them the verdicts, are the same in each run.
    rows = written(_features(features).transform(with_ngrams(reviewed.select("*", fold, blocked), "url")).drop("_ngrams")
                   .repartition("url").sortWithinPartitions("url"), "urls")
    counts = {(r.fold, r.blocked): r["count"] for r in rows.groupBy("fold", "blocked").count().collect()}
    judged = []
    for k in range(folds):
        part, others = rows.where(F.col("fold") == k), rows.where((F.col("fold") != k) & F.col("blocked").isNotNull())
        labels = {label for (f, label), _ in counts.items() if f != k and label is not None}
        if len(labels) == 2:
            verdict = vector_to_array("_probability")[1] <= 0.5
            part = _classifier().fit(others).transform(part)
        else:
            verdict = F.lit(labels != {1.0})
        judged.append(part.select("url", "site", "label", verdict.alias("verdict")))
    return reduce(DataFrame.unionByName, judged)


def judge_urls(pages: DataFrame, id_column: str, url_column: str, model: PipelineModel,
               rules: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``blocked_probability`` and ``verdict`` of each row.

    A null url, or one without ``://``, has an empty host and path and is judged by the model.
    """
    host, path = host_and_path(F.col("_url"))
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("_url")) \
        .withColumn("host", host).withColumn("path", path)
    scored = model.transform(with_ngrams(urls, "_url"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), RULES if rules is None else rules)
    probability = vector_to_array("_probability")[1]
    return scored.select("id", "host", "path", rule.alias("rule"), probability.alias("blocked_probability"),
                         F.coalesce(verdict, F.when(probability > 0.5, "block").otherwise("allow")).alias("verdict"))

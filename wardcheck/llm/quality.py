"""Rejecting junk documents with a guarantee for good ones.

Each document gets a few signals of junk.  For each stratum, labelled good documents that no
cutoff was fitted to show how many of them a cutoff would reject.  An exact binomial bound tells
whether the true share of rejected good documents is below its limit.  The cutoffs of all signals
are tested together, from the most lenient to the strictest, up to the first that fail.  This
needs no correction for their number; only strata share the error probability.  Strata with too
few labels for any cutoff are tested as one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardcheck.workspace import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: The signals that have cutoffs, from the most lenient to the strictest; those in the same place are tested together.
CUTOFFS = {
    "marks_per_word": [4.0, 2.0, 1.5, 1.0, 0.8, 0.6, 0.5, 0.4, 0.3],
    "capital_share": [1.0, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
    "repeated_line_share": [1.0, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3],
}
#: Good documents that may be rejected, and the probability that any stratum exceeds that.
MAX_FALSE_REJECTION = 0.03
ERROR_PROBABILITY = 0.05
OTHER = "other"
_TERMS = 2000


def bound(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` computed once, however often and wherever ``result`` uses it.

    A plain column won't do: the optimiser may copy its expression into a lambda function, which
    then computes it for each element.
    """
    return F.transform(F.array(value), result)[0]


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE), "")


def text_signals(text: Column) -> Column:
    """A struct of the signals that need no n-grams."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def signals(x: Column) -> Column:
        n_words, word_chars = F.size(x["words"]).cast("long"), F.length(F.concat_ws("", x["words"])).cast("long")
        n_lines, repeated = F.size(x["lines"]), F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))
        return F.struct(
            n_words.alias("n_words"), word_chars.alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"), repeated.cast("long").alias("n_dup_lines"),
            (F.regexp_count(text, F.lit(r"[#*$%&|<>!]")) / F.greatest(n_words, F.lit(1))).alias("marks_per_word"),
            (F.regexp_count(text, F.lit(r"\p{Lu}")) / F.greatest(word_chars, F.lit(1))).alias("capital_share"),
            (repeated / F.greatest(n_lines, F.lit(1))).alias("repeated_line_share"))

    return bound(F.struct(split_words(text).alias("words"), lines.alias("lines")), signals)


def words_in_repeated_windows(words: Column, size: int = 3) -> Column:
    """Words that stand in a window of ``size`` words which occurs at least twice in the array.

    Equal windows become neighbours when (hash, place) pairs are sorted, so the work grows with
    n log n in the number of words.
    """
    def windows(w: Column) -> Column:
        def window(x: Column, i: Column) -> Column:
            return F.struct(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)]).alias("h"), i.alias("i"))
        return F.sort_array(F.transform(F.slice(w, 1, F.greatest(F.size(w) - (size - 1), F.lit(0))), window))

    def starts(by_hash: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            return (x["h"] == F.get(by_hash, i - 1)["h"]) | (x["h"] == F.get(by_hash, i + 1)["h"])
        return F.sort_array(F.transform(F.filter(by_hash, repeated), lambda x: x["i"]))

    def covered(begins: Column) -> Column:
        return F.aggregate(F.transform(begins, lambda p, j: F.least(F.lit(size), F.coalesce(
            F.get(begins, j + 1) - p, F.lit(size)))), F.lit(0), lambda total, n: total + n)

    return bound(bound(bound(words, windows), starts), covered).cast("long")


def with_signals(documents: DataFrame, text_column: str, kept_columns: list[str] | None = None) -> DataFrame:
    """``record`` (all or the given columns of the input row as a struct) and its signals; a null text has
    no words or lines."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    record = F.struct(*[F.col(f"`{c}`") for c in kept_columns or documents.columns]).alias("record")
    return documents.select(record, text_signals(text).alias("signals"),
                            words_in_repeated_windows(split_words(text)).alias("n_repeat_words")) \
        .select("record", "signals.*", "n_repeat_words")


def log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for x >= 1 by Stirling's series, exact to about 1e-13."""
    y = x + 8
    shift = F.log(x)
    for i in range(1, 8):
        shift = shift + F.log(x + i)
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * F.pow(y, F.lit(5.0))) - 1 / (1680 * F.pow(y, F.lit(7.0)))
    return (y - 0.5) * F.log(y) - y + 0.9189385332046727 + series - shift


def binomial_bound(k: Column, n: Column, p: float) -> Column:
    """Probability of ``k`` or fewer hits in ``n`` trials of probability ``p``, never too small.

    The terms from k downwards shrink when k < n * p; those beyond the first few thousand are
    bounded by a geometric series.  For a larger k the result is 1.
    """
    k, n = k.cast("double"), n.cast("double")
    at_k = F.exp(log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * F.log(F.lit(p))
                 + (n - k) * F.log(F.lit(1 - p)))

    def ratio(i: Column) -> Column:
        return i * (1 - p) / ((n - i + 1) * p)

    terms = F.aggregate(
        F.sequence(F.lit(0), F.least(k, F.lit(_TERMS)).cast("int")),
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda s, j: F.struct((s["term"] * ratio(k - j)).alias("term"), (s["total"] + s["term"]).alias("total")))
    rest = F.when(k > _TERMS, terms["term"] / (1 - ratio(k - _TERMS))).otherwise(0.0)
    return F.when(k < n * p, F.least(F.lit(1.0), at_k * (terms["total"] + rest))).otherwise(1.0)


def _stratum(column: str, strata: list[str]) -> Column:
    return F.when(F.col(f"record.`{column}`").isin(strata), F.col(f"record.`{column}`")).otherwise(OTHER)


def select_cutoffs(signals: DataFrame, good: DataFrame, id_column: str, stratum_column: str, strata: list[str],
                   max_false_rejection: float = MAX_FALSE_REJECTION, error_probability: float = ERROR_PROBABILITY) -> DataFrame:
    """``stratum`` and one column for each signal: its strictest safe cutoff.

    ``signals`` has the records and signals of all documents, and ``good`` the ids of the labelled good
    ones in its only column.  Strata with too few of
    them share the cutoffs that are safe for all such strata together or, where these have too few
    as well, for all documents.  There is one row for each of ``strata`` and ``other`` at most, and
    none for those without a safe cutoff.
    """
    # The number of steps that reject a document; a step that does is followed by stricter ones only.
    level = F.greatest(*[sum((F.col(name) >= c).cast("int") for c in cutoffs) for name, cutoffs in CUTOFFS.items()])
    rows = signals.select(F.col(f"record.`{id_column}`").alias("_id"), _stratum(stratum_column, strata).alias("stratum"), level.alias("level"))
    counted = rows.join(good.toDF("_good"), F.col("_id") == F.col("_good"), "left_semi").groupBy("stratum", "level").count()
    levels = {name: Counter() for name in [*strata, OTHER]}
    for r in counted.collect():
        levels[r["stratum"]][r["level"]] += r["count"]

    delta = error_probability / len(levels)
    enough = math.ceil(math.log(delta) / math.log(1 - max_false_rejection))
    few = [name for name, n in levels.items() if n.total() < enough]
    pooled = sum((levels[name] for name in few), Counter())
    if pooled.total() < enough:
        pooled = sum(levels.values(), Counter())
    steps = list(zip(*CUTOFFS.values()))
    table = []
    for name, own in levels.items():
        n = pooled if name in few else own
        table += [(name, i, sum(k for x, k in n.items() if x >= len(steps) - i), n.total(), *step)
                  for i, step in enumerate(steps)]
    tested = signals.sparkSession.createDataFrame(table, "stratum string, step int, rejected long, n long, " + ", ".join(
        f"{name}_cutoff double" for name in CUTOFFS))
    in_order = Window.partitionBy("stratum").orderBy("step")
    safe = binomial_bound(F.col("rejected"), F.col("n"), max_false_rejection) <= delta
    return tested.withColumn("safe", safe).withColumn("all_safe", F.min("safe").over(in_order)).where("all_safe") \
        .groupBy("stratum").agg(*[F.min(f"{name}_cutoff").alias(f"{name}_cutoff") for name in CUTOFFS])


def judge_quality(documents: DataFrame, id_column: str, text_column: str, stratum_column: str, strata: list[str],
                  good: DataFrame, min_words: int = 50, max_repeated_percent: int = 50,
                  kept_columns: list[str] | None = None) -> DataFrame:
    """``record``, the signals, ``base_failed`` and ``kept`` for each input row.

    A document fails the base rules with fewer than ``min_words`` words or with more than
    ``max_repeated_percent`` of them in repeated windows.  Others are rejected where a signal
    reaches its stratum's cutoff; where all labels are too few for a guarantee there is none, and they
    are kept.  Values outside ``strata``, null included, form one stratum.  Null ids have no labels.

    The signals are computed once and written with the records; labels are joined to the written rows, of
    which only ids, strata and signals are read.  With ``kept_columns``, which must name id and stratum,
    records have no other columns.
    """
    signals = written(with_signals(documents, text_column, kept_columns), "signals")
    cutoffs = select_cutoffs(signals, good, id_column, stratum_column, strata)
    judged = signals.withColumn("_stratum", _stratum(stratum_column, strata)) \
        .join(F.broadcast(cutoffs), F.col("_stratum") == F.col("stratum"), "left")
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    junk = F.lit(False)
    for s in CUTOFFS:
        junk = junk | F.coalesce(F.col(s) >= F.col(f"{s}_cutoff"), F.lit(False))
    return judged.withColumn("base_failed", base_failed).withColumn("kept", ~F.col("base_failed") & ~junk) \
        .drop("_stratum", "stratum", *[f"{s}_cutoff" for s in CUTOFFS])

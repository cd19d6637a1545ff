"""Ranking all documents for text queries by a BM25-like score in whole numbers.

Documents are indexed in blocks: per term, the block's documents that hold it and how often.  For
the pairs of neighbouring terms of the queries, a second table holds the highest score that any
document of a block gets from both terms together.  A search adds up a query's terms from the rarest
on.  Once the terms still to come can't lift a new document to the k-th best score, only documents
that are found already are looked up, and those that can't reach it either are left out.  Pairs bound
what is still to come more tightly than each term by itself, since frequent terms rarely have their
highest scores in the same document.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.llm.batches import field, map_rows
from wardcheck.llm.ranking import best_rows
from wardcheck.workspace import new_workspace

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
BLOCK_DOCUMENTS = 2000
BLOCK_TERMS = 1_000_000
QUERY_CHARS = 4_000_000
#: A reader decodes a file's blocks together, so each file holds few of them, however large the input is.
FILE_BLOCKS = 4


def terms(text: str | None) -> list[str]:
    """The terms of a text in order, with A-Z lower-cased."""
    return TERM.findall((text or "").encode().lower().decode())


def index_documents(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Blocks of documents that have terms: ``ids`` and ``lengths`` (terms with repeats) by place in the
    block; ``terms`` and ``sizes``, the number of documents holding each; ``places`` and ``times``, the
    documents of all terms one after the other and the term's occurrences there (32-bit binary)."""
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        number: dict[str, int] = {}
        ids, lengths, words = [], [], []

        def block() -> list[tuple]:
            flat = np.concatenate(words) * len(ids) + np.repeat(np.arange(len(ids)), lengths)
            keys, times = np.unique(flat, return_counts=True)
            sizes = np.bincount(keys // len(ids), minlength=len(number))
            row = (list(ids), list(lengths), list(number), sizes.tolist(), (keys % len(ids)).astype("<i4").tobytes(),
                   times.astype("<i4").tobytes())
            for held in (number, ids, lengths, words):
                held.clear()
            return [row]

        total = 0
        for keys, texts in batches:
            for key, text in zip(keys, texts):
                if found := terms(text):
                    ids.append(key)
                    lengths.append(len(found))
                    words.append(np.fromiter((number.setdefault(t, len(number)) for t in found), np.int64, len(found)))
                    total += len(found)
                    if len(ids) == BLOCK_DOCUMENTS or total >= BLOCK_TERMS:
                        yield block()
                        total = 0
        if ids:
            yield block()

    key, integer = documents.schema[id_column].dataType, T.IntegerType()
    return map_rows(documents.select(id_column, text_column), partition, [
        T.StructField("ids", T.ArrayType(key)), T.StructField("lengths", T.ArrayType(integer)),
        T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("sizes", T.ArrayType(integer)),
        T.StructField("places", T.BinaryType()), T.StructField("times", T.BinaryType())])


def in_order(query: Counter, weights: dict[str, int]) -> list[str]:
    """The query's terms that count, from the highest weight down."""
    return sorted((t for t in query if weights.get(t, 0) > 0), key=lambda t: (-weights[t], t))


def neighbours(ordered: list[str]) -> list[tuple[str, str]]:
    """Pairs of neighbouring terms, from the last one forwards."""
    return [(ordered[i - 1], ordered[i]) for i in range(len(ordered) - 1, 0, -2)]


def score_blocks(index: DataFrame, weights: Broadcast, pairs: Broadcast, documents: int, total: int) -> DataFrame:
    """The postings of the weighed terms with their scores, and the joint maxima of ``pairs``.

    Per block: ``ids``; ``terms``, ``ends`` (of each term's documents), ``places`` and ``scores`` (64-bit);
    ``pairs``, the numbers of those pairs of which a document holds both terms, and ``joint``, the most that
    any document of the block gets from the two.
    """
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        for batch in batches:
            for ids, lengths, names, sizes, places, times in zip(*batch):
                ends = np.cumsum(sizes)
                place, tf = np.frombuffer(places, "<i4"), np.frombuffer(times, "<i4").astype(np.int64)
                longer = 75 + 25 * np.array(lengths, np.int64) * documents // total
                score = 1_000_000_000 * tf // (1000 * tf + 12 * longer[place])
                postings = {t: (place[e - n:e], score[e - n:e] * w) for t, n, e in zip(names, sizes, ends.tolist())
                            if (w := weights.value.get(t, 0)) > 0}
                found, joint, dense = [], [], np.zeros(len(ids), np.int64)
                for i, (a, b) in enumerate(pairs.value):
                    if a in postings and b in postings:
                        (at_a, score_a), (at_b, score_b) = postings[a], postings[b]
                        dense[at_a] = score_a
                        both = dense[at_b] > 0
                        if both.any():
                            found.append(i)
                            joint.append(int((dense[at_b] + score_b)[both].max()))
                        dense[at_a] = 0
                parts = list(postings.values())
                yield [(ids, list(postings), np.cumsum([len(p) for p, _ in parts]).tolist(),
                        b"".join(p.tobytes() for p, _ in parts), b"".join(s.tobytes() for _, s in parts), found, joint)]

    key, integer, long = index.schema["ids"].dataType, T.IntegerType(), T.LongType()
    return map_rows(index, partition, [
        T.StructField("ids", key), T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("ends", T.ArrayType(integer)),
        T.StructField("places", T.BinaryType()), T.StructField("scores", T.BinaryType()),
        T.StructField("pairs", T.ArrayType(integer)), T.StructField("joint", T.ArrayType(long))], batch_rows=1)


def pair_bound(times: tuple[int, int], most: tuple[int, int], joint: int) -> int:
    """The most that a document gets from two terms which the query holds so many times each.

    ``most`` has the highest score of each term and ``joint`` that of documents with both, or 0."""
    (m, n), (a, b) = times, most
    both = min(m, n) * joint + (m - min(m, n)) * a + (n - min(m, n)) * b if joint else 0
    return max(m * a, n * b, min(both, m * a + n * b))


def search_block(query: list[tuple[str, int]], postings: dict[str, tuple[np.ndarray, np.ndarray]], most: dict[str, int],
                 joint: dict[tuple[str, str], int], size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of documents, all of those included that score ``least`` or more.

    ``query`` has terms and how often the query holds them, in the order that its pairs were made of.
    """
    bounds = [0] * (len(query) + 2)  # what the terms from each one on can add
    for i in range(len(query) - 1, -1, -1):
        term, times = query[i]
        bounds[i] = bounds[i + 1] + times * most.get(term, 0)
        if i + 1 < len(query) and (len(query) - i) % 2 == 0:
            after, times_after = query[i + 1]
            bounds[i] = bounds[i + 2] + pair_bound((times, times_after), (most.get(term, 0), most.get(after, 0)),
                                                   joint.get((term, after), 0))
    scores, candidates = np.zeros(size, np.int64), None
    for i, (term, times) in enumerate(query):
        if candidates is None and bounds[i] < least:  # the terms from here on are non-essential
            candidates = np.flatnonzero(scores)
        if candidates is not None:
            candidates = candidates[scores[candidates] + bounds[i] >= least]
            if not len(candidates):
                break
        if term not in postings:
            continue
        places, gains = postings[term]
        if candidates is None or len(candidates) * 8 > len(places):
            scores[places] += gains * times
        else:
            at = np.minimum(np.searchsorted(places, candidates), len(places) - 1)
            scores[candidates] += np.where(places[at] == candidates, gains[at] * times, 0)
    if candidates is None:
        candidates = np.flatnonzero(scores)
    candidates = candidates[scores[candidates] >= max(least, 1)]
    return candidates, scores[candidates]


def search_blocks(blocks: DataFrame, queries: Broadcast, pairs: Broadcast, k: int) -> DataFrame:
    """``query`` (its number), ``id`` and ``score``: of each task's blocks, the ``k`` best documents at least."""
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        best: list[list[tuple]] = [[] for _ in queries.value]
        least = [1] * len(best)
        for batch in batches:
            for ids, names, ends, places, scores, found, maxima in zip(*batch):
                place, score = np.frombuffer(places, "<i4"), np.frombuffer(scores, "<i8")
                postings = {t: (place[a:b], score[a:b]) for t, a, b in zip(names, [0, *ends], ends)}
                most = {t: int(s.max()) for t, (_, s) in postings.items()}
                joint = {pairs.value[i]: m for i, m in zip(found, maxima)}
                for q, query in enumerate(queries.value):
                    at, values = search_block(query, postings, most, joint, len(ids), least[q])
                    if len(values) > k:  # ties with the k-th stay, as ids decide them
                        good = values >= np.partition(values, -k)[-k]
                        at, values = at[good], values[good]
                    best[q] += [(v, ids[i]) for v, i in zip(values.tolist(), at.tolist())]
                    if len(best[q]) >= k and len(values):
                        # Ties are decided here: the smaller id first, null last.
                        best[q] = sorted(best[q], key=lambda r: (-r[0], r[1] is None, r[1] if r[1] is not None else 0))[:k]
                        least[q] = max(1, best[q][-1][0])
        yield [(q, key, value) for q, rows in enumerate(best) for value, key in rows]

    key = blocks.schema["ids"].dataType.elementType
    return map_rows(blocks, partition, [T.StructField("query", T.IntegerType()), T.StructField("id", key),
                                        T.StructField("score", T.LongType())], batch_rows=1)


def query_blocks(queries: DataFrame, id_column: str, text_column: str, chars: int) -> Iterator[list[tuple]]:
    """The queries as ``(id, terms with their numbers)``, in lists of about so many characters."""
    rows, held = [], 0
    for key, text in queries.select(id_column, text_column).toLocalIterator():
        rows.append((key, Counter(terms(text))))
        held += len(text or "") + 100
        if held >= chars:
            yield rows
            rows, held = [], 0
    if rows:
        yield rows


def search_documents(documents: DataFrame, id_column: str, text_column: str, queries: DataFrame, query_id_column: str,
                     query_text_column: str, k: int = 20, query_chars: int = QUERY_CHARS) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best documents of each query.

    With N documents that have terms, of which df hold a term, L terms in all and n in a document, a
    term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``.  Where it occurs tf times it scores its weight times
    ``10^9 tf div (1000 tf + 12 m)`` with ``m = 75 + 25 n N div L``, once for each time the query holds it.

    Only scores above 0 count.  Of equal scores the smaller id comes first, null last.  Repeated rows
    are ranked one after the other.  Repeated queries each get their results; queries or documents
    without terms get none.  The queries are broadcast in blocks of about ``query_chars`` characters, each
    of which is compared with the whole index.
    """
    spark, folder = documents.sparkSession, new_workspace(documents.sparkSession, "lexical")
    index_documents(documents, id_column, text_column).write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    count, total = index.select(F.sum(F.size("ids")), F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda s, n: s + n))).first()
    result = None
    for number, rows in enumerate(query_blocks(queries, query_id_column, query_text_column, query_chars)):
        # No larger than the queries of a block.
        wanted = spark.createDataFrame([(t,) for t in set().union(*(q for _, q in rows))], "term string")
        sizes = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("t")).select(F.col("t.terms").alias("term"), "t.sizes") \
            .join(F.broadcast(wanted), "term", "left_semi").groupBy("term").agg(F.sum("sizes").alias("df"))
        weights = {r.term: math.floor(1000 * math.log((2 * count + 2) / (2 * r.df + 1))) for r in sizes.collect()}
        ordered = [[(t, query[t]) for t in in_order(query, weights)] for _, query in rows]
        pairs = sorted({p for query in ordered for p in neighbours([t for t, _ in query])})
        shared = [spark.sparkContext.broadcast(x) for x in (weights, pairs, ordered)]
        score_blocks(index, *shared[:2], count or 0, total or 1) \
            .write.option("maxRecordsPerFile", FILE_BLOCKS).parquet(f"{folder}/scored-{number}")
        found = search_blocks(spark.read.parquet(f"{folder}/scored-{number}"), shared[2], shared[1], k)
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(rows)],
                                      T.StructType([T.StructField("query", T.IntegerType()), field(queries, query_id_column, "query_id")]))
        best = best_rows(found, "query", [F.desc("score"), F.asc_nulls_last("id")], "id", k).join(names, "query") \
            .select("query_id", "rank", "id", "score")
        result = best if result is None else result.unionByName(best)
    if result is None:
        schema = T.StructType([field(queries, query_id_column, "query_id"), T.StructField("rank", T.IntegerType()),
                               field(documents, id_column, "id"), T.StructField("score", T.LongType())])
        return spark.createDataFrame([], schema)
    return result

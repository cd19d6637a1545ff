"""Exact search for the vectors with the highest inner products, in whole numbers.

Each dimension is a term with two posting lists: the vectors that are positive there, and those that
are negative.  A query gains from the list of its own sign and loses from the other.  Its terms are
ordered by the most that a vector of the shard can gain.  The last ones, which together can't reach the
k-th best score so far, are non-essential: only vectors that an essential list holds are candidates.
They are scored on the essential terms, and then on one term after the other while they can still
reach the k-th best.

Vectors are dealt to shards and queries to blocks.  Each pair of a shard and a block is one group of
bounded size, and the results of the shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from wardcheck.llm.ranking import best_rows
from wardcheck.workspace import checkpoint_dir

SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
#: Vectors of a shard are searched in steps, so that later ones meet the threshold of earlier ones.
STEP = 2048


def whole_numbers(vectors: pa.ChunkedArray, scale: int, dimensions: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, a row for each vector; short vectors get zeros at the end."""
    lengths = pc.list_value_length(vectors).to_numpy()
    out = np.zeros((len(vectors), dimensions))
    out[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.floor(out * scale)


class Postings:
    """The posting lists of some vectors: values by dimension, and which vectors each signed list holds."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.positive = np.packbits(self.values > 0, axis=1), np.packbits(self.values < 0, axis=1)
        self.most = np.maximum(self.values.max(1), 0), np.maximum(-self.values.min(1), 0)

    def search(self, query: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of vectors, all of those included that score ``least`` or more."""
        gains = np.where(query > 0, query * self.most[0], -query * self.most[1])
        order = np.argsort(-gains, kind="stable")
        rest = np.concatenate([np.cumsum(gains[order][::-1])[::-1], [0]])  # what the terms from each one on can add
        essential = int(np.count_nonzero(rest >= least))
        if essential > len(query):  # a vector in none of the lists can have the score, too
            return np.arange(self.values.shape[1]), query @ self.values
        terms = order[:essential]
        if not essential:
            return terms, query[terms]
        lists = np.where((query[terms] > 0)[:, None], self.positive[0][terms], self.positive[1][terms])
        held = np.unpackbits(np.bitwise_or.reduce(lists), count=self.values.shape[1])
        scores = query[terms] @ self.values[terms]
        found = np.flatnonzero(held & (scores + rest[essential] >= least))
        scores = scores[found]
        for i, term in enumerate(order[essential:], essential + 1):
            scores = scores + query[term] * self.values[term, found]
            good = scores + rest[i] >= least
            found, scores = found[good], scores[good]
        return found, scores


def _search_shard(queries: pa.Table, vectors: pa.Table, scale: int, k: int) -> pa.Table:
    """``query``, ``id`` and ``score`` of the ``k`` best vectors of the shard for each query; ``own`` tells
    whether id and vector are the query's.  Ids stay in Arrow, as numbers beside a null would lose digits in pandas."""
    # Equal scores: the smaller id first, null last.
    vectors = vectors.take(pc.sort_indices(vectors["id"], null_placement="at_end"))
    width = max(pc.max(pc.list_value_length(side["vector"])).as_py() for side in (queries, vectors))
    asked, stored = (whole_numbers(side["vector"], scale, width) for side in (queries, vectors))
    if width * np.abs(asked).max(initial=0) * np.abs(stored).max(initial=0) >= 2 ** 53:
        asked, stored = ([[int(x) for x in row] for row in side] for side in (asked, stored))
        asked, stored = np.array(asked, object), np.array(stored, object)  # whole numbers of any size
    places = [np.zeros(0, np.int64)] * len(asked)
    scores = [np.zeros(0, asked.dtype)] * len(asked)
    for first in range(0, len(stored), STEP):
        postings = Postings(stored[first:first + STEP])
        for q, query in enumerate(asked):
            least = scores[q][-1] if len(scores[q]) == k else -np.inf
            found, values = postings.search(query, least)
            if len(found):
                all_places, all_scores = np.concatenate([places[q], found + first]), np.concatenate([scores[q], values])
                if len(all_scores) > 8 * k:
                    good = np.flatnonzero(all_scores >= np.partition(all_scores, -k)[-k])
                    all_places, all_scores = all_places[good], all_scores[good]
                best = np.argsort(-all_scores, kind="stable")[:k]
                places[q], scores[q] = all_places[best], all_scores[best]
    lengths = [len(p) for p in places]
    place, number = np.concatenate(places), np.repeat(np.arange(len(asked)), lengths)
    score = np.concatenate(scores)
    if score.dtype == object:
        score = [min(max(s, 1 - 2 ** 63), 2 ** 63 - 1) for s in score]
    ids, asking = vectors["id"].take(pa.array(place)), queries["id"].take(pa.array(number))
    same = pc.if_else(pc.is_null(asking), pc.is_null(ids), pc.fill_null(pc.equal(ids, asking), False)).to_numpy()
    return pa.table({"query": queries["query"].take(pa.array(number)), "id": ids, "score": np.asarray(score, np.int64),
                     "own": same & (stored[place] == asked[number]).all(1)})


def search_vectors(vectors: DataFrame, id_column: str, vector_column: str, queries: Column, k: int = 20, scale: int = 64,
                   shard_vectors: int = SHARD_VECTORS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of the ``k`` best vectors of each row where
    ``queries`` is true, the row itself left out.

    The score is the inner product of the vectors with each component x turned into ``floor(scale * x)``;
    scores beyond 64 bits are cut to the largest such number.  Of equal scores the smaller id comes first,
    null last.  Vectors that are null or hold a null or a component that is not finite take no part; of
    two lengths, the shorter vector counts as filled up with zeros.  Repeated rows are rows of their own.
    """
    checkpoint_dir(vectors.sparkSession)
    scaled = F.transform(F.col(f"`{vector_column}`"), lambda x: x.cast("double") * scale)
    finite = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(finite).select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").cast("array<double>").alias("vector"),
                                        F.coalesce(queries, F.lit(False)).alias("asks"))
    # A checkpoint fixes the numbers of the queries, also those of repeated rows.
    asked = rows.where("asks").select(F.monotonically_increasing_id().alias("query"), "id", "vector").checkpoint()
    n_vectors, n_queries = rows.count(), asked.count()
    shards, blocks = max(1, -(-n_vectors // shard_vectors)), max(1, -(-n_queries // block_queries))

    def dealt(df: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        # Both sides need the same type of key: equal numbers of two types go to different partitions.
        return df.withColumn(own, F.pmod(F.xxhash64(key, "vector"), F.lit(parts)).cast("int")) \
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    left = dealt(asked, "query", "block", blocks, "shard", shards)
    right = dealt(rows.select("id", "vector"), "id", "shard", shards, "block", blocks)
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("id", vectors.schema[id_column].dataType),
                           T.StructField("score", T.LongType()), T.StructField("own", T.BooleanType())])
    arrow = to_arrow_schema(schema)

    def search(q: pa.Table, v: pa.Table) -> pa.Table:
        # One more than k, since a query may find itself.
        return _search_shard(q, v, scale, k + 1) if len(q) and len(v) else arrow.empty_table()

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(search, schema)
    best = best_rows(found, "query", [F.desc("score"), F.asc_nulls_last("id")], "id", k + 1)
    # One row with the query's id and vector is left out, or the last one where none is among the best.
    own = F.coalesce(F.min(F.when(F.col("own"), F.col("rank"))).over(Window.partitionBy("query")), F.lit(k + 1))
    return best.withColumn("own", own).where("rank != own").join(asked.select("query", F.col("id").alias("query_id")), "query") \
        .select("query_id", (F.col("rank") - (F.col("rank") > F.col("own")).cast("int")).alias("rank"), "id", "score")

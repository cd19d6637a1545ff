"""Connected components of records linked by shared attribute values.

Records sharing a value are linked to a smallest record id (a star), never to each other
pairwise, so a value shared by a third of all records adds one edge per record instead of a
quadratic number.  Components are then found by contraction: every node is merged into the one
of its neighbours and itself that comes first in an order by hash, and edges between the merged
nodes are followed up until none is left.  In such an order about a third of the nodes of a chain
remain in each round, so long chains take few rounds and later rounds are small.

Tables are written before each join.  That cuts the lineage, keeps lost executors from
replaying earlier rounds, and leaves both sides of the joins as plain shuffles, so adaptive
execution can split a hub with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcheck.workspace import written

HUB_PARTS = 64


def star_edges(links: DataFrame, id_col: str, key_col: str, parts: int = HUB_PARTS) -> DataFrame:
    """Edges ``(src, dst)`` that connect all records sharing a key; ``links`` has one row per
    (record id, key), null keys ignored.

    A key's records are spread over ``parts`` stars by their id, and the centres of those form
    another star, so no task has to hold all records of a frequent key.
    """
    pairs = links.where(F.col(key_col).isNotNull()).select(
        F.col(id_col).alias("node"), F.col(key_col).alias("key"),
        F.pmod(F.xxhash64(id_col), F.lit(parts)).alias("part")).distinct()
    hubs = pairs.groupBy("key", "part").agg(F.min("node").alias("hub"))
    centres = hubs.groupBy("key").agg(F.min("hub").alias("centre"))
    spokes = pairs.join(hubs, ["key", "part"]).select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    return spokes.unionByName(hubs.join(centres, "key").select(F.col("hub").alias("src"), F.col("centre").alias("dst"))) \
        .where("src != dst")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src, dst``, each in one direction or both),
    where ``component`` is the smallest node id of its component."""
    edges = written(edges.select(F.explode(F.array(F.struct("src", "dst"), F.struct(
        F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e")).select("e.*").distinct(), "edges")
    def place(column: str) -> Column:
        return F.struct(F.xxhash64(column).alias("hash"), F.col(column).alias("node"))

    rounds = []
    left = edges
    while not left.isEmpty():
        first = F.least(F.min(place("dst")), place("src"))
        merged = written(left.groupBy("src").agg(first["node"].alias("into")), "merged")
        rounds.append(merged)
        left = written(left.join(merged, "src").select("dst", F.col("into").alias("a")) \
            .join(merged.select(F.col("src").alias("dst"), "into"), "dst").where("a != into") \
            .select(F.col("a").alias("src"), F.col("into").alias("dst")).distinct(), "edges")
    if not rounds:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    found = rounds.pop()
    while rounds:
        last = found.select(F.col("src").alias("into"), F.col("into").alias("last"))
        found = written(rounds.pop().join(last, "into", "left").select("src", F.coalesce("last", "into").alias("into")), "merged")
    smallest = written(found.groupBy("into").agg(F.min("src").alias("component")), "components")
    return found.join(smallest, "into").select(F.col("src").alias("node"), "component")

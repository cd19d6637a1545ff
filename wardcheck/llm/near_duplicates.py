"""Finding near-duplicate documents by the Jaccard similarity of their word n-grams, without loss.

1. Each text becomes a sorted array of hashed n-grams.  Equal sets are one from here on.
2. Two similar sets differ in few n-grams.  Cut into more slices by hash value than that, they
   have an equal slice.  All sets with an equal slice meet in the group of the smallest of them.
3. In a group, hashed bitmaps bound each overlap from above, by the bits that one set has and the
   other lacks.  Sets joined by a chain of pairs that may be similar are a family.  Texts that only
   share a passage meet in groups, but their bitmaps keep them out of one family.
4. The texts of each family are brought together, and pairs that pass the bound are verified on the
   sorted arrays.  Connected components of these links are the classes.

Groups and families are sorted by size and cut into tiles.  Only tiles whose sizes allow the
similarity are compared.  Sets already linked within a pair of tiles are not compared again, so a
group of copies gives one link for each member.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.llm.batches import map_rows
from wardcheck.operators.components import connected_components
from wardcheck.workspace import written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TILE_GRAMS = 500_000
BITMAP_TILE_GRAMS = 4_000_000
SET_GRAMS = 500
CACHED_WORDS = 400_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words; the cache starts anew when it is full."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of ``size`` words, A-Z lower-cased; a text with fewer words
    is one n-gram, and one without words has none."""
    words = WORD.findall((text or "").encode().lower().decode())
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    if not size:
        return values
    grams = np.full(len(values) - size + 1, size, np.uint64)
    for i in range(size):
        grams = mix(grams + _MIX + values[i:len(values) - size + 1 + i])
    return np.unique(grams)


def set_id(grams: np.ndarray) -> int:
    """A signed 64-bit digest of a set."""
    return int.from_bytes(xxhash.xxh3_64_digest(grams.tobytes()), "big", signed=True)


def band(size: int, percent: int) -> int:
    """Sizes of one band, or of two neighbouring ones, hold all sizes that can be similar."""
    return int(math.log(size) / math.log(100 / percent) + 1e-9)


def slice_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if they are similar enough.

    A set takes part in its own size band and, as the smaller partner, in the next.  A band has
    ``spare + 1`` more slices than its largest pairs can have differences, so similar sets have as many
    equal slices at least.  Each set leaves out the ``spare`` smallest of its slices, as small ones are
    often equal by chance: the largest of the equal slices is never among them.
    """
    keys = []
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams + _MIX), dtype=np.uint64)])
    own = band(len(grams), percent)
    for b in (own, own + 1):
        largest = (100 / percent) ** (b + 1)
        differences = int(2 * largest * (100 - percent) / (100 + percent) + 1e-9)
        spare = 0 if differences == 0 else (differences + 3) // 4
        n = differences + 1 + spare
        # Slice i holds the hashes from i/n to (i+1)/n of their range.
        edges = np.searchsorted(grams >> np.uint64(11), (np.arange(n + 1) * ((1 << 53) / n)).astype(np.uint64))
        sums = total[edges[1:]] - total[edges[:-1]]
        place = np.lexsort((np.arange(n), sums, edges[1:] - edges[:-1]))[spare:]
        keys.append(mix(mix(sums[place]) + place.astype(np.uint64) * _MIX + np.uint64(b)))
    return np.concatenate(keys).view(np.int64)


def _texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The text under a key of its row, which also tells rows with repeated or missing ids apart."""
    return documents.select(F.xxhash64(id_column, text_column).alias("row"), F.col(text_column).alias("text"))


def document_sets(documents: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """``id``, ``row``, ``n_shingles``, ``set`` and ``bits`` (both null without words) of each document."""
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        hashes = WordHashes()
        for ids, rows, texts in batches:
            out = []
            for key, row, text in zip(ids, rows, texts):
                grams = shingles(text, size, hashes)
                out.append((key, row, len(grams), *((set_id(grams), bitmap(grams)) if len(grams) else (None, None))))
            yield out

    long = T.LongType()
    return map_rows(documents.select(id_column, F.xxhash64(id_column, text_column), text_column), partition,
                    [T.StructField("id", documents.schema[id_column].dataType), T.StructField("row", long),
                     T.StructField("n_shingles", long), T.StructField("set", long), T.StructField("bits", T.BinaryType())])


def groups(documents: DataFrame, text_column: str, size: int, percent: int) -> DataFrame:
    """``set``, ``family``: sets with an equal slice share a group at least, named after its smallest set."""
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
        hashes, seen = WordHashes(), set()
        for (texts,) in batches:
            for i in range(0, len(texts), 2000):
                keys, sets = [], []
                for text in texts[i:i + 2000]:
                    grams = shingles(text, size, hashes)
                    if len(grams) and (digest := set_id(grams)) not in seen:
                        seen.add(digest)  # a task sends the keys of copies once
                        keys.append(slice_keys(grams, percent))
                        sets.append(np.full(len(keys[-1]), digest))
                if keys:
                    yield np.concatenate(keys), np.concatenate(sets)

    keys = map_rows(documents.select(text_column), partition,
                    [T.StructField("key", T.LongType()), T.StructField("set", T.LongType())])
    smallest = F.min("set").over(Window.partitionBy("key"))
    others = written(keys.select("set", smallest.alias("family")).where("set != family").distinct())
    return others.unionByName(others.select(F.col("family").alias("set"), "family").distinct())


def families(members: DataFrame, sets: DataFrame, percent: int, tile_grams: int = BITMAP_TILE_GRAMS) -> DataFrame:
    """``set``, ``family`` of all sets whose bitmap allows that they are similar to another of their group.

    ``members`` has ``set`` and ``family``, the group; ``sets`` has ``set``, ``n`` and ``bits``.
    """
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        for batch in batches:
            out = []
            for ids, sizes, bits, low, high in zip(*batch):
                links = spread(np.array(sizes), folded(bits), np.array(low), np.array(high), percent)
                out += [(ids[a], ids[b]) for a, b in links]
            yield out

    placed = tiles(members.join(sets.select("set", "n"), "set"), percent, tile_grams)
    member = F.struct("set", "n", "bits", (F.col("tile") == F.col("low")).alias("in_low"), (F.col("tile") == F.col("high")).alias("in_high"))
    met = placed.join(sets, "set").groupBy("family", "low", "high").agg(F.collect_list(member).alias("m"))
    links = map_rows(met.select("m.set", "m.n", "m.bits", "m.in_low", "m.in_high"), partition,
                     [T.StructField("src", T.LongType()), T.StructField("dst", T.LongType())], batch_rows=500)
    return connected_components(links).select(F.col("node").alias("set"), F.col("component").alias("family"))


def tiles(members: DataFrame, percent: int, tile_grams: int = TILE_GRAMS) -> DataFrame:
    """``set``, ``family``, ``tile``, ``other``: each member once for each pair of tiles it takes part in.

    ``members`` has ``set``, ``family`` and ``n``.  A tile has about ``tile_grams`` n-grams, those of its last
    set included or not.  Places in a family come from sums by size, so no task has to hold a family;
    members of equal size are spread by their hash.
    """
    # Each set counts for some more n-grams than it has, which bounds the number of small ones.
    room = F.col("n") + SET_GRAMS
    sizes = members.groupBy("family", "n").agg(F.count(F.lit(1)).alias("count"))
    before = Window.partitionBy("family").orderBy("n").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("family", "n", "count", F.coalesce(F.sum(F.col("count") * room).over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.pmod(F.xxhash64("set"), F.col("count")) * room
    placed = written(members.join(starts, ["family", "n"]).select("set", "family", "n", F.floor(place / tile_grams).alias("tile")))
    ranges = placed.groupBy("family", "tile").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    a, b = ranges.alias("a"), ranges.alias("b")
    pairs = a.join(b, (F.col("a.family") == F.col("b.family")) & (F.col("a.tile") <= F.col("b.tile"))
                   & (100 * F.col("a.most") >= percent * F.col("b.least"))) \
        .select("a.family", F.col("a.tile").alias("low"), F.col("b.tile").alias("high"))
    sides = pairs.select("family", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("tile"))
    return placed.join(sides, ["family", "tile"]).select("set", "family", "low", "high", "tile")


def bitmap(grams: np.ndarray, size: int | None = None) -> bytes:
    """Bits that hashes of n-grams set, at least twice as many as ``size`` or the set's own size."""
    bits = 1 << max(6, int(2 * (size or len(grams)) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(grams & np.uint64(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks, bitorder="little").tobytes()


def folded(bitmaps: list[bytes]) -> np.ndarray:
    """One row for each bitmap; longer ones are folded to the length of the shortest."""
    length = min(map(len, bitmaps))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, length // 8)) for b in bitmaps])


def spread(sizes: np.ndarray, signs: np.ndarray, low: np.ndarray, high: np.ndarray, percent: int,
           similar: Callable[[int, int], bool] = lambda a, b: True) -> list[tuple[int, int]]:
    """Links that connect all sets whose bitmaps ``signs`` allow the similarity and that are ``similar``.

    Only pairs of a ``low`` and a ``high`` member count.  The search goes from set to set and compares
    each with those not reached yet.
    """
    left, links = np.ones(len(sizes), bool), []
    for first in range(len(sizes)):
        queue = [first] if left[first] else []
        left[first] = False
        while queue:
            at = queue.pop()
            others = np.flatnonzero(left & ((low[at] & high) | (high[at] & low)))
            least, most = np.minimum(sizes[others], sizes[at]), np.maximum(sizes[others], sizes[at])
            others = others[100 * least >= percent * most]
            if not len(others):
                continue
            lacking = np.bitwise_count(signs[at] & ~signs[others]).sum(1, dtype=np.int64)
            extra = np.bitwise_count(signs[others] & ~signs[at]).sum(1, dtype=np.int64)
            bound = np.minimum(sizes[at] - lacking, sizes[others] - extra)
            for other in others[(100 + percent) * bound >= percent * (sizes[at] + sizes[others])]:
                if similar(at, other):
                    links.append((at, int(other)))
                    left[other] = False
                    queue.append(int(other))
    return links


def link_sets(sets: list[np.ndarray], low: np.ndarray, high: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets; only pairs of a ``low`` and a ``high`` member count."""
    def similar(at: int, other: int) -> bool:
        a, b = sets[at], sets[other]
        place = np.minimum(np.searchsorted(a, b), len(a) - 1)
        overlap = int((a[place] == b).sum())
        return 100 * overlap >= percent * (len(a) + len(b) - overlap)

    sizes = np.array([len(s) for s in sets])
    return spread(sizes, folded([bitmap(s, sizes.max()) for s in sets]), low, high, percent, similar)


def similar_links(texts: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``src``, ``dst`` of verified links; ``members`` has ``row``, ``set``, ``low``, ``high``, ``tile``."""
    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        sets = [shingles(t, size, hashes) for t in frame["text"]]
        low, high = (frame["tile"] == frame["low"]).to_numpy(), (frame["tile"] == frame["high"]).to_numpy()
        ids, links = frame["set"].to_numpy(), link_sets(sets, low, high, percent)
        return pd.DataFrame({"src": [ids[a] for a, _ in links], "dst": [ids[b] for _, b in links]}, dtype="int64")

    # Repeated rows are reduced to one on the way to the join, where they are together anyway.
    return (members.join(texts.dropDuplicates(["row"]), "row").groupBy("family", "low", "high")
            .applyInPandas(linked, "src long, dst long"))


def near_duplicates(documents: DataFrame, id_column: str, text_column: str, size: int = 5,
                    percent: int = 80) -> DataFrame:
    """``id``, ``row``, ``n_shingles`` and ``class`` of each document.

    Documents have the same class if a chain of links joins them; two are linked if their n-grams of
    ``size`` words have a Jaccard similarity of ``percent`` or more.  ``class`` is null for a text
    without words, which is linked with nothing.  ``row`` is a hash of id and text.  Repeated or
    missing ids don't matter, as classes are formed by content.
    """
    sets = written(document_sets(documents, id_column, text_column, size))
    known = sets.where("set is not null").withColumnRenamed("n_shingles", "n")
    found = families(groups(documents, text_column, size, percent), known.select("set", "n", "bits").dropDuplicates(["set"]), percent)
    members = written(found.join(known.groupBy("set").agg(F.min("row").alias("row"), F.min("n").alias("n")), "set"))
    placed = tiles(members.select("set", "family", "n"), percent).join(members.select("set", "row"), "set")
    # The written table's size is known, so a small one is sent to the texts instead of these to it.
    texts = _texts(documents, id_column, text_column).join(members.select("row"), "row", "left_semi")
    links = similar_links(texts, placed, size, percent)
    classes = connected_components(links)
    return (sets.join(classes, F.col("set") == F.col("node"), "left")
            .select("id", "row", "n_shingles", F.coalesce("component", "set").alias("class")))

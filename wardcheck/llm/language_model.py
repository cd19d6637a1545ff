"""Scoring texts with a word bigram model of the Katz kind.

Good-Turing estimates discount small counts; what they free goes to unseen words, and after each
word to the words never seen there, with weights that make all probabilities sum to one exactly.
All pairs and words belong to the model, those seen once included.

To score a corpus, the pairs of all its texts are dealt out to buckets by the word before, in text
order and as small numbers.  A bucket has every pair that follows a word, so it can count and score
them on the spot, and only sums for each text go back.  Pairs after a very frequent word are spread
over all buckets, which then share that word's sums.  The most frequent words are numbered in
memory, with a bound at any corpus size; counts of the others reach the buckets by a join, so what
is in memory has no effect on the scores.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.llm.batches import map_rows
from wardcheck.llm.near_duplicates import WordHashes, mix
from wardcheck.workspace import new_workspace, written

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: So many words and so many pairs have a place in memory at most.
IN_MEMORY = 4_000_000
#: Tokens whose pairs are counted and scored together.
BUCKET_TOKENS = 2_000_000
LARGEST_DISCOUNTED = 5
CHUNK_TOKENS = 2_000_000
END = np.uint64(0)


def tokens(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Hashes of the words with A-Z lower-cased, and the end of the text."""
    words = WORD.findall((text or "").encode().lower().decode())
    out = np.zeros(len(words) + 1, np.uint64)
    out[:-1] = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return out


def after(words: np.ndarray) -> np.ndarray:
    """The word before each; a text starts after an end, so every word is as often before another as it occurs."""
    return np.concatenate([words[-1:], words[:-1]])


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(before + np.uint64(1)) + words)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``before`` (null for single words), ``word`` and ``n`` over the only column of ``texts``."""
    def rows(parts: list[np.ndarray]) -> Iterator[list[tuple]]:
        words = np.concatenate(parts)
        unique, n = np.unique(words, return_counts=True)
        yield [(None, w, k) for w, k in zip(unique.view(np.int64).tolist(), n.tolist())]
        # Every text ends with END, so the word before the next text's first is END as well.
        before = after(words)
        _, first, n = np.unique(pair_keys(before, words), return_index=True, return_counts=True)
        a, b = before[first].view(np.int64), words[first].view(np.int64)
        for i in range(0, len(first), 100_000):
            part = slice(i, i + 100_000)
            yield list(zip(a[part].tolist(), b[part].tolist(), n[part].tolist()))

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        hashes, parts, held = WordHashes(), [], 0
        for (column,) in batches:
            for text in column:
                parts.append(tokens(text, hashes))
                held += len(parts[-1])
                if held >= CHUNK_TOKENS:
                    yield from rows(parts)
                    parts, held = [], 0
        if parts:
            yield from rows(parts)

    long = T.LongType()
    counted = map_rows(texts, partition, [T.StructField(c, long) for c in ("before", "word", "n")])
    return counted.groupBy("before", "word").agg(F.sum("n").alias("n"))


def discounts(count_of_counts: dict[int, int], largest: int = LARGEST_DISCOUNTED) -> np.ndarray:
    """Katz's factors for counts 0 to ``largest`` from the numbers of n-grams seen so often.

    Where these are too few or too irregular for an estimate, a count r keeps the share r / (r + 0.5).
    """
    seen = [count_of_counts.get(r, 0) for r in range(largest + 2)]
    out = np.array([r / (r + 0.5) for r in range(largest + 1)])
    if min(seen[1:]) > 0 and (tail := (largest + 1) * seen[-1] / seen[1]) < 1:
        for r in range(1, largest + 1):
            estimate = ((r + 1) * seen[r + 1] / (r * seen[r]) - tail) / (1 - tail)
            if 0 < estimate < 1:
                out[r] = estimate
    return out


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.where(n < len(factors), factors[np.minimum(n, len(factors) - 1)], 1.0)


def discounted_column(n: Column, factors: np.ndarray) -> Column:
    kept = F.lit(1.0)
    for r, factor in enumerate(factors.tolist()[1:], 1):
        kept = F.when(n == r, factor).otherwise(kept)
    return n * kept


@dataclass
class KatzModel:
    """Sorted arrays for lookups; all probabilities are base-10 logarithms."""

    total: int  # training tokens
    types: int  # distinct training tokens
    factors: np.ndarray  # discounts of words
    unseen: float  # probability of each unseen word
    words: np.ndarray
    counts: np.ndarray
    backoff: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def word_score(self, n: np.ndarray) -> np.ndarray:
        """Probability of a word seen ``n`` times, without regard to the word before."""
        known = discounted(n, self.factors) / max(self.total, 1)
        return np.log10(np.where(n > 0, known, self.unseen))


def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Values of the wanted keys, and which were found."""
    if not len(keys):
        return np.full(len(wanted), missing), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    found = keys[place] == wanted
    return np.where(found, values[place], missing), found


def least_in_memory(count_of_counts: dict[int, int], limit: int) -> int:
    """The smallest count from which on no more than ``limit`` n-grams were seen so often."""
    held = 0
    for n in sorted(count_of_counts, reverse=True):
        held += count_of_counts[n]
        if held > limit:
            return n + 1
    return 1


def build_model(words: DataFrame, pairs: DataFrame, in_memory: int = IN_MEMORY) -> KatzModel:
    """The weights of the most frequent ``words`` and ``pairs`` as arrays, from the counts of all of them."""
    spark, folder = words.sparkSession, new_workspace(words.sparkSession, "katz")
    total, types = (x or 0 for x in words.select(F.sum("n"), F.count(F.lit(1))).first())
    # No more than ``in_memory`` n-grams reach the last count, which stands for all above it.
    last = total // in_memory + LARGEST_DISCOUNTED + 2
    of_words, of_pairs = ({r["n"]: r["count"] for r in df.groupBy(F.least("n", F.lit(last)).alias("n")).count().collect()}
                          for df in (words, pairs))
    least_word = least_in_memory(of_words, in_memory)
    # A word is at least as frequent as its pairs, so both words of a pair in memory are there too.
    least_pair = max(least_word, least_in_memory(of_pairs, in_memory))
    factors, pair_factors = discounts(of_words), discounts(of_pairs)
    freed = sum(r * n * (1 - factors[r]) for r, n in of_words.items() if r <= LARGEST_DISCOUNTED) / max(total, 1)
    # Chao's estimate of how many words were never seen; each gets an equal part of what is free.
    unseen_types = max(1.0, of_words.get(1, 0) ** 2 / (2 * of_words.get(2, 0) + 1))

    single = discounted_column(F.col("n"), factors) / max(total, 1)
    pairs.join(words.select("word", single.alias("single")), "word").write.parquet(f"{folder}/pairs")
    known = spark.read.schema("word long, before long, n long, single double").parquet(f"{folder}/pairs")
    kept = discounted_column(F.col("n"), pair_factors)
    following = known.groupBy(F.col("before").alias("word")).agg(F.sum(kept).alias("kept"), F.sum("single").alias("singles"))
    seen = F.coalesce(F.col("kept") / F.col("n"), F.lit(0.0))
    # After a word that only frequent pairs follow, undiscounted counts may leave nothing for others.
    scale = F.when(seen > 1 - 1e-6, (1 - 1e-6) / seen).otherwise(1.0)
    backoff = F.log10((1 - seen * scale) / F.greatest(1 - F.coalesce("singles", F.lit(0.0)), F.lit(1e-12)))
    words.join(following, "word", "left").select("word", "n", backoff.alias("backoff"), (scale / F.col("n")).alias("share")) \
        .write.parquet(f"{folder}/words")
    weighed = spark.read.schema("word long, n long, backoff double, share double").parquet(f"{folder}/words")

    common = known.where(F.col("n") >= least_pair).join(weighed.select(F.col("word").alias("before"), "share"), "before") \
        .select("before", "word", F.log10(kept * F.col("share")).alias("value"))

    def arrays(df: DataFrame) -> list[np.ndarray]:
        frame = df.toArrow()
        return [frame[c].to_numpy() for c in df.columns]

    word, count, weight = arrays(weighed.where(F.col("n") >= least_word).select("word", "n", "backoff"))
    order = np.argsort(word.view(np.uint64))
    before, after_it, scores = arrays(common)
    keys = pair_keys(before.view(np.uint64), after_it.view(np.uint64))
    by_key = np.argsort(keys)
    return KatzModel(total, types, factors, max(freed, 1e-12) / unseen_types, word.view(np.uint64)[order], count[order],
                     weight[order], keys[by_key], scores[by_key])


@dataclass
class Vocabulary:
    """What is known of single words before pairs are counted.  Frequent words have the smallest numbers."""

    total: int  # training tokens
    types: int  # distinct training tokens
    factors: np.ndarray  # discounts of words
    unseen: float  # probability of each unseen word
    hashes: np.ndarray  # sorted
    numbers: np.ndarray  # of the words with these hashes
    counts: np.ndarray  # in training texts, by number
    buckets: int
    spread: int  # the pairs after words with smaller numbers are spread over all buckets

    def single(self, n: np.ndarray) -> np.ndarray:
        return discounted(n, self.factors) / max(self.total, 1)

    def base_score(self, n: np.ndarray) -> np.ndarray:
        return np.log10((n + 0.5) / (self.total + 0.5 * (self.types + 1)))


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``n`` in training texts and ``seen`` in all texts, over the columns text and whether it is for training."""
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[tuple[np.ndarray, ...]]:
        hashes, parts, held = WordHashes(), [], 0

        def counts() -> tuple[np.ndarray, ...]:
            unique, place = np.unique(np.concatenate([words for words, _ in parts]), return_inverse=True)
            learnt = np.repeat([learn for _, learn in parts], [len(words) for words, _ in parts])
            return (unique.view(np.int64), np.bincount(place[learnt], minlength=len(unique)), np.bincount(place))

        for column, training in batches:
            for text, learn in zip(column, training):
                parts.append((tokens(text, hashes), learn))
                held += len(parts[-1][0])
                if held >= 2 * CHUNK_TOKENS:
                    yield counts()
                    parts, held = [], 0
        if parts:
            yield counts()

    counted = map_rows(texts, partition, [T.StructField(c, T.LongType()) for c in ("word", "n", "seen")])
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def learn_words(words: DataFrame, in_memory: int) -> tuple[Vocabulary, DataFrame | None]:
    """The vocabulary from the table of ``count_words``, and the words that have no place in memory, if any."""
    total, types, tokens_seen = (x or 0 for x in words.select(F.sum("n"), F.sum(F.when(F.col("n") > 0, 1)), F.sum("seen")).first())

    def count_of_counts(column: str, last: int) -> dict[int, int]:
        return {r["r"]: r["count"] for r in words.groupBy(F.least(column, F.lit(last)).alias("r")).count().collect()}

    seldom = count_of_counts("n", LARGEST_DISCOUNTED + 2)
    factors = discounts(seldom)
    freed = sum(r * n * (1 - factors[r]) for r, n in seldom.items() if r <= LARGEST_DISCOUNTED) / max(total, 1)
    # Chao's estimate of how many words were never seen; each gets an equal part of what is free.
    unseen_types = max(1.0, seldom.get(1, 0) ** 2 / (2 * seldom.get(2, 0) + 1))
    # No more than ``in_memory`` words reach the last count, which stands for all above it.
    least = least_in_memory(count_of_counts("seen", tokens_seen // in_memory + 2), in_memory)
    frame = words.where(F.col("seen") >= least).toArrow()
    word, n, seen = (frame[c].to_numpy() for c in ("word", "n", "seen"))
    by_count = np.lexsort((word, -seen))
    hashes = word[by_count].view(np.uint64)
    order, buckets = np.argsort(hashes), tokens_seen // BUCKET_TOKENS + 1
    vocabulary = Vocabulary(total, types, factors, max(freed, 1e-12) / unseen_types, hashes[order], order.astype(np.uint32),
                            n[by_count], buckets, int((seen > tokens_seen / buckets).sum()))
    return vocabulary, words.where(F.col("seen") < least) if least > 1 else None


def packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2 ** 32, compressed with their high bytes together, which are mostly zero."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    parts = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8).reshape(4, n)
    return np.ascontiguousarray(parts.T).view("<u4").ravel()


def deal_out(texts: DataFrame, id_type: T.DataType, shared) -> DataFrame:
    """The pairs of all texts by bucket; ``texts`` has a row number, an id, the text and whether it is for training.

    Each row has ``n`` pairs of consecutive texts, the first of which has the row number ``row``.  Words without
    a number in memory are numbered anew in each row, in the order of their hashes in ``others``.  For each text
    one row has its id and what its words in memory add to the counts and to the base score.
    """
    def dealt(rows: list[int], ids: list, training: list[bool], parts: list[np.ndarray]) -> Iterator[list[tuple]]:
        v = Vocabulary(**shared.value)
        hashes, known = np.concatenate(parts), len(v.hashes)
        unique, place = np.unique(hashes, return_inverse=True)
        number, common = lookup(v.hashes, v.numbers, unique, 0)
        others = unique[~common]
        number = number.astype(np.int64)
        number[~common] = known + np.arange(len(others))
        counts = np.zeros(len(unique), np.int64)
        counts[common] = v.counts[number[common]]
        word = number[place]
        # Every text ends with END, so the word before the next text's first is END as well.
        lengths = [len(p) for p in parts]
        before, text = after(word), np.repeat(np.arange(len(parts)), lengths)
        of_texts = [ids, lengths, *(np.bincount(text, x[place]).tolist() for x in (counts > 0, np.where(common, v.base_score(counts), 0.0)))]
        key = np.where(before < v.spread, pair_keys(after(hashes), hashes), mix(after(hashes) + np.uint64(1)))
        group = (key % np.uint64(v.buckets)).astype(np.int64) * 2 + np.array(training)[text]
        order = np.argsort(group, kind="stable")
        groups, starts = np.unique(group[order], return_index=True)
        for i, (g, at) in enumerate(zip(groups.tolist(), np.split(order, starts[1:]))):
            pair, used = np.stack([before[at], word[at]]), others[:0]
            if len(others):
                used = np.unique(pair[pair >= known])
                pair, used = np.where(pair >= known, known + np.searchsorted(used, pair), pair), others[used - known]
            yield [(g // 2, bool(g % 2), rows[0], len(at), packed(np.diff(text[at], prepend=0)), packed(pair[0]), packed(pair[1]),
                    used.view(np.int64).tolist(), *([None] * 4 if i else of_texts))]

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        hashes, held, texts_held = WordHashes(), 0, ([], [], [], [])
        for batch in batches:
            for row, key, text, learn in zip(*batch):
                for column, value in zip(texts_held, (row, key, learn, tokens(text, hashes))):
                    column.append(value)
                held += len(texts_held[-1][-1])
                if held >= CHUNK_TOKENS:
                    yield from dealt(*texts_held)
                    held, texts_held = 0, ([], [], [], [])
        if held:
            yield from dealt(*texts_held)

    return map_rows(texts, partition, [
        T.StructField("bucket", T.LongType()), T.StructField("training", T.BooleanType()), T.StructField("row", T.LongType()),
        T.StructField("n", T.LongType()), T.StructField("text", T.BinaryType()), T.StructField("before", T.BinaryType()),
        T.StructField("word", T.BinaryType()), T.StructField("others", T.ArrayType(T.LongType())),
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("lengths", T.ArrayType(T.LongType())),
        T.StructField("known", T.ArrayType(T.DoubleType())), T.StructField("base", T.ArrayType(T.DoubleType()))])


class Bucket:
    """The distinct pairs of one bucket: ``before``, ``word``, ``n`` in training texts and ``word_n``, the count of the word.

    ``place`` has the pair of each occurrence, ``context`` the place of a pair's first word among ``contexts``, and
    ``other`` tells pairs whose word has no number in memory.
    """

    def __init__(self, parts: list[dict], other_words: list[int], other_counts: list[int], v: Vocabulary):
        others = [np.array(p["others"], np.int64).view(np.uint64) for p in parts]
        unique, number = np.unique(np.concatenate(others), return_inverse=True)
        known, keys, start = len(v.counts), [], 0
        for part, words in zip(parts, others):
            numbers = np.concatenate([np.arange(known), known + number[start:start + len(words)]]) if len(words) else None
            before, word = (unpacked(part[c], part["n"]) for c in ("before", "word"))
            if numbers is not None:
                before, word = numbers[before], numbers[word]
            keys.append(before.astype(np.int64) << 32 | word)
            start += len(words)
        pairs, self.place = np.unique(np.concatenate(keys), return_inverse=True)
        self.before, self.word = pairs >> 32, pairs & 0xFFFFFFFF
        learnt = np.repeat([p["training"] for p in parts], [p["n"] for p in parts])
        self.n = np.bincount(self.place[learnt], minlength=len(pairs))
        given = np.array(other_words, np.int64).view(np.uint64)
        order = np.argsort(given)
        counts, _ = lookup(given[order], np.array(other_counts, np.int64)[order], unique, 0)
        self.other = self.word >= known
        self.word_n = np.zeros(len(pairs), np.int64)
        self.word_n[~self.other] = v.counts[self.word[~self.other]]
        self.word_n[self.other] = counts[self.word[self.other] - known].astype(np.int64)
        self.contexts, self.context = np.unique(self.before, return_inverse=True)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sums over the pairs seen after each context."""
        return np.bincount(self.context, np.where(self.n > 0, values, 0), len(self.contexts))


def score_texts(documents: DataFrame, id_column: str, text_column: str, training: Column,
                in_memory: int = IN_MEMORY) -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each row.

    The model learns from the rows where ``training`` is true.  Words are told apart by 64-bit
    hashes.  ``base_score`` is the score of single words with half a count added to each.  A null or
    empty text is its end alone.  Without training rows every word is unseen.
    """
    spark, learn = documents.sparkSession, F.coalesce(training, F.lit(False))
    words = written(count_words(documents.select(text_column, learn)), "words")
    vocabulary, other_words = learn_words(words, in_memory)
    shared = spark.sparkContext.broadcast(vars(vocabulary))
    dealt = deal_out(documents.select(F.monotonically_increasing_id(), id_column, text_column, learn),
                     documents.schema[id_column].dataType, shared)
    buckets = dealt.repartition(vocabulary.buckets, "bucket").groupBy("bucket").agg(
        F.collect_list(F.struct(*dealt.columns[1:])).alias("parts"))
    if other_words is None:
        none = F.array().cast("array<long>")
        buckets = buckets.select("parts", none.alias("words"), none.alias("counts"))
    else:
        wanted = dealt.select("bucket", F.explode("others").alias("word")).distinct().join(other_words, "word")
        counts = wanted.groupBy("bucket").agg(F.collect_list(F.struct("word", "n")).alias("found"))
        buckets = buckets.join(counts, "bucket", "left").select("parts", *[
            F.coalesce(F.col(f"found.{c}"), F.array().cast("array<long>")).alias(name) for c, name in (("word", "words"), ("n", "counts"))])
    buckets = written(buckets, "pairs")
    # Words are looked up by their numbers from here on.
    counts_only = spark.sparkContext.broadcast(vars(vocabulary) | {"hashes": None, "numbers": None})

    def count_pairs(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        v = Vocabulary(**counts_only.value)
        for columns in batches:
            for row in zip(*columns):
                b = Bucket(*row, v)
                yield [(None, r, float((b.n == r).sum())) for r in range(1, LARGEST_DISCOUNTED + 2)]
                parts = [b.sums(b.n), b.sums(v.single(b.word_n)), *(b.sums(b.n == r) for r in range(1, LARGEST_DISCOUNTED + 1))]
                for i in np.flatnonzero(b.contexts < v.spread).tolist():
                    yield [(int(b.contexts[i]), k, float(part[i])) for k, part in enumerate(parts)]

    counted = map_rows(buckets, count_pairs, [T.StructField("before", T.LongType()), T.StructField("part", T.LongType()),
                                              T.StructField("value", T.DoubleType())], 1)
    # One row for each small count, and a few for each of the words whose pairs are spread: fewer than there are buckets.
    sums = {(r.before, r.part): r.value for r in counted.groupBy("before", "part").agg(F.sum("value").alias("value")).collect()}
    factors = discounts({r: int(n) for (before, r), n in sums.items() if before is None})
    spread = np.array([[sums.get((i, k), 0.0) for k in range(LARGEST_DISCOUNTED + 2)] for i in range(vocabulary.spread)]) \
        .reshape(-1, LARGEST_DISCOUNTED + 2)

    def score_pairs(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        v, small = Vocabulary(**counts_only.value), np.arange(1, LARGEST_DISCOUNTED + 1)
        for columns in batches:
            for parts, *others in zip(*columns):
                b = Bucket(parts, *others, v)
                n, singles, kept = b.sums(b.n), b.sums(v.single(b.word_n)), b.sums(discounted(b.n, factors))
                wide = np.flatnonzero(b.contexts < v.spread)
                whole = spread[b.contexts[wide]]
                n[wide], singles[wide] = whole[:, 0], whole[:, 1]
                kept[wide] = whole[:, 0] - whole[:, 2:] @ (small * (1 - factors[1:]))
                seen = kept / np.maximum(n, 1)
                # After a word that only frequent pairs follow, undiscounted counts may leave nothing for others.
                scale = np.where(seen > 1 - 1e-6, (1 - 1e-6) / np.maximum(seen, 1e-6), 1.0)
                backoff = np.where(n > 0, np.log10((1 - seen * scale) / np.maximum(1 - singles, 1e-12)), 0.0)
                share = discounted(b.n, factors) * (scale / np.maximum(n, 1))[b.context]
                single = np.log10(np.where(b.word_n > 0, v.single(b.word_n), v.unseen))
                score = np.where(b.n > 0, np.log10(np.where(b.n > 0, share, 1.0)), backoff[b.context] + single)
                base = np.where(b.other, v.base_score(b.word_n), 0.0)
                start = 0
                for part in parts:
                    place, text = b.place[start:start + part["n"]], np.cumsum(unpacked(part["text"], part["n"]))
                    start += part["n"]
                    times = np.bincount(text)
                    at = np.flatnonzero(times)
                    sums = np.stack([np.bincount(text, values[place])[at] for values in (b.other & (b.word_n > 0), base, score)])
                    yield [(part["row"], len(at), packed(np.diff(at, prepend=0)), sums.tobytes(),
                            *(part[c] for c in ("ids", "lengths", "known", "base")))]

    def add_up(batches: Iterator[tuple[list, ...]]) -> Iterator[tuple]:
        for (groups,) in batches:
            for parts in groups:
                texts = next(p for p in parts if p["ids"])
                sums = np.array([texts["known"], texts["base"], np.zeros(len(texts["ids"]))])
                for part in parts:
                    sums[:, np.cumsum(unpacked(part["text"], part["n"]))] += np.frombuffer(part["sums"]).reshape(3, -1)
                yield texts["ids"], texts["lengths"], sums[0].astype(np.int64), sums[1], sums[2]

    long, double = T.LongType(), T.DoubleType()
    # Texts that were dealt out together are added up together: a row for each text and bucket would be far more rows.
    scored = map_rows(buckets, score_pairs, [
        T.StructField("row", long), T.StructField("n", long), T.StructField("text", T.BinaryType()), T.StructField("sums", T.BinaryType()),
        *(dealt.schema[c] for c in ("ids", "lengths", "known", "base"))], 1)
    together = scored.groupBy("row").agg(F.collect_list(F.struct(*scored.columns[1:])).alias("parts"))
    return map_rows(together.select("parts"), add_up, [
        T.StructField("id", documents.schema[id_column].dataType), T.StructField("n_tokens", long), T.StructField("n_known", long),
        T.StructField("base_score", double), T.StructField("score", double)], 1) \
        .select("id", "n_tokens", "n_known", F.lit(vocabulary.total).cast("long").alias("train_tokens"), "base_score", "score")

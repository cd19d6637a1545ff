"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers tell which stretch of the text each token covers.  These spans are coarse: tokens
that share a character of several bytes have the same span or an empty one.  There the bytes that
the tokens stand for give the exact cuts.  Where tokens of both end at the same byte, the text falls
into groups; inside a group, tokens whose bytes overlap are linked.

No token of either vocabulary continues from a word into the white space after it (else whole texts
are one stretch), so each word is encoded once while a task remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain
from operator import attrgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.llm.batches import field, map_rows
from wardcheck.llm.language_model import least_in_memory, lookup
from wardcheck.workspace import new_workspace

#: A word with the white space before it.  A word goes on after white space other than these three.
STRETCH = re.compile(r"\s*\S+(?:[^\S \n\t]\s*\S*)*|\s+")
CROSSING = re.compile(r"\S[ \n\t]")
SPAN = attrgetter("id", "begin", "end")
REMEMBERED = 1_000_000
ENCODED_CHARS = 500_000
#: So many pairs of linked tokens have a place in memory at most.
IN_MEMORY = 1_000_000


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.  Printable Latin-1 characters
    stand for themselves; the other bytes follow in order from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def refine(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte ends of tokens from coarse spans and from the number of bytes of each token.

    A span counts if it isn't empty and the next token starts behind it.  Other tokens end so many
    bytes behind the last token with such a span as they and those between have.
    """
    sure = ends > starts
    sure[:-1] &= starts[1:] >= ends[:-1]
    last = np.maximum.accumulate(np.where(sure, np.arange(len(ends)), -1))
    total = np.cumsum(lengths)
    behind = total - np.where(last >= 0, total[last], 0)
    return np.where(last >= 0, ends[last], 0) + behind


def piece_count(piece_model: str) -> int:
    """The size of a ``sentencepiece`` model's vocabulary."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=piece_model).get_piece_size()


class Aligner:
    """The aligned tokens of stretches of text: ``(tokens a, tokens b, groups, text of the groups, keys of the links)``.
    Stretches of which the tokens of one side don't hold the bytes are ``unfit``."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_vocabulary), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        entries = {i: e for e, i in self.a.get_vocab().items()}
        self.bytes_a = [b"" if (e := entries.get(i)) is None else bytes(alphabet[c] for c in e)
                        if all(c in alphabet for c in e) else e.encode() for i in range(max(entries) + 1)]
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]
        self.length_a, self.length_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        self.whole_texts = any(CROSSING.search(t.decode(errors="replace")) for t in self.bytes_a + self.bytes_b)
        # Each id as text, with what follows it inside its group and at the end of its side of the group.
        self.texts = [f"{i}{sign}" for size, end in ((len(self.bytes_a), "|"), (len(self.bytes_b), ";"))
                      for i in range(size) for sign in (",", end)]
        self.known: dict[str, tuple] = {}
        self.unfit: set[str] = set()

    def split(self, text: str | None) -> list[str]:
        """The stretches of a text, which gets a space in front."""
        return [] if not text else [f" {text}"] if self.whole_texts else STRETCH.findall(f" {text}")

    def tokens(self, text: str) -> tuple[np.ndarray, ...] | None:
        """Ids and byte ends of both tokenizers' tokens of a text that starts with a space."""
        data = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        a, spans = np.array(found.ids), np.fromiter(chain.from_iterable(found.offsets), np.int64).reshape(-1, 2)
        if len(data) > len(text):  # these spans count characters
            code = np.frombuffer(text.encode("utf-32-le"), "<u4")
            widths = 1 + (code > 0x7F).astype(np.int64) + (code > 0x7FF) + (code > 0xFFFF)
            spans = np.concatenate([[0], np.cumsum(widths)])[spans]
        pieces = self.b.encode(text[1:], return_type="proto").pieces  # the space comes from this tokenizer
        b, starts, ends = np.fromiter(chain.from_iterable(map(SPAN, pieces)), np.int64).reshape(-1, 3).T
        if any(b"".join(map(side.__getitem__, ids.tolist())) != data for side, ids in ((self.bytes_a, a), (self.bytes_b, b))):
            return None
        return a, refine(spans[:, 0], spans[:, 1], self.length_a[a]), b, refine(starts + 1, ends + 1, self.length_b[b])

    def align(self, stretches: list[str]) -> None:
        """Encode stretches, of which at most the last may end with white space, as one text."""
        # A word in front keeps the first stretch from being at the text's start.
        found = self.tokens(" a" + "".join(stretches))
        if found is None and len(stretches) == 1:
            self.unfit.add(stretches[0])
            return
        if found is None:
            self.align(stretches[:len(stretches) // 2])
            self.align(stretches[len(stretches) // 2:])
            return
        a, ends_a, b, ends_b = found
        edges = 2 + np.concatenate([[0], np.cumsum([len(s.encode()) for s in stretches])])
        ending = np.zeros(edges[-1] + 1, np.int8)
        ending[ends_a] += 1
        ending[ends_b] += 2
        cuts, shared = np.flatnonzero(ending), np.flatnonzero(ending == 3)
        links = (a[np.searchsorted(ends_a, cuts)] * len(self.bytes_b) + b[np.searchsorted(ends_b, cuts)]).astype("<i8").tobytes()
        # All tokens in the order of the group texts: by group, those of a first.
        last = np.concatenate([ending[ends_a] == 3, ending[ends_b] == 3])
        group = 2 * np.searchsorted(shared, np.concatenate([ends_a, ends_b]))
        group[len(a):] += 1
        order = np.argsort(group, kind="stable")
        texts = list(map(self.texts.__getitem__, (np.concatenate([a, b + len(self.bytes_a)]) * 2 + last)[order].tolist()))
        at_a, at_b, at_group, at_cut = (np.searchsorted(e, edges, "right").tolist() for e in (ends_a, ends_b, shared, cuts))
        for i, s in enumerate(stretches):
            self.known[s] = (at_a[i + 1] - at_a[i], at_b[i + 1] - at_b[i], at_group[i + 1] - at_group[i],
                             "".join(texts[at_a[i] + at_b[i]:at_a[i + 1] + at_b[i + 1]]), links[8 * at_cut[i]:8 * at_cut[i + 1]])

    def learn(self, texts: list[list[str]]) -> None:
        """Align the stretches of some texts that aren't known."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if len(self.unfit) > REMEMBERED:
            self.unfit.clear()
        part, held = [], 0
        for s in set().union(*texts).difference(self.known, self.unfit):
            part.append(s)
            held += len(s)
            if held > ENCODED_CHARS or s[-1].isspace():
                self.align(part)
                part, held = [], 0
        if part:
            self.align(part)


def align_tokens(documents: DataFrame, id_column: str, text_column: str, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``pairs`` and ``times`` of each row.

    Tokens a come from ``byte_vocabulary``, a byte-level vocabulary of the ``tokenizers`` library, and
    tokens b from ``piece_model``, a ``sentencepiece`` model; both read the text with a space in front.
    ``groups`` lists the token ids of each group, as in ``a1,a2|b1;a3|b2,b3``.  ``pairs`` has the distinct
    linked pairs as little-endian 64-bit numbers ``a * size of vocabulary b + b``, and ``times`` how
    often each is linked (32 bits).

    A text that is null, empty or not fully held by the tokens of both sides has no tokens.  Repeated
    rows give repeated results.  The driver reads both files.
    """
    with open(byte_vocabulary, encoding="utf-8") as f, open(piece_model, "rb") as g:
        files = documents.sparkSession.sparkContext.broadcast((f.read(), g.read()))

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        aligner = Aligner(*files.value)
        for ids, texts in batches:
            for i in range(0, len(ids), 100):
                split = list(map(aligner.split, texts[i:i + 100]))
                aligner.learn(split)
                rows = []
                for key, stretches in zip(ids[i:i + 100], split):
                    if not stretches or not aligner.unfit.isdisjoint(stretches):
                        rows.append((key, 0, 0, 0, 0, "", b"", b""))
                        continue
                    n_a, n_b, n_groups, groups, links = zip(*map(aligner.known.__getitem__, stretches))
                    pairs, times = np.unique(np.frombuffer(b"".join(links), "<i8"), return_counts=True)
                    rows.append((key, sum(n_a), sum(n_b), sum(n_groups), int(times.sum()), "".join(groups)[:-1],
                                 pairs.astype("<i8").tobytes(), times.astype("<i4").tobytes()))
                yield rows

    long = T.LongType()
    return map_rows(documents.select(id_column, text_column), partition,
                    [field(documents, id_column, "id"), *[T.StructField(c, long) for c in ("n_a", "n_b", "n_groups", "n_links")],
                     T.StructField("groups", T.StringType()), T.StructField("pairs", T.BinaryType()),
                     T.StructField("times", T.BinaryType())])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair`` and ``n``, how many links of all rows of ``pairs`` and ``times`` hold it."""
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        def summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
            return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)

        held, size = [], 0
        for pairs, times in batches:
            for i in range(0, len(pairs), 1000):
                part = np.frombuffer(b"".join(pairs[i:i + 1000]), "<i8"), np.frombuffer(b"".join(times[i:i + 1000]), "<i4")
                held.append(summed([part]))
                size += len(held[-1][0])
                if size > 4_000_000:
                    held = [summed(held)]
                    size = len(held[0][0])
                    if size > 2_000_000:
                        yield list(zip(*(x.tolist() for x in held[0])))
                        held, size = [], 0
        if held:
            yield list(zip(*(x.tolist() for x in summed(held))))

    long = T.LongType()
    return map_rows(aligned.select("pairs", "times"), partition, [T.StructField("pair", long), T.StructField("n", long)]) \
        .groupBy("pair").agg(F.sum("n").alias("n"))


def rate_links(aligned: DataFrame, row_column: str, b_types: int, in_memory: int = IN_MEMORY) -> DataFrame:
    """``row``, ``n_best`` and ``count_sum`` of each row of ``aligned``, which is read twice.

    A link's count is the number of links between the same two tokens in all rows.  ``count_sum`` adds
    up the counts of a row's links; ``n_best`` tells how many of these counts are the highest of their
    token b, ties included.  ``row_column`` numbers the rows from 0 up, with or without gaps, and
    ``b_types`` is the size of vocabulary b.  The most frequent pairs are
    broadcast, in a number with a bound at any corpus size; the others are joined.
    """
    spark, folder = aligned.sparkSession, new_workspace(aligned.sparkSession, "token-pairs")
    b = F.col("pair") % b_types
    count_pairs(aligned).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("pair long, n long").parquet(f"{folder}/counts")
    highest = counts.groupBy(b.alias("b")).agg(F.max("n").alias("highest"))
    counts.join(highest, b == F.col("b")).select("pair", "n", (F.col("n") == F.col("highest")).alias("best")) \
        .write.parquet(f"{folder}/rated")
    rated = spark.read.schema("pair long, n long, best boolean").parquet(f"{folder}/rated")
    last = (rated.select(F.sum("n")).first()[0] or 0) // in_memory + 2  # no more than in_memory pairs are as frequent
    numbers = {r["n"]: r["count"] for r in rated.groupBy(F.least("n", F.lit(last)).alias("n")).count().collect()}
    least = least_in_memory(numbers, in_memory)
    common = rated.where(F.col("n") >= least).toArrow()
    keys = common["pair"].to_numpy()
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], common["n"].to_numpy()[order], common["best"].to_numpy(zero_copy_only=False)[order]))

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        known, n, best = shared.value
        for rows, pairs, times in batches:
            for i in range(0, len(rows), 500):
                document = np.repeat(np.arange(len(rows[i:i + 500])), [len(p) // 8 for p in pairs[i:i + 500]])
                wanted = np.frombuffer(b"".join(pairs[i:i + 500]), "<i8")
                links = np.frombuffer(b"".join(times[i:i + 500]), "<i4").astype(np.int64)
                count, found = lookup(known, n, wanted, 0)
                good, _ = lookup(known, best, wanted, False)
                sums = [np.zeros(len(rows[i:i + 500]), np.int64) for _ in range(2)]
                np.add.at(sums[0], document, links * good.astype(np.int64))
                np.add.at(sums[1], document, links * count.astype(np.int64))
                # A row's own sums have a pair that no join finds, another for each row.
                own = [-1 - r for r in rows[i:i + 500]]
                yield list(zip(rows[i:i + 500], *(s.tolist() for s in sums), own, [0] * len(own)))
                rare = np.flatnonzero(~found)
                yield [(rows[i + d], 0, 0, p, t) for d, p, t in zip(document[rare].tolist(), wanted[rare].tolist(), links[rare].tolist())]

    long = T.LongType()
    parts = map_rows(aligned.select(row_column, "pairs", "times"), partition,
                     [field(aligned, row_column, "row"), *[T.StructField(c, long) for c in ("n_best", "count_sum", "pair", "times")]])
    rare = rated.where(F.col("n") < least)
    return parts.join(rare, "pair", "left").groupBy("row").agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))).alias("count_sum"))

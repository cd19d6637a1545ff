"""Packing documents into training sequences of a fixed length.

Documents are placed online with the sum-of-squares rule: a piece goes where it leaves the
smallest sum of squared counts of partly filled windows by fill level, or opens a new window.
The counts live in an array with one entry for each level.  Documents of a window's length or
more first fill whole windows.  Windows left open at the end of a partition are filled up with
pieces cut from the emptiest ones, so at most one window of a partition needs padding.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wardcheck.llm.batches import field, map_rows

MAX_OPEN = 4096
CACHED_WORDS = 800_000
#: A single space between two other characters that aren't white space always starts a token.
_STABLE = re.compile(r"(?<=\S) (?=\S)")
_UNSTABLE = re.compile(r"\s \s")


#: How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def merge_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary as bytes.

    It writes printable Latin-1 characters as themselves, and the other bytes, in order, as the
    characters from U+0100 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items()}


class Encoder:
    """Token ids as little-endian unsigned 32-bit bytes, each distinct word encoded once.

    ``tiktoken`` merges new words several times faster than ``tokenizers``, with the same
    vocabulary and result.  Words that hold the string of an added token are left to ``tokenizers``.
    """

    def __init__(self, vocabulary: str, limit: int = CACHED_WORDS):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(vocabulary), limit
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        tokens = {k: v for k, v in self.tokenizer.get_vocab().items() if k not in self.added}
        self.plain = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=merge_ranks(tokens), special_tokens={})
        self.spaced: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        if any(a in word for a in self.added):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        else:
            ids = self.plain.encode_ordinary(word)
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        first, *words = _STABLE.split(text) if _UNSTABLE.search(text) else text.split(" ")
        known = self.spaced
        if len(known) > self.limit:
            known.clear()
        for w in set(words).difference(known):
            known[w] = self.word(" " + w)
        return self.word(first) + b"".join(map(known.__getitem__, words))


class Windows:
    """Open windows by fill level; pieces are tuples (document, start, ids)."""

    def __init__(self, length: int, max_open: int = MAX_OPEN):
        self.length, self.max_open, self.n_open = length, max_open, 0
        self.counts = np.zeros(length + 1, np.int64)
        self.by_level: list[list[list]] = [[] for _ in range(length + 1)]

    def place(self, piece: tuple) -> list[list]:
        """Add a piece shorter than a window; returns the windows that it completed."""
        size, counts, by_level = len(piece[2]), self.counts, self.by_level
        levels = np.flatnonzero(counts[:self.length - size + 1])
        window: list = []
        if len(levels):
            # Change of the sum of squares, halved: counts[length] stays 0, as full windows leave.
            change = counts[levels + size] - counts[levels] + (levels + size < self.length)
            best = int(change.argmin())
            if change[best] <= counts[size]:
                level = int(levels[best])
                window = by_level[level].pop()
                counts[level] -= 1
                self.n_open -= 1
                size += level
        window.append(piece)
        if size == self.length:
            return [window]
        by_level[size].append(window)
        counts[size] += 1
        self.n_open += 1
        return self.close() if self.n_open > self.max_open else []

    def close(self) -> list[list]:
        """Fill the fullest windows with pieces cut from the emptiest ones, and return all."""
        left = [(level, w) for level in range(self.length, 0, -1) for w in self.by_level[level]]
        self.__init__(self.length, self.max_open)
        done, last = [], len(left) - 1
        for i, (level, window) in enumerate(left):
            if i > last:
                break
            while level < self.length and last > i:
                donor = left[last][1]
                document, start, ids = donor.pop()
                gap = self.length - level
                window.append((document, start, ids[:gap]))
                level += min(gap, len(ids))
                if len(ids) > gap:
                    donor.append((document, start + gap, ids[gap:]))
                elif not donor:
                    last -= 1
            done.append(window)
        return done


def pack_sequences(documents: DataFrame, id_column: str, text_column: str, tokenizer_file: str,
                   end_id: int, length: int = 2048) -> DataFrame:
    """One row for each piece of a document: ``id``, ``start`` (ids of the document before it),
    ``ids`` (little-endian unsigned 32-bit binary), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence.

    Each document is its tokens and ``end_id``, so a null or empty text is that id alone.  The
    vocabulary must be byte-level, as its words then depend on nothing before a single space.
    Sequence ids are unique and have gaps.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        encoder, windows = Encoder(vocabulary.value), Windows(length)
        sequence = TaskContext.get().partitionId() << 33

        def rows(full: list[list]) -> Iterator[tuple]:
            nonlocal sequence
            for window in full:
                offset = 0
                for (key, total), start, ids in window:
                    yield key, start, ids.tobytes(), total, sequence, offset
                    offset += len(ids)
                sequence += 1

        end = np.array([end_id], "<u4").tobytes()
        for keys, texts in batches:
            for i in range(0, len(keys), 200):
                out: list[tuple] = []
                for key, text in zip(keys[i:i + 200], texts[i:i + 200]):
                    ids = np.frombuffer(encoder.encode(text or "") + end, "<u4")
                    document, whole = (key, len(ids)), len(ids) // length * length
                    out += rows([[(document, s, ids[s:s + length])] for s in range(0, whole, length)])
                    if whole < len(ids):
                        out += rows(windows.place((document, whole, ids[whole:])))
                yield out
        yield list(rows(windows.close()))

    long = T.LongType()
    return map_rows(documents.select(id_column, text_column), partition,
                    [field(documents, id_column, "id"), T.StructField("start", long),
                     T.StructField("ids", T.BinaryType()), T.StructField("doc_tokens", long),
                     T.StructField("sequence_id", long), T.StructField("offset", long)])

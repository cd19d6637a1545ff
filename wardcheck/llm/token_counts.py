"""Counting the tokens of texts of any length.

A short text is split at white space, which no token of the supported vocabularies crosses,
and each distinct word is encoded once.  A huge text is encoded in overlapping chunks with
offsets.  Two neighbouring chunks are spliced at a boundary that both encodings have and that
follows white space: what stands before it can't change the tokens after it, nor the other way
round.  Where the overlap has no such boundary it is widened, in the end to a longer chunk.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wardcheck.llm.batches import field, map_rows

CHUNK_CHARS = 1 << 14
OVERLAP_CHARS = 256
CACHED_WORDS = 400_000
_SPACE = frozenset(" \n\t\r")


def spliced_length(text: str, starts: Callable[[str], np.ndarray], chunk: int = CHUNK_CHARS,
                   overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``, where ``starts`` gives the start offsets of a string's tokens."""
    total, done, end = 0, 0, min(chunk, len(text))
    head = starts(text[:end])
    while end < len(text):
        shared = overlap
        while True:
            begin = max(done, end - shared)
            stop = min(len(text), begin + max(chunk, 2 * shared))
            tail = starts(text[begin:stop]) + begin
            common = np.intersect1d(head[(head > begin) & (head < end)], tail)
            cut = next((int(p) for p in common[::-1] if text[p - 1] in _SPACE), None)
            if cut is None and begin == done:
                cut = done  # the longer chunk replaces the shorter one from the last splice on
            if cut is not None:
                break
            shared *= 2
        total += int(np.searchsorted(head, cut) - np.searchsorted(head, done))
        head, done, end = tail, cut, stop
    return total + int(len(head) - np.searchsorted(head, done))


class WordCounts(dict):
    """Tokens of each word seen so far; forgotten when there are too many."""

    def __init__(self, tokenizer, limit: int = CACHED_WORDS):
        super().__init__()
        self.tokenizer, self.limit = tokenizer, limit

    def learn(self, words: set[str]) -> None:
        if len(self) > self.limit:
            self.clear()
        new = list(words - self.keys())
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            self.update(zip(part, map(len, self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))


def count_tokens(documents: DataFrame, id_column: str, text_column: str, tokenizer_file: str,
                 chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of each row; a null or empty text has no tokens.

    ``tokenizer_file`` is a vocabulary of the ``tokenizers`` library whose tokens never cross
    white space and that drops it.  The driver reads the file; executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(vocabulary.value)
        counts = WordCounts(tokenizer)

        def starts(text: str) -> np.ndarray:
            offsets = tokenizer.encode(text, add_special_tokens=False).offsets
            return np.fromiter((a for a, _ in offsets), np.int64, len(offsets))

        for ids, texts in batches:
            for i in range(0, len(ids), 200):
                rows, short = [], []
                for key, text in zip(ids[i:i + 200], texts[i:i + 200]):
                    text = text or ""
                    short.append(text.replace("\n", " ").split(" ") if len(text) <= chunk else None)
                    rows.append((key, text))
                counts.learn(set().union(*filter(None, short)))
                yield [(key, len(text.encode()), sum(map(counts.__getitem__, words)) if words is not None
                        else spliced_length(text, starts, chunk, overlap))
                       for (key, text), words in zip(rows, short)]

    return map_rows(documents.select(id_column, text_column), partition,
                    [field(documents, id_column, "id"), T.StructField("n_bytes", T.LongType()),
                     T.StructField("n_tokens", T.LongType())])

"""Finding benchmark items in training documents, also with small edits.

An item may differ from a document's passage by a budget of word edits.  Split into one piece
more than the budget, at least one piece stands in the passage unchanged.  All pieces are
looked up at once with an Aho-Corasick automaton, and each hit is verified with Myers'
bit-parallel edit distance on the words around it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.llm.batches import field, map_rows

WORD = re.compile(r"[^\W_]+")
EDIT_SHARE = 0.15
MIN_WORDS = 8
BLOCK_CHARS = 16_000_000
#: Characters that end a line, a sentence or a part of it.
BOUNDARY = re.compile(r"[\n.!?:;]")


def normalise(text: str | None) -> str:
    """Lower-case words, each with one space on both sides."""
    return f" {' '.join(WORD.findall(text or ''))} ".lower()


def pieces(item: list[str], budget: int) -> list[tuple[int, list[str]]]:
    """``(first word, words)`` of ``budget + 1`` pieces of nearly equal length."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_end(item: list[str], passage: list[str], anchored: bool = False) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any run of words in ``passage`` (``anchored``: any that
    starts with it), and the run's end.

    Myers' algorithm: the differences down a column of the edit table are the bits of two
    numbers, so a column takes a few operations whatever the item's length.
    """
    masks: dict[str, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, distance = full, 0, len(item)
    best = (distance, 0)
    for end, word in enumerate(passage, 1):
        same = masks.get(word, 0)
        vertical = same | minus
        horizontal = (((same & plus) + plus) ^ plus) | same
        up = minus | (full & ~(horizontal | plus))
        down = plus & horizontal
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1 | anchored) & full, (down << 1) & full
        plus, minus = down | (full & ~(vertical | up)), up & vertical
        best = min(best, (distance, end))
    return best


def find_passage(item: list[str], passage: list[str]) -> tuple[int, int, int]:
    """``(edits, start, end)`` of the run of words in ``passage`` closest to ``item``."""
    edits, end = best_end(item, passage)
    _, length = best_end(item[::-1], passage[:end][::-1], anchored=True)
    return edits, end - length, end


def stands_alone(text: str, spans: list[tuple[int, int]], first: int, end: int) -> bool:
    """Whether the words ``first`` to ``end`` (exclusive) of ``text`` are a line or sentence of their own."""
    return ((first == 0 or BOUNDARY.search(text, spans[first - 1][1], spans[first][0]) is not None)
            and (end == len(spans) or BOUNDARY.search(text, spans[end - 1][1], spans[end][0]) is not None))


def _match_block(documents: DataFrame, id_column: str, text_column: str, items: list[tuple], item_field: T.StructField,
                 edit_share: float, min_words: int) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast([(k, normalise(t).split()) for k, t in items])

    def allowed_edits(item: list[str]) -> int:
        return int(len(item) * edit_share) if len(item) >= min_words else 0

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        import ahocorasick

        automaton, known = ahocorasick.Automaton(), defaultdict(list)
        for number, (_, item) in enumerate(shared.value):
            for first, piece in pieces(item, allowed_edits(item)):
                known[f" {' '.join(piece)} "].append((number, first, len(piece)))
        for text, places in known.items():
            automaton.add_word(text, places)
        automaton.make_automaton()
        for ids, texts in batches:
            rows = []
            for key, text in zip(ids, texts):
                plain = normalise(text)
                hits = list(automaton.iter(plain)) if len(automaton) else []
                if not hits:
                    continue
                tokens = plain.split()
                ends = np.cumsum([len(t) + 1 for t in tokens])  # of each word, at the space after it
                done: dict[int, int] = {}  # the word up to which an item has been searched
                found = []
                for position, places in hits:
                    last = int(np.searchsorted(ends, position)) + 1
                    for number, first, size in places:
                        item = shared.value[number][1]
                        budget = allowed_edits(item)
                        begin = max(0, last - size - first - budget)
                        if begin + len(item) <= done.get(number, 0):
                            continue
                        edits, start, end = find_passage(item, tokens[begin:last - size - first + len(item) + budget])
                        if edits <= budget:
                            found.append((key, shared.value[number][0], edits, begin + start, begin + end, len(item)))
                            done[number] = begin + end
                if found:
                    spans = [m.span() for m in WORD.finditer(text)]
                    rows += [(k, i, e, spans[a][0], spans[b - 1][1], n) for k, i, e, a, b, n in dict.fromkeys(found)
                             if n >= min_words or stands_alone(text, spans, a, b)]
            yield rows

    integer = T.LongType()
    return map_rows(documents.select(id_column, text_column), partition,
                    [field(documents, id_column, "id"), item_field, T.StructField("edits", integer),
                     T.StructField("start", integer), T.StructField("end", integer),
                     T.StructField("item_words", integer)])


def find_leaks(documents: DataFrame, id_column: str, text_column: str, benchmark: DataFrame, item_id_column: str,
               item_text_column: str, edit_share: float = EDIT_SHARE, min_words: int = MIN_WORDS,
               block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``id``, ``item_id``, ``edits``, ``start``, ``end`` and ``item_words`` of each passage that equals an
    item but for at most ``edit_share`` of the item's words; offsets are characters of the text.

    Case, punctuation and white space don't count.  An item of fewer than ``min_words`` words has to
    match exactly and as a line or sentence of its own, since prose may hold so few words by chance.
    Null and wordless texts match nothing.  Of equally close passages around a hit the first to end
    counts.  The items are broadcast in blocks of about ``block_chars``, each of which is compared with
    all documents; repeated items match repeatedly.
    """
    items = benchmark.select(F.col(item_id_column).alias("item"), F.col(item_text_column).alias("words")) \
        .where(F.length("words") > 0)
    total = items.select(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, -(-total // block_chars))
    item_field = field(benchmark, item_id_column, "item_id")
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block) if blocks > 1 else items
        rows = [(r[0], r[1]) for r in part.toLocalIterator() if WORD.search(r[1])]
        matches = _match_block(documents, id_column, text_column, rows, item_field, edit_share, min_words)
        result = matches if result is None else result.unionByName(matches)
    return result

"""Finding personal data, with labels that agree across each document.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Mentions that no pattern
accepts, such as a phone number repeated without its country code, are judged by a skip-chain
conditional random field.  Its nodes are the mentions of a document, with edges between
neighbours (the chain) and between distant mentions that end in the same digits or name the same
mailbox (the skips).  Each of these is linked to an accepted one, so it doesn't matter how many
there are.  Loopy message passing spreads the labels of the accepted mentions.

The potentials are counted on the documents themselves.  A mention without a label may still be
personal data, so the share of labelled mentions of its shape is corrected for the patterns'
assumed recall, as usual when learning from positive and unlabelled examples.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardcheck.llm.batches import field, map_rows

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HOST = re.compile(r"@[A-Za-z0-9-]+")
# A match can't start inside a run of digits, so later starts need no trial.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[().-]{0,2}[0-9]){6,}")
_SPACED_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[().-]{0,2}+(?:\x20[().-]{0,2}+)?+[0-9]){6,}")
_NOT_DIGIT = re.compile(r"[^0-9]+")

PATTERN_RECALL = 0.95
CHAIN_CHARS = 60
MAX_WEIGHT = 8.0
#: Similar mentions are assumed to agree this many times to one, until counts say otherwise.
PRIOR_AGREEMENT = 3000
ROUNDS = 12
MIN_BELIEF = 0.8

Span = tuple[int, int, int]  # start, kind, end


def passes_luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    return (sum(map(int, digits[-1::-2])) + sum(double[int(d)] for d in digits[-2::-2])) % 10 == 0


def mail_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Addresses, and words with an @ that lack a full domain; the parts around each @ are tried once."""
    found, partial, after, at = [], [], 0, text.find("@")
    while at >= 0:
        before = text[after:at]
        start = after + len(before.rstrip(_LOCAL))
        end = at + 1
        if start < at and (m := _DOMAIN.match(text, at)):
            end = m.end()
            found.append((start, 0, end))
        elif start < at and (m := _HOST.match(text, at)):
            partial.append((start, NONE, m.end()))
        after, at = end, text.find("@", end)
    return found, partial


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """``(start, kind, end)`` of everything the patterns accept, in order, and of partial addresses."""
    spans, partial = mail_spans(text)
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _NOT_DIGIT.sub("", m.group())) <= 19 and passes_luhn(d):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans), partial


def spaced_repeats(text: str, spans: list[Span]) -> list[Span]:
    """Numbers with spaces inside that repeat the last seven digits or more of an accepted number.

    Other numbers may stand before and after them, with no more than a space between.
    """
    accepted: dict[str, str] = {}
    for a, kind, b in spans:
        if KINDS[kind] in ("card", "phone"):
            digits = _NOT_DIGIT.sub("", text[a:b])
            accepted.setdefault(digits[-7:], digits)
    found: list[Span] = []
    for m in _SPACED_NUMBER.finditer(text) if accepted else ():
        if "\x20" not in m.group():
            continue
        places = [i for i in range(m.start(), m.end()) if "0" <= text[i] <= "9"]
        digits = "".join([text[i] for i in places])
        # Where groups of digits start, and the end of the last.
        bounds = {0, len(places), *(i for i in range(1, len(places)) if places[i] > places[i - 1] + 1)}
        free = 0
        for end in range(7, len(digits) + 1):
            number = accepted.get(digits[end - 7:end]) if end in bounds and end - 7 >= free else None
            if number:
                starts = [i for i in range(end - 7, max(free, end - len(number)) - 1, -1)
                          if i in bounds and number.endswith(digits[i:end])]
                if starts:
                    found.append((places[starts[-1]], NONE, places[end - 1] + 1))
                    free = end
    return found


def mentions(text: str, spans: list[Span], partial: list[Span]) -> list[Span]:
    """The spans and all further numbers of seven digits or more, or partial addresses, between them."""
    found, last = [], 0
    others = partial + spaced_repeats(text, spans) + [(m.start(), NONE, m.end()) for m in _NUMBER.finditer(text)]
    for span in sorted(spans + others, key=lambda s: (s[0], s[1])):
        if span[1] != NONE:
            while found and found[-1][1] == NONE and found[-1][2] > span[0]:
                found.pop()
        elif span[0] < last:
            continue
        found.append(span)
        last = max(last, span[2])
    return found


def shape_and_key(mention: str) -> tuple[int, str]:
    """0 for an address, 1 for up to 13 digits, 2 for more, and what similar mentions share."""
    if "@" in mention:
        name, _, host = mention.lower().partition("@")
        return 0, f"{name}@{host.partition('.')[0]}"
    digits = _NOT_DIGIT.sub("", mention)
    return 1 + (len(digits) > 13), digits[-7:]


def edges(nodes: list[Span], keys: list[str]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain and skip edges.  A repeated mention is linked to the first accepted one, or else to the one before it."""
    chain = [(i, i + 1) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][2] <= CHAIN_CHARS]
    accepted: dict[str, int] = {}
    for i, key in enumerate(keys):
        if nodes[i][1] != NONE:
            accepted.setdefault(key, i)
    seen: dict[str, int] = {}
    skip = []
    for i, key in enumerate(keys):
        linked = accepted.get(key, seen.get(key, i))
        if linked != i:
            skip.append((linked, i))
        seen[key] = i
    return chain, skip


def count_labels(documents: DataFrame, text_column: str) -> DataFrame:
    """``what``, ``a``, ``b``, ``n``: how often labels go with shapes, with the next label, and with the
    label of a similar mention.  There are less than a hundred combinations."""
    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        counts: Counter = Counter()
        for (texts,) in batches:
            for text in texts:
                spans, partial = pattern_spans(text or "")
                nodes = mentions(text or "", spans, partial)
                known = [shape_and_key(text[a:b]) for a, _, b in nodes]
                counts.update(("shape", s, node[1]) for (s, _), node in zip(known, nodes))
                for what, pairs in zip(("chain", "skip"), edges(nodes, [k for _, k in known])):
                    counts.update((what, nodes[i][1], nodes[j][1]) for i, j in pairs)
        yield [(*key, n) for key, n in counts.items()]

    rows = map_rows(documents.select(text_column), partition,
                    [T.StructField("what", T.StringType()), T.StructField("a", T.IntegerType()),
                     T.StructField("b", T.IntegerType()), T.StructField("n", T.LongType())])
    return rows.groupBy("what", "a", "b").agg(F.sum("n").alias("n"))


def potentials(counts: dict[tuple[str, int, int], int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logarithmic potentials: of labels by shape for unlabelled mentions, of the chain and of the skips."""
    labels = NONE + 1
    shapes = np.zeros((3, labels))
    chain, skip = np.zeros((labels, labels)), np.zeros((labels, labels))
    for (what, a, b), n in counts.items():
        {"shape": shapes, "chain": chain, "skip": skip}[what][a, b] += n
    share = (shapes[:, :NONE] + 0.1) / (shapes.sum(1, keepdims=True) + 1)
    missed = (1 - PATTERN_RECALL) / PATTERN_RECALL * share / np.maximum(1 - share.sum(1, keepdims=True), 0.05)
    missed *= np.minimum(1, 0.4 / missed.sum(1, keepdims=True))
    unary = np.log(np.hstack([missed, 1 - missed.sum(1, keepdims=True)]))
    pairs = chain + chain.T + 1
    expected = pairs.sum(0) * pairs.sum(1, keepdims=True) / pairs.sum()
    neighbours = np.clip(np.log(pairs / expected), -0.5, 0.5)
    # Only pairs that the patterns labelled on both sides tell whether similar mentions agree.
    both = skip[:NONE, :NONE]
    agree = np.clip(np.log((np.trace(both) + PRIOR_AGREEMENT) / (both.sum() - np.trace(both) + 1)), 0, MAX_WEIGHT)
    return unary, neighbours, np.eye(labels) * agree


def beliefs(unary: np.ndarray, pairs: list[tuple[int, int]], weights: list[np.ndarray],
            rounds: int = ROUNDS) -> np.ndarray:
    """Label probabilities of each node by loopy belief propagation; all messages of a round at once."""
    if pairs:
        ends = np.array(pairs)
        source, target = np.concatenate([ends[:, 0], ends[:, 1]]), np.concatenate([ends[:, 1], ends[:, 0]])
        factor = np.exp(np.concatenate([weights, np.transpose(weights, (0, 2, 1))]))
        half, messages = len(pairs), np.zeros((2 * len(pairs), unary.shape[1]))
        for _ in range(rounds):
            total = unary.copy()
            np.add.at(total, target, messages)
            sent = total[source] - np.roll(messages, half, axis=0)  # without what came from the target
            sent = np.exp(sent - sent.max(1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", sent, factor))
            messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
        unary = unary.copy()
        np.add.at(unary, target, messages)
    p = np.exp(unary - unary.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def add_consistent(text: str, spans: list[Span], partial: list[Span],
                   model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[Span]:
    """Mentions that the patterns missed and the field labels with confidence."""
    nodes = mentions(text, spans, partial)
    if not spans or all(n[1] != NONE for n in nodes):
        return []  # nothing to spread, or nothing to label
    unary, neighbours, similar = model
    known = [shape_and_key(text[a:b]) for a, _, b in nodes]
    # No number of messages may change the label of an accepted mention.
    evidence = np.array([unary[shape] if kind == NONE else np.where(np.arange(NONE + 1) == kind, 0.0, -1e9)
                         for (shape, _), (_, kind, _) in zip(known, nodes)])
    chain, skip = edges(nodes, [k for _, k in known])
    p = beliefs(evidence, chain + skip, [neighbours] * len(chain) + [similar] * len(skip))
    best = p.argmax(1)
    return [(a, int(k), b) for (a, kind, b), k, row in zip(nodes, best, p)
            if kind == NONE and k != NONE and row[k] >= MIN_BELIEF]


def label_model(documents: DataFrame, text_column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return potentials({(r.what, r.a, r.b): r.n for r in count_labels(documents, text_column).toLocalIterator()})


def all_spans(text: str, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> list[tuple[int, int, int, bool]]:
    """``(start, kind, end, by pattern)`` of everything found, in order."""
    spans, partial = pattern_spans(text)
    return sorted([(*s, True) for s in spans] + [(*s, False) for s in add_consistent(text, spans, partial, model)])


def find_personal_data(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``spans`` of each row: structs ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``by_pattern``, by start and then in the order of ``KINDS``.  A null or empty text has no spans."""
    model = label_model(documents, text_column)

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        for ids, texts in batches:
            yield [(key, [{"kind": KINDS[k], "start": a, "end": b, "by_pattern": known}
                          for a, k, b, known in all_spans(text or "", model)]) for key, text in zip(ids, texts)]

    span = (T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType())
            .add("by_pattern", T.BooleanType()))
    return map_rows(documents.select(id_column, text_column), partition,
                    [field(documents, id_column, "id"), T.StructField("spans", T.ArrayType(span))])


def mask_text(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    parts, end = [], 0
    for a, kind, b in sorted(spans):
        if a >= end:
            parts += [text[end:a], f"<{KINDS[kind]}>"]
            end = b
    return "".join([*parts, text[end:]])


def mask_personal_data(documents: DataFrame, text_column: str, length_column: str | None = None) -> DataFrame:
    """The input with all personal data masked in its text; a null text stays null.

    ``length_column``, where the input has it, becomes the new number of characters.
    """
    model = label_model(documents, text_column)

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mask_text(t, [s[:3] for s in all_spans(t, model)]), na_action="ignore")

    masked = documents.withColumn(text_column, mask(F.col(f"`{text_column}`")))
    if length_column not in documents.columns:
        return masked
    return masked.withColumn(length_column, F.length(text_column).cast(documents.schema[length_column].dataType))

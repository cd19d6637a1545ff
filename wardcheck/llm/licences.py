"""Finding licence texts in documents.

A generalised suffix automaton over the words of all licence templates gives matching
statistics: for each word of a document, the longest run of words ending there that also
stands in a template.  Long matches that follow each other in a template are chained, and a
template counts as found when its chain covers enough of it.  Short notices that merely name a
licence are found as phrases.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from wardcheck.llm.batches import field, map_rows

#: Words are runs of digits, ASCII letters and characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Phrases that name a licence, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices of common licences, by label.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
              "in compliance with the License. You may obtain a copy of the License at "
              "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
              "writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT "
              "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific "
              "language governing permissions and limitations under the License.",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met: Redistributions of source code must retain the above copyright "
           "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
           "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.",
    "cc-by": "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy "
             "of this license, visit http://creativecommons.org/licenses/by/4.0/ or send a letter to Creative "
             "Commons, PO Box 1866, Mountain View, CA 94042, USA.",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
           "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
           "(at your option) any later version. This program is distributed in the hope that it will be useful, but "
           "WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR "
           "PURPOSE. See the GNU General Public License for more details.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
           "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
           "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
           "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
           "following conditions: The above copyright notice and this permission notice shall be included in all "
           "copies or substantial portions of the Software.",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
           "was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
}
MIN_MATCH = 6
MIN_COVERAGE = 0.4
MAX_GAP = 40


def words(text: str | None) -> list[str]:
    """The words of a text with A-Z lower-cased."""
    return WORD.findall((text or "").encode().lower().decode())


class SuffixAutomaton:
    """All runs of words of a few templates; each state knows where its run first ends in each."""

    def __init__(self, templates: dict[str, list[str]]):
        self.next: list[dict[str, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[str, int]] = [{}]
        for label, tokens in templates.items():
            last = 0
            for position, token in enumerate(tokens, 1):
                last = self._extend(last, token)
                state = last
                while state > 0 and label not in self.ends[state]:
                    self.ends[state][label] = position
                    state = self.link[state]
        # Splitting a state later than its first visit leaves gaps; longer runs know the ends.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            for label, position in self.ends[state].items():
                self.ends[self.link[state]].setdefault(label, position)

    def _add(self, length: int, following: dict[str, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, token: str) -> int:
        """The target of ``state`` by ``token``, as a state whose longest run ends with that step."""
        target = self.next[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, token: str) -> int:
        if token in self.next[last]:
            return self._split(last, token)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, token)
        return new

    def long_matches(self, tokens: list[str], least: int) -> Iterator[tuple[int, int, dict[str, int]]]:
        """``(end, length, ends)`` of each match of ``least`` words or more that the next word ends."""
        state = length = 0
        for i, token in enumerate(tokens):
            follow = self.next[state].get(token)
            if follow is not None:
                state, length = follow, length + 1
                continue
            if length >= least:
                yield i, length, self.ends[state]
            while state > 0 and token not in self.next[state]:
                state = self.link[state]
            length = min(length, self.length[state])
            if token in self.next[state]:
                state, length = self.next[state][token], length + 1
        if length >= least:
            yield len(tokens), length, self.ends[state]


def chains(matches: Iterator[tuple[int, int, dict[str, int]]], sizes: dict[str, int],
           max_gap: int = MAX_GAP) -> list[tuple[str, int, int, float]]:
    """``(label, start, end, coverage)`` of matches that follow each other in a document and a template."""
    open_chains: dict[str, list[int]] = {}  # start, end, place in the template, covered words
    found = []

    def finish(label: str) -> None:
        start, end, _, covered = open_chains.pop(label)
        found.append((label, start, end, covered / sizes[label]))

    for end, length, ends in matches:
        for label, place in ends.items():
            chain = open_chains.get(label)
            fresh = length
            if chain:
                # Two matches may share words, in the document or in the template.
                fresh = min(length, end - chain[1], place - chain[2])
                if fresh <= 0 or end - length - chain[1] > max_gap:
                    finish(label)
                    chain, fresh = None, length
            if chain:
                chain[1:] = [end, place, chain[3] + fresh]
            else:
                open_chains[label] = [end - length, end, place, length]
    for label in list(open_chains):
        finish(label)
    return found


def phrase_places(tokens: list[str], phrases: dict[tuple[str, ...], str]) -> list[tuple[int, str]]:
    """``(first word, label)`` of each place where the words of a phrase stand consecutively."""
    present, places = set(tokens), []
    for phrase, label in phrases.items():
        if not present.issuperset(phrase):
            continue
        i = -1
        for _ in range(tokens.count(phrase[0])):
            i = tokens.index(phrase[0], i + 1)
            if tuple(tokens[i:i + len(phrase)]) == phrase:
                places.append((i, label))
    return places


def scan_licences(documents: DataFrame, id_column: str, text_column: str, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None, min_match: int = MIN_MATCH,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each input row: ``id``, ``n_words``, ``places`` (struct ``start``, ``label`` of each
    phrase) and ``spans`` (struct ``label``, ``start``, ``end``, ``coverage`` of each template found;
    words from 0, end exclusive).  A null, empty or wordless text has no words, places or spans."""
    named = {tuple(words(k)): v for k, v in (PHRASES if phrases is None else phrases).items()}
    known = {k: words(v) for k, v in (TEMPLATES if templates is None else templates).items()}

    def partition(batches: Iterator[tuple[list, ...]]) -> Iterator[list[tuple]]:
        automaton, sizes = SuffixAutomaton(known), {k: len(v) for k, v in known.items()}
        for ids, texts in batches:
            rows = []
            for key, text in zip(ids, texts):
                tokens = words(text)
                spans = [x for x in chains(automaton.long_matches(tokens, min_match), sizes) if x[3] >= min_coverage]
                rows.append((key, len(tokens), [{"start": s, "label": x} for s, x in phrase_places(tokens, named)],
                             [{"label": x, "start": a, "end": b, "coverage": c} for x, a, b, c in spans]))
            yield rows

    place = T.StructType().add("start", T.LongType()).add("label", T.StringType())
    span = (T.StructType().add("label", T.StringType()).add("start", T.LongType()).add("end", T.LongType())
            .add("coverage", T.DoubleType()))
    return map_rows(documents.select(id_column, text_column), partition,
                    [field(documents, id_column, "id"), T.StructField("n_words", T.LongType()),
                     T.StructField("places", T.ArrayType(place)), T.StructField("spans", T.ArrayType(span))])

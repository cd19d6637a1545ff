"""The columns that the corpus jobs return, against plain Python over small made-up documents."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from brute import documents_of, folder_of, prose
from wardcheck.llm import jobs

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PHRASES = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by",
           ("mit", "license"): "mit"}


def lower(text):
    return (text or "").encode().lower().decode()


def made_up_texts():
    """Odd rows, copies with few changes, and invented contact data and licence names."""
    rng = random.Random(12)
    long = prose(rng, 400).split()
    near = long[:200] + ["changed"] + long[201:]
    personal = ("write to a.b@c-d.example or x@y.z.@q, call +1 (555) 010-0199 from 10.0.0.255 not 10.0.0.256; "
                "card 4111 1111 1111 1111, not 4111 1111 1111 1112 ÄÖ +12 345")
    licence = "GNU General\nPublic-License, Apache license; CC-BY cc by MIT LICENSE mit"
    return [None, "", " \n\t\x0b", "one two", " ".join(long), " ".join(near), " ".join(long), personal, licence,
            "same line\nsame line\n\n# $ É x " * 9, prose(rng, 20_000), "x" * 30_000,
            *[prose(rng, rng.randint(1, 120)) for _ in range(20)]]


@pytest.fixture(scope="module")
def tables(spark):
    texts = made_up_texts()
    docs = documents_of(spark, texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(texts))], "doc_id long, quality int")
    return folder_of(documents=docs, labels=labels), folder_of(documents=docs.limit(0), labels=labels.limit(0)), texts


def rows_of(job, spark, tables):
    """The rows by document; an empty table must give none."""
    folder, empty, texts = tables
    assert job(spark, empty).isEmpty()
    rows = {r.doc_id: r for r in job(spark, folder).collect()}
    assert sorted(rows) == list(range(len(texts)))
    return rows


def test_shards(spark, tables):
    rows, slots = rows_of(jobs.shuffled_shards, spark, tables), defaultdict(list)
    for i, text in enumerate(tables[2]):
        data = (text or "").encode()
        assert (rows[i]["size"], rows[i].text_crc32, rows[i].law) == (len(data) + 1, zlib.crc32(data), "rows")
        slots[rows[i].shard].append(rows[i].slot)
    assert sorted(slots) == list(range(8)) and len({len(s) for s in slots.values()}) <= 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub("[^0-9]", "", s)) <= 15)}
    found = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, fits)) in enumerate(patterns.items())
             for m in re.finditer(pattern, text or "") if fits(m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_personal_data(spark, tables):
    rows = rows_of(jobs.personal_data_spans, spark, tables)
    for i, text in enumerate(tables[2]):
        spans = plain_spans(text)
        listed = [":".join(map(str, s)) for s in spans]
        kinds = Counter(kind for kind, _, _ in spans)
        assert (rows[i].n_email, rows[i].n_ip, rows[i].n_card, rows[i].n_phone) == tuple(
            kinds[k] for k in ("email", "ip", "card", "phone"))
        assert rows[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(rows[i].spans.split(",")) or not listed
    assert (rows[7].n_email, rows[7].n_ip, rows[7].n_card, rows[7].n_phone) == (2, 1, 1, 1)


def test_near_duplicate_components(spark, tables):
    rows, sets = rows_of(jobs.near_duplicate_components, spark, tables), []
    for text in tables[2]:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 90 * len(a | b):
                    component[i] = min(component[i], component[j])
    assert [(rows[i].n_shingles, rows[i].component_id) for i in rows] == [(len(sets[i]), component[i]) for i in rows]
    assert component[4] == component[5] == component[6] == 4


def test_language_model_base_scores(spark, tables):
    rows = rows_of(jobs.language_model_scores, spark, tables)
    tokens = [[*WORD.findall(lower(t)), None] for t in tables[2]]
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(tokens))]
    counts = Counter(w for words, held in zip(tokens, held_out) if not held for w in words)
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            held_out[i], len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert r.base_score == pytest.approx(base, rel=1e-9) and -math.inf < r.score < 0


def test_document_quality(spark, tables):
    rows = rows_of(jobs.document_quality, spark, tables)
    for i, text in enumerate(tables[2]):
        words = WORD.findall(text or "")
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(repeated), failed)
        assert not (r.kept and failed)


def test_licence_notices(spark, tables):
    rows = rows_of(jobs.licence_notices, spark, tables)
    for i, text in enumerate(tables[2]):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words))
                  if tuple(words[k:k + len(phrase)]) == phrase]
        starts, r = [k for k, _ in places], rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))
        assert {label for _, label in places} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert rows[8].n_base == 5


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
def test_token_counts_and_packed_pieces(spark, tables):
    from tokenizers import Tokenizer

    words, pieces = (Tokenizer.from_file(os.path.join(TOKENIZERS, f"{n}.json")) for n in ("word_bpe_49k", "byte_bpe_50k"))
    rows, ids = rows_of(jobs.document_token_counts, spark, tables), {}
    for i, text in enumerate(tables[2]):
        n = len(words.encode(text or "", add_special_tokens=False))
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 2048)
        ids[i] = [*pieces.encode(text or "", add_special_tokens=False).ids, 1]
    held, filled = defaultdict(list), defaultdict(list)
    for r in jobs.packed_pieces(spark, tables[0]).collect():
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in part))
        held[r.doc_id].append((r.start, r.start + r.length))
        filled[r.sequence_id].append((r.offset, r.offset + r.length))
    for parts, limit in [(held[i], len(ids[i])) for i in ids] + [(p, 2048) for p in filled.values()]:
        parts.sort()
        assert [a for a, _ in parts] == [0, *(b for _, b in parts[:-1])] and parts[-1][1] <= limit
    assert all(held[i][-1][1] == len(ids[i]) for i in ids)
    assert jobs.packed_pieces(spark, tables[1]).isEmpty()

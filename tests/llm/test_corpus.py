"""The corpus operators on small invented texts, against brute force, exact round trips or planted cases."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from locations import data_dir
from wardcheck.llm import (
    decontamination,
    language_model,
    licences,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    token_counts,
)

# Columns named like those that the operators return or use inside.
SCHEMA = "doc_id long, text string, id string, row int, record int, shard int, spans int, lang string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def documents(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", 1, 2, 3, 4, None) for i, t in zip(ids, texts)], SCHEMA)


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, very long, repeated and repeated-id rows."""
    rng = random.Random(5)
    same = prose(rng, 80)
    texts = [None, "", " \n\t ", prose(rng, 30_000), same, same, prose(rng, 60), "x" * 50_000]
    return documents(spark, [*texts, same], [0, 1, 2, 3, 4, 5, None, 7, 4]), texts


def test_shards_hold_every_row_once_in_gapless_slots(spark, odd):
    docs, _ = odd
    rows = sharding.shuffle_into_shards(docs, 4, sharding.byte_size("text"), seed=3, bucket_bytes=20_000).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [2, 2, 2, 3]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(tuple(r.record) for r in rows) == Counter(map(tuple, docs.collect()))
    assert sharding.shuffle_into_shards(docs.limit(0), 4, sharding.byte_size("text")).count() == 0


def test_personal_data_labels_spread_to_similar_mentions(spark):
    # Invented numbers and addresses.
    text = "call +1 (743) 555-3824 or mail a.b@mail.example.com. Again: (743)555-3824, but order 5550000001."
    filler = ["nothing here", None, "card 4111111111111111", "ip 10.0.0.256 and 10.0.0.25"]
    rows = personal_data.find_personal_data(documents(spark, [text] * 30 + filler), "doc_id", "text").collect()
    found = {r.id: [(s.kind, s.by_pattern) for s in r.spans] for r in rows}
    assert found[0] == [("phone", True), ("email", True), ("phone", False)]
    assert [found[i] for i in range(30, 34)] == [[], [], [("card", True)], [("ip", True)]]


@pytest.mark.parametrize("others", [0, 1])
def test_personal_data_is_found_however_often_it_is_repeated(spark, others):
    # Invented numbers; with ``others`` about half of all numbers are no personal data.
    first, forms = "call +1 (743) 555-3824", ["743 555 3824", "(743) 555-3824", "7435553824", "555-3824", "743.555.3824 12"]
    texts = []
    for n in (1, 2, 5, 50):
        for form in forms:
            texts.append(". ".join([first, *[f"again {form} or" for _ in range(n)]]))
    filler = ["ring +49 30 5550 1234"] * 200 + ["order 5550000001"] * 200 * others
    rows = personal_data.find_personal_data(documents(spark, texts + filler), "doc_id", "text").collect()
    spans = {r.id: r.spans for r in rows}
    for i, text in enumerate(texts):
        form = forms[i % len(forms)].removesuffix(" 12").lstrip("(")
        repeats = [text[s.start:s.end] for s in spans[i] if s.kind == "phone" and not s.by_pattern]
        assert repeats == [form] * (1, 2, 5, 50)[i // len(forms)]


def brute_force_classes(texts, size, percent):
    sets = []
    for t in texts:
        words = (t or "").split()
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    parent = list(range(len(texts)))

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[find(i)] = find(j)
    return {frozenset(i for i in range(len(texts)) if find(i) == r) for r in map(find, range(len(texts)))}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, size, percent):
    rng, texts = random.Random(size), [None, "", "one", "one", "one two", " "]
    for length in (6, 20, 60, 200):
        for _ in range(4):
            base = prose(rng, length).split()
            for edits in (0, 0, 1, 2, 4, 8):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = "new"
                texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicates(documents(spark, texts), "doc_id", "text", size, percent).collect()
    classes = defaultdict(set)
    for r in rows:
        classes[r["class"] if r["class"] is not None else ("none", r.id)].add(r.id)
    assert {frozenset(c) for c in classes.values()} == brute_force_classes(texts, size, percent)


def test_only_texts_with_a_likely_near_copy_are_brought_together(spark, monkeypatch):
    rng = random.Random(4)

    def own(n):
        return " ".join(f"w{rng.randrange(10 ** 9)}" for _ in range(n))

    passage, copied = own(120), own(200)
    texts = [f"{passage} {own(80)}" for _ in range(40)] + [copied, f"{copied} end"]
    sent, links = [], near_duplicates.similar_links

    def similar_links(texts, members, size, percent):
        sent.extend(r["set"] for r in members.collect())
        return links(texts, members, size, percent)

    monkeypatch.setattr(near_duplicates, "similar_links", similar_links)
    rows = near_duplicates.near_duplicates(documents(spark, texts), "doc_id", "text").collect()
    assert len({r["class"] for r in rows}) == 41
    assert len(sent) == 2


def test_bitmaps_of_many_tiles_keep_all_near_copies_together(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[:300 - k], rng.integers(0, 1 << 63, 5, dtype=np.uint64)])) for k in range(60)]
    known = spark.createDataFrame([(i, len(s), bytearray(near_duplicates.bitmap(s))) for i, s in enumerate(sets)],
                                  "set long, n long, bits binary")
    members = known.selectExpr("set", "0L as family")
    found = near_duplicates.families(members, known, 80, tile_grams=3000).collect()
    assert {(r["set"], r["family"]) for r in found} == {(i, 0) for i in range(60)}


def test_tiles_of_a_large_family_lose_no_link():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 100, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[:100 - k % 12], rng.integers(0, 1 << 63, k % 12, dtype=np.uint64)]))
            for k in range(60)]
    every = np.ones(60, bool)
    links = near_duplicates.link_sets(sets, every, every, 90)
    linked = {i for pair in links for i in pair}
    close = {i for i, a in enumerate(sets) for j, b in enumerate(sets)
             if i != j and len(np.intersect1d(a, b)) >= 0.9 * len(np.union1d(a, b))}
    assert linked == close


def test_leaks_with_small_edits_are_found_and_others_left_alone(spark):
    rng = random.Random(9)
    item = prose(rng, 30).split()
    edited = item[:10] + ["new"] + item[11:20] + item[21:]
    texts = [f"{prose(rng, 50)}. {' '.join(item).upper()}! {prose(rng, 9)}", f"{prose(rng, 5)} {', '.join(edited)} end",
             " ".join(item[:15]), prose(rng, 200), None, ""]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    rows = decontamination.find_leaks(documents(spark, texts), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(r.id, r.item_id, r.edits) for r in rows} == {(0, 1, 0), (1, 1, 2)}
    assert all(texts[r.id][r.start:r.end].lower().split()[0].strip(",") == item[0] for r in rows)


def test_short_items_match_exactly_where_they_stand_alone(spark):
    texts = ["Who was first?\nAda, of course", "asked who was first among them", "Who was last?", "ada", "WHO WAS FIRST", None]
    benchmark = spark.createDataFrame([(1, "Who was first?"), (2, "Ada"), (3, "?!"), (4, "")], "item_id long, text string")
    rows = decontamination.find_leaks(documents(spark, texts), "doc_id", "text", benchmark, "item_id", "text").collect()
    assert {(r.id, r.item_id, texts[r.id][r.start:r.end]) for r in rows} == {
        (0, 1, "Who was first"), (3, 2, "ada"), (4, 1, "WHO WAS FIRST")}


def test_bit_parallel_distance_equals_the_edit_table():
    rng = random.Random(2)
    for _ in range(200):
        item, text = rng.choices("abc", k=rng.randint(1, 9)), rng.choices("abc", k=rng.randint(0, 12))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.best_end(item, text)[0] == min(row)


def test_word_probabilities_sum_to_one(spark):
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(6000)]
    texts = [" ".join(vocabulary[i:i + 50]) for i in range(0, 6000, 50)]
    counts = language_model.count_ngrams(documents(spark, texts).select("text")).cache()
    words = counts.where("before is null").select("word", "n")
    model = language_model.build_model(words, counts.where("before is not null and n > 1"))
    table = {r.word % 2 ** 64: r.n for r in words.collect()}
    keys, n = np.array(list(table), np.uint64), np.array(list(table.values()))
    single = 10 ** model.word_score(n)
    seen_once, seen_twice = (n == 1).sum(), (n == 2).sum()
    unseen = max(1.0, seen_once ** 2 / (2 * seen_twice + 1)) * model.unseen
    assert math.isclose(single.sum() + unseen, 1, abs_tol=1e-9)
    for before, weight in list(zip(model.words, model.backoff))[:20]:
        pair, found = language_model.lookup(model.pairs, model.pair_scores, language_model.pair_keys(
            np.full(len(keys), before), keys), 0.0)
        total = (10 ** pair)[found].sum() + 10 ** weight * (single[~found].sum() + unseen)
        assert math.isclose(total, 1, abs_tol=1e-6)


def test_pairs_seen_once_count_wherever_they_are_looked_up(spark):
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    learnt = [" ".join(words[i:i + 40]) for i in range(0, 4000, 40)]
    rare = [f"rare{i}" for i in range(20)]
    # The last two hold the same words, but only the first of them has pairs that were seen.
    docs = documents(spark, [*learnt, " ".join(rare), " ".join(rare), " ".join(rare[::2] + rare[1::2])])
    scores = []
    for in_memory in (100_000, 50, 1):
        rows = language_model.score_texts(docs, "doc_id", "text", F.col("doc_id") <= 100, in_memory).collect()
        scores.append({r.id: (r.n_known, r.base_score, r.score) for r in rows})
    assert scores[0][101][2] > scores[0][102][2] + 1
    for other in scores[1:]:
        assert all(other[i] == pytest.approx(scores[0][i], abs=1e-6) for i in range(103))


def test_scores_do_not_depend_on_how_pairs_are_dealt_out(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(6000)]
    docs = documents(spark, [" ".join(words[i:i + 40]) for i in range(0, 6000, 40)])
    scores = []
    for bucket_tokens, chunk_tokens in ((10 ** 6, 10 ** 6), (300, 500)):
        monkeypatch.setattr(language_model, "BUCKET_TOKENS", bucket_tokens)
        monkeypatch.setattr(language_model, "CHUNK_TOKENS", chunk_tokens)
        rows = language_model.score_texts(docs, "doc_id", "text", F.col("doc_id") % 5 != 1).collect()
        scores.append({r.id: (r.n_tokens, r.n_known, r.base_score, r.score) for r in rows})
    assert len(scores[0]) == len(scores[1]) == 150
    assert all(scores[1][i] == pytest.approx(scores[0][i], abs=1e-6) for i in range(150))


def test_pairs_are_sent_in_few_bytes(spark):
    rng = random.Random(9)
    texts = documents(spark, [" ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(500)) for _ in range(100)])
    vocabulary, others = language_model.learn_words(language_model.count_words(texts.select("text", F.lit(True))), 100_000)
    rows = language_model.deal_out(texts.select("doc_id", "doc_id", "text", F.lit(True)).coalesce(1), texts.schema["doc_id"].dataType,
                                   spark.sparkContext.broadcast(vars(vocabulary))).collect()
    assert others is None and sum(r.n for r in rows) == 50_100
    assert sum(len(r.text) + len(r.before) + len(r.word) for r in rows) < 6 * 50_100


def test_scores_of_odd_texts_are_finite(spark, odd):
    docs, texts = odd
    for training in (F.lit(True), F.lit(False)):
        rows = language_model.score_texts(docs, "doc_id", "text", training).collect()
        assert len(rows) == len(texts) + 1
        assert all(math.isfinite(r.score) and r.score < 1e-9 and r.n_known <= r.n_tokens for r in rows)


def test_binomial_bound_equals_the_exact_sum(spark):
    cases = [(0, 10), (3, 400), (9, 1000), (50, 9000), (12, 500), (2500, 300_000)]
    df = spark.createDataFrame(cases, "k long, n long")
    got = {(r.k, r.n): r.p for r in df.select("k", "n", quality.binomial_bound(F.col("k"), F.col("n"), 0.01).alias("p")).collect()}
    for k, n in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.01)
                             + (n - i) * math.log(0.99)) for i in range(k + 1))
        assert got[k, n] == (pytest.approx(exact, rel=1e-8) if k < 0.01 * n else 1.0)


def test_quality_rejects_junk_but_few_good_documents(spark):
    rng = random.Random(7)
    good = [prose(rng, 60) for _ in range(1500)]
    junk = [" ".join(w + "###" for w in prose(rng, 60).split()) for _ in range(50)]
    docs = documents(spark, [*good, *junk, None, "short"])
    labelled = docs.where("doc_id < 1500").select("doc_id")
    rows = quality.judge_quality(docs, "doc_id", "text", "lang", ["en"], labelled).collect()
    kept = {r.record.doc_id for r in rows if r.kept}
    assert kept == set(range(1500))
    without_labels = quality.judge_quality(docs, "doc_id", "text", "lang", ["en"], labelled.limit(0)).where("kept")
    assert without_labels.count() == 1550


def test_quality_rejects_junk_where_labels_are_few(spark):
    rng = random.Random(8)
    # Made-up texts; 160 labels are enough for a stratum, the others have to share theirs.
    good = [(lang, prose(rng, 60)) for lang, n in (("en", 300), ("de", 160), ("fr", 100), ("es", 60)) for _ in range(n)]
    junk = [(lang, " ".join(w + "###" for w in prose(rng, 60).split())) for lang in ("en", "de", "fr", "es", "it", None)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(good + junk)], "doc_id long, lang string, text string")
    for labels in (620, 200):  # with 200 only English has enough
        labelled = docs.where(F.col("doc_id") < labels).select("doc_id")
        rows = quality.judge_quality(docs, "doc_id", "text", "lang", ["de", "en", "es", "fr"], labelled).where("kept")
        assert {r.record.doc_id for r in rows.collect()} == set(range(len(good)))


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
def test_spliced_and_packed_tokens_equal_whole_texts(spark, odd):
    from tokenizers import Tokenizer

    docs, texts = odd
    by_id = dict(zip([0, 1, 2, 3, 4, 5, None, 7], texts))
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    words = Tokenizer.from_file(path)
    for chunk, overlap in ((1000, 8), (1 << 14, 256)):
        rows = token_counts.count_tokens(docs, "doc_id", "text", path, chunk, overlap).collect()
        assert len(rows) == 9
        assert all(r.n_tokens == len(words.encode(by_id[r.id] or "", add_special_tokens=False)) for r in rows)

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    ids = {k: [*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 1] for k, t in by_id.items()}
    pieces = packing.pack_sequences(docs, "doc_id", "text", path, 1, 256).collect()
    filled, lengths = defaultdict(list), Counter()
    for p in pieces:
        part = np.frombuffer(p.ids, "<u4").tolist()
        assert part == ids[p.id][p.start:p.start + len(part)]
        filled[p.sequence_id].append((p.offset, len(part)))
        lengths[p.id] += len(part)
    assert lengths == {k: len(v) * (1 + (k == 4)) for k, v in ids.items()}
    for parts in filled.values():
        ends = [0, *(a + n for a, n in sorted(parts))]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256


def test_licences_are_found_in_full_in_part_and_by_name(spark):
    mit = licences.TEMPLATES["mit"]
    texts = ["See the MIT License. CC-BY", f"intro {mit} outro", " ".join(mit.split()[5:60]), " ".join(mit.split()[:7]), None]
    rows = {r.id: r for r in licences.scan_licences(documents(spark, texts), "doc_id", "text").collect()}
    assert sorted((p.start, p.label) for p in rows[0].places) == [(2, "mit"), (4, "cc-by")]
    whole = [s for s in rows[1].spans if s.label == "mit"]
    assert whole[0].coverage == 1.0 and whole[0].start == 1
    assert 0.4 <= max(s.coverage for s in rows[2].spans) < 1
    assert not rows[3].spans and not rows[4].spans and rows[4].n_words == 0


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_keep_the_columns_and_odd_rows(spark, odd, empty):
    folder, docs = data_dir("sf0.001"), odd[0].limit(0) if empty else odd[0]
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out.checkpoint()
    # One of the rows with the same text stays, and every row without words.
    assert docs.count() == (0 if empty else 7)
    assert corpus_pipeline.STAGES[0][1](spark, docs, folder).columns == docs.columns

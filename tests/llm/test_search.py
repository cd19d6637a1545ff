"""The corpus searches and the token alignment against plain versions, on small invented rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyarrow import parquet
from pyspark.sql import functions as F

from brute import documents_of, folder_of, prose
from wardcheck.llm import alignment, jobs, lexical_search, vector_search

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
SPECIAL = [None, "", " \n ", "Éa É ÉA 日本 x1", "a" * 30_000, "the end. the END", "the end. the END", "\x01\x7f~"]


def ranked(texts, items, k=20):
    """The ranking by its definition, document after document."""
    def words(text):
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = {i: Counter(words(t)) for i, t in enumerate(texts)}
    docs = {i: c for i, c in docs.items() if c}
    count, total, df = len(docs), sum(c.total() for c in docs.values()), Counter(t for c in docs.values() for t in c)
    out = []
    for item, text in enumerate(items):
        scores = []
        for i, tf in docs.items():
            m = 75 + 25 * tf.total() * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10 ** 9 * tf[t] // (1000 * tf[t] + 12 * m))
                        for t in words(text) if t in tf)
            scores += [(-score, i)] * (score > 0)
        out += [(item, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("block", [7, 2000])
def test_ranked_documents_equal_the_definition(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    rng = random.Random(block)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(300)]
    texts += [*SPECIAL, *[prose(rng, 5)] * 40, texts[0].upper(), prose(rng, 20_000)]
    items = [prose(rng, 25) for _ in range(12)] + [texts[3], "the the end", "nowhere1", "", None, texts[3]]
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    folder = folder_of(documents=documents_of(spark, texts).repartition(3), benchmark=benchmark)
    assert sorted(map(tuple, jobs.ranked_documents(spark, folder).collect())) == ranked(texts, items)


def test_ranking_of_no_documents_or_for_no_queries_is_empty(spark):
    docs = documents_of(spark, ["some text", None])
    items = spark.createDataFrame([(1, "some")], "item_id long, text string")
    for d, q in ((docs.limit(0), items), (docs, items.limit(0)), (docs.where("text is null"), items)):
        found = lexical_search.search_documents(d, "doc_id", "text", q, "item_id", "text")
        assert found.columns == ["query_id", "rank", "id", "score"] and found.count() == 0


def test_queries_in_several_blocks_are_ranked_alike(spark):
    rng = random.Random(3)
    texts, items = [prose(rng, 30) for _ in range(50)], [prose(rng, 10) for _ in range(7)]
    queries = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = lexical_search.search_documents(documents_of(spark, texts), "doc_id", "text", queries, "item_id", "text", 5, query_chars=300)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 5)


def test_index_files_hold_few_blocks_however_many_a_task_writes(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", 1)
    monkeypatch.setattr(lexical_search, "new_workspace", lambda *_: str(tmp_path))
    rng = random.Random(4)
    texts, items = [prose(rng, 30) for _ in range(30)], [prose(rng, 10) for _ in range(3)]
    queries = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = lexical_search.search_documents(documents_of(spark, texts).coalesce(1), "doc_id", "text", queries, "item_id", "text", 5)
    assert sorted(map(tuple, found.collect())) == ranked(texts, items, 5)
    for table in ("index", "scored-0"):
        sizes = [parquet.read_metadata(f).num_rows for f in (tmp_path / table).glob("*.parquet")]
        assert sum(sizes) == 30 and max(sizes) <= lexical_search.FILE_BLOCKS


def test_pair_bounds_hold_for_every_document():
    rng = random.Random(1)
    for _ in range(500):
        docs = [(rng.choice([0, rng.randint(1, 9)]), rng.choice([0, rng.randint(1, 9)])) for _ in range(rng.randint(1, 6))]
        joint = max((a + b for a, b in docs if a and b), default=0)
        m, n = rng.randint(1, 3), rng.randint(1, 3)
        bound = lexical_search.pair_bound((m, n), (max(a for a, _ in docs), max(b for _, b in docs)), joint)
        assert bound >= max(m * a + n * b for a, b in docs)


def nearest(rows, k, scale=64):
    """Each query against every other row."""
    vectors = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
               if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, (query, a) in enumerate(vectors):
        if query is not None and query % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for j, (i, b) in enumerate(vectors) if j != q)
            out += [(query, r, i, -s) for r, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("n", "sparse"), [(700, False), (700, True), (9, False)])
def test_nearest_vectors_equal_brute_force(spark, n, sparse):
    rng = random.Random(n + sparse)
    rows = [(i, [rng.gauss(0, 0.2) * (not sparse or rng.random() < 0.3) for _ in range(12)]) for i in range(n)]
    rows += [(n + i, rows[i % 3][1]) for i in range(60)]  # ties
    rows += [(1000, None), (1020, [None] * 12), (1040, [math.nan] * 12), (1060, [math.inf] * 12), (1080, [0.5] * 5), (1100, [])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, query int, own int")
    assert sorted(map(tuple, jobs.nearest_vectors(spark, folder_of(embeddings=table)).collect())) == nearest(rows, 20)
    # Several shards and blocks, and thresholds that later steps meet.
    found = vector_search.search_vectors(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 3, shard_vectors=100, block_queries=7)
    assert sorted(map(tuple, found.collect())) == nearest(rows, 3)


def test_repeated_and_huge_vectors_are_ranked_exactly(spark):
    rows = [(20, [1.0, 2.0]), (20, [1.0, 2.0]), (20, [3.0, 0.0]), (1, [2.0 ** 40, 1.0]), (2, [2.0 ** 40, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search_vectors(table, "vec_id", "embedding", F.col("vec_id") == 20, 9)
    assert sorted(map(tuple, found.collect())) == nearest(rows, 9)
    assert vector_search.search_vectors(table.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_shards_meet_all_blocks_in_separate_partitions(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(500)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = vector_search.search_vectors(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 5, shard_vectors=100, block_queries=7)
        assert sorted(map(tuple, found.collect())) == nearest(rows, 5)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_large_ids_beside_a_missing_one_keep_all_digits(spark):
    rng = random.Random(6)
    rows = [(None if i % 7 == 3 else 2 ** 60 + 4 + i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(100)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.search_vectors(table.where("vec_id is not null"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, 5)
    assert sorted(map(tuple, found.collect())) == nearest([r for r in rows if r[0] is not None], 5)
    found = vector_search.search_vectors(table, "vec_id", "embedding", F.col("vec_id") % 20 == 0, 100)
    assert {r.id for r in found.collect()} == {i for i, _ in rows}


def token_ends(tokens):
    ends, total = [], 0
    for t in tokens:
        total += len(t)
        ends.append(total)
    return ends


def aligned(texts):
    """Both token sequences of each whole text, compared byte by byte."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    alphabet = alignment.byte_alphabet()
    docs, counts = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
        bytes_a = [bytes(alphabet[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            docs.append(None)
            continue
        owner_a, owner_b = ([i for i, t in enumerate(side) for _ in t] for side in (bytes_a, bytes_b))
        links = [(ids_a[i], ids_b[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
        shared = sorted(set(token_ends(bytes_a)) & set(token_ends(bytes_b)))
        groups, i, j = [], 0, 0
        for end in shared:
            k, m = token_ends(bytes_a).index(end) + 1, token_ends(bytes_b).index(end) + 1
            groups.append(f"{','.join(map(str, ids_a[i:k]))}|{','.join(map(str, ids_b[j:m]))}")
            i, j = k, m
        counts.update(links)
        docs.append((len(ids_a), len(ids_b), groups, links))
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    for doc in docs:
        if doc is None:
            yield 0, 0, 0, 0, 0, 0, ""
        else:
            n_a, n_b, groups, links = doc
            yield (n_a, n_b, len(groups), len(links), sum(counts[p] == highest[p[1]] for p in links),
                   sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest())


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
@pytest.mark.parametrize("in_memory", [1_000_000, 20])
def test_token_alignments_equal_whole_texts_compared_byte_by_byte(spark, in_memory):
    rng = random.Random(8)
    # Made-up texts of awkward characters: white space of all kinds, several bytes, special tokens, line ends.
    parts = ["the", "aligning", "日本語", "é", "😀", " ", "  ", "\n", "\t", "\r\n", " ", "\x1c", "<|endoftext|>", "</s>", "<0x0A>",
             "don't", "!!", ");\r\n", "1234", "​", "Ωmega", ".\n\nIt", "x" * 30]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(200)]
    texts += ["".join(rng.choice(parts) + " " for _ in range(30)) for _ in range(50)]
    texts += [None, "", " ", "\n", "with ▁ inside", texts[0], texts[0], "word " * 500, "x" * 2000]
    rows = jobs.token_alignments(spark, folder_of(documents=documents_of(spark, texts).repartition(3)), in_memory=in_memory).collect()
    assert [tuple(r) for r in sorted(rows)] == [(i, *want) for i, want in enumerate(aligned(texts))]


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
def test_alignment_of_no_documents_is_empty(spark):
    assert jobs.token_alignments(spark, folder_of(documents=documents_of(spark, ["x"]).limit(0))).count() == 0

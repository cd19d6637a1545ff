"""The corpus jobs: each applies one operator to the tables of a folder.

``folder`` holds ``documents`` (doc_id, text, lang, ...), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, ...), ``pages`` (page_id, url, ...), ``labelled_urls`` (url, allowed, ...)
and ``embeddings`` (vec_id, embedding) as ``<table>.parquet``.
Vocabulary files are looked up in ``tokenizers``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcheck.llm import (
    alignment,
    decontamination,
    language_model,
    lexical_search,
    licences,
    near_duplicates,
    packing,
    personal_data,
    quality,
    sharding,
    token_counts,
    url_filter,
    vector_search,
)
from wardcheck.workspace import new_workspace, written

LANGUAGES = ["de", "en", "es", "fr"]
SEQUENCE_LENGTH = 2048
END_OF_TEXT = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents labelled as good."""
    return _table(spark, folder, "labels").where("quality = 1").select("doc_id")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the documents that repeats a benchmark item, exactly or with small edits."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), "doc_id", "text",
                                      _table(spark, folder, "benchmark"), "item_id", "text") \
        .withColumnRenamed("id", "doc_id")


def shuffled_shards(spark: SparkSession, folder: str, shards: int = 8, seed: int = 17) -> DataFrame:
    """The place of each document in eight shards of equal row counts, in random order."""
    text = F.col("record.text")
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents"), shards, sharding.byte_size("text"), seed)
    return placed.select("record.doc_id", sharding.byte_size(text).alias("size"),
                         F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"), "doc_id", "text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["by_pattern"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest document id that links of near-copies reach from each document."""
    found = near_duplicates.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text", size=3, percent=90)
    # Written first, so that both sides of the join are plain shuffles and a large class can be split.
    smallest = written(found.where("class is not null").groupBy("class").agg(F.min("id").alias("smallest")))
    return found.join(smallest, "class", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("smallest", "id").alias("component_id"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each text by a model that learns from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(_table(spark, folder, "documents"), "doc_id", "text", ~held_out)
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The junk signals of each document and whether it is kept."""
    judged = quality.judge_quality(_table(spark, folder, "documents"), "doc_id", "text", "lang", LANGUAGES,
                                   good_documents(spark, folder), kept_columns=["doc_id", "lang"])
    return judged.select("record.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the trained classifier."""
    reviewed = url_filter.reviewed_urls(_table(spark, folder, "labelled_urls"))
    model = url_filter.train_url_model(url_filter.training_urls(reviewed))
    return url_filter.judge_urls(_table(spark, folder, "pages"), "page_id", "url", model) \
        .withColumnRenamed("id", "page_id")


def url_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each reviewed URL may be kept, judged by a model that never saw its site.

    A folder ``url-model`` of the workspace gets ``accuracy``, the share of right verdicts for each label, and
    ``model``, learned from all labels, to judge further pages."""
    reviewed = written(url_filter.reviewed_urls(_table(spark, folder, "labelled_urls")))
    judged = written(url_filter.judge_unseen_sites(reviewed))
    root = new_workspace(spark, "url-model")
    judged.where("label is not null").groupBy("label") \
        .agg(F.avg((F.col("verdict") == F.col("label")).cast("int")).alias("right")).coalesce(1).write.parquet(f"{root}/accuracy")
    url_filter.train_url_model(url_filter.training_urls(reviewed)).save(f"{root}/model")
    return judged


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          limit: int = SEQUENCE_LENGTH) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), "doc_id", "text",
                                       _vocabulary("word_bpe_49k.json", tokenizers))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack_sequences(_table(spark, folder, "documents"), "doc_id", "text",
                                    _vocabulary("byte_bpe_50k.json", tokenizers), END_OF_TEXT, SEQUENCE_LENGTH)
    length: Column = (F.octet_length("ids") / 4).cast("long")
    return packed.select(F.col("id").alias("doc_id"), "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes, and how much of a known notice it holds."""
    found = licences.scan_licences(_table(spark, folder, "documents"), "doc_id", "text")
    starts, base = F.transform("places", lambda p: p["start"]), F.transform("places", lambda p: p["label"])
    quoted = F.transform("spans", lambda s: s["label"])
    named = F.size("places") > 0
    coverage = F.coalesce(F.array_max(F.transform("spans", lambda s: s["coverage"])), F.lit(0.0))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, quoted)), ",").alias("labels"),
        F.least(F.lit(1.0), F.greatest(coverage, named.cast("double") * 0.5)).alias("score"))


def ranked_documents(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The documents that match each benchmark item best, by their terms."""
    return lexical_search.search_documents(_table(spark, folder, "documents"), "doc_id", "text",
                                           _table(spark, folder, "benchmark"), "item_id", "text", k) \
        .select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The embeddings with the highest inner products, for every twentieth id."""
    return vector_search.search_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 20 == 0, k) \
        .withColumnRenamed("id", "vec_id")


def token_alignments(spark: SparkSession, folder: str, tokenizers: str | None = None,
                     in_memory: int = alignment.IN_MEMORY) -> DataFrame:
    """How the tokens of two vocabularies fit together in each document, and how usual these links are."""
    pieces = _vocabulary("piece_bpe_32k.model", tokenizers)
    aligned = alignment.align_tokens(_table(spark, folder, "documents"), "doc_id", "text",
                                     _vocabulary("byte_bpe_50k.json", tokenizers), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    path = new_workspace(spark, "aligned")
    aligned.select(F.monotonically_increasing_id().alias("row"), F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
                   digest.alias("groups_sha256"), "pairs", "times").write.parquet(path)
    written = spark.read.parquet(path)
    rated = alignment.rate_links(written, "row", alignment.piece_count(pieces), in_memory)
    return written.join(rated, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""The corpus pipeline: from raw documents to packed training sequences.

``run(spark, folder)`` applies ``STAGES`` in order to the folder's ``documents``.  Each stage is a
function of the session, the documents that the stage before it kept, and the folder, which also
holds ``labels`` and ``benchmark``.  Its result is written as Parquet and read again, so a lost
executor never repeats an earlier stage.  All stages but the last return the columns of the
documents, whatever they are; rows with null or repeated ids are treated like others.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcheck.llm import decontamination, near_duplicates, packing, personal_data, quality
from wardcheck.llm.jobs import END_OF_TEXT, LANGUAGES, SEQUENCE_LENGTH, good_documents
from wardcheck.workspace import new_workspace


def _keyed(docs: DataFrame) -> DataFrame:
    """``key``, a hash of id and text, and ``record``, the row as a struct."""
    return docs.select(F.xxhash64("doc_id", "text").alias("key"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"))


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality.judge_quality(docs, "doc_id", "text", "lang", LANGUAGES, good_documents(spark, folder))
    return judged.where("kept").select("record.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest hash of id and text.

    Documents without words are no duplicates, but of rows with equal id and text only one stays.
    """
    found = near_duplicates.near_duplicates(docs, "doc_id", "text").where("class is not null").select("class", "row")
    kept = found.groupBy("class").agg(F.min("row").alias("row"))
    dropped = found.join(kept, ["class", "row"], "left_anti").select(F.col("row").alias("key")).distinct()
    return _keyed(docs).dropDuplicates(["key"]).join(dropped, "key", "left_anti").select("record.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed = _keyed(docs)
    leaks = decontamination.find_leaks(keyed.select("key", "record.text"), "key", "text",
                                       spark.read.parquet(f"{folder}/benchmark.parquet"), "item_id", "text")
    return keyed.join(leaks.select(F.col("id").alias("key")).distinct(), "key", "left_anti").select("record.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; ``n_chars`` follows the text."""
    return personal_data.mask_personal_data(docs, "text", "n_chars")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as pieces of training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_sequences(docs, "doc_id", "text", vocabulary, END_OF_TEXT, SEQUENCE_LENGTH) \
        .withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    workspace = new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{workspace}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Small invented rows and plain versions of the corpus operators to compare them with."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import DataFrame, SparkSession


def prose(rng: random.Random, n: int) -> str:
    """``n`` made-up words, short ones often repeated."""
    return " ".join("".join(rng.choices("abcdefgh", k=min(9, int(rng.paretovariate(1.1))))) for _ in range(n))


def folder_of(**tables: DataFrame) -> str:
    """A new folder that holds the tables as the corpus jobs expect them."""
    folder = tempfile.mkdtemp(prefix="wardcheck-tables-")
    for name, df in tables.items():
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def documents_of(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Documents with columns named like those that the operators use inside."""
    return spark.createDataFrame([(i, t, ["en", "de", None][i % 3], 1, 2, "x", 3) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, row long, n int, id string, score int")

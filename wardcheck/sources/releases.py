"""Datasets whose new versions replace the old ones for all readers at once.

Every version lies in a folder of its own that is never changed.  A log of releases names the folder
of each dataset; readers follow its latest entry.  One release can switch several datasets, since its
rows are committed as one file.  Writers of the same log must take turns.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcheck.sources.storage import ParquetTable

_LOG = "release long, dataset string, folder string"


@dataclass(frozen=True)
class Releases:
    """The released versions of datasets under ``root``."""

    root: str

    def _log(self, spark: SparkSession) -> ParquetTable:
        return ParquetTable(f"{self.root.rstrip('/')}/_releases", spark.createDataFrame([], _LOG).schema)

    def new_folder(self, dataset: str) -> str:
        """A fresh folder for a version, which nobody reads before its release."""
        return f"{self.root.rstrip('/')}/{dataset}/{uuid.uuid4().hex}"

    def current(self, spark: SparkSession) -> dict[str, str]:
        """The folder of each dataset's latest version."""
        latest = self._log(spark).read(spark).groupBy("dataset").agg(F.max_by("folder", "release").alias("folder"))
        return {r["dataset"]: r["folder"] for r in latest.collect()}

    def release(self, spark: SparkSession, folders: dict[str, str]) -> None:
        """Let all readers see these versions from now on."""
        if not folders:
            return
        log = self._log(spark)
        number = (log.read(spark).agg(F.max("release")).first()[0] or 0) + 1
        rows: DataFrame = spark.createDataFrame([(number, *item) for item in folders.items()], _LOG)
        log.append(rows.coalesce(1))

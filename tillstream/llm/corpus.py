"""Corpus reader and the settings used by the built-in jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.sources.parquet import spread

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Assigned to sources round-robin.
SOURCE_WEIGHTS = (3, 1, 2)

# Minimum classifier score for a positive prediction.
MIN_SCORE = 0.7


@dataclass(frozen=True)
class Holdout:
    """Holdout split that excludes one of ``folds`` document folds from training on the ``label`` column."""

    label: str
    folds: int
    held_fold: int

    @property
    def is_held_out(self) -> Column:
        return F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_fold


QUALITY_HOLDOUT = Holdout("quality", folds=4, held_fold=2)
TOXICITY_HOLDOUT = Holdout("toxic", folds=3, held_fold=1)


@dataclass(frozen=True)
class Corpus:
    """Reads ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet`` in ``folder``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        return self._read("documents")

    @property
    def embeddings(self) -> DataFrame:
        return self._read("embeddings")

    def training_labels(self, holdout: Holdout) -> DataFrame:
        return (
            self._read("labels")
            .where(~holdout.is_held_out)
            .select("doc_id", F.col(holdout.label).alias("label"))
        )

    def _read(self, table: str) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        return spread(self.spark.read.parquet(path), path)

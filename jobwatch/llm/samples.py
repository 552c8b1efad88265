"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold() -> Column:
    """The document's fold, 0 to 4, from a checksum of its id. Fold 0 is held out from all training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0))


def sample_rows(rows: DataFrame, docs: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` of ``rows`` (``doc_id`` and labels), picked by a hash of the id, with their whole texts."""
    chosen = rows.filter(F.col("doc_id").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return chosen.join(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")

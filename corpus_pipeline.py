"""Prepares a text corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the one before it kept and is written as
Parquet in the shared folder before the next one reads it. Decisions are made
by ``doc_id``, so the first three stages leave out rows without one. An empty
table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobwatch.llm import bpe, decontamination, jaccard, quality, repeats
from jobwatch.session import new_run_dir
from jobwatch.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Rows that share an id stay or go together: one accepted text keeps them.
    Null texts are judged as empty ones.
    """
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    good = quality.score_quality(docs, model).filter("predicted = 1").select("doc_id").distinct()
    return docs.join(good, "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least id, of each group with similar word shingles.

    Rows with the same id and text count once; rows with the same id and
    different texts stay together. Null and empty texts are like no other.
    """
    first = jaccard.similar_documents(docs).filter("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those that held nothing else go.

    Null and empty texts stay as they are, and so do all rows with the same id and text.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("row")
    rows = docs.filter("doc_id is not null").select("doc_id", "text", F.length("text").alias("length"), others)
    left = repeats.without_repeats(rows).filter("text <> '' or coalesce(length, 0) = 0")
    new = {"text": F.when(F.col("length").isNotNull(), F.col("text")), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return left.select(*(new[c].alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.clean_documents(docs, read_table(spark, sf_dir, "benchmark"))


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode_documents(docs, bpe.BytePairCodec(bpe.vocabulary_path()))


STAGES = [
    ("quality", keep_good_text),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_text),
    ("token ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the last one's table."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

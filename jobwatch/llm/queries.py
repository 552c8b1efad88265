"""Entry points of the corpus operators: ``fn(spark, data_dir) -> DataFrame``.

Each reads its tables from ``data_dir`` and applies one operator to all of
their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobwatch.llm import backoff, bpe, decontamination, jaccard, language, packing, pages, phrases, quality, repeats, token_files, vectors
from jobwatch.session import new_run_dir
from jobwatch.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document loses when passages of earlier documents are removed."""
    return repeats.removal_summary(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned from trusted and unlabelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    return pages.main_text(read_table(spark, data_dir, "pages"))


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trip(read_table(spark, data_dir, "documents"), bpe.BytePairCodec(bpe.vocabulary_path()))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids as ORC under the shared folder and says where each document lies in them."""
    path = f"{new_run_dir(spark, 'stored_tokens')}/ids"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), bpe.BytePairCodec(bpe.vocabulary_path()), path)
    return token_files.token_index(spark, path)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify_languages(docs, language.fit_languages(docs))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much benchmark text each document holds."""
    return decontamination.contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard.similar_documents(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each document is predicted by the word pairs of all documents."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together."""
    return phrases.collocations(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), bpe.BytePairCodec(bpe.vocabulary_path()))
    return packing.piece_checksums(pieces)

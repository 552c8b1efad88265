"""Language-model scores by stupid backoff, computed as joins.

Words and pairs of neighbouring words are counted over all documents, in
tables that are partitioned by word and by pair and joined to the pairs of
every document.

A word scores the share of its predecessor's occurrences that it follows. A
pair that occurs once is known from the scored text alone; there the word
scores ``BACKOFF`` times its own share of all words instead. Every document
starts from the sum of the backed-off scores; the join adds what each known
pair improves.

Most of a text consists of few words. The most frequent ones have short numbers
and their counts are sent to every task, and so are the most frequent pairs of
them, which spares their joins. All others go by their hashes and are looked up
in the joined tables. How many words have numbers and how many pairs are sent
changes the work, not the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.buffers import BYTE_CODES, RollingHash, ascii_lower, mix, text_chunks, words
from jobwatch.llm.storage import release_shuffles, stored

BACKOFF = 0.4
LEAST_COUNT = 2
"""Rarer pairs back off to their second word."""

NUMBERED_WORDS = 50_000
SENT_PAIRS = 1_000_000
"""Pairs sent to every task, 16 bytes each."""

_LOWER = ascii_lower()
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
_PLACES = 1 << 20
START = _PLACES - 1
"""The number that stands before a text's first word."""

ALONE = -1
"""Stands before a word that is looked up by itself."""

SUMS = -2
"""Stands before the row with a document's sums, which no table knows."""


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = words(data, offsets, _WORD_BYTES)
    return (RollingHash(BYTE_CODES[_LOWER[data]]).ranges(starts, ends) if len(starts) else np.zeros(0, np.uint64)), first


@dataclass
class FrequentWords:
    hashes: np.ndarray
    """The words' hashes in ascending order; a word's number is its place."""
    scores: np.ndarray
    """The backed-off log score of each number."""
    once: float
    """That of a word that occurs once."""

    def codes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word, or its hash where it has none, and its score, that of a word that occurs once where it has no number."""
        if not len(self.hashes):
            return hashes.view(np.int64), np.full(len(hashes), self.once)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = self.hashes[at] == hashes
        return np.where(known, at, hashes.view(np.int64)), np.where(known, self.scores[at], self.once)


@dataclass
class FrequentPairs:
    keys: np.ndarray
    """``before * _PLACES + word`` of pairs of numbered words, in ascending order."""
    gains: np.ndarray

    def look_up(self, before: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which pairs are here, and their gains, 0 for the others."""
        found, gains = np.zeros(len(word), bool), np.zeros(len(word))
        numbered = np.flatnonzero((before >= 0) & (before <= START) & (word >= 0) & (word < START))
        if len(self.keys) and len(numbered):
            keys = before[numbered] * _PLACES + word[numbered]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found[numbered] = self.keys[at] == keys
            gains[numbered] = np.where(found[numbered], self.gains[at], 0.0)
        return found, gains


def _least_count(rows: DataFrame, count: str, most: int) -> int:
    """A count that at most ``most`` rows reach, as low as bands of about a tenth of their counts allow."""
    band = F.floor(8 * F.log2(count)).alias("band")
    least = 1 << 62
    for found in rows.groupBy(band).agg(F.min(count).alias("least"), F.count("*").alias("n")).orderBy(F.desc("band")).collect():
        most -= found.n
        if most < 0:
            break
        least = found.least
    return least


def _arrays(rows: DataFrame) -> list[np.ndarray]:
    """The columns of a small table, without an object for each row."""
    return [column.to_numpy() for column in rows.toArrow().columns]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word, given by its hash, occurs in all documents: ``(word, times)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch):
                found, n = np.unique(_word_hashes(data, offsets)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "times"])

    return docs.select("text").mapInArrow(count, "word long, times long").groupBy("word").agg(F.sum("times").alias("times"))


def _before(codes: np.ndarray, until: np.ndarray) -> np.ndarray:
    """What stands before each word; ``until`` has the place of each document's first word."""
    before = np.append(START, codes)[:-1]
    before[until[:-1][until[:-1] < len(codes)]] = START
    return before


def _pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(word.view(np.uint64)))


def _pair_key() -> Column:
    """One number for ``before`` and ``word``: a short one if both have numbers, else a hash."""
    before, word = F.col("before"), F.col("word")
    numbered = before.between(0, START) & word.between(0, START)
    return F.when(numbered, before * _PLACES + word).otherwise(F.xxhash64(before, word)).alias("pair")


def _document_pairs(docs: DataFrame, frequent: Broadcast[FrequentWords], sent: Broadcast[FrequentPairs]) -> DataFrame:
    """The distinct word pairs of each document that still need a look-up, and how often it has them, ``(doc_id, pair, n, base, words)``.

    Words without a number have a row by themselves too. One more row for each
    document has the backed-off score of all its words, as if those without a
    number occurred once, and the gains of the sent pairs as ``base``, and the
    number of all words.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                hashes, until = _word_hashes(data, offsets)
                codes, scores = frequent.value.codes(hashes)
                owner = np.repeat(np.arange(end - first), np.diff(until))
                rare = np.flatnonzero((codes < 0) | (codes >= START))
                before = np.concatenate((_before(codes, until), np.full(len(rare), ALONE)))
                word, owner = np.concatenate((codes, codes[rare])), np.concatenate((owner, owner[rare]))
                pairs = _pair_hashes(before, word)
                order = np.argsort(pairs, kind="stable")
                order = order[np.argsort(owner[order].astype(np.uint16 if end - first < 1 << 16 else np.int64), kind="stable")]
                pairs, owner = pairs[order], owner[order]
                new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1]))[: len(pairs)])
                n = np.diff(np.append(new, len(pairs)))
                known, gains = sent.value.look_up(before[order[new]], word[order[new]])
                gained = np.bincount(owner[new], gains * n, end - first)
                new, n = new[~known], n[~known]
                for at in np.array_split(np.arange(len(new)), len(new) // 100_000 + 1):
                    one = order[new[at]]
                    yield _pair_rows(batch, first + owner[new[at]], before[one], word[one], n[at], None, None)
                rows = np.arange(first, end)
                spread = (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
                sums = np.concatenate(([0.0], np.cumsum(scores)))[until]
                yield _pair_rows(batch, rows, np.full(len(rows), SUMS), spread, np.zeros(len(rows), np.int64), np.diff(sums) + gained, np.diff(until))

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").mapInArrow(explode, f"doc_id {kind}, before long, word long, n int, base double, words long")
    return rows.select("doc_id", _pair_key(), "n", "base", "words")


def _pair_rows(
    batch: pa.RecordBatch, rows: np.ndarray, before: np.ndarray, word: np.ndarray, n: np.ndarray, base: np.ndarray | None, words: np.ndarray | None
) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id").take(pa.array(rows)),
            pa.array(before),
            pa.array(word),
            pa.array(n.astype(np.int32)),
            pa.nulls(len(rows), pa.float64()) if base is None else pa.array(base),
            pa.nulls(len(rows), pa.int64()) if words is None else pa.array(words.astype(np.int64)),
        ],
        ["doc_id", "before", "word", "n", "base", "words"],
    )


def _pair_counts(docs: DataFrame, frequent: Broadcast[FrequentWords]) -> DataFrame:
    """How often each word pair occurs in all documents: ``(before, word, count)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch):
                hashes, until = _word_hashes(data, offsets)
                codes = frequent.value.codes(hashes)[0]
                before = _before(codes, until)
                _, one, n = np.unique(_pair_hashes(before, codes), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(before[one]), pa.array(codes[one]), pa.array(n)], ["before", "word", "n"])

    return docs.select("text").mapInArrow(count, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("count"))


def score_documents(docs: DataFrame, numbered_words: int = NUMBERED_WORDS, sent_pairs: int = SENT_PAIRS) -> DataFrame:
    """The stupid-backoff score of each document under counts of all documents.

    Returns ``doc_id``, ``n_words``, ``log_score`` (the sum of the words'
    natural log scores) and ``perplexity`` (null without words), one row for
    each distinct ``doc_id``; rows that share an id, or have none, are scored
    together. Words are split at ASCII white space, and case is ignored for A
    to Z. Null and empty texts have no words and score 0.
    """
    if numbered_words > START:
        raise ValueError(f"at most {START} words may have numbers")
    spark = docs.sparkSession
    counts = stored(count_words(docs), "word_counts")
    total = counts.agg(F.sum("times")).first()[0] or 1
    least_times = _least_count(counts, "times", numbered_words)
    hashes, times = _arrays(counts.filter(F.col("times") >= least_times))
    hashes = hashes.view(np.uint64)
    order = np.argsort(hashes)
    hashes, times = hashes[order], times[order]
    frequent = spark.sparkContext.broadcast(FrequentWords(hashes, np.log(BACKOFF * times / total), np.log(BACKOFF / total)))
    # One row for each numbered word.
    numbered = spark.createDataFrame(pd.DataFrame({"code": np.append(np.arange(len(times)), START), "times": np.append(times, docs.count())}))
    rare = counts.filter(F.col("times") < least_times)

    def backed_off(times: str) -> Column:
        return F.log(F.lit(BACKOFF) * F.col(times) / F.lit(total))

    def gains(pairs: DataFrame, words: DataFrame) -> DataFrame:
        known = pairs.join(words.select(F.col("code").alias("before"), F.col("times").alias("times_before")), "before").join(words.withColumnRenamed("code", "word"), "word")
        return known.select(_pair_key(), (F.log(F.col("count") / F.col("times_before")) - backed_off("times")).alias("gain"))

    pairs = stored(_pair_counts(docs, frequent).filter(F.col("count") >= LEAST_COUNT), "pair_counts")
    both = F.col("before").between(0, START) & F.col("word").between(0, START)
    least = _least_count(pairs.filter(both), "count", sent_pairs)
    keys, gained = _arrays(gains(pairs.filter(both & (F.col("count") >= least)), F.broadcast(numbered)))
    order = np.argsort(keys)
    sent = spark.sparkContext.broadcast(FrequentPairs(keys[order], gained[order]))
    table = stored(
        gains(pairs.filter(both & (F.col("count") < least)), F.broadcast(numbered))
        .union(gains(pairs.filter(~both), numbered.union(rare.select("word", "times"))))
        .union(rare.filter("times > 1").withColumn("before", F.lit(ALONE).cast("long")).select(_pair_key(), F.log("times"))),
        "pair_gains",
    )
    release_shuffles(spark)
    return (
        _document_pairs(docs, frequent, sent)
        .join(table, "pair", "left")
        .groupBy("doc_id")
        .agg(F.sum("words").alias("n_words"), F.sum(F.coalesce("base", F.lit(0.0)) + F.col("n") * F.coalesce("gain", F.lit(0.0))).alias("log_score"))
        .withColumn("perplexity", F.when(F.col("n_words") > 0, F.exp(-F.col("log_score") / F.col("n_words"))))
    )

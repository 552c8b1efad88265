"""Phrases whose words belong together, from a weighted graph of word sequences.

The graph is a de Bruijn graph: its nodes are phrases of three words, and an
edge, a phrase of four, leads from its first three words to its last three. Each
word of a text adds one to the edge that begins there, or to the shorter phrase
that is left before the piece of text ends. So the count of a shorter phrase is
the flow out of its node plus what ended there, and no phrase of fewer words is
counted on its own.

Most edges are rare and can't matter: a frequent phrase has frequent word pairs
only. Pairs are therefore counted first, by hash and packed into few rows, and
the pieces are cut at rare ones. The counts of all frequent phrases stay exact.

Where every occurrence of a node comes from one edge and leads on to one edge,
the three phrases are one expression. Such paths are compacted by doubling.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.buffers import BYTE_CODES, RollingHash, ascii_lower, mix, spread, text_chunks, words
from jobwatch.llm.filters import BITS, passes
from jobwatch.llm.storage import stored
from jobwatch.session import ensure_checkpoint_dir

MOST_WORDS = 4
LEAST_COUNT = 30
CONTAINED_PERCENT = 80
"""A phrase goes when so many of a hundred occurrences lie in one longer phrase."""

BEST = 2_000
SCORE_SCALE = 2_000_000
_LOWER = ascii_lower()
_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_WORD_BYTES = ~_ENDS
_WORD_BYTES[[9, 32]] = False


class _Words:
    """The words of a chunk of documents, lower-cased, with hashes of each word and of each pair."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = _LOWER[data]
        self.starts, self.ends, first = words(data, offsets, _WORD_BYTES)
        n = len(self.starts)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        self.hashes = RollingHash(BYTE_CODES[self.data]).ranges(self.starts, self.ends) if n else np.zeros(0, np.uint64)
        self.hashes = mix(self.hashes + languages.view(np.uint64)[self.doc])
        closed = np.concatenate(([0], np.cumsum(_ENDS[data])))
        self.joined = np.zeros(n, bool)
        """The next word stands in the same piece."""
        if n:
            self.joined[:-1] = (closed[self.starts[1:]] == closed[self.ends[:-1]]) & (self.doc[1:] == self.doc[:-1])
        self.pairs = mix(self.hashes)
        self.pairs[:-1] += self.hashes[1:]
        self.pairs = mix(self.pairs)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Words, pa.Array]]:
    for batch in batches:
        for first, end, data, offsets in text_chunks(batch):
            yield _Words(data, offsets, batch.column("code").to_numpy()[first:end]), batch.column("lang")[first:end]


def _place(pairs: np.ndarray, block_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each pair hash and 32 further bits of it."""
    return (pairs & np.uint64((1 << block_bits) - 1)).astype(np.int64), (pairs >> np.uint64(32)).astype(np.uint32)


def _frequent_pairs(texts: DataFrame, least: int) -> tuple[Broadcast, int]:
    """A filter that lets all word pairs through that occur ``least`` times, and few others."""
    spark = texts.sparkSession
    block_bits = min(BITS - 3, int(log2(int(spark.conf.get("spark.sql.shuffle.partitions")))) + 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _ in _chunks(batches):
            block, rest = _place(chunk.pairs[chunk.joined], block_bits)
            keys, counts = np.unique(block << 32 | rest, return_counts=True)
            keys = np.repeat(keys, np.minimum(counts, least))  # more can't change whether it is frequent
            edges = np.searchsorted(keys >> 32, np.arange((1 << block_bits) + 1))
            data, some = keys.astype("<u4"), np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), pa.array([data[edges[i] : edges[i + 1]].tobytes() for i in some.tolist()], pa.binary())], ["block", "pairs"]
            )

    def mark(table: pa.Table) -> pa.Table:
        values = np.concatenate([np.frombuffer(x, "<u4") for x in table["pairs"].to_pylist()])
        found, counts = np.unique(values, return_counts=True)
        bits = np.zeros(1 << (BITS - block_bits), bool)
        bits[found[counts >= least] >> (32 - BITS + block_bits)] = True
        return pa.table({"block": table["block"][:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    marked = texts.mapInArrow(pack, "block long, pairs binary").groupBy("block").applyInArrow(mark, "block long, bits binary").toArrow()
    bits = np.zeros((1 << block_bits, 1 << (BITS - block_bits - 3)), np.uint8)
    for block, row in zip(marked["block"].to_pylist(), marked["bits"].to_pylist(), strict=True):
        bits[block] = np.frombuffer(row, np.uint8)
    return spark.sparkContext.broadcast(bits.ravel()), block_bits


def _sequences(texts: DataFrame, least: int) -> DataFrame:
    """``(lang, words, n)``: how often each sequence of four words, or of fewer before an end, begins at a word."""
    shared, block_bits = _frequent_pairs(texts, least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for chunk, langs in _chunks(batches):
            n = len(chunk.starts)
            if not n:
                continue
            block, rest = _place(chunk.pairs, block_bits)
            at = block << (BITS - block_bits) | (rest >> np.uint32(32 - BITS + block_bits)).astype(np.int64)
            follows = chunk.joined & passes(bits, at)
            # Every word begins one sequence: hash and length grow while the words follow each other.
            key, size, open_ = chunk.hashes.copy(), np.ones(n, np.int64), follows.copy()
            for i in range(1, MOST_WORDS):
                on = np.flatnonzero(open_)
                key[on] = mix(key[on]) + chunk.hashes[on + i]
                size[on] += 1
                open_[on] = follows[on + i]
            key = mix(key + size.astype(np.uint64))
            _, example, counts = np.unique(key, return_index=True, return_counts=True)
            # Their words, each with a space before it.
            size = size[example]
            each = spread(example, size)
            lengths = chunk.ends[each] - chunk.starts[each] + 1
            text = chunk.data[spread(chunk.starts[each] - 1, lengths)]
            begins = np.concatenate(([0], np.cumsum(lengths)))
            text[begins[:-1]] = 32
            until = begins[np.concatenate(([0], np.cumsum(size)))]
            rows = pa.Array.from_buffers(pa.large_string(), len(example), [None, pa.py_buffer(until.astype(np.int64)), pa.py_buffer(text)])
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(chunk.doc[example])), rows.cast(pa.string()), pa.array(counts)], ["lang", "words", "n"])

    return texts.mapInArrow(count, "lang string, words string, n long").groupBy("lang", "words").agg(F.sum("n").alias("n"))


def _size(phrase: str = "words") -> Column:
    """The number of words; each has a space before it."""
    return F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit("")))


def _part(first: int | Column, size: int | Column) -> Column:
    """Words ``first`` (from 0) on, ``size`` of them, of the column ``words``."""
    of = F.slice(F.split("words", " "), F.lit(first) + 2, F.lit(size) if isinstance(size, int) else size)
    return F.concat(F.lit(" "), F.array_join(of, " "))


def phrase_graph(docs: DataFrame, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of all frequent phrases of up to four words.

    Returns ``(lang, words, size, a)``, each word with a space before it, and
    ``(lang, n)`` with the number of all word occurrences.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("code"), F.col("text").cast("string").alias("text"))
    sequences = stored(_sequences(texts, least_count).withColumn("size", _size()), "word_sequences")
    # From the edges down: what flows out of a shorter phrase, and what ended with it.
    level = sequences.filter(F.col("size") == MOST_WORDS).select("lang", "words", F.col("n").alias("a"))
    counts = [level]
    for size in range(MOST_WORDS - 1, 0, -1):
        flow = level.select("lang", F.substring_index("words", " ", size + 1).alias("words"), "a")
        ended = sequences.filter(F.col("size") == size).select("lang", "words", F.col("n").alias("a"))
        level = flow.union(ended).groupBy("lang", "words").agg(F.sum("a").alias("a"))
        counts.append(level)
    frequent = counts[0].filter(F.col("a") >= least_count)
    for level in counts[1:]:
        frequent = frequent.union(level.filter(F.col("a") >= least_count))
    return stored(frequent.withColumn("size", _size()), "phrases"), sequences.groupBy("lang").agg(F.sum("n").alias("n"))


def expressions(phrases: DataFrame) -> DataFrame:
    """The unary paths of the graph: ``(lang, words, expression)`` for each frequent phrase of four words.

    ``expression`` is the longest text that is always found around the phrase,
    as far as it lies in its piece. Phrases on a path that leads back into
    itself stand for themselves.
    """
    ensure_checkpoint_dir(phrases.sparkSession)
    edges = phrases.filter(F.col("size") == MOST_WORDS).select("lang", "words", "a")
    nodes = phrases.filter(F.col("size") == MOST_WORDS - 1).select("lang", F.col("words").alias("node"), "a")
    into = edges.select("lang", "a", F.col("words").alias("before"), _part(1, MOST_WORDS - 1).alias("node"))
    out = edges.select("lang", "a", F.col("words").alias("after"), _part(0, MOST_WORDS - 1).alias("node"))
    # Equal counts: each occurrence of the node comes from the one edge and goes on to the other.
    steps = into.join(nodes, ["lang", "node", "a"]).join(out, ["lang", "node", "a"]).select("lang", F.col("before").alias("words"), F.col("after").alias("next"))
    paths = edges.join(steps, ["lang", "words"], "left").select("lang", "words", F.col("words").alias("last"), "next", F.lit(0).cast("long").alias("hops")).checkpoint()
    open_before = None
    while (open_now := paths.filter("next is not null").count()) != open_before:
        open_before = open_now
        ahead = paths.select("lang", F.col("words").alias("next"), F.col("last").alias("far"), F.col("next").alias("beyond"), F.col("hops").alias("more"))
        paths = (
            paths.join(ahead, ["lang", "next"], "left")
            .select("lang", "words", F.coalesce("far", "last").alias("last"), F.col("beyond").alias("next"), (F.col("hops") + F.coalesce(F.col("more") + 1, F.lit(0))).alias("hops"))
            .checkpoint()
        )
    whole = paths.filter("next is null")
    first = F.max_by("words", "hops")
    rest = F.transform(F.reverse(F.array_sort(F.collect_list(F.struct("hops", F.substring_index("words", " ", -1).alias("word"))))), lambda x: x["word"])
    joined = whole.groupBy("lang", "last").agg(F.concat_ws(" ", F.substring(first, 2, 1 << 30), F.slice(rest, 2, 1 << 30)).alias("expression"))
    return whole.join(joined, ["lang", "last"]).select("lang", "words", "expression").union(paths.filter("next is not null").select("lang", "words", F.ltrim("words")))


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST, contained_percent: int = CONTAINED_PERCENT) -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    Words are what spaces and tabs separate within a piece of text; pieces end
    at ``. , ; : ! ?`` and line breaks. A to Z count as lower case. A phrase
    that occurs ``a`` times is cut in two where the parts, found ``l`` and
    ``r`` times, hold together least: ``score`` is 2,000,000 * a / (l + r),
    rounded down. Phrases that mostly occur within one longer phrase go.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all
    words of the language), ``score`` and ``expression``, the fixed text around
    a phrase of four words (null for shorter ones). A null text is empty, a
    null language is ``und``, ids don't matter, and repeated rows count
    repeatedly. An empty table gives no rows.
    """
    phrases, totals = phrase_graph(docs, least_count)
    candidates = phrases.filter("size > 1")
    inner = [(first, size) for size in range(2, MOST_WORDS) for first in range(MOST_WORDS - size + 1)]
    within = (
        candidates.filter("size > 2")
        .select("lang", F.col("a").alias("longer"), "size", "words", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.lit(s).alias("s")) for f, s in inner])).alias("at"))
        .filter("at.s < size and at.f + at.s <= size")
        .select("lang", "longer", _part(F.col("at.f"), F.col("at.s")).alias("words"))
        .groupBy("lang", "words")
        .agg(F.max("longer").alias("longer"))
    )
    kept = candidates.join(within, ["lang", "words"], "left").filter(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * contained_percent)
    )
    cuts = kept.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "words", "a", "k", _part(0, F.col("k")).alias("left"), _part(F.col("k"), F.col("size") - F.col("k")).alias("right"))
    left, right = (phrases.select("lang", F.col("words").alias(side), F.col("a").alias(name)) for side, name in (("left", "l"), ("right", "r")))
    score = F.expr(f"cast((cast(a as decimal(20,0)) * {SCORE_SCALE}) div (cast(l as decimal(20,0)) + r) as long)")
    worst = (
        cuts.join(left, ["lang", "left"])
        .join(right, ["lang", "right"])
        .groupBy("lang", "words", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "words", F.substring("words", 2, 1 << 30).alias("phrase"), "a", "cut.*")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = stored(worst.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best), "collocations")
    return (
        ranked.join(totals, "lang")
        .join(expressions(phrases), ["lang", "words"], "left")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "expression")
    )

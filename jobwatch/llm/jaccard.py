"""Documents whose word shingles overlap, by T-occurrence search.

Two documents are alike when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. The work is cut down in exact steps:

1. Sets are sorted by hash. Two alike ones share three quarters of either, so
   their lower halves share at least a quarter of the smaller set's size, and
   the smaller one has three quarters of the larger one's size or more. One pass
   over the inverted lists of the lower halves finds the few documents with so
   many partnered shingles.
2. Of these, two alike ones share a shingle among the rarest quarter of each.
3. Every document is first compared with one hub, the document that heads most
   of its lists. Groups of copies so become one component without comparing
   all their pairs. Only pairs across components are compared after that.

A comparison is a T-occurrence search over inverted lists (DivideSkip): the
short lists are merged on a heap, and what occurs often enough in them is
looked up in the long lists by binary search.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobwatch.llm.buffers import BYTE_CODES, RollingHash, ascii_lower, mix, spread, text_chunks, words
from jobwatch.llm.filters import key_filter, passes, place
from jobwatch.llm.storage import release_shuffles, stored
from jobwatch.operators.graph import linked_groups
from jobwatch.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 75
"""Alike: so many of a hundred shingles of either document are in both."""

_LOWER = ascii_lower()
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each document in ascending order, and the documents' offsets in them.

    A document of fewer than ``size`` words has all its words as one shingle.
    """
    starts, ends, first = words(data, offsets, _WORD_BYTES)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    hashes = RollingHash(BYTE_CODES[_LOWER[data]]).ranges(starts, ends)
    counts = np.diff(first)
    full = spread(first[:-1], np.maximum(counts - size + 1, 0))
    shingles = hashes[full].copy()
    for i in range(1, size):
        shingles = mix(shingles) + hashes[full + i]
    owner = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = hashes[first[short]].copy()
        for i in range(1, size - 1):
            more = counts[short] > i
            whole[more] = mix(whole[more]) + hashes[first[short[more]] + i]
        shingles, owner = np.append(shingles, mix(whole + counts[short].astype(np.uint64))), np.append(owner, short)
    shingles = mix(shingles)
    order = np.argsort(shingles)
    order = order[np.argsort(owner[order].astype(np.uint16 if len(counts) < 1 << 16 else np.int64), kind="stable")]
    shingles, owner = shingles[order], owner[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1]))
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One hash for each whole set, equal for equal sets."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(1)), out=sums[1:])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def needed(n: int, m: int) -> int:
    """The least overlap that makes sets of these sizes alike."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def search(query: np.ndarray, others: list[np.ndarray]) -> list[int]:
    """Which of the sorted sets are alike to the sorted query set."""
    least = [needed(len(query), len(o)) for o in others]
    t = min(least)
    values, owner = np.concatenate(others), np.repeat(np.arange(len(others)), [len(o) for o in others])
    at = np.minimum(np.searchsorted(query, values), len(query) - 1)
    inside = query[at] == values
    at, owner = at[inside], owner[inside]
    order = np.argsort(at, kind="stable")
    at, owner = at[order], owner[order]
    cuts = np.flatnonzero(np.diff(at)) + 1
    lists = sorted((x.tolist() for x in np.split(owner, cuts)), key=len) if len(at) else []
    if len(lists) < t:
        return []
    long_ones = min(t - 1, int(t / (0.01 * log2(len(lists[-1]) + 1) + 1)))
    short, rest = lists[: len(lists) - long_ones], lists[len(lists) - long_ones :]
    found = []
    for candidate, places in groupby(heapq.merge(*short)):
        n = sum(1 for _ in places)
        if n < least[candidate] - long_ones:
            continue
        for x in rest:
            i = bisect_left(x, candidate)
            n += i < len(x) and x[i] == candidate
        if n >= least[candidate]:
            found.append(candidate)
    return found


def _measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``set_id`` and the size ``n`` of every row's set."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                shingles, until = shingle_sets(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], pa.array(set_ids(shingles, until)), pa.array(np.diff(until))], ["doc_id", "set_id", "n"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, set_id long, n long")


def _postings(docs: DataFrame) -> DataFrame:
    """A row ``(shingle, set_id)`` for each shingle in the lower half of each set; equal sets in one chunk of rows give it once."""

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch):
                shingles, until = shingle_sets(data, offsets)
                ids, rows = np.unique(set_ids(shingles, until), return_index=True)
                sizes = np.diff(until)
                for part in np.array_split(np.arange(len(rows)), len(shingles) // 200_000 + 1):
                    n, at = sizes[rows[part]], rows[part]
                    half = n - n // 2
                    yield pa.RecordBatch.from_arrays([pa.array(shingles[spread(until[at], half)].view(np.int64)), pa.array(np.repeat(ids[part], half))], ["shingle", "set_id"])

    return docs.select("text").mapInArrow(post, "shingle long, set_id long")


def _sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted sets, ``(set_id, n, shingles)``, built anew where the texts lie.

    A filter of the documents that have them spares most of the others.
    """
    shared = key_filter(wanted, "doc_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.filter(pa.array(passes(shared.value, batch.column("place").to_numpy())))):
                shingles, until = shingle_sets(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(until.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(shingles, until)), pa.array(np.diff(until)), lists], ["set_id", "n", "shingles"])

    found = docs.select(place("doc_id").alias("place"), "text").mapInArrow(build, "set_id long, n long, shingles array<long>")
    return found.join(wanted.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def _alike(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs ``(a, b)`` whose sets are alike.

    Each ``b`` searches the inverted lists of the ``a`` that came in its batch;
    its pairs may lie in any number of tasks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = batch.column("a").to_numpy(), batch.column("b").to_numpy()
            (left, left_at), (right, right_at) = ((c.values.to_numpy().view(np.uint64), c.offsets.to_numpy()) for c in (batch.column("left"), batch.column("right")))
            rows = defaultdict(list)
            for i, query in enumerate(b.tolist()):
                rows[query].append(i)
            found = []
            for at in rows.values():
                query = right[right_at[at[0]] : right_at[at[0] + 1]]
                found += [at[i] for i in search(query, [left[left_at[j] : left_at[j + 1]] for j in at])]
            yield pa.RecordBatch.from_arrays([pa.array(a[found]), pa.array(b[found])], ["a", "b"])

    left = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a")
    both = left.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def _rare_shingles(sets: DataFrame) -> DataFrame:
    """For each set its rarest shingles, so many that two alike sets share one, as far as more than one set has them."""
    lists = Window.partitionBy("shingle")
    rarest = Window.partitionBy("set_id").orderBy("sets", "shingle")
    return (
        sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
        .withColumn("sets", F.count("*").over(lists))
        .withColumn("place", F.row_number().over(rarest))
        .filter((F.col("place") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1) & (F.col("sets") > 1))
        .select("shingle", "set_id", "n", "place", "sets")
    )


def link_sets(sets: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between alike sets, enough to connect every group of them."""
    keys = stored(_rare_shingles(sets), "rare_shingles")
    # The original of many edited copies has the most common shingles and is alike to the most of them.
    central = keys.groupBy("set_id").agg((F.sum("sets") / F.first("n")).alias("central"))
    hubs = keys.join(central, "set_id").groupBy("shingle").agg(F.max_by("set_id", F.struct("central", "set_id")).alias("b"))
    votes = keys.join(hubs, "shingle").filter("set_id <> b").groupBy(F.col("set_id").alias("a"), "b").count()
    first = votes.groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links = _alike(first, sets).checkpoint()
    # What is left: pairs of different components in one list, the smaller components against the rest.
    labels = linked_groups(links)
    marked = keys.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    most = marked.groupBy("shingle", "component").count().groupBy("shingle").agg(F.max_by("component", F.struct("count", "component")).alias("most"), F.count("*").alias("parts"))
    mixed = marked.join(most.filter("parts > 1"), "shingle")
    few = mixed.filter("component <> most").select(
        "shingle", F.col("set_id").alias("x"), F.col("n").alias("x_n"), F.col("place").alias("x_place"), F.col("component").alias("x_component")
    )
    # At the rarest shingle that alike sets share, enough shingles must follow in both.
    enough = (1 + F.least(F.col("n") - F.col("place"), F.col("x_n") - F.col("x_place"))) * (100 + PERCENT) >= (F.col("n") + F.col("x_n")) * PERCENT
    pairs = (
        few.join(mixed, "shingle")
        .filter((F.col("component") != F.col("x_component")) & enough)
        .select(F.least("x", "set_id").alias("a"), F.greatest("x", "set_id").alias("b"))
        .distinct()
    )
    return links.union(_alike(pairs, sets))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents that are linked by similar word shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the least
    ``doc_id`` that links lead to, one row for each row of ``docs``. Words are
    split at ASCII white space, and case is ignored for A to Z. A document of
    fewer than five words has them as one shingle. Null, empty and blank
    texts have none and link with nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lists = Window.partitionBy("shingle")
    measured = stored(_measure(docs), "set_sizes")
    # A set in several chunks counts its shingles in each, which lets a few more sets through.
    counts = (
        _postings(docs)
        .withColumn("least", F.min("set_id").over(lists))
        .withColumn("most", F.max("set_id").over(lists))
        .filter("least < most")
        .groupBy("set_id")
        .count()
    )
    owners = measured.groupBy("set_id").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"))
    partnered = stored(counts.join(owners, "set_id").filter(F.col("count") * 10_000 >= F.col("n") * (PERCENT - 50) * PERCENT).select("set_id", "doc_id"), "partnered_sets")
    release_shuffles(docs.sparkSession)
    sets = stored(_sets(docs, partnered), "shingle_sets")
    groups = linked_groups(link_sets(sets))
    release_shuffles(docs.sparkSession)
    rows = measured.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = rows.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return rows.join(least, "component", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))

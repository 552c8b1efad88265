"""Benchmark passages in training documents, found through suffix arrays.

Every shard of documents gets an array of its suffixes, word by word and in
sorted order. Each suffix of a benchmark item is looked up in it by binary
search; its neighbours are the places where the item's next words occur word
for word. Suffixes whose first few words open no benchmark suffix can't match
and are left out of the array beforehand.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.buffers import BYTE_CODES, RollingHash, ascii_lower, mix, text_chunks, words
from jobwatch.session import ensure_checkpoint_dir

WINDOW = 10
"""So many words in a row make a match."""

LEAD = 4
"""Suffixes are chosen by so many first words."""

BLOCK_BYTES = 32 << 20
"""A pass over the documents takes about so much benchmark text along."""

_LOWER = ascii_lower()
_WORD_BYTES = np.zeros(256, bool)
_WORD_BYTES[48:58] = _WORD_BYTES[65:91] = _WORD_BYTES[97:123] = _WORD_BYTES[128:] = True


def _lead_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words from each word on, as far as there are so many."""
    out = hashes[: max(0, len(hashes) - n + 1)].copy()
    for i in range(1, n):
        out = mix(out) + hashes[i : len(hashes) - n + 1 + i]
    return out


class TestSuffixes:
    """The windows of the benchmark items, in a form that tasks search with."""

    __test__ = False

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.window = window
        found: dict[bytes, set[str]] = {}
        leads: dict[int, set[int]] = {}
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            starts, ends, _ = words(data, np.array([0, len(data)]), _WORD_BYTES)
            if not len(starts):
                continue
            low = _LOWER[data]
            size = min(window, len(starts))
            lead = min(LEAD, size)
            hashes = RollingHash(BYTE_CODES[low]).ranges(starts, ends)
            leads.setdefault(lead, set()).update(_lead_hashes(hashes, lead)[: len(starts) - size + 1].tolist())
            plain = low.tobytes()
            terms = [plain[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
            for i in range(len(terms) - size + 1):
                found.setdefault(b" ".join(terms[i : i + size]) + b" ", set()).add(item)
        self.windows = {w: (w.count(b" "), sorted(i)) for w, i in sorted(found.items())}
        self.leads = {n: np.array(sorted(h), np.uint64) for n, h in leads.items()}
        self.maybe = {}
        for n, h in self.leads.items():
            self.maybe[n] = np.zeros(1 << 22, bool)
            self.maybe[n][h >> np.uint64(42)] = True

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, dict[int, list[tuple[int, int, str]]]]:
        """The number of words of each document, and for documents with matches their (first word, words, item)."""
        starts, ends, first = words(data, offsets, _WORD_BYTES)
        low = _LOWER[data]
        hashes = RollingHash(BYTE_CODES[low]).ranges(starts, ends) if len(starts) else np.zeros(0, np.uint64)
        chosen = []
        for n, known in self.leads.items():
            lead = _lead_hashes(hashes, n)
            at = np.flatnonzero(self.maybe[n][lead >> np.uint64(42)])
            chosen.append(at[np.isin(lead[at], known)])
        out: dict[int, list[tuple[int, int, str]]] = {}
        places = np.unique(np.concatenate(chosen)) if chosen else np.zeros(0, np.int64)
        if len(places):
            owners = np.searchsorted(first, places, "right") - 1
            until = np.minimum(places + self.window, first[owners + 1])
            suffixes = []
            for p, u, d in zip(places.tolist(), until.tolist(), owners.tolist(), strict=True):
                text = b"".join(low[a:b].tobytes() + b" " for a, b in zip(starts[p:u].tolist(), ends[p:u].tolist(), strict=True))
                suffixes.append((text, p - int(first[d]), d))
            suffixes.sort()
            for window, (n, items) in self.windows.items():
                i = bisect_left(suffixes, (window,))
                while i < len(suffixes) and suffixes[i][0].startswith(window):
                    out.setdefault(suffixes[i][2], []).extend((suffixes[i][1], n, item) for item in items)
                    i += 1
        return np.diff(first), out


def _longest(found: list[tuple[int, int, str]]) -> list[dict]:
    """Overlapping and adjoining matches of an item joined to the longest stretches."""
    out: list[dict] = []
    for at, n, item in sorted(found, key=lambda m: (m[2], m[0])):
        last = out[-1] if out else None
        if last and last["item_id"] == item and at <= last["first_word"] + last["n_words"]:
            last["n_words"] = max(last["n_words"], at + n - last["first_word"])
        else:
            out.append({"item_id": item, "first_word": at, "n_words": n})
    return out


_MATCH = pa.struct([("item_id", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])


def _search(docs: DataFrame, tests: TestSuffixes, key: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(tests)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                n, found = shared.value.matches(data, offsets)
                lists = pa.array([_longest(found[i]) if i in found else [] for i in range(end - first)], pa.list_(_MATCH))
                yield pa.RecordBatch.from_arrays([batch.column(key)[first:end], pa.array(n, pa.int64()), lists], [key, "n_words", "matches"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, F.col("text").cast("string").alias("text")).mapInArrow(
        search, f"{key} {kind}, n_words long, matches array<struct<item_id: string, first_word: long, n_words: long>>"
    )


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where documents hold ``window`` successive words of a benchmark item.

    Returns ``doc_id``, ``n_words`` and ``matches``, one row for each row of
    ``docs``; a match has ``item_id``, ``first_word`` and ``n_words``. Words
    are runs of ASCII letters and digits and of other characters, case
    ignored for A to Z. A shorter item matches as a whole. Null and empty
    texts have no words, on either side, and items without an id count as
    the item ``''``.

    The benchmark is taken along in blocks of bounded size. With more than one
    block the numbered rows are kept in the shared folder, so that each pass
    sees the same ones.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    def fetch(rows: DataFrame) -> TestSuffixes:
        return TestSuffixes([tuple(r) for r in rows.collect()], window)

    if blocks <= 1:
        return _search(docs, fetch(items), "doc_id")
    ensure_checkpoint_dir(docs.sparkSession)
    numbered = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    part = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    passes = [_search(numbered, fetch(items.filter(part == i)), "row") for i in range(blocks)]
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    joined = found.groupBy("row").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"))
    return numbered.select("row", "doc_id").join(joined, "row").select("doc_id", "n_words", "matches")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document is benchmark text.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a match),
    ``n_items`` (items found), ``items_sha256`` (of their ids, sorted and
    joined by commas) and ``contaminated``.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, counts, digests = [], [], []
            for found in batch.column("matches").to_pylist():
                covered, end = 0, 0
                for at, n in sorted((m["first_word"], m["n_words"]) for m in found):
                    covered += max(0, at + n - max(end, at))
                    end = max(end, at + n)
                items = sorted({m["item_id"] for m in found})
                hits.append(covered)
                counts.append(len(items))
                digests.append(hashlib.sha256(",".join(items).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(hits, pa.int64()), pa.array(counts, pa.int64()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        benchmark_matches(docs, benchmark, window)
        .mapInArrow(summarise, f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string")
        .withColumn("contaminated", F.col("n_hit") > 0)
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` whose id has no match, with all their columns."""
    hit = benchmark_matches(docs, benchmark, window).filter(F.size("matches") > 0).select("doc_id").distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["doc_id"]), "left_anti")

"""Removal of passages that an earlier document already has, by suffix arrays.

A byte goes when it lies in a 50-byte string that also starts in a document
with a smaller id. The strings are looked up in a family of suffix arrays:
every new batch gets its own array, is compared with the arrays of all earlier
batches, and arrays of similar size are merged, so that there are only ever a
few.

To spread the family over a cluster, each string belongs to an anchor, the
16-byte string in it with the least hash. Equal strings have equal anchors, so
the strings of one anchor need to be compared only with each other. Strings that
follow each other mostly share the anchor and form one segment.

Segments are told apart by their hashes first, without their texts. One that a
smaller document also has goes as a whole. Of the others, only the texts of those
whose anchor stands in a different segment of another document are looked up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from jobwatch.llm.buffers import BYTE_CODES, RollingHash, spread, text_chunks
from jobwatch.llm.storage import release_shuffles, stored

MATCH_BYTES = 50
ANCHOR_BYTES = 16
BATCH_STRINGS = 250_000
"""A batch for the index family has about so many strings."""
CHUNK_BYTES = (1 << 20) - 2
"""Texts are hashed in chunks of about this size; the hashes take many times as much memory."""

_COUNT_BITS = 6
"""A segment has at most ``MATCH_BYTES - ANCHOR_BYTES + 1`` strings."""
_ANCHOR_BITS = 25
"""So much of an anchor's hash deals the segments out."""


def segments(data: np.ndarray, offsets: np.ndarray, match: int = MATCH_BYTES, anchor: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """Runs of strings with one anchor: document, first string, number of strings, and the hashes of the anchor and of the whole run."""
    counts = np.maximum(np.diff(offsets) - match + 1, 0)
    if not counts.sum():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    hashes = RollingHash(BYTE_CODES[data])
    keys = hashes.windows(anchor)
    # Hash above, position below: of equal anchors the first one counts.
    least = keys & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(keys), dtype=np.uint64)
    width, done = match - anchor + 1, 1
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    strings = spread(offsets[:-1], counts)
    anchors = (least[strings] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])))
    start, count = strings[first], np.diff(np.append(first, len(strings)))
    return owner[first], start, count, keys[anchors[first]], hashes.ranges(start, start + count + match - 1)


class IndexFamily:
    """Suffix arrays of all batches so far, of which sizes at least halve from one to the next.

    An array holds the distinct strings in sorted order, cut at the match
    length, and the smallest document of each.
    """

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, strings: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Adds a batch and tells which of its strings a smaller document has, here or in an earlier batch."""
        order = np.lexsort((docs, strings)) if (np.diff(docs) < 0).any() else np.argsort(strings, kind="stable")
        ordered = strings[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        distinct, least = ordered[first], docs[order[first]]
        known = np.zeros(len(first), bool)
        for array, owners in self.levels:
            at = np.minimum(np.searchsorted(array, distinct), len(array) - 1)
            same = array[at] == distinct
            least = np.where(same, np.minimum(least, owners[at]), least)
            known |= same
        repeated = np.zeros(len(strings), bool)
        repeated[order] = docs[order] > np.repeat(least, np.diff(np.append(first, len(order))))
        if not known.all():
            self.levels.append((distinct[~known], least[~known]))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (a, b), (c, d) = self.levels[-2:]
            both = np.concatenate((a, c))
            order = np.argsort(both, kind="stable")
            self.levels[-2:] = [(both[order], np.concatenate((b, d))[order])]
        return repeated


def runs(start: np.ndarray, end: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins ranges of each group that overlap or adjoin; ranges come sorted by group and start."""
    if not len(start):
        return start, end, group
    wide = group * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + wide)
    new = np.flatnonzero(np.append(True, (start + wide)[1:] > reach[:-1]))
    return start[new], reach[np.append(new[1:], len(start)) - 1] - wide[new], group[new]


_ROW = "doc_id long, text_hash int"


def _segments(docs: DataFrame) -> DataFrame:
    """The segments of each document without their texts; ``place`` holds the first byte and the number of strings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch, limit=CHUNK_BYTES):
                owner, start, count, anchors, keys = segments(data, offsets)
                rows = pa.array(first + owner)
                place = (start - offsets[owner]) << _COUNT_BITS | count
                columns = [pa.array(anchors.view(np.int64)), pa.array(keys.view(np.int64)), *(batch.column(c).take(rows) for c in ("doc_id", "text_hash")), pa.array(place)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "segment", "doc_id", "text_hash", "place"])

    return docs.mapInArrow(find, f"anchor long, segment long, {_ROW}, place long")


def _marks(found: DataFrame) -> DataFrame:
    """The segments of each text that go as a whole or must be looked up, as one number each.

    From the top: the place, a part of the anchor's hash, and a bit that is set
    if a smaller document has the same segment.
    """
    same, near = Window.partitionBy("anchor", "segment"), Window.partitionBy("anchor")
    known = F.col("doc_id") > F.col("first")
    anchor = F.col("anchor").bitwiseAND(F.lit((1 << _ANCHOR_BITS) - 1))
    mark = F.shiftleft("place", _ANCHOR_BITS + 1) + F.shiftleft(anchor, 1) + known.cast("long")
    return (
        found.repartition("anchor")
        .withColumn("first", F.min("doc_id").over(same))
        .withColumns({"least": F.min("doc_id").over(near), "most": F.max("doc_id").over(near), "one": F.min("segment").over(near), "other": F.max("segment").over(near)})
        .filter(known | (F.col("least") < F.col("most")) & (F.col("one") < F.col("other")))
        .select("doc_id", "text_hash", mark.alias("mark"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list("mark").alias("marks"))
    )


def _marked_segments(docs: DataFrame) -> DataFrame:
    """The texts of the segments to look up, with their places, and the ranges of those that go as a whole, without text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("marks")
            marks, until = lists.values.to_numpy(), lists.offsets.to_numpy()
            for first, end, data, offsets in text_chunks(batch):
                owner = np.repeat(np.arange(end - first), np.diff(until[first : end + 1]))
                mine = marks[until[first] : until[end]]
                order = np.lexsort((mine, owner))
                mine, owner = mine[order], owner[order]
                known, place = (mine & 1).astype(bool), mine >> (_ANCHOR_BITS + 1)
                start = place >> _COUNT_BITS
                size = (place & ((1 << _COUNT_BITS) - 1)) + MATCH_BYTES - 1
                s, e, o = runs(start[known], (start + size)[known], owner[known])
                yield _segment_rows(batch, first + o, (first + o).astype(np.int32), None, s, e)
                start, size, owner = start[~known], size[~known], owner[~known]
                texts = data[spread(offsets[owner] + start, size)]
                edges = np.append(0, np.cumsum(size)).astype(np.int32)
                texts = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(edges), pa.py_buffer(texts)])
                anchor = (mine[~known] >> 1 & ((1 << _ANCHOR_BITS) - 1)).astype(np.int32)
                yield _segment_rows(batch, first + owner, anchor, texts, start, None)

    return docs.mapInArrow(cut, f"anchor int, {_ROW}, segment binary, start int, end int")


def _segment_rows(batch: pa.RecordBatch, rows: np.ndarray, anchor: np.ndarray, texts: pa.Array | None, start: np.ndarray, end: np.ndarray | None) -> pa.RecordBatch:
    n = len(rows)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(anchor),
            *(batch.column(c).take(pa.array(rows)) for c in ("doc_id", "text_hash")),
            pa.nulls(n, pa.binary()) if texts is None else texts,
            pa.array(start.astype(np.int32)),
            pa.nulls(n, pa.int32()) if end is None else pa.array(end.astype(np.int32)),
        ],
        ["anchor", "doc_id", "text_hash", "segment", "start", "end"],
    )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ranges to remove, from segments that lie with all others of their anchor, in order of anchor and document."""
    family, waiting, strings = IndexFamily(), [], 0
    for batch in batches:
        decided = batch.filter(batch.column("segment").is_null())
        if decided.num_rows:
            yield decided.select(["doc_id", "text_hash", "start", "end"])
        batch = batch.filter(batch.column("segment").is_valid())
        if batch.num_rows:
            waiting.append(batch)
            strings += batch.column("segment").nbytes // 2
        if strings >= BATCH_STRINGS:
            ready = pa.concat_batches(waiting)
            anchors = ready.column("anchor").to_numpy()
            last = int(np.searchsorted(anchors, anchors[-1]))
            if last:
                # Later strings can equal those of the last anchor only, so the others need not be kept.
                yield _look_up(family, ready.slice(0, last))
                family = IndexFamily()
            yield _look_up(family, ready.slice(last))
            waiting, strings = [], 0
    if waiting:
        yield _look_up(family, pa.concat_batches(waiting))


def _look_up(family: IndexFamily, batch: pa.RecordBatch) -> pa.RecordBatch:
    batch = batch.sort_by("doc_id")
    data = np.frombuffer(b"".join(batch.column("segment").to_pylist()), np.uint8)
    lengths = np.array(batch.column("segment").to_pandas().str.len(), np.int64)
    begin, counts = np.cumsum(lengths) - lengths, lengths - MATCH_BYTES + 1
    row = np.repeat(np.arange(len(counts)), counts)
    at = spread(begin, counts)
    strings = np.lib.stride_tricks.sliding_window_view(data, MATCH_BYTES)[at].view(f"S{MATCH_BYTES}").ravel()
    hit = np.flatnonzero(family.add(strings, batch.column("doc_id").to_numpy()[row]))
    inside = at[hit] - begin[row[hit]]
    start, end, row = runs(inside, inside + MATCH_BYTES, row[hit])
    place = batch.column("start").to_numpy()[row]
    rows = pa.array(row)
    return pa.RecordBatch.from_arrays(
        [*(batch.column(c).take(rows) for c in ("doc_id", "text_hash")), *(pa.array((place + x).astype(np.int32)) for x in (start, end))], ["doc_id", "text_hash", "start", "end"]
    )


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """The byte ranges of each text that smaller documents have.

    Returns the rows of ``docs`` with all their columns, ``text_hash`` and the
    ``ranges`` in the UTF-8 text, which may overlap: each is one number, its start
    in the upper half and its end in the lower one. Ids may repeat, so the hash
    tells which text a range belongs to.
    Rows with the same id don't count as repeats of each other. A row without
    an id keeps all its text and makes no other lose any.
    """
    rows = docs
    if rows.schema["doc_id"].dataType != LongType():
        rows = rows.withColumn("doc_id", F.col("doc_id").cast("long"))
    rows = rows.withColumn("text_hash", F.hash("text"))
    named = rows.filter("doc_id is not null")
    marked = stored(_marks(_segments(named)), "marked_segments")
    release_shuffles(docs.sparkSession)
    # Both joins deal the texts out by the same columns, so Spark does it once.
    text = ["doc_id", "text_hash"]
    looked_up = _marked_segments(named.join(marked, text)).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    found = looked_up.mapInArrow(_repeats, f"{_ROW}, start int, end int")
    place = F.shiftleft(F.col("start").cast("long"), 32) + F.col("end")
    ranges = found.groupBy(*text).agg(F.collect_list(place).alias("ranges"))
    nameless = rows.filter("doc_id is null").withColumn("ranges", F.lit(None).cast("array<long>"))
    return named.join(ranges, text, "left").unionByName(nameless)


def remaining(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """The text without the ranges, the bytes removed and the number of separate ranges."""
    order = np.argsort(starts, kind="stable")
    starts, ends, _ = runs(starts[order].astype(np.int64), ends[order].astype(np.int64), np.zeros(len(order), np.int64))
    edges = [0, *np.stack((starts, ends), axis=1).ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), int((ends - starts).sum()), len(starts)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int, int]]:
    """What is left of each text, as ``remaining`` tells."""
    lists = batch.column("ranges")
    until, ranges = lists.offsets.to_numpy(), lists.values.to_numpy()
    for i, text in enumerate(batch.column("text")):
        mine = ranges[until[i] : until[i + 1]]
        yield remaining(text.as_buffer().to_pybytes() if text.is_valid else b"", mine >> 32, mine & 0xFFFFFFFF)


def removal_summary(docs: DataFrame) -> DataFrame:
    """What removing repeated passages does to each document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (separate
    ranges removed) and ``kept_sha256`` (of the bytes that stay), one row for
    each row of ``docs``. Null texts count as empty.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(kept) + gone, gone, n, hashlib.sha256(kept).hexdigest()) for kept, gone, n in _rows(batch)]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    return repeated_ranges(docs.select("doc_id", "text")).mapInArrow(summarise, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the ``text`` that is left, empty for null ones; where a range cuts a character in two, what is left of it goes too."""
    ranges = repeated_ranges(docs)
    columns = ranges.drop("text_hash", "ranges")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([kept.decode("utf-8", "ignore") for kept, _, _ in _rows(batch)], pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == "text" else batch.column(c) for c in names], names)

    names = columns.columns
    return ranges.mapInArrow(remove, columns.schema)

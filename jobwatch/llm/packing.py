"""Training sequences packed in document order, by dynamic programming.

The token ids of a task's documents form one stream. It is cut into sequences
where a document, a sentence or a clause ends, so that padding and the
penalties of cuts within documents are least in sum. A sequence whose length
is a power of two needs no padding.

The best way to end a sequence at some place depends on the best place, at most
one sequence length back, to begin it at. A queue of the still useful places,
best first, gives that one in constant time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.bpe import BytePairCodec
from jobwatch.llm.buffers import text_chunks

LENGTH = 1_024
SENTENCE_CUT, CLAUSE_CUT, WORD_CUT = 2, 4, 12
"""What a cut within a document costs, in padding tokens: between sentences, between clauses, and elsewhere."""

SEQUENCE = 6
"""What each sequence costs, so that few are short."""

LONGEST_GAP = 32
"""Text without such ends for so many tokens can be cut every so many tokens."""

_PARTITION_BITS = 33


def cut_costs(codec: BytePairCodec) -> tuple[np.ndarray, np.ndarray]:
    """For each token what a cut behind it costs (0: no good place), and whether it can open a sentence or clause."""
    ends, opens = np.zeros(codec.size, np.int8), np.zeros(codec.size, bool)
    data = codec.piece_bytes.tobytes()
    for i, (start, n) in enumerate(zip(codec.piece_start.tolist(), codec.piece_length.tolist(), strict=True)):
        piece = data[start : start + n]
        opens[i] = piece[:1].isspace()
        if piece[-1:] in (b".", b"!", b"?", b"\n"):
            ends[i] = SENTENCE_CUT
        elif piece[-1:] in (b",", b";", b":"):
            ends[i] = CLAUSE_CUT
    return ends, opens


def best_cuts(places: np.ndarray, costs: np.ndarray, length: int = LENGTH, tail: int = 0) -> np.ndarray:
    """Where to cut a stream that starts at 0, as indexes into ``places``.

    ``places`` are the allowed cuts in ascending order, no more than ``length``
    apart. Cuts lead to the last place or, with a ``tail``, to the cheapest of
    the places in the last ``tail`` tokens.
    """
    at = np.concatenate(([0], places))
    # Pairs of places that lie a power of two apart, by their end.
    ends, begins = [], []
    for size in (1 << k for k in range(length.bit_length())):
        begin = np.searchsorted(at, at - size)
        hit = np.flatnonzero(at[begin] == at - size)
        ends.append(hit)
        begins.append(begin[hit])
    ends, begins = np.concatenate(ends), np.concatenate(begins)
    order = np.argsort(ends, kind="stable")
    begins = begins[order].tolist()
    until = np.searchsorted(ends[order], np.arange(len(at)), "right").tolist()
    best, back = [0], [0]
    # Places in the queue, and what a sequence that begins there costs up to the end of the stream.
    queue, values, head = [0], [0], 0
    spots = at.tolist()
    for i, cost in enumerate(costs.tolist(), 1):
        spot = spots[i]
        while spots[queue[head]] < spot - length:
            head += 1
        first, value = queue[head], values[head] + length - spot
        for j in begins[until[i - 1] : until[i]]:
            if best[j] <= value:
                first, value = j, best[j]
        value += cost + SEQUENCE
        best.append(value)
        back.append(first)
        value += spot
        while len(queue) > head and values[-1] >= value:
            queue.pop()
            values.pop()
        queue.append(i)
        values.append(value)
    i = len(at) - 1
    if tail:
        first = int(np.searchsorted(at, at[-1] - tail))
        i = first + int(np.argmin(best[first:]))
    cuts = []
    while i:
        cuts.append(i - 1)
        i = back[i]
    return np.array(cuts[::-1], np.int64)


class _Stream:
    """The documents of one task that aren't packed yet."""

    def __init__(self, ends: np.ndarray, opens: np.ndarray, length: int, first_sequence: int):
        self.ends, self.opens, self.length, self.sequence = ends, opens, length, first_sequence
        self.ids = np.zeros(0, np.int32)
        self.docs: pa.Array | None = None
        self.begins = self.sizes = np.zeros(0, np.int64)
        """Where each document begins in ``ids`` (before them, if a part is packed) and how many ids it has."""

    def add(self, docs: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.begins = np.concatenate((self.begins, offsets[:-1] + len(self.ids)))
        self.sizes = np.concatenate((self.sizes, np.diff(offsets)))
        self.ids = np.concatenate((self.ids, ids))
        self.docs = docs if self.docs is None else pa.concat_arrays([self.docs, docs])

    def _places(self, last: bool) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.ids)
        cost = np.zeros(n + 1, np.int64)
        cost[1:n] = np.where(self.opens[self.ids[1:]], self.ends[self.ids[:-1]], 0)
        closes = (self.begins + self.sizes)[self.begins + self.sizes <= n]
        good = cost > 0
        good[closes] = True
        good[[0, n]] = True
        cost[closes] = 0
        at = np.flatnonzero(good)
        for a in np.flatnonzero(np.diff(at) > LONGEST_GAP).tolist():
            inner = np.arange(at[a] + LONGEST_GAP, at[a + 1], LONGEST_GAP)
            good[inner], cost[inner] = True, WORD_CUT
        if last:  # what is left at the end can be cut anywhere
            rest = np.arange(max(1, n - self.length), n)
            rest = rest[~good[rest]]
            good[rest], cost[rest] = True, WORD_CUT
        good[0] = False
        at = np.flatnonzero(good)
        return at, cost[at]

    def pack(self, last: bool) -> pa.RecordBatch | None:
        """The pieces of all full sequences, or at the ``last`` call of everything."""
        if not len(self.ids) or not (last or len(self.ids) > 4 * self.length):
            return None
        places, costs = self._places(last)
        cuts = places[best_cuts(places, costs, self.length, 0 if last else self.length)]
        begin, end = np.concatenate(([0], cuts[:-1])), int(cuts[-1])
        edges = np.unique(np.concatenate((begin, self.begins[(self.begins > 0) & (self.begins < end)])))
        lengths = np.diff(np.append(edges, end))
        doc = np.searchsorted(self.begins, edges, "right") - 1
        sequence = np.searchsorted(begin, edges, "right") - 1
        pieces = pa.RecordBatch.from_arrays(
            [
                self.docs.take(pa.array(doc)),
                pa.array(edges - self.begins[doc]),
                pa.array(lengths),
                pa.array(self.sizes[doc]),
                pa.array(sequence + self.sequence),
                pa.array(edges - begin[sequence]),
                pa.ListArray.from_arrays(pa.array(np.append(edges, end).astype(np.int32)), pa.array(self.ids)),
            ],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )
        self.sequence += len(begin)
        keep = int(np.searchsorted(self.begins + self.sizes, end, "right"))
        self.ids, self.docs = self.ids[end:], self.docs[keep:]
        self.begins, self.sizes = self.begins[keep:] - end, self.sizes[keep:]
        return pieces


def pack_documents(docs: DataFrame, codec: BytePairCodec, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """Packs the token ids of all whole texts into sequences of at most ``length`` ids.

    Each document's ids end with ``end_id``. Returns one row for each piece of
    a document that lies in one sequence: ``doc_id``, ``start`` (the document's
    ids before it), ``length``, ``doc_tokens`` (all ids of the document),
    ``sequence_id``, ``offset`` (ids before it in the sequence) and ``ids``.

    Documents keep the order that they have in their partition, and sequences
    don't cross partitions. The order must not change when a task is run again,
    which holds for stored tables and sorted partitions. A null or empty text
    has the end id only. Rows with the same or no id are packed one by one. An
    empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast((codec, *cut_costs(codec)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, ends, opens = shared.value
        stream = _Stream(ends, opens, length, TaskContext.get().partitionId() << _PARTITION_BITS)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                ids, until = codec.encode(data, offsets)
                closed = np.insert(ids.astype(np.int32), until[1:], end_id)
                stream.add(batch.column("doc_id")[first:end], closed, until + np.arange(len(until)))
                if pieces := stream.pack(False):
                    yield pieces
        if pieces := stream.pack(True):
            yield pieces

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        pack, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"
    )


def piece_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, of the ids as little-endian unsigned 32-bit integers, in place of the ids."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            at = (lists.offsets.to_numpy() * 4).tolist()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(crc, pa.int64())], [*others, "ids_crc32"])

    others = [c for c in pieces.columns if c != "ids"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids")
    return pieces.mapInArrow(check, f"{schema}, ids_crc32 long").select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")

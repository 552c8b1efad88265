"""Byte-level BPE encoding and decoding in batched numpy rounds.

A chunk of documents is cut into words with array operations. Each distinct
word is encoded once: the symbols of all new words lie in one flat array, and
every round finds each word's lowest-ranked pair by binary search over the
sorted pair keys and merges it in all words at once. Known words are looked up
in a table that a task keeps between chunks.

Words are told apart by a 64-bit hash.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.buffers import RollingHash, mix, spread, text_chunks

LETTER, NUMBER, SPACE, OTHER = 1, 2, 3, 4
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
"""What may follow an apostrophe as one word with it."""

KNOWN_WORDS = 1_000_000
"""A task forgets its words beyond this number and encodes them anew."""

_NO_RANK = np.int64(1 << 40)


@functools.cache
def _character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    everything = "".join(map(chr, (c for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, everything):
            a, b = ord(m[0][0]), ord(m[0][-1])
            table[a : b + 1] = kind
    return table


def byte_characters() -> dict[str, int]:
    """The printable stand-in characters of byte-level vocabularies: printable Latin-1 bytes stand for themselves, the rest follow from code point 256."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, of = spec["model"]["vocab"], byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *added.values()]) + 1
        pieces = [b""] * size
        for token, i in vocab.items():
            pieces[i] = bytes(of[c] for c in token)
        for token, i in added.items():
            pieces[i] = token.encode()
        self.added = added
        self.piece_length = np.array([len(p) for p in pieces], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in of.items():
            self.byte_ids[b] = vocab[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.size = size
        keys = np.array([vocab[a] * size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys = keys[order]
        self.pair_ranks = order.astype(np.int64)
        self.pair_ids = np.array([vocab[a + b] for a, b in merges], np.int64)[order]
        self._forget()

    def _forget(self) -> None:
        self.index: dict[int, int] = {}
        self.known_ids = np.zeros(1 << 16, np.uint16 if self.size <= 1 << 16 else np.uint32)
        self.known_end = 0
        self.known_start = np.zeros(1 << 14, np.int64)
        self.known_length = np.zeros(1 << 14, np.int64)

    def __getstate__(self) -> dict:
        rest = ("index", "known_ids", "known_end", "known_start", "known_length")
        return {k: v for k, v in self.__dict__.items() if k not in rest}

    def __setstate__(self, state: dict) -> None:
        self.__dict__ |= state
        self._forget()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all documents of a UTF-8 buffer, and the documents' offsets in them."""
        text = data.tobytes().decode("utf-8")
        if not text:
            return self.known_ids[:0], np.zeros(len(offsets), np.int64)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        widths = 1 + (points >= 0x80).astype(np.int8) + (points >= 0x800) + (points >= 0x10000)
        at = np.zeros(len(points) + 1, np.int64)
        np.cumsum(widths, out=at[1:])
        pieces = np.searchsorted(at, offsets)
        starts, whole = self._word_starts(text, points, pieces)
        ends = np.append(starts[1:], len(points))
        hashes = RollingHash(mix(points.astype(np.uint64) + np.uint64(1))).ranges(starts, ends)
        codes, distinct = pd.factorize(hashes)
        found = np.fromiter((self.index.get(h, -1) for h in distinct.tolist()), np.int64, len(distinct))
        if (found < 0).any():
            if len(self.index) > KNOWN_WORDS:
                self._forget()
                found[:] = -1
            new = np.flatnonzero(found < 0)
            example = np.empty(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            chosen = example[new]
            found[new] = self._learn(distinct[new], data, at[starts[chosen]], at[ends[chosen]], {i: t for i, t in enumerate(starts[chosen].tolist()) if t in whole}, whole)
        rows = found[codes]
        lengths = self.known_length[rows]
        ids = self.known_ids[spread(self.known_start[rows], lengths)]
        until = np.concatenate(([0], np.cumsum(lengths)))
        return ids, until[np.searchsorted(starts, pieces)]

    def _word_starts(self, text: str, points: np.ndarray, pieces: np.ndarray) -> tuple[np.ndarray, dict[int, int]]:
        """Where words start, by code point, and the ids of those that are added tokens.

        Letters, digits and other signs form words, each with one space
        before it; further white space is a word of its own, and an
        apostrophe takes an English ending along.
        """
        n = len(points)
        kinds = _character_classes()[points]
        edge = np.zeros(n + 1, bool)
        edge[pieces] = True
        whole: dict[int, int] = {}
        inner = []
        for token, i in self.added.items():
            at = text.find(token)
            while at >= 0:
                if not edge[at + 1 : at + len(token)].any():
                    whole[at] = i
                    edge[at] = edge[at + len(token)] = True
                    inner.append((at + 1, at + len(token)))
                    at = text.find(token, at + len(token))
                else:
                    at = text.find(token, at + 1)
        run = edge[:n].copy()
        run[0] = True
        run[1:] |= kinds[1:] != kinds[:-1]
        starts = run.copy()
        space = kinds == SPACE
        # The last white space before a word leaves its run; a plain space joins the word.
        last = np.zeros(n, bool)
        last[:-1] = space[:-1] & ~space[1:] & ~edge[1:n]
        starts |= last
        joined = np.flatnonzero(last & (points == 32)) + 1
        starts[joined] = False
        quotes = np.flatnonzero((points == 39) & starts)
        quotes = quotes[(quotes + 1 < n)]
        quotes = quotes[run[quotes + 1] & ~edge[quotes + 1] & (kinds[quotes + 1] == LETTER)]
        for q in quotes.tolist():
            ending = next((e for e in CONTRACTIONS if text.startswith(e, q + 1)), None)
            if ending and not edge[q + 1 : q + 1 + len(ending)].any():
                starts[q + 1] = False
                if q + 1 + len(ending) < n:
                    starts[q + 1 + len(ending)] = True
        for a, b in inner:
            starts[a:b] = False
        return np.flatnonzero(starts), whole

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray, added: dict[int, int], whole: dict[int, int]) -> np.ndarray:
        """Encodes new words and keeps their ids; returns their rows."""
        lengths = end - start
        symbols = self.byte_ids[data[spread(start, lengths)]]
        ids, counts = self._merge(symbols, np.repeat(np.arange(len(start)), lengths), len(start))
        if added:
            parts = np.split(ids, np.cumsum(counts)[:-1])
            for i, at in added.items():
                parts[i] = np.array([whole[at]])
                counts[i] = 1
            ids = np.concatenate(parts)
        first, rows = len(self.index), len(start)
        while self.known_end + len(ids) > len(self.known_ids):
            self.known_ids = np.concatenate((self.known_ids, np.zeros_like(self.known_ids)))
        while first + rows > len(self.known_start):
            self.known_start = np.concatenate((self.known_start, np.zeros_like(self.known_start)))
            self.known_length = np.concatenate((self.known_length, np.zeros_like(self.known_length)))
        self.known_ids[self.known_end : self.known_end + len(ids)] = ids
        self.known_start[first : first + rows] = self.known_end + np.cumsum(counts) - counts
        self.known_length[first : first + rows] = counts
        self.known_end += len(ids)
        self.index.update(zip(hashes.tolist(), range(first, first + rows), strict=True))
        return np.arange(first, first + rows)

    def _merge(self, symbols: np.ndarray, word: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Merges the symbols of words, given in order, until no word holds a known pair."""
        done = []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            known = (self.pair_keys[at] == key) & (word[1:] == word[:-1])
            rank = np.append(np.where(known, self.pair_ranks[at], _NO_RANK), _NO_RANK)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, first), lengths)
            over = best == _NO_RANK
            if over.any():
                done.append((symbols[over], word[over]))
            pick = np.flatnonzero((rank == best) & ~over)
            if len(pick) > 1:  # in a row of equal pairs every second one merges
                row = np.flatnonzero(np.append(True, np.diff(pick) != 1))
                place = np.arange(len(pick)) - np.repeat(row, np.diff(np.append(row, len(pick))))
                pick = pick[place % 2 == 0]
            symbols[pick] = self.pair_ids[at[pick]]
            keep = ~over
            keep[pick + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done:
            return symbols, np.zeros(n, np.int64)
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=n)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The text of each document as UTF-8; bytes that form no character become U+FFFD."""
        lengths = self.piece_length[ids]
        data = self.piece_bytes[spread(self.piece_start[ids], lengths)].tobytes()
        ends = np.concatenate(([0], np.cumsum(lengths)))[offsets].tolist()
        return [data[a:b].decode("utf-8", "replace").encode() for a, b in zip(ends[:-1], ends[1:], strict=True)]


def vocabulary_path(path: str | None = None) -> str:
    """The vocabulary file: the one given, or ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Token ids of each whole text, as ``(doc_id, ids array<int>)``; a null or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                ids, until = shared.value.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(until.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encodes and decodes each whole text and keeps digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8), one row for each row of ``docs``. A null text
    counts as empty; repeated rows stay repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                codec = shared.value
                ids, until = codec.encode(data, offsets)
                wide, ends = memoryview(ids.astype("<u4")).cast("B"), (until * 4).tolist()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:end],
                        pa.array(np.diff(until)),
                        pa.array([hashlib.sha256(wide[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]),
                        pa.array([hashlib.sha256(x).hexdigest() for x in codec.decode(ids, until)]),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )

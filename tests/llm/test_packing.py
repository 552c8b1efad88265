"""Packed sequences: every id in its place, against the tokenizers library and an exhaustive search. All texts are made up for these tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobwatch.llm import bpe, packing

SCHEMA = "doc_id long, text string, start string, ids int"


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(6)

    def text(n: int) -> str:
        return "".join(rng.choice(["of", "training", "Ünder", "text"]) + rng.choice([" ", " ", " ", ". ", ", ", "\n"]) for _ in range(n))

    out = [(i, text(rng.choice([0, 1, 5, 50, 400, 3_000]))) for i in range(150)]
    return [*out, (500, None), (501, ""), (502, "x" * 30_000), (503, "word " * 20_000), (None, "no id"), (7, "the id of another row"), out[8], out[8]]


def test_every_id_lies_in_one_piece(spark, rows):
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA).repartition(3).sortWithinPartitions("doc_id", "text")
    library = Tokenizer.from_file(bpe.vocabulary_path())
    pieces = packing.pack_documents(docs, bpe.BytePairCodec(bpe.vocabulary_path())).collect()
    sequences, texts = {}, []
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.length == len(p.ids) > 0
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
        if p.start == 0:
            texts.append((p.doc_id, p.doc_tokens, []))
        assert (p.doc_id, p.doc_tokens, p.start) == (*texts[-1][:2], len(texts[-1][2]))
        texts[-1][2].extend(p.ids)
    want = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows]
    assert sorted(((i, len(ids), ids) for i, ids in want), key=str) == sorted(texts, key=str)
    sizes = np.array(list(sequences.values()))
    assert sizes.max() <= 1_024
    assert np.where(sizes & (sizes - 1), 1_024 - sizes, 0).sum() < 0.01 * sizes.sum()


def test_cuts_cost_least():
    rng = np.random.default_rng(2)
    for _ in range(200):
        places = np.cumsum(rng.integers(1, 9, rng.integers(1, 30)))
        costs = rng.integers(0, 6, len(places))
        least = [0]
        for end, cost in zip(places, costs, strict=True):
            sizes = end - np.concatenate(([0], places))[: len(least)]
            least.append(cost + packing.SEQUENCE + min(least[i] + (0 if n & (n - 1) == 0 else 16 - n) for i, n in enumerate(sizes.tolist()) if n <= 16))
        cuts = packing.best_cuts(places, costs, 16)
        sizes = np.diff(np.concatenate(([0], places[cuts])))
        assert sizes.max() <= 16 and cuts[-1] == len(places) - 1
        assert sum(costs[cuts]) + packing.SEQUENCE * len(cuts) + sum(0 if n & (n - 1) == 0 else 16 - n for n in sizes.tolist()) == least[-1]


def test_no_documents_give_no_pieces(spark):
    pieces = packing.pack_documents(spark.createDataFrame([], SCHEMA), bpe.BytePairCodec(bpe.vocabulary_path()))
    assert packing.piece_checksums(pieces).collect() == []

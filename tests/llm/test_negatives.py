"""Hard negatives against plain loops. All vectors are made up for these tests."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from jobwatch.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label string, score double, rank int"


def plain_negatives(rows: list[tuple]) -> list[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for i, (label, v) in usable.items():
        if i % 3:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), j, other) for j, (other, w) in usable.items() if j != i)
        for s, j, _ in [x for x in scores if x[2] == label][:5]:
            band = [(t, k) for t, k, other in scores if other != label and 50 * -s <= 100 * -t <= 95 * -s][:3]
            out += [(i, j, n, k, -s, -t) for n, (t, k) in enumerate(band, 1)]
    return sorted(out)


def test_negatives_equal_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROW_BLOCK", 40)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 15)
    rng = random.Random(4)
    rows = [(i, [rng.choice([-0.5, 0.1, 0.25, 0.7]) for _ in range(6)], rng.choice("abc")) for i in range(150)]
    rows += [(200, None, "a"), (201, [0.1] * 6, None), (202, [0.1, None], "a"), (203, [float("nan")] * 6, "b"), (204, [float("inf")], "b")]
    rows += [(None, [0.5] * 6, "a"), (205, [], "a"), (206, [0.9] * 2, "b"), (207, [0.0] * 6, "c"), (210, [0.3] * 6, "alone")]
    vectors = spark.createDataFrame([(*r, 1.0, 1) for r in rows] + [(*rows[5], 2.0, 2)], SCHEMA)
    got = negatives.mine_negatives(vectors, F.col("vec_id") % 3 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows)
    assert negatives.mine_negatives(vectors.limit(0), F.col("vec_id") % 3 == 0).count() == 0


def test_products_are_exact_at_any_size():
    rng = np.random.default_rng(1)
    for bits in (1, 8, 20, 30, 45):
        a, b = rng.integers(-(1 << bits), 1 << bits, (7, 33)), rng.integers(-(1 << bits), 1 << bits, (11, 33))
        assert (negatives.packed_products(a, b) == a.astype(object) @ b.astype(object).T).all()

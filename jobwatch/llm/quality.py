"""Text quality from positive-unlabelled learning.

Trusted documents are positive examples; everything else on the web is
unlabelled, a mixture of good and bad. A linear model over hashed byte trigrams
minimises the non-negative unbiased risk: with ``p`` the share of good
documents, the loss of bad text is estimated as the loss of unlabelled text
called bad minus ``p`` times that of trusted text called bad, and never counts
as less than zero. A word that only repeats the one before it counts as one
common feature, whatever its letters. ``p`` is estimated from the labels. At the end, two numbers
fitted on labelled documents turn the model's output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.buffers import BYTE_CODES, RollingHash, text_chunks, words
from jobwatch.llm.language import BUCKETS, range_means, trigram_buckets
from jobwatch.llm.samples import fold, sample_rows

SAMPLE_ROWS = 2_500
"""At most so many trusted, and so many unlabelled, documents are fetched for training."""

GOOD_SCORE = 0.3
"""Documents that score less are taken for bad ones."""


REPEATED = 0
"""The bucket of all bytes of repeated words."""

_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bucket of each trigram of the documents."""
    if len(data) < 3:
        return np.zeros(0, np.uint32)
    buckets = trigram_buckets(data, fold_case=False)
    starts, ends, _ = words(data, offsets, _WORD_BYTES)
    if len(starts):
        hashes = RollingHash(BYTE_CODES[data]).ranges(starts, ends)
        again = np.append(False, hashes[1:] == hashes[:-1])
        lengths = np.diff(np.append(starts, len(data)))
        lengths[0] += starts[0]
        buckets[np.repeat(again, lengths)[:-2]] = REPEATED
    return buckets


@dataclass
class QualityModel:
    weights: np.ndarray
    """What each trigram bucket adds to the score."""
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def raw(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return range_means(self.weights[features(data, offsets)], offsets) + self.bias

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.raw(data, offsets) + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class _Bags:
    """Trigram frequencies of texts, as the nonzero entries of a matrix."""

    def __init__(self, texts: list[str]):
        rows, buckets, shares = [], [], []
        for i, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            if len(data) > 2:
                at, n = np.unique(features(data, np.array([0, len(data)])), return_counts=True)
                rows.append(np.full(len(at), i))
                buckets.append(at)
                shares.append(n / n.sum())
        self.n = len(texts)
        self.row, self.bucket, self.share = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, buckets, shares))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.share * weights[self.bucket], self.n)

    def back(self, errors: np.ndarray) -> np.ndarray:
        return np.bincount(self.bucket, self.share * errors[self.row], BUCKETS)


def train(trusted: list[str], unlabelled: list[str], prior: float, steps: int = 200, rate: float = 0.3, decay: float = 1e-6) -> QualityModel:
    """Minimises the non-negative risk with the sigmoid loss, by Adam over all given texts.

    Without trusted or unlabelled texts every document scores ``prior``.
    """
    if not trusted or not unlabelled:
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(prior / (1 - prior))))
    p, u = _Bags(trusted), _Bags(unlabelled)
    theta = np.zeros(BUCKETS + 1)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        good, mixed = (sigmoid(x.times(theta[:-1]) + theta[-1]) for x in (p, u))
        # The sigmoid loss of calling a text bad is its score, of calling it good one minus that.
        bad_risk = mixed.mean() - prior * good.mean()
        slope_good, slope_mixed = good * (1 - good) / p.n, mixed * (1 - mixed) / u.n
        if bad_risk >= 0:
            on_good, on_mixed = -2 * prior * slope_good, slope_mixed
        else:  # the estimate went under zero: step back out of the overfit
            on_good, on_mixed = prior * slope_good, -slope_mixed
        slope = np.append(p.back(on_good) + u.back(on_mixed), on_good.sum() + on_mixed.sum())
        slope[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(theta[:-1], float(theta[-1]))


def calibrate(model: QualityModel, texts: list[str], good: np.ndarray) -> QualityModel:
    """Fits the logistic curve that turns raw scores into the chance of being good; both kinds must be there."""
    if len(set(good.tolist())) < 2:
        return model
    # Text by text: hashing all of them side by side would take much memory.
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    x = np.concatenate([model.raw(d, np.array([0, len(d)])) for d in data])
    centre, scale = x.mean(), x.std() or 1.0
    design = np.stack([(x - centre) / scale, np.ones_like(x)], axis=1)
    w = np.zeros(2)
    for _ in range(50):  # Newton steps with a small ridge
        q = sigmoid(design @ w)
        w -= np.linalg.solve(design.T @ (design * (q * (1 - q))[:, None]) + 0.1 * np.eye(2), design.T @ (q - good) + 0.1 * w)
    model.slope, model.shift = float(w[0] / scale), float(w[1] - w[0] * centre / scale)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_ROWS) -> QualityModel:
    """Trains on documents that aren't held out.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). Good ones are
    the trusted texts. The unlabelled ones are drawn from all documents,
    whatever their labels. At most ``sample`` of either kind, and of labelled
    ones for the calibration, are fetched. Labels without a document or a
    value are ignored.
    """
    known = labels.filter((fold() != 0) & F.col("quality").isNotNull()).select("doc_id", "quality")
    usable = docs.filter(F.col("text").isNotNull())
    marked = sample_rows(known, usable, sample).orderBy("doc_id").toPandas()
    prior = float(np.clip(marked.quality.mean() if len(marked) else 0.5, 0.01, 0.99))
    mixed = sample_rows(usable.filter(fold() != 0).select("doc_id"), usable, sample).orderBy("doc_id").toPandas()
    model = train(marked.text[marked.quality == 1].tolist(), mixed.text.tolist(), prior)
    return calibrate(model, marked.text.tolist(), marked.quality.to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = GOOD_SCORE) -> DataFrame:
    """Scores each whole text from 0 (bad) to 1 (good).

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on), one row for each row of ``docs``. Null texts score as
    empty ones do: by the model's bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                s = shared.value.scores(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], batch.column("held_out")[first:end], pa.array(s), pa.array((s >= threshold).astype(np.int32))],
                    ["doc_id", "held_out", "score", "predicted"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", (fold() == 0).alias("held_out"), "text").mapInArrow(score, f"doc_id {kind}, held_out boolean, score double, predicted int")

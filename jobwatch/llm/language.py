"""Language identification from averaged subword embeddings.

Every byte trigram of a text has a learned vector, found by hash. Their mean
goes through one linear softmax layer. Both layers are trained by stochastic
gradient descent in numpy on a bounded sample of labelled documents. A
temperature fitted on documents that training left out makes the scores honest
probabilities, and texts whose best score stays under a learned bound are
marked as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.buffers import ascii_lower, text_chunks
from jobwatch.llm.samples import fold, sample_rows

SAMPLE_ROWS = 6_000
"""At most so many labelled documents are fetched for training."""

BUCKETS = 1 << 15
UNKNOWN = "und"


def trigram_buckets(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """The bucket of the three bytes from each position on; two fewer than bytes."""
    x = (ascii_lower()[data] if fold_case else data).astype(np.uint32)
    key = x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)
    return (key * np.uint32(0x9E3779B1)) >> np.uint32(17)


def range_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Means of trigram values over each document, 0 where a document has no trigram."""
    sums = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    start = np.minimum(offsets[:-1], len(values))
    end = np.maximum(np.minimum(offsets[1:] - 2, len(values)), start)
    return (sums[end] - sums[start]) / np.maximum(end - start, 1)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    """What each bucket adds to each language's logit: the embedding times the softmax layer."""
    bias: np.ndarray
    temperature: float
    least_score: float

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        at = trigram_buckets(data) if len(data) > 2 else np.zeros(0, np.int64)
        return np.stack([range_means(w[at], offsets) for w in self.weights.T], axis=1) + self.bias

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return softmax(self.logits(data, offsets) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(texts: list[str], labels: list[str], dimensions: int = 8, epochs: int = 12, window: int = 300, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """Fits the model on whole texts; each epoch takes one random stretch of ``window`` bytes of every text.

    A tenth of the texts only serves to fit the temperature and the rejection
    bound. Without any text the model knows no language.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    data = [np.frombuffer(t.encode(), np.uint8) for t in texts]
    y = np.searchsorted(languages, labels)
    usable = np.flatnonzero([len(d) > 2 for d in data])
    rng.shuffle(usable)
    kept, fitted = usable[: len(usable) // 10], usable[len(usable) // 10 :]
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions))
    layer = np.zeros((dimensions, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(fitted)
        for rows in np.array_split(fitted, max(1, len(fitted) // 32)):
            if not len(rows):
                continue
            grams = []
            for r in rows:
                at = rng.integers(0, max(1, len(data[r]) - window + 1))
                grams.append(trigram_buckets(data[r][at : at + window]))
            sizes = np.array([len(g) for g in grams])
            flat = np.concatenate(grams)
            mean = np.add.reduceat(embedding[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
            error = softmax(mean @ layer + bias)
            error[np.arange(len(rows)), y[rows]] -= 1
            back = error @ layer.T / sizes[:, None]
            layer -= step * mean.T @ error
            bias -= step * 0.1 * error.mean(axis=0)
            np.add.at(embedding, flat, -step * np.repeat(back, sizes, axis=0))
    model = LanguageModel(languages, embedding @ layer, bias, 1.0, 0.0)
    return _calibrated(model, [data[i] for i in kept], y[kept])


def _calibrated(model: LanguageModel, data: list[np.ndarray], y: np.ndarray) -> LanguageModel:
    """Sets the temperature of least log loss, and the score under which one in a hundred right answers falls."""
    if not data:
        return model
    offsets = np.concatenate(([0], np.cumsum([len(d) for d in data])))
    logits = model.logits(np.concatenate(data), offsets)
    rows = np.arange(len(y))
    losses = {t: -np.log(softmax(logits / t)[rows, y] + 1e-12).mean() for t in np.geomspace(0.25, 20, 60)}
    model.temperature = float(min(losses, key=losses.get))
    p = softmax(logits / model.temperature)
    right = p.argmax(axis=1) == y
    model.least_score = float(np.quantile(p.max(axis=1)[right], 0.01)) if right.any() else 0.0
    return model


def fit_languages(docs: DataFrame, sample: int = SAMPLE_ROWS) -> LanguageModel:
    """Trains on at most ``sample`` documents that carry a language and aren't held out."""
    labelled = docs.filter((fold() != 0) & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang")
    rows = sample_rows(labelled, docs, sample).orderBy("doc_id", "lang").toPandas()
    return train(rows.text.tolist(), rows.lang.tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and
    ``accepted`` (the score reaches the model's bound), one row for each row
    of ``docs``. Null texts and texts without a letter, empty ones included,
    get ``und`` with score 0, and so does every text when no labelled
    document was there to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch):
                known = batch.column("has_letter")[first:end].to_numpy(zero_copy_only=False).astype(bool)
                if model.languages:
                    p = model.probabilities(data, offsets)
                    best, score = np.where(known, p.argmax(axis=1), len(names) - 1), np.where(known, p.max(axis=1), 0.0)
                else:
                    best, score = np.full(end - first, len(names) - 1), np.zeros(end - first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:end],
                        batch.column("held_out")[first:end],
                        pa.array(names[best], pa.string()),
                        pa.array(score),
                        pa.array(known & (score >= model.least_score)),
                    ],
                    ["doc_id", "held_out", "lang_pred", "score", "accepted"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id",
        (fold() == 0).alias("held_out"),
        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"),
        "text",
    ).mapInArrow(identify, f"doc_id {kind}, held_out boolean, lang_pred string, score double, accepted boolean")

"""Toxicity scores from a linear classifier over character n-grams.

Every n-gram that a text holds counts once, scaled by its naive Bayes log-count
ratio: how much more often it stands in toxic texts than in others. A logistic
regression on the scaled n-grams gives the score. N-grams that tell the classes
apart by less than ``LEAST_RATIO`` are left out, which leaves few to look up.

The classifier is trained on up to ``SAMPLE`` labelled texts of each class,
chosen by a hash of their id; all texts are scored whole. Null and empty texts
hold no n-gram and get the score that the intercept alone gives. Without texts
of both classes to learn from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.training import labelled_texts
from marketbars.llm.wordhash import mixed, text_batches

SAMPLE = 3_000
SIZES = (5, 7)
BITS = 20
LEAST_RATIO = 1.5
LEAST_TEXTS = 3
_BLOCK = 1 << 19

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def _ngrams(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the number of every n-gram and its text; ends of texts count as spaces."""
    data = _LOWER[np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)]
    row = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    for n in SIZES:
        code = np.zeros(max(len(data) - n + 1, 0), dtype=np.uint64)
        for i in range(n):
            code |= data[i: i + len(code)].astype(np.uint64) << np.uint64(8 * i)
        number = (mixed(code) >> np.uint64(64 - BITS)).astype(np.int64)
        stops = np.cumsum([len(t) + 1 for t in texts])
        own = row[: len(code)]
        inside = np.arange(len(code)) + n <= stops[own] + 1
        yield number[inside], own[inside]


def _features(texts: list[bytes], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text (those ``wanted``): text and number."""
    pairs = []
    for number, row in _ngrams(texts):
        if wanted is not None:
            keep = wanted[number]
            number, row = number[keep], row[keep]
        pairs.append(row << BITS | number)
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> BITS, pairs & ((1 << BITS) - 1)


class ToxicityModel:
    """Weights by n-gram number, and the intercept."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights.astype(np.float32), intercept

    def scores(self, texts: list[str | None]) -> np.ndarray:
        sums, wanted = np.zeros(len(texts)), self.weights != 0
        for first, part in text_batches(texts):
            row, number = _features(part, wanted)
            sums[first: first + len(part)] = np.bincount(row, self.weights[number], minlength=len(part))
        return 1 / (1 + np.exp(-np.clip(sums + self.intercept, -30, 30)))


def fit(texts: list[str | None], toxic: np.ndarray, steps: int = 80, penalty: float = 1e-3) -> ToxicityModel:
    """Train on texts and their labels (1: toxic)."""
    toxic = np.asarray(toxic, dtype=float)
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel(np.zeros(1 << BITS), -np.inf)
    # N-grams are taken from the texts twice, so that only those that count are ever held for all texts.
    with_toxic, count = np.zeros(1 << BITS), np.zeros(1 << BITS, dtype=np.int64)
    for first, part in text_batches(texts, _BLOCK):
        row, number = _features(part)
        with_toxic += np.bincount(number, toxic[first + row], minlength=1 << BITS)
        count += np.bincount(number, minlength=1 << BITS)
    ratio = np.log((with_toxic + 1) / (toxic.sum() + 2)) - np.log((count - with_toxic + 1) / ((1 - toxic).sum() + 2))
    ratio[(np.abs(ratio) < LEAST_RATIO) | (count < LEAST_TEXTS)] = 0
    found = [(row + first, number) for first, part in text_batches(texts, _BLOCK) for row, number in [_features(part, ratio != 0)]]
    row, number = (np.concatenate(x) for x in zip(*found))
    used, column = np.unique(number, return_inverse=True)
    value = ratio[used]

    # Adam on the whole sample: the scaled n-grams are sparse, so a step is two weighted counts.
    weight, intercept = np.zeros(len(used)), 0.0
    m, v = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())  # both classes weigh the same
    for step in range(1, steps + 1):
        sums = np.bincount(row, (weight * value)[column], minlength=len(toxic)) + intercept
        error = share * (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - toxic)
        slope = np.append(np.bincount(column, error[row], minlength=len(used)) * value + penalty * weight, error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        weight, intercept = weight - move[:-1], intercept - move[-1]
    weights = np.zeros(1 << BITS)
    weights[used] = weight * value
    return ToxicityModel(weights, float(intercept))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every document.

    ``labels`` has ``doc_id`` and ``label`` (1: toxic), only rows to learn from.
    """
    known = labelled_texts(docs, labels, sample)
    shared = docs.sparkSession.sparkContext.broadcast(fit(known["text"].tolist(), known["label"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shared.value.scores(batch.column(1).to_pylist()))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")

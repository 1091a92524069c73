"""Quality scores by a vote of the most similar labelled texts.

Texts are described by their byte trigrams, weighted by how unevenly these
spread over the labelled sample, and by the share of words that repeat the one
before. Both are projected onto the sample's main latent dimensions. The vectors of the labelled texts are broadcast. Each document is
compared with every one of them, a block of documents at a time, and its
``NEIGHBOURS`` nearest vote with their labels, weighted by cosine similarity.

The labelled sample holds up to ``SAMPLE`` texts of each class, chosen by a hash
of their id, so what is broadcast has a fixed size; all documents are scored
whole. For null and empty texts, which resemble none, all labelled texts vote
alike. Without labelled texts every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import lean
from marketbars.llm.training import labelled_texts
from marketbars.llm.wordhash import text_batches, word_hashes

SAMPLE = 1_500
NEIGHBOURS = 7
DIMENSIONS = 48
BITS = 12
GOOD = 0.3
REPEATED_WEIGHT = 3
FEW = 20
# Texts described at once. Each takes 100 kB meanwhile, however short it is, and a worker keeps what it once took.
_BLOCK = 1 << 18
_ROWS = 128


def trigram_counts(texts: list[bytes]) -> np.ndarray:
    """For each text, how often it has the trigrams of each number."""
    data = np.frombuffer(b"".join(texts) + b"\0\0", dtype=np.uint8).astype(np.uint32)
    code = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    row = np.repeat(np.arange(len(texts)), sizes)
    inside = np.arange(len(row)) + 2 < ends[row]
    cells = row[inside] << BITS | code[: len(row)][inside]
    return np.bincount(cells, minlength=len(texts) << BITS).reshape(len(texts), -1).astype(np.float32)


def repeated_share(texts: list[bytes]) -> np.ndarray:
    """For each text, the share of its words that equal the word before.

    ``FEW`` words are added to each text, so that one repeat means little in a short one.
    """
    words, sizes = word_hashes(texts)
    row = np.repeat(np.arange(len(texts)), sizes)
    same = (words[1:] == words[:-1]) & (row[1:] == row[:-1])
    return (np.bincount(row[1:][same], minlength=len(texts)) / (sizes + FEW)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class QualityModel:
    """Trigram weights, latent axes, and the labelled vectors with their labels."""

    def __init__(self, texts: list[str | None], labels: np.ndarray):
        self.labels = np.asarray(labels, dtype=np.float32)
        if not len(texts):
            return
        parts = [part for _, part in text_batches(texts, _BLOCK, _ROWS)]
        counts = np.concatenate([trigram_counts(part) for part in parts])
        self.weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        terms = self._terms(counts, np.concatenate([repeated_share(part) for part in parts]))
        # Main axes by repeated projection of a random basis.
        axes = np.random.default_rng(0).standard_normal((terms.shape[1], DIMENSIONS), dtype=np.float32)
        for _ in range(6):
            axes, _ = np.linalg.qr(terms.T @ (terms @ axes))
        self.axes = axes
        self.vectors = _unit(terms @ axes)

    def _terms(self, counts: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        return np.column_stack([_unit(np.log1p(counts) * self.weights), REPEATED_WEIGHT * repeated])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        out = np.zeros(len(texts))
        nearest = min(NEIGHBOURS, len(self.labels))
        for first, part in text_batches(texts, _BLOCK, _ROWS):
            counts = trigram_counts(part)
            close = _unit(self._terms(counts, repeated_share(part)) @ self.axes) @ self.vectors.T
            top = np.argpartition(-close, nearest - 1, axis=1)[:, :nearest]
            weight = np.maximum(np.take_along_axis(close, top, axis=1), 1e-6)
            vote = (weight * self.labels[top]).sum(axis=1) / weight.sum(axis=1)
            out[first: first + len(part)] = np.where(counts.any(axis=1), vote, self.labels.mean())
        return np.clip(out, 0, 1)

    def column_scores(self, texts: pa.Array) -> np.ndarray:
        """Scores of a column of texts, of which only some are held as Python strings at a time."""
        parts = (texts.slice(at, _ROWS).to_pylist() for at in range(0, len(texts), _ROWS))
        return np.concatenate([np.empty(0), *map(self.scores, parts)])


def _fitted(docs: DataFrame, labels: DataFrame, sample: int) -> Broadcast[QualityModel]:
    known = labelled_texts(docs, labels, sample)
    return docs.sparkSession.sparkContext.broadcast(QualityModel(known["text"].tolist(), known["label"].to_numpy()))


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document.

    ``labels`` has ``doc_id`` and ``label`` (1: good), only rows to learn from.
    """
    model = _fitted(docs, labels, sample)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.column_scores(batch.column(1)))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lean(score), "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents that score at least ``GOOD``, with all their columns."""
    model, text = _fitted(docs, labels, sample), docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.value.column_scores(batch.column(text)) >= GOOD))

    return docs.mapInArrow(lean(keep), docs.schema)

"""Training documents that contain benchmark items, also edited or paraphrased.

Seeds are all word n-grams of the items, however common. A document that shares
a seed is aligned with the item around every shared seed (Smith-Waterman over
words), which bridges changed, added and dropped words. Where too few of the
item's words stand near the seeds to reach the least score, the alignment is
spared; this is what keeps common seeds cheap.

Each pass over the documents compares them with a block of items of about
``BLOCK_TEXT`` characters and writes what it finds, so what the driver and every
task hold at once does not grow with the number of items. Null and empty texts,
and items without words, match nothing. Items shorter than a seed must be found
whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import drop_documents, lean, staged
from marketbars.llm.wordhash import ngram_hashes, text_batches, word_hashes

SEED_WORDS = 5
BLOCK_TEXT = 4_000_000
_ITEM = 100  # what an item counts for however short it is
#: Least alignment score, as a share of what the whole item would score against itself.
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1


class _Items:
    """A block of items as word hashes, with all their n-grams in hash order."""

    def __init__(self, rows: list[tuple[int, str | None]]):
        hashes, sizes = word_hashes([(text or "").encode() for _, text in rows])
        self.ids = np.array([-1 if i is None else i for i, _ in rows], dtype=np.int64)
        self.words = np.split(hashes, np.cumsum(sizes)[:-1])
        grams = [(h, item, at, n) for item, words in enumerate(self.words) if len(words)
                 for n in [min(SEED_WORDS, len(words))] for at, h in enumerate(ngram_hashes(words, n).tolist())]
        kinds = [("hash", "<u8"), ("item", "<i8"), ("at", "<i8"), ("n", "<i8")]
        self.grams = np.sort(np.array(grams, dtype=kinds), order=["hash", "item", "at"])
        self.sizes = np.unique(self.grams["n"]).tolist()


def _found(items: _Items, words: np.ndarray, n: int) -> np.ndarray:
    """Positions in ``words`` where an n-gram of the items starts."""
    known = items.grams["hash"][items.grams["n"] == n]
    grams = ngram_hashes(words, n)
    at = np.searchsorted(known, grams)
    return np.flatnonzero(known[np.minimum(at, len(known) - 1)] == grams) if len(known) else np.empty(0, np.int64)


def _text_words(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The first row, the word hashes and the row bounds of a batch's texts, some megabytes at a time."""
    for first, texts in text_batches(batch.column("text").to_pylist()):
        words, sizes = word_hashes(texts)
        yield first, words, np.concatenate([[0], np.cumsum(sizes)])


def align(region: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """The best local alignment score of two word sequences and the position in ``region`` where it ends."""
    steps = np.arange(len(region) + 1) * -GAP
    score, best, end = np.zeros(len(region) + 1, dtype=np.int64), 0, 0
    for word in item:
        new = np.zeros_like(score)
        new[1:] = np.maximum(score[:-1] + np.where(region == word, MATCH, MISMATCH), score[1:] + GAP)
        # A gap may follow any cell of the row: the best cell so far, less the steps since.
        score = np.maximum(np.maximum.accumulate(new + steps) - steps, 0)
        if (top := int(score.max())) > best:
            best, end = top, int(score.argmax())
    return best, end


def _digest() -> Column:
    return F.xxhash64("text")


_HITS = "doc_id long, digest long, item_id long, score double, first_word long, n_words long"


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((item_id, text))
        size += len(text or "") + _ITEM
        if size >= BLOCK_TEXT:
            yield block
            block, size = [], 0
    if block:
        yield block


def _matches(docs: DataFrame, shared: Broadcast[_Items], least_score: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        for batch in batches:
            ids, out = list(zip(batch.column("doc_id").to_pylist(), batch.column("digest").to_pylist())), []
            for first, words, bounds in _text_words(batch):
                for n in items.sizes:
                    at = _found(items, words, n)
                    grams = ngram_hashes(words, n)[at]
                    low, high = (np.searchsorted(items.grams["hash"], grams, side=s) for s in ("left", "right"))
                    which = np.repeat(np.arange(len(at)), high - low)
                    seed = items.grams[np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]]
                    row = np.searchsorted(bounds, at[which], side="right") - 1
                    good = (seed["n"] == n) & (at[which] + n <= bounds[row + 1])
                    out += _aligned(words, bounds, row[good], at[which][good], seed[good], items, least_score, ids, first)
            columns = list(zip(*out)) or [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "digest", "item_id", "score", "first_word", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), "text", _digest().alias("digest")).mapInArrow(lean(search), _HITS)


def _stretches(bounds, row, at, seed, sizes) -> Iterator[tuple[int, int, int, int]]:
    """Row, item and bounds of every stretch of text where copies of an item around its seeds can lie."""
    item, start = seed["item"], at - seed["at"]
    size = sizes[item]
    low, high = np.maximum(bounds[row], start - size // 2), np.minimum(bounds[row + 1], start + 2 * size)
    order = np.lexsort((low, item, row))
    row, item, low, high = row[order], item[order], low[order], high[order]
    # Each row and item gets positions of its own, past those of the pair before it.
    shift = np.cumsum((np.diff(row, prepend=row[:1]) != 0) | (np.diff(item, prepend=item[:1]) != 0)) * (bounds[-1] + 1)
    reach = np.maximum.accumulate(high + shift)
    first = np.flatnonzero(np.concatenate([[True], (low + shift)[1:] > reach[:-1]])[: len(row)])
    last = np.append(first[1:], len(row))[: len(first)] - 1
    return zip(row[first].tolist(), item[first].tolist(), low[first].tolist(), (reach - shift)[last].tolist())


def _aligned(words, bounds, row, at, seed, items, least_score, ids, first) -> list[tuple]:
    """Align each document and item once for every stretch of the text where their seeds lie."""
    best: dict[tuple[int, int], tuple] = {}
    for r, item, low, high in _stretches(bounds, row, at, seed, np.array([len(w) for w in items.words])):
        region, sought = words[low:high], items.words[item]
        size = len(sought)
        if np.isin(sought, region).sum() / size < least_score:  # the score if all these words were in order
            continue
        score, end = align(region, sought)
        share = score / (MATCH * size)
        if share >= least_score and share > best.get((r, item), (0,))[0]:
            start = max(low, low + end - size)
            best[r, item] = share, int(start - bounds[r]), int(low + end - start)
    return [(*ids[first + r], None if items.ids[item] < 0 else int(items.ids[item]), *found) for (r, item), found in best.items()]


def contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains.

    Returns ``doc_id``, ``item_id``, ``score`` (share of the item's own score,
    up to 1) and where it stands: ``first_word`` and ``n_words``.
    """
    return _contaminated(docs, benchmark, least_score).drop("digest")


def _contaminated(docs: DataFrame, benchmark: DataFrame, least_score: float) -> DataFrame:
    """The pairs with the digest of the document's text."""
    found = []
    for block in _blocks(benchmark):
        items = docs.sparkSession.sparkContext.broadcast(_Items(block))
        found.append(staged(_matches(docs, items, least_score), "benchmark-matches"))
        items.destroy()
    if not found:
        return docs.sparkSession.createDataFrame([], _HITS)
    return reduce(DataFrame.unionByName, found)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    return drop_documents(docs, _contaminated(docs, benchmark, LEAST_SCORE), _digest())

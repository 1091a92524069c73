"""Runs of lines that stand earlier in the corpus, found by winnowing.

A run is as many lines in a row as agree with an earlier place. It is deleted
when it weighs ``LEAST_WEIGHT`` or more: three words of prose, or thirty of code,
which repeats short lines such as ``} else {`` by design.

A window is the fewest lines from some line on, or up to it, that weigh enough. Of
each window the line with the smallest hash is selected, so places that share a run share a selected
line. Selected lines are joined by their hash; one that stands nowhere else ends
there. Around the others, matches are extended to both sides, window by window,
as far as the lines agree with an earlier place. The windows that agree cover a
run exactly, whichever earlier places they agree with, so no pairs of places are
formed and a common line costs no more than a rare one. Lines are compared by
128 bits of hash.

Earlier means a smaller ``doc_id``, or the same document further up. Blank lines
are skipped when runs are compared and always stay. Null texts count as empty,
null ids as smaller than any other. Rows that repeat both id and text are one
document: they have equal results.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import MISSING_ID, staged, whole_text

LEAST_WEIGHT = 30
PROSE_WORD, CODE_WORD = 10, 1

# Thai, Lao, Burmese, Khmer, Japanese and Chinese put no spaces between words: each character counts as one.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")
# Brackets and operators, calls, imports, and the heads of indented blocks.
_CODE = re.compile(r"[{}\[\]=<>;]|\w\(|^\s*(?:import |from \S+ import |(?:def|class|for|while|if|elif|with|except)\b.*:\s*$)")
_WINDOW = "doc long, hash long, line long, at int, run long, check long, start int, size int"


def _lines(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip()]


def _weight(line: str) -> int:
    """What a line counts towards a run, at most ``LEAST_WEIGHT``."""
    each = CODE_WORD if _CODE.search(line) else PROSE_WORD
    most = LEAST_WEIGHT // each
    n = len(line.split(None, most)[:most])
    if n < most and not line.isascii():
        n = min(max(n, len(_UNSPACED.findall(line))), most)
    return n * each


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def _run_hashes(lines: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A hash of the ``size`` lines from each ``start`` on, in order."""
    run = np.zeros(len(start), dtype=np.uint64)
    for i in range(size.max(initial=0)):
        longer = np.flatnonzero(size > i)
        run[longer] = _mixed(run[longer] + lines[start[longer] + i])
    return run


def _selected(lines: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The position of the smallest hash of each window, of equal ones the last."""
    n = len(lines)
    order = np.unique(lines, return_inverse=True)[1].astype(np.int64) * n + np.arange(n - 1, -1, -1)
    bounds = np.stack([start, end], axis=1).ravel()
    return n - 1 - np.minimum.reduceat(np.append(order, 0), bounds)[::2] % n


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All windows of the texts, each with its selected line."""
    for batch in batches:
        texts = [_lines(t.as_py()) for t in batch.column("text")]
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        digests = b"".join(xxhash.xxh3_128_digest(line) for t in texts for line in t)
        lines, checks = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2).T
        weight = np.concatenate([[0], np.cumsum([_weight(line) for t in texts for line in t], dtype=np.int64)])
        row = np.repeat(np.arange(len(texts)), sizes)
        first = np.cumsum(sizes) - sizes
        # From every line the fewest lines after it, and the fewest before it, that weigh enough together with it.
        start = np.concatenate([np.arange(len(lines)), np.searchsorted(weight, weight[1:] - LEAST_WEIGHT, side="right") - 1])
        end = np.concatenate([np.searchsorted(weight, weight[:-1] + LEAST_WEIGHT), np.arange(1, len(lines) + 1)])
        inside = (start >= np.tile(first[row], 2)) & (end <= np.tile((first + sizes)[row], 2))
        start, end = np.unique(np.stack([start[inside], end[inside]]), axis=1)
        at = _selected(lines, start, end) if len(start) else start
        of = row[start]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc").take(pa.array(of)), batch.column("hash").take(pa.array(of)),
             pa.array(lines[at].view(np.int64)), pa.array((at - first[of]).astype(np.int32)),
             pa.array(_run_hashes(lines, start, end - start).view(np.int64)),
             pa.array(_run_hashes(checks, start, end - start).view(np.int64)),
             pa.array((start - first[of]).astype(np.int32)), pa.array((end - start).astype(np.int32))],
            ["doc", "hash", "line", "at", "run", "check", "start", "size"])


def _keyed(docs: DataFrame) -> DataFrame:
    text = whole_text(F.col("text"))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)).alias("doc"),
                       F.xxhash64(text).alias("hash"), text.alias("text"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Lines that stand earlier too: ``doc``, ``hash`` of its text, ``start`` and ``size`` in lines. Places may overlap."""
    # Each side of a join is staged, so that Spark can split it where one line is very common.
    windows = staged(_keyed(docs).mapInArrow(_windows, _WINDOW), "line-windows")
    selected = F.struct("doc", "hash", "at")
    shared = staged(windows.groupBy("line").agg(F.min(selected).alias("low"), F.max(selected).alias("high"))
                    .filter("low < high").select("line"), "shared-lines")
    matches = staged(windows.join(shared, "line", "left_semi").drop("line", "at"), "line-matches")
    place = F.struct("doc", "hash", "start")
    earliest = staged(matches.groupBy("run", "check").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                      .filter("low < high").drop("high"), "first-lines")
    return matches.join(earliest, ["run", "check"]).filter(place > F.col("low")).select("doc", "hash", "start", "size").distinct()


def _without(text: str, starts: list[int] | None, sizes: list[int] | None) -> tuple[int, int, str]:
    gone = {i for start, size in zip(starts or [], sizes or []) for i in range(start, start + size)}
    kept, n = [], 0
    for line in text.split("\n"):
        if not line.strip():
            kept.append(line)
            continue
        if n not in gone:
            kept.append(line)
        n += 1
    return n, len(gone), "\n".join(kept)


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Every document with ``n_lines`` (not blank), ``n_removed`` and the remaining ``text``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc", "text", "starts", "sizes")))
            out = [(None if doc == MISSING_ID else doc, *_without(text, starts, sizes)) for doc, text, starts, sizes in rows]
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 4, kinds)],
                                             ["doc_id", "n_lines", "n_removed", "text"])

    places = repeated_runs(docs).groupBy("doc", "hash").agg(F.collect_list("start").alias("starts"), F.collect_list("size").alias("sizes"))
    return (_keyed(docs).join(places, ["doc", "hash"], "left")
            .mapInArrow(cut, "doc_id long, n_lines long, n_removed long, text string"))

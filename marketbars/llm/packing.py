"""Best-fit packing of documents into sequences of a fixed number of tokens.

A document longer than a sequence is cut into whole sequences, a shorter first
piece leading; no other document is cut. The pieces are sorted by length. Then,
longest first, all pieces of one length go out together: each takes the
tightest gap that still holds it (the successor of its length among the gaps),
pieces that want the same gap are served in rank order, the gaps shrink, and the
next length follows. What finds no gap opens new sequences.

Gaps and lengths are whole numbers up to the sequence length, so equal ones are
matched as runs: the plan has a size set by the sequence length, not by the
corpus. Spark sorts and ranks the pieces and looks each one up in the plan.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import lean, staged
from marketbars.llm.tokens import SharedEncoder, text_parts

SEQUENCE = 2048
_TEXT_BYTES = 2**22  # of text encoded at once; a worker keeps the memory it once took for them


def text_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int = SEQUENCE) -> DataFrame:
    """The pieces of every document: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    ``definition`` is the content of a tokenizer file; every document ends with
    ``end_id``. A null text counts as empty and gives one piece of one token.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedEncoder(definition))  # one vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in text_parts(batch, _TEXT_BYTES)):
            out = []
            ids, bounds = shared.value.encode_all(part.column(1))
            ids, bounds = np.insert(ids, bounds[1:], end_id), (bounds + np.arange(len(bounds))).tolist()
            for doc_id, begin, after in zip(part.column(0).to_pylist(), bounds, bounds[1:]):
                n = after - begin
                stops = [*range((n - 1) % capacity + 1, n, capacity), n]
                for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
                    out.append((doc_id, piece, start, stop - start, zlib.crc32(ids[begin + start: begin + stop])))
            columns = list(zip(*out)) or [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lean(cut), "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as runs ordered by length and rank.

    A run serves the pieces of ``length`` from rank ``first`` on: ``each`` at a
    time share a sequence, beginning with number ``sequence`` at ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of (first sequence, sequences)
    sizes: list[int] = []  # gaps in use, ascending
    plan, opened = [], 0

    def add(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                bisect.insort(sizes, gap)
                gaps[gap] = []
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                first, number = opened, -(-left // (capacity // length))
                gap, opened = capacity, opened + number
            else:
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            each = gap // length
            full, rest = min(number, left // each), 0
            if full < number:
                rest = left - full * each
            plan.append((length, rank, each, first, capacity - gap))
            add(gap - each * length, first, full)
            if rest:
                add(gap - rest * length, first + full, 1)
            if gap < capacity:
                add(gap, first + full + (rest > 0), number - full - (rest > 0))
            rank += full * each + rest
            left -= full * each + rest
    return np.array(sorted(plan), dtype=[(name, "<i8") for name in ("length", "first", "each", "sequence", "offset")])


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, counted from 0 among the pieces of the same length.

    The pieces are range-sorted, so a length shared by very many of them spreads
    over several tasks; each task ranks its own, and the counts of the tasks
    before it are added.
    """
    pieces = staged(pieces, "pieces")  # sorting by range reads its input twice
    ordered = staged(pieces.repartitionByRange("length", "doc_id", "piece").sortWithinPartitions("length", "doc_id", "piece")
                     .withColumn("place", F.monotonically_increasing_id()), "pieces-by-length")
    spans = (ordered.groupBy("length", F.shiftright("place", 33).alias("task"))
             .agg(F.min("place").alias("low"), F.count("*").alias("n"))
             .toPandas().sort_values(["length", "task"]))  # a row for each length and for each task at most
    before = (spans.groupby("length")["n"].cumsum() - spans["n"]).to_numpy()
    shared = ordered.sparkSession.sparkContext.broadcast((spans["low"].to_numpy(), before))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, before = shared.value
        by_place = np.argsort(low)
        for batch in batches:
            place = batch.column("place").to_numpy()
            at = by_place[np.searchsorted(low[by_place], place, side="right") - 1]
            yield batch.drop_columns("place").append_column("rank", pa.array(before[at] + place - low[at]))

    return ordered.mapInArrow(lean(rank), "doc_id long, piece int, start long, length long, ids_crc32 long, rank long")


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` (see :func:`text_pieces`) with ``sequence_id`` and ``offset``, the place in the sequence."""
    ranked = ranked_by_length(pieces)
    counts = {r["length"]: r["n"] for r in  # a row for each length, up to the capacity
              ranked.groupBy("length").agg(F.count("*").alias("n")).collect()}
    shared = pieces.sparkSession.sparkContext.broadcast(best_fit_plan(counts, capacity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs["length"] * 2**48 + runs["first"]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            run = runs[np.searchsorted(keys, length * 2**48 + rank, side="right") - 1]
            nth = rank - run["first"]
            yield (batch.drop_columns("rank").append_column("sequence_id", pa.array(run["sequence"] + nth // run["each"]))
                   .append_column("offset", pa.array(run["offset"] + nth % run["each"] * length)))

    return ranked.mapInArrow(lean(place), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

"""Passages that also stand in an earlier document, found at any byte offset.

A byte goes when a string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller id. Comparing every suffix of a corpus would shuffle it
fifty times over, so suffixes are compared from a cover sample: of the ``GRAM``
-byte strings inside any ``LENGTH`` bytes, the one with the smallest hash is
sampled (about one position in 17). Equal strings sample the same offset, so
they always meet.

1. Each sampled position stands for the run of strings that chose it, with a
   hash of all the bytes they cover. Suffixes with the same sampled gram lie in
   one bucket, and buckets are sorted one at a time. A run whose bytes all occur
   in an earlier document is covered whole.
2. At the ends of shared passages only some strings of a run are equal to those
   of another. Neighbouring strings share most of their bytes: where another
   document has these bytes too, the strings are compared one by one in the same way.

Before the shuffle each task keeps only the earliest of equal runs, so a passage
in very many documents reaches its bucket once for each task. Buckets hold
about ``BUCKET_BYTES`` of text each, whatever the size of the corpus. A gram that
stands in very many different passages would overfill its bucket: its runs are
spread by all their bytes instead, which still brings equal ones together, and
all others of them go on to step 2. A sample of the documents shows which grams
these are; it decides where runs are compared, never whether.

Null texts count as empty, null ids as smaller than any other. Rows that repeat
an id never remove bytes of each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import MISSING_ID, free_finished_shuffles, staged, whole_text

LENGTH = 50
GRAM = 16
BUCKET_BYTES = 12_000_000
BUCKET_STRINGS = 1_500_000
# Grams are counted in slots, one for each SLOT_BYTES of text, over one document in SAMPLED.
SLOT_BYTES = 1 << 19
SAMPLED = 16
COMMON = 8 * SLOT_BYTES // 17  # runs in a slot: eight times the usual number
_SLICE = 1 << 19
_RUNS_AT_ONCE = 400_000
_TAG = 0xFFFFFF  # bits of the text's checksum that tell apart rows with the same id
_M = np.uint64(0x9E3779B97F4A7C15)
_AT = np.uint64((1 << 24) - 1)

# The strings of a run fall into parts by how many bytes they have before the gram, NEAR such numbers to a part. For
# each part a run keeps 12 bits: a hash of the bytes that all strings of the part share, or 0 if it has no string there.
NEAR = 7
PARTS = (LENGTH - GRAM + NEAR) // NEAR
_SHARED = LENGTH - NEAR + 1

_FIELDS = [("key", "<u8"), ("rest", "<u8"), ("shared", "<u8"), ("doc", "<i8"), ("tag", "<u4"), ("start", "<i8"), ("span", "u1"),
           ("gram_at", "u1")]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M
    return h ^ (h >> np.uint64(29))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64))


def _joined(h: np.ndarray, n: int) -> np.ndarray:
    """Hashes of 2n bytes at each position, from those of n bytes."""
    return _mix(h[:-n] * _M + h[n:])


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of the GRAM bytes that start at each position."""
    return _joined(_joined(_joined(_joined(_BYTES[data], 1), 2), 4), 8)


def _hash_at(gram: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from each place ``at``, from those of the grams that cover them."""
    out = gram[at]
    for ahead in [*range(GRAM, size - GRAM, GRAM), size - GRAM]:
        out = _mix(out * _M + gram[at + ahead])
    return out


def _slices(rows: Iterable[tuple[int, int, bytes]]) -> Iterator[list[tuple[int, int, int, bytes]]]:
    """Batches of (doc, tag, offset, bytes) of about _SLICE bytes; long texts overlap by a string less one byte."""
    batch, size = [], 0
    for doc, tag, text in rows:
        for at in range(0, max(len(text) - LENGTH + 1, 0), _SLICE):
            part = text[at: at + _SLICE + LENGTH - 1]
            batch.append((doc, tag, at, part))
            size += len(part)
            if size >= _SLICE:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def _strings(batch: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all grams, the starts of the strings that lie in one text, and the text of each."""
    sizes = np.array([len(b[3]) for b in batch])
    first = np.cumsum(sizes) - sizes
    n = sizes - LENGTH + 1
    own = np.repeat(np.arange(len(batch)), n)
    starts = np.arange(len(own)) + (first - np.cumsum(n) + n)[own]
    return _grams(np.frombuffer(b"".join(b[3] for b in batch), dtype=np.uint8)), starts, own


def _table(batch: list, own: np.ndarray, starts: np.ndarray, key: np.ndarray, rest, shared, span, gram_at) -> np.ndarray:
    sizes = np.array([len(b[3]) for b in batch])
    out = np.empty(len(own), dtype=_FIELDS)
    out["key"], out["rest"], out["shared"], out["span"], out["gram_at"] = key, rest, shared, span, gram_at
    out["doc"] = np.array([b[0] for b in batch], dtype=np.int64)[own]
    out["tag"] = np.array([b[1] for b in batch], dtype=np.uint32)[own]
    out["start"] = starts - (np.cumsum(sizes) - sizes)[own] + np.array([b[2] for b in batch], dtype=np.int64)[own]
    return out


def _runs(batch: list[tuple[int, int, int, bytes]]) -> np.ndarray:
    """The runs of strings that chose the same sampled gram."""
    gram, starts, own = _strings(batch)
    least = (gram * _M) & ~_AT | np.arange(len(gram), dtype=np.uint64)
    width, window = 1, LENGTH - GRAM + 1
    while 2 * width <= window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    more = window - width
    chosen = (np.minimum(least[: len(least) - more], least[more:])[starts] & _AT).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (own[1:] != own[:-1])]))
    last = np.concatenate([new[1:], [len(starts)]]) - 1
    span, chosen = last - new, chosen[new]
    gram_at = chosen - starts[new]
    rest = _mix(_hash_at(gram, starts[new], LENGTH) * _M + _hash_at(gram, starts[last], LENGTH) + span.astype(np.uint64))
    shared = np.zeros(len(new), dtype=np.uint64)
    for part in range(PARTS):
        has = np.flatnonzero((gram_at >= part * NEAR) & (gram_at - span < (part + 1) * NEAR))
        bits = _hash_at(gram, chosen[has] - part * NEAR, _SHARED) % np.uint64(4095) + np.uint64(1)
        shared[has] |= bits << np.uint64(12 * part)
    return _table(batch, own[new], starts[new], gram[chosen], rest, shared, span, gram_at)


def _each_string(batch: list[tuple[int, int, int, bytes]]) -> np.ndarray:
    gram, starts, own = _strings(batch)
    return _table(batch, own, starts, _hash_at(gram, starts, LENGTH), 0, 0, 0, 0)


def _bytes_hash(runs: np.ndarray) -> np.ndarray:
    return _mix(runs["key"] + runs["rest"] * _M)


def _documents(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, the smallest and the largest document among the rows with its key."""
    if not len(keys):
        return doc, doc
    order = np.argsort(keys)
    keys, doc = keys[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    size = np.diff(np.append(first, len(keys)))
    least, most = np.empty_like(doc), np.empty_like(doc)
    least[order] = np.repeat(np.minimum.reduceat(doc, first), size)
    most[order] = np.repeat(np.maximum.reduceat(doc, first), size)
    return least, most


def _packed(runs: np.ndarray) -> bytes:
    """Fields one after another, each byte of a field together: small numbers leave rows of zeros to compress."""
    return b"".join(np.ascontiguousarray(runs[name]).view(np.uint8).reshape(len(runs), -1).T.tobytes() for name, _ in _FIELDS)


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """The runs of all values of a column, each read where it lies, so that a bucket is held once."""
    size = np.dtype(_FIELDS).itemsize
    out, first = np.empty(sum(len(value.as_buffer()) for value in column) // size, dtype=_FIELDS), 0
    for value in column:
        data, at = value.as_buffer(), 0
        n = len(data) // size
        for name, kind in _FIELDS:
            width = np.dtype(kind).itemsize
            out[name][first: first + n] = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n).T.copy().view(kind).reshape(-1)
            at += n * width
        first += n
    return out


class _CommonGrams:
    """The slots of grams that stand in very many places, one bit for each slot."""

    def __init__(self, slots: int, common: list[int]):
        marks = np.zeros(slots, dtype=bool)
        marks[common] = True
        self.slots, self.bits = slots, np.packbits(marks, bitorder="little")

    def among(self, grams: np.ndarray) -> np.ndarray:
        slot = (grams % np.uint64(self.slots)).astype(np.int64)
        return self.bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1 > 0


def _common_grams(keyed: DataFrame, total: int) -> _CommonGrams:
    slots = 1 + total // SLOT_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in map(_runs, _slices(_texts(batches))):
            slot, n = np.unique(runs["key"] % np.uint64(slots), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int64)), pa.array(n)], ["slot", "n"])

    sample = keyed.filter(F.pmod(F.xxhash64("doc", "tag"), F.lit(SAMPLED)) == 0)
    counts = sample.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    return _CommonGrams(slots, [r.slot for r in counts.filter(F.col("n") * SAMPLED > COMMON).select("slot").collect()])


_BUCKETED = "bucket int, data binary"


def _deal(batches: Iterator[np.ndarray], buckets: int, common: _CommonGrams) -> Iterator[pa.RecordBatch]:
    """Runs by bucket. Of equal runs in one task only those of the earliest document
    go to the bucket of their gram; the others are covered and pass in bucket -1."""
    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.concatenate(held)
        same = _bytes_hash(runs)
        later = runs["doc"] > _documents(same, runs["doc"])[0]
        meet = np.where(common.among(runs["key"]), same, runs["key"])
        bucket = np.where(later, -1, (meet % np.uint64(buckets)).astype(np.int64))
        for name in ("key", "rest", "shared"):
            runs[name][later] = 0  # no longer compared
        order = np.argsort(bucket, kind="stable")  # neighbours of one text stay together and compress well
        bucket, runs = bucket[order], runs[order]
        cuts = np.flatnonzero(np.diff(bucket, prepend=-2))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[cuts].astype(np.int32)), pa.array(map(_packed, np.split(runs, cuts[1:])), pa.binary())], ["bucket", "data"])

    held, size = [], 0
    for runs in batches:
        held.append(runs)
        size += len(runs)
        if size >= _RUNS_AT_ONCE:
            yield flush(held)
            held, size = [], 0
    if size:
        yield flush(held)


_FOUND = "doc long, tag int, start long, span int, whole boolean"


def _found(runs: np.ndarray, whole: np.ndarray) -> pa.Table:
    return pa.table({"doc": runs["doc"], "tag": runs["tag"].astype(np.int32), "start": runs["start"],
                     "span": runs["span"].astype(np.int32), "whole": whole})


def _strings_to_compare(runs: np.ndarray, common: _CommonGrams) -> np.ndarray:
    """The parts of each run whose strings may also stand in another document's run.

    Common grams count as meeting one, since their runs lie in many buckets.
    """
    spread = common.among(runs["key"])
    least, most = _documents(runs["key"], runs["doc"])
    runs, spread = runs[(least < most) | spread], spread[(least < most) | spread]
    low, high = np.full(len(runs), LENGTH), np.full(len(runs), -1)
    for part in range(PARTS):
        bits = runs["shared"] >> np.uint64(12 * part) & np.uint64(0xFFF)
        has = np.flatnonzero(bits)
        least, most = _documents(_mix(runs["key"][has] + bits[has] * _M), runs["doc"][has])
        meets = has[(least < most) | spread[has]]
        # A string with more bytes before its gram starts sooner.
        gram_at = runs["gram_at"][meets].astype(np.int64)
        low[meets] = np.maximum(gram_at - (part + 1) * NEAR + 1, 0)
        high[meets] = np.maximum(high[meets], np.minimum(gram_at - part * NEAR, runs["span"][meets]))
    kept = high >= 0
    runs, low, high = runs[kept], low[kept], high[kept]
    runs["start"] += low
    runs["span"] = high - low
    return runs


def _settle(table: pa.Table, common: _CommonGrams) -> pa.Table:
    """Of one bucket: runs covered by an earlier document, and those that may be in part."""
    runs = _unpacked(table.column("data"))
    if table.column("bucket")[0].as_py() < 0:
        return _found(runs, np.ones(len(runs), dtype=bool))
    whole = runs["doc"] > _documents(_bytes_hash(runs), runs["doc"])[0]
    # The earliest of equal runs stands for all of them from here on.
    partly = _strings_to_compare(runs[~whole], common)
    return pa.concat_tables([_found(runs[whole], np.ones(whole.sum(), dtype=bool)), _found(partly, np.zeros(len(partly), dtype=bool))])


def _compared(dealt: DataFrame, name: str, common: Broadcast[_CommonGrams]) -> DataFrame:
    """Settle the buckets, those of runs settled inside their task spread over all tasks."""
    keyed = dealt.withColumn("part", F.when(F.col("bucket") < 0, F.xxhash64("data")).otherwise(0))
    settle = lambda table: _settle(table, common.value)
    return staged(keyed.groupBy("bucket", "part").applyInArrow(settle, _FOUND), name)


def _keyed(docs: DataFrame) -> DataFrame:
    text = whole_text(F.col("text"))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID)).alias("doc"),
                       F.crc32(text).bitwiseAND(_TAG).cast("int").alias("tag"), text.alias("text"))


def _with_places(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    places = found.groupBy("doc", "tag").agg(F.collect_list("start").alias("starts"), F.collect_list("span").alias("spans"))
    return _keyed(docs).join(places, ["doc", "tag"], how).select("doc", "tag", "text", "starts", "spans")


def _rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            yield from zip(*(batch.slice(at, 256).column(n).to_pylist() for n in names))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, bytes]]:
    return ((doc, tag, text.encode()) for doc, tag, text in _rows(batches, "doc", "tag", "text"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """Where strings start that also start in an earlier document.

    ``span + 1`` strings in a row from byte ``start`` of document ``doc``; ``tag``
    tells apart texts that share an id.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES
    common = spark.sparkContext.broadcast(_common_grams(_keyed(docs), total))  # a bit for each SLOT_BYTES: 24 MB at 100 TB
    none = spark.sparkContext.broadcast(_CommonGrams(1, []))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _deal(map(_runs, _slices(_texts(batches))), buckets, common.value)

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[list]:
            batch, size = [], 0
            for doc, tag, text, starts, spans in _rows(batches, "doc", "tag", "text", "starts", "spans"):
                data = text.encode()
                for start, span in zip(starts, spans):
                    batch.append((doc, tag, start, data[start: start + span + LENGTH]))
                    size += span + LENGTH
                    if size >= _SLICE:
                        yield batch
                        batch, size = [], 0
            if batch:
                yield batch
        yield from _deal(map(_each_string, parts()), string_buckets, none.value)

    runs = _compared(_keyed(docs).mapInArrow(sample, _BUCKETED), "repeated-runs", common)
    free_finished_shuffles(spark)
    strings = runs.filter("NOT whole").agg(F.sum(F.col("span") + 1)).first()[0] or 0
    string_buckets = 1 + strings // BUCKET_STRINGS
    partly = _with_places(docs, runs.filter("NOT whole"), "inner")
    strings = _compared(partly.mapInArrow(ends, _BUCKETED), "repeated-strings", none)
    free_finished_shuffles(spark)
    return runs.filter("whole").unionByName(strings.filter("whole")).drop("whole")


def without_repeats(data: bytes, starts: list[int] | None, spans: list[int] | None) -> tuple[bytes, int]:
    """The bytes outside all strings at the given places, and the number of runs cut out."""
    if not starts:
        return data, 0
    edge = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, np.add(starts, spans) + LENGTH, -1)
    gone = np.cumsum(edge[:-1]) > 0
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the passages of earlier ones.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs cut out),
    ``kept_sha256`` and ``kept``, the remaining bytes: a cut may part the bytes
    of one character.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, text, starts, spans in _rows([batch], "doc", "text", "starts", "spans"):
                data = text.encode()
                kept, n = without_repeats(data, starts, spans)
                out.append((None if doc == MISSING_ID else doc, len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest(), kept))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 6, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return _with_places(docs, repeated_places(docs), "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")

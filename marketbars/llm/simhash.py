"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints at most ``RADIUS`` bits apart agree on at least two of five parts,
so each is filed under its ten pairs of parts and compared inside those files
only. A file that holds many fingerprints is dealt out in chunks, and every two
chunks meet in a group of bounded size; no link is lost.

Inside a group the fingerprints lie in bit planes: one row of bits for each of
the 64 positions. XOR with the same planes shifted by d places compares every
fingerprint with the one d places on. Carry-save adders count the differing
planes for 64 pairs in each machine word, and the planes that remain are skipped
as soon as every pair differs too much.

Null and empty texts have no words and the fingerprint 0, and link like any
other. Null ids are left out of links and are their own component; rows that
repeat an id are one node, with the fingerprint of each row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import keep_documents, lean, staged
from marketbars.llm.components import components

RADIUS = 3
SHINGLE_WORDS = 3
SEED = 42
# (first bit, bits) of the parts; two of them agree when no more than three bits differ.
PARTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
CHUNK = 1024
_PLANES_AT_ONCE = 16
_PRINTS_AT_ONCE = 1 << 16  # their bit planes take 64 bytes each while they are built


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: each bit as in most hashes of its word shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 2**16):
        bits = np.unpackbits(hashes[at: at + 2**16].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lean(compute), "doc_id long, bits long")


def _add(x: tuple, y: tuple) -> tuple:
    """Sum of two counters held as bit rows: ones, twos, and whether four was reached."""
    ones, carry = x[0] ^ y[0], x[0] & y[0]
    either = x[1] ^ y[1]
    return ones, either ^ carry, x[2] | y[2] | (x[1] & y[1]) | (carry & either)


def _differences(planes: np.ndarray, radius: int) -> np.ndarray:
    """Bits of the columns with at most ``radius`` (up to 3) ones among all rows of ``planes``."""
    total = None
    for at in range(0, len(planes), _PLANES_AT_ONCE):
        rows = planes[at: at + _PLANES_AT_ONCE]
        count = (rows, np.zeros_like(rows), np.zeros_like(rows))
        while len(count[0]) > 1:
            half = len(count[0]) // 2
            count = _add(tuple(c[:half] for c in count), tuple(c[half:] for c in count))
        total = count if total is None else _add(total, count)
        over = total[2] | {3: total[2], 2: total[0] & total[1], 1: total[1], 0: total[0] | total[1]}[radius]
        if (over == 0xFFFFFFFFFFFFFFFF).all():
            break
    return ~over[0]


def close_pairs(prints: np.ndarray, group: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the fingerprints of one group that differ in at most ``radius`` bits.

    ``group`` numbers each fingerprint's group; groups lie together, largest first.
    """
    sizes = np.bincount(group)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    words = -(-len(prints) // 64)
    bits = np.zeros((64, (words + 1) * 64), dtype=np.uint8)
    bits[:, : len(prints)] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    planes = np.packbits(bits, axis=1, bitorder="little").view("<u8")
    for d in range(1, int(sizes.max(initial=0))):
        n = int(sizes[sizes > d].sum())  # groups with a fingerprint d places on lie in front
        used, skip, shift = -(-n // 64), d // 64, np.uint64(d % 64)
        ahead = np.zeros((64, used + 1), dtype=np.uint64)
        have = planes[:, skip: skip + used + 1]
        ahead[:, : have.shape[1]] = have
        moved = ahead[:, :used] >> shift
        if shift:
            moved |= ahead[:, 1:] << np.uint64(64 - int(shift))
        close = _differences(planes[:, :used] ^ moved, radius)
        if close.any():
            at = np.flatnonzero(np.unpackbits(close.view(np.uint8), bitorder="little")[: min(n, len(prints) - d)])
            at = at[group[at] == group[at + d]]
            left.append(at)
            right.append(at + d)
    return np.concatenate(left), np.concatenate(right)


def _local_roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` positions the smallest one that it reaches over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of each group to its local roots: as many as fingerprints at most."""
    for batch in batches:
        members = batch.column("members")
        sizes = np.diff(members.offsets.to_numpy())
        flat = members.flatten()
        bits, node = (flat.field(i).to_numpy() for i in range(2))
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        block = np.cumsum(sizes[order]) // _PRINTS_AT_ONCE
        for groups in np.split(order, np.flatnonzero(np.diff(block)) + 1):
            at = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in groups] or [np.empty(0, np.int64)])
            nodes = node[at]
            root = _local_roots(len(at), *close_pairs(bits[at].view(np.uint64), np.repeat(np.arange(len(groups)), sizes[groups])))
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])


def links(prints: DataFrame) -> DataFrame:
    """``a`` and ``b``: links that connect all fingerprints (``bits``, ``node``) within the radius."""
    part = [F.shiftrightunsigned("bits", low).bitwiseAND((1 << n) - 1) for low, n in PARTS]
    files = [F.struct(F.lit(5 * i + j).alias("file"), (part[i] * 2**13 + part[j]).alias("value"))
             for i in range(5) for j in range(i + 1, 5)]
    filed = staged(prints.select("bits", "node", F.inline(F.array(*files))), "filed-fingerprints")
    shared = (filed.groupBy("file", "value").count().filter("count > 1")
              .select("file", "value", F.ceil(F.col("count") / CHUNK).cast("int").alias("chunks")))
    dealt = (filed.join(shared, ["file", "value"])
             .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("chunks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}))
    groups = dealt.groupBy("file", "value", "first", "second").agg(F.collect_list(F.struct("bits", "node")).alias("members"))
    return groups.select("members").mapInArrow(lean(_compare), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Every document's ``fingerprint`` (hex) and ``component_id``, the smallest id it reaches over links."""
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    same = staged(prints.filter("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    roots = components(links(same))
    classes = (same.join(roots, "node", "left")
               .select("bits", F.coalesce("root", "node").alias("component_id")))
    return (prints.join(classes, "bits", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that have the smallest id of their near-duplicates, with all their columns."""
    found = near_duplicates(docs)
    return keep_documents(docs, found.filter(F.col("component_id").eqNullSafe(F.col("doc_id"))))

"""Near-duplicate texts: those that share at least four fifths of their word shingles.

A text is the set of its distinct runs of two words. Texts with equal sets are one
from then on. Each set gets a signature of ``CHUNKS * VALUES`` min-hashes, cut to 16
bits each; two sets agree in a min-hash as often as they overlap.

Signatures are searched by pigeonhole: if two of them differ in fewer than
``2 * CHUNKS`` values, they differ in at most one value of some chunk. So every
signature is filed under each of its chunks with each value left out in turn, and
all pairs within that distance share a file. Pairs found this way are confirmed on
their full sets, so no link is wrong.

Files can be large, since a group of near copies shares many. Not all pairs of a
file are looked at: first every set in it is compared with its first one. Where
sets of a file are still unconnected after that, those apart from the first one are
compared with all others, in groups of bounded size: by their signatures, and where
these are near, on their full sets. A pair that shares several files is looked at in
one of them. Pairs that are connected already add nothing to the result and are
passed over, and a set needs only one link to another component.

Sets that overlap by exactly four fifths share no file about once in 200,000 pairs,
others less often. Null and blank texts have no words and link with nothing. Null
ids are left out of links; rows that repeat an id are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import staged
from marketbars.llm.components import components
from marketbars.llm.wordhash import NOT_SPACE, mixed, ngram_hashes, text_batches, word_hashes

LEAST_SHARED = 80  # percent
CHUNKS = 9
VALUES = 5
# Sets that overlap by LEAST_SHARED differ in more values than this once in a million pairs.
FARTHEST = 23
# Sets that ask and are asked in one group, and the shingles that those on either side may hold.
_ASKING, _ASKED = 256, 4096
_SHINGLES = 1 << 20

_SEEDS = mixed(np.arange(1, CHUNKS * VALUES + 1, dtype=np.uint64) << np.uint64(20))


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of all texts in a row, in order for each text, and their number by text.

    A text of one word has that word as its only shingle.
    """
    words, sizes = word_hashes(texts, NOT_SPACE)
    row = np.repeat(np.arange(len(texts)), sizes)
    pairs = ngram_hashes(words, 2)
    inside = row[1:] == row[:-1]
    single = np.flatnonzero(sizes == 1)
    first = np.concatenate([[0], np.cumsum(sizes)])[single]
    hashes = np.concatenate([pairs[inside[: len(pairs)]], mixed(words[first] + np.uint64(1))])
    rows = np.concatenate([row[:-1][inside], single])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], np.bincount(rows[new], minlength=len(texts))


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """16-bit min-hashes of each set, one row per set; none of the sets is empty."""
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    return np.column_stack([np.minimum.reduceat(mixed(hashes ^ seed), starts).astype(np.uint16) for seed in _SEEDS])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in text_batches(batch.column(1).to_pylist()):
            hashes, sizes = shingle_sets(part)
            ends = np.cumsum(sizes)
            full = np.flatnonzero(sizes)
            signature, digest = [None] * len(part), [None] * len(part)
            if len(full):
                for i, values in zip(full, signatures(hashes, sizes[full])):
                    signature[i] = values.tobytes()
                    digest[i] = xxhash.xxh3_128_digest(hashes[ends[i] - sizes[i]: ends[i]].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(part)), pa.array(sizes, pa.int64()), pa.array(digest, pa.binary()), pa.array(signature, pa.binary())],
                ["doc_id", "n_shingles", "digest", "signature"])


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``file``, ``value`` and ``node``: each chunk of each signature with one value left out."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, CHUNKS, VALUES)
        left = [np.ascontiguousarray(np.delete(values, i, axis=2)).view(np.uint64)[..., 0] for i in range(VALUES)]
        value = np.stack(left, axis=2).reshape(-1)
        file = np.tile(np.arange(CHUNKS * VALUES, dtype=np.int16), len(values))
        node = np.repeat(batch.column(0).to_numpy(), CHUNKS * VALUES)
        yield pa.RecordBatch.from_arrays([pa.array(file), pa.array(value.view(np.int64)), pa.array(node)], ["file", "value", "node"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, part in text_batches(batch.column(1).to_pylist()):
            hashes, sizes = shingle_sets(part)
            sets = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(part)), sets], ["node", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a`` and ``b`` whose sets overlap enough."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    sizes = [F.size("set_a"), F.size("set_b")]
    # The smaller set must be large enough to make up the share of the larger one by itself.
    possible = F.least(*sizes) * 100 >= F.greatest(*sizes) * LEAST_SHARED
    return pairs.filter(F.when(possible, shared * 100 >= (sizes[0] + sizes[1] - shared) * LEAST_SHARED)).select("a", "b").distinct()


def _rivals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each group that are near a member of another component, ``asks`` or not.

    A pair counts only in the first file that its signatures share.
    """
    for batch in batches:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
        for group, file, members in zip(batch.column("group").to_pylist(), batch.column("file").to_pylist(), batch.column("members")):
            rows = members.values
            node, component = rows.field("node").to_numpy(), rows.field("component").to_numpy()
            asks = rows.field("asks").to_numpy(zero_copy_only=False)
            prints = np.frombuffer(b"".join(rows.field("signature").to_pylist()), np.uint16).reshape(-1, CHUNKS, VALUES)
            asked, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
            wanted = np.zeros(len(rows), dtype=bool)
            chunk, left_out = divmod(file, VALUES)
            for i in asking:
                others = asked[component[asked] != component[i]]
                apart = (prints[others] != prints[i]).sum(axis=2)
                near = (apart.sum(axis=1) <= FARTHEST) & ~(apart[:, :chunk] <= 1).any(axis=1)
                if left_out:  # equal chunks share all files of the chunk
                    near &= apart[:, chunk] == 1
                wanted[others[near]] = True
                wanted[i] = near.any()
            out.append((np.full(wanted.sum(), group), node[wanted], asks[wanted]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["group", "node", "asks"])


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a`` and ``b`` of each group: one from every asking member to each other component it links with."""
    for batch in batches:
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for members in batch.column("members"):
            rows = members.values
            node, component = rows.field("node").to_numpy(), rows.field("component").to_numpy()
            asks, sets = rows.field("asks").to_numpy(zero_copy_only=False), rows.field("shingles")
            flat, ends = sets.values.to_numpy().view(np.uint64), sets.offsets.to_numpy()
            sizes = np.diff(ends)
            asked = np.flatnonzero(~asks)
            values, starts = np.concatenate([flat[ends[k]: ends[k + 1]] for k in asked] or [flat[:0]]), np.cumsum(sizes[asked]) - sizes[asked]
            for i in np.flatnonzero(asks) if len(asked) else ():
                own = flat[ends[i]: ends[i + 1]]
                found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
                shared = np.add.reduceat(found, starts, dtype=np.int64)
                close = shared * 100 >= (sizes[i] + sizes[asked] - shared) * LEAST_SHARED
                linked = asked[close & (component[asked] != component[i])]
                _, one = np.unique(component[linked], return_index=True)
                left.append(np.full(len(one), node[i]))
                right.append(node[linked[one]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def _missing_links(members: DataFrame, roots: DataFrame, same: DataFrame, sets: DataFrame) -> DataFrame:
    """Links ``a`` and ``b`` between sets that share a file but no component of ``roots``.

    ``members`` has ``file``, ``value``, ``node`` and ``first``, the file's first node.
    """
    for name, of in (("component", "node"), ("main", "first")):
        members = (members.join(roots.select(F.col("node").alias(of), F.col("root").alias(name)), of, "left")
                   .withColumn(name, F.coalesce(name, of)))
    members = staged(members.withColumn("apart", F.col("component") != F.col("main")).join(same.select("node", "n_shingles"), "node"), "file-components")

    def chunks(of: Column, rows: int) -> Column:
        return F.greatest(F.ceil(F.count_if(of) / rows), F.ceil(F.sum(F.when(of, F.col("n_shingles"))) / _SHINGLES)).cast("int")

    unsettled = (members.groupBy("file", "value")
                 .agg(chunks(F.col("apart"), _ASKING).alias("asking"), chunks(F.lit(True), _ASKED).alias("asked"), F.count("*").alias("n"))
                 .filter("asking > 0 AND n > 2"))
    split = members.join(unsettled, ["file", "value"]).join(same.select("node", "signature"), "node")

    def dealt(asks: bool) -> DataFrame:
        """Rows with the groups they meet in: an own chunk, and every chunk of the other side."""
        own, other = ("asking", "asked") if asks else ("asked", "asking")
        return split.filter("apart" if asks else "true").withColumns({
            own: F.pmod(F.xxhash64("node"), F.col(own)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1)),
        }).select("file", "value", "asking", "asked", F.struct("node", "component", F.lit(asks).alias("asks"), "signature").alias("member"))

    groups = dealt(True).unionByName(dealt(False)).groupBy("file", "value", "asking", "asked").agg(F.collect_list("member").alias("members"))
    rivals = staged(groups.select(F.xxhash64("file", "value", "asking", "asked").alias("group"), "file", "members")
                    .mapInArrow(_rivals, "group long, node long, asks boolean"), "rival-sets")
    full = (rivals.join(sets, "node").join(roots.select("node", "root"), "node", "left")
            .select("group", F.struct("node", F.coalesce("root", "node").alias("component"), "asks", "shingles").alias("member")))
    return (full.groupBy("group").agg(F.collect_list("member").alias("members")).select("members")
            .mapInArrow(_group_links, "a long, b long"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` of every document."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = staged(rows.mapInArrow(_sketch, "doc_id long, n_shingles long, digest binary, signature binary"), "set-sketches")
    same = staged(sketches.filter("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest")
                  .agg(F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")), "distinct-sets")
    filed = staged(same.select("node", "signature").mapInArrow(_file, "file short, value long, node long"), "filed-signatures")
    shared = (filed.groupBy("file", "value").agg(F.min("node").alias("first"), F.max("node").alias("last"))
              .filter("first < last").drop("last"))
    members = staged(filed.join(staged(shared, "shared-files"), ["file", "value"]), "shared-signatures")
    sets = staged(rows.join(members.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
                  .mapInArrow(_full_sets, "node long, shingles array<long>"), "full-sets")

    pairs = members.filter("node > first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()
    links = staged(_confirmed(pairs, sets), "links")
    missing = staged(_missing_links(members, components(links), same, sets), "missing-links")
    roots = components(links.unionByName(missing))
    classes = (same.join(roots, "node", "left")
               .select("digest", F.coalesce("root", "node").alias("component_id")))
    return (sketches.drop("signature").join(classes, "digest", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))

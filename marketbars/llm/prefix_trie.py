"""The trie of all conversations: which ones begin alike, and what sharing their beginnings saves.

A node stands for a sequence of first turns (role and text); the conversations
that begin with it are its members. Training on a trie computes a node's last
turn once instead of once per member.

Neither step gathers a conversation or a subtree in one task. Turns are numbered
and prefixes hashed by running sums over segments of a conversation. Subtree
totals are rolled up in depth bands: a node adds its values to its ancestors in
its own band of ``BAND`` levels only. The bands' top nodes form a much shallower
trie, which is summed up in the same way, and each top node then adds its
completed total to its ancestors in the band above. A trie of any depth takes a
number of rounds that grows with the logarithm of its depth.

Null roles and texts count as empty. Turns are ordered by turn number, nulls
first, and turns with equal numbers by role and text, so repeated rows are turns
of their own in a fixed order. A prefix is told apart by 128 bits of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.common import staged, whole_text

BAND = 32
SEGMENT = 256
_TOTALS = ("n_leaves", "saved_tokens")


def _running_sums(rows: DataFrame, order: list[str], values: dict[str, Column]) -> DataFrame:
    """``rows`` with sums of ``values`` from the start of the conversation up to each row.

    ``segment`` numbers the stretches of a conversation in order. Sums run inside
    each stretch, and the totals of earlier stretches are added.
    """
    rows = rows.withColumns({f"{name}_": value for name, value in values.items()})
    inside = Window.partitionBy("conv_id", "segment").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", "segment").agg(*[F.sum(f"{name}_").alias(name) for name in values])
    before = totals.select("conv_id", "segment", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in values])
    within = rows.withColumns({name: F.sum(f"{name}_").over(inside) for name in values})
    return (within.join(before, ["conv_id", "segment"])
            .withColumns({name: F.col(name) + F.col(f"{name}_before") for name in values})
            .drop("segment", *[f"{name}_" for name in values], *[f"{name}_before" for name in values]))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn."""
    turns = conversations.select("conv_id", "turn", whole_text(F.col("role")).alias("role"), whole_text(F.col("text")).alias("text"))
    order = ["turn", "role", "text"]
    dealt = turns.repartitionByRange("conv_id", *order).withColumn("segment", F.spark_partition_id())
    return _running_sums(staged(dealt, "sorted-turns"), order, {"position": F.lit(1)}).select("conv_id", "position", "role", "text")


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``tokens`` of each node on each conversation's way from the root."""
    content = [F.xxhash64("position", "role", "text"), F.xxhash64("text", "role", "position")]
    # Halves of hashes, so that no sum passes 64 bits.
    parts = {f"h{i}": part for i, part in enumerate(p for h in content for p in (F.shiftrightunsigned(h, 32), h.bitwiseAND(0xFFFFFFFF)))}
    summed = _running_sums(turns.withColumns({"segment": F.floor(F.col("position") / SEGMENT), **{f"own_{n}": p for n, p in parts.items()}}),
                           ["position"], {name: F.col(f"own_{name}") for name in parts})

    def named(depth: Column, sums: list[Column]) -> Column:
        return F.md5(F.concat_ws(",", depth, *sums))

    below = summed.select(
        "conv_id", F.col("position").cast("long").alias("depth"), named(F.col("position"), [F.col(n) for n in parts]).alias("node"),
        named(F.col("position") - 1, [F.col(n) - F.col(f"own_{n}") for n in parts]).alias("parent"), F.char_length("text").cast("long").alias("tokens"))
    root = named(F.lit(0), [F.lit(0)] * len(parts))
    return below.unionByName(conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("node"),
                                                  F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("tokens")))


def _subtree_totals(nodes: DataFrame, paths: DataFrame, deepest: int, band: int) -> DataFrame:
    """``node`` and its totals: sums of ``_TOTALS`` over all nodes below it and itself.

    ``nodes`` has ``node``, ``conv_id`` (a member) and ``depth``; ``paths`` has
    ``conv_id``, ``depth`` and ``node`` for all nodes on the way to these.
    """
    above = paths.select("conv_id", F.floor(F.col("depth") / band).alias("band"), F.col("depth").alias("up"), F.col("node").alias("ancestor"))

    def added_up(rows: DataFrame) -> DataFrame:
        """Each row's values, added to the ancestors of ``conv_id`` in ``band`` down to ``depth``."""
        lifted = rows.join(above, ["conv_id", "band"]).filter(F.col("up") <= F.col("depth"))
        return lifted.groupBy(F.col("ancestor").alias("node")).agg(*[F.sum(c).alias(c) for c in _TOTALS])

    own = nodes.select("node", "conv_id", "depth", F.floor(F.col("depth") / band).alias("band"), *_TOTALS)
    inside = added_up(own)
    if deepest < band:
        return inside
    inside = staged(inside, "band-totals")
    at_top = F.col("depth") % band == 0
    tops = nodes.filter(at_top).select("node", "conv_id", (F.col("depth") / band).cast("long").alias("depth"))
    completed = _subtree_totals(tops.join(inside, "node"),
                                paths.filter(at_top).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), "node"),
                                deepest // band, band)
    from_below = added_up(tops.filter("depth > 0").join(completed, "node")
                          .select("conv_id", (F.col("depth") - 1).alias("band"), (F.col("depth") * band).alias("depth"), *_TOTALS))
    return staged(inside.unionByName(from_below).groupBy("node").agg(*[F.sum(c).alias(c) for c in _TOTALS]), "subtree-totals")


def _digests_of_ends(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of the ids of the conversations that end there, in order and joined by commas.

    Ids reach the task that hashes them as sorted runs, one at a time, so a node
    where very many conversations end needs no more memory than others.
    """
    dealt = staged(ends.repartitionByRange("node", "conv_id").withColumn("run", F.spark_partition_id()), "sorted-ends")
    runs = dealt.groupBy("node", "run").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if name == node:
                    digest.update(b",")
                else:
                    done.append((node, digest))
                    node, digest = name, hashlib.sha256()
                digest.update(ids.encode())
            yield _rows(done)
        yield _rows([(node, digest)])

    def _rows(done: list) -> pa.RecordBatch:
        known = [(n, d.hexdigest()) for n, d in done if n is not None]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in known], pa.string()) for i in range(2)], ["node", "ends_sha256"])

    return runs.repartition("node").sortWithinPartitions("node", "run").mapInArrow(hashed, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``turns`` has ``conv_id``, ``position`` (1, 2, ... without gaps), ``role`` and
    ``text``; ``conversations`` has every ``conv_id`` once, also those without
    turns, which end at the root. Without conversations there is no root.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree), ``saved_tokens``
    (characters that need not be read again in the subtree) and ``ends_sha256``
    (digest of the ids of the conversations that end at the node).
    """
    paths = staged(_paths(turns, conversations), "trie-paths")
    grouped = paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
                                        F.count("*").alias("n_convs"), F.max("tokens").alias("tokens"))
    children = grouped.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = staged(grouped.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.col("n_children").isNull().cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("tokens")}), "trie-nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _subtree_totals(nodes, paths, deepest, band)
    ends = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop(*_TOTALS).join(totals, "node").join(parents, "parent", "left").join(_digests_of_ends(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """:func:`prefix_trie` of conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``."""
    return prefix_trie(numbered_turns(conversations), conversations.select("conv_id").distinct())

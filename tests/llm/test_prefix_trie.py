"""The conversation trie against one built in plain Python. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from marketbars.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth long"


def brute_force(rows):
    turns, members, ends = defaultdict(list), defaultdict(list), defaultdict(list)
    for c, turn, role, text, *_ in rows:
        turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    for c in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[c]))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    children = Counter(n[:-1] for n in members if n)
    leaves, saved = Counter(), Counter()
    for n, m in members.items():
        for d in range(len(n) + 1):
            leaves[n[:d]] += not children[n]
            saved[n[:d]] += (len(m) - 1) * len(n[-1][1]) if n else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    out = []
    for c in range(60):
        for turn in range(rng.randint(1, 6)):
            out.append((c, turn, rng.choice(["user", None]), rng.choice(["hi", "Ünïcode \U0001f600", "", None]), "clash", 1))
    for c in (70, 71, 72):  # long conversations that part late
        out += [(c, turn, "user", f"turn {turn if turn < 60 + c else c}", None, None) for turn in range(150)]
    out += [(80, None, "b", "first", None, None), (80, None, "a", "first", None, None), (80, -5, None, "x" * 100_000, None, None)]
    return [*out, out[0], out[0]]


@pytest.mark.parametrize("band,segment", [(32, 256), (2, 7), (5, 1)])
def test_equals_a_plain_trie(spark, rows, band, segment, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    frame = spark.createDataFrame(rows, SCHEMA).repartition(4)
    turns = prefix_trie.numbered_turns(frame)
    got = prefix_trie.prefix_trie(turns, frame.select("conv_id").distinct(), band)
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got.collect()) == brute_force(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    ids = spark.createDataFrame([(3,), (10,), (9,)], "conv_id long")
    row, = prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, position long, role string, text string"), ids).collect()
    assert tuple(row) == (3, 0, None, 3, 0, 1, 0, hashlib.sha256(b"3,9,10").hexdigest())


def test_empty_table(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0

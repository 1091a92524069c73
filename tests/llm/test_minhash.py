"""Near-duplicate sets against comparing every pair in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from marketbars.llm import minhash

SCHEMA = "doc_id long, text string, lang string, digest string, node long"


def brute_force(rows):
    sets, sizes = {}, []
    for i, text, *_ in rows:
        words = re.findall("[^ \t\n-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        s = frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)
        sizes.append((i, len(s)))
        if i is not None and s:
            sets.setdefault(s, []).append(i)
    groups = list(sets.items())
    root = {i: min(ids) for _, ids in groups for i in ids}
    changed = True
    while changed:
        changed = False
        for k, (s, a) in enumerate(groups):
            for t, b in groups[:k]:
                low, high = sorted((root[a[0]], root[b[0]]))
                if low < high and 100 * len(s & t) >= 80 * len(s | t):
                    root = {i: low if r == high else r for i, r in root.items()}
                    changed = True
    return sorted((-1 if i is None else i, n, -1 if i is None else root.get(i, i), i is None or root.get(i, i) == i) for i, n in sizes)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["Été", "ÉTÉ", "A,b", " x"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(120)]
    for base in texts[:12]:  # copies with more and more words changed, around the limit and beyond
        for edits in range(1, 14):
            w = base.split(" ")
            for _ in range(edits):
                w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(" ".join(w))
    chain = rng.choices(words, k=60)  # each links with the next, the ends don't
    for i in range(12):
        chain[5 * i] = f"new{i}"
        texts.append("\n".join(chain))
    texts += [texts[3].upper().replace("É", "É"), texts[4].replace(" ", " \t\r"), None, "", " \n", None, "one", "ONE", "one two", "two one", "one one one one", "one one",
              "long " * 30_000, " ".join(map(str, range(20_000)))]
    out = [(i, t, "en", "clash", 5) for i, t in enumerate(texts)]
    rng.shuffle(out)
    return [*out, out[0], (None, texts[0], None, None, None)]


def test_equals_comparing_every_pair(spark, rows):
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == brute_force(rows)


def test_small_groups_lose_no_link(spark, rows, monkeypatch):
    monkeypatch.setattr(minhash, "_ASKING", 3)
    monkeypatch.setattr(minhash, "_ASKED", 5)
    monkeypatch.setattr(minhash, "_SHINGLES", 500)
    few = sorted(rows, key=lambda r: r[0] or 0)[:200]
    got = minhash.near_duplicates(spark.createDataFrame(few, SCHEMA)).collect()
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == brute_force(few)


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0

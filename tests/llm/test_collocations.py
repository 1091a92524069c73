"""Phrase collocations against counting in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from marketbars.llm import collocations as col
from marketbars.llm.quotient_filter import KeyLayout, counted, decode, encode_ranges

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def brute_force(rows, least, longest, top):
    f, n = Counter(), Counter()
    for _, text, lang, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                f.update((lang or "und", *words[i: i + k]) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, b in candidates.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) - 1 and b >= f[(p[0], *p[i:j])]}
    found = []
    for p, a in candidates.items():
        if p in inside:
            continue
        cut = min((1000 * a * n[p[0]] // (f[p[:k]] * f[(p[0], *p[k:])]), k) for k in range(2, len(p)))
        found.append((p[0], -cut[0], -a, " ".join(p[1:]).encode(), f[p[:cut[1]]], f[(p[0], *p[cut[1]:])], n[p[0]]))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, total in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["stone", "river", "Éte", "of", "the", "north", "a\0b", "maple", "ñu"]
    said = ["new york city hall", "of the", "as far as we know", "no no no no"]
    out = []
    for i in range(300):
        text = "".join(rng.choice([*words, *said, *said]) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n", "\r\n"]) for _ in range(rng.randint(0, 40)))
        out.append((i, text.upper() if i % 9 == 0 else text, rng.choice(["en", "en", "de", None]), 7, "clash"))
    return [*out, out[3], (None, None, "en", None, None), (1, " \t.,", None, None, None), (2, "new york " * 30_000, "fr", None, None)]


@pytest.mark.parametrize("words_at_once", [2_000_000, 2])
def test_equals_brute_force(spark, rows, words_at_once):
    got = col.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least=12, top=25, words_at_once=words_at_once)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 12, 5, 25)


def test_empty_table_and_texts_without_phrases(spark):
    assert col.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert col.collocations(spark.createDataFrame([(1, "one two", "en", 1, ""), (2, None, None, 1, "")], SCHEMA)).count() == 0


@pytest.mark.parametrize("size,id_bits", [(2, 9), (5, 9), (5, 17), (5, 32), (3, 31)])
def test_filters_lose_nothing(size, id_bits):
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**id_bits, (400, size))[rng.integers(0, 400, 50_000)]
    keys[:30_000] = keys[0]
    layout = KeyLayout(size, id_bits, 8)
    halves = [encode_ranges(layout, *counted(layout.pack(list(part.T)))) for part in (keys[:20_000], keys[20_000:])]
    filters = [decode(layout, int(number), data) for numbers, parts in halves for number, data in zip(numbers, parts)]
    words, counts = counted([np.concatenate(w) for w in zip(*(f[0] for f in filters))], np.concatenate([f[1] for f in filters]))
    got = dict(zip(zip(*(c.tolist() for c in layout.unpack(words))), counts.tolist()))
    assert got == Counter(map(tuple, keys.tolist()))


def test_products_beyond_64_bits_are_exact(spark):
    a, n, big = 7_000_000_000_123, 19_000_000_000_000_007, 9_000_000_000_001
    phrases = spark.createDataFrame([([1, 2], "en", a), ([1], "en", big), ([2], "en", big - 2)], "ids array<int>, lang string, a long")
    row = col._scored(phrases, spark.createDataFrame([("en", n)], "lang string, n long")).first()
    assert row.score == 1000 * a * n // (big * (big - 2))

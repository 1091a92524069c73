"""Hashes of all words and word n-grams of many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x100000001B3
_USUAL = 1 << 20  # enough for most batches of texts
_M = np.uint64(0x9E3779B97F4A7C15)

# Digits, ASCII letters (A-Z as a-z) and every byte of a non-ASCII character; other bytes part words.
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
# For words that are parted by ASCII white space only.
NOT_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base modulo 2**64, and their inverses. Only the last size asked for is kept."""
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def word_hashes(texts: list[bytes], in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words of each text. ``in_word`` says which bytes make up words."""
    data = _FOLDED[np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)]
    inside = in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(max(_USUAL, 1 << (len(data) - 1).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(data.astype(np.uint64) * up[: len(data)])])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    stops = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, stops), prepend=0)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of the n words from each position on; the last n - 1 positions have none."""
    size = max(len(words) - n + 1, 0)
    total = np.zeros(size, dtype=np.uint64)
    for i in range(n):
        total = mixed(total + words[i: i + size])
    return total


def text_batches(texts: list[str | None], size: int = 1 << 19, rows: int = 1 << 14) -> list[tuple[int, list[bytes]]]:
    """Texts in a row of about ``size`` bytes together, at most ``rows`` of them, each with the number of its first."""
    out, held, first, total = [], [], 0, 0
    for i, text in enumerate(texts):
        held.append((text or "").encode())
        total += len(held[-1])
        if total >= size or len(held) == rows or i == len(texts) - 1:
            out.append((first, held))
            held, first, total = [], i + 1, 0
    return out

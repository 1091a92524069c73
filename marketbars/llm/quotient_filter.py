"""Counting quotient filters: exact counts of packed keys in little room.

A key is a row of numbers of ``id_bits`` bits each. Its bits are permuted
invertibly, which spreads similar keys evenly. The first bits of the result, the
quotient, say where in the filter the key belongs and are not stored; the others,
the remainder, are stored in full. Keys can so be restored from the filter, and
counts are exact.

A filter holds its keys in order: for each quotient the number of its keys in
unary, then the remainders, then the counts in one byte each (greater ones apart).
"""

from __future__ import annotations

import numpy as np

from marketbars.llm.wordhash import mixed

_ODD = 0x9E3779B97F4A7C15
_ROUNDS = 2
QUOTIENTS = 256  # of one range


class KeyLayout:
    """How keys of ``size`` numbers below ``2**id_bits`` lie in 64-bit words, and their permutation."""

    def __init__(self, size: int, id_bits: int, range_bits: int):
        per_word = 64 // id_bits
        self.size, self.id_bits, self.range_bits = size, id_bits, range_bits
        self.ids = [min(per_word, size - at) for at in range(0, size, per_word)]
        self.bits = [n * id_bits for n in self.ids]
        self.rest_bits = self.bits[0] - range_bits - 8  # what a range's 256 quotients leave of the first word
        if self.rest_bits < 0:
            raise ValueError("keys are too short for so many ranges")

    def _mask(self, word: int) -> np.uint64:
        return np.uint64((1 << self.bits[word]) - 1)

    def pack(self, columns: list[np.ndarray]) -> list[np.ndarray]:
        """Permuted keys, given as one array for each place in the key."""
        words, at = [], 0
        for n in self.ids:
            word = np.zeros(len(columns[0]), dtype=np.uint64)
            for column in columns[at: at + n]:
                word = word << np.uint64(self.id_bits) | column.astype(np.uint64)
            words.append(word)
            at += n
        for _ in range(_ROUNDS):
            for i, bits in enumerate(self.bits):
                words[i] = words[i] * np.uint64(_ODD) & self._mask(i)
                words[i] ^= words[i] >> np.uint64((bits + 1) // 2)
                if len(words) > 1:
                    after = (i + 1) % len(words)
                    words[after] = words[after] ^ mixed(words[i]) & self._mask(after)
        return words

    def unpack(self, words: list[np.ndarray]) -> list[np.ndarray]:
        """The columns that :meth:`pack` was given."""
        words = list(words)
        for _ in range(_ROUNDS):
            for i in reversed(range(len(words))):
                if len(words) > 1:
                    after = (i + 1) % len(words)
                    words[after] = words[after] ^ mixed(words[i]) & self._mask(after)
                words[i] = words[i] ^ words[i] >> np.uint64((self.bits[i] + 1) // 2)
                words[i] = words[i] * np.uint64(pow(_ODD, -1, 2**64)) & self._mask(i)
        low = np.uint64((1 << self.id_bits) - 1)
        return [word >> np.uint64(self.id_bits * (n - 1 - k)) & low for word, n in zip(words, self.ids) for k in range(n)]


def counted(words: list[np.ndarray], counts: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct keys in order, with the sums of their counts (default: 1 each).

    The stable sort makes use of runs that are in order already, as those of filters are.
    """
    order = np.argsort(words[0], kind="stable") if len(words) == 1 else np.lexsort(words[::-1])
    words = [w[order] for w in words]
    new = np.ones(len(order), dtype=bool)
    if len(order):
        new[1:] = np.any([w[1:] != w[:-1] for w in words], axis=0)
    starts = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(np.append(starts, len(order)))
    else:
        sums = np.add.reduceat(counts[order], starts) if len(starts) else counts[:0]
    return [w[starts] for w in words], sums.astype(np.uint64)


def encode(layout: KeyLayout, words: list[np.ndarray], counts: np.ndarray) -> bytes:
    """A filter of the distinct, ordered keys of one range."""
    quotient = (words[0] >> np.uint64(layout.rest_bits) & np.uint64(QUOTIENTS - 1)).astype(np.int64)
    unary = np.ones(len(counts) + QUOTIENTS, dtype=np.uint8)
    unary[np.cumsum(np.bincount(quotient, minlength=QUOTIENTS) + 1) - 1] = 0
    parts = [np.uint32(len(counts)).tobytes(), np.packbits(unary).tobytes()]
    rest = [words[0] & np.uint64((1 << layout.rest_bits) - 1), *words[1:]]
    for word, bits in zip(rest, [layout.rest_bits, *layout.bits[1:]]):
        parts.append(np.ascontiguousarray(word.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-bits // 8)]).tobytes())
    great = counts > 254
    parts += [np.where(great, 255, counts).astype(np.uint8).tobytes(), counts[great].astype("<u8").tobytes()]
    return b"".join(parts)


def decode(layout: KeyLayout, number: int, data: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys and counts of the filter of range ``number``."""
    n, at = int(np.frombuffer(data, "<u4", 1)[0]), 4
    size = -(-(n + QUOTIENTS) // 8)
    unary = np.unpackbits(np.frombuffer(data, np.uint8, size, at))[: n + QUOTIENTS]
    at += size
    ones = np.flatnonzero(unary)
    quotient = (ones - np.arange(n)).astype(np.uint64) | np.uint64(number << 8)
    words = []
    for bits in [layout.rest_bits, *layout.bits[1:]]:
        width = -(-bits // 8)
        word = np.zeros((n, 8), dtype=np.uint8)
        word[:, :width] = np.frombuffer(data, np.uint8, n * width, at).reshape(n, width)
        words.append(word.view("<u8").ravel())
        at += n * width
    words[0] = words[0] | quotient << np.uint64(layout.rest_bits)
    counts = np.frombuffer(data, np.uint8, n, at).astype(np.uint64)
    counts[counts == 255] = np.frombuffer(data, "<u8", -1, at + n)
    return words, counts


def encode_ranges(layout: KeyLayout, words: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """The filter of every range that holds any of the distinct, ordered keys, with the ranges' numbers."""
    number = (words[0] >> np.uint64(layout.rest_bits + 8)).astype(np.int64)
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    ends = np.append(starts[1:], len(number))
    return number[starts], [encode(layout, [w[a:b] for w in words], counts[a:b]) for a, b in zip(starts, ends)]

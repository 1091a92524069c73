"""Token ids of whole texts from a public tokenizer file, word by word.

Both kinds of vocabulary used here split a text at white space before merging
anything, so the ids of a text are the ids of its pieces in a row. Each Python
worker keeps the ids of the pieces it has met (up to ``REMEMBERED``), which
spares the merging for all but new words.

Many texts at once take less time and memory: Arrow finds their distinct words,
Python only sees the pieces that are new to the worker, and their ids are kept in
flat arrays.
"""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED = 800_000
KNOWN_PIECES = 400_000  # in flat arrays, some 40 bytes each

# White space by the Unicode property, which the tokenizers' own patterns use.
_SPACE = "\t-\r \x85\xa0  -     　"
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_ANY_SPACE = re.compile(f"[{_SPACE}]")
# Letters and the ASCII signs or digits after them, which both vocabularies encode apart.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@[-`{-~]*)")
_WORD_LETTERS = string.ascii_letters + "".join(chr(c) for c in range(0xC0, 0x100) if chr(c) not in "×÷")
_SIGNS = string.punctuation + string.digits
# A word with the white space character before it. White space further ahead belongs to the word before.
_SPACED_WORD = f"[{_SPACE}]?[^{_SPACE}]+"
_BREAK = "\0"


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_LETTERS = _byte_letters()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def text_parts(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``size`` bytes of text (second column), or of one longer text."""
    number = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(batch)]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


class _UnevenSpace(Exception):
    """White space other than single spaces and line breaks between words."""


class _Remembered(dict):
    """Ids of pieces, as little-endian 32-bit bytes; unknown pieces are encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.encode(piece)
        return ids


def _stretches(ids: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches ``at`` of ``ids`` in a row, and their bounds; stretch k lies between bounds k and k + 1."""
    sizes = np.diff(bounds)[at]
    out = np.concatenate([[0], np.cumsum(sizes)])
    return ids[np.arange(out[-1]) + np.repeat(bounds[at] - out[:-1], sizes)], out


class _KnownPieces:
    """Ids of pieces in flat arrays, which take a small part of a dictionary's memory."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.pieces, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, dtype="<u4"), np.zeros(1, dtype=np.int64)
        self.met_again = np.zeros(0, dtype=bool)

    def forget(self) -> None:
        """Keep only the pieces that were met again, or none if these are most of them."""
        kept = np.flatnonzero(self.met_again)
        if len(kept) > len(self.pieces) // 2:
            return self.clear()
        self.pieces = self.pieces.take(pa.array(kept))
        self.ids, self.bounds = _stretches(self.ids, self.bounds, kept)
        self.met_again = np.zeros(len(kept), dtype=bool)

    def find(self, pieces: pa.Array) -> np.ndarray:
        """The stretch of ``ids`` that belongs to each of these different pieces; unknown ones are encoded."""
        if len(self.pieces) >= KNOWN_PIECES:
            self.forget()
        at = pc.index_in(pieces, value_set=self.pieces)
        new = pieces.filter(at.is_null())
        found = at.fill_null(-1).to_numpy().copy()
        self.met_again[found[found >= 0]] = True
        self.met_again = np.concatenate([self.met_again, np.zeros(len(new), dtype=bool)])
        found[found < 0] = np.arange(len(self.pieces), len(self.pieces) + len(new))
        sizes = []

        def each() -> Iterator[int]:  # keeps no list alive, which the garbage collector would visit again and again
            for piece in new.to_pylist():
                ids = self.encode(piece)
                sizes.append(len(ids))
                yield from ids

        self.ids = np.concatenate([self.ids, np.fromiter(each(), dtype="<u4")])
        self.pieces = pa.concat_arrays([self.pieces, new])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes, dtype=np.int64)])
        return found


class TextEncoder:
    """Encodes texts exactly as the tokenizer itself does on the whole text.

    ``definition`` is the content of a ``tokenizers`` JSON file. As with the
    tokenizer, the string of a special token inside a text gives that token.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.not_by_word = "|".join(map(re.escape, [*special, _BREAK]))
        self.has_special = re.compile("|".join(map(re.escape, special))).search if special else lambda text: None
        # A vocabulary that drops white space gives a space no id.
        self.keeps_space = bool(self._ids(" "))
        self.model = self.tokenizer.model
        self.after_space = _Remembered(self._after_space)
        self.bare = _Remembered(self._bare)
        self.letters = _Remembered(self._merged)  # one entry for all cases and endings of a word
        # Words can be encoded apart if no special token reaches over white space or hides in a plain word.
        self.by_word = not self.keeps_space and not any(_ANY_SPACE.search(s) or _PLAIN_WORD.fullmatch(f"a{s}") for s in special)
        self.known = _KnownPieces(self._piece)

    def _ids(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, letters: str) -> bytes:
        """Ids of letters (perhaps after a space), which always stay together before merging."""
        if not letters.isascii() or letters[0] == " ":
            letters = letters.encode().decode("latin-1").translate(_LETTERS)
        return _packed([t.id for t in self.model.tokenize(letters)])

    def _bare(self, piece: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(piece)
        if plain is None:
            return self._ids(piece)
        letters, ending = plain.groups()
        ids = self._merged(letters) if self.keeps_space else self.letters[letters.lower()]
        return ids + self.bare[ending] if ending else ids

    def _after_space(self, word: str) -> bytes:
        if not self.keeps_space:
            return self._bare(word) if word else b""
        if word[:1] == "\n" and len(word) > 1 and not _ANY_SPACE.search(word, 1):
            return self.bare["\n"] + self.bare[word[1:]]
        if not word or _ANY_SPACE.search(word):
            raise _UnevenSpace
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            return self._ids(f" {word}")
        return self.after_space[plain[1]] + self.bare[plain[2]] if plain[2] else self._merged(f" {word}")

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text as little-endian 32-bit integers; null counts as empty."""
        if not text:
            return b""
        if self.has_special(text):
            return self._ids(text)
        if not self.keeps_space:
            return b"".join(map(self.after_space.__getitem__, text.replace("\n", " ").split(" ")))
        first, *rest = text.replace("\n", " \n").split(" ")
        try:
            if not _ANY_SPACE.search(first):
                return self.bare[first] + b"".join(map(self.after_space.__getitem__, rest))
        except _UnevenSpace:
            pass
        return b"".join(self.after_space[p[1:]] if p[0] == " " and not _ANY_SPACE.match(p[-1]) else self.bare[p]
                        for p in _PIECES.findall(text))

    def _piece(self, piece: str) -> list[int]:
        letters = piece.removeprefix(" ")
        if letters.isalpha():
            if piece.isascii() and letters == piece:
                return [t.id for t in self.model.tokenize(piece)]
            if _PLAIN_WORD.fullmatch(letters):
                return [t.id for t in self.model.tokenize(piece.encode().decode("latin-1").translate(_LETTERS))]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and their bounds: text k lies between bounds k and k + 1."""
        if self.keeps_space:
            return self._spaced_ids(texts.fill_null(""))
        if not self.by_word:
            ids = [self.encode(t) for t in texts.to_pylist()]
            return np.frombuffer(b"".join(ids), dtype="<u4"), np.cumsum([0, *(len(i) // 4 for i in ids)])
        split = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        words = split.values.dictionary_encode()
        ids, bounds = _stretches(*self._word_ids(words.dictionary), words.indices.to_numpy())
        return ids, bounds[split.offsets.to_numpy()]

    def _spaced_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """:meth:`encode_all` for a vocabulary that keeps white space. Texts with special tokens are encoded whole."""
        whole = pc.match_substring_regex(texts, self.not_by_word)
        broken = pc.replace_substring_regex(pc.if_else(whole, "", texts), _SPACED_WORD, rf"{_BREAK}\0")
        split = pc.split_pattern(broken, _BREAK)
        words = split.values.dictionary_encode()
        ids, bounds = _stretches(*self._word_ids(words.dictionary), words.indices.to_numpy())
        bounds = bounds[split.offsets.to_numpy()]
        if not pc.any(whole).as_py():
            return ids, bounds
        apart = [np.frombuffer(self._ids(t), dtype="<u4") for t in texts.filter(whole).to_pylist()]
        at = np.arange(len(texts))
        at[whole.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(apart))
        return _stretches(np.concatenate([ids, *apart]), np.concatenate([bounds, bounds[-1] + np.cumsum([len(a) for a in apart])]), at)

    def _word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of different words in a row, and their bounds. Letters and the signs after them are looked up apart."""
        if self.keeps_space:  # letters may follow a space, and line breaks may follow signs
            letters, ending = pc.ascii_rtrim(words, f"{_SIGNS}\n"), pc.utf8_ltrim(words, f"{_WORD_LETTERS} ")
        else:
            letters, ending = pc.ascii_rtrim(words, _SIGNS), pc.utf8_ltrim(words, _WORD_LETTERS)
        plain = pc.equal(pc.add(pc.binary_length(letters), pc.binary_length(ending)), pc.binary_length(words))
        if self.keeps_space:
            plain = pc.and_(plain, pc.invert(pc.ends_with(letters, " ")))
        else:
            letters = pc.utf8_lower(letters)
        pieces = pa.concat_arrays([pc.if_else(plain, letters, words), pc.if_else(plain, ending, "")]).dictionary_encode()
        at = self.known.find(pieces.dictionary)[pieces.indices.to_numpy()]
        ids, bounds = _stretches(self.known.ids, self.known.bounds, at.reshape(2, -1).T.reshape(-1))
        return ids, bounds[::2]


class SharedEncoder:
    """A tokenizer definition to broadcast. A worker builds its encoder on first use.

    The encoder and its memory last as long as the worker's tasks use the
    broadcast, and are gone with the first task of another job.
    """

    def __init__(self, definition: str):
        self.definition, self._encoder = definition, None

    def __reduce__(self):
        return SharedEncoder, (self.definition,)

    def _built(self) -> TextEncoder:
        if self._encoder is None:
            self._encoder = TextEncoder(self.definition)
        return self._encoder

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self._built().encode_all(texts)


def read_definition(path: str) -> str:
    """Content of a tokenizer file, read where the job starts and sent along with it."""
    with open(path, encoding="utf-8") as f:
        return f.read()

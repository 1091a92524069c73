"""Phrases whose words stand together far more often than they would by chance.

Words that are rarer than the least count of a phrase can't be part of one. The
others are numbered, and texts become rows of word numbers. Phrases of two words
are counted first, then longer ones. A phrase is only counted where both phrases
without its first and without its last word are frequent; a bitmap of fixed size
tells most others apart. Every task counts its share in counting quotient filters
(:mod:`marketbars.llm.quotient_filter`), cut into ranges of keys. The filters of a
range come from all tasks in order and are merged. Counts are exact.

Texts are cut at punctuation and line breaks, which no phrase crosses. Each
language is counted by itself. Null languages count as ``und``; null, empty and
blank texts hold no words. Repeated rows count as often as they stand there.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.common import staged, whole_text
from marketbars.llm.quotient_filter import KeyLayout, counted, decode, encode_ranges
from marketbars.llm.wordhash import mixed

LEAST = 100
LONGEST = 5
TOP = 2_000
# Words of the dictionary that a task holds at once, and the parts it is numbered in.
WORDS_AT_ONCE = 2_000_000
_WORDS_A_PART = 1 << 14
# Phrases that a task counts before it passes filters on, and those that may fall into a range.
_SHARD = 1 << 22
_PHRASES_A_RANGE = 1 << 24
_MARK_BITS = 25
_COUNTERS = 500_000
_PIECE = 1 << 20

_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_UNBROKEN = _FOLDED.translate(bytes(32 if chr(b) in ".,;:!?" else b for b in range(256)))
_BREAKS = re.compile(rb"[.,;:!?\n-\r]+")


def _in_parts(text: str | None, size: int = _PIECE) -> Iterator[bytes]:
    """The text as bytes, cut at spaces into parts of about ``size``."""
    data, at = (text or "").encode(), 0
    while at < len(data):
        end = data.find(b" ", at + size)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``word`` and ``n``, combined within the task as far as memory allows."""
    seen: dict[str, Counter] = defaultdict(Counter)

    def held() -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(words), pa.string()), pa.array([w.decode() for w in words], pa.string()), pa.array(words.values(), pa.int64())],
                ["lang", "word", "n"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
            for part in _in_parts(text):
                seen[lang].update(part.translate(_UNBROKEN).split())
            if len(seen[lang]) > _COUNTERS:
                yield from held()
    yield from held()


def dictionary(words: DataFrame, least: int) -> DataFrame:
    """``lang``, ``word``, ``n``, ``part`` and ``id`` (from 1, few gaps) of all words that stand ``least`` times."""
    frequent = words.filter(F.col("n") >= least)
    parts = frequent.count() // _WORDS_A_PART + 16
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.desc("n"), "lang", "word"))
    return (frequent.withColumn("part", F.pmod(F.xxhash64("lang", "word"), F.lit(parts)).cast("int"))
            .withColumn("id", (place - 1) * parts + F.col("part") + 1))


def numbered_words(texts: DataFrame, known: DataFrame, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """``ids``: each text's words as little-endian 32-bit numbers, 0 for rare words and breaks.

    A dictionary of more than about ``words_at_once`` words takes several rounds
    over the texts, each with a part of it.
    """
    sizes = {r["part"]: r["count"] for r in known.groupBy("part").count().collect()}
    rounds, held = [[]], 0
    for part in sorted(sizes):
        if held + sizes[part] > words_at_once and rounds[-1]:
            rounds.append([])
            held = 0
        rounds[-1].append(part)
        held += sizes[part]
    rows = texts.withColumn("ids", F.lit(None).cast("binary"))
    for i, parts in enumerate(rounds):
        chosen = known.filter(F.col("part").isin(parts)).select("lang", "word", "id").toArrow()
        by_lang: dict[str, dict[bytes, int]] = defaultdict(dict)
        for lang, word, number in zip(*(c.to_pylist() for c in chosen.columns)):
            by_lang[lang][word.encode()] = number
        shared = texts.sparkSession.sparkContext.broadcast(dict(by_lang))
        last = i == len(rounds) - 1

        def encode(batches: Iterator[pa.RecordBatch], shared=shared, last=last) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for lang, text, before in zip(*(c.to_pylist() for c in batch.columns)):
                    number = shared.value.get(lang, {}).get
                    found = [np.fromiter((number(w, 0) for w in _BREAKS.sub(b" . ", part.translate(_FOLDED)).split()), dtype="<i4")
                             for part in _in_parts(text)]
                    ids = np.concatenate([*found, np.zeros(1, "<i4")])
                    out.append((ids if before is None else np.maximum(ids, np.frombuffer(before, "<i4"))).tobytes())
                ids = pa.array(out, pa.binary())
                yield pa.RecordBatch.from_arrays([ids] if last else [*batch.columns[:2], ids], ["ids"] if last else ["lang", "text", "ids"])

        rows = rows.mapInArrow(encode, "ids binary" if last else "lang string, text string, ids binary")
    return rows


def _marks(columns: list[np.ndarray]) -> np.ndarray:
    """Places of phrases in the bitmap of frequent ones."""
    total = np.zeros(len(columns[0]), dtype=np.uint64)
    for column in columns:
        total = mixed(total + column.astype(np.uint64) + np.uint64(1))
    return (total >> np.uint64(64 - _MARK_BITS)).astype(np.int64)


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """The bitmap of the phrases in ``frequent``: ``2**_MARK_BITS`` bits, whatever their number."""
    groups = (frequent.groupBy(F.floor(F.col("mark") / 32).alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(mark % 32 AS int))")).alias("bits")).toArrow())
    out = np.zeros((1 << _MARK_BITS) // 32, dtype="<u4")
    out[groups["word"].to_numpy()] = groups["bits"].to_numpy()
    return out


def frequent_phrases(numbered: DataFrame, size: int, layout: KeyLayout, least: int, shorter: DataFrame | None) -> DataFrame:
    """``ids``, ``n`` and ``mark`` of all phrases of ``size`` words that stand at least ``least`` times.

    ``shorter`` has those with one word less; without it every phrase is counted.
    """
    bitmap = None if shorter is None else numbered.sparkSession.sparkContext.broadcast(_bitmap(shorter))

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        held, total = [], 0
        for batch in batches:
            for ids in batch.column(0):
                held.append(np.frombuffer(ids.as_buffer(), "<i4"))
                total += len(held[-1])
                if total >= _SHARD:
                    yield np.concatenate(held)
                    held, total = [], 0
        if held:
            yield np.concatenate(held)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids in shards(batches):
            n = len(ids) - size + 1
            if n < 1:
                continue
            whole = np.all([ids[i: i + n] > 0 for i in range(size)], axis=0)
            if bitmap is not None:
                mark = _marks([ids[i: i + n + 1] for i in range(size - 1)])
                known = (bitmap.value[mark >> 5] >> (mark & 31).astype(np.uint32) & 1).astype(bool)
                whole &= known[:-1] & known[1:]
            at = np.flatnonzero(whole)
            if len(at):
                numbers, filters = encode_ranges(layout, *counted(layout.pack([ids[at + i] for i in range(size)])))
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(filters, pa.binary())], ["range", "filter"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, waiting, merged = None, [], 0, 0

        def combined():
            return counted([np.concatenate(w) for w in zip(*(words for words, _ in held))], np.concatenate([c for _, c in held]))

        def finished() -> pa.RecordBatch:
            words, n = combined() if held else ([np.empty(0, np.uint64)] * len(layout.ids), np.empty(0, np.uint64))
            often = n >= least
            columns = layout.unpack([w[often] for w in words])
            ids = np.column_stack(columns).astype(np.int32)
            lists = pa.ListArray.from_arrays(np.arange(len(ids) + 1, dtype=np.int32) * size, ids.ravel())
            return pa.RecordBatch.from_arrays([lists, pa.array(n[often].astype(np.int64)), pa.array(_marks(columns))], ["ids", "n", "mark"])

        for batch in batches:
            for key, data in zip(batch.column("range").to_pylist(), batch.column("filter")):
                if key != number and held:
                    yield finished()
                if key != number:
                    number, held, waiting, merged = key, [], 0, 0
                held.append(decode(layout, key, data.as_buffer()))
                waiting += len(held[-1][1])
                if waiting > max(2 * merged, 1 << 20):  # merge when much has come since the last time
                    held = [combined()]
                    waiting = merged = len(held[0][1])
        yield finished()

    filters = numbered.mapInArrow(count, "range long, filter binary")
    return (filters.repartition("range").sortWithinPartitions("range")
            .mapInArrow(merge, "ids array<int>, n long, mark long"))


def _scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Phrases (``ids``, ``lang``, ``a``) with ``l``, ``r`` and ``score`` of their lowest-scoring cut."""
    cuts = phrases.filter(F.size("ids") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    for name, part in (("l", F.slice("ids", 1, F.col("k"))), ("r", F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")))):
        cuts = cuts.withColumn("part", part).join(phrases.select(F.col("ids").alias("part"), F.col("a").alias(name)), "part").drop("part")
    exact = {c: F.col(c).cast("decimal(38,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.join(totals, "lang").withColumns({"up": exact["a"] * exact["n"] * 1000, "down": exact["l"] * exact["r"]})
    lowest = F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r", "n")).alias("cut")
    return cuts.groupBy("ids", "lang", "a").agg(lowest).select("ids", "lang", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP, words_at_once: int = WORDS_AT_ONCE) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words that stand at least ``least`` times.

    A phrase is cut in two where that explains it best: ``score`` is 1000 times how
    much more often the two parts meet than by chance, rounded down, at the cut
    with the lowest score (the first of these). ``a``, ``l`` and ``r`` are the counts
    of the phrase and its two parts, ``n`` that of all words. A phrase that stands
    only inside a longer one is left out. Ties go to the more frequent phrase, then by text.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text(F.col("text")).alias("text"))
    words = staged(texts.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = staged(dictionary(words, least), "dictionary")
    numbered = staged(numbered_words(texts, known, words_at_once), "numbered-words")
    spoken, greatest = words.agg(F.sum("n")).first()[0] or 0, known.agg(F.max("id")).first()[0] or 0
    range_bits = max(8, (spoken // _PHRASES_A_RANGE).bit_length())
    id_bits = max(int(greatest).bit_length(), (range_bits + 9) // 2)
    levels = [known.select(F.array(F.col("id").cast("int")).alias("ids"), "n")]
    shorter = None
    for size in range(2, longest + 1):
        layout = KeyLayout(size, id_bits, range_bits)
        shorter = staged(frequent_phrases(numbered, size, layout, least, shorter), f"phrases-of-{size}")
        levels.append(shorter.select("ids", "n"))
    phrases = reduce(DataFrame.unionByName, levels)
    spelled = (phrases.select("ids", "n", F.posexplode("ids").alias("at", "id"))
               .join(known.select(F.col("id").cast("int").alias("id"), "lang", "word"), "id")
               .groupBy("ids", F.col("n").alias("a"), "lang")
               .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase")))
    spelled = staged(spelled, "phrases")
    # A phrase that stands only inside longer ones also stands only inside one that is a single word longer.
    size = F.size("ids")
    inner = (spelled.filter(size > 2).select("a", F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"))
             .groupBy("ids").agg(F.max("a").alias("longer")))
    scored = _scored(spelled.drop("phrase"), totals).join(spelled.select("ids", "phrase"), "ids").join(inner, "ids", "left")
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.filter("longer IS NULL OR longer < a").withColumn("rank", place.cast("long")).filter(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

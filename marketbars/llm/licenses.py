"""License notices in text, by an exact set-similarity join against templates.

Two kinds of template: a *phrase* must stand word for word, and each place where
it does is counted. A *notice* stands where a stretch of words as long as itself
holds at least ``CONTAINMENT`` of its distinct words, unless a notice with much
the same words fits that stretch better: the GNU licenses differ in one word.

A text is cut into overlapping blocks of words, so that each stretch lies whole
in one block; short templates have short blocks. Template words are ordered by how
many documents hold them, rarest first. A block and a template can only share
enough words if they share one of the template's rarest few (the prefix), the
block holds enough template words (length), and enough words follow the shared
one in both (position). Pairs that pass are compared in full, so none is missed.

Null texts count as empty. Long texts give more blocks, not larger ones. Rows that
repeat both ``doc_id`` and text have equal results, one for each row.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import fold_ascii_case, whole_text
from marketbars.llm.license_notices import NOTICES

CONTAINMENT = 0.9  # notices of fewer than ten distinct words must have them all
ALIKE = 0.8  # share of the larger notice's words from which two notices compete for a stretch

# Everything but digits, lower-case letters and non-ASCII characters parts words.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"

# Phrases that grant a license by name.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

SHORT = 32  # words of the longest template that is sought in short blocks
STEPS = (64, 256)  # places where a stretch can start in a short and a long block


def _words(text: Column) -> Column:
    return F.array_remove(F.split(fold_ascii_case(whole_text(text)), SEPARATORS), "")


def template_words(text: str) -> list[str]:
    folded = text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return [w for w in re.split(SEPARATORS, folded) if w]


def _text_array(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def word_order(docs: DataFrame, words: list[str]) -> list[str]:
    """``words`` by the number of documents holding them, rarest first, ties by spelling."""
    counted = (docs.select(F.explode(F.array_intersect(_text_array(words), _words(F.col("text")))).alias("word"))
               .groupBy("word").count().collect())  # at most one row for each template word
    counts = {r["word"]: r["count"] for r in counted}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def _templates(phrases: dict[str, str], notices: dict[str, str], containment: float, order: list[str]) -> list[dict]:
    """What the join needs to know of each template."""
    rank = {w: i for i, w in enumerate(order)}
    out = []
    for text, label in [*phrases.items(), *notices.items()]:
        words, is_phrase = template_words(text), text in phrases
        distinct = sorted(set(words), key=rank.__getitem__)
        needed = len(distinct) if is_phrase else math.ceil(containment * len(distinct))
        out.append({"template": len(out), "label": label, "phrase": words if is_phrase else None, "distinct_words": distinct,
                    "needed": needed, "width": len(words), "rivals": []})
    lengths = [t["width"] for t in out]
    for t in out:
        for u in out:
            a, b = set(t["distinct_words"]), set(u["distinct_words"])
            if t is not u and not t["phrase"] and not u["phrase"] and len(a & b) >= ALIKE * max(len(a), len(b)):
                t["rivals"].append(u["distinct_words"])
                t["width"] = max(t["width"], lengths[u["template"]])  # all are judged on the same stretch
    return out


def license_matches(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """Each (document, block, template) that matches.

    Returns ``doc_id``, ``text_hash``, ``template``, ``label``, ``containment``
    and ``places``: for phrases the numbers of the words where they start, for
    notices null.
    """
    order = word_order(docs, sorted({w for t in [*phrases, *notices] for w in template_words(t)}))
    templates = _templates(phrases, notices, containment, order)
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    rows, blocks = [], []
    for step, kind in zip(STEPS, ([t for t in templates if t["width"] <= SHORT], [t for t in templates if t["width"] > SHORT])):
        prefixes = [(w, i, t) for t in kind for i, w in enumerate(t["distinct_words"][: len(t["distinct_words"]) - t["needed"] + 1])]
        rows += [(w, step, i, *t.values()) for w, i, t in prefixes]
        if kind:
            blocks.append(_blocks(step, step + max(t["width"] for t in kind) - 1, sorted({w for w, _, _ in prefixes})))
    prefixes = docs.sparkSession.createDataFrame(
        rows, "word string, step int, at int, template int, label string, phrase array<string>,"
              " distinct_words array<string>, needed int, width int, rivals array<array<string>>")

    held = (words.select("doc_id", "text_hash", F.explode(F.concat(*blocks)).alias("block")).select("doc_id", "text_hash", "block.*")
            .withColumn("held", F.array_intersect(_text_array(order), F.col("block_words"))))
    shared = F.array_intersect("held", "distinct_words")
    pairs = (held.select("*", F.posexplode("held").alias("held_at", "word"))
             .join(F.broadcast(prefixes), ["word", "step"])  # as many rows as the templates have prefix words
             .filter(F.size("held") >= F.col("needed"))
             .filter(F.least(F.size("distinct_words") - F.col("at"), F.size("held") - F.col("held_at")) >= F.col("needed"))
             .filter((F.size(shared) >= F.col("needed")) & (shared[0] == F.col("word"))))
    starts = F.sequence(F.lit(0), F.least(F.col("step"), F.size("block_words")) - 1)
    places = F.filter(starts, lambda i: F.slice("block_words", i + 1, F.size("phrase")) == F.col("phrase"))
    return (pairs.withColumn("places", F.when(F.col("phrase").isNotNull(), F.transform(places, lambda i: (i + F.col("start")).cast("long"))))
            .withColumn("most", F.when(F.col("phrase").isNotNull(), F.size("distinct_words"))
                        .otherwise(F.array_max(F.transform(starts, _fit))))
            .filter((F.col("most") >= F.col("needed")) & (F.col("phrase").isNull() | (F.size("places") > 0)))
            .select("doc_id", "text_hash", "start", "template", "label",
                    (F.col("most") / F.size("distinct_words")).alias("containment"), "places")
            .dropDuplicates(["doc_id", "text_hash", "start", "template"]).drop("start"))


def _blocks(step: int, length: int, rarest: list[str]) -> Column:
    """The blocks that hold a word of a prefix."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(step))
    cut = F.transform(starts, lambda s: F.struct(F.lit(step).alias("step"), s.alias("start"), F.slice("words", s + 1, length).alias("block_words")))
    return F.filter(cut, lambda b: F.arrays_overlap(b["block_words"], _text_array(rarest)))


def _fit(start: Column) -> Column:
    """How many words of the notice the stretch from ``start`` on holds; 0 if a rival holds more, or as many of fewer."""
    stretch = F.slice("block_words", start + 1, F.col("width"))
    held = lambda notice: F.size(F.array_intersect(notice, stretch))
    own = held(F.col("distinct_words"))
    lost = F.exists("rivals", lambda r: (held(r) > own) | ((held(r) == own) & (F.size(r) < F.size("distinct_words"))))
    return F.when((own >= F.col("needed")) & ~lost, own).otherwise(0)


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: its license labels and the places of license phrases.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start),
    ``base_labels`` (of phrases), ``labels`` (of phrases and notices) and
    ``score``, the highest containment of any matched template or 0.
    """
    text_list = lambda labels: F.array_join(F.array_sort(labels), ",")
    found = license_matches(docs).groupBy("doc_id", "text_hash").agg(
        F.sum(F.when(F.col("places").isNotNull(), F.size("places")).otherwise(0)).alias("n_base"),
        F.min(F.array_min("places")).alias("first_word"), F.max(F.array_max("places")).alias("last_word"),
        text_list(F.collect_set(F.when(F.col("places").isNotNull(), F.col("label")))).alias("base_labels"),
        text_list(F.collect_set("label")).alias("labels"), F.max("containment").alias("score"))
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"),
                       F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    return (rows.join(found, rows["id"].eqNullSafe(found["doc_id"]) & (rows["hash"] == found["text_hash"]), "left")
            .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))

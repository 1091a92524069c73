"""The corpus operators as jobs over a folder of tables: ``(spark, folder) -> DataFrame``.

Each reads the whole ``documents`` table (and ``labels`` or ``benchmark`` where
it needs them). Tokenizer files are taken from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import (
    collocations, decontamination, exact_dedup, licenses, line_dedup, minhash, packing, passages, quality, simhash,
    token_files, toxicity,
)
from marketbars.llm.common import documents
from marketbars.llm.tokens import read_definition
from marketbars.session import work_dir


def _tokenizer(name: str) -> str:
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and return what reading them back gives."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, _tokenizer("word_bpe_49k.json"), end_id=2)
    return token_files.checked_tokens(spark, path)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document and the places of license phrases."""
    return licenses.license_scan(documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    return packed(documents(spark, folder))


def packed(docs: DataFrame) -> DataFrame:
    """``docs`` in sequences of 2,048 tokens of the byte-level vocabulary, each text ended by token 0."""
    return packing.pack(packing.text_pieces(docs, _tokenizer("byte_bpe_50k.json"), end_id=0))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_dedup.exact_duplicates(documents(spark, folder))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the alignment score."""
    return decontamination.contaminated(documents(spark, folder), benchmark(spark, folder))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    return _judged(quality.quality_scores(documents(spark, folder), training_labels(spark, folder, "quality")), quality.GOOD)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    return passages.remove_repeats(documents(spark, folder)).drop("kept")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return _judged(toxicity.toxicity_scores(documents(spark, folder), training_labels(spark, folder, "toxic")), 0.5)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return line_dedup.remove_repeated_lines(documents(spark, folder))


def near_duplicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of texts that share most of their word shingles."""
    return minhash.near_duplicates(documents(spark, folder))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words stand together far more often than by chance."""
    return collocations.collocations(documents(spark, folder))


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from, so that results on them are fair."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    """``doc_id`` and ``label`` of the labelled documents to learn from."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return labels.filter(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))

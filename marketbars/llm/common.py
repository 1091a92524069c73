"""Text folding, staged tables and row selection shared by the corpus operators."""

from __future__ import annotations

import gc
import string
import time
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.session import work_dir

MISSING_ID = -(2**63)


def whole_text(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone.

    ``lower`` is much faster than ``translate`` but also changes letters such
    as É, so it only serves texts without any non-ASCII character.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    Later steps start from those files, so a lost executor repeats only the
    step it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lean(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``function`` for ``mapInArrow``, with Arrow's unused memory given back after every batch.

    Python workers go on to other tasks and stages, and Arrow would keep all the
    memory that any of them once took.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release = pa.default_memory_pool().release_unused

        def each() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch
                release()

        yield from function(each())
        release()

    return run


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is in ``kept``, with all their columns. Null ids equal each other.

    The row travels as one value, so its column names cannot clash with others.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(MISSING_ID)).alias("id"), F.struct(*_all(docs)).alias("row"))
    ids = kept.select(F.coalesce("doc_id", F.lit(MISSING_ID)).alias("id")).distinct()
    return rows.join(ids, "id", "left_semi").select("row.*")


def drop_documents(docs: DataFrame, dropped: DataFrame, digest: Column) -> DataFrame:
    """Rows of ``docs`` whose (doc_id, digest) pair is not in ``dropped``, with all their columns.

    The digest tells apart texts that share an id or have none.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(MISSING_ID)).alias("id"), digest.alias("digest"),
                       F.struct(*_all(docs)).alias("row"))
    ids = dropped.select(F.coalesce("doc_id", F.lit(MISSING_ID)).alias("id"), "digest").distinct()
    return rows.join(ids, ["id", "digest"], "left_anti").select("row.*")


def first_of_each(docs: DataFrame, kept: DataFrame, digest: Column) -> DataFrame:
    """One row of ``docs`` for each (doc_id, digest) pair in ``kept``.

    Joining on the id as well as the digest spreads the copies of one text
    over all tasks; rows that repeat both are thinned to the first.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(MISSING_ID)).alias("id"), digest.alias("digest"),
                       F.struct(*_all(docs)).alias("row"))
    ids = kept.select(F.coalesce("doc_id", F.lit(MISSING_ID)).alias("id"), "digest")
    order = Window.partitionBy("id", "digest").orderBy(F.lit(0))
    return (rows.join(ids, ["id", "digest"]).withColumn("nth", F.row_number().over(order))
            .filter("nth = 1").select("row.*"))


def _all(docs: DataFrame) -> list[Column]:
    return [docs[f"`{c.replace('`', '``')}`"] for c in docs.columns]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of steps whose results are staged.

    Spark deletes them when the JVM collects the objects behind a finished
    query, which a driver with little to do may put off for half an hour.
    """
    for _ in range(2):  # the first collection only lets go of what Python still held
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)

"""Exact duplicate texts, found without gathering a group of copies in one task.

Copies are combined three times, each time grouping by the digest *and* the
full text: inside each task, then over a salted shuffle that spreads a text
with very many copies, then over the winners of the salts. A group of any size
reaches the last step as one row per salt.

Null texts count as empty. Texts are equal when identical after lower-casing
A-Z. Among equal texts the largest ``doc_id`` stays; a null id stays only when
no copy has an id. Rows that repeat both id and text are all counted in
``group_size`` and all marked ``kept``; :func:`distinct_documents` leaves one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.common import first_of_each, fold_ascii_case, whole_text

SALTS = 16

EXACT_DUPLICATES_SQL = """
WITH folded AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY t)
"""


def _digest():
    return F.sha2(fold_ascii_case(whole_text(F.col("text"))), 256)


def text_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` and ``group_size``."""
    folded = docs.select("doc_id", fold_ascii_case(whole_text(F.col("text"))).alias("content"))
    salted = (folded.withColumn("digest", F.sha2("content", 256))
              .withColumn("salt", F.spark_partition_id() % SALTS)
              .groupBy("digest", "content", "salt")
              .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return (salted.groupBy("digest", "content")
            .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
            .drop("content"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every document with the copy that stays for it.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row. Only groups with copies are joined
    back, once per salt, so the rows of a large group spread over the salts.
    """
    copies = (text_groups(docs).filter("group_size > 1")
              .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    rows = docs.select("doc_id", _digest().alias("digest"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"))
    return (rows.join(copies, ["digest", "salt"], "left")
            .select("doc_id",
                    F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).alias("group_size"), F.col("digest").alias("text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` per distinct text, with all its columns."""
    winners = text_groups(docs).select(F.col("keep_id").alias("doc_id"), "digest")
    return first_of_each(docs, winners, _digest())

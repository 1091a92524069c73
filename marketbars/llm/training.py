"""Labelled texts to train on."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

if TYPE_CHECKING:  # tasks load this module too, and pandas would take 45 MB of each worker
    import pandas as pd


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int) -> pd.DataFrame:
    """``text`` and ``label`` of up to ``sample`` documents for each of the labels 0 and 1.

    ``labels`` has ``doc_id`` and ``label``. The documents are those whose ids
    have the smallest hashes, so a rerun picks the same ones. Rows without a
    label or an id are not used.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).filter("doc_id IS NOT NULL")
    chosen = [known.filter(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for value in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")  # 2 * sample rows
    order = Window.partitionBy("doc_id", "label").orderBy("text")
    return (texts.withColumn("nth", F.row_number().over(order)).filter("nth = 1")
            .select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "label"]).reset_index(drop=True))

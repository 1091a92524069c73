"""Writing and reading back stage tables.

Writing a stage and reading it back cuts the lineage: later jobs start from
files on shared storage, so a lost executor costs at most the stage it was
running, and a table used by several later steps is computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet folder at ``path`` with the rows of ``df``."""
    df.write.mode("overwrite").parquet(path)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back from it."""
    write_parquet(df, path)
    return spark.read.parquet(path)

"""Readers for the landed tables of one data folder.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Readers return
lazy DataFrames, so later projections and filters reach the Parquet scan
(column pruning and pushed filters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_BARS = "raw_bars"
KLINE_PAYLOADS = "kline_payloads"
LISTING_PAGES = "listing_pages"
LISTING_POLLS = "listing_polls"
EOD_BARS = "eod_bars"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def raw_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bar rows: every field text, plus ``fetched_at``."""
    return read_table(spark, folder, RAW_BARS)


def kline_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Saved bar responses, one row per request."""
    return read_table(spark, folder, KLINE_PAYLOADS)


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved listing pages, one row per page fetch."""
    return read_table(spark, folder, LISTING_PAGES)


def listing_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Listing pages fetched several times during a session, in the layout of ``listing_pages``."""
    return read_table(spark, folder, LISTING_POLLS)


def eod_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Typed end-of-day bars of the second source, suspended days included."""
    return read_table(spark, folder, EOD_BARS)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of same-shaped batches (per-symbol bar batches, listing pages).

    Empty batches add nothing and duplicates stay. For many batches stored as
    files, reading their folder in one scan is cheaper than a union.
    """
    if not frames:
        raise ValueError("no batches to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

"""Feature job: clean bars -> rolling features -> the N most volatile symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.features import bar_features, screen_most_volatile
from marketbars.plans.stages import stage


def run_features(spark: SparkSession, clean: DataFrame, out_path: str, n: int = 50) -> DataFrame:
    """Write the screened feature bars to ``out_path`` (replacing it) and read them back."""
    return stage(spark, screen_most_volatile(bar_features(clean), n), out_path)

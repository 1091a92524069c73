"""From a crawler's own bar file to features: the shortest way into the library."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.bars import normalize_bars
from marketbars.operators.features import bar_features
from marketbars.plans.clean_job import run_clean
from marketbars.plans.stages import stage
from marketbars.sources.csv import read_raw_csv


def features_from_crawler_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Type, report on, clean and extend the 12-column CSV file or folder at ``path``.

    The file has no fetch times and one row per symbol and day. The typed bars,
    the missing-value report and the clean bars are written under ``out_dir``.
    """
    typed = stage(spark, normalize_bars(read_raw_csv(spark, path)), f"{out_dir}/typed_bars")
    return bar_features(run_clean(spark, typed, out_dir).clean)

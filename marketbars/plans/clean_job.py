"""Clean job: typed latest bars -> missing-value report + clean bars.

Step order is part of the meaning: the report describes the rows before the
validity filter, and the fill gates come from that report.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.cleaning import FORWARD_FILL_MAX_PCT, ZERO_FILL_MAX_PCT, clean
from marketbars.operators.quality import missing_report
from marketbars.plans.stages import stage
from marketbars.sources.csv import write_report_csv


@dataclass
class CleanOutput:
    report: DataFrame
    clean: DataFrame
    report_path: str
    clean_path: str


def run_clean(spark: SparkSession, bars: DataFrame, out_dir: str,
              zero_max_pct: float = ZERO_FILL_MAX_PCT,
              price_max_pct: float = FORWARD_FILL_MAX_PCT) -> CleanOutput:
    """Write ``<out_dir>/missing_report`` (Parquet and ``_csv``) and ``<out_dir>/clean_bars``.

    Every output replaces the previous one at its path.

    ``bars`` should be a staged table (files), since it is read twice: once
    for the report and once for the clean rows.
    """
    report_path = f"{out_dir}/missing_report"
    clean_path = f"{out_dir}/clean_bars"
    report = stage(spark, missing_report(bars).coalesce(1), report_path)
    write_report_csv(report, f"{out_dir}/missing_report_csv")
    cleaned = stage(spark, clean(bars, report, zero_max_pct, price_max_pct), clean_path)
    return CleanOutput(report, cleaned, report_path, clean_path)

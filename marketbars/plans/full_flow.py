"""The whole flow as one job: merge responses, clean, add features, screen, write.

Every stage is written under one output folder and read back by the next, so
each is computed once, later stages start from files, and a rerun on the same
input replaces every output with the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.bars import latest_bars
from marketbars.operators.merge import upsert_payload_bars
from marketbars.operators.payloads import decode_bar_payloads
from marketbars.plans.clean_job import run_clean
from marketbars.plans.feature_job import run_features
from marketbars.plans.ingest_job import run_ingest
from marketbars.plans.stages import stage


@dataclass
class FlowOutput:
    merged: DataFrame
    report: DataFrame
    clean: DataFrame
    features: DataFrame


def run_full_flow(spark: SparkSession, raw: DataFrame, payloads: DataFrame, out_dir: str,
                  n: int = 50) -> FlowOutput:
    """Write merged bars, the report, clean bars and screened features under ``out_dir``."""
    merged = stage(spark, upsert_payload_bars(latest_bars(raw), decode_bar_payloads(payloads)),
                   f"{out_dir}/merged_bars")
    cleaned = run_clean(spark, merged, out_dir)
    feats = run_features(spark, cleaned.clean, f"{out_dir}/feature_bars", n)
    return FlowOutput(merged, cleaned.report, cleaned.clean, feats)


def run_ingest_flow(spark: SparkSession, payloads: DataFrame, pages: DataFrame, out_dir: str,
                    n: int = 50, size: int = 200) -> FlowOutput:
    """Acquire, then analyse: universe bars from saved responses, clean, features, screen.

    The acquire step writes the universe's bars as a CSV folder, which the rest
    of the flow reads back with its fixed schema, as a separate clean job would.
    """
    ingested = run_ingest(spark, payloads, pages, f"{out_dir}/ingest", size=size)
    cleaned = run_clean(spark, ingested.bars, out_dir)
    feats = run_features(spark, cleaned.clean, f"{out_dir}/feature_bars", n)
    return FlowOutput(ingested.bars, cleaned.report, cleaned.clean, feats)

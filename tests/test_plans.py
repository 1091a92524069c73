"""Plan properties that keep the queries safe at large scale."""

from __future__ import annotations

import re

import pytest

from marketbars import queries
from marketbars.sources import tables

LAZY_QUERIES = [
    "normalize_bars", "latest_bars", "dedupe_exact_rows", "missing_report_by_symbol", "row_loss_by_symbol",
    "filter_valid_bars", "gated_zero_fill", "gated_forward_fill", "fill_audit", "bar_features", "daily_return",
    "rolling_volatility", "moving_averages", "volume_moving_average", "drop_warmup_rows", "avg_volatility",
    "top_volatile_symbols", "keep_selected_symbols", "volatility_ranking", "symbol_trend",
    "feature_snapshot_latest", "stage_row_counts", "first_valid_date", "missing_mask", "close_matrix",
    "completeness_by_date", "symbol_coverage", "close_dispersion", "top_dispersed_symbols", "rebase_close",
    "volume_log_histogram", "volume_kde", "return_histogram", "approx_volume_median",
    "approx_return_quantiles", "approx_symbols_per_month", "decode_bar_payloads", "ingest_status",
    "payload_failure_summary",
     "upsert_payload_bars", "upsert_report", "reconcile_sources",
    "bar_key_conflicts", "late_bar_arrivals", "prev_close", "project_outputs", "union_batches",
    "suspension_runs", "weekly_bars", "backtest_volatility_screen",
    "return_correlation", "price_basis_breaks",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

# Queries that need the landed bars several times: they write them once and go on from there.
STAGED_QUERIES = ["keep_selected_symbols", "volatility_ranking", "symbol_trend", "return_histogram", "feature_report",
                  "return_correlation", "price_basis_breaks", "raw_profile"]


@pytest.mark.parametrize("name", STAGED_QUERIES)
def test_landed_bars_are_scanned_once(spark, small_dir, name, monkeypatch):
    reads = []
    read_table = tables.read_table
    monkeypatch.setattr(tables, "read_table", lambda s, folder, table: reads.append(table) or read_table(s, folder, table))
    result = getattr(queries, name)(spark, small_dir)
    assert reads.count("raw_bars") == 1 and reads.count("kline_payloads") <= 1
    assert "raw_bars.parquet" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_pairs_and_no_python(spark, small_dir, name):
    plan = _plan(getattr(queries, name)(spark, small_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, f"{name} plans {node}"


def test_latest_version_combines_map_side(spark, small_dir):
    plan = _plan(queries.latest_bars(spark, small_dir))
    assert "partial_max(" in plan


def test_late_arrivals_never_window_a_whole_symbol_of_raw_rows(spark, small_dir):
    plan = _plan(queries.late_bar_arrivals(spark, small_dir))
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)
    assert specs, "expected window operators"
    # Windows over raw fetches are keyed by (symbol, fetch hour); the per-symbol
    # window runs over one row per hour only.
    assert any("hour_" in s for s in specs)

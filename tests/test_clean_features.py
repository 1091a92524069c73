"""Cleaning, features and the screen against the reference SQL."""

from __future__ import annotations

import pytest

from marketbars import queries
from marketbars.operators import cleaning, features, quality
from tests.compare import assert_same_rows

CASES = [
    ("missing_report", quality.MISSING_REPORT_SQL),
    ("missing_report_by_symbol", quality.MISSING_REPORT_BY_SYMBOL_SQL),
    ("row_loss_by_symbol", quality.ROW_LOSS_BY_SYMBOL_SQL),
    ("quarantine_bad_bars", quality.QUARANTINE_BAD_BARS_SQL),
    ("filter_valid_bars", cleaning.FILTER_VALID_BARS_SQL),
    ("gated_zero_fill", cleaning.GATED_ZERO_FILL_SQL),
    ("gated_forward_fill", cleaning.GATED_FORWARD_FILL_SQL),
    ("fill_audit", cleaning.FILL_AUDIT_SQL),
    ("clean_bars", cleaning.CLEAN_BARS_SQL),
    ("bar_features", features.BAR_FEATURES_SQL),
    ("daily_return", features.DAILY_RETURN_SQL),
    ("rolling_volatility", features.ROLLING_VOLATILITY_SQL),
    ("moving_averages", features.MOVING_AVERAGES_SQL),
    ("volume_moving_average", features.VOLUME_MOVING_AVERAGE_SQL),
    ("drop_warmup_rows", features.DROP_WARMUP_ROWS_SQL),
    ("avg_volatility", features.AVG_VOLATILITY_SQL),
    ("top_volatile_symbols", features.TOP_VOLATILE_SYMBOLS_SQL),
    ("keep_selected_symbols", features.KEEP_SELECTED_SYMBOLS_SQL),
    ("build_features", features.BUILD_FEATURES_SQL),
    ("volatility_ranking", features.VOLATILITY_RANKING_SQL),
    ("symbol_trend", features.SYMBOL_TREND_SQL),
    ("feature_snapshot_latest", features.FEATURE_SNAPSHOT_LATEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(queries, name)(spark, odd_dir), duck_odd.sql(sql), rel=1e-7)

"""Typing and de-duplication of landed bars against the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketbars import queries
from marketbars.operators import bars
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["small", "odd"])
def test_normalize_bars_matches_sql(spark, request, which):
    folder = request.getfixturevalue(f"{which}_dir")
    duck = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(queries.normalize_bars(spark, folder), duck.sql(bars.NORMALIZE_BARS_SQL))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_latest_bars_matches_sql(spark, request, which):
    folder = request.getfixturevalue(f"{which}_dir")
    duck = request.getfixturevalue(f"duck_{which}")
    assert_same_rows(queries.latest_bars(spark, folder), duck.sql(bars.LATEST_BARS_SQL))


def test_dedupe_exact_rows_matches_sql(spark, odd_dir, duck_odd):
    assert_same_rows(queries.dedupe_exact_rows(spark, odd_dir), duck_odd.sql(bars.DEDUPE_EXACT_ROWS_SQL))


def test_dedupe_compares_few_rows_in_a_task(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(bars, "ROWS_IN_A_TASK", 100)
    got = queries.dedupe_exact_rows(spark, odd_dir)
    assert got.count() > 1000
    assert got.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 200


def test_parsing_edge_cases(spark):
    import datetime as dt
    # Made-up landed rows covering each dirty form of the text fields.
    rows = [
        ("12", " 2024-01-05", "-", "NaN", "", " 10.5 ", "1,234.50", "12.3.4", "#N/A", "null", "--", "1e3"),
        ("000012 ", "2024/01/05", "1", "2", "3", "4", "5", "6", "7", "8", "9", "10"),
        ("1234567", "2024-02-30", None, "0", "-1", "+2.5", "3.", ".5", "1d", "Infinity", "7", "8"),
    ]
    df = spark.createDataFrame(
        [(*r, dt.datetime(2024, 1, 6)) for r in rows],
        "Code string, Date string, Open string, Close string, High string, Low string, Volume string, "
        "Turnover string, Amplitude string, Change_Pct string, Change_Amt string, Turnover_Rate string, "
        "fetched_at timestamp")
    first, second, third = sorted(bars.normalize_bars(df).collect(), key=lambda r: (r.ts_code, r.volume or 0))
    if first.trade_date is None:
        first, second = second, first
    assert first.ts_code == "000012" and first.trade_date == dt.date(2024, 1, 5)
    assert first.open is None and first.close is None and first.high is None
    assert first.low == 10.5 and first.volume is None and first.turnover is None
    assert first.amplitude is None and first.change_pct is None and first.change_amt is None
    assert first.turnover_rate == 1000.0
    assert second.ts_code == "000012" and second.trade_date is None and second.open == 1.0
    assert third.ts_code == "1234567" and third.trade_date is None
    assert third.close == 0.0 and third.high == -1.0 and third.low == 2.5
    assert third.volume is None and third.turnover is None and third.amplitude is None
    assert third.change_pct is None
    assert bars.latest_bars(df).count() == 1

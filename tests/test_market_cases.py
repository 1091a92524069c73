"""Hand-checked cases of the calendar, as-of, resampling and backtest operators. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from marketbars.operators import asof, backtests, comovement, distributions, resample, trading_calendar
from marketbars.operators.bars import latest_bars
from marketbars.schema import RAW_BARS_SCHEMA, TYPED_BARS_SCHEMA


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def eod(spark, rows):
    """End-of-day rows from (code, day, close, volume); ``close`` stands for all prices."""
    return spark.createDataFrame([(c, day(d), p, p, p, None, v) for c, d, p, v in rows],
                                 "ts_code string, trade_date date, open double, close double, high double, low double, volume double")


def test_asof_takes_the_latest_row_not_after_the_time(spark):
    asks = spark.createDataFrame([("A", 5, "x"), ("A", 1, "early"), ("A", 5, "x"), ("B", 5, "other"), (None, 5, "none"), ("A", None, "when")],
                                 "k string, t int, name string")
    known = spark.createDataFrame([("A", 2, 20.0), ("A", 5, None), ("A", 6, 60.0), (None, 1, 1.0)], "k string, at int, v double")
    got = asof.asof_join(asks, known, "k", "t", "at", ["at", "v"])
    assert got.columns == ["k", "t", "name", "at", "v"]
    assert sorted((r.name, r["at"], r.v) for r in got.collect()) == [
        ("early", None, None), ("none", None, None), ("other", None, None), ("when", None, None), ("x", 5, None), ("x", 5, None)]


def test_suspension_runs_end_at_gaps_and_trading(spark):
    rows = [("A", "2024-01-01", 5.0, 0.0), ("A", "2024-01-02", 5.0, 0.0), ("A", "2024-01-02", 5.0, 0.0),
            ("A", "2024-01-04", 5.0, 0.0), ("A", "2024-01-05", 5.0, 9.0), ("A", "2024-01-08", None, 0.0),
            ("B", "2024-01-03", 7.0, 1.0), ("B", "2024-01-08", 7.0, None)]
    bars = spark.createDataFrame([("A", day("2024-01-02"))], "ts_code string, trade_date date")
    runs = trading_calendar.suspension_runs(eod(spark, rows), bars).orderBy("start_date").collect()
    # The third trading day, on which A has no row, parts the two runs; a row without any price is no halt.
    assert [tuple(r) for r in runs] == [("A", day("2024-01-01"), day("2024-01-02"), 2, 1), ("A", day("2024-01-04"), day("2024-01-04"), 1, 1)]


def merged(spark, rows):
    """Merged bars from (code, day, close, change_amt, fetched_at, source)."""
    schema = TYPED_BARS_SCHEMA.simpleString()[7:-1] + ",source:string"
    return spark.createDataFrame(
        [(c, day(d), None, p, None, None, 1.0, None, None, None, chg, None, at or dt.datetime(2024, 6, 1), s)
         for c, d, p, chg, at, s in rows], "struct<" + schema + ">")


def test_price_basis_breaks_compare_neighbouring_days_only(spark):
    rows = [("A", "2024-01-01", 10.0, None, None, "raw"), ("A", "2024-01-02", 11.0, 1.0, None, "raw"),
            ("A", "2024-01-03", 6.0, 0.5, None, "payload"),    # states 5.5 where 11 is held
            ("A", "2024-01-05", 9.0, 1.0, None, "raw"),        # the day before is missing
            ("B", "2024-01-04", 0.0, 0.0, None, "raw"), ("B", "2024-01-05", 3.0, 1.0, None, "raw")]
    breaks = trading_calendar.price_basis_breaks(merged(spark, rows)).collect()
    assert [tuple(r) for r in breaks] == [("A", day("2024-01-03"), 5.5, 11.0, 0.5, "payload", "raw")]


def test_weekly_bars_hand_checked(spark):
    rows = [("A", "2024-01-05", None, 10.0, 12.0, 9.0, 1.0, None), ("A", "2024-01-07", 10.0, 11.0, None, 8.0, 2.0, None),
            ("A", "2024-01-15", 11.0, 5.5, 4.0, 6.0, 3.0, 7.0)]  # high and low are wrong, and close lies outside
    daily = spark.createDataFrame([(c, day(d), *v) for c, d, *v in rows],
                                  "ts_code string, trade_date date, open double, close double, high double, low double, volume double, turnover double")
    first, second = resample.weekly_bars(daily).orderBy("week_start").collect()
    assert tuple(first) == ("A", day("2024-01-01"), None, 11.0, 12.0, 8.0, 3.0, None, 2, None)
    assert tuple(second) == ("A", day("2024-01-15"), 11.0, 5.5, 11.0, 4.0, 3.0, 7.0, 1, -50.0)


def test_screen_backtest_has_no_look_ahead(spark):
    rows = [("A", "2024-01-02", 10.0, 0.1), ("A", "2024-01-31", 10.0, 0.3), ("A", "2024-02-28", 12.0, 0.0),
            ("B", "2024-01-10", 10.0, 0.1), ("B", "2024-02-01", 11.0, 0.9), ("C", "2024-01-10", 5.0, None),
            ("A", "2024-04-01", 24.0, 0.0)]
    frame = lambda part: spark.createDataFrame([(c, day(d), p, v) for c, d, p, v in part],
                                               "ts_code string, trade_date date, close double, vol_20d double")
    got = {str(r.month)[:7]: tuple(r)[1:] for r in backtests.backtest_volatility_screen(frame(rows), 1).collect()}
    assert got["2024-01"] == (2, 1, 1, pytest.approx(0.2), pytest.approx(0.15))  # A (mean 0.2) is picked over B (0.1)
    assert got["2024-02"] == (2, 1, 0, None, None)                               # March has no bars at all
    assert got["2024-04"] == (1, 1, 0, None, None)
    early = {str(r.month)[:7]: tuple(r)[1:] for r in backtests.backtest_volatility_screen(frame(rows[:6]), 1).collect()}
    assert early["2024-01"] == got["2024-01"]


def test_return_correlation_of_pairs(spark):
    rows = [("A", 1, 0.1), ("A", 2, 0.2), ("A", 3, 0.3), ("B", 1, -0.1), ("B", 2, -0.2), ("B", 3, -0.3),
            ("C", 1, 0.0), ("C", 2, 0.0), ("D", 9, 0.5), ("E", 9, None)]
    frame = spark.createDataFrame([(c, dt.date(2024, 1, d), r) for c, d, r in rows], "ts_code string, trade_date date, daily_return double")
    got = {r.ts_code_a + r.ts_code_b: (r.n_days, r.correlation) for r in comovement.return_correlation(frame, 5).collect()}
    assert len(got) == 10
    assert got["AB"] == (3, pytest.approx(-1.0)) and got["AC"] == (2, None) and got["AD"] == (0, None) and got["DE"] == (0, None)


def pages(spark, rows):
    """Listing pages of two items each from (snapshot, page, minute, codes)."""
    body = lambda codes: '{"data":{"total":4,"diff":[' + ",".join(f'{{"f12":"{c}"}}' for c in codes) + "]}}"
    return spark.createDataFrame(
        [(s, p, 2, "f3", 1, dt.datetime(2024, 1, 2, 3, m), body(codes)) for s, p, m, codes in rows],
        "snapshot_id long, page int, page_size int, sort_field string, sort_order int, fetched_at timestamp, body string")


def test_numbers_too_large_for_a_double_are_null(spark):
    raw = spark.createDataFrame([("1", f"2024-01-0{i}", "1", "1", "-1e999", "1", v, "1", "1", "1", "1", "1", dt.datetime(2024, 1, 9))
                                 for i, v in enumerate(["5", "1e999", "7", "9"], 1)], RAW_BARS_SCHEMA)
    latest = latest_bars(raw)
    assert [r.volume for r in latest.orderBy("trade_date").collect()] == [5.0, None, 7.0, 9.0]
    assert latest.filter("high IS NOT NULL").isEmpty()
    assert distributions.exact_median(distributions.finite_values(latest, "volume"), "m").first().m == 7.0
    infinite = spark.createDataFrame([(1.0,), (float("inf"),), (float("nan"),), (3.0,)], "x double")
    assert distributions.exact_median(distributions.finite_values(infinite, "x"), "m").first().m == 2.0

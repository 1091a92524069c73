"""Hand-checked cases, laws and plan properties of the core operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketbars import queries
from marketbars.operators import cleaning, features, quality
from marketbars.operators.bars import latest_bars
from marketbars.schema import TYPED_BARS_SCHEMA

D0 = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 6, 1, 8, 0)


def bars_df(spark, rows):
    """Typed bars from (code, day offset, close, open, volume, turnover) tuples (made-up values)."""
    out = []
    for code, day, close, open_, volume, turnover in rows:
        out.append((code, D0 + dt.timedelta(days=day), open_, close, None if open_ is None else open_,
                    None if open_ is None else open_, volume, turnover, 1.0, 0.5, 0.1, 1.0, TS))
    return spark.createDataFrame(out, TYPED_BARS_SCHEMA)


def test_features_hand_checked(spark):
    closes = [10.0, 11.0, 9.9, 9.9, 11.88, 11.88]
    rows = [("A", i, c, c, 100.0, 1.0) for i, c in enumerate(closes)]
    rows += [("B", i, 20.0, 20.0, 100.0, 1.0) for i in range(4)]
    rows += [("C", i, 5.0, 5.0, 100.0, 1.0) for i in range(2)]
    clean = cleaning.clean(bars_df(spark, rows))
    got = {(r.ts_code, r.trade_date): r for r in features.bar_features(clean).collect()}
    a = [got[("A", D0 + dt.timedelta(days=i))] for i in range(6)]
    assert a[0].daily_return is None and a[1].daily_return == pytest.approx(0.1)
    assert [r.vol_20d for r in a[:2]] == [None, None]
    assert [round(r.vol_20d, 6) for r in a[2:]] == [0.141421, 0.1, 0.129099, 0.114018]
    assert [round(r.ma5, 6) for r in a] == [10, 10.5, 10.3, 10.2, 10.536, 10.912]
    assert round(a[5].ma120, 6) == 10.76
    scores = {r.ts_code: r.avg_volatility for r in features.avg_volatility(features.bar_features(clean)).collect()}
    assert round(scores["A"], 6) == 0.121135 and scores["B"] == 0 and "C" not in scores
    top = features.top_volatile_symbols(features.avg_volatility(features.bar_features(clean)), 1).collect()
    assert [(r.rank, r.ts_code) for r in top] == [(1, "A")]


def test_rank_ties_go_to_lower_code(spark):
    scores = spark.createDataFrame([("000002", 1.0), ("000001", 1.0), ("000003", 0.5)],
                                   "ts_code string, avg_volatility double")
    assert [r.ts_code for r in features.top_volatile_symbols(scores, 1).collect()] == ["000001"]


@pytest.mark.parametrize("n,nulls,filled", [(100, 5, True), (100, 6, False), (25000, 1251, True)])
def test_forward_fill_gate_boundary(spark, n, nulls, filled):
    # Rows 1..nulls miss their open; 1251 of 25000 is 5.004%, which rounds to 5.0 and passes.
    rows = [("A", i, 10.0, None if 1 <= i <= nulls else 5.0, 100.0, 1.0) for i in range(n)]
    df = bars_df(spark, rows)
    out = cleaning.clean(df, quality.missing_report(df))
    assert (out.filter(F.col("open").isNull()).count() == 0) == filled


def test_forward_fill_values_and_drop_order(spark):
    opens = [None, 5.0, None, None, 7.0]
    rows = [("A", i, 10.0, o, 100.0, 1.0) for i, o in enumerate(opens)]
    df = bars_df(spark, rows)
    report = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
                                   "open_missing_percent double, close_missing_percent double, "
                                   "high_missing_percent double, low_missing_percent double, "
                                   "volume_missing_percent double, turnover_missing_percent double")
    out = cleaning.gated_forward_fill(df, report).orderBy("trade_date").collect()
    assert [r.open for r in out] == [None, 5.0, 5.0, 5.0, 7.0]
    # A dropped row gives no value to fill from.
    rows = [("A", 0, 10.0, 5.0, 100.0, 1.0), ("A", 1, 0.0, 6.0, 100.0, 1.0), ("A", 2, 10.0, None, 100.0, 1.0)]
    out = cleaning.clean(bars_df(spark, rows), report.withColumn("open_missing_percent", F.lit(1.0)))
    assert [r.open for r in out.orderBy("trade_date").collect()] == [5.0, 5.0]


def test_filter_and_zero_fill(spark):
    rows = [("A", i, 10.0, 5.0, 100.0, 1.0) for i in range(100)]
    rows[3] = ("A", 3, 10.0, 5.0, 100.0, None)
    rows[4] = ("A", 4, 10.0, 5.0, None, 1.0)
    rows[5] = ("A", 5, 10.0, 5.0, None, 1.0)
    df = bars_df(spark, rows)
    out = cleaning.clean(df)
    assert out.count() == 98
    assert out.filter(F.col("turnover").isNull()).count() == 1
    edge = bars_df(spark, [("B", 0, None, 1.0, 1.0, 1.0), ("B", 1, 0.0, 1.0, 1.0, 1.0),
                           ("B", 2, -1.0, 1.0, 1.0, 1.0), ("B", 3, 1.0, 1.0, None, 1.0),
                           ("B", 4, 1.0, 1.0, -1.0, 1.0), ("B", 5, 1.0, 1.0, 0.0, 1.0)])
    kept = cleaning.filter_valid_bars(edge).collect()
    assert [r.trade_date for r in kept] == [D0 + dt.timedelta(days=5)]


def test_empty_input_closes_gates(spark):
    empty = spark.createDataFrame([], TYPED_BARS_SCHEMA)
    report = quality.missing_report(empty).collect()
    assert len(report) == 1 and report[0].open_missing_count == 0 and report[0].open_missing_percent is None
    assert cleaning.clean(empty).count() == 0


def test_latest_bars_ignores_row_order_and_partitions(spark, odd_dir):
    from marketbars.sources import tables
    raw = tables.raw_bars(spark, odd_dir)
    a = sorted(latest_bars(raw).collect())
    b = sorted(latest_bars(raw.repartition(3).orderBy(F.rand(seed=1))).collect())
    assert a == b


def test_features_laws(spark, small_dir):
    clean = queries.clean_bars_lazy(spark, small_dir)
    full = {(r.ts_code, r.trade_date): r for r in features.bar_features(clean).collect()}
    cut = clean.filter(F.col("trade_date") < F.lit("2020-01-01").cast("date"))
    for r in features.bar_features(cut).collect():
        assert r == full[(r.ts_code, r.trade_date)]
    scaled = clean.withColumn("close", F.col("close") * 3.0)
    for r in features.bar_features(scaled).limit(500).collect():
        base = full[(r.ts_code, r.trade_date)]
        assert (r.daily_return is None) == (base.daily_return is None)
        if r.daily_return is not None:
            assert r.daily_return == pytest.approx(base.daily_return, rel=1e-9, abs=1e-12)
        if r.vol_20d is not None:
            assert r.vol_20d == pytest.approx(base.vol_20d, rel=1e-7, abs=1e-12)


def test_forward_fill_idempotent_and_within_symbol(spark, odd_dir):
    latest = queries.latest_bars(spark, odd_dir)
    report = quality.missing_report(latest)
    once = cleaning.gated_forward_fill(cleaning.filter_valid_bars(latest), report)
    twice = cleaning.gated_forward_fill(once, report)
    assert sorted(once.collect()) == sorted(twice.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm(spark, small_dir):
    for name in ["bar_features", "build_features", "decode_bar_payloads", "volume_kde", "late_bar_arrivals",
                 "upsert_payload_bars", "missing_mask"]:
        plan = _plan(getattr(queries, name)(spark, small_dir))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_rolling_columns_share_one_exchange(spark, small_dir):
    feats = features.bar_features(spark.read.parquet(
        queries.clean_bars(spark, small_dir).inputFiles()[0].rsplit("/", 1)[0]))
    plan = feats._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") <= 1 or "Exchange hashpartitioning(ts_code" in plan
    executed = _plan(feats)
    assert executed.count("hashpartitioning(ts_code") == 1


def test_selected_symbols_are_broadcast(spark, small_dir):
    plan = _plan(queries.keep_selected_symbols(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_queries_under_non_ansi_session(spark, odd_dir, duck_odd):
    from tests.compare import assert_same_rows
    from marketbars.operators import bars, payloads
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_rows(queries.latest_bars(spark, odd_dir), duck_odd.sql(bars.LATEST_BARS_SQL))
        assert_same_rows(queries.decode_bar_payloads(spark, odd_dir), duck_odd.sql(payloads.DECODE_BAR_PAYLOADS_SQL))
        assert_same_rows(queries.bar_features(spark, odd_dir), duck_odd.sql(features.BAR_FEATURES_SQL), rel=1e-7)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)

"""Property tests on generated bar sets (values are made up by the generator)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketbars.operators import cleaning, distributions, features
from marketbars.schema import TYPED_BARS_SCHEMA

D0 = dt.date(2023, 1, 2)
TS = dt.datetime(2023, 6, 1)

price = st.one_of(st.none(), st.floats(min_value=0.5, max_value=500, allow_nan=False).map(lambda x: round(x, 2)))
volume = st.one_of(st.none(), st.sampled_from([0.0, -1.0]), st.floats(min_value=1, max_value=1e7).map(lambda x: float(round(x))))
bar = st.tuples(st.sampled_from(["000001", "000002", "600000"]), st.integers(0, 40), price, price, volume)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    seen, out = set(), []
    for code, day, open_, close, vol in rows:
        if (code, day) in seen:
            continue
        seen.add((code, day))
        out.append((code, D0 + dt.timedelta(days=day), open_, close, open_, open_, vol, vol, 1.0, 0.1, 0.01, 0.5, TS))
    return spark.createDataFrame(out, TYPED_BARS_SCHEMA)


@SETTINGS
@given(st.lists(bar, min_size=1, max_size=60))
def test_histogram_counts_sum_to_eligible_rows(spark, rows):
    df = _frame(spark, rows)
    eligible = df.filter(F.col("volume") > 0).count()
    hist = distributions.volume_log_histogram(df, bins=7).collect()
    assert sum(r.n for r in hist) == eligible
    assert len(hist) == (7 if eligible else 0)


@SETTINGS
@given(st.lists(bar, min_size=1, max_size=60))
def test_forward_fill_is_idempotent_and_stays_in_symbol(spark, rows):
    df = cleaning.filter_valid_bars(_frame(spark, rows))
    report = spark.createDataFrame([(0.0,) * 6], ", ".join(
        f"{c}_missing_percent double" for c in ["open", "close", "high", "low", "volume", "turnover"]))
    once = cleaning.gated_forward_fill(df, report)
    twice = cleaning.gated_forward_fill(once, report)
    assert sorted(once.collect()) == sorted(twice.collect())
    firsts = {}
    for r in sorted(df.collect(), key=lambda r: (r.ts_code, r.trade_date)):
        firsts.setdefault(r.ts_code, r)
    filled = {(r.ts_code, r.trade_date): r for r in once.collect()}
    for code, r in firsts.items():
        assert filled[(code, r.trade_date)].open == r.open


@SETTINGS
@given(st.lists(bar, min_size=1, max_size=60), st.integers(1, 5))
def test_features_ignore_partitioning(spark, rows, parts):
    clean = cleaning.clean(_frame(spark, rows))
    a = sorted(features.bar_features(clean).collect())
    b = sorted(features.bar_features(clean.repartition(parts)).collect())
    assert a == b

"""Profiles and distributions against the reference SQL and brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketbars import queries
from marketbars.operators import distributions, profile
from tests.compare import assert_same_rows

CASES = [
    ("first_valid_date", profile.FIRST_VALID_DATE_SQL),
    ("missing_mask", profile.MISSING_MASK_SQL),
    ("close_matrix", profile.CLOSE_MATRIX_SQL),
    ("completeness_by_date", profile.COMPLETENESS_BY_DATE_SQL),
    ("symbol_coverage", profile.SYMBOL_COVERAGE_SQL),
    ("close_dispersion", profile.CLOSE_DISPERSION_SQL),
    ("top_dispersed_symbols", profile.TOP_DISPERSED_SYMBOLS_SQL),
    ("rebase_close", profile.REBASE_CLOSE_SQL),
    ("volume_log_histogram", distributions.VOLUME_LOG_HISTOGRAM_SQL),
    ("volume_kde", distributions.VOLUME_KDE_SQL),
    ("volume_median", distributions.VOLUME_MEDIAN_SQL),
    ("return_histogram", distributions.RETURN_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, name, sql):
    assert_same_rows(getattr(queries, name)(spark, odd_dir), duck_odd.sql(sql), rel=1e-7)


def test_histogram_edge_cases(spark):
    vals = spark.createDataFrame([(0.0,), (1.0,), (20.0,), (100.0,)], "volume double")
    hist = distributions.volume_log_histogram(vals, bins=2).orderBy("bin").collect()
    assert [r.n for r in hist] == [1, 2]
    same = spark.createDataFrame([(0.5,), (0.5,), (0.5,)], "daily_return double")
    rows = distributions.return_histogram(same).collect()
    assert len(rows) == 100 and {r.bin for r in rows if r.n} == {0} and sum(r.n for r in rows) == 3
    empty = spark.createDataFrame([], "daily_return double")
    assert distributions.return_histogram(empty).count() == 0


def test_exact_median_small_and_narrowed(spark, monkeypatch):
    vals = spark.createDataFrame([(1.0,), (2.0,), (None,), (4.0,), (9.0,)], "x double").filter("x is not null")
    assert distributions.exact_median(vals).first()[0] == 3.0
    # Few buckets make for many narrowing rounds; compared with NumPy.
    monkeypatch.setattr(distributions, "SELECT_BUCKETS", 8)
    rng = np.random.default_rng(7)
    data = np.concatenate([rng.integers(-5, 3000, 1500), np.full(400, 17), [1e9, -1e9]]).astype(float)
    df = spark.createDataFrame([(float(v),) for v in data], "x double")
    assert distributions.exact_median(df).first()[0] == float(np.median(data))
    odd = spark.createDataFrame([(float(v),) for v in data[:-1]], "x double")
    assert distributions.exact_median(odd).first()[0] == float(np.median(data[:-1]))
    none = spark.createDataFrame([], "x double")
    assert distributions.exact_median(none).first()[0] is None


def _rank_bounds(sorted_vals, v):
    lo = np.searchsorted(sorted_vals, v, side="left") + 1
    hi = np.searchsorted(sorted_vals, v, side="right")
    return lo, hi


def test_approx_volume_median_rank_error(spark, odd_dir):
    got = queries.approx_volume_median(spark, odd_dir).first()[0]
    vols = np.sort(np.array([r[0] for r in queries.latest_bars(spark, odd_dir)
                             .filter(F.col("volume").isNotNull()).select("volume").collect()]))
    n = len(vols)
    lo, hi = _rank_bounds(vols, got)
    assert got in set(vols)
    assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_approx_return_quantiles_rank_error(spark, odd_dir):
    got = queries.approx_return_quantiles(spark, odd_dir).orderBy("q").collect()
    rets = np.sort(np.array([r[0] for r in queries.bar_features(spark, odd_dir)
                             .filter(F.col("daily_return").isNotNull()).select("daily_return").collect()]))
    n = len(rets)
    assert [r.q for r in got] == list(distributions.RETURN_QUANTILES)
    values = [r.value for r in got]
    assert values == sorted(values)
    for r in got:
        lo, hi = _rank_bounds(rets, r.value)
        assert lo - 0.001 * n - 1 <= r.q * n <= hi + 0.001 * n + 1


def test_approx_symbols_per_month_close_to_exact(spark, odd_dir, duck_odd):
    got = {r.month: r.n_symbols for r in queries.approx_symbols_per_month(spark, odd_dir).collect()}
    exact = dict(duck_odd.sql(
        "WITH " + profile.FIRST_VALID_DATE_SQL.split("WITH ", 1)[1].split("\nSELECT")[0]
        + " SELECT date_trunc('month', trade_date)::DATE AS m, count(DISTINCT ts_code) FROM latest GROUP BY 1"
    ).fetchall())
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n

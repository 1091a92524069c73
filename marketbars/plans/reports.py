"""Chart-ready tables: the raw-data profile and the feature report.

Each report is a dict of small DataFrames, one per chart. :func:`stack` turns
such a dict into one long table ``(part, key, position, value)`` (value as
text), which is convenient for storing or shipping all parts together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators import distributions, features, profile


def raw_profile(bars: DataFrame, n_dispersed: int = 5) -> dict[str, DataFrame]:
    """Completeness grid, rebased prices of the most dispersed symbols, volume bins and stats."""
    top = profile.top_dispersed_symbols(profile.close_dispersion(bars), n_dispersed)
    return {
        "missing_mask": profile.missing_mask(bars),
        "top_dispersed_symbols": top,
        "rebase_close": profile.rebase_close(bars, top, bound=n_dispersed),
        "volume_log_histogram": distributions.volume_log_histogram(bars),
        "volume_kde": distributions.volume_kde(bars),
        "volume_median": distributions.exact_median(distributions.finite_values(bars, "volume"),
                                                    "median_volume"),
    }


def feature_report(screened: DataFrame, tscode: str | None = None) -> dict[str, DataFrame]:
    """Volatility ranking, one symbol's price and moving-average trend, return histogram."""
    return {
        "volatility_ranking": features.volatility_ranking(screened),
        "symbol_trend": features.symbol_trend(screened, tscode),
        "return_histogram": distributions.return_histogram(screened),
    }


def stack(parts: dict[str, DataFrame], keys: dict[str, list[str]] | None = None) -> DataFrame:
    """One long table of all parts: part name, row key, column name and value text."""
    keys = keys or {}
    out = None
    for name, df in parts.items():
        key_cols = keys[name] if name in keys else [df.columns[0]]
        key = F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]) if key_cols else F.lit("")
        values = [c for c in df.columns if c not in key_cols]
        if not values:
            values, key = key_cols, F.lit("")
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("position"), F.col(c).cast("string").alias("value"))
                                    for c in values]))
        part = df.select(F.lit(name).alias("part"), key.alias("key"), cells.alias("cell"))
        part = part.select("part", "key", "cell.position", "cell.value")
        out = part if out is None else out.unionByName(part)
    return out


RAW_PROFILE_KEYS = {
    "missing_mask": ["ts_code", "trade_date"],
    "top_dispersed_symbols": ["rank"],
    "rebase_close": ["ts_code", "trade_date"],
    "volume_log_histogram": ["bin"],
    "volume_kde": ["i"],
    "volume_median": [],
}
FEATURE_REPORT_KEYS = {
    "volatility_ranking": ["rank"],
    "symbol_trend": ["trade_date"],
    "return_histogram": ["bin"],
}

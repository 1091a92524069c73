"""Rolling features per symbol and the volatility screen.

All rolling columns use the one window spec of :func:`marketbars.schema.bar_window`
with trailing ROWS frames, so Catalyst plans them over a single exchange on
``ts_code`` and a single sort by ``trade_date``. One symbol's history is at most
one row per trading day, so each window partition stays small however many
symbols there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.sqlref import CLEAN_COLS, statement
from marketbars.schema import CLEAN_BAR_COLUMNS, FEATURE_COLUMNS, bar_window, trailing

MA_PERIODS = (5, 20, 60, 120)
VOLATILITY_ROWS = 20
VOLUME_MA_ROWS = 5


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Adds ``prev_close`` (close of the previous row) and ``daily_return``."""
    prev = F.lag("close").over(bar_window())
    out = bars.withColumn("prev_close", prev)
    return out.withColumn(
        "daily_return", F.try_divide(F.col("close") - F.col("prev_close"), F.col("prev_close"))
    )


def rolling_volatility(returns: Column, n: int = VOLATILITY_ROWS) -> Column:
    """Sample standard deviation of the non-null returns of the trailing ``n`` rows."""
    return F.stddev_samp(returns).over(trailing(n))


def moving_average(c: Column, n: int) -> Column:
    """Mean of the non-null values of the trailing ``n`` rows (partial frames count)."""
    return F.avg(c).over(trailing(n))


def bar_features(clean: DataFrame, ma_periods=MA_PERIODS, vol_rows: int = VOLATILITY_ROWS,
                 vma_rows: int = VOLUME_MA_ROWS, carry: tuple[str, ...] = ()) -> DataFrame:
    """Clean bars plus daily_return, vol_20d, ma5, ma20, ma60, ma120 and vma5.

    ``carry`` names extra input columns passed through after the clean columns.
    """
    with_ret = with_daily_return(clean)
    mas = [moving_average(F.col("close"), n).alias(f"ma{n}") for n in ma_periods]
    return with_ret.select(
        *CLEAN_BAR_COLUMNS,
        *carry,
        "daily_return",
        rolling_volatility(F.col("daily_return"), vol_rows).alias(f"vol_{vol_rows}d"),
        *mas,
        moving_average(F.col("volume"), vma_rows).alias(f"vma{vma_rows}"),
    )


def daily_return(clean: DataFrame) -> DataFrame:
    """ts_code, trade_date, close, prev_close and daily_return of every clean bar."""
    return with_daily_return(clean).select("ts_code", "trade_date", "close", "prev_close", "daily_return")


def rolling_volatility_table(returns: DataFrame, n: int = VOLATILITY_ROWS) -> DataFrame:
    """ts_code, trade_date, daily_return and its trailing ``n``-row volatility."""
    return returns.select("ts_code", "trade_date", "daily_return",
                          rolling_volatility(F.col("daily_return"), n).alias(f"vol_{n}d"))


def moving_averages(clean: DataFrame, periods=MA_PERIODS) -> DataFrame:
    """ts_code, trade_date, close and the trailing means of close."""
    return clean.select("ts_code", "trade_date", "close",
                        *[moving_average(F.col("close"), n).alias(f"ma{n}") for n in periods])


def volume_moving_average(clean: DataFrame, n: int = VOLUME_MA_ROWS) -> DataFrame:
    """ts_code, trade_date, volume and the trailing mean of non-null volume."""
    return clean.select("ts_code", "trade_date", "volume",
                        moving_average(F.col("volume"), n).alias(f"vma{n}"))


def volume_spikes(averages: DataFrame, multiple: float = 3.0) -> DataFrame:
    """Bars whose volume exceeds ``multiple`` times their trailing average (which includes them)."""
    spikes = averages.filter(F.col("volume") > F.col("vma5") * multiple)
    return spikes.select("ts_code", "trade_date", "volume", "vma5", (F.col("volume") / F.col("vma5")).alias("ratio"))


def _defined(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def drop_warmup_rows(features: DataFrame) -> DataFrame:
    """Rows whose vol_20d and ma20 are both defined (neither null nor NaN)."""
    return features.filter(_defined("vol_20d") & _defined("ma20"))


def avg_volatility(features: DataFrame) -> DataFrame:
    """Per symbol: the mean vol_20d of its rows after warm-up rows are dropped."""
    return drop_warmup_rows(features).groupBy("ts_code").agg(F.avg("vol_20d").alias("avg_volatility"))


def rank_by(scores: DataFrame, score: str, n: int | None) -> DataFrame:
    """Rank rows by ``score`` descending (nulls last), ties to the lower ts_code.

    A global ``row_number`` with a rank filter lets Spark insert a per-partition
    group limit before the single-partition sort, so only ``n`` rows per task move.
    """
    order = Window.orderBy(F.col(score).desc_nulls_last(), F.col("ts_code").asc())
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    if n is not None:
        ranked = ranked.filter(F.col("rank") <= n)
    return ranked.select("rank", "ts_code", score)


def top_volatile_symbols(scores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` symbols with the highest avg_volatility, with their rank."""
    return rank_by(scores, "avg_volatility", n)


def keep_symbols(bars: DataFrame, symbols: DataFrame, bound: int | None = None) -> DataFrame:
    """Every row of ``bars`` whose ts_code is in ``symbols`` (a left semi join).

    A top-N list, which holds at most ``bound`` keys, is broadcast; for other
    lists Spark's adaptive planner picks the join from measured sizes.
    """
    keys = symbols.select("ts_code")
    if bound is not None:
        keys = F.broadcast(keys)
    return bars.join(keys, "ts_code", "left_semi")


def screen_most_volatile(features: DataFrame, n: int = 50) -> DataFrame:
    """Warm rows of the ``n`` symbols with the highest mean volatility."""
    warm = drop_warmup_rows(features)
    scores = warm.groupBy("ts_code").agg(F.avg("vol_20d").alias("avg_volatility"))
    return keep_symbols(warm, top_volatile_symbols(scores, n), bound=n)


def volatility_ranking(screened: DataFrame) -> DataFrame:
    """Every screened symbol with its mean vol_20d, ranked from 1."""
    scores = screened.groupBy("ts_code").agg(F.avg("vol_20d").alias("avg_volatility"))
    return rank_by(scores, "avg_volatility", None)


def symbol_trend(screened: DataFrame, tscode: str | None = None) -> DataFrame:
    """trade_date, close, ma5, ma20, ma60 of one symbol (default: the most volatile)."""
    if tscode is not None:
        rows = screened.filter(F.col("ts_code") == F.lit(tscode))
    else:
        rows = keep_symbols(screened, rank_by(
            screened.groupBy("ts_code").agg(F.avg("vol_20d").alias("avg_volatility")),
            "avg_volatility", 1), bound=1)
    return rows.select("trade_date", "close", "ma5", "ma20", "ma60").orderBy("trade_date")


def feature_snapshot_latest(features: DataFrame) -> DataFrame:
    """Per symbol, the feature values of its row with the greatest trade_date."""
    cols = ["close", *FEATURE_COLUMNS]
    latest = features.groupBy("ts_code").agg(F.max(F.struct("trade_date", *cols)).alias("r"))
    return latest.select("ts_code", *[F.col(f"r.{c}").alias(c) for c in ["trade_date", *cols]])


_FEAT_COLS = ", ".join([*CLEAN_COLS, *FEATURE_COLUMNS])

BAR_FEATURES_SQL = statement(f"SELECT {_FEAT_COLS} FROM feat", "feat")
DAILY_RETURN_SQL = statement(
    "SELECT ts_code, trade_date, close, prev_close_ AS prev_close, "
    "(close - prev_close_) / nullif(prev_close_, 0) AS daily_return FROM ret", "ret")
ROLLING_VOLATILITY_SQL = statement("SELECT ts_code, trade_date, daily_return, vol_20d FROM feat", "feat")
MOVING_AVERAGES_SQL = statement("SELECT ts_code, trade_date, close, ma5, ma20, ma60, ma120 FROM feat", "feat")
VOLUME_MOVING_AVERAGE_SQL = statement("SELECT ts_code, trade_date, volume, vma5 FROM feat", "feat")
DROP_WARMUP_ROWS_SQL = statement(f"SELECT {_FEAT_COLS} FROM warm", "warm")
AVG_VOLATILITY_SQL = statement("SELECT * FROM scores", "scores")
TOP_VOLATILE_SYMBOLS_SQL = statement(
    "SELECT CAST(row_number() OVER (ORDER BY avg_volatility DESC, ts_code) AS INTEGER) AS rank, "
    "ts_code, avg_volatility FROM scores ORDER BY rank LIMIT 10", "scores")
KEEP_SELECTED_SYMBOLS_SQL = statement(
    f"SELECT {_FEAT_COLS} FROM feat WHERE ts_code IN "
    "(SELECT ts_code FROM scores ORDER BY avg_volatility DESC, ts_code LIMIT 10)", "feat", "scores")
BUILD_FEATURES_SQL = statement(f"SELECT {_FEAT_COLS} FROM screened", "screened")
VOLATILITY_RANKING_SQL = statement(
    "SELECT CAST(row_number() OVER (ORDER BY avg_volatility DESC, ts_code) AS INTEGER) AS rank, ts_code, "
    "avg_volatility FROM (SELECT ts_code, avg(vol_20d) AS avg_volatility FROM screened GROUP BY ts_code)",
    "screened")
SYMBOL_TREND_SQL = statement(
    "SELECT trade_date, close, ma5, ma20, ma60 FROM screened WHERE ts_code = "
    "(SELECT ts_code FROM (SELECT ts_code, avg(vol_20d) AS a FROM screened GROUP BY ts_code) "
    "ORDER BY a DESC, ts_code LIMIT 1)", "screened")
FEATURE_SNAPSHOT_LATEST_SQL = statement(
    "SELECT ts_code, trade_date, close, daily_return, vol_20d, ma5, ma20, ma60, ma120, vma5 FROM "
    "(SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC) AS rn_ FROM feat) "
    "WHERE rn_ = 1", "feat")
PREV_CLOSE_SQL = statement("SELECT ts_code, trade_date, close, prev_close_ AS prev_close FROM ret", "ret")
STAGE_ROW_COUNTS_SQL = statement(
    "SELECT 'raw' AS stage, (SELECT count(*) FROM raw_bars) AS n_rows UNION ALL "
    "SELECT 'clean', (SELECT count(*) FROM clean) UNION ALL SELECT 'features', (SELECT count(*) FROM screened)",
    "clean", "screened")
VOLUME_SPIKES_SQL = statement(
    "SELECT ts_code, trade_date, volume, vma5, volume / vma5 AS ratio FROM feat WHERE volume > 3.0 * vma5", "feat")

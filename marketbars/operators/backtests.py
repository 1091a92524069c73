"""Tests of the volatility screen and the moving averages on past bars, without look-ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.sqlref import statement
from marketbars.schema import bar_window, running

COMPLETE_ROWS = 20
LEAST_RISE = 1e-9


def monthly_scores(features: DataFrame) -> DataFrame:
    """Per symbol and month with a bar: ``score`` (mean volatility so far) and ``next_return``.

    The bars are summed up per month first; only those sums, at most twelve a
    year, are carried forward. ``next_return`` is null unless the symbol has a
    bar in the very next month.
    """
    monthly = features.groupBy("ts_code", F.trunc("trade_date", "month").alias("month")).agg(
        F.sum("vol_20d").alias("vol_"), F.count("vol_20d").alias("n_"),
        F.max(F.struct("trade_date", "close"))["close"].alias("last_close"))
    months, so_far = bar_window(order="month"), running(order="month")
    after = F.lead(F.struct("month", "last_close")).over(months)
    scored = monthly.select("ts_code", "month", "last_close", after.alias("after_"),
                            F.try_divide(F.sum("vol_").over(so_far), F.sum("n_").over(so_far)).alias("score"))
    follows = F.col("after_.month") == F.add_months("month", 1)
    return scored.filter(F.col("score").isNotNull()).select(
        "ts_code", "month", "score", F.when(follows, F.col("after_.last_close") / F.col("last_close") - 1).alias("next_return"))


def backtest_volatility_screen(features: DataFrame, n: int = 50) -> DataFrame:
    """Each month, the mean following return of the ``n`` most volatile symbols so far and of all.

    Ties go to the lower ts_code. A month is ranked in one window over its
    symbols, one row each.
    """
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.col("score").desc(), "ts_code"))
    rows = monthly_scores(features).withColumn("picked_", rank <= n)
    picked_return = F.when(F.col("picked_"), F.col("next_return"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.count_if("picked_").alias("n_picked"),
        F.count(picked_return).alias("n_held"),
        F.avg(picked_return).alias("picked_return"),
        F.avg("next_return").alias("market_return"),
    )


def backtest_ma_cross(features: DataFrame) -> DataFrame:
    """Every trade from buying when the 5-bar average rises above the 20-bar one until it falls back.

    Signals count from a symbol's 20th bar on, when both averages are complete,
    and are carried out at the close of the next bar. The exit columns are null
    while a purchase is not yet sold.
    """
    bars = bar_window()
    up = F.col("ma5") - F.col("ma20") > F.col("ma20") * LEAST_RISE
    after = F.lead(F.struct("trade_date", "close", "nth")).over(bars)
    rows = features.select("ts_code", "trade_date", "close", up.alias("up"), F.row_number().over(bars).alias("nth"))
    rows = rows.withColumn("next_", after).filter(F.col("nth") >= COMPLETE_ROWS)
    turns = rows.withColumn("before_", F.lag("up").over(bars)).filter(F.col("up") != F.col("before_"))
    # Turns alternate, so the one after a purchase sells it.
    trades = turns.withColumn("sold_", F.lead("next_").over(bars)).filter(F.col("up") & F.col("next_").isNotNull())
    return trades.select(
        "ts_code", F.col("next_.trade_date").alias("entry_date"), F.col("next_.close").alias("entry_close"),
        F.col("sold_.trade_date").alias("exit_date"), F.col("sold_.close").alias("exit_close"),
        (F.col("sold_.nth") - F.col("next_.nth")).cast("bigint").alias("n_bars"),
        (F.col("sold_.close") / F.col("next_.close") - 1).alias("trade_return"))


BACKTEST_VOLATILITY_SCREEN_SQL = statement(
    "SELECT month, count(*) AS n_scored, count(*) FILTER (WHERE rn <= 50) AS n_picked, "
    "count(r) FILTER (WHERE rn <= 50) AS n_held, avg(r) FILTER (WHERE rn <= 50) AS picked_return, "
    "avg(r) AS market_return FROM (SELECT s.month, n.close / s.close - 1 AS r, "
    "row_number() OVER (PARTITION BY s.month ORDER BY score DESC, s.ts_code) AS rn FROM scored s "
    "LEFT JOIN ends n ON n.ts_code = s.ts_code AND n.month = s.month + INTERVAL 1 MONTH) GROUP BY month",
    "ends", "scored",
    extra={
        "ends": "SELECT ts_code, CAST(date_trunc('month', trade_date) AS DATE) AS month, "
                "last(close ORDER BY trade_date) AS close FROM feat GROUP BY 1, 2",
        "scored": "SELECT e.ts_code, e.month, any_value(e.close) AS close, avg(f.vol_20d) AS score FROM ends e "
                  "JOIN feat f ON f.ts_code = e.ts_code AND f.trade_date < e.month + INTERVAL 1 MONTH "
                  "GROUP BY 1, 2 HAVING count(f.vol_20d) > 0",
    }, extra_depends={"ends": ["feat"], "scored": ["ends", "feat"]})
BACKTEST_MA_CROSS_SQL = statement(
    "SELECT b.ts_code, e.trade_date AS entry_date, e.close AS entry_close, x.trade_date AS exit_date, x.close AS exit_close, "
    "x.nth - e.nth AS n_bars, x.close / e.close - 1 AS trade_return FROM rows b JOIN rows p ON p.ts_code = b.ts_code "
    "AND p.nth = b.nth - 1 AND p.nth >= 20 AND NOT p.up AND b.up JOIN rows e ON e.ts_code = b.ts_code AND e.nth = b.nth + 1 "
    "LEFT JOIN rows x ON x.ts_code = b.ts_code AND x.nth = 1 + (SELECT min(d.nth) FROM rows d WHERE d.ts_code = b.ts_code "
    "AND d.nth > b.nth AND NOT d.up)", "rows",
    extra={"rows": "SELECT ts_code, trade_date, close, ma5 - ma20 > ma20 * 1e-9 AS up, "
                   "row_number() OVER (PARTITION BY ts_code ORDER BY trade_date) AS nth FROM feat"}, extra_depends={"rows": ["feat"]})

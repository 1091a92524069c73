"""Daily bars resampled to longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.sqlref import statement
from marketbars.schema import PRICE_COLUMNS, bar_window


def weekly_bars(daily: DataFrame) -> DataFrame:
    """One bar per symbol and calendar week (Monday to Sunday) with at least one daily bar.

    The open is that of the week's first bar, even if null; high and low span all
    known prices, so they always enclose the close. ``change_pct`` compares with the
    symbol's previous weekly bar, however far back.
    """
    prices = [F.col(c) for c in PRICE_COLUMNS]
    week = F.date_sub("trade_date", F.weekday("trade_date"))
    weekly = daily.groupBy("ts_code", week.alias("week_start")).agg(
        F.min(F.struct("trade_date", "open"))["open"].alias("open"),
        F.max(F.struct("trade_date", "close"))["close"].alias("close"),
        F.max(F.greatest(*prices)).alias("high"),
        F.min(F.least(*prices)).alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.count(F.lit(1)).alias("n_days"),
    )
    before = F.lag("close").over(bar_window(order="week_start"))
    return weekly.withColumn("change_pct", (F.col("close") / before - 1) * 100)


WEEKLY_BARS_SQL = statement(
    "SELECT *, (close / lag(close) OVER (PARTITION BY ts_code ORDER BY week_start) - 1) * 100 AS change_pct FROM ("
    "SELECT ts_code, CAST(date_trunc('week', trade_date) AS DATE) AS week_start, "
    "first(open ORDER BY trade_date) AS open, last(close ORDER BY trade_date) AS close, "
    "max(greatest(open, close, high, low)) AS high, min(least(open, close, high, low)) AS low, "
    "sum(volume) AS volume, sum(turnover) AS turnover, count(*) AS n_days FROM clean GROUP BY 1, 2)", "clean")

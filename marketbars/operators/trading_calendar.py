"""Work along the trading calendar: numbered days, runs of halted days, price history that doesn't join up.

A calendar holds one row per trading day, some 250 a year, however many symbols
and bars there are. That bound is why it may be numbered in one window and
broadcast to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.merge import _merge_sql
from marketbars.operators.profile import trading_days
from marketbars.operators.sqlref import statement
from marketbars.schema import PRICE_COLUMNS, bar_window

PRICE_TOLERANCE = 0.005


def numbered_days(bars: DataFrame) -> DataFrame:
    """``trade_date`` and ``day_no``: the trading days of ``bars``, numbered from 1 without gaps."""
    return trading_days(bars).withColumn("day_no", F.row_number().over(Window.orderBy("trade_date")))


def with_day_number(rows: DataFrame, days: DataFrame) -> DataFrame:
    """``rows`` on a trading day, with its ``day_no``."""
    return rows.join(F.broadcast(days), "trade_date")


def halted_days(eod: DataFrame) -> DataFrame:
    """(ts_code, trade_date) of end-of-day rows without volume whose known prices are all equal.

    A row without any price is missing data, not a halt. Repeated rows count once.
    """
    prices = [F.col(c) for c in PRICE_COLUMNS]
    halted = (F.col("volume") == 0) & (F.greatest(*prices) == F.least(*prices))
    return eod.filter(halted).select("ts_code", "trade_date").distinct()


def suspension_runs(eod: DataFrame, bars: DataFrame) -> DataFrame:
    """Runs of halted days per symbol, and how many of their days ``bars`` has no row for.

    Days in a run follow each other in the calendar of ``eod``: a trading day
    without a row, or with one that is not halted, ends the run.
    """
    landed = bars.select("ts_code", "trade_date", F.lit(True).alias("landed_"))
    halted = with_day_number(halted_days(eod), numbered_days(eod)).join(landed, ["ts_code", "trade_date"], "left")
    # Within a run the day number and the row number grow together.
    run = F.col("day_no") - F.row_number().over(bar_window())
    return (halted.withColumn("run_", run).groupBy("ts_code", "run_")
            .agg(F.min("trade_date").alias("start_date"), F.max("trade_date").alias("end_date"),
                 F.count(F.lit(1)).alias("n_days"), F.count_if(F.col("landed_").isNull()).alias("n_without_bar"))
            .drop("run_"))


def price_basis_breaks(merged: DataFrame, tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Bars whose stated previous close isn't the close held for the trading day before.

    ``merged`` has a ``source`` column. A bar is compared only with the calendar's
    previous day, never across a gap, and only when both closes are above 0.
    """
    rows = with_day_number(merged, numbered_days(merged))
    before = F.lag(F.struct("day_no", "close", "source")).over(bar_window())
    rows = rows.withColumn("before_", before).filter(
        (F.col("before_.day_no") == F.col("day_no") - 1) & (F.col("before_.close") > 0) & (F.col("close") > 0))
    stated, held = F.col("stated_prev_close"), F.col("held_prev_close")
    return rows.select(
        "ts_code", "trade_date", (F.col("close") - F.col("change_amt")).alias("stated_prev_close"),
        F.col("before_.close").alias("held_prev_close"), "source", F.col("before_.source").alias("prev_source"),
    ).filter(F.abs(stated - held) > tolerance).select(
        "ts_code", "trade_date", stated, held, (stated / held).alias("factor"), "source", "prev_source")


SUSPENSION_RUNS_SQL = statement(
    "SELECT ts_code, min(trade_date) AS start_date, max(trade_date) AS end_date, count(*) AS n_days, "
    "count(*) FILTER (WHERE NOT landed) AS n_without_bar FROM (SELECT *, sum(starts) OVER (PARTITION BY ts_code "
    "ORDER BY trade_date) AS run FROM (SELECT h.ts_code, h.trade_date, (h.ts_code, h.trade_date) IN "
    "(SELECT (ts_code, trade_date) FROM latest) AS landed, CASE WHEN lag(h.trade_date) OVER (PARTITION BY h.ts_code "
    "ORDER BY h.trade_date) = d.prev_day THEN 0 ELSE 1 END AS starts FROM halted h JOIN days d USING (trade_date))) "
    "GROUP BY ts_code, run", "latest", "halted", "days",
    extra={
        "halted": "SELECT DISTINCT ts_code, trade_date FROM eod_bars WHERE volume = 0 AND "
                  "len(list_distinct([open, close, high, low])) = 1",
        "days": "SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_day FROM "
                "(SELECT DISTINCT trade_date FROM eod_bars)",
    })

PRICE_BASIS_BREAKS_SQL = _merge_sql(
    "SELECT b.ts_code, b.trade_date, b.close - b.change_amt AS stated_prev_close, p.close AS held_prev_close, "
    "(b.close - b.change_amt) / p.close AS factor, if(b.src = 1, 'payload', 'raw') AS source, "
    "if(p.src = 1, 'payload', 'raw') AS prev_source FROM ups b JOIN days d USING (trade_date) "
    "JOIN ups p ON p.ts_code = b.ts_code AND p.trade_date = d.prev_day WHERE b.close > 0 AND p.close > 0 "
    "AND abs(b.close - b.change_amt - p.close) > 0.005", "ups", "days",
    extra={"days": "SELECT trade_date, lag(trade_date) OVER (ORDER BY trade_date) AS prev_day FROM "
                   "(SELECT DISTINCT trade_date FROM ups)"}, extra_depends={"days": ["ups"]})

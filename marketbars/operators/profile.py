"""Profiles of the typed bar table: listing dates, completeness and dispersion.

The trading-day dimension (distinct ``trade_date`` values) is bounded by the
calendar, at most one row per day of the covered span, however many symbols
or fetches the data holds. Operators below use it as a small dimension:
a sorted day array is passed to each symbol row as a scalar subquery, and
running counts over days run as one small window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.features import keep_symbols, rank_by
from marketbars.operators.sqlref import statement
from marketbars.schema import running

CLOSE_MATRIX_DAYS = ("2024-12-02", "2024-12-09", "2024-12-16", "2024-12-23", "2024-12-30")


def trading_days(bars: DataFrame) -> DataFrame:
    """Distinct trade dates of the bars."""
    return bars.select("trade_date").filter(F.col("trade_date").isNotNull()).distinct()


def first_valid_date(bars: DataFrame) -> DataFrame:
    """Per symbol: its earliest trade_date with a non-null close (null when none)."""
    first = F.min(F.when(F.col("close").isNotNull(), F.col("trade_date")))
    return bars.groupBy("ts_code").agg(first.alias("first_valid_date"))


def missing_mask(bars: DataFrame) -> DataFrame:
    """Completeness grid: each symbol on each trading day, missing when it has no close.

    The grid is generated per symbol row by exploding the sorted day array, then
    joined to the bars that do have a close on their key.
    """
    days = trading_days(bars).agg(F.sort_array(F.collect_list("trade_date")).alias("d")).scalar()
    grid = first_valid_date(bars).select(
        "ts_code", "first_valid_date", F.explode(days).alias("trade_date"))
    present = (bars.filter(F.col("close").isNotNull())
               .select("ts_code", "trade_date", F.lit(True).alias("has_close_")))
    out = grid.join(present, ["ts_code", "trade_date"], "left")
    return out.select("ts_code", "first_valid_date", "trade_date",
                      F.col("has_close_").isNull().alias("is_missing"))


def close_matrix(bars: DataFrame, days=CLOSE_MATRIX_DAYS) -> DataFrame:
    """One row per symbol and one close column ``d_YYYY_MM_DD`` per chosen day.

    Written as conditional aggregates (a pivot with a fixed value list), so it is
    one partial-then-final hash aggregate and the day list is never computed.
    """
    cols = []
    for d in days:
        day = dt.date.fromisoformat(d)
        cols.append(F.max(F.when(F.col("trade_date") == F.lit(day), F.col("close")))
                    .alias("d_" + d.replace("-", "_")))
    return bars.groupBy("ts_code").agg(*cols)


def completeness_by_date(bars: DataFrame) -> DataFrame:
    """Per trading day: symbols listed (between first and last close), present, share.

    ``n_listed`` is a sweep over days: symbols whose first close is on or before
    the day, minus those whose last close is before it. Both are running sums of
    per-day event counts, so no symbol-by-day pairs are formed.
    """
    with_close = bars.filter(F.col("close").isNotNull())
    spans = with_close.groupBy("ts_code").agg(F.min("trade_date").alias("first_"),
                                              F.max("trade_date").alias("last_"))
    starts = spans.groupBy(F.col("first_").alias("trade_date")).agg(F.count(F.lit(1)).alias("starts_"))
    ends = spans.groupBy(F.col("last_").alias("trade_date")).agg(F.count(F.lit(1)).alias("ends_"))
    present = with_close.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_present"))
    days = (trading_days(bars).join(starts, "trade_date", "left").join(ends, "trade_date", "left")
            .join(present, "trade_date", "left"))
    over_days = Window.orderBy("trade_date")
    started = F.sum(F.coalesce("starts_", F.lit(0))).over(
        over_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ended_before = F.coalesce(F.sum(F.coalesce("ends_", F.lit(0))).over(
        over_days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = days.select("trade_date", (started - ended_before).cast("bigint").alias("n_listed"),
                      F.coalesce("n_present", F.lit(0)).cast("bigint").alias("n_present"))
    return out.withColumn("share", F.try_divide(F.col("n_present").cast("double"), F.col("n_listed")))


def close_dispersion(bars: DataFrame) -> DataFrame:
    """Per symbol: sample standard deviation of its non-null closes."""
    return bars.groupBy("ts_code").agg(F.stddev_samp("close").alias("close_std"))


def top_dispersed_symbols(dispersion: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` symbols with the highest close_std (nulls last, ties to lower code)."""
    return rank_by(dispersion, "close_std", n)


def rebase_close(bars: DataFrame, symbols: DataFrame, bound: int | None = None) -> DataFrame:
    """Closes indexed to 100 at each symbol's first row (null if that close is null or 0)."""
    rows = keep_symbols(bars, symbols, bound=bound)
    first_close = F.first("close", ignorenulls=False).over(running())
    return rows.select("ts_code", "trade_date", "close",
                       (F.try_divide(F.col("close"), first_close) * F.lit(100.0)).alias("rebased_close"))


def symbol_coverage(bars: DataFrame) -> DataFrame:
    """Per symbol: first and last day, bars, closes and trading days missing in its span.

    Trading days get an ordinal from one small window over the day dimension;
    the missing days in a span are then ``ordinal(last) - ordinal(first) + 1 - bars``.
    """
    days = trading_days(bars).withColumn("ord_", F.row_number().over(Window.orderBy("trade_date")))
    per = bars.groupBy("ts_code").agg(
        F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_bars"), F.count("close").alias("n_close"))
    first_ord = days.select(F.col("trade_date").alias("first_date"), F.col("ord_").alias("o1_"))
    last_ord = days.select(F.col("trade_date").alias("last_date"), F.col("ord_").alias("o2_"))
    out = per.join(first_ord, "first_date").join(last_ord, "last_date")
    missing = (F.col("o2_") - F.col("o1_") + 1 - F.col("n_bars")).cast("bigint")
    return out.select("ts_code", "first_date", "last_date", "n_bars", "n_close",
                      missing.alias("n_missing_days"))


FIRST_VALID_DATE_SQL = statement(
    "SELECT ts_code, min(trade_date) FILTER (WHERE close IS NOT NULL) AS first_valid_date "
    "FROM latest GROUP BY ts_code", "latest")
MISSING_MASK_SQL = statement(
    "SELECT s.ts_code, s.first_valid_date, d.trade_date, "
    "NOT EXISTS (SELECT 1 FROM latest b WHERE b.ts_code = s.ts_code AND b.trade_date = d.trade_date "
    "AND b.close IS NOT NULL) AS is_missing FROM "
    "(SELECT ts_code, min(trade_date) FILTER (WHERE close IS NOT NULL) AS first_valid_date "
    "FROM latest GROUP BY ts_code) s, (SELECT DISTINCT trade_date FROM latest) d", "latest")
CLOSE_MATRIX_SQL = statement(
    "SELECT ts_code, "
    + ", ".join(f"max(close) FILTER (WHERE trade_date = DATE '{d}') AS d_{d.replace('-', '_')}"
                for d in CLOSE_MATRIX_DAYS)
    + " FROM latest GROUP BY ts_code", "latest")
COMPLETENESS_BY_DATE_SQL = statement(
    "SELECT d.trade_date, "
    "CAST((SELECT count(*) FROM spans s WHERE d.trade_date BETWEEN s.f AND s.l) AS BIGINT) AS n_listed, "
    "CAST((SELECT count(*) FROM latest b WHERE b.trade_date = d.trade_date AND b.close IS NOT NULL) AS BIGINT) "
    "AS n_present FROM (SELECT DISTINCT trade_date FROM latest) d",
    "latest", "spans",
    extra={"spans": "SELECT ts_code, min(trade_date) AS f, max(trade_date) AS l FROM latest "
                    "WHERE close IS NOT NULL GROUP BY ts_code"},
    extra_depends={"spans": ["latest"]},
)
COMPLETENESS_BY_DATE_SQL = (
    "SELECT trade_date, n_listed, n_present, CASE WHEN n_listed > 0 THEN n_present / n_listed END AS share "
    f"FROM ({COMPLETENESS_BY_DATE_SQL})"
)
CLOSE_DISPERSION_SQL = statement(
    "SELECT ts_code, stddev_samp(close) AS close_std FROM latest GROUP BY ts_code", "latest")
TOP_DISPERSED_SYMBOLS_SQL = statement(
    "SELECT CAST(row_number() OVER (ORDER BY close_std DESC NULLS LAST, ts_code) AS INTEGER) AS rank, "
    "ts_code, close_std FROM (SELECT ts_code, stddev_samp(close) AS close_std FROM latest GROUP BY ts_code) "
    "ORDER BY rank LIMIT 5", "latest")
REBASE_CLOSE_SQL = statement(
    "SELECT ts_code, trade_date, close, close / nullif(first_value(close) OVER (PARTITION BY ts_code "
    "ORDER BY trade_date), 0) * 100 AS rebased_close FROM latest WHERE ts_code IN (SELECT ts_code FROM "
    "(SELECT ts_code, stddev_samp(close) AS s FROM latest GROUP BY ts_code) ORDER BY s DESC NULLS LAST, "
    "ts_code LIMIT 5)", "latest")
SYMBOL_COVERAGE_SQL = statement(
    "SELECT p.ts_code, p.first_date, p.last_date, p.n_bars, p.n_close, "
    "CAST((SELECT count(*) FROM (SELECT DISTINCT trade_date FROM latest) d "
    "WHERE d.trade_date BETWEEN p.first_date AND p.last_date) - p.n_bars AS BIGINT) AS n_missing_days "
    "FROM (SELECT ts_code, min(trade_date) AS first_date, max(trade_date) AS last_date, "
    "count(*) AS n_bars, count(close) AS n_close FROM latest GROUP BY ts_code) p", "latest")

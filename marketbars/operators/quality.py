"""Data-quality reports over typed bars: missing values, dropped rows, quarantine.

All reports are single-pass aggregates (``count_if`` per column), so Spark
computes partial counts map-side and shuffles one small row per task and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import parse_decimal, parse_iso_date, round_half_even
from marketbars.operators.sqlref import PROFILED, iso_date, num, statement
from marketbars.schema import PROFILED_COLUMNS, RAW_BAR_COLUMNS


def _missing_counts(cols: list[str]) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"{c}_missing_count") for c in cols]


def _missing_percents(cols: list[str], n: Column) -> list[Column]:
    return [
        F.when(n > 0, round_half_even(F.col(f"{c}_missing_count") / n * F.lit(100.0), 2))
        .cast("double").alias(f"{c}_missing_percent")
        for c in cols
    ]


def missing_report(bars: DataFrame, cols: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """One row: null count and percentage (half-even, 2 places) of each column.

    With no rows the counts are 0 and the percentages null.
    """
    counts = bars.agg(F.count(F.lit(1)).alias("n_rows_"), *_missing_counts(cols))
    return counts.select(
        *[F.col(f"{c}_missing_count") for c in cols],
        *_missing_percents(cols, F.col("n_rows_")),
    )


def missing_report_by_symbol(bars: DataFrame, cols: list[str] = PROFILED_COLUMNS) -> DataFrame:
    """Per ts_code: n_rows and the null counts and percentages of each column."""
    counts = bars.groupBy("ts_code").agg(F.count(F.lit(1)).alias("n_rows"), *_missing_counts(cols))
    return counts.select(
        "ts_code", "n_rows",
        *[F.col(f"{c}_missing_count") for c in cols],
        *_missing_percents(cols, F.col("n_rows")),
    )


def valid_bar(close: Column | None = None, volume: Column | None = None) -> Column:
    """The validity rule: close above 0 and volume 0 or more; null fails."""
    close = F.col("close") if close is None else close
    volume = F.col("volume") if volume is None else volume
    return F.coalesce((close > 0) & (volume >= 0), F.lit(False))


def row_loss_by_symbol(bars: DataFrame) -> DataFrame:
    """Per symbol with a failing row: rows, dropped rows and the reasons."""
    bad_close = F.col("close").isNull() | (F.col("close") <= 0)
    bad_volume = F.col("volume").isNull() | (F.col("volume") < 0)
    out = bars.groupBy("ts_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~valid_bar()).alias("n_dropped"),
        F.count_if(bad_close).alias("n_bad_close"),
        F.count_if(bad_volume).alias("n_bad_volume"),
    )
    return out.filter(F.col("n_dropped") > 0)


def reject_reason(raw_date: Column, raw_close: Column, raw_volume: Column) -> Column:
    """First failing cleaning rule of a landed row, or null when it passes."""
    close = parse_decimal(raw_close)
    volume = parse_decimal(raw_volume)
    return (
        F.when(parse_iso_date(raw_date).isNull(), F.lit("bad_date"))
        .when(close.isNull() | (close <= 0), F.lit("bad_close"))
        .when(volume.isNull() | (volume < 0), F.lit("bad_volume"))
    )


def quarantine_bad_bars(raw: DataFrame) -> DataFrame:
    """Every landed row that fails a cleaning rule, unchanged, with its first reason."""
    reason = reject_reason(F.col("Date"), F.col("Close"), F.col("Volume"))
    return raw.select(*RAW_BAR_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


MISSING_REPORT_SQL = statement("SELECT * FROM report", "report")

MISSING_REPORT_BY_SYMBOL_SQL = statement(
    "SELECT ts_code, count(*) AS n_rows, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_missing_count" for c in PROFILED)
    + ", "
    + ", ".join(f"round_even(count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100 * 100, 0) / 100 "
                f"AS {c}_missing_percent" for c in PROFILED)
    + " FROM latest GROUP BY ts_code",
    "latest",
)

ROW_LOSS_BY_SYMBOL_SQL = statement(
    "SELECT ts_code, count(*) AS n_rows, "
    "count(*) FILTER (WHERE NOT coalesce(close > 0 AND volume >= 0, false)) AS n_dropped, "
    "count(*) FILTER (WHERE close IS NULL OR close <= 0) AS n_bad_close, "
    "count(*) FILTER (WHERE volume IS NULL OR volume < 0) AS n_bad_volume "
    "FROM latest GROUP BY ts_code "
    "HAVING count(*) FILTER (WHERE NOT coalesce(close > 0 AND volume >= 0, false)) > 0",
    "latest",
)

QUARANTINE_BAD_BARS_SQL = (
    "SELECT * FROM (SELECT Code, Date, Open, Close, High, Low, Volume, Turnover, Amplitude, "
    "Change_Pct, Change_Amt, Turnover_Rate, timezone('UTC', fetched_at) AS fetched_at, "
    f"CASE WHEN ({iso_date('Date')}) IS NULL THEN 'bad_date' "
    f"WHEN ({num('Close')}) IS NULL OR ({num('Close')}) <= 0 THEN 'bad_close' "
    f"WHEN ({num('Volume')}) IS NULL OR ({num('Volume')}) < 0 THEN 'bad_volume' END AS reason "
    "FROM raw_bars) WHERE reason IS NOT NULL"
)

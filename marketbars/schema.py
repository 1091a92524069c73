"""Column names, types and the shared per-symbol window of the bar model."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import types as T

# Landed bar columns, in the order the quote service delivers them.
RAW_BAR_COLUMNS = [
    "Code", "Date", "Open", "Close", "High", "Low", "Volume", "Turnover",
    "Amplitude", "Change_Pct", "Change_Amt", "Turnover_Rate", "fetched_at",
]

# Raw text field -> typed bar column, for the ten numeric fields.
NUMBER_FIELDS = {
    "Open": "open",
    "Close": "close",
    "High": "high",
    "Low": "low",
    "Volume": "volume",
    "Turnover": "turnover",
    "Amplitude": "amplitude",
    "Change_Pct": "change_pct",
    "Change_Amt": "change_amt",
    "Turnover_Rate": "turnover_rate",
}
NUMBER_COLUMNS = list(NUMBER_FIELDS.values())

# Typed bar layout (normalize_bars, latest_bars).
TYPED_BAR_COLUMNS = ["ts_code", "trade_date", *NUMBER_COLUMNS, "fetched_at"]

# Columns profiled by the missing-value report.
PROFILED_COLUMNS = [
    "open", "close", "high", "low", "volume", "turnover", "change_pct", "turnover_rate",
]
PRICE_COLUMNS = ["open", "close", "high", "low"]

# Clean bar layout: amplitude and change_amt move to the end.
CLEAN_BAR_COLUMNS = [
    "ts_code", "trade_date", "open", "close", "high", "low", "volume", "turnover",
    "change_pct", "turnover_rate", "amplitude", "change_amt",
]
FEATURE_COLUMNS = ["daily_return", "vol_20d", "ma5", "ma20", "ma60", "ma120", "vma5"]
FEATURE_BAR_COLUMNS = [*CLEAN_BAR_COLUMNS, *FEATURE_COLUMNS]

RAW_BARS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in RAW_BAR_COLUMNS[:-1]]
    + [T.StructField("fetched_at", T.TimestampType())]
)

TYPED_BARS_SCHEMA = T.StructType(
    [T.StructField("ts_code", T.StringType()), T.StructField("trade_date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMBER_COLUMNS]
    + [T.StructField("fetched_at", T.TimestampType())]
)

KLINE_PAYLOADS_SCHEMA = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("request_code", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

LISTING_PAGES_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("sort_field", T.StringType()),
    T.StructField("sort_order", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def bar_window(key: str = "ts_code", order: str = "trade_date"):
    """The one window spec every per-symbol time-series operator shares.

    Sharing it lets Catalyst plan all rolling columns over a single
    hash exchange on the symbol and a single sort by date.
    """
    return Window.partitionBy(key).orderBy(order)


def trailing(n: int, key: str = "ts_code", order: str = "trade_date"):
    """Trailing ROWS frame of the current row and up to ``n - 1`` before it."""
    return bar_window(key, order).rowsBetween(1 - n, Window.currentRow)


def running(key: str = "ts_code", order: str = "trade_date"):
    """Frame from the first row of the symbol to the current row."""
    return bar_window(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)

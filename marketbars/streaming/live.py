"""Features at the current price while listing pages are polled during a session."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions import exchange_date
from marketbars.operators.asof import asof_join
from marketbars.operators.features import MA_PERIODS, VOLATILITY_ROWS, with_daily_return
from marketbars.operators.listings import decode_listing_payloads, latest_item_per_snapshot
from marketbars.schema import running, trailing
from marketbars.streaming.jobs import run_available

ITEM_COLUMNS = ["snapshot_id", "page", "pos", "ts_code", "fetched_at", "close"]


def history_before(clean: DataFrame) -> DataFrame:
    """What the features of a bar that comes next need to know, for every clean bar."""
    sums = [F.sum("close").over(trailing(n - 1)).alias(f"sum_{n}") for n in MA_PERIODS]
    return with_daily_return(clean).select(
        "ts_code", F.col("trade_date").alias("last_day"), F.col("close").alias("last_close"), F.count(F.lit(1)).over(running()).alias("n_history"),
        F.collect_list("daily_return").over(trailing(VOLATILITY_ROWS - 1)).alias("returns"), *sums)


def _sample_deviation(values: Column) -> Column:
    n = F.size(values)
    mean = F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / n
    squares = F.aggregate(values, F.lit(0.0), lambda total, v: total + (v - mean) * (v - mean))
    return F.when(n > 1, F.sqrt(squares / (n - 1)))


def live_features(items: DataFrame, clean: DataFrame) -> DataFrame:
    """Return, volatility and moving averages of each listed price, as if it were the symbol's next bar.

    ``items`` has one row per run and symbol. Only bars before its day count.
    """
    items = items.select("snapshot_id", "ts_code", exchange_date(F.col("fetched_at")).alias("trade_date"), "fetched_at", "close")
    asked = items.withColumn("day_before", F.date_sub("trade_date", 1))
    history = history_before(clean)
    known = asof_join(asked, history, "ts_code", "day_before", "last_day", [c for c in history.columns if c != "ts_code"])
    n = F.coalesce("n_history", F.lit(0))
    rows = known.withColumns({"n_history": n, "daily_return": (F.col("close") - F.col("last_close")) / F.col("last_close")})
    returns = F.when(F.col("daily_return").isNotNull(), F.concat("returns", F.array("daily_return")))
    averages = [((F.coalesce(f"sum_{k}", F.lit(0.0)) + F.col("close")) / (F.least(F.col("n_history"), F.lit(k - 1)) + 1)).alias(f"ma{k}")
                for k in MA_PERIODS]
    return rows.select("snapshot_id", "ts_code", "trade_date", "fetched_at", "close", "n_history", "daily_return",
                       _sample_deviation(returns).alias("vol_20d"), *averages)


def stream_live_features(spark: SparkSession, page_stream: DataFrame, clean: DataFrame, table_root: str, checkpoint: str) -> DataFrame:
    """Append listed prices as pages arrive; the latest one per run and symbol gets its features on reading.

    The order in which pages arrive does not matter, and a page landed twice changes nothing.
    """
    path, items = f"{table_root}/items", decode_listing_payloads(page_stream).filter(F.col("close") > 0).select(*ITEM_COLUMNS)
    run_available(items, checkpoint, sink_path=path)
    return live_features(latest_item_per_snapshot(spark.read.schema(items.schema).parquet(path)), clean)

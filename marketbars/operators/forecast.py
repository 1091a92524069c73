"""Forecasts of each symbol's volatility over its next bars, learned from the feature history."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.features import VOLATILITY_ROWS
from marketbars.schema import bar_window, running, trailing

TEST_START = "2024-07-01"
LONG_ROWS = 120
LEAST_VOLATILITY = 1e-4
_INPUTS = ["now_", "half_year_", "ever_", "week_"]


def _log(volatility: Column) -> Column:
    return F.log(F.greatest(volatility, F.lit(LEAST_VOLATILITY)))


def volatility_history(features: DataFrame) -> DataFrame:
    """Rows with a volatility, what a forecast may know, and the volatility of the next 20 bars.

    The inputs are logarithms of the volatility now, of its geometric means over
    half a year and over all bars so far, which a single wrong price hardly
    moves, and of the mean size of the last five returns. ``next_vol_20d`` and ``last_next_``, the last of these bars' days, are null
    with fewer than 20 of them.
    """
    coming = bar_window().rowsBetween(1, VOLATILITY_ROWS)
    whole = F.count(F.lit(1)).over(coming) == VOLATILITY_ROWS
    return features.select(
        "ts_code", "trade_date", "vol_20d",
        _log(F.col("vol_20d")).alias("now_"),
        F.avg(_log(F.col("vol_20d"))).over(trailing(LONG_ROWS)).alias("half_year_"),
        F.avg(_log(F.col("vol_20d"))).over(running()).alias("ever_"),
        _log(F.avg(F.abs("daily_return")).over(trailing(5))).alias("week_"),
        F.when(whole, F.stddev_samp("daily_return").over(coming)).alias("next_vol_20d"),
        F.when(whole, F.max("trade_date").over(coming)).alias("last_next_"),
    ).filter(F.col("vol_20d").isNotNull())


def forecast_volatility(history: DataFrame, test_start: str = TEST_START) -> DataFrame:
    """``predicted`` volatility of the next 20 bars for every row of ``history`` from ``test_start`` on.

    Volatility drifts back to its long-term level. A linear model of its logarithms
    learns how much from rows whose next bars all lie before ``test_start``, so no
    forecast knows later bars. Jumps from wrong prices are many times larger than
    real returns, so far-off rows count less (Huber loss). Null when there is
    nothing to learn from.
    """
    start = F.lit(test_start).cast("date")
    rows = (VectorAssembler(inputCols=_INPUTS, outputCol="inputs_").transform(history)
            .withColumn("target_", _log(F.col("next_vol_20d"))))
    past = rows.filter((F.col("last_next_") < start) & F.col("next_vol_20d").isNotNull())
    asked = rows.filter(F.col("trade_date") >= start)
    if past.isEmpty():
        predicted = asked.withColumn("forecast_", F.lit(None).cast("double"))
    else:
        model = LinearRegression(featuresCol="inputs_", labelCol="target_", predictionCol="forecast_", loss="huber").fit(past)
        predicted = model.transform(asked)
    return predicted.select("ts_code", "trade_date", "vol_20d", "next_vol_20d", F.exp("forecast_").alias("predicted"))

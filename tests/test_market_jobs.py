"""Calendar, as-of, resampling and backtest queries against the reference SQL."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketbars import queries
from marketbars.operators import (
     cleaning, features, forecast,
)
from marketbars.plans import refresh
from marketbars.session import work_dir
from marketbars.sources.versioned import VersionedTable
from tests.compare import assert_same_rows


def test_refreshed_table_holds_the_new_features(spark, odd_dir):
    changes = queries.refresh_features(spark, odd_dir)
    table = VersionedTable(spark, f"{work_dir(spark, 'refresh_features', odd_dir)}/table")
    now, before = table.read(refresh.FEATURES), table.read(refresh.FEATURES, table.current() - 1)
    merged = queries.upsert_payload_bars(spark, odd_dir)
    want = features.bar_features(cleaning.clean(merged.drop("source"))).select(*now.columns)
    assert_same_rows(now, want.toPandas())
    assert_same_rows(refresh.apply_changes(now, changes), now.toPandas())
    assert not before.exceptAll(now).isEmpty()


def test_rows_without_changes_stay_where_they_are(spark):
    """Moving the whole stored table for a few changes would cost more than all else."""
    bars = spark.range(400, numPartitions=4).selectExpr(
        "concat('S', id % 40) AS ts_code", "date_add(DATE '2024-01-01', CAST(id AS INT)) AS trade_date",
        *[f"CAST(id AS DOUBLE) AS {c}" for c in refresh.STORED_COLUMNS])
    changes = bars.filter("ts_code = 'S7' AND trade_date >= '2024-07-01'").withColumn("action", F.lit("delete"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with large tables
    try:
        got = refresh.apply_changes(bars, changes).withColumn("place", F.spark_partition_id()).localCheckpoint()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert_same_rows(got.drop("place"), bars.exceptAll(changes.drop("action")).toPandas())
    assert got.filter("place != datediff(trade_date, DATE '2024-01-01') DIV 100").isEmpty()


def test_forecast_beats_the_current_volatility(spark, odd_dir):
    rows = queries.forecast_volatility(spark, odd_dir)
    known = rows.filter("next_vol_20d IS NOT NULL").selectExpr(
        "count(*) AS n", "avg(abs(predicted - next_vol_20d)) AS ours", "avg(abs(vol_20d - next_vol_20d)) AS current").first()
    assert known.n > 500 and known.ours <= 0.95 * known.current
    assert rows.filter("predicted IS NULL OR predicted < 0 OR trade_date < '2024-07-01'").isEmpty()


def test_forecast_without_a_past_is_null(spark, odd_dir):
    late = forecast.volatility_history(queries.bar_features(spark, odd_dir).filter("trade_date >= '2024-06-20'"))
    got = forecast.forecast_volatility(late)
    assert not got.isEmpty() and got.filter("predicted IS NOT NULL").isEmpty()

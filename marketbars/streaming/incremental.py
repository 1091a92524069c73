"""Incremental features: extend the feature table as new clean bars arrive.

The longest lookback of any feature is 120 rows (ma120), so a symbol's last
120 bars are all the state a step needs. A step unions that state with the new
bars, computes the features with the same window operator as the full-history
job, keeps only the new rows and carries the last 120 bars forward. New rows
therefore equal what the full history would give, history is not recomputed, and
rows written by earlier steps are not touched.
"""

from __future__ import annotations

import uuid
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketbars.operators.features import bar_features
from marketbars.schema import CLEAN_BAR_COLUMNS, FEATURE_BAR_COLUMNS
from marketbars.sources.versioned import VersionedTable

STATE_ROWS = 120
STATE, PROGRESS = "state", "progress"


def advance(state: DataFrame | None, new_bars: DataFrame,
            state_rows: int = STATE_ROWS) -> tuple[DataFrame, DataFrame]:
    """One step: feature rows of ``new_bars`` and the next per-symbol state.

    ``new_bars`` must be later than every state row of the same symbol.
    """
    fresh = new_bars.select(*CLEAN_BAR_COLUMNS, F.lit(True).alias("is_new_"))
    hist = fresh if state is None else state.select(*CLEAN_BAR_COLUMNS, F.lit(False).alias("is_new_")).unionByName(fresh)
    feats = bar_features(hist, carry=("is_new_",))
    rows = feats.filter(F.col("is_new_")).select(*FEATURE_BAR_COLUMNS)
    newest_first = Window.partitionBy("ts_code").orderBy(F.col("trade_date").desc())
    next_state = (hist.withColumn("rn_", F.row_number().over(newest_first))
                  .filter(F.col("rn_") <= state_rows).select(*CLEAN_BAR_COLUMNS))
    return rows, next_state


def step_key(period: str):
    """Step period of a trade date: 'day', 'month' or 'year'."""
    if period == "day":
        return F.date_format("trade_date", "yyyyMMdd")
    if period == "month":
        return F.date_format("trade_date", "yyyyMM")
    return F.date_format("trade_date", "yyyy")


def _digest(bars: DataFrame) -> tuple[int, int]:
    """Number of rows and sum of their hashes: equal for equal rows in any order, and additive."""
    row = bars.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*CLEAN_BAR_COLUMNS).cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def run_incremental(spark: SparkSession, clean: DataFrame, out_root: str, period: str = "day",
                    max_steps: int | None = None) -> DataFrame:
    """Feed the days of ``clean`` not yet processed through :func:`advance`, in steps of ``period``.

    The state, the last processed day and a digest of all processed bars are
    committed together after each step, so a rerun continues after the last
    committed day. When bars up to that day were added or revised since, their
    features and later ones may change: the table is then built anew beside the
    old one. Returns all feature rows.
    """
    table = VersionedTable(spark, f"{out_root}/state")
    progress = table.read(PROGRESS)
    at = progress.first() if progress is not None else None
    if at is not None and _digest(clean.filter(F.col("trade_date") <= at["last_day"])) != (at["n_rows"], int(at["digest"])):
        at = None
    run = at["run"] if at else uuid.uuid4().hex[:12]
    step, n_rows, digest = (at["step"], at["n_rows"], int(at["digest"])) if at else (0, 0, 0)
    state = table.read(STATE) if at else None
    todo = (clean if at is None else clean.filter(F.col("trade_date") > at["last_day"])).withColumn("step_", step_key(period))
    steps = todo.groupBy("step_").agg(F.max("trade_date").alias("last_day")).orderBy("step_").collect()
    for key, last_day in steps[:max_steps]:
        new_bars = todo.filter(F.col("step_") == key)
        rows, next_state = advance(state, new_bars)
        rows.write.mode("overwrite").parquet(f"{out_root}/features/{run}/step={step}")
        added = _digest(new_bars)
        step, n_rows, digest = step + 1, n_rows + added[0], digest + added[1]
        done = spark.createDataFrame([(run, step, last_day, n_rows, Decimal(digest))],
                                     "run string, step int, last_day date, n_rows bigint, digest decimal(38,0)")
        table.commit({STATE: next_state, PROGRESS: done})
        state = table.read(STATE)
    if not step:
        return spark.createDataFrame([], bar_features(clean).schema).select(*FEATURE_BAR_COLUMNS)
    return spark.read.parquet(*[f"{out_root}/features/{run}/step={i}" for i in range(step)]).select(*FEATURE_BAR_COLUMNS)

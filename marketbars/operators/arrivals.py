"""Delivery diagnostics over typed landed rows: repeated keys and late arrivals.

These read every landed row (repeats included), where one symbol polled all
day can hold a large share of all rows. Both operators first collapse rows to
(symbol, fetch, day) counts with map-side combining, and no step orders all of
one symbol's rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import utc_date
from marketbars.operators.sqlref import NUMS, statement
from marketbars.schema import NUMBER_COLUMNS

KEY = ["ts_code", "trade_date"]


def bar_key_conflicts(typed: DataFrame) -> DataFrame:
    """Per (ts_code, trade_date) delivered more than once: rows, fetches, versions, span."""
    rows = typed.filter(F.col("trade_date").isNotNull())
    versions = rows.groupBy(*KEY, "fetched_at", *NUMBER_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    out = versions.groupBy(*KEY).agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.countDistinct("fetched_at").alias("n_fetches"),
        F.countDistinct(F.struct(*NUMBER_COLUMNS)).alias("n_versions"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return out.filter(F.col("n_rows") > 1)


def prior_max_by_fetch(per_fetch: DataFrame) -> DataFrame:
    """For each (ts_code, fetched_at), the greatest ``fmax`` over strictly earlier fetches.

    A two-level prefix maximum: fetches are bucketed by hour; a window over
    each symbol's hours gives the maximum of earlier hours (at most one row per
    hour), and a window over each (symbol, hour) gives the maximum of earlier
    fetches in it. Neither window holds all fetches of a symbol, and one that is
    polled all day spreads over the hours.
    """
    f = per_fetch.withColumn("hour_", F.floor(F.unix_seconds("fetched_at") / F.lit(3600)))
    per_hour = f.groupBy("ts_code", "hour_").agg(F.max("fmax").alias("hmax_"))
    earlier_hours = Window.partitionBy("ts_code").orderBy("hour_").rowsBetween(Window.unboundedPreceding, -1)
    per_hour = per_hour.select("ts_code", "hour_", F.max("hmax_").over(earlier_hours).alias("before_hour_"))
    earlier_same_hour = (Window.partitionBy("ts_code", "hour_").orderBy("fetched_at")
                         .rowsBetween(Window.unboundedPreceding, -1))
    within = f.select("ts_code", "hour_", "fetched_at", F.max("fmax").over(earlier_same_hour).alias("before_fetch_"))
    joined = within.join(per_hour, ["ts_code", "hour_"])
    return joined.select("ts_code", "fetched_at",
                         F.greatest("before_hour_", "before_fetch_").alias("prior_max"))


def late_bar_arrivals(typed: DataFrame) -> DataFrame:
    """Per symbol: rows, late rows and the longest delay from trading day to fetch day.

    A row is late when an earlier fetch of the same symbol already delivered a
    later trading day.
    """
    rows = typed.filter(F.col("trade_date").isNotNull())
    g = rows.groupBy("ts_code", "fetched_at", "trade_date").agg(F.count(F.lit(1)).alias("c"))
    per_fetch = g.groupBy("ts_code", "fetched_at").agg(F.max("trade_date").alias("fmax"))
    prior = prior_max_by_fetch(per_fetch)
    flagged = g.join(prior, ["ts_code", "fetched_at"])
    late = F.coalesce(F.col("trade_date") < F.col("prior_max"), F.lit(False))
    delay = F.datediff(utc_date(F.col("fetched_at")), F.col("trade_date"))
    return flagged.groupBy("ts_code").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.sum(F.when(late, F.col("c")).otherwise(F.lit(0))).cast("bigint").alias("n_late"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


BAR_KEY_CONFLICTS_SQL = statement(
    "SELECT ts_code, trade_date, count(*) AS n_rows, count(DISTINCT fetched_at) AS n_fetches, "
    f"count(DISTINCT ({', '.join(NUMS)})) AS n_versions, min(fetched_at) AS first_fetched_at, "
    "max(fetched_at) AS last_fetched_at FROM typed WHERE trade_date IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1",
    "typed")
LATE_BAR_ARRIVALS_SQL = statement(
    "SELECT ts_code, count(*) AS n_rows, count(*) FILTER (WHERE late) AS n_late, "
    "CAST(max(CAST(fetched_at AS DATE) - trade_date) AS INTEGER) AS max_delay_days FROM (SELECT t.*, "
    "trade_date < (SELECT max(u.trade_date) FROM tt u WHERE u.ts_code = t.ts_code AND u.fetched_at < t.fetched_at) "
    "IS TRUE AS late FROM tt t) GROUP BY ts_code",
    "tt", extra={"tt": "SELECT * FROM typed WHERE trade_date IS NOT NULL"}, extra_depends={"tt": ["typed"]})

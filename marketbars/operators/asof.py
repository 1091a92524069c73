"""As-of joins: each row with the latest row of another table known at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import exchange_date
from marketbars.operators.listings import latest_item_per_snapshot, listing_sql
from marketbars.operators.sqlref import BLOCKS, DEPENDS

ASOF_BAR_COLUMNS = ["trade_date", "close", "vol_20d", "ma20", "ma120"]


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
              values: list[str]) -> DataFrame:
    """Rows of ``left`` with ``values`` of the latest ``right`` row of their key not after their time.

    ``values`` are null when there is no such row. Null keys and times match
    nothing. ``right`` has at most one row per key and time.

    Both sides are laid in one time line per key and the last known right row is
    carried along it, so no pairs of rows are formed and each side moves once.
    """
    known = right.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("key_"), F.col(right_time).alias("at_"), F.lit(0).alias("asks_"),
        F.struct(*values).alias("known_"), F.lit(None).cast(left.schema).alias("row_"))
    asking = left.select(
        F.col(key).alias("key_"), F.col(left_time).alias("at_"), F.lit(1).alias("asks_"),
        F.lit(None).cast(right.select(*values).schema).alias("known_"), F.struct(*left.columns).alias("row_"))
    so_far = (Window.partitionBy("key_").orderBy("at_", "asks_")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    line = known.filter(F.col("at_").isNotNull()).unionByName(asking)
    return (line.withColumn("known_", F.last("known_", ignorenulls=True).over(so_far))
            .filter(F.col("asks_") == 1).select("row_.*", "known_.*"))


def listing_features_asof(listing: DataFrame, features: DataFrame) -> DataFrame:
    """Each listed symbol's valuation next to its features as known on the listing day.

    ``listing`` holds decoded listing rows; the last one of a symbol in a run
    counts. Bars after the listing day (in exchange time) never matter.
    """
    listed = latest_item_per_snapshot(listing).select(
        "snapshot_id", "ts_code", exchange_date(F.col("fetched_at")).alias("listed_on"), "pe", "pb")
    return asof_join(listed, features, "ts_code", "listed_on", "trade_date", ASOF_BAR_COLUMNS)


LISTING_FEATURES_ASOF_SQL = listing_sql(
    "SELECT l.snapshot_id, l.ts_code, l.listed_on, l.pe, l.pb, f.trade_date, f.close, f.vol_20d, f.ma20, f.ma120 FROM ("
    "SELECT DISTINCT ON (snapshot_id, ts_code) *, CAST(fetched_at + INTERVAL 8 HOURS AS DATE) AS listed_on FROM li "
    "ORDER BY snapshot_id, ts_code, fetched_at DESC, page, pos) l ASOF LEFT JOIN feat f "
    "ON l.ts_code = f.ts_code AND l.listed_on >= f.trade_date", "li", "feat", extra=BLOCKS, extra_depends=DEPENDS)

"""Bring a stored feature table up to date after responses added or revised bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.cleaning import clean
from marketbars.operators.features import bar_features
from marketbars.operators.merge import KEY, PAYLOAD_SOURCE, _merge_sql
from marketbars.operators.quality import missing_report
from marketbars.operators.sqlref import BLOCKS
from marketbars.schema import FEATURE_COLUMNS, TYPED_BAR_COLUMNS
from marketbars.sources.versioned import VersionedTable

STORED_COLUMNS = ["close", "volume", *FEATURE_COLUMNS]
FEATURES = "features"


def refreshed_ranges(merged: DataFrame) -> DataFrame:
    """Per symbol with bars from responses, the first day that these bars can change."""
    return merged.filter(F.col("source") == PAYLOAD_SOURCE).groupBy("ts_code").agg(F.min("trade_date").alias("from_"))


def feature_changes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """The rows to insert, update or delete in ``stored`` so that it fits the merged bars.

    Only symbols with bars from responses are looked at, from the first of these
    bars on; their earlier bars are read, since averages reach back to them.
    """
    ranges = refreshed_ranges(merged)
    bars = merged.select(*TYPED_BAR_COLUMNS)
    refreshed = bars.join(ranges.select("ts_code"), "ts_code", "left_semi")
    in_range = F.col("trade_date") >= F.col("from_")
    old = stored.join(ranges, "ts_code").filter(in_range).select(*KEY, F.lit(True).alias("old_"))
    new = (bar_features(clean(refreshed, missing_report(bars)))  # the gates depend on all bars
           .join(ranges, "ts_code").filter(in_range).select(*KEY, *STORED_COLUMNS, F.lit(True).alias("new_")))
    action = F.when(F.col("old_").isNull(), "insert").when(F.col("new_").isNull(), "delete").otherwise("update")
    return old.join(new, KEY, "full").select(*KEY, action.alias("action"), *STORED_COLUMNS)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` with the changes made. Doing so again changes nothing more.

    Rows of other symbols and of days before a symbol's first change are passed
    on where they are; only the others are compared with the changes.
    """
    since = F.broadcast(changes.groupBy("ts_code").agg(F.min("trade_date").alias("since_")))  # a row for each symbol
    dated = stored.select(*KEY, *STORED_COLUMNS).join(since, "ts_code", "left")
    concerned = F.coalesce(F.col("trade_date") >= F.col("since_"), F.lit(False))
    kept = dated.filter(concerned).join(changes.select(*KEY), KEY, "left_anti")
    return (dated.filter(~concerned).unionByName(kept).drop("since_")
            .unionByName(changes.filter(F.col("action") != "delete").drop("action")))


def refresh_features(table: VersionedTable, changes: DataFrame) -> None:
    """Apply staged ``changes`` to the feature table as its next version."""
    table.commit({FEATURES: apply_changes(table.read(FEATURES), changes)})


# The clean and feature blocks over merged instead of landed bars.
_OVER_MERGED = {name: sql for name, sql in BLOCKS.items() if name in ("report_counts", "report", "valid", "gates", "clean", "ret", "feat")}


def _renamed(sql: str) -> str:
    for name in ("latest", *_OVER_MERGED):
        sql = sql.replace(f"FROM {name} ", f"FROM {name}_m ").replace(f"FROM {name})", f"FROM {name}_m)")
        sql = sql[: -len(name)] + f"{name}_m" if sql.endswith(f"FROM {name}") else sql
    return sql


REFRESH_FEATURES_SQL = _merge_sql(
    "SELECT coalesce(n.ts_code, o.ts_code) AS ts_code, coalesce(n.trade_date, o.trade_date) AS trade_date, "
    "CASE WHEN o.ts_code IS NULL THEN 'insert' WHEN n.ts_code IS NULL THEN 'delete' ELSE 'update' END AS action, "
    + ", ".join(f"n.{c}" for c in STORED_COLUMNS) + " FROM (SELECT f.* FROM feat f JOIN ranges r ON f.ts_code = r.ts_code "
    "AND f.trade_date >= r.since) o FULL JOIN (SELECT f.* FROM feat_m f JOIN ranges r ON f.ts_code = r.ts_code "
    "AND f.trade_date >= r.since) n ON n.ts_code = o.ts_code AND n.trade_date = o.trade_date", "feat", "ranges", "feat_m",
    extra={"latest_m": "SELECT * FROM ups", "ranges": "SELECT ts_code, min(trade_date) AS since FROM ups WHERE src = 1 GROUP BY 1",
           **{f"{name}_m": _renamed(sql) for name, sql in _OVER_MERGED.items()}},
    extra_depends={"latest_m": ["ups"], "ranges": ["ups"], "report_counts_m": ["latest_m"], "report_m": ["report_counts_m"],
                   "valid_m": ["latest_m"], "gates_m": ["report_m"], "clean_m": ["valid_m", "gates_m"], "ret_m": ["clean_m"],
                   "feat_m": ["ret_m"]})

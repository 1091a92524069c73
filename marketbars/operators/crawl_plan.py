"""What the next crawl has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import fetched_after_session
from marketbars.operators.listings import _LISTING_BLOCKS, _LISTING_DEPENDS
from marketbars.operators.merge import HISTORY_END, _merge_sql
from marketbars.operators.payloads import status_of_parsed
from marketbars.operators.trading_calendar import numbered_days


def latest_listed_symbols(listing: DataFrame) -> DataFrame:
    """Symbols of the listing run fetched last; ties go to the greater snapshot_id."""
    last = listing.agg(F.max(F.struct("fetched_at", "snapshot_id"))["snapshot_id"]).scalar()
    return listing.filter(F.col("snapshot_id") == last).select("ts_code").distinct()


def last_request_status(parsed: DataFrame) -> DataFrame:
    """Per requested code, the outcome of its latest response (ties: greater payload_id)."""
    latest = F.max_by("status", F.struct("fetched_at", "payload_id"))
    return (status_of_parsed(parsed, carry=("fetched_at",))
            .groupBy(F.col("request_code").alias("ts_code")).agg(latest.alias("last_status")))


def plan_next_fetch(listing: DataFrame, merged: DataFrame, parsed: DataFrame, end: str = HISTORY_END) -> DataFrame:
    """Listed symbols that lack final bars: from which day on, for how many days, and the last outcome.

    A bar is final when it was fetched after its session. ``merged`` is read up
    to ``end``, the last day that requests ask for; ``parsed`` holds parsed bar responses.
    """
    held = merged.filter(F.col("trade_date") <= F.lit(end).cast("date"))
    days = numbered_days(held)
    final = held.filter(fetched_after_session(F.col("fetched_at"), F.col("trade_date")))
    last_final = final.groupBy("ts_code").agg(F.max("trade_date").alias("last_final_date"))
    calendar = days.agg(F.sort_array(F.collect_list("trade_date"))).scalar()
    due = F.filter(F.col("calendar_"), lambda d: F.coalesce(d > F.col("last_final_date"), F.lit(True)))
    return (latest_listed_symbols(listing).join(last_final, "ts_code", "left")
            .join(last_request_status(parsed), "ts_code", "left")
            .withColumn("calendar_", calendar).withColumn("due_", due).filter(F.size("due_") > 0)
            .select("ts_code", "last_final_date", F.col("due_")[0].alias("fetch_from"),
                    F.size("due_").cast("bigint").alias("n_days"), "last_status"))


PLAN_NEXT_FETCH_SQL = _merge_sql(
    "SELECT u.ts_code, any_value(l.last_final) AS last_final_date, min(d.trade_date) AS fetch_from, count(*) AS n_days, "
    "any_value(s.status) AS last_status FROM (SELECT DISTINCT ts_code FROM li WHERE snapshot_id = "
    "(SELECT snapshot_id FROM li ORDER BY fetched_at DESC, snapshot_id DESC LIMIT 1)) u "
    "LEFT JOIN (SELECT ts_code, max(trade_date) AS last_final FROM held WHERE fetched_at >= trade_date + INTERVAL 7 HOURS "
    "GROUP BY 1) l ON l.ts_code = u.ts_code JOIN (SELECT DISTINCT trade_date FROM held) d "
    "ON l.last_final IS NULL OR d.trade_date > l.last_final LEFT JOIN (SELECT DISTINCT ON (request_code) request_code, "
    "CASE WHEN reason = 'ok' THEN 'done' ELSE 'failed' END AS status FROM pr "
    "ORDER BY request_code, fetched_at DESC, payload_id DESC) s ON s.request_code = u.ts_code GROUP BY u.ts_code",
    "li", "held", "pr",
    extra={**_LISTING_BLOCKS, "held": "SELECT * FROM ups WHERE trade_date <= DATE '2025-01-01'"},
    extra_depends={**_LISTING_DEPENDS, "held": ["ups"]})

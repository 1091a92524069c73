"""Merging bar sources: upsert of decoded responses, reconciliation, history cuts.

Every merge is one aggregate keyed by (ts_code, trade_date) whose value is the
``max`` of a struct led by the precedence fields (planned sort-based, with a
partial step in every map task). ``max`` is associative and
commutative, so Spark combines candidates map-side, and the result does not
depend on the order in which batches or responses are merged, which is also
what makes re-applying a batch after a failure harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.bars import latest_version
from marketbars.operators.features import keep_symbols
from marketbars.operators.listings import listing_sql
from marketbars.operators.payloads import _PAYLOAD_BLOCKS, _PAYLOAD_DEPENDS
from marketbars.operators.sqlref import BLOCKS, DEPENDS, statement
from marketbars.schema import NUMBER_COLUMNS, TYPED_BAR_COLUMNS

KEY = ["ts_code", "trade_date"]
RAW_SOURCE, PAYLOAD_SOURCE = "raw", "payload"
HISTORY_END = "2025-01-01"
HISTORY_LENGTH = 1000


def payload_candidates(decoded: DataFrame) -> DataFrame:
    """Decoded response rows with a day, in merge-candidate form."""
    return decoded.filter(F.col("trade_date").isNotNull()).select(
        *KEY, "fetched_at", F.lit(1).alias("src_"), "payload_id", "line_no", *NUMBER_COLUMNS)


def bar_candidates(bars: DataFrame) -> DataFrame:
    """Typed bars (one per key) in merge-candidate form; they lose ties to responses."""
    return bars.select(*KEY, "fetched_at", F.lit(0).alias("src_"),
                       F.lit(None).cast("bigint").alias("payload_id"),
                       F.lit(None).cast("int").alias("line_no"), *NUMBER_COLUMNS)


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """One row per key: greatest fetched_at, then response over bar, payload_id, line_no.

    Keeps ``src_`` (1 for a response row) and ``had_bar_`` (a bar candidate existed).
    """
    merged = candidates.groupBy(*KEY).agg(
        F.max(F.struct("fetched_at", "src_", "payload_id", "line_no", *NUMBER_COLUMNS)).alias("w_"),
        F.max(F.col("src_") == 0).alias("had_bar_"),
    )
    return merged.select(*KEY, *[F.col(f"w_.{c}").alias(c) for c in
                                 ["fetched_at", "src_", "payload_id", "line_no", *NUMBER_COLUMNS]],
                         "had_bar_")


def _with_source(merged: DataFrame) -> DataFrame:
    source = F.when(F.col("src_") == 1, F.lit(PAYLOAD_SOURCE)).otherwise(F.lit(RAW_SOURCE))
    return merged.select(*TYPED_BAR_COLUMNS, source.alias("source"))


def upsert_payload_bars(bars: DataFrame, decoded: DataFrame) -> DataFrame:
    """Bars merged with decoded responses; newer deliveries win per (ts_code, trade_date)."""
    merged = merge_candidates(bar_candidates(bars).unionByName(payload_candidates(decoded)))
    return _with_source(merged)


def upsert_report(bars: DataFrame, decoded: DataFrame) -> DataFrame:
    """Per symbol of the merged table: days inserted, replaced, kept, last day before and after.

    Read off the merge aggregate itself (its ``had_bar_`` flag), so no join of
    the merged table back to the bar history is needed.
    """
    merged = merge_candidates(bar_candidates(bars).unionByName(payload_candidates(decoded)))
    had = F.col("had_bar_")
    won_payload = F.col("src_") == 1
    return merged.groupBy("ts_code").agg(
        F.count_if(~had).alias("n_inserted"),
        F.count_if(had & won_payload).alias("n_replaced"),
        F.count_if(~won_payload).alias("n_kept"),
        F.max(F.when(had, F.col("trade_date"))).alias("last_date_before"),
        F.max("trade_date").alias("last_date_after"),
    )


def latest_payload_rows(decoded: DataFrame) -> DataFrame:
    """One decoded row per key: latest fetched_at, then greater payload_id, then line_no."""
    rows = decoded.filter(F.col("trade_date").isNotNull())
    out = latest_version(rows, KEY, ["fetched_at", "payload_id", "line_no"], NUMBER_COLUMNS)
    return out


def reconcile_sources(bars: DataFrame, decoded: DataFrame) -> DataFrame:
    """Keys present in both sources with the count of differing numbers.

    Both inputs are aggregates keyed by (ts_code, trade_date), so the join
    reuses their hash partitioning. Null equals null; null differs from a value.
    """
    pay = latest_payload_rows(decoded).select(
        *KEY, *[F.col(c).alias(f"{c}_p") for c in NUMBER_COLUMNS],
        F.col("fetched_at").alias("fetched_at_payload"))
    raw = bars.select(*KEY, *NUMBER_COLUMNS, F.col("fetched_at").alias("fetched_at_raw"))
    joined = raw.join(pay, KEY)
    diffs = sum((~F.col(c).eqNullSafe(F.col(f"{c}_p"))).cast("int") for c in NUMBER_COLUMNS)
    return joined.select(*KEY, diffs.cast("int").alias("n_diff_fields"),
                         F.col("close").alias("close_raw"), F.col("close_p").alias("close_payload"),
                         "fetched_at_raw", "fetched_at_payload")


def select_history(bars: DataFrame, universe: DataFrame, end: str = HISTORY_END,
                   length: int = HISTORY_LENGTH, universe_bound: int | None = None) -> DataFrame:
    """For each universe symbol, its ``length`` latest bars on or before ``end``.

    The rank filter on a per-symbol window lets Spark apply a group limit before
    sorting whole histories.
    """
    rows = keep_symbols(bars, universe, bound=universe_bound)
    rows = rows.filter(F.col("trade_date") <= F.lit(end).cast("date"))
    latest_first = Window.partitionBy("ts_code").orderBy(F.col("trade_date").desc())
    return (rows.withColumn("rn_", F.row_number().over(latest_first))
            .filter(F.col("rn_") <= length).drop("rn_"))


def ingest_bars(decoded: DataFrame, universe: DataFrame, end: str = HISTORY_END,
                length: int = HISTORY_LENGTH, universe_bound: int | None = None) -> DataFrame:
    """Bars of the universe from decoded responses: latest delivery per day, latest history."""
    rows = keep_symbols(decoded.filter(F.col("trade_date").isNotNull()), universe, bound=universe_bound)
    merged = latest_payload_rows(rows)
    return select_history(merged.select(*TYPED_BAR_COLUMNS), universe, end, length, universe_bound)


_MERGE_BLOCKS = {
    **_PAYLOAD_BLOCKS,
    "cand": (
        "SELECT ts_code, trade_date, fetched_at, 0 AS src, NULL::BIGINT AS payload_id, NULL::INTEGER AS line_no, "
        + ", ".join(NUMBER_COLUMNS) + " FROM latest UNION ALL SELECT ts_code, trade_date, fetched_at, 1, payload_id, "
        "line_no, " + ", ".join(NUMBER_COLUMNS) + " FROM dec WHERE trade_date IS NOT NULL"
    ),
    "ups": (
        "SELECT * FROM (SELECT *, row_number() OVER "
        "(PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC, src DESC, payload_id DESC NULLS LAST, "
        "line_no DESC NULLS LAST, " + ", ".join(f"{c} DESC NULLS LAST" for c in NUMBER_COLUMNS)
        + ") AS rn_, max(src = 0) OVER (PARTITION BY ts_code, trade_date) AS had_bar_all FROM cand) WHERE rn_ = 1"
    ),
    "paylatest": (
        "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC, "
        "payload_id DESC, line_no DESC) AS rn_ FROM dec WHERE trade_date IS NOT NULL) WHERE rn_ = 1"
    ),
}
_MERGE_DEPENDS = {**_PAYLOAD_DEPENDS, "cand": ["latest", "dec"], "ups": ["cand"], "paylatest": ["dec"]}


def _merge_sql(body: str, *uses: str, extra: dict | None = None, extra_depends: dict | None = None) -> str:
    return statement(body, *uses, extra={**_MERGE_BLOCKS, **(extra or {})},
                     extra_depends={**_MERGE_DEPENDS, **(extra_depends or {})})


UPSERT_PAYLOAD_BARS_SQL = _merge_sql(
    "SELECT " + ", ".join(TYPED_BAR_COLUMNS)
    + ", CASE WHEN src = 1 THEN 'payload' ELSE 'raw' END AS source FROM ups", "ups")
UPSERT_REPORT_SQL = _merge_sql(
    "SELECT ts_code, count(*) FILTER (WHERE NOT had_bar_all) AS n_inserted, "
    "count(*) FILTER (WHERE had_bar_all AND src = 1) AS n_replaced, count(*) FILTER (WHERE src = 0) AS n_kept, "
    "max(trade_date) FILTER (WHERE had_bar_all) AS last_date_before, max(trade_date) AS last_date_after "
    "FROM ups GROUP BY ts_code", "ups")
RECONCILE_SOURCES_SQL = _merge_sql(
    "SELECT r.ts_code, r.trade_date, CAST(" + " + ".join(
        f"CASE WHEN r.{c} IS NOT DISTINCT FROM p.{c} THEN 0 ELSE 1 END" for c in NUMBER_COLUMNS)
    + " AS INTEGER) AS n_diff_fields, r.close AS close_raw, p.close AS close_payload, "
    "r.fetched_at AS fetched_at_raw, p.fetched_at AS fetched_at_payload FROM latest r JOIN paylatest p "
    "ON r.ts_code = p.ts_code AND r.trade_date = p.trade_date", "latest", "paylatest")

_UNIVERSE = (
    "SELECT ts_code FROM (SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY metric_value DESC NULLS LAST, "
    "ts_code) AS rank FROM (SELECT snapshot_id, ts_code, max(pe) AS metric_value FROM li GROUP BY 1, 2)) "
    "WHERE rank <= 200 AND snapshot_id = (SELECT snapshot_id FROM listing_pages ORDER BY fetched_at DESC, "
    "snapshot_id DESC LIMIT 1)"
)


def _history_sql(source: str, uses: list[str]) -> str:
    body = (
        "SELECT " + ", ".join(TYPED_BAR_COLUMNS) + " FROM (SELECT *, row_number() OVER (PARTITION BY ts_code "
        f"ORDER BY trade_date DESC) AS rn2_ FROM {source} WHERE trade_date <= DATE '2025-01-01' AND ts_code IN "
        "(SELECT ts_code FROM uni)) WHERE rn2_ <= 1000"
    )
    blocks = {**BLOCKS, **_MERGE_BLOCKS, "uni": _UNIVERSE}
    depends = {**DEPENDS, **_MERGE_DEPENDS, "uni": ["li"]}
    return listing_sql(body, *uses, "uni", extra=blocks, extra_depends=depends)


SELECT_HISTORY_SQL = _history_sql("latest", ["latest"])
INGEST_BARS_SQL = _history_sql("paylatest", ["paylatest"])

UNION_BATCHES_SQL = _merge_sql(
    "SELECT *, NULL::BIGINT AS payload_id FROM typed UNION ALL SELECT ts_code, trade_date, "
    + ", ".join(NUMBER_COLUMNS) + ", fetched_at, payload_id FROM dec", "typed", "dec")

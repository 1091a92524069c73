"""Typing and de-duplication of landed bar rows.

``normalize_bars`` types every landed row; ``latest_bars`` keeps one row per
(symbol, day), the version with the greatest ``fetched_at``. The latter is an
aggregate with a partial (map-side) step, so a symbol polled all day long
collapses to one row per key and task before the shuffle instead of sending
every poll to one reducer. Its buffer is a struct, so Spark runs it as a
sort-based aggregate (each task sorts its own split; no global sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions import pad_code, parse_decimal, parse_iso_date
from marketbars.operators.sqlref import RAW_NUMS, statement
from marketbars.schema import NUMBER_COLUMNS, NUMBER_FIELDS, RAW_BAR_COLUMNS, TYPED_BAR_COLUMNS

ROWS_IN_A_TASK = 250_000  # each takes about half a kilobyte while it is compared


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Type every landed row: padded code, parsed date and numbers, bad text as null.

    One output row per input row, repeats included; columns other than the
    thirteen landed ones are dropped. A crawler's own file has no ``fetched_at``;
    it is null then.
    """
    return raw.select(
        pad_code("Code").alias("ts_code"),
        parse_iso_date("Date").alias("trade_date"),
        *[parse_decimal(src).alias(dst) for src, dst in NUMBER_FIELDS.items()],
        F.col("fetched_at") if "fetched_at" in raw.columns else F.lit(None).cast("timestamp").alias("fetched_at"),
    )


def latest_version(typed: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order``, then by ``values``.

    Implemented as ``max(struct(order..., values...))``, an aggregate Spark
    combines map-side; ties on ``order`` resolve to the greatest value tuple
    (nulls lowest), so the choice is deterministic.
    """
    packed = F.max(F.struct(*order, *values)).alias("w_")
    out = typed.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"w_.{c}").alias(c) for c in [*order, *values]])


def latest_bars(raw: DataFrame) -> DataFrame:
    """Typed daily bars, one per (ts_code, trade_date), latest delivery wins.

    Rows whose date is not a valid ``YYYY-MM-DD`` day are left out.
    """
    typed = normalize_bars(raw).filter(F.col("trade_date").isNotNull())
    out = latest_version(typed, ["ts_code", "trade_date"], ["fetched_at"], NUMBER_COLUMNS)
    return out.select(*TYPED_BAR_COLUMNS)


def dedupe_exact_rows(raw: DataFrame) -> DataFrame:
    """Distinct landed rows over all thirteen columns, text untouched, nulls equal.

    Hardly any row repeats, so rows are dealt out first and compared once, in
    tasks of about ``ROWS_IN_A_TASK`` rows however many have landed.
    """
    rows = raw.select(*RAW_BAR_COLUMNS)
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, 1 + raw.count() // ROWS_IN_A_TASK)
    return rows.repartition(tasks, *RAW_BAR_COLUMNS).distinct()


NORMALIZE_BARS_SQL = statement("SELECT * FROM typed", "typed")
LATEST_BARS_SQL = statement("SELECT * FROM latest", "latest")
DEDUPE_EXACT_ROWS_SQL = (
    "SELECT DISTINCT Code, Date, " + ", ".join(RAW_NUMS)
    + ", timezone('UTC', fetched_at) AS fetched_at FROM raw_bars"
)
SCAN_PARQUET_SQL = "SELECT * EXCLUDE (fetched_at), timezone('UTC', fetched_at) AS fetched_at FROM raw_bars"

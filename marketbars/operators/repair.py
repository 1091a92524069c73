"""Bar history over time and from two sources: versions of every bar, and gaps filled from the second source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions import fetched_after_session, finite
from marketbars.operators.merge import KEY, _merge_sql
from marketbars.schema import NUMBER_COLUMNS, PRICE_COLUMNS

REPAIRED_COLUMNS = [*PRICE_COLUMNS, "volume"]


def bar_version_history(deliveries: DataFrame) -> DataFrame:
    """Every version of every bar with the time during which it was the current one.

    Deliveries of a bar at the same time are one, holding the greatest known
    value of each number. A version ends when a later delivery differs in any
    number; one that returns after another is a new version. Deliveries merge
    map-side, and the windows hold those of one symbol and day only.
    """
    merged = (deliveries.filter(F.col("trade_date").isNotNull()).groupBy(*KEY, "fetched_at")
              .agg(*[F.max(c).alias(c) for c in NUMBER_COLUMNS]))
    by_time = Window.partitionBy(*KEY).orderBy("fetched_at")
    numbers = F.struct(*NUMBER_COLUMNS)
    changed = merged.withColumn("new_", (~numbers.eqNullSafe(F.lag(numbers).over(by_time))).cast("bigint"))
    versions = (changed.withColumn("version", F.sum("new_").over(by_time)).groupBy(*KEY, "version")
                .agg(*[F.max(c).alias(c) for c in NUMBER_COLUMNS], F.count(F.lit(1)).alias("n_deliveries"),
                     F.min("fetched_at").alias("valid_from")))
    until = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", *NUMBER_COLUMNS, "n_deliveries", "valid_from", until.alias("valid_to"))


def _usable(c: Column, name: str) -> Column:
    known = finite(c)
    return F.when(known >= 0 if name == "volume" else known > 0, known)


def complete_bars(merged: DataFrame, eod: DataFrame) -> DataFrame:
    """Held bars with missing values, partial bars and lost days repaired from the end-of-day source.

    A held value stays if it is usable (prices above 0, volumes not below). A
    partial bar, fetched before its session was over, takes the second source's
    values first. ``n_taken`` counts the values taken, ``origin`` says whether the
    bar was held, repaired or added. Suspended days add no bar.
    """
    second = eod.groupBy(*KEY).agg(*[F.max(c).alias(f"{c}_eod") for c in REPAIRED_COLUMNS])  # repeated rows are equal
    rows = merged.withColumn("held_", F.lit(True)).join(second, KEY, "full")
    rows = rows.filter(F.col("held_") | (finite(F.col("volume_eod")) > 0))
    partial = F.col("held_").isNull() | ~fetched_after_session(F.col("fetched_at"), F.col("trade_date"))
    held = {c: _usable(F.col(c), c) for c in REPAIRED_COLUMNS}
    other = {c: _usable(F.col(f"{c}_eod"), c) for c in REPAIRED_COLUMNS}
    taken = sum((other[c].isNotNull() & (partial | held[c].isNull())).cast("int") for c in REPAIRED_COLUMNS)
    rest = [c for c in NUMBER_COLUMNS if c not in REPAIRED_COLUMNS]
    return rows.select(
        *KEY, *[F.when(partial, F.coalesce(other[c], held[c])).otherwise(F.coalesce(held[c], other[c])).alias(c) for c in REPAIRED_COLUMNS],
        *rest, taken.alias("n_taken"), F.col("held_").isNotNull().alias("held_"),
    ).select(*KEY, *REPAIRED_COLUMNS, *rest, "n_taken",
             F.when(~F.col("held_"), "added").when(F.col("n_taken") > 0, "repaired").otherwise("held").alias("origin"))


_NUMBERS = ", ".join(NUMBER_COLUMNS)
BAR_VERSION_HISTORY_SQL = _merge_sql(
    f"SELECT ts_code, trade_date, CAST(version AS BIGINT) AS version, {_NUMBERS}, n_deliveries, valid_from, "
    "lead(valid_from) OVER (PARTITION BY ts_code, trade_date ORDER BY version) AS valid_to FROM ("
    f"SELECT ts_code, trade_date, version, {', '.join(f'any_value({c}) AS {c}' for c in NUMBER_COLUMNS)}, count(*) AS n_deliveries, "
    "min(fetched_at) AS valid_from FROM (SELECT *, sum(fresh) OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at) AS version FROM ("
    "SELECT *, CASE WHEN row_number() OVER w > 1 AND "
    + " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in NUMBER_COLUMNS)
    + " THEN 0 ELSE 1 END AS fresh FROM deliveries WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY fetched_at))) "
    "GROUP BY ts_code, trade_date, version)", "deliveries",
    extra={"deliveries": f"SELECT ts_code, trade_date, fetched_at, {', '.join(f'max({c}) AS {c}' for c in NUMBER_COLUMNS)} FROM "
                         f"(SELECT ts_code, trade_date, fetched_at, {_NUMBERS} FROM typed UNION ALL SELECT ts_code, trade_date, "
                         f"fetched_at, {_NUMBERS} FROM dec) WHERE trade_date IS NOT NULL GROUP BY 1, 2, 3"},
    extra_depends={"deliveries": ["typed", "dec"]})


def _pick_sql(c: str) -> str:
    limit = ">= 0" if c == "volume" else "> 0"
    held, other = (f"CASE WHEN {t}.{c} {limit} AND NOT isnan({t}.{c}) THEN {t}.{c} END" for t in ("h", "e"))
    return f"{held} AS {c}_h, {other} AS {c}_e"


COMPLETE_BARS_SQL = _merge_sql(
    "SELECT ts_code, trade_date, " + ", ".join(f"if(early, coalesce({c}_e, {c}_h), coalesce({c}_h, {c}_e)) AS {c}" for c in REPAIRED_COLUMNS)
    + ", turnover, amplitude, change_pct, change_amt, turnover_rate, n_taken, "
    "CASE WHEN fetched_at IS NULL THEN 'added' WHEN n_taken > 0 THEN 'repaired' ELSE 'held' END AS origin FROM (SELECT *, CAST("
    + " + ".join(f"if({c}_e IS NOT NULL AND (early OR {c}_h IS NULL), 1, 0)" for c in REPAIRED_COLUMNS) + " AS INTEGER) AS n_taken FROM ("
    "SELECT coalesce(h.ts_code, e.ts_code) AS ts_code, coalesce(h.trade_date, e.trade_date) AS trade_date, h.fetched_at, "
    "h.fetched_at IS NULL OR h.fetched_at < h.trade_date + INTERVAL 7 HOURS AS early, h.turnover, h.amplitude, h.change_pct, "
    "h.change_amt, h.turnover_rate, " + ", ".join(map(_pick_sql, REPAIRED_COLUMNS))
    + " FROM ups h FULL JOIN (SELECT DISTINCT * FROM eod_bars) e ON h.ts_code = e.ts_code AND h.trade_date = e.trade_date "
    "WHERE h.ts_code IS NOT NULL OR e.volume > 0))", "ups")

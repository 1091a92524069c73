"""Cleaning: validity filter and fills gated by whole-table missing rates.

Gates are read from the one-row missing-value report as a scalar subquery, so
the decision stays inside one Catalyst plan (no driver round trip): the report
is computed once, broadcast as a literal, and every row tests it. A closed gate
leaves the column as it is; an empty input closes every gate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.quality import missing_report, valid_bar
from marketbars.operators.sqlref import statement
from marketbars.schema import CLEAN_BAR_COLUMNS, PRICE_COLUMNS, TYPED_BAR_COLUMNS, running

ZERO_FILL_MAX_PCT = 1.0
FORWARD_FILL_MAX_PCT = 5.0
ZERO_FILL_COLUMNS = ["volume", "turnover"]


def gate_flags(report: DataFrame, zero_max_pct: float = ZERO_FILL_MAX_PCT,
               price_max_pct: float = FORWARD_FILL_MAX_PCT) -> DataFrame:
    """One row of booleans: ``zero`` and one per price column; null rates close a gate."""

    def within(c: str, limit: float) -> Column:
        return F.coalesce(F.col(f"{c}_missing_percent") <= F.lit(limit), F.lit(False))

    zero = within("volume", zero_max_pct) & within("turnover", zero_max_pct)
    return report.select(zero.alias("zero"), *[within(c, price_max_pct).alias(c) for c in PRICE_COLUMNS])


def _gates(report: DataFrame, zero_max_pct: float, price_max_pct: float) -> Column:
    flags = gate_flags(report, zero_max_pct, price_max_pct)
    return flags.select(F.struct(*flags.columns)).scalar()


def project_clean_layout(bars: DataFrame) -> DataFrame:
    """The published clean layout: amplitude and change_amt last, helper columns dropped."""
    return bars.select(*CLEAN_BAR_COLUMNS)


def filter_valid_bars(bars: DataFrame) -> DataFrame:
    """Bars with close > 0 and volume >= 0; a null close or volume fails."""
    return bars.filter(valid_bar())


GATES_COL = "gates_"


def _bind_gates(bars: DataFrame, gates: Column) -> DataFrame:
    """Bind the gate struct to a column once, so the plan holds one scalar subquery."""
    return bars.select("*", gates.alias(GATES_COL))


def _zero_filled(c: str) -> Column:
    gate = F.col(GATES_COL)["zero"]
    return F.when(gate, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)).alias(c)


def _forward_filled(c: str) -> Column:
    carried = F.last(F.col(c), ignorenulls=True).over(running())
    return F.when(F.col(GATES_COL)[c], carried).otherwise(F.col(c)).alias(c)


def gated_zero_fill(bars: DataFrame, report: DataFrame | None = None,
                    max_pct: float = ZERO_FILL_MAX_PCT) -> DataFrame:
    """Null volume and turnover become 0 when both are at most ``max_pct`` missing."""
    report = missing_report(bars) if report is None else report
    gates = _gates(report, max_pct, FORWARD_FILL_MAX_PCT)
    cols = [_zero_filled(c) if c in ZERO_FILL_COLUMNS else F.col(c) for c in TYPED_BAR_COLUMNS]
    return _bind_gates(bars, gates).select(*cols)


def gated_forward_fill(valid: DataFrame, report: DataFrame,
                       max_pct: float = FORWARD_FILL_MAX_PCT) -> DataFrame:
    """Carry the last known price forward per symbol, for each column within ``max_pct``.

    ``report`` is the missing-value report of the rows before filtering. There
    is no gap limit and leading nulls stay null.
    """
    gates = _gates(report, ZERO_FILL_MAX_PCT, max_pct)
    cols = [_forward_filled(c) if c in PRICE_COLUMNS else F.col(c) for c in TYPED_BAR_COLUMNS]
    return _bind_gates(valid, gates).select(*cols)


def _filled_columns(keep: list[str]) -> list[Column]:
    out = []
    for c in keep:
        if c in PRICE_COLUMNS:
            out.append(_forward_filled(c))
        elif c in ZERO_FILL_COLUMNS:
            out.append(_zero_filled(c))
        else:
            out.append(F.col(c))
    return out


def clean(bars: DataFrame, report: DataFrame | None = None,
          zero_max_pct: float = ZERO_FILL_MAX_PCT,
          price_max_pct: float = FORWARD_FILL_MAX_PCT) -> DataFrame:
    """Clean bars: validity filter, then gated zero fill and forward fill.

    ``report`` must describe ``bars`` before filtering (computed if absent).
    The output has the clean layout, amplitude and change_amt last.
    """
    report = missing_report(bars) if report is None else report
    gates = _gates(report, zero_max_pct, price_max_pct)
    return _bind_gates(filter_valid_bars(bars), gates).select(*_filled_columns(CLEAN_BAR_COLUMNS))


def fill_audit(bars: DataFrame, report: DataFrame | None = None,
               zero_max_pct: float = ZERO_FILL_MAX_PCT,
               price_max_pct: float = FORWARD_FILL_MAX_PCT) -> DataFrame:
    """Per fillable column: missing rate, threshold, gate and the fill outcome.

    Counts come from one aggregate over the cleaned rows, which still carry a
    flag of which values were null before filling. Without valid bars they are 0.
    """
    report = missing_report(bars) if report is None else report
    gates = _gates(report, zero_max_pct, price_max_pct)
    fill_cols = [*PRICE_COLUMNS, *ZERO_FILL_COLUMNS]
    valid = filter_valid_bars(bars).select(
        "ts_code", "trade_date", *fill_cols,
        *[F.col(c).isNull().alias(f"was_null_{c}") for c in fill_cols],
    )
    filled = _bind_gates(valid, gates).select(
        *_filled_columns(fill_cols), *[f"was_null_{c}" for c in fill_cols])
    counts = filled.agg(
        *[F.count_if(F.col(f"was_null_{c}") & F.col(c).isNotNull()).alias(f"filled_{c}") for c in fill_cols],
        *[F.count_if(F.col(c).isNull()).alias(f"still_{c}") for c in fill_cols],
    )
    pcts = report.select(F.struct(*[f"{c}_missing_percent" for c in fill_cols])).scalar()
    counts = _bind_gates(counts, gates).select("*", pcts.alias("pcts_"))
    thresholds = {c: price_max_pct for c in PRICE_COLUMNS} | {c: zero_max_pct for c in ZERO_FILL_COLUMNS}
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("pcts_")[f"{c}_missing_percent"].alias("missing_percent"),
            F.lit(float(thresholds[c])).alias("threshold"),
            F.col(GATES_COL)["zero" if c in ZERO_FILL_COLUMNS else c].alias("gate_open"),
            F.col(f"filled_{c}").cast("bigint").alias("n_filled"),
            F.col(f"still_{c}").cast("bigint").alias("n_still_null"),
        )
        for c in fill_cols
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


GATED_ZERO_FILL_SQL = statement(
    "SELECT ts_code, trade_date, open, close, high, low, "
    "CASE WHEN (SELECT g_zero FROM gates) THEN coalesce(volume, 0.0) ELSE volume END AS volume, "
    "CASE WHEN (SELECT g_zero FROM gates) THEN coalesce(turnover, 0.0) ELSE turnover END AS turnover, "
    "amplitude, change_pct, change_amt, turnover_rate, fetched_at FROM latest",
    "latest", "gates",
)

FILTER_VALID_BARS_SQL = statement("SELECT * FROM valid", "valid")

GATED_FORWARD_FILL_SQL = statement(
    "SELECT ts_code, trade_date, "
    + ", ".join(
        f"CASE WHEN (SELECT g_{c} FROM gates) THEN last_value({c} IGNORE NULLS) OVER w ELSE {c} END AS {c}"
        for c in PRICE_COLUMNS)
    + ", volume, turnover, amplitude, change_pct, change_amt, turnover_rate, fetched_at FROM valid "
    "WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)",
    "valid", "gates",
)

CLEAN_BARS_SQL = statement("SELECT * FROM clean", "clean")

FILL_AUDIT_SQL = statement(
    "SELECT c.column_name, c.missing_percent, c.threshold, c.gate_open, "
    "CAST(v.n_null - k.n_null AS BIGINT) AS n_filled, CAST(k.n_null AS BIGINT) AS n_still_null FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, (SELECT {c}_missing_percent FROM report) AS missing_percent, "
        f"{5.0 if c in PRICE_COLUMNS else 1.0} AS threshold, "
        f"(SELECT {'g_zero' if c in ZERO_FILL_COLUMNS else 'g_' + c} FROM gates) AS gate_open"
        for c in [*PRICE_COLUMNS, *ZERO_FILL_COLUMNS])
    + ") c JOIN (SELECT * FROM (UNPIVOT (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [*PRICE_COLUMNS, *ZERO_FILL_COLUMNS])
    + " FROM valid) ON COLUMNS(*) INTO NAME column_name VALUE n_null)) v USING (column_name) "
    "JOIN (SELECT * FROM (UNPIVOT (SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in [*PRICE_COLUMNS, *ZERO_FILL_COLUMNS])
    + " FROM clean) ON COLUMNS(*) INTO NAME column_name VALUE n_null)) k USING (column_name)",
    "report", "gates", "valid", "clean",
)

PROJECT_OUTPUTS_SQL = statement("SELECT " + ", ".join(CLEAN_BAR_COLUMNS) + " FROM latest", "latest")

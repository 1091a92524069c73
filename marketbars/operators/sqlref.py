"""Shared building blocks of the reference SQL (DuckDB dialect).

The reference statements run over views named ``raw_bars``, ``kline_payloads``
and ``listing_pages``. Each named block below is one common table expression;
:func:`statement` joins the blocks a query needs in dependency order.
"""

from __future__ import annotations

DECIMAL_RE = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def num(field: str) -> str:
    """A raw text field parsed as a plain decimal double, else NULL."""
    return (f"CASE WHEN regexp_full_match(trim({field}), '{DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({field}) AS DOUBLE) END")


def iso_date(field: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({field}), '{DATE_RE}') "
            f"THEN CAST(try_strptime(trim({field}), '%Y-%m-%d') AS DATE) END")


def code(field: str) -> str:
    return (f"CASE WHEN length(trim({field})) < 6 THEN lpad(trim({field}), 6, '0') "
            f"ELSE trim({field}) END")


NUMS = ["open", "close", "high", "low", "volume", "turnover", "amplitude",
        "change_pct", "change_amt", "turnover_rate"]
RAW_NUMS = ["Open", "Close", "High", "Low", "Volume", "Turnover", "Amplitude",
            "Change_Pct", "Change_Amt", "Turnover_Rate"]
PROFILED = ["open", "close", "high", "low", "volume", "turnover", "change_pct", "turnover_rate"]
CLEAN_COLS = ["ts_code", "trade_date", "open", "close", "high", "low", "volume", "turnover",
              "change_pct", "turnover_rate", "amplitude", "change_amt"]

_TYPED_SELECT = ", ".join(
    [f"{code('Code')} AS ts_code", f"{iso_date('Date')} AS trade_date"]
    + [f"{num(r)} AS {n}" for r, n in zip(RAW_NUMS, NUMS)]
    + ["timezone('UTC', fetched_at) AS fetched_at"]
)

_LATEST_ORDER = ", ".join(["fetched_at DESC"] + [f"{n} DESC NULLS LAST" for n in NUMS])


def _pct_select(src_n: str = "n") -> str:
    return ", ".join(
        [f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS {c}_missing_count" for c in PROFILED]
    )


BLOCKS: dict[str, str] = {
    "typed": f"SELECT {_TYPED_SELECT} FROM raw_bars",
    "latest": (
        "SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date "
        f"ORDER BY {_LATEST_ORDER}) AS rn_ FROM typed WHERE trade_date IS NOT NULL) WHERE rn_ = 1"
    ),
    "report_counts": (
        "SELECT count(*) AS n_, "
        + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_missing_count" for c in PROFILED)
        + " FROM latest"
    ),
    "report": (
        "SELECT "
        + ", ".join(f"CAST({c}_missing_count AS BIGINT) AS {c}_missing_count" for c in PROFILED)
        + ", "
        + ", ".join(
            f"CASE WHEN n_ > 0 THEN round_even({c}_missing_count / n_ * 100 * 100, 0) / 100 END "
            f"AS {c}_missing_percent" for c in PROFILED)
        + " FROM report_counts"
    ),
    "valid": "SELECT * FROM latest WHERE close > 0 AND volume >= 0",
    "gates": (
        "SELECT coalesce(volume_missing_percent <= 1.0 AND turnover_missing_percent <= 1.0, false) AS g_zero, "
        + ", ".join(f"coalesce({c}_missing_percent <= 5.0, false) AS g_{c}"
                    for c in ["open", "close", "high", "low"])
        + " FROM report"
    ),
    "clean": (
        "SELECT ts_code, trade_date, "
        + ", ".join(
            f"CASE WHEN (SELECT g_{c} FROM gates) THEN last_value({c} IGNORE NULLS) OVER w ELSE {c} END AS {c}"
            for c in ["open", "close", "high", "low"])
        + ", CASE WHEN (SELECT g_zero FROM gates) THEN coalesce(volume, 0.0) ELSE volume END AS volume"
        + ", CASE WHEN (SELECT g_zero FROM gates) THEN coalesce(turnover, 0.0) ELSE turnover END AS turnover"
        + ", change_pct, turnover_rate, amplitude, change_amt FROM valid "
        "WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    ),
    "ret": (
        "SELECT *, lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date) AS prev_close_ FROM clean"
    ),
    "feat": (
        "SELECT " + ", ".join(CLEAN_COLS)
        + ", (close - prev_close_) / nullif(prev_close_, 0) AS daily_return"
        ", stddev_samp((close - prev_close_) / nullif(prev_close_, 0)) OVER w20 AS vol_20d"
        ", avg(close) OVER w5 AS ma5, avg(close) OVER w20 AS ma20, avg(close) OVER w60 AS ma60"
        ", avg(close) OVER w120 AS ma120, avg(volume) OVER w5 AS vma5 FROM ret "
        "WINDOW w5 AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), "
        "w20 AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), "
        "w60 AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW), "
        "w120 AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)"
    ),
    "warm": "SELECT * FROM feat WHERE vol_20d IS NOT NULL AND NOT isnan(vol_20d) AND ma20 IS NOT NULL AND NOT isnan(ma20)",
    "scores": "SELECT ts_code, avg(vol_20d) AS avg_volatility FROM warm GROUP BY ts_code",
    "top50": "SELECT ts_code FROM scores ORDER BY avg_volatility DESC, ts_code LIMIT 50",
    "screened": "SELECT * FROM warm WHERE ts_code IN (SELECT ts_code FROM top50)",
}

# Dependencies of each block, so a statement pulls in what it needs.
DEPENDS: dict[str, list[str]] = {
    "typed": [],
    "latest": ["typed"],
    "report_counts": ["latest"],
    "report": ["report_counts"],
    "valid": ["latest"],
    "gates": ["report"],
    "clean": ["valid", "gates"],
    "ret": ["clean"],
    "feat": ["ret"],
    "warm": ["feat"],
    "scores": ["warm"],
    "top50": ["scores"],
    "screened": ["top50", "warm"],
}


def _closure(names: list[str], blocks: dict[str, str], depends: dict[str, list[str]]) -> list[str]:
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order:
            return
        for d in depends.get(n, []):
            visit(d)
        order.append(n)

    for n in names:
        visit(n)
    return order


def statement(body: str, *uses: str, extra: dict[str, str] | None = None,
              extra_depends: dict[str, list[str]] | None = None) -> str:
    """``WITH`` the blocks ``uses`` (and their dependencies) followed by ``body``."""
    blocks = {**BLOCKS, **(extra or {})}
    depends = {**DEPENDS, **(extra_depends or {})}
    names = _closure(list(uses), blocks, depends)
    if not names:
        return body
    ctes = ",\n".join(f"{n} AS ({blocks[n]})" for n in names)
    return f"WITH {ctes}\n{body}"

"""Decoding saved bar responses into typed bar rows.

Each response body is JSON, usually wrapped as JSONP. The text from the first
``{`` to the last ``}`` is parsed once into Spark's VARIANT type; the checks
below read typed paths from it. Decoding is per row (map-only, no shuffle):
every response is decoded independently, so the work spreads over as many
tasks as the payload table has splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions import bound, parse_decimal, parse_iso_date, with_json_object
from marketbars.operators.sqlref import statement
from marketbars.schema import NUMBER_COLUMNS

KLINE_FIELDS = 11
FAILURE_REASONS = ["http_error", "no_body", "bad_json", "no_data", "empty", "bad_width", "ok"]
DECODED_COLUMNS = ["payload_id", "line_no", "request_code", "ts_code", "fetched_at", "trade_date",
                   *NUMBER_COLUMNS]


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows plus ``reason`` (first failure or 'ok'), ``code`` and ``klines``.

    Reasons, in order: 'http_error' (status not 200), 'no_body', 'bad_json'
    (no ``{...}`` text or invalid JSON), 'no_data' (data null or missing, or no
    string ``code`` or array ``klines``), 'empty' (no lines) and 'bad_width'
    (the widest line does not have exactly 11 comma-separated fields).
    """
    parsed = with_json_object(
        payloads.select("payload_id", "request_code", "fetched_at", "http_status", "body"), "body", "doc_")
    code_v = F.try_variant_get(F.col("doc_"), "$.data.code", "variant")
    has_code = code_v.isNotNull() & (F.schema_of_variant(code_v) == F.lit("STRING"))
    parsed = bound(parsed, F.struct(
        F.when(has_code, F.try_variant_get(F.col("doc_"), "$.data.code", "string")).alias("code"),
        F.try_variant_get(F.col("doc_"), "$.data.klines", "array<string>").alias("klines")), "data_")
    code, klines = F.col("data_.code"), F.col("data_.klines")
    width = F.array_max(F.transform(klines, lambda line: F.size(F.split(line, ","))))
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(F.col("doc_").isNull(), F.lit("bad_json"))
        .when(code.isNull() | klines.isNull(), F.lit("no_data"))
        .when(F.size(klines) == 0, F.lit("empty"))
        .when(F.coalesce(width != KLINE_FIELDS, F.lit(True)), F.lit("bad_width"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select("payload_id", "request_code", "fetched_at", "http_status",
                         reason.alias("reason"), code.alias("code"), klines.alias("klines"))


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def decode_bar_payloads(payloads: DataFrame) -> DataFrame:
    """One typed bar row per line of every accepted response (see :func:`decode_parsed`)."""
    return decode_parsed(parse_payloads(payloads))


def decode_parsed(parsed: DataFrame) -> DataFrame:
    """One typed bar row per line of every accepted response of :func:`parse_payloads`.

    Missing trailing fields are null; numbers are plain decimal text, anything
    else null. ``ts_code`` is the response's ``data.code`` as given; ``line_no``
    counts lines from 1.
    """
    lines = parsed.filter(F.col("reason") == "ok").select(
        "payload_id", "request_code", "fetched_at", F.col("code").alias("ts_code"),
        F.posexplode("klines").alias("pos_", "line_"),
    )
    fields = F.split(F.col("line_"), ",")
    return lines.select(
        "payload_id",
        (F.col("pos_") + 1).cast("int").alias("line_no"),
        "request_code", "ts_code", "fetched_at",
        parse_iso_date(_field(fields, 0)).alias("trade_date"),
        *[parse_decimal(_field(fields, i + 1)).alias(c) for i, c in enumerate(NUMBER_COLUMNS)],
    )


def ingest_status(payloads: DataFrame) -> DataFrame:
    """Per response: bars it yields and 'done' or 'failed' (see :func:`status_of_parsed`)."""
    return status_of_parsed(parse_payloads(payloads))


def status_of_parsed(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per response of :func:`parse_payloads`: bars it yields (0 when rejected) and 'done' or 'failed', then ``carry``.

    The count is the number of lines of an accepted response, read from the
    parsed array, so no decoded rows are materialized or joined back.
    """
    n = F.when(F.col("reason") == "ok", F.size("klines")).otherwise(F.lit(0)).cast("bigint")
    return parsed.select(
        "payload_id", "request_code", n.alias("n_rows"),
        F.when(n > 0, F.lit("done")).otherwise(F.lit("failed")).alias("status"), *carry,
    )


def payload_failure_summary(payloads: DataFrame) -> DataFrame:
    """Responses and distinct requested codes per first failure reason."""
    return parse_payloads(payloads).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_payloads"),
        F.countDistinct("request_code").alias("n_codes"),
    )


# Reference SQL (DuckDB). Responses are checked with json_valid / json_type.
_PAYLOAD_BLOCKS = {
    "pj": (
        "SELECT payload_id, request_code, timezone('UTC', fetched_at) AS fetched_at, http_status, body, "
        "CASE WHEN strpos(body, '{') > 0 AND strpos(reverse(body), '}') > 0 AND length(body) - strpos(reverse(body), '}') + 1 >= strpos(body, '{') "
        "THEN substr(body, strpos(body, '{'), length(body) - strpos(reverse(body), '}') + 2 - strpos(body, '{')) "
        "END AS j FROM kline_payloads"
    ),
    "pr": (
        "SELECT *, CASE WHEN http_status <> 200 THEN 'http_error' WHEN body IS NULL THEN 'no_body' "
        "WHEN j IS NULL OR NOT coalesce(json_valid(j), false) THEN 'bad_json' "
        "WHEN coalesce(json_type(j, '$.data'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.data.code'), '') <> 'VARCHAR' "
        "OR coalesce(json_type(j, '$.data.klines'), '') <> 'ARRAY' THEN 'no_data' "
        "WHEN json_array_length(j, '$.data.klines') = 0 THEN 'empty' "
        "WHEN (SELECT max(len(string_split(l, ','))) FROM unnest(CAST(json_extract(j, '$.data.klines') AS VARCHAR[])) t(l)) "
        "<> 11 THEN 'bad_width' ELSE 'ok' END AS reason FROM pj"
    ),
    "dec": (
        "SELECT payload_id, CAST(o.k AS INTEGER) AS line_no, request_code, json_extract_string(j, '$.data.code') AS ts_code, "
        "fetched_at, "
        "CASE WHEN regexp_full_match(trim(f[1]), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(trim(f[1]), '%Y-%m-%d') AS DATE) END AS trade_date, "
        + ", ".join(
            f"CASE WHEN regexp_full_match(trim(f[{i + 2}]), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim(f[{i + 2}]) AS DOUBLE) END AS {c}" for i, c in enumerate(NUMBER_COLUMNS))
        + " FROM (SELECT *, string_split(l, ',') AS f FROM (SELECT *, unnest(arr) AS l, "
        "unnest(range(1, len(arr) + 1)) AS k FROM (SELECT *, CAST(json_extract(j, '$.data.klines') AS VARCHAR[]) "
        "AS arr FROM pr WHERE reason = 'ok'))) o"
    ),
}
_PAYLOAD_DEPENDS = {"pj": [], "pr": ["pj"], "dec": ["pr"]}


def _payload_sql(body: str, *uses: str) -> str:
    return statement(body, *uses, extra=_PAYLOAD_BLOCKS, extra_depends=_PAYLOAD_DEPENDS)


DECODE_BAR_PAYLOADS_SQL = _payload_sql(
    "SELECT " + ", ".join(DECODED_COLUMNS) + " FROM dec", "dec")
INGEST_STATUS_SQL = _payload_sql(
    "SELECT payload_id, request_code, CAST(CASE WHEN reason = 'ok' THEN json_array_length(j, '$.data.klines') "
    "ELSE 0 END AS BIGINT) AS n_rows, CASE WHEN reason = 'ok' AND json_array_length(j, '$.data.klines') > 0 "
    "THEN 'done' ELSE 'failed' END AS status FROM pr", "pr")
PAYLOAD_FAILURE_SUMMARY_SQL = _payload_sql(
    "SELECT reason, count(*) AS n_payloads, count(DISTINCT request_code) AS n_codes FROM pr GROUP BY reason", "pr")

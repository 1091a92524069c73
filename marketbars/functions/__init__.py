"""Column expressions shared by the operators (all native Spark functions)."""

from marketbars.functions.parsing import (
    bound,
    finite,
    json_object_text,
    pad_code,
    parse_decimal,
    parse_iso_date,
    with_json_object,
)
from marketbars.functions.numeric import exchange_date, fetched_after_session, null_if_nan, round_half_even, utc_date

__all__ = [
    "bound",
    "finite",
    "json_object_text",
    "pad_code",
    "parse_decimal",
    "parse_iso_date",
    "with_json_object",
    "round_half_even",
    "utc_date",
    "null_if_nan",
    "exchange_date",
    "fetched_after_session",
]

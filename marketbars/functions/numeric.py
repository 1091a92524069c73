"""Numeric helpers: rounding, NaN handling, calendar days and session times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
# The exchange runs on UTC+8 and its session ends at 15:00 there.
EXCHANGE_OFFSET_HOURS = 8
SESSION_END_HOUR_UTC = 7


def round_half_even(c: Column, places: int = 2) -> Column:
    """Round half to even on the scaled double, as NumPy's ``round`` does."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def null_if_nan(c: Column) -> Column:
    """NaN becomes null; other values pass."""
    return F.when(~F.isnan(c), c)


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def exchange_date(ts: Column) -> Column:
    """Calendar day of a timestamp in exchange time."""
    micros = F.unix_micros(ts) + F.lit(EXCHANGE_OFFSET_HOURS * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def fetched_after_session(fetched_at: Column, trade_date: Column) -> Column:
    """Whether a bar was fetched once its day's session was over; earlier ones are partial."""
    end = F.unix_date(trade_date).cast("bigint") * F.lit(_MICROS_PER_DAY) + F.lit(SESSION_END_HOUR_UTC * _MICROS_PER_HOUR)
    return F.unix_micros(fetched_at) >= end

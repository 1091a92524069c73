"""Text-to-value parsing rules for landed bars and saved responses.

They are plain Catalyst expressions, so they stay inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits, optional point and fraction,
# optional exponent. Anything else ('-', 'NaN', '1,234.50', '12.3.4', ...) is null.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# A trading day written as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Symbol codes are six characters, left-padded with zeros.
CODE_WIDTH = 6


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Trimmed plain-decimal text as a double; null for anything else.

    The pattern check comes first, so text Spark would otherwise accept
    (``NaN``, ``1d``, ``Infinity``) is null. So is a number too large for a
    double (``1e999``): no NaN and no infinity reaches the tables.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), finite(t.try_cast("double")))


def finite(number: Column) -> Column:
    """The number; null if it is infinite or NaN."""
    return F.when(F.abs(number) < F.lit(math.inf), number)


def parse_iso_date(c) -> Column:
    """Trimmed ``YYYY-MM-DD`` text as a date; null if malformed or not a real day."""
    t = F.trim(_col(c))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def pad_code(c) -> Column:
    """Trimmed code, left-padded with zeros to six characters; longer codes stay whole."""
    t = F.trim(_col(c))
    return F.when(F.length(t) < CODE_WIDTH, F.lpad(t, CODE_WIDTH, "0")).otherwise(t)


def with_json_object(rows: DataFrame, body: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the JSON object in the response ``body`` (JSONP unwrapped) as VARIANT.

    Null unless the text is one value. Spark's parser stops after the first
    value and ignores what follows. Put into an array before a last element, any
    further text breaks the array or takes that element's place.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), json_object_text(body), F.lit(',"end"]')))
    last = F.try_variant_get(F.col(name), "$[1]", "string")
    return bound(bound(rows, whole, name), F.when(last == "end", F.try_variant_get(F.col(name), "$[0]", "variant")), name)


def bound(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """``rows`` with ``value`` as the column ``name``, worked out once for each row.

    Spark copies the expression of a plain column into every place that reads it,
    so a costly one would run again for each. It does not copy what a generator
    makes, and here that is an array with the value alone.
    """
    return rows.select(*[c for c in rows.columns if c != name], F.explode(F.array(value)).alias(name))


def json_object_text(c) -> Column:
    """Text from the first ``{`` to the last ``}`` (unwraps JSONP); null if none."""
    text = F.regexp_extract(_col(c), r"(?s)(\{.*\})", 1)
    return F.when(text != "", text)

"""Lenient casts that turn dirty text into NULL instead of failing the query.

Spark 4 runs in ANSI mode, where a bad cast raises. Refinement must instead map an
unreadable value to NULL, because a NULL key is what sends a record to quarantine.
All functions here are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, integer digits, a fraction, a digit somewhere. The fraction is dropped
# and an empty integer part reads as 0, so '12.9' -> '12', '-7.9' -> '-7', '.5' -> '0'.
_DECIMAL_TEXT = r"^\s*(?=.*\d)(?<sign>[+-]?)(?<whole>\d*)\.\d*\s*$"

# A timestamp with a space or 'T' between date and time and an optional fraction.
_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"

# A date at the start of a text, followed by the end or by 'T' and a time.
_LEADING_DATE = r"^\d{4}-\d{2}-\d{2}(T|$)"


def lenient_int(text: Column) -> Column:
    """Read text as a 32-bit integer; NULL when it is not a number in range.

    Surrounding white space and a sign are accepted and any fractional part is
    dropped ('7.0', ' 7 ', '+7' and '7.9' all give 7). Exponents, other text and
    values outside the INT range give NULL.
    """
    return F.regexp_replace(text, _DECIMAL_TEXT, "${sign}0${whole}").try_cast("int")


def numeric(text: Column) -> Column:
    """Read text as a number; NULL when it is not one written in digits, with or without an exponent."""
    return F.when(text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), text.try_cast("double"))


def leading_date(text: Column) -> Column:
    """The yyyy-MM-dd a text starts with, when followed by its end or 'T'; else NULL."""
    return F.when(text.rlike(_LEADING_DATE), F.substring(text, 1, 10).try_cast("date"))


def utc_timestamp(text: Column) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.fraction]' (or with 'T') as a UTC instant; else NULL.

    The zone is written into the text before the cast, so the result does not depend
    on the session time zone. Fractions beyond microseconds are truncated. A cast takes
    about a third of the time of parsing by a pattern.
    """
    return F.when(text.rlike(_TIMESTAMP_TEXT), F.concat(text, F.lit("Z")).try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp, independent of the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")

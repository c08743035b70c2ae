"""Column expressions the enrichment rules are built from.

Each function maps columns to a column using Spark built-ins only, so every
rule stays inside whole-stage code generation and never runs Python per row.
All of them behave the same whatever ``spark.sql.ansi.enabled`` and the
session time zone are.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bound reads as a date only when it is year-month-day with a four-digit
# year, one- or two-digit month and day, and nothing around it but blanks.
_YMD_PATTERN = r"^\s*([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s*$"
_OFFSET_PATTERN = re.compile(r"^([+-])(\d{2}):(\d{2})$")


def account_segment(account: Column, index: int) -> Column:
    """Segment ``index`` (from 0) of a ``-``-separated account string.

    Leading ``0`` characters are removed, so an all-zero segment gives ``''``.
    A missing segment or a NULL string gives NULL. Nothing is trimmed.
    """
    return F.ltrim(F.get(F.split(account, "-"), F.lit(index)), F.lit("0"))


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` text into a date, or NULL.

    Surrounding white space is ignored. Other layouts (``2024/01/01``,
    ``20240101``, ``01-01-2024``), impossible dates (``2024-02-30``), empty
    text and NULL all give NULL, where a plain cast would accept some of them
    or raise under ANSI mode.
    """
    return F.regexp_extract(text, _YMD_PATTERN, 1).try_cast("date")


def is_within(day: Column, start_text: Column, end_text: Column) -> Column:
    """True when both bounds parse and ``start <= day <= end``; never NULL."""
    start = strict_date(start_text)
    end = strict_date(end_text)
    return F.coalesce(day.between(start, end), F.lit(False))


def external_credit(indicator: Column, agent: Column, credit_code: str, home: str) -> Column:
    """True for a credit (exact code) instructed by a known institution other than ``home``.

    A NULL indicator or agent gives False, never NULL.
    """
    return F.coalesce(
        (indicator == F.lit(credit_code)) & agent.isNotNull() & (agent != F.lit(home)),
        F.lit(False),
    )


def decode(value: Column, mapping: tuple[tuple[str, str], ...]) -> Column:
    """Map exact values through ``mapping``; anything else gives NULL."""
    out = None
    for source, target in mapping:
        cond = value == F.lit(source)
        out = F.when(cond, F.lit(target)) if out is None else out.when(cond, F.lit(target))
    return out if out is not None else F.lit(None).cast("string")


def local_date(ts_utc: Column, zone: str) -> Column:
    """Calendar date of a UTC wall-clock ``TIMESTAMP_NTZ`` in ``zone``.

    ``zone`` is a fixed offset such as ``-05:00`` (no daylight saving) or a
    region id such as ``America/Toronto``. The session time zone plays no part.
    """
    match = _OFFSET_PATTERN.match(zone)
    if match:
        sign = -1 if match.group(1) == "-" else 1
        minutes = sign * (int(match.group(2)) * 60 + int(match.group(3)))
        return F.to_date(F.timestamp_add("MINUTE", F.lit(minutes), ts_utc))
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_utc))


def money_text(amount: Column) -> Column:
    """Render a double as contract text with exactly two decimals.

    Rounds half away from zero from the double's shortest decimal form, with
    no exponent, grouping or plus sign: ``1e7`` gives ``'10000000.00'``.
    Values too large for a decimal fall back to Java's ``%.2f``.
    """
    as_decimal = amount.try_cast("decimal(38,2)").cast("string")
    return F.coalesce(as_decimal, F.when(amount.isNotNull(), F.format_string("%.2f", amount)))


def money(amount: Column) -> Column:
    """A double as a decimal with two places, rounded as in :func:`money_text`; NULL if too large or not a number."""
    return amount.try_cast("decimal(38,2)")


def money_of_text(text: Column) -> Column:
    """A plain decimal number with spaces around it, rounded half away from zero to two places; NULL for other text."""
    plain = F.trim(text)
    return F.when(plain.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), plain.try_cast("decimal(38,2)"))


def microseconds_apart(a: Column, b: Column) -> Column:
    """The distance of two ``TIMESTAMP_NTZ`` values in microseconds, never negative."""
    return F.abs(F.timestamp_diff("MICROSECOND", a, b))


def utc_date_text(ts_utc: Column) -> Column:
    """``yyyy-MM-dd`` text of a UTC ``TIMESTAMP_NTZ``, independent of the session zone."""
    return F.date_format(F.to_date(ts_utc), "yyyy-MM-dd")


def utc_time_text(ts_utc: Column) -> Column:
    """``HH:mm:ss`` (24-hour) text of a UTC ``TIMESTAMP_NTZ``; fractions dropped; NULL stays NULL."""
    text = F.format_string("%02d:%02d:%02d", F.hour(ts_utc), F.minute(ts_utc), F.second(ts_utc))
    return F.when(ts_utc.isNotNull(), text)


def as_day(day) -> Column:
    """A date column from a column, a ``date`` or ``yyyy-MM-dd`` text; None means the run's start date."""
    if isinstance(day, Column):
        return day
    if day is None:
        return F.current_date()
    return F.lit(str(day)).cast("date")

"""Small JVM-side column helpers.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_divide(num, den) -> Column:
    """``num / den`` as a double; NULL for a NULL operand or a zero divisor."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_minus_one(num, den) -> Column:
    """``num / den - 1``; NULL for a NULL operand or a zero divisor."""
    return safe_divide(num, den) - F.lit(1.0)


def ascii_trim(c) -> Column:
    """Strip leading and trailing ASCII spaces only (a no-break space stays)."""
    return F.trim(_col(c), F.lit(" "))


def non_blank_ticker(c) -> Column:
    """True when the ticker is not NULL and not empty after trimming spaces."""
    c = _col(c)
    return c.isNotNull() & (F.length(ascii_trim(c)) > 0)


def strict_date(text) -> Column:
    """The date written exactly as ``YYYY-MM-DD``; NULL for anything else, such as ``2024-1-15`` or ``2024-01``."""
    text = _col(text)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def parse_trade_date(begin) -> Column:
    """Trade date from the first ten characters (``YYYY-MM-DD``) of ``begin``.

    Unparseable text raises an error at run time instead of yielding NULL,
    whatever the session's ANSI setting, so that a bad record fails the load.
    """
    text = F.substring(_col(begin), 1, 10)
    parsed = strict_date(text)
    return F.when(parsed.isNotNull() | text.isNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unparseable candle begin: "), F.coalesce(_col(begin), F.lit("NULL"))))
        .cast("date")
    )


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def split_ticker_list(text) -> Column:
    """Array of requested tickers from a comma-separated list as typed.

    Entries are trimmed of ASCII spaces and upper-cased; empty entries are
    dropped.  Repeats are kept here (callers decide how to merge them) and
    the array keeps the typed order.
    """
    entries = F.transform(F.split(F.coalesce(_col(text), F.lit("")), ","), lambda e: F.upper(ascii_trim(e)))
    return F.filter(entries, lambda e: F.length(e) > 0)

"""Column expressions over dates: gated parsing, repair of swapped dates, lags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def gated_date(text: Column | str, min_year: int = rules.MIN_YEAR, max_year: int = rules.MAX_YEAR) -> Column:
    """Parse YYYYMMDD text after removing every non-digit character.

    The digits must be exactly eight, the year within [min_year, max_year] and
    the day a real calendar day; anything else gives null rather than an error.
    """
    digits = F.regexp_replace(_col(text), "[^0-9]", "")
    year = F.substring(digits, 1, 4).try_cast("int")
    ok = (F.length(digits) == 8) & year.between(min_year, max_year)
    return F.when(ok, F.try_to_date(digits, "yyyyMMdd"))


def repaired_dates(initiated: Column | str, reported: Column | str) -> tuple[Column, Column, Column]:
    """(initiated_on, reported_on, swapped) with the two dates swapped when both exist
    and initiation is later than the report; a null date never takes the other's value."""
    i, r = _col(initiated), _col(reported)
    swap = F.coalesce(i > r, F.lit(False))
    return (
        F.when(swap, r).otherwise(i),
        F.when(swap, i).otherwise(r),
        swap.cast("int"),
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from start to end; null when either is null."""
    return F.datediff(_col(end), _col(start))


def iso_text(d: Column | str) -> Column:
    """A date as zero-padded YYYY-MM-DD text; null stays null."""
    return F.date_format(_col(d), "yyyy-MM-dd")


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the given year and month."""
    return F.make_date(_col(year), _col(month), F.lit(1))

"""Typed readings of spreadsheet cells: dates and amounts.

Both are plain Column expressions built from regular expressions and ``try_``
functions, so a bad cell becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargosight.functions.text import ColumnOrName, strip_text

_SEP = "([/.-])"
_ISO = f"^([0-9]{{4}}){_SEP}([0-9]{{1,2}})\\2([0-9]{{1,2}})$"
_DMY = f"^([0-9]{{1,2}}){_SEP}([0-9]{{1,2}})\\2([0-9]{{2}}|[0-9]{{4}})$"
# A plain decimal number: optional sign, digits with an optional point, optional exponent.
_NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Two-digit years land in the century window starting at this year.
TWO_DIGIT_YEAR_START = 1975


def _full_year(y: Column) -> Column:
    yy = y.cast("int")
    pivot = TWO_DIGIT_YEAR_START % 100
    century = TWO_DIGIT_YEAR_START - pivot
    two_digit = F.when(yy >= pivot, yy + century).otherwise(yy + century + 100)
    return F.when(F.length(y) == 2, two_digit).otherwise(yy)


def _checked_date(year: Column, month: Column, day: Column) -> Column:
    """The date if it exists in the calendar, else null."""
    text = F.format_string("%04d-%02d-%02d", year, month.cast("int"), day.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def parse_date(c: ColumnOrName) -> Column:
    """Read a typed date cell.

    The cell is trimmed and any time part after the first space or 'T' is cut off.
    Then ISO (y-M-d), day-first (d/M/y) and month-first (M/d/y) readings are tried in
    that order, with '/', '-' or '.' as separator and a 2- or 4-digit year; the
    first reading that is a real calendar date wins, otherwise null.
    """
    s = F.regexp_replace(strip_text(c), "[ T].*$", "")
    iso = _checked_date(
        F.regexp_extract(s, _ISO, 1).cast("int"),
        F.regexp_extract(s, _ISO, 3),
        F.regexp_extract(s, _ISO, 4),
    )
    a = F.regexp_extract(s, _DMY, 1)
    b = F.regexp_extract(s, _DMY, 3)
    year = _full_year(F.regexp_extract(s, _DMY, 4))
    day_first = _checked_date(year, b, a)
    month_first = _checked_date(year, a, b)
    return (
        F.when(s.rlike(_ISO), iso)
        .when(s.rlike(_DMY), F.coalesce(day_first, month_first))
    )


def parse_amount(c: ColumnOrName) -> Column:
    """Read an amount cell as ``decimal(20,4)`` (half up at 4 places), or null.

    Only a plain number such as '12.5', '1e3' or '-7' is read; '1,200', '$5',
    'NaN' and '' are null. Parsing goes straight to decimal, never through double.
    """
    s = strip_text(c)
    return F.when(s.rlike(_NUMBER), s.try_cast("decimal(20,4)"))

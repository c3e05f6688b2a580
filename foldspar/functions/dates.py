"""Parse free-form dates with arbitrary separators, optional padding and invalid days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _numbers(text: Column | str) -> Column:
    """Extract ASCII digit sequences without leading zeros, as strings to avoid overflow."""
    return F.regexp_extract_all(text, F.lit("0*([0-9]+)"), 1)


def _zero_pad(numbers: Column, index: int, width: int) -> Column:
    number = F.get(numbers, index)
    return F.lpad(number, F.greatest(F.length(number), F.lit(width)), "0")


def _format_date_parts(numbers: Column) -> list[Column]:
    dash = F.lit("-")
    return [
        _zero_pad(numbers, 0, 4),
        dash,
        _zero_pad(numbers, 1, 2),
        dash,
        _zero_pad(numbers, 2, 2),
    ]


def date_text(text: Column | str) -> Column:
    """Format the first three numbers as `YYYY-MM-DD`, or return null if there are fewer.

    Invalid dates such as 30 February are preserved.
    """
    return F.concat(*_format_date_parts(_numbers(text)))


def minute_text(text: Column | str) -> Column:
    """Format the first five numbers as `YYYY-MM-DD HH:MM`, or return null if there are fewer."""
    numbers = _numbers(text)
    time_parts = [
        F.lit(" "),
        _zero_pad(numbers, 3, 2),
        F.lit(":"),
        _zero_pad(numbers, 4, 2),
    ]
    return F.concat(*_format_date_parts(numbers), *time_parts)


def repaired_date(text: Column | str) -> Column:
    """Parse a date, clamping the day to the last day of the month.

    Returns null unless the year is 1 to 9999, the month 1 to 12 and the day 1 to 31.
    """
    numbers = _numbers(text)
    year, month, day = (F.get(numbers, index).try_cast("int") for index in range(3))
    month_start = F.make_date(year, month, F.lit(1))
    in_range = year.between(1, 9999) & month.between(1, 12) & day.between(1, 31)
    return F.when(
        in_range, F.least(F.date_add(month_start, day - 1), F.last_day(month_start))
    )

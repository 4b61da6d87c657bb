"""Date parsing and calendar arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_format,
    dayofmonth,
    last_day,
    month,
    octet_length,
    to_date,
    trunc,
    try_to_date,
    weekday,
    when,
    year,
)

from sellthrough.functions.columns import ColumnLike, as_column

# Date format for month labels in reports.
MONTH_LABEL = "yyyy|MM"


def parse_date(text: ColumnLike, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``dd/MM/yyyy`` format, or one of ``extra_formats``; null if invalid.

    Trying formats in turn raises and catches a JVM exception on every miss. A cast is much cheaper but
    lenient, so first validate the length, the separators, and that the day ends in a digit.
    """
    text = as_column(text)

    def matches_format(
        separator: str, sep_positions: tuple[int, int], year_pos: int, day_pos: int
    ) -> Column:
        has_separators = (text.substr(sep_positions[0], 1) == separator) & (
            text.substr(sep_positions[1], 1) == separator
        )
        return (
            has_separators
            & text.substr(day_pos + 1, 1).between("0", "9")
            & (text.substr(year_pos, 4) != "0000")
        )

    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_text = (
        when(octet_length(text) != 10, None)
        .when(matches_format("-", (5, 8), year_pos=1, day_pos=9), text)
        .when(matches_format("/", (3, 6), year_pos=7, day_pos=1), reordered)
    )
    fallbacks = (try_to_date(text, pattern) for pattern in extra_formats)
    return coalesce(
        iso_text.try_cast("date"),
        *(when(year(date).between(1, 9999), date) for date in fallbacks)
    )


def month_start(date: ColumnLike = "sale_date") -> Column:
    """Truncate a date to the first of the month, aliased ``month``, for use as a grouping key."""
    return trunc(date, "month").alias("month")


def month_label(date: ColumnLike = "month") -> Column:
    """Format a date as a report month label such as ``2024|02``, aliased ``year_month``."""
    return date_format(date, MONTH_LABEL).alias("year_month")


def parse_month_label(label: ColumnLike = "year_month") -> Column:
    """Parse a `month_label` into the first day of that month."""
    return to_date(label, MONTH_LABEL)


def month_key(date: ColumnLike) -> Column:
    """Return the month as an integer partition key, such as 202402."""
    return year(date) * 100 + month(date)


def days_in_month(date: ColumnLike) -> Column:
    """Return the number of days in the month of ``date``."""
    return dayofmonth(last_day(date))


def calendar_months_between(end: ColumnLike, start: ColumnLike) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def is_weekday(date: ColumnLike) -> Column:
    """Return whether ``date`` falls on Monday to Friday."""
    return weekday(date) < 5

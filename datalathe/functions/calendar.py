"""Date parsing and calendar features."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    cos,
    date_sub,
    dayofmonth,
    dayofyear,
    last_day,
    month,
    quarter,
    regexp_replace,
    sin,
    substring,
    trim,
    try_to_date,
    weekday,
    weekofyear,
    when,
    year,
)

from datalathe.functions.columns import ColumnLike, as_column

ISO_DATE_FORMAT = "yyyy-MM-dd"
# Date and period formats, each mapped to (full-match regex, replacement that builds an ISO date from its groups).
DATE_FORMATS = {
    ISO_DATE_FORMAT: ("([0-9]{4}-[0-9]{2}-[0-9]{2})", "$1"),
    "MM/dd/yyyy": ("([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2"),
    "Qn yyyy": ("Q[1-4] ([0-9]{4})", "$1-01-01"),
    "yyyy": ("([0-9]{4})", "$1-01-01"),
}
_SATURDAY = 5


def _parse_with_format(text: Column, fmt: str) -> Column:
    if fmt not in DATE_FORMATS:
        return try_to_date(text, fmt)
    pattern, replacement = DATE_FORMATS[fmt]
    iso_text = (
        text if fmt == ISO_DATE_FORMAT else regexp_replace(text, pattern, replacement)
    )
    date = when(text.rlike(rf"\A(?!.*0000){pattern}\z"), iso_text.try_cast("date"))
    return (
        add_months(date, 3 * substring(text, 2, 1).try_cast("int") - 3)
        if fmt.startswith("Q")
        else date
    )


def parse_date(column: ColumnLike, *formats: str) -> Column:
    """Parse a date with the first matching format, or return null if invalid. Periods resolve to their first day.

    Each format is a key of ``DATE_FORMATS`` or any Spark date pattern. The default is yyyy-MM-dd.
    """
    text = trim(as_column(column).cast("string"))
    return coalesce(
        *(_parse_with_format(text, fmt) for fmt in formats or [ISO_DATE_FORMAT])
    )


def detect_date_format(column: ColumnLike, *formats: str) -> Column:
    """Return the first format with which ``parse_date`` can parse the text, or null if none matches."""
    return coalesce(
        *(when(parse_date(column, fmt).isNotNull(), fmt) for fmt in formats)
    )


def week_start(column: ColumnLike) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(column, weekday(column))


def year_month(column: ColumnLike) -> Column:
    """Return the year and month as a yyyyMM integer."""
    return year(column) * 100 + month(column)


def cyclical_encode(column: ColumnLike, period: float) -> tuple[Column, Column]:
    """Encode a periodic value as sine and cosine, so that the end of the cycle is adjacent to its start."""
    angle = 2 * math.pi * as_column(column) / period
    return sin(angle), cos(angle)


# Weekdays count from Monday = 0, and weeks are ISO weeks.
CALENDAR_FEATURES: dict[str, Callable[[Column], Column]] = {
    "year": year,
    "month": month,
    "day": dayofmonth,
    "dayofweek": weekday,
    "dayofyear": dayofyear,
    "weekofyear": weekofyear,
    "quarter": quarter,
    "is_weekend": lambda date: (weekday(date) >= _SATURDAY).cast("int"),
    "is_month_start": lambda date: (dayofmonth(date) == 1).cast("int"),
    "is_month_end": lambda date: (date == last_day(date)).cast("int"),
    "month_sin": lambda date: cyclical_encode(month(date), 12)[0],
    "month_cos": lambda date: cyclical_encode(month(date), 12)[1],
    "dow_sin": lambda date: cyclical_encode(weekday(date), 7)[0],
    "dow_cos": lambda date: cyclical_encode(weekday(date), 7)[1],
}


def calendar_features(
    column: ColumnLike, names: Iterable[str] = CALENDAR_FEATURES
) -> dict[str, Column]:
    """Return the requested calendar features of a date column as a mapping for ``withColumns``."""
    date = as_column(column)
    return {name: CALENDAR_FEATURES[name](date) for name in names}

"""Column functions: text parsers and calendar attributes."""

from estrela.functions.calendar import (
    MONTH_NAMES_PT,
    WEEKDAY_NAMES_PT,
    calendar_attributes,
    month_name,
    week_of_month,
    weekday_name,
)
from estrela.functions.parsing import (
    hour_of_day,
    is_digits,
    is_hhmmss,
    is_iso_date,
    lenient_int,
    locale_decimal,
    normalize_column_name,
    parse_date,
    strict_date,
    strict_int,
    time_text,
    trimmed,
    trimmed_upper,
    utc_date,
)

__all__ = [
    "MONTH_NAMES_PT",
    "WEEKDAY_NAMES_PT",
    "calendar_attributes",
    "hour_of_day",
    "is_digits",
    "is_hhmmss",
    "is_iso_date",
    "lenient_int",
    "locale_decimal",
    "month_name",
    "normalize_column_name",
    "parse_date",
    "strict_date",
    "strict_int",
    "time_text",
    "trimmed",
    "trimmed_upper",
    "utc_date",
    "week_of_month",
    "weekday_name",
]

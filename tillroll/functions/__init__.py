"""Column expressions used by the cleaners and reports."""

from tillroll.functions.dates import (
    DATE_LAYOUTS, calendar_date, format_duration, micros_between, parse_date, sale_timestamp,
)
from tillroll.functions.money import line_total, money_total, revenue
from tillroll.functions.text import (
    UK_PHONE_PATTERN, channel, digits_or_null, is_uk_phone, matches_whole, remap,
    strip_ascii_letters, strip_chars, to_flag,
)
from tillroll.functions.weights import weight_class, weight_to_kg

__all__ = [
    "DATE_LAYOUTS", "UK_PHONE_PATTERN", "calendar_date", "channel", "digits_or_null",
    "format_duration", "is_uk_phone", "line_total", "matches_whole", "micros_between",
    "money_total", "parse_date", "remap", "revenue", "sale_timestamp", "strip_ascii_letters",
    "strip_chars", "to_flag", "weight_class", "weight_to_kg",
]

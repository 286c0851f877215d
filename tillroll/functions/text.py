"""Text expressions: stray characters, digit-only identifiers, phones, flags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# UK telephone number pattern, applied to the whole unchanged value: optional
# brackets, international prefixes (+44, 0044, 01144), an optional trunk 0,
# digit groups 5+4/5, 4+5, 4+3+3, 3+3+3/4 or 2+4+4 and an optional extension.
UK_PHONE_PATTERN = (
    r"^(?:(?:\(?(?:0(?:0|11)\)?[\s-]?\(?|\+)44\)?[\s-]?(?:\(?0\)?[\s-]?)?)|(?:\(?0))"
    r"(?:(?:\d{5}\)?[\s-]?\d{4,5})|(?:\d{4}\)?[\s-]?(?:\d{5}|\d{3}[\s-]?\d{3}))"
    r"|(?:\d{3}\)?[\s-]?\d{3}[\s-]?\d{3,4})|(?:\d{2}\)?[\s-]?\d{4}[\s-]?\d{4}))"
    r"(?:[\s-]?(?:x|ext\.?|\#)\d{3,4})?$"
)

# Java's "$" also matches just before a final line break; a whole-value match
# must not, so values ending in a line break are ruled out separately.
_ENDS_WITH_LINE_BREAK = "[\\n\\r\\u0085\\u2028\\u2029]$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def matches_whole(col: Column | str, pattern: str) -> Column:
    """True when the whole value matches ``pattern``; null for null input."""
    value = _c(col)
    return value.rlike(pattern) & ~value.rlike(_ENDS_WITH_LINE_BREAK)


def is_uk_phone(col: Column | str) -> Column:
    """True when the whole phone text fits the UK pattern; null for null."""
    return matches_whole(col, UK_PHONE_PATTERN)


def strip_chars(col: Column | str, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_c(col), chars, "")


def strip_ascii_letters(col: Column | str) -> Column:
    """Remove ASCII letters and join what is left (``3n9`` becomes ``39``)."""
    return F.regexp_replace(_c(col), "[A-Za-z]", "")


def digits_or_null(col: Column | str) -> Column:
    """The value when it is one or more ASCII digits, else null."""
    value = _c(col)
    return F.when(value.rlike(r"^[0-9]+\z"), value)


def to_flag(col: Column | str, true_values: Sequence[str] = ("available",),
            false_values: Sequence[str] = ("removed",)) -> Column:
    """Map exact status text to a boolean; any other value, null included, is null."""
    value = _c(col)
    return (F.when(value.isin(*true_values), F.lit(True))
            .when(value.isin(*false_values), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def remap(col: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; others pass through."""
    value = _c(col)
    expr = None
    for old, new in mapping.items():
        expr = F.when(value == old, F.lit(new)) if expr is None else expr.when(value == old, F.lit(new))
    return value if expr is None else expr.otherwise(value)


def channel(store_type: Column | str, web_type: str = "Web Portal") -> Column:
    """'Web' for the web store type, 'Offline' for any other type, null included."""
    return F.when(_c(store_type) == web_type, F.lit("Web")).otherwise(F.lit("Offline"))

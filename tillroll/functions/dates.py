"""Date and time expressions: mixed-layout date text, sale timestamps, durations.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH = r"[A-Za-z]+"
_Y = r"\d{4}"
_MD = r"\d{1,2}"

# Date layouts accepted for raw date text, tried in this order: the first
# layout whose shape fits and whose value is a real calendar date wins.
# Each entry is (shape the trimmed text must match, Spark datetime pattern).
# Month names match in any case. Month-first precedes day-first.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (rf"^{_Y}-{_MD}-{_MD}$", "yyyy-M-d"),
    (rf"^{_Y}/{_MD}/{_MD}$", "yyyy/M/d"),
    (rf"^{_Y} {_MONTH} {_MD}$", "yyyy MMMM d"),
    (rf"^{_MONTH} {_Y} {_MD}$", "MMMM yyyy d"),
    (rf"^{_MD} {_MONTH} {_Y}$", "d MMMM yyyy"),
    (rf"^{_MONTH} {_MD}, {_Y}$", "MMMM d, yyyy"),
    (rf"^{_Y} {_MONTH} {_MD}$", "yyyy MMM d"),
    (rf"^{_MONTH} {_Y} {_MD}$", "MMM yyyy d"),
    (rf"^{_MD} {_MONTH} {_Y}$", "d MMM yyyy"),
    (rf"^{_MONTH} {_MD}, {_Y}$", "MMM d, yyyy"),
    (rf"^{_MD}/{_MD}/{_Y}$", "M/d/yyyy"),
    (rf"^{_MD}/{_MD}/{_Y}$", "d/M/yyyy"),
    (r"^\d{8}$", "yyyyMMdd"),
    (rf"^{_Y}-{_MD}-{_MD} \d{{1,2}}:\d{{1,2}}:\d{{1,2}}$", "yyyy-M-d H:m:s"),
    (rf"^{_Y}-{_MD}-{_MD}T\d{{1,2}}:\d{{1,2}}:\d{{1,2}}$", "yyyy-M-d'T'H:m:s"),
)


def parse_date(col: Column | str, layouts: Sequence[tuple[str, str]] = DATE_LAYOUTS) -> Column:
    """Read mixed-layout date text as a calendar date; anything else is null.

    The text is trimmed, then each layout is tried in order. A layout is only
    tried when the text has its shape, so a four-digit year is required and a
    partial date (``March 2001``) or an impossible one (``2001-02-30``) is null.
    """
    text = F.trim(F.col(col) if isinstance(col, str) else col)
    attempts = [F.when(text.rlike(shape), F.try_to_date(text, pattern))
                for shape, pattern in layouts]
    return F.coalesce(*attempts)


def sale_timestamp(year: Column | str, month: Column | str, day: Column | str,
                   time_of_day: Column | str) -> Column:
    """The text ``year-month-day time`` read as a timestamp without time zone.

    Unpadded parts are allowed. A null part, or text that is not a valid time,
    gives null; so does a time of day without hour and minute.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in (year, month, day, time_of_day)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "), parts[3])
    return F.when(parts[3].contains(":"), text.try_cast("timestamp_ntz"))


def calendar_date(year: Column | str, month: Column | str, day: Column | str) -> Column:
    """The calendar date named by year, month and day text; null if a part is
    null or the three do not name a real date. Spark's date cast also accepts
    partial text (``2010-7``) and trailing text, so the shape is checked first.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in (year, month, day)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2])
    return F.when(text.rlike(r"^\s*\d+-\d{1,2}-\d{1,2}\s*$"), text.try_cast("date"))


def micros_between(later: Column, earlier: Column) -> Column:
    """Whole microseconds from ``earlier`` to ``later`` (timestamps without zone)."""
    # A plain difference: timestamp_diff would go through the session's time zone.
    seconds = (later - earlier).cast("interval second").cast("decimal(20,6)")
    return (seconds * F.lit(1_000_000)).cast("long")


def format_duration(micros: Column) -> Column:
    """Render a duration in microseconds as labelled parts.

    The text is ``"hours": H, "minutes": M , "seconds": S , "milliseconds": F``
    with H whole hours (may exceed 23), M and S from 0 to 59 and F the whole
    milliseconds from 0 to 999, truncated. Null stays null.
    """
    ms = F.floor(micros / F.lit(1000)).cast("long")
    hours = F.floor(ms / F.lit(3_600_000)).cast("long")
    minutes = F.floor((ms % F.lit(3_600_000)) / F.lit(60_000)).cast("long")
    seconds = F.floor((ms % F.lit(60_000)) / F.lit(1000)).cast("long")
    millis = ms % F.lit(1000)
    return F.concat(
        F.lit('"hours": '), hours.cast("string"),
        F.lit(', "minutes": '), minutes.cast("string"),
        F.lit(' , "seconds": '), seconds.cast("string"),
        F.lit(' , "milliseconds": '), millis.cast("string"),
    )

"""Dates as written on the wire.

The wire form is ``MMM d, yyyy, h:mm:ss a`` in UTC with English month names,
e.g. ``Nov 2, 2026, 4:39:06 AM``. Readers also accept the form without the
comma after the year, a narrow no-break space before AM/PM, and ISO 8601 with
a ``Z`` suffix.
"""

from pyspark.sql import Column, functions as F

WIRE_DATE_FORMAT = "MMM d, yyyy, h:mm:ss a"
# Accepted text forms of a wire date, tried in this order.
WIRE_DATE_PARSE_FORMATS = (
    "MMM d, yyyy, h:mm:ss a",
    "MMM d, yyyy h:mm:ss a",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]'Z'",
)
NARROW_NO_BREAK_SPACE = "\u202f"


_UTC_NAMES = ("UTC", "Z", "+00:00", "Etc/UTC")


def _utc_wall_clock_to_instant(ts: Column, session_tz: str) -> Column:
    # Parsing reads wall-clock text in the session zone; from_utc_timestamp
    # takes that wall clock in the session zone and reads it as UTC, so the
    # text means UTC whatever the session zone is.
    return ts if session_tz in _UTC_NAMES else F.from_utc_timestamp(ts, session_tz)


def parse_wire_date(text: Column | str, session_tz: str = "UTC") -> Column:
    """Timestamp of a wire date text; null when the text is null or unreadable."""
    text = F.col(text) if isinstance(text, str) else text
    cleaned = F.replace(text, F.lit(NARROW_NO_BREAK_SPACE), F.lit(" "))
    parsed = F.coalesce(*[F.try_to_timestamp(cleaned, F.lit(fmt)) for fmt in WIRE_DATE_PARSE_FORMATS])
    return _utc_wall_clock_to_instant(parsed, session_tz)


def format_wire_date(ts: Column | str, session_tz: str = "UTC") -> Column:
    """Wire text of a timestamp, seconds truncated; null stays null."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    if session_tz not in _UTC_NAMES:
        # date_format renders in the session zone; shift so it shows the UTC wall clock.
        ts = F.to_utc_timestamp(ts, session_tz)
    return F.date_format(ts, WIRE_DATE_FORMAT)


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))

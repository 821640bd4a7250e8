"""Date and time expressions for ``TIMESTAMP_NTZ`` values.

``date_trunc`` and ``date_format`` convert through the session time zone and shift timestamps that fall in a
daylight-saving gap. These functions avoid that conversion, so results do not depend on the session time zone.
"""

from datetime import date, datetime

TimestampLike = str | date

GRAINS = ("hour", "day", "week", "month", "quarter", "year")
UNKNOWN_MONTH = 0

# Labels for the four six-hour slots of the day, starting at midnight.
TIME_SLOTS = ("Sáng sớm", "Sáng", "Chiều", "Tối")
# Marketplace flash sales start in the first minute of these hours.
FLASH_SALE_HOURS = (0, 9, 12, 21)
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def timestamp_literal(value: TimestampLike) -> str:
    """Build a ``TIMESTAMP_NTZ`` literal from a ``datetime``, a ``date`` or an ISO string."""
    return f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(value))}'"


def day_of(ts: str) -> str:
    return f"CAST({ts} AS DATE)"


def month_of(ts: str) -> str:
    """Return the first day of the calendar month."""
    return f"trunc({day_of(ts)}, 'month')"


def month_key(ts: str) -> str:
    """Return the ``yyyymm`` key. Nulls map to ``UNKNOWN_MONTH`` so the key can be used as a partition value."""
    return f"coalesce(year({ts}) * 100 + month({ts}), {UNKNOWN_MONTH})"


def date_key(ts: str) -> str:
    """Return the ``yyyymmdd`` key of the date dimension."""
    return f"(year({ts}) * 10000 + month({ts}) * 100 + day({ts}))"


def hour_key(ts: str) -> str:
    """Return the ``yyyymmddhh`` key."""
    return f"({date_key(ts)} * 100L + hour({ts}))"


def time_key(ts: str) -> str:
    """Return the ``hhmm`` key of the minute dimension."""
    return f"(hour({ts}) * 100 + minute({ts}))"


def iso_weekday(ts: str) -> str:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return f"(weekday({ts}) + 1)"


def day_name(ts: str) -> str:
    return f"array{WEEKDAYS}[weekday({ts})]"


def is_weekend(ts: str) -> str:
    return f"({iso_weekday(ts)} >= 6)"


def time_slot(ts: str) -> str:
    return f"array{TIME_SLOTS}[CAST(hour({ts}) DIV 6 AS INT)]"


def is_flash_sale_hour(ts: str) -> str:
    return f"(hour({ts}) IN {FLASH_SALE_HOURS})"


def is_flash_sale_frame(ts: str) -> str:
    return f"({is_flash_sale_hour(ts)} AND minute({ts}) = 0)"


def day_kind(ts: str) -> str:
    """Classify a date as a campaign day ('double' for dates such as 5/5, 'mid_month' for the 15th) or 'ordinary'."""
    return f"CASE day({ts}) WHEN month({ts}) THEN 'double' WHEN 15 THEN 'mid_month' ELSE 'ordinary' END"


def is_campaign_day(ts: str) -> str:
    return f"({day_kind(ts)} != 'ordinary')"


def period_start(ts: str, grain: str) -> str:
    """Truncate a timestamp to the hour, day, week (starting Monday), month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    if grain == "hour":
        return f"({_start_of_day(ts)} + make_dt_interval(0, hour({ts})))"
    return _start_of_day(ts if grain == "day" else f"trunc({day_of(ts)}, '{grain}')")


def quarter_hour(ts: str) -> str:
    """Round a timestamp down to a 15-minute boundary."""
    return f"({_start_of_day(ts)} + make_dt_interval(0, hour({ts}), minute({ts}) - minute({ts}) % 15))"


def micros_between(start: str, end: str) -> str:
    return f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def format_timestamp(ts: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, the format used in messages."""
    return f"substring_index(CAST({ts} AS STRING), '.', 1)"


def parse_timestamp(text: str) -> str:
    """Parse the output of ``format_timestamp``, returning null for other formats and invalid dates."""
    return f"CASE WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def _start_of_day(ts: str) -> str:
    return f"CAST({day_of(ts)} AS TIMESTAMP_NTZ)"

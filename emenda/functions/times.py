"""UTC date and interval helpers that are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

# How often the bridge copies hot edits into the durable table.
BRIDGE_INTERVAL = timedelta(minutes=2)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def instant(dt: datetime | None) -> str:
    """Convert ``dt`` to a SQL timestamp. Naive datetimes are treated as UTC, and ``None`` means the current time."""
    dt = dt or datetime.now(timezone.utc)
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)
    return f"timestamp_micros({to_micros(aware_dt - _EPOCH)})"


def interval_start(timestamp: str, duration: timedelta = BRIDGE_INTERVAL) -> str:
    """Truncate ``timestamp`` to the start of its epoch-aligned interval."""
    return f"timestamp_micros(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(duration)}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of ``timestamp``."""
    day = timedelta(days=1)
    return f"date_from_unix_date(CAST(unix_micros({interval_start(timestamp, day)}) DIV {to_micros(day)} AS int))"

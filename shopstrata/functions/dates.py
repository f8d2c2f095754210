"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` are avoided because they convert through
the session time zone, which shifts times around daylight saving transitions.
"""


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Return the calendar column expressions for a sale. ``weekday`` is 1 (Sunday) to 7 (Saturday)."""
    return {
        "order_date": f"date({timestamp})",
        "year": f"year({timestamp})",
        "month": f"month({timestamp})",
        "weekday": f"dayofweek({timestamp})",
    }


def month_start(timestamp: str) -> str:
    """Return the first day of the timestamp's month."""
    return f"trunc(date({timestamp}), 'month')"


def month_index(timestamp: str) -> str:
    """Return an index that increases by one each calendar month."""
    return f"(year({timestamp}) * 12 + month({timestamp}))"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    fields = ", ".join(
        f"{field}({timestamp})" for field in ("year", "month", "day", "hour")
    )
    return f"make_timestamp_ntz({fields}, 0, 0)"


def _elapsed(start: str, end: str, unit_seconds: int) -> str:
    seconds = f"double(CAST({end} - {start} AS DECIMAL(18, 6)))"
    return f"IF({end} >= {start}, {seconds} / {unit_seconds}, NULL)"


def elapsed_hours(start: str, end: str) -> str:
    """Return fractional hours from start to end, or null if either is null or end precedes start."""
    return _elapsed(start, end, 3600)


def elapsed_days(start: str, end: str) -> str:
    """Return fractional days from start to end, or null if either is null or end precedes start."""
    return _elapsed(start, end, 86400)

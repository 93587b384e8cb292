"""Timestamp and business date expressions. Timestamps are timezone-naive, so the session time zone has no effect."""

from datetime import datetime

# Sentinel bounds for open-ended validity periods.
BEGINNING_OF_TIME = datetime(1900, 1, 1)
END_OF_TIME = datetime(9999, 12, 31)


def to_utc(local_time: str, offset_hours: int) -> str:
    """Convert a local timestamp to UTC."""
    return f"({local_time} - INTERVAL '{offset_hours}' HOUR)"


def local_date(utc_time: str, offset_hours: int) -> str:
    """Convert a UTC timestamp to the local business date."""
    return f"CAST({utc_time} + INTERVAL '{offset_hours}' HOUR AS DATE)"


def month_start(date_expr: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({date_expr}, 'MONTH')"


def year_month(date_expr: str) -> str:
    """Convert a date to a YYYYMM integer."""
    return f"(year({date_expr}) * 100 + month({date_expr}))"


def micros_between(start: str, end: str) -> str:
    """Return the exact number of microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"(({end} - {start}) DIV INTERVAL 1 MICROSECOND)"


def parse_loose_date(text: str) -> str:
    """Parse YYYY, YYYY-MM-DD or MM/YYYY as the earliest matching date, returning null for anything else."""
    year, two_digits = "(?!0000)[0-9]{4}", "[0-9]{2}"
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'\A{year}\z' THEN concat({text}, '-01-01')
        WHEN {text} RLIKE r'\A{year}-{two_digits}-{two_digits}\z' THEN {text}
        WHEN {text} RLIKE r'\A{two_digits}/{year}\z' THEN concat(right({text}, 4), '-', left({text}, 2), '-01')
    END AS DATE)"""

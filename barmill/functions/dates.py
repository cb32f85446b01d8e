"""Business date helpers. The exchange is on UTC+8, and daily bars are complete at 16:00."""

from datetime import date, datetime, timedelta, timezone

UTC_OFFSET_HOURS = 8
DATA_READY_HOUR = 16
EXCHANGE_TIMEZONE = timezone(timedelta(hours=UTC_OFFSET_HOURS))


def business_date(utc_timestamp: str) -> str:
    """Return SQL for the latest date with complete bars as of a timezone-naive UTC timestamp."""
    return f"CAST({utc_timestamp} + INTERVAL {UTC_OFFSET_HOURS - DATA_READY_HOUR} HOURS AS DATE)"


def is_weekday(day: str) -> str:
    """Return a SQL predicate that is true from Monday to Friday."""
    return f"weekday({day}) < 5"


def get_business_date(run_time: datetime) -> date:
    """Return the business date of a run. Naive datetimes are treated as exchange local time."""
    local_time = run_time.astimezone(EXCHANGE_TIMEZONE) if run_time.tzinfo else run_time
    return (local_time - timedelta(hours=DATA_READY_HOUR)).date()

"""Month keys (YYYYMM integers such as 202506), used to partition and rewrite dated tables."""

from collections.abc import Iterable
from datetime import date

from barmill.functions.formulas import literal

NULL_MONTH = 0


def month_number(day: date) -> int:
    """Return the YYYYMM month key of a date."""
    return 100 * day.year + day.month


def month_start(month: int) -> date:
    """Return the first day of a month."""
    return date(*divmod(month, 100), 1)


def month_of(day: str) -> str:
    """Return SQL for the month key of a date, or `NULL_MONTH` if the date is null."""
    return f"coalesce(100 * year({day}) + month({day}), {NULL_MONTH})"


def in_months(day: str, months: Iterable[int]) -> str:
    """Return a never-null SQL filter for dates in the given months. Supports predicate pushdown."""
    months = set(months)
    starts = set(map(month_start, months - {NULL_MONTH}))
    ends = {
        date(start.year + start.month // 12, start.month % 12 + 1, 1)
        for start in starts
    }
    date_ranges = zip(sorted(starts - ends), sorted(ends - starts), strict=True)
    range_filter = " OR ".join(
        f"{day} >= {literal(start)} AND {day} < {literal(end)}"
        for start, end in date_ranges
    )
    null_check = "IS NULL OR" if NULL_MONTH in months else "IS NOT NULL AND"
    return f"({day} {null_check} ({range_filter or 'false'}))"


def day_bit(day: str) -> str:
    """Return SQL for a date's bit in a day-of-month bitmask, or 0 if the date is null."""
    return f"coalesce(shiftleft(1, day({day}) - 1), 0)"


def decode_day_bitmask(month: int, bitmask: int) -> list[date]:
    """Decode a month's bitmask (the bitwise OR of `day_bit` values) into a list of dates."""
    return [
        month_start(month).replace(day=n + 1) for n in range(31) if bitmask >> n & 1
    ]


def decode_day_bitmask_expr(month: str, bitmask: str) -> str:
    """Return SQL that decodes a bitmask into an array of dates, like `decode_day_bitmask`."""
    offsets = f"filter(sequence(0, 30), n -> getbit({bitmask}, n) = 1)"
    return f"transform({offsets}, n -> make_date(int({month} DIV 100), int({month} % 100), n + 1))"

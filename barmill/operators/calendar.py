"""Trading calendar with day ordinals, so gaps and lookback windows reduce to subtraction."""

from bisect import bisect_right
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from barmill.functions.dates import is_weekday
from barmill.functions.formulas import with_expr_columns, literal, aliased_columns


@dataclass(frozen=True)
class TradingCalendar:
    """The distinct dates of a table, in ascending order.

    A market adds about 250 dates a year regardless of symbol count, so they are held on the driver.
    Date ranges then become literal filters that are pushed down to the file scan, and day counts
    become array lookups that need no join.
    """

    days: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame, date_col: str = "tradedate") -> Self:
        """Build a calendar from the distinct non-null values of a date column."""
        days = df.selectExpr(date_col).dropna().distinct().collect()
        return cls(tuple(sorted(day for (day,) in days)))

    def __len__(self) -> int:
        return len(self.days)

    @property
    def first(self) -> date | None:
        """The earliest trading day, or None if the calendar is empty."""
        return self.days[0] if self.days else None

    @property
    def last(self) -> date | None:
        """The latest trading day, or None if the calendar is empty."""
        return self.days[-1] if self.days else None

    def through(self, end_date: date) -> Self:
        """Return a calendar of the days up to and including `end_date`."""
        return type(self)(self.days[: bisect_right(self.days, end_date)])

    def newest(self, n: int) -> Self:
        """Return a calendar of the last `n` days, or all days if there are fewer."""
        return type(self)(self.days[max(len(self) - n, 0) :])

    def month_ends(self) -> Self:
        """Return a calendar of the last trading day of each month."""
        return type(self)(
            tuple({(day.year, day.month): day for day in self.days}.values())
        )

    def quarter_starts(self) -> list[date]:
        """Return the first calendar day of each quarter that has a trading day."""
        return sorted(
            {date(day.year, (day.month - 1) // 3 * 3 + 1, 1) for day in self.days}
        )

    def ordinal(self, date_expr: str) -> str:
        """Return SQL for the number of trading days on or before any non-null date."""
        if not self.days:
            return "0"
        n_calendar_days = (self.last - self.first).days + 1
        ordinals = (
            bisect_right(self.days, self.first + timedelta(offset))
            for offset in range(n_calendar_days)
        )
        offset = f"least(datediff({date_expr}, {literal(self.first)}), {n_calendar_days - 1})"
        return f"coalesce(get({_int_array_sql(ordinals)}, {offset}), 0)"

    def next_ordinal(self, date_expr: str) -> str:
        """Return SQL for the ordinal of the first trading day on or after a date."""
        return f"({self.ordinal(f'date_sub({date_expr}, 1)')} + 1)"

    def days_after(self, date_expr: str) -> str:
        """Return SQL for the number of trading days after a date."""
        return f"({len(self)} - {self.ordinal(date_expr)})"

    def gap(self, start: str, end: str) -> str:
        """Return SQL for the number of trading days after `start` up to and including `end`."""
        return f"({self.ordinal(end)} - {self.ordinal(start)})"

    def day_at(self, ordinal: str) -> str:
        """Return SQL for the trading day at a 1-based ordinal, or null if it is out of range."""
        if not self.days:
            return "CAST(NULL AS DATE)"
        offsets = _int_array_sql((day - self.first).days for day in self.days)
        return f"date_add({literal(self.first)}, get({offsets}, {ordinal} - 1))"

    def spans(self, date_expr: str) -> str:
        """Return SQL for whether a date is between the first and last trading days, inclusive."""
        if not self.days:
            return "false"
        return f"({date_expr} >= {literal(self.first)} AND {date_expr} <= {literal(self.last)})"

    def contains(self, date_expr: str) -> str:
        """Return SQL for whether a date is a trading day."""
        return f"({self.spans(date_expr)} AND {self.day_at(self.ordinal(date_expr))} = {date_expr})"

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame of `tradedate` and `day_no` with one row per trading day."""
        ordinals = spark.range(1, len(self) + 1, numPartitions=1).selectExpr(
            "int(id) AS day_no"
        )
        return with_expr_columns(ordinals, tradedate=self.day_at("day_no"))


def build_day_index(bars: DataFrame, official_days: DataFrame) -> DataFrame:
    """Index the bar dates by ordinal and flag those present in the feed's calendar (`cal_date`)."""
    calendar = TradingCalendar.of(bars)
    symbol_counts = bars.groupBy("tradedate").agg(
        *aliased_columns(n_symbols="count(*)")
    )
    days = with_expr_columns(symbol_counts, ordinal=calendar.ordinal("tradedate"))
    return days.join(
        official_days, days.tradedate == official_days.cal_date, "left"
    ).select(
        "tradedate",
        "ordinal",
        *aliased_columns(
            dates_after=f"{len(calendar)} - ordinal",
            previous_date=calendar.day_at("ordinal - 1"),
            is_weekday=is_weekday("tradedate"),
            in_calendar="cal_date IS NOT NULL",
        ),
        "n_symbols",
    )


def _int_array_sql(values: Iterable[int]) -> str:
    # One string is much cheaper to analyse than thousands of literals; Spark constant-folds it.
    return f"CAST(split('{','.join(map(str, values))}', ',') AS ARRAY<INT>)"

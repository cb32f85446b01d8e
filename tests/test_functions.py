"""Unit tests for rounding, parsing, symbol normalization, date and label functions."""

from datetime import date, datetime, timezone
from fractions import Fraction

import pytest

from barmill.functions import dates, exact, labels, parsing
from barmill.functions.formulas import literal
from barmill.operators.calendar import TradingCalendar
from barmill.operators.listings import with_board, with_symbol


@pytest.fixture
def evaluate(spark):
    """Return a helper that builds and evaluates a SQL expression for each Python value."""

    def _evaluate(build_expr, values):
        expressions = (
            build_expr("NULL" if value is None else literal(value)) for value in values
        )
        return list(spark.range(1).selectExpr(*expressions).first())

    return _evaluate


def test_rounding_detects_ties_on_scaled_double(evaluate):
    values = [1.005, 0.125, -0.125, 0.375, 0.004999999999999999]
    assert evaluate(lambda x: exact.round_half_away(x, 2), values) == [
        1.0,
        0.13,
        -0.13,
        0.38,
        0.0,
    ]
    assert evaluate(lambda x: exact.round_half_even(x, 2), values) == [
        1.0,
        0.12,
        -0.12,
        0.38,
        0.0,
    ]


def test_integer_quotients_round_exactly(spark):
    pairs_df = spark.range(20_000).selectExpr(
        "(id - 10000) * 49999999 AS n", "id % 40 + 1 AS d"
    )
    rounded_df = pairs_df.selectExpr(
        "n", "d", "rint(n / d)", exact.round_to_integer("n / d")
    )
    for n, d, half_even, half_away in rounded_df.collect():
        assert half_even == round(Fraction(n, d))
        assert abs(half_away) == (2 * abs(n) + d) // (2 * d)


def test_decimal_multiplication_avoids_floating_point_error(evaluate):
    assert 0.07 * 100 != 7 and 0.1 * 3 != 0.3
    assert evaluate(lambda x: exact.multiply_by_decimal(x, 0.07), [100.0]) == [7]
    assert evaluate(lambda x: exact.decimal_product(x, "3"), [0.1]) == [0.3]


def test_whole_lots_rounds_half_to_even(evaluate):
    assert evaluate(exact.whole_lots, [49, 50, 51, 150, 250, -150]) == [
        0,
        0,
        100,
        200,
        200,
        -200,
    ]


def test_number_parser_accepts_only_decimal_or_scientific_notation(evaluate):
    valid = {" 7.5 ": 7.5, "+.5": 0.5, "3.": 3, "-1": -1, "1.25e+01": 12.5}
    assert evaluate(parsing.number, valid) == list(valid.values())
    # Synthetic invalid inputs, many of which a plain cast would accept
    invalid = ["", "inf", "NaN", "1e999", "1d", "2f", "0x1p3", "1,5", "1\n", ".", "١"]
    assert evaluate(parsing.number, invalid) == [None] * len(invalid)


def test_date_parser_accepts_only_complete_valid_iso_dates(evaluate):
    inputs = [
        "2024-02-29",
        "2025-02-29",
        "2025-6-2",
        "2025",
        "2025-06-02 ",
        "0000-01-01",
    ]
    assert evaluate(parsing.iso_date, inputs) == [date(2024, 2, 29), *[None] * 5]


def test_string_literals_escape_quotes_and_backslashes(evaluate):
    assert evaluate(str, ["it's", "a\\b", "\\'"]) == ["it's", "a\\b", "\\'"]


def test_raw_symbols_are_normalized_and_mapped_to_boards(spark):
    expected = {
        "SH600038": ("600038.SH", "sh_main"),
        " sh.688001\t": ("688001.SH", "star"),
        "300001.sz": ("300001.SZ", "growth"),
        "sz301001": ("301001.SZ", "sz_main"),
        "002001.SZ": ("002001.SZ", "sme"),
        "bj830001": ("830001.BJ", "bj"),
        "920001": ("920001", "bj"),
        "xq123456": ("XQ.123456", "other"),
        "xq12345": ("XQ12345", "other"),
        "SZ.SH": ("SH.SZ", "sz_main"),
        "SH1.SZ": ("SH1.SZ", "sz_main"),
        "A.B.SH": ("A.B.SH", "other"),
    }
    raw_df = spark.createDataFrame(
        [(raw_symbol,) for raw_symbol in expected], "spelling STRING"
    )
    actual = with_board(with_symbol(raw_df, "spelling"), "spelling").collect()
    assert {row.spelling: (row.symbol, row.board) for row in actual} == expected


def test_formats_reason_percent_and_side_labels(evaluate):
    reasons = evaluate(
        lambda x: labels.reason_text(f"int({x})"), [None, 0, 10, 64 + 128]
    )
    assert reasons == ["", "", "below_ma20 / below_mid_band", "order_filled"]
    percents = evaluate(labels.signed_percent, [0.0, -0.04, 0.25, 0.35, -4.15, 1234.5])
    assert percents == ["+0.0%", "-0.0%", "+0.2%", "+0.4%", "-4.2%", "+1234.5%"]
    assert evaluate(labels.side, [0, 1, None]) == ["buy", "sell", "buy"]


@pytest.mark.parametrize(
    ("run_time", "expected"),
    [
        (datetime(2025, 7, 1, 15, 59), date(2025, 6, 30)),
        (datetime(2025, 7, 1, 16, 0), date(2025, 7, 1)),
        (datetime(2025, 7, 1, 7, 59, tzinfo=timezone.utc), date(2025, 6, 30)),
        (datetime(2025, 7, 1, 23, 0, tzinfo=timezone.utc), date(2025, 7, 1)),
    ],
)
def test_business_date_rolls_over_at_4pm_exchange_time(run_time, expected):
    assert dates.get_business_date(run_time) == expected


def test_calendar_arithmetic_on_trading_and_non_trading_days(evaluate):
    days = (date(2025, 5, 29), date(2025, 5, 30), date(2025, 6, 3))
    calendar = TradingCalendar(days)
    inputs = [date(2020, 1, 1), days[0], date(2025, 6, 1), days[2], date(2030, 1, 1)]
    assert evaluate(calendar.ordinal, inputs) == [0, 1, 2, 3, 3]
    assert evaluate(calendar.next_ordinal, inputs) == [1, 1, 3, 3, 4]
    assert evaluate(calendar.days_after, inputs) == [3, 2, 1, 0, 0]
    assert evaluate(lambda day: calendar.gap(literal(days[0]), day), inputs) == [
        -1,
        0,
        1,
        2,
        2,
    ]
    assert evaluate(calendar.contains, inputs) == [False, True, False, True, False]
    assert evaluate(calendar.day_at, [0, 1, 3, 4]) == [None, days[0], days[2], None]
    assert calendar.through(date(2025, 6, 2)).newest(1).days == (days[1],)
    assert calendar.month_ends().days == days[1:]

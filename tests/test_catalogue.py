"""Tests for each of the 61 candlestick patterns, using example candle sequences."""

from collections import defaultdict

import pytest

from barmill.codes import Reason
from barmill.functions.catalogue import PATTERNS
from barmill.operators import exits, patterns, screens
from barmill.operators.calendar import TradingCalendar
from barmill.operators.market import Market
from barmill.settings import Strategy
from barmill.sources.tables import BARS, HOLDINGS, read_table
from tests.builders import LAST_DAY, bar, make_df, make_holding, series, weekdays

# Candles are (open, high, low, close). Ten baseline candles, with bodies of 4 and ranges of 10, set
# the scale for every example.
BASELINE_CANDLES = [(98, 105, 95, 102), (102, 105, 95, 98)] * 5
FALL = (110, 111, 99, 100)
RISE = (100, 111, 99, 110)
BEARISH_MARUBOZU = (110, 110, 100, 100)
THREE_WHITE_SOLDIERS = [(100, 106, 99, 106), (104, 110, 103, 110), (108, 114, 107, 114)]

BULLISH_EXAMPLES = {
    "concealing_baby_swallow": [
        BEARISH_MARUBOZU,
        (100, 100, 92, 92),
        (90, 94, 87, 87),
        (96, 96, 85, 85),
    ],
    "doji": [(100, 103, 97, 100)],
    "dragonfly_doji": [(100, 100, 95, 100)],
    "gravestone_doji": [(100, 105, 100, 100)],
    "hammer": [FALL, (98, 100, 92, 100)],
    "homing_pigeon": [FALL, (106, 107, 103, 104)],
    "inverted_hammer": [FALL, (95, 103, 95, 97)],
    "ladder_bottom": [
        FALL,
        (104, 105, 96, 97),
        (99, 100, 92, 93),
        (93, 97, 91, 91),
        (95, 101, 94, 100),
    ],
    "mat_hold": [
        RISE,
        (114, 115, 111, 112),
        (112, 113, 109, 110),
        (110, 111, 107, 108),
        (109, 118, 108, 117),
    ],
    "matching_low": [FALL, (105, 106, 99, 100)],
    "morning_doji_star": [FALL, (97, 99, 95, 97), (98, 108, 97, 107)],
    "morning_star": [FALL, (96, 99, 95, 98), (98, 108, 97, 107)],
    "piercing": [FALL, (97, 108, 96, 107)],
    "side_by_side_white_lines": [RISE, (113, 118, 112, 117), (113, 118, 112, 117)],
    "stick_sandwich": [FALL, (103, 112, 102, 111), (113, 114, 99, 100)],
    "takuri": [(100, 100, 90, 100)],
    "three_stars_in_the_south": [
        (110, 110, 88, 100),
        (103, 103, 92, 97),
        (97, 97, 95, 95),
    ],
    "three_white_soldiers": THREE_WHITE_SOLDIERS,
    "unique_three_river": [FALL, (106, 107, 95, 103), (100, 103, 99, 102)],
}
BEARISH_EXAMPLES = {
    "advance_block": [RISE, (108, 118, 107, 114), (113, 121, 112, 116)],
    "dark_cloud_cover": [RISE, (113, 114, 102, 103)],
    "evening_doji_star": [RISE, (113, 115, 111, 113), (112, 113, 102, 103)],
    "evening_star": [RISE, (114, 115, 111, 112), (112, 113, 102, 103)],
    "hanging_man": [RISE, (113, 113, 105, 111)],
    "identical_three_crows": [BEARISH_MARUBOZU, (100, 100, 94, 94), (94, 94, 88, 88)],
    "in_neck": [FALL, (96, 101, 95, 100.25)],
    "on_neck": [FALL, (95, 100, 94, 99)],
    "shooting_star": [RISE, (114, 121, 112, 112)],
    "side_by_side_white_lines": [FALL, (92, 97, 91, 96), (92, 97, 91, 96)],
    "stalled_pattern": [RISE, (108, 116, 107, 116), (116, 119, 115, 118)],
    "three_black_crows": [BEARISH_MARUBOZU, (103, 104, 95, 95), (98, 99, 90, 90)],
    "thrusting": [FALL, (96, 104, 95, 103)],
    "two_crows": [RISE, (116, 117, 112, 113), (115, 116, 104, 105)],
    "upside_gap_two_crows": [RISE, (116, 117, 113, 114), (118, 119, 111, 112)],
}
# Defined in their bullish form and mirrored below for the bearish form
BIDIRECTIONAL_EXAMPLES = {
    "abandoned_baby": [FALL, (95, 96, 94, 95), (98, 108, 97, 107)],
    "belt_hold": [(100, 114, 100, 110)],
    "breakaway": [
        FALL,
        (96, 97, 93, 94),
        (94, 95, 91, 92),
        (92, 93, 89, 90),
        (90, 99, 89, 98),
    ],
    "closing_marubozu": [(100, 110, 96, 110)],
    "counterattack_line": [FALL, (91, 101, 90, 100)],
    "doji_star": [FALL, (97, 99, 95, 97)],
    "engulfing": [(103, 104, 99, 100), (99, 106, 98, 105)],
    "gap_three_methods": [RISE, (113, 119, 112, 118), (116, 117, 105, 106)],
    "harami": [FALL, (103, 107, 102, 106)],
    "harami_cross": [FALL, (105, 107, 103, 105)],
    "high_wave": [(100, 108, 94, 102)],
    "hikkake": [RISE, (104, 108, 102, 106), (104, 106, 98, 100)],
    "kicking": [BEARISH_MARUBOZU, (112, 120, 112, 120)],
    "kicking_by_length": [BEARISH_MARUBOZU, (112, 125, 112, 125)],
    "long_line": [RISE],
    "marubozu": [(100, 110, 100, 110)],
    "modified_hikkake": [
        RISE,
        (108, 109, 101, 102),
        (104, 108, 102, 106),
        (104, 106, 98, 100),
    ],
    "rising_falling_three_methods": [
        *(RISE, (109, 110, 106, 107), (107, 108, 104, 105), (105, 106, 102, 103)),
        (104, 114, 103, 113),
    ],
    "separating_lines": [FALL, (110, 120, 110, 119)],
    "short_line": [(100, 103, 99, 102)],
    "spinning_top": [(100, 105, 97, 102)],
    "tasuki_gap": [RISE, (114, 119, 113, 118), (116, 117, 111, 112)],
    "three_inside": [FALL, (103, 107, 102, 106), (106, 113, 105, 112)],
    "three_line_strike": [*THREE_WHITE_SOLDIERS, (115, 116, 98, 99)],
    "three_outside": [(103, 104, 99, 100), (99, 106, 98, 105), (105, 109, 104, 108)],
    "tristar": [(100, 102, 98, 100), (96, 98, 94, 96), (99, 101, 97, 99)],
}
BULLISH_EXAMPLES["long_legged_doji"] = BULLISH_EXAMPLES["rickshaw_man"] = [
    (100, 107, 93, 100)
]

PATTERN_EXAMPLES = {
    **{
        (name, 1): candles
        for name, candles in (BULLISH_EXAMPLES | BIDIRECTIONAL_EXAMPLES).items()
    },
    **{(name, -1): candles for name, candles in BEARISH_EXAMPLES.items()},
    **{
        (name, -1): [
            (200 - o, 200 - low, 200 - high, 200 - c) for o, high, low, c in candles
        ]
        for name, candles in BIDIRECTIONAL_EXAMPLES.items()
    },
}


def make_candle_bars(symbol: str, candles: list[tuple]) -> list[dict]:
    return [
        bar(symbol, day, close, open=open_, high=high, low=low)
        for day, (open_, high, low, close) in zip(
            weekdays(len(candles)), candles, strict=True
        )
    ]


def summarize_patterns(names: list[str]) -> tuple[str, int]:
    return " | ".join(names[:3]) or "none", min(len(names), 5)


@pytest.fixture(scope="module")
def found(spark) -> dict[str, set]:
    """Map each example to the (pattern, direction) pairs detected on its last bar."""
    bars = [
        row
        for key, candles in PATTERN_EXAMPLES.items()
        for row in make_candle_bars(str(key), BASELINE_CANDLES + candles)
    ]
    bars += make_candle_bars("too young", BASELINE_CANDLES[1:] + [RISE]) + series(
        "flat", [5.0] * 20
    )
    result = defaultdict(set)
    for row in patterns.find_catalogue_patterns(make_df(spark, BARS, bars)).collect():
        if row.tradedate == LAST_DAY:
            result[row.symbol].add((row.pattern, row.direction))
    return result


def test_examples_cover_all_61_patterns_and_their_directions():
    assert len(PATTERNS) == 61
    directions = {
        (name, shape.direction) for name in PATTERNS for shape in PATTERNS[name]
    }
    assert set(PATTERN_EXAMPLES) == directions


@pytest.mark.parametrize("key", PATTERN_EXAMPLES, ids=str)
def test_pattern_matches_its_example_and_few_others(found, key):
    assert key in found[str(key)]
    assert sum(key in matches for matches in found.values()) < len(PATTERN_EXAMPLES) / 3


def test_patterns_require_ten_prior_bars_and_price_movement(found):
    assert found["too young"] == found["flat"] == set()


def test_pattern_summary_aggregates_catalogue_matches_and_bullish_shapes(
    spark, awkward_dir
):
    bars = read_table(spark, awkward_dir, BARS)
    matches = {tuple(row) for row in patterns.find_catalogue_patterns(bars).collect()}
    shapes = {
        row[:2]: row.asDict() for row in patterns.flag_bullish_shapes(bars).collect()
    }
    summaries = patterns.summarise_candle_patterns(bars).collect()
    assert len(summaries) == len(shapes)
    for row in summaries:
        bullish, bearish = (
            [n for n in PATTERNS if (*row[:2], n, direction) in matches]
            for direction in (1, -1)
        )
        bullish += [name for name, flag in shapes[row[:2]].items() if flag is True]
        assert (row.bull_text, row.bull_score) == summarize_patterns(bullish)
        assert (row.bear_text, row.bear_score) == summarize_patterns(bearish)


def test_signal_pattern_text_uses_full_catalogue_when_enabled(spark, awkward_dir):
    bars = read_table(spark, awkward_dir, BARS)
    texts = {
        row[:2]: row.bull_text
        for row in patterns.summarise_candle_patterns(bars).collect()
    }
    strategy = Strategy(full_candle_catalogue=True)
    signals = screens.signal_history(bars, TradingCalendar.of(bars), strategy).collect()
    assert signals and all(row.kline_pattern == texts[row[:2]] for row in signals)


@pytest.mark.parametrize("use_catalogue", [False, True])
def test_bearish_exit_uses_full_catalogue_when_enabled(spark, use_catalogue):
    bars = make_df(
        spark,
        BARS,
        make_candle_bars("A", BASELINE_CANDLES + BEARISH_EXAMPLES["shooting_star"]),
    )
    market = Market.latest(bars, Strategy(full_candle_catalogue=use_catalogue))
    signal = exits.compute_exit_signals(
        make_df(spark, HOLDINGS, [make_holding(1, "A", 100)]), market
    ).first()
    assert signal.reason == (Reason.BEAR_PATTERN if use_catalogue else 0)

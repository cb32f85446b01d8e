"""Catalogue of 61 named candlestick patterns, based on their textbook definitions.

A rule refers to its candles as a, b, c, d, e from oldest to newest and defines its conditions using
the fields in `_CANDLE_METRICS`. Metrics such as "long" or "near" are relative to the ten (or five)
bars before the candle. The trend preceding a pattern is not checked. Two-sided patterns are
defined in their bullish form; the bearish form is derived by negating the prices.
"""

from dataclasses import dataclass, replace
from string import Formatter

from barmill.functions.formulas import all_of, sql_array, sql_struct
from barmill.functions.series import BAR_NUMBER, Indicator, lag_expr, rolling_sum

BASELINE_BARS = 10
_CANDLE_ALIASES = "abcde"

_CANDLE_METRICS = {
    "open": "open",
    "high": "high",
    "low": "low",
    "close": "close",
    "top": "greatest(open, close)",
    "bottom": "least(open, close)",
    "middle": "(open + close) / 2",
    "body": "abs(close - open)",
    "upper": "high - greatest(open, close)",
    "lower": "least(open, close) - low",
    "white": "close > open",
    "black": "close < open",
    "long": "abs(close - open) > usual_body",
    "short": "abs(close - open) < usual_body",
    "doji": "high > low AND 10 * abs(close - open) <= usual_range",
    "shaven": "10 * greatest(high - greatest(open, close), least(open, close) - low) < usual_range",
    # Thresholds for shadow lengths and price distances
    "shadow": "(usual_range - usual_body) / 2",
    "tiny": "usual_range / 10",
    "same": "recent_range / 20",
    "near": "recent_range / 5",
    "far": "recent_range * 3 / 5",
}

# Metrics that are swapped when a rule is mirrored. Price fields are also negated.
_MIRROR_PAIRS = (
    ("high", "low"),
    ("top", "bottom"),
    ("upper", "lower"),
    ("white", "black"),
)
_MIRRORED_FIELDS = {
    field: mirrored for pair in _MIRROR_PAIRS for field, mirrored in (pair, pair[::-1])
}
_PRICE_FIELDS = {"open", "high", "low", "close", "top", "bottom", "middle"}


@dataclass(frozen=True)
class _CandleFieldResolver:
    """Resolves a rule placeholder such as `{a.top}` to the corresponding struct field."""

    column: str
    flipped: bool

    def __getattr__(self, metric: str) -> str:
        if metric not in _CANDLE_METRICS:
            raise AttributeError(metric)
        if not self.flipped:
            return f"{self.column}.{metric}"
        field = f"{self.column}.{_MIRRORED_FIELDS.get(metric, metric)}"
        return f"(-{field})" if metric in _PRICE_FIELDS else field


@dataclass(frozen=True)
class PatternRule:
    """Conditions on consecutive candles and the direction they signal."""

    direction: int
    conditions: tuple[str, ...]
    flipped: bool = False

    @property
    def length(self) -> int:
        """The number of candles in the pattern."""
        fields = (
            field for _, field, _, _ in Formatter().parse(" ".join(self.conditions))
        )
        return _CANDLE_ALIASES.index(max(field[0] for field in fields if field)) + 1

    def test(self, bars_seen: str) -> str:
        """Return a SQL predicate that is true on the last bar of a match."""
        resolvers = {
            alias: _CandleFieldResolver(
                f"candle_{self.length - 1 - position}", self.flipped
            )
            for position, alias in enumerate(_CANDLE_ALIASES[: self.length])
        }
        has_enough_bars = f"{bars_seen} >= {BASELINE_BARS + self.length}"
        return all_of(
            [
                *(condition.format(**resolvers) for condition in self.conditions),
                has_enough_bars,
            ]
        )


Pattern = tuple[PatternRule, ...]


def _bullish(*conditions: str) -> Pattern:
    return (PatternRule(1, conditions),)


def _bearish(*conditions: str) -> Pattern:
    return (PatternRule(-1, conditions),)


def _mirror(pattern: Pattern) -> Pattern:
    return tuple(
        replace(rule, direction=-rule.direction, flipped=True) for rule in pattern
    )


def _two_sided(*conditions: str) -> Pattern:
    return _bullish(*conditions) + _mirror(_bullish(*conditions))


# Conditions shared by several patterns
_LONG_BLACK = "{a.black} AND {a.long}"
_LONG_WHITE = "{a.white} AND {a.long}"
_GAP_DOWN = "{b.top} < {a.bottom}"
_GAP_UP = "{b.bottom} > {a.top}"
_BODY_INSIDE = "{b.top} < {a.top} AND {b.bottom} > {a.bottom}"
_RANGE_INSIDE = "{b.high} < {a.high} AND {b.low} > {a.low}"
_ENGULFED = (
    "{a.black} AND {b.white} AND {b.open} <= {a.close} AND {b.close} >= {a.open}"
    " AND {b.body} > {a.body}"
)
_OPENS_BELOW = _LONG_BLACK + " AND {b.white} AND {b.open} < {a.low}"
_HAMMER_SHAPE = "{b.short} AND {b.lower} > {b.body} AND {b.upper} < {b.tiny}"
_INVERTED_HAMMER_SHAPE = "{b.short} AND {b.upper} > {b.body} AND {b.lower} < {b.tiny}"
_KICKING = (
    _LONG_BLACK
    + " AND {a.shaven} AND {b.white} AND {b.long} AND {b.shaven} AND {b.low} > {a.high}"
)
_THREE_RISING = "{a.white} AND {b.white} AND {c.white} AND {a.close} < {b.close} AND {b.close} < {c.close}"
_THREE_FALLING = "{a.black} AND {b.black} AND {c.black} AND {a.close} > {b.close} AND {b.close} > {c.close}"
_STEPPED_OPENS = (
    "{b.open} > {a.open} AND {b.open} <= {a.close} + {a.near}"
    " AND {c.open} > {b.open} AND {c.open} <= {b.close} + {b.near}"
)
_CLOSES_ON_LOWS = (
    "{a.lower} < {a.tiny} AND {b.lower} < {b.tiny} AND {c.lower} < {c.tiny}"
)
_RECOVERY = "{c.white} AND {c.long} AND {c.close} > {a.close} + 0.3 * {a.body}"
_GAP_PULLBACK = (
    _GAP_UP
    + " AND {b.white} AND {c.black} AND {c.open} > {b.open} AND {c.open} < {b.close}"
)

_MORNING_STAR = _bullish(_LONG_BLACK, "{b.short}", _GAP_DOWN, _RECOVERY)
_MORNING_DOJI_STAR = _bullish(_LONG_BLACK, "{b.doji}", _GAP_DOWN, _RECOVERY)
_PIERCING = _bullish(_OPENS_BELOW, "{b.close} > {a.middle} AND {b.close} < {a.open}")
_KICKING_BY_LENGTH = _bullish(_KICKING, "{b.body} > {a.body}") + _bearish(
    _KICKING, "{b.body} <= {a.body}"
)

PATTERNS: dict[str, Pattern] = {
    # One candle
    "belt_hold": _two_sided(_LONG_WHITE, "{a.lower} < {a.tiny}"),
    "closing_marubozu": _two_sided(_LONG_WHITE, "{a.upper} < {a.tiny}"),
    "doji": _bullish("{a.doji}"),
    "dragonfly_doji": _bullish(
        "{a.doji} AND {a.upper} < {a.tiny} AND {a.lower} > {a.tiny}"
    ),
    "gravestone_doji": _bullish(
        "{a.doji} AND {a.lower} < {a.tiny} AND {a.upper} > {a.tiny}"
    ),
    "high_wave": _two_sided(
        "{a.white} AND {a.short}", "least({a.upper}, {a.lower}) > 2 * {a.body}"
    ),
    "long_legged_doji": _bullish(
        "{a.doji} AND greatest({a.upper}, {a.lower}) > {a.shadow}"
    ),
    "long_line": _two_sided(_LONG_WHITE, "greatest({a.upper}, {a.lower}) < {a.shadow}"),
    "marubozu": _two_sided(_LONG_WHITE, "{a.shaven}"),
    "rickshaw_man": _bullish(
        "{a.doji} AND least({a.upper}, {a.lower}) > {a.body}",
        "abs({a.upper} - {a.lower}) <= {a.body} + 2 * {a.near}",
    ),
    "short_line": _two_sided(
        "{a.white} AND {a.short} AND greatest({a.upper}, {a.lower}) < {a.shadow}"
    ),
    "spinning_top": _two_sided(
        "{a.white} AND {a.short}", "least({a.upper}, {a.lower}) > {a.body}"
    ),
    "takuri": _bullish(
        "{a.doji} AND {a.upper} < {a.tiny} AND {a.lower} > 2 * {a.shadow}"
    ),
    # Two candles
    "counterattack_line": _two_sided(
        _LONG_BLACK, "{b.white} AND {b.long} AND abs({b.close} - {a.close}) <= {a.same}"
    ),
    "dark_cloud_cover": _mirror(_PIERCING),
    "doji_star": _two_sided(_LONG_BLACK, "{b.doji}", _GAP_DOWN),
    "engulfing": _two_sided(_ENGULFED),
    "hammer": _bullish(_HAMMER_SHAPE, "{b.bottom} <= {a.low} + {a.near}"),
    "hanging_man": _bearish(_HAMMER_SHAPE, "{b.bottom} >= {a.high} - {a.near}"),
    "harami": _two_sided(_LONG_BLACK, "{b.short}", _BODY_INSIDE),
    "harami_cross": _two_sided(_LONG_BLACK, "{b.doji}", _BODY_INSIDE),
    "homing_pigeon": _bullish(_LONG_BLACK, "{b.black} AND {b.short}", _BODY_INSIDE),
    "in_neck": _bearish(
        _OPENS_BELOW, "{b.close} >= {a.close} AND {b.close} <= {a.close} + {a.same}"
    ),
    "inverted_hammer": _bullish(_INVERTED_HAMMER_SHAPE, _GAP_DOWN),
    "kicking": _two_sided(_KICKING),
    "kicking_by_length": _KICKING_BY_LENGTH + _mirror(_KICKING_BY_LENGTH),
    "matching_low": _bullish(
        "{a.black} AND {b.black} AND abs({b.close} - {a.close}) <= {a.same}"
    ),
    "on_neck": _bearish(_OPENS_BELOW, "abs({b.close} - {a.low}) <= {a.same}"),
    "piercing": _PIERCING,
    "separating_lines": _two_sided(
        "{a.black} AND {b.white} AND {b.long} AND {b.lower} < {b.tiny}",
        "abs({b.open} - {a.open}) <= {a.same}",
    ),
    "shooting_star": _bearish(_INVERTED_HAMMER_SHAPE, _GAP_UP),
    "thrusting": _bearish(
        _OPENS_BELOW, "{b.close} > {a.close} + {a.same} AND {b.close} <= {a.middle}"
    ),
    # Three candles
    "abandoned_baby": _two_sided(
        _LONG_BLACK, "{b.doji} AND {b.high} < least({a.low}, {c.low})", _RECOVERY
    ),
    "advance_block": _bearish(
        _THREE_RISING,
        _STEPPED_OPENS,
        "{a.long} AND {a.upper} < {a.shadow} AND {c.body} < {b.body}",
        "{c.upper} > {c.body} OR {c.body} < {b.body} - {b.far}"
        " OR ({b.body} < {a.body} AND greatest({b.upper}, {c.upper}) > {c.shadow})",
    ),
    "evening_doji_star": _mirror(_MORNING_DOJI_STAR),
    "evening_star": _mirror(_MORNING_STAR),
    "gap_three_methods": _two_sided(
        "{a.white}", _GAP_PULLBACK, "{c.close} > {a.open} AND {c.close} < {a.close}"
    ),
    "hikkake": _two_sided(_RANGE_INSIDE, "{c.high} < {b.high} AND {c.low} < {b.low}"),
    "identical_three_crows": _bearish(
        _THREE_FALLING,
        _CLOSES_ON_LOWS,
        "abs({b.open} - {a.close}) <= {a.same} AND abs({c.open} - {b.close}) <= {b.same}",
    ),
    "morning_doji_star": _MORNING_DOJI_STAR,
    "morning_star": _MORNING_STAR,
    "side_by_side_white_lines": tuple(
        PatternRule(
            direction,
            (
                gap_condition,
                "{b.white} AND {c.white} AND abs({c.body} - {b.body}) <= {b.near}",
                "abs({c.open} - {b.open}) <= {b.same}",
            ),
        )
        for direction, gap_condition in (
            (1, "least({b.bottom}, {c.bottom}) > {a.top}"),
            (-1, "greatest({b.top}, {c.top}) < {a.bottom}"),
        )
    ),
    "stalled_pattern": _bearish(
        _THREE_RISING,
        "{a.long} AND {b.long} AND {b.upper} < {b.tiny}",
        "{b.open} > {a.open} AND {b.open} <= {a.close} + {a.near}",
        "{c.short} AND {c.open} >= {b.close} - {c.body} - {b.near}",
    ),
    "stick_sandwich": _bullish(
        "{a.black} AND {b.white} AND {c.black} AND {b.low} > {a.close}",
        "abs({c.close} - {a.close}) <= {a.same}",
    ),
    "tasuki_gap": _two_sided(
        _GAP_PULLBACK,
        "{c.close} < {b.open} AND {c.close} > {a.top} AND abs({b.body} - {c.body}) < {b.near}",
    ),
    "three_black_crows": _bearish(
        _THREE_FALLING,
        _CLOSES_ON_LOWS,
        "{b.open} < {a.open} AND {b.open} > {a.close}",
        "{c.open} < {b.open} AND {c.open} > {b.close}",
    ),
    "three_inside": _two_sided(
        _LONG_BLACK, "{b.short}", _BODY_INSIDE, "{c.white} AND {c.close} > {a.open}"
    ),
    "three_outside": _two_sided(_ENGULFED, "{c.close} > {b.close}"),
    "three_stars_in_the_south": _bullish(
        _LONG_BLACK,
        "{a.lower} > {a.body} AND {b.black} AND {b.body} < {a.body} AND {b.lower} > {b.tiny}",
        "{b.open} > {a.close} AND {b.open} <= {a.high}",
        "{b.low} < {a.close} AND {b.low} >= {a.low}",
        "{c.black} AND {c.short} AND {c.shaven} AND {c.low} > {b.low} AND {c.high} < {b.high}",
    ),
    "three_white_soldiers": _bullish(
        _THREE_RISING,
        _STEPPED_OPENS,
        "{a.upper} < {a.tiny} AND {b.upper} < {b.tiny} AND {c.upper} < {c.tiny}",
        "{b.body} > {a.body} - {a.far} AND {c.body} > {b.body} - {b.far} AND NOT {c.short}",
    ),
    "tristar": _two_sided(
        "{a.doji} AND {b.doji} AND {c.doji}", _GAP_DOWN, "{c.bottom} > {b.bottom}"
    ),
    "two_crows": _bearish(
        _LONG_WHITE,
        _GAP_UP,
        "{b.black} AND {c.black} AND {c.open} < {b.open} AND {c.open} > {b.close}",
        "{c.close} > {a.open} AND {c.close} < {a.close}",
    ),
    "unique_three_river": _bullish(
        _LONG_BLACK,
        "{b.black} AND {b.close} > {a.close} AND {b.open} <= {a.open} AND {b.low} < {a.low}",
        "{c.white} AND {c.short} AND {c.open} > {b.low}",
    ),
    "upside_gap_two_crows": _bearish(
        _LONG_WHITE,
        _GAP_UP,
        "{b.black} AND {b.short} AND {c.black} AND {c.open} > {b.open}",
        "{c.close} < {b.close} AND {c.close} > {a.close}",
    ),
    # Four candles
    "concealing_baby_swallow": _bullish(
        "{a.black} AND {b.black} AND {c.black} AND {d.black} AND {a.shaven} AND {b.shaven}",
        "{c.top} < {b.bottom} AND {c.upper} > {c.tiny} AND {c.high} > {b.close}",
        "{d.high} > {c.high} AND {d.low} < {c.low}",
    ),
    "modified_hikkake": _two_sided(
        _RANGE_INSIDE,
        "{b.close} <= {b.low} + {b.near} AND {c.high} < {b.high} AND {c.low} > {b.low}",
        "{d.high} < {c.high} AND {d.low} < {c.low}",
    ),
    "three_line_strike": _two_sided(
        _THREE_RISING, _STEPPED_OPENS, "{d.open} > {c.close} AND {d.close} < {a.open}"
    ),
    # Five candles
    "breakaway": _two_sided(
        _LONG_BLACK,
        _GAP_DOWN,
        "{b.black} AND {c.high} < {b.high} AND {c.low} < {b.low}",
        "{d.black} AND {d.high} < {c.high} AND {d.low} < {c.low}",
        "{e.white} AND {e.close} > {b.open} AND {e.close} < {a.close}",
    ),
    "ladder_bottom": _bullish(
        _THREE_FALLING,
        "{a.open} > {b.open} AND {b.open} > {c.open} AND {d.black} AND {d.upper} > {d.tiny}",
        "{e.white} AND {e.open} > {d.open} AND {e.close} > {d.high}",
    ),
    "mat_hold": _bullish(
        _LONG_WHITE,
        _GAP_UP,
        "{b.black} AND {b.short} AND {c.short} AND {d.short}",
        "{c.top} < {b.top} AND {d.top} < {c.top} AND {d.bottom} < {a.close}",
        "least({c.bottom}, {d.bottom}) > {a.middle}",
        "{e.white} AND {e.open} > {d.close} AND {e.close} > greatest({b.high}, {c.high}, {d.high})",
    ),
    "rising_falling_three_methods": _two_sided(
        _LONG_WHITE,
        "{b.black} AND {c.black} AND {d.black} AND {b.short} AND {c.short} AND {d.short}",
        "{c.close} < {b.close} AND {d.close} < {c.close}",
        "{b.bottom} < {a.high} AND least({b.top}, {c.top}, {d.top}) > {a.low}",
        "{e.white} AND {e.long} AND {e.open} > {d.close} AND {e.close} > {a.close}",
    ),
}


def catalogue(bars_seen: str = "bar_no") -> Indicator:
    """Build an indicator that adds a `directions` array, ordered like `PATTERNS`.

    Each element is 1 (bullish), -1 (bearish) or 0 (no match). The lookback, including the baseline
    averages, is limited to the latest `bars_seen` bars.
    """

    def prior_mean_expr(expr: str, n_bars: int) -> str:
        return f"{rolling_sum(expr, n_bars, skip=1)} / {n_bars}"

    def direction_expr(pattern: Pattern) -> str:
        cases = (
            f"WHEN {rule.test(bars_seen)} THEN {rule.direction}" for rule in pattern
        )
        return f"CASE {' '.join(cases)} ELSE 0 END"

    return (
        {
            "bar_no": BAR_NUMBER,
            "usual_body": prior_mean_expr("abs(close - open)", BASELINE_BARS),
            "usual_range": prior_mean_expr("high - low", BASELINE_BARS),
            "recent_range": prior_mean_expr("high - low", BASELINE_BARS // 2),
        },
        {"candle_0": sql_struct(**_CANDLE_METRICS)},
        {
            f"candle_{offset}": lag_expr("candle_0", offset)
            for offset in range(1, len(_CANDLE_ALIASES))
        },
        {"directions": f"array({', '.join(map(direction_expr, PATTERNS.values()))})"},
    )


def pattern_names_by_direction(direction: int) -> str:
    """Return SQL for an array of the pattern names whose `directions` entry equals `direction`."""
    return f"filter({sql_array(PATTERNS)}, (name, i) -> directions[i] = {direction})"

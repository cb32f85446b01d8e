"""Tests that compare indicators with recursive or textbook reference implementations."""

import random
from datetime import timedelta

import pandas as pd
import pytest

from barmill.operators import adjust, indicators, screens
from barmill.sources.tables import BARS
from tests.builders import LAST_DAY, bar, make_df, series


def reference_macd(prices: pd.Series) -> pd.DataFrame:
    fast, slow = (prices.ewm(span=span, adjust=False).mean() for span in (12, 26))
    signal = (fast - slow).ewm(span=9, adjust=False).mean()
    columns = {"ema12": fast, "ema26": slow, "macd": fast - slow, "macd_signal": signal}
    return pd.DataFrame({**columns, "hist": fast - slow - signal})


@pytest.fixture(scope="module")
def decades() -> list[dict]:
    """Return about 40 years of bars for one symbol, with gaps and one extreme price outlier."""
    rng = random.Random(3)
    closes = [round(50 + 40 * rng.random(), 2) for _ in range(11_000)]
    closes[700] = 99_999.99
    return [
        row for i, row in enumerate(series("A", closes)) if i % 400 < 350 and i % 23
    ]


def test_full_history_macd_matches_recursive_reference(spark, decades):
    bars_df = make_df(spark, BARS, decades)
    actual = indicators.full_history_macd(bars_df).orderBy("tradedate").toPandas()
    expected = reference_macd(pd.Series([row["close"] for row in decades]))
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected, rtol=1e-11, atol=1e-10
    )


def test_trailing_macd_matches_reference_recomputed_per_window(spark, decades):
    bars_df = make_df(spark, BARS, decades)
    actual = {row.tradedate: row for row in indicators.trailing_macd(bars_df).collect()}
    prices = pd.Series({row["tradedate"]: row["close"] for row in decades})
    for day in prices.index[2::37]:
        window_macd = reference_macd(prices[day - timedelta(60) : day])
        macd, hist = ([None, None, *window_macd[column]] for column in ("macd", "hist"))
        expected = (len(window_macd), macd[-1], macd[-2], hist[-1], hist[-2], hist[-3])
        assert actual[day][2:] == pytest.approx(expected, abs=1e-9)


def test_oscillators_match_recursive_reference(spark, decades):
    actual = (
        indicators.compute_oscillators(make_df(spark, BARS, decades))
        .orderBy("tradedate")
        .toPandas()
    )
    prices = pd.Series([row["close"] for row in decades])

    def compute_ema(values: pd.Series, initial_value: float, alpha: float) -> pd.Series:
        seed = pd.Series({values.index[0] - 1: initial_value})
        return pd.concat([seed, values]).ewm(alpha=alpha, adjust=False).mean()

    deltas = (prices.diff().clip(lower=0), -prices.diff().clip(upper=0))
    gain, loss = (
        compute_ema(delta[15:], delta[1:15].mean(), 1 / 14) for delta in deltas
    )
    low = prices.rolling(9, min_periods=1).min()
    high = prices.rolling(9, min_periods=1).max()
    k = compute_ema((100 * (prices - low) / (high - low)).fillna(50), 50, 1 / 3)[1:]
    d = compute_ema(k, 50, 1 / 3)[1:]
    columns = {
        "rsi14": 100 * gain / (gain + loss),
        "kdj_k": k,
        "kdj_d": d,
        "kdj_j": 3 * k - 2 * d,
    }
    pd.testing.assert_frame_equal(
        actual[list(columns)], pd.DataFrame(columns), rtol=0, atol=1e-9
    )


def test_constant_price_window_gives_exactly_zero_macd_and_bandwidth(spark):
    bars_df = make_df(spark, BARS, series("A", [7.77, 9e9, 3.33] + [10.1] * 50))
    is_last_day = f"tradedate = '{LAST_DAY}'"
    assert indicators.trailing_macd(bars_df).where(is_last_day).first()[3:] == (
        0,
        0,
        0,
        0,
        0,
    )
    assert indicators.bands(bars_df).where(is_last_day).first()[2:] == (
        10.1,
        0,
        10.1,
        10.1,
        0,
        0,
    )


@pytest.mark.parametrize(("adjclose", "volume"), [(1e12, 1e17), (1e300, 1e307)])
def test_outlier_outside_window_frame_does_not_affect_results(spark, adjclose, volume):
    rng = random.Random(4)
    closes = [round(10 + rng.random(), 2) for _ in range(100)]
    clean_rows = series("clean", closes)
    rows_with_outlier = series("spoilt", closes)
    rows_with_outlier[20].update(adjclose=adjclose, volume=volume)
    bars_df = make_df(spark, BARS, clean_rows + rows_with_outlier)
    indicator_funcs = (
        indicators.bands,
        indicators.true_ranges,
        indicators.volume_and_momentum,
    )
    for func in (*indicator_funcs, indicators.trailing_macd):
        first, second = (
            func(bars_df).where(f"tradedate = '{LAST_DAY}'").drop("symbol").collect()
        )
        assert first == second


@pytest.mark.parametrize("highest_cents", [99_999, 10**12])
def test_periodic_prices_do_not_trigger_ma_or_band_conditions(spark, highest_cents):
    rng = random.Random(5)
    cycle = [rng.randint(100, highest_cents) / 100 for _ in range(20)]
    closes_df = adjust.adjusted_closes(make_df(spark, BARS, series("A", cycle * 5)))
    post_warmup_rows = (
        screens.compute_signal_funnel(closes_df).orderBy("tradedate").collect()[20:]
    )
    assert {(row.ma_ok, row.band_ok) for row in post_warmup_rows} == {(0, 0)}


def test_adjusted_prices_round_half_away_from_zero(spark):
    raw_bar = bar("A", LAST_DAY, 2.0, adjclose=1.0, open=2.01, low=-2.01, high=2.03)
    row = adjust.back_adjust_bars(make_df(spark, BARS, [raw_bar])).first()
    assert (row.ratio, row.open, row.low, row.high, row.close) == (
        0.5,
        1.01,
        -1.01,
        1.02,
        1.0,
    )


def test_first_true_range_falls_back_to_current_close(spark):
    bars = [
        bar("A", LAST_DAY - timedelta(90), 10, high=11, low=9.5),
        bar("A", LAST_DAY, 13),
    ]
    first, second = (
        indicators.true_ranges(make_df(spark, BARS, bars))
        .orderBy("tradedate")
        .collect()
    )
    assert (first.prev_close, first.true_range) == (None, 1.5)
    assert (second.prev_close, second.true_range, second.atr14) == (10, 3, 2.25)

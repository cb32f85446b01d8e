"""Configuration for ingestion, the trading strategy, the breakout screen and history retention."""

from dataclasses import dataclass
from datetime import date

BOOTSTRAP_DAYS = 90  # calendar days fetched on the initial load
SYNC_TRADING_DAYS = 150  # trading days reprocessed by an incremental sync
REPLAY_TRADING_DAYS = 90  # trading days backfilled for a new account
FULL_HISTORY_START = date(
    1990, 1, 1
)  # history going back to this date is considered complete
ROWS_PER_BUCKET = (
    4_000_000  # target maximum number of bars rewritten by a single-bar update
)


@dataclass(frozen=True)
class Strategy:
    """Screening, entry and exit parameters. Durations are in calendar days unless noted."""

    # Screen
    adjusted_trading_days: int = 320
    trend_lookback_days: int = 120
    chart_lookback_days: int = (
        60  # lookback window for MACD, candlestick patterns and exit rules
    )
    signal_min_bars: int = 34
    top_n: int = 20
    skip_growth_boards: bool = False
    full_candle_catalogue: bool = (
        False  # use all 61 patterns in pick descriptions and the bearish exit
    )

    # Orders
    limit_atrs: float = 0.5  # limit price offset below the close, in ATRs
    fallback_limit: float = (
        0.99  # fraction of the close, used if the ATR-based limit is not positive
    )
    valid_trading_days: int = 2
    strong_signal: float = 2.0
    strong_open_premium: float = 1.02

    # Optional confirmation of orders whose price was reached
    confirm_fills: bool = False
    confirm_lookback_days: int = 90
    confirm_volume_share: float = 0.5
    confirm_mean_share: float = 0.99
    confirm_macd_min_bars: int = 40

    # Position limit based on the index trend
    follow_market_regime: bool = True
    index_symbol: str = "000001.SH"
    neutral_trend: float = 0.98
    neutral_position: float = 0.5
    weak_position: float = 0.3

    # Sizing and fees
    opening_cash: float = 100_000.0
    max_holdings: int = 5
    position_cash: float = 50_000.0
    usual_atr_pct: float = 0.03
    min_risk_weight: float = 0.5
    max_risk_weight: float = 2.0
    buy_fee: float = 0.0005
    sell_fee: float = 0.001

    # Exits and recommendations
    stop_atrs: float = 2.0
    max_hold_days: int = 200
    exit_macd_min_bars: int = 31
    near_target_pct: float = 8.0

    # Performance metrics
    risk_free_rate: float = 0.018
    trading_days_per_year: int = 252

    @property
    def longest_lookback(self) -> int:
        """The longest lookback window of any rule, in days."""
        return max(
            self.trend_lookback_days,
            self.chart_lookback_days,
            self.confirm_lookback_days,
        )


@dataclass(frozen=True)
class BreakoutRule:
    """Thresholds for detecting liquid bars above their moving average on unusually high volume.

    `min_amount` uses the same unit as the input table's `amount` column.
    """

    min_amount: float = 30_000.0
    volume_multiple: float = 1.5
    bars: int = 20
    top_n: int = 15


@dataclass(frozen=True)
class Retention:
    """Per-account history retention limits."""

    orders: int = 10_000
    history_dates: int = 2_000
    trade_dates: int = 500


# The older source reports amounts in currency units rather than thousands.
FETCHED_BREAKOUT_RULE = BreakoutRule(min_amount=30_000_000.0)

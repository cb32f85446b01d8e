"""Daily market data steps: adjusted bars, signals and the bar store health check."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from barmill.jobs import store_facts
from barmill.operators import screens
from barmill.operators.market import Market
from barmill.runtime import materialize_with_metrics
from barmill.settings import Strategy
from barmill.sources.warehouse import Warehouse, replace

log = logging.getLogger(__name__)

ADJUSTED_BARS = "adjusted_bars"
SIGNALS = "signals"
SELF_CHECK = "self_check"


def rebuild_adjusted_bars(
    warehouse: Warehouse, strategy: Strategy = Strategy(), as_of: date | None = None
) -> Market:
    """Overwrite the table of recent adjusted bars, and return a `Market` backed by it."""
    market = store_facts.market(warehouse, strategy, as_of)
    warehouse.publish(replace(ADJUSTED_BARS, market.adjusted))
    market.adjusted = warehouse.read(ADJUSTED_BARS)
    return market


def find_signals(market: Market) -> DataFrame:
    """Materialize today's signals. If there are none, log how many bars pass each condition."""
    signals, metrics = materialize_with_metrics(
        screens.find_latest_signals(market), n="count(*)"
    )
    if not metrics["n"]:
        recent_bars = market.forward_bars(market.strategy.trend_lookback_days)
        funnel = (
            screens.compute_signal_funnel(recent_bars)
            .where(f"tradedate = {market.today}")
            .first()
        )
        log.warning(
            "no signal on %s: %s", market.day, funnel.asDict() if funnel else "no bars"
        )
    return signals


def publish_signals(warehouse: Warehouse, signals: DataFrame) -> DataFrame:
    """Rank the result of `find_signals` and write it."""
    warehouse.publish(replace(SIGNALS, screens.rank_signals(signals)))
    return warehouse.read(SIGNALS)


def self_check(warehouse: Warehouse, signals: DataFrame) -> DataFrame:
    """Record the store profile and today's signal count; log if there are no bars or no signals."""
    profile = store_facts.get_store_profile(warehouse)
    n_signals = signals.selectExpr("count(*)").scalar()
    warehouse.publish(replace(SELF_CHECK, profile.withColumn("n_signals", n_signals)))
    check_df = warehouse.read(SELF_CHECK)
    stats = check_df.first()
    if not stats.n_rows:
        log.error("the bar store is empty")
    elif not stats.n_signals:
        log.warning("the screen finds no signal in a store with %s", stats.asDict())
    return check_df

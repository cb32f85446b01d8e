"""Research queries for backtesting the strategy and training models on its history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barmill.jobs import report
from barmill.operators import backtest, market, models, studies
from barmill.operators.backtest import ParameterGrid
from barmill.operators.calendar import TradingCalendar
from barmill.plans.common import read_stored_bars
from barmill.sources.tables import ORDERS, read_table
from barmill.sources.warehouse import Warehouse

# Train/test split dates: models are trained on earlier rows and score the remaining rows.
FILL_MODEL_CUTOFF = date(2025, 6, 1)
RANGE_MODEL_CUTOFF = date(2025, 5, 1)


def signal_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest historical signals, returning each filled trade's exit and return net of fees."""
    bars = read_stored_bars(spark, data_dir)
    return backtest.backtest_signals(bars, TradingCalendar.of(bars))


def signal_trade_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's sequence of non-overlapping trades and its compound growth."""
    return backtest.compound_sequential_trades(signal_outcomes(spark, data_dir))


def outcomes_by_regime_and_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical trades by market regime and board, with subtotals."""
    bars = read_stored_bars(spark, data_dir)
    calendar = TradingCalendar.of(bars)
    trades = backtest.backtest_signals(bars, calendar)
    return studies.summarize_by_regime_and_board(trades, market.regime(bars, calendar))


def parameter_sweep(
    spark: SparkSession, data_dir: str, grid: ParameterGrid = ParameterGrid()
) -> DataFrame:
    """Summarize backtest results for every parameter combination in the grid."""
    bars = read_stored_bars(spark, data_dir)
    return studies.summarize_grid_search(
        backtest.backtest_grid(bars, TradingCalendar.of(bars), grid), grid
    )


def walk_forward_selection(
    spark: SparkSession, data_dir: str, grid: ParameterGrid = ParameterGrid()
) -> DataFrame:
    """Select each quarter's best parameters from earlier trades and evaluate them on that quarter."""
    bars = read_stored_bars(spark, data_dir)
    calendar = TradingCalendar.of(bars)
    return studies.evaluate_walk_forward(
        backtest.backtest_grid(bars, calendar, grid), calendar
    )


def strategy_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report comparing both screens' next-day returns with the index."""
    return report.write_strategy_comparison(Warehouse.scratch(spark, data_dir))


def pattern_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 5- and 20-bar forward returns per candlestick pattern, with an all-bars baseline."""
    return studies.compute_pattern_returns(read_stored_bars(spark, data_dir))


def momentum_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rank correlation between momentum and forward return."""
    return studies.compute_momentum_rank_correlation(read_stored_bars(spark, data_dir))


def learn_signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model of a signal's 5-bar forward return and return its weights."""
    return models.fit_signal_weights(read_stored_bars(spark, data_dir))


def learn_fill_probability(
    spark: SparkSession, data_dir: str, cutoff: date = FILL_MODEL_CUTOFF
) -> DataFrame:
    """Predict each recent order's fill probability with a model trained on older orders."""
    return models.predict_fill_probabilities(
        read_table(spark, data_dir, ORDERS), cutoff
    )


def learn_range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = RANGE_MODEL_CUTOFF
) -> DataFrame:
    """Compare each recent bar's range with the model forecast and a 14-bar moving average."""
    return models.forecast_ranges(read_stored_bars(spark, data_dir), cutoff)

"""Models trained on historical data, as alternatives to the strategy's fixed rules."""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from barmill.codes import Status
from barmill.functions.exact import relative_change, round_half_even
from barmill.functions.formulas import (
    with_expr_columns,
    literal,
    aliased_columns,
    sql_struct,
)
from barmill.functions.indicators import ATR_PERIOD
from barmill.functions.series import (
    BAR_NUMBER,
    SYMBOL_WINDOW,
    lag_expr,
    later,
    rolling_agg,
)
from barmill.operators.adjust import adjusted_candles
from barmill.operators.calendar import TradingCalendar
from barmill.operators.indicators import with_indicators
from barmill.operators.regression import fit_least_squares, linear_score_sql
from barmill.operators.screens import (
    ATR_PCT,
    SIGNAL_STRENGTH,
    is_signal,
    signal_indicators,
)
from barmill.runtime import materialize_with_metrics
from barmill.settings import Strategy
from barmill.sources.tables import BAR_KEY, ORDER_KEY

SIGNAL_FEATURES = ("ret_5d", "ret_20d", "atr_pct", "signal_strength")
SIGNAL_HORIZON = 5

MAX_DISCOUNT_PCT = 6  # Larger limit discounts are too rare to model separately
RANGE_OFFSET = 0.01  # Avoids log(0) for zero-range bars


def fit_signal_weights(bars: DataFrame, strategy: Strategy = Strategy()) -> DataFrame:
    """Fit a linear model of forward returns after a signal and return one row per term."""
    lead_exprs = {"later_close": later("close", SIGNAL_HORIZON)}
    indicators = signal_indicators(strategy, max_bars=len(TradingCalendar.of(bars)))
    enriched_bars = with_indicators(adjusted_candles(bars), *indicators, (lead_exprs,))
    examples = with_expr_columns(
        enriched_bars.where(f"{is_signal(strategy)} AND later_close > 0"),
        atr_pct=ATR_PCT,
        signal_strength=SIGNAL_STRENGTH,
        gain=relative_change("later_close", "close"),
    )
    fit = fit_least_squares(examples, SIGNAL_FEATURES, "gain")

    def double_literal(value: float | None) -> str:
        return "CAST(NULL AS DOUBLE)" if value is None else literal(value)

    rows = (
        sql_struct(
            term=literal(term),
            weight=double_literal(fit.weights and fit.weights[term]),
            n_examples=f"bigint({fit.n_examples})",
            r_squared=double_literal(fit.r_squared),
        )
        for term in ("intercept", *SIGNAL_FEATURES)
    )
    return bars.sparkSession.sql(f"SELECT inline(array({', '.join(rows)}))")


def predict_fill_probabilities(
    orders: DataFrame, cutoff: date, strategy: Strategy = Strategy()
) -> DataFrame:
    """Predict the fill probability of each order on or after `cutoff`.

    Trains a logistic regression on earlier filled or expired orders, using the two factors that
    determine a fill: the limit price's discount to the close, and whether the signal is strong
    enough to buy at the open.
    """
    discount = "100 * (1 - planned_buy_price / signal_close)"
    default_discount = (
        f"100 * {strategy.limit_atrs} * coalesce(atr_pct, {strategy.usual_atr_pct})"
    )
    was_filled = f"CASE status WHEN {Status.FILLED} THEN true WHEN {Status.EXPIRED} THEN false END"
    labeled_orders = with_expr_columns(
        orders,
        was_filled=was_filled,
        strong=f"IF(signal_strength >= {strategy.strong_signal}, 1D, 0D)",
        discount=f"IF(signal_close > 0, {discount}, {default_discount})",
    )
    clipped_discount = f"least(greatest(discount, 0), {MAX_DISCOUNT_PCT})"
    binned_orders = with_expr_columns(
        labeled_orders, discount=round_half_even(clipped_discount, 1)
    )
    examples = with_expr_columns(binned_orders, strong_discount="strong * discount")
    training = examples.where(
        f"signal_date < {literal(cutoff)} AND was_filled IS NOT NULL"
    )
    weights = _fit_logistic_weights(
        training, ["strong", "discount", "strong_discount"], "was_filled"
    )
    return examples.where(f"signal_date >= {literal(cutoff)}").selectExpr(
        *ORDER_KEY,
        f"1 / (1 + exp(-{linear_score_sql(weights)})) AS fill_probability",
        "was_filled",
    )


def forecast_ranges(bars: DataFrame, cutoff: date) -> DataFrame:
    """Forecast the relative range of each valid bar on or after `cutoff` from earlier bars.

    Volatility persists on several time scales, so the model combines the previous range with its
    short-term, medium-term and expanding means. Fitting in log space targets the median, which
    suits absolute error. Falls back to the 14-bar mean if there is not enough training data.
    """
    range_cols = ("last_range", "week_range", "baseline_range", "lifetime_range")
    log_exprs = {
        f"log_{name}": f"ln({name} + {RANGE_OFFSET})"
        for name in (*range_cols, "actual_range")
    }
    *feature_cols, target_col = log_exprs
    training = _build_range_examples(bars.where(f"tradedate < {literal(cutoff)}"))
    weights = fit_least_squares(
        with_expr_columns(training, **log_exprs), feature_cols, target_col
    ).weights
    forecast = "baseline_range"
    if weights:
        upper_bound = f"greatest({', '.join(range_cols)}) + 1"
        forecast = f"greatest(least(exp({linear_score_sql(weights)}) - {RANGE_OFFSET}, {upper_bound}), 0)"
    holdout = with_expr_columns(
        _build_range_examples(bars).where(f"tradedate >= {literal(cutoff)}"),
        **log_exprs,
    )
    return holdout.select(
        *BAR_KEY,
        "actual_range",
        "baseline_range",
        *aliased_columns(predicted_range=forecast),
    )


def _build_range_examples(bars: DataFrame) -> DataFrame:
    valid_bars = bars.where("low > 0 AND close >= low AND close <= high")
    expanding_window = (
        f"{SYMBOL_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return with_expr_columns(
        valid_bars.selectExpr(*BAR_KEY, "(high - low) / close AS actual_range"),
        bar_no=BAR_NUMBER,
        last_range=lag_expr("actual_range"),
        week_range=rolling_agg("avg(actual_range)", 5, skip=1),
        baseline_range=rolling_agg("avg(actual_range)", ATR_PERIOD, skip=1),
        lifetime_range=f"avg(actual_range) OVER ({expanding_window})",
    ).where(f"bar_no > {ATR_PERIOD}")


def _fit_logistic_weights(
    examples: DataFrame, feature_cols: list[str], label_col: str
) -> dict[str, float]:
    """Fit on the few distinct examples, weighted by count, so iterations don't rescan the table."""
    counts = examples.groupBy(
        *feature_cols, *aliased_columns(label=f"double({label_col})")
    ).count()
    weighted_examples, metrics = materialize_with_metrics(
        counts, n="coalesce(sum(count), 0)", positives="coalesce(sum(count * label), 0)"
    )
    if metrics["positives"] in (0, metrics["n"]):
        odds = (metrics["positives"] + 1) / (metrics["n"] - metrics["positives"] + 1)
        return {"intercept": math.log(odds)}
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        weighted_examples
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(vectors)
    coefficients = dict(
        zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    return {"intercept": model.intercept, **coefficients}

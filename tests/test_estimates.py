"""Tests for trained models on held-out data and for sketch estimates against exact results."""

import random
from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from barmill.operators import models, quality
from barmill.operators.regression import fit_least_squares
from barmill.plans.checks import queries as checks
from barmill.plans.research import queries as research
from barmill.sources.tables import BARS, ORDERS, read_table
from tests.builders import make_df, order
from tests.comparison import STATEMENTS, assert_same_rows, rows_of, run_sql


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_signal_weights_match_numpy_least_squares(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    statement = f"""
        SELECT 1 AS intercept, ret_5d, ret_20d, atr_pct, signal_strength, later / c - 1 AS gain
        FROM ({STATEMENTS["signal_history"]})
        JOIN (SELECT symbol, tradedate AS signal_date, c,
                     lead(c, 5) OVER (PARTITION BY symbol ORDER BY tradedate) AS later
              FROM ({STATEMENTS["adjusted_cents"]})) USING (symbol, signal_date)
        WHERE later > 0"""
    examples = pd.DataFrame(run_sql(data_dir, statement))
    gain = examples.pop("gain")
    weights, (residual,), _, _ = np.linalg.lstsq(examples, gain)
    metrics = {
        "n_examples": len(gain),
        "r_squared": 1 - residual / (len(gain) * gain.var(ddof=0)),
    }
    terms = zip(examples.columns, weights, strict=True)
    expected = [{"term": term, "weight": weight, **metrics} for term, weight in terms]
    assert_same_rows(rows_of(research.learn_signal_weights(spark, data_dir)), expected)


def test_rank_deficient_fit_has_no_weights(spark):
    examples = spark.range(50).selectExpr(
        "id / 7 AS a", "1 - id / 21 AS b", "0.1D AS flat", "sin(id) AS y"
    )
    assert fit_least_squares(examples, ["a", "b"], "y").weights is None
    assert fit_least_squares(examples, ["a", "flat"], "y").weights is None
    assert fit_least_squares(examples.limit(1), ["a"], "y").weights is None
    constant_fit = fit_least_squares(examples, ["a"], "flat")
    assert constant_fit.weights == pytest.approx({"intercept": 0.1, "a": 0})
    assert constant_fit.r_squared is None


def test_fill_probability_auc_and_calibration_on_held_out_orders(spark, sample_dir):
    scored = research.learn_fill_probability(spark, sample_dir).toPandas()
    assert scored["fill_probability"].between(0, 1).all()
    labelled = scored.dropna()
    filled = labelled["was_filled"].astype(bool)
    probs = labelled["fill_probability"]
    roc_auc = (probs.rank()[filled].mean() - (filled.sum() + 1) / 2) / (~filled).sum()
    assert roc_auc >= 0.6
    assert probs.mean() == pytest.approx(filled.mean(), abs=0.12)


def test_fill_probabilities_ignore_status_of_scored_orders(spark):
    rng, limits = random.Random(4), (9.95, 9.5)

    def sample_status(n: int) -> int:
        """Sample a status with a 90% fill rate for limits near the close and 10% otherwise."""
        return 2 if rng.random() < (0.1, 0.9)[n % 2] else 1

    train_rows = [
        order(n, "A", limits[n % 2], 60, signal_close=10, status=sample_status(n))
        for n in range(400)
    ]
    test_rows = [
        order(n, "A", limits[n % 2], signal_close=10.0, status=n % 3) for n in range(6)
    ]
    outliers = [
        order(9, "A", 1e12, signal_close=0.01, atr_pct=-1e300),
        order(10, "A", 0, signal_close=0),
    ]
    scored = models.predict_fill_probabilities(
        make_df(spark, ORDERS, train_rows + test_rows + outliers), date(2025, 6, 1)
    )
    probs = {row.account_id: row.fill_probability for row in scored.collect()}
    assert probs[0] == probs[2] == probs[4] == pytest.approx(0.9, abs=0.05)
    assert probs[1] == probs[3] == probs[5] == pytest.approx(0.1, abs=0.05)
    assert 0 <= probs[9] <= 1 and 0 <= probs[10] <= 1


@pytest.mark.parametrize(("n_filled", "expected"), [(0, 0.5), (8, 0.9)])
def test_fill_probability_falls_back_to_smoothed_rate_without_both_classes(
    spark, n_filled, expected
):
    rows = [
        *(order(n, "A", 9.0, 60, status=1) for n in range(n_filled)),
        order(1, "A", 9.0),
    ]
    scored = models.predict_fill_probabilities(
        make_df(spark, ORDERS, rows), date(2025, 6, 1)
    )
    assert scored.first().fill_probability == pytest.approx(expected)


def test_range_forecast_beats_mean_baseline_on_held_out_bars(spark, sample_dir):
    scored = research.learn_range_forecast(spark, sample_dir).toPandas()
    errors = scored[["predicted_range", "baseline_range"]].sub(
        scored["actual_range"], axis=0
    )
    assert (
        errors["predicted_range"].abs().mean()
        < 0.98 * errors["baseline_range"].abs().mean()
    )


def test_range_examples_and_baseline_match_sql_on_edge_case_bars(spark, awkward_dir):
    statement = """
        SELECT symbol, tradedate, (high - low) / close AS actual_range,
               avg(actual_range) OVER before AS baseline_range
        FROM stock_prices WHERE low > 0 AND close BETWEEN low AND high
        WINDOW before AS (
            PARTITION BY symbol ORDER BY tradedate ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
        QUALIFY count(*) OVER before = 14 AND tradedate >= '2025-05-01'"""
    scored = rows_of(research.learn_range_forecast(spark, awkward_dir))
    assert all(0 <= row.pop("predicted_range") < np.inf for row in scored)
    assert_same_rows(scored, run_sql(awkward_dir, statement))


def test_range_forecast_has_no_lookahead_bias(spark, awkward_dir):
    bars = read_table(spark, awkward_dir, BARS)
    change_date = "DATE'2025-06-02'"
    perturbed_bars = bars.selectExpr(
        "* EXCEPT (high)",
        f"IF(tradedate >= {change_date} AND high >= close, high + 5, high) AS high",
    )
    forecasts = (
        models.forecast_ranges(df, research.RANGE_MODEL_CUTOFF)
        .where(f"tradedate <= {change_date}")
        .drop("actual_range")
        for df in (bars, perturbed_bars)
    )
    assert_same_rows(*map(rows_of, forecasts))


def test_feed_profile_is_exact_on_small_feed(spark, awkward_dir):
    statement = f"""
        SELECT coalesce(strftime(bar_time, '%Y-%m'), 'all') AS period_label, count(*) AS n_rows,
               count(DISTINCT symbol) AS approx_symbols,
               count(DISTINCT (symbol, bar_time::DATE)) AS approx_bars
        FROM feature_bars JOIN ({STATEMENTS["symbol_directory"]}) USING (instrument)
        WHERE bar_time IS NOT NULL GROUP BY ROLLUP (strftime(bar_time, '%Y-%m'))"""
    profile = checks.approx_feed_profile(spark, awkward_dir)
    assert_same_rows(rows_of(profile), run_sql(awkward_dir, statement))


def test_large_feed_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    feed = spark.range(150_000).selectExpr(
        "'SH' || (600000 + id DIV 3) AS instrument",
        "make_timestamp_ntz(2025, 6, 2 + id % 3, 15, 0, 0) AS bar_time",
    )
    profile = quality.profile_feed(feed).where("period_label = 'all'").first()
    duplicated_feed = feed.union(feed).repartition(3)
    duplicated_profile = (
        quality.profile_feed(duplicated_feed).where("period_label = 'all'").first()
    )
    assert (
        profile[2:]
        == duplicated_profile[2:]
        == pytest.approx((50_000, 150_000), rel=0.05)
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "shares", "values"),
    [
        (
            checks.approx_ratio_quantiles,
            (0.05, 0.5, 0.95),
            f"""SELECT year(tradedate), board, adjclose / close
                FROM stock_prices JOIN ({STATEMENTS["stored_boards"]}) USING (symbol)
                WHERE adjclose IS NOT NULL AND close <> 0""",
        ),
        (
            checks.approx_liquidity_cutoffs,
            (0.5, 0.9),
            """SELECT date_trunc('month', tradedate)::DATE, amount FROM stock_prices
               WHERE amount > 0 AND symbol <> '000001.SH'""",
        ),
    ],
    ids=["ratios", "liquidity"],
)
def test_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, request, folder, query, shares, values
):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for *key, value in (row.values() for row in run_sql(data_dir, values)):
        groups[tuple(key)].append(value)
    rows = query(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = np.array(groups[row[: len(key)]])
        assert row.n_bars == len(group)
        assert "n_liquid" not in row or row.n_liquid == (group > 30_000).sum()
        for quantile, estimate in zip(shares, row[-len(shares) :], strict=True):
            assert estimate in group
            assert (group < estimate).sum() <= (quantile + 0.01) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.01) * len(group) - 1

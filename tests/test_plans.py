"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest
from pyspark.sql import DataFrame

from barmill.operators import keyed, ranking
from barmill.operators.calendar import TradingCalendar
from barmill.plans.directory import discover_queries
from barmill.sources.tables import BARS, HOLDINGS, ORDERS
from tests.builders import make_holding, order, series, session_settings, write_tables

QUERIES = discover_queries()

# Simulate large tables: disable auto-broadcast and lower the skew threshold to a few kilobytes
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def plan_of(capsys):
    """Return a helper that captures a DataFrame's plan (the final AQE plan after an action)."""

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


@pytest.mark.parametrize(
    "name", ["signal_history", "signal_outcomes", "signal_trade_chains"]
)
def test_history_uses_one_shuffle_one_sort_and_two_window_passes(
    spark, tiny_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    counts = [
        len(re.findall(rf"- {node} ", plan)) for node in ("Exchange", "Sort", "Window")
    ]
    assert counts == [1, 1, 2]
    assert "Join" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("portfolio_valuation", "EqualTo(tradedate,2025-06-27)"),
        ("order_price_check", "EqualTo(status,0)"),
        ("holding_exit_signals", "GreaterThanOrEqual(tradedate,2025-04-28)"),
        ("squeeze_candidates", "GreaterThanOrEqual(tradedate,2025-02-27)"),
        ("market_regime", "EqualTo(symbol,000001.SH)"),
    ],
)
def test_predicates_are_pushed_down_to_file_scans(
    spark, tiny_dir, plan_of, name, pushed
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in plan_of(QUERIES[name](spark, tiny_dir))


@pytest.mark.parametrize(
    "name",
    ["signal_history", "parameter_sweep", "holding_exit_signals", "parse_csv_bars"],
)
def test_codegen_methods_stay_below_jit_size_limit(spark, tiny_dir, capsys, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES[name](spark, tiny_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_unused_columns_are_pruned(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["bollinger_bands"](spark, tiny_dir))
    assert (
        "ReadSchema: struct<symbol:string,tradedate:date,close:double,adjclose:double>"
        in plan
    )


@pytest.mark.parametrize("name", ["breakout_history", "report_picks"])
def test_top_n_applies_window_group_limit_before_shuffle(
    spark, tiny_dir, plan_of, name
):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(QUERIES[name](spark, tiny_dir))
    )


@pytest.mark.parametrize(
    "name", ["portfolio_valuation", "account_buying_capacity", "daily_signal_screen"]
)
def test_latest_day_queries_do_not_build_trading_calendar(
    spark, tiny_dir, monkeypatch, name
):
    monkeypatch.delattr(TradingCalendar, "of")
    assert QUERIES[name](spark, tiny_dir).collect()


def test_order_confirmation_scans_only_recent_bars(spark, tiny_dir, plan_of):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(QUERIES["order_quality_confirm"](spark, tiny_dir))
    scans = [line for line in plan.splitlines() if f"{BARS}.parquet" in line]
    assert scans and all("GreaterThanOrEqual(tradedate,2025" in scan for scan in scans)


def test_order_first_fills_uses_single_join(spark, tiny_dir, plan_of):
    assert plan_of(QUERIES["order_first_fills"](spark, tiny_dir)).count("Join") == 1


def test_ranking_mostly_tied_values_uses_skew_join(spark, plan_of):
    df = spark.range(9000).selectExpr(
        "id", "id DIV 9000 AS day", "IF(id % 9 = 0, id, 1D) AS x"
    )
    with session_settings(spark, LARGE_SCALE_CONF):
        ranked_df = ranking.with_average_ranks(df, ["day"], rank="x")
        ranked_df.collect()
        assert "skew=true" in plan_of(ranked_df)


def test_upsert_broadcasts_only_when_source_is_known_to_be_small(spark, plan_of):
    target_df = spark.range(10)
    source_df = spark.range(5)
    small_df = keyed.upsert(target_df, source_df, ["id"], keyed.BROADCAST_ROWS)
    large_df = keyed.upsert(target_df, source_df, ["id"], keyed.BROADCAST_ROWS + 1)
    unknown_size_df = keyed.upsert(target_df, source_df, ["id"])
    assert "BroadcastHashJoin" in plan_of(small_df)
    assert "Broadcast" not in plan_of(large_df) + plan_of(unknown_size_df)


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write skewed, multi-file tables in which half of all holdings and orders share one symbol."""
    symbols = [f"S{n}" for n in range(40)]
    skewed_keys = [symbols[n % 40 if n % 2 else 0] for n in range(6000)]
    staging_dir = write_tables(
        tmp_path_factory.mktemp("staged"),
        stock_prices=[row for symbol in symbols for row in series(symbol, [10.0] * 3)],
        virtual_portfolio=[
            make_holding(n, symbol, n / 100) for n, symbol in enumerate(skewed_keys)
        ],
        pending_orders=[
            order(-n, symbol, 10.0) for n, symbol in enumerate(skewed_keys)
        ],
    )
    output_dir = tmp_path_factory.mktemp("crowded")
    for table in (BARS, HOLDINGS, ORDERS):
        df = spark.read.parquet(f"{staging_dir}/{table}.parquet")
        df.repartition(4).write.parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "name",
    [
        "order_price_check",
        "order_first_fills",
        "holding_exit_signals",
        "portfolio_valuation",
        "symbol_exposure",
    ],
)
def test_skewed_symbol_triggers_skew_join(spark, crowded_dir, plan_of, name):
    with session_settings(spark, LARGE_SCALE_CONF):
        result_df = QUERIES[name](spark, crowded_dir)
        result_df.collect()
        plan = plan_of(result_df)
    assert "skew=true" in plan
    assert "Broadcast" not in plan

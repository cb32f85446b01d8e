"""Write the daily account and risk reports, the strategy comparison and the trade statements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from barmill.jobs import store_facts
from barmill.jobs.trading import closing_figures, read_active_orders, read_books
from barmill.operators import reports, valuation
from barmill.operators.comparison import strategy_comparison
from barmill.operators.market import Market
from barmill.operators.performance import net_value_curve
from barmill.operators.risk import compute_risk_metrics
from barmill.runtime import run_concurrently, materialize
from barmill.settings import BreakoutRule, Strategy
from barmill.sources.tables import HOLDINGS, TRADES
from barmill.sources.warehouse import Warehouse, replace


def get_report_table_name(market: Market, section: str) -> str:
    """Return the name of the warehouse table for one section of a day's report."""
    return f"reports/{market.day}/{section}"


def write_daily_report(
    warehouse: Warehouse, market: Market, signals: DataFrame
) -> DataFrame:
    """Overwrite the sections of today's report, and return one summary row per account.

    The books are valued in their current state, so the report can run with or without trading
    first. Settled months of the orders and ledger tables are not scanned; the history is read for
    the net value curve and the metrics derived from it.
    """
    books = read_books(warehouse)
    closing, picks, open_orders = run_concurrently(
        warehouse.spark,
        lambda: materialize(closing_figures(warehouse, market)),
        lambda: materialize(reports.build_pick_lists(signals, market.strategy)),
        lambda: reports.list_open_orders(read_active_orders(warehouse, market)),
    )
    trades = warehouse.read_span(TRADES, market.day).where(
        f"trade_date = {market.today}"
    )
    sections = {
        "picks": picks.where("list_name = 'all'").drop("list_name"),
        "orders": open_orders,
        "trades": reports.build_statement_lines(trades),
        "holdings": valuation.value_portfolio(books.holdings, market),
        "key_figures": books.key_figures(closing, market),
        "net_value": net_value_curve(
            books.after_close(closing, market).history, books.accounts
        ),
    }
    tables = {section: get_report_table_name(market, section) for section in sections}
    warehouse.publish(
        *(replace(tables[section], df) for section, df in sections.items())
    )
    return _build_report_summary(
        {section: warehouse.read(table) for section, table in tables.items()}
    )


def write_strategy_comparison(
    warehouse: Warehouse,
    strategy: Strategy = Strategy(),
    rule: BreakoutRule = BreakoutRule(),
) -> DataFrame:
    """Overwrite and return the latest day's comparison of the screens against the index."""
    market = store_facts.market(warehouse, strategy)
    comparison = strategy_comparison(market.bars, market.calendar, strategy, rule)
    table = get_report_table_name(market, "strategy_comparison")
    warehouse.publish(replace(table, comparison))
    return warehouse.read(table)


def write_risk_report(
    warehouse: Warehouse, strategy: Strategy = Strategy()
) -> DataFrame:
    """Overwrite and return the latest day's risk metrics for every account."""
    market = store_facts.market(warehouse, strategy)
    table = get_report_table_name(market, "risk")
    warehouse.publish(
        replace(table, compute_risk_metrics(warehouse.read(HOLDINGS), market))
    )
    return warehouse.read(table)


def write_statements(trades: DataFrame, output_dir: str) -> DataFrame:
    """Write one statement per trade date to a new directory, and return the statement lines.

    Each statement is a partition directory of CSV files. Read in filename order, its rows are
    sorted by account, side and symbol; a high-volume day spans several files.
    """
    sort_cols = ["trade_date", "account_id", "trade_type", "symbol"]
    # An explicit partition count stops AQE from coalescing many small statements into one task.
    num_partitions = int(trades.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salt with the partition ID so that heavily duplicated trades can spread over several tasks.
    repartitioned = trades.repartitionByRange(
        num_partitions, *sort_cols, spark_partition_id()
    )
    sorted_trades = repartitioned.sortWithinPartitions(*sort_cols)
    reports.build_statement_lines(sorted_trades).write.partitionBy("trade_date").csv(
        output_dir, header=True, ignoreLeadingWhiteSpace=False
    )
    return reports.build_statement_lines(trades)


def _build_report_summary(sections: dict[str, DataFrame]) -> DataFrame:
    with_counts = reports.with_row_counts(
        sections["key_figures"],
        n_pending=sections["orders"],
        n_trades=sections["trades"],
        n_portfolio=sections["holdings"],
    )
    n_picks = sections["picks"].selectExpr("count(*)").scalar()
    return with_counts.withColumn("n_picks", n_picks).selectExpr(
        "account_id",
        "nav_date AS report_date",
        *("n_picks", "n_pending", "n_trades", "n_portfolio"),
        *("total_assets", "daily_pnl", "total_pnl"),
    )

"""Tests for the replay of new accounts against DuckDB reference SQL run one day at a time."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from barmill.jobs.first_run import replay_new_accounts
from barmill.operators import replay
from barmill.settings import Retention, Strategy
from barmill.sources.tables import (
    ACCOUNTS,
    HISTORY,
    HOLDINGS,
    ORDERS,
    REPLAYED_DAYS,
    TRADES,
)
from barmill.sources.warehouse import Warehouse
from tests import awkward_market
from tests.builders import (
    LAST_DAY,
    account,
    bar,
    make_holding,
    order,
    series,
    weekdays,
    write_tables,
)
from tests.comparison import STATEMENTS, assert_same_rows, rows_of
from tests.stops import get_table_files, stopped_at

ACCOUNT_TABLES = (ACCOUNTS, HOLDINGS, ORDERS, TRADES, HISTORY)

SINGLE_DAY_SQL = """
CREATE OR REPLACE TABLE sales AS {daily_exit_run};
DELETE FROM virtual_portfolio h USING sales s
    WHERE s.account_id = h.account_id AND s.symbol = h.symbol;
UPDATE account_state a SET available_cash = cash_after
    FROM sales s WHERE s.account_id = a.account_id;

CREATE OR REPLACE TABLE outcomes AS {daily_order_fills};
CREATE OR REPLACE TABLE fills AS
    SELECT o.*, buy_price_hfq, if(atr_pct > 0, atr_pct, 0.03) AS atr_pct_buy
    FROM outcomes o JOIN ({order_sizing}) USING (account_id, symbol, signal_date)
    JOIN pending_orders USING (account_id, symbol, signal_date) WHERE outcome = 'filled';
INSERT INTO virtual_portfolio BY NAME
    SELECT account_id, symbol, DATE '{day}' AS buy_date, fill_price AS buy_price, buy_price_hfq,
           shares, atr_pct_buy FROM fills;
INSERT INTO trade_history BY NAME
    SELECT * EXCLUDE (gross, net_cash, cash_after), 1 AS trade_type FROM sales UNION ALL BY NAME
    SELECT account_id, symbol, 0 AS trade_type, DATE '{day}' AS trade_date, fill_price AS price,
           shares, 64 AS reason, fee FROM fills;
UPDATE account_state a SET available_cash = coalesce(
    (SELECT min(cash_after) FROM fills f WHERE f.account_id = a.account_id), available_cash);
CREATE OR REPLACE TABLE pending_orders AS
    SELECT p.* REPLACE (coalesce(new_status, status) AS status,
                        coalesce(trade_type, 0) AS trade_type)
    FROM pending_orders p LEFT JOIN outcomes USING (account_id, symbol, signal_date);
CREATE OR REPLACE TABLE pending_orders AS {daily_order_book_update};

CREATE OR REPLACE TABLE closed AS
    SELECT * EXCLUDE (position_pct, cash_pct) FROM ({daily_account_close});
DELETE FROM virtual_portfolio WHERE shares <= 50;
UPDATE account_state a SET total_assets = c.total_assets, updated_at = nav_date
    FROM closed c WHERE c.account_id = a.account_id;
INSERT INTO account_history BY NAME FROM closed;
CREATE OR REPLACE TABLE replayed_days AS
    FROM replayed_days UNION ALL BY NAME
    SELECT * RENAME (nav_date AS run_date),
        (SELECT count(*) FROM sales WHERE account_id = c.account_id) AS n_sold,
        (SELECT count(*) FROM fills WHERE account_id = c.account_id) AS n_bought,
        (SELECT count(*) FROM virtual_portfolio WHERE account_id = c.account_id) AS n_holdings,
        (SELECT count(*) FROM pending_orders WHERE account_id = c.account_id AND status = 0)
            AS n_pending,
        (SELECT count(*) FROM trade_history
         WHERE account_id = c.account_id AND trade_date = nav_date) AS n_trades
    FROM closed c;

CREATE OR REPLACE TABLE pending_orders AS FROM pending_orders QUALIFY {keep.orders} >=
    row_number() OVER (PARTITION BY account_id ORDER BY status != 0, signal_date DESC, symbol);
CREATE OR REPLACE TABLE account_history AS FROM account_history QUALIFY {keep.history_dates} >=
    row_number() OVER (PARTITION BY account_id ORDER BY nav_date DESC);
CREATE OR REPLACE TABLE trade_history AS FROM trade_history QUALIFY trade_date IS NULL OR
    {keep.trade_dates} >= dense_rank() OVER (PARTITION BY account_id ORDER BY trade_date DESC);
"""


def day_after_day(folder, n_days, keep):
    """Run each trading day for the new accounts in DuckDB and return the final rows by table."""
    conn = duckdb.connect(config={"threads": 2})
    bars_path = f"'{folder}/stock_prices.parquet'"
    has_history = f"account_id IN (SELECT account_id FROM '{folder}/{HISTORY}.parquet')"
    for table in ACCOUNT_TABLES:
        from_clause = f"FROM '{folder}/{table}.parquet'"
        conn.execute(f"CREATE TABLE {table} AS {from_clause} WHERE NOT {has_history}")
    conn.execute(f"""CREATE OR REPLACE TABLE account_state AS
                SELECT * EXCLUDE (created, orders_repaired), NULL::DATE AS updated_at
                FROM ({STATEMENTS["upgrade_strategy_tables"]});
            CREATE TABLE replayed_days (account_id BIGINT)""")
    days = conn.execute(
        f"SELECT DISTINCT tradedate FROM {bars_path} ORDER BY 1"
    ).fetchall()
    for (day,) in days[-n_days:]:
        as_of_query = f"FROM {bars_path} WHERE tradedate <= DATE '{day}'"
        conn.execute(f"CREATE OR REPLACE TABLE stock_prices AS {as_of_query}")
        conn.execute(SINGLE_DAY_SQL.format(day=day, keep=keep, **STATEMENTS))
    for table in ACCOUNT_TABLES:
        from_clause = f"FROM '{folder}/{table}.parquet'"
        conn.execute(f"INSERT INTO {table} BY NAME {from_clause} WHERE {has_history}")
    return {
        table: [row for (row,) in conn.execute(f"SELECT t FROM {table} t").fetchall()]
        for table in (REPLAYED_DAYS, *ACCOUNT_TABLES)
    }


def assert_replay_equals_single_days(spark, folder, n_days, keep=Retention()):
    warehouse = Warehouse.scratch(spark, folder)
    with ThreadPoolExecutor() as pool:
        expected = pool.submit(day_after_day, folder, n_days, keep)
        days = rows_of(replay_new_accounts(warehouse, keep=keep, n_days=n_days))
    assert any(day["n_sold"] for day in days) and any(day["n_bought"] for day in days)
    for table, rows in expected.result().items():
        assert_same_rows(rows_of(warehouse.read(table)), rows)


@pytest.fixture(scope="module")
def mostly_new(tmp_path_factory):
    tables = awkward_market.tables(seed=1)
    tables[HISTORY] = [row for row in tables[HISTORY] if row["account_id"] % 8 == 0]
    return write_tables(tmp_path_factory.mktemp("new"), **tables)


def test_replay_matches_daily_runs(spark, mostly_new):
    assert_replay_equals_single_days(spark, mostly_new, n_days=8)


def test_replay_matches_daily_runs_when_retention_drops_open_orders(spark, mostly_new):
    retention = Retention(orders=100, history_dates=1, trade_dates=4)
    assert_replay_equals_single_days(spark, mostly_new, n_days=2, keep=retention)


def test_fold_replay_matches_daily_runs_with_custom_strategy(
    spark, mostly_new, monkeypatch
):
    strategy = Strategy(
        confirm_fills=True, skip_growth_boards=True, valid_trading_days=3, top_n=4
    )

    def run_replay():
        warehouse = Warehouse.scratch(spark, mostly_new)
        return rows_of(
            replay_new_accounts(warehouse, strategy, n_days=2, as_of=weekdays(2)[0])
        )

    fold_result = run_replay()
    assert max(day["run_date"] for day in fold_result) == weekdays(2)[0]
    monkeypatch.setattr(replay, "FOLDED_ROWS", -1)
    assert_same_rows(fold_result, run_replay())


def test_replay_is_atomic_and_idempotent(spark, tmp_path):
    source = write_tables(
        tmp_path / "source",
        stock_prices=[*series("A", [10.0] * 3), bar("B", weekdays(2)[0], 150.0)]
        + [bar("B", LAST_DAY, 150.0, open=90.0)],
        account_state=[account(1), account(2, cash=12_000.0)],
        virtual_portfolio=[make_holding(2, "suspended", 880.0)],
        pending_orders=[
            order(1, "A", 10.0, days_ago=2),
            order(2, "B", 1.0, days_ago=2, signal_close=150.0, signal_strength=5.0),
        ],
    )

    def open_warehouse():
        return Warehouse(spark, str(tmp_path / "warehouse"), source)

    with stopped_at(REPLAYED_DAYS, published=False):
        replay_new_accounts(open_warehouse())
    assert not any(map(open_warehouse().has, ACCOUNT_TABLES))

    days = sorted(replay_new_accounts(open_warehouse()).collect())
    # Account 2 can't afford one lot on day two, so its order is closed before the price drops.
    assert [(day.n_bought, day.n_pending, day.available_cash) for day in days] == [
        *[(0, 1, 100_000.0), (1, 0, 80_990.5), (0, 0, 80_990.5)],
        *[(0, 1, 12_000.0), (0, 0, 12_000.0), (0, 0, 12_000.0)],
    ]
    files = get_table_files(open_warehouse(), *ACCOUNT_TABLES)
    assert sorted(replay_new_accounts(open_warehouse()).collect()) == days
    assert get_table_files(open_warehouse(), *ACCOUNT_TABLES) == files

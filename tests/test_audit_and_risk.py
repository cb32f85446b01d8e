"""Check the ledger audit and the risk report against hand-computed results."""

import statistics

import pytest

from barmill.jobs import audit, report
from barmill.operators.audit import FAULT_TYPES
from barmill.sources.tables import HOLDINGS, TRADES
from barmill.sources.warehouse import Warehouse, replace
from tests.builders import LAST_DAY, bar, make_holding, series, write_tables

VALID_TRADE = {
    "symbol": "A",
    "trade_type": 0,
    "trade_date": LAST_DAY,
    "price": 10.1,
    "shares": 100,
}
# Pairs of (overrides to VALID_TRADE, expected violations). The base trade's unrounded fee is 0.505.
CASES = [
    ({"fee": 0.5}, ""),
    ({"fee": 0.51}, ""),
    ({"fee": 1.01, "trade_type": 1}, ""),
    ({"fee": 1.65, "price": 11.0, "shares": 300}, ""),
    ({"fee": 0.52}, "wrong_fee"),
    ({"fee": None}, "incomplete"),
    ({"fee": 0.5, "shares": None, "price": 8.99}, "incomplete,off_range"),
    ({"fee": 0.5, "trade_date": None}, "incomplete"),
    ({"fee": 0.0, "shares": 0}, "odd_lot"),
    ({"fee": 0.5, "symbol": "a"}, "no_bar"),
    (
        {"fee": 0.5, "shares": 301, "price": 11.01},
        "odd_lot,off_range,over_volume,wrong_fee",
    ),
]


def test_audit_quarantines_invalid_trades_and_is_idempotent(spark, tmp_path):
    trades = [
        {**VALID_TRADE, "account_id": n, **overrides}
        for n, (overrides, _) in enumerate(CASES)
    ]
    bars = [bar("A", LAST_DAY, 10.0, low=9.0, high=11.0, volume=3)]
    seed = write_tables(tmp_path, stock_prices=bars, trade_history=trades * 2)
    warehouse = Warehouse.scratch(spark, seed)
    for _ in range(2):
        audit.audit_ledger(warehouse)
    quarantined_df = warehouse.read(audit.QUARANTINED_TRADES).select(
        "account_id", "n_copies", "faults"
    )
    assert sorted(quarantined_df.collect()) == [
        (n, 2, c[1]) for n, c in enumerate(CASES) if c[1]
    ]
    valid_df = warehouse.read(TRADES).where("account_id < 4").distinct()
    assert sorted(warehouse.read(audit.VALIDATED_TRADES).collect()) == sorted(
        valid_df.collect()
    )
    expected_counts = {
        fault: sum(fault in faults for _, faults in CASES) for fault in FAULT_TYPES
    }
    assert dict(warehouse.read(audit.VIOLATION_COUNTS).collect()) == expected_counts
    assert not warehouse.has(TRADES)


def test_risk_report_uses_only_days_with_returns_for_all_holdings(spark, tmp_path):
    prices = [10, 8, 10, 9, *[10] * 18]
    bars_with_gap = series("GAP", [5] * 22)
    del bars_with_gap[10]
    seed = write_tables(
        tmp_path,
        stock_prices=[
            *series("A", prices),
            *series("000001.SH", prices),
            *bars_with_gap,
        ],
        virtual_portfolio=[
            make_holding(1, "A", 7.0),
            *(make_holding(2, symbol, 7.0) for symbol in ("A", "GAP")),
            *(make_holding(3, symbol, 7.0) for symbol in ("A", "UNKNOWN")),
            make_holding(4, "A", 7.0, shares=10),
        ],
    )
    warehouse = Warehouse.scratch(spark, seed)
    pnl_stddev = statistics.stdev([-200, 250, -100, 1000 / 9, *[0] * 17])
    assert sorted(map(tuple, report.write_risk_report(warehouse).collect())) == [
        pytest.approx((1, 1000, 21, pnl_stddev, 100, 150, 1000)),
        (2, 1500, 19, None, None, None, None),
        (3, 1700, 0, None, None, None, None),
    ]
    warehouse.publish(
        replace(HOLDINGS, warehouse.read(HOLDINGS).where("account_id = 3"))
    )
    report.write_risk_report(warehouse)
    assert warehouse.read(f"reports/{LAST_DAY}/risk").count() == 1

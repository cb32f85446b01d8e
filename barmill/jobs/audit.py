"""Validate the trade ledger and quarantine invalid trades."""

import logging

from barmill.operators import audit
from barmill.runtime import materialize_with_metrics
from barmill.settings import Strategy
from barmill.sources.tables import BARS, TRADES
from barmill.sources.warehouse import Warehouse, replace

log = logging.getLogger(__name__)

VALIDATED_TRADES = "checked_trades"
QUARANTINED_TRADES = "quarantined_trades"
VIOLATION_COUNTS = "trade_fault_counts"


def audit_ledger(warehouse: Warehouse, strategy: Strategy = Strategy()) -> None:
    """Overwrite the validated, quarantine and violation count tables. The ledger is unchanged."""
    ledger = warehouse.read(TRADES)
    trades, metrics = materialize_with_metrics(
        audit.audit_trades(ledger, warehouse.read(BARS), strategy),
        n="count(*)",
        n_faulty="count_if(faults != '')",
    )
    warehouse.publish(
        replace(VALIDATED_TRADES, trades.where("faults = ''").select(*ledger.columns)),
        replace(QUARANTINED_TRADES, trades.where("faults != ''")),
        replace(VIOLATION_COUNTS, audit.count_faults(trades)),
    )
    if metrics["n_faulty"]:
        log.warning(
            "%d of %d trades are in %s",
            metrics["n_faulty"],
            metrics["n"],
            QUARANTINED_TRADES,
        )

"""Daily price bars on Spark: ingestion, adjustment, screening, account ledgers and analytics."""

from barmill.settings import BreakoutRule, Retention, Strategy

__all__ = ["BreakoutRule", "Retention", "Strategy"]
__version__ = "0.2.0"

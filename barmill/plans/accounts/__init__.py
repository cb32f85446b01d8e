"""Valuation, performance, the ledger, reports and retention."""

"""Reconciliation of the ledger table against its source files."""

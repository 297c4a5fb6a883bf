"""Reconciliations and audit tests that detect discrepancies, leakage and duplicates."""

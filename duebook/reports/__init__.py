"""Ledger and ageing reports, with related listings and summaries."""

"""Accounts-payable ledgers, ageing and controls on Apache Spark."""

from duebook.options import Currency, DateMode, IdFilter, LedgerOptions, Locality
from duebook.plans.ledger import Ledger
from duebook.plans.sql_function import (
    register_ageing_function,
    register_ledger_function,
)
from duebook.reports.ageing import ageing_report, ageing_report_inline
from duebook.reports.ledger import ledger_as_of
from duebook.session import start_session
from duebook.sources.tables import Tables

__all__ = [
    "Currency",
    "DateMode",
    "IdFilter",
    "Ledger",
    "LedgerOptions",
    "Locality",
    "Tables",
    "ageing_report",
    "ageing_report_inline",
    "ledger_as_of",
    "register_ageing_function",
    "register_ledger_function",
    "start_session",
]

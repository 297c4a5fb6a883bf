"""Job registry. A job is a function that takes a session and a source and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duebook.close import archive, books, incremental, period, snapshots
from duebook.controls import (
    integrity,
    invoices,
    payments,
    reconciliation,
    sampling,
    vendors,
)
from duebook.models import anomalies, forecast, payment_habits, segments
from duebook.reports import (
    accounts,
    ageing,
    ledger,
    movements,
    purchases,
    registers,
    roll_rates,
    summaries,
)
from duebook.sources import validation
from duebook.streaming import charges as charge_streams
from duebook.streaming import payments as payment_streams
from duebook.treasury import application, cash, clearing, exchange, punctuality

_MODULES = (
    *(ledger, ageing, movements, summaries, roll_rates, accounts, purchases, registers),
    *(books, period, snapshots, incremental, archive, validation),
    *(cash, application, clearing, punctuality, exchange),
    *(reconciliation, integrity, invoices, payments, vendors, sampling),
    *(charge_streams, payment_streams),
    *(payment_habits, forecast, segments, anomalies),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}

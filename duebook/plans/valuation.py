"""Installment valuation in each company's local and foreign currency."""

from __future__ import annotations

from pyspark.sql import DataFrame

from duebook.plans.master_data import get_company_profiles
from duebook.sources.schemas import CHARGES, INSTALLMENTS
from duebook.sources.tables import Tables

_GROSS_AMOUNT = "(ctcg_val_capital + ctcg_iva_capital)"
_SETUP_COUNT = "size(difference_types)"
_OTHER_TYPE_SETUP_COUNT = "array_size(array_remove(difference_types, tpdc_id))"
_MATCHING_TYPE_SETUP_COUNT = f"coalesce({_SETUP_COUNT} - {_OTHER_TYPE_SETUP_COUNT}, 0)"


def value_installments(charges: DataFrame, installments: DataFrame) -> DataFrame:
    """Join charges to their installments and value each installment in both currencies.

    ``charges`` must include the company profile columns. Three columns are added for each of the
    suffixes ``local`` and ``ext`` (foreign):

    ``converted_``
        Net amount plus tax at the charge's exchange rates. The product has at most 38 digits, so
        it is exact until the single rounding to cents. It is null if any factor is null.
    ``zeroed_``
        Number of company setups under which the value is 0 instead: an exchange-difference
        charge adjusts the balance in one currency and has zero value in any other.
    ``valor_``
        Maximum value across all setups.
    """
    classified = charges.selectExpr(
        "*",
        f"CAST({_SETUP_COUNT} AS BIGINT) AS setups",
        f"IF(mon_id = local_currency, 0, {_MATCHING_TYPE_SETUP_COUNT}) AS zeroed_local",
        f"IF(mon_id = foreign_currency, 0, {_MATCHING_TYPE_SETUP_COUNT}) AS zeroed_ext",
    )
    converted = classified.join(installments, "cgpr_id").selectExpr(
        "*",
        f"IF(mon_id = local_currency, {_GROSS_AMOUNT},"
        f" round({_GROSS_AMOUNT} * cgpr_tasa_ext * cgpr_tasa_cambio, 2)) AS converted_local",
        f"round({_GROSS_AMOUNT} * cgpr_tasa_ext, 2) AS converted_ext",
    )
    return converted.selectExpr(
        "*",
        *(
            f"IF(zeroed_{suffix} = setups AND converted_{suffix} > 0"
            f" OR zeroed_{suffix} > 0 AND converted_{suffix} < 0, 0, converted_{suffix}) AS valor_{suffix}"
            for suffix in ("local", "ext")
        ),
    )


def get_valued_installments(tables: Tables) -> DataFrame:
    """Value each installment of a known company once, with no date, vendor or type filters."""
    charges = tables[CHARGES].join(get_company_profiles(tables), "emp_id")
    return value_installments(charges, tables[INSTALLMENTS])

"""DuckDB reference queries for testing the reports with their default arguments."""

from __future__ import annotations

from duebook.plans.crosscheck_sql import (
    AGEING_ALL_COMPANIES_SQL,
    AGEING_MOVEMENTS_SQL,
    AGEING_WITHOUT_REPEATS_SQL,
    AMOUNT_SUMS,
    CUTOFF,
    INSTALLMENT_VALUES_SQL,
    LEDGER_ALL_COMPANIES_SQL,
    LINES_IN_FORCE_SQL,
    OPEN_INSTALLMENTS_SQL,
    build_ageing_sql,
    build_ledger_sql,
    build_movements_sql,
)

JOURNALS_AS_OF_SQL = f"""
SELECT enpo_id, emp_id, tppo_id AS tipo, nullif(enpo_poliza, '') AS poliza, enpo_fecha AS fecha,
       nullif(enpo_mes_anio, '') AS mes
FROM con_enc_polizas WHERE emp_id IS NOT NULL AND enpo_fecha <= {CUTOFF}
"""

PAYMENT_REGISTER_SQL = f"""
SELECT dtpa_id, enab_id, ctcg_id, emp_id, pro_id, mon_id,
       dtpa_val_pagado::DECIMAL(38, 2) AS paid_local,
       dtpa_val_pagado_ext::DECIMAL(38, 2) AS paid_foreign,
       enab_fecha AS paid_at, enab_fecha_crea AS entered_at, enpo_fecha AS posted_at
FROM ({LINES_IN_FORCE_SQL}) LEFT JOIN con_enc_polizas USING (enpo_id, emp_id)
"""

LEDGER_AS_OF_SQL = (
    f"SELECT * EXCLUDE (emp_id) FROM ({build_ledger_sql(only='h.emp_id = 100')})"
)

_BOTH_SIDES_SQL = f"""
SELECT emp_id, codigo_proveedor, proveedor, documento_id, documento, fecha, moneda_id,
       tipo_docto_id, tipo_docto, cuota_id, valor_local, valor_ext,
       ingreso_orden, num_cuota, fecha_pago, pago_id, tipo_mov
FROM ({build_ledger_sql(also=("valor_local", "valor_ext", "pago_id"))})
"""

CHARGES_AS_OF_SQL = f"""
SELECT * EXCLUDE (pago_id, tipo_mov) FROM ({_BOTH_SIDES_SQL}) WHERE tipo_mov = 'C'
"""

PAYMENTS_AS_OF_SQL = f"""
SELECT * EXCLUDE (ingreso_orden, num_cuota, fecha_pago, tipo_mov)
FROM ({_BOTH_SIDES_SQL}) WHERE tipo_mov = 'A'
"""

LEDGER_SQL_FUNCTION_SQL = f"""
SELECT * EXCLUDE (emp_id)
FROM ({build_ledger_sql(locality=2, currency=1, date_mode=2, only="h.emp_id = 100")})
"""

AGEING_SQL_FUNCTION_SQL = f"""
SELECT * EXCLUDE (emp_id) FROM ({build_ageing_sql(currency=1, date_mode=2, only="h.emp_id = 100")})
"""

LEDGER_SEQUENCE_SQL = f"""
SELECT emp_id,
       rank() OVER (PARTITION BY emp_id ORDER BY cuota_id NULLS LAST, tipo_mov DESC, fecha DESC)
           AS sequence_no,
       cuota_id, tipo_mov, fecha, documento_id, valor
FROM ({LEDGER_ALL_COMPANIES_SQL})
"""

AGEING_REPORT_SQL = (
    f"SELECT * EXCLUDE (emp_id) FROM ({build_ageing_sql(only='h.emp_id = 100')})"
)

AGEING_REPORT_INLINE_SQL = f"""
SELECT * EXCLUDE (emp_id) FROM ({build_ageing_sql(only="h.emp_id = 100", journals_of=100)})
"""

AGEING_REPORT_INLINE_OTHER_COMPANY_SQL = f"""
SELECT * EXCLUDE (emp_id) FROM ({build_ageing_sql(date_mode=1, only="h.emp_id = 101", journals_of=100)})
"""

AGEING_REPORT_FOREIGN_CURRENCY_SQL = build_ageing_sql(currency=1)

AGEING_REPORT_ENTRY_DATE_SQL = build_ageing_sql(locality=1, date_mode=1)

AGEING_REPORT_JOURNAL_DATE_SQL = build_ageing_sql(date_mode=2)

AGEING_REPORT_EXCLUDE_LISTS_SQL = build_ageing_sql(
    only="h.tpdc_id NOT IN (3, 7, 11) AND h.pro_id NOT IN (7, 12)"
)

AGEING_REPORT_INCLUDE_LIST_SQL = build_ageing_sql(only="h.pro_id = 1")

AGEING_REPORT_MEMBER_LISTS_SQL = build_ageing_sql(
    only="""h.tpdc_id IN (1, 2, 4, 9, 10, 13) AND h.pro_id IN (
        SELECT pro_id FROM gen_proveedores JOIN gen_entidades USING (ent_id)
        WHERE ent_genero = 0)"""
)

AGEING_REPORT_REPAIRED_SQL = f"""
WITH at_midnight AS (
    SELECT * REPLACE (ctcg_fecha::DATE::TIMESTAMP AS ctcg_fecha) FROM cxp_cuo_cargos)
SELECT r.* REPLACE (
    if(ent_genero = 0, proveedor, nullif(concat_ws(
        ' ', nullif(ent_apellido1, ''), nullif(ent_nombre1, ''), nullif(ent_nombre2, '')), ''))
    AS proveedor)
FROM (WITH cxp_cuo_cargos AS (FROM at_midnight) FROM ({AGEING_WITHOUT_REPEATS_SQL})) r
JOIN gen_proveedores ON pro_id = codigo_proveedor JOIN gen_entidades USING (ent_id)
"""

INSTALLMENT_BALANCES_SQL = f"""
SELECT cuota_id, * EXCLUDE (origin, cuota_id, debitos)
FROM ({AGEING_MOVEMENTS_SQL}) WHERE origin = 'installment'
"""

_DEBITS_SQL = f"""
SELECT * EXCLUDE (origin, ingreso_orden, fecha_pago, dias, cuota_id, valor, pagado)
FROM ({AGEING_MOVEMENTS_SQL})
"""

UNMATCHED_PAYMENTS_SQL = f"{_DEBITS_SQL} WHERE origin = 'unmatched'"

ADVANCE_PAYMENTS_SQL = f"{_DEBITS_SQL} WHERE origin = 'advance'"

AGEING_BY_VENDOR_SQL = f"""
SELECT emp_id, codigo_proveedor, proveedor, count(*) AS report_rows, {AMOUNT_SUMS}
FROM ({AGEING_ALL_COMPANIES_SQL}) GROUP BY ALL
"""

AGEING_SUBTOTALS_SQL = f"""
SELECT emp_id, depth, if(depth > 0, v.pais_id, NULL) AS pais_id,
       if(depth > 1, r.tipo_docto, NULL) AS tipo_docto,
       count(DISTINCT pro_id) AS vendor_count, {AMOUNT_SUMS}
FROM ({AGEING_ALL_COMPANIES_SQL}) r JOIN gen_proveedores v ON pro_id = codigo_proveedor,
     (VALUES (0), (1), (2)) depths(depth)
GROUP BY ALL
"""

ENTITY_GROUP_EXPOSURE_SQL = f"""
SELECT ent_id, moneda_ext_id, count(DISTINCT emp_id) AS company_count,
       count(DISTINCT pro_id) AS vendor_count, sum(vencido_total) AS vencido_total,
       sum(vencer_total) AS vencer_total, sum(debito_por_aplicar) AS debito_por_aplicar,
       sum(saldo_aplicado) AS saldo_aplicado, first(emp_id ORDER BY owes DESC, emp_id) AS top_emp_id
FROM (SELECT *, mon_id_e AS moneda_ext_id,
             sum(saldo_aplicado) OVER (PARTITION BY ent_id, emp_id) AS owes
      FROM ({AGEING_REPORT_FOREIGN_CURRENCY_SQL}) JOIN gen_empresas USING (emp_id)
      JOIN gen_proveedores ON pro_id = codigo_proveedor)
GROUP BY ALL
"""

TOP_OVERDUE_VENDORS_SQL = f"""
SELECT emp_id,
       row_number() OVER (PARTITION BY emp_id ORDER BY overdue DESC, codigo_proveedor)::INT
           AS place,
       * EXCLUDE (emp_id), overdue / sum(overdue) OVER (PARTITION BY emp_id) AS overdue_share
FROM (SELECT emp_id, codigo_proveedor, proveedor, sum(open_balance) AS overdue,
             count(*) AS installments, min(fecha_pago) AS oldest_due
      FROM ({OPEN_INSTALLMENTS_SQL}) WHERE dias < 0 GROUP BY ALL)
QUALIFY place <= 20
"""


def _build_ageing_states_sql(cutoff: str) -> str:
    return f"""
SELECT emp_id, cuota_id, greatest(valor + pagado, 0) AS balance,
       if(valor + pagado <= 0, 'closed', ['current', 'd30', 'd60', 'd90', 'd120', 'older'][
           1 + least(greatest(ceil(({cutoff}::DATE - fecha_pago::DATE) / 30), 0), 5)::INT]) AS state
FROM ({build_movements_sql(cutoff)}) WHERE valor IS NOT NULL AND fecha_pago IS NOT NULL
"""


AGEING_ROLL_RATES_SQL = f"""
SELECT *, installments / sum(installments) OVER (PARTITION BY emp_id, from_state) AS roll_rate
FROM (SELECT emp_id, coalesce(august.state, 'absent') AS from_state, september.state AS to_state,
             count(*) AS installments, coalesce(sum(august.balance), 0) AS opening,
             sum(september.balance) AS closing
      FROM ({_build_ageing_states_sql(CUTOFF)}) september
      LEFT JOIN ({_build_ageing_states_sql("TIMESTAMP '2024-08-31'")}) august USING (emp_id, cuota_id)
      GROUP BY ALL)
"""

AGEING_PROJECTION_SQL = f"""
WITH RECURSIVE rates AS MATERIALIZED ({AGEING_ROLL_RATES_SQL}),
states AS MATERIALIZED (
    SELECT DISTINCT emp_id,
           unnest(['current', 'd30', 'd60', 'd90', 'd120', 'older', 'closed']) AS state
    FROM rates),
flows AS MATERIALIZED (
    SELECT emp_id, from_state, to_state, roll_rate FROM rates WHERE from_state <> 'closed'
    UNION ALL
    SELECT emp_id, state, state, (state = 'closed' OR state NOT IN (
        SELECT from_state FROM rates WHERE rates.emp_id = states.emp_id))::INT
    FROM states),
run_off AS (
    SELECT s.emp_id, 0 AS months_ahead, state AS bucket, coalesce(sum(closing), 0)::DOUBLE AS amount
    FROM states s LEFT JOIN rates r ON r.emp_id = s.emp_id AND to_state = state GROUP BY ALL
    UNION ALL
    SELECT r.emp_id, months_ahead + 1, to_state, sum(amount * roll_rate)
    FROM run_off r JOIN flows f ON f.emp_id = r.emp_id AND from_state = bucket
    WHERE months_ahead < 12 GROUP BY ALL)
SELECT * FROM run_off WHERE months_ahead > 0
"""

_SIGNED_SQL = f"""
SELECT *, if(tipo_mov = 'C', coalesce(valor, 0), 0) AS plus,
       if(tipo_mov = 'A', coalesce(valor, 0), 0) AS minus
FROM ({LEDGER_ALL_COMPANIES_SQL})
"""

VENDOR_STATEMENT_SQL = f"""
SELECT emp_id, codigo_proveedor, row_number() OVER account AS line_no,
       * EXCLUDE (emp_id, codigo_proveedor), sum(amount) OVER account AS balance
FROM (SELECT emp_id, codigo_proveedor, tipo_mov, documento_id, documento, fecha,
             sum(plus - minus) AS amount
      FROM ({_SIGNED_SQL}) GROUP BY ALL)
WINDOW account AS (
    PARTITION BY emp_id, codigo_proveedor ORDER BY fecha, tipo_mov DESC, documento_id)
"""

PAYABLES_ROLL_FORWARD_SQL = f"""
SELECT *, opening + charged - paid AS closing
FROM (SELECT emp_id, codigo_proveedor, month_start,
             sum(if(fecha < month_start, plus - minus, 0)) AS opening,
             sum(if(date_trunc('month', fecha) = month_start, plus, 0)) AS charged,
             sum(if(date_trunc('month', fecha) = month_start, minus, 0)) AS paid
      FROM ({_SIGNED_SQL}), (SELECT make_date(2024, range, 1) AS month_start FROM range(1, 10))
      GROUP BY ALL)
"""

DAYS_PAYABLE_OUTSTANDING_SQL = f"""
SELECT *, if(charged_90 > 0, 90 * balance / charged_90, NULL) AS dpo
FROM (SELECT emp_id, balance_day, sum(if(booked_on <= balance_day, plus - minus, 0)) AS balance,
             sum(if(balance_day - booked_on BETWEEN 0 AND 89, plus, 0)) AS charged_90
      FROM (SELECT emp_id, fecha::DATE AS booked_on, sum(plus) AS plus, sum(minus) AS minus
            FROM ({_SIGNED_SQL}) GROUP BY ALL),
           (SELECT generate_series::DATE AS balance_day
            FROM generate_series(TIMESTAMP '2023-01-01', {CUTOFF}, INTERVAL 1 DAY))
      GROUP BY ALL)
"""

INPUT_TAX_BY_MONTH_SQL = """
SELECT emp_id, date_trunc('month', cgpr_fecha)::DATE AS month_start, mon_id,
       count(DISTINCT cgpr_id) AS charge_count,
       coalesce(sum(ctcg_val_capital) FILTER (charge_tax <> 0), 0) AS taxed_base,
       coalesce(sum(ctcg_val_capital) FILTER (charge_tax = 0), 0) AS exempt_base,
       coalesce(sum(ctcg_iva_capital), 0) AS tax
FROM (SELECT *, coalesce(sum(ctcg_iva_capital) OVER (PARTITION BY cgpr_id), 0) AS charge_tax
      FROM cxp_cargos_prov JOIN cxp_cuo_cargos USING (cgpr_id))
WHERE emp_id IS NOT NULL AND cgpr_fecha IS NOT NULL GROUP BY ALL
"""

LATE_ENTRY_RESTATEMENT_SQL = f"""
SELECT *, sum(amount) OVER (PARTITION BY emp_id, month_start ORDER BY months_late) AS known_amount
FROM (SELECT emp_id, date_trunc('month', cgpr_fecha)::DATE AS month_start,
             greatest(date_diff('month', cgpr_fecha, bit_creado), 0)::INT AS months_late,
             count(DISTINCT cgpr_id) AS charge_count, coalesce(sum(amount), 0) AS amount
      FROM cxp_cargos_prov LEFT JOIN ({INSTALLMENT_VALUES_SQL}) USING (cgpr_id)
      WHERE emp_id IS NOT NULL AND cgpr_fecha IS NOT NULL AND bit_creado IS NOT NULL
      GROUP BY ALL)
"""

VENDOR_SPEND_CLASSES_SQL = f"""
SELECT emp_id, codigo_proveedor, spend, place, so_far / whole AS cumulative_share,
       CASE WHEN (so_far - spend) * 100 < whole * 80 THEN 'A'
            WHEN (so_far - spend) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS spend_class
FROM (SELECT *, row_number() OVER ranking AS place, sum(spend) OVER ranking AS so_far,
             sum(spend) OVER (PARTITION BY emp_id) AS whole
      FROM (SELECT emp_id, codigo_proveedor, sum(plus) AS spend
            FROM ({_SIGNED_SQL}) WHERE fecha >= DATE '2023-10-01' GROUP BY ALL)
      WHERE spend > 0
      WINDOW ranking AS (PARTITION BY emp_id ORDER BY spend DESC, codigo_proveedor))
"""

EXACT_ACTIVE_VENDORS_SQL = """
WITH bought AS (
    SELECT emp_id, date_trunc('month', cgpr_fecha)::DATE AS bought_in, pro_id, count(*) AS charges
    FROM cxp_cargos_prov WHERE pro_id IS NOT NULL AND cgpr_fecha IS NOT NULL GROUP BY ALL)
SELECT emp_id, month_start, sum(charges) FILTER (bought_in = month_start)::BIGINT AS charge_count,
       count(DISTINCT pro_id) FILTER (bought_in = month_start) AS vendors_month,
       count(DISTINCT pro_id) FILTER (date_diff('month', bought_in, month_start) < 12)
           AS vendors_12_months,
       count(DISTINCT pro_id) AS vendors_to_date
FROM (SELECT DISTINCT emp_id, bought_in AS month_start FROM bought) JOIN bought USING (emp_id)
WHERE bought_in <= month_start GROUP BY ALL
"""

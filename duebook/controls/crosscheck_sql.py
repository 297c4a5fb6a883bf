"""DuckDB reference queries for testing the controls with their default arguments."""

from __future__ import annotations

from itertools import product

from duebook.plans.crosscheck_sql import (
    AGEING_ALL_COMPANIES_SQL,
    AGEING_WITHOUT_REPEATS_SQL,
    CUTOFF,
    HEADERS_SQL,
    INSTALLMENT_SETTLEMENT_SQL,
    INSTALLMENT_VALUES_SQL,
    LINES_IN_FORCE_SQL,
    OPEN_INSTALLMENTS_SQL,
    PAYMENTS_IN_FORCE_SQL,
    build_ageing_sql,
    build_ledger_sql,
)
from duebook.sources.schemas import FOREIGN_KEYS, PARENT_TABLE_BY_KEY

AGEING_OPTION_TOTALS_SQL = "UNION ALL".join(f"""
SELECT emp_id, {locality} AS local_ext, {currency} AS tipo_moneda, {date_mode} AS tipo_fecha,
       count(saldo) AS report_rows, coalesce(sum(vencido_total), 0) AS vencido_total,
       coalesce(sum(vencer_total), 0) AS vencer_total, coalesce(sum(saldo), 0) AS saldo,
       coalesce(sum(debito_por_aplicar), 0) AS debito_por_aplicar,
       coalesce(sum(saldo_aplicado), 0) AS saldo_aplicado
FROM gen_empresas
LEFT JOIN ({build_ageing_sql(locality=locality, currency=currency, date_mode=date_mode)}) USING (emp_id)
GROUP BY emp_id
""" for locality, currency, date_mode in product(range(3), range(2), range(3)))

AGEING_TIE_OUT_SQL = f"""
SELECT emp_id, codigo_proveedor, tipo_docto, ingreso_orden, documento, fecha,
       vencido_total - (vencido_30 + vencido_60 + vencido_90 + vencido_120 + vencido_mas)
           AS overdue_gap,
       vencer_total - (vencer_30 + vencer_60 + vencer_90 + vencer_120 + vencer_mas) AS not_due_gap,
       saldo - (vencido_total + vencer_total) AS unaged
FROM ({AGEING_ALL_COMPANIES_SQL}) WHERE overdue_gap <> 0 OR not_due_gap <> 0 OR unaged <> 0
"""

_THREE_LEDGERS_SQL = " UNION ALL ".join(
    f"SELECT *, {mode} AS mode FROM ({build_ledger_sql(date_mode=mode)})"
    for mode in range(3)
)

DATE_BASIS_RECONCILIATION_SQL = f"""
SELECT * FROM (
    SELECT emp_id, codigo_proveedor, coalesce(sum(signed) FILTER (mode = 0), 0) AS by_document,
           coalesce(sum(signed) FILTER (mode = 1), 0) AS by_entry,
           coalesce(sum(signed) FILTER (mode = 2), 0) AS by_journal
    FROM (SELECT *, if(tipo_mov = 'C', valor, -valor) AS signed FROM ({_THREE_LEDGERS_SQL}))
    GROUP BY ALL)
WHERE NOT (by_document = by_entry AND by_entry = by_journal)
"""

UNPOSTED_DOCUMENTS_SQL = f"""
SELECT tipo_mov, documento_id, h.emp_id, dated AS fecha, h.enpo_id,
       CASE WHEN h.enpo_id IS NULL THEN 'no_journal'
            WHEN j.enpo_id IS NULL THEN 'unknown_journal'
            WHEN j.emp_id IS NULL OR j.emp_id <> h.emp_id THEN 'other_company'
            WHEN enpo_fecha IS NULL THEN 'undated'
            WHEN enpo_fecha > {CUTOFF} THEN 'posted_later' END AS reason
FROM ({HEADERS_SQL}) h LEFT JOIN con_enc_polizas j ON j.enpo_id = h.enpo_id
WHERE h.emp_id IS NOT NULL AND dated <= {CUTOFF} AND reason IS NOT NULL
"""

JOURNAL_SUBLEDGER_TOTALS_SQL = f"""
SELECT enpo_id, emp_id, enpo_fecha AS fecha,
       coalesce(c.documents, 0) AS charge_count, coalesce(c.amount, 0) AS charged,
       coalesce(p.documents, 0) AS payment_count, coalesce(p.amount, 0) AS paid
FROM con_enc_polizas
LEFT JOIN (SELECT enpo_id, emp_id, count(DISTINCT cgpr_id) AS documents, sum(amount) AS amount
           FROM cxp_cargos_prov LEFT JOIN ({INSTALLMENT_VALUES_SQL}) USING (cgpr_id)
           GROUP BY ALL) c USING (enpo_id, emp_id)
LEFT JOIN (SELECT enpo_id, emp_id, count(DISTINCT enab_id) AS documents,
                  sum(dtpa_val_pagado) AS amount
           FROM ({PAYMENTS_IN_FORCE_SQL})
           LEFT JOIN (SELECT DISTINCT * FROM cxp_det_pag_abonos) USING (enab_id)
           GROUP BY ALL) p USING (enpo_id, emp_id)
WHERE emp_id IS NOT NULL AND enpo_fecha <= {CUTOFF}
"""

DROPPED_DOCUMENTS_SQL = f"""
SELECT * FROM (
    SELECT tipo_mov, documento_id, h.emp_id, h.pro_id,
           CASE WHEN e.emp_id IS NULL THEN 'company'
                WHEN c.ciu_id IS NULL THEN 'city'
                WHEN d.dep_id IS NULL THEN 'department'
                WHEN t.tpdc_id IS NULL THEN 'type'
                WHEN v.pro_id IS NULL THEN 'vendor'
                WHEN p.ent_id IS NULL THEN 'entity'
                WHEN if(tipo_mov = 'C', documento_id IN (SELECT cgpr_id FROM cxp_cuo_cargos),
                        documento_id IN (SELECT enab_id FROM cxp_det_pag_abonos)) IS NOT TRUE
                    THEN 'no_lines'
                WHEN dated IS NULL THEN 'no_date' END AS reason
    FROM ({HEADERS_SQL}) h
    LEFT JOIN gen_empresas e ON e.emp_id = h.emp_id
    LEFT JOIN gen_ciudades c ON c.ciu_id = e.ciu_id
    LEFT JOIN gen_deptos d ON d.dep_id = c.dep_id
    LEFT JOIN cxp_tip_documentos t ON t.tpdc_id = h.tpdc_id
    LEFT JOIN gen_proveedores v ON v.pro_id = h.pro_id
    LEFT JOIN gen_entidades p ON p.ent_id = v.ent_id)
WHERE reason IS NOT NULL
"""

BROKEN_REFERENCES_SQL = "UNION ALL".join(f"""
SELECT '{table}' AS child_table, '{column}' AS child_column, count(*) AS row_count,
       count(*) - count(c.{column}) AS null_rows,
       count(c.{column}) - count(p.{column}) AS orphan_rows,
       count(DISTINCT c.{column}) - count(DISTINCT p.{column}) AS orphan_ids
FROM {table} c LEFT JOIN {PARENT_TABLE_BY_KEY[column]} p ON p.{column} = c.{column}
""" for table, columns in FOREIGN_KEYS.items() for column in columns)

REPEAT_DISTORTION_SQL = f"""
SELECT emp_id,
       (SELECT count(*) FROM cxp_configuraciones c WHERE c.emp_id = e.emp_id) AS configuration_rows,
       coalesce(raw.balance, 0) AS reported, coalesce(clean.balance, 0) AS repaired,
       reported - repaired AS distortion
FROM gen_empresas e
LEFT JOIN (SELECT emp_id, sum(saldo_aplicado) AS balance
           FROM ({AGEING_ALL_COMPANIES_SQL}) GROUP BY ALL) raw USING (emp_id)
LEFT JOIN (SELECT emp_id, sum(saldo_aplicado) AS balance
           FROM ({AGEING_WITHOUT_REPEATS_SQL}) GROUP BY ALL) clean USING (emp_id)
"""

DUPLICATE_INVOICES_SQL = """
SELECT cgpr_id, emp_id, pro_id,
       first_value(cgpr_id) OVER (invoice ORDER BY bit_creado NULLS LAST, cgpr_id) AS first_cgpr_id,
       count(*) OVER invoice AS copies
FROM cxp_cargos_prov
WHERE emp_id IS NOT NULL AND pro_id IS NOT NULL AND cgpr_correlativo IS NOT NULL
WINDOW invoice AS (
    PARTITION BY emp_id, pro_id, cgpr_correlativo, upper(trim(coalesce(cgpr_serie, ''), ' ')))
QUALIFY copies > 1
"""

SUSPECTED_DUPLICATE_INVOICES_SQL = """
SELECT cgpr_id, lag(cgpr_id) OVER alike AS earlier_cgpr_id, emp_id, pro_id, total,
       (cgpr_fecha::DATE - lag(cgpr_fecha::DATE) OVER alike)::INT AS days_apart,
       coalesce(cgpr_correlativo = lag(cgpr_correlativo) OVER alike, false) AS same_number
FROM cxp_cargos_prov
JOIN (SELECT cgpr_id, sum(coalesce(ctcg_val_capital, 0) + coalesce(ctcg_iva_capital, 0)) AS total
      FROM cxp_cuo_cargos GROUP BY ALL) USING (cgpr_id)
WHERE total > 0 AND COLUMNS(['emp_id', 'pro_id', 'mon_id', 'cgpr_fecha']) IS NOT NULL
WINDOW alike AS (PARTITION BY emp_id, pro_id, mon_id, total ORDER BY cgpr_fecha, cgpr_id)
QUALIFY days_apart <= 10
"""

EXCHANGE_RATE_OUTLIERS_SQL = """
WITH rated AS (
    SELECT cgpr_id, emp_id, cgpr_tasa_cambio AS rate, date_trunc('month', cgpr_fecha) AS period
    FROM cxp_cargos_prov WHERE emp_id IS NOT NULL AND cgpr_fecha IS NOT NULL)
SELECT cgpr_id, emp_id, rate, usual_rate,
       CASE WHEN rate IS NULL THEN 'missing' WHEN rate <= 0 THEN 'not_positive'
            WHEN 20 * abs(rate - usual_rate) > usual_rate THEN 'far' END AS reason
FROM rated
LEFT JOIN (SELECT emp_id, period, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS usual_rate
           FROM rated WHERE rate > 0 GROUP BY ALL) USING (emp_id, period)
WHERE reason IS NOT NULL
"""

OVERPAID_INSTALLMENTS_SQL = f"""
SELECT ctcg_id, s.emp_id, s.pro_id, amount, paid, paid - amount AS excess,
       count(DISTINCT enab_id) AS payment_count,
       count(DISTINCT (enab_id, dtpa_val_pagado)) FILTER (dtpa_val_pagado > 0)
           > count(DISTINCT dtpa_val_pagado) FILTER (dtpa_val_pagado > 0) AS paid_twice
FROM ({INSTALLMENT_SETTLEMENT_SQL}) s JOIN ({LINES_IN_FORCE_SQL}) USING (ctcg_id)
WHERE paid > amount AND enab_fecha IS NOT NULL GROUP BY ALL
"""

MISAPPLIED_PAYMENTS_SQL = f"""
SELECT dtpa_id, enab_id, cgpr_id, dtpa_val_pagado::DECIMAL(38, 2) AS amount,
       coalesce(p.emp_id <> c.emp_id, false) AS other_company,
       coalesce(p.pro_id <> c.pro_id, false) AS other_vendor,
       coalesce(p.mon_id <> c.mon_id, false) AS other_currency,
       coalesce(enab_fecha::DATE < cgpr_fecha::DATE, false) AS before_charge
FROM ({LINES_IN_FORCE_SQL}) p JOIN cxp_cuo_cargos USING (ctcg_id)
JOIN cxp_cargos_prov c USING (cgpr_id)
WHERE other_company OR other_vendor OR other_currency OR before_charge
"""

PAYMENT_NUMBER_GAPS_SQL = """
WITH used AS (
    SELECT emp_id, tpdc_id, coalesce(enab_serie, '') AS serie, enab_correlativo AS n,
           count(*) AS uses
    FROM cxp_enc_abonos
    WHERE emp_id IS NOT NULL AND tpdc_id IS NOT NULL AND enab_correlativo IS NOT NULL GROUP BY ALL)
SELECT emp_id, tpdc_id, serie, n + 1 AS first_number, following_n - 1 AS last_number,
       'gap' AS finding, 0::BIGINT AS payment_count
FROM (SELECT *, lead(n) OVER (PARTITION BY emp_id, tpdc_id, serie ORDER BY n) AS following_n
      FROM used)
WHERE following_n - 1 > n
UNION ALL
SELECT emp_id, tpdc_id, serie, n, n, 'reused', uses FROM used WHERE uses > 1
"""

MONETARY_UNIT_SAMPLE_SQL = f"""
SELECT cuota_id, emp_id, codigo_proveedor, open_balance, count(*)::INT AS hits
FROM (SELECT *, sum(open_balance) OVER (PARTITION BY emp_id ORDER BY cuota_id) AS so_far,
             sum(open_balance) OVER (PARTITION BY emp_id) AS whole
      FROM ({OPEN_INSTALLMENTS_SQL})),
     range(1, 200, 2) points(half_percent)
WHERE half_percent * whole > 200 * (so_far - open_balance) AND half_percent * whole <= 200 * so_far
GROUP BY ALL
"""

VOIDED_PAYMENTS_NOT_REISSUED_SQL = f"""
WITH voided AS (
    SELECT DISTINCT dtpa_id, enab_id, ctcg_id, emp_id, pro_id, enab_fecha AS issued_at,
           dtpa_val_pagado::DECIMAL(38, 2) AS amount
    FROM cxp_det_pag_abonos JOIN cxp_enc_abonos USING (enab_id)
    WHERE enab_anulado = 1 AND ctcg_id IS NOT NULL)
FROM (SELECT v.*, max(enab_fecha) AS last_paid_at,
             coalesce(sum(dtpa_val_pagado) FILTER (
                 issued_at IS NULL OR enab_fecha::DATE >= issued_at::DATE), 0) AS paid_since,
             max(i.amount) - coalesce(sum(dtpa_val_pagado), 0) AS open_balance
      FROM voided v LEFT JOIN ({LINES_IN_FORCE_SQL}) p ON p.ctcg_id = v.ctcg_id
      LEFT JOIN ({INSTALLMENT_VALUES_SQL}) i ON i.ctcg_id = v.ctcg_id GROUP BY ALL)
WHERE paid_since < amount AND coalesce(open_balance > 0, true)
"""

DORMANT_VENDOR_CHARGES_SQL = """
SELECT cgpr_id, emp_id, pro_id, cgpr_fecha,
       lag(cgpr_fecha) OVER (PARTITION BY emp_id, pro_id ORDER BY cgpr_fecha, cgpr_id)
           AS last_charged_at,
       (cgpr_fecha::DATE - last_charged_at::DATE)::INT AS days_quiet
FROM cxp_cargos_prov WHERE emp_id IS NOT NULL AND pro_id IS NOT NULL
QUALIFY days_quiet > 180
"""

FIRST_DIGIT_FREQUENCIES_SQL = """
SELECT emp_id, digit, count(*) FILTER (left(cents::VARCHAR, 1) = digit::VARCHAR) AS charge_count,
       charge_count / count(*) AS share, log10((digit + 1) / digit) AS expected,
       (charge_count - count(*) * expected) / sqrt(count(*) * expected * (1 - expected)) AS z_score
FROM (SELECT emp_id, cgpr_id,
             sum(100 * (coalesce(ctcg_val_capital, 0) + coalesce(ctcg_iva_capital, 0)))::HUGEINT
                 AS cents
      FROM cxp_cargos_prov JOIN cxp_cuo_cargos USING (cgpr_id) GROUP BY ALL),
     (SELECT range::INT AS digit FROM range(1, 10))
WHERE emp_id IS NOT NULL AND cents > 0 GROUP BY emp_id, digit
"""

JOURNAL_PERIOD_MISMATCHES_SQL = """
SELECT enpo_id, emp_id, enpo_fecha AS fecha, nullif(enpo_mes_anio, '') AS stated_period,
       strftime(enpo_fecha, '%m/%Y') AS dated_period
FROM con_enc_polizas WHERE coalesce(enpo_mes_anio, '') <> dated_period
"""

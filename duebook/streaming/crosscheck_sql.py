"""DuckDB reference queries for the final output of each streaming job, used in tests."""

from __future__ import annotations

from duebook.plans.crosscheck_sql import (
    AGEING_MOVEMENTS_SQL,
    INSTALLMENT_VALUES_SQL,
    LINES_IN_FORCE_SQL,
)

STREAM_PAYMENT_REGISTER_SQL = f"""
SELECT dtpa_id, enab_id, ctcg_id, emp_id, pro_id,
       concat(enab_serie, coalesce(enab_correlativo, 0)) AS documento, enab_fecha AS paid_at,
       dtpa_val_pagado::DECIMAL(38, 2) AS paid_local,
       dtpa_val_pagado_ext::DECIMAL(38, 2) AS paid_foreign
FROM ({LINES_IN_FORCE_SQL})
"""

STREAM_INSTALLMENT_BALANCES_SQL = f"""
SELECT ctcg_id, line_count, paid, last_paid_at, amount - paid AS balance,
       coalesce(['overpaid', 'settled', 'open'][sign(amount - paid) + 2], 'unvalued') AS status
FROM (SELECT ctcg_id, count(*) AS line_count, coalesce(sum(dtpa_val_pagado), 0) AS paid,
             max(enab_fecha) AS last_paid_at
      FROM ({LINES_IN_FORCE_SQL}) WHERE ctcg_id IS NOT NULL GROUP BY ALL)
LEFT JOIN ({INSTALLMENT_VALUES_SQL}) USING (ctcg_id)
"""

STREAM_VENDOR_AGEING_SQL = f"""
SELECT emp_id, codigo_proveedor, coalesce(sum(valor + pagado) FILTER (dias < 0), 0) AS overdue,
       coalesce(sum(valor + pagado) FILTER (dias >= 0), 0) AS not_due, sum(debitos) AS unapplied
FROM ({AGEING_MOVEMENTS_SQL}) GROUP BY ALL
"""

STREAM_DAILY_CHARGE_INTAKE_SQL = """
SELECT emp_id, bit_creado::DATE AS entry_day, count(*) AS charge_count,
       count(*) FILTER (cgpr_fecha < date_trunc('month', bit_creado)) AS backdated,
       count(*) - count(enpo_id) AS without_journal, min(cgpr_fecha) AS oldest_document
FROM cxp_cargos_prov WHERE emp_id IS NOT NULL AND bit_creado IS NOT NULL GROUP BY ALL
"""

STREAM_DUPLICATE_INVOICE_ALERTS_SQL = """
SELECT emp_id, pro_id, upper(trim(coalesce(cgpr_serie, ''), ' ')) AS serie, cgpr_correlativo,
       count(*) AS copies, min(cgpr_id) AS lowest_cgpr_id, max(cgpr_id) AS highest_cgpr_id
FROM cxp_cargos_prov
WHERE emp_id IS NOT NULL AND pro_id IS NOT NULL AND cgpr_correlativo IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

STREAM_POSTING_DEADLINE_SQL = """
SELECT cgpr_id, c.emp_id, bit_creado AS entered_at, enpo_fecha AS posted_at,
       enpo_fecha IS NOT NULL AS in_time
FROM cxp_cargos_prov c
LEFT JOIN con_enc_polizas j ON j.enpo_id = c.enpo_id AND j.emp_id = c.emp_id
     AND enpo_fecha BETWEEN bit_creado - INTERVAL 31 DAY AND bit_creado + INTERVAL 7 DAY
WHERE bit_creado IS NOT NULL
"""

"""DuckDB reference queries for testing the treasury jobs with their default arguments."""

from __future__ import annotations

from duebook.plans.crosscheck_sql import (
    AGEING_MOVEMENTS_SQL,
    CUTOFF,
    LINES_IN_FORCE_SQL,
    OPEN_INSTALLMENTS_SQL,
    build_movements_sql,
)

CASH_REQUIREMENTS_SQL = f"""
SELECT *, sum(amount) OVER (PARTITION BY emp_id, moneda_id ORDER BY week_no) AS cumulative
FROM (SELECT emp_id, moneda_id, greatest(floor(dias / 7) + 1, 0)::INT AS week_no,
             count(*) AS installments, count(DISTINCT codigo_proveedor) AS vendor_count,
             sum(open_balance) AS amount
      FROM ({OPEN_INSTALLMENTS_SQL}) WHERE dias IS NOT NULL GROUP BY ALL)
"""

PAYMENT_RUN_PROPOSAL_SQL = f"""
SELECT cuota_id, emp_id, codigo_proveedor, fecha_pago, open_balance,
       least(open_balance, budget - spent)::DECIMAL(38, 2) AS proposed
FROM (SELECT *,
             ((sum(open_balance) OVER (PARTITION BY emp_id) * 100)::HUGEINT // 2) * 0.01 AS budget,
             sum(open_balance) OVER (PARTITION BY emp_id ORDER BY fecha_pago, cuota_id)
                 - open_balance AS spent
      FROM ({OPEN_INSTALLMENTS_SQL}) WHERE fecha_pago < DATE '2024-10-15')
WHERE spent < budget
"""

_CREDITS_SQL = f"""
SELECT emp_id, codigo_proveedor, documento_id AS enab_id, fecha, -sum(debitos) AS amount
FROM ({AGEING_MOVEMENTS_SQL}) WHERE origin <> 'installment' GROUP BY ALL HAVING sum(debitos) < 0
"""

DEBIT_APPLICATION_FIFO_SQL = f"""
SELECT emp_id, codigo_proveedor, enab_id, cuota_id,
       least(credited, owed) - greatest(credited - amount, owed - open_balance) AS applied
FROM (SELECT *, sum(amount) OVER (
          PARTITION BY emp_id, codigo_proveedor ORDER BY fecha, enab_id) AS credited
      FROM ({_CREDITS_SQL}))
JOIN (SELECT *, sum(open_balance) OVER (
          PARTITION BY emp_id, codigo_proveedor ORDER BY fecha_pago NULLS LAST, cuota_id) AS owed
      FROM ({OPEN_INSTALLMENTS_SQL})) USING (emp_id, codigo_proveedor)
WHERE applied > 0
"""

DEBIT_EXACT_MATCHES_SQL = f"""
SELECT emp_id, codigo_proveedor, enab_id, cuota_id, amount
FROM (SELECT *, row_number() OVER (
          PARTITION BY emp_id, codigo_proveedor, amount ORDER BY fecha, enab_id) AS turn
      FROM ({_CREDITS_SQL}))
JOIN (SELECT *, open_balance AS amount, row_number() OVER (
          PARTITION BY emp_id, codigo_proveedor, open_balance
          ORDER BY fecha_pago NULLS LAST, cuota_id) AS turn
      FROM ({OPEN_INSTALLMENTS_SQL})) USING (emp_id, codigo_proveedor, amount, turn)
"""

_DELAYS_SQL = f"""
SELECT *, (enab_fecha::DATE - ctcg_fecha::DATE)::INT AS delay
FROM ({LINES_IN_FORCE_SQL}) JOIN cxp_cuo_cargos USING (ctcg_id)
WHERE emp_id IS NOT NULL AND delay IS NOT NULL
"""

PAYMENT_TIMELINESS_SQL = f"""
SELECT emp_id, pro_id, year(enab_fecha)::INT AS paid_year, count(*) AS line_count,
       sum(dtpa_val_pagado) AS paid, avg((delay <= 0)::INT) AS on_time_share,
       sum(dtpa_val_pagado::DECIMAL(28, 2) * delay) / sum(dtpa_val_pagado) AS weighted_delay,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay
FROM ({_DELAYS_SQL}) WHERE pro_id IS NOT NULL AND dtpa_val_pagado > 0 GROUP BY ALL
"""

APPROX_PAYMENT_DELAY_QUANTILES_SQL = f"""
SELECT emp_id, date_trunc('quarter', enab_fecha)::DATE AS quarter_start, count(*) AS line_count,
       list(delay ORDER BY delay)[(count(*) * 50 + 99) // 100] AS p50,
       list(delay ORDER BY delay)[(count(*) * 90 + 99) // 100] AS p90,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100] AS p99
FROM ({_DELAYS_SQL}) GROUP BY ALL
"""

CURRENCY_REVALUATION_SQL = f"""
SELECT cuota_id, l.emp_id, l.codigo_proveedor, f.valor + f.pagado AS foreign_balance,
       l.valor + l.pagado AS booked, closing_rate,
       round(foreign_balance * closing_rate, 2)::DECIMAL(38, 2) AS revalued,
       revalued - booked AS difference
FROM ({AGEING_MOVEMENTS_SQL}) l
JOIN gen_empresas e USING (emp_id)
LEFT JOIN (SELECT emp_id, last(cgpr_tasa_cambio ORDER BY cgpr_fecha, cgpr_id) AS closing_rate
           FROM cxp_cargos_prov WHERE cgpr_tasa_cambio > 0 AND cgpr_fecha <= {CUTOFF}
           GROUP BY ALL) USING (emp_id)
JOIN ({build_movements_sql(currency=1)}) f USING (cuota_id)
WHERE l.moneda_id <> e.mon_id AND booked IS NOT NULL AND foreign_balance > 0
"""

REALIZED_EXCHANGE_DIFFERENCES_SQL = f"""
SELECT emp_id, month_start, mon_id, count(*) AS line_count, sum(greatest(difference, 0)) AS losses,
       sum(greatest(-difference, 0)) AS gains, sum(difference) AS net_loss
FROM (SELECT emp_id, date_trunc('month', enab_fecha)::DATE AS month_start, c.mon_id,
             dtpa_val_pagado - round(dtpa_val_pagado_ext::DECIMAL(19, 2) * cgpr_tasa_cambio, 2)
                 AS difference
      FROM ({LINES_IN_FORCE_SQL}) JOIN cxp_cuo_cargos USING (ctcg_id)
      JOIN cxp_cargos_prov c USING (cgpr_id, emp_id) JOIN gen_empresas e USING (emp_id)
      WHERE c.mon_id <> e.mon_id)
WHERE difference IS NOT NULL AND month_start IS NOT NULL GROUP BY ALL
"""

INTERCOMPANY_PAYMENTS_SQL = f"""
SELECT p.emp_id, c.emp_id AS charge_emp_id, date_trunc('month', enab_fecha)::DATE AS month_start,
       count(*) AS line_count, coalesce(sum(dtpa_val_pagado), 0) AS paid_local,
       coalesce(sum(dtpa_val_pagado_ext), 0) AS paid_foreign
FROM ({LINES_IN_FORCE_SQL}) p JOIN cxp_cuo_cargos USING (ctcg_id)
JOIN cxp_cargos_prov c USING (cgpr_id)
WHERE p.emp_id <> c.emp_id GROUP BY ALL
"""

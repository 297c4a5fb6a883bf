"""DuckDB reference queries for testing the close jobs with their default arguments."""

from __future__ import annotations

from calendar import monthrange

from duebook.controls.crosscheck_sql import (
    DROPPED_DOCUMENTS_SQL,
    UNPOSTED_DOCUMENTS_SQL,
)
from duebook.plans.crosscheck_sql import (
    AGEING_ALL_COMPANIES_SQL,
    AGEING_MOVEMENTS_SQL,
    AMOUNT_SUMS,
    build_ageing_sql,
    build_ledger_sql,
)

AGEING_MONTH_END_SNAPSHOTS_SQL = "UNION ALL".join(
    f"""
SELECT DATE '{day}' AS cutoff_day, emp_id, codigo_proveedor, count(*) AS report_rows, {AMOUNT_SUMS}
FROM ({build_ageing_sql(f"TIMESTAMP '{day}'")}) GROUP BY ALL
"""
    for day in (
        f"2024-{month:02}-{monthrange(2024, month)[1]}" for month in range(1, 13)
    )
)

AGEING_REPORT_REFRESH_SQL = f"""
WITH august AS MATERIALIZED ({build_ageing_sql("TIMESTAMP '2024-08-31'")}),
september AS MATERIALIZED ({AGEING_ALL_COMPANIES_SQL})
SELECT emp_id, codigo_proveedor, tipo_docto, ingreso_orden, documento, fecha,
       if(count(*) = 2, 'update', min(kind)) AS change_kind,
       max(saldo_aplicado) FILTER (kind = 'delete') AS old_balance,
       max(saldo_aplicado) FILTER (kind = 'insert') AS new_balance
FROM (SELECT *, 'delete' AS kind FROM (FROM august EXCEPT FROM september)
      UNION ALL
      SELECT *, 'insert' FROM (FROM september EXCEPT FROM august))
GROUP BY ALL
"""

VENDOR_BALANCE_UPSERT_SQL = f"""
SELECT emp_id, codigo_proveedor,
       coalesce(sum(valor) FILTER (tipo_mov = 'C'), 0) AS charged,
       coalesce(sum(valor) FILTER (tipo_mov = 'A'), 0) AS paid,
       charged - paid AS balance, count(*) AS ledger_rows,
       CASE WHEN max(entered) >= DATE '2024-09-01' THEN 3
            WHEN max(entered) >= DATE '2024-08-01' THEN 2 ELSE 1 END AS last_batch
FROM ({build_ledger_sql(also=("entered",))}) GROUP BY emp_id, codigo_proveedor
"""

PERIOD_CLOSE_SQL = f"""
WITH hidden AS (
    SELECT emp_id, -sum(pagado) AS hidden FROM ({AGEING_MOVEMENTS_SQL})
    GROUP BY emp_id, codigo_proveedor, tipo_docto_id, ingreso_orden, documento, fecha
    HAVING count(valor) = 0),
facts AS (
    FROM hidden
    UNION ALL BY NAME SELECT emp_id, reason AS why_dropped FROM ({DROPPED_DOCUMENTS_SQL})
    UNION ALL BY NAME SELECT emp_id, reason AS why_unposted FROM ({UNPOSTED_DOCUMENTS_SQL})
    UNION ALL BY NAME SELECT emp_id, tipo_mov, valor FROM ({build_ledger_sql()})
    UNION ALL BY NAME SELECT emp_id, saldo_aplicado FROM ({AGEING_ALL_COMPANIES_SQL}))
SELECT emp_id, count(why_dropped) AS dropped, count(why_unposted) AS unposted,
       count(tipo_mov) AS ledger_rows,
       coalesce(sum(if(tipo_mov = 'C', valor, -valor)), 0) AS ledger_balance,
       count(saldo_aplicado) AS report_rows, coalesce(sum(saldo_aplicado), 0) AS report_balance,
       coalesce(sum(hidden), 0) AS hidden_paid,
       report_balance - ledger_balance - hidden_paid AS unexplained,
       if(ledger_rows = 0, 'empty', if(unexplained = 0, 'published', 'held')) AS status
FROM gen_empresas LEFT JOIN facts USING (emp_id) GROUP BY emp_id
"""

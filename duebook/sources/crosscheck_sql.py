"""DuckDB reference query for testing the validated load."""

from __future__ import annotations


def _build_orphan_predicate(column: str, parent_table: str) -> str:
    return f"({column} IS NOT NULL AND {column} NOT IN (SELECT p.{column} FROM {parent_table} p))"


def _build_header_outcomes_sql(table: str, date_column: str) -> str:
    return f"""
SELECT '{table}' AS source_table,
       CASE WHEN emp_id IS NULL OR pro_id IS NULL OR tpdc_id IS NULL OR mon_id IS NULL
                 OR {date_column} IS NULL THEN 'missing'
            WHEN {_build_orphan_predicate("emp_id", "gen_empresas")} OR {_build_orphan_predicate("pro_id", "gen_proveedores")}
                 OR {_build_orphan_predicate("tpdc_id", "cxp_tip_documentos")} THEN 'orphan'
            ELSE 'accepted' END AS outcome
FROM {table}
"""


SOURCE_VALIDATED_LOAD_SQL = f"""
SELECT source_table, outcome, count(*) AS row_count
FROM ({_build_header_outcomes_sql("cxp_cargos_prov", "cgpr_fecha")}
      UNION ALL {_build_header_outcomes_sql("cxp_enc_abonos", "enab_fecha")}
      UNION ALL
      SELECT 'cxp_cuo_cargos',
             CASE WHEN cgpr_id IS NULL OR ctcg_fecha IS NULL
                       OR ctcg_val_capital + ctcg_iva_capital IS NULL THEN 'missing'
                  WHEN {_build_orphan_predicate("cgpr_id", "cxp_cargos_prov")} THEN 'orphan' ELSE 'accepted' END
      FROM cxp_cuo_cargos
      UNION ALL
      SELECT 'cxp_det_pag_abonos',
             CASE WHEN row_number() OVER (PARTITION BY dtpa_id) > 1 THEN 'repeat'
                  WHEN enab_id IS NULL OR dtpa_val_pagado IS NULL THEN 'missing'
                  WHEN {_build_orphan_predicate("enab_id", "cxp_enc_abonos")}
                       OR {_build_orphan_predicate("ctcg_id", "cxp_cuo_cargos")} THEN 'orphan' ELSE 'accepted' END
      FROM cxp_det_pag_abonos)
GROUP BY ALL
"""

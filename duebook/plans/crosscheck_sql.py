"""DuckDB reference queries for the accounting rules, used to build the jobs' cross-checks.

They define each result as literally as possible, keeping duplicates as separate rows, and share
no logic with the Spark plans. Only tests run them.
"""

from __future__ import annotations

CUTOFF = "TIMESTAMP '2024-09-30'"

# Bucket names with their minimum and maximum days until the due date.
_BOUNDED_BUCKETS = {
    "vencido": {
        "30": (-30, -1),
        "60": (-60, -31),
        "90": (-90, -61),
        "120": (-120, -91),
    },
    "vencer": {"30": (0, 30), "60": (31, 60), "90": (61, 90), "120": (91, 120)},
}
_OPEN_BUCKETS = {
    "vencido": {"mas": "dias < -120", "total": "dias < 0"},
    "vencer": {"mas": "dias > 120", "total": "dias >= 0"},
}
_BUCKET_CONDITIONS = {
    f"{prefix}_{name}": condition
    for prefix, ranges in _BOUNDED_BUCKETS.items()
    for name, condition in (
        {
            name: f"dias >= {low} AND dias <= {high}"
            for name, (low, high) in ranges.items()
        }
        | _OPEN_BUCKETS[prefix]
    ).items()
}
AMOUNT_SUMS = ", ".join(
    f"sum({name}) AS {name}"
    for name in (*_BUCKET_CONDITIONS, "saldo", "debito_por_aplicar", "saldo_aplicado")
)

COMPANY_CONTEXT_SQL = """
SELECT emp_id, mon_id AS moneda_id, mon_id_e AS moneda_ext_id, pais_id,
       coalesce(tpdc_car_dif_cam_id, 0) AS tipo_cargodif
FROM gen_empresas JOIN gen_ciudades USING (ciu_id) JOIN gen_deptos USING (dep_id)
LEFT JOIN cxp_configuraciones USING (emp_id)
"""

VENDOR_LOCALITY_SQL = f"""
SELECT c.emp_id, v.pro_id AS codigo_proveedor,
       nullif(if(ent_genero = 0, coalesce(nullif(ent_apellido1, ''), ent_nombre1),
                 concat(repeat(ent_apellido1, 2), ent_nombre1, ent_nombre2)), '') AS proveedor,
       2 - CAST(v.pais_id = c.pais_id AS INT) AS localidad
FROM ({COMPANY_CONTEXT_SQL}) c, gen_proveedores v JOIN gen_entidades USING (ent_id)
"""

CHARGE_VALUATION_SQL = f"""
WITH priced AS (
    SELECT *, CAST(ctcg_val_capital + ctcg_iva_capital AS DECIMAL(19, 2)) AS gross,
           coalesce(mon_id = moneda_id, false) AS is_local,
           coalesce(mon_id = moneda_ext_id, false) AS is_foreign,
           tpdc_id IS DISTINCT FROM tipo_cargodif AS ordinary
    FROM cxp_cuo_cargos JOIN cxp_cargos_prov USING (cgpr_id)
    JOIN ({COMPANY_CONTEXT_SQL}) USING (emp_id))
SELECT ctcg_id, cgpr_id, emp_id, tipo_cargodif,
       CAST(if(is_local, gross, round(gross * cgpr_tasa_cambio * cgpr_tasa_ext, 2))
            * CAST(ordinary OR is_local AS INT) AS DECIMAL(38, 2)) AS valor_local,
       CAST(round(gross * cgpr_tasa_ext, 2)
            * CAST(ordinary OR is_foreign AS INT) AS DECIMAL(38, 2)) AS valor_ext
FROM priced
"""

INSTALLMENT_VALUES_SQL = f"""
SELECT ctcg_id, cgpr_id, max(valor_local) AS amount FROM ({CHARGE_VALUATION_SQL}) GROUP BY ALL
"""

PAYMENTS_IN_FORCE_SQL = (
    "SELECT * FROM cxp_enc_abonos WHERE enab_aplicado = 1 AND enab_anulado = 0"
)

LINES_IN_FORCE_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM cxp_det_pag_abonos)
JOIN ({PAYMENTS_IN_FORCE_SQL}) USING (enab_id)
"""

HEADERS_SQL = f"""
SELECT 'C' AS tipo_mov, cgpr_id AS documento_id, emp_id, pro_id, tpdc_id, mon_id, enpo_id,
       concat(cgpr_serie, coalesce(cgpr_correlativo, 0)) AS documento,
       nullif(cgpr_ing_bodega, '') AS ingreso_orden, cgpr_fecha AS dated, bit_creado AS entered
FROM cxp_cargos_prov
UNION ALL
SELECT 'A', enab_id, emp_id, pro_id, tpdc_id, mon_id, enpo_id,
       concat(enab_serie, coalesce(enab_correlativo, 0)), NULL, enab_fecha, enab_fecha_crea
FROM ({PAYMENTS_IN_FORCE_SQL})
"""

INSTALLMENT_SETTLEMENT_SQL = f"""
WITH progress AS (
    SELECT ctcg_id, enab_fecha::DATE AS paid_day, dtpa_val_pagado,
           sum(dtpa_val_pagado) OVER (PARTITION BY ctcg_id ORDER BY enab_fecha::DATE) AS so_far
    FROM ({LINES_IN_FORCE_SQL}) WHERE enab_fecha IS NOT NULL)
SELECT *, CAST(settled_day - due_day AS INT) AS days_late
FROM (SELECT ctcg_id, emp_id, pro_id, ctcg_fecha::DATE AS due_day, amount,
             coalesce(sum(dtpa_val_pagado), 0) AS paid,
             min(paid_day) FILTER (so_far >= amount) AS settled_day
      FROM ({INSTALLMENT_VALUES_SQL}) JOIN cxp_cargos_prov USING (cgpr_id)
      JOIN cxp_cuo_cargos USING (ctcg_id) LEFT JOIN progress USING (ctcg_id)
      WHERE amount > 0 GROUP BY ALL)
"""


def build_ledger_sql(
    cutoff: str = CUTOFF,
    locality: int = 0,
    currency: int = 0,
    date_mode: int = 0,
    only: str = "true",
    journals_of: int | None = None,
    also: tuple[str, ...] = (),
) -> str:
    """Build the ledger query for all companies, with ``emp_id`` and the extra columns in ``also``.

    ``only`` is a predicate on the header ``h``. If ``journals_of`` is set, that company's journal
    dates are shown.
    """
    filter_date = {0: "dated", 1: "entered::DATE", 2: "enpo_fecha"}.get(
        date_mode, "NULL"
    )
    display_date = {0: "dated", 1: "entered"}.get(
        None if journals_of else date_mode, "enpo_fecha"
    )
    value_expr = "valor_ext AS valor" if currency else "valor_local AS valor"
    return f"""
WITH details AS (
    SELECT 'C' AS tipo_mov, v.cgpr_id AS documento_id, ctcg_id, ctcg_fecha, ctcg_num_cuota,
           valor_local, valor_ext, NULL AS pago_id
    FROM ({CHARGE_VALUATION_SQL}) v JOIN cxp_cuo_cargos USING (ctcg_id)
    UNION ALL
    SELECT 'A', enab_id, ctcg_id, NULL, NULL, dtpa_val_pagado, dtpa_val_pagado_ext, dtpa_id
    FROM cxp_det_pag_abonos JOIN cxp_enc_abonos USING (enab_id)
    JOIN ({COMPANY_CONTEXT_SQL}) USING (emp_id))
SELECT h.emp_id, documento_id, codigo_proveedor, proveedor, tpdc_id AS tipo_docto_id,
       nullif(tpdc_descripcion, '') AS tipo_docto, ingreso_orden, documento, mon_id AS moneda_id,
       {display_date} AS fecha, ctcg_fecha AS fecha_pago, tipo_mov, ctcg_id AS cuota_id,
       ctcg_num_cuota AS num_cuota, {", ".join([value_expr, *also])}
FROM ({HEADERS_SQL}) h
JOIN details USING (tipo_mov, documento_id)
JOIN cxp_tip_documentos USING (tpdc_id)
JOIN ({VENDOR_LOCALITY_SQL}) v ON v.emp_id = h.emp_id AND v.codigo_proveedor = h.pro_id
LEFT JOIN (SELECT * FROM con_enc_polizas WHERE enpo_fecha <= {cutoff}) j
       ON j.enpo_id = h.enpo_id AND j.emp_id = {journals_of or "h.emp_id"}
WHERE {filter_date} <= {cutoff} AND {f"localidad = {locality}" if locality else "true"} AND ({only})
"""


def build_movements_sql(cutoff: str = CUTOFF, **options: object) -> str:
    """Build the query for installment balances and debits on top of ``build_ledger_sql``."""
    return f"""
WITH ledger AS MATERIALIZED ({build_ledger_sql(cutoff, **options)}),
owed AS (SELECT * EXCLUDE (tipo_mov) FROM ledger WHERE tipo_mov = 'C'),
paying AS (SELECT * EXCLUDE (tipo_mov) FROM ledger WHERE tipo_mov = 'A'),
met AS (
    SELECT cuota_id, sum(paying.valor) AS paid
    FROM owed JOIN paying USING (emp_id, cuota_id) GROUP BY ALL),
items AS (
    SELECT 'installment' AS origin, owed.* EXCLUDE (valor), max(valor) AS valor,
           -coalesce(paid, 0) AS pagado, 0 AS debitos
    FROM owed LEFT JOIN met USING (cuota_id) GROUP BY ALL
    UNION ALL BY NAME
    SELECT if(cuota_id IS NULL, 'advance', 'unmatched') AS origin, * EXCLUDE (valor, cuota_id),
           0 AS valor, 0 AS pagado, -coalesce(sum(paying.valor), 0) AS debitos
    FROM paying ANTI JOIN owed USING (emp_id, cuota_id) GROUP BY ALL)
SELECT origin, emp_id, codigo_proveedor, proveedor, documento_id, documento, fecha, moneda_id,
       ingreso_orden, tipo_docto_id, tipo_docto, fecha_pago,
       date_diff('microsecond', {cutoff}, fecha_pago) / 86400e6 AS dias,
       cuota_id, valor, pagado, debitos
FROM items
"""


def build_ageing_sql(cutoff: str = CUTOFF, **options: object) -> str:
    """Build the ageing report query on top of ``build_ledger_sql``."""
    bucket_sums = ",\n".join(
        f"coalesce(sum(valor + pagado) FILTER ({condition}), 0) AS {name}"
        for name, condition in _BUCKET_CONDITIONS.items()
    )
    return f"""
SELECT *, saldo + debito_por_aplicar AS saldo_aplicado
FROM (SELECT emp_id, codigo_proveedor, proveedor,
             concat(tipo_docto_id, '-', m.tipo_docto) AS tipo_docto,
             ingreso_orden, documento, fecha, {bucket_sums},
             sum(valor) + sum(pagado) AS saldo, sum(debitos) AS debito_por_aplicar
      FROM ({build_movements_sql(cutoff, **options)}) m GROUP BY ALL)
WHERE saldo + debito_por_aplicar <> 0
"""


LEDGER_ALL_COMPANIES_SQL = build_ledger_sql()

AGEING_ALL_COMPANIES_SQL = build_ageing_sql()

AGEING_MOVEMENTS_SQL = build_movements_sql()

OPEN_INSTALLMENTS_SQL = f"""
SELECT *, valor + pagado AS open_balance FROM ({AGEING_MOVEMENTS_SQL})
WHERE origin = 'installment' AND valor + pagado > 0
"""

AGEING_WITHOUT_REPEATS_SQL = f"""
WITH single_lines AS (SELECT DISTINCT * FROM cxp_det_pag_abonos),
single_settings AS (
    SELECT DISTINCT ON (emp_id) * FROM cxp_configuraciones
    ORDER BY coalesce(tpdc_car_dif_cam_id, 0))
FROM (WITH cxp_det_pag_abonos AS (FROM single_lines), cxp_configuraciones AS (FROM single_settings)
      FROM ({AGEING_ALL_COMPANIES_SQL}))
"""

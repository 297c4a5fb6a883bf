"""Names and declared schemas of the source tables.

The first column is the primary key, except in the settings, which have no key, and in the payment
lines, which may contain duplicates. All other columns are nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

COMPANIES = "gen_empresas"
CITIES = "gen_ciudades"
DEPARTMENTS = "gen_deptos"
SETTINGS = "cxp_configuraciones"
DOCUMENT_TYPES = "cxp_tip_documentos"
PARTIES = "gen_entidades"
VENDORS = "gen_proveedores"
CHARGES = "cxp_cargos_prov"
INSTALLMENTS = "cxp_cuo_cargos"
PAYMENTS = "cxp_enc_abonos"
PAYMENT_LINES = "cxp_det_pag_abonos"
JOURNALS = "con_enc_polizas"

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIMESTAMP = TimestampNTZType()
_MONEY = DecimalType(15, 2)
_RATE = DecimalType(10, 6)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS: dict[str, StructType] = {
    COMPANIES: _build_schema(emp_id=_ID, mon_id=_ID, mon_id_e=_ID, ciu_id=_ID),
    CITIES: _build_schema(ciu_id=_ID, dep_id=_ID),
    DEPARTMENTS: _build_schema(dep_id=_ID, pais_id=_ID),
    SETTINGS: _build_schema(emp_id=_ID, tpdc_car_dif_cam_id=_ID),
    DOCUMENT_TYPES: _build_schema(tpdc_id=_ID, tpdc_descripcion=_TEXT),
    PARTIES: _build_schema(
        ent_id=_ID,
        ent_genero=_INT,
        ent_apellido1=_TEXT,
        ent_nombre1=_TEXT,
        ent_nombre2=_TEXT,
    ),
    VENDORS: _build_schema(pro_id=_ID, ent_id=_ID, pais_id=_ID),
    CHARGES: _build_schema(
        cgpr_id=_ID,
        emp_id=_ID,
        pro_id=_ID,
        tpdc_id=_ID,
        mon_id=_ID,
        enpo_id=_ID,
        cgpr_serie=_TEXT,
        cgpr_correlativo=_ID,
        cgpr_ing_bodega=_TEXT,
        cgpr_fecha=_TIMESTAMP,
        bit_creado=_TIMESTAMP,
        cgpr_tasa_cambio=_RATE,
        cgpr_tasa_ext=_RATE,
    ),
    INSTALLMENTS: _build_schema(
        ctcg_id=_ID,
        cgpr_id=_ID,
        ctcg_fecha=_TIMESTAMP,
        ctcg_num_cuota=_INT,
        ctcg_val_capital=_MONEY,
        ctcg_iva_capital=_MONEY,
    ),
    PAYMENTS: _build_schema(
        enab_id=_ID,
        emp_id=_ID,
        pro_id=_ID,
        tpdc_id=_ID,
        mon_id=_ID,
        enpo_id=_ID,
        enab_serie=_TEXT,
        enab_correlativo=_ID,
        enab_fecha=_TIMESTAMP,
        enab_fecha_crea=_TIMESTAMP,
        enab_aplicado=_INT,
        enab_anulado=_INT,
    ),
    PAYMENT_LINES: _build_schema(
        dtpa_id=_ID,
        enab_id=_ID,
        ctcg_id=_ID,
        dtpa_val_pagado=_MONEY,
        dtpa_val_pagado_ext=_MONEY,
    ),
    JOURNALS: _build_schema(
        enpo_id=_ID,
        emp_id=_ID,
        tppo_id=_ID,
        enpo_poliza=_TEXT,
        enpo_fecha=_TIMESTAMP,
        enpo_mes_anio=_TEXT,
    ),
}


def get_key_column(table: str) -> str:
    """Return the name of a table's key column, which is the first in its schema."""
    return SCHEMAS[table].names[0]


# The parent table that each key column references.
PARENT_TABLE_BY_KEY: dict[str, str] = {
    get_key_column(table): table for table in SCHEMAS if table != SETTINGS
}

# The foreign key columns of each table.
FOREIGN_KEYS: dict[str, tuple[str, ...]] = {
    COMPANIES: ("ciu_id",),
    CITIES: ("dep_id",),
    SETTINGS: ("emp_id",),
    VENDORS: ("ent_id",),
    CHARGES: ("emp_id", "pro_id", "tpdc_id", "enpo_id"),
    INSTALLMENTS: ("cgpr_id",),
    PAYMENTS: ("emp_id", "pro_id", "tpdc_id", "enpo_id"),
    PAYMENT_LINES: ("enab_id", "ctcg_id"),
    JOURNALS: ("emp_id",),
}

"""Declared schemas of the source tables.

Every reader uses these instead of inferring types, so a file that drifts
from the contract fails at read time rather than deep inside a report.
Money is whole pesos (``bigint``); all timestamps are zone-less.
"""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {"long": LongType(), "str": StringType(), "ts": TimestampNTZType()}


def _schema(*columns: str) -> StructType:
    fields = []
    for spec in columns:
        name, kind = spec.split(":")
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    # clinic network
    "bono_consulta": _schema(
        "id_bono:long", "pac_run:long", "rut_med:long", "esp_id:long", "costo:long",
        "fecha_bono:ts", "hr_consulta:str", "fecha_registro:ts",
    ),
    "pagos": _schema(
        "id_pago:long", "id_bono:long", "fecha_pago:ts", "monto:long", "medio_pago:str",
    ),
    "paciente": _schema(
        "pac_run:long", "dv_run:str", "pnombre:str", "snombre:str", "apaterno:str",
        "amaterno:str", "fecha_nacimiento:ts", "sal_id:long",
    ),
    "medico": _schema(
        "rut_med:long", "dv_run:str", "pnombre:str", "apaterno:str", "amaterno:str",
        "uni_id:long", "car_id:long", "sueldo_base:long",
    ),
    "salud": _schema("sal_id:long", "descripcion:str", "tipo_sal_id:str", "sistema_salud:str"),
    "catalogo": _schema("lista:str", "codigo:long", "nombre:str"),
    # card issuer
    "deudor": _schema(
        "numrun:long", "dvrun:str", "pnombre:str", "snombre:str", "appaterno:str",
        "apmaterno:str", "direccion:str", "fono_contacto:long", "fecha_nacimiento:ts",
        "fecha_inscripcion:ts", "cod_ocupacion:long", "cod_tipo_cliente:long",
    ),
    "tarjeta_deudor": _schema(
        "nro_tarjeta:long", "numrun:long", "cupo_disp_compra:long", "fecha_solic_tarjeta:ts",
    ),
    "transaccion_tarjeta_deudor": _schema(
        "nro_transaccion:long", "nro_tarjeta:long", "fecha_transaccion:ts", "id_sucursal:long",
        "monto_total_transaccion:long", "total_cuotas_transaccion:long", "fecha_carga:ts",
    ),
    "cuota_tarjetas": _schema(
        "nro_tarjeta:long", "nro_transaccion:long", "nro_cuota:long", "valor_cuota:long",
        "fecha_venc_cuota:ts",
    ),
    "sucursal": _schema("id_sucursal:long", "direccion:str"),
    "pago_cuota": _schema(
        "id_pago_cuota:long", "nro_tarjeta:long", "nro_transaccion:long", "nro_cuota:long",
        "fecha_pago:ts", "monto:long",
    ),
    # retailer
    "factura": _schema(
        "numfactura:long", "fecha:ts", "rutcliente:str", "neto:long", "iva:long", "total:long",
        "codpago:long",
    ),
    # prescriptions; rx_registros holds twelve tables, each filling its own columns
    "rx_registros": _schema(
        "tabla:str", "codigo:long", "nombre:str", "descripcion:str", "id_region:long", "dosis_recomendada:str",
        "stock:long", "id_tipo_med:long", "precio_unitario:long", "dv:str", "pnombre:str", "snombre:str",
        "ap_paterno:str", "ap_materno:str", "telefono:long", "calle:str", "numero:long", "id_comuna:long",
        "fecha_nacimiento:ts", "id_especialidad:long", "id_receta:long", "fecha_pago:ts", "monto:long",
        "id_banco:long", "id_metodo_pago:long",
    ),
    "rx_receta": _schema(
        "id_receta:long", "fecha_emision:ts", "fecha_vencimiento:ts", "observaciones:str", "rut_pac:long",
        "rut_med:long", "rut_digitador:long", "id_diagnostico:long", "id_tipo_receta:long",
    ),
    "rx_dosis": _schema(
        "id_receta:long", "id_medicamento:long", "unidades_medicamento:long", "frecuencia_dosis:str",
        "dias_tratamiento:long",
    ),
}

CLINIC_TABLES = ("bono_consulta", "pagos", "paciente", "medico", "salud", "catalogo")
CARD_TABLES = ("deudor", "tarjeta_deudor", "cuota_tarjetas", "transaccion_tarjeta_deudor", "sucursal")
RETAIL_TABLES = ("factura",)

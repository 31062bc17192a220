"""Choosing one row per key among re-sent and corrected copies.

Each rule is a total order on the copies of a key; the kept row is the
maximum under that order, computed as ``max(struct(order..., payload...))``
per key. That is one shuffle on the key with a map-side partial aggregate,
so exact re-sends collapse before they are shuffled, and no group is ever
materialized whole (a hot key reduces to one struct per map task).
Struct comparison orders NULL lowest, which is the tie rule the sources use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadra.functions.periods import epoch_micros

_PICK = "_pick"
_LATER_FIRST = "_later_first"


def keep_max(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the greatest row comparing ``order``,
    then every remaining column in table order (NULL lowest)."""
    rest = [c for c in df.columns if c != key and c not in order]
    ranked = F.struct(*[F.col(c) for c in [*order, *rest]])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(ranked).alias(_PICK))
        .select(*[F.col(f"{_PICK}.{c}").alias(c) if c != key else F.col(key) for c in df.columns])
    )


def keep_earliest(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per non-NULL ``key``: the copy with the earliest ``arrival``;
    ties go to the greatest comparing the other columns in table order
    (NULL lowest). A NULL arrival loses to any known one."""
    later_first = F.lit(0) - epoch_micros(arrival)
    rest = [c for c in df.columns if c not in (key, arrival)]
    ranked = F.struct(later_first.alias(_LATER_FIRST), *[F.col(c) for c in [arrival, *rest]])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(ranked).alias(_PICK))
        .select(*[F.col(f"{_PICK}.{c}").alias(c) if c != key else F.col(key) for c in df.columns])
    )


def current_vouchers(bono_consulta: DataFrame) -> DataFrame:
    """Current vouchers: one row per ``id_bono``, its latest registered
    version. Rows without ``id_bono`` or ``fecha_registro`` are left out;
    among versions registered at the same instant the greatest ``costo``,
    then the remaining columns in table order, wins."""
    return keep_max(
        bono_consulta.where(F.col("fecha_registro").isNotNull()),
        "id_bono",
        ["fecha_registro", "costo"],
    )


def first_arrival_transactions(transacciones: DataFrame) -> DataFrame:
    """One card transaction per ``nro_transaccion``: the first copy to
    arrive (earliest ``fecha_carga``)."""
    return keep_earliest(transacciones, "nro_transaccion", "fecha_carga")


def first_registered_vouchers(bono_consulta: DataFrame) -> DataFrame:
    """One voucher per ``id_bono``: its first registered row."""
    return keep_earliest(bono_consulta, "id_bono", "fecha_registro")


def catalog_list(catalogo: DataFrame, lista: str) -> DataFrame:
    """The distinct ``(codigo, nombre)`` rows of one code list."""
    return catalogo.where(F.col("lista") == lista).select("codigo", "nombre").distinct()


def catalog_names(catalogo: DataFrame, lista: str) -> DataFrame:
    """One name per code of a list: the smallest in binary order."""
    return (
        catalogo.where(F.col("lista") == lista)
        .groupBy("codigo")
        .agg(F.min("nombre").alias("nombre"))
    )


def unpaid(vouchers: DataFrame, pagos: DataFrame) -> DataFrame:
    """Vouchers that no payment references (anti join on ``id_bono``).
    A payment of zero or NULL amount still counts as a payment."""
    return vouchers.join(pagos.select("id_bono"), "id_bono", "left_anti")


def with_paid_flag(vouchers: DataFrame, pagos: DataFrame, name: str = "pagado") -> DataFrame:
    """Add a boolean: some payment references the voucher.

    Payments are reduced to their distinct ``id_bono`` before the join, so
    each voucher matches at most one row and keeps its multiplicity."""
    paid = pagos.select("id_bono").where(F.col("id_bono").isNotNull()).distinct()
    paid = paid.withColumn(name, F.lit(True))
    return vouchers.join(paid, "id_bono", "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))

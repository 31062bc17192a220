"""Card issuer reports: holders (deudores), cards, purchases, instalments
and branches.

Instalments repeat a few rows exactly; reports take *instalments*, the
distinct rows, and jobs pass ``instalments_of``, a per-delivery table
written on first use so each delivery is made distinct once.

Purchases are re-sent by the source; every report reads them through the
first-arrival rule (``operators.dedup.first_arrival_transactions``): report
functions take *transactions*, one row per transaction number, and jobs
pass ``transactions_of``, which reads the persisted first-arrival table
when it was derived from the same delivery.
Instalments are read as distinct rows (the feed repeats a few exactly).
"""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions import (
    age_years,
    as_datetime,
    grouped,
    in_year,
    join_words,
    month_start,
    rounded_ratio,
    title_case,
    ts_lit,
)
from cuadra.operators.dedup import catalog_list, catalog_names, first_arrival_transactions
from cuadra.operators.numbering import ascending_nulls_first, continue_numbering, number_rows
from cuadra.sources.tables import Tables, table_path
from cuadra.sources.warehouse import Warehouse, publish_view

# Dependent-worker client type and the occupations of the recent-clients list.
DEPENDENT_WORKER = 10
RECENT_OCCUPATIONS = (13, 18)
# Occupations left out of the debtor analysis.
EXCLUDED_OCCUPATIONS = (3, 8, 9)

ANALYSIS_TABLE = "t_analisis_tarjetas"
ANALYSIS_ORDER = ["nro_tarjeta", "monto_total_transaccion", "nro_transaccion", "direccion"]


def scaled(c, rate: str):
    return F.round(c.cast("decimal(20,0)") * F.lit(Decimal(rate)), 0).cast("bigint")


def _as_of(value) -> datetime:
    return as_datetime(value)


# -- recent clients ----------------------------------------------------------

def mean_joining_year(deudor: DataFrame):
    """Rounded mean joining year of all clients, as a scalar subquery."""
    dated = deudor.where(F.col("fecha_inscripcion").isNotNull())
    return dated.agg(rounded_ratio(F.sum(F.year("fecha_inscripcion")), F.count(F.lit(1)))).scalar()


def recent_clients(deudor: DataFrame, catalogo: DataFrame) -> DataFrame:
    threshold = mean_joining_year(deudor)
    clients = deudor.where(
        (F.col("cod_tipo_cliente") == DEPENDENT_WORKER)
        & F.col("cod_ocupacion").isin(*RECENT_OCCUPATIONS)
        & (F.year("fecha_inscripcion") > threshold)
    )
    occupations = catalog_list(catalogo, "OCUPACION")
    rows = clients.join(occupations, F.col("cod_ocupacion") == F.col("codigo"))
    return rows.select(
        "numrun",
        F.concat(F.lpad(grouped("numrun"), 11, " "), F.lit("-"), F.coalesce("dvrun", F.lit(""))).alias("rut_cliente"),
        title_case(join_words("pnombre", "appaterno")).alias("nombre_cliente"),
        F.upper("nombre").alias("profesion"),
        F.lpad(F.date_format("fecha_inscripcion", "dd-MM-yyyy"), 20, " ").alias("fecha_inscripcion"),
        "direccion",
    ).orderBy("rut_cliente", "numrun", "profesion")


def recent_clients_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return recent_clients(t.deudor, t.catalogo)


# -- credit limit increase ---------------------------------------------------

def credit_limit_increase(
    deudor: DataFrame, tarjeta_deudor: DataFrame, catalogo: DataFrame, as_of: datetime
) -> DataFrame:
    """Cards whose limit reaches the largest limit among last year's cards."""
    largest = (
        tarjeta_deudor.where(in_year("fecha_solic_tarjeta", as_of.year - 1))
        .agg(F.max("cupo_disp_compra"))
        .scalar()
    )
    cards = tarjeta_deudor.where(F.col("cupo_disp_compra") >= largest)
    holders = deudor.select("numrun", "dvrun", "fecha_nacimiento", "cod_tipo_cliente")
    types = catalog_list(catalogo, "TIPO_CLIENTE")
    rows = cards.join(holders, "numrun").join(types, F.col("cod_tipo_cliente") == F.col("codigo"))
    return rows.select(
        "nro_tarjeta",
        F.lpad(F.concat(F.col("numrun").cast("string"), F.lit("-"), F.upper(F.coalesce("dvrun", F.lit("")))), 15, " ").alias(
            "rut_cliente"
        ),
        age_years(ts_lit(as_of), "fecha_nacimiento").alias("edad"),
        F.lpad(F.concat(F.lit("$"), grouped("cupo_disp_compra")), 16, " ").alias("cupo_disponible_compra"),
        F.upper("nombre").alias("tipo_cliente"),
    )


def credit_limit_increase_job(spark, source_dir, as_of=None, warehouse=None):
    t = Tables(spark, source_dir)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    result = credit_limit_increase(t.deudor, t.tarjeta_deudor, t.catalogo, _as_of(as_of))
    return wh.overwrite(result, "clientes_cupo_compra")


# -- debtor analysis -----------------------------------------------------------

def top_card_mean(instalments: DataFrame, tarjeta_deudor: DataFrame):
    """Largest per-card mean instalment value over known cards (scalar)."""
    known = tarjeta_deudor.select("nro_tarjeta")
    per_card = (
        instalments.groupBy("nro_tarjeta")
        .agg(F.avg("valor_cuota").alias("media"))
        .join(known, "nro_tarjeta", "left_semi")
    )
    return per_card.agg(F.max("media")).scalar()


def debtor_analysis(
    deudor: DataFrame,
    tarjeta_deudor: DataFrame,
    instalments: DataFrame,
    catalogo: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Per debtor outside excluded occupations: last year's instalments.

    Instalments due last year are first reduced per (card, instalment
    number), so a card with many purchases contributes a bounded number of
    rows to the joins that follow.
    """
    ceiling = top_card_mean(instalments, tarjeta_deudor)
    excluded = deudor.where(F.col("cod_ocupacion").isin(*EXCLUDED_OCCUPATIONS)).select("numrun")
    occupations = catalog_list(catalogo, "OCUPACION")
    debtors = deudor.join(excluded, "numrun", "left_anti").join(
        occupations, F.col("cod_ocupacion") == F.col("codigo")
    )
    due = (
        instalments.where(in_year("fecha_venc_cuota", as_of.year - 1))
        .groupBy("nro_tarjeta", "nro_cuota")
        .agg(
            F.sum("valor_cuota").alias("suma"),
            F.count("valor_cuota").alias("n"),
            F.min("fecha_venc_cuota").alias("primera"),
        )
    )
    cards = tarjeta_deudor.select("nro_tarjeta", "numrun", "cupo_disp_compra")
    rows = debtors.join(cards, "numrun").join(due, "nro_tarjeta")
    keys = ["numrun", "dvrun", "pnombre", "appaterno", "apmaterno", "fono_contacto", "nombre"]
    per_debtor = rows.groupBy(*keys).agg(
        F.count_distinct("nro_cuota").alias("total_cuotas"),
        F.sum("suma").alias("suma"),
        F.sum("n").alias("n"),
        F.min("primera").alias("fecha_mas_antigua"),
        F.max("cupo_disp_compra").alias("cupo"),
    )
    result = per_debtor.select(
        "numrun",
        F.concat(F.lpad(grouped("numrun"), 11, " "), F.lit("-"), F.coalesce("dvrun", F.lit(""))).alias("rut_deudor"),
        title_case(join_words("pnombre", "appaterno", "apmaterno")).alias("nombre_deudor"),
        F.col("total_cuotas").cast("bigint"),
        rounded_ratio(F.col("suma"), F.col("n")).alias("promedio"),
        "fecha_mas_antigua",
        F.coalesce(F.col("fono_contacto").cast("string"), F.lit("Sin Información")).alias("telefono"),
        F.upper("nombre").alias("ocupacion"),
        F.col("cupo").cast("bigint"),
    )
    return result.where(F.col("promedio") < ceiling)


def debtor_analysis_job(spark, source_dir, as_of=None):
    t = Tables(spark, source_dir)
    instalments = instalments_of(spark, source_dir)
    result = debtor_analysis(t.deudor, t.tarjeta_deudor, instalments, t.catalogo, _as_of(as_of))
    return publish_view(result, "vw_analisis_deudores_periodo")


# -- card transaction analysis ----------------------------------------------------

def adjusted_amount(monto):
    """Band adjustment: 200,000..300,000 +5%, 300,001..500,000 +7%, above
    500,000 unchanged, anything else (and NULL) dropped (NULL)."""
    return (
        F.when(monto.between(200_000, 300_000), scaled(monto, "1.05"))
        .when(monto.between(300_001, 500_000), scaled(monto, "1.07"))
        .when(monto > 500_000, monto)
    )


def analysis_rows(transacciones: DataFrame, sucursal: DataFrame) -> DataFrame:
    """Transactions at branches whose address starts with A, with the
    adjusted amount; not yet numbered. One pass replaces three scans of
    the same join, one per band: the bands are disjoint."""
    txs = transacciones
    branches = sucursal.distinct().where(F.upper("direccion").startswith("A"))
    rows = txs.join(branches, "id_sucursal").withColumn(
        "monto_reajustado", adjusted_amount(F.col("monto_total_transaccion"))
    )
    return rows.where(F.col("monto_reajustado").isNotNull())


def analysis_layout(numbered: DataFrame) -> DataFrame:
    return numbered.select(
        "num_analisis",
        "nro_tarjeta",
        "nro_transaccion",
        F.col("total_cuotas_transaccion").alias("total_cuotas"),
        F.col("monto_total_transaccion").alias("monto_total_transa"),
        F.date_format("fecha_transaccion", "dd/MM/yyyy").alias("fecha_transaccion"),
        title_case("direccion").alias("direccion"),
        "monto_reajustado",
    )


def card_transaction_analysis(transacciones: DataFrame, sucursal: DataFrame) -> DataFrame:
    rows = analysis_rows(transacciones, sucursal)
    numbered = number_rows(rows, ascending_nulls_first(ANALYSIS_ORDER), name="num_analisis")
    return analysis_layout(numbered)


def card_transaction_analysis_job(spark, source_dir, warehouse=None, load_id: str | None = None):
    """Append this run's analysis rows to the analysis table and return them.

    ``load_id`` names the load; repeating a load id replaces that load
    rather than appending it twice. Without one, each call is a new load.
    """

    t = Tables(spark, source_dir)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    result = card_transaction_analysis(transactions_of(spark, source_dir, wh), t.sucursal)
    return wh.append_load(result, ANALYSIS_TABLE, load_id or f"l{uuid.uuid4().hex}")


def append_numbered_batch(wh: Warehouse, table: str, rows: DataFrame, load_id: str) -> DataFrame:
    """Number a batch after the table's current maximum and append it.

    The maximum is read from the loads already in the table (excluding this
    load, so a retried batch gets the same numbers)."""
    if wh.has_load(table, load_id):
        return wh.read_load(table, load_id)
    current_max = None
    if [other for other in wh.load_ids(table) if other != load_id]:
        current_max = wh.read_loads(table).where(F.col("carga") != load_id).agg(F.max("num_analisis")).first()[0]
    numbered = continue_numbering(rows, ascending_nulls_first(ANALYSIS_ORDER), "num_analisis", current_max)
    return wh.append_load(analysis_layout(numbered), table, load_id)


# -- transactions and instalments ------------------------------------------------

UNIQUE_TRANSACTIONS = "transacciones_unicas"


def transaction_dedup_job(spark, source_dir, warehouse=None):
    """Write the first-arrival transactions of this delivery as a table."""

    t = Tables(spark, source_dir)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    delivery = wh.fingerprint(table_path(source_dir, "transaccion_tarjeta_deudor"))
    return wh.derived(UNIQUE_TRANSACTIONS, delivery, lambda: first_arrival_transactions(t.transaccion_tarjeta_deudor))


DISTINCT_INSTALMENTS = "cuotas_distintas"


def instalments_of(spark, source_dir, warehouse=None) -> DataFrame:
    """Distinct instalment rows of a delivery, written once per delivery
    (on first use) and read back by every instalment report."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    delivery = wh.fingerprint(table_path(source_dir, "cuota_tarjetas"))
    return wh.derived(DISTINCT_INSTALMENTS, delivery, lambda: Tables(spark, source_dir).cuota_tarjetas.distinct())


def transactions_of(spark, source_dir, warehouse=None) -> DataFrame:
    """First-arrival transactions of a delivery, written once per delivery."""
    return transaction_dedup_job(spark, source_dir, warehouse)


def instalment_schedule_check(transacciones: DataFrame, cuota_tarjetas: DataFrame) -> DataFrame:
    """Transactions whose instalments are not exactly 1..total_cuotas on
    the transaction's own card."""
    txs = transacciones.select(
        "nro_transaccion", F.col("nro_tarjeta").alias("tarjeta_tx"), "total_cuotas_transaccion"
    )
    per_number = (
        cuota_tarjetas.where(F.col("nro_cuota").isNotNull())
        .groupBy("nro_transaccion", "nro_cuota")
        .agg(F.min("nro_tarjeta").alias("tmin"), F.max("nro_tarjeta").alias("tmax"))
    )
    joined = per_number.join(txs, "nro_transaccion")
    total = F.col("total_cuotas_transaccion")
    in_range = F.col("nro_cuota").between(F.lit(1), total)
    other_card = ~F.col("tmin").eqNullSafe(F.col("tarjeta_tx")) | ~F.col("tmax").eqNullSafe(F.col("tarjeta_tx"))
    per_tx = joined.groupBy("nro_transaccion").agg(
        F.count(F.lit(1)).alias("cuotas_distintas"),
        F.count_if(in_range).alias("en_rango"),
        F.count_if(~in_range).alias("cuotas_sobrantes"),
        F.max(other_card).alias("tarjeta_distinta"),
    )
    rows = txs.join(per_tx, "nro_transaccion", "left")
    expected = F.greatest(F.coalesce(total, F.lit(0)), F.lit(0))
    result = rows.select(
        "nro_transaccion",
        F.col("total_cuotas_transaccion").alias("total_cuotas"),
        F.coalesce("cuotas_distintas", F.lit(0)).cast("bigint").alias("cuotas_distintas"),
        (expected - F.coalesce("en_rango", F.lit(0))).cast("bigint").alias("cuotas_faltantes"),
        F.coalesce("cuotas_sobrantes", F.lit(0)).cast("bigint").alias("cuotas_sobrantes"),
        F.coalesce("tarjeta_distinta", F.lit(False)).alias("tarjeta_distinta"),
    )
    return result.where(
        (F.col("cuotas_faltantes") > 0) | (F.col("cuotas_sobrantes") > 0) | F.col("tarjeta_distinta")
    )


def instalment_schedule_check_job(spark, source_dir):
    t = Tables(spark, source_dir)
    return instalment_schedule_check(transactions_of(spark, source_dir), t.cuota_tarjetas)


def outstanding_card_debt(instalments: DataFrame, tarjeta_deudor: DataFrame, as_of: datetime) -> DataFrame:
    pending = instalments.where(F.col("fecha_venc_cuota") >= ts_lit(as_of))
    per_card = pending.groupBy("nro_tarjeta").agg(
        F.count(F.lit(1)).alias("cuotas_pendientes"),
        F.sum("valor_cuota").alias("deuda_pendiente"),
        F.max("fecha_venc_cuota").alias("ultimo_vencimiento"),
    )
    cards = tarjeta_deudor.select("nro_tarjeta", "numrun", "cupo_disp_compra").dropDuplicates(["nro_tarjeta"])
    return per_card.join(cards, "nro_tarjeta", "left").select(
        "nro_tarjeta",
        "numrun",
        "cuotas_pendientes",
        F.col("deuda_pendiente").cast("bigint"),
        "ultimo_vencimiento",
        "cupo_disp_compra",
    )


def outstanding_card_debt_job(spark, source_dir, as_of=None):
    t = Tables(spark, source_dir)
    return outstanding_card_debt(instalments_of(spark, source_dir), t.tarjeta_deudor, _as_of(as_of))


def branch_monthly_summary(transacciones: DataFrame, sucursal: DataFrame) -> DataFrame:
    txs = transacciones
    monthly = txs.groupBy("id_sucursal", month_start("fecha_transaccion").alias("mes")).agg(
        F.count(F.lit(1)).alias("transacciones"),
        F.count_distinct("nro_tarjeta").alias("tarjetas"),
        F.sum("monto_total_transaccion").alias("monto"),
    )
    names = sucursal.groupBy("id_sucursal").agg(F.min("direccion").alias("direccion"))
    return monthly.join(names, "id_sucursal", "left").select(
        "id_sucursal", "mes", "direccion", "transacciones", "tarjetas", F.col("monto").cast("bigint")
    )


def branch_monthly_summary_job(spark, source_dir):
    t = Tables(spark, source_dir)
    return branch_monthly_summary(transactions_of(spark, source_dir), t.sucursal)


def instalments_due_by_month(instalments: DataFrame) -> DataFrame:
    rows = instalments.where(F.col("fecha_venc_cuota").isNotNull())
    monthly = rows.groupBy(month_start("fecha_venc_cuota").alias("mes")).agg(
        F.count(F.lit(1)).alias("cuotas"),
        F.sum("valor_cuota").alias("monto"),
        F.count_distinct("nro_tarjeta").alias("tarjetas"),
        F.count("valor_cuota").alias("_con_valor"),
    )
    return monthly.select(
        "mes",
        "cuotas",
        F.col("monto").cast("bigint"),
        "tarjetas",
        F.when(F.col("_con_valor") > 0, F.col("monto") / F.col("_con_valor")).cast("double").alias("promedio"),
    )


def instalments_due_by_month_job(spark, source_dir):
    return instalments_due_by_month(instalments_of(spark, source_dir))


def debtor_profile(
    deudor: DataFrame,
    tarjeta_deudor: DataFrame,
    transacciones: DataFrame,
    instalments: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Per holder: cards, total limit, last year's purchases and debt not
    yet due. Facts are reduced per card before meeting the card table."""
    purchases = (
        transacciones
        .where(in_year("fecha_transaccion", as_of.year - 1))
        .groupBy("nro_tarjeta")
        .agg(F.count(F.lit(1)).alias("compras"), F.sum("monto_total_transaccion").alias("monto"))
    )
    debt = (
        instalments
        .where(F.col("fecha_venc_cuota") >= ts_lit(as_of))
        .groupBy("nro_tarjeta")
        .agg(F.sum("valor_cuota").alias("deuda"))
    )
    cards = tarjeta_deudor.select("numrun", "nro_tarjeta", "cupo_disp_compra")
    per_card = cards.join(purchases, "nro_tarjeta", "left").join(debt, "nro_tarjeta", "left")
    per_holder = per_card.groupBy("numrun").agg(
        F.count(F.lit(1)).alias("tarjetas"),
        F.sum("cupo_disp_compra").alias("cupo_total"),
        F.sum("compras").alias("compras_anio"),
        F.sum("monto").alias("monto_anio"),
        F.sum("deuda").alias("deuda_por_vencer"),
    )
    zero = F.lit(0)
    return deudor.select("numrun").join(per_holder, "numrun", "left").select(
        "numrun",
        F.coalesce("tarjetas", zero).cast("bigint").alias("tarjetas"),
        F.col("cupo_total").cast("bigint"),
        F.coalesce("compras_anio", zero).cast("bigint").alias("compras_anio"),
        F.coalesce("monto_anio", zero).cast("bigint").alias("monto_anio"),
        F.coalesce("deuda_por_vencer", zero).cast("bigint").alias("deuda_por_vencer"),
    )


def debtor_profile_job(spark, source_dir, as_of=None):
    t = Tables(spark, source_dir)
    return debtor_profile(
        t.deudor, t.tarjeta_deudor, transactions_of(spark, source_dir), instalments_of(spark, source_dir), _as_of(as_of)
    )


def heavy_hitter_cards(transacciones: DataFrame, share: float = 0.001) -> DataFrame:
    """Cards making at least ``share`` of all transactions.

    Counts are exact: a per-card count is a hash aggregate with a map-side
    combine, so the hottest cards never concentrate raw rows in one task;
    exact counts sit inside any error bound a sketch would be given."""
    txs = transacciones.select("nro_transaccion", "nro_tarjeta")
    total = txs.agg(F.count(F.lit(1))).scalar()
    per_card = txs.groupBy("nro_tarjeta").agg(F.count(F.lit(1)).alias("transacciones_aprox"))
    return per_card.where(F.col("transacciones_aprox") >= total * F.lit(share))


def heavy_hitter_cards_job(spark, source_dir):
    return heavy_hitter_cards(transactions_of(spark, source_dir))

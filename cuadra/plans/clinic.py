"""Clinic network reports: vouchers (bonos), payments, patients and doctors.

Each report has a typed core, a function of DataFrames, and a job function
``<name>_job(spark, source_dir, ...)`` that reads the source tables, runs
the core and writes the output the way the report is published (a rebuilt
table, a refreshed table or a named view).

Almost every report reads *current vouchers*: one row per voucher, its
latest registered version (``operators.dedup.current_vouchers``).
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cuadra.functions import (
    age_years,
    as_datetime,
    clock_hour,
    clock_minutes,
    elapsed_days,
    epoch_seconds,
    in_year,
    join_words,
    month_start,
    rounded_ratio,
    title_case,
    ts_lit,
    zero_filled_run,
)
from cuadra.operators.dedup import (
    catalog_list,
    catalog_names,
    current_vouchers,
    unpaid,
    with_paid_flag,
)
from cuadra.operators.sketches import approx_distinct, approx_quantiles
from cuadra.plans.names import PublishedNames
from cuadra.sources.lifecycle import payment_method_code
from cuadra.sources.tables import Tables, table_path
from cuadra.sources.warehouse import Warehouse, publish_view

# Posts whose doctors are left out of the revenue report.
EXCLUDED_POSTS = (100, 500, 600)
# Health systems left out of the budget projection.
EXCLUDED_SYSTEMS = ("I", "CP")
# Health plans of the evening cost review: Fonasa 10-40, Isapre 50-100.
REVIEW_PLAN_RANGES = ((10, 40), (50, 100))
EVENING_AFTER = 17 * 60 + 15  # 17:15, in minutes after midnight

CURRENT_VOUCHERS_TABLE = "bono_actual"


def _as_decimal(c, digits: int = 20):
    return F.col(c).cast(f"decimal({digits},0)") if isinstance(c, str) else c.cast(f"decimal({digits},0)")


def scaled(c, rate: str):
    """``c * rate`` in exact decimal arithmetic, rounded half away from zero."""
    return F.round(_as_decimal(c) * F.lit(Decimal(rate)), 0).cast("bigint")


# -- current vouchers ------------------------------------------------------

def merge_vouchers(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of voucher rows into the current-voucher table.

    The merge keeps, per voucher, the maximum under the versioning order, so
    it is idempotent, commutative and associative: re-loading a batch,
    splitting the input or changing the batch order gives the same table.
    """
    rows = batch.select(*current.columns) if current is not None else batch
    if current is not None:
        rows = current.unionByName(rows)
    return current_vouchers(rows)


def voucher_upsert_job(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse | None = None,
    batch: DataFrame | None = None,
) -> DataFrame:
    """Merge ``batch`` (by default the whole ``bono_consulta`` delivery) into
    the persistent current-voucher table and return the table.

    A delivery already merged (same files, sizes and times) is not merged
    again, so re-running a load neither changes the table nor rewrites it."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    delivery = None
    if batch is None:

        delivery = wh.fingerprint(table_path(source_dir, "bono_consulta"))
        if wh.step_result("bono_lotes", delivery) is not None and wh.read_snapshot(CURRENT_VOUCHERS_TABLE) is not None:
            return wh.read_snapshot(CURRENT_VOUCHERS_TABLE)
    incoming = batch if batch is not None else Tables(spark, source_dir).bono_consulta
    merged = merge_vouchers(wh.read_snapshot(CURRENT_VOUCHERS_TABLE), incoming)
    # Files sorted by visit date carry tight min/max statistics, so the
    # reports' period filters skip most row groups of the current table.
    table = wh.write_snapshot(merged.sortWithinPartitions("fecha_bono"), CURRENT_VOUCHERS_TABLE)
    if delivery is not None:
        wh.mark_step("bono_lotes", delivery, {"snapshot": wh.snapshot_path(CURRENT_VOUCHERS_TABLE)})
    return table


def current_vouchers_of(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Current vouchers, this delivery included: the persisted table once the
    delivery has been merged into it, else the same merge, computed here. A
    report is the same before and after ``voucher_upsert`` runs."""
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    snapshot = wh.read_snapshot(CURRENT_VOUCHERS_TABLE)
    merged = wh.step_result("bono_lotes", wh.fingerprint(table_path(source_dir, "bono_consulta")))
    if snapshot is not None and merged is not None:
        return snapshot
    return merge_vouchers(snapshot, Tables(spark, source_dir).bono_consulta)


# -- revenue by provider ---------------------------------------------------

def revenue_by_provider(vouchers: DataFrame, medico: DataFrame, catalogo: DataFrame, as_of: datetime) -> DataFrame:
    """Last year's voucher revenue per doctor, leaving out excluded posts.

    Vouchers are aggregated per doctor *before* the join (one doctor issues a
    large share of all vouchers; the partial aggregate absorbs that skew),
    then joined to the doctor table and the unit names.
    """
    revenue = (
        vouchers.where(in_year("fecha_bono", as_of.year - 1))
        .groupBy("rut_med")
        .agg(F.sum("costo").alias("total_recaudado"))
    )
    doctors = medico.where(F.col("car_id").isNotNull() & ~F.col("car_id").isin(*EXCLUDED_POSTS))
    units = catalog_names(catalogo, "UNIDAD").withColumnRenamed("nombre", "unidad")
    joined = revenue.join(doctors, "rut_med").join(units, F.col("uni_id") == F.col("codigo"), "left")
    return joined.select(
        "rut_med",
        F.concat(F.lit(" "), zero_filled_run("rut_med"), F.lit("-"), F.coalesce("dv_run", F.lit(""))).alias("rut_medico"),
        F.upper(join_words("pnombre", "apaterno", "amaterno")).alias("nombre_medico"),
        "total_recaudado",
        F.lpad(title_case(F.coalesce(F.col("unidad"), F.lit("Sin unidad"))), 35, " ").alias("unidad_medica"),
    )


def revenue_by_provider_job(spark, source_dir, as_of=None, warehouse=None, vouchers=None):
    t = Tables(spark, source_dir)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    v = vouchers if vouchers is not None else current_vouchers_of(spark, source_dir, wh)
    result = revenue_by_provider(v, t.medico, t.catalogo, as_of_value(as_of))
    return wh.overwrite(result, "recaudacion_bonos_medicos")


# -- unpaid losses ------------------------------------------------------------

def unpaid_losses(vouchers: DataFrame, pagos: DataFrame, catalogo: DataFrame, as_of: datetime) -> DataFrame:
    """Never-paid vouchers per specialty name, with collectability."""
    per_code = (
        unpaid(vouchers, pagos)
        .groupBy("esp_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("costo").alias("monto"),
            F.min("fecha_bono").alias("primera"),
            F.max("fecha_bono").alias("ultima"),
        )
    )
    specialties = catalog_list(catalogo, "ESPECIALIDAD")
    per_name = (
        per_code.join(specialties, F.col("esp_id") == F.col("codigo"))
        .groupBy("nombre")
        .agg(
            F.sum("n").alias("cantidad_bonos"),
            F.sum("monto").alias("monto_perdida"),
            F.min("primera").alias("fecha_bono"),
            F.max("ultima").alias("ultima"),
        )
    )
    return per_name.select(
        F.upper("nombre").alias("especialidad"),
        F.col("cantidad_bonos").cast("bigint"),
        F.col("monto_perdida").cast("bigint"),
        "fecha_bono",
        F.when(F.year("ultima") >= as_of.year - 1, F.lit("COBRABLE")).otherwise(F.lit("INCOBRABLE")).alias("estado_cobro"),
    )


def unpaid_losses_job(spark, source_dir, as_of=None, vouchers=None):
    t = Tables(spark, source_dir)
    v = vouchers if vouchers is not None else current_vouchers_of(spark, source_dir)
    return unpaid_losses(v, t.pagos, t.catalogo, as_of_value(as_of))


# -- budget projection --------------------------------------------------------

def visit_threshold(vouchers: DataFrame, year: int):
    """Mean vouchers per patient in ``year``, rounded half up, as a scalar
    subquery column (NULL when the year has no vouchers). NULL ``pac_run``
    counts as one patient."""
    per_patient = vouchers.where(in_year("fecha_bono", year)).groupBy("pac_run").agg(F.count(F.lit(1)).alias("n"))
    return per_patient.agg(rounded_ratio(F.sum("n"), F.count(F.lit(1)))).scalar()


def budget_projection(
    paciente: DataFrame, salud: DataFrame, vouchers: DataFrame, as_of: datetime
) -> DataFrame:
    """Per patient: this year's voucher count and total, age and health
    system; kept at or below last year's mean count per patient. Plans without a
    system code are left out; system codes are typed in any case, with blanks."""
    year = as_of.year
    threshold = visit_threshold(vouchers, year - 1)
    this_year = (
        vouchers.where(in_year("fecha_bono", year))
        .groupBy("pac_run")
        .agg(F.count(F.lit(1)).alias("cantidad_bonos"), F.sum("costo").alias("monto_total_bonos"))
    )
    systems = salud.where(~F.upper(F.trim("tipo_sal_id")).isin(*EXCLUDED_SYSTEMS)).select("sal_id", "sistema_salud")
    rows = paciente.join(systems, "sal_id").join(this_year, "pac_run", "left")
    return rows.select(
        F.lit(year).cast("int").alias("annio_calculo"),
        "pac_run",
        "dv_run",
        age_years(ts_lit(as_of), "fecha_nacimiento").alias("edad"),
        F.coalesce("cantidad_bonos", F.lit(0)).cast("bigint").alias("cantidad_bonos"),
        F.coalesce("monto_total_bonos", F.lit(0)).cast("bigint").alias("monto_total_bonos"),
        F.coalesce(F.upper("sistema_salud"), F.lit("Sin Sistema")).alias("sistema_salud"),
    ).where(F.col("cantidad_bonos") <= threshold)


def budget_projection_job(spark, source_dir, as_of=None, warehouse=None, vouchers=None):
    t = Tables(spark, source_dir)
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    v = vouchers if vouchers is not None else current_vouchers_of(spark, source_dir, wh)
    result = budget_projection(t.paciente, t.salud, v, as_of_value(as_of))
    return wh.overwrite(result, "cant_bonos_pacientes_annio")


# -- cost recalculation -------------------------------------------------------

def cost_recalculation(vouchers: DataFrame, paciente: DataFrame, salud: DataFrame, as_of: datetime) -> DataFrame:
    """Last year's evening visits on the reviewed plans, cost raised by band."""
    evening = vouchers.where(
        in_year("fecha_bono", as_of.year - 1) & (clock_minutes("hr_consulta") > EVENING_AFTER)
    )
    plan = None
    for low, high in REVIEW_PLAN_RANGES:
        cond = F.col("sal_id").between(low, high)
        plan = cond if plan is None else plan | cond
    patients = paciente.where(plan).select("pac_run", "apaterno", "amaterno", "pnombre", "sal_id")
    rows = evening.join(patients, "pac_run").join(salud.select("sal_id", "descripcion"), "sal_id")
    costo = F.col("costo")
    return rows.select(
        "id_bono",
        "pac_run",
        F.upper(join_words("apaterno", "amaterno", "pnombre")).alias("nombre_paciente"),
        F.coalesce(title_case("descripcion"), F.lit("Sin sistema de salud")).alias("sistema_salud"),
        "costo",
        "hr_consulta",
        "fecha_bono",
        F.when(costo.between(15000, 25000), scaled(costo, "1.15"))
        .when(costo > 25000, scaled(costo, "1.20"))
        .otherwise(costo)
        .alias("reajuste"),
    )


def cost_recalculation_job(spark, source_dir, as_of=None, vouchers=None):
    t = Tables(spark, source_dir)
    v = vouchers if vouchers is not None else current_vouchers_of(spark, source_dir)
    return publish_view(cost_recalculation(v, t.paciente, t.salud, as_of_value(as_of)), "vw_recalculo_costos")


# -- raise by role -----------------------------------------------------------

def raise_by_role(medico: DataFrame, cargos: DataFrame, word: str = "ATENCIÓN") -> DataFrame:
    """Doctors whose post name contains ``word`` (case-insensitive,
    accent-sensitive), with current salary and a 15% raise. ``cargos`` holds
    the distinct ``codigo, nombre`` of the posts."""
    posts = cargos.where(F.upper("nombre").contains(word))
    rows = medico.join(posts, F.col("car_id") == F.col("codigo"))
    sueldo = F.coalesce(F.col("sueldo_base"), F.lit(0))
    return rows.select(
        "rut_med",
        F.concat(
            F.lpad(F.concat(F.lit(" "), zero_filled_run("rut_med")), 15, " "),
            F.lit("-"),
            F.coalesce("dv_run", F.lit("")),
        ).alias("rut_medico"),
        F.col("nombre").alias("cargo"),
        sueldo.cast("bigint").alias("sueldo_actual"),
        scaled(sueldo, "1.15").alias("sueldo_aumentado"),
    )


def raise_by_role_job(spark, source_dir):
    """The report reads doctors and posts through their published names only."""
    names = PublishedNames(spark, source_dir).publish()
    view = publish_view(raise_by_role(names["syn_med"], names["syn_crg"]), "vw_aum_medico_x_cargo")
    return view.orderBy(F.col("sueldo_aumentado").desc(), "rut_med")


# -- payment reconciliation ---------------------------------------------------

def payment_reconciliation(vouchers: DataFrame, pagos: DataFrame) -> DataFrame:
    """Per current voucher: its distinct payments against its cost."""
    per_voucher = (
        pagos.distinct()
        .groupBy("id_bono")
        .agg(F.count(F.lit(1)).alias("n_pagos"), F.sum("monto").alias("pagado"))
    )
    rows = vouchers.select("id_bono", "costo").join(per_voucher, "id_bono", "left")
    n = F.coalesce("n_pagos", F.lit(0))
    paid = F.coalesce("pagado", F.lit(0))
    costo = F.col("costo")
    return rows.select(
        "id_bono",
        "costo",
        n.cast("bigint").alias("n_pagos"),
        paid.cast("bigint").alias("pagado"),
        (costo - paid).cast("bigint").alias("saldo"),
        F.when(n == 0, F.lit("IMPAGO"))
        .when(costo.isNull(), F.lit("SIN COSTO"))
        .when(paid == costo, F.lit("PAGADO"))
        .when(paid < costo, F.lit("PARCIAL"))
        .otherwise(F.lit("SOBREPAGO"))
        .alias("estado"),
    )


def payment_reconciliation_job(spark, source_dir):
    t = Tables(spark, source_dir)
    return payment_reconciliation(current_vouchers_of(spark, source_dir), t.pagos)


# -- monthly revenue by specialty ---------------------------------------------

def monthly_revenue_by_specialty(vouchers: DataFrame, catalogo: DataFrame) -> DataFrame:
    monthly = (
        vouchers.groupBy(month_start("fecha_bono").alias("mes"), "esp_id")
        .agg(
            F.count(F.lit(1)).alias("bonos"),
            F.count_distinct("pac_run").alias("pacientes"),
            F.sum("costo").alias("total"),
            F.count("costo").alias("_con_costo"),
        )
    )
    names = catalog_names(catalogo, "ESPECIALIDAD").withColumnRenamed("nombre", "especialidad")
    rows = monthly.join(names, F.col("esp_id") == F.col("codigo"), "left")
    return rows.select(
        "mes",
        "esp_id",
        "especialidad",
        "bonos",
        "pacientes",
        F.col("total").cast("bigint").alias("total"),
        F.when(F.col("_con_costo") > 0, F.col("total") / F.col("_con_costo")).cast("double").alias("costo_medio"),
    )


def monthly_revenue_by_specialty_job(spark, source_dir):
    t = Tables(spark, source_dir)
    return monthly_revenue_by_specialty(current_vouchers_of(spark, source_dir), t.catalogo)


# -- late arrivals -------------------------------------------------------------

LATE_AFTER_SECONDS = 7 * 86_400


def late_voucher_report(bono_consulta: DataFrame) -> DataFrame:
    """Per registration month: rows, late rows (registered over 7 days after
    the visit), the largest lag in days, and late rows from an earlier year."""
    rows = bono_consulta.where(F.col("fecha_bono").isNotNull() & F.col("fecha_registro").isNotNull())
    lag = epoch_seconds("fecha_registro") - epoch_seconds("fecha_bono")
    late = lag > LATE_AFTER_SECONDS
    return rows.groupBy(month_start("fecha_registro").alias("mes")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(late).alias("tardias"),
        (F.max(lag) / F.lit(86_400.0)).alias("max_lag_dias"),
        F.count_if(late & (F.year("fecha_bono") < F.year("fecha_registro"))).alias("tardias_fuera_de_anio"),
    )


def late_voucher_report_job(spark, source_dir):
    return late_voucher_report(Tables(spark, source_dir).bono_consulta)


# -- patient account summary --------------------------------------------------

def patient_account_summary(
    paciente: DataFrame, salud: DataFrame, vouchers: DataFrame, pagos: DataFrame, as_of: datetime
) -> DataFrame:
    flagged = with_paid_flag(vouchers, pagos)
    not_paid = ~F.col("pagado")
    per_patient = flagged.groupBy("pac_run").agg(
        F.count(F.lit(1)).alias("bonos"),
        F.sum("costo").alias("gasto"),
        F.count_if(not_paid).alias("impagos"),
        F.sum(F.when(not_paid, F.col("costo"))).alias("monto_impago"),
        F.min("fecha_bono").alias("primera"),
        F.max("fecha_bono").alias("ultima"),
    )
    plans = salud.select("sal_id", F.col("descripcion").alias("plan"), F.col("sistema_salud").alias("sistema"))
    rows = paciente.join(plans, "sal_id", "left").join(per_patient, "pac_run", "left")
    zero = F.lit(0)
    return rows.select(
        "pac_run",
        age_years(ts_lit(as_of), "fecha_nacimiento").alias("edad"),
        "plan",
        "sistema",
        F.coalesce("bonos", zero).cast("bigint").alias("bonos"),
        F.coalesce("gasto", zero).cast("bigint").alias("gasto"),
        F.coalesce("impagos", zero).cast("bigint").alias("impagos"),
        F.coalesce("monto_impago", zero).cast("bigint").alias("monto_impago"),
        "primera",
        "ultima",
    )


def patient_account_summary_job(spark, source_dir, as_of=None):
    t = Tables(spark, source_dir)
    return patient_account_summary(t.paciente, t.salud, current_vouchers_of(spark, source_dir), t.pagos, as_of_value(as_of))


# -- unpaid rate by year -------------------------------------------------------

def unpaid_rate_by_year(vouchers: DataFrame, pagos: DataFrame) -> DataFrame:
    flagged = with_paid_flag(vouchers, pagos)
    not_paid = ~F.col("pagado")
    rows = flagged.groupBy(F.year("fecha_bono").alias("anio"), "esp_id").agg(
        F.count(F.lit(1)).alias("bonos"),
        F.count_if(not_paid).alias("impagos"),
        F.sum(F.when(not_paid, F.col("costo"))).alias("monto_impago"),
    )
    return rows.select(
        F.col("anio").cast("int"),
        "esp_id",
        "bonos",
        "impagos",
        (F.col("impagos") / F.col("bonos")).cast("double").alias("tasa_impago"),
        F.coalesce("monto_impago", F.lit(0)).cast("bigint").alias("monto_impago"),
    )


def unpaid_rate_by_year_job(spark, source_dir):
    t = Tables(spark, source_dir)
    return unpaid_rate_by_year(current_vouchers_of(spark, source_dir), t.pagos)


# -- visit frequency -----------------------------------------------------------

def patient_visit_frequency(vouchers: DataFrame) -> DataFrame:
    """Per year: how many patients had exactly c vouchers, and the yearly
    mean vouchers per patient (the budget threshold before rounding)."""
    per_patient = vouchers.groupBy(F.year("fecha_bono").alias("anio"), "pac_run").agg(F.count(F.lit(1)).alias("c"))
    distribution = per_patient.groupBy("anio", "c").agg(F.count(F.lit(1)).alias("pacientes"))
    yearly = distribution.groupBy("anio").agg(
        (F.sum(F.col("c") * F.col("pacientes")) / F.sum("pacientes")).cast("double").alias("media_anual")
    )
    return distribution.join(yearly, "anio").select(
        F.col("anio").cast("int"),
        F.col("c").cast("bigint").alias("bonos_por_paciente"),
        F.col("pacientes").cast("bigint"),
        "media_anual",
    )


def patient_visit_frequency_job(spark, source_dir):
    return patient_visit_frequency(current_vouchers_of(spark, source_dir))


# -- visits by hour ------------------------------------------------------------

def visits_by_hour(vouchers: DataFrame) -> DataFrame:
    return vouchers.groupBy("esp_id", clock_hour("hr_consulta").alias("hora")).agg(
        F.count(F.lit(1)).alias("bonos"),
        F.count_if(clock_minutes("hr_consulta") > EVENING_AFTER).alias("despues_1715"),
    )


def visits_by_hour_job(spark, source_dir):
    return visits_by_hour(current_vouchers_of(spark, source_dir))


# -- top doctors ---------------------------------------------------------------

def top_doctors_by_revenue(vouchers: DataFrame, medico: DataFrame, as_of: datetime, k: int = 10) -> DataFrame:
    """The ``k`` doctors with the highest revenue last year and their share.

    Revenue is aggregated per doctor, then a top-k sort (per-partition
    heaps merged on the driver, never a full sort) keeps ``k`` rows; only
    those ``k`` rows are numbered and joined to doctor names.
    """
    revenue = (
        vouchers.where(in_year("fecha_bono", as_of.year - 1) & F.col("costo").isNotNull())
        .groupBy("rut_med")
        .agg(F.sum("costo").alias("total"), F.count(F.lit(1)).alias("bonos"))
    )
    grand_total = revenue.agg(F.sum("total")).scalar()
    top = revenue.orderBy(F.col("total").desc(), F.col("rut_med").asc_nulls_first()).limit(k)

    ranked = top.withColumn(
        "puesto",
        F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("rut_med").asc_nulls_first())),
    )
    names = medico.select("rut_med", "apaterno").dropDuplicates(["rut_med"])
    return ranked.join(names, "rut_med", "left").select(
        F.col("puesto").cast("int"),
        "rut_med",
        "apaterno",
        F.col("total").cast("bigint"),
        F.col("bonos").cast("bigint"),
        (F.col("total") / grand_total).cast("double").alias("participacion"),
    )


def top_doctors_by_revenue_job(spark, source_dir, as_of=None, k: int = 10):
    t = Tables(spark, source_dir)
    return top_doctors_by_revenue(current_vouchers_of(spark, source_dir), t.medico, as_of_value(as_of), k)


def as_of_value(as_of) -> datetime:
    return as_datetime(as_of)


# -- approximate profiles ----------------------------------------------------------

def approx_distinct_patients_by_doctor(bono_consulta: DataFrame) -> DataFrame:
    """Estimated distinct patients per doctor over every stored row."""

    return bono_consulta.groupBy("rut_med").agg(
        approx_distinct("pac_run").cast("bigint").alias("pacientes_aprox"),
        F.count(F.lit(1)).alias("filas"),
    )


def approx_distinct_patients_by_doctor_job(spark, source_dir):
    return approx_distinct_patients_by_doctor(Tables(spark, source_dir).bono_consulta)


def approx_cost_quantiles_by_specialty(vouchers: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of cost per specialty."""

    costed = vouchers.where(F.col("costo").isNotNull())
    per_specialty = costed.groupBy("esp_id").agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("costo", [0.5, 0.9]).alias("_q")
    )
    return per_specialty.select(
        "esp_id", "n", F.col("_q")[0].cast("bigint").alias("mediana"), F.col("_q")[1].cast("bigint").alias("p90")
    )


def approx_cost_quantiles_by_specialty_job(spark, source_dir):
    return approx_cost_quantiles_by_specialty(current_vouchers_of(spark, source_dir))


# -- collections and workload ---------------------------------------------------------

def payment_delay_by_method(vouchers: DataFrame, pagos: DataFrame) -> DataFrame:
    """Per visit month and coded method of the first payment: paid
    vouchers, mean and largest days from visit to first payment, and how
    many were paid within 30 days. Sizes collection follow-up."""

    first = (
        pagos.distinct()
        .where(F.col("id_bono").isNotNull())
        .groupBy("id_bono")
        .agg(F.min(F.struct("fecha_pago", "id_pago", "medio_pago")).alias("_primero"))
    )
    rows = vouchers.select("id_bono", "fecha_bono").join(first, "id_bono")
    dias = elapsed_days(F.col("_primero.fecha_pago"), F.col("fecha_bono"))
    return rows.groupBy(
        month_start("fecha_bono").alias("mes"),
        payment_method_code(F.col("_primero.medio_pago")).alias("id_metodo_pago"),
    ).agg(
        F.count(F.lit(1)).alias("bonos_pagados"),
        F.avg(dias).alias("dias_promedio"),
        F.max(dias).alias("dias_max"),
        F.count_if(dias <= 30).alias("pagados_30_dias"),
    )


def payment_delay_by_method_job(spark, source_dir):
    t = Tables(spark, source_dir)
    return payment_delay_by_method(current_vouchers_of(spark, source_dir), t.pagos)


def doctor_workload_by_unit(vouchers: DataFrame, medico: DataFrame, catalogo: DataFrame) -> DataFrame:
    """Per unit and visit month: doctors with vouchers, vouchers, distinct
    patients and revenue. Vouchers of unknown doctors fall in unit NULL."""
    doctors = medico.select("rut_med", "uni_id").dropDuplicates(["rut_med"])
    rows = vouchers.join(doctors, "rut_med", "left")
    per_unit = rows.groupBy("uni_id", month_start("fecha_bono").alias("mes")).agg(
        F.count_distinct("rut_med").alias("medicos"),
        F.count(F.lit(1)).alias("bonos"),
        F.count_distinct("pac_run").alias("pacientes"),
        F.sum("costo").alias("total"),
    )
    names = catalog_names(catalogo, "UNIDAD").withColumnRenamed("nombre", "unidad")
    return per_unit.join(names, F.col("uni_id") == F.col("codigo"), "left").select(
        "uni_id", "unidad", "mes", "medicos", "bonos", "pacientes", F.col("total").cast("bigint")
    )


def doctor_workload_by_unit_job(spark, source_dir):
    t = Tables(spark, source_dir)
    return doctor_workload_by_unit(current_vouchers_of(spark, source_dir), t.medico, t.catalogo)


def voucher_correction_report(bono_consulta: DataFrame) -> DataFrame:
    """Per registration month: later versions of vouchers, how many change
    the cost or the specialty, and the net cost change, to audit corrections
    before billing.

    Versions are the distinct rows per voucher in registration order (ties
    in the current-voucher order); each is compared with the previous one by
    a window partitioned by voucher, whose partitions hold a few rows each.
    """
    versions = bono_consulta.where(F.col("id_bono").isNotNull() & F.col("fecha_registro").isNotNull()).distinct()
    rest = [c for c in versions.columns if c not in ("id_bono", "fecha_registro", "costo")]
    order = [F.col("fecha_registro").asc(), F.col("costo").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in rest]]
    w = Window.partitionBy("id_bono").orderBy(*order)
    ranked = versions.select(
        "fecha_registro", "costo", "esp_id",
        F.row_number().over(w).alias("_version"),
        F.lag("costo").over(w).alias("_costo_previo"),
        F.lag("esp_id").over(w).alias("_esp_previa"),
    ).where(F.col("_version") > 1)
    cost_changed = ~F.col("costo").eqNullSafe(F.col("_costo_previo"))
    specialty_changed = ~F.col("esp_id").eqNullSafe(F.col("_esp_previa"))
    return ranked.groupBy(month_start("fecha_registro").alias("mes")).agg(
        F.count(F.lit(1)).alias("versiones_posteriores"),
        F.count_if(cost_changed | specialty_changed).alias("correcciones"),
        F.count_if(cost_changed).alias("cambios_costo"),
        F.count_if(specialty_changed).alias("cambios_especialidad"),
        F.coalesce(F.sum(F.col("costo") - F.col("_costo_previo")), F.lit(0)).cast("bigint").alias("delta_costo"),
    )


def voucher_correction_report_job(spark, source_dir):
    return voucher_correction_report(Tables(spark, source_dir).bono_consulta)

"""Learned reports: which vouchers stay unpaid, and debtor behaviour segments.

Both are Spark MLlib pipelines: features are built with DataFrame
expressions, training is distributed (gradient-boosted trees, k-means), and
scoring is a plain transform, so nothing is collected to the driver.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.functions import as_datetime, clock_minutes, elapsed_days, ts_lit, year_range
from cuadra.operators.dedup import with_paid_flag
from cuadra.plans.cards import instalments_of
from cuadra.plans.clinic import current_vouchers_of
from cuadra.sources.tables import Tables
from cuadra.sources.warehouse import Warehouse, checkpoint_root

NUMERIC_FEATURES = ["costo_f", "costo_nulo", "minutos", "dias_registro", "edad_f", "mes", "dia_semana"]
CATEGORICAL_FEATURES = ["esp_txt", "sistema_txt"]


def voucher_features(vouchers: DataFrame, paciente: DataFrame, salud: DataFrame) -> DataFrame:
    """Voucher, patient and plan features (never payments)."""
    patients = paciente.select("pac_run", "fecha_nacimiento", "sal_id")
    plans = salud.select("sal_id", F.upper(F.trim("tipo_sal_id")).alias("tipo"))
    rows = vouchers.join(patients, "pac_run", "left").join(plans, "sal_id", "left")
    age = F.months_between(F.col("fecha_bono"), F.col("fecha_nacimiento"), False) / 12
    return rows.select(
        "id_bono",
        "fecha_bono",
        F.coalesce(F.col("costo").cast("double"), F.lit(-1.0)).alias("costo_f"),
        F.col("costo").isNull().cast("double").alias("costo_nulo"),
        F.coalesce(clock_minutes("hr_consulta").cast("double"), F.lit(-1.0)).alias("minutos"),
        elapsed_days("fecha_registro", "fecha_bono").alias("dias_registro"),
        F.coalesce(age, F.lit(-1.0)).alias("edad_f"),
        F.month("fecha_bono").cast("double").alias("mes"),
        F.dayofweek("fecha_bono").cast("double").alias("dia_semana"),
        F.coalesce(F.col("esp_id").cast("string"), F.lit("sin")).alias("esp_txt"),
        F.coalesce(F.col("tipo"), F.lit("sin")).alias("sistema_txt"),
    )


def unpaid_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL_FEATURES],
                            outputCols=[f"{c}_v" for c in CATEGORICAL_FEATURES], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + [f"{c}_v" for c in CATEGORICAL_FEATURES],
                                outputCol="features")
    trees = GBTClassifier(labelCol="impago", featuresCol="features", maxIter=20, maxDepth=3, seed=7)
    return Pipeline(stages=[*indexers, encoder, assembler, trees])


def train_unpaid_model(vouchers, pagos, paciente, salud, year: int) -> PipelineModel:
    """Fit on current vouchers dated before ``year`` only."""
    start, _ = year_range(year)
    labelled = with_paid_flag(vouchers.where(F.col("fecha_bono") < ts_lit(start)), pagos)
    features = voucher_features(labelled, paciente, salud).join(
        labelled.select("id_bono", (~F.col("pagado")).cast("double").alias("impago")), "id_bono"
    )
    # The pipeline reads its input once per fitted stage and per boosting
    # round; a reliable checkpoint keeps that from re-running the
    # de-duplication and joins each time.
    checkpoint_root(features.sparkSession)
    return unpaid_pipeline().fit(features.checkpoint())


def score_unpaid(model: PipelineModel, vouchers, paciente, salud, year: int) -> DataFrame:
    start, end = year_range(year)
    scored_year = vouchers.where((F.col("fecha_bono") >= ts_lit(start)) & (F.col("fecha_bono") < ts_lit(end)))
    scored = model.transform(voucher_features(scored_year, paciente, salud))
    return scored.select("id_bono", vector_to_array("probability")[1].alias("prob_impago"))


def unpaid_voucher_model_job(spark: SparkSession, source_dir: str, as_of=None, warehouse: Warehouse | None = None):
    """Train on years before last year, save the model, score last year."""
    when: datetime = as_datetime(as_of)
    year = when.year - 1
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    t = Tables(spark, source_dir)
    vouchers = current_vouchers_of(spark, source_dir, wh)
    model = train_unpaid_model(vouchers, t.pagos, t.paciente, t.salud, year)
    model.write().overwrite().save(wh.path(f"modelos/impago_{year}"))
    return score_unpaid(model, vouchers, t.paciente, t.salud, year)


# -- debtor segmentation ------------------------------------------------------------

SEGMENT_FEATURES = ["cuota_media", "cuotas", "cupo_total", "tarjetas"]


def debtor_features(deudor: DataFrame, tarjeta_deudor: DataFrame, instalments: DataFrame) -> DataFrame:
    """Per debtor with cards: mean instalment, instalment count, total limit
    and number of cards. Instalments are reduced per card first."""
    per_card = instalments.groupBy("nro_tarjeta").agg(
        F.sum("valor_cuota").alias("suma"), F.count("valor_cuota").alias("n")
    )
    cards = tarjeta_deudor.select("numrun", "nro_tarjeta", "cupo_disp_compra").join(per_card, "nro_tarjeta", "left")
    per_debtor = cards.groupBy("numrun").agg(
        F.sum("suma").alias("suma"),
        F.sum("n").alias("cuotas"),
        F.sum("cupo_disp_compra").alias("cupo_total"),
        F.count(F.lit(1)).alias("tarjetas"),
    )
    return deudor.select("numrun").join(per_debtor, "numrun").select(
        "numrun",
        F.coalesce(F.col("suma") / F.col("cuotas"), F.lit(0.0)).cast("double").alias("cuota_media"),
        F.coalesce("cuotas", F.lit(0)).cast("double").alias("cuotas"),
        F.coalesce("cupo_total", F.lit(0)).cast("double").alias("cupo_total"),
        F.col("tarjetas").cast("double"),
    )


def debtor_segmentation(features: DataFrame, k: int = 4, seed: int = 11) -> tuple[DataFrame, PipelineModel]:
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="crudo")
    scaler = StandardScaler(inputCol="crudo", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segmento", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    segmented = model.transform(features).select("numrun", F.col("segmento").cast("int"), *SEGMENT_FEATURES)
    return segmented, model


def debtor_segmentation_job(spark, source_dir, k: int = 4, warehouse: Warehouse | None = None):
    wh = warehouse or Warehouse.for_source(spark, source_dir)
    t = Tables(spark, source_dir)
    instalments = instalments_of(spark, source_dir, wh)
    segmented, model = debtor_segmentation(debtor_features(t.deudor, t.tarjeta_deudor, instalments), k)
    model.write().overwrite().save(wh.path("modelos/segmentos_deudores"))
    return segmented

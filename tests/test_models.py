"""Learned reports, judged on held-out data."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cuadra.operators.dedup import current_vouchers, with_paid_flag
from cuadra.plans import models
from cuadra.sources.warehouse import Warehouse


def test_unpaid_model_ranks_and_calibrates_last_year(spark, sf_mid, scratch_dir):
    scores = models.unpaid_voucher_model_job(spark, sf_mid, warehouse=Warehouse(spark, scratch_dir))
    vouchers = current_vouchers(spark.read.parquet(f"{sf_mid}/bono_consulta.parquet"))
    truth = with_paid_flag(vouchers, spark.read.parquet(f"{sf_mid}/pagos.parquet")).select(
        "id_bono", (~F.col("pagado")).cast("double").alias("label")
    )
    joined = scores.join(truth, "id_bono")
    assert joined.count() == scores.count() == vouchers.where(F.year("fecha_bono") == 2024).count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="prob_impago", labelCol="label").evaluate(joined)
    stats = joined.agg(F.avg("prob_impago").alias("p"), F.avg("label").alias("r"), F.min("prob_impago"),
                       F.max("prob_impago")).first()
    assert auc >= 0.70
    assert abs(stats["p"] - stats["r"]) <= 0.05
    assert 0.0 <= stats[2] and stats[3] <= 1.0


def test_debtor_segments_cover_every_holder(spark, sf_mid, scratch_dir):
    segments = models.debtor_segmentation_job(spark, sf_mid, warehouse=Warehouse(spark, scratch_dir))
    holders = spark.read.parquet(f"{sf_mid}/tarjeta_deudor.parquet").join(
        spark.read.parquet(f"{sf_mid}/deudor.parquet").select("numrun"), "numrun"
    ).select("numrun").distinct()
    assert segments.select("numrun").distinct().count() == segments.count() == holders.count()
    assert segments.select("segmento").distinct().count() == 4

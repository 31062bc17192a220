"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs run with: adaptive execution re-plans joins and partition
# counts from runtime sizes (broadcasting only sides that turn out small,
# splitting skewed shuffle partitions). Timestamps are zone-less and no
# expression depends on the session time zone; UTC is only the default.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cuadra",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark, conf)
    return spark


def apply_job_conf(spark: SparkSession, conf: dict[str, str] | None = None) -> None:
    """Apply the runtime-changeable job settings to an existing session."""
    settings = {**JOB_CONF, **(conf or {})}
    for key in (
        "spark.sql.session.timeZone",
        "spark.sql.adaptive.enabled",
        "spark.sql.sources.partitionOverwriteMode",
    ):
        spark.conf.set(key, settings[key])

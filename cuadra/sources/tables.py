"""Reading source tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources.schemas import SCHEMAS


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``.

    Tables with a declared schema are read with it (no inference); any other
    table is read as stored.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).bono_consulta`` reads one table."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

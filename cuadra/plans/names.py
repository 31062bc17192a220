"""Second names under which reports read the clinic and card tables.

A name is a view in a database of the source folder's own. It keeps the query, not
its files, so after a new delivery it shows the new rows; with a persistent catalog
it outlasts the session. Readers need no path and see no code list but their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.operators.integrity import union_all
from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.tables import table_path
from cuadra.sources.warehouse import source_namespace

#: Name: the table behind it, with all its rows and columns.
TABLE_NAMES = {
    "syn_bc": "bono_consulta", "syn_pgs": "pagos", "syn_pac": "paciente", "syn_med": "medico",
    "syn_sld": "salud", "trans_tarj_d": "transaccion_tarjeta_deudor",
}
#: Name: the code list of the catalog that it shows.
LIST_NAMES = {"syn_em": "ESPECIALIDAD", "syn_uc": "UNIDAD", "syn_crg": "CARGO", "ocupacion": "OCUPACION"}


class PublishedNames:
    """The second names of one source folder: ``names["syn_med"]`` reads one."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self.database = f"`{source_namespace(source_dir)}`"

    def _files(self, table: str) -> str:
        return f"parquet.`{table_path(self.source_dir, table)}`"

    def publish(self) -> "PublishedNames":
        """Create all names, or renew them."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        for name, table in TABLE_NAMES.items():
            self._define(name, f"SELECT {', '.join(SCHEMAS[table].names)} FROM {self._files(table)}")
        for name, code_list in LIST_NAMES.items():
            self._define(name, f"SELECT DISTINCT codigo, nombre FROM {self._files('catalogo')} WHERE lista = '{code_list}'")
        return self

    def _define(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {query}")

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


def published_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the ten names and count the rows that each shows."""
    names = PublishedNames(spark, source_dir).publish()
    behind = TABLE_NAMES | dict.fromkeys(LIST_NAMES, "catalogo")
    return union_all(
        names[name].agg(F.lit(name).alias("nombre"), F.lit(table).alias("tabla"), F.count(F.lit(1)).alias("filas"))
        for name, table in behind.items()
    )

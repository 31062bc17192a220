"""Intermediate tables of multi-stage operators.

They are written as Parquet under the session's shared checkpoint folder, so a
lost executor costs a few tasks, not the stages before them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cuadra.sources.warehouse import checkpoint_root


class Scratch:
    """The intermediate tables of one operator run."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` once and return the written table."""
        if name in self._made:
            raise ValueError(f"{name} was already written in this run")
        self._made.add(name)
        writer = df.write.partitionBy(partition_by) if partition_by else df.write
        writer.parquet(f"{self.root}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{name}")

    def discard(self, *names: str) -> None:
        """Delete tables written in this run that no later step reads."""
        for name in names:
            if name in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)

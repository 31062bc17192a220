"""Where jobs write their results, and how writes stay safe to repeat.

Outputs are Parquet directories under one root (by default the session's
``spark.sql.warehouse.dir``; on a cluster that is shared storage). Three
write patterns cover every job:

- ``overwrite``: drop-and-rebuild or empty-and-reload a table.
- ``append_load``: append one *load* to a table. Each load is its own
  folder (``carga=<load id>``) that is overwritten as a whole, so retrying or
  resuming a load replaces it instead of doubling it.
- ``write_snapshot``: replace a table that the new contents are computed
  from. Spark cannot overwrite a path it is reading, so each version goes to
  a new directory and readers take the newest committed one.

Run markers record finished steps so an interrupted multi-step run resumes
where it stopped and a finished run is a no-op.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOAD_COLUMN = "carga"
_SUCCESS = "_SUCCESS"


def default_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cuadra"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, one is set under the warehouse root.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = default_root(spark) + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def source_namespace(source_dir: str) -> str:
    """A stable folder name for the outputs derived from one source folder."""
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    tail = re.sub(r"[^A-Za-z0-9]+", "_", source_dir.strip("/"))[-40:].strip("_")
    return f"{tail}_{digest}"


class Warehouse:
    """A folder of output tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_source(cls, spark: SparkSession, source_dir: str, root: str | None = None) -> "Warehouse":
        """Outputs of jobs over ``source_dir`` live in their own namespace."""
        base = (root or default_root(spark)).rstrip("/")
        return cls(spark, f"{base}/{source_namespace(source_dir)}")

    # -- file system -------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def _children(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hpath)]

    def fingerprint(self, path: str) -> str:
        """Names, sizes and modification times of the files under ``path``:
        identifies one delivery of a table."""
        fs, hpath = self._fs(path)
        files = fs.listFiles(hpath, True)
        parts = []
        while files.hasNext():
            status = files.next()
            parts.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()

    def derived(self, name: str, delivery: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Table ``name`` as derived from one delivery, written on first use.

        Every write has a folder of its own, so jobs that start together and
        readers of an earlier delivery keep their files."""
        known = self.step_result(f"derivadas/{name}", delivery)
        if known is None:
            known = {"path": f"{self.path(name)}/{delivery}/{uuid.uuid4().hex}"}
            compute().write.parquet(known["path"])
            self.mark_step(f"derivadas/{name}", delivery, known)
        return self.spark.read.parquet(known["path"])

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._exists(f"{self.path(name)}/{_SUCCESS}")

    # -- plain tables ------------------------------------------------------
    def overwrite(self, df: DataFrame, name: str, **partition) -> DataFrame:
        writer = df.write.mode("overwrite")
        if partition.get("by"):
            writer = writer.partitionBy(*partition["by"])
        writer.parquet(self.path(name))
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    # -- loads: idempotent appends -----------------------------------------
    def append_load(self, df: DataFrame, name: str, load_id: str) -> DataFrame:
        """Append ``df`` as load ``load_id``; repeating the same load replaces it,
        also by an empty one."""
        df.write.mode("overwrite").parquet(self._load_path(name, load_id))
        return self.read_load(name, load_id)

    def _load_path(self, name: str, load_id: str) -> str:
        return f"{self.path(name)}/{LOAD_COLUMN}={load_id}"

    def load_ids(self, name: str) -> list[str]:
        prefix = f"{LOAD_COLUMN}="
        return [c[len(prefix):] for c in self._children(self.path(name)) if c.startswith(prefix)]

    def has_load(self, name: str, load_id: str) -> bool:
        return self._exists(f"{self._load_path(name, load_id)}/{_SUCCESS}")

    def read_load(self, name: str, load_id: str) -> DataFrame:
        return self.spark.read.parquet(self._load_path(name, load_id))

    def read_loads(self, name: str) -> DataFrame:
        """All loads of the table, with the load id column."""
        return (
            self.spark.read.option("basePath", self.path(name))
            .parquet(self.path(name))
            .withColumn(LOAD_COLUMN, F.col(LOAD_COLUMN).cast("string"))
        )

    # -- snapshots: replace a table computed from itself --------------------
    def _versions(self, name: str) -> list[int]:
        found = []
        for child in self._children(self.path(name)):
            match = re.fullmatch(r"v=(\d+)", child)
            if match and self._exists(f"{self.path(name)}/{child}/{_SUCCESS}"):
                found.append(int(match.group(1)))
        return sorted(found)

    def snapshot_path(self, name: str) -> str | None:
        """Path of the newest committed version, or None."""
        versions = self._versions(name)
        return f"{self.path(name)}/v={versions[-1]:08d}" if versions else None

    def read_snapshot(self, name: str) -> DataFrame | None:
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/v={versions[-1]:08d}")

    def write_snapshot(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write the next version, with a folder for each value of ``by``."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        target = f"{self.path(name)}/v={nxt:08d}"
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(by) if by else writer).parquet(target)
        return self.spark.read.parquet(target)

    # -- run markers ---------------------------------------------------------
    def _marker(self, run: str, step: str) -> str:
        return f"{self.root}/_runs/{run}/{step}.json"

    def step_result(self, run: str, step: str) -> dict | None:
        path = self._marker(run, step)
        if not self._exists(path):
            return None
        fs, hpath = self._fs(path)
        stream = fs.open(hpath)
        try:
            text = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def mark_step(self, run: str, step: str, result: dict) -> None:
        fs, hpath = self._fs(self._marker(run, step))
        stream = fs.create(hpath, True)
        try:
            stream.write(bytearray(json.dumps(result).encode("utf-8")))
        finally:
            stream.close()


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a lazy query; readers of the view re-run it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)

"""Shared plumbing of the streaming jobs.

Every job reads a table's files with the file stream source and processes
micro-batches in ``foreachBatch``. Each micro-batch writes its output as
load ``e<epoch>`` of the sink tables (``Warehouse.append_load``), so a batch
replayed after a failure replaces its own output: progress is the stream's
checkpoint plus loads keyed by epoch, and nothing is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.sources.schemas import SCHEMAS
from cuadra.sources.warehouse import Warehouse, checkpoint_root, source_namespace


def stream_path(source_dir: str, table: str) -> str:
    """A path the file source can watch for ``<table>.parquet``, whether it
    is a single file or a folder of files."""
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def read_stream(spark: SparkSession, path: str, table: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def epoch_load(epoch_id: int) -> str:
    return f"e{epoch_id:012d}"


# -- copies that arrive at the same time ---------------------------------------------

def release(wh: Warehouse, name: str, batch: DataFrame, arrival: str, load: str) -> DataFrame:
    """The rows of this and earlier batches that can be judged now.

    Of copies that arrived at the same time, one wins by its values, and the next
    batch may still hold another. So rows of the latest arrival time are held back,
    in load ``load`` of ``<name>_retenidas``, until a later arrival comes."""
    held = f"{name}_retenidas"
    rows = batch
    before = [other for other in wh.load_ids(held) if other < load]
    if before:
        rows = rows.unionByName(wh.read_load(held, max(before)))
    latest = F.col(arrival).eqNullSafe(rows.agg(F.max(arrival)).scalar())
    wh.append_load(rows.where(latest), held, load)
    return rows.where(~latest)


def held_back(wh: Warehouse, name: str) -> DataFrame:
    """The rows that still wait for a later arrival."""
    held = f"{name}_retenidas"
    return wh.read_load(held, max(wh.load_ids(held)))


def default_checkpoint(spark: SparkSession, job: str, sink_root: str) -> str:
    """Stream progress lives next to the sink it feeds: one checkpoint per
    job and output namespace, so progress and sink never part."""
    return f"{checkpoint_root(spark)}/{job}/{source_namespace(sink_root)}"


def run_available(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    processing_time: str | None = None,
):
    """Run ``handler`` on every micro-batch. Without ``processing_time``
    the query processes what is available and stops (a scheduled run);
    with it, the query keeps running and is returned to the caller."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query

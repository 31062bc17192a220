"""Token-id files: the ids of all documents in order, coded with Simple-8b.

Files are Parquet, so that they can be written and read on any store and by
retried tasks. A row is a block of whole documents: ``part`` and ``block``
order the blocks, ``doc_ids`` and ``lengths`` say which ids are whose and
``words`` holds the coded ids. ``offsets`` counts the ids before every 1,024th
word, so a reader can decode a block at once or begin in its middle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadra.llm import simple8b
from cuadra.llm.tokens import encoder_for

#: Ids after which a block ends; a longer document is a block of its own.
BLOCK_IDS = 1 << 18
OFFSET_WORDS = 1024
_BLOCKS = "part int, block int, doc_ids binary, lengths binary, offsets binary, words binary"


def _encode(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer, end_id)
        docs, texts, lengths, held, block, part = [], [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            words = simple8b.encode(np.frombuffer(b"".join(texts), "<u4"))
            values = [part, block, np.array(docs, np.int64).tobytes(), np.array(lengths, np.int64).tobytes(),
                      simple8b.offsets(words)[::OFFSET_WORDS].tobytes(), words.tobytes()]
            kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds)], ["part", "block", "doc_ids", "lengths", "offsets", "words"]
            )

        for batch in batches:
            for doc, text, own in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                ids = encoder.encode(text.as_py())
                part = own
                docs.append(doc)
                lengths.append(len(ids) // 4)
                texts.append(ids)
                held += len(ids) // 4
                if held >= BLOCK_IDS:
                    yield row()
                    docs, texts, lengths, held, block = [], [], [], 0, block + 1
        if docs:
            yield row()

    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0, partitions: int | None = None) -> None:
    """Write the ids of ``documents(doc_id, text)`` under ``path``, in ascending
    order of ``doc_id``; each document ends with ``end_id``. Null texts are
    empty; rows that repeat an id stay, ordered by text; other columns are
    ignored."""
    n = partitions or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.select("doc_id", "text").repartitionByRange(n, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered = ordered.select("doc_id", "text", F.spark_partition_id().alias("part"))
    ordered.mapInArrow(_encode(tokenizer, end_id), _BLOCKS).write.option("compression", "uncompressed").parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, block, docs, lengths, words in zip(*(batch.column(c) for c in ("part", "block", "doc_ids", "lengths", "words"))):
            ids = simple8b.decode(np.frombuffer(words.as_buffer(), np.uint64)).astype("<u4")
            lengths = np.frombuffer(lengths.as_buffer(), np.int64)
            ends = np.cumsum(lengths)
            sums = [zlib.crc32(ids[e - n : e]) for n, e in zip(lengths, ends)]
            k = len(lengths)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(k, part.as_py(), np.int32)), pa.array(np.full(k, block.as_py(), np.int32)),
                 pa.array(np.frombuffer(docs.as_buffer(), np.int64)), pa.array(ends - lengths), pa.array(lengths), pa.array(sums, pa.int64())],
                ["part", "block", "doc_id", "block_start", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark, path: str) -> DataFrame:
    """Decode the files under ``path``: per document ``start`` (ids of all
    documents before it), ``n_tokens`` and the ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(_BLOCKS).parquet(path)
    rows = blocks.mapInArrow(_decode, "part int, block int, doc_id long, block_start long, n_tokens long, ids_crc32 long")
    # One row per block: the blocks' own lengths are enough for their starts.
    sizes = blocks.select("part", "block", "lengths").mapInArrow(_block_sizes, "part int, block int, size long")
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "block", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("inside")).join(parts, "part")
    return rows.join(starts, ["part", "block"]).select(
        "doc_id", (F.col("part_start") + F.col("inside") + F.col("block_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def _block_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [int(np.frombuffer(x.as_buffer(), np.int64).sum()) for x in batch.column(2)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64())], ["part", "block", "size"])

"""The operators applied to the tables of a source folder.

Each job takes the session and the folder and returns one row per document,
page or query, with digests by which a result can be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.byte_bpe import decode_ids, encode_text
from cuadra.llm.centroids import with_inertia
from cuadra.llm.decontamination import find_contamination
from cuadra.llm.html_text import extract_pages
from cuadra.llm.packing import pack_documents
from cuadra.llm.repeated_passages import repeat_digests
from cuadra.llm.sharding import shard_by_slots
from cuadra.llm.similarity_join import similar_groups
from cuadra.llm.storage import Scratch
from cuadra.llm.token_alignment import align_tokens
from cuadra.llm.token_files import read_token_index, write_token_files
from cuadra.llm.tokens import tokenizer_file
from cuadra.llm.topk_search import top_neighbours
from cuadra.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def similar_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 80 % or more."""
    return similar_groups(_table(spark, source_dir, "documents"))


def document_shards_job(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Every document's shard and its position there, shards near equal in bytes."""
    assigned, _ = shard_by_slots(_table(spark, source_dir, "documents"), shards)
    return assigned.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def benchmark_hits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in every document, and whether they contaminate it."""
    found = find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def page_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_pages(_table(spark, source_dir, "pages"))


def nearest_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return top_neighbours(_table(spark, source_dir, "embeddings"))


def token_files_job(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token-id files and index them from what was written."""
    path = f"{Scratch(spark, 'token-files').root}/ids"
    write_token_files(_table(spark, source_dir, "documents"), path, tokenizer or tokenizer_file())
    return read_token_index(spark, path)


def packed_documents_job(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(_table(spark, source_dir, "documents"), tokenizer or tokenizer_file())


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document without passages that occur earlier."""
    return repeat_digests(_table(spark, source_dir, "documents"))


def toxic_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a chain fitted on the labelled ones."""
    documents = _table(spark, source_dir, "documents")
    chain = train_toxicity(documents, _table(spark, source_dir, "labels"))
    return score_toxicity(documents.select("doc_id", "text"), chain).drop("text")


def encoded_documents_job(spark: SparkSession, source_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document as byte-level BPE tokens, and the text decoded from them."""
    ranks = ranks or tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = _table(spark, source_dir, "documents").select("doc_id", encode_text("text", ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids("ids", ranks))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens_job(spark: SparkSession, source_dir: str, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document."""
    a_file, b_file = a_file or tokenizer_file(), b_file or tokenizer_file("piece_bpe_32k.model")
    aligned = align_tokens(_table(spark, source_dir, "documents").select("doc_id", "text"), a_file, b_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def clustered_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's cluster among sixteen, with the clusters' inertia."""
    return with_inertia(_table(spark, source_dir, "embeddings"))

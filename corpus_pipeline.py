"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, source_dir). ``run`` writes a stage's
result as Parquet and gives it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadra.llm.decontamination import find_contamination
from cuadra.llm.packing import pack_documents
from cuadra.llm.repeated_passages import remove_repeats
from cuadra.llm.similarity_join import similar_groups
from cuadra.llm.storage import Scratch
from cuadra.llm.tokens import tokenizer_file
from cuadra.llm.toxicity import score_toxicity, train_toxicity

#: Words that packing remembers in a worker process, whose memory earlier stages share.
PACKING_WORDS = 400_000


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier chain does not reject."""
    chain = train_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return score_toxicity(docs, chain).where("not is_toxic").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document, the one of smallest id, of each group of similar ones."""
    groups = similar_groups(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_anti").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that benchmark items do not contaminate."""
    hits = find_contamination(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet")).where("contaminated")
    return docs.join(hits.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' places in sequences of 1,024 tokens."""
    return pack_documents(docs, tokenizer_file(), max_words=PACKING_WORDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", drop_similar),
    ("repeated passages", cut_repeats),
    ("benchmark contamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.save(stage(spark, docs, source_dir), f"stage{number}")
    return docs

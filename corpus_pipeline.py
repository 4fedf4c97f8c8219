"""From raw documents to packed training batches, one stored stage after the other.

Toxic documents go, one document of each near-duplicate class stays, documents holding
benchmark questions go, secrets are blanked out, and what remains is packed into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_layers.llm import decontamination, jaccard_join, packing, secret_scans, toxicity
from retail_layers.llm.common import read_table, stored
from retail_layers.session import fresh_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keeping_columns(stage: Stage) -> Stage:
    """Let a stage return the columns it was given, whatever they are called.

    Those that a document need not have get plain names meanwhile, which no step of a stage uses.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        names = [name if name in DOCUMENT_COLUMNS else f"other_{i}" for i, name in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), source_dir).select(*names).toDF(*docs.columns)

    return run_stage


@keeping_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that the chain fitted on the folder's labels does not call toxic."""
    chain = toxicity.document_chain(spark, source_dir)
    scored = toxicity.score_toxicity(docs, chain, toxicity.CATEGORIES)
    return scored.where(~F.col("is_toxic"))


@keeping_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of texts that share 80% of their word 5-grams."""
    return jaccard_join.drop_near_duplicates(docs)


@keeping_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents that hold no question of the benchmark, reworded values included."""
    marked = decontamination.mark_leaks(docs, read_table(spark, source_dir, "benchmark"))
    return marked.where(F.size("leaks") == 0)


@keeping_columns
def blank_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts that hold any; their ``n_chars`` follows."""
    found = secret_scans.find_secrets(docs, fresh_dir(spark, "secret-ledger"))
    held = F.size("secrets") > 0
    clean = found.withColumn("text", F.when(held, secret_scans.redact("text")).otherwise(F.col("text")))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return clean.withColumn("n_chars", F.when(held, length).otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Assign every piece of every text to a padded batch."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", blank_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is stored before the next one reads it."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and works on
all rows that the one before it kept; all but the last return the columns of
``documents``. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.jaccard import jaccard_components
from clickflow.llm.mixing import mix_sources
from clickflow.llm.order import settled
from clickflow.llm.packing import pack_documents
from clickflow.llm.queries import DECISION, tokenizer_file
from clickflow.llm.secret_scan import redact_secrets
from clickflow.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the decision threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_toxicity(docs, labels).where(F.col("toxicity") < DECISION).drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = jaccard_components(docs.select("doc_id", "text"), percent=75)
    others = settled(groups.where("component_id != doc_id").select("doc_id"), "near-duplicates")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or thinned by source, in random order."""
    return mix_sources(docs).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents.parquet`` of a folder, each written before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, folder), name)
    return docs

"""The corpus operators applied to the tables of a folder.

Every function takes (spark, folder) and reads ``documents.parquet``,
``labels.parquet`` or ``embeddings.parquet`` there. Tokenizer files are looked up
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import fingerprints as fingerprints_
from clickflow.llm.fill_in_middle import fill_in_middle, restored
from clickflow.llm.jaccard import jaccard_components
from clickflow.llm.labelled import held_out
from clickflow.llm.languages import identify_languages
from clickflow.llm.mixing import mix_sources
from clickflow.llm.nearest import integer_vectors, top_k
from clickflow.llm.order import work_path
from clickflow.llm.packing import pack_documents
from clickflow.llm.personal_data import BASE_KINDS as PERSONAL_KINDS
from clickflow.llm.personal_data import find_personal_data
from clickflow.llm.quality import score_quality
from clickflow.llm.secret_scan import BASE_KINDS, find_secrets, span_list
from clickflow.llm.token_files import read_token_files, write_token_files
from clickflow.llm.toxicity import score_toxicity

#: From this score on, a document counts as toxic or as good.
DECISION = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _decided(score: Column) -> Column:
    return (score >= DECISION).cast("int")


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """MinHash fingerprints of all documents and of an edited copy of each, with their likeness."""
    return fingerprints_.edited_fingerprints(_table(spark, folder, "documents"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated or thinned so that small sources weigh more, in random order."""
    return mix_sources(_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files and describe what is read back from them."""
    path = work_path(spark, "token-files")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return read_token_files(spark, path).select(
        "doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles, directly or in a chain."""
    return jaccard_components(_table(spark, folder, "documents"), percent=75)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from two thirds of the labels."""
    fold = held_out(folds=3, fold=1)
    labels = _table(spark, folder, "labels").where(~fold)
    scored = score_toxicity(_table(spark, folder, "documents"), labels)
    score = F.col("toxicity")
    return scored.select("doc_id", fold.alias("held_out"), score.alias("score"), _decided(score).alias("predicted"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from three quarters of those that name one."""
    docs, fold = _table(spark, folder, "documents"), held_out(folds=4, fold=2)
    found = identify_languages(docs, docs.where(~fold), tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", fold.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from three quarters of the labels."""
    fold = held_out(folds=4, fold=2)
    labels = _table(spark, folder, "labels").where(~fold)
    scored = score_quality(_table(spark, folder, "documents"), labels)
    score = F.col("quality_score")
    return scored.select("doc_id", fold.alias("held_out"), score.alias("score"), _decided(score).alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    docs = _table(spark, folder, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=2048)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    return top_k(integer_vectors(_table(spark, folder, "embeddings")), F.col("vec_id") % 50 == 0, k=5)


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in all documents: how many of each kind, and where."""
    found = find_secrets(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: how many of each kind, and where."""
    found = find_personal_data(_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("personal", lambda s: s["kind"].isin(*PERSONAL_KINDS))
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in PERSONAL_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("personal")).alias("spans"),
    )


def fill_in_the_middle(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut in three and reordered, with digests of the new text and of the one restored from it."""
    return fill_in_middle(_table(spark, folder, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restored(F.col("fim_text"), F.col("form")), 256).alias("restored_sha256"),
    )

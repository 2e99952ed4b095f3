"""The corpus operators applied to the tables of a dataset folder.

Every function takes a session and the folder, reads whole tables and returns
one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.decontaminate import benchmark_matches
from sparkfolio.llm.mixing import mix_sources
from sparkfolio.llm.pages import extract_main_text
from sparkfolio.llm.quality import select_quality
from sparkfolio.llm.repeats import remove_repeats
from sparkfolio.llm.secrets import BASE_KINDS, find_secrets
from sparkfolio.llm.sequences import write_training_order
from sparkfolio.llm.simhash import near_duplicates
from sparkfolio.llm.token_counts import count_tokens
from sparkfolio.llm.topk import nearest_vectors
from sparkfolio.llm.toxicity import score_toxicity
from sparkfolio.sources.tables import read_table

CONTEXT_TOKENS = 2048  # tokens that a model reads at once


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each page, with its length in characters."""
    pages = extract_main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Copies of benchmark passages found in documents."""
    return benchmark_matches(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What stays of each document without passages that occur elsewhere."""
    kept = remove_repeats(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The ten best inner products of every hundredth vector."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = near_duplicates(read_table(spark, base, "documents"), shingle=4, bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_selection(spark: SparkSession, base: str) -> DataFrame:
    """Documents drawn for their likeness to labelled good ones."""
    chosen = select_quality(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "labels"))
    return chosen.select("doc_id", "log_weight", "noisy_weight")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document a mix with weighted sources takes."""
    mixed = mix_sources(read_table(spark, base, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def training_order(spark: SparkSession, base: str) -> DataFrame:
    """Token sequences of all documents, written in training order."""
    return write_training_order(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Number and places of secrets in each document."""
    docs = find_secrets(read_table(spark, base, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base_spans = F.filter("secrets", lambda s: s["kind"].isin(BASE_KINDS))
    return docs.select("doc_id", *map(of_kind, BASE_KINDS), F.sha2(listed(base_spans), 256).alias("base_sha256"),
                       listed(F.col("secrets")).alias("spans"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of each document, by a classifier that never saw the labels
    of one document in five, so that its accuracy can be told from them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, base, "labels").filter(~held_out)
    scored = score_toxicity(read_table(spark, base, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")

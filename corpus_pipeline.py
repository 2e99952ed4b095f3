"""From raw documents to token sequences in training order.

Each stage takes the session, the documents that the stages before it kept,
and the dataset folder. All but the last return documents with the columns
they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.decontaminate import benchmark_matches
from sparkfolio.llm.mixing import mix_sources
from sparkfolio.llm.quality import select_quality
from sparkfolio.llm.queries import tokenizer_file
from sparkfolio.llm.sequences import write_training_order
from sparkfolio.llm.simhash import near_duplicates
from sparkfolio.session import materialize
from sparkfolio.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that resemble the labelled good ones."""
    return select_quality(docs, read_table(spark, base, "labels")).select(*docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """Rows with a key of their own, ``row``, since ids may be missing or
    repeated. They are written, so that every use sees the same keys."""
    return materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id,
    or any if none has an id."""
    rows = numbered(docs)
    groups = near_duplicates(rows, shingle=4, bits=4, key="row").join(rows.select("row", "doc_id"), "row")
    first = groups.groupBy("component_id").agg(F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    return rows.join(first.select("row"), "row", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages."""
    rows = numbered(docs)
    leaks = benchmark_matches(rows, read_table(spark, base, "benchmark"), key="row").select(F.col("doc_id").alias("row"))
    return rows.join(materialize(leaks.distinct(), "leaks"), "row", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as the mix takes them. All first copies come before
    the second ones, since texts are later joined end to end: a model shouldn't
    read one twice in a row."""
    rows = numbered(docs)
    taken = mix_sources(rows, key="row").filter("copies > 0").select(F.col("doc_id").alias("row"), "copies")
    copies = rows.join(taken, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return copies.sortWithinPartitions("copy", F.xxhash64("row")).select(*docs.columns)


def write_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token sequences in training order, one row per slot."""
    return write_training_order(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mix", mix),
    ("sequences", write_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is
    written to the shared folder and read by the next."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "-"))
    return docs

"""Whole-table replacement for result tables.

``publish`` writes a complete new version folder, then appends its number to
the table's commit log; ``read_published`` reads the newest committed
version. A reader therefore sees either the previous result or the new one,
never a half-written refresh, and a failed refresh leaves an uncommitted
folder that the next attempt replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.session import table_exists


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    commits = f"{table_dir}/_commits"
    return sorted(r["version"] for r in spark.read.parquet(commits).collect()) if table_exists(spark, commits) else []


def publish(df: DataFrame, table_dir: str) -> int:
    spark = df.sparkSession
    versions = committed_versions(spark, table_dir)
    version = (versions[-1] + 1) if versions else 1
    df.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{table_dir}/_commits")
    return version


def read_published(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    v = versions[-1] if version is None else version
    return spark.read.parquet(f"{table_dir}/v={v}")


def write_table(df: DataFrame, name: str, out_dir: str | None = None, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite ``out_dir`` (or a fresh folder under the shared checkpoint
    root) with ``df`` and return the written table."""
    from sparkfolio.session import scratch_path
    spark = df.sparkSession
    path = out_dir or scratch_path(spark, name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns) if partition_by else out

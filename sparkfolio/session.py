"""Session-level helpers: the shared scratch folder and lineage cuts.

Intermediate tables are written under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster points at shared
storage, so a lost executor never loses a result that later stages need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Only a session that runs inside one process may go without the setting;
    it gets a new temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root and (spark.sparkContext.master == "local" or spark.sparkContext.master.startswith("local[")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(e.g. an object-store or HDFS folder) before running jobs that "
            "write intermediate tables"
        )
    return root.rstrip("/")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is at ``path``. Only a missing path or an
    empty folder means no; any other error is raised."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/sparkfolio/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage of long pipelines (repeated fits read the same
    prepared table) and makes the result survive executor loss.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

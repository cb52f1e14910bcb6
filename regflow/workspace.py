"""Where jobs keep the tables they write between stages.

Intermediate tables (landed answers, staged snapshot stores, stream checkpoints) go under the
shared folder the cluster names in ``spark.checkpoint.dir``, which every executor can reach. Each
run takes a fresh sub-folder, so runs never overwrite one another and nothing is deleted.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Only a local session without one gets a private folder, and only then is the setting made.
    """
    configured = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder every executor can reach before running this job"
        )
    local = tempfile.mkdtemp(prefix="regflow-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder path for one run of a job."""
    return f"{shared_dir(spark)}/regflow/{label}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared folder and read it back, which cuts its lineage."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

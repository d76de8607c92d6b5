"""Scratch storage that survives executor loss.

All data is written under ``spark.checkpoint.dir``, which must point to shared storage on a cluster.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Random IDs make up much of every table, and Spark's default codec cannot compress them.
PARQUET_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ticketloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/ticketloom/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint an aggregate so that downstream consumers do not each recompute it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet and read it back.

    Unlike a checkpoint, this supports column pruning and gives joins accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(frame.schema).parquet(path)

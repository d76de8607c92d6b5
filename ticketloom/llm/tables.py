"""Corpus directory helpers and constants shared by the jobs and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from ticketloom.llm.toxicity import ToxicityModel, fit_toxicity

# Selects the 25% of documents held out from all model training for evaluation.
IS_HELD_OUT = "(crc32(binary(string(doc_id))) % 4 <=> 2)"

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def read_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read ``<corpus_dir>/<table>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table}.parquet")


def train_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, corpus_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return fit_toxicity(read_table(spark, corpus_dir, "documents"), labels)

"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns. See each operator's docstring for how it handles nulls, empty texts and duplicate rows.

    spark-submit corpus_pipeline.py /data/corpus /data/shards
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from ticketloom.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from ticketloom.llm.steps import stored
from ticketloom.llm.tables import SOURCE_WEIGHTS, read_table, train_toxicity_model
from ticketloom.session import start_session

NUM_SHARDS = 24


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels."""
    return toxicity.remove_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return near_duplicates.remove_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip benchmark text from the rest."""
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, preserving the total size."""
    return mixing.mix_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a region, rack, shard and slot."""
    return sharding.assign_shards(docs, sharding.build_uniform_tree(NUM_SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, write the shards and list the output files."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shards for training."
    )
    parser.add_argument("source", help="the corpus folder")
    parser.add_argument("target", help="a new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(start_session(), args.source), args.target).show(
        truncate=False
    )


if __name__ == "__main__":
    main()

"""Small corpora and helpers for the operator tests. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Covers texts with no words, unusual whitespace and characters, and a single very long word.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r",
    "...",
    "one",
    "ÉCOLE École école 東京 🙂",
    "a\x00b\x0bc\x0cd\x85e",
    "x" * 50_000,
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size score predicted shard slot spans item_ids n_words n_hit draw before place "
    "words lines kept node digest tree_ target taken fingerprint n_lines n_tokens _0 a.b"
).split()


def create_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = "doc_id long, text string"
):
    """Create a DataFrame from ``rows``, spread across multiple partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a column for each conflicting name, with the name as its value, plus a map column."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return docs_df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("props")
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, replaced: Sequence[str] = ()
) -> None:
    """Assert that conflicting columns in ``replaced`` are overwritten and the rest unchanged."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    rows = result_df.collect()
    assert rows
    for name in CONFLICTING_COLUMN_NAMES:
        assert all((row[name] == name) != (name in replaced) for row in rows), name


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words with a Zipf-like frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Copy ``words`` and apply up to ``num_edits`` random insertions, deletions or replacements."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        replacement = [f"e{rng.randrange(10**6)}"][: rng.randrange(2)]
        words[position : position + rng.randrange(2)] = replacement
    return words


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(map(tuple, rows), key=repr)

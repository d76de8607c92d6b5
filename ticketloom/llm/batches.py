"""Apply Python functions to text columns within each partition, in size-bounded batches."""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ticketloom.llm.rows import packed_column_names

# Intermediate arrays can be tens of times larger than the input text.
BATCH_BYTES = 2 * 1024 * 1024

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def map_texts(
    packed_df: DataFrame,
    func: Callable[..., Sequence],
    result_ddl: str,
    *,
    texts: Sequence[str] = ("text",),
    also: Sequence[str] = (),
    keep_text: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the packed rows with the columns computed by ``func``, without a shuffle.

    Args:
        func: takes one list per column in ``texts`` and ``also``, and returns one list or array
            per column in ``result_ddl``. Texts are passed as UTF-8 bytes, with nulls as empty.
        result_ddl: the schema of the new columns, as a DDL string.
        texts: the packed text columns to read. They are dropped unless ``keep_text`` is set.
        also: additional top-level columns to pass to ``func``.
        batch_bytes: the approximate bytes of text per call. A single text is never split.
    """
    column_names = packed_column_names(packed_df)
    flat_df = packed_df.select("row.*", *also)
    flat_df = flat_df.toDF(*(f"_{i}" for i in range(len(flat_df.columns))))
    text_indices = [
        [name.lower() for name in column_names].index(col.lower()) for col in texts
    ]
    passthrough_indices = [
        i for i in range(len(column_names)) if keep_text or i not in text_indices
    ]
    result_schema = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]
    output_schema = StructType(
        [*(flat_df.schema[i] for i in passthrough_indices), *result_schema]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch, text_indices, batch_bytes):
                results = func(
                    *(as_bytes(chunk.column(i)) for i in text_indices),
                    *(
                        column.to_pylist()
                        for column in chunk.columns[len(column_names) :]
                    ),
                )
                columns = [chunk.column(i) for i in passthrough_indices]
                columns += [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, arrow_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(columns, output_schema.names)

    row_struct = F.struct(
        *(F.col(f"_{i}").alias(column_names[i]) for i in passthrough_indices)
    )
    return flat_df.mapInArrow(process_batches, output_schema).select(
        row_struct.alias("row"), *result_schema.names
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _split_batch(
    batch: pa.RecordBatch, text_indices: Sequence[int], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    row_bytes = sum(
        pc.binary_length(batch.column(i)).fill_null(0).to_numpy() for i in text_indices
    )
    chunk_ids = np.cumsum(row_bytes, dtype=np.int64) // batch_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*starts, batch.num_rows]):
        yield batch.slice(start, end - start)

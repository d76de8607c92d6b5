"""Size-limited stratified samples of labelled texts for training classifiers."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketloom.functions.expressions import aliased_columns

MAX_LABELS = 1000


def labelled_sample(examples: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample distinct, non-empty labelled texts up to ``sample_bytes``, without truncating any.

    ``examples`` has ``doc_id``, ``text`` and ``label``; rows with a null label are ignored.
    Each label gets an equal byte budget, so rare labels are included in full. Sampling is
    hash-based, so the result does not depend on the input partitioning.

    Raises:
        ValueError: if there are more than ``MAX_LABELS`` labels.
    """
    candidates = examples.selectExpr(
        "string(label) AS label",
        "binary(text) AS text",
        "octet_length(text) AS bytes",
        "shiftrightunsigned(xxhash64(doc_id, text), 11) / pow(2, 53) AS draw",
    ).filter("label IS NOT NULL AND bytes > 0")
    totals = (
        candidates.groupBy("label").agg(F.sum("bytes")).limit(MAX_LABELS + 1).collect()
    )
    if len(totals) > MAX_LABELS:
        raise ValueError(f"cannot learn more than {MAX_LABELS} labels")
    if not totals:
        return candidates.limit(0)

    # Sample about twice each label's budget map-side to limit the shuffle, then trim to the budget.
    label_budget = sample_bytes // len(totals)
    fractions = (
        F.lit(x) for label, total in totals for x in (label, 2 * label_budget / total)
    )
    return (
        candidates.filter(F.col("draw") < F.create_map(*fractions)[F.col("label")])
        .filter(F.col("bytes") <= label_budget)
        .groupBy("label", "text", "bytes")
        .agg(*aliased_columns(draw="min(draw)"))
        .selectExpr("*", "sum(bytes) OVER (PARTITION BY label ORDER BY draw) AS so_far")
        .filter(F.col("so_far") <= label_budget)
    )


def texts_by_label(sample: pa.Table) -> dict[str, list[bytes]]:
    """Group the texts of a ``labelled_sample`` by label, in a deterministic order."""
    texts: dict[str, list[bytes]] = {}
    for row in sample.sort_by(
        [("label", "ascending"), ("draw", "ascending")]
    ).to_pylist():
        texts.setdefault(row["label"], []).append(row["text"])
    return texts

"""Test the corpus pipeline end to end, and each stage on edge-case input."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)
from ticketloom.llm import jobs
from ticketloom.llm.decontamination import find_contamination
from ticketloom.llm.steps import stored
from ticketloom.llm.tables import read_table

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_output_is_filtered_mixed_and_sharded(spark, sample):
    source_dir = sample("sf0.01")
    result_df = corpus_pipeline.run(spark, source_dir)
    rows = result_df.collect()
    doc_counts = Counter(row.doc_id for row in rows)
    assert len(doc_counts) > 300 and max(doc_counts.values()) in (2, 3)

    toxic_rows = (
        jobs.score_toxicity(spark, source_dir).filter("predicted = 1").collect()
    )
    assert toxic_rows and not any(row.doc_id in doc_counts for row in toxic_rows)
    original_texts = dict(
        read_table(spark, source_dir, "documents").select("doc_id", "text").collect()
    )
    assert len({original_texts[doc_id] for doc_id in doc_counts}) == len(doc_counts)
    contamination_df = find_contamination(
        result_df, read_table(spark, source_dir, "benchmark")
    )
    assert contamination_df.filter("n_hit > 0").isEmpty()
    for shard in range(corpus_pipeline.NUM_SHARDS):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots and slots == list(range(len(slots)))


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, sample, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (n, text, None, [None, "a"][n % 2], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, [*rows, *rows, (None,) * 5], DOCS_SCHEMA)
    )
    result_df = stored(stage(spark, docs_df, sample("sf0.001")))
    if name == "sharding":
        assert_extra_columns_preserved(result_df, replaced=["shard", "slot"])
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_extra_columns_preserved(result_df)
    assert stored(
        stage(spark, create_partitioned_df(spark, [], DOCS_SCHEMA), sample("sf0.001"))
    ).isEmpty()

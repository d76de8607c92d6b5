"""Test source mixing against reference iterative redistribution and cumulative sums."""

import random
import re
from collections import Counter

import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    sort_rows,
    with_conflicting_columns,
)
from tests.settings import session_settings
from ticketloom.llm import jobs, mixing
from ticketloom.llm.prefix_sums import PrefixSums

DOCS_SCHEMA = "doc_id long, source string, text string, n_chars long"
WEIGHTS_SCHEMA = "source string, weight double"


def tokenize(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def compute_expected_targets(sizes, weights, share, max_epochs):
    targets, remaining_budget = {}, share * sum(sizes.values())
    while uncapped_sources := [source for source in sizes if source not in targets]:
        scale = remaining_budget / sum(weights[source] for source in uncapped_sources)
        capped_sources = [
            source
            for source in uncapped_sources
            if scale * weights[source] > max_epochs * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weights[source] for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        remaining_budget -= sum(targets[source] for source in capped_sources)
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["big", "Mid", "tiny", "é", None], [60, 20, 2, 9, 9], k=300)
    texts = [*EDGE_CASE_TEXTS, *(" a\tb\n" * rng.randrange(1, 30) for _ in sources)]
    rows = [
        (n, source, texts[n], len(texts[n] or "")) for n, source in enumerate(sources)
    ]
    return [*rows, rows[20], (None, "big", "no id", 5), (900, "wordless", "", 0)]


def test_prefix_sums_carry_across_key_ranges(spark):
    rng = random.Random(2)
    keys = [
        -(2**63),
        2**63 - 1,
        0,
        0,
        -1,
        *(rng.randrange(-(2**63), 2**63) for _ in range(400)),
    ]
    rows = [
        (rng.choice(["a", None]), key, n, rng.randrange(5))
        for n, key in enumerate(keys)
    ]
    expected, totals = [], Counter()
    for group, key, row_id, amount in sorted(rows, key=lambda row: row[1:]):
        expected.append((group, key, row_id, amount, totals[group]))
        totals[group] += amount
    prefix_sums = PrefixSums(
        create_partitioned_df(spark, rows, "g string, k long, n int, a long"),
        "g",
        "k",
        "a",
    )
    assert sort_rows(prefix_sums.apply(ties="n").collect()) == sort_rows(expected)


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0, 2.9, 5.0])
def test_targets_match_iterative_redistribution(spark, share):
    sizes = {"a": 10, "b": 1000, "c": 0, "d": 90, "e": 400, None: 55}
    weights = dict(zip(sizes, [5.0, 2.0, 1.0] * 2))
    targets_df = mixing.compute_source_targets(
        create_partitioned_df(spark, sizes.items(), "source string, size long"),
        create_partitioned_df(spark, weights.items(), WEIGHTS_SCHEMA),
        share,
        max_epochs=3,
    )
    targets = {row.source: row.target for row in targets_df.collect()}
    assert targets == pytest.approx(compute_expected_targets(sizes, weights, share, 3))


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, rows):
    actual = mixing.assign_cyclic_weights(
        create_partitioned_df(spark, rows, DOCS_SCHEMA), [5, 2, 1]
    ).collect()
    assert dict(actual) == {
        "Mid": 5,
        "big": 2,
        "tiny": 1,
        "wordless": 5,
        "é": 2,
        None: 1,
    }


def test_each_source_contributes_its_exact_budget(spark, rows):
    docs_df = create_partitioned_df(spark, rows, DOCS_SCHEMA)
    weights_df = mixing.assign_cyclic_weights(docs_df, [5, 2, 1])
    plan_rows = mixing.plan_mixture(
        docs_df.withColumn("size", mixing.word_count()), weights_df
    ).collect()
    assert sort_rows(row[:4] for row in plan_rows) == sort_rows(rows)
    for source in {row.source for row in plan_rows}:
        source_rows = [row for row in plan_rows if row.source == source]
        assert sum(row.taken for row in source_rows) == round(source_rows[0].target)
        assert (
            sum(len(tokenize(row.text)) for row in source_rows)
            == source_rows[0].source_size
        )
        assert sum(0 < row.partial < row.size for row in source_rows) <= 1
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)

    mixed_rows = mixing.mix_documents(docs_df, weights_df).collect()
    original_texts = {row.doc_id: row.text for row in plan_rows}
    assert all(original_texts[row.doc_id].startswith(row.text) for row in mixed_rows)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)
    planned_word_counts = sum(
        (Counter({row.doc_id: row.taken}) for row in plan_rows), Counter()
    )
    assert (
        Counter(row.doc_id for row in mixed_rows for _ in tokenize(row.text))
        == planned_word_counts
    )


def test_mixture_depends_on_seed_not_partitioning(spark, rows):
    docs_df = create_partitioned_df(spark, rows, DOCS_SCHEMA)
    weights_df = create_partitioned_df(
        spark, [("big", 1.0), ("Mid", None)], WEIGHTS_SCHEMA
    )
    baseline = sort_rows(mixing.mix_documents(docs_df, weights_df, share=0.3).collect())
    assert {row[1] for row in baseline} == {"big"}
    with session_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            sort_rows(
                mixing.mix_documents(docs_df.coalesce(1), weights_df, 0.3).collect()
            )
            == baseline
        )
    assert (
        sort_rows(mixing.mix_documents(docs_df, weights_df, 0.3, seed=1).collect())
        != baseline
    )


def test_handles_conflicting_columns_and_empty_input(spark, rows):
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows, DOCS_SCHEMA))
    mixed_df = mixing.mix_documents(docs_df, mixing.assign_cyclic_weights(docs_df, [1]))
    assert mixed_df.columns == docs_df.columns
    assert_extra_columns_preserved(mixed_df)
    assert mixing.mix_documents(
        docs_df.limit(0), mixing.assign_cyclic_weights(docs_df.limit(0), [1])
    ).isEmpty()


def test_job_preserves_total_size_without_python_udfs(spark, sample):
    plan_df = jobs.plan_source_mixture(spark, sample("sf0.001"))
    size_diff, num_sources = plan_df.selectExpr(
        "sum(size - taken)", "count(DISTINCT source)"
    ).first()
    assert abs(size_diff) <= num_sources / 2
    assert not re.search("Python|Arrow", get_physical_plan(plan_df))

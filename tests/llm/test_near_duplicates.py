"""Test MinHash estimates against Jaccard similarity, and clusters against brute-force search."""

import math
import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    create_partitioned_df,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from ticketloom.llm import jobs, minhash, near_duplicates, tiles
from ticketloom.llm.near_duplicates import find_near_duplicates, remove_near_duplicates
from ticketloom.llm.tables import read_table


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates_brute_force(docs):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in docs}
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(cluster), doc_id == min(cluster))
        for doc_id, cluster in clusters.items()
    ]


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    texts = []
    for length in (8, 30, 60, 120, 400):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(length // 15 + 2))
            for _ in range(25)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 9))
    # Boundary cases: Jaccard similarity 3/4 is exactly at the threshold and 74/99 is just below.
    unique_words = [f"c{n}" for n in range(200)]
    texts += [
        unique_words[:7],
        unique_words[:8],
        unique_words[50:128],
        unique_words[50:153],
        generate_words(rng, 100_000),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "A  b",
        "a\tB",
        "b a",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


@pytest.mark.parametrize("shared", [0, 100, 300, 400])
def test_estimates_are_unbiased_and_lsh_bands_collide_at_expected_rate(shared):
    unions = np.random.default_rng(0).integers(-(2**63), 2**63, (200, 400))
    sides = unions[:, : 200 + shared // 2], unions[:, 200 - shared // 2 :]
    num_bands, rows_per_band = minhash.choose_lsh_bands(0.75)
    (left_keys, left_sketches), (right_keys, right_sketches) = (
        minhash.compute_sketches([*side], num_bands, rows_per_band) for side in sides
    )
    estimates = minhash.estimated_similarity(left_sketches, right_sketches)

    similarity = shared / 400
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert estimates.min() >= minhash.similarity_lower_bound(similarity)
    assert (left_keys == right_keys).mean() == pytest.approx(
        similarity**rows_per_band, abs=0.02
    )


@pytest.mark.parametrize(("shared", "union"), [(3, 4), (6, 8)])
def test_small_sets_at_threshold_pass_candidate_filters(shared, union):
    unions = np.random.default_rng(0).integers(-(2**63), 2**63, (3000, union))
    sides = (unions, unions[:, :shared])
    lsh_params = minhash.choose_lsh_bands(0.75)
    (left_keys, left_sketches), (right_keys, right_sketches) = (
        minhash.compute_sketches([*side], *lsh_params) for side in sides
    )
    estimates = minhash.estimated_similarity(left_sketches, right_sketches)

    assert (left_keys == right_keys).any(axis=1).all()
    assert np.count_nonzero(estimates < minhash.similarity_lower_bound(0.75)) == 0


def test_matches_short_texts_differing_by_one_appended_word(spark):
    texts = [" ".join(f"p{n // 2}w{i}" for i in range(7 + n % 2)) for n in range(600)]
    actual = find_near_duplicates(
        create_partitioned_df(spark, enumerate(texts))
    ).collect()
    assert sort_rows(actual) == sort_rows(
        find_near_duplicates_brute_force(enumerate(texts))
    )


def test_clusters_match_brute_force(spark, docs):
    actual = find_near_duplicates(create_partitioned_df(spark, docs)).collect()
    assert sort_rows(actual) == sort_rows(find_near_duplicates_brute_force(docs))


def test_clusters_match_brute_force_with_salting_and_small_tiles(
    spark, docs, as_if_large, monkeypatch
):
    monkeypatch.setattr(tiles, "_BLOCK_SHINGLES", 40_000)
    actual = find_near_duplicates(create_partitioned_df(spark, docs)).collect()
    assert sort_rows(actual) == sort_rows(find_near_duplicates_brute_force(docs))


def test_large_cluster_avoids_all_pairs_comparison(spark):
    rng = random.Random(5)
    original = generate_words(rng, 150)
    cluster_rows = [
        (n, " ".join(apply_random_edits(rng, original, 3 * (n > 0))))
        for n in range(1500)
    ]
    compare_spy = mock.Mock(wraps=tiles.links_in_arenas)
    with mock.patch.object(near_duplicates, "links_in_arenas", compare_spy):
        assert [
            row.doc_id
            for row in remove_near_duplicates(
                create_partitioned_df(spark, cluster_rows)
            ).collect()
        ] == [0]
    hub_pass_count, cross_cluster_count = (
        call.args[0].count() for call in compare_spy.call_args_list
    )
    assert (
        hub_pass_count < 0.02 * math.comb(len(cluster_rows), 2)
        and cross_cluster_count == 0
    )


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    expected = [
        (1, "a"),
        (1, "b"),
        (None, "c"),
        (None, "d"),
        (4, None),
        (5, None),
        (9, "e"),
    ]
    rows = [*expected, (1, "a"), (2, "B"), (None, "e"), (4, None)]
    docs_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert remove_near_duplicates(create_partitioned_df(spark, [])).isEmpty()


def test_job_matches_brute_force(spark, sample):
    docs = (
        read_table(spark, sample("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.find_near_duplicates(spark, sample("sf0.001")).collect()
    assert sort_rows(actual) == sort_rows(find_near_duplicates_brute_force(docs))

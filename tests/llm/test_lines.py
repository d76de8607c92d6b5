"""Tests for line deduplication, using a brute-force all-pairs reference implementation."""

import random
import re
from unittest import mock

import pytest

from tests.comparing import (
    get_physical_plan,
    capture_scan_row_counts,
    capture_shuffle_row_counts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    create_partitioned_df,
    sort_rows,
    generate_words,
    with_conflicting_columns,
)
from tests.settings import session_settings
from ticketloom.llm import jobs, lines
from ticketloom.llm.lines import remove_repeated_lines
from ticketloom.llm.tables import read_table


def deduplicate_lines_brute_force(docs, percent):
    seen_token_sets = []
    for doc_id, text in sorted(docs):
        doc_lines, removed_indices = [] if text is None else text.split("\n"), []
        for i, line in enumerate(doc_lines):
            if tokens := set(re.findall(r"[^ \t-\r]+", line.lower())):
                overlaps = (
                    (len(tokens & seen), len(tokens) + len(seen))
                    for seen in seen_token_sets
                )
                if any(
                    100 * overlap >= percent * (total_size - overlap)
                    for overlap, total_size in overlaps
                ):
                    removed_indices.append(i)
                seen_token_sets.append(tokens)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(doc_lines) if i not in removed_indices
        )
        yield doc_id, text and deduplicated_text, len(doc_lines), removed_indices


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(9)
    token_lists = [
        generate_words(rng, rng.choice([1, 2, 4, 5, 9, 12, 20, 45, 400]), 300)
        for _ in range(60)
    ]
    for _ in range(900):
        original = rng.choice(token_lists)
        token_lists.append(
            apply_random_edits(rng, original, rng.randrange(len(original) // 4 + 3))
        )
    rng.shuffle(token_lists)
    text_lines = [rng.choice([" ", "\t", "  "]).join(tokens) for tokens in token_lists]
    texts = [
        "\n".join(text_lines[start : start + 8])
        for start in range(0, len(text_lines), 8)
    ]
    texts += [
        "a b c d\r\n\r\nA B C D E\n \na b c\n",
        "ÉCOLE\nécole",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_deduplication_matches_brute_force(spark, docs, percent):
    actual = remove_repeated_lines(
        create_partitioned_df(spark, docs), percent
    ).collect()
    assert sort_rows(actual) == sort_rows(deduplicate_lines_brute_force(docs, percent))


def test_deduplication_matches_brute_force_with_salted_joins(spark, docs, as_if_large):
    actual = remove_repeated_lines(create_partitioned_df(spark, docs), 75).collect()
    assert sort_rows(actual) == sort_rows(deduplicate_lines_brute_force(docs, 75))


def test_finds_matches_across_size_buckets(spark):
    texts = []
    for smaller in (3, 4, 7, 8, 12, 13, 15, 16, 26, 31, 52, 63, 64, 103, 127):
        for larger in (smaller * 5 // 4, smaller * 5 // 4 + 1):
            for sizes in ((smaller, larger), (larger, smaller)):
                words = [f"w{len(texts)}x{i}" for i in range(larger)]
                texts += [" ".join(words[:size]) for size in sizes]
    rows = list(enumerate(texts))
    actual = remove_repeated_lines(create_partitioned_df(spark, rows), 80).collect()
    assert sort_rows(actual) == sort_rows(deduplicate_lines_brute_force(rows, 80))


def test_template_variants_avoid_all_pairs_comparison(spark):
    template = "posted by user{} in the general forum at the start of this week"
    variants_df = create_partitioned_df(
        spark, [(1, "\n".join(map(template.format, range(20_000))))]
    )
    confirm_spy = mock.Mock(wraps=lines.confirmed_pairs)
    with mock.patch.object(lines, "confirmed_pairs", confirm_spy):
        assert remove_repeated_lines(variants_df).first().text == template.format(0)
    assert sum(call.args[0].count() for call in confirm_spy.call_args_list) < 3 * 20_000


def count_compared_pairs(spark, texts):
    """Deduplicate ``texts``, verify the result and return the number of pairs compared."""
    rows = list(enumerate(texts))
    confirm_spy = mock.Mock(wraps=lines.confirmed_pairs)
    with mock.patch.object(lines, "confirmed_pairs", confirm_spy):
        actual = remove_repeated_lines(create_partitioned_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        deduplicate_lines_brute_force(rows, lines.SIMILARITY_THRESHOLD_PERCENT)
    )
    return sum(call.args[0].count() for call in confirm_spy.call_args_list)


def test_earlier_near_miss_does_not_trigger_all_pairs_comparison(spark):
    # The near miss differs from the variants only in its rarest token and its most frequent tokens.
    near_miss = "stranger a b c d e f g h p q r"
    variants = [f"own{i} a b c d e f g h x y z" for i in range(500)]
    assert (
        count_compared_pairs(spark, [near_miss, *variants, "p q r x y z " * 2000])
        < 3 * 500
    )


def test_frequent_variant_specific_tokens_do_not_trigger_all_pairs_comparison(spark):
    template = " ".join(f"w{i}" for i in range(60))
    suffixes = ("".join(f" v{i}x{j}" for j in range(7)) for i in range(400))
    assert (
        count_compared_pairs(spark, [template + suffix * 400 for suffix in suffixes])
        < 8 * 400
    )


def test_each_prefix_token_is_shuffled_once(spark):
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(100))) for i in range(2000)]
    position_expr = "struct(struct(doc_id) AS key, 0 AS number) AS place"
    nodes = lines._materialise_nodes(
        create_partitioned_df(spark, rows).selectExpr(position_expr, "text AS line"),
        percent=80,
    )
    broadcast_disabled = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with broadcast_disabled, capture_shuffle_row_counts(spark) as shuffle_row_counts:
        assert lines._find_prefix_pairs(
            nodes, create_partitioned_df(spark, [], "node long"), percent=80
        ).isEmpty()
    assert sum(shuffle_row_counts) < 1.25 * 2000 * 21


def test_pair_verification_avoids_full_scan_of_nodes(spark):
    unique_lines = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(300)]
    variants = [f"own{i} a b c d e f g h x y z" for i in range(20)]
    rows = list(enumerate([*unique_lines, *variants, f"{unique_lines[0]} more"]))
    original_later_matches = lines._later_matches
    scan_row_counts = []

    def later_matches_spy(*args):
        with capture_scan_row_counts(spark) as call_row_counts:
            matches = original_later_matches(*args)
        scan_row_counts.extend(call_row_counts)
        return matches

    with mock.patch.object(lines, "_later_matches", later_matches_spy):
        actual = remove_repeated_lines(create_partitioned_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        deduplicate_lines_brute_force(rows, lines.SIMILARITY_THRESHOLD_PERCENT)
    )
    assert 0 < max(scan_row_counts) < len(unique_lines)


def test_distinguishes_similar_lines_with_null_or_duplicate_ids(spark):
    rows = [
        (doc_id, " ".join(f"{prefix}{i}" for i in range(size)))
        for doc_id, prefix in ((None, "a"), (7, "b"))
        for size in (10, 11, 12)
    ]
    actual = remove_repeated_lines(create_partitioned_df(spark, rows)).collect()
    removed_counts = [(row.doc_id, len(row.removed_lines)) for row in actual]
    assert sort_rows(removed_counts) == sort_rows(
        [(None, 0), (None, 1), (None, 1), (7, 0), (7, 1), (7, 1)]
    )


def test_frequency_table_is_not_copied_into_every_row(spark):
    lines_df = create_partitioned_df(spark, [(1, "a b")], "place int, line string")
    plan = get_physical_plan(
        lines._build_nodes(lines_df, lines._build_frequency_table(lines_df), percent=80)
    )
    assert "Subquery" in plan and "rarity#" not in plan


def test_token_counts_do_not_shuffle_one_row_per_bucket(spark):
    lines_df = create_partitioned_df(
        spark, [(1, "a A\ta b"), (2, "a")], "place int, line string"
    )
    with capture_shuffle_row_counts(spark) as shuffle_row_counts:
        frequency_table = lines._build_frequency_table(lines_df)
    (levels,) = spark.range(1).select(frequency_table).first()
    assert len(levels) == lines._HASH_BUCKETS and sorted(filter(None, levels)) == [3, 6]
    assert max(shuffle_row_counts) < lines._HASH_BUCKETS / 4


def test_long_documents_and_lines_do_not_leak_session_state(spark):
    sizes = [*range(90, 105), *range(1, 56)]
    unique_lines = [" ".join(f"w{size}x{i}" for i in range(size)) for size in sizes]
    rows = [
        (1, "\n".join(unique_lines[::3])),
        (2, "\n".join(f"{line}\vend" for line in unique_lines * 2)),
    ]
    initial_conf = spark.conf.getAll
    initial_cached_count = spark._jsc.getPersistentRDDs().size()
    actual = remove_repeated_lines(create_partitioned_df(spark, rows)).collect()
    assert sort_rows(actual) == sort_rows(
        deduplicate_lines_brute_force(rows, lines.SIMILARITY_THRESHOLD_PERCENT)
    )
    assert spark.conf.getAll == initial_conf
    assert spark._jsc.getPersistentRDDs().size() <= initial_cached_count


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (None, "a\nb", 3),
        (7, "a\nc", 3),
        (7, "a\nc", 3),
        (8, "c", 1),
        (9, None, None),
    ]
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, rows, "doc_id long, text string, n_chars long")
    )
    result_df = remove_repeated_lines(docs_df)
    assert sort_rows(row[:3] for row in result_df.collect()) == sort_rows(
        [(None, "b", 1), (7, "a\nc", 3), (7, "a\nc", 3), (8, "", 0), (9, None, None)]
    )
    assert_extra_columns_preserved(result_df, replaced=["n_lines"])


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_partitioned_df(spark, [])).isEmpty()


def test_job_matches_brute_force_without_python_udfs(spark, sample):
    docs = (
        read_table(spark, sample("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = jobs.remove_repeated_lines(spark, sample("sf0.001"))
    assert sort_rows(result_df.collect()) == sort_rows(
        deduplicate_lines_brute_force(docs, lines.SIMILARITY_THRESHOLD_PERCENT)
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))

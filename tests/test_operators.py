"""Tests for the generic operators against brute-force Python implementations."""

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import create_df
from ticketloom.operators import components, rows
from ticketloom.operators.edits import candidate_pairs, one_edit_pairs
from ticketloom.operators.least_squares import slopes_within_groups
from ticketloom.operators.spells import build_state_intervals
from ticketloom.operators.temporal import as_of_join, holders_over_time
from ticketloom.operators.timelines import next_events, with_range_sums


def find_components_brute_force(edges):
    groups = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(map(sorted, groups))


def collect_components(df):
    nodes_by_component = {}
    for node, component in collect_sorted_rows(df):
        nodes_by_component.setdefault(component, []).append(node)
    return sorted(map(sorted, nodes_by_component.values()))


def test_connected_components_converge_quickly_on_chains_stars_and_cycles(
    spark, monkeypatch
):
    rng = random.Random(0)
    chain = [(node, node + 1) for node in range(1000)]
    star = [(5000, leaf) for leaf in range(2000, 3000)]
    random_edges = [
        (rng.randrange(6000, 6300), rng.randrange(6000, 6300)) for _ in range(200)
    ]
    edges = [*chain, *star, *random_edges, (7000, 7000), (7001, 7002), (7002, 7001)]
    checkpoints, checkpoint = [], components.written
    monkeypatch.setattr(
        components, "written", lambda df: checkpoints.append(df) or checkpoint(df)
    )

    result_df = components.connected_components(create_df(spark, "a int, b int", edges))
    assert collect_components(result_df) == find_components_brute_force(edges)
    assert len(checkpoints) < 25


def generate_single_edits(text, alphabet):
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    edits = {head + letter + tail for head, tail in splits for letter in alphabet}
    edits |= {head + letter + tail[1:] for head, tail in splits for letter in alphabet}
    edits |= {head + tail[1:] for head, tail in splits}
    edits |= {head + tail[:2][::-1] + tail[2:] for head, tail in splits}
    return edits - {text, ""}


def collect_one_edit_pairs(spark, queries, targets):
    dfs = create_df(spark, "a string", list(zip(queries))), create_df(
        spark, "b string", list(zip(targets))
    )
    return sorted(collect_sorted_rows(one_edit_pairs(*dfs, "a", "b")))


def test_all_short_strings_at_edit_distance_one_are_paired_once(spark):
    alphabet = "aé😀"
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    expected = [
        (a, b)
        for a in texts
        if a
        for b in generate_single_edits(a, alphabet)
        if len(b) < 6
    ]
    assert collect_one_edit_pairs(spark, [*texts, None], [*texts, None]) == sorted(
        expected
    )


@pytest.mark.parametrize("length", [64, 65, 128, 129, 200])
def test_single_edit_matches_at_any_position_in_long_string(spark, length):
    target = "".join(random.Random(length).choices("abc", k=length))
    one_edit = generate_single_edits(target, "x")
    two_edits = {"xx" + target[2:], "x" + target[1:-1] + "x"}
    assert collect_one_edit_pairs(spark, one_edit | two_edits, [target]) == sorted(
        (query, target) for query in one_edit
    )


@pytest.mark.parametrize("length", [2, 3, 9])
def test_candidate_count_is_at_most_twice_match_count(spark, length):
    rng = random.Random(length)
    alphabet = [chr(0x4E00 + n) for n in range(300)]
    names = ["".join(rng.choices(alphabet, k=length)) for _ in range(10_000)]
    queries = set(names[:1000])
    targets = set(names[1000:])
    dfs = create_df(spark, "a string", list(zip(queries))), create_df(
        spark, "b string", list(zip(targets))
    )
    candidate_count = candidate_pairs(*dfs, "a", "b").filter("a != b").count()
    assert candidate_count <= 2 * one_edit_pairs(*dfs, "a", "b").count()


def test_as_of_join_returns_point_in_time_holders(spark, as_if_large):
    rng = random.Random(2)
    times = [datetime(2026, 1, 1) + timedelta(hours=7 * n) for n in range(60)]
    intervals = [
        (rng.choice("aaab"), n, *sorted(rng.sample(times[2:50], 2))) for n in range(70)
    ]
    intervals += [("a", 99, times[9], None), ("c", 5, times[1], None)]
    fact_rows = [(key, ts) for key in ("a", "b", "c", "d", None) for ts in times]

    def get_expected_row(key, ts):
        started = [
            (n, end) for k, n, start, end in intervals if k == key and start <= ts
        ]
        active = [n for n, end in started if end is None or ts < end]
        return key, ts, len(active), min(active, default=None)

    ddl = "key string, holder int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    changes_df = holders_over_time(create_df(spark, ddl, intervals))
    fact_df = create_df(spark, "k string, t timestamp_ntz", fact_rows)
    joined_df = as_of_join(
        fact_df, changes_df, key="k", time="t", name="s", spread_by="t"
    )
    result_df = joined_df.selectExpr("k", "t", "coalesce(s.holders, 0)", "s.lowest")
    assert sorted(collect_sorted_rows(result_df), key=repr) == sorted(
        (get_expected_row(*row) for row in fact_rows), key=repr
    )


@pytest.mark.parametrize("chunk_size", [1, 7, 60, 10_000])
def test_state_intervals_are_independent_of_chunk_size(spark, as_if_large, chunk_size):
    rng = random.Random(1)
    events, expected = [], []
    for key, num_runs in enumerate([40, 1, 3, 2]):
        run_states = rng.choices(["a", "b", None], k=num_runs)
        states = [state for state in run_states for _ in range(rng.choice([1, 20]))]
        history = [
            (key, sequence // 3, sequence, state)
            for sequence, state in enumerate(states)
        ]
        events += history + history[::5]
        runs = [
            list(run) for _, run in itertools.groupby(history, lambda event: event[3])
        ]
        for index, run in enumerate(runs):
            prev_state = runs[index - 1][0][3] if index else None
            end_time = runs[index + 1][0][1] if run is not runs[-1] else None
            expected.append(
                (key, index + 1, run[0][3], prev_state, run[0][1], end_time, len(run))
            )
    rng.shuffle(events)
    events_df = create_df(spark, "key int, at int, sequence int, state string", events)
    assert Counter(
        collect_sorted_rows(build_state_intervals(events_df, chunk_size))
    ) == Counter(expected)


def day(day_of_month):
    return date(2024, 1, day_of_month)


def test_range_sum_bounds_are_inclusive(spark):
    daily_df = create_df(
        spark, "key int, day date, n long", [(1, day(d), 10**d) for d in range(1, 6)]
    )
    anchors = [
        (1, day(3), 1),
        (1, day(3), 2),
        (1, None, 3),
        (2, day(3), 4),
        (None, day(3), 5),
    ]
    result_df = with_range_sums(
        create_df(spark, "key int, day date, id int", anchors),
        daily_df,
        "key",
        "day",
        "id",
        so_far=("n", None, 0),
        near=("n", -1, 1),
    )
    expected = [(1, 1110, 11100), (2, 1110, 11100), (3, 0, 0), (4, 0, 0), (5, 0, 0)]
    assert collect_sorted_rows(result_df.select("id", "so_far", "near")) == expected


def test_next_events_includes_same_day_events(spark):
    events_df = create_df(
        spark, "key int, day date, name string", [(1, day(5), "a"), (1, day(9), None)]
    )
    fact_rows = [(1, day(d)) for d in (1, 1, 5, 6, 10)] + [(2, day(1))]
    fact_df = create_df(spark, "key int, day date", fact_rows)
    result_df = next_events(fact_df, events_df, "key", "day")
    assert collect_sorted_rows(result_df) == [
        (1, day(1), "a"),
        (1, day(5), "a"),
        (1, day(6), None),
    ]


def test_rows_are_repeated_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(rows, "_COPIES_PER_BLOCK", 4)
    counts_df = create_df(spark, "id int, copies long", [(n, n) for n in range(1, 10)])
    assert Counter(collect_sorted_rows(rows.repeat_rows(counts_df, "copies"))) == {
        (n,): n for n in range(1, 10)
    }


def test_within_group_slopes_match_dummy_variable_regression(spark):
    rng = np.random.default_rng(0)
    group_ids = rng.integers(0, 4, 60)
    x = rng.normal(size=(60, 2)) * [1, 1e6]
    y = rng.normal(size=60)
    expected = np.linalg.lstsq(np.hstack([x, np.eye(4)[group_ids]]), y)[0][:2]
    observations = list(zip(group_ids.tolist(), *x.T.tolist(), y.tolist()))
    df = create_df(spark, "g int, a double, b double, y double", observations)

    assert slopes_within_groups(df, "y", ["a", "b"], "g") == (
        pytest.approx(expected),
        60,
    )
    assert slopes_within_groups(df, "y", ["a", "3 * a + g"], "g") == (None, 60)
    assert slopes_within_groups(df, "y", ["a", "g / 10"], "g") == (None, 60)

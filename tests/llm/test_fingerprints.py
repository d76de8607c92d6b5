"""Tests for Merkle fingerprints: equality by root hash and edit location by tree diff."""

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    create_partitioned_df,
    with_conflicting_columns,
)
from ticketloom.llm import jobs
from ticketloom.llm.fingerprints import (
    DIGEST_BYTES,
    compare_trees,
    compare_versions,
    fingerprint_documents,
    locate_edits,
    merkle_tree,
)
from ticketloom.llm.tables import read_table

TEXTS = st.text("ab.! \n#", max_size=40).map(str.encode)
REPORT = "".join(
    f"Paragraph {n} begins. Paragraph {n} ends.\n" for n in range(400)
).encode()


def compare_texts(old, new):
    return compare_trees(merkle_tree(old), merkle_tree(new))


def get_bytes_outside_spans(text, spans):
    covered_offsets = {offset for start, end in spans for offset in range(start, end)}
    return sorted(
        byte for offset, byte in enumerate(text) if offset not in covered_offsets
    )


@given(TEXTS, TEXTS, TEXTS)
def test_root_hash_reflects_equality_and_edit_spans_cover_all_changes(
    prefix, old_suffix, new_suffix
):
    old = prefix + old_suffix
    new = prefix + new_suffix
    assert merkle_tree(old)[-1].bounds[-1] == len(old)
    diff = compare_texts(old, new)
    assert (diff.fingerprint == compare_texts(new, old).fingerprint) == (old == new)
    assert get_bytes_outside_spans(old, diff.removed) == get_bytes_outside_spans(
        new, diff.added
    )
    assert 0 <= diff.likeness == compare_texts(new, old).likeness <= 1
    assert compare_texts(old, old)[1:] == (1, [], [])


def test_locates_edits_at_sentence_granularity():
    new = REPORT.replace(b"Paragraph 77 begins. ", b"It starts. ")
    _, similarity, removed, added = compare_texts(REPORT, new)
    assert [REPORT[start:end] for start, end in removed] == [b"Paragraph 77 begins. "]
    assert [new[start:end] for start, end in added] == [b"It starts. "]
    assert similarity == 1 - (21 + 11) / (len(REPORT) + len(new))


def test_insertion_preserves_later_section_digests():
    old, new = (
        merkle_tree(text)[1].digests for text in (REPORT, b"A new opening.\n" + REPORT)
    )
    assert len(old) > 20 * DIGEST_BYTES and new.endswith(old[DIGEST_BYTES:])


def test_locates_edits_from_stored_trees_without_original_text(spark, tmp_path):
    old_df = create_partitioned_df(spark, [(1, "É one. Two."), (2, "Same."), (3, None)])
    fingerprint_documents(old_df).write.parquet(str(tmp_path / "trees"))
    new_df = create_partitioned_df(
        spark, [(1, "É one. Three."), (2, "Same."), (3, ""), (4, "New")]
    )
    revisions_df = new_df.join(
        spark.read.parquet(str(tmp_path / "trees")), "doc_id", "left"
    )
    assert sorted(locate_edits(revisions_df).drop("fingerprint").collect()) == [
        (1, 1 - 10 / 26, [(8, 12)], [(8, 14)]),
        (2, 1.0, [], []),
        (3, 1.0, [], []),
        (4, 0.0, [], [(0, 3)]),
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    result_df = fingerprint_documents(docs_df)
    assert (
        len({row.fingerprint for row in result_df.collect()})
        == len(EDGE_CASE_TEXTS) - 1
    )
    assert_extra_columns_preserved(result_df, replaced=["fingerprint"])
    comparisons = compare_versions(
        docs_df.selectExpr("*", "text AS same"), ["same"]
    ).collect()
    assert all(row.same == (row.fingerprint, 1, [], []) for row in comparisons)
    assert fingerprint_documents(docs_df.limit(0)).isEmpty()


def test_job_assigns_one_fingerprint_per_distinct_text(spark, sample):
    docs_df = read_table(spark, sample("sf0.001"), "documents")
    joined_df = jobs.fingerprint_documents(spark, sample("sf0.001")).join(
        docs_df, "doc_id"
    )
    count_exprs = (
        f"count(DISTINCT {columns})"
        for columns in ("text", "fingerprint", "text, fingerprint")
    )
    assert len(set(joined_df.selectExpr(*count_exprs).first())) == 1

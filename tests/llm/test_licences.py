"""Tests for licence scanning, including which text differences canonicalisation ignores."""

import hashlib
import re
import textwrap

import pytest

from tests.comparing import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_partitioned_df,
    with_conflicting_columns,
)
from ticketloom.llm import jobs
from ticketloom.llm.licence_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS
from ticketloom.llm.licences import (
    build_builtin_catalogue,
    read_catalogue,
    scan_licences,
)
from ticketloom.llm.tables import read_table

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]

# Each case is (text, expected is_licence_text, expected licences). Copyright holders are fictional.
CASES = {
    "with a title": (
        f"MIT License\n\nCopyright (c) 2031 Ada Example\n{MIT}",
        True,
        ["MIT"],
    ),
    "in capitals": (MIT.upper().replace('"', "“"), True, ["MIT"]),
    "one word to a line": ("\r\n".join(MIT.split()), True, ["MIT"]),
    "as a comment": (textwrap.indent(f"© 2031 Example Ltd{MIT}", " * "), True, ["MIT"]),
    "respelt": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        True,
        ["MIT"],
    ),
    "with bullets": (
        re.sub(r"\d\.", "*", BSD).replace("HOLDER", "OWNER"),
        True,
        ["BSD-3-Clause"],
    ),
    "with a word changed": (
        MIT.replace("without restriction", "with restriction"),
        False,
        [],
    ),
    "with a condition added": (f"{MIT}\nNot for resale.", False, []),
    "named in passing": ("This is not released under the MIT License.", False, []),
    "as a paragraph": (f"intro\n{FULL_TEXTS['MPL-2.0']}\n\nmore", False, ["MPL-2.0"]),
    "after a long text": (
        "word\n" * 100_000 + "SPDX-License-Identifier: ISC",
        False,
        ["ISC"],
    ),
    "two notices": (
        "a\nLicenced under CC-BY-NC 4.0\nb\nALL RIGHTS RESERVED!",
        False,
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
    ),
    **{licence: (text, True, [licence]) for licence, text in FULL_TEXTS.items()},
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = create_partitioned_df(
        spark, enumerate(text for text, _, _ in CASES.values())
    )
    return dict(
        zip(
            CASES,
            sorted(scan_licences(docs_df, build_builtin_catalogue(spark)).collect()),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_licences(scanned, case):
    assert (scanned[case].is_licence_text, scanned[case].licences) == CASES[case][1:]


def test_supports_large_custom_catalogue(spark, tmp_path, as_if_large):
    for name, text in {
        "Tea-1.0": "Buy me\ntea.",
        "Tea": "buy me tea",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs_df = create_partitioned_df(
        spark, [(1, "BUY ME TEA"), (1, "BUY ME TEA"), (2, "...")]
    )
    result_df = scan_licences(docs_df, read_catalogue(spark, str(tmp_path)))
    tea_row = (1, hashlib.sha256(b"buymetea").hexdigest(), True, ["Tea", "Tea-1.0"])
    assert sorted(result_df.collect()) == [
        tea_row,
        tea_row,
        (2, hashlib.sha256().hexdigest(), False, []),
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_partitioned_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    catalogue_df = create_partitioned_df(
        spark, [("x", None), (None, "one")], "licence string, text string"
    )
    actual = scan_licences(docs_df, catalogue_df).collect()
    assert [(row.is_licence_text, row.licences) for row in actual] == [
        (False, [])
    ] * docs_df.count()
    assert scan_licences(docs_df.limit(0), catalogue_df.limit(0)).isEmpty()


def test_job_detects_standalone_notice_lines_without_python_udfs(spark, sample):
    docs = read_table(spark, sample("sf0.01"), "documents").collect()
    notice = "Licensed under the Apache License, Version 2.0."
    expected_ids = {row.doc_id for row in docs if notice in row.text.split("\n")}
    result_df = jobs.scan_licences(spark, sample("sf0.01"))
    detected_ids = {
        row.doc_id for row in result_df.collect() if "Apache-2.0" in row.licences
    }
    assert (
        set()
        < expected_ids
        <= detected_ids
        <= {row.doc_id for row in docs if "apache" in row.text.lower()}
    )
    assert not re.search("Python|Arrow", get_physical_plan(result_df))

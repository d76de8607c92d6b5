"""Test CSV file ingestion and record validation. All malformed inputs are synthetic."""

from datetime import date

import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import at, create_df, collect_records
from ticketloom.plans import jobs
from ticketloom.plans.ingest import load_csv_tables
from ticketloom.sources.csv_files import read_csv, write_csv
from ticketloom.sources.csv_records import accepted_records, rejected_records
from ticketloom.sources.declared import SourceError
from ticketloom.sources.schemas import TICKETS
from ticketloom.sources.warehouse import Warehouse

HEADER = ",".join(TICKETS.names)


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [" x ", "\t", "a,b", '"', '""', '"a"', "\\", '\\"', "a\r\nb", "\r", "\n"]
    texts += ["#x", "\0", "😀", "null", "\\N", '",\n"', "x" * 100_000, None]
    timestamp = at("2024-03-31 01:30:00.000001")
    rows = [
        (ticket_id, text, *[text] * 4, timestamp, None, text, text)
        for ticket_id, text in enumerate(texts)
    ]
    write_csv(create_df(spark, "tickets", [*rows, (99, "")]), str(tmp_path), "tickets")
    loaded_df = read_csv(spark, str(tmp_path), "tickets")
    assert sorted(collect_sorted_rows(loaded_df)) == [*rows, (99, *[None] * 9)]


def test_parses_three_timestamp_formats_from_external_files(spark, tmp_path):
    lines = [
        "1,,,,,,2025-03-04T09:15:00.5,2025-03-05,,x",
        '2,"",,,,,2025-03-04 09:15:00,,,',
    ]
    (tmp_path / "tickets.csv").write_bytes("\r\n".join([HEADER, *lines]).encode())
    loaded_df = read_csv(spark, str(tmp_path), "tickets")
    assert collect_sorted_rows(
        loaded_df.select("ticket_id", "created_at", "resolved_at", "partner_label")
    ) == [
        (1, at("2025-03-04 09:15:00.5"), at("2025-03-05"), "x"),
        (2, at("2025-03-04 09:15"), None, None),
    ]


@pytest.mark.parametrize(
    "content",
    [
        HEADER.replace("status,priority", "priority,status") + "\n1,,,,,,,,,",
        HEADER + "\n1,,,",
        HEADER + "\n1,,,,,,,,,,",
        HEADER + "\none,,,,,,,,,",
        HEADER + "\n1,,,,,,2025-02-30,,,",
        HEADER + "\n1,,,,,,2025-02,,,",
        HEADER + '\n1,"a"b,,,,,,,,',
    ],
    ids=["header", "short", "long", "number", "impossible day", "no day", "quote"],
)
def test_malformed_file_raises_error(spark, tmp_path, content):
    (tmp_path / "tickets.csv").write_text(content)
    with pytest.raises(Exception, match="tickets.csv"):
        read_csv(spark, str(tmp_path), "tickets").collect()


@pytest.mark.parametrize(
    "content",
    [
        HEADER + '\n1,,,,,,,,,"open\n2,,,,,,,,,',
        HEADER.upper() + "\n1,,,,,,,,,",
        "1,,,,,,,,,",
        "",
    ],
    ids=["open quote", "header in capitals", "no header", "empty"],
)
def test_one_malformed_file_fails_load_and_preserves_existing_table(
    spark, tmp_path, content
):
    warehouse = Warehouse(spark)
    csv_dir = tmp_path / "tickets.csv"
    csv_dir.mkdir()
    quoted_header = ",".join(f'"{name}"' for name in TICKETS.names)
    (csv_dir / "good.csv").write_text(
        f"{quoted_header}\n7,,,,,,,,,", encoding="utf-8-sig"
    )
    load_csv_tables(str(tmp_path), ["tickets"], warehouse)

    (csv_dir / "bad.csv").write_text(content)
    with pytest.raises(SourceError, match="tickets.csv"):
        load_csv_tables(str(tmp_path), ["tickets"], warehouse)
    assert collect_sorted_rows(warehouse.read("raw_tickets").select("ticket_id")) == [
        (7,)
    ]


def test_invalid_records_get_first_matching_rejection_reason(spark):
    cases = [
        ("orders", None, "unknown_source"),
        ("tickets", None, "malformed"),
        ("tickets", "", "malformed"),
        ("tickets", '1,,,"open,,,,,,', "malformed"),
        ("tickets", '1,,,,,,,,,,"', "malformed"),
        ("tickets", "1,,,,,,,,,\n", "malformed"),
        ("tickets", HEADER, "header"),
        ("tickets", '"",,,,,,never,,,', "missing_key"),
        ("tickets", "9223372036854775808,,,,,,,,,", "bad_number"),
        ("tickets", "1,,,,,,2025-03-04 23:59:60,,,", "bad_time"),
        ("fund_closes", "c,,,,2147483648,,,", "bad_number"),
        ("fund_closes", "c,,,,1,2025-02-29,,+5", "bad_number"),
        ("fund_closes", "c,,,,1,2025-03-04 00:00:00,,5", "bad_time"),
    ]
    input_df = create_df(
        spark,
        "csv_records",
        [(record_id, *case[:2]) for record_id, case in enumerate(cases)],
    )
    assert sorted(collect_sorted_rows(rejected_records(input_df))) == [
        (record_id, *case) for record_id, case in enumerate(cases)
    ]


def test_valid_records_preserve_values_including_long_fields(spark):
    name = 'a "b",\n\\' * 50_000
    raw_record = ' c ,"","{}",,-007,2024-02-29,,9223372036854775807'.format(
        name.replace('"', '""')
    )
    input_df = create_df(spark, "csv_records", [(1, "fund_closes", raw_record)])
    expected = (1, " c ", None, name, None, -7, date(2024, 2, 29), None, 2**63 - 1)
    assert collect_sorted_rows(accepted_records(input_df, "fund_closes")) == [expected]


def test_every_record_is_either_ingested_or_quarantined(
    spark, awkward_source, tmp_path
):
    ingest_jobs = (
        jobs.ingest_ticket_csv,
        jobs.ingest_close_csv,
        jobs.validate_csv_records,
    )
    results = [
        collect_records(job(spark, awkward_source, str(tmp_path)))
        for job in ingest_jobs
    ]
    assert sorted(row["record_id"] for result in results for row in result) == list(
        range(400)
    )
    for table in ("tickets", "fund_closes"):
        quarantined_count = (
            Warehouse(spark, str(tmp_path)).read(f"quarantine_{table}").count()
        )
        assert (
            quarantined_count
            == sum(row["source_table"] == table for row in results[-1])
            > 0
        )

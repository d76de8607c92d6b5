"""Test the full build, including source validation, rebuilds, exports and the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import small_desk
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.settings import session_settings
from tests.tables import create_df, write_tables
from ticketloom import cli
from ticketloom.linkage.jobs import backfill_platform_ids
from ticketloom.plans import jobs
from ticketloom.sources.declared import SourceError
from ticketloom.sources.parquet import read_source
from ticketloom.sources.warehouse import Warehouse

STAGED_TABLES = ("tickets", "investors", "entities", "managers", "partners", "closes")
DEFINITIONS = {
    **{f"stg_{name}": f"stage_{name}" for name in STAGED_TABLES},
    "int_partner_label_normalised": "normalise_partner_labels",
    "int_ticket_requester_resolved": "resolve_requesters",
    "mart_investor_support_summary": "investor_support_summary",
    "mart_ticket_volume_vs_closes": "ticket_volume_vs_closes",
    "mart_ticket_tags_exploded": "ticket_tags",
}


def test_missing_table_or_column_fails_build_before_writing(spark, tmp_path):
    target_dir = tmp_path / "target"
    with pytest.raises(SourceError, match="no table tickets"):
        jobs.build_support_model(spark, str(tmp_path), str(target_dir))

    source_dir = write_tables(tmp_path, **small_desk.TABLES)
    read_source(spark, source_dir, "fund_closes")
    closes_path = tmp_path / "fund_closes.parquet"
    pq.write_table(pq.read_table(closes_path).drop_columns("close_status"), closes_path)
    with pytest.raises(SourceError, match="lacks close_status"):
        jobs.build_support_model(spark, source_dir, str(target_dir))
    assert not target_dir.exists()
    with pytest.raises(SourceError, match="lacks close_status"):
        cli.JOBS["stage_closes"](spark, source_dir)


def rewrite_column_as_string(source_dir, table_name, column, formatter):
    path = source_dir / f"{table_name}.parquet"
    table = pq.read_table(path)
    string_values = pa.array(
        [value and formatter(value) for value in table[column].to_pylist()], pa.string()
    )
    pq.write_table(
        table.set_column(table.column_names.index(column), column, string_values), path
    )


@pytest.mark.parametrize(
    "text", ["2025-02-30", "tbc", "", "2025-02", "2025-02-03 or so"]
)
def test_malformed_date_fails_with_ansi_mode_disabled(spark, tmp_path, text):
    source_dir = write_tables(tmp_path, **small_desk.TABLES)
    rewrite_column_as_string(
        tmp_path, "fund_closes", "scheduled_close_date", lambda _: text
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        with pytest.raises(Exception, match="scheduled_close_date is no time or date"):
            cli.JOBS["stage_closes"](spark, source_dir)


def test_rebuild_applies_label_corrections_and_manual_edits(spark, tmp_path):
    labelled_tickets = [
        (n, "x@staff.test", *[None] * 7, label)
        for n, label in enumerate(["alpah", "beta"])
    ]
    source_dir = write_tables(
        tmp_path, **small_desk.TABLES | {"tickets": labelled_tickets}
    )
    warehouse = Warehouse(spark)
    corrected_df = jobs.rebuild_from_stored_labels(
        spark, source_dir, warehouse.location
    )
    assert collect_sorted_rows(corrected_df["partner_id", "previous_partner_id"]) == [
        ("P1", None),
        ("P2", "P2"),
    ]

    ddl = warehouse.read("int_partner_label_normalised").schema.toDDL()
    edited_df = create_df(spark, ddl, [("alpah", "Gamma Direct", "P3", False)])
    warehouse.replace("int_partner_label_normalised", edited_df)
    jobs.rebuild_stored_model(spark, warehouse.location)
    mart_df = warehouse.read("mart_ticket_volume_vs_closes").filter("total_tickets > 0")
    assert collect_sorted_rows(mart_df.select("partner_id")) == [("P3",), (None,)]
    assert_results_equal(warehouse.read("int_partner_label_normalised"), edited_df)


def test_platform_id_export_overwrites_previous_export(spark, small_source):
    warehouse = Warehouse(spark)
    warehouse.export("platform_id_import", spark.range(50))
    backfill_platform_ids(spark, small_source, warehouse.location)
    for table, expected in [
        ("import", {1, 2, 3, 7, 11}),
        ("review", {4, 5, 6, 8, 9, 10}),
    ]:
        exported_df = spark.read.csv(
            warehouse.folders(f"platform_id_{table}"), header=True
        )
        assert {int(row.ticket_id) for row in exported_df.collect()} == expected
        assert warehouse.read(f"platform_id_{table}").count() == len(expected)


def test_builds_marts_in_source_directory_with_one_row_per_ticket(spark, tmp_path):
    data_dir = write_tables(tmp_path, **small_desk.TABLES)
    jobs.build_support_model(spark, data_dir, data_dir, one_row_per_ticket=True)
    mart_df = Warehouse(spark, data_dir).read("mart_ticket_volume_vs_closes")
    assert collect_sorted_rows(mart_df.selectExpr("sum(total_tickets)")) == [(11,)]
    assert cli.JOBS["resolve_requesters"](spark, data_dir).count() == 10


def test_cli_runs_job_with_options(spark, small_source, tmp_path, capsys):
    command = [
        "audit_overdue_closes",
        "--source",
        small_source,
        "--as-of",
        "2024-03-01",
    ]
    cli.main(command)
    stdout = capsys.readouterr().out
    assert "C5" in stdout and "C3" not in stdout

    cli.main([*command, "--save", str(tmp_path / "tables"), "--export", str(tmp_path)])
    saved_df = Warehouse(spark, str(tmp_path / "tables")).read("audit_overdue_closes")
    exported_df = spark.read.csv(
        str(tmp_path / "audit_overdue_closes.csv"), header=True
    )
    assert (
        collect_sorted_rows(saved_df.select("close_id"))
        == collect_sorted_rows(exported_df.select("close_id"))
        == [("C5",)]
    )

"""Tests for CSV file ingestion and the end-to-end pipeline from files to reports. Malformed lines are synthetic."""

import csv
import gzip
import io
import re
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimstar import schema
from claimstar.cli import main
from claimstar.plans import loading, reports, staging
from claimstar.plans.end_to_end import Stage, StageOrderError, run_from_files
from claimstar.plans.facts import ConstraintError
from claimstar.sources.csv_text import parse_lines, read_lines
from claimstar.sources.tables import create_arrow_dataframe
from claimstar.sources.warehouse import Warehouse
from tests import support
from tests.builders import DIMENSION_ROWS, make_raw_claim
from tests.support import sort_rows, collect_sorted_rows

THREE_COLUMN_TABLE = schema.Table("texts", dict.fromkeys("abc", schema.TEXT))


def to_csv(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def write_claims(path, *claims, extra=""):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(
        (to_csv([schema.CLAIM_COLUMNS, *claims]) + extra).encode("utf-8-sig")
    )


@pytest.fixture
def source_files(tmp_path):
    folder = tmp_path / "files"
    denied_claim = make_raw_claim("C1", claim_status="denied")
    write_claims(
        folder / "raw_claims_1.csv",
        denied_claim,
        make_raw_claim("C2"),
        extra='C9,"open\n',
    )
    write_claims(
        folder / "raw_claims_2.csv",
        make_raw_claim("C2 "),
        make_raw_claim("C3", billed_amount="0"),
        make_raw_claim("C4"),
    )
    for dimension, rows in DIMENSION_ROWS.items():
        (folder / f"{dimension.name}.csv").write_text(
            to_csv([dimension.columns, *rows], quoting=csv.QUOTE_ALL)
        )
    return str(folder)


@settings(max_examples=6, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text(' a,"\\#\t\0é😀', max_size=5)] * 3), min_size=30),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parse_lines_round_trips_csv_writer_output(spark, rows, quoting):
    lines = [(line,) for line in to_csv(rows, quoting=quoting).split("\r\n")[:-1]]
    parsed_df = parse_lines(
        create_arrow_dataframe(spark, lines, "line_text string"), THREE_COLUMN_TABLE
    ).drop("line_text")
    assert collect_sorted_rows(parsed_df) == sort_rows(
        (False, *(value or None for value in row)) for row in rows
    )


def test_malformed_lines_are_flagged_and_parsed_as_nulls(spark):
    lines = [
        "a,b",
        "a,b,c,",
        '"a,b,c',
        'a"a,b,c',
        '"a"a,b,c',
        ' "a",b,c',
        "   ",
        "sixsix,b,c",
    ]
    parsed_df = parse_lines(
        create_arrow_dataframe(spark, zip(lines), "line_text string"),
        THREE_COLUMN_TABLE,
        max_field_width=5,
    )
    assert collect_sorted_rows(parsed_df) == sort_rows(
        (line, True, None, None, None) for line in lines
    )


@pytest.mark.parametrize("bytes_per_task", ["400", "100000000"])
def test_only_first_line_of_each_file_is_treated_as_header(
    spark, tmp_path, bytes_per_task
):
    long_file_lines = [f"line {number}" for number in range(300)]
    (tmp_path / "long.csv").write_bytes(
        "\r\n".join(["header", *long_file_lines]).encode()
    )
    (tmp_path / "odd.csv").write_bytes(b"\nheader\n  \n\r\nin\rside\r\r\n")
    (tmp_path / "only_header.csv").write_bytes(b"header")
    (tmp_path / "nothing.csv").write_bytes(b"")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"header\nheader\n"))
    read_settings = {
        "spark.sql.files.maxPartitionBytes": bytes_per_task,
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with support.settings(spark, read_settings):
        actual_rows = collect_sorted_rows(read_lines(spark, [str(tmp_path)]))
    other_file_rows = [
        ("odd.csv", "header"),
        ("odd.csv", "  "),
        ("odd.csv", "in\rside\r"),
        ("packed.csv.gz", "header"),
    ]
    assert actual_rows == sort_rows(
        [*(("long.csv", line) for line in long_file_lines), *other_file_rows]
    )


def test_pipeline_publishes_reports_and_loads_new_exports_incrementally(
    spark, source_files, tmp_path
):
    warehouse_path = str(tmp_path / "warehouse")
    main(["load-files", "--files", source_files, "--warehouse", warehouse_path])
    warehouse = Warehouse(spark, warehouse_path)
    assert set(reports.PUBLISHED_REPORTS) <= set(warehouse.table_names)
    assert collect_sorted_rows(warehouse.read("denial_rate_by_payer")) == [
        ("Alder", "Private", 3, 1, Decimal("33.33"))
    ]
    assert collect_sorted_rows(warehouse.read(loading.RECONCILIATION)) == [
        (5, 4, 3, 1, 0, 0, 0)
    ]
    assert collect_sorted_rows(warehouse.read("stg_raw_claims_malformed")) == [
        ("raw_claims_1.csv", 'C9,"open')
    ]
    assert schema.NO_DENIAL_REASON in collect_sorted_rows(
        warehouse.read("dim_denial_reason")
    )
    assert ("stg_dim_date", 731, 0) in collect_sorted_rows(
        staging.staging_row_counts(warehouse)
    )

    write_claims(
        tmp_path / "more" / "raw_claims.csv", make_raw_claim("C4"), make_raw_claim("C5")
    )
    warehouse = run_from_files(
        spark,
        str(tmp_path / "more"),
        warehouse_path,
        [Stage.STAGE, Stage.LOAD, Stage.PUBLISH],
    )
    assert collect_sorted_rows(warehouse.read("denial_rate_by_payer")) == [
        ("Alder", "Private", 4, 1, Decimal("25.00"))
    ]
    assert collect_sorted_rows(warehouse.read(loading.RECONCILIATION)) == [
        (2, 2, 2, 0, 0, 0, 0)
    ]

    warehouse = run_from_files(spark, source_files, warehouse_path, [Stage.RESET])
    assert warehouse.read("fact_claims").isEmpty()
    assert collect_sorted_rows(warehouse.read("dim_denial_reason")) == [
        schema.NO_DENIAL_REASON
    ]


def test_stage_requires_previous_stage_to_be_complete(spark, source_files, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    with pytest.raises(StageOrderError, match="'reset'"):
        run_from_files(spark, source_files, warehouse_path, [Stage.STAGE])
    run_from_files(spark, source_files, warehouse_path, [Stage.RESET])
    with pytest.raises(StageOrderError, match="needs stage 'stage'"):
        run_from_files(spark, source_files, warehouse_path, [Stage.LOAD])


def test_audited_load_accounts_for_every_line_and_survives_later_failures(
    spark, source_files, tmp_path, capsys
):
    folder = tmp_path / "files"
    warehouse_path = str(tmp_path / "warehouse")
    us_date_claims = [
        make_raw_claim("C5", service_date=" 03/01/2021"),
        make_raw_claim("C6", service_date="02/30/2021"),
    ]
    write_claims(
        folder / "raw_claims 3+.csv",
        make_raw_claim("C4"),
        *us_date_claims,
        make_raw_claim("C7", payer_id="99"),
    )
    write_claims(folder / "raw_claims_4.csv")
    (folder / "raw_claims_5.csv").touch()
    (folder / "dim_denial_reason.csv").write_text("")
    main(
        [
            "load-files",
            "--files",
            source_files,
            "--warehouse",
            warehouse_path,
            "--audit-files",
            "--date-formats=MM/dd/yyyy",
        ]
    )
    assert re.search(r"stg_raw_claims *\|9 *\|1 ", capsys.readouterr().out)
    assert [
        row[1:]
        for row in collect_sorted_rows(
            Warehouse(spark, warehouse_path).read("file_audit")
        )
    ] == [
        ("raw_claims 3+.csv", True, 4, 0, 0, 1, 2, 1, 1),
        ("raw_claims_1.csv", True, 3, 1, 0, 0, 2, 0, 0),
        ("raw_claims_2.csv", True, 3, 0, 2, 1, 0, 0, 0),
        ("raw_claims_4.csv", True, 0, 0, 0, 0, 0, 0, 0),
        ("raw_claims_5.csv", False, 0, 0, 0, 0, 0, 0, 0),
        ("dim_cpt.csv", True, 2, 0, 0, 0, 2, 0, 0),
        ("dim_date.csv", True, 731, 0, 0, 0, 731, 0, 0),
        ("dim_denial_reason.csv", False, 0, 0, 0, 0, 0, 0, 0),
        ("dim_payer.csv", True, 3, 0, 0, 0, 3, 0, 0),
        ("dim_provider.csv", True, 3, 0, 0, 0, 3, 0, 0),
    ]

    for invalid_path in (tmp_path / "nowhere", tmp_path):
        with pytest.raises(FileNotFoundError):
            run_from_files(spark, str(invalid_path), warehouse_path)
    with pytest.raises(ConstraintError):
        run_from_files(
            spark, source_files, warehouse_path, on_violation=loading.OnViolation.FAIL
        )
    assert Warehouse(spark, warehouse_path).read("fact_claims").count() == 4

import pytest

from claimstar.catalog import JOBS
from claimstar.cli import main
from tests.support import assert_matches_sql


def test_list_shows_all_jobs_with_descriptions(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == JOBS.keys()


def test_job_warehouse_can_be_queried_and_compacted(
    spark, small_tables, tmp_path, capsys
):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    for _ in range(2):
        main(
            [
                "run",
                "quarantine_log",
                "--tables",
                small_tables,
                "--rows",
                "0",
                *warehouse_args,
            ]
        )
    capsys.readouterr()

    main(
        ["sql", "SELECT DISTINCT rejection_reason FROM quarantine_log", *warehouse_args]
    )
    assert "Non-positive billed_amount" in capsys.readouterr().out
    main(["compact", *warehouse_args])
    [replaced_path] = capsys.readouterr().out.splitlines()
    assert "/quarantine_log/" in replaced_path


def test_measure_accepts_slicers_as_strings(spark, small_tables, tmp_path):
    measure_args = [
        "total_claims",
        "--by",
        "payer_type",
        "--slice",
        "year=2021",
        "month=1",
        "--slice",
        "month=2",
    ]
    main(
        [
            "measure",
            *measure_args,
            "--tables",
            small_tables,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    expected_sql = """
        SELECT payer_type, count(*) AS total_claims FROM fact_claims JOIN dim_payer USING (payer_id)
        WHERE service_date BETWEEN '2021-01-01' AND '2021-02-28' GROUP BY ALL
    """
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), small_tables, expected_sql
    )


def test_read_only_job_rejects_warehouse_option(capsys):
    with pytest.raises(SystemExit):
        main(
            ["run", "payment_aging", "--tables", "anywhere", "--warehouse", "anywhere"]
        )
    assert "keeps no warehouse" in capsys.readouterr().err


def test_out_of_order_stage_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(
            [
                "load-files",
                "--files",
                str(tmp_path),
                "--warehouse",
                str(tmp_path),
                "--stages",
                "publish",
            ]
        )
    assert "needs stage 'load'" in capsys.readouterr().err

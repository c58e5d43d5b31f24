from datetime import date

import pytest

from formcheck.__main__ import JOBS, build_parser, main
from formcheck.sources.tables import read_table
from tests.results import read_csv
from tests.tables import issue_rows, write_tables


def test_cli_options_match_job_parameters():
    command = "check_ledger_upsert --data-dir tables --year 2024 --run-dates 2024-09-01 2024-10-01"
    options = build_parser().parse_args(command.split())
    assert (options.data_dir, options.warehouse_dir, options.year) == (
        "tables",
        None,
        2024,
    )
    assert options.run_dates == [date(2024, 9, 1), date(2024, 10, 1)]


def test_every_job_has_help(capsys):
    parser = build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([job.__name__, "--help"])
        assert "--save" in capsys.readouterr().out


def test_runs_job_and_saves_result(spark, tmp_path):
    data_dir = write_tables(tmp_path, issue_log=issue_rows({}, {}))
    main(["issues_per_year", "--data-dir", data_dir, "--save", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").collect() == [(2021, 2)]


def test_end_to_end_across_two_reporting_years(spark, tmp_path):
    data_dir_arg = f"--data-dir {tmp_path}/tables"

    def ingest_report(year, upload_date, miles):
        workbook = (
            tmp_path / f"landing/rural/Annual_Report_Rural_{year}_{upload_date}.xlsx"
        )
        workbook.mkdir(parents=True)
        for sheet in ("Modes", "Service Data", "Expenses By Mode", "Financials - 2"):
            (workbook / f"{sheet}.csv").write_text(
                "Organization Legal Name,Fiscal Year,Mode Name,Operating/Capital,Annual VRM\n"
                f"Alder Transit,{year},Bus,Operating,{miles}\n"
            )
        main(
            f"land_workbook_files --root-dir {tmp_path}/landing {data_dir_arg} --year {year}".split()
        )
        run_in_place(
            f"ingest_annual_report {data_dir_arg} --year {year} --upload-date {upload_date}"
        )

    def run_in_place(command):
        main(f"{command} --warehouse-dir {tmp_path}/tables".split())

    (tmp_path / "list.csv").write_text("Organization\nAlder Transit\n")
    run_in_place(
        f"load_allow_list --csv-path {tmp_path}/list.csv --upload-date 2023-09-01"
    )
    ingest_report(2023, "2023-10-02", miles=1000)
    run_in_place(f"close_reporting_year {data_dir_arg} --year 2023")
    ingest_report(2024, "2024-10-07", miles=2000)
    period_args = "--this-year 2024 --last-year 2023 --run-date 2024-10-07"
    main(
        f"service_check_report {data_dir_arg} --output-dir {tmp_path} {period_args}".split()
    )

    service_df = read_table(spark, f"{tmp_path}/tables", "service_data")
    assert sorted(service_df["fiscal_year", "date_uploaded"].collect()) == [
        (2023, None),
        (2024, date(2024, 10, 7)),
    ]
    _, findings = read_csv(tmp_path / "service_check_report/run_date=2024-10-07")
    mileage_findings = [row for row in findings if row["value_this"] == "2000.0"]
    assert [(row["value_last"], row["check_status"]) for row in mileage_findings] == [
        ("1000.0", "fail")
    ]

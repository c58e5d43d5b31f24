from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from formcheck.operators.uploads import read_upserted_table
from formcheck.plans import runs, runs_sql
from tests.results import assert_matches_sql
from tests.tables import (
    OCT_9,
    SEP_1,
    SEP_25,
    make_landing_tables,
    organization_rows,
    pull_rows,
    report_row,
    write_tables,
)

SQL_BY_JOB = {
    runs.findings_scorecard: runs_sql.FINDINGS_SCORECARD,
    runs.daily_intake_and_check: runs_sql.DAILY_INTAKE_AND_CHECK,
    runs.api_intake_and_check: runs_sql.API_INTAKE_AND_CHECK,
    runs.check_ledger_upsert: runs_sql.CHECK_LEDGER_UPSERT,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_scorecard_rerun_overwrites_only_its_date_partition(spark, messy_dir, tmp_path):
    small_dir = write_tables(tmp_path / "small", financials=[report_row("a")])
    for data_dir, day in ((messy_dir, 1), (messy_dir, 2), (small_dir, 2)):
        runs.findings_scorecard(
            spark, data_dir, str(tmp_path), run_date=date(2023, 12, day)
        )
    stored_df = spark.read.parquet(f"{tmp_path}/findings").select(
        F.day("run_date"), "report"
    )
    assert sorted(stored_df.distinct().collect()) == [
        (1, "facility"),
        (1, "financial"),
        (1, "fleet"),
        (1, "service"),
        (2, "financial"),
    ]


@pytest.mark.parametrize("next_run", [date(2023, 11, 28), date(2023, 11, 29)], ids=str)
def test_daily_run_recovers_incrementally_after_failure(
    spark, stop_at, tmp_path, next_run
):
    def write_landing_data(day, lines):
        file_name = f"Annual_Report_Rural_2023_{day}.xlsx"
        headers = [
            "Organization Legal Name",
            "Operating/Capital",
            "Total Annual Revenues Expended",
            "Fiscal Year",
        ]
        rows = [[*line, "2023"] for line in lines]
        sheets = [
            ("f", file_name, sheet, headers, rows)
            for sheet in ("Modes", "Financials - 2")
        ]
        return write_tables(
            tmp_path / str(day),
            organizations=organization_rows(*"abc"),
            **make_landing_tables(*sheets),
        )

    monday = date(2023, 11, 27)
    tuesday = date(2023, 11, 28)
    warehouse_dir = f"{tmp_path}/warehouse"
    monday_dir = write_landing_data(
        monday, [(name, "Operating", "5") for name in "abc"]
    )
    runs.daily_intake_and_check(spark, monday_dir, warehouse_dir, run_date=monday)
    tuesday_dir = write_landing_data(
        tuesday, [("a", "Operating", "5"), ("b", "Operating", "0"), ("c", "Other", "5")]
    )
    with stop_at("financial_findings/version=20231128"):
        runs.daily_intake_and_check(spark, tuesday_dir, warehouse_dir, run_date=tuesday)
    result_df = runs.daily_intake_and_check(
        spark, tuesday_dir, warehouse_dir, run_date=next_run
    )

    assert result_df.collect() == [
        ("b", "RR20F-001OA", "changed", 0.0, 0.0, "pass", "fail")
    ]
    assert spark.read.parquet(f"{warehouse_dir}/financials.parquet").count() == 5
    table_dir = f"{warehouse_dir}/financial_findings"
    stored_df = read_upserted_table(
        spark, table_dir, runs.DAILY_FINDINGS_SCHEMA, ["organization"]
    )
    statuses = stored_df.select("organization", "check_status").collect()
    assert sorted(statuses) == [("a", "fail"), ("b", "pass"), ("c", None)]


def test_ledger_upsert_recovers_from_failure_and_is_idempotent(
    spark, stop_at, tmp_path
):
    complete_measures = dict.fromkeys(
        ["annual_vrm", "annual_vrh", "annual_upt", "vomx"], 1.0
    )
    rows = [
        report_row("early", date_uploaded=SEP_25),
        report_row("revised", date_uploaded=SEP_1),
        report_row("revised", date_uploaded=OCT_9, **complete_measures),
        report_row("late", date_uploaded=OCT_9, **complete_measures),
        report_row("undated"),
    ]
    data_dir = write_tables(tmp_path, service_data=rows)
    warehouse_dir = str(tmp_path)
    with stop_at("check_ledger/version=1"):
        runs.check_ledger_upsert(spark, data_dir, warehouse_dir)
    assert (
        runs.check_ledger_upsert(spark, data_dir, warehouse_dir, run_dates=[]).count()
        == 2
    )

    ledger_rows = sorted(
        runs.check_ledger_upsert(
            spark, data_dir, warehouse_dir, 2023, [OCT_9]
        ).collect()
    )
    assert ledger_rows == [
        ("early", SEP_25, "fail", "kept", None),
        ("late", OCT_9, "pass", "inserted", None),
        ("revised", OCT_9, "pass", "updated", "fail"),
    ]
    rerun_rows = runs.check_ledger_upsert(spark, data_dir, warehouse_dir).collect()
    assert sorted(rerun_rows) == [(*row[:3], "kept", None) for row in ledger_rows]
    assert spark.read.parquet(f"{warehouse_dir}/check_ledger").count() == 4


def test_api_data_is_stored_once_and_validated_after_failure(spark, stop_at, tmp_path):
    service_table = {"Data": [{"Mode": {"Text": "Bus"}, "VOMX": 2}]}
    base_report = {"ReportPeriod": "2023", "ReportingRR20_Rural": service_table}
    rows = [
        report_row(name, common_name_acronym_dba="Go", vomx=2.0)
        for name in ("same", "first")
    ]
    data_dir = write_tables(
        tmp_path / "given",
        api_reports=pull_rows(
            *[base_report | {"Organization": name} for name in ("same", "first")], "{"
        ),
        organizations=organization_rows("same", "first"),
        service_data=rows[:1],
        expenses_by_mode=rows,
        financials=rows,
    )
    for path in (
        "service_data.parquet/load=2023-11-30",
        "service_findings/version=20231130",
    ):
        with stop_at(path):
            runs.api_intake_and_check(spark, data_dir, str(tmp_path))
    result_df = runs.api_intake_and_check(spark, data_dir, str(tmp_path))

    assert result_df.collect() == [
        ("first", "RR20F-179", "", 2, "new", None, None, "fail")
    ]
    assert spark.read.parquet(f"{tmp_path}/service_data.parquet").count() == 2
    assert (
        spark.read.parquet(f"{tmp_path}/quarantine/service_pulls").first().pull_id == 3
    )


@pytest.mark.parametrize(
    "job, findings",
    [
        (runs.daily_intake_and_check, "financial"),
        (runs.api_intake_and_check, "service"),
    ],
)
def test_second_load_for_validated_date_is_not_skipped(
    spark, monkeypatch, tmp_path, job, findings
):
    def write_submissions(org_names):
        file_name = "Annual_Report_Rural_2023_2023-11-27.xlsx"
        headers = list(report_row("a"))
        rows = [[name, "2023", "Bus", "Operating"] for name in org_names]
        sheets = [
            (org_names, file_name, sheet, headers, rows)
            for sheet in ("Modes", "Financials - 2")
        ]
        lines = {"ReportingRR20_Rural": {"Data": [{"Mode": {"Text": "Bus"}}]}}
        reports = [
            {"ReportPeriod": "2023", "Organization": name, **lines}
            for name in org_names
        ]
        financial_rows = [report_row(name) for name in "ab" if findings == "service"]
        return write_tables(
            tmp_path / org_names,
            organizations=organization_rows(*"ab"),
            api_reports=pull_rows(*reports),
            expenses_by_mode=financial_rows,
            financials=financial_rows,
            **make_landing_tables(*sheets),
        )

    monday = date(2023, 11, 27)
    tuesday = date(2023, 11, 28)
    job(spark, write_submissions("a"), str(tmp_path), run_date=monday)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(
            runs, "_next_run", Mock(side_effect=OSError("stopped after the intake"))
        )
        job(spark, write_submissions("ab"), str(tmp_path), run_date=monday)
    result_df = job(spark, write_submissions("ab"), str(tmp_path), run_date=tuesday)
    assert {(row.organization, row.verdict) for row in result_df.collect()} == {
        ("b", "new")
    }

import math
from datetime import date

import pytest

from formcheck.plans import service, service_sql
from tests.results import assert_matches_sql, as_multiset, read_csv
from tests.tables import (
    OCT_9,
    SEP_1,
    organization_rows,
    report_row,
    write_messy_tables,
    write_tables,
)

SQL_BY_JOB = {
    service.service_base: service_sql.SERVICE_BASE,
    service.service_ratios: service_sql.SERVICE_RATIOS,
    service.service_check_report: service_sql.SERVICE_CHECK_REPORT,
    service.missing_service_by_mode: service_sql.MISSING_SERVICE_BY_MODE,
    service.service_join_dropouts: service_sql.SERVICE_JOIN_DROPOUTS,
    service.custom_ratio: service_sql.CUSTOM_RATIO,
}
DEFAULT_MEASURES = {
    "annual_vrm": 1000.0,
    "annual_vrh": 100.0,
    "annual_upt": 500.0,
    "vomx": 2.0,
    "total_annual_expenses_by_mode": 5000.0,
    "fare_revenues": 250.0,
}


def service_row(organization, year=2023, **overrides):
    return report_row(organization, year, **{**DEFAULT_MEASURES, **overrides})


def write_reports(data_dir, rows, org_names):
    sheets = dict.fromkeys(["service_data", "expenses_by_mode", "financials"], rows)
    return write_tables(data_dir, organizations=organization_rows(*org_names), **sheets)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("seed", [2, 3])
def test_reducing_sheets_before_join_preserves_findings(spark, tmp_path, seed):
    data_dir = write_messy_tables(tmp_path, seed)
    findings_df = service.service_check_report(spark, data_dir)
    assert_matches_sql(findings_df, service_sql.SERVICE_CHECK_REPORT, data_dir)


def test_checks_handle_thresholds_zeros_and_nulls(spark, tmp_path):
    overrides_by_org = {
        "steady": {},
        "at threshold": {"total_annual_expenses_by_mode": 6500.0},
        "below threshold": {"total_annual_expenses_by_mode": 6499.0},
        "no hours": {"annual_vrh": 0.0},
        "zero by zero": {"annual_upt": 0.0, "fare_revenues": None},
        "blank vehicles": {"vomx": None},
    }
    rows = [
        service_row(name, date_uploaded=OCT_9, **overrides)
        for name, overrides in overrides_by_org.items()
    ]
    rows += [service_row(name, 2022) for name in overrides_by_org]
    rows += [service_row("steady", annual_vrm=None, date_uploaded=SEP_1)]
    rows += [service_row("newcomer"), service_row("unlisted")]
    data_dir = write_reports(
        tmp_path, rows, [*overrides_by_org, "steady", "newcomer", "unlisted "]
    )

    findings = service.service_check_report(spark, data_dir).collect()
    failures = [row for row in findings if row.check_status == "fail"]
    assert {(row.organization, row.check_name, row.value_this) for row in failures} == {
        ("at threshold", "cost_per_hr", 65.0),
        ("no hours", "cost_per_hr", math.inf),
        ("no hours", "rev_speed", math.inf),
        ("no hours", "trips_per_hr", math.inf),
        ("zero by zero", "trips_per_hr", 0.0),
        ("blank vehicles", "RR20F-179", None),
        ("blank vehicles", "miles_per_veh", math.inf),
        ("blank vehicles", "vomx", 0.0),
    }
    assert all(
        bool(row.description) == (row.check_status == "fail") for row in findings
    )
    assert as_multiset([row.organization for row in findings]) == as_multiset(
        [*overrides_by_org] * 8 + ["newcomer"]
    )


def test_report_rerun_overwrites_only_its_date_partition(spark, tmp_path):
    output_dir = tmp_path / "out"
    populated_dir = write_reports(
        tmp_path / "both", [service_row("b "), service_row("a, Inc")], ["a, Inc", "b "]
    )
    service.service_check_report(
        spark, populated_dir, str(output_dir), run_date=date(2023, 11, 1)
    )
    service.service_check_report(
        spark, populated_dir, str(output_dir), run_date=date(2023, 11, 2)
    )
    empty_dir = write_tables(tmp_path / "nobody")
    service.service_check_report(
        spark, empty_dir, str(output_dir), run_date=date(2023, 11, 2)
    )

    header, records = read_csv(output_dir / "service_check_report/run_date=2023-11-01")
    assert header[-2:] == ["Agency Response", "Response Date"]
    assert [record["organization"] for record in records] == ["a, Inc", "b "]
    assert {record["Agency Response"] for record in records} == {""}
    assert read_csv(output_dir / "service_check_report/run_date=2023-11-02") == (
        header,
        [],
    )


def test_custom_ratio_accepts_other_columns_and_rejects_invalid_names(spark, tmp_path):
    data_dir = write_reports(
        tmp_path, [service_row("a"), service_row("a", annual_vrm=2000.0)], []
    )
    (row,) = service.custom_ratio(
        spark, data_dir, "annual_vrm", "vomx", "miles_each"
    ).collect()
    assert row.miles_each == 750.0
    with pytest.raises(ValueError, match="already is a column"):
        service.custom_ratio(spark, data_dir, result_name="VOMX")
    with pytest.raises(ValueError, match="Not a figure"):
        service.custom_ratio(spark, data_dir, numerator="mode_name")


def test_custom_ratio_supports_sum_and_financial_columns(spark, tmp_path):
    data_dir = write_reports(
        tmp_path, [service_row("a"), service_row("a", annual_vrm=2000.0, vomx=3.0)], []
    )
    sum_ratio_df = service.custom_ratio(
        spark, data_dir, "annual_vrm", "vomx", "each", operation="sum"
    )
    assert sorted(row[3:] for row in sum_ratio_df.collect()) == [
        (3000, 2, 1500),
        (3000, 3, 1000),
    ]
    fare_ratio_df = service.custom_ratio(
        spark, data_dir, "fare_revenues", result_name="fare_per_trip"
    )
    assert fare_ratio_df.collect() == [("a", 2023, "Bus", 250, 500, 0.5)]

"""Tests for the follow-up jobs. All agency responses are synthetic."""

import re
from datetime import date, datetime

import pytest

from formcheck.plans import follow_up, follow_up_sql
from formcheck.plans.facilities import OWNERSHIP_COLUMNS
from tests.results import assert_matches_sql, as_multiset, read_csv, run_sql
from tests.tables import (
    OCT_9,
    SEP_1,
    SEP_25,
    organization_rows,
    report_row,
    vehicle_row,
    write_tables,
)

SQL_BY_JOB = {
    follow_up.carry_over_agency_responses: follow_up_sql.CARRY_OVER_AGENCY_RESPONSES,
    follow_up.finding_follow_up: follow_up_sql.FINDING_FOLLOW_UP,
}


def make_report_lines(*lines):
    """Build rows for one financial check from (organization, run date, status, response) tuples."""
    columns = ("organization", "run_date", "check_status", "agency_response")
    check = {"report_name": "financial", "check_name": "RR20F-001OA"}
    return [
        {"line_id": n, **check, **dict(zip(columns, line))}
        for n, line in enumerate(lines)
    ]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_failure_descriptions_include_mode_and_checked_values(spark, messy_dir):
    findings = follow_up.findings_with_figures(spark, messy_dir).collect()
    _, sql_rows = run_sql(follow_up_sql.CARRY_OVER_AGENCY_RESPONSES, messy_dir)
    assert as_multiset([row[:5] for row in findings]) == as_multiset(
        [r[:5] for r in sql_rows if r[0] != "fleet"]
    )
    for row in findings:
        numbers = re.findall(r"-?(?:[0-9]+(?:\.[0-9]+)?|inf|nan)", row.value_checked)
        assert not {"-0", "-0.0"} & set(numbers) and "null" not in row.value_checked
        if row.check_status == "fail":
            assert all(text in row.description for text in [row.mode_name, *numbers])


def test_findings_use_requested_years_and_plain_number_format(spark, tmp_path):
    amounts = {
        "total_annual_expenses_by_mode": 12.5,
        "fare_revenues": 7.0,
        "local_funds": 3.0,
    }
    rows = [report_row("a", 2025, annual_vrm=1e7, **amounts)]
    rows += [report_row("a", 2021, annual_vrm=12.25)]
    capital_row = report_row("a", 2025, operating_capital="Capital", **amounts)
    facility_row = dict.fromkeys(OWNERSHIP_COLUMNS, 0.0) | {
        "agency": "a",
        "do_owned": 1.0,
    }
    data_dir = write_tables(
        tmp_path,
        organizations=organization_rows("a"),
        service_data=rows,
        expenses_by_mode=rows,
        financials=[*rows, capital_row],
        vehicle_inventory=[
            vehicle_row(
                "a", "V", ownership_type="OOPA", in_service_date=datetime(2025, 1, 1)
            )
        ],
        a10_facilities=[
            facility_row
            | {"report_year": year, "under_200_vehicles": n, "total_facilities": 3.0}
            for year, n in ((2019, 2.0), (2018, 1.0))
        ],
    )
    findings_df = follow_up.findings_with_figures(
        spark, data_dir, str(tmp_path), 2025, 2021, 2019
    )
    assert {(row.check_name, row.value_checked) for row in findings_df.collect()} >= {
        ("RR20F-179", "Service data columns"),
        ("annual_vrm", "2025 = 10000000.0, 2021 = 12.25"),
        ("cost_per_hr", "2025 = inf, 2021 = nan"),
        ("fare_revenues", "2025 = 7, 2021 = 0"),
        (
            "RR20F-001OA",
            "Total_Annual_Revenues_Expended = $0,Total_Annual_Expenses_by_Mode = $12",
        ),
        ("RR20F-001C", "Total_Annual_Expenses_by_Mode = 12,by funding source = 3"),
        ("RR20F-182", "New fleet OOPA=1, Total_Annual_Expenses_by_Mode = $12.5"),
        ("Non-zero Facilities", "Total Facilities: 3"),
        ("Multiple Gen Purpose Facilities", "Gen Purpose Facilities: 2"),
    }
    header, records = read_csv(
        tmp_path / "findings_with_figures/run_date=2023-11-30/facility"
    )
    assert header[-4:] == [
        "value_checked",
        "description",
        "Agency Response",
        "Response Date",
    ]
    assert (
        records[0]["value_checked"] == "2 in 2019, 1 in 2018 (Gen Purpose Facilities)"
    )


def test_carries_over_latest_non_blank_response(spark, tmp_path):
    report_lines = make_report_lines(
        ("a", SEP_1, "fail", "first"),
        ("a", SEP_25, "fail", "corrected"),
        ("a", OCT_9, "fail", " "),
        ("B", SEP_1, "fail", "retyped name"),
    )
    rows = [report_row("a"), report_row("b")]
    data_dir = write_tables(tmp_path, financials=rows, filled_reports=report_lines)
    result_df = follow_up.carry_over_agency_responses(spark, data_dir, str(tmp_path))
    assert sorted(result_df.collect()) == [
        ("financial", "a", "RR20F-001OA", "", "pass", "corrected", None, SEP_25),
        ("financial", "b", "RR20F-001OA", "", "pass", None, None, None),
    ]
    _, records = read_csv(tmp_path / "answered_reports/run_date=2023-11-30/financial")
    assert [record["Agency Response"] for record in records] == ["corrected", ""]
    unmatched = spark.read.parquet(f"{tmp_path}/unmatched_responses").collect()
    assert [row.agency_response for row in unmatched] == ["retyped name"]


def test_failure_streak_ends_when_check_passes_or_is_missing(spark, tmp_path):
    report_lines = make_report_lines(
        ("a", SEP_1, "fail", "soon"),
        ("a", SEP_25, "warning"),
        ("a", OCT_9, "pass"),
        ("b", SEP_1, "fail"),
        ("b", OCT_9, "fail"),
        ("b", OCT_9, "pass"),
    )
    data_dir = write_tables(tmp_path, filled_reports=report_lines)
    streaks_df = follow_up.finding_follow_up(
        spark, data_dir, str(tmp_path), today=date(2023, 10, 19)
    )
    assert sorted((row.organization, *row[4:]) for row in streaks_df.collect()) == [
        ("a", SEP_1, 2, OCT_9, "passed", 38, True),
        ("b", SEP_1, 1, SEP_25, "dropped", 24, False),
        ("b", OCT_9, 1, None, "open", 10, False),
    ]
    _, (record,) = read_csv(tmp_path / "follow_up/as_of=2023-10-19")
    assert record["organization"] == "b"

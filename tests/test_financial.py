from datetime import datetime

import pytest

from formcheck.plans import financial, financial_sql
from formcheck.plans.financial import OTHER_GENERATED_FUNDS, RURAL_GRANT
from tests.results import assert_matches_sql, read_csv
from tests.tables import OCT_9, report_row, vehicle_row, write_tables

SQL_BY_JOB = {
    financial.financial_check_report: financial_sql.FINANCIAL_CHECK_REPORT,
    financial.no_rural_grant_check: financial_sql.NO_RURAL_GRANT_CHECK,
    financial.rounded_thousand_check: financial_sql.ROUNDED_THOUSAND_CHECK,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_report_runs_all_checks_and_counts_skipped_organizations(spark, tmp_path):
    totals = {
        "total_annual_revenues_expended": 2.5,
        "total_annual_expenses_by_mode": 1.5,
    }
    rows = [
        report_row("a", **totals, **{RURAL_GRANT: 700.0}),
        report_row("a", operating_capital="Capital", **{RURAL_GRANT: 700.0}),
        report_row(
            "a",
            2022,
            fare_revenues=9.0,
            **{RURAL_GRANT: -700.4, OTHER_GENERATED_FUNDS: 5.0},
        ),
        report_row("operating only"),
    ]
    new_vehicle = vehicle_row(
        "a", "V1", ownership_type="OOPA - owned", in_service_date=datetime(2023, 5, 1)
    )
    resubmitted_vehicle = {**new_vehicle, "date_uploaded": OCT_9}
    inventory = [
        new_vehicle,
        new_vehicle,
        resubmitted_vehicle,
        vehicle_row("operating only", "V2"),
    ]
    data_dir = write_tables(tmp_path, financials=rows, vehicle_inventory=inventory)

    findings = financial.financial_check_report(
        spark, data_dir, f"{tmp_path}/out"
    ).collect()
    assert {row[:5] for row in findings} == {
        ("a", RURAL_GRANT, 700.0, -700.0, "fail"),
        ("a", OTHER_GENERATED_FUNDS, 0.0, 5.0, "pass"),
        ("a", "fare_revenues", 0.0, 9.0, "fail"),
        ("a", "RR20F-001OA", 2.0, 2.0, "pass"),
        ("a", "RR20F-001C", 0.0, 700.0, "fail"),
        ("a", "RR20F-182", 2.0, 0.0, "fail"),
        ("operating only", "RR20F-001OA", 0.0, 0.0, "pass"),
    }
    descriptions = {row.check_name: row.description for row in findings}
    assert "unchanged" in descriptions[RURAL_GRANT]
    assert "from or to zero" in descriptions["fare_revenues"]

    header, records = read_csv(
        tmp_path / "out/financial_check_report/run_date=2023-11-30"
    )
    assert header[-2:] == ["Agency Response", "Response Date"]
    assert [record["organization"] for record in records] == ["a"] * 6 + [
        "operating only"
    ]
    _, skip_counts = read_csv(
        tmp_path / "out/financial_check_skips/run_date=2023-11-30"
    )
    assert skip_counts == [{"no_operating_row": "0", "no_capital_row": "1"}]

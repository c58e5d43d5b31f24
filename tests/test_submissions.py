import pytest

from formcheck.plans import submissions, submissions_sql
from tests.brute_force import nearest_listed_names
from tests.results import assert_matches_sql, as_multiset, run_sql
from tests.tables import (
    OCT_9,
    SEP_1,
    SEP_25,
    pull_rows,
    report_row,
    vehicle_row,
    write_tables,
)

SQL_BY_JOB = {
    submissions.latest_submission: submissions_sql.LATEST_SUBMISSION,
    submissions.submission_coverage: submissions_sql.SUBMISSION_COVERAGE,
    submissions.submission_history: submissions_sql.SUBMISSION_HISTORY,
    submissions.revision_cell_changes: submissions_sql.REVISION_CELL_CHANGES,
    submissions.conflicting_submission_rows: submissions_sql.CONFLICTING_SUBMISSION_ROWS,
    submissions.expense_reconciliation: submissions_sql.EXPENSE_RECONCILIATION,
    submissions.api_sheet_reconciliation: submissions_sql.API_SHEET_RECONCILIATION,
    submissions.organization_alias_groups: submissions_sql.ORGANIZATION_ALIAS_GROUPS,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_fuzzy_name_matching_agrees_with_brute_force(spark, data_dir):
    _, listed_rows = run_sql("SELECT organization FROM organizations", data_dir)
    _, submitted_rows = run_sql(
        "SELECT organization FROM vehicle_inventory "
        "UNION SELECT organization_legal_name FROM service_data",
        data_dir,
    )
    expected = nearest_listed_names(
        {name for (name,) in submitted_rows}, {name for (name,) in listed_rows}
    )
    assert as_multiset(
        submissions.match_unlisted_names(spark, data_dir).collect()
    ) == as_multiset(expected)


def test_removed_row_counts_as_added_when_resubmitted(spark, tmp_path):
    vomx_by_date = {SEP_1: [1.0, 5.0], SEP_25: [2.0, 5.0, 5.0], OCT_9: [1.0, 5.0]}
    rows = [
        report_row("a", vomx=vomx, date_uploaded=day)
        for day in vomx_by_date
        for vomx in vomx_by_date[day]
    ]
    history_df = submissions.submission_history(
        spark, write_tables(tmp_path, service_data=rows)
    )
    assert sorted(row[2:] for row in history_df.collect()) == [
        (SEP_1, 1, SEP_25, 2, 2, 0),
        (SEP_25, 2, OCT_9, 2, 1, 1),
        (OCT_9, 3, None, 2, 1, 1),
    ]


def test_reconciliation_uses_latest_pull_even_without_line_items(spark, tmp_path):
    header = {"Organization": "a", "ReportPeriod": "2023"}
    lines = {"ReportingRR20_Rural": {"Data": [{"Mode": {"Text": "Bus"}, "VOMX": 2}]}}
    pulls = pull_rows(
        {**header, **lines}, header, {**header, **lines, "Organization": "b"}
    )
    sheet_rows = [report_row("a", vomx=2.0), report_row("b", vomx=2.0), report_row("c")]
    data_dir = write_tables(tmp_path, api_reports=pulls, service_data=sheet_rows)
    assert sorted(submissions.api_sheet_reconciliation(spark, data_dir).collect()) == [
        ("a", "Bus", "sheet_only", []),
        ("b", "Bus", "same", []),
    ]


def test_alias_groups_are_transitive_and_ignore_null_ids(spark, tmp_path):
    filings = [("d", "1"), ("b", "1"), ("b", "2"), ("c", "2"), ("c", None), ("a", None)]
    rows = [
        vehicle_row(name, "V", reporter_id=reporter_id) for name, reporter_id in filings
    ]
    data_dir = write_tables(tmp_path, vehicle_inventory=rows)
    assert sorted(submissions.organization_alias_groups(spark, data_dir).collect()) == [
        ("a", "a", 1, 0),
        ("b", "b", 3, 2),
        ("c", "b", 3, 2),
        ("d", "b", 3, 2),
    ]

import time
from collections import defaultdict

import pytest

from formcheck.plans import issues, issues_sql
from tests.brute_force import greedy_cover
from tests.results import assert_matches_sql, as_multiset, read_csv, run_sql
from tests.tables import issue_rows, write_tables

SQL_BY_JOB = {
    issues.issue_analysis_report: issues_sql.ISSUE_ANALYSIS_REPORT,
    issues.issues_per_year: issues_sql.ISSUES_PER_YEAR,
    issues.issue_share_by_year: issues_sql.ISSUE_SHARE_BY_YEAR,
    issues.issues_by_check_and_year: issues_sql.ISSUES_BY_CHECK_AND_YEAR,
    issues.issues_by_reporter: issues_sql.ISSUES_BY_REPORTER,
    issues.issues_by_agency_long: issues_sql.ISSUES_BY_AGENCY_LONG,
    issues.condense_issue_descriptions: issues_sql.CONDENSE_ISSUE_DESCRIPTIONS,
    issues.issue_tally_with_mode_detail: issues_sql.ISSUE_TALLY_WITH_MODE_DETAIL,
    issues.comment_trail: issues_sql.COMMENT_TRAIL,
    issues.issue_change_range: issues_sql.ISSUE_CHANGE_RANGE,
    issues.issue_number_range: issues_sql.ISSUE_NUMBER_RANGE,
    issues.issue_category_range: issues_sql.ISSUE_CATEGORY_RANGE,
    issues.recurring_issues: issues_sql.RECURRING_ISSUES,
    issues.issue_resolution_time: issues_sql.ISSUE_RESOLUTION_TIME,
    issues.issue_cooccurrence: issues_sql.ISSUE_COOCCURRENCE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_greedy_set_cover_matches_reference_implementation(spark, data_dir):
    _, rows = run_sql(
        "SELECT issue_check_id, reporter, report_year FROM issue_log", data_dir
    )
    reports_by_check = defaultdict(set)
    for check_id, reporter, year in rows:
        if check_id is not None and reporter is not None:
            reports_by_check[check_id].add((reporter, year))
    selected_checks = issues.greedy_check_cover(spark, data_dir).collect()
    assert as_multiset(selected_checks) == as_multiset(
        greedy_cover(reports_by_check, 23)
    )


def test_normalizes_descriptions_to_templates(spark, tmp_path):
    issue = {
        "description": "Mode {DR - DO} has {a}{b} here\nand {} or {1,250}. Cut {12",
        "comment_history": "fleet MGMT, gmt, GMTGMT",
    }
    data_dir = write_tables(tmp_path, issue_log=issue_rows(issue))
    (row,) = issues.condense_issue_descriptions(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert row.descr_novalue == "Mode {DR - DO} has {} here\nand {} or {}. Cut {12"
    assert row.descr_stripped == "Mode {} here\nand {}. Cut {12"
    assert (row.tokens, row.n_comments) == (["a}{b", "", "1,250"], 3)

    _, (record,) = read_csv(tmp_path / "condensed_issues")
    assert record["description"] == issue["description"]
    assert (record["descr_novalue"], record["descr_stripped"]) == row[1:3]


def test_analysis_report_writes_all_tables_for_selected_years(
    spark, sample_dir, tmp_path
):
    issues.issue_analysis_report(
        spark, sample_dir, str(tmp_path), [2020, 2022], [10, 2]
    )
    tables = {
        path.name: read_csv(path)
        for path in (tmp_path / "issue_analysis_report").iterdir()
    }
    assert len(tables) == 7 and all(records for _, records in tables.values())
    assert [record["report_year"] for record in tables["issues_per_year"][1]] == [
        "2020",
        "2022",
    ]
    assert tables["issues_by_check_and_year"][0] == [
        "issue_check_id",
        "n_2020",
        "n_2022",
        "total",
    ]
    assert [record["rank_no"] for record in tables["prioritized"][1]] == ["2", "10"]

    count_columns = {
        "issues_by_check_and_year": "total",
        "issues_by_reporter": "total",
        "messages": "n",
        "messages_with_modes": "n",
    }
    totals = {
        sum(int(record[col]) for record in tables[name][1])
        for name, col in count_columns.items()
    }
    assert len(totals) == 1


@pytest.mark.parametrize(
    "job", [issues.issues_by_check_and_year, issues.issues_by_reporter]
)
def test_yearly_tables_are_written_in_descending_total_order(
    spark, settings, sample_dir, tmp_path, job
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    totals = sorted(
        (row.total for row in job(spark, sample_dir, str(tmp_path)).collect())
    )
    _, records = read_csv(tmp_path / job.__name__)
    assert [int(record["total"]) for record in records] == totals[::-1]


def test_parses_unclosed_braces_in_linear_time(spark, tmp_path):
    braces = "{" * 200_000
    data_dir = write_tables(
        tmp_path, issue_log=issue_rows({"description": f"{{1}}{braces}"})
    )
    start = time.monotonic()
    (row,) = issues.condense_issue_descriptions(spark, data_dir).collect()
    assert time.monotonic() - start < 30
    assert row[1:4] == (f"{{}}{braces}", f"{{}}{braces}", ["1"])

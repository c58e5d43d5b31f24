from datetime import date

import pytest

from formcheck.sources import workbooks, workbooks_sql
from tests.results import assert_matches_sql
from tests.tables import make_landing_tables, write_tables

SQL_BY_JOB = {
    workbooks.latest_file_per_form: workbooks_sql.LATEST_FILE_PER_FORM,
    workbooks.sanitize_sheet_headings: workbooks_sql.SANITIZE_SHEET_HEADINGS,
    workbooks.landing_audit: workbooks_sql.LANDING_AUDIT,
    workbooks.sheet_column_check: workbooks_sql.SHEET_COLUMN_CHECK,
    workbooks.sheet_schema_drift: workbooks_sql.SHEET_SCHEMA_DRIFT,
    workbooks.cell_cast_failures: workbooks_sql.CELL_CAST_FAILURES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_sanitizes_headings_into_column_names(spark, tmp_path):
    headings = ["Ext. #", "ext__NUM", "Year-End Date ", "Revisión (§5311)", "A/B"]
    data_dir = write_tables(
        tmp_path, **make_landing_tables(("f", "x.xlsx", "Financials - 2", headings, []))
    )
    sanitized_rows = sorted(
        workbooks.sanitize_sheet_headings(spark, data_dir).collect()
    )
    assert [row[3:] for row in sanitized_rows] == [
        ("Ext__num", "financials__2", True),
        ("ext__NUM", "financials__2", True),
        ("YearEnd_Date_", "financials__2", False),
        ("Revisión_5311", "financials__2", False),
        ("A_B", "financials__2", False),
    ]


def test_selects_latest_file_by_filename_date(spark, tmp_path):
    suffixes = ["2023-11-02", "2023-11-10 (1)", "2023-13-41", "draft"]
    sheets = [
        ("f", f"RevenueVehicles_{suffix}.xlsx", "Sheet", [], []) for suffix in suffixes
    ]
    result = workbooks.latest_file_per_form(
        spark, write_tables(tmp_path, **make_landing_tables(*sheets * 2))
    )
    assert result.collect() == [
        (
            "f",
            "Inventory",
            4,
            2,
            date(2023, 11, 10),
            "f/RevenueVehicles_2023-11-10.xlsx",
        )
    ]


def test_rows_with_cast_failures_are_quarantined_once(spark, tmp_path):
    headings = ["Ext. #", "Year-End Date", "EXT. #"]
    rows = [["12", "2023-06-30", "ignored"], ["12.0", "2023-02-30"], [None]]
    data_dir = write_tables(
        tmp_path,
        **make_landing_tables(("f", "x.xlsx", "Basics.Contacts", headings, rows)),
    )
    assert sorted(
        workbooks.cell_cast_failures(spark, data_dir, str(tmp_path)).collect()
    ) == [
        (1, 2, "ext__num", "bigint", "12.0"),
        (1, 2, "yearend_date", "timestamp", "2023-02-30"),
    ]
    (row,) = spark.read.parquet(f"{tmp_path}/quarantine/landed_rows").collect()
    assert (row.file_name, row.sheet_name, row.cells) == (
        "x.xlsx",
        "Basics.Contacts",
        rows[1],
    )

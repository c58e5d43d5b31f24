import pytest

from formcheck.plans import facilities, facilities_sql
from formcheck.sources.folders import CSV_READ_OPTIONS
from tests.results import assert_matches_sql, as_multiset, read_csv
from tests.tables import write_tables

SQL_BY_JOB = {
    facilities.clean_facilities: facilities_sql.CLEAN_FACILITIES,
    facilities.facility_check_report: facilities_sql.FACILITY_CHECK_REPORT,
    facilities.facilities_whole_strict: facilities_sql.FACILITIES_WHOLE_STRICT,
    facilities.ownership_count_distribution: facilities_sql.OWNERSHIP_COUNT_DISTRIBUTION,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_cleaned_rows_round_trip_through_csv_after_rerun(spark, messy_dir, tmp_path):
    facilities.clean_facilities(spark, messy_dir, str(tmp_path))
    cleaned_df = facilities.clean_facilities(spark, messy_dir, str(tmp_path))
    paths = [f"{tmp_path}/clean_facilities/{year}" for year in (2020, 2021)]
    saved_df = spark.read.options(**CSV_READ_OPTIONS).csv(paths, cleaned_df.schema)
    assert as_multiset(saved_df.collect()) == as_multiset(cleaned_df.collect())

    header, records = read_csv(tmp_path / "clean_facilities/2020")
    assert header[0] == "row_id"
    assert {record["report_year"] for record in records} == {"2020"}


def test_report_reads_custom_sources_and_documents_checks(spark, sample_dir, tmp_path):
    facilities.clean_facilities(spark, sample_dir, f"{tmp_path}/given")
    findings_df = facilities.facility_check_report(
        spark,
        f"{tmp_path}/no_tables",
        str(tmp_path),
        this_year_csv=f"{tmp_path}/given/clean_facilities/2021",
        last_year_csv=f"{tmp_path}/given/clean_facilities/2020",
    )
    header, records = read_csv(tmp_path / "facility_check_report/checks")
    assert header[-2:] == ["Agency Response", "Response Date"]
    organizations = [record["organization"] for record in records]
    assert organizations == sorted(row.organization for row in findings_df.collect())

    (readme,) = (tmp_path / "facility_check_report/readme").glob("*.txt")
    assert all(
        f"\n{record['check_name']}: " in readme.read_text() for record in records
    )


def test_shares_sum_without_floating_point_error(spark, tmp_path):
    shares = [("a", 0.1), ("a", 0.2), ("a", 0.7), ("b", 0.33), ("b", 0.66), ("c", None)]
    rows = [
        {"report_year": 2021, "agency": name, "total_facilities": n}
        for name, n in shares
    ]
    result_df = facilities.facilities_whole_strict(
        spark, write_tables(tmp_path, a10_facilities=rows)
    )
    assert sorted(result_df.collect()) == [
        ("a", 3, 1.0, "pass"),
        ("b", 2, 0.99, "fail"),
        ("c", 1, 0.0, "pass"),
    ]

from datetime import date, datetime

import pytest

from formcheck.operators.uploads import read_upserted_table
from formcheck.sources import report_api, report_api_sql
from tests.results import assert_matches_sql, read_csv
from tests.tables import pull_rows, write_tables

SQL_BY_JOB = {
    report_api.load_api_reports: report_api_sql.LOAD_API_REPORTS,
    report_api.api_report_inventory: report_api_sql.API_REPORT_INVENTORY,
    report_api.api_feed_rows: report_api_sql.API_FEED_ROWS,
    report_api.api_unnest_all_tables: report_api_sql.API_UNNEST_ALL_TABLES,
    report_api.api_schema_drift: report_api_sql.API_SCHEMA_DRIFT,
    report_api.api_report_upsert: report_api_sql.API_REPORT_UPSERT,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_loads_single_json_objects_and_quarantines_invalid_payloads(spark, tmp_path):
    # A synthetic payload, deliberately truncated at every position and corrupted in other ways.
    payload = (
        '{"ReportId": 7, "ReportingP50": {"Data": [{"Notes": "a \\"}]"}, {"Id": 2}]}}'
    )
    invalid_payloads = [payload[:n] for n in range(len(payload))]
    invalid_payloads += [
        f"{payload} x",
        f"{payload},{payload}",
        f"{payload}]",
        f"[{payload}]",
        "null",
        "{'Id': 7}",
    ]
    data_dir = write_tables(
        tmp_path, api_reports=pull_rows(payload, " {} ", *invalid_payloads)
    )
    for _ in range(2):
        loaded_df = report_api.load_api_reports(spark, data_dir, str(tmp_path))

    assert sorted(row[:2] for row in loaded_df.collect()) == [(1, 7), (2, None)]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/flat_reports").orderBy(
        "pull_id"
    )
    assert [row.report_json for row in quarantine_df.collect()] == invalid_payloads
    first_report = (
        spark.read.parquet(f"{tmp_path}/flat_reports.parquet")
        .orderBy("pull_id")
        .first()
    )
    assert [row.Notes for row in first_report.reportingp50_data] == ['a "}]', None]
    assert first_report.reportingrr20_rural_data is None


def test_local_time_conversion_handles_daylight_saving(spark, tmp_path):
    expected_by_input = {
        "11/5/2023 8:30:00 AM": "2023-11-05T01:30:00-07:00",
        "11/05/2023 09:30:00 AM": "2023-11-05T01:30:00-08:00",
        "1/1/2023 12:00:00 AM": "2022-12-31T16:00:00-08:00",
        "1/1/2023 12:00:00 PM": "2023-01-01T04:00:00-08:00",
        "1/1/2023 0:00:00 AM": "",
        "2/29/2023 1:00:00 AM": "",
    }
    pulls = pull_rows(*[{"ReportLastModifiedDate": text} for text in expected_by_input])
    report_api.api_report_inventory(
        spark, write_tables(tmp_path, api_reports=pulls), str(tmp_path)
    )
    _, records = read_csv(tmp_path / "report_inventory")
    assert [record["last_modified"] for record in records] == list(
        expected_by_input.values()
    )


def test_schema_merge_preserves_existing_columns(spark, tmp_path):
    for subdir, record in (
        ("first", {"Id": 1, "Old": None}),
        ("second", {"Id": 1, "New": 2}),
    ):
        pulls = pull_rows({"ReportPeriod": "2023", "SS60": {"Data": [record]}})
        data_dir = write_tables(tmp_path / subdir, api_reports=pulls)
        report_api.api_schema_drift(spark, data_dir, str(tmp_path))
    schema_df = spark.read.parquet(f"{tmp_path}/report_schema")
    table_columns = sorted(row[:2] for row in schema_df.collect())
    assert table_columns[-3:] == [
        ("ss60_data", "Id"),
        ("ss60_data", "New"),
        ("ss60_data", "Old"),
    ]
    assert table_columns.count(("reportingp50_data", "Notes")) == 1


def test_upsert_is_idempotent_across_different_batch_cutoffs(
    spark, messy_dir, tmp_path
):
    cutoff_dates = [date(2023, 11, 6), date(2023, 11, 4)]
    report_api.api_report_upsert(spark, messy_dir, str(tmp_path), cutoff_dates)
    result_df = report_api.api_report_upsert(spark, messy_dir, str(tmp_path), [])
    assert_matches_sql(result_df, report_api_sql.API_REPORT_UPSERT, messy_dir)


def test_upsert_recovers_from_interrupted_load_and_keeps_latest_version(
    spark, stop_at, tmp_path
):
    latest, stale = (
        {"ReportId": 1, "ReportLastModifiedDate": f"5/{d}/2023 1:00:00 AM"}
        for d in (9, 2)
    )
    data_dir = write_tables(
        tmp_path, api_reports=pull_rows(latest, stale, {"Organization": "no id"})
    )
    cutoff_dates = [date(2023, 11, 2)]
    with stop_at("newest_reports/version=1"):
        report_api.api_report_upsert(spark, data_dir, str(tmp_path), cutoff_dates)
    report_api.api_report_upsert(spark, data_dir, str(tmp_path), cutoff_dates)

    schema = report_api.NEWEST_REPORTS_SCHEMA
    (row,) = read_upserted_table(
        spark, f"{tmp_path}/newest_reports", schema, ["report_id"]
    ).collect()
    assert (row.pull_id, row.last_modified, row.n_pulls) == (
        1,
        datetime(2023, 5, 9, 1),
        2,
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/unusable_pulls")
    assert [row.pull_id for row in quarantine_df.collect()] == [3]


def test_json_parsing_is_consistent_across_jobs(spark, tmp_path):
    # Synthetic payloads: one with a duplicate key and an apostrophe, and two that are invalid JSON.
    table_json = '"ReportingP50": {"Data": [{"Id": 1, "Id": 2}]}'
    extra_fields = [
        '"Organization": "O\'Dell"',
        "'Organization': 'a'",
        '"Organization": "a\tb"',
    ]
    extra_fields[0] += ', "Padding": [' + '"x", ' * 50_000 + "0]"
    pulls = pull_rows(*[f"{{{table_json}, {fields}}}" for fields in extra_fields])
    data_dir = write_tables(tmp_path, api_reports=pulls)
    assert [
        row.pull_id for row in report_api.load_api_reports(spark, data_dir).collect()
    ] == [1]
    assert [
        row.line_id for row in report_api.api_feed_rows(spark, data_dir).collect()
    ] == [2]
    cells = report_api.api_unnest_all_tables(spark, data_dir).collect()
    assert cells == [(1, "ReportingP50", 1, "Id", 2.0, None)]

import pytest

from formcheck.plans import fleet, fleet_sql
from tests.results import assert_matches_sql, read_csv
from tests.tables import (
    OCT_9,
    SEP_25,
    report_row,
    vehicle_row,
    write_rows,
    write_tables,
)

SQL_BY_JOB = {
    fleet.fleet_check_report: fleet_sql.FLEET_CHECK_REPORT,
    fleet.vin_checklist: fleet_sql.VIN_CHECKLIST,
    fleet.vin_mismatches: fleet_sql.VIN_MISMATCHES,
    fleet.unreported_active_vehicles: fleet_sql.UNREPORTED_ACTIVE_VEHICLES,
    fleet.vin_mismatch_reasons: fleet_sql.VIN_MISMATCH_REASONS,
    fleet.vin_typo_candidates: fleet_sql.VIN_TYPO_CANDIDATES,
    fleet.inventory_changes: fleet_sql.INVENTORY_CHANGES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_report_writes_three_sheets_even_without_mismatches(spark, tmp_path):
    vehicles = [vehicle_row("b", "V2"), vehicle_row("a", "V1")]
    service_rows = [report_row("a", vomx=1.4), report_row("b", vomx=1.5)]
    data_dir = write_tables(
        tmp_path, vehicle_inventory=vehicles, service_data=service_rows
    )
    write_rows(tmp_path / "elsewhere.parquet", "a30_vehicles", vehicles)
    fleet.fleet_check_report(
        spark, data_dir, f"{tmp_path}/out", a30_path=f"{tmp_path}/elsewhere.parquet"
    )

    report_dir = tmp_path / "out/fleet_check_report/run_date=2023-11-30"
    header, records = read_csv(report_dir / "vin_check_full")
    assert [record["vin"] for record in records] == ["V1", "V2"]
    response_columns = ["Agency Response", "Response Date"]
    assert read_csv(report_dir / "vin_check_fails_only") == (
        header + response_columns,
        [],
    )
    header, records = read_csv(report_dir / "totals_check")
    assert header[-2:] == response_columns
    assert [record["check_result"] for record in records] == ["pass", "fail"]


def test_vin_mismatch_uses_first_applicable_reason(spark, tmp_path):
    inventory = [
        vehicle_row("a", "OK"),
        vehicle_row("a", "SOLD", None),
        vehicle_row("a", "TYPED", "Disposed"),
        vehicle_row("b", "SOLD"),
        vehicle_row("b", "LENT"),
    ]
    a30_rows = [
        vehicle_row("a", vin) for vin in ("OK", "SOLD", " typed", "LENT", "LOST", None)
    ]
    a30_rows.append(vehicle_row("c", "LOST"))
    data_dir = write_tables(
        tmp_path, vehicle_inventory=inventory, a30_vehicles=a30_rows
    )
    assert set(fleet.vin_mismatch_reasons(spark, data_dir).collect()) == {
        ("a", "SOLD", "not_active", 1),
        ("a", " typed", "spelling", 0),
        ("a", "LENT", "other_organization", 1),
        ("a", "LOST", "unknown", 0),
        ("c", "LOST", "no_inventory", 0),
    }


def test_upload_with_only_null_vins_counts_as_latest(spark, tmp_path):
    inventory = [
        vehicle_row("a", "FIRST"),
        vehicle_row("a", "SECOND", date_uploaded=SEP_25),
        vehicle_row("a", None, date_uploaded=OCT_9),
    ]
    changes_df = fleet.inventory_changes(
        spark, write_tables(tmp_path, vehicle_inventory=inventory)
    )
    assert changes_df.collect() == [("a", "SECOND", SEP_25, OCT_9, "removed")]

"""Each stream gets files one by one, is stopped in between, and must end with the right table."""

from datetime import date
from functools import partial

from formcheck.operators import uploads
from formcheck.operators.uploads import read_upserted_table
from formcheck.sources.folders import matching_paths
from formcheck.streaming import arrivals, days
from tests.tables import (
    OCT_9,
    SEP_1,
    SEP_25,
    make_landing_tables,
    organization_rows,
    pull_rows,
    report_row,
    vehicle_row,
    write_rows,
    write_tables,
)


def write_input_file(folder, table, rows):
    write_rows(folder / f"in/{len(list(folder.glob('in/*')))}.parquet", table, rows)


def run(job, spark, folder, **options):
    table = job(
        spark,
        f"{folder}/in",
        warehouse_dir=f"{folder}/out",
        files_per_batch=1,
        **options,
    )
    return sorted(table.collect(), key=str)


def delete_last_commit(folder, stream):
    """Leave the state of a stream that died after writing a batch but before noting it."""
    commits = folder / "out/stream_state" / stream / "commits"
    last = max(commits.glob("[0-9]*"), key=lambda path: int(path.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)


def test_late_rows_and_files_create_and_withdraw_versions(spark, stop_at, tmp_path):
    modes_by_day = {1: ["Bus", "Van"], 2: ["Ferry"], 3: ["Van", "Bus"]}
    tables = make_landing_tables(
        *[
            (
                "f",
                f"Annual_Report_Rural_2023_2023-11-0{day}.xlsx",
                "Service Data",
                ["Organization Legal Name", "Mode Name"],
                [["a", mode] for mode in modes],
            )
            for day, modes in modes_by_day.items()
        ]
    )
    data_dir = write_tables(tmp_path, organizations=organization_rows("a "), **tables)
    bus_1, van_1, ferry_2, van_3, bus_3 = tables["landed_rows"]
    versions = partial(run, arrivals.stream_intake, spark, tmp_path, data_dir=data_dir)
    first, second, third = (date(2023, 11, day) for day in modes_by_day)

    write_input_file(tmp_path, "landed_rows", [bus_1, van_3, bus_3])
    assert versions() == [("a", first, "new", 1), ("a", third, "changed", 2)]

    write_input_file(tmp_path, "landed_rows", [van_1])
    with stop_at("service_versions/version=1"):
        versions()
    write_input_file(
        tmp_path, "landed_rows", [{"sheet_id": 1, "row_no": 9, "cells": ["unlisted"]}]
    )
    assert versions() == [("a", first, "new", 2)]

    write_input_file(tmp_path, "landed_rows", [ferry_2])
    assert versions() == [
        ("a", first, "new", 2),
        ("a", second, "changed", 1),
        ("a", third, "changed", 2),
    ]
    store = read_upserted_table(
        spark,
        f"{tmp_path}/out/service_versions",
        arrivals.SERVICE_VERSIONS_SCHEMA,
        ["organization_legal_name", "date_uploaded"],
    )
    stored = sorted((row.date_uploaded.day, row.mode_name) for row in store.collect())
    assert stored == sorted(
        (day, mode) for day, modes in modes_by_day.items() for mode in modes
    )


def test_the_latest_fleet_wins_whatever_the_order(spark, stop_at, tmp_path):
    fleets = partial(run, arrivals.stream_current_inventory, spark, tmp_path)
    bus = vehicle_row("a", "BUS", date_uploaded=SEP_25)
    van = vehicle_row("a", None, date_uploaded=SEP_25)
    write_input_file(tmp_path, "vehicle_inventory", [bus, vehicle_row("b", "OLD")])
    assert fleets() == [("a", SEP_25, 1, 1), ("b", SEP_1, 1, 1)]

    newer = vehicle_row("b", "NEW", None, date_uploaded=OCT_9)
    write_input_file(tmp_path, "vehicle_inventory", [bus, van, newer])
    for part in ("rows", "uploads"):
        with stop_at(f"current_inventory/{part}/version=1"):
            fleets()
    expected = [("a", SEP_25, 2, 1), ("b", OCT_9, 1, 0)]
    assert fleets() == expected

    delete_last_commit(tmp_path, "current_inventory")
    write_input_file(tmp_path, "vehicle_inventory", [vehicle_row("a", "LATE")])
    write_input_file(tmp_path, "vehicle_inventory", [])
    assert fleets() == expected
    current = arrivals.current_inventory(spark, f"{tmp_path}/out")
    assert {row.vin for row in current.collect()} == {"BUS", None, "NEW"}
    assert spark.read.parquet(f"{tmp_path}/out/current_inventory/rows").count() == 4


def test_a_finding_is_inserted_replaced_and_withdrawn(spark, stop_at, tmp_path):
    findings = partial(run, arrivals.stream_totals_findings, spark, tmp_path)
    write_input_file(
        tmp_path, "financials", [report_row("a", total_annual_revenues_expended=7.0)]
    )
    assert findings() == [("a", 2023, None, 7, 0, "fail")]

    revision = report_row("a", total_annual_revenues_expended=0.5, date_uploaded=SEP_25)
    write_input_file(
        tmp_path,
        "financials",
        [revision, {**revision, "total_annual_revenues_expended": 9.0}],
    )
    with stop_at("totals_findings/version=1"):
        findings()
    assert findings() == [("a", 2023, SEP_25, 0, 0, "pass")]

    delete_last_commit(tmp_path, "totals_findings")
    capital_only = report_row("a", operating_capital="Capital", date_uploaded=OCT_9)
    write_input_file(tmp_path, "financials", [capital_only])
    write_input_file(tmp_path, "financials", [report_row("a", date_uploaded=SEP_1)])
    assert findings() == []


def test_a_vehicle_is_alerted_once_per_upload(spark, tmp_path):
    inventory = [
        vehicle_row("a", "SOLD"),
        vehicle_row("a", "KEPT", date_uploaded=OCT_9),
    ]
    data_dir = write_tables(tmp_path, vehicle_inventory=inventory)
    alerts = partial(run, arrivals.stream_vin_check, spark, tmp_path, data_dir=data_dir)
    form = [vehicle_row("a", vin) for vin in ("KEPT", "SOLD", None, None)]
    write_input_file(tmp_path, "a30_vehicles", form)
    first = [("a", SEP_1, "SOLD", "not_active"), ("a", SEP_1, None, "missing_vin")]
    assert alerts() == first

    delete_last_commit(tmp_path, "vin_alerts")
    write_input_file(
        tmp_path,
        "a30_vehicles",
        [*form, vehicle_row("a", "SOLD", date_uploaded=SEP_25)],
    )
    assert alerts() == [*first, ("a", SEP_25, "SOLD", "not_active")]


def test_repeated_pulls_count_once_and_unusable_ones_are_quarantined(
    spark, stop_at, tmp_path
):
    counts = partial(run, arrivals.stream_api_daily_activity, spark, tmp_path)
    evening = {"ReportId": 1, "ReportLastModifiedDate": "11/7/2023 7:59:59 AM"}
    noon = {"ReportId": 1, "ReportLastModifiedDate": "11/6/2023 8:00:00 PM"}
    write_input_file(tmp_path, "api_reports", pull_rows(evening, {"ReportId": 2}))
    assert counts() == [(date(2023, 11, 6), None, 1, 1)]

    write_input_file(
        tmp_path, "api_reports", pull_rows(evening, noon, '{"ReportId": 3', first_id=3)
    )
    with stop_at("daily_activity/version=1"):
        counts()
    assert counts() == [(date(2023, 11, 6), None, 2, 1)]
    quarantine = spark.read.parquet(f"{tmp_path}/out/quarantine/streamed_pulls")
    assert sorted(row.pull_id for row in quarantine.collect()) == [2, 5]


def test_a_run_before_any_file_has_arrived_gives_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    (tmp_path / "in").mkdir()
    assert run(arrivals.stream_intake, spark, tmp_path, data_dir=data_dir) == []
    assert run(arrivals.stream_vin_check, spark, tmp_path, data_dir=data_dir) == []
    assert run(arrivals.stream_current_inventory, spark, tmp_path) == []
    assert run(arrivals.stream_totals_findings, spark, tmp_path) == []
    assert run(arrivals.stream_api_daily_activity, spark, tmp_path) == []


def test_what_a_batch_lists_stays_flat_over_twenty_batches(
    spark, monkeypatch, tmp_path
):
    name = "Annual_Report_Rural_2023_2023-11-01.xlsx"
    headings = ["Organization Legal Name", "VOMX"]
    tables = make_landing_tables(
        ("f", name, "Service Data", headings, [["a", str(n)] for n in range(20)])
    )
    data_dir = write_tables(tmp_path, organizations=organization_rows("a"), **tables)
    for row in tables["landed_rows"]:
        write_input_file(tmp_path, "landed_rows", [row])

    n_listed, n_parts = [], []

    def listing(spark, pattern):
        paths = matching_paths(spark, pattern)
        n_listed[-1] += len(paths)
        return paths

    def appending(*arguments):
        n_listed.append(0)
        store = days.append_by_day(*arguments)
        n_parts.append(sum(map(len, store.parts.values())))
        return store

    monkeypatch.setattr(arrivals, "append_by_day", appending)
    for module in (uploads, days):
        monkeypatch.setattr(module, "matching_paths", listing)
    versions = run(arrivals.stream_intake, spark, tmp_path, data_dir=data_dir)

    assert versions == [("a", date(2023, 11, 1), "new", 20)]
    assert len(n_parts) == 20 and max(n_parts) == days.PARTS_PER_DAY
    # The counts repeat with each snapshot. The last one includes the reading of the result.
    assert n_listed[17:19] == n_listed[9:11]
    assert spark.conf.get(arrivals.STATE_STORE_PROVIDER_CONF, None) is None

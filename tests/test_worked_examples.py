"""Test jobs on small synthetic inputs against hand-computed results, independent of the SQL."""

import math
from datetime import datetime

import pytest

from formcheck.plans import (
    facilities,
    financial,
    fleet,
    issues,
    schema_rules,
    service,
    submissions,
    tuning,
)
from formcheck.plans.financial import OTHER_GENERATED_FUNDS, RURAL_GRANT
from formcheck.sources import report_api, workbooks
from tests.results import as_multiset
from tests.tables import (
    OCT_9,
    SEP_1,
    issue_rows,
    make_landing_tables,
    organization_rows,
    pull_rows,
    report_row,
    vehicle_row,
    write_tables,
)

COST_COLUMN = "total_annual_expenses_by_mode"


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a job on the given tables and returns its rows as a multiset."""
    return lambda job, **tables: as_multiset(
        job(spark, write_tables(tmp_path, **tables)).collect()
    )


def annual_reports(rows):
    organizations = organization_rows(*{row["organization_legal_name"] for row in rows})
    report_tables = dict.fromkeys(
        ["service_data", "expenses_by_mode", "financials"], rows
    )
    return {"organizations": organizations, **report_tables}


def facility_rows(*overrides):
    """Build one A-10 row per override dict, based on a valid 2021 row with one ownership type."""
    column_types = schema_rules.A10_SCHEMA.types
    defaults = {
        name: "CA" if dtype == "string" else 0 for name, dtype in column_types.items()
    }
    defaults |= {"report_year": 2021, "do_owned": 1}
    return [
        defaults | {"row_id": n} | override
        for n, override in enumerate(overrides, start=1)
    ]


def issues_with_descriptions(**descriptions):
    pairs = [
        (check_id, text) for check_id, texts in descriptions.items() for text in texts
    ]
    return issue_rows(
        *[{"issue_check_id": check_id, "description": text} for check_id, text in pairs]
    )


def test_service_ratios(run):
    bus_metrics = {
        "annual_vrm": 1200,
        "annual_vrh": 100,
        "annual_upt": 400,
        "vomx": 3,
        COST_COLUMN: 5000,
    }
    rows = [
        report_row("a", fare_revenues=300, **bus_metrics),
        report_row("a", mode_name="Van", annual_vrm=10),
    ]
    tables = annual_reports(rows) | {"financials": rows[:1]}
    assert run(service.service_ratios, **tables) == as_multiset(
        [
            ("a", None, 2023, "Bus", 1200, 3, 50, 400, 1.5, 12, 4),
            (
                "a",
                None,
                2023,
                "Van",
                10,
                0,
                math.nan,
                math.inf,
                math.inf,
                math.inf,
                math.nan,
            ),
        ]
    )


def test_service_join_dropouts(run):
    name_mismatch_row = report_row("f", common_name_acronym_dba="Go")
    assert run(
        service.service_join_dropouts,
        organizations=organization_rows("a", "b ", "d", "e", "f"),
        service_data=[report_row(name) for name in "abcdef"],
        expenses_by_mode=[
            *map(report_row, "aef"),
            report_row("d", operating_capital="Capital"),
        ],
        financials=[report_row("a"), name_mismatch_row],
    ) == as_multiset(
        [
            ("b", "Bus", "listed_with_spaces"),
            ("c", "Bus", "not_listed"),
            ("d", "Bus", "no_expenses"),
            ("e", "Bus", "no_financials"),
            ("f", "Bus", "common_name_differs"),
        ]
    )


def test_missing_service_by_mode(run):
    zero_row = report_row("a", **dict.fromkeys(service.SERVICE_MEASURES, 0))
    rows = [
        zero_row | {"vomx": None},
        zero_row | {"annual_vrh": None},
        zero_row | {"mode_name": "Van"},
    ]
    assert run(service.missing_service_by_mode, service_data=rows) == as_multiset(
        [("a", "Bus", ["annual_vrh", "vomx"], "fail"), ("a", "Van", [], "pass")]
    )


def test_rural_grant_and_rounded_thousand_checks(run):
    rows = [
        report_row("a", fare_revenues=-1500, **{RURAL_GRANT: 500}),
        report_row(
            "a", operating_capital="Capital", fare_revenues=-500.4, **{RURAL_GRANT: 500}
        ),
    ]
    near_zero_grant_row = report_row("b", **{RURAL_GRANT: 0.5})
    assert run(
        financial.no_rural_grant_check, financials=[*rows, near_zero_grant_row]
    ) == as_multiset([("a", 500, "pass"), ("b", 0, "fail")])
    assert run(financial.rounded_thousand_check, financials=rows) == as_multiset(
        [
            ("a", RURAL_GRANT, 500, "pass"),
            ("a", OTHER_GENERATED_FUNDS, 0, "pass"),
            ("a", "fare_revenues", -2000, "fail"),
        ]
    )


def test_clean_facilities_keeps_rows_with_unambiguous_ownership(run):
    rows = facility_rows(
        {},
        {"pt_owned": None},
        {"do_owned": 0},
        {"do_owned": 0, "report_year": 2020},
        {"do_owned": 0, "pt_owned": -1},
        {"report_year": 2019},
    )
    cleaned_rows = run(facilities.clean_facilities, a10_facilities=rows)
    assert sorted((row[0], row[9]) for row in cleaned_rows) == [
        (1, "do_owned"),
        (4, ""),
        (5, "pt_owned"),
    ]


def test_facility_check_report(run):
    rows = facility_rows(
        {"agency": "a", "total_facilities": 1.25, "under_200_vehicles": 1.0},
        {"agency": "a", "total_facilities": 1.25, "over_300_vehicles": 0.5},
        {"agency": "a", "report_year": 2020, "under_200_vehicles": 1.0},
        {"agency": "b", "report_year": 2020, "total_facilities": 4.0},
        {"agency": "c", "total_facilities": 0.5, "under_200_vehicles": 1.0},
    )
    check_results = run(facilities.facility_check_report, a10_facilities=rows)
    assert sorted(row[:5] for row in check_results) == [
        ("a", "Comparison to last yr: Gen Purpose Facilities", 2, 1, "fail"),
        ("a", "Multiple Gen Purpose Facilities", 2, None, "fail"),
        ("a", "Non-zero Facilities", 2, None, "pass"),
        ("a", "Whole Number Facilities", 2, None, "pass"),
        ("b", "Non-zero Facilities", 0, None, "fail"),
        ("b", "Non-zero Gen Purpose Facilities", 0, None, "fail"),
        ("b", "Whole Number Facilities", 0, None, "pass"),
        ("c", "Gen Purpose Facilities", 1, None, "pass"),
        ("c", "Non-zero Facilities", 0, None, "fail"),
        ("c", "Whole Number Facilities", 0, None, "pass"),
    ]


def test_a10_schema_failures(run):
    rows = facility_rows(
        {"city": ""}, {"state_code": "ca", "report_year": 2019}, {"state_code": None}
    )
    assert run(schema_rules.validate_a10_schema, a10_facilities=rows) == as_multiset(
        [
            (2, "state_code", "equals", "ca"),
            (2, "report_year", "range", "2019"),
            (3, "state_code", "not_null", None),
        ]
    )


def test_a30_schema_failures(run):
    valid_fields = {
        "ada_accessible_vehicles_0_no_1_yes": "1",
        "vehicle_type_code": "BU",
        "avg__expected_service_years_when_new": 14,
        "year_of_manufacture": 2002,
        "useful_life_remaining": -16,
        "vehicle_length_ft_": "30",
    }
    rows = [
        vehicle_row("a", "V1", **valid_fields),
        vehicle_row("a", "V1", **valid_fields),
        vehicle_row("a", "V2", **valid_fields),
        vehicle_row("b", "V2", seating_capacity=50, **valid_fields),
        vehicle_row("b", None, **valid_fields),
    ]
    assert run(schema_rules.validate_a30_schema, a30_vehicles=rows) == as_multiset(
        [
            ("a", "V2", "vin", "unique", None, "V2"),
            ("b", "V2", "vin", "unique", None, "V2"),
            ("b", "V2", "seating_capacity", "range", 50, None),
            ("b", None, "vin", "not_null", None, None),
        ]
    )


def test_column_profiles(run):
    rows = [
        vehicle_row("a", vin, seating_capacity=n)
        for vin, n in (("V", 4), ("v", 30), ("V", None))
    ]
    assert set(run(schema_rules.profile_a30_columns, a30_vehicles=rows)) >= {
        ("vin", "string", 3, 0, False, 2, None, None),
        ("seating_capacity", "double", 3, 1, True, 2, 4, 30),
        ("year_of_manufacture", "bigint", 3, 3, True, 0, None, None),
        ("date_uploaded", "date", 3, 0, False, 1, None, None),
    }
    rows = facility_rows({"city": None}, {"report_year": 2020})
    assert set(run(schema_rules.profile_a10_columns, a10_facilities=rows)) >= {
        ("city", "string", 2, 1, True, 1, None, None),
        ("report_year", "bigint", 2, 0, False, 2, 2020, 2021),
    }


def test_unreported_active_vehicles(run):
    may = datetime(2020, 5, 1)
    june = datetime(2020, 6, 1)
    inventory = [
        vehicle_row("a", "V2", in_service_date=day) for day in (june, may, None)
    ]
    inventory += [
        vehicle_row("a", "V1"),
        vehicle_row("a", "V3", "Disposed"),
        vehicle_row("no form", "V4"),
    ]
    a30_rows = [vehicle_row("a", "V1"), vehicle_row("b", "V2")]
    result = run(
        fleet.unreported_active_vehicles,
        vehicle_inventory=inventory,
        a30_vehicles=a30_rows,
    )
    assert result == as_multiset([("a", "V2", may)])


def test_submission_coverage(run):
    tables = [
        "a30_vehicles",
        "expenses_by_mode",
        "financials",
        "service_data",
        "vehicle_inventory",
    ]
    assert run(
        submissions.submission_coverage,
        organizations=organization_rows("a ", "a", "b"),
        a30_vehicles=[vehicle_row("a", "V")],
        expenses_by_mode=[report_row("a", date_uploaded=OCT_9), report_row("b", 2022)],
    ) == as_multiset(
        [
            ("a", tables[2:], SEP_1, OCT_9, 2, "started"),
            ("b", tables, None, None, 0, "not_started"),
        ]
    )


def test_revision_cell_changes(run):
    rows = [
        report_row("a", vomx=2, annual_vrm=5),
        report_row("a", mode_name="Ferry", vomx=1),
        report_row("a", vomx=3, annual_vrm=5, date_uploaded=OCT_9),
        report_row("a", mode_name="Van", annual_upt=7, date_uploaded=OCT_9),
    ]
    assert run(submissions.revision_cell_changes, service_data=rows) == as_multiset(
        [
            ("a", 2023, OCT_9, "Bus", "vomx", 2, 3, "edited"),
            ("a", 2023, OCT_9, "Ferry", "vomx", 1, None, "mode_removed"),
            ("a", 2023, OCT_9, "Van", "annual_upt", None, 7, "mode_added"),
        ]
    )


def test_conflicting_submission_rows(run):
    rows = [report_row("a", vomx=n, annual_vrm=5) for n in (2, 2, 9, None)]
    assert run(
        submissions.conflicting_submission_rows, service_data=rows
    ) == as_multiset([("service_data", "a", 2023, "Bus", "", "vomx", 3, 2, 9)])


def test_expense_reconciliation(run):
    expenses = [
        ("a", "Bus", 1.25),
        ("a", "Van", 1.25),
        ("b", "Bus", 4),
        ("c", "Bus", None),
    ]
    assert run(
        submissions.expense_reconciliation,
        expenses_by_mode=[
            report_row(name, mode_name=mode, **{COST_COLUMN: cost})
            for name, mode, cost in expenses
        ],
        financials=[report_row(name, **{COST_COLUMN: 1.5}) for name in "abd"],
    ) == as_multiset(
        [
            ("a", 2023, "Operating", 2.5, 1.5, "pass"),
            ("b", 2023, "Operating", 4, 1.5, "fail"),
            ("c", 2023, "Operating", 0, None, "no_total"),
            ("d", 2023, "Operating", None, 1.5, "no_modes"),
        ]
    )


def test_issue_share_by_year(run):
    check_years = [
        ("A", 2020),
        ("A", 2021),
        ("B", 2021),
        ("B", 2021),
        ("C", 2021),
        ("C", 2021),
    ]
    rows = [
        {"issue_check_id": c, "report_year": year}
        for c, year in [*check_years, (None, 2021)]
    ]
    assert run(issues.issue_share_by_year, issue_log=issue_rows(*rows)) == as_multiset(
        [
            ("A", 2020, 1, 2, 33.33, 33.33),
            ("A", 2021, 1, 2, 33.33, 33.33),
            ("B", 2021, 2, 2, 33.33, 66.66),
            ("C", 2021, 2, 2, 33.33, 99.99),
        ]
    )


def test_comment_trail(run):
    histories = ["GMT GMT GMT", "GMT", "MGMT", None]
    rows = [
        {"description": f"At {{{n}}}", "comment_history": history}
        for n, history in enumerate(histories)
    ]
    assert run(issues.comment_trail, issue_log=issue_rows(*rows)) == as_multiset(
        [
            (1, 3, "C-1", "At {}", 1, 33.33, 75, 33.33, 75),
            (2, 1, "C-1", "At {}", 2, 66.67, 25, 100, 100),
        ]
    )


def test_issue_ranges(run):
    rows = issues_with_descriptions(
        A=["{15} after {10}", "{2.5} after {10}"], B=["{1,250} after {10}"]
    )
    assert run(issues.issue_change_range, issue_log=rows) == as_multiset(
        [("A", 2, 0, -0.75, 0.5, 0.5, 0.75), ("B", 1, 1, None, None, None, None)]
    )
    rows = issues_with_descriptions(
        A=["{1,250}", "{-2000} {1}"], B=["{1,204,000}", "{5}"]
    )
    assert run(issues.issue_number_range, issue_log=rows) == as_multiset(
        [("A", 2, 0, -2000, 1250, 1250, 2000), ("B", 2, 1, None, None, None, None)]
    )
    rows = issues_with_descriptions(
        A=["{Fuel} by {-30}", "{Fuel} by {12}", "{fuel} by {n/a}", "{7} by {1}"]
    )
    assert run(issues.issue_category_range, issue_log=rows) == as_multiset(
        [
            ("A", "Fuel", 2, 0, -30, 12, 12, 30),
            ("A", "fuel", 1, 1, None, None, None, None),
        ]
    )


def test_recurring_issues(run):
    years = {"steady": [2020, 2021, 2021], "gap": [2020, 2022], "once": [2021, 2021]}
    rows = [
        {"reporter": name, "report_year": year}
        for name in years
        for year in years[name]
    ]
    result = run(issues.recurring_issues, issue_log=issue_rows(*rows))
    assert result == as_multiset([("steady", "C-1", 2020, 2021, 2, 3)])


def test_issue_resolution_time(run):
    comment_times = [
        ["10:00"],
        ["10:10", "10:00"],
        ["10:00", "10:30", "10:05"],
        ["10:00", "12:00"],
        [],
    ]
    histories = [
        "\n".join(f"2021-05-01 {time} GMT Agency: GMT" for time in times)
        for times in comment_times
    ]
    rows = issue_rows(*[{"comment_history": history} for history in histories])
    result = run(issues.issue_resolution_time, issue_log=rows)
    assert result == as_multiset([("C-1", 2021, 4, 8, 40, 20, 120)])


def test_issue_cooccurrence(run):
    checks = {"w": "AAB", "x": "AB", "y": "A", "z": "C"}
    rows = [
        {"reporter": name, "issue_check_id": c} for name in checks for c in checks[name]
    ]
    result = run(issues.issue_cooccurrence, issue_log=issue_rows(*rows))
    assert result == as_multiset([("A", "B", 2, 3, 2, 4 / 3)])


def test_threshold_sweep(run):
    costs = [("a", 2022, 100), ("a", 2023, 112), ("b", 2022, 100), ("b", 2023, 150)]
    rows = [
        report_row(name, year, annual_vrh=1, **{COST_COLUMN: cost})
        for name, year, cost in costs
    ]
    sweep_rows = run(tuning.threshold_sweep, **annual_reports(rows))
    failure_counts = [row[3] for row in sorted(sweep_rows) if row[0] == "cost_per_hr"]
    assert failure_counts == [2] * 2 + [1] * 8 + [0] * 10


def test_backtest(run):
    costs = {
        "hit": 200,
        "false alarm": 200,
        "also false": 200,
        "missed": 101,
        "quiet": 101,
    }
    rows = [
        report_row(name, year, annual_vrh=1, **{COST_COLUMN: cost})
        for name in costs
        for year, cost in ((2021, 100), (2022, costs[name]))
    ]
    base_issue = {"report_year": 2022, "issue_check_id": "RR20F-005"}
    issue_log = issue_rows(
        base_issue | {"reporter": "12345 - hit"}, base_issue | {"reporter": "missed"}
    )
    assert run(
        tuning.backtest_checks_against_issues,
        issue_log=issue_log,
        **annual_reports(rows),
    ) == as_multiset(
        [
            (2022, "cost_per_hr", 1, 2, 1, 1, 1 / 3, 0.5),
            (2022, "miles_per_veh", 0, 0, 0, 5, None, None),
            (2022, "annual_vrm", 0, 0, 0, 5, None, None),
        ]
    )


def test_sheet_column_check_and_schema_drift(run):
    old_file = "Annual_Report_Rural_2022.xlsx"
    new_file = "Annual_Report_Rural_2023_2023-11-01.xlsx"
    base_headings = [
        "Organization Legal Name",
        "Common Name/Acronym/DBA",
        "Fiscal Year",
    ]
    tables = make_landing_tables(
        ("f", old_file, "Modes", [*base_headings, "Mode Name"], []),
        ("f", new_file, "Modes", [*base_headings, "FISCAL YEAR", "Mode #"], []),
    )
    assert run(workbooks.sheet_column_check, **tables) == as_multiset(
        [
            (2, "mode_name", "f", new_file, "Modes", "missing"),
            (2, "mode_num", "f", new_file, "Modes", "unexpected"),
            (2, "fiscal_year", "f", new_file, "Modes", "repeated"),
        ]
    )
    assert run(workbooks.sheet_schema_drift, **tables) == as_multiset(
        [("f", "Modes", "mode_num", "added"), ("f", "Modes", "mode_name", "dropped")]
    )


def test_unnests_api_report(run):
    records = [
        {"Id": 4, "Mode": {"Id": 1, "Text": "Bus"}},
        {"Notes": "12", "Live": True, "Type": {}},
    ]
    api_rows = pull_rows(
        {"ReportId": 7, "Organization": "a", "ReportingP50": {"Data": records}}
    )
    assert run(report_api.api_feed_rows, api_reports=api_rows) == as_multiset(
        [
            (1, 1, 7, "a", 4, "Bus", None, None, None),
            (1, 2, 7, "a", None, None, None, None, "12"),
        ]
    )
    assert run(report_api.api_unnest_all_tables, api_reports=api_rows) == as_multiset(
        [
            (1, "ReportingP50", 1, "Id", 4, None),
            (1, "ReportingP50", 1, "Mode", None, "Bus"),
            (1, "ReportingP50", 2, "Notes", None, "12"),
            (1, "ReportingP50", 2, "Live", None, "true"),
            (1, "ReportingP50", 2, "Type", None, None),
        ]
    )


def test_landing_audit(run):
    old_file, new_file = (
        f"Annual_Report_Rural_2023_2023-11-0{day}.xlsx" for day in (1, 2)
    )
    headings = ["Organization Legal Name"]
    tables = make_landing_tables(
        ("f", new_file, "Modes", headings, [["a"]]),
        ("f", new_file, "Safety", headings, [["a"], ["a"], ["b"], ["a "], [None]]),
        ("f", new_file, "Revenue Vehicles", headings, [["a"]]),
        ("f", old_file, "Modes", headings, [["b"]]),
        ("f", "Annual_Report_Rural_2022.xlsx", "Modes", headings, []),
        ("f", "notes.xlsx", "Modes", headings, []),
    )
    audit_rows = run(
        workbooks.landing_audit, organizations=organization_rows("a ", "b"), **tables
    )
    assert [row[4:] for row in sorted(audit_rows)] == [
        ("RR-20", "taken", 1, 0, 0, 0, 1),
        ("RR-20", "taken", 5, 1, 1, 1, 2),
        ("RR-20", "undeclared_sheet", 1, 0, 0, 0, 0),
        ("RR-20", "superseded", 1, 0, 0, 0, 0),
        (None, "closed_year", 0, 0, 0, 0, 0),
        (None, "unknown_file", 0, 0, 0, 0, 0),
    ]

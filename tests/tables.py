"""Small input tables for tests. All names, numbers, comments and malformed values are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from formcheck.plans.facilities import OWNERSHIP_COLUMNS
from formcheck.plans.follow_up import FINDING_KEYS
from formcheck.plans.schema_rules import A10_SCHEMA
from formcheck.sources.exports import ISSUE_COLUMNS
from formcheck.sources.forms import (
    A30_VEHICLES,
    EXPENSES,
    FINANCIALS,
    FORMS,
    INVENTORY,
    SERVICE,
    Sheet,
)
from formcheck.sources.report_api import RR20_VARIANTS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
TEXTS = pa.list_(pa.string())
INTEGERS = pa.list_(pa.int64())
STORED_SHEETS = (SERVICE, EXPENSES, FINANCIALS, INVENTORY, A30_VEHICLES)
SCHEMAS = {
    **{
        sheet.table: {**sheet.columns, "date_uploaded": "date"}
        for sheet in STORED_SHEETS
    },
    "organizations": {"organization": "string", "date_uploaded": "date"},
    "a10_facilities": A10_SCHEMA.types,
    "issue_log": {"report_year": "bigint", **ISSUE_COLUMNS},
    "landed_sheets": {
        "sheet_id": "bigint",
        "folder": "string",
        "file_name": "string",
        "sheet_name": "string",
        "headings": TEXTS,
        "landed_at": "timestamp_ntz",
    },
    "landed_rows": {"sheet_id": "bigint", "row_no": "bigint", "cells": TEXTS},
    "api_reports": {
        "pull_id": "bigint",
        "pulled_at": "timestamp_ntz",
        "report_json": "string",
    },
    "filled_reports": {
        "line_id": "bigint",
        "run_date": "date",
        **dict.fromkeys([*FINDING_KEYS, "check_status", "agency_response"], "string"),
        "response_date": "date",
    },
    "extract_records": {
        "record_id": "string",
        "base_name": "string",
        "source_table": "string",
        "extracted_at": "timestamp_ntz",
        "record_fields": pa.struct(
            {
                "organization": pa.string(),
                "modes": TEXTS,
                "route_numbers": INTEGERS,
                "fare_levels": pa.list_(pa.float64()),
                "contact": pa.struct(
                    {"desk": pa.string(), "languages": TEXTS, "extensions": INTEGERS}
                ),
            }
        ),
    },
}

SEP_1 = date(2023, 9, 1)
SEP_25 = date(2023, 9, 25)
OCT_9 = date(2023, 10, 9)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with the table's schema, filling missing columns with null."""
    schema = pa.schema(
        {name: ARROW_TYPES.get(dtype, dtype) for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def corrupt_parquet_files(folder: Path) -> None:
    """Corrupt all Parquet part files under `folder`, so that a job fails if it reads one."""
    files = list(folder.rglob("part-*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"damaged by the test")


def organization_rows(*names: str) -> list[dict]:
    return [{"organization": name, "date_uploaded": SEP_1} for name in names]


def report_row(organization: str, year: int = 2023, **values) -> dict:
    """Build a row for any of the three RR-20 tables. Defaults to Bus, Operating, no upload date."""
    key = {"organization_legal_name": organization, "fiscal_year": year}
    return {**key, "mode_name": "Bus", "operating_capital": "Operating", **values}


def vehicle_row(
    organization: str, vin: str | None, status: str | None = "Active", **values
) -> dict:
    """Build a row for the vehicle inventory or the A-30 form."""
    row = {"organization": organization, "vin": vin, "vehicle_status": status}
    return {**row, "date_uploaded": SEP_1, **values}


def issue_rows(*issues: dict) -> list[dict]:
    """Build issue rows with sequential IDs, defaulting to report year 2021 and check C-1."""
    defaults = {"report_year": 2021, "issue_check_id": "C-1"}
    return [
        {"issue_id": n, **defaults, **issue} for n, issue in enumerate(issues, start=1)
    ]


def pull_rows(*documents: dict | str, first_id: int = 1) -> list[dict]:
    """Build one API pull row per document, one day apart, with pull ID 1 dated 2023-11-01."""
    return [
        {
            "pull_id": n,
            "pulled_at": datetime(2023, 10, 31) + timedelta(days=n),
            "report_json": (
                document if isinstance(document, str) else json.dumps(document)
            ),
        }
        for n, document in enumerate(documents, start=first_id)
    ]


def make_landing_tables(*worksheets: tuple) -> dict[str, list[dict]]:
    """Build both landing tables from (folder, file name, sheet name, headers, rows) tuples."""
    sheets, rows = [], []
    for sheet_id, (folder, file_name, sheet_name, headers, sheet_rows) in enumerate(
        worksheets, 1
    ):
        sheets.append(
            {
                "sheet_id": sheet_id,
                "folder": folder,
                "file_name": file_name,
                "sheet_name": sheet_name,
                "headings": headers,
                "landed_at": datetime(2023, 11, 29) - timedelta(hours=sheet_id),
            }
        )
        rows += [
            {"sheet_id": sheet_id, "row_no": n, "cells": c}
            for n, c in enumerate(sheet_rows, 1)
        ]
    return {"landed_sheets": sheets, "landed_rows": rows}


# Small pools of edge-case values make key collisions, ties, zero sums and division by zero likely.
NAMES = [
    "Alder Transit",
    "Alder Transit ",
    "alder  transit",
    "Birch, City of",
    'Cedar "Care-A-Van"',
    "Peña Rides",
    "Pena Rides",
    "O'Dell /\nUpland",
    "Fir Ferry",
    "",
]
NUMBERS = [
    None,
    0.0,
    0.0,
    0.1,
    0.2,
    0.4,
    0.5,
    0.7,
    1.0,
    1.5,
    2.5,
    -0.3,
    -1.5,
    10,
    13,
    1e3,
    -1e3,
]
VINS = [
    None,
    "",
    "PENDING",
    "AB12",
    "ab12",
    " AB12",
    "AB13",
    "AB1",
    "AB122",
    "BA12",
    "B",
    "XYZ9",
]
VALUES = {
    "string": [None, "x"],
    "double": NUMBERS,
    "bigint": [None, -17, 8, 14, 22, 2002, 2024],
    "timestamp_ntz": [
        None,
        datetime(2022, 12, 31),
        datetime(2023, 1, 1),
        datetime(2023, 12, 31),
    ],
    "organization": NAMES,
    "organization_legal_name": NAMES,
    "agency": [None, *NAMES],
    "common_name_acronym_dba": [None, None, "Go", "Ride"],
    "fiscal_year": [2020, 2021, 2022, 2023, 2023],
    "mode_name": ["Bus", "Bus", "Van", ""],
    "operating_capital": ["Operating", "Operating", "Capital"],
    "vin": VINS,
    "rvi_id": [None, *VINS, *map(str, range(60))],
    "reporter_id": [None] * 300 + list(map(str, range(60))),
    "vehicle_status": [None, "Active", "Active", "Active ", "Disposed"],
    "ownership_type": [None, "OOPA - owned", "Leased", "oopa"],
    "state_code": [None, "CA", "CA", "ca", "CA ", ""],
    "report_year": [2019, 2020, 2020, 2021, 2021],
    **dict.fromkeys(OWNERSHIP_COLUMNS, [0.0] * 14 + [None, 1.0, -1.0]),
}
INVALID_CELLS = [
    "n/a",
    "1,250",
    " 12",
    "12\n",
    "1e3",
    "NaN",
    "12.",
    "+1",
    "2023-02-30",
    "",
    "9" * 19,
]
BRACED_VALUES = [
    "{81.25}",
    "{-4}",
    "{0}",
    "{1,250}",
    "{1,204,000}",
    "{n/a}",
    "{}",
    "{DR}",
    "{DR - DO}",
]
COMMENTS = [
    "2021-03-14 01:59 GMT Staff: first question",
    "2021-03-14 02:30 GMT Agency: passed on to fleet MGMT",
    "2021-11-07 01:30 GMT Staff: thanks\r2021-12-01 00:00 GMT",
    "2021-02-30 10:00 GMT Agency: no such day",
    "2021-04-01 24:00 GMT Agency: no such hour",
    " 2021-05-01 10:00 GMT Agency: indented",
    "plain gmt text",
]
EXTRACT_TIMES = [datetime(2023, 3, 12, 2, 30), datetime(2023, 11, 20, 0, 0, 0, 5)]
MODIFIED_TIMES = [
    None,
    "pending",
    "11/06/2023 05:36:09 PM",
    "11/5/2023 8:59:59 AM",
    "11/5/2023 9:00:00 AM",
    "3/12/2023 10:30:00 AM",
    "3/12/2023 2:30:00 AM",
    "10/01/2023 12:00:00 AM",
    "10/01/2023 12:00:00 PM",
    "02/30/2023 01:00:00 PM",
    "10/01/2023 13:00:00 PM",
]


def write_messy_tables(folder: Path, seed: int) -> str:
    """Write random tables with realistic data quality issues and return the folder path."""
    rng = random.Random(seed)
    tables = {
        "organizations": organization_rows(*rng.choices(NAMES, k=14), " Fir Ferry ")
    }
    for sheet in STORED_SHEETS:
        upload_dates = [SEP_1, SEP_25, OCT_9] + [None] * (
            "fiscal_year" in sheet.columns
        )
        excluded_org = rng.choice(NAMES)
        n_rows = 900 if "fiscal_year" in sheet.columns else 200
        rows = [_messy_row(rng, sheet.columns) for _ in range(n_rows)]
        rows = [row for row in rows if row[sheet.organization_column] != excluded_org]
        for row in rows:
            is_closed = row.get("fiscal_year", 2023) < 2023 and rng.random() < 0.995
            row["date_uploaded"] = None if is_closed else rng.choice(upload_dates)
        tables[sheet.table] = rows + rng.choices(rows, k=60)
    tables["a10_facilities"] = [
        {**_messy_row(rng, A10_SCHEMA.types), "row_id": n} for n in range(120)
    ]
    tables["issue_log"] = issue_rows(*[_messy_issue(rng) for _ in range(400)])
    tables["api_reports"] = [
        {**pull, "pulled_at": datetime(2023, 11, rng.randint(3, 6))}
        for pull in pull_rows(*[_messy_document(rng) for _ in range(120)])
    ]
    tables["extract_records"] = 2 * [_messy_record(rng) for _ in range(40)]
    tables |= make_landing_tables(*_messy_worksheets(rng, tables))
    tables["filled_reports"] = [
        {**_messy_report_line(rng), "line_id": n} for n in range(400)
    ]
    return write_tables(folder, **tables)


def _messy_report_line(rng: random.Random) -> dict:
    report_name, check_name, modes_or_vins = rng.choice(
        [
            ("service", "rev_speed", [None, "Bus", "bus"]),
            ("financial", "RR20F-001OA", [None, ""]),
            ("facility", "Non-zero Facilities", [None]),
            ("fleet", "totals_check", [""]),
            ("fleet", "vin_check", VINS[:4]),
        ]
    )
    return {
        "report_name": report_name,
        "run_date": SEP_1 + timedelta(days=len(report_name) * rng.randrange(5)),
        "organization": rng.choice(NAMES),
        "check_name": check_name,
        "mode_or_vin": rng.choice(modes_or_vins),
        "check_status": rng.choice(
            [None, "pass", "pass", "fail", "Fail", "warning", "N"]
        ),
        "agency_response": rng.choice(
            [None, None, "", " \v\n", "\xa0", 'Sold, "as is"\nin May']
        ),
        "response_date": rng.choice([None] * 5 + [SEP_1, OCT_9]),
    }


def _messy_row(rng: random.Random, columns: dict[str, str]) -> dict:
    return {
        name: rng.choice(VALUES.get(name) or VALUES[dtype])
        for name, dtype in columns.items()
    }


def _messy_issue(rng: random.Random) -> dict:
    first, second = rng.choices(BRACED_VALUES, k=2)
    name = rng.choice(NAMES)
    return {
        "report_year": rng.choice([2020, 2021, 2022]),
        "reporter": rng.choice(
            [None, name, f"12345 - {name}", f"a\n123456 - 54321 - {name}"]
        ),
        "issue_check_id": rng.choice(
            [
                None,
                "",
                "RR20F-005",
                "RR20F-143",
                "RR20F-146",
                *[f"Ä-{rng.randrange(90)}"] * 3,
            ]
        ),
        "description": rng.choice(
            [
                None,
                "",
                f"Now {first} after {second} before.",
                f'Now {first}\tafter\N{NO-BREAK SPACE}{second}, "cut {{',
                f"Lines {first}{second} differ.\r\nThe sum is {second}\r{first} }}.",
            ]
        ),
        "comment_history": rng.choice(
            [None, "\n".join(rng.choices(COMMENTS, k=rng.randrange(6)))]
        ),
    }


def _messy_document(rng: random.Random) -> str:
    def sparsify(fields: dict) -> dict:
        sampled_fields = {
            key: value for key, value in fields.items() if rng.random() < 0.92
        }
        return {
            key: value if rng.random() < 0.92 else None
            for key, value in sampled_fields.items()
        }

    def make_table(**choices: list) -> dict:
        rows = [
            sparsify(
                {
                    "Id": n,
                    **{key: rng.choice(values) for key, values in choices.items()},
                }
            )
            for n in range(rng.randrange(3))
        ]
        return sparsify({"Data": rows})

    modes = [sparsify({"Id": 1, "Text": name}) for name in VALUES["mode_name"]]
    measures = dict.fromkeys(["AnnualVRM", "AnnualVRH", "AnnualUPT", "VOMX"], NUMBERS)
    mixed_values = [
        True,
        "12",
        1e-7,
        10**20,
        [1],
        {},
        {"Text": 5},
        {"Text": {"Text": "deep"}},
    ]
    office = sparsify({"City": "Évora", "District": 4})
    text = json.dumps(
        sparsify(
            {
                "ReportId": rng.randrange(15),
                "Organization": rng.choice(NAMES),
                "ReportPeriod": rng.choice(["2021", "2022", "2023", "2023"]),
                "ReportStatus": rng.choice(["Submitted", "Approved"]),
                "ReportLastModifiedDate": rng.choice(MODIFIED_TIMES),
                "Submitter": sparsify({"Desk": "Clerk", "Office": office}),
                **{
                    variant: make_table(Mode=modes, **measures)
                    for variant in RR20_VARIANTS
                },
                "ReportingP50": make_table(
                    Mode=modes, Type=modes, Notes=['a\\b "c"\n🚌', ""]
                ),
                rng.choice(["SS60", "ss60", "A15"]): make_table(
                    Amount=mixed_values, amount=mixed_values
                ),
                "NoTable": rng.choice([{"Data": 5}, {"Data": {"Id": 1}}, [1]]),
            }
        ),
        ensure_ascii=rng.random() < 0.5,
    )
    return rng.choice(
        [text] * 25 + [f" {text}\n", text[:-1], text[:60], text + text, f"[{text}]"]
    )


def _messy_record(rng: random.Random) -> dict:
    def random_array(values: list) -> list | None:
        return rng.choice(
            [None, *[rng.choices([None, *values], k=k) for k in (0, 1, 2, 4)]]
        )

    desk = rng.choice([None, ""])
    contact = {
        "desk": desk,
        "languages": random_array(["Español"]),
        "extensions": random_array([7]),
    }
    fields = {
        "organization": rng.choice([None, *NAMES]),
        "modes": random_array(["DR", "🚌"]),
        "route_numbers": random_array([2**62]),
        "fare_levels": random_array([0.1, 2.0]),
        "contact": rng.choice([None, contact, contact]),
    }
    return {
        "record_id": f"row{rng.randrange(20)}",
        "base_name": rng.choice(["registry", "_café"]),
        "source_table": rng.choice(["Fares + Passes", "Sub-Areas", "sub areas"]),
        "extracted_at": rng.choice(EXTRACT_TIMES),
        "record_fields": rng.choice([None, *[fields] * 5]),
    }


def _messy_worksheets(
    rng: random.Random, stored_tables: dict[str, list[dict]]
) -> list[tuple]:
    worksheets = []
    for form in FORMS.values():
        prefix = form.file_prefix.format(year=2023)
        suffixes = ["2023-11-01", "2023-11-08", "2023-11-15", "2023-13-41", "draft"]
        files = [f"{prefix}_{suffix}.xlsx" for suffix in suffixes]
        files += [
            f"Copy of {prefix}_2023-11-20.xlsx",
            f"{form.file_prefix.format(year=2022)}.xlsx",
        ]
        for folder, organizations in (("north", NAMES[:6]), ("south", NAMES[5:])):
            for file_name in rng.sample(files, 6):
                for sheet in form.sheets:
                    resubmitted_rows = [
                        row
                        for row in stored_tables.get(sheet.table, [])
                        if row[sheet.organization_column] in organizations
                        and row["date_uploaded"] == OCT_9
                    ]
                    new_rows = [
                        _messy_row(rng, sheet.columns)
                        for _ in range(2 if resubmitted_rows else 9)
                    ]
                    rows = resubmitted_rows + new_rows if rng.random() < 0.9 else []
                    worksheets.append(
                        (folder, file_name, sheet.name, *_as_cells(rng, sheet, rows))
                    )
    return [*worksheets, ("north", "notes.xlsx", "Notes (old) #1", [], [["stray"]])]


def _as_cells(rng: random.Random, sheet: Sheet, rows: list[dict]) -> tuple[list, list]:
    """Return worksheet headers and cells, with columns shuffled, dropped, added or duplicated."""
    columns = rng.sample(list(sheet.columns), len(sheet.columns) - (rng.random() < 0.1))
    columns += rng.choice([[], [], ["Revisión #"], [columns[0]], [f"{columns[0]} "]])
    headers = [
        name.replace("_", rng.choice(" /.")).replace("num", "#").title()
        for name in columns
    ]
    sheet_rows = []
    for row in rows:
        values = [row.get(name) for name in columns]
        cells = [
            None if v is None else str(v).removesuffix(" 00:00:00") for v in values
        ]
        cells = [cell and cell.removesuffix(rng.choice([".0", ""])) for cell in cells]
        if rng.random() < 0.05:
            cells[rng.randrange(len(cells))] = rng.choice(INVALID_CELLS)
        sheet_rows.append(cells[:-1] if rng.random() < 0.03 else cells)
    return headers, sheet_rows + rng.choice([[], [[]], [[None] * len(columns)]])

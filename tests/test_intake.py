from pathlib import Path

import pytest

from formcheck.operators.digests import compute_submission_digests
from formcheck.plans.service import service_base
from formcheck.plans.submissions import latest_submission
from formcheck.sources.forms import SEASON_END
from formcheck.sources.tables import read_table
from tests.results import as_multiset
from tests.tables import (
    OCT_9,
    SEP_1,
    make_landing_tables,
    organization_rows,
    report_row,
    write_rows,
    write_tables,
)

HEADINGS = ["Organization Legal Name", "Fiscal Year", "Mode Name", "VOMX"]
EXPECTED_VERDICTS = {
    "same": "unchanged",
    "edited": "changed",
    "first": "new",
    "silent": "no_incoming",
}


@pytest.fixture
def season_dir(tmp_path):
    """Write tables with one organization per verdict, plus one unlisted and one without modes."""
    incoming_vomx = {
        "same": "2",
        "edited": "3.0",
        "first": "n/a",
        "unlisted": "1",
        "no modes": "1",
    }
    service_rows = [[name, "2023", "Bus", vomx] for name, vomx in incoming_vomx.items()]
    mode_rows = [[name, "2023", "Bus"] for name in [*EXPECTED_VERDICTS, "unlisted"]]
    latest_file, older_file = (
        f"Annual_Report_Rural_2023_2023-11-{day}.xlsx" for day in (20, 10)
    )
    stored_rows = [
        report_row(name, vomx=2.0, date_uploaded=OCT_9) for name in ("same", "edited")
    ]
    return write_tables(
        tmp_path / "given",
        organizations=organization_rows(
            "same ", "edited", "first", "silent", "no modes"
        ),
        service_data=[*stored_rows, report_row("same", vomx=9.0, date_uploaded=SEP_1)],
        **make_landing_tables(
            ("f", latest_file, "Modes", HEADINGS[:3], mode_rows),
            ("f", latest_file, "Service Data", HEADINGS, service_rows),
            (
                "f",
                older_file,
                "Service Data",
                HEADINGS,
                [["silent", "2023", "Bus", "1"]],
            ),
        ),
    )


def read_service_rows(spark, warehouse_dir):
    df = spark.read.parquet(f"{warehouse_dir}/service_data.parquet")
    return as_multiset(
        df.select("organization_legal_name", "vomx", "date_uploaded").collect()
    )


EXPECTED_AFTER_INTAKE = as_multiset(
    [
        ("same", 9.0, SEP_1),
        ("same", 2.0, OCT_9),
        ("edited", 2.0, OCT_9),
        ("edited", 3.0, SEASON_END),
        ("first", None, SEASON_END),
    ]
)


def test_deduplicates_rows_across_loads(spark, tmp_path):
    data_dir = tmp_path / "warehouse"
    write_rows(
        data_dir / "organizations.parquet", "organizations", organization_rows("a")
    )
    for table in ("service_data", "expenses_by_mode", "financials"):
        for load_id in ("initial", SEASON_END):
            path = data_dir / f"{table}.parquet/load={load_id}/part-0.parquet"
            write_rows(path, table, [report_row("a", date_uploaded=SEASON_END)])
    assert service_base(spark, str(data_dir)).count() == 1


def test_digests_are_order_independent_additive_and_sensitive_to_null_position(spark):
    row_a, row_b = ("v", None, 0.0), (None, "v", 0.0)
    submissions = {
        "one": [row_a],
        "two": [row_b],
        "both": [row_a, row_b],
        "again": [row_b, ("v", None, -0.0), row_b],
    }
    rows = [
        (name, *row) for name, submission in submissions.items() for row in submission
    ]
    df = spark.createDataFrame(rows, "name string, a string, b string, c double")
    digests = {
        row.name: row
        for row in compute_submission_digests(df, ["name"], "abc").collect()
    }
    assert digests["one"].digest != digests["two"].digest
    assert digests["again"][1:] == (3, 2, digests["both"].digest)
    assert (
        list(map(sum, zip(digests["one"].digest, digests["two"].digest)))
        == digests["both"].digest
    )

import pytest

from formcheck.sources.evolving import (
    append_worksheets,
    evolve_form_tables,
    read_worksheet_table,
)
from formcheck.sources.evolving_sql import EVOLVE_FORM_TABLES
from formcheck.sources.forms import Sheet
from tests.results import assert_matches_sql, as_multiset
from tests.tables import corrupt_parquet_files, make_landing_tables, write_tables

WORKSHEETS = [
    ("Safety", ["Incidents", "Old Note", "?"], [["1", "dropped later", "x"], [None]]),
    (
        "Safety",
        ["Load No", "INCIDENTS", "Incidents"],
        [["007", "n/a", "5"], ["008", "2"]],
    ),
    ("Safety", ["Only Here"], []),
    ("Other/Funds", ["Amount"], [["12"]]),
]


def test_job_matches_sql(spark, data_dir):
    assert_matches_sql(
        evolve_form_tables(spark, data_dir), EVOLVE_FORM_TABLES, data_dir
    )


def test_schema_evolution_is_idempotent_and_rejects_type_conflicts(
    spark, stop_at, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        **make_landing_tables(*[("f", "w.xlsx", *sheet) for sheet in WORKSHEETS]),
    )
    sheets_df = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    rows_df = spark.read.parquet(f"{data_dir}/landed_rows.parquet")

    def load_sheets(load_no, year, sheet_ids, **options):
        selected_df = sheets_df.filter(sheets_df.sheet_id.isin(sheet_ids))
        append_worksheets(selected_df, rows_df, data_dir, year, load_no, **options)

    def read_safety(years=None):
        return read_worksheet_table(spark, data_dir, "Safety", years)

    load_sheets(1, 2022, [1])
    with stop_at("loaded/2"):
        load_sheets(2, 2023, [2, 3, 4])
    with pytest.raises(TypeError, match="incidents as bigint, not as double"):
        load_sheets(
            2,
            2023,
            [2, 4],
            declared={"Safety": Sheet("Safety", "", {"incidents": "double"})},
        )
    assert read_safety().collect() == [(1, "dropped later", 2022, 1, 1, 1)]
    with pytest.raises(ValueError, match="No worksheet"):
        read_worksheet_table(spark, data_dir, "Other/Funds")

    for load_no in (2, 2, 3):
        load_sheets(load_no, 2023, [2, 3])
    with pytest.raises(ValueError, match="new number"):
        load_sheets(2, 2023, [2, 4])
    load_sheets(4, 2023, [2, 4])

    assert read_safety().columns[:4] == [
        "incidents",
        "old_note",
        "load_no",
        "only_here",
    ]
    assert as_multiset(row[:6] for row in read_safety().collect()) == as_multiset(
        [
            (1, "dropped later", None, None, 2022, 1),
            (None, None, "007", None, 2023, 2),
            (2, None, "008", None, 2023, 2),
        ]
    )
    assert read_worksheet_table(spark, data_dir, "Other/Funds").first().amount == "12"
    corrupt_parquet_files(
        tmp_path / "worksheet_tables/tables/Safety/workbook-year=2022"
    )
    assert (
        len(read_safety([2023]).collect()) == 2 and read_safety([2021]).collect() == []
    )

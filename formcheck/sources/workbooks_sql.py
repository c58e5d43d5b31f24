"""DuckDB reference queries that define the expected output of the workbook jobs in tests."""

from formcheck.sources.forms import FORMS, SHEETS, Sheet

# The types a cell can be cast to, narrowest first.
CASTABLE_TYPES = r"""CASE
    WHEN regexp_full_match(cell, '-?[0-9]{1,18}') THEN ['bigint', 'double', 'string']
    WHEN regexp_full_match(cell, '-?[0-9]{1,18}\.[0-9]+') THEN ['double', 'string']
    WHEN regexp_full_match(cell, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND try_cast(cell AS DATE) >= DATE '0001-01-01' THEN ['timestamp', 'string']
    WHEN cell IS NOT NULL THEN ['string'] END"""

_HEADINGS = r"""(
    SELECT *, regexp_replace(
        replace(regexp_replace(heading, '[ /.]', '_', 'g'), '#', 'num'), '[^\p{L}\p{Nd}_]', '', 'g'
    ) AS clean_name
    FROM (
        SELECT *, unnest(headings) AS heading, generate_subscripts(headings, 1) AS heading_no
        FROM landed_sheets
    )
)"""

SHEET_COLUMNS = f"""(
    SELECT sheet_id, lower(clean_name) AS column_name, min(heading_no) AS heading_no, count(*) AS n
    FROM {_HEADINGS} GROUP BY ALL
)"""

_DECLARED_ROWS = ", ".join(
    f"('{sheet.name}', '{name}', '{data_type.removesuffix('_ntz')}')"
    for sheet in SHEETS.values()
    for name, data_type in sheet.columns.items()
)
DECLARED_COLUMNS = f"""(
    SELECT sheet_id, column_name, declared_type FROM landed_sheets
    JOIN (VALUES {_DECLARED_ROWS}) declared(sheet_name, column_name, declared_type)
        USING (sheet_name)
)"""

_DECLARED_CELLS = f"""(
    SELECT sheet_id, row_no, column_name, declared_type, cells[heading_no] AS cell,
        list_contains({CASTABLE_TYPES}, declared_type) AS fits
    FROM landed_rows JOIN {DECLARED_COLUMNS} USING (sheet_id)
    LEFT JOIN {SHEET_COLUMNS} USING (sheet_id, column_name)
    WHERE list_count(cells) > 0
)"""


def dated_sheets(prefix: str, newest_only: bool = True) -> str:
    """Build a subquery for the worksheets of a form's dated files, or each folder's latest file."""
    return rf"""(
    SELECT *, try_cast(file_name[-15:-6] AS DATE) AS file_date FROM landed_sheets
    WHERE regexp_full_match(file_name, '{prefix}_\d\d\d\d-\d\d-\d\d\.xlsx') AND file_date NOT NULL
    QUALIFY file_date = max(file_date) OVER (PARTITION BY folder) OR NOT {newest_only}
)"""


def typed_rows(sheet: Sheet, worksheets_sql: str) -> str:
    """Build a subquery for a sheet's typed rows in the given worksheets, with ``file_date``."""
    columns = ", ".join(
        f"(max(cell) FILTER (fits AND column_name = '{name}'))::{data_type.removesuffix('_ntz')}"
        f" AS {name}"
        for name, data_type in sheet.columns.items()
    )
    return f"""(
    SELECT {columns}, file_date FROM {_DECLARED_CELLS} JOIN {worksheets_sql} USING (sheet_id)
    WHERE sheet_name = '{sheet.name}' GROUP BY sheet_id, row_no, file_date
)"""


LATEST_FILE_PER_FORM = r"""
SELECT folder, form, count(*) AS n_files, count(*) - count(file_date) AS n_undated,
    max(file_date) AS latest_date,
    folder || '/' || prefix || '_' || latest_date || '.xlsx' AS latest_file
FROM (
    SELECT DISTINCT folder, file_name,
        try_cast(regexp_extract(file_name, '\d{4}-\d{2}-\d{2}') AS DATE) AS file_date
    FROM landed_sheets
)
JOIN (
    VALUES ('RR-20', 'Annual_Report_Rural_2023'), ('A-30', 'A_30_Revenue_Vehicle_Report_2023'),
        ('A-10', 'Facilities_A10_2023'), ('Inventory', 'RevenueVehicles')
) forms(form, prefix) ON contains(file_name, prefix)
GROUP BY folder, form, prefix
"""

SANITIZE_SHEET_HEADINGS = f"""
SELECT sheet_id, heading_no, heading, clean_name AS column_name,
    lower(regexp_replace(regexp_replace(sheet_name, '[ /.]', '_', 'g'), '[-()]', '', 'g'))
        AS table_suffix,
    count(*) OVER (PARTITION BY sheet_id, lower(clean_name)) > 1 AS collides
FROM {_HEADINGS}
"""

SHEET_COLUMN_CHECK = f"""
SELECT sheet_id, column_name, folder, file_name, sheet_name,
    CASE WHEN n IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'unexpected'
        WHEN n > 1 THEN 'repeated' END AS problem
FROM {DECLARED_COLUMNS} FULL JOIN {SHEET_COLUMNS} USING (sheet_id, column_name)
JOIN landed_sheets USING (sheet_id)
WHERE problem IS NOT NULL AND sheet_name IN {tuple(SHEETS)}
"""

SHEET_SCHEMA_DRIFT = f"""
WITH newest AS {dated_sheets("Annual_Report_Rural_2023")},
closed AS (FROM landed_sheets WHERE file_name = 'Annual_Report_Rural_2022.xlsx'),
now AS (SELECT folder, sheet_name, column_name FROM newest JOIN {SHEET_COLUMNS} USING (sheet_id)),
was AS (SELECT folder, sheet_name, column_name FROM closed JOIN {SHEET_COLUMNS} USING (sheet_id))
SELECT * FROM (
    SELECT *, 'added' AS drift FROM (FROM now EXCEPT FROM was)
    UNION ALL
    SELECT *, 'dropped' FROM (FROM was EXCEPT FROM now)
)
SEMI JOIN newest USING (folder, sheet_name)
SEMI JOIN closed USING (folder, sheet_name)
"""

CELL_CAST_FAILURES = f"""
SELECT sheet_id, row_no, column_name, declared_type, cell AS cell_text
FROM {_DECLARED_CELLS} WHERE NOT fits
"""

_FORM_SHEETS = " UNION ALL ".join(
    f"""SELECT sheet_id, '{name}' AS form, sheet_name = '{form.roster.name}' AS is_roster,
        list_contains({[sheet.name for sheet in form.sheets]}, sheet_name) AS is_declared,
        file_date < max(file_date) OVER (PARTITION BY folder) AS is_old
    FROM {dated_sheets(form.file_prefix.format(year=2023), newest_only=False)}"""
    for name, form in FORMS.items()
)

LANDING_AUDIT = f"""
WITH sheets AS (
    SELECT *, CASE WHEN file_name = 'Annual_Report_Rural_2022.xlsx' THEN 'closed_year'
        WHEN form IS NULL THEN 'unknown_file' WHEN is_old THEN 'superseded'
        WHEN is_declared THEN 'taken' ELSE 'undeclared_sheet' END AS outcome
    FROM landed_sheets LEFT JOIN ({_FORM_SHEETS}) USING (sheet_id)
), senders AS (
    SELECT DISTINCT sheet_id, row_no, bool_or(is_roster) OVER (PARTITION BY form, cell) AS submits,
        coalesce(cell IN (SELECT trim(organization, ' ') FROM organizations), false) AS is_listed
    FROM {_DECLARED_CELLS} JOIN sheets USING (sheet_id)
    WHERE outcome = 'taken' AND column_name IN ('organization', 'organization_legal_name')
)
SELECT sheet_id, folder, file_name, sheet_name, form, outcome, count(row_no) AS n_rows,
    count(*) FILTER (list_count(cells) = 0) AS n_blank,
    count(*) FILTER (NOT is_listed) AS n_unlisted,
    count(*) FILTER (is_listed AND NOT submits) AS n_not_submitting,
    count(*) FILTER (is_listed AND submits) AS n_accepted
FROM sheets LEFT JOIN landed_rows USING (sheet_id) LEFT JOIN senders USING (sheet_id, row_no)
GROUP BY ALL
"""

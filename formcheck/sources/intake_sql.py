"""DuckDB reference SQL used to test the intake jobs."""

from formcheck.operators.uploads_sql import (
    CURRENT_A30,
    CURRENT_EXPENSES,
    CURRENT_FINANCIALS,
    CURRENT_INVENTORY,
    CURRENT_SERVICE,
)
from formcheck.sources.forms import FORMS, INVENTORY, Sheet
from formcheck.sources.workbooks_sql import CASTABLE_TYPES, dated_sheets, typed_rows

LISTED_ORGANIZATIONS = "(SELECT trim(organization, ' ') FROM organizations)"

_STORED_ROWS_BY_TABLE = {
    "service_data": f"{CURRENT_SERVICE} WHERE fiscal_year = 2023",
    "expenses_by_mode": f"{CURRENT_EXPENSES} WHERE fiscal_year = 2023",
    "financials": f"{CURRENT_FINANCIALS} WHERE fiscal_year = 2023",
    "vehicle_inventory": CURRENT_INVENTORY,
    "a30_vehicles": CURRENT_A30,
}


def incoming_rows(form: str, sheet: Sheet) -> str:
    """Build a subquery for a sheet's typed rows from the form's latest workbooks."""
    worksheets = dated_sheets(FORMS[form].file_prefix.format(year=2023))
    return f"(SELECT * EXCLUDE (file_date) FROM {typed_rows(sheet, worksheets)})"


def _submitters(form: str) -> str:
    roster = FORMS[form].sheets[0]
    return f"""(
    SELECT DISTINCT {roster.organization_column} AS organization FROM {incoming_rows(form, roster)}
    WHERE {roster.organization_column} IN {LISTED_ORGANIZATIONS}
)"""


def detect_changes(form: str, sheet: Sheet) -> str:
    """Build a subquery that compares each submitter's incoming and stored rows, ignoring order."""
    incoming = incoming_rows(form, sheet)
    stored = _STORED_ROWS_BY_TABLE.get(sheet.table, f"{incoming} WHERE false")
    sorted_rows = f"list_sort(list(struct_pack({', '.join(sheet.columns)})))"
    return f"""(
    SELECT organization, '{sheet.name}' AS sheet_name,
        coalesce(len(sent), 0) AS n_incoming, coalesce(len(kept), 0) AS n_stored,
        CASE WHEN n_incoming = 0 THEN 'no_incoming' WHEN n_stored = 0 THEN 'new'
            WHEN sent IS NOT DISTINCT FROM kept THEN 'unchanged' ELSE 'changed' END AS verdict
    FROM {_submitters(form)}
    LEFT JOIN (
        SELECT {sheet.organization_column} AS organization, {sorted_rows} AS sent
        FROM {incoming} GROUP BY 1
    ) USING (organization)
    LEFT JOIN (
        SELECT {sheet.organization_column} AS organization, {sorted_rows} AS kept
        FROM {stored} GROUP BY 1
    ) USING (organization)
)"""


INGEST_ANNUAL_REPORT = " UNION ALL ".join(
    detect_changes("RR-20", s) for s in FORMS["RR-20"].sheets
)

INGEST_FLEET_FORMS = "UNION ALL".join(f"""
SELECT '{form}' AS form, organization, n_incoming, n_stored, verdict,
    (SELECT count(*) FROM {sheet.table} t WHERE t.organization = v.organization)
        + if(verdict = 'unchanged', 0, n_incoming) AS n_after
FROM {detect_changes(form, sheet)} v
""" for form in ("Inventory", "A-30") for sheet in FORMS[form].sheets)

INGEST_FACILITY_FORM = "UNION ALL".join(f"""
SELECT '2023_a10_{sheet.name.lower()}' AS table_name, *, DATE '2023-11-30' AS date_uploaded
FROM {incoming_rows("A-10", sheet)} WHERE organization_legal_name IN {_submitters("A-10")}
""" for sheet in FORMS["A-10"].sheets)

LOAD_INVENTORY_TABLE = f"""
SELECT *, DATE '2023-11-30' AS date_uploaded FROM {incoming_rows("Inventory", INVENTORY)}
"""

_NORMALIZE_NAME = r"lower(regexp_replace(regexp_replace({}, '[ /.]', '_', 'g'), '[^\pL\p{{Nd}}_]', '', 'g'))"

LOAD_CLOSED_YEAR_WORKBOOKS = f"""
WITH sheets AS (
    SELECT sheet_id, '2022_rr20_' || {_NORMALIZE_NAME.format("sheet_name")} AS table_name,
        list_transform(headings, lambda heading: {_NORMALIZE_NAME.format("heading")}) AS names
    FROM landed_sheets WHERE file_name = 'Annual_Report_Rural_2022.xlsx'
),
table_cells AS (
    SELECT table_name, column_name, row_no, cells[list_position(names, column_name)] AS cell,
        {CASTABLE_TYPES} AS fit
    FROM (SELECT DISTINCT table_name, unnest(names) AS column_name FROM sheets)
    LEFT JOIN (FROM sheets JOIN landed_rows USING (sheet_id) WHERE list_count(cells) > 0)
        USING (table_name)
)
SELECT table_name, column_name,
    CASE WHEN count(*) FILTER ('bigint' IN fit) = count(row_no) THEN 'INT64'
        WHEN count(*) FILTER ('double' IN fit) = count(cell) THEN 'FLOAT64'
        WHEN count(*) FILTER ('timestamp' IN fit) = count(cell) THEN 'DATETIME'
        ELSE 'STRING' END AS column_type,
    count(row_no) AS n_rows, count(row_no) - count(cell) AS n_null
FROM table_cells GROUP BY table_name, column_name
"""

"""Shared DuckDB subqueries that select the current rows of each form table."""

_CURRENT_ROWS = """(
    SELECT DISTINCT * FROM {table}
    QUALIFY rank() OVER (PARTITION BY {key} ORDER BY date_uploaded DESC NULLS LAST) = 1
)"""
_REPORT = "organization_legal_name, fiscal_year"

CURRENT_SERVICE = _CURRENT_ROWS.format(table="service_data", key=_REPORT)
CURRENT_EXPENSES = _CURRENT_ROWS.format(table="expenses_by_mode", key=_REPORT)
CURRENT_FINANCIALS = _CURRENT_ROWS.format(table="financials", key=_REPORT)
CURRENT_INVENTORY = _CURRENT_ROWS.format(table="vehicle_inventory", key="organization")
CURRENT_A30 = _CURRENT_ROWS.format(table="a30_vehicles", key="organization")

"""DuckDB reference queries that compute the expected output of the schema jobs for tests."""

from formcheck.operators.uploads_sql import CURRENT_A30
from formcheck.plans.schema_rules import A10_SCHEMA, A30_SCHEMA
from formcheck.sources.forms import (
    A30_VEHICLES,
    EXPENSES,
    FINANCIALS,
    INVENTORY,
    SERVICE,
    Sheet,
)

_FACILITY_COUNTS = """under_200_vehicles, from_200_to_300_vehicles, over_300_vehicles,
    heavy_maintenance_facilities, total_facilities"""


def _profile_sql(table: str, column_types: dict[str, str]) -> str:
    selects = []
    for name, data_type in column_types.items():
        numeric_expr = name if data_type in ("bigint", "double") else "NULL"
        selects.append(f"""
SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS n_rows,
    count(*) - count({name}) AS n_null, n_null > 0 AS is_nullable,
    count(DISTINCT {name}) AS n_distinct,
    min({numeric_expr})::DOUBLE AS min_value, max({numeric_expr})::DOUBLE AS max_value
FROM {table}
""")
    return "UNION ALL".join(selects)


VALIDATE_A10_SCHEMA = f"""
SELECT row_id, column_name, 'not_null' AS rule_name, NULL::VARCHAR AS failure_value
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM a10_facilities)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
    agency, city, state_code, organization_type, reporter_type, mode_code, tos, {_FACILITY_COUNTS}))
WHERE cell IS NULL
UNION ALL
SELECT row_id, 'state_code', 'equals', state_code FROM a10_facilities WHERE state_code <> 'CA'
UNION ALL
SELECT row_id, 'report_year', 'range', report_year::VARCHAR FROM a10_facilities
WHERE report_year NOT IN (2020, 2021)
"""

VALIDATE_A30_SCHEMA = f"""
WITH cells AS (
    SELECT row_organization AS organization, row_vin AS vin, column_name, cell
    FROM (
        SELECT organization AS row_organization, vin AS row_vin, COLUMNS(*)::VARCHAR
        FROM {CURRENT_A30}
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({", ".join(A30_VEHICLES.columns)}))
)
SELECT organization, vin, column_name, 'not_null' AS rule_name, NULL::DOUBLE AS number_value,
    NULL::VARCHAR AS text_value
FROM cells
WHERE cell IS NULL AND column_name IN (
    'organization', 'vin', 'ada_accessible_vehicles_0_no_1_yes', 'vehicle_type_code',
    'avg__expected_service_years_when_new', 'year_of_manufacture', 'useful_life_remaining',
    'vehicle_length_ft_')
UNION ALL
SELECT organization, vin, column_name, 'range', try_cast(cell AS DOUBLE) AS number, NULL
FROM cells JOIN (
    VALUES ('avg__estimated_service_years_when_new', 8, 14),
        ('avg__expected_service_years_when_new', 8, 14), ('year_of_manufacture', 2002, 2023),
        ('useful_life_remaining', -16, 22), ('seating_capacity', 4, 49)
) bounds(column_name, low, high) USING (column_name)
WHERE number NOT BETWEEN low AND high
UNION ALL
SELECT organization, vin, column_name, 'unique', NULL, cell
FROM cells WHERE column_name IN ('vin', 'rvi_id') AND cell IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY column_name, cell) > 1
"""

PROFILE_A30_COLUMNS = _profile_sql("a30_vehicles", A30_SCHEMA.types)

PROFILE_A10_COLUMNS = _profile_sql("a10_facilities", A10_SCHEMA.types)

CHECK_AGAINST_INFERRED_SCHEMA = f"""
WITH cells AS (FROM a10_facilities UNPIVOT (cell FOR column_name IN ({_FACILITY_COUNTS})))
SELECT row_id, column_name, if(cell < lower_bound, 'at_least', 'at_most') AS rule_name,
    cell AS failure_value, lower_bound, upper_bound
FROM cells JOIN (
    SELECT column_name, min(cell) AS lower_bound, max(cell) AS upper_bound
    FROM cells WHERE report_year = 2020 GROUP BY ALL
) USING (column_name)
WHERE report_year = 2021 AND (cell < lower_bound OR cell > upper_bound)
"""

CUSTOM_RULE_CHECK = """
SELECT report_year, rule_name, count(*) FILTER (holds) AS n_pass,
    count(*) FILTER (NOT holds) AS n_fail, count(*) FILTER (holds IS NULL) AS n_unknown,
    count(DISTINCT agency) FILTER (NOT holds) AS n_agencies_failing
FROM (
    SELECT report_year, agency,
        round(100 * (under_200_vehicles + from_200_to_300_vehicles + over_300_vehicles)) < 100
            AS general_below_one,
        total_facilities = floor(total_facilities) AS total_is_whole,
        total_facilities > 0 AS total_positive,
        state_code = 'CA' AS state_is_ca
    FROM a10_facilities
) UNPIVOT INCLUDE NULLS (
    holds FOR rule_name IN (general_below_one, total_is_whole, total_positive, state_is_ca))
GROUP BY ALL
"""


def _inferred_rules_sql(sheet: Sheet, name: str, data_type: str) -> str:
    value = {"string": "NULL", "timestamp_ntz": f"epoch({name})"}.get(
        data_type, name
    ) + "::DOUBLE"
    return f"""(
    WITH rules AS (
        SELECT coalesce(bool_or({name} IS NULL), true) AS is_nullable,
            min({value}) AS lower_bound, max({value}) AS upper_bound
        FROM {sheet.table} WHERE coalesce(date_uploaded < DATE '2023-09-15', true)
    ), cells AS (
        SELECT {sheet.organization_column} AS sender, {name} IS NULL AND NOT is_nullable AS blank,
            {value} < lower_bound AS below, {value} > upper_bound AS above
        FROM {sheet.table}, rules WHERE date_uploaded >= DATE '2023-09-15'
    )
    SELECT '{sheet.table}' AS table_name, '{name}' AS column_name, * FROM rules, (
        SELECT count(*) AS n_checked, count(*) FILTER (blank) AS n_null_failures,
            count(*) FILTER (below) AS n_below, count(*) FILTER (above) AS n_above,
            count(DISTINCT sender) FILTER (blank OR below OR above) AS n_organizations
        FROM cells
    )
)"""


INFER_AND_ENFORCE_SCHEMAS = " UNION ALL ".join(
    _inferred_rules_sql(sheet, name, data_type)
    for sheet in (SERVICE, EXPENSES, FINANCIALS, INVENTORY, A30_VEHICLES)
    for name, data_type in sheet.columns.items()
)

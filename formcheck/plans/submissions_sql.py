"""DuckDB reference queries used to test the submission jobs."""

from formcheck.operators.uploads_sql import (
    CURRENT_EXPENSES,
    CURRENT_FINANCIALS,
    CURRENT_SERVICE,
)
from formcheck.sources.report_api_sql import VALID_PULLS

_MEASURES = "annual_vrm, annual_vrh, annual_upt, sponsored_upt, vomx"

LATEST_SUBMISSION = f"SELECT * FROM {CURRENT_SERVICE}"

SUBMISSION_COVERAGE = """
WITH sent(organization, table_name, date_uploaded) AS (
    SELECT organization, 'a30_vehicles', date_uploaded FROM a30_vehicles
    UNION SELECT organization, 'vehicle_inventory', date_uploaded FROM vehicle_inventory
    UNION SELECT organization_legal_name, 'expenses_by_mode', date_uploaded FROM expenses_by_mode
        WHERE fiscal_year = 2023
    UNION SELECT organization_legal_name, 'financials', date_uploaded FROM financials
        WHERE fiscal_year = 2023
    UNION SELECT organization_legal_name, 'service_data', date_uploaded FROM service_data
        WHERE fiscal_year = 2023
)
SELECT organization,
    list_filter(
        ['a30_vehicles', 'expenses_by_mode', 'financials', 'service_data', 'vehicle_inventory'],
        lambda name: NOT list_contains(sent_tables, name)
    ) AS missing_tables,
    first_upload, last_upload, n_upload_days,
    CASE len(missing_tables) WHEN 0 THEN 'complete' WHEN 5 THEN 'not_started' ELSE 'started' END
        AS progress
FROM (
    SELECT organization, list(table_name) AS sent_tables, min(date_uploaded) AS first_upload,
        max(date_uploaded) AS last_upload, count(DISTINCT date_uploaded) AS n_upload_days
    FROM (SELECT trim(organization, ' ') AS organization FROM organizations)
    LEFT JOIN sent USING (organization) GROUP BY ALL
)
"""

_HISTORY = """(
WITH uploads AS (
    SELECT organization_legal_name AS organization, date_uploaded AS valid_from,
        list(DISTINCT row(*COLUMNS(* EXCLUDE (date_uploaded)))::JSON::VARCHAR) AS content
    FROM {0} WHERE fiscal_year = 2023 AND date_uploaded IS NOT NULL GROUP BY 1, 2
)
SELECT '{0}' AS table_name, organization, valid_from, version_no, valid_to, len(content) AS n_rows,
    len(content) - len(list_intersect(content, previous)) AS n_added,
    len(previous) - len(list_intersect(content, previous)) AS n_removed
FROM (
    SELECT *, row_number() OVER by_date AS version_no, lead(valid_from) OVER by_date AS valid_to,
        coalesce(lag(content) OVER by_date, []) AS previous
    FROM uploads WINDOW by_date AS (PARTITION BY organization ORDER BY valid_from)
))"""
SUBMISSION_HISTORY = " UNION ALL ".join(
    _HISTORY.format(table)
    for table in ("service_data", "expenses_by_mode", "financials")
)

REVISION_CELL_CHANGES = f"""
WITH cells AS (
    SELECT organization_legal_name AS organization, fiscal_year, date_uploaded, mode_name,
        column_name, min(figure) AS figure,
        dense_rank() OVER (
            PARTITION BY organization_legal_name, fiscal_year ORDER BY date_uploaded NULLS FIRST
        ) AS upload_no
    FROM service_data UNPIVOT INCLUDE NULLS (figure FOR column_name IN ({_MEASURES}))
    GROUP BY 1, 2, 3, 4, 5
)
SELECT organization, fiscal_year, uploads.date_uploaded, mode_name, column_name,
    o.figure AS old_value, n.figure AS new_value,
    CASE WHEN o.mode_name IS NULL THEN 'mode_added' WHEN n.mode_name IS NULL THEN 'mode_removed'
        ELSE 'edited' END AS change_kind
FROM (SELECT * REPLACE (upload_no + 1 AS upload_no) FROM cells) o
FULL JOIN cells n USING (organization, fiscal_year, upload_no, mode_name, column_name)
JOIN (SELECT DISTINCT organization, fiscal_year, upload_no, date_uploaded FROM cells) uploads
    USING (organization, fiscal_year, upload_no)
WHERE uploads.upload_no > 1 AND o.figure IS DISTINCT FROM n.figure
"""

CONFLICTING_SUBMISSION_ROWS = f"""
SELECT table_name, organization_legal_name AS organization, fiscal_year,
    coalesce(mode_name, '') AS mode_name, coalesce(operating_capital, '') AS operating_capital,
    column_name, count(DISTINCT figure) + bool_or(figure IS NULL)::BIGINT AS n_values,
    min(figure) AS min_value, max(figure) AS max_value
FROM (
    SELECT 'service_data' AS table_name, * FROM {CURRENT_SERVICE}
    UNPIVOT INCLUDE NULLS (figure FOR column_name IN ({_MEASURES}))
    UNION ALL BY NAME
    SELECT 'expenses_by_mode' AS table_name, * FROM {CURRENT_EXPENSES}
    UNPIVOT INCLUDE NULLS (figure FOR column_name IN (total_annual_expenses_by_mode))
    UNION ALL BY NAME
    SELECT 'financials' AS table_name, * FROM {CURRENT_FINANCIALS}
    UNPIVOT INCLUDE NULLS (figure FOR column_name IN (
        total_annual_revenues_expended, total_annual_expenses_by_mode, fare_revenues,
        other_directly_generated_funds, local_funds, state_funds,
        fta_formula_grants_for_rural_areas_5311, other_federal_funds))
)
GROUP BY ALL HAVING n_values > 1
"""

EXPENSE_RECONCILIATION = f"""
SELECT organization_legal_name AS organization, fiscal_year, operating_capital, mode_sum,
    reported_total,
    CASE WHEN mode_sum IS NULL THEN 'no_modes' WHEN reported_total IS NULL THEN 'no_total'
        WHEN round_even(mode_sum, 0) = round_even(reported_total, 0) THEN 'pass'
        ELSE 'fail' END AS check_status
FROM (
    SELECT organization_legal_name, fiscal_year, operating_capital,
        sum(round(coalesce(total_annual_expenses_by_mode, 0) * 100)) / 100 AS mode_sum
    FROM {CURRENT_EXPENSES} GROUP BY ALL
)
FULL JOIN (
    SELECT organization_legal_name, fiscal_year, operating_capital,
        min(coalesce(total_annual_expenses_by_mode, 0)) AS reported_total
    FROM {CURRENT_FINANCIALS} GROUP BY ALL
) USING (organization_legal_name, fiscal_year, operating_capital)
"""

API_SHEET_RECONCILIATION = f"""
WITH pulls AS (
    FROM {VALID_PULLS} WHERE report_period = '2023'
    QUALIFY row_number() OVER (PARTITION BY organization ORDER BY pulled_at DESC, pull_id DESC) = 1
),
api AS (
    SELECT organization, line ->> '$.Mode.Text' AS mode_name, [
        min((line ->> 'AnnualVRM')::DOUBLE), min((line ->> 'AnnualVRH')::DOUBLE),
        min((line ->> 'AnnualUPT')::DOUBLE), min((line ->> 'VOMX')::DOUBLE)
    ] AS pulled
    FROM (
        SELECT organization, unnest(flatten(json_extract(doc, [
            '$.ReportingRR20_Rural.Data', '$.ReportingRR20_Intercity.Data',
            '$.ReportingRR20_Urban_Tribal.Data'
        ])::JSON[][])) AS line
        FROM pulls
    )
    WHERE mode_name IS NOT NULL GROUP BY 1, 2
),
sheet AS (
    SELECT organization_legal_name AS organization, mode_name,
        [min(annual_vrm), min(annual_vrh), min(annual_upt), min(vomx)] AS entered
    FROM {CURRENT_SERVICE} WHERE fiscal_year = 2023 GROUP BY 1, 2
)
SELECT organization, mode_name,
    CASE WHEN entered IS NULL THEN 'api_only' WHEN pulled IS NULL THEN 'sheet_only'
        WHEN pulled IS DISTINCT FROM entered THEN 'different' ELSE 'same' END AS outcome,
    list_filter(
        ['annual_vrm', 'annual_vrh', 'annual_upt', 'vomx'],
        lambda name, i: pulled NOT NULL AND entered NOT NULL
            AND pulled[i] IS DISTINCT FROM entered[i]
    ) AS differing_columns
FROM api FULL JOIN sheet USING (organization, mode_name)
WHERE organization IN (SELECT organization FROM pulls INTERSECT SELECT organization FROM sheet)
"""

ORGANIZATION_ALIAS_GROUPS = """
WITH RECURSIVE filings AS (SELECT DISTINCT organization, reporter_id FROM vehicle_inventory),
reach(organization, other) AS (
    SELECT organization, organization FROM filings
    UNION
    SELECT reach.organization, b.organization
    FROM reach JOIN filings a ON a.organization = other JOIN filings b USING (reporter_id)
)
SELECT reach.organization, min(other) AS group_name, count(DISTINCT other) AS n_names,
    count(DISTINCT reporter_id) AS n_reporter_ids
FROM reach JOIN filings ON filings.organization = other GROUP BY ALL
"""

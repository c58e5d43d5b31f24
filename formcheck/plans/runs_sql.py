"""DuckDB reference queries that give the expected output of the recurring jobs in tests."""

from formcheck.operators.uploads_sql import CURRENT_FINANCIALS, CURRENT_SERVICE
from formcheck.plans.facilities_sql import FACILITY_CHECK_REPORT
from formcheck.plans.financial_sql import FINANCIAL_CHECK_REPORT
from formcheck.plans.fleet_sql import FLEET_CHECK_REPORT
from formcheck.plans.service_sql import SERVICE_CHECK_REPORT
from formcheck.sources.forms import FINANCIALS, SERVICE_MEASURES
from formcheck.sources.intake_sql import (
    LISTED_ORGANIZATIONS,
    incoming_rows,
    detect_changes,
)
from formcheck.sources.report_api_sql import VALID_PULLS

FINDINGS_SCORECARD = f"""
WITH findings(organization, report, status) AS (
    SELECT organization, 'facility', check_status FROM ({FACILITY_CHECK_REPORT})
    UNION ALL SELECT organization, 'financial', check_status FROM ({FINANCIAL_CHECK_REPORT})
    UNION ALL SELECT organization, 'fleet', check_result FROM ({FLEET_CHECK_REPORT})
    UNION ALL SELECT organization, 'service', check_status FROM ({SERVICE_CHECK_REPORT})
)
SELECT organization, count(*) FILTER (status = 'pass') AS n_pass,
    count(*) FILTER (status = 'fail') AS n_fail, count(*) FILTER (status = 'warning') AS n_warning,
    count(DISTINCT report) AS n_reports,
    coalesce(list(DISTINCT report ORDER BY report) FILTER (status = 'fail'), []) AS failed_reports,
    CASE WHEN n_fail > 0 THEN 'fail' WHEN n_warning > 0 THEN 'warning' ELSE 'pass' END
        AS overall_status
FROM findings GROUP BY organization
"""

DAILY_INTAKE_AND_CHECK = f"""
WITH senders AS (FROM {detect_changes("RR-20", FINANCIALS)} WHERE verdict IN ('new', 'changed')),
enlarged AS (
    FROM financials
    UNION ALL
    SELECT *, DATE '2023-11-30' FROM {incoming_rows("RR-20", FINANCIALS)}
    WHERE organization_legal_name IN (SELECT organization FROM senders)
)
SELECT organization, check_name, verdict, now.value_a, now.value_b, now.check_status,
    was.check_status AS previous_status
FROM (WITH financials AS (FROM enlarged) FROM ({FINANCIAL_CHECK_REPORT})) now
JOIN senders USING (organization)
LEFT JOIN ({FINANCIAL_CHECK_REPORT}) was USING (organization, check_name)
"""

_CONTENT = f"list_sort(list(DISTINCT (mode_name, {', '.join(SERVICE_MEASURES)})))"

API_INTAKE_AND_CHECK = f"""
WITH newest AS (
    FROM {VALID_PULLS} WHERE report_period = '2023' AND organization IN {LISTED_ORGANIZATIONS}
    QUALIFY row_number() OVER (
        PARTITION BY organization
        ORDER BY last_modified DESC NULLS LAST, pulled_at DESC, pull_id DESC
    ) = 1
), incoming AS (
    SELECT organization AS organization_legal_name, pull_id, line ->> '$.Mode.Text' AS mode_name,
        (line ->> 'AnnualVRM')::DOUBLE AS annual_vrm, (line ->> 'AnnualVRH')::DOUBLE AS annual_vrh,
        (line ->> 'AnnualUPT')::DOUBLE AS annual_upt, (line ->> 'VOMX')::DOUBLE AS vomx,
        (line ->> 'SponsoredUPT')::DOUBLE AS sponsored_upt
    FROM newest, unnest(['Rural', 'Intercity', 'Urban_Tribal']) variants(kind),
        unnest(json_extract(doc -> ('ReportingRR20_' || kind), '$.Data[*]')) lines(line)
    WHERE mode_name IS NOT NULL
), senders AS (
    SELECT organization_legal_name, pull_id, if(held IS NULL, 'new', 'changed') AS verdict
    FROM (SELECT organization_legal_name, pull_id, {_CONTENT} AS sent FROM incoming GROUP BY ALL)
    LEFT JOIN (
        SELECT organization_legal_name, {_CONTENT} AS held FROM {CURRENT_SERVICE}
        WHERE fiscal_year = 2023 GROUP BY ALL
    ) USING (organization_legal_name)
    WHERE sent IS DISTINCT FROM held
), enlarged AS (
    FROM service_data
    UNION ALL BY NAME
    SELECT * EXCLUDE (pull_id), 2023 AS fiscal_year, DATE '2023-11-30' AS date_uploaded
    FROM incoming SEMI JOIN senders USING (organization_legal_name)
    LEFT JOIN (
        SELECT organization_legal_name, min(common_name_acronym_dba) AS common_name_acronym_dba
        FROM {CURRENT_FINANCIALS} WHERE fiscal_year = 2023 GROUP BY ALL
    ) USING (organization_legal_name)
)
SELECT organization, check_name, mode_name, pull_id, verdict, value_this, value_last, check_status
FROM (WITH service_data AS (FROM enlarged) FROM ({SERVICE_CHECK_REPORT}))
JOIN senders ON organization = organization_legal_name
"""

CHECK_LEDGER_UPSERT = """
WITH uploads AS (
    SELECT organization_legal_name AS organization, date_uploaded,
        date_uploaded <= DATE '2023-09-25' AS is_early,
        if(bool_or(annual_vrm + annual_vrh + annual_upt + vomx IS NULL), 'fail', 'pass') AS status
    FROM service_data WHERE fiscal_year = 2023 AND date_uploaded IS NOT NULL GROUP BY ALL
)
SELECT organization, max(date_uploaded) AS checked_upload,
    arg_max(status, date_uploaded) AS check_status,
    CASE WHEN bool_and(is_early) THEN 'kept' WHEN bool_or(is_early) THEN 'updated'
        ELSE 'inserted' END AS last_action,
    if(last_action = 'updated', arg_max(status, date_uploaded) FILTER (is_early), NULL)
        AS previous_status
FROM uploads GROUP BY organization
"""

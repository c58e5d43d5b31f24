"""DuckDB reference queries that define the expected output of the follow-up jobs in tests."""

from formcheck.plans.facilities_sql import FACILITY_CHECK_REPORT
from formcheck.plans.financial_sql import FINANCIAL_CHECK_REPORT
from formcheck.plans.fleet_sql import FLEET_CHECK_REPORT, VIN_MISMATCHES
from formcheck.plans.service_sql import SERVICE_CHECK_REPORT

_FINDING_KEYS = "report_name, organization, check_name, mode_or_vin"
_RESPONSE_ROWS = r"""(
    SELECT * REPLACE (coalesce(mode_or_vin, '') AS mode_or_vin), response_date IS NOT NULL
        OR regexp_matches(coalesce(agency_response, ''), '[^\x20\x09-\x0D]') AS is_answered
    FROM filled_reports
)"""

CARRY_OVER_AGENCY_RESPONSES = f"""
WITH findings({_FINDING_KEYS}, check_status) AS (
    SELECT 'service', organization, check_name, mode_name, check_status
    FROM ({SERVICE_CHECK_REPORT})
    UNION SELECT 'financial', organization, check_name, '', check_status
    FROM ({FINANCIAL_CHECK_REPORT})
    UNION SELECT 'facility', organization, check_name, '', check_status
    FROM ({FACILITY_CHECK_REPORT})
    UNION SELECT 'fleet', organization, 'totals_check', '', check_result FROM ({FLEET_CHECK_REPORT})
    UNION SELECT 'fleet', organization, 'vin_check', coalesce(vin, ''), 'N' FROM ({VIN_MISMATCHES})
)
SELECT findings.*, agency_response, response_date, run_date AS answered_run
FROM findings LEFT JOIN (
    FROM {_RESPONSE_ROWS} WHERE is_answered
    QUALIFY row_number() OVER (
        PARTITION BY {_FINDING_KEYS} ORDER BY run_date DESC, response_date DESC NULLS LAST, line_id DESC
    ) = 1
) USING ({_FINDING_KEYS})
"""

FINDING_FOLLOW_UP = f"""
WITH every_run AS (
    SELECT {_FINDING_KEYS}, run_date, bool_or(is_answered) AS is_answered,
        count(*) FILTER (check_status IN ('fail', 'warning', 'N')) > 0 AS is_open,
        count(*) FILTER (check_status = 'pass') > 0 AS has_pass
    FROM (SELECT DISTINCT {_FINDING_KEYS} FROM {_RESPONSE_ROWS})
    JOIN (SELECT DISTINCT report_name, run_date FROM filled_reports) USING (report_name)
    LEFT JOIN {_RESPONSE_ROWS} USING ({_FINDING_KEYS}, run_date)
    GROUP BY ALL
), with_end AS (
    SELECT *, min(if(is_open, NULL, {{'on': run_date, 'passed': has_pass}}))
        OVER (PARTITION BY {_FINDING_KEYS} ORDER BY run_date DESC) AS closing
    FROM every_run
)
SELECT {_FINDING_KEYS}, min(run_date) AS opened_on, count(*) AS n_runs, closing['on'] AS closed_on,
    CASE WHEN closing IS NULL THEN 'open' WHEN closing['passed'] THEN 'passed' ELSE 'dropped' END
        AS outcome,
    coalesce(closed_on, DATE '2023-11-30') - opened_on AS days_open,
    bool_or(is_answered) AS answered
FROM with_end WHERE is_open GROUP BY {_FINDING_KEYS}, closing
"""

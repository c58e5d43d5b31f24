"""DuckDB reference queries used to test the tuning jobs."""

from formcheck.operators.uploads_sql import CURRENT_SERVICE
from formcheck.plans.service_sql import CLOSED_YEAR_FINDINGS, SERVICE_CHECK_REPORT

_DISTINCT_SERVICE_ISSUES = r"""(
    SELECT DISTINCT regexp_replace(reporter, '^\d{5} - ', '') AS organization, report_year,
        issue_check_id, true AS raised
    FROM issue_log
)"""

THRESHOLD_SWEEP = f"""
SELECT check_name, threshold_pct, count(*) AS n_checked, count(*) FILTER (fails) AS n_fail,
    count(DISTINCT organization) FILTER (fails) AS n_organizations
FROM (
    SELECT *, abs(if(value_last = 0, value_this, (value_last - value_this) / value_last)) AS change,
        NOT isnan(change) AND change >= threshold_pct / 100 AS fails
    FROM (SELECT *, unnest(range(5, 101, 5)) AS threshold_pct FROM ({SERVICE_CHECK_REPORT}))
    WHERE check_name NOT IN ('RR20F-179', 'annual_vrm', 'vomx')
)
GROUP BY ALL
"""

BACKTEST_CHECKS_AGAINST_ISSUES = f"""
SELECT report_year, check_name, count(*) FILTER (predicted AND flagged) AS n_both,
    count(*) FILTER (predicted AND NOT flagged) AS n_predicted_only,
    count(*) FILTER (NOT predicted AND flagged) AS n_flagged_only,
    count(*) FILTER (NOT predicted AND NOT flagged) AS n_neither,
    n_both / nullif(n_both + n_predicted_only, 0) AS hit_rate,
    n_both / nullif(n_both + n_flagged_only, 0) AS recall
FROM (
    SELECT report_year, check_name, organization, bool_or(check_status = 'fail') AS predicted,
        count(raised) > 0 AS flagged
    FROM ({CLOSED_YEAR_FINDINGS})
    JOIN (
        VALUES ('cost_per_hr', 'RR20F-005'), ('miles_per_veh', 'RR20F-146'),
            ('annual_vrm', 'RR20F-143')
    ) issues(check_name, issue_check_id) USING (check_name)
    LEFT JOIN {_DISTINCT_SERVICE_ISSUES} USING (organization, report_year, issue_check_id)
    GROUP BY ALL
)
GROUP BY report_year, check_name
"""

LEARN_FLAG_THRESHOLDS = f"""
WITH metrics AS (
    FROM (
        SELECT organization_legal_name AS organization, mode_name, fiscal_year AS report_year,
            min(annual_vrm) AS "RR20F-143", min(annual_vrm / vomx) AS "RR20F-146"
        FROM {CURRENT_SERVICE} WHERE annual_vrm > 0 AND vomx > 0 GROUP BY ALL
    ) UNPIVOT (metric FOR issue_check_id IN ("RR20F-143", "RR20F-146"))
),
examples AS (
    SELECT organization, issue_check_id, t.report_year,
        max(abs((l.metric - t.metric) / l.metric)) AS change
    FROM metrics t JOIN metrics l USING (organization, mode_name, issue_check_id)
    WHERE t.report_year IN (2021, 2022) AND l.report_year = t.report_year - 1 GROUP BY ALL
)
SELECT issue_check_id, threshold_pct, count(*) AS n_examples, count(raised) AS n_flagged,
    count(*) FILTER ((change >= threshold_pct / 100) <> (raised IS NOT NULL)) AS n_errors
FROM (SELECT *, unnest(range(1, 101)) AS threshold_pct FROM examples)
LEFT JOIN {_DISTINCT_SERVICE_ISSUES} USING (organization, report_year, issue_check_id)
GROUP BY issue_check_id, threshold_pct
QUALIFY row_number() OVER (PARTITION BY issue_check_id ORDER BY n_errors, threshold_pct) = 1
"""

FREQUENT_ISSUE_SOURCES = """
SELECT reporter, issue_check_id, count(*) AS approx_issues,
    (sum(count(*)) OVER ())::BIGINT AS n_total
FROM issue_log WHERE reporter IS NOT NULL AND issue_check_id IS NOT NULL
GROUP BY reporter, issue_check_id QUALIFY approx_issues * 1000 >= n_total
"""

# Exact baselines for the two sketch-based estimates.
SORTED_YEARLY_CHANGES = f"""
WITH figures AS (
    SELECT organization_legal_name, mode_name, fiscal_year, column_name, min(figure) AS figure
    FROM {CURRENT_SERVICE}
    UNPIVOT (figure FOR column_name IN (annual_vrm, annual_vrh, annual_upt, vomx)) GROUP BY ALL
)
SELECT column_name, t.fiscal_year, list_sort(list(abs((l.figure - t.figure) / l.figure))) AS changes
FROM figures t JOIN figures l USING (organization_legal_name, mode_name, column_name)
WHERE l.fiscal_year = t.fiscal_year - 1 AND l.figure <> 0 GROUP BY ALL
"""

EXACT_FLEET_COUNTS = """
SELECT organization, count(*) AS n_rows, count(DISTINCT vin) AS n_vehicles FROM vehicle_inventory
WHERE vehicle_status = 'Active' AND vin IS NOT NULL GROUP BY ROLLUP (organization)
"""

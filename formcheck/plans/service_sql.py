"""DuckDB reference queries that define the expected output of the service jobs in tests."""

from formcheck.operators.uploads_sql import (
    CURRENT_EXPENSES,
    CURRENT_FINANCIALS,
    CURRENT_SERVICE,
)


def _base_sql(this_year: int, names_must_agree: bool) -> str:
    return f"""
SELECT s.organization_legal_name AS organization,
    coalesce(s.common_name_acronym_dba, e.common_name_acronym_dba, f.common_name_acronym_dba)
        AS common_name,
    s.fiscal_year, s.mode_name, e.operating_capital,
    s.annual_vrm, s.annual_vrh, s.annual_upt, s.sponsored_upt, s.vomx,
    e.total_annual_expenses_by_mode AS expenses, f.fare_revenues
FROM {CURRENT_SERVICE} s
JOIN {CURRENT_EXPENSES} e USING (organization_legal_name, fiscal_year, mode_name)
JOIN {CURRENT_FINANCIALS} f USING (organization_legal_name, fiscal_year, operating_capital)
WHERE s.fiscal_year IN ({this_year}, {this_year - 1})
    AND s.organization_legal_name IN (SELECT organization FROM organizations)
    AND (NOT {names_must_agree} OR s.fiscal_year < {this_year}
        OR (s.common_name_acronym_dba IS NOT DISTINCT FROM e.common_name_acronym_dba
            AND s.common_name_acronym_dba IS NOT DISTINCT FROM f.common_name_acronym_dba))
"""


def _ratios_sql(base_query: str) -> str:
    return f"""
SELECT organization, common_name, fiscal_year, mode_name, annual_vrm, vomx,
    expenses / annual_vrh AS cost_per_hr,
    sum(round(annual_vrm * 100))
        OVER (PARTITION BY organization, common_name, fiscal_year, mode_name)
        / 100 / vomx AS miles_per_veh,
    sum(round(fare_revenues * 100)) OVER (PARTITION BY organization, common_name, fiscal_year)
        / 100 / annual_upt AS fare_rev_per_trip,
    annual_vrm / annual_vrh AS rev_speed,
    annual_upt / annual_vrh AS trips_per_hr
FROM (
    SELECT organization, common_name, fiscal_year, mode_name,
        coalesce(COLUMNS('^(annual_.*|vomx|expenses|fare_revenues)$'), 0)
    FROM ({base_query}) WHERE operating_capital = 'Operating'
)
"""


def _findings_sql(this_year: int, names_must_agree: bool) -> str:
    return f"""
WITH base AS ({_base_sql(this_year, names_must_agree)}),
figures AS (
    SELECT organization, mode_name, fiscal_year, check_name,
        round_even(min(figure) * 100, 0) / 100 AS figure
    FROM ({_ratios_sql("FROM base")}) UNPIVOT (figure FOR check_name IN (
        cost_per_hr, miles_per_veh, fare_rev_per_trip, rev_speed, trips_per_hr, annual_vrm, vomx))
    GROUP BY ALL
),
compared AS (
    SELECT this.organization, this.check_name, this.mode_name,
        this.figure AS t, coalesce(earlier.figure, 0) AS l,
        CASE WHEN l = 0 THEN abs(t) ELSE abs((l - t) / l) END AS change,
        check_name IN ('annual_vrm', 'vomx') AND (abs(t) <= 0.5) <> (abs(l) <= 0.5) AS crossed_zero
    FROM figures this
    LEFT JOIN (FROM figures WHERE fiscal_year < {this_year}) earlier
        USING (organization, mode_name, check_name)
    WHERE this.fiscal_year = {this_year}
        AND this.organization IN (SELECT organization FROM figures WHERE fiscal_year < {this_year})
)
SELECT organization, check_name, mode_name, t AS value_this, l AS value_last,
    CASE WHEN crossed_zero OR (NOT isnan(change) AND change >= threshold::DOUBLE) THEN 'fail'
        ELSE 'pass' END AS check_status,
    if(check_status = 'pass', '', printf(
        '%s of %s ({this_year} = %s, {this_year - 1} = %s) %s', check_name, mode_name,
        if(isnan(t) OR t = 0, abs(t), t)::TEXT, if(isnan(l) OR l = 0, abs(l), l)::TEXT,
        CASE WHEN crossed_zero OR l = 0 THEN 'is zero in only one year. Explain why.'
            WHEN isinf(change) THEN 'divides by zero this year. Correct the figures or explain.'
            ELSE printf('moved by %.1f%%; %.0f%% or more needs an explanation.',
                round_even(change * 1000, 0) / 10, threshold * 100) END
    )) AS description
FROM compared
LEFT JOIN (
    VALUES ('cost_per_hr', 0.30), ('miles_per_veh', 0.20), ('fare_rev_per_trip', 0.25),
        ('rev_speed', 0.15), ('trips_per_hr', 0.30), ('annual_vrm', 0.30)
) thresholds(check_name, threshold) USING (check_name)
UNION ALL
SELECT organization, 'RR20F-179', '', NULL, NULL,
    if(bool_or(annual_vrm + annual_vrh + annual_upt + vomx IS NULL), 'fail', 'pass') AS status,
    if(status = 'pass', '',
        'Miles, hours, trips or peak vehicles are blank for a mode. Fill them in and resubmit.')
FROM base GROUP BY organization
"""


SERVICE_BASE = _base_sql(2023, names_must_agree=True)

SERVICE_RATIOS = _ratios_sql(SERVICE_BASE)

SERVICE_CHECK_REPORT = _findings_sql(2023, names_must_agree=True)

CLOSED_YEAR_FINDINGS = f"""
SELECT 2021::BIGINT AS report_year, * FROM ({_findings_sql(2021, names_must_agree=False)})
UNION ALL
SELECT 2022, * FROM ({_findings_sql(2022, names_must_agree=False)})
"""

MISSING_SERVICE_BY_MODE = f"""
SELECT organization_legal_name AS organization, mode_name,
    list_filter([
        if(count(annual_vrm) < count(*), 'annual_vrm', NULL),
        if(count(annual_vrh) < count(*), 'annual_vrh', NULL),
        if(count(annual_upt) < count(*), 'annual_upt', NULL),
        if(count(sponsored_upt) < count(*), 'sponsored_upt', NULL),
        if(count(vomx) < count(*), 'vomx', NULL)
    ], lambda name: name IS NOT NULL) AS missing_columns,
    if(len(missing_columns) > 0, 'fail', 'pass') AS check_status
FROM {CURRENT_SERVICE} WHERE fiscal_year = 2023
GROUP BY organization_legal_name, mode_name
"""

SERVICE_JOIN_DROPOUTS = f"""
WITH s AS (FROM {CURRENT_SERVICE} WHERE fiscal_year = 2023),
e AS (FROM {CURRENT_EXPENSES} WHERE fiscal_year = 2023 AND operating_capital = 'Operating'),
f AS (FROM {CURRENT_FINANCIALS} WHERE fiscal_year = 2023 AND operating_capital = 'Operating'),
lines AS (
    SELECT s.organization_legal_name AS name, s.mode_name,
        count(e.mode_name) AS n_expenses, count(f.fiscal_year) AS n_financials,
        bool_or(s.common_name_acronym_dba IS NOT DISTINCT FROM e.common_name_acronym_dba
            AND s.common_name_acronym_dba IS NOT DISTINCT FROM f.common_name_acronym_dba) AS agree
    FROM s
    LEFT JOIN e USING (organization_legal_name, mode_name)
    LEFT JOIN f USING (organization_legal_name)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT name AS organization, mode_name,
        CASE WHEN name NOT IN (SELECT organization FROM organizations) THEN
                if(name IN (SELECT regexp_replace(organization, '^ +| +$', '', 'g')
                    FROM organizations), 'listed_with_spaces', 'not_listed')
            WHEN n_expenses = 0 THEN 'no_expenses'
            WHEN n_financials = 0 THEN 'no_financials'
            WHEN NOT agree THEN 'common_name_differs' END AS reason
    FROM lines
) WHERE reason IS NOT NULL
"""

CUSTOM_RATIO = f"""
SELECT organization_legal_name AS organization, fiscal_year, mode_name,
    avg(round(total_annual_expenses_by_mode * 100)) / 100 AS numerator,
    avg(round(annual_upt * 100)) / 100 AS denominator,
    numerator / denominator AS cost_per_trip
FROM {CURRENT_SERVICE} s
JOIN {CURRENT_EXPENSES} e USING (organization_legal_name, fiscal_year, mode_name)
WHERE operating_capital = 'Operating'
GROUP BY organization_legal_name, fiscal_year, mode_name
"""

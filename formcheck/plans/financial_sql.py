"""DuckDB reference queries that define the expected output of the financial jobs in tests."""

from formcheck.operators.uploads_sql import CURRENT_FINANCIALS

_FUNDING_TOTALS = f"""(
    SELECT organization_legal_name AS organization, fiscal_year, column_name,
        round_even(sum(DISTINCT round(coalesce(amount, 0) * 100)) / 100, 0)::BIGINT AS amount
    FROM {CURRENT_FINANCIALS} UNPIVOT INCLUDE NULLS (amount FOR column_name IN (
        fta_formula_grants_for_rural_areas_5311, other_directly_generated_funds, fare_revenues))
    GROUP BY ALL
)"""

FINANCIAL_CHECK_REPORT = f"""
WITH sides AS (
    SELECT organization_legal_name AS organization, operating_capital AS side,
        min(coalesce(total_annual_revenues_expended, 0)) AS revenues,
        min(coalesce(total_annual_expenses_by_mode, 0)) AS expenses,
        min(round(100 * list_sum([0, other_directly_generated_funds, local_funds, state_funds,
            fta_formula_grants_for_rural_areas_5311, other_federal_funds])) / 100) AS sources
    FROM {CURRENT_FINANCIALS} WHERE fiscal_year = 2023 GROUP BY ALL
),
fleets AS (
    SELECT organization,
        count(*) FILTER (year(in_service_date) = 2023 AND ownership_type LIKE '%OOPA%') AS n_new
    FROM (SELECT DISTINCT * FROM vehicle_inventory) GROUP BY ALL
)
SELECT organization, column_name AS check_name,
    a.amount::DOUBLE AS value_a, b.amount::DOUBLE AS value_b,
    CASE WHEN value_a <> 0 AND abs(value_a) = abs(value_b) THEN 'fail'
        WHEN column_name <> 'other_directly_generated_funds' AND (value_a = 0) <> (value_b = 0)
            THEN 'fail'
        ELSE 'pass' END AS check_status,
    printf(CASE WHEN check_status = 'pass' THEN ''
        WHEN 0 IN (value_a, value_b)
            THEN 'The amount went from or to zero (2023 = %d, 2022 = %d). Explain why.'
        ELSE 'The amount is unchanged (2023 = %d, 2022 = %d). Confirm that it is no copy.'
    END, a.amount, b.amount) AS description
FROM {_FUNDING_TOTALS} a JOIN {_FUNDING_TOTALS} b USING (organization, column_name)
WHERE a.fiscal_year = 2023 AND b.fiscal_year = 2022
UNION ALL
SELECT organization, 'RR20F-001OA', round_even(revenues, 0) AS a, round_even(expenses, 0) AS b,
    if(a = b, 'pass', 'fail'),
    if(a = b, '', printf(
        'Operating revenues expended are $%d, but expenses are $%d.', a::BIGINT, b::BIGINT))
FROM sides WHERE side = 'Operating'
UNION ALL
SELECT organization, 'RR20F-001C', round_even(expenses, 0) AS a, round_even(sources, 0) AS b,
    if(a = b, 'pass', 'fail'),
    if(a = b, '', printf(
        'Capital expenses are $%d, but their sources add up to $%d.', a::BIGINT, b::BIGINT))
FROM sides WHERE side = 'Capital'
UNION ALL
SELECT organization, 'RR20F-182', n_new, expenses,
    CASE WHEN n_new = 0 THEN 'warning' WHEN expenses = 0 THEN 'fail' ELSE 'pass' END,
    CASE WHEN n_new = 0 THEN '0 vehicles were bought, with $' || expenses || ' of capital spent.'
        WHEN expenses = 0 THEN 'Vehicles bought: ' || n_new || ', but capital expenses are $0.0.'
        ELSE '' END
FROM sides JOIN fleets USING (organization) WHERE side = 'Capital'
"""

NO_RURAL_GRANT_CHECK = f"""
SELECT organization, amount AS grant_amount, if(amount = 0, 'fail', 'pass') AS check_status
FROM {_FUNDING_TOTALS}
WHERE fiscal_year = 2023 AND column_name = 'fta_formula_grants_for_rural_areas_5311'
"""

ROUNDED_THOUSAND_CHECK = f"""
SELECT organization, column_name, amount,
    if(amount <> 0 AND amount % 1000 = 0, 'fail', 'pass') AS check_status
FROM {_FUNDING_TOTALS} WHERE fiscal_year = 2023
"""

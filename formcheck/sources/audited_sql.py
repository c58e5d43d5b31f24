"""DuckDB reference query used to test the A-10 load audit."""

AUDIT_AND_PUBLISH_LOADS = """
WITH loads AS (
    SELECT report_year, count(*) AS n_rows, count(agency) AS n_named, min(total_facilities) AS low,
        coalesce(sum(round(100 * total_facilities)::BIGINT), 0) AS total,
        coalesce(sum(list_sum([round(100 * part)::BIGINT FOR part IN [
            under_200_vehicles, from_200_to_300_vehicles, over_300_vehicles,
            heavy_maintenance_facilities
        ]])), 0) AS parts
    FROM a10_facilities GROUP BY ALL
),
verdicts(report_year, rule_name, observed, check_status, n_rows) AS (
    SELECT report_year, 'sum_is_whole', total / 100, if(total % 100 = 0, 'pass', 'warning'), n_rows
    FROM loads
    UNION ALL
    SELECT report_year, 'none_negative', low, if(low >= 0, 'pass', 'fail'), n_rows FROM loads
    UNION ALL
    SELECT report_year, 'parts_match_total', parts / nullif(total, 0),
        if(total <> 0 AND 20 * abs(parts - total) <= abs(total), 'pass', 'fail'), n_rows
    FROM loads
    UNION ALL
    SELECT report_year, 'agency_filled', n_named / n_rows,
        if(100 * n_named >= 98 * n_rows, 'pass', 'fail'), n_rows
    FROM loads
)
SELECT *, if(bool_or(check_status = 'fail') OVER (PARTITION BY report_year), 0, n_rows)
    AS n_published
FROM verdicts
"""

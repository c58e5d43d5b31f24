"""DuckDB reference queries that define the expected output of the facility jobs in tests."""

_LABELED = """(
    SELECT *, list_filter([
        if(do_owned = 0, NULL, 'do_owned'),
        if(do_leased_public = 0, NULL, 'do_leased_public'),
        if(do_leased_private = 0, NULL, 'do_leased_private'),
        if(pt_owned = 0, NULL, 'pt_owned'),
        if(pt_leased_public = 0, NULL, 'pt_leased_public'),
        if(pt_leased_private = 0, NULL, 'pt_leased_private')
    ], lambda name: name IS NOT NULL) AS held,
    coalesce(array_to_string(held, ','), '') AS ownerships
    FROM a10_facilities
)"""

CLEAN_FACILITIES = f"""
SELECT row_id, agency, city, state_code, organization_type, reporter_type, report_year, mode_code,
    tos, ownerships, under_200_vehicles, from_200_to_300_vehicles, over_300_vehicles,
    heavy_maintenance_facilities, total_facilities
FROM {_LABELED}
WHERE (report_year = 2021 AND len(held) = 1) OR (report_year = 2020 AND len(held) <= 1)
"""

FACILITY_CHECK_REPORT = f"""
WITH yearly AS (
    SELECT agency AS organization, report_year,
        round_even(sum(round(coalesce(total_facilities, 0) * 100)) / 100, 0)::BIGINT AS total,
        round_even(sum(round(100 * list_sum(
            [0, under_200_vehicles, from_200_to_300_vehicles, over_300_vehicles]
        ))) / 100, 0)::BIGINT AS general
    FROM ({CLEAN_FACILITIES}) WHERE agency IS NOT NULL GROUP BY ALL
),
agencies AS (
    SELECT organization, coalesce(a.total, 0) AS t, coalesce(a.general, 0) AS g, b.general AS l,
        a.total + b.total IS NOT NULL AS in_both_years
    FROM (FROM yearly WHERE report_year = 2021) a
    FULL JOIN (FROM yearly WHERE report_year = 2020) b USING (organization)
)
SELECT organization, 'Whole Number Facilities' AS check_name, t AS value_this,
    NULL::BIGINT AS value_last, 'pass' AS check_status, '' AS description
FROM agencies
UNION ALL
SELECT organization, 'Non-zero Facilities', t, NULL, if(t = 0, 'fail', 'pass'),
    if(t = 0, 'Total Facilities: 0. Explain where vehicles are kept up.', '')
FROM agencies
UNION ALL
SELECT organization,
    CASE WHEN g > 1 THEN 'Multiple ' WHEN g = 0 THEN 'Non-zero ' ELSE '' END
        || 'Gen Purpose Facilities',
    g, NULL, if(g > 1 OR g = 0, 'fail', 'pass'),
    if(g > 1 OR g = 0, 'Gen Purpose Facilities: ' || g || '. One is usual. Confirm the number.', '')
FROM agencies
UNION ALL
SELECT organization, 'Comparison to last yr: Gen Purpose Facilities', g, l,
    if(g = l, 'pass', 'fail'), if(g = l, '', printf(
        '%d in 2021, %d in 2020 (Gen Purpose Facilities). Explain why the number changed.', g, l))
FROM agencies WHERE in_both_years
"""

FACILITIES_WHOLE_STRICT = """
SELECT organization, n_rows, hundredths / 100 AS total_facilities,
    if(hundredths % 100 = 0, 'pass', 'fail') AS check_status
FROM (
    SELECT agency AS organization, count(*) AS n_rows,
        sum(round(coalesce(total_facilities, 0) * 100)) AS hundredths
    FROM a10_facilities WHERE report_year = 2021 AND agency IS NOT NULL GROUP BY ALL
)
"""

OWNERSHIP_COUNT_DISTRIBUTION = f"""
SELECT DISTINCT report_year, ownerships, len(held) AS own_type_count,
    count(*) OVER (PARTITION BY report_year, ownerships) AS n_rows,
    count(*) OVER (PARTITION BY report_year, len(held)) AS n_rows_same_count
FROM {_LABELED}
"""

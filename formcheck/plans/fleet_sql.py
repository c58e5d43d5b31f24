"""DuckDB reference queries that define the expected output of the fleet jobs in tests."""

from formcheck.operators.uploads_sql import (
    CURRENT_A30,
    CURRENT_INVENTORY,
    CURRENT_SERVICE,
)

_FLEETS = f"""
WITH form AS (SELECT DISTINCT organization, vin FROM {CURRENT_A30}),
held AS {CURRENT_INVENTORY},
active AS (FROM held WHERE vehicle_status = 'Active')
"""

FLEET_CHECK_REPORT = f"""{_FLEETS}
SELECT *,
    CASE WHEN n_a30_vehicles > n_active_inventory THEN 'warning'
        WHEN n_rr20_voms > n_a30_vehicles THEN 'fail' ELSE 'pass' END AS check_result,
    CASE check_result WHEN 'warning' THEN 'The A-30 form lists more vehicles than are active.'
        WHEN 'fail' THEN 'More vehicles run at peak than the A-30 form lists.'
        ELSE 'The three counts are consistent.' END AS description
FROM (
    SELECT organization, n_a30_vehicles, n_rr20_voms, coalesce(n_active, 0) AS n_active_inventory
    FROM (SELECT organization, count(vin) AS n_a30_vehicles FROM form GROUP BY ALL)
    JOIN (
        SELECT organization_legal_name AS organization,
            round_even(sum(round(coalesce(vomx, 0) * 100)) / 100, 0)::BIGINT AS n_rr20_voms
        FROM {CURRENT_SERVICE} WHERE fiscal_year = 2023 GROUP BY ALL
    ) USING (organization)
    LEFT JOIN (
        SELECT organization, count(DISTINCT vin) AS n_active FROM active GROUP BY ALL
    ) USING (organization)
)
"""

VIN_CHECKLIST = f"""{_FLEETS}
SELECT organization, vin, if(count(active.vin) > 0, 'Y', 'N') AS check_status,
    CASE WHEN count(active.vin) > 0 THEN 'Active in the inventory.'
        WHEN vin IS NULL THEN 'Reported without a VIN.'
        WHEN count(held.vin) > 0 THEN 'In the inventory, but not active.'
        ELSE 'Not in this organization''s inventory.' END AS description
FROM form LEFT JOIN held USING (organization, vin) LEFT JOIN active USING (organization, vin)
GROUP BY organization, vin
"""

VIN_MISMATCHES = f"SELECT * FROM ({VIN_CHECKLIST}) WHERE check_status = 'N'"

UNREPORTED_ACTIVE_VEHICLES = f"""{_FLEETS}
SELECT organization, vin, min(in_service_date) AS in_service_date
FROM active ANTI JOIN form USING (organization, vin)
WHERE vin IS NOT NULL AND organization IN (SELECT organization FROM form)
GROUP BY ALL
"""

VIN_MISMATCH_REASONS = f"""{_FLEETS},
unmatched AS (
    SELECT organization, vin,
        (SELECT count(DISTINCT h.organization) FROM held h
            WHERE h.vin = f.vin AND h.organization <> f.organization) AS n_other_organizations
    FROM form f ANTI JOIN active USING (organization, vin) WHERE vin IS NOT NULL
)
SELECT organization, vin,
    CASE WHEN EXISTS (FROM held h WHERE h.organization = u.organization AND h.vin = u.vin)
            THEN 'not_active'
        WHEN EXISTS (FROM held h WHERE h.organization = u.organization
            AND upper(trim(h.vin, ' ')) = upper(trim(u.vin, ' '))) THEN 'spelling'
        WHEN n_other_organizations > 0 THEN 'other_organization'
        WHEN organization NOT IN (SELECT organization FROM held) THEN 'no_inventory'
        ELSE 'unknown' END AS reason,
    n_other_organizations
FROM unmatched u
"""

VIN_TYPO_CANDIDATES = f"""{_FLEETS}
SELECT DISTINCT organization, u.vin, a.vin AS candidate_vin,
    EXISTS (FROM form f WHERE f.organization = a.organization AND f.vin = a.vin) AS already_reported
FROM (FROM form ANTI JOIN held USING (organization, vin)) u
JOIN active a USING (organization)
WHERE levenshtein(u.vin, a.vin) = 1
"""

INVENTORY_CHANGES = """
WITH uploads AS (
    SELECT organization, list(DISTINCT date_uploaded ORDER BY date_uploaded DESC) AS days
    FROM vehicle_inventory GROUP BY ALL
),
states AS (
    SELECT organization, vin, days[2] AS old_upload, days[1] AS new_upload, date_uploaded,
        bool_or(coalesce(vehicle_status = 'Active', false)) AS active
    FROM vehicle_inventory JOIN uploads USING (organization)
    WHERE vin IS NOT NULL AND len(days) > 1 GROUP BY ALL
)
SELECT organization, vin, old_upload, new_upload,
    CASE WHEN o.active IS NULL THEN 'added' WHEN n.active IS NULL THEN 'removed'
        WHEN n.active THEN 'activated' ELSE 'deactivated' END AS change_kind
FROM (FROM states WHERE date_uploaded = old_upload) o
FULL JOIN (FROM states WHERE date_uploaded = new_upload) n
    USING (organization, vin, old_upload, new_upload)
WHERE o.active IS DISTINCT FROM n.active
"""

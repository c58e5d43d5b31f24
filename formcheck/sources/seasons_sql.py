"""DuckDB reference query that defines the expected output of ``close_reporting_year``."""

from formcheck.sources.seasons import YEARLY_TABLES

_UPLOAD_SUMMARY_TEMPLATE = """
SELECT '{table}' AS table_name, upload.organization_legal_name AS organization,
    upload.fiscal_year AS fiscal_year, count(*) AS n_given,
    count(*) FILTER (NOT is_closed) + count(DISTINCT upload) FILTER (is_closed AND is_final)
        AS n_kept,
    count(*) FILTER (is_closed AND NOT is_final) AS n_archived,
    max(upload.date_uploaded) AS final_upload
FROM (
    SELECT upload, fiscal_year = 2023 AS is_closed,
        date_uploaded IS NOT DISTINCT FROM
            max(date_uploaded) OVER (PARTITION BY organization_legal_name, fiscal_year) AS is_final
    FROM {table} AS upload
)
GROUP BY ALL
"""

CLOSE_REPORTING_YEAR = "UNION ALL".join(
    _UPLOAD_SUMMARY_TEMPLATE.format(table=table) for table in YEARLY_TABLES
)

"""DuckDB reference SQL for the worksheet tables with schema evolution."""

from formcheck.sources.workbooks_sql import (
    CASTABLE_TYPES,
    DECLARED_COLUMNS,
    SHEET_COLUMNS,
    dated_sheets,
)

EVOLVE_FORM_TABLES = f"""
WITH loaded AS (
    SELECT sheet_id, sheet_name, 1::BIGINT AS load_no FROM landed_sheets
    WHERE file_name = 'Annual_Report_Rural_2022.xlsx'
    UNION ALL
    SELECT sheet_id, sheet_name, if(file_date < DATE '2023-11-13', 2, 3)
    FROM {dated_sheets("Annual_Report_Rural_2023", newest_only=False)}
),
table_columns AS (
    SELECT sheet_name, column_name, coalesce(declared_type, 'string') AS data_type,
        min(load_no) AS first_load
    FROM loaded JOIN {SHEET_COLUMNS} USING (sheet_id)
    LEFT JOIN {DECLARED_COLUMNS} USING (sheet_id, column_name)
    WHERE column_name <> '' GROUP BY ALL
),
table_cells AS (
    SELECT *, cells[heading_no] AS cell,
        CASE WHEN NOT list_contains({CASTABLE_TYPES}, data_type) THEN NULL
            WHEN data_type = 'bigint' THEN try_cast(cell AS BIGINT)::VARCHAR
            WHEN data_type = 'double' AND try_cast(cell AS DOUBLE) = 0 THEN '0'
            WHEN data_type = 'double' THEN try_cast(cell AS DOUBLE)::VARCHAR
            ELSE cell END AS value
    FROM landed_rows JOIN loaded USING (sheet_id) JOIN table_columns USING (sheet_name)
    LEFT JOIN {SHEET_COLUMNS} USING (sheet_id, column_name)
    WHERE list_count(cells) > 0
)
SELECT sheet_name, load_no, column_name, data_type, first_load, count(*) AS n_rows,
    count(*) - count(value) AS n_null, count(DISTINCT value) AS n_distinct
FROM table_cells GROUP BY ALL
"""

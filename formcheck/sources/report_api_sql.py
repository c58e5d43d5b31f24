"""DuckDB reference queries that define the expected output of the report jobs in tests."""

VALID_PULLS = r"""(
    SELECT pull_id, pulled_at, doc, (doc ->> 'ReportId')::BIGINT AS report_id,
        doc ->> 'Organization' AS organization, doc ->> 'ReportPeriod' AS report_period,
        doc ->> 'ReportStatus' AS report_status, doc ->> 'ReportLastModifiedDate' AS modified,
        if(regexp_full_match(modified, '\d\d?/\d\d?/\d{4} \d\d?:\d\d:\d\d [AP]M'),
            try_strptime(modified, '%m/%d/%Y %I:%M:%S %p'), NULL) AS last_modified
    FROM (SELECT *, try_cast(report_json AS JSON) AS doc FROM api_reports)
    WHERE json_type(doc) = 'OBJECT'
)"""

_CELLS = f"""(
    SELECT pull_id, report_period, table_name, line_no, column_name, line -> column_name AS cell
    FROM (
        SELECT *, unnest(json_keys(line)) AS column_name
        FROM (
            SELECT pull_id, report_period, table_name,
                unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM (
                SELECT *, json_extract(doc -> table_name, '$.Data[*]') AS lines
                FROM (SELECT *, unnest(json_keys(doc)) AS table_name FROM {VALID_PULLS})
            )
        )
    )
)"""

LOAD_API_REPORTS = f"""
SELECT pull_id, report_id, organization, report_period, report_status, last_modified,
    doc ->> '$.Submitter.Desk' AS submitter_desk,
    doc ->> '$.Submitter.Office.City' AS submitter_office_city,
    (doc ->> '$.Submitter.Office.District')::BIGINT AS submitter_office_district
FROM {VALID_PULLS}
"""

API_REPORT_INVENTORY = f"""
SELECT pull_id, report_id, organization, report_period, report_status,
    strftime(local_time, '%Y-%m-%dT%H:%M:%S')
        || printf('-%02d:00', date_diff('hour', local_time, last_modified)) AS last_modified,
    json_array_length(doc ->> '$.ReportingRR20_Rural.Data')::BIGINT AS rr20_rural_rows,
    json_array_length(doc ->> '$.ReportingRR20_Intercity.Data')::BIGINT AS rr20_intercity_rows,
    json_array_length(doc ->> '$.ReportingRR20_Urban_Tribal.Data')::BIGINT AS rr20_urban_tribal_rows
FROM (
    SELECT *, timezone('America/Los_Angeles', timezone('UTC', last_modified)) AS local_time
    FROM {VALID_PULLS}
)
"""

API_FEED_ROWS = f"""
SELECT pull_id, line_no, report_id, organization, (line ->> 'Id')::BIGINT AS line_id,
    line ->> '$.Mode.Text' AS mode_text, line ->> '$.Type.Text' AS type_text,
    line ->> 'FeedName' AS feed_name, line ->> 'Notes' AS notes
FROM (
    SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, json_extract(doc, '$.ReportingP50.Data[*]') AS lines FROM {VALID_PULLS})
)
"""

API_UNNEST_ALL_TABLES = f"""
SELECT pull_id, table_name, line_no, column_name,
    if(json_type(plain) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), (plain ->> '$')::DOUBLE, NULL)
        AS number_value,
    if(json_type(plain) IN ('VARCHAR', 'BOOLEAN'), plain ->> '$', NULL) AS text_value
FROM (
    SELECT *, if(json_type(cell) = 'OBJECT', json_extract(cell, 'Text'), cell) AS plain
    FROM {_CELLS}
)
"""

API_SCHEMA_DRIFT = f"""
SELECT lower(table_name) || '_data' AS table_name, column_name,
    count(*) FILTER (report_period = '2022') AS n_rows_2022,
    count(*) FILTER (report_period = '2023') AS n_rows_2023,
    CASE WHEN n_rows_2022 = 0 THEN 'added' WHEN n_rows_2023 = 0 THEN 'dropped' ELSE 'kept' END
        AS drift
FROM {_CELLS} WHERE report_period IN ('2022', '2023') GROUP BY 1, 2
"""

API_REPORT_UPSERT = f"""
SELECT report_id, pull_id, organization, report_period, report_status, last_modified,
    count(*) OVER (PARTITION BY report_id) AS n_pulls
FROM {VALID_PULLS} WHERE report_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY report_id ORDER BY last_modified DESC NULLS LAST, pulled_at DESC, pull_id DESC)
"""

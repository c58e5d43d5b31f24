"""DuckDB reference queries that define the expected output of the issue jobs in tests."""

_MESSAGES = r"""(
    SELECT *, regexp_replace(description, '\{[^[:space:]]*\}', '{}', 'g') AS descr_novalue,
        regexp_replace(description, '\{.*\}', '{}', 'g') AS descr_stripped,
        regexp_extract_all(description, '\{([^[:space:]]*)\}', 1) AS tokens,
        len(string_split(comment_history, 'GMT')) - 1 AS n_comments
    FROM issue_log
)"""

_PERCENT = "round_even({} / nullif({}, 0) * 100 * 100, 0) / 100"

_NUMBER = (
    r"if(regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?'), try_cast({0} AS DOUBLE), NULL)"
)

_YEARLY_COUNTS = """
SELECT {}, nullif(count(*) FILTER (report_year = 2020), 0) AS n_2020,
    nullif(count(*) FILTER (report_year = 2021), 0) AS n_2021,
    nullif(count(*) FILTER (report_year = 2022), 0) AS n_2022, count(*) AS total
FROM issue_log WHERE issue_check_id IS NOT NULL AND report_year BETWEEN 2020 AND 2022 GROUP BY ALL
"""

_REPORT_CHECKS = """(
    SELECT DISTINCT reporter, report_year, issue_check_id FROM issue_log
    WHERE reporter IS NOT NULL AND issue_check_id IS NOT NULL
)"""


def _message_ranking_sql(template_col: str) -> str:
    return f"""
SELECT row_number() OVER ranking AS rank_no, *,
    {_PERCENT.format("n", "sum(n) OVER ()")} AS pct_total,
    {_PERCENT.format("sum(n) OVER ranking", "sum(n) OVER ()")} AS cumulative_pct
FROM (
    SELECT issue_check_id, {template_col} AS template, count(*) AS n FROM {_MESSAGES}
    WHERE issue_check_id IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY n DESC, issue_check_id, template NULLS LAST)
"""


def _value_ranges_sql(group_keys: str, value_expr: str, condition: str = "true") -> str:
    return f"""
SELECT {group_keys}, count(*) AS n_issues, count(*) - count(amount) AS n_missing,
    if(n_missing = 0, min(amount), NULL) AS min_value,
    if(n_missing = 0, max(amount), NULL) AS max_value,
    if(n_missing = 0, min(abs(amount)), NULL) AS min_absolute,
    if(n_missing = 0, max(abs(amount)), NULL) AS max_absolute
FROM (SELECT *, tokens[1] AS category, {value_expr} AS amount FROM {_MESSAGES})
WHERE issue_check_id IS NOT NULL AND {condition} GROUP BY {group_keys}
"""


ISSUE_ANALYSIS_REPORT = f"""
SELECT *, if(rank_no <= 21 OR rank_no IN (48, 64), 'yes', 'no') AS prioritized
FROM ({_message_ranking_sql("descr_stripped")})
"""

ISSUE_TALLY_WITH_MODE_DETAIL = _message_ranking_sql("descr_novalue")

ISSUES_PER_YEAR = "SELECT report_year, count(*) AS n FROM issue_log GROUP BY ALL"

ISSUE_SHARE_BY_YEAR = f"""
WITH checks AS (
    SELECT issue_check_id, count(*) AS total_issues,
        {_PERCENT.format("count(*)", "sum(count(*)) OVER ()")} AS pct_total
    FROM issue_log WHERE issue_check_id IS NOT NULL GROUP BY issue_check_id
)
SELECT * FROM (SELECT issue_check_id, report_year, count(*) AS n FROM issue_log GROUP BY ALL)
JOIN (
    SELECT *, round(sum(pct_total) OVER (ORDER BY pct_total DESC, issue_check_id), 2)
        AS cumulative_pct
    FROM checks
) USING (issue_check_id)
"""

ISSUES_BY_CHECK_AND_YEAR = _YEARLY_COUNTS.format("issue_check_id")

ISSUES_BY_REPORTER = f"""
SELECT *, round_even(
    sum(total) OVER (ORDER BY total DESC, reporter NULLS LAST) / sum(total) OVER () * 100 * 10, 0
) / 10 AS cumulative_pct
FROM ({_YEARLY_COUNTS.format("reporter")})
"""

ISSUES_BY_AGENCY_LONG = rf"""
SELECT reporter, unnest([2020, 2021, 2022]::BIGINT[]) AS report_year,
    regexp_replace(reporter, '\d\d\d\d\d - ', '') AS agency,
    unnest([coalesce(n_2020, 0), coalesce(n_2021, 0), coalesce(n_2022, 0)]) AS n, total,
    row_number() OVER (ORDER BY total DESC, reporter NULLS LAST) AS rank_no
FROM ({_YEARLY_COUNTS.format("reporter")})
"""

CONDENSE_ISSUE_DESCRIPTIONS = f"""
SELECT issue_id, descr_novalue, descr_stripped, tokens, n_comments FROM {_MESSAGES}
"""

COMMENT_TRAIL = f"""
SELECT row_number() OVER ranking AS rank_no, *,
    {_PERCENT.format("freq", "sum(freq) OVER ()")} AS pct_of_issues,
    {_PERCENT.format("n_comments", "sum(n_comments) OVER ()")} AS pct_of_comments,
    {_PERCENT.format("sum(freq) OVER ranking", "sum(freq) OVER ()")} AS cumpct_issues,
    {_PERCENT.format("sum(n_comments) OVER ranking", "sum(n_comments) OVER ()")} AS cumpct_comments
FROM (
    SELECT n_comments, issue_check_id, descr_stripped AS template, count(*) AS freq
    FROM {_MESSAGES} WHERE comment_history IS NOT NULL GROUP BY ALL
)
WINDOW ranking AS (ORDER BY n_comments DESC, issue_check_id NULLS LAST, template NULLS LAST)
"""

ISSUE_CHANGE_RANGE = _value_ranges_sql(
    "issue_check_id",
    f"nullif({_NUMBER.format('tokens[1]')} / {_NUMBER.format('tokens[2]')} - 1, 'NaN'::DOUBLE)",
)

ISSUE_NUMBER_RANGE = _value_ranges_sql(
    "issue_check_id", _NUMBER.format("regexp_replace(tokens[1], ',', '')")
)

ISSUE_CATEGORY_RANGE = _value_ranges_sql(
    "issue_check_id, category",
    _NUMBER.format("regexp_replace(tokens[2], ',', '')"),
    "len(tokens) >= 2 AND regexp_full_match(category, '[A-Za-z]+')",
)

RECURRING_ISSUES = f"""
WITH years AS {_REPORT_CHECKS},
following AS (SELECT * REPLACE (report_year + 1 AS report_year) FROM years),
preceding AS (SELECT * REPLACE (report_year - 1 AS report_year) FROM years),
streaks AS (
    SELECT reporter, issue_check_id, a.report_year AS first_year, min(b.report_year) AS last_year
    FROM (FROM years EXCEPT FROM following) a
    JOIN (FROM years EXCEPT FROM preceding) b USING (reporter, issue_check_id)
    WHERE b.report_year >= a.report_year GROUP BY ALL
)
SELECT reporter, issue_check_id, first_year, last_year, last_year - first_year + 1 AS n_years,
    count(*) AS n_issues
FROM streaks JOIN issue_log USING (reporter, issue_check_id)
WHERE last_year > first_year AND report_year BETWEEN first_year AND last_year GROUP BY ALL
"""

ISSUE_RESOLUTION_TIME = r"""
WITH comments AS (
    SELECT issue_id, issue_check_id, report_year,
        try_strptime(line[:16], '%Y-%m-%d %H:%M') AS written_at
    FROM (SELECT *, unnest(string_split(comment_history, chr(10))) AS line FROM issue_log)
    WHERE issue_check_id IS NOT NULL AND regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d GMT')
)
SELECT issue_check_id, report_year, count(*) AS n_issues, sum(n)::BIGINT AS n_comments,
    avg(minutes) AS mean_minutes, median(minutes) AS median_minutes, max(minutes) AS max_minutes
FROM (
    SELECT issue_id, issue_check_id, report_year, count(*) AS n,
        date_diff('minute', min(written_at), max(written_at)) AS minutes
    FROM comments WHERE written_at IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""

ISSUE_COOCCURRENCE = f"""
WITH fired AS (SELECT *, count(*) OVER (PARTITION BY issue_check_id) AS n FROM {_REPORT_CHECKS})
SELECT a.issue_check_id AS check_a, b.issue_check_id AS check_b, count(*) AS n_both,
    a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT (reporter, report_year)) FROM fired) / (a.n * b.n) AS lift
FROM fired a JOIN fired b USING (reporter, report_year)
WHERE a.issue_check_id < b.issue_check_id GROUP BY check_a, check_b, a.n, b.n
"""

"""Analysis of the issues that the regulator raised in past years.

Helps prioritize checks to run before submitting a report by finding which fire most often, which
take longest to resolve, and which values trigger them. Each description is a fixed message with
the offending values in braces, so removing those values gives its message template.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    nanvl,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rint,
    size,
    sort_array,
    struct,
    substring_index,
    when,
)

from formcheck.functions.arithmetic import divide, percentage
from formcheck.operators.ranking import rank_with_totals
from formcheck.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, new_run_folder
from formcheck.sources.forms import ISSUE_YEARS

# A braced value without spaces, such as {81.25}. Modes such as {DR - DO} do not match.
BRACED_TOKEN = r"\{(\S*)\}"
# Capture the braces around a token, or the first and last brace of a line. Group 3 consumes an
# unclosed brace and the text after it, to avoid rescanning that text for each later opening brace.
TOKEN_BRACES = r"(\{)\S*(\})|(\{\S*+)"
LINE_BRACES = r"(\{)[^\n]*(\})|(\{[^\n]*+)"
BRACED_OR_UNCLOSED_TOKEN = r"(\{\S*\})|\{\S*+"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
REPORTER_CODE = r"[0-9]{5} - "
# Every comment starts with a GMT timestamp.
COMMENT_MARKER = "GMT"
COMMENT_TIME = r"(?:^|\n)([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}) GMT"

# The 21 most frequent messages, and two rarer ones picked for their long comment trails.
PRIORITIZED_RANKS = (*range(1, 22), 48, 64)


def issue_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = ISSUE_YEARS,
    prioritized_ranks: Sequence[int] = PRIORITIZED_RANKS,
) -> DataFrame:
    """Write all analysis tables and return the ranked messages with a ``prioritized`` flag."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "issue_analysis_report")
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    issues = issues.filter(col("report_year").isin(*years))

    def write_csv(name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").options(**CSV_OPTIONS).csv(
            f"{output_dir}/issue_analysis_report/{name}"
        )

    def write_counts() -> None:
        counts = (
            issues.groupBy("report_year", "issue_check_id", "reporter")
            .count()
            .checkpoint()
        )
        issue_count = col("count")
        per_year = counts.groupBy("report_year").agg(F.sum(issue_count).alias("n"))
        per_check = yearly_counts(counts, "issue_check_id", years, issue_count)
        per_reporter = rank_reporters(counts, years, issue_count)
        write_csv("issues_per_year", per_year.orderBy("report_year"))
        write_csv(
            "issues_by_check_and_year",
            per_check.orderBy(desc("total"), "issue_check_id"),
        )
        write_csv("issues_by_reporter", per_reporter.orderBy("rank_no").drop("rank_no"))

    def write_details(messages: DataFrame) -> None:
        write_csv(
            "messages_with_modes",
            rank_messages(messages, "descr_novalue").orderBy("rank_no"),
        )
        write_csv("comment_trail", rank_comment_trails(messages).orderBy("rank_no"))

    # The log is scanned twice: once for key columns and once for text columns. The downstream jobs
    # are too small to saturate a cluster, so the tables are written concurrently.
    wrap_thread_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        counts_future = pool.submit(wrap_thread_target(write_counts))
        messages = (
            with_message_templates(issues)
            .groupBy("issue_check_id", "descr_novalue", "descr_stripped", "n_comments")
            .agg(count("*").alias("n"))
            .checkpoint()
        )
        details_future = pool.submit(wrap_thread_target(write_details), messages)

        is_prioritized = col("rank_no").isin(*prioritized_ranks)
        ranked = rank_messages(messages, "descr_stripped").checkpoint()
        ranked_with_priority = ranked.withColumn(
            "prioritized", when(is_prioritized, "yes").otherwise("no")
        )
        write_csv("messages", ranked.orderBy("rank_no"))
        write_csv(
            "prioritized",
            ranked_with_priority.filter(is_prioritized).orderBy("rank_no"),
        )
        counts_future.result()
        details_future.result()
    return ranked_with_priority


def with_message_templates(issues: DataFrame) -> DataFrame:
    """Add both message templates, the description's braced values and the comment count."""
    without_unclosed_tokens = regexp_replace(
        "description", BRACED_OR_UNCLOSED_TOKEN, "$1"
    )
    return issues.withColumns(
        {
            "descr_novalue": regexp_replace("description", TOKEN_BRACES, "$1$2$3"),
            "descr_stripped": regexp_replace("description", LINE_BRACES, "$1$2$3"),
            "tokens": regexp_extract_all(without_unclosed_tokens, lit(BRACED_TOKEN), 1),
            "n_comments": regexp_count("comment_history", lit(COMMENT_MARKER)).cast(
                "bigint"
            ),
        }
    )


def yearly_counts(
    issues: DataFrame, group_key: str, years: Sequence[int], weight: Column | int = 1
) -> DataFrame:
    """Count issues that have a check id per key, pivoted by year (null if none), with a total.

    Each input row counts as ``weight`` issues.
    """
    report_year = col("report_year")
    return (
        issues.filter(col("issue_check_id").isNotNull() & report_year.isin(*years))
        .groupBy(group_key)
        .agg(
            *[
                F.sum(when(report_year == year, weight)).alias(f"n_{year}")
                for year in years
            ],
            F.sum(lit(weight)).alias("total"),
        )
    )


def rank_reporters(
    issues: DataFrame, years: Sequence[int], weight: Column | int = 1
) -> DataFrame:
    """Rank reporters by total issues, with yearly counts and the cumulative percentage."""
    counts = yearly_counts(issues, "reporter", years, weight)
    ranked = rank_with_totals(
        counts, [desc("total"), asc_nulls_last("reporter")], ["total"]
    )
    cumulative_pct = percentage(col("running_total"), col("overall_total"), decimals=1)
    return ranked.select(
        *counts.columns, cumulative_pct.alias("cumulative_pct"), "rank_no"
    )


def rank_messages(messages: DataFrame, template_col: str) -> DataFrame:
    """Group messages by check and ``template_col``, and rank the groups by the sum of ``n``."""
    template_counts = (
        messages.filter(col("issue_check_id").isNotNull())
        .groupBy("issue_check_id", col(template_col).alias("template"))
        .agg(F.sum("n").alias("n"))
    )
    sort_order = [desc("n"), asc("issue_check_id"), asc_nulls_last("template")]
    return rank_with_totals(template_counts, sort_order, ["n"]).select(
        "rank_no",
        "issue_check_id",
        "template",
        "n",
        percentage(col("n"), col("overall_n")).alias("pct_total"),
        percentage(col("running_n"), col("overall_n")).alias("cumulative_pct"),
    )


def rank_comment_trails(messages: DataFrame) -> DataFrame:
    """Rank the combinations of comment count and message, highest comment count first.

    Comment percentages count each combination once and are not weighted by its number of issues.
    """
    trails = (
        messages.filter(col("n_comments").isNotNull())
        .groupBy(
            "n_comments", "issue_check_id", col("descr_stripped").alias("template")
        )
        .agg(F.sum("n").alias("freq"))
    )
    sort_order = [
        desc("n_comments"),
        asc_nulls_last("issue_check_id"),
        asc_nulls_last("template"),
    ]
    total_issues = col("overall_freq")
    total_comments = col("overall_n_comments")
    return rank_with_totals(trails, sort_order, ["freq", "n_comments"]).select(
        "rank_no",
        *trails.columns,
        percentage(col("freq"), total_issues).alias("pct_of_issues"),
        percentage(col("n_comments"), total_comments).alias("pct_of_comments"),
        percentage(col("running_freq"), total_issues).alias("cumpct_issues"),
        percentage(col("running_n_comments"), total_comments).alias("cumpct_comments"),
    )


def issues_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per year, including those without a check id."""
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    return issues.groupBy("report_year").agg(count("*").alias("n"))


def issue_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per check and year, with each check's overall and cumulative percentages.

    The cumulative percentage sums the rounded percentages, so it agrees with the displayed values.
    """
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    issues = issues.filter(col("issue_check_id").isNotNull())
    check_counts = (
        issues.groupBy("issue_check_id", "report_year")
        .agg(count("*").alias("n"))
        .groupBy("issue_check_id")
        .agg(
            collect_list(struct("report_year", "n")).alias("years"),
            F.sum("n").alias("total_issues"),
        )
        .withColumn("pct_total", percentage(col("total_issues"), lit(issues.count())))
        .withColumn("hundredths", rint(col("pct_total") * 100).cast("bigint"))
    )
    sort_order = [desc("hundredths"), asc("issue_check_id")]
    return rank_with_totals(check_counts, sort_order, ["hundredths"]).select(
        "issue_check_id",
        inline("years"),
        "total_issues",
        "pct_total",
        (col("running_hundredths") / 100).alias("cumulative_pct"),
    )


def issues_by_check_and_year(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = ISSUE_YEARS,
) -> DataFrame:
    """Write each check's issue counts with one column per year, sorted by total descending."""
    output_dir = output_dir or new_run_folder(spark, "issues_by_check_and_year")
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    counts = yearly_counts(issues, "issue_check_id", years)
    (
        counts.orderBy(desc("total"), "issue_check_id")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/issues_by_check_and_year")
    )
    return counts


def issues_by_reporter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: Sequence[int] = ISSUE_YEARS,
) -> DataFrame:
    """Write each reporter's yearly issue counts, total and cumulative percentage."""
    output_dir = output_dir or new_run_folder(spark, "issues_by_reporter")
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    reporters = rank_reporters(issues, years)
    (
        reporters.orderBy("rank_no")
        .drop("rank_no")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/issues_by_reporter")
    )
    return reporters.drop("rank_no")


def issues_by_agency_long(
    spark: SparkSession, data_dir: str, years: Sequence[int] = ISSUE_YEARS
) -> DataFrame:
    """Unpivot zero-filled yearly counts for charting, adding each agency's name without its code."""
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    return (
        rank_reporters(issues, years)
        .unpivot(
            ["reporter", "total", "rank_no"],
            [f"n_{year}" for year in years],
            "column",
            "n",
        )
        .select(
            "reporter",
            substring_index("column", "_", -1).cast("bigint").alias("report_year"),
            regexp_replace("reporter", rf"(?s)^(.*?){REPORTER_CODE}", "$1").alias(
                "agency"
            ),
            coalesce("n", lit(0)).alias("n"),
            "total",
            "rank_no",
        )
    )


def condense_issue_descriptions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write issues with their templates, and return the templates, tokens and comment counts."""
    output_dir = output_dir or new_run_folder(spark, "condense_issue_descriptions")
    issues_with_templates = with_message_templates(
        spark.read.parquet(f"{data_dir}/issue_log.parquet")
    )
    (
        issues_with_templates.drop("tokens", "n_comments")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/condensed_issues")
    )
    return issues_with_templates.select(
        "issue_id", "descr_novalue", "descr_stripped", "tokens", "n_comments"
    )


def issue_tally_with_mode_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank message templates with numbers removed but modes kept, to break issues down by mode."""
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    return rank_messages(
        with_message_templates(issues).withColumn("n", lit(1)), "descr_novalue"
    )


def comment_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank messages by comment count rather than by frequency."""
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    return rank_comment_trails(with_message_templates(issues).withColumn("n", lit(1)))


def issue_change_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the range of flagged year-over-year changes per check, from messages with both values."""
    issues = with_message_templates(spark.read.parquet(f"{data_dir}/issue_log.parquet"))
    parsed_issues = issues.withColumns(
        {
            "this_year": _parse_number(get("tokens", 0)),
            "last_year": _parse_number(get("tokens", 1)),
        }
    )
    relative_change = nanvl(divide(col("this_year"), col("last_year")) - 1, lit(None))
    return _value_ranges(
        parsed_issues.withColumn("value", relative_change), ["issue_check_id"]
    )


def issue_number_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the range of flagged amounts per check, parsed from each message's first token."""
    issues = with_message_templates(spark.read.parquet(f"{data_dir}/issue_log.parquet"))
    amount = _parse_number(get("tokens", 0), allow_comma=True)
    return _value_ranges(issues.withColumn("value", amount), ["issue_check_id"])


def issue_category_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the range of flagged percentages (second token) per check and category (first token)."""
    issues = with_message_templates(spark.read.parquet(f"{data_dir}/issue_log.parquet"))
    parsed_issues = issues.withColumns(
        {
            "category": get("tokens", 0),
            "value": _parse_number(get("tokens", 1), allow_comma=True),
        }
    ).filter((size("tokens") >= 2) & col("category").rlike(r"^[A-Za-z]+\z"))
    return _value_ranges(parsed_issues, ["issue_check_id", "category"])


def _parse_number(token: Column, allow_comma: bool = False) -> Column:
    """Parse a token as a double, or null if not numeric. ``allow_comma`` permits a single comma."""
    if allow_comma:
        token = regexp_replace(token, "^([^,]*),", "$1")
    return when(token.rlike(NUMBER_PATTERN), token.cast("double"))


def _value_ranges(issues: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the signed and absolute min/max of ``value`` per group, or null if any value is null."""
    value = col("value")
    n_missing = count_if(value.isNull())
    range_exprs = {
        "min_value": F.min(value),
        "max_value": F.max(value),
        "min_absolute": F.min(F.abs(value)),
        "max_absolute": F.max(F.abs(value)),
    }
    return (
        issues.filter(col("issue_check_id").isNotNull())
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_issues"),
            n_missing.alias("n_missing"),
            *[
                when(n_missing == 0, expr).alias(name)
                for name, expr in range_exprs.items()
            ],
        )
    )


def recurring_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive years in which an agency triggered the same check."""
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    group_keys = ["reporter", "issue_check_id"]
    # Gaps and islands: the year minus its row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("report_year")
    )
    return (
        issues.dropna(subset=group_keys)
        .groupBy(*group_keys, "report_year")
        .count()
        .withColumn("streak", col("report_year") - row_number)
        .groupBy(*group_keys, "streak")
        .agg(
            F.min("report_year").alias("first_year"),
            F.max("report_year").alias("last_year"),
            count("*").alias("n_years"),
            F.sum("count").alias("n_issues"),
        )
        .filter(col("n_years") >= 2)
        .drop("streak")
    )


def issue_resolution_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the minutes between each issue's first and last comment, per check and year."""
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    group_keys = ["issue_check_id", "report_year"]
    timestamp_strings = regexp_extract_all("comment_history", lit(COMMENT_TIME), 1)
    duration = array_max("times") - array_min("times")

    # Compute the exact median from a histogram to avoid buffering every issue of a frequent check.
    histogram = (
        issues.filter(col("issue_check_id").isNotNull())
        .withColumn(
            "times", array_compact(timestamp_strings.try_cast("array<timestamp_ntz>"))
        )
        .groupBy(*group_keys, floor(duration.cast("bigint") / 60).alias("minutes"))
        .agg(count("*").alias("n"), F.sum(array_size("times")).alias("n_comments"))
        .filter(col("n_comments") > 0)
    )
    group_window = Window.partitionBy(*group_keys)
    histogram = histogram.withColumns(
        {
            "so_far": F.sum("n").over(group_window.orderBy("minutes")),
            "half": F.sum("n").over(group_window) / 2,
        }
    )
    minutes = col("minutes")
    lower_median = F.min(when(col("so_far") >= col("half"), minutes))
    upper_median = F.min(when(col("so_far") > col("half"), minutes))
    return histogram.groupBy(*group_keys).agg(
        F.sum("n").alias("n_issues"),
        F.sum("n_comments").alias("n_comments"),
        (F.sum(minutes * col("n")) / F.sum("n")).alias("mean_minutes"),
        ((lower_median + upper_median) / 2).alias("median_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


def count_check_combinations(issues: DataFrame) -> DataFrame:
    """Count the reports (``n``) for each distinct sorted set of triggered ``checks``.

    A report is identified by reporter and year. The size of each set is bounded by the regulator's
    catalog of checks, regardless of how many issues the report has.
    """
    return (
        issues.dropna(subset=["reporter", "issue_check_id"])
        .groupBy("reporter", "report_year")
        .agg(sort_array(collect_set("issue_check_id")).alias("checks"))
        .groupBy("checks")
        .agg(count("*").alias("n"))
    )


def issue_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for pairs of checks that co-occur on reports, to find possible shared causes."""
    ensure_checkpoint_dir(spark)
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    combinations = count_check_combinations(issues).checkpoint()
    (n_reports,) = combinations.agg(F.sum("n")).first()

    # Pairs are generated once per distinct combination and partially aggregated before the shuffle.
    exploded_checks = combinations.select(
        "*", posexplode("checks").alias("position", "check_a")
    )
    later_checks = F.slice("checks", col("position") + 2, size("checks"))
    pair_counts = (
        exploded_checks.withColumn("check_b", explode(later_checks))
        .groupBy("check_a", "check_b")
        .agg(F.sum("n").alias("n_both"))
    )
    check_counts = exploded_checks.groupBy("check_a").agg(F.sum("n").alias("n_a"))
    lift_numerator = col("n_both").cast("double") * lit(n_reports)
    return (
        pair_counts.join(check_counts, "check_a")
        .join(check_counts.toDF("check_b", "n_b"), "check_b")
        .withColumn("lift", lift_numerator / (col("n_a").cast("double") * col("n_b")))
        .select("check_a", "check_b", "n_both", "n_a", "n_b", "lift")
    )


def greedy_check_cover(
    spark: SparkSession, data_dir: str, n_checks: int = 23
) -> DataFrame:
    """Run greedy set cover, repeatedly selecting the check that flags the most uncovered reports."""
    ensure_checkpoint_dir(spark)
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    combinations = count_check_combinations(issues).checkpoint()
    (n_reports,) = combinations.agg(coalesce(F.sum("n"), lit(0))).first()

    selected_checks = []
    result_rows = []
    n_covered = 0
    while len(selected_checks) < n_checks and n_covered < n_reports:
        best_check, n_new = (
            combinations.filter(
                ~arrays_overlap("checks", lit(selected_checks).cast("array<string>"))
            )
            .select(explode("checks").alias("check"), "n")
            .groupBy("check")
            .agg(F.sum("n").alias("n_new"))
            .orderBy(desc("n_new"), "check")
            .first()
        )
        selected_checks.append(best_check)
        n_covered += n_new
        result_rows.append(
            (len(selected_checks), best_check, n_new, n_covered, n_covered / n_reports)
        )
    return spark.createDataFrame(
        result_rows,
        "round_no bigint, issue_check_id string, n_new bigint, n_covered bigint, "
        "covered_share double",
    )

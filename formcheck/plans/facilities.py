"""Cleaning and validation of the maintenance facilities on form A-10.

A facility that serves several modes is allocated fractionally across them, so the checks run on
agency-level totals. General-purpose facilities are those reported by size category, as opposed to
heavy maintenance facilities.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    bround,
    coalesce,
    col,
    concat,
    count,
    format_string,
    inline,
    lit,
    size,
    struct,
    when,
)

from formcheck.functions.arithmetic import EXACT_DECIMAL
from formcheck.sources.folders import (
    CSV_OPTIONS,
    CSV_READ_OPTIONS,
    ensure_checkpoint_dir,
    new_run_folder,
)
from formcheck.sources.forms import RESPONSE_COLUMNS

# The two latest years for which the regulator has published the form.
REPORT_YEAR = 2021
PREVIOUS_YEAR = 2020

SIZE_COLUMNS = ("under_200_vehicles", "from_200_to_300_vehicles", "over_300_vehicles")
FACILITY_COUNTS = (*SIZE_COLUMNS, "heavy_maintenance_facilities", "total_facilities")
OWNERSHIP_COLUMNS = (
    "do_owned",
    "do_leased_public",
    "do_leased_private",
    "pt_owned",
    "pt_leased_public",
    "pt_leased_private",
)
CLEANED_COLUMNS = {
    "row_id": "bigint",
    "agency": "string",
    "city": "string",
    "state_code": "string",
    "organization_type": "string",
    "reporter_type": "string",
    "report_year": "bigint",
    "mode_code": "string",
    "tos": "string",
    "ownerships": "string",
    **dict.fromkeys(FACILITY_COUNTS, "double"),
}

REPORT_README = """\
A-10 facility checks. All counts are sums over an agency's modes, rounded to whole facilities.

Whole Number Facilities: shows the rounded total. The job facilities_whole_strict tests the raw one.
Non-zero Facilities: fails if the agency has no facility at all.
Gen Purpose Facilities: passes where neither of the next two checks applies.
Multiple Gen Purpose Facilities: fails for more than one general-purpose facility.
Non-zero Gen Purpose Facilities: fails for no general-purpose facility.
Comparison to last yr: Gen Purpose Facilities: fails if their number differs from last year's."""


def clean_facilities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    this_year: int = REPORT_YEAR,
    last_year: int = PREVIOUS_YEAR,
) -> DataFrame:
    """Convert published A-10 rows to the form's schema and write one CSV dataset per year."""
    output_dir = output_dir or new_run_folder(spark, "clean_facilities")
    raw_df = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")
    cleaned_df = label_ownership(raw_df, this_year, last_year)
    for year in (this_year, last_year):
        (
            cleaned_df.filter(col("report_year") == year)
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .csv(f"{output_dir}/clean_facilities/{year}")
        )
    return cleaned_df


def label_ownership(raw_df: DataFrame, this_year: int, last_year: int) -> DataFrame:
    """Collapse the six ownership columns into a single label column.

    Rows with multiple ownership types are dropped because their facilities cannot be attributed to
    one type. Rows with no type are kept only for last year, which is used solely for comparison.
    """
    year = col("report_year")
    n_types = size(_nonzero_ownership_types())
    is_valid = ((year == this_year) & (n_types == 1)) | (
        (year == last_year) & (n_types <= 1)
    )
    return (
        raw_df.filter(is_valid)
        .withColumn("ownerships", array_join(_nonzero_ownership_types(), ","))
        .select(*CLEANED_COLUMNS)
    )


def _nonzero_ownership_types() -> Column:
    """Return an array of the names of the ownership columns whose value is non-zero or null."""
    names = [when(~col(name).eqNullSafe(0), name) for name in OWNERSHIP_COLUMNS]
    return array_compact(array(*names))


def ownership_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with zero, one or multiple ownership types to show what cleaning drops."""
    raw_df = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")
    # Window partitions stay small: six columns give at most 20 combinations of the same size.
    type_count_window = Window.partitionBy("report_year", size("held"))
    return (
        raw_df.groupBy("report_year", _nonzero_ownership_types().alias("held"))
        .agg(count("*").alias("n_rows"))
        .select(
            "report_year",
            array_join("held", ",").alias("ownerships"),
            size("held").cast("bigint").alias("own_type_count"),
            "n_rows",
            F.sum("n_rows").over(type_count_window).alias("n_rows_same_count"),
        )
    )


def facility_check_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    this_year: int = REPORT_YEAR,
    last_year: int = PREVIOUS_YEAR,
    this_year_csv: str | None = None,
    last_year_csv: str | None = None,
) -> DataFrame:
    """Check each agency's total and general-purpose facilities, and write the report and a readme.

    The inputs are CSV datasets in the format written by ``clean_facilities``, which runs first
    unless both paths are provided.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "facility_check_report")
    if not (this_year_csv and last_year_csv):
        clean_facilities(spark, data_dir, output_dir, this_year, last_year)
    paths = [
        this_year_csv or f"{output_dir}/clean_facilities/{this_year}",
        last_year_csv or f"{output_dir}/clean_facilities/{last_year}",
    ]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CLEANED_COLUMNS.items()
    )
    cleaned_df = spark.read.options(**CSV_READ_OPTIONS).csv(
        paths, schema, enforceSchema=False
    )

    findings_df = facility_findings(cleaned_df, this_year, last_year).checkpoint()
    (
        findings_df.orderBy("organization", "check_name")
        .withColumns({name: lit(None).cast("string") for name in RESPONSE_COLUMNS})
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/facility_check_report/checks")
    )
    readme_df = spark.range(1, numPartitions=1).select(lit(REPORT_README))
    readme_df.write.mode("overwrite").text(f"{output_dir}/facility_check_report/readme")
    return findings_df.drop("value_checked")


def facility_findings(
    cleaned_df: DataFrame, this_year: int, last_year: int
) -> DataFrame:
    """Return three findings per agency in either year, plus a fourth for agencies in both."""
    is_current = col("report_year") == this_year
    is_prior = col("report_year") == last_year
    total_count = col("total_facilities").cast(EXACT_DECIMAL)
    general_count = sum(col(name).cast(EXACT_DECIMAL) for name in SIZE_COLUMNS)
    agency_totals_df = (
        cleaned_df.filter(col("agency").isNotNull() & (is_current | is_prior))
        .fillna(0, list(FACILITY_COUNTS))
        .groupBy(col("agency").alias("organization"))
        .agg(
            bround(F.sum(when(is_current, total_count).otherwise(0))).alias("total"),
            bround(F.sum(when(is_current, general_count).otherwise(0))).alias(
                "general"
            ),
            bround(F.sum(when(is_prior, general_count).otherwise(0))).alias(
                "general_last"
            ),
            (bool_or(is_current) & bool_or(is_prior)).alias("in_both_years"),
        )
    )

    def build_finding(
        name, current_value, value_checked, message=None, prior_value=None
    ) -> Column:
        return struct(
            lit(name).alias("check_name"),
            current_value.cast("bigint").alias("value_this"),
            lit(prior_value).cast("bigint").alias("value_last"),
            value_checked.alias("value_checked"),
            concat(value_checked, lit(". "), lit(message).cast("string")).alias(
                "problem"
            ),
        )

    total = col("total")
    general = col("general")
    prior_general = col("general_last")
    total_text = format_string("Total Facilities: %s", total)
    whole_number = build_finding("Whole Number Facilities", total, total_text)
    non_zero = build_finding(
        "Non-zero Facilities",
        total,
        total_text,
        when(total == 0, "Explain where vehicles are kept up."),
    )
    general_purpose = build_finding(
        when(general > 1, "Multiple Gen Purpose Facilities")
        .when(general == 0, "Non-zero Gen Purpose Facilities")
        .otherwise("Gen Purpose Facilities"),
        general,
        format_string("Gen Purpose Facilities: %s", general),
        when((general > 1) | (general == 0), "One is usual. Confirm the number."),
    )
    yoy_template = f"%s in {this_year}, %s in {last_year} (Gen Purpose Facilities)"
    yoy = build_finding(
        "Comparison to last yr: Gen Purpose Facilities",
        general,
        format_string(yoy_template, general, prior_general),
        when(general != prior_general, "Explain why the number changed."),
        prior_general,
    )
    checks = array(
        whole_number, non_zero, general_purpose, when(col("in_both_years"), yoy)
    )
    return agency_totals_df.select(
        "organization", inline(array_compact(checks))
    ).select(
        "organization",
        "check_name",
        "value_this",
        "value_last",
        when(col("problem").isNull(), "pass").otherwise("fail").alias("check_status"),
        "value_checked",
        coalesce("problem", lit("")).alias("description"),
    )


def facilities_whole_strict(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Check that each agency's fractional facility counts sum to a whole number before rounding.

    All published rows are included regardless of ownership, since dropping any would break the sum.
    """
    raw_df = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")
    total = F.sum(coalesce("total_facilities", lit(0.0)).cast(EXACT_DECIMAL))
    return (
        raw_df.filter((col("report_year") == year) & col("agency").isNotNull())
        .groupBy(col("agency").alias("organization"))
        .agg(
            count("*").alias("n_rows"),
            total.cast("double").alias("total_facilities"),
            when(total % 1 == 0, "pass").otherwise("fail").alias("check_status"),
        )
    )

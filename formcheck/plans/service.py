"""Validation of the service metrics on form RR-20.

Joins three sheets: service data (miles, hours, trips and vehicles per mode), expenses per mode
and the financial sheet with the fare revenues. The derived ratios are compared year over year,
because the regulator requires an explanation for every large change.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    format_string,
    grouping,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    rint,
    sequence,
    size,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from formcheck.functions.arithmetic import (
    EXACT_DECIMAL,
    divide,
    format_number,
    yearly_change,
)
from formcheck.operators.uploads import get_latest_upload
from formcheck.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, new_run_folder
from formcheck.sources.forms import (
    CLOSED_YEAR,
    EXPENSES,
    FINANCIALS,
    FUNDING_SOURCES,
    OPEN_YEAR,
    RESPONSE_COLUMNS,
    SEASON_END,
    SERVICE,
    SERVICE_MEASURES,
)
from formcheck.sources.tables import read_table

# Relative year-over-year change at which the regulator requires an explanation.
RATIO_THRESHOLDS = {
    "cost_per_hr": 0.30,
    "miles_per_veh": 0.20,
    "fare_rev_per_trip": 0.25,
    "rev_speed": 0.15,
    "trips_per_hr": 0.30,
}
# Raw measures are also flagged when they change to or from zero; peak vehicles only in that case.
MEASURE_THRESHOLDS = {"annual_vrm": 0.30, "vomx": None}
MISSING_DATA_CHECK = "RR20F-179"

# Reports with more service rows than this get a salted join key. Only the largest are salted, which
# bounds the broadcast size; any other report holds under 1/10,000 of all rows.
SLICE_ROWS = 256
MAX_SLICES = 256
MAX_SLICED_REPORTS = 10_000

REPORT_KEYS = ["organization", "fiscal_year"]
REPORT_MODE_KEYS = [*REPORT_KEYS, "mode_name"]
COLUMN_ALIASES = {
    "organization_legal_name": "organization",
    "common_name_acronym_dba": "common_name",
}


def service_check_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
    run_date: date = SEASON_END,
) -> DataFrame:
    """Check service data for nulls and large year-over-year changes, and write the report.

    Every organization in ``service_base`` gets a missing-data finding. Those that operated in both
    years also get findings on five ratios, miles and vehicles for each of this year's modes.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "service_check_report")

    sheet_dfs = read_latest_sheets(
        spark, data_dir, [this_year, last_year], open_year=this_year
    )
    findings = service_findings(
        compute_min_metrics(*sheet_dfs), [(this_year, last_year)]
    )
    findings = findings.drop("report_year").checkpoint()

    (
        findings.orderBy("organization", "check_name", "mode_name")
        .withColumns({name: lit(None).cast("string") for name in RESPONSE_COLUMNS})
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/service_check_report/run_date={run_date}")
    )
    return findings.drop("value_checked")


def read_latest_sheets(
    spark: SparkSession,
    data_dir: str,
    years: list[int],
    open_year: int | None,
    service_dir: str | None = None,
    among: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the latest service, expense and financial rows for all or some listed organizations.

    ``name_key`` is part of the join key between sheets. In the open year it holds the common name.
    In closed years the sheets often disagree on that name, so the key is the same for all rows.
    """
    ensure_checkpoint_dir(spark)
    listed_orgs = spark.read.parquet(f"{data_dir}/organizations.parquet").select(
        "organization"
    )
    if among is not None:
        listed_orgs = listed_orgs.distinct().join(among, "organization", "left_semi")
    input_dirs = (service_dir or data_dir, data_dir, data_dir)
    uploads = {
        sheet.table: read_table(spark, input_dir, sheet.table)
        .filter(col("fiscal_year").isin(years))
        .select(*sheet.columns, "date_uploaded")
        .withColumnsRenamed(COLUMN_ALIASES)
        for sheet, input_dir in zip((SERVICE, EXPENSES, FINANCIALS), input_dirs)
    }

    # Find the latest upload of all three sheets in one aggregation. The allow-list is unioned in as
    # rows with a null sheet, which avoids a join.
    upload_date = col("date_uploaded")
    sheet_name = col("sheet")
    listed_reports = listed_orgs.withColumn("fiscal_year", explode(lit(list(years))))
    date_dfs = [
        df.select(*REPORT_KEYS, upload_date, lit(name).alias("sheet"))
        for name, df in uploads.items()
    ]
    latest_dates = (
        reduce(DataFrame.unionByName, date_dfs)
        .unionByName(listed_reports, allowMissingColumns=True)
        .groupBy(col("organization").alias("filer"), col("fiscal_year").alias("year"))
        .agg(
            bool_or(sheet_name.isNull()).alias("is_listed"),
            *[
                F.max(when(sheet_name == name, upload_date)).alias(name)
                for name in uploads
            ],
        )
        .filter(col("is_listed"))
        .checkpoint()
    )
    # The null-safe key gives each join its own shuffle, so AQE can split skewed partitions.
    same_org = col("organization").eqNullSafe(col("filer"))
    same_report = same_org & (col("fiscal_year") == col("year"))
    service, expenses, financials = (
        df.join(
            latest_dates, same_report & upload_date.eqNullSafe(col(name)), "left_semi"
        ).distinct()
        for name, df in uploads.items()
    )

    # Wrap the name in a struct to make the join key null-safe.
    name_key = struct(when(col("fiscal_year") == open_year, col("common_name")))
    name_cols = [name_key.alias("name_key"), "common_name"]
    amount = col("total_annual_expenses_by_mode").alias("expenses")
    return (
        service.select(*REPORT_MODE_KEYS, *name_cols, *SERVICE_MEASURES),
        expenses.select(*REPORT_MODE_KEYS, *name_cols, "operating_capital", amount),
        financials.select(
            *REPORT_KEYS, *name_cols, "operating_capital", "fare_revenues"
        ),
    )


def service_base(
    spark: SparkSession,
    data_dir: str,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
) -> DataFrame:
    """Join the latest service, expense and fare data of listed organizations for two years.

    Service rows join to expense rows by mode, then to financial rows by category (Operating or
    Capital). The common name is the first non-null value across the three sheets.

    Conflicting rows cause join fan-out, which adaptive query execution (AQE) cannot predict from
    the input sizes. Large reports are therefore salted to spread their rows across partitions.
    """
    service, expenses, financials = read_latest_sheets(
        spark, data_dir, [this_year, last_year], open_year=this_year
    )
    report_hash = xxhash64(*REPORT_KEYS)
    skewed_reports = (
        service.groupBy(report_hash.alias("sliced_report"))
        .agg(ceil(count("*") / SLICE_ROWS).alias("n_slices"))
        .filter(col("n_slices") > 1)
        .orderBy(desc("n_slices"), "sliced_report")
        .limit(MAX_SLICED_REPORTS)
    )
    service, expenses, financials = (
        df.join(broadcast(skewed_reports), report_hash == col("sliced_report"), "left")
        for df in (service, expenses, financials)
    )
    n_salts = least(coalesce("n_slices", lit(1)), lit(MAX_SLICES))
    salt = pmod(xxhash64("mode_name", "common_name", *SERVICE_MEASURES), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("slice")
    expenses = expenses.select("*", all_salts).withColumnRenamed(
        "common_name", "expenses_name"
    )
    fares = financials.select("*", all_salts).withColumnRenamed(
        "common_name", "financials_name"
    )
    return (
        service.withColumn("slice", salt)
        .join(expenses, [*REPORT_MODE_KEYS, "name_key", "slice"])
        .join(fares, [*REPORT_KEYS, "operating_capital", "name_key", "slice"])
        .select(
            "organization",
            coalesce("common_name", "expenses_name", "financials_name").alias(
                "common_name"
            ),
            "fiscal_year",
            "mode_name",
            "operating_capital",
            *SERVICE_MEASURES,
            "expenses",
            "fare_revenues",
        )
    )


def service_ratios(
    spark: SparkSession,
    data_dir: str,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
) -> DataFrame:
    """Compute the five service ratios for each Operating row of ``service_base``, with nulls as 0.

    Miles are summed per mode and fares across all modes, both per common name. The join repeats
    the organization's fares on every row, so they are counted once per row.
    """
    ensure_checkpoint_dir(spark)
    operating_rows = (
        service_base(spark, data_dir, this_year, last_year)
        .filter(col("operating_capital") == "Operating")
        .fillna(0, [*SERVICE_MEASURES, "expenses", "fare_revenues"])
        .checkpoint()
        .withColumn("line", struct(*REPORT_MODE_KEYS, "common_name"))
    )
    report_window = Window.partitionBy(
        "line.organization", "line.fiscal_year", "line.common_name"
    )
    totals = operating_rows.groupBy("line").agg(
        F.sum(col("annual_vrm").cast(EXACT_DECIMAL))
        .cast("double")
        .alias("total_miles"),
        F.sum(col("fare_revenues").cast(EXACT_DECIMAL)).alias("mode_fares"),
    )
    totals = totals.withColumn(
        "total_fares", F.sum("mode_fares").over(report_window).cast("double")
    )

    hours = col("annual_vrh")
    return operating_rows.join(totals, "line").select(
        "organization",
        "common_name",
        "fiscal_year",
        "mode_name",
        "annual_vrm",
        "vomx",
        divide(col("expenses"), hours).alias("cost_per_hr"),
        divide(col("total_miles"), col("vomx")).alias("miles_per_veh"),
        divide(col("total_fares"), col("annual_upt")).alias("fare_rev_per_trip"),
        divide(col("annual_vrm"), hours).alias("rev_speed"),
        divide(col("annual_upt"), hours).alias("trips_per_hr"),
    )


def compute_min_metrics(
    service: DataFrame, expenses: DataFrame, financials: DataFrame
) -> DataFrame:
    """Compute the minimum of each ``service_ratios`` metric, in a few rows per mode and name.

    Conflicting rows in a submission fan out in the three-way join, and the checks only need the
    minimum. Each sheet is therefore pre-aggregated to counts, sums and extrema, so the join grows
    linearly rather than cubically with an organization's row count.
    """
    miles = col("annual_vrm")
    hours = col("annual_vrh")
    trips = col("annual_upt")
    vehicles = col("vomx")
    has_blank = miles.isNull() | hours.isNull() | trips.isNull() | vehicles.isNull()
    mode_stats = (
        service.withColumn("has_blank", has_blank)
        .fillna(0)
        .groupBy(*REPORT_MODE_KEYS, "name_key", "common_name")
        .agg(
            count("*").alias("n_service"),
            bool_or("has_blank").alias("has_blank"),
            F.sum(miles.cast(EXACT_DECIMAL)).alias("miles"),
            F.min(divide(miles, hours)).alias("rev_speed"),
            F.min(divide(trips, hours)).alias("trips_per_hr"),
            _extreme_divisors(hours).alias("hours"),
            _extreme_divisors(trips).alias("trips"),
            _extreme_divisors(vehicles).alias("vehicles"),
            F.min(miles).alias("annual_vrm"),
            F.min(vehicles).alias("vomx"),
        )
    )

    # A row with a common name keeps it, so it can join to the other sheet's rollup over all names.
    # A row without one inherits the other sheet's, so it must join per name. Aggregate both levels.
    is_rollup = (grouping("common_name") == 1).alias("pooled")
    cost_keys = [*REPORT_MODE_KEYS, "operating_capital", "name_key"]
    costs = (
        expenses.fillna(0)
        .groupingSets(
            [cost_keys, [*cost_keys, "common_name"]], *cost_keys, "common_name"
        )
        .agg(
            is_rollup,
            count("*").alias("n_expenses"),
            F.min("expenses").alias("least_cost"),
            F.max("expenses").alias("greatest_cost"),
        )
        .withColumnRenamed("common_name", "expenses_name")
    )
    fare_keys = [*REPORT_KEYS, "operating_capital", "name_key"]
    fares = (
        financials.fillna(0)
        .groupingSets(
            [fare_keys, [*fare_keys, "common_name"]], *fare_keys, "common_name"
        )
        .agg(
            is_rollup,
            count("*").alias("n_financials"),
            F.sum(col("fare_revenues").cast(EXACT_DECIMAL)).alias("fares"),
        )
        .withColumnRenamed("common_name", "financials_name")
    )
    has_name = col("common_name").isNotNull()
    mode_stats = (
        mode_stats.withColumn("pooled", has_name)
        .join(costs, [*REPORT_MODE_KEYS, "name_key", "pooled"])
        .withColumn("common_name", coalesce("common_name", "expenses_name"))
        .withColumn("pooled", has_name)
        .join(fares, [*fare_keys, "pooled"])
        .withColumn("common_name", coalesce("common_name", "financials_name"))
    )

    # At most three rows per mode share a common name, one for each sheet it can come from.
    report_window = Window.partitionBy(*REPORT_KEYS, "operating_capital", "common_name")
    mode_window = report_window.orderBy("mode_name").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    total_miles = F.sum(col("miles") * col("n_expenses") * col("n_financials"))
    total_fares = F.sum(col("fares") * col("n_expenses") * col("n_service"))
    mode_stats = mode_stats.withColumns(
        {
            "total_miles": total_miles.over(mode_window).cast("double"),
            "total_fares": total_fares.over(report_window).cast("double"),
        }
    )
    cost_per_hr = least(
        _min_quotient("least_cost", "hours"), _min_quotient("greatest_cost", "hours")
    )
    return mode_stats.select(
        *REPORT_MODE_KEYS,
        "operating_capital",
        "has_blank",
        cost_per_hr.alias("cost_per_hr"),
        _min_quotient("total_miles", "vehicles").alias("miles_per_veh"),
        _min_quotient("total_fares", "trips").alias("fare_rev_per_trip"),
        "rev_speed",
        "trips_per_hr",
        "annual_vrm",
        "vomx",
    )


def _extreme_divisors(divisor: Column) -> Column:
    """Aggregate to the two divisors with the minimum and maximum reciprocal.

    Division is multiplication by the reciprocal, so one of the two gives the minimum quotient for
    any numerator, regardless of sign.
    """
    reciprocal = divide(lit(1.0), divisor)
    return array(min_by(divisor, reciprocal), max_by(divisor, reciprocal))


def _min_quotient(numerator: str, divisors: str) -> Column:
    """Divide a column by both ``_extreme_divisors`` and return the minimum; NaN sorts highest."""
    return least(*[divide(col(numerator), col(divisors)[i]) for i in (0, 1)])


def compare_years(metrics: DataFrame, year_pairs: list[tuple[int, int]]) -> DataFrame:
    """Return one row per check, with both rounded values, for each (report year, prior year)."""
    thresholds = {**RATIO_THRESHOLDS, **MEASURE_THRESHOLDS}
    year_structs = [
        struct(
            lit(current).cast("bigint").alias("report_year"),
            lit(prior).alias("last_year"),
        )
        for current, prior in year_pairs
    ]
    year = col("fiscal_year")
    is_operating = col("operating_capital") == "Operating"
    operated_in = {
        "this": is_operating & (year == col("report_year")),
        "last": is_operating & (year == col("last_year")),
    }
    modes = (
        metrics.select("*", inline(array(*year_structs)))
        .filter(year.isin(col("report_year"), col("last_year")))
        .groupBy("organization", "report_year", "mode_name")
        .agg(
            bool_or("has_blank").alias("has_blank"),
            *[
                bool_or(operated_in[period]).alias(f"ran_{period}")
                for period in operated_in
            ],
            *[
                (rint(F.min(when(operated_in[period], col(name))) * 100) / 100).alias(
                    f"{name}_{period}"
                )
                for name in thresholds
                for period in operated_in
            ],
        )
    )

    # Each report now has one row per mode. The first mode also emits the missing-data finding.
    report_window = Window.partitionBy("organization", "report_year")
    modes = modes.withColumns(
        {
            "has_blank": bool_or("has_blank").over(report_window),
            "comparable": col("ran_this") & bool_or("ran_last").over(report_window),
            "is_first": col("mode_name") == F.min("mode_name").over(report_window),
        }
    )
    null_double = lit(None).cast("double")
    missing_data_check = struct(
        col("is_first").alias("applies"),
        lit(MISSING_DATA_CHECK).alias("check_name"),
        lit("").alias("mode_name"),
        null_double.alias("value_this"),
        null_double.alias("value_last"),
        null_double.alias("threshold"),
    )
    comparisons = [
        struct(
            col("comparable").alias("applies"),
            lit(name).alias("check_name"),
            col("mode_name"),
            col(f"{name}_this").alias("value_this"),
            coalesce(f"{name}_last", lit(0.0)).alias("value_last"),
            lit(threshold).cast("double").alias("threshold"),
        )
        for name, threshold in thresholds.items()
    ]
    checks = inline(array(missing_data_check, *comparisons))
    return modes.select("organization", "report_year", "has_blank", checks).filter(
        col("applies")
    )


def service_findings(
    metrics: DataFrame, year_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Validate ``compute_min_metrics`` output per (report year, prior year) and explain failures."""
    checks = compare_years(metrics, year_pairs)
    check_name = col("check_name")
    current_value = col("value_this")
    prior_value = col("value_last")
    change = yearly_change(current_value, prior_value)
    is_large_change = change >= col("threshold")
    zero_in_one_year = check_name.isin(*MEASURE_THRESHOLDS) & (
        (rint(current_value) == 0) != (rint(prior_value) == 0)
    )
    year = col("report_year")
    prior_year = coalesce(
        *[when(year == current, prior) for current, prior in year_pairs]
    )
    comparison_text = format_string(
        "%d = %s, %d = %s",
        year,
        format_number(current_value),
        prior_year,
        format_number(prior_value),
    )
    failure_reason = (
        when(
            zero_in_one_year | (is_large_change & (prior_value == 0)),
            "is zero in only one year. Explain why.",
        )
        .when(
            change == float("inf"),
            "divides by zero this year. Correct the figures or explain.",
        )
        .when(
            is_large_change,
            format_string(
                "moved by %.1f%%; %.0f%% or more needs an explanation.",
                rint(change * 1000) / 10,
                col("threshold") * 100,
            ),
        )
    )
    is_missing_data_check = check_name == MISSING_DATA_CHECK
    failure_message = when(
        is_missing_data_check & col("has_blank"),
        "Miles, hours, trips or peak vehicles are blank for a mode. Fill them in and resubmit.",
    ).when(
        col("complaint").isNotNull(),
        format_string(
            "%s of %s (%s) %s", check_name, "mode_name", "value_checked", "complaint"
        ),
    )
    value_checked = when(is_missing_data_check, "Service data columns").otherwise(
        comparison_text
    )
    checks = checks.withColumns(
        {"value_checked": value_checked, "complaint": failure_reason}
    )
    return checks.withColumn("problem", failure_message).select(
        "organization",
        "report_year",
        "check_name",
        "mode_name",
        "value_this",
        "value_last",
        when(col("problem").isNull(), "pass").otherwise("fail").alias("check_status"),
        "value_checked",
        coalesce("problem", lit("")).alias("description"),
    )


def missing_service_by_mode(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """List the service measures that have nulls for each mode, including sponsored trips."""
    service = (
        read_table(spark, data_dir, "service_data")
        .filter(col("fiscal_year") == year)
        .withColumnRenamed("organization_legal_name", "organization")
    )
    missing_cols = [
        when(bool_or(col(name).isNull()), name) for name in SERVICE_MEASURES
    ]
    return (
        get_latest_upload(service, ["organization"])
        .groupBy("organization", "mode_name")
        .agg(array_compact(array(*missing_cols)).alias("missing_columns"))
        .withColumn(
            "check_status", when(size("missing_columns") > 0, "fail").otherwise("pass")
        )
    )


def service_join_dropouts(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """List the modes dropped by the joins in ``service_base``, with the first applicable reason.

    A dropped mode produces no findings, which is easily mistaken for a clean report.
    """
    organizations = spark.read.parquet(f"{data_dir}/organizations.parquet")
    sheet_dfs = []
    for table in ("service_data", "expenses_by_mode", "financials"):
        uploads = (
            read_table(spark, data_dir, table)
            .filter(col("fiscal_year") == year)
            .withColumnsRenamed(COLUMN_ALIASES)
            .withColumns({"name_key": struct("common_name"), "source": lit(table)})
        )
        sheet_dfs.append(get_latest_upload(uploads, ["organization"]))
    service, expenses, financials = sheet_dfs
    expenses = expenses.filter(col("operating_capital") == "Operating")
    financials = financials.filter(col("operating_capital") == "Operating")

    # Flag which sheets cover each mode, first per common name and then across all names.
    source = col("source")
    group_keys = ["organization", "mode_name", "name_key"]
    financial_names = financials.select("organization", "name_key", "source").distinct()
    in_all_sheets = col("in_service") & col("in_expenses") & source.isNotNull()
    mode_flags = (
        service.unionByName(expenses, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            bool_or(source == "service_data").alias("in_service"),
            bool_or(source == "expenses_by_mode").alias("in_expenses"),
        )
        .join(financial_names, ["organization", "name_key"], "left")
        .groupBy("organization", "mode_name")
        .agg(
            bool_or("in_service").alias("in_service"),
            bool_or("in_expenses").alias("in_expenses"),
            bool_or(in_all_sheets).alias("names_agree"),
        )
        .filter(col("in_service"))
    )
    org_flags = (
        financial_names.select("organization", "source")
        .union(organizations.select("organization", lit("list")))
        .union(organizations.select(trim("organization"), lit("stripped_list")))
        .groupBy("organization")
        .agg(
            bool_or(source == "list").alias("is_listed"),
            bool_or(source == "stripped_list").alias("is_listed_stripped"),
            bool_or(source == "financials").alias("in_financials"),
        )
    )

    reason = (
        when(~col("is_listed") & col("is_listed_stripped"), "listed_with_spaces")
        .when(~col("is_listed"), "not_listed")
        .when(~col("in_expenses"), "no_expenses")
        .when(~col("in_financials"), "no_financials")
        .when(~col("names_agree"), "common_name_differs")
    )
    return (
        mode_flags.join(org_flags, "organization", "left")
        .fillna(False)
        .select("organization", "mode_name", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def custom_ratio(
    spark: SparkSession,
    data_dir: str,
    numerator: str = "total_annual_expenses_by_mode",
    denominator: str = "annual_upt",
    result_name: str = "cost_per_trip",
    operation: str = "mean",
) -> DataFrame:
    """Divide one form column by another, per organization, year and mode.

    Either column may be a service measure, the mode's operating expenses, or an amount on the
    Operating row of the financial sheet, such as the fares. The operation 'mean' divides the two
    means. 'sum' divides the numerator's total by each distinct denominator value. Each sheet is
    aggregated before the join, so join fan-out cannot double-count rows.
    """
    measures_by_table = {
        SERVICE.table: set(SERVICE_MEASURES),
        EXPENSES.table: {"total_annual_expenses_by_mode"},
        FINANCIALS.table: {
            "total_annual_revenues_expended",
            "fare_revenues",
            *FUNDING_SOURCES,
        },
    }
    reserved_names = {
        *SERVICE.columns,
        *FINANCIALS.columns,
        *REPORT_KEYS,
        "numerator",
        "denominator",
    }
    if result_name.lower() in reserved_names | {"date_uploaded"}:
        raise ValueError(f"There already is a column named {result_name!r}.")
    if unknown_cols := {numerator, denominator}.difference(*measures_by_table.values()):
        raise ValueError(f"Not a figure of form RR-20: {sorted(unknown_cols)}")
    if operation not in ("mean", "sum"):
        raise ValueError("The operation is either 'mean' or 'sum'.")

    # Unlike avg over doubles, decimal sums are exactly 0 when the values cancel out.
    dividend, divisor = (
        F.sum(col(c).cast(EXACT_DECIMAL)).cast("double")
        for c in (numerator, denominator)
    )
    divisors = collect_set(denominator)
    if operation == "mean":
        dividend = try_divide(dividend, count(numerator))
        divisors = array(try_divide(divisor, count(denominator)))
    agg_exprs = [
        (numerator, dividend.alias("numerator")),
        (denominator, divisors.alias("divisors")),
    ]

    joined = None
    for sheet, keys in (
        (SERVICE, REPORT_MODE_KEYS),
        (EXPENSES, REPORT_MODE_KEYS),
        (FINANCIALS, REPORT_KEYS),
    ):
        sheet_aggs = [
            expr for name, expr in agg_exprs if name in measures_by_table[sheet.table]
        ]
        if sheet is FINANCIALS and not sheet_aggs:
            continue
        uploads = read_table(spark, data_dir, sheet.table)
        uploads = uploads.select(*sheet.columns, "date_uploaded").withColumnsRenamed(
            COLUMN_ALIASES
        )
        df = get_latest_upload(uploads, REPORT_KEYS)
        if sheet is not SERVICE:
            df = df.filter(col("operating_capital") == "Operating")
        summary = (
            df.distinct().groupBy(*keys).agg(*sheet_aggs)
            if sheet_aggs
            else df.select(keys).distinct()
        )
        joined = summary if joined is None else joined.join(summary, keys)

    return joined.select(
        *REPORT_MODE_KEYS, "numerator", explode_outer("divisors").alias("denominator")
    ).withColumn(result_name, divide(col("numerator"), col("denominator")))

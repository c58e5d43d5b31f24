"""Schema validation using declared, inferred and user-defined rules.

Every job reports all failures in one pass instead of failing fast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    expr,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, NumericType, TimestampNTZType, TimestampType

from formcheck.functions.arithmetic import EXACT_DECIMAL
from formcheck.functions.names import named
from formcheck.operators.uploads import get_latest_upload
from formcheck.plans.facilities import (
    FACILITY_COUNTS,
    OWNERSHIP_COLUMNS,
    PREVIOUS_YEAR,
    REPORT_YEAR,
    SIZE_COLUMNS,
)
from formcheck.sources.folders import CSV_OPTIONS, CSV_READ_OPTIONS, new_run_folder
from formcheck.sources.forms import (
    A30_VEHICLES,
    EXPENSES,
    FINANCIALS,
    INVENTORY,
    SERVICE,
)
from formcheck.sources.tables import read_table

HOME_STATE = "CA"


@dataclass(frozen=True)
class Schema:
    """Expected column types and value constraints for a table. Ranges are inclusive."""

    types: dict[str, str]
    allow_extra_columns: bool
    not_null: tuple[str, ...] = ()
    equals: dict[str, str] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    at_least: dict[str, str] = field(default_factory=dict)
    at_most: dict[str, str] = field(default_factory=dict)


_A10_LABELS = (
    "agency",
    "city",
    "state_code",
    "organization_type",
    "reporter_type",
    "mode_code",
    "tos",
)
# Facility rows must have non-null labels and counts, the home state code and a published year.
A10_SCHEMA = Schema(
    types={
        "row_id": "bigint",
        "report_year": "bigint",
        **dict.fromkeys(_A10_LABELS, "string"),
        **dict.fromkeys([*FACILITY_COUNTS, *OWNERSHIP_COLUMNS], "double"),
    },
    allow_extra_columns=False,
    not_null=(*_A10_LABELS, *FACILITY_COUNTS),
    equals={"state_code": HOME_STATE},
    ranges={"report_year": (PREVIOUS_YEAR, REPORT_YEAR)},
)
# Required A-30 columns and plausible ranges for vehicle service life, age and seating capacity.
A30_SCHEMA = Schema(
    types={**A30_VEHICLES.columns, "date_uploaded": "date"},
    allow_extra_columns=True,
    not_null=(
        "organization",
        "vin",
        "ada_accessible_vehicles_0_no_1_yes",
        "vehicle_type_code",
        "avg__expected_service_years_when_new",
        "year_of_manufacture",
        "useful_life_remaining",
        "vehicle_length_ft_",
    ),
    ranges={
        "avg__estimated_service_years_when_new": (8, 14),
        "avg__expected_service_years_when_new": (8, 14),
        "year_of_manufacture": (2002, 2023),
        "useful_life_remaining": (-16, 22),
        "seating_capacity": (4, 49),
    },
)
# Each of these columns must be unique across all vehicles, regardless of organization.
A30_IDENTIFIERS = ("vin", "rvi_id")

BOUNDS_SCHEMA = "column_name string, lower_bound double, upper_bound double"

FORM_TABLES = tuple(
    s.table for s in (SERVICE, EXPENSES, FINANCIALS, INVENTORY, A30_VEHICLES)
)
BASELINE_END = date(2023, 9, 15)
# Bounds are stored as strings to keep timestamps readable and large integers exact.
INFERRED_RULES_SCHEMA = (
    "column_name string, data_type string, is_nullable boolean, lower_bound string, "
    "upper_bound string"
)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"


def explode_rule_violations(df: DataFrame, schema: Schema) -> Column:
    """Return a generator expression that emits one row per rule violation in each input row.

    The output fields are ``column_name``, ``rule_name`` and the invalid ``value`` as a string.
    Values are cast to their declared type before validation. A failed cast violates only 'type',
    and a null can violate only 'not_null'. Raises ValueError for missing or disallowed columns.
    """
    missing = [name for name in schema.types if name not in df.columns]
    extra = [name for name in df.columns if name not in schema.types]
    if missing:
        raise ValueError(f"The table lacks declared columns: {missing}")
    if extra and not schema.allow_extra_columns:
        raise ValueError(f"The table has undeclared columns: {extra}")

    actual_types = dict(df.dtypes)
    checks = []
    for name, data_type in schema.types.items():
        raw, value = named(name), named(name).try_cast(data_type)
        if actual_types[name] != data_type:
            checks.append((name, "type", raw, raw.isNotNull() & value.isNull()))
        if name in schema.not_null:
            checks.append((name, "not_null", raw, raw.isNull()))
        if name in schema.equals:
            checks.append((name, "equals", value, value != schema.equals[name]))
        if name in schema.ranges:
            checks.append((name, "range", value, ~value.between(*schema.ranges[name])))
        if name in schema.at_least:
            lower_bound = lit(schema.at_least[name]).cast(data_type)
            checks.append((name, "at_least", value, value < lower_bound))
        if name in schema.at_most:
            upper_bound = lit(schema.at_most[name]).cast(data_type)
            checks.append((name, "at_most", value, value > upper_bound))

    violations = [
        when(
            is_violated,
            struct(
                lit(name).alias("column_name"),
                lit(rule).alias("rule_name"),
                value.cast("string").alias("value"),
            ),
        )
        for name, rule, value, is_violated in checks
        or [("", "", lit(None), lit(False))]
    ]
    return inline(array_compact(array(*violations)))


def validate_a10_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return A-10 schema violations, such as nulls, out-of-state codes and unpublished years.

    A table-level rule also checks that the rounded facility total is an integer. Its result is
    written to ``a10_table_rules`` along with the unrounded sum.
    """
    output_dir = output_dir or new_run_folder(spark, "validate_a10_schema")
    facilities_df = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")
    failures_df = facilities_df.select(
        col("row_id").try_cast("bigint"),
        explode_rule_violations(facilities_df, A10_SCHEMA),
    )

    total = coalesce(F.sum(col("total_facilities").try_cast(EXACT_DECIMAL)), lit(0))
    check_df = facilities_df.agg(
        lit("rounded_sum_is_whole").alias("rule_name"),
        total.alias("total_facilities"),
        when(bround(total) % 1 == 0, "pass").otherwise("fail").alias("check_status"),
    )
    check_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(
        f"{output_dir}/a10_table_rules"
    )
    return failures_df.withColumnRenamed("value", "failure_value")


def validate_a30_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return type, not-null, range and uniqueness violations in the latest A-30 uploads."""
    uploads_df = read_table(spark, data_dir, "a30_vehicles")
    violations = explode_rule_violations(uploads_df, A30_SCHEMA)
    latest_df = (
        get_latest_upload(uploads_df, ["organization"])
        .select(*A30_SCHEMA.types)
        .distinct()
    )
    key_columns = [col("organization").cast("string"), col("vin").cast("string")]

    rule, value = col("rule_name"), col("value")
    failures_df = latest_df.select(*key_columns, violations).select(
        "organization",
        "vin",
        "column_name",
        "rule_name",
        when(rule == "range", value.cast("double")).alias("number_value"),
        when(rule == "type", value).alias("text_value"),
    )

    # Placeholders such as PENDING can skew the data. Aggregating and joining back on null-safe
    # keys lets AQE split skewed partitions, which it cannot do for a window partitioned by value.
    id_structs = [
        struct(
            lit(name).alias("column_name"), col(name).cast("string").alias("text_value")
        )
        for name in A30_IDENTIFIERS
    ]
    ids_df = latest_df.select(*key_columns, inline(array(*id_structs)))
    ids_df = ids_df.filter(col("text_value").isNotNull())
    duplicate_ids_df = (
        ids_df.groupBy(
            col("column_name").alias("kind"), col("text_value").alias("shared")
        )
        .count()
        .filter(col("count") > 1)
    )
    join_condition = [
        col("column_name") == col("kind"),
        col("text_value").eqNullSafe(col("shared")),
    ]
    duplicates_df = ids_df.join(duplicate_ids_df, join_condition, "left_semi")
    return failures_df.unionByName(
        duplicates_df.withColumn("rule_name", lit("unique")), allowMissingColumns=True
    )


def profile_a30_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls and range of each A-30 column as a starting point for a schema."""
    return profile_columns(read_table(spark, data_dir, "a30_vehicles"))


def profile_a10_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls and range of each A-10 column as a starting point for a schema."""
    return profile_columns(spark.read.parquet(f"{data_dir}/a10_facilities.parquet"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column, computed from value counts in a single scan."""
    type_structs, value_structs = [], []
    for column in df.schema:
        name = lit(column.name).alias("column_name")
        type_structs.append(
            struct(name, lit(column.dataType.simpleString()).alias("data_type"))
        )
        # Compare doubles numerically so that 0.0 equals -0.0. Compare other types as strings.
        text = (
            lit(None) if isinstance(column.dataType, DoubleType) else named(column.name)
        )
        number = (
            named(column.name)
            if isinstance(column.dataType, NumericType)
            else lit(None)
        )
        value_structs.append(
            struct(
                name,
                text.cast("string").alias("text"),
                number.cast("double").alias("number"),
            )
        )

    is_null = col("text").isNull() & col("number").isNull()
    profile_df = (
        df.select(inline(array(*value_structs)))
        .groupBy("column_name", "text", "number")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(when(is_null, col("count"))).alias("n_null"),
            count_if(~is_null).alias("n_distinct"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    return (
        df.sparkSession.range(1, numPartitions=1)
        .select(inline(array(*type_structs)))
        .join(profile_df, "column_name", "left")
        .fillna(0, ["n_rows", "n_null", "n_distinct"])
        .select(
            "column_name",
            "data_type",
            "n_rows",
            "n_null",
            (col("n_null") > 0).alias("is_nullable"),
            "n_distinct",
            "min_value",
            "max_value",
        )
    )


def check_against_inferred_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    this_year: int = REPORT_YEAR,
    last_year: int = PREVIOUS_YEAR,
    bounds_path: str | None = None,
) -> DataFrame:
    """Return this year's facility counts that fall outside last year's min/max bounds.

    The inferred bounds are saved. Pass ``bounds_path`` to reuse them in a later run.
    """
    facilities_df = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")
    unpivoted_df = facilities_df.unpivot(
        ["row_id", "report_year"], list(FACILITY_COUNTS), "column_name", "value"
    )
    value = col("value")
    lower = col("lower_bound")
    upper = col("upper_bound")

    if bounds_path is None:
        output_dir = output_dir or new_run_folder(
            spark, "check_against_inferred_schema"
        )
        bounds_path = f"{output_dir}/inferred_bounds/{last_year}"
        (
            unpivoted_df.filter(col("report_year") == last_year)
            .groupBy("column_name")
            .agg(F.min(value).alias("lower_bound"), F.max(value).alias("upper_bound"))
            .write.mode("overwrite")
            .parquet(bounds_path)
        )
    # Small enough to broadcast: one row for each of the five facility count columns.
    bounds_df = broadcast(spark.read.schema(BOUNDS_SCHEMA).parquet(bounds_path))

    return (
        unpivoted_df.filter(col("report_year") == this_year)
        .join(bounds_df, "column_name")
        .filter(~value.between(lower, upper))
        .select(
            "row_id",
            "column_name",
            when(value < lower, "at_least").otherwise("at_most").alias("rule_name"),
            value.alias("failure_value"),
            lower,
            upper,
        )
    )


def infer_and_enforce_schemas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = FORM_TABLES,
    baseline_end: date = BASELINE_END,
    schema_dir: str | None = None,
    organization_columns: Sequence[str] = ("organization", "organization_legal_name"),
) -> DataFrame:
    """Infer each form table's schema from baseline uploads and validate later uploads against it.

    Schemas are saved as CSV in ``schemas/<table>`` so staff can edit them. Pass ``schema_dir`` to
    reuse saved schemas and skip inference. All failures are written to ``schema_failures``, and
    the result lists each column's rules with counts of failing rows and organizations.
    The organization comes from the first of ``organization_columns`` in the table, or is null.
    """
    output_dir = output_dir or new_run_folder(spark, "infer_and_enforce_schemas")
    upload_date = col("date_uploaded")
    rule = col("rule_name")

    def cast_bound_to_double(bound: str) -> Column:
        since_epoch = col(bound).cast("timestamp_ntz") - lit("1970-01-01").cast(
            "timestamp_ntz"
        )
        data_type = col("data_type")
        return (
            when(
                data_type == "timestamp_ntz",
                since_epoch.cast("decimal(20, 6)").cast("double"),
            )
            .when(data_type == "timestamp", col(bound).cast("timestamp").cast("double"))
            .otherwise(col(bound).try_cast("double"))
            .alias(bound)
        )

    summary_dfs = []
    for name in tables:
        df = read_table(spark, data_dir, name)
        schema_path = f"{schema_dir or f'{output_dir}/schemas'}/{name}"
        if schema_dir is None:
            baseline_df = df.filter(
                upload_date.isNull() | (upload_date < baseline_end)
            ).drop(upload_date)
            infer_schema(baseline_df).write.mode("overwrite").options(
                **CSV_OPTIONS
            ).csv(schema_path)
        schema_df = spark.read.schema(INFERRED_RULES_SCHEMA).options(
            **CSV_READ_OPTIONS, enforceSchema=False
        )
        schema_df = schema_df.csv(schema_path)

        recent_df = df.filter(upload_date >= baseline_end)
        org_column = next(
            (column for column in organization_columns if column in df.columns), None
        )
        failures_df = enforce_schema(recent_df, schema_df, org_column)
        failures_df = failures_df.select(lit(name).alias("table_name"), "*")
        failures_path = f"{output_dir}/schema_failures/{name}"
        failures_df.write.mode("overwrite").parquet(failures_path)
        counts_df = (
            spark.read.schema(failures_df.schema)
            .parquet(failures_path)
            .groupBy("column_name")
            .agg(
                count_if(rule == "not_null").alias("n_null_failures"),
                count_if(rule == "at_least").alias("n_below"),
                count_if(rule == "at_most").alias("n_above"),
                count_distinct("organization").alias("n_organizations"),
            )
        )
        summary_dfs.append(
            schema_df.join(counts_df, "column_name", "left").select(
                lit(name).alias("table_name"),
                "column_name",
                "is_nullable",
                cast_bound_to_double("lower_bound"),
                cast_bound_to_double("upper_bound"),
                lit(recent_df.count()).cast("bigint").alias("n_checked"),
                *[
                    coalesce(column, lit(0)).alias(column)
                    for column in counts_df.columns[1:]
                ],
            )
        )
    return reduce(DataFrame.unionByName, summary_dfs)


def infer_schema(baseline_df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, nullability and min/max bounds, if any."""
    column_structs = []
    for column in baseline_df.schema:
        has_bounds = isinstance(
            column.dataType, NumericType | TimestampNTZType | TimestampType
        )
        value = named(column.name) if has_bounds else lit(None).cast("double")
        is_nullable = count(named(column.name)) < greatest(count("*"), lit(1))
        # Save the UTC offset so timestamps are unambiguous across session time zones and DST.
        is_tz_aware = isinstance(column.dataType, TimestampType)
        lower, upper = (
            (
                date_format(bound, TIMESTAMP_FORMAT)
                if is_tz_aware
                else bound.cast("string")
            )
            for bound in (F.min(value), F.max(value))
        )
        column_structs.append(
            struct(
                lit(column.name).alias("column_name"),
                lit(column.dataType.simpleString()).alias("data_type"),
                is_nullable.alias("is_nullable"),
                lower.alias("lower_bound"),
                upper.alias("upper_bound"),
            )
        )
    return baseline_df.agg(array(*column_structs).alias("columns")).select(
        inline("columns")
    )


def enforce_schema(
    df: DataFrame, schema_df: DataFrame, org_column: str | None
) -> DataFrame:
    """Return all violations of a saved schema, with each row's organization if available."""
    columns = schema_df.collect()
    schema = Schema(
        types={column.column_name: column.data_type for column in columns},
        allow_extra_columns=True,
        not_null=tuple(
            column.column_name for column in columns if not column.is_nullable
        ),
        at_least={c.column_name: c.lower_bound for c in columns if c.lower_bound},
        at_most={c.column_name: c.upper_bound for c in columns if c.upper_bound},
    )
    organization = named(org_column) if org_column else lit(None).cast("string")
    return df.select(
        organization.alias("organization"), explode_rule_violations(df, schema)
    )


def custom_rule_check(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, Column | str]] | None = None,
    sql_rules: Sequence[str] = (),
) -> DataFrame:
    """Count the A-10 rows and agencies that violate each user-defined rule, by year.

    A rule is a name and a predicate that valid rows satisfy, given as a Column or SQL expression.
    Each ``sql_rules`` entry is a single string, such as "has_city: length(city) > 0". The result is
    unknown if any referenced column is null. Four default rules apply if none are provided.
    """
    if sql_rules:
        rules = [*(rules or ()), *(rule.partition(":")[::2] for rule in sql_rules)]
    if rules is None:
        rules = [
            (
                "general_below_one",
                sum(col(name).cast(EXACT_DECIMAL) for name in SIZE_COLUMNS) < 1,
            ),
            ("total_is_whole", col("total_facilities") % 1 == 0),
            ("total_positive", col("total_facilities") > 0),
            ("state_is_ca", col("state_code") == HOME_STATE),
        ]
    if not rules or len(dict(rules)) < len(rules):
        raise ValueError("Give at least one rule, and each rule its own name.")

    facilities_df = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")
    result_structs = []
    for name, condition in rules:
        condition = expr(condition) if isinstance(condition, str) else condition
        # AND and OR do not always propagate nulls, so null-check every referenced column.
        analyzed_plan = facilities_df.select(condition)._jdf.queryExecution().analyzed()
        references = analyzed_plan.references().iterator()
        while references.hasNext():
            condition = when(named(references.next().name()).isNotNull(), condition)
        result_structs.append(
            struct(lit(name).alias("rule_name"), condition.alias("holds"))
        )
    is_valid = col("holds")
    return (
        facilities_df.select("report_year", "agency", inline(array(*result_structs)))
        .groupBy("report_year", "rule_name")
        .agg(
            count_if(is_valid).alias("n_pass"),
            count_if(~is_valid).alias("n_fail"),
            count_if(is_valid.isNull()).alias("n_unknown"),
            count_distinct(when(~is_valid, col("agency"))).alias("n_agencies_failing"),
        )
    )

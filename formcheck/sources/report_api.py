"""Load the report documents pulled from the reporting service.

``api_reports`` has one JSON document per pull. A document holds a few header fields and any number
of nested tables, each an object with a ``Data`` array of rows. Reports are pulled repeatedly and
possibly out of order, and some documents arrive truncated.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    convert_timezone,
    count_if,
    explode,
    floor,
    format_string,
    from_json,
    json_array_length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    schema_of_variant,
    struct,
    translate,
    try_make_timestamp_ntz,
    try_variant_get,
    when,
)

from formcheck.operators.uploads import (
    compact_upserts,
    list_committed_versions,
    read_upserted_table,
)
from formcheck.session import setting
from formcheck.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, new_run_folder
from formcheck.sources.forms import CLOSED_YEAR, OPEN_YEAR

LOCAL_ZONE = "America/Los_Angeles"

RR20_VARIANTS = (
    "ReportingRR20_Rural",
    "ReportingRR20_Intercity",
    "ReportingRR20_Urban_Tribal",
)
_CHOICE_TYPE = "struct<Id: bigint, Text: string>"
_RR20_ROW = {
    "Id": "bigint",
    "Mode": _CHOICE_TYPE,
    "AnnualVRM": "double",
    "AnnualVRH": "double",
    "AnnualUPT": "double",
    "VOMX": "double",
    "SponsoredUPT": "double",
}
_P50_ROW = {
    "Id": "bigint",
    "Mode": _CHOICE_TYPE,
    "Type": _CHOICE_TYPE,
    "FeedName": "string",
    "Notes": "string",
}
DECLARED_TABLES = {**dict.fromkeys(RR20_VARIANTS, _RR20_ROW), "ReportingP50": _P50_ROW}
HEADER_FIELDS = """
    ReportId: bigint,
    Organization: string,
    ReportPeriod: string,
    ReportStatus: string,
    ReportLastModifiedDate: string,
    Submitter: struct<Desk: string, Office: struct<City: string, District: bigint>>
"""
JSON_OBJECT_TYPE = "map<string, variant>"
ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Matches an object without two kinds of invalid JSON that Spark's parser accepts: single quotes,
# and control characters inside a string.
STRICT_OBJECT_PATTERN = r"""^\s*+\{(?:[^"']++|"(?:[^"\\\x00-\x1F]++|\\[^'])*+")*+\z"""

# Month/day/year and a 12-hour clock, as in 11/6/2023 5:36:09 PM.
MODIFIED_TIME_PATTERN = (
    r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4}) "
    r"(0?[1-9]|1[0-2]):([0-5][0-9]):([0-5][0-9]) [AP]M\z"
)

NEWEST_REPORTS_SCHEMA = (
    "report_id bigint, last_modified timestamp_ntz, pulled_at timestamp_ntz, pull_id bigint, "
    "organization string, report_period string, report_status string, n_pulls bigint"
)


def report_schema(*tables: str) -> str:
    """Build the DDL schema for the report header and the given tables, omitting other fields."""
    fields = [HEADER_FIELDS]
    for table in tables:
        row = ", ".join(
            f"{key}: {data_type}" for key, data_type in DECLARED_TABLES[table].items()
        )
        fields.append(f"{table}: struct<Data: array<struct<{row}>>>")
    return f"struct<{', '.join(fields)}>"


def parse_pulls(pulls: DataFrame, schema: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Parse ``report_json`` into ``report``; null unless it is a single complete JSON object."""
    # from_json alone would partially parse a truncated document and ignore trailing text.
    # Wrapped as the first of two array elements, a document must be complete with nothing after it.
    text = col("report_json")
    is_single_value = json_array_length(concat(lit("["), text, lit(",null]"))) == 2
    is_valid = is_single_value & text.rlike(STRICT_OBJECT_PATTERN)
    report = when(is_valid, from_json(text, schema, {"mode": mode}))
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the JSON.
    return pulls.withColumn("report", explode(array(report)))


def header_columns() -> list[Column]:
    """Return the header columns of a parsed ``report``, with the modified time as a UTC timestamp."""
    text = col("report.ReportLastModifiedDate")
    month, day, year, hour, minute, second = (
        regexp_extract(text, MODIFIED_TIME_PATTERN, group).cast("int")
        for group in range(1, 7)
    )
    hour = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    modified_at = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return [
        col("report.ReportId").alias("report_id"),
        col("report.Organization").alias("organization"),
        col("report.ReportPeriod").alias("report_period"),
        col("report.ReportStatus").alias("report_status"),
        when(text.rlike(MODIFIED_TIME_PATTERN), modified_at).alias("last_modified"),
    ]


def load_api_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all valid pulls into one flat table and quarantine the malformed ones.

    Nested objects are flattened into columns, and each declared table becomes an array column. The
    returned DataFrame omits the array columns.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    pulls = spark.read.parquet(f"{data_dir}/api_reports.parquet")

    is_valid = col("report").isNotNull()
    malformed_json = when(~is_valid, col("report_json"))
    parsed = parse_pulls(pulls, report_schema(*DECLARED_TABLES))
    parsed = parsed.withColumn("report_json", malformed_json).persist()
    flattened = parsed.filter(is_valid).select(
        "pull_id",
        *header_columns(),
        col("report.Submitter.Desk").alias("submitter_desk"),
        col("report.Submitter.Office.City").alias("submitter_office_city"),
        col("report.Submitter.Office.District").alias("submitter_office_district"),
        *[
            col(f"report.{name}.Data").alias(f"{name.lower()}_data")
            for name in DECLARED_TABLES
        ],
    )
    table_path = f"{warehouse_dir}/flat_reports.parquet"
    quarantine = parsed.filter(~is_valid).drop("report")
    try:
        flattened.write.mode("overwrite").parquet(table_path)
        quarantine.write.mode("overwrite").parquet(
            f"{warehouse_dir}/quarantine/flat_reports"
        )
    finally:
        parsed.unpersist()

    array_columns = [f"{name.lower()}_data" for name in DECLARED_TABLES]
    return spark.read.schema(flattened.schema).parquet(table_path).drop(*array_columns)


def api_report_inventory(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the pulled reports with their local modification time and their RR-20 row counts."""
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "api_report_inventory")
    pulls = spark.read.parquet(f"{data_dir}/api_reports.parquet")

    utc_ts = col("last_modified")
    local_ts = convert_timezone(lit("UTC"), lit(LOCAL_ZONE), utc_ts)
    offset_seconds = (local_ts - utc_ts).cast("bigint")
    offset = format_string(
        "%s%02d:%02d",
        when(offset_seconds < 0, "-").otherwise("+"),
        floor(F.abs(offset_seconds) / 3600),
        floor(F.abs(offset_seconds) % 3600 / 60),
    )
    row_counts = [
        array_size(f"report.{name}.Data")
        .cast("bigint")
        .alias(f"{name.removeprefix('Reporting').lower()}_rows")
        for name in RR20_VARIANTS
    ]
    inventory = (
        parse_pulls(pulls, report_schema(*RR20_VARIANTS))
        .filter(col("report").isNotNull())
        .select("pull_id", *header_columns(), *row_counts)
        .withColumn(
            "last_modified",
            concat(translate(local_ts.cast("string"), " ", "T"), offset),
        )
        .checkpoint()
    )
    inventory.write.mode("overwrite").options(**CSV_OPTIONS).csv(
        f"{output_dir}/report_inventory"
    )
    return inventory


def api_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each report's P-50 table into flat rows, extracting ``Text`` from nested cells."""
    pulls = spark.read.parquet(f"{data_dir}/api_reports.parquet")
    return (
        parse_pulls(pulls, report_schema("ReportingP50"))
        .select(
            "pull_id",
            col("report.ReportId").alias("report_id"),
            col("report.Organization").alias("organization"),
            posexplode("report.ReportingP50.Data").alias("position", "line"),
        )
        .select(
            "pull_id",
            (col("position") + 1).cast("bigint").alias("line_no"),
            "report_id",
            "organization",
            col("line.Id").alias("line_id"),
            col("line.Mode.Text").alias("mode_text"),
            col("line.Type.Text").alias("type_text"),
            col("line.FeedName").alias("feed_name"),
            col("line.Notes").alias("notes"),
        )
    )


def explode_table_cells(pulls: DataFrame) -> DataFrame:
    """Explode every nested table, declared or not, into one row per cell with a variant ``value``.

    When evaluated with ``ALLOW_DUPLICATE_KEYS_CONF`` enabled, a duplicate key keeps its last value,
    as with a declared schema. A valid document that a variant cannot represent fails the job.
    """
    return (
        parse_pulls(pulls, JSON_OBJECT_TYPE, mode="FAILFAST")
        .withColumn("report_period", col("report")["ReportPeriod"].cast("string"))
        .select(
            "pull_id", "report_period", explode("report").alias("table_name", "table")
        )
        .withColumn(
            "lines", try_variant_get("table", "$.Data", f"array<{JSON_OBJECT_TYPE}>")
        )
        .select("*", posexplode("lines").alias("position", "line"))
        .select(
            "pull_id",
            "report_period",
            "table_name",
            (col("position") + 1).cast("bigint").alias("line_no"),
            explode("line").alias("column_name", "value"),
        )
    )


def api_unnest_all_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage all report tables as one long-format table of cells, which tolerates new columns.

    An object is represented by its ``Text`` field. Numbers and text are distinguished by their
    JSON type, so the string "12" stays text.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    pulls = spark.read.parquet(f"{data_dir}/api_reports.parquet")

    value = col("value")
    json_type = col("json_type")
    is_number = json_type.isin("BIGINT", "DOUBLE") | json_type.startswith("DECIMAL")
    cells = (
        explode_table_cells(pulls)
        .withColumn(
            "value", coalesce(try_variant_get(value, "$.Text", "variant"), value)
        )
        .withColumn("json_type", schema_of_variant(value))
        .select(
            "pull_id",
            "table_name",
            "line_no",
            "column_name",
            when(is_number, value.cast("double")).alias("number_value"),
            when(json_type.isin("STRING", "BOOLEAN"), value.cast("string")).alias(
                "text_value"
            ),
        )
    )
    table_path = f"{warehouse_dir}/report_cells.parquet"
    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "true"):
        cells.write.mode("overwrite").parquet(table_path)
    return spark.read.schema(cells.schema).parquet(table_path)


def api_schema_drift(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
) -> DataFrame:
    """Detect nested tables and columns that were added or dropped between two reporting periods.

    Declared and observed columns are merged into the ``report_schema`` table. It is append-only,
    since older reports must stay readable.
    """
    ensure_checkpoint_dir(spark)
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    pulls = spark.read.parquet(f"{data_dir}/api_reports.parquet")

    period = col("report_period")
    old_col = f"n_rows_{last_year}"
    new_col = f"n_rows_{this_year}"
    status = (
        when(col(old_col) == 0, "added")
        .when(col(new_col) == 0, "dropped")
        .otherwise("kept")
    )
    drift = (
        explode_table_cells(pulls)
        .filter(period.isin(str(last_year), str(this_year)))
        .groupBy(
            concat(lower("table_name"), lit("_data")).alias("table_name"), "column_name"
        )
        .agg(
            count_if(period == str(last_year)).alias(old_col),
            count_if(period == str(this_year)).alias(new_col),
        )
        .withColumn("drift", status)
    )
    with setting(spark, ALLOW_DUPLICATE_KEYS_CONF, "true"):
        drift = drift.checkpoint()

    declared_columns = [
        [f"{table.lower()}_data", key]
        for table, row in DECLARED_TABLES.items()
        for key in row
    ]
    schema_dir = f"{warehouse_dir}/report_schema"
    ddl = "table_name string, column_name string"
    committed_versions = list_committed_versions(spark, schema_dir)
    (
        drift.select("table_name", "column_name")
        .union(spark.createDataFrame(declared_columns, ddl))
        .subtract(spark.read.schema(ddl).parquet(*committed_versions))
        .write.mode("overwrite")
        .parquet(f"{schema_dir}/version={len(committed_versions)}")
    )
    return drift


def api_report_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cut_dates: Sequence[date] = (date(2023, 11, 5),),
) -> DataFrame:
    """Upsert the latest version of each report, handling duplicate and out-of-order pulls.

    A backlog is merged in batches split at ``cut_dates``, so a failure loses only one batch. The
    result does not depend on the batch boundaries.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    remaining = spark.read.parquet(f"{data_dir}/api_reports.parquet")
    for cutoff in sorted(cut_dates):
        is_before_cutoff = col("pulled_at") < lit(cutoff).cast("timestamp_ntz")
        merge_pulls(remaining.filter(is_before_cutoff), warehouse_dir)
        remaining = remaining.filter(~is_before_cutoff)
    merge_pulls(remaining, warehouse_dir)

    table_dir = f"{warehouse_dir}/newest_reports"
    return read_upserted_table(
        spark, table_dir, NEWEST_REPORTS_SCHEMA, ["report_id"]
    ).select(
        "report_id",
        "pull_id",
        "organization",
        "report_period",
        "report_status",
        "last_modified",
        "n_pulls",
    )


def merge_pulls(pulls: DataFrame, warehouse_dir: str) -> None:
    """Upsert one batch of pulls into the ``newest_reports`` table.

    Keeps the most recently modified version, breaking ties by latest pull. Pulls are recorded in
    ``pull_log``, so a replayed pull is not counted twice. The reports are written last, and the next
    batch overwrites any partial log or quarantine output from an uncommitted batch.
    """
    spark = pulls.sparkSession
    table_dir = f"{warehouse_dir}/newest_reports"
    log_dir = f"{warehouse_dir}/pull_log"
    version = len(list_committed_versions(spark, table_dir))
    compact_upserts(
        spark, table_dir, NEWEST_REPORTS_SCHEMA, ["report_id"], before=version
    )

    # Keep the raw JSON only for quarantined rows. A left join, unlike an anti join, is not pushed
    # below that projection, so the documents stay out of the shuffle.
    has_report_id = col("report_id").isNotNull()
    seen_ids = spark.read.schema("pull_id bigint").parquet(
        *list_committed_versions(spark, log_dir, version)
    )
    new_pulls = (
        parse_pulls(pulls, report_schema())
        .select("pull_id", "pulled_at", *header_columns(), "report_json")
        .withColumn("report_json", when(~has_report_id, col("report_json")))
        .join(seen_ids.withColumn("seen", lit(True)), "pull_id", "left")
        .filter(col("seen").isNull())
        .drop("seen")
    )
    new_pulls.write.mode("overwrite").parquet(f"{log_dir}/version={version}")
    batch = spark.read.schema(new_pulls.schema).parquet(f"{log_dir}/version={version}")
    (
        batch.filter(~has_report_id)
        .select("pull_id", "pulled_at", "report_json")
        .write.mode("overwrite")
        .parquet(f"{warehouse_dir}/quarantine/unusable_pulls/version={version}")
    )

    updates = batch.filter(has_report_id).withColumn("n_pulls", lit(1))
    existing = read_upserted_table(
        spark,
        table_dir,
        NEWEST_REPORTS_SCHEMA,
        ["report_id"],
        among=updates.select("report_id"),
    )
    sort_keys = ["last_modified", "pulled_at", "pull_id"]
    latest_record = F.max(
        struct(*sort_keys, "organization", "report_period", "report_status")
    )
    (
        updates.unionByName(existing, allowMissingColumns=True)
        .groupBy("report_id")
        .agg(latest_record.alias("winner"), F.sum("n_pulls").alias("n_pulls"))
        .select("report_id", "winner.*", "n_pulls")
        .write.mode("overwrite")
        .parquet(f"{table_dir}/version={version}")
    )

"""Submission history, consistency checks and organization name matching.

The form tables retain every upload, and organizations are identified only by a free-text name.
These jobs show staff the latest data, revisions, conflicts between sheets, and which names refer
to the same organization.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    asc_nulls_first,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode_outer,
    get,
    inline,
    lag,
    lead,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_replace,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from formcheck.functions.arithmetic import EXACT_DECIMAL
from formcheck.operators.matching import connected_components, match_within_one_edit
from formcheck.operators.uploads import get_latest_upload
from formcheck.sources.folders import ensure_checkpoint_dir
from formcheck.sources.forms import (
    A30_VEHICLES,
    ANNUAL_REPORT_KEY,
    EXPENSES,
    FINANCIALS,
    INVENTORY,
    OPEN_YEAR,
    SERVICE,
    SERVICE_MEASURES,
)
from formcheck.sources.report_api import RR20_VARIANTS, parse_pulls, report_schema
from formcheck.sources.tables import read_table

ANNUAL_SHEETS = (SERVICE, EXPENSES, FINANCIALS)
# Columns that identify a line item within a report, on the sheets that have them.
ROW_LABEL_COLUMNS = ["mode_name", "operating_capital"]
# Maps each service sheet measure to its field name in the reporting API.
API_MEASURES = {
    "annual_vrm": "AnnualVRM",
    "annual_vrh": "AnnualVRH",
    "annual_upt": "AnnualUPT",
    "vomx": "VOMX",
}


def latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated service rows from the latest upload per organization and year."""
    service = read_table(spark, data_dir, "service_data")
    service = service.select(*SERVICE.columns, "date_uploaded")
    return get_latest_upload(service, ANNUAL_REPORT_KEY).distinct()


def submission_coverage(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Report each listed organization's progress and missing forms for the year, for reminders."""
    sheets = sorted(
        [*ANNUAL_SHEETS, INVENTORY, A30_VEHICLES], key=lambda sheet: sheet.table
    )
    upload_dfs = []
    for sheet in sheets:
        df = read_table(spark, data_dir, sheet.table)
        if "fiscal_year" in sheet.columns:
            df = df.filter(col("fiscal_year") == year)
        organization = col(sheet.organization_column).alias("organization")
        table = lit(sheet.table).alias("table")
        upload_dfs.append(df.select(organization, table, "date_uploaded"))

    submitted_tables = [
        when(bool_or(col("table") == sheet.table), sheet.table) for sheet in sheets
    ]
    upload_stats = (
        reduce(DataFrame.unionByName, upload_dfs)
        .groupBy("organization")
        .agg(
            array(*submitted_tables).alias("sent"),
            F.min("date_uploaded").alias("first_upload"),
            F.max("date_uploaded").alias("last_upload"),
            count_distinct("date_uploaded").alias("n_upload_days"),
        )
    )

    organizations = spark.read.parquet(f"{data_dir}/organizations.parquet")
    expected_tables = lit([sheet.table for sheet in sheets])
    missing_tables = array_except(expected_tables, coalesce("sent", array()))
    progress = (
        when(col("sent").isNull(), "not_started")
        .when(size(missing_tables) == 0, "complete")
        .otherwise("started")
    )
    return (
        organizations.select(trim("organization").alias("organization"))
        .distinct()
        .join(upload_stats, "organization", "left")
        .select(
            "organization",
            missing_tables.alias("missing_tables"),
            "first_upload",
            "last_upload",
            coalesce("n_upload_days", lit(0)).alias("n_upload_days"),
            progress.alias("progress"),
        )
    )


def submission_history(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Build the version history of each RR-20 sheet, counting rows added and removed per upload."""
    upload_keys = ["table_name", "organization", "valid_from"]
    valid_from = col("valid_from")
    occurrence_dfs = []
    for sheet in ANNUAL_SHEETS:
        # Emit each distinct row once per upload date, with the previous date it appeared on.
        occurrence_dfs.append(
            read_table(spark, data_dir, sheet.table)
            .filter((col("fiscal_year") == year) & col("date_uploaded").isNotNull())
            .groupBy(*sheet.columns)
            .agg(sort_array(collect_set("date_uploaded")).alias("days"))
            .select("*", posexplode("days").alias("position", "valid_from"))
            .select(
                lit(sheet.table).alias("table_name"),
                col(sheet.organization_column).alias("organization"),
                valid_from,
                get("days", col("position") - 1).alias("last_seen"),
            )
        )

    # Only rows with the latest last_seen date can have been in the previous upload.
    upload_stats = (
        reduce(DataFrame.unionByName, occurrence_dfs)
        .groupBy(*upload_keys, "last_seen")
        .count()
        .groupBy(*upload_keys)
        .agg(
            F.sum("count").alias("n_rows"),
            F.max("last_seen").alias("last_seen"),
            max_by("count", "last_seen").alias("n_last_seen"),
        )
    )
    version_window = Window.partitionBy("table_name", "organization").orderBy(
        valid_from
    )
    in_previous_upload = col("last_seen") == lag(valid_from).over(version_window)
    n_unchanged = when(in_previous_upload, col("n_last_seen")).otherwise(0)
    return upload_stats.select(
        *upload_keys,
        row_number().over(version_window).cast("bigint").alias("version_no"),
        lead(valid_from).over(version_window).alias("valid_to"),
        "n_rows",
        (col("n_rows") - n_unchanged).alias("n_added"),
        (lag("n_rows", default=0).over(version_window) - n_unchanged).alias(
            "n_removed"
        ),
    )


def revision_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the service measures that changed between consecutive uploads."""
    service = read_table(spark, data_dir, "service_data")
    service = service.withColumnRenamed("organization_legal_name", "organization")
    report_keys = ["organization", "fiscal_year"]

    # A revision pairs an old and a new upload. The struct join key lets null dates match.
    version_window = Window.partitionBy(*report_keys).orderBy(
        asc_nulls_first("date_uploaded")
    )
    upload_key = struct(*report_keys, "date_uploaded")
    revisions = (
        service.select(*report_keys, "date_uploaded")
        .distinct()
        .withColumn("previous", lag(upload_key).over(version_window))
        .filter(col("previous").isNotNull())
        .select(
            "date_uploaded",
            posexplode(array("previous", upload_key)).alias("side", "upload"),
        )
    )
    is_new = col("side") == 1
    cells = [
        struct(
            lit(name).alias("column_name"),
            F.min(when(~is_new, col(name))).alias("old_value"),
            F.min(when(is_new, col(name))).alias("new_value"),
        )
        for name in SERVICE_MEASURES
    ]
    change_kind = (
        when(bool_and(is_new), "mode_added")
        .when(bool_and(~is_new), "mode_removed")
        .otherwise("edited")
    )
    return (
        service.withColumn("upload", upload_key)
        .drop("date_uploaded")
        .join(revisions, "upload")
        .groupBy(*report_keys, "date_uploaded", "mode_name")
        .agg(array(*cells).alias("cells"), change_kind.alias("change_kind"))
        .select(
            *report_keys, "date_uploaded", "mode_name", inline("cells"), "change_kind"
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def conflicting_submission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells with conflicting values in the latest submissions; the checks use the minimum."""
    cell_dfs = []
    for sheet in ANNUAL_SHEETS:
        uploads = read_table(spark, data_dir, sheet.table)
        row_keys = ANNUAL_REPORT_KEY + [
            name for name in ROW_LABEL_COLUMNS if name in sheet.columns
        ]
        measure_cols = [
            name for name, data_type in sheet.columns.items() if data_type == "double"
        ]

        # Duplicate keys are rare, so unpivot only the rows that have them.
        join_keys = [*row_keys, "date_uploaded"]
        row_counts = get_latest_upload(
            uploads.groupBy(*join_keys).count(), ANNUAL_REPORT_KEY
        )
        duplicate_keys = row_counts.filter(col("count") > 1).alias("repeated")
        join_condition = [
            col(f"rows.{key}").eqNullSafe(col(f"repeated.{key}")) for key in join_keys
        ]
        cell_dfs.append(
            uploads.alias("rows")
            .join(duplicate_keys, join_condition, "left_semi")
            .unpivot(row_keys, measure_cols, "column_name", "value")
            .withColumnRenamed(sheet.organization_column, "organization")
            .withColumn("table_name", lit(sheet.table))
        )
    return (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cell_dfs)
        .fillna("", ROW_LABEL_COLUMNS)
        .distinct()
        .groupBy(
            "table_name",
            "organization",
            "fiscal_year",
            *ROW_LABEL_COLUMNS,
            "column_name",
        )
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .filter(col("n_values") > 1)
    )


def expense_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sum of per-mode expenses with the total on the financial sheet."""
    expenses = read_table(spark, data_dir, "expenses_by_mode")
    financials = read_table(spark, data_dir, "financials")

    join_keys = [*ANNUAL_REPORT_KEY, "operating_capital"]
    amount = coalesce("total_annual_expenses_by_mode", lit(0.0))
    expense_totals = (
        get_latest_upload(expenses, ANNUAL_REPORT_KEY)
        .select(*EXPENSES.columns)
        .distinct()
        .groupBy(*join_keys)
        .agg(F.sum(amount.cast(EXACT_DECIMAL)).cast("double").alias("mode_sum"))
    )
    reported_totals = (
        get_latest_upload(financials, ANNUAL_REPORT_KEY)
        .groupBy(*join_keys)
        .agg(F.min(amount).alias("reported_total"))
    )
    status = (
        when(col("mode_sum").isNull(), "no_modes")
        .when(col("reported_total").isNull(), "no_total")
        .when(rint("mode_sum") == rint("reported_total"), "pass")
        .otherwise("fail")
    )
    return (
        expense_totals.join(reported_totals, join_keys, "full")
        .withColumnRenamed("organization_legal_name", "organization")
        .withColumn("check_status", status)
    )


def api_sheet_reconciliation(
    spark: SparkSession, data_dir: str, year: int = OPEN_YEAR
) -> DataFrame:
    """Reconcile the latest pull from the reporting API with the service sheet, per mode."""
    pulls = spark.read.parquet(f"{data_dir}/api_reports.parquet")
    service = (
        read_table(spark, data_dir, "service_data")
        .filter(col("fiscal_year") == year)
        .withColumnRenamed("organization_legal_name", "organization")
    )

    # explode_outer keeps a pull with no line items as a row with a null mode.
    line_items = concat(
        *[coalesce(f"report.{name}.Data", array()) for name in RR20_VARIANTS]
    )
    api_rows = (
        parse_pulls(pulls, report_schema(*RR20_VARIANTS))
        .filter(col("report.ReportPeriod") == str(year))
        .groupBy(col("report.Organization").alias("organization"))
        .agg(max_by(line_items, struct("pulled_at", "pull_id")).alias("lines"))
        .select("organization", explode_outer("lines").alias("line"))
        .select(
            "organization",
            col("line.Mode.Text").alias("mode_name"),
            *[
                col("line")[api_field].alias(name)
                for name, api_field in API_MEASURES.items()
            ],
            lit(True).alias("from_api"),
        )
    )
    sheet_rows = get_latest_upload(service, ["organization"]).select(
        "organization", "mode_name", *API_MEASURES, lit(False).alias("from_api")
    )

    from_api, mismatch_exprs = col("from_api"), []
    for name in API_MEASURES:
        api_value = F.min(when(from_api, col(name)))
        sheet_value = F.min(when(~from_api, col(name)))
        mismatch_exprs.append(when(~api_value.eqNullSafe(sheet_value), name))
    modes = (
        api_rows.unionByName(sheet_rows)
        .groupBy("organization", "mode_name")
        .agg(
            bool_or(from_api).alias("in_api"),
            bool_or(~from_api).alias("in_sheet"),
            array_compact(array(*mismatch_exprs)).alias("differing"),
        )
    )

    in_api = col("in_api")
    in_sheet = col("in_sheet")
    org_window = Window.partitionBy("organization")
    org_in_both_sources = bool_or(in_api).over(org_window) & bool_or(in_sheet).over(
        org_window
    )
    outcome = (
        when(~in_sheet, "api_only")
        .when(~in_api, "sheet_only")
        .when(size("differing") > 0, "different")
        .otherwise("same")
    )
    differing_columns = when(in_api & in_sheet, col("differing")).otherwise(array())
    return (
        modes.withColumn(
            "comparable", org_in_both_sources & col("mode_name").isNotNull()
        )
        .filter(col("comparable"))
        .withColumns({"outcome": outcome, "differing_columns": differing_columns})
        .select("organization", "mode_name", "outcome", "differing_columns")
    )


def match_unlisted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each submitted name that is not on the allow-list to the closest listed name.

    Names are normalized for case and spacing, then matched within an edit distance of 1.
    """
    ensure_checkpoint_dir(spark)
    organizations = spark.read.parquet(f"{data_dir}/organizations.parquet")
    service = read_table(spark, data_dir, "service_data")
    inventory = read_table(spark, data_dir, "vehicle_inventory")

    normalized_name = regexp_replace(trim(lower("organization")), " +", " ")
    listed_orgs = organizations.select("organization").distinct()
    unlisted_orgs = (
        inventory.select("organization")
        .union(service.select("organization_legal_name"))
        .distinct()
        .join(listed_orgs, "organization", "left_anti")
        .select(
            col("organization").alias("submitted_name"), normalized_name.alias("text")
        )
        .checkpoint()
    )
    candidates = listed_orgs.groupBy(normalized_name.alias("candidate")).agg(
        count("*").alias("n_spellings"), F.min("organization").alias("listed_name")
    )
    matches = (
        match_within_one_edit(unlisted_orgs.select("text").distinct(), candidates, [])
        .groupBy("text")
        .agg(
            F.min(struct("distance", "listed_name")).alias("nearest"),
            F.sum("n_spellings").alias("n_candidates"),
        )
    )
    return unlisted_orgs.join(matches, "text", "left").select(
        "submitted_name",
        "nearest.listed_name",
        col("nearest.distance").cast("bigint").alias("distance"),
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
    )


def organization_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each organization's aliases using connected components over shared reporter IDs."""
    ensure_checkpoint_dir(spark)
    inventory = read_table(spark, data_dir, "vehicle_inventory")
    name_id_pairs = (
        inventory.select("organization", "reporter_id").distinct().checkpoint()
    )

    # Linking each name to its ID's minimum name gives the same components as linking all pairs.
    non_null_pairs = name_id_pairs.filter(col("reporter_id").isNotNull())
    min_names = non_null_pairs.groupBy(col("reporter_id").alias("id")).agg(
        F.min("organization").alias("anchor")
    )
    edges = non_null_pairs.join(
        min_names, col("reporter_id").eqNullSafe(col("id"))
    ).select(col("organization").alias("a"), col("anchor").alias("b"))
    components = connected_components(edges).withColumnRenamed("node", "organization")

    # Attribute each ID to its minimum name so that it is counted once per group.
    id_counts = min_names.groupBy(col("anchor").alias("organization")).count()
    names = (
        name_id_pairs.select("organization")
        .distinct()
        .join(components, "organization", "left")
        .join(id_counts, "organization", "left")
        .withColumn("group_name", coalesce("root", "organization"))
    )
    groups = names.groupBy(col("group_name").alias("group")).agg(
        count("*").alias("n_names"),
        coalesce(F.sum("count"), lit(0)).alias("n_reporter_ids"),
    )
    return names.join(groups, col("group_name").eqNullSafe(col("group"))).select(
        "organization", "group_name", "n_names", "n_reporter_ids"
    )

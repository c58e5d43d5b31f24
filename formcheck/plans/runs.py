"""Recurring jobs that combine ingestion and validation, and persist their results between runs."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    bool_or,
    col,
    collect_set,
    count_if,
    flatten,
    inline,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    trim,
    when,
    xxhash64,
)

from formcheck.operators.uploads import (
    compact_upserts,
    compare_submissions,
    list_committed_versions,
    filter_by_names,
    read_upserted_table,
)
from formcheck.plans.facilities import REPORT_YEAR, facility_findings, label_ownership
from formcheck.plans.financial import count_new_vehicles, financial_findings
from formcheck.plans.fleet import fleet_findings, match_vehicles
from formcheck.plans.service import (
    read_latest_sheets,
    compute_min_metrics,
    service_findings,
)
from formcheck.sources.folders import (
    ensure_checkpoint_dir,
    new_run_folder,
    read_metadata,
    write_metadata,
)
from formcheck.sources.forms import (
    FINANCIALS,
    OPEN_YEAR,
    REQUIRED_MEASURES,
    SEASON_END,
    SERVICE,
)
from formcheck.sources.intake import VERDICTS_SCHEMA, ingest_forms, name_load
from formcheck.sources.report_api import (
    RR20_VARIANTS,
    header_columns,
    parse_pulls,
    report_schema,
)
from formcheck.sources.tables import CLOSED, INITIAL, FormTable, read_table

DAILY_FINDINGS_SCHEMA = (
    "organization string, check_name string, verdict string, value_a double, value_b double, "
    "check_status string, previous_status string, value_checked string, description string"
)
API_FINDINGS_SCHEMA = (
    "organization string, check_name string, mode_name string, pull_id bigint, verdict string, "
    "value_this double, value_last double, check_status string"
)
# Metadata file in each findings version, listing the loads committed when it was written.
CHECKED_LOADS_FILE = "_checked_loads.json"
# Maps service measure columns to their field names in the reporting API.
API_MEASURES = {
    "annual_vrm": "AnnualVRM",
    "annual_vrh": "AnnualVRH",
    "annual_upt": "AnnualUPT",
    "sponsored_upt": "SponsoredUPT",
    "vomx": "VOMX",
}
# A mid-season run, followed by one that includes every upload.
LEDGER_RUNS = (date(2023, 9, 25), date.max)
LEDGER_SCHEMA = "organization string, checked_upload date, check_status string, previous_status string"
# Maps the four reports' column names to those of the unified findings table.
UNIFIED_COLUMN_NAMES = {
    "value_this": "value",
    "value_a": "value",
    "n_a30_vehicles": "value",
    "value_last": "compared_with",
    "value_b": "compared_with",
    "check_result": "check_status",
}
UNIFIED_FINDING_TYPES = {
    "organization": "string",
    "check_name": "string",
    "mode_name": "string",
    "value": "double",
    "compared_with": "double",
    "check_status": "string",
    "description": "string",
}


def findings_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = OPEN_YEAR,
    facility_year: int = REPORT_YEAR,
    run_date: date = SEASON_END,
) -> DataFrame:
    """Run all four validations, store their findings in one table, and score each organization."""
    output_dir = output_dir or new_run_folder(spark, "findings_scorecard")
    service = read_table(spark, data_dir, "service_data")
    financials = read_table(spark, data_dir, "financials")
    inventory = read_table(spark, data_dir, "vehicle_inventory")
    a30 = read_table(spark, data_dir, "a30_vehicles")
    facilities = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")

    labelled_facilities = label_ownership(facilities, facility_year, facility_year - 1)
    facility_checks = facility_findings(
        labelled_facilities, facility_year, facility_year - 1
    )

    new_vehicles = count_new_vehicles(inventory, year)
    financial_checks = financial_findings(financials, new_vehicles, year, year - 1)
    financial_checks = financial_checks.filter(col("check_status") != "skipped")

    # Report the A-30 count against peak vehicles on failure, otherwise against active inventory.
    fleet_checks = fleet_findings(match_vehicles(a30, inventory), service, year)
    peak_if_failed = when(col("check_result") == "fail", col("n_rr20_voms"))
    fleet_checks = fleet_checks.withColumns(
        {
            "check_name": lit("fleet_totals"),
            "compared_with": peak_if_failed.otherwise(col("n_active_inventory")),
        }
    )

    sheets = read_latest_sheets(spark, data_dir, [year, year - 1], open_year=year)
    service_checks = service_findings(compute_min_metrics(*sheets), [(year, year - 1)])

    reports = {
        "facility": facility_checks.withColumn("mode_name", lit("")),
        "financial": financial_checks.withColumn("mode_name", lit("")),
        "fleet": fleet_checks.withColumn("mode_name", lit("")),
        "service": service_checks,
    }
    unified_cols = [
        col(name).cast(data_type) for name, data_type in UNIFIED_FINDING_TYPES.items()
    ]
    findings = reduce(
        DataFrame.unionByName,
        [
            checks.withColumnsRenamed(UNIFIED_COLUMN_NAMES).select(
                *unified_cols, lit(label).alias("report")
            )
            for label, checks in reports.items()
        ],
    )
    run_path = f"{output_dir}/findings/run_date={run_date}"
    (
        findings.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("report")
        .parquet(run_path)
    )

    status = col("check_status")
    report = col("report")
    n_fail = col("n_fail")
    n_warning = col("n_warning")
    overall_status = (
        when(n_fail > 0, "fail").when(n_warning > 0, "warning").otherwise("pass")
    )
    return (
        spark.read.schema(findings.schema)
        .parquet(run_path)
        .groupBy("organization")
        .agg(
            count_if(status == "pass").alias("n_pass"),
            count_if(status == "fail").alias("n_fail"),
            count_if(status == "warning").alias("n_warning"),
            size(collect_set(report)).cast("bigint").alias("n_reports"),
            sort_array(collect_set(when(status == "fail", report))).alias(
                "failed_reports"
            ),
        )
        .withColumn("overall_status", overall_status)
    )


def daily_intake_and_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = OPEN_YEAR,
    run_date: date = SEASON_END,
) -> DataFrame:
    """Ingest the latest financial sheets and validate only organizations with new or changed data.

    Their findings replace their earlier ones in the ``financial_findings`` table, and are returned
    with the pre-ingestion status. All loads since the last completed run are included, so data
    ingested by an interrupted run is still validated, either on retry or on a later day.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    ingest_forms(spark, data_dir, warehouse_dir, ["RR-20"], year, run_date, FINANCIALS)

    table = FormTable.open(spark, FINANCIALS, year, data_dir, warehouse_dir)
    findings_dir = f"{warehouse_dir}/financial_findings"
    loads = table.loads()
    version_path, is_unchecked = _next_run(spark, findings_dir, run_date, loads)
    changed_orgs = (
        spark.read.schema(f"{VERDICTS_SCHEMA}, load string")
        .parquet(f"{warehouse_dir}/intake_log/financials")
        .filter(is_unchecked & col("verdict").isin("new", "changed"))
        .groupBy("organization")
        .agg(min_by("verdict", "load").alias("verdict"))
        .checkpoint()
    )

    financials = table.rows(loads).filter(col("fiscal_year").isin(year, year - 1))
    inventory = read_table(spark, data_dir, "vehicle_inventory")
    org_names = changed_orgs.select("organization")
    financials = filter_by_names(
        financials, "organization_legal_name", org_names
    ).checkpoint()
    new_vehicles = count_new_vehicles(
        filter_by_names(inventory, "organization", org_names), year
    ).checkpoint()

    was_checked = col("check_status") != "skipped"
    previous_financials = financials.filter(~is_unchecked)
    previous_statuses = (
        financial_findings(previous_financials, new_vehicles, year, year - 1)
        .filter(was_checked)
        .select(
            "organization", "check_name", col("check_status").alias("previous_status")
        )
    )
    findings = (
        financial_findings(financials, new_vehicles, year, year - 1)
        .filter(was_checked)
        .join(previous_statuses, ["organization", "check_name"], "left")
    )

    # An organization with no findings gets a tombstone (null check_name) that clears its old ones.
    changed_orgs.join(findings, "organization", "left").write.mode("overwrite").parquet(
        version_path
    )
    write_metadata(spark, f"{version_path}/{CHECKED_LOADS_FILE}", loads)
    return (
        spark.read.schema(DAILY_FINDINGS_SCHEMA)
        .parquet(version_path)
        .filter(col("check_name").isNotNull())
        .drop("value_checked", "description")
    )


def api_intake_and_check(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = OPEN_YEAR,
    run_date: date = SEASON_END,
) -> DataFrame:
    """Ingest service data from API reports and validate organizations with new or changed data.

    Only each organization's latest report is used. If its rows differ from the stored ones, they
    are appended to ``service_data`` as a load, as with workbooks. The organization's findings
    replace its earlier ones in ``service_findings``. Data ingested by an interrupted run is
    validated by the next run.
    """
    ensure_checkpoint_dir(spark)
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    _ingest_pulled_service(spark, data_dir, warehouse_dir, year, run_date)

    table = FormTable.open(spark, SERVICE, year, data_dir, warehouse_dir)
    findings_dir = f"{warehouse_dir}/service_findings"
    loads = table.loads()
    version_path, is_unchecked = _next_run(spark, findings_dir, run_date, loads)
    changed_orgs = (
        spark.read.schema(f"{VERDICTS_SCHEMA}, pull_id bigint, load string")
        .parquet(f"{warehouse_dir}/intake_log/service_data")
        .filter(
            is_unchecked & (col("verdict") != "unchanged") & col("pull_id").isNotNull()
        )
        .groupBy("organization")
        .agg(
            max_by("pull_id", "load").alias("pull_id"),
            min_by("verdict", "load").alias("verdict"),
        )
    )
    sheets = read_latest_sheets(
        spark, data_dir, [year, year - 1], year, warehouse_dir, among=changed_orgs
    )
    findings = service_findings(compute_min_metrics(*sheets), [(year, year - 1)])

    # An organization with no findings gets a tombstone (null check_name) that clears its old ones.
    changed_orgs.join(findings, "organization", "left").write.mode("overwrite").parquet(
        version_path
    )
    write_metadata(spark, f"{version_path}/{CHECKED_LOADS_FILE}", loads)
    stored_findings = spark.read.schema(API_FINDINGS_SCHEMA).parquet(version_path)
    return stored_findings.filter(col("check_name").isNotNull())


def _ingest_pulled_service(
    spark: SparkSession, data_dir: str, warehouse_dir: str, year: int, run_date: date
) -> None:
    """Quarantine malformed pulls, log a verdict per listed organization, and append the changes."""
    pulls = spark.read.parquet(f"{data_dir}/api_reports.parquet")
    organizations = spark.read.parquet(f"{data_dir}/organizations.parquet")
    financials = read_table(spark, data_dir, "financials")

    is_parsed = col("report").isNotNull()
    tables = array_compact(
        array(*[f"report.{variant}.Data" for variant in RR20_VARIANTS])
    )
    lines = F.filter(flatten(tables), lambda line: line["Mode"]["Text"].isNotNull())
    parsed = (
        parse_pulls(pulls, report_schema(*RR20_VARIANTS))
        .withColumns(
            {"lines": lines, "report_json": when(~is_parsed, col("report_json"))}
        )
        .select("pull_id", "pulled_at", *header_columns(), "lines", "report_json")
        .checkpoint()
    )
    (
        parsed.filter(col("report_json").isNotNull())
        .select("pull_id", "pulled_at", "report_json")
        .write.mode("overwrite")
        .parquet(f"{warehouse_dir}/quarantine/service_pulls/run_date={run_date}")
    )

    listed_orgs = organizations.select(
        trim("organization").alias("organization")
    ).distinct()
    latest_pulls = (
        parsed.filter(col("report_period") == str(year))
        .groupBy("organization")
        .agg(
            F.max(struct("last_modified", "pulled_at", "pull_id", "lines")).alias(
                "pull"
            )
        )
        .join(listed_orgs, "organization", "left_semi")
        .select("organization", "pull.pull_id", "pull.lines")
        .filter(size("lines") > 0)
        .checkpoint()
    )
    (sources_hash,) = latest_pulls.agg(xxhash64(bit_xor(xxhash64("pull_id")))).first()
    table = FormTable.open(spark, SERVICE, year, data_dir, warehouse_dir)
    load_id = name_load(table, warehouse_dir, run_date, sources_hash)
    if load_id in table.loads():
        return

    incoming = latest_pulls.select("organization", inline("lines")).select(
        "organization",
        col("Mode.Text").alias("mode_name"),
        *[col(api_field).alias(name) for name, api_field in API_MEASURES.items()],
    )
    stored = table.latest_rows(year, latest_pulls.select("organization"))
    stored = stored.withColumnRenamed("organization_legal_name", "organization")
    comparison = compare_submissions(
        incoming.distinct(), stored.select(incoming.columns), ["organization"], False
    )
    verdicts = comparison.join(latest_pulls.drop("lines"), "organization").checkpoint()
    (
        verdicts.withColumns(
            {"sheet_name": lit(SERVICE.name), "sources": lit(sources_hash)}
        )
        .write.mode("overwrite")
        .partitionBy("sources")
        .option("partitionOverwriteMode", "static")
        .parquet(f"{warehouse_dir}/intake_log/{table.name}/load={load_id}")
    )

    # The checks join sheets on common name, so API reports take it from the latest financial sheet.
    common_name_col = "common_name_acronym_dba"
    common_names = (
        financials.filter(col("fiscal_year") == year)
        .groupBy(col("organization_legal_name").alias("organization"), "date_uploaded")
        .agg(F.min(common_name_col).alias("name"))
        .groupBy("organization")
        .agg(F.max(struct("date_uploaded", "name"))["name"].alias(common_name_col))
    )
    changed_orgs = verdicts.filter(col("verdict") != "unchanged").join(
        common_names, "organization", "left"
    )
    rows_to_append = (
        incoming.join(changed_orgs, "organization")
        .withColumnRenamed("organization", "organization_legal_name")
        .withColumns(
            {"fiscal_year": lit(year).cast("bigint"), "date_uploaded": lit(run_date)}
        )
    )
    table.write(rows_to_append, load_id)


def _next_run(
    spark: SparkSession, findings_dir: str, run_date: date, loads: list[str]
) -> tuple[str, Column]:
    """Return the run's findings path and a predicate matching ingested loads not yet validated."""
    # Findings are versioned by run date (YYYYMMDD). A rerun overwrites that day's version, so it
    # must also cover the loads from earlier runs on the same day.
    version = int(f"{run_date:%Y%m%d}")
    earlier_runs = sorted(
        list_committed_versions(spark, findings_dir, before=version), reverse=True
    )
    manifests = (
        read_metadata(spark, f"{folder}/{CHECKED_LOADS_FILE}")
        for folder in earlier_runs
    )
    checked_loads = [INITIAL, *next(filter(None, manifests), [])]
    unchecked_loads = [
        load for load in loads if load not in checked_loads and CLOSED not in load
    ]
    return f"{findings_dir}/version={version}", col("load").isin(unchecked_loads)


def check_ledger_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    year: int = OPEN_YEAR,
    run_dates: Sequence[date] = LEDGER_RUNS,
) -> DataFrame:
    """Check new and revised service submissions for nulls, and upsert the results into a ledger.

    Runs once per date in ``run_dates``, using the uploads up to and including that date. Returns
    the ledger, with the last run's action for each entry.
    """
    warehouse_dir = warehouse_dir or new_run_folder(spark, "warehouse")
    ledger_dir = f"{warehouse_dir}/check_ledger"
    has_null = reduce(or_, [col(name).isNull() for name in REQUIRED_MEASURES])
    service = (
        read_table(spark, data_dir, "service_data")
        .filter(col("fiscal_year") == year)
        .withColumnRenamed("organization_legal_name", "organization")
    )

    for run_date in run_dates:
        version = len(list_committed_versions(spark, ledger_dir))
        compact_upserts(
            spark, ledger_dir, LEDGER_SCHEMA, ["organization"], before=version
        )
        ledger = read_upserted_table(spark, ledger_dir, LEDGER_SCHEMA, ["organization"])
        snapshot = service.filter(col("date_uploaded") <= run_date)
        upload_date = col("date_uploaded")
        checked_upload = col("checked_upload")
        pending_uploads = (
            snapshot.groupBy("organization")
            .agg(F.max(upload_date).alias("date_uploaded"))
            .join(ledger, "organization", "left")
            .filter(checked_upload.isNull() | (upload_date > checked_upload))
            .select(
                "organization",
                upload_date,
                col("check_status").alias("previous_status"),
            )
        )
        upserts = (
            snapshot.join(pending_uploads, ["organization", "date_uploaded"])
            .groupBy("organization", "previous_status")
            .agg(
                F.max(upload_date).alias("checked_upload"),
                when(bool_or(has_null), "fail").otherwise("pass").alias("check_status"),
            )
        )
        upserts.write.mode("overwrite").parquet(f"{ledger_dir}/version={version}")

    in_last_run = col("version") == len(list_committed_versions(spark, ledger_dir)) - 1
    action = (
        when(~in_last_run, "kept")
        .when(col("previous_status").isNull(), "inserted")
        .otherwise("updated")
    )
    return read_upserted_table(
        spark, ledger_dir, LEDGER_SCHEMA, ["organization"]
    ).select(
        "organization",
        "checked_upload",
        "check_status",
        action.alias("last_action"),
        when(in_last_run, col("previous_status")).alias("previous_status"),
    )

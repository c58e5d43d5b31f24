"""Jobs that export findings for review, carry over agency responses, and track open findings.

Staff enter each agency's response in the findings report. ``filled_reports`` holds the saved
reports, with one row per report line and run. A finding is identified across runs by its report,
organization, check, and mode or VIN.
"""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from formcheck.plans.facilities import REPORT_YEAR, facility_findings, label_ownership
from formcheck.plans.financial import count_new_vehicles, financial_findings
from formcheck.plans.fleet import fleet_findings, match_vehicles, vin_findings
from formcheck.plans.service import (
    read_latest_sheets,
    compute_min_metrics,
    service_findings,
)
from formcheck.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, new_run_folder
from formcheck.sources.forms import CLOSED_YEAR, OPEN_YEAR, RESPONSE_COLUMNS, SEASON_END
from formcheck.sources.tables import read_table

FINDING_KEYS = ["report_name", "organization", "check_name", "mode_or_vin"]
REPORTS_WITH_FIGURES = ("service", "financial", "facility")
# 'N' is the failure status of the VIN check.
OPEN_STATUSES = ("fail", "warning", "N")


def findings_with_figures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
    facility_year: int = REPORT_YEAR,
    run_date: date = SEASON_END,
) -> DataFrame:
    """Write the service, financial and facility findings with their years and amounts as text.

    ``value_checked`` lists the compared values, and failure descriptions repeat them, so each row
    can be sent to the agency without further editing.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "findings_with_figures")
    findings = _build_combined_findings(
        spark, data_dir, this_year, last_year, facility_year
    ).checkpoint()
    for report_name in REPORTS_WITH_FIGURES:
        (
            findings.filter(col("report_name") == report_name)
            .drop("report_name")
            .orderBy("organization", "check_name", "mode_name")
            .withColumns({name: lit(None).cast("string") for name in RESPONSE_COLUMNS})
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .csv(
                f"{output_dir}/findings_with_figures/run_date={run_date}/{report_name}"
            )
        )
    return findings


def carry_over_agency_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filled_path: str | None = None,
    year: int = OPEN_YEAR,
    facility_year: int = REPORT_YEAR,
    run_date: date = SEASON_END,
) -> DataFrame:
    """Rerun all validations and write their reports with previous agency responses filled in.

    Each finding gets its latest response from any run. Responses that no longer match a finding,
    for example because a name was edited, are written to ``unmatched_responses``.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "carry_over_agency_responses")
    filled_reports = spark.read.parquet(
        filled_path or f"{data_dir}/filled_reports.parquet"
    )
    service = read_table(spark, data_dir, "service_data")
    inventory = read_table(spark, data_dir, "vehicle_inventory")
    a30 = read_table(spark, data_dir, "a30_vehicles")

    is_reported_or_active = col("on_form") | col("is_active")
    vehicles = match_vehicles(a30, inventory).filter(is_reported_or_active).checkpoint()
    totals_findings = fleet_findings(vehicles, service, year).select(
        "organization",
        lit("totals_check").alias("check_name"),
        lit("").alias("mode_or_vin"),
        col("check_result").alias("check_status"),
        "description",
    )
    # Deduplicate null and empty VINs into a single finding.
    unmatched_vins = (
        vin_findings(vehicles)
        .filter(col("check_status") == "N")
        .groupBy(
            "organization",
            coalesce("vin", lit("")).alias("mode_or_vin"),
            "check_status",
        )
        .agg(
            F.max("description").alias("description"),
            lit("vin_check").alias("check_name"),
        )
    )
    fleet = totals_findings.unionByName(unmatched_vins).withColumn(
        "report_name", lit("fleet")
    )
    findings = (
        _build_combined_findings(spark, data_dir, year, year - 1, facility_year)
        .withColumnRenamed("mode_name", "mode_or_vin")
        .unionByName(fleet, allowMissingColumns=True)
    )

    responses = filled_reports.fillna({"mode_or_vin": ""}).filter(
        col("response_date").isNotNull() | col("agency_response").rlike(r"\S")
    )
    latest_response_expr = F.max(
        struct("run_date", "response_date", "line_id", "agency_response")
    )
    latest_responses = responses.groupBy(*FINDING_KEYS).agg(
        latest_response_expr.alias("answer")
    )
    findings_with_responses = findings.join(
        latest_responses, FINDING_KEYS, "left"
    ).checkpoint()

    response_exprs = [col("answer.agency_response"), col("answer.response_date")]
    for report_name in (*REPORTS_WITH_FIGURES, "fleet"):
        (
            findings_with_responses.filter(col("report_name") == report_name)
            .withColumns(dict(zip(RESPONSE_COLUMNS, response_exprs)))
            .drop("report_name", "answer")
            .orderBy("organization", "check_name", "mode_or_vin")
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .csv(f"{output_dir}/answered_reports/run_date={run_date}/{report_name}")
        )
    (
        responses.join(findings_with_responses, FINDING_KEYS, "left_anti")
        .write.mode("overwrite")
        .parquet(f"{output_dir}/unmatched_responses/as_of={run_date}")
    )
    answered_run = col("answer.run_date").alias("answered_run")
    return findings_with_responses.select(
        *FINDING_KEYS, "check_status", *response_exprs, answered_run
    )


def finding_follow_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    filled_path: str | None = None,
    today: date = SEASON_END,
) -> DataFrame:
    """Return each period of consecutive runs in which a finding was open, with its outcome.

    A closed period is 'passed' if the finding passes in the next run, and 'dropped' otherwise.
    Periods that are still open and have no response are written to the follow-up report.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "finding_follow_up")
    filled_reports = spark.read.parquet(
        filled_path or f"{data_dir}/filled_reports.parquet"
    )

    # The runs table is small enough to broadcast: at most one row per day for each of four reports.
    report_window = Window.partitionBy("report_name").orderBy("run_date")
    runs = filled_reports.select("report_name", "run_date").distinct()
    runs = runs.withColumns(
        {
            "run_no": row_number().over(report_window),
            "next_run": lead("run_date").over(report_window),
        }
    )

    status = col("check_status")
    has_response = col("response_date").isNotNull() | col("agency_response").rlike(
        r"\S"
    )
    findings_by_run = (
        filled_reports.fillna({"mode_or_vin": ""})
        .groupBy(*FINDING_KEYS, "run_date")
        .agg(
            bool_or(status.isin(*OPEN_STATUSES)).alias("is_open"),
            F.max(when(status == "pass", col("run_date"))).alias("passed_on"),
            bool_or(has_response.eqNullSafe(True)).alias("answered"),
        )
        .join(broadcast(runs), ["report_name", "run_date"])
    )

    # Gaps and islands: run_no minus the row number among open runs is constant within a period.
    finding_window = Window.partitionBy(*FINDING_KEYS).orderBy("run_no")
    closed_on = col("closed_on")
    passed = col("passed")
    outcome = (
        when(closed_on.isNull(), "open").when(passed, "passed").otherwise("dropped")
    )
    days_open = datediff(coalesce(closed_on, lit(today)), "opened_on").cast("bigint")
    finding_periods = (
        findings_by_run.withColumn(
            "passed", lead("passed_on").over(finding_window) == col("next_run")
        )
        .filter(col("is_open"))
        .withColumn("spell", col("run_no") - row_number().over(finding_window))
        .groupBy(*FINDING_KEYS, "spell")
        .agg(
            F.min("run_date").alias("opened_on"),
            count("*").alias("n_runs"),
            max_by("next_run", "run_no").alias("closed_on"),
            max_by("passed", "run_no").alias("passed"),
            bool_or("answered").alias("answered"),
        )
        .withColumns({"outcome": outcome, "days_open": days_open})
        .select(
            *FINDING_KEYS,
            "opened_on",
            "n_runs",
            "closed_on",
            "outcome",
            "days_open",
            "answered",
        )
        .checkpoint()
    )
    (
        finding_periods.filter(closed_on.isNull() & ~col("answered"))
        .select(*FINDING_KEYS, "opened_on", "n_runs", "days_open")
        .orderBy("organization", "report_name", "check_name", "mode_or_vin")
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(f"{output_dir}/follow_up/as_of={today}")
    )
    return finding_periods


def _build_combined_findings(
    spark: SparkSession,
    data_dir: str,
    this_year: int,
    last_year: int,
    facility_year: int,
) -> DataFrame:
    """Compute the service, financial and facility findings and union them into one DataFrame."""
    financials = read_table(spark, data_dir, "financials")
    inventory = read_table(spark, data_dir, "vehicle_inventory")
    facilities = spark.read.parquet(f"{data_dir}/a10_facilities.parquet")

    sheets = read_latest_sheets(
        spark, data_dir, [this_year, last_year], open_year=this_year
    )
    new_vehicle_counts = count_new_vehicles(inventory, this_year)
    financial_report = financial_findings(
        financials, new_vehicle_counts, this_year, last_year
    )
    labeled_facilities = label_ownership(facilities, facility_year, facility_year - 1)
    facility_report = facility_findings(
        labeled_facilities, facility_year, facility_year - 1
    )
    reports = (
        service_findings(compute_min_metrics(*sheets), [(this_year, last_year)]),
        financial_report.filter(col("check_status") != "skipped").withColumn(
            "mode_name", lit("")
        ),
        facility_report.withColumn("mode_name", lit("")),
    )
    columns = [
        "check_name",
        "mode_name",
        "check_status",
        "value_checked",
        "description",
    ]
    return reduce(
        DataFrame.unionByName,
        [
            report.select(lit(name).alias("report_name"), "organization", *columns)
            for name, report in zip(REPORTS_WITH_FIGURES, reports)
        ],
    )

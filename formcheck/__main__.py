"""Run a job from the command line: python -m formcheck <job> --data-dir <folder> [options]."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from formcheck.plans import (
    facilities,
    financial,
    fleet,
    follow_up,
    issues,
    models,
    runs,
    schema_rules,
    service,
    submissions,
    tuning,
)
from formcheck.sources import (
    audited,
    evolving,
    exports,
    intake,
    report_api,
    responses,
    seasons,
    sheet_files,
    workbooks,
)
from formcheck.streaming import arrivals

JOBS = (
    sheet_files.latest_workbook_files,
    sheet_files.land_workbook_files,
    workbooks.latest_file_per_form,
    workbooks.sanitize_sheet_headings,
    workbooks.sheet_column_check,
    workbooks.sheet_schema_drift,
    workbooks.cell_cast_failures,
    workbooks.landing_audit,
    intake.ingest_annual_report,
    intake.ingest_fleet_forms,
    intake.ingest_facility_form,
    intake.load_inventory_table,
    intake.load_closed_year_workbooks,
    evolving.evolve_form_tables,
    audited.audit_and_publish_loads,
    seasons.close_reporting_year,
    responses.flatten_api_responses,
    responses.load_api_response_files,
    report_api.load_api_reports,
    report_api.api_report_inventory,
    report_api.api_feed_rows,
    report_api.api_unnest_all_tables,
    report_api.api_schema_drift,
    report_api.api_report_upsert,
    exports.export_record_extracts,
    exports.load_issue_exports,
    exports.load_allow_list,
    service.service_check_report,
    service.service_base,
    service.service_ratios,
    service.missing_service_by_mode,
    service.service_join_dropouts,
    service.custom_ratio,
    financial.financial_check_report,
    financial.no_rural_grant_check,
    financial.rounded_thousand_check,
    fleet.fleet_check_report,
    fleet.vin_checklist,
    fleet.vin_mismatches,
    fleet.unreported_active_vehicles,
    fleet.vin_mismatch_reasons,
    fleet.vin_typo_candidates,
    fleet.inventory_changes,
    facilities.clean_facilities,
    facilities.ownership_count_distribution,
    facilities.facility_check_report,
    facilities.facilities_whole_strict,
    schema_rules.validate_a10_schema,
    schema_rules.validate_a30_schema,
    schema_rules.profile_a10_columns,
    schema_rules.profile_a30_columns,
    schema_rules.check_against_inferred_schema,
    schema_rules.infer_and_enforce_schemas,
    schema_rules.custom_rule_check,
    submissions.latest_submission,
    submissions.submission_coverage,
    submissions.submission_history,
    submissions.revision_cell_changes,
    submissions.conflicting_submission_rows,
    submissions.expense_reconciliation,
    submissions.api_sheet_reconciliation,
    submissions.match_unlisted_names,
    submissions.organization_alias_groups,
    runs.findings_scorecard,
    runs.daily_intake_and_check,
    runs.api_intake_and_check,
    runs.check_ledger_upsert,
    follow_up.findings_with_figures,
    follow_up.carry_over_agency_responses,
    follow_up.finding_follow_up,
    issues.issue_analysis_report,
    issues.issues_per_year,
    issues.issue_share_by_year,
    issues.issues_by_check_and_year,
    issues.issues_by_reporter,
    issues.issues_by_agency_long,
    issues.condense_issue_descriptions,
    issues.issue_tally_with_mode_detail,
    issues.comment_trail,
    issues.issue_change_range,
    issues.issue_number_range,
    issues.issue_category_range,
    issues.recurring_issues,
    issues.issue_resolution_time,
    issues.issue_cooccurrence,
    issues.greedy_check_cover,
    tuning.threshold_sweep,
    tuning.backtest_checks_against_issues,
    tuning.learn_flag_thresholds,
    tuning.approx_change_quantiles,
    tuning.approx_fleet_counts,
    tuning.approx_frequent_issue_sources,
    models.predict_flagged_organizations,
    models.predict_long_comment_trail,
    models.estimate_missing_hours,
    models.classify_unlabelled_issues,
    models.group_reworded_messages,
    arrivals.stream_intake,
    arrivals.stream_current_inventory,
    arrivals.stream_totals_findings,
    arrivals.stream_vin_check,
    arrivals.stream_api_daily_activity,
)

# Maps parameter annotations to argparse settings. Other types can only be set from Python.
OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"type": int, "nargs": "+"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "*"},
}
# These dates are stored with the output, so a scheduled run must never fall back to the default.
REQUIRED_DATES = ("upload_date", "run_date", "today")


def build_parser(
    jobs: Sequence[Callable] = JOBS, program: str = "formcheck"
) -> argparse.ArgumentParser:
    """Build a subcommand per job, using its parameters as options and its docstring as help."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run one job on a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.annotation in OPTION_TYPES:
                is_required = (
                    parameter.default is parameter.empty or name in REQUIRED_DATES
                )
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=is_required,
                    default=parameter.default,
                    help=None if is_required else "default: %(default)s",
                    **OPTION_TYPES[parameter.annotation],
                )
        subparser.add_argument(
            "--save", help="a new folder for the result; else its top is shown"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("formcheck").setLevel(logging.INFO)

    spark = SparkSession.builder.appName(f"formcheck {job.__name__}").getOrCreate()
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()

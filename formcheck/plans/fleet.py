"""Validation of reported fleets.

An organization reports its fleet in three places: per vehicle on form A-30, per vehicle in its
inventory, and as a count of vehicles in peak service on form RR-20. These jobs reconcile the
three sources. One statewide fleet can make up a large part of a table, so to avoid skew vehicles
are matched on the composite key of organization and VIN, never on organization alone.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    row_number,
    trim,
    upper,
    when,
)

from formcheck.functions.arithmetic import EXACT_DECIMAL
from formcheck.operators.matching import match_within_one_edit
from formcheck.operators.uploads import get_latest_upload
from formcheck.sources.folders import CSV_OPTIONS, ensure_checkpoint_dir, new_run_folder
from formcheck.sources.forms import (
    ANNUAL_REPORT_KEY,
    OPEN_YEAR,
    RESPONSE_COLUMNS,
    SEASON_END,
    SERVICE,
)
from formcheck.sources.tables import read_table

ACTIVE_STATUS = "Active"
VEHICLE_KEYS = ["organization", "vin"]


def fleet_check_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = OPEN_YEAR,
    run_date: date = SEASON_END,
    a30_path: str | None = None,
    inventory_path: str | None = None,
    service_path: str | None = None,
) -> DataFrame:
    """Compare A-30 vehicles, active inventory and peak vehicles, and write the three-sheet report.

    The sheets list all A-30 vehicles, the unmatched vehicles, and the totals per organization.
    Returns the totals. Each source is read from ``data_dir`` unless its path is provided.
    """
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_run_folder(spark, "fleet_check_report")
    a30_df = spark.read.parquet(a30_path or f"{data_dir}/a30_vehicles.parquet")
    inventory_df = spark.read.parquet(
        inventory_path or f"{data_dir}/vehicle_inventory.parquet"
    )
    service_df = spark.read.parquet(service_path or f"{data_dir}/service_data.parquet")

    is_reported_or_active = col("on_form") | col("is_active")
    vehicles_df = (
        match_vehicles(a30_df, inventory_df).filter(is_reported_or_active).checkpoint()
    )
    checklist_df = vin_findings(vehicles_df)
    totals_df = fleet_findings(vehicles_df, service_df, year).checkpoint()

    response_cols = {name: lit(None).cast("string") for name in RESPONSE_COLUMNS}
    unmatched_df = checklist_df.filter(col("check_status") == "N")
    sheets = {
        "vin_check_full": checklist_df.orderBy(*VEHICLE_KEYS),
        "vin_check_fails_only": unmatched_df.orderBy(*VEHICLE_KEYS).withColumns(
            response_cols
        ),
        "totals_check": totals_df.orderBy("organization").withColumns(response_cols),
    }
    for name, sheet_df in sheets.items():
        sheet_df.write.mode("overwrite").options(**CSV_OPTIONS).csv(
            f"{output_dir}/fleet_check_report/run_date={run_date}/{name}"
        )
    return totals_df


def match_vehicles(a30_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Return one row per organization and VIN in the latest A-30 form or inventory, with flags.

    The flags are ``on_form``, ``in_inventory`` and ``is_active``. Both sources go through a single
    aggregation, which also deduplicates rows before the shuffle. A null VIN cannot identify a
    vehicle, so it is retained from the form but never matched.
    """
    reported_df = get_latest_upload(a30_df, ["organization"]).select(
        *VEHICLE_KEYS, lit(True).alias("from_form"), lit(None).alias("vehicle_status")
    )
    latest_inventory_df = (
        get_latest_upload(inventory_df, ["organization"])
        .filter(col("vin").isNotNull())
        .select(*VEHICLE_KEYS, lit(False).alias("from_form"), "vehicle_status")
    )
    return (
        reported_df.unionByName(latest_inventory_df)
        .groupBy(*VEHICLE_KEYS)
        .agg(
            bool_or("from_form").alias("on_form"),
            bool_or(~col("from_form")).alias("in_inventory"),
            bool_or(col("vehicle_status").eqNullSafe(ACTIVE_STATUS)).alias("is_active"),
        )
    )


def vin_findings(vehicles_df: DataFrame) -> DataFrame:
    """Mark each A-30 vehicle from ``match_vehicles`` 'Y' if active in the inventory, else 'N'."""
    description = (
        when(col("is_active"), "Active in the inventory.")
        .when(col("vin").isNull(), "Reported without a VIN.")
        .when(col("in_inventory"), "In the inventory, but not active.")
        .otherwise("Not in this organization's inventory.")
    )
    return vehicles_df.filter(col("on_form")).select(
        *VEHICLE_KEYS,
        when(col("is_active"), "Y").otherwise("N").alias("check_status"),
        description.alias("description"),
    )


def fleet_findings(
    vehicles_df: DataFrame, service_df: DataFrame, year: int
) -> DataFrame:
    """Check that peak vehicles <= A-30 vehicles <= active inventory for each organization."""
    fleet_counts_df = (
        vehicles_df.groupBy("organization")
        .agg(
            bool_or("on_form").alias("sent_form"),
            count_if(col("on_form") & col("vin").isNotNull()).alias("n_a30_vehicles"),
            count_if("is_active").alias("n_active_inventory"),
        )
        .filter(col("sent_form"))
    )
    peak_vehicles = F.sum(coalesce("vomx", lit(0.0)).cast(EXACT_DECIMAL))
    peak_counts_df = (
        get_latest_upload(
            service_df.filter(col("fiscal_year") == year), ANNUAL_REPORT_KEY
        )
        .select(*SERVICE.columns)
        .distinct()
        .groupBy(col("organization_legal_name").alias("organization"))
        .agg(bround(peak_vehicles).cast("bigint").alias("n_rr20_voms"))
    )

    exceeds_inventory = col("n_a30_vehicles") > col("n_active_inventory")
    exceeds_form = col("n_rr20_voms") > col("n_a30_vehicles")
    result = (
        when(exceeds_inventory, "warning").when(exceeds_form, "fail").otherwise("pass")
    )
    description = (
        when(exceeds_inventory, "The A-30 form lists more vehicles than are active.")
        .when(exceeds_form, "More vehicles run at peak than the A-30 form lists.")
        .otherwise("The three counts are consistent.")
    )
    return fleet_counts_df.join(peak_counts_df, "organization").select(
        "organization",
        "n_a30_vehicles",
        "n_rr20_voms",
        "n_active_inventory",
        result.alias("check_result"),
        description.alias("description"),
    )


def vin_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each A-30 vehicle is active in its organization's inventory."""
    a30_df = read_table(spark, data_dir, "a30_vehicles")
    inventory_df = read_table(spark, data_dir, "vehicle_inventory")
    return vin_findings(match_vehicles(a30_df, inventory_df))


def vin_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return A-30 vehicles that are not active in their organization's inventory, for follow-up."""
    return vin_checklist(spark, data_dir).filter(col("check_status") == "N")


def unreported_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active vehicles that are missing from their organization's submitted A-30 form."""
    a30_df = read_table(spark, data_dir, "a30_vehicles")
    inventory_df = read_table(spark, data_dir, "vehicle_inventory")

    reported_df = (
        get_latest_upload(a30_df, ["organization"]).select(*VEHICLE_KEYS).distinct()
    )
    return (
        get_latest_upload(
            inventory_df, ["organization"], among=a30_df.select("organization")
        )
        .filter((col("vehicle_status") == ACTIVE_STATUS) & col("vin").isNotNull())
        .groupBy(*VEHICLE_KEYS)
        .agg(F.min("in_service_date").alias("in_service_date"))
        .join(reported_df, VEHICLE_KEYS, "left_anti")
    )


def vin_mismatch_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a reason to each A-30 vehicle that is not active in its organization's inventory.

    The first matching reason applies: in the inventory but inactive, VIN differs in case or
    surrounding spaces, in another organization's inventory, no inventory submitted, unknown.
    """
    ensure_checkpoint_dir(spark)
    a30_df = read_table(spark, data_dir, "a30_vehicles")
    inventory_df = read_table(spark, data_dir, "vehicle_inventory")

    vehicles_df = match_vehicles(a30_df, inventory_df).checkpoint()
    vehicles_df = vehicles_df.withColumn("plain_vin", upper(trim("vin")))
    unmatched_df = vehicles_df.filter(
        col("on_form") & ~col("is_active") & col("vin").isNotNull()
    )
    in_inventory_df = vehicles_df.filter(col("in_inventory"))
    normalized_vins_df = in_inventory_df.select(
        "organization", "plain_vin", lit(True).alias("respelled")
    ).distinct()
    vin_counts_df = in_inventory_df.groupBy(col("vin").alias("held_vin")).agg(
        count("*").alias("n_holders")
    )
    inventory_orgs_df = inventory_df.select(
        col("organization").alias("owner")
    ).distinct()

    n_other_orgs = coalesce("n_holders", lit(0)) - col("in_inventory").cast("bigint")
    reason = (
        when(col("in_inventory"), "not_active")
        .when(col("respelled"), "spelling")
        .when(n_other_orgs > 0, "other_organization")
        .when(col("owner").isNull(), "no_inventory")
        .otherwise("unknown")
    )
    # Null-safe join keys let AQE split partitions skewed by a placeholder VIN or the largest fleet.
    return (
        unmatched_df.join(normalized_vins_df, ["organization", "plain_vin"], "left")
        .join(vin_counts_df, col("vin").eqNullSafe(col("held_vin")), "left")
        .join(inventory_orgs_df, col("organization").eqNullSafe(col("owner")), "left")
        .select(
            *VEHICLE_KEYS,
            reason.alias("reason"),
            n_other_orgs.alias("n_other_organizations"),
        )
    )


def vin_typo_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest active VINs at edit distance 1 for A-30 VINs missing from the inventory.

    A candidate that is ``already_reported`` on the same form suggests a duplicate entry.
    """
    ensure_checkpoint_dir(spark)
    a30_df = read_table(spark, data_dir, "a30_vehicles")
    inventory_df = read_table(spark, data_dir, "vehicle_inventory")

    vehicles_df = (
        match_vehicles(a30_df, inventory_df).filter(col("vin").isNotNull()).checkpoint()
    )
    unmatched_df = vehicles_df.filter(~col("in_inventory")).select(
        "organization", col("vin").alias("text")
    )
    active_df = vehicles_df.filter(col("is_active")).select(
        "organization", col("vin").alias("candidate"), "on_form"
    )
    return match_within_one_edit(unmatched_df, active_df, ["organization"]).select(
        "organization",
        col("text").alias("vin"),
        col("candidate").alias("candidate_vin"),
        col("on_form").alias("already_reported"),
    )


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles added, removed, activated or deactivated between the last two uploads."""
    inventory_df = read_table(spark, data_dir, "vehicle_inventory")

    # The window runs over one row per upload date rather than one per vehicle.
    upload_window = Window.partitionBy("organization").orderBy(desc("new_upload"))
    last_two_uploads_df = (
        inventory_df.select("organization", col("date_uploaded").alias("new_upload"))
        .distinct()
        .withColumn("old_upload", lead("new_upload").over(upload_window))
        .withColumn("age", row_number().over(upload_window))
        .filter((col("age") == 1) & col("old_upload").isNotNull())
        .withColumn("date_uploaded", explode(array("old_upload", "new_upload")))
    )

    # The state is true if active, false for any other status, and null if the VIN is absent.
    is_active = col("vehicle_status").eqNullSafe(ACTIVE_STATUS)
    is_latest_upload = col("date_uploaded") == col("new_upload")
    states_df = (
        inventory_df.filter(col("vin").isNotNull())
        .join(last_two_uploads_df, ["organization", "date_uploaded"])
        .groupBy(*VEHICLE_KEYS, "old_upload", "new_upload")
        .agg(
            bool_or(when(~is_latest_upload, is_active)).alias("old_state"),
            bool_or(when(is_latest_upload, is_active)).alias("new_state"),
        )
    )
    old_state = col("old_state")
    new_state = col("new_state")
    change_kind = (
        when(old_state.isNull(), "added")
        .when(new_state.isNull(), "removed")
        .when(new_state, "activated")
        .otherwise("deactivated")
    )
    return states_df.filter(~old_state.eqNullSafe(new_state)).select(
        *VEHICLE_KEYS, "old_upload", "new_upload", change_kind.alias("change_kind")
    )

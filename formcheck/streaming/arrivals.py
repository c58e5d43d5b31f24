"""Streaming ingestion and validation of submissions that arrive as Parquet files in a directory.

Each job processes the files that have arrived since its last run, ``files_per_batch`` at a time,
then stops and returns its table. Late data is never dropped: uploads carry their own date, so the
results are independent of arrival order and batch boundaries, and there are no watermarks. A batch
writes only to its own ``version=<batch id>`` directories, so replaying it after a failure is
idempotent.

The keys affected by a batch are cached and counted before they are joined. Spark then knows their
size and, if they are small enough, broadcasts them instead of shuffling the stored rows. Stored
rows are partitioned by upload day and looked up through small, compacted index tables, so a batch
reads only the affected partitions instead of the full history.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    collect_set,
    convert_timezone,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    rint,
    sort_array,
    struct,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from formcheck.operators.uploads import (
    compact_upserts,
    compare_submissions,
    list_committed_versions,
    get_latest_upload,
    read_versions,
    read_upserted_table,
)
from formcheck.plans.fleet import ACTIVE_STATUS, VEHICLE_KEYS
from formcheck.session import setting
from formcheck.sources.forms import (
    A30_VEHICLES,
    FINANCIALS,
    FORMS,
    INVENTORY,
    OPEN_YEAR,
    SERVICE,
)
from formcheck.sources.report_api import (
    LOCAL_ZONE,
    header_columns,
    parse_pulls,
    report_schema,
)
from formcheck.sources.tables import read_table
from formcheck.sources.workbooks import (
    LANDED_ROWS_SCHEMA,
    dated_workbooks,
    with_column_positions,
    typed_columns,
)
from formcheck.streaming.days import append_by_day

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000
MAX_BROADCAST_SUBMISSIONS = 200_000

# State is never evicted, so keep it on disk instead of the heap unless the session sets a provider.
STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

PULLS_SCHEMA = "pull_id bigint, pulled_at timestamp_ntz, report_json string"
SUBMISSION_DAYS_SCHEMA = f"{SERVICE.organization_column} string, days array<date>"
SERVICE_VERSIONS_SCHEMA = f"{SERVICE.table_schema}, verdict string"
LATEST_UPLOADS_SCHEMA = "owner string, latest_day date"
ALERTS_SCHEMA = "organization string, date_uploaded date, vin string, alert string"
REPORT_VERSIONS_SCHEMA = (
    "local_day date, report_status string, report_id bigint, modified timestamp_ntz"
)
ACTIVITY_SCHEMA = (
    "local_day date, report_status string, n_versions bigint, n_reports bigint"
)
TOTALS_FINDINGS_SCHEMA = (
    "organization string, fiscal_year bigint, date_uploaded date, revenues bigint, "
    "expenses bigint, check_status string"
)


def stream_intake(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    warehouse_dir: str,
    year: int = OPEN_YEAR,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Store a new version of an organization's service sheet only when its contents change.

    Worksheet rows are streamed; the worksheets and the allow-list are read from ``data_dir``. Each
    row takes the date of its file. All rows are retained in ``service_received``, because a late
    file can turn an unchanged submission into a changed one. ``service_days`` indexes the days on
    which each organization has rows in that table.
    """
    days_dir = f"{warehouse_dir}/service_days"
    received_dir = f"{warehouse_dir}/service_received"
    versions_dir = f"{warehouse_dir}/service_versions"
    sheets = spark.read.parquet(f"{data_dir}/landed_sheets.parquet")
    organizations = spark.read.parquet(f"{data_dir}/organizations.parquet")
    landed_rows = (
        spark.readStream.schema(LANDED_ROWS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    org_key = SERVICE.organization_column
    upload_date = col("date_uploaded")
    submission_keys = [org_key, "date_uploaded"]
    workbooks = dated_workbooks(sheets, FORMS["RR-20"].file_prefix.format(year=year))
    allow_list = organizations.select(
        trim("organization").alias("listed_name")
    ).distinct()
    workbooks = workbooks.filter(col("sheet_name") == SERVICE.name).persist()
    allow_list.persist()

    def write_versions(batch_df: DataFrame, batch_id: int) -> None:
        new_rows = (
            with_column_positions(workbooks, batch_df, [SERVICE])
            .select(*typed_columns(SERVICE), col("file_date").alias("date_uploaded"))
            .join(allow_list, col(org_key).eqNullSafe(col("listed_name")), "left_semi")
        )
        received_store = append_by_day(new_rows, received_dir, batch_id)

        index_args = (spark, days_dir, SUBMISSION_DAYS_SCHEMA, [org_key])
        compact_upserts(*index_args, before=batch_id)
        all_days = sort_array(array_union(coalesce("days", array()), "new_days"))
        days_by_org = (
            received_store.last_batch()
            .groupBy(org_key)
            .agg(collect_set(upload_date).alias("new_days"))
            .join(read_upserted_table(*index_args, before=batch_id), org_key, "left")
            .select(org_key, "new_days", all_days.alias("days"))
            .persist()
        )
        days_by_org.drop("new_days").write.mode("overwrite").parquet(
            f"{days_dir}/version={batch_id}"
        )

        # A verdict can change only for a submission that received rows and for its successor.
        compared_days = array_compact(array(upload_date, "previous_day"))
        affected = (
            days_by_org.select(
                "*", posexplode("days").alias("position", "date_uploaded")
            )
            .withColumn("previous_day", get("days", col("position") - 1))
            .filter(arrays_overlap("new_days", compared_days))
            .select(*submission_keys, "previous_day")
        )
        counts_by_day = dict(
            affected.select(explode(compared_days)).groupBy("col").count().collect()
        )
        candidate_rows = received_store.rows_of_days(counts_by_day)
        join_hint = (
            "broadcast"
            if sum(counts_by_day.values()) <= MAX_BROADCAST_SUBMISSIONS
            else "merge"
        )

        incoming = candidate_rows.join(
            affected.hint(join_hint), submission_keys, "left_semi"
        )
        successors = affected.select(
            org_key,
            col("previous_day").alias("date_uploaded"),
            upload_date.alias("next_day"),
        )
        previous = candidate_rows.join(
            successors.hint(join_hint), submission_keys
        ).select(*SERVICE.columns, col("next_day").alias("date_uploaded"))
        verdicts = compare_submissions(
            incoming, previous, submission_keys, count_stored_repeats=True
        )
        verdicts = verdicts.select(*submission_keys, "verdict").persist()
        logger.info("Batch %d compares %d submissions", batch_id, verdicts.count())

        # An unchanged submission is stored as one tombstone row, which retracts an earlier version.
        is_changed = col("verdict") != "unchanged"
        join_condition = [
            col(f"rows.{k}").eqNullSafe(col(f"judged.{k}")) for k in submission_keys
        ]
        (
            candidate_rows.alias("rows")
            .join(
                verdicts.filter(is_changed).hint(join_hint).alias("judged"),
                join_condition,
            )
            .select("rows.*", "verdict")
            .unionByName(verdicts.filter(~is_changed), allowMissingColumns=True)
            .write.mode("overwrite")
            .parquet(f"{versions_dir}/version={batch_id}")
        )
        verdicts.unpersist()
        days_by_org.unpersist()

    try:
        writer = landed_rows.writeStream.foreachBatch(write_versions)
        _run_available_now(
            spark, writer, f"{warehouse_dir}/stream_state/service_versions"
        )
    finally:
        workbooks.unpersist()
        allow_list.unpersist()

    # Count rows before selecting the latest version to avoid joining large submissions.
    version_paths = list_committed_versions(spark, versions_dir)
    row_counts = (
        read_versions(spark, versions_dir, SERVICE_VERSIONS_SCHEMA, version_paths)
        .groupBy(*submission_keys, "version", "verdict")
        .agg(count("*").alias("n_rows"))
    )
    return (
        row_counts.groupBy(
            col(org_key).alias("organization"), upload_date.alias("file_date")
        )
        .agg(*[max_by(name, "version").alias(name) for name in ("verdict", "n_rows")])
        .filter(col("verdict") != "unchanged")
    )


def stream_current_inventory(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain each organization's latest inventory, and count its rows and active vehicles.

    A newer upload replaces the fleet, further rows for the same day are appended, and a
    late-arriving older upload is ignored. The table has two parts, which ``current_inventory``
    joins: ``uploads`` is upserted by organization and holds the latest upload day, and ``rows``
    stores each distinct row once. This avoids rewriting a fleet in every batch that it spans.
    """
    rows_dir = f"{warehouse_dir}/current_inventory/rows"
    uploads_dir = f"{warehouse_dir}/current_inventory/uploads"
    uploads = (
        spark.readStream.schema(INVENTORY.table_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    def upsert_fleets(batch_df: DataFrame, batch_id: int) -> None:
        index_args = (spark, uploads_dir, LATEST_UPLOADS_SCHEMA, ["owner"])
        compact_upserts(*index_args, before=batch_id)
        stored_uploads = read_upserted_table(
            *index_args, before=batch_id
        ).withColumnRenamed("latest_day", "known_day")

        # A fleet changes only if the batch contains rows from its latest upload.
        upload_date = col("date_uploaded")
        known_day = col("known_day")
        changed_fleets = (
            batch_df.groupBy(col("organization").alias("owner"))
            .agg(F.max(upload_date).alias("latest_day"))
            .join(stored_uploads.drop("version"), "owner", "left")
            .filter(known_day.isNull() | (col("latest_day") >= known_day))
            .persist()
        )

        # Stored rows are needed only when the batch continues a partially ingested upload.
        continued_uploads = changed_fleets.filter(col("latest_day") == known_day)
        days = [
            row.known_day
            for row in continued_uploads.select(known_day).distinct().collect()
        ]
        version_paths = (
            list_committed_versions(spark, rows_dir, before=batch_id) if days else []
        )
        stored_rows = read_versions(
            spark, rows_dir, INVENTORY.table_schema, version_paths
        ).drop("version")
        combined_rows = (
            stored_rows.filter(upload_date.isin(days))
            .withColumn("arrived", lit(False))
            .unionByName(batch_df.withColumn("arrived", lit(True)))
        )
        # The null-safe join key lets adaptive query execution split the largest fleet's partition.
        is_current = col("organization").eqNullSafe(col("owner")) & (
            upload_date == col("latest_day")
        )
        (
            combined_rows.join(changed_fleets, is_current, "left_semi")
            .groupBy(*batch_df.columns)
            .agg(bool_and("arrived").alias("is_new"))
            .filter(col("is_new"))
            .drop("is_new")
            .write.mode("overwrite")
            .partitionBy("date_uploaded")
            .option("partitionOverwriteMode", "static")
            .parquet(f"{rows_dir}/version={batch_id}")
        )
        latest_days = changed_fleets.select("owner", "latest_day")
        latest_days.write.mode("overwrite").parquet(f"{uploads_dir}/version={batch_id}")
        changed_fleets.unpersist()

    writer = uploads.writeStream.foreachBatch(upsert_fleets)
    _run_available_now(spark, writer, f"{warehouse_dir}/stream_state/current_inventory")
    active_vin = when(col("vehicle_status") == ACTIVE_STATUS, col("vin"))
    return (
        current_inventory(spark, warehouse_dir)
        .groupBy("organization", "date_uploaded")
        .agg(count("*").alias("n_rows"), count_distinct(active_vin).alias("n_active"))
    )


def current_inventory(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the distinct rows of each latest upload stored by ``stream_current_inventory``."""
    table_dir = f"{warehouse_dir}/current_inventory"
    latest_uploads = read_upserted_table(
        spark, f"{table_dir}/uploads", LATEST_UPLOADS_SCHEMA, ["owner"]
    )
    same_owner = col("organization").eqNullSafe(col("owner"))
    version_paths = list_committed_versions(spark, f"{table_dir}/rows")
    return (
        read_versions(spark, f"{table_dir}/rows", INVENTORY.table_schema, version_paths)
        .drop("version")
        .join(
            latest_uploads,
            same_owner & (col("date_uploaded") == col("latest_day")),
            "left_semi",
        )
    )


def stream_totals_findings(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert each report's equal-totals finding (RR20F-001OA) as revisions arrive."""
    table_dir = f"{warehouse_dir}/totals_findings"
    report_keys = ["organization", "fiscal_year"]
    financials = (
        spark.readStream.schema(FINANCIALS.table_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    # The max of (upload date, negated amount) gives the minimum amount in the latest upload, so
    # each report needs one row of state. Capital rows contribute a null amount, which sorts lowest
    # and is selected only if their upload has no Operating row.
    is_operating = col("operating_capital") == "Operating"
    amounts = {
        "revenues": coalesce("total_annual_revenues_expended", lit(0.0)),
        "expenses": coalesce("total_annual_expenses_by_mode", lit(0.0)),
    }
    latest_amounts = [
        F.max(
            struct("date_uploaded", when(is_operating, -amount).alias("negated"))
        ).alias(name)
        for name, amount in amounts.items()
    ]
    revenues = col("revenues")
    expenses = col("expenses")
    status = when(revenues == expenses, "pass").when(revenues != expenses, "fail")
    findings = (
        financials.groupBy(
            col("organization_legal_name").alias("organization"), "fiscal_year"
        )
        .agg(*latest_amounts)
        .select(
            "organization",
            "fiscal_year",
            "revenues.date_uploaded",
            *[
                rint(-col(name)["negated"]).cast("bigint").alias(name)
                for name in amounts
            ],
        )
        .withColumn("check_status", status)
    )

    def upsert_findings(updates_df: DataFrame, batch_id: int) -> None:
        compact_upserts(
            spark, table_dir, TOTALS_FINDINGS_SCHEMA, report_keys, before=batch_id
        )
        updates_df.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")

    writer = findings.writeStream.outputMode("update").foreachBatch(upsert_findings)
    _run_available_now(spark, writer, f"{warehouse_dir}/stream_state/totals_findings")
    stored_findings = read_upserted_table(
        spark, table_dir, TOTALS_FINDINGS_SCHEMA, report_keys
    )
    # A row with a null status is a tombstone that retracts the finding.
    return stored_findings.filter(col("check_status").isNotNull()).drop("version")


def stream_vin_check(
    spark: SparkSession,
    arrivals_dir: str,
    data_dir: str,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Emit one alert per upload for each incoming A-30 vehicle that is not in the active fleet."""
    alerts_dir = f"{warehouse_dir}/vin_alerts"
    inventory = read_table(spark, data_dir, "vehicle_inventory")
    vehicles = (
        spark.readStream.schema(A30_VEHICLES.table_schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    # Cache this side partitioned and sorted by the join keys, so only the batches are shuffled.
    active_vehicles = (
        get_latest_upload(inventory, ["organization"])
        .filter(col("vehicle_status") == ACTIVE_STATUS)
        .select(*VEHICLE_KEYS)
        .distinct()
        .sortWithinPartitions(*VEHICLE_KEYS)
        .persist()
    )
    logger.info("Checking against %d active vehicles", active_vehicles.count())

    # Deduplicate after the anti join, so the state holds only the alerts that were emitted.
    alerts = (
        vehicles.join(active_vehicles, VEHICLE_KEYS, "left_anti")
        .select("organization", "date_uploaded", "vin")
        .dropDuplicates()
        .withColumn(
            "alert", when(col("vin").isNull(), "missing_vin").otherwise("not_active")
        )
    )

    def append_alerts(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.mode("overwrite").parquet(f"{alerts_dir}/version={batch_id}")

    try:
        writer = alerts.writeStream.foreachBatch(append_alerts)
        _run_available_now(spark, writer, f"{warehouse_dir}/stream_state/vin_alerts")
    finally:
        active_vehicles.unpersist()
    return spark.read.schema(ALERTS_SCHEMA).parquet(
        *list_committed_versions(spark, alerts_dir)
    )


def stream_api_daily_activity(
    spark: SparkSession,
    arrivals_dir: str,
    warehouse_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count report versions per local day and status, tolerating duplicate and late pulls.

    The first stream parses the pulls, quarantines those missing a report id or modified time, and
    deduplicates within each batch. The second stream counts the remaining rows, keeping previously
    seen versions in state to deduplicate across batches.
    """
    versions_dir = f"{warehouse_dir}/report_versions"
    table_dir = f"{warehouse_dir}/daily_activity"
    pulls = (
        spark.readStream.schema(PULLS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(arrivals_dir)
    )

    def extract_versions(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("report_id").isNotNull() & col("last_modified").isNotNull()
        parsed = (
            parse_pulls(batch_df, report_schema())
            .select("pull_id", *header_columns(), "report_json")
            .withColumn("report_json", when(~is_valid, col("report_json")))
            .persist()
        )
        (
            parsed.filter(~is_valid)
            .select("pull_id", "report_json")
            .write.mode("overwrite")
            .parquet(f"{warehouse_dir}/quarantine/streamed_pulls/version={batch_id}")
        )
        local_time = convert_timezone(lit("UTC"), lit(LOCAL_ZONE), "last_modified")
        (
            parsed.filter(is_valid)
            .withColumns(
                {"local_day": local_time.cast("date"), "modified": col("last_modified")}
            )
            .select("local_day", "report_status", "report_id", "modified")
            .distinct()
            .write.mode("overwrite")
            .parquet(f"{versions_dir}/version={batch_id}")
        )
        parsed.unpersist()

    writer = pulls.writeStream.foreachBatch(extract_versions)
    _run_available_now(spark, writer, f"{warehouse_dir}/stream_state/report_versions")

    # Streaming does not support distinct counts. Instead, explode each version into two rows, one
    # for the version and one with a null timestamp for its report, then deduplicate and count.
    group_keys = ["local_day", "report_status"]
    counts = (
        spark.readStream.schema(REPORT_VERSIONS_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{versions_dir}/version=*")
        .withColumn("modified", explode(array("modified", lit(None))))
        .dropDuplicates([*group_keys, "report_id", "modified"])
        .groupBy(*group_keys)
        .agg(
            count("modified").alias("n_versions"),
            count_if(col("modified").isNull()).alias("n_reports"),
        )
    )

    def upsert_counts(updates_df: DataFrame, batch_id: int) -> None:
        compact_upserts(spark, table_dir, ACTIVITY_SCHEMA, group_keys, before=batch_id)
        updates_df.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(upsert_counts)
    _run_available_now(spark, writer, f"{warehouse_dir}/stream_state/daily_activity")
    return read_upserted_table(spark, table_dir, ACTIVITY_SCHEMA, group_keys).drop(
        "version"
    )


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, state_dir: str
) -> None:
    """Process all data that has arrived since the last run, then stop."""
    with setting(
        spark,
        STATE_STORE_PROVIDER_CONF,
        spark.conf.get(STATE_STORE_PROVIDER_CONF, ROCKSDB_PROVIDER),
    ):
        query = (
            writer.option("checkpointLocation", state_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

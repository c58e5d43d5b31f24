"""Tests for query plan properties that matter only at scale: data skew, pruning and join sizes."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, md5, spark_partition_id, when

from formcheck.plans import financial, fleet, issues, schema_rules, service, submissions
from formcheck.sources import report_api
from tests.tables import OCT_9, SEP_1, organization_rows, report_row, write_tables


def executed_plan(df):
    """Execute the query in full and return the final adaptive (AQE) physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture(scope="module")
def hot_dir(spark, messy_dir, tmp_path_factory):
    """Write skewed fleet tables where one organization and one VIN each cover a third of the rows."""
    skewed_dir = tmp_path_factory.mktemp("hot")
    row_id = col("id")
    column_exprs = {
        "organization": when(row_id % 3 == 0, "statewide").otherwise(
            (row_id % 9001).cast("string")
        ),
        "vin": when(row_id % 3 == 1, "PENDING").otherwise(md5(row_id.cast("string"))),
        "rvi_id": row_id.cast("string"),
        "vehicle_status": lit("Active"),
        "date_uploaded": when(row_id % 10 == 0, SEP_1).otherwise(OCT_9),
    }
    for table, n_rows in (
        ("vehicle_inventory.parquet", 150_000),
        ("a30_vehicles.parquet", 120_000),
    ):
        schema = spark.read.parquet(f"{messy_dir}/{table}").schema
        df = spark.range(n_rows, numPartitions=8).withColumns(column_exprs).to(schema)
        df.write.parquet(f"{skewed_dir}/{table}")
    return str(skewed_dir)


@pytest.mark.parametrize(
    "job, n_hot_joins",
    [
        (fleet.vin_checklist, 2),
        (fleet.unreported_active_vehicles, 2),
        (fleet.inventory_changes, 1),
        (schema_rules.validate_a30_schema, 2),
    ],
)
def test_skewed_partitions_are_split_when_broadcast_is_disabled(
    spark, settings, hot_dir, job, n_hot_joins
):
    settings(
        {
            "spark.sql.shuffle.partitions": "400",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    assert executed_plan(job(spark, hot_dir)).count("(skew=true)") >= n_hot_joins


def test_service_checks_avoid_join_explosion_on_conflicting_rows(spark, tmp_path):
    """A row-level join of these sheets would produce more than 10^12 rows."""
    rows = [
        report_row(
            "a", year, common_name_acronym_dba=name, annual_vrm=n, fare_revenues=n
        )
        | {"total_annual_expenses_by_mode": n, "annual_vrh": 2.0}
        for year in (2022, 2023)
        for n in range(1, 6001)
        for name in (None, str(n))
    ]
    sheets = dict.fromkeys(["service_data", "expenses_by_mode", "financials"], rows)
    data_dir = write_tables(tmp_path, organizations=organization_rows("a"), **sheets)
    findings_df = service.service_check_report(spark, data_dir)
    (cost_finding,) = findings_df.filter(col("check_name") == "cost_per_hr").collect()
    assert (cost_finding.value_this, cost_finding.value_last) == (0.5, 0.5)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "licenseplate" not in executed_plan(fleet.vin_checklist(spark, sample_dir))
    assert "comment_history" not in executed_plan(
        issues.issue_number_range(spark, sample_dir)
    )
    plan = executed_plan(service.missing_service_by_mode(spark, sample_dir))
    assert plan.count("EqualTo(fiscal_year,2023)") == plan.count("FileScan")


@pytest.mark.parametrize(
    "job", [report_api.api_feed_rows, submissions.api_sheet_reconciliation]
)
def test_json_documents_are_parsed_once(spark, sample_dir, job):
    assert executed_plan(job(spark, sample_dir)).count("from_json(") == 1


def test_ranking_avoids_single_partition_shuffle(spark, sample_dir):
    assert "SinglePartition" not in executed_plan(
        issues.comment_trail(spark, sample_dir)
    )


def test_new_vehicle_year_filter_is_pushed_down(spark, settings, sample_dir):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    inventory_df = spark.read.parquet(f"{sample_dir}/vehicle_inventory.parquet")
    plan = executed_plan(financial.count_new_vehicles(inventory_df, 2023))
    assert "GreaterThanOrEqual(in_service_date,2023-01-01T00:00)" in plan


def test_service_checks_use_at_most_twenty_shuffles(
    spark, settings, monkeypatch, sample_dir
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    service.service_check_report(spark, sample_dir)
    assert 0 < "".join(plans).count("Exchange hashpartitioning") <= 20


def test_large_report_join_is_distributed_across_partitions(
    spark, settings, monkeypatch, tmp_path
):
    monkeypatch.setattr(service, "SLICE_ROWS", 4)
    settings(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = [
        report_row(
            "a", 2023, annual_vrm=n, fare_revenues=n, total_annual_expenses_by_mode=n
        )
        for n in range(400)
    ]
    sheets = {
        "service_data": rows,
        "expenses_by_mode": rows[:7],
        "financials": rows[:5],
    }
    data_dir = write_tables(tmp_path, organizations=organization_rows("a"), **sheets)
    columns = spark_partition_id(), "annual_vrm", "expenses", "fare_revenues"
    joined_rows = service.service_base(spark, data_dir).select(*columns).collect()
    assert sorted(row[1:] for row in joined_rows) == list(
        product(range(400), range(7), range(5))
    )
    assert max(Counter(row[0] for row in joined_rows).values()) < len(joined_rows) / 10


def test_financial_checks_join_only_aggregates(spark, sample_dir):
    financials_df = spark.read.parquet(f"{sample_dir}/financials.parquet")
    inventory_df = spark.read.parquet(f"{sample_dir}/vehicle_inventory.parquet")
    new_vehicles_df = financial.count_new_vehicles(inventory_df, 2023)
    plan = executed_plan(
        financial.financial_findings(financials_df, new_vehicles_df, 2023, 2022)
    )
    assert plan.count("Join ") == 1

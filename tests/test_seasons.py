import re

import pytest

from formcheck.plans.financial import financial_check_report, no_rural_grant_check
from formcheck.plans.service import service_check_report
from formcheck.sources.forms import FINANCIALS
from formcheck.sources.seasons import YEARLY_TABLES, close_reporting_year
from formcheck.sources.seasons_sql import CLOSE_REPORTING_YEAR
from formcheck.sources.tables import read_table
from tests.results import assert_matches_sql, as_multiset
from tests.tables import OCT_9, SEP_1, corrupt_parquet_files

UPLOADS = [
    ("a", 2023, 1.0, SEP_1),
    ("a", 2023, 1.0, SEP_1),
    ("a", 2023, 2.0, OCT_9),
    ("a", 2023, 2.0, OCT_9),
    ("a", 2023, 3.0, None),
    ("b", 2023, 4.0, None),
    ("a", 2022, 5.0, None),
    ("a", 2022, 6.0, SEP_1),
]
EXPECTED_AFTER_CLOSE = [("a", 2023, 2.0, None), *UPLOADS[5:]]


def collect_service_rows(df):
    return as_multiset(
        df["organization_legal_name", "fiscal_year", "vomx", "date_uploaded"].collect()
    )


def file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        close_reporting_year(spark, data_dir), CLOSE_REPORTING_YEAR, data_dir
    )


def test_checks_prune_year_partitions_without_changing_results(
    spark, settings, messy_dir, tmp_path
):
    warehouse_dir = str(tmp_path)
    close_reporting_year(spark, messy_dir, warehouse_dir, database="pruned")
    for table in ("organizations", "vehicle_inventory"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{messy_dir}/{table}.parquet")
    for table in YEARLY_TABLES:
        for year in (2020, 2021, 2023):
            corrupt_parquet_files(
                tmp_path / f"{table}.parquet/load=initial/fiscal_year={year}"
            )
    for check in (service_check_report, financial_check_report):
        assert as_multiset(check(spark, warehouse_dir).collect()) == as_multiset(
            check(spark, messy_dir).collect()
        )

    settings({"spark.sql.maxMetadataStringLength": "1000"})
    catalog_df = spark.table("pruned.financials").filter("fiscal_year IN (2022, 2023)")
    assert {row.fiscal_year for row in catalog_df.collect()} == {2022, 2023}
    for df in (catalog_df, no_rural_grant_check(spark, warehouse_dir)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        partition_filters = re.findall(r"PartitionFilters: (.*?), PushedFilters", plan)
        assert partition_filters and all(
            re.search(r"fiscal_year#\w+ (=|IN) ", predicate)
            for predicate in partition_filters
        )


def test_close_rejects_non_yearly_and_missing_tables(spark, tmp_path):
    with pytest.raises(ValueError, match="kept by fiscal year"):
        close_reporting_year(spark, str(tmp_path), tables=["vehicle_inventory"])
    with pytest.raises(ValueError, match="no table"):
        close_reporting_year(spark, str(tmp_path), tables=[FINANCIALS.table])

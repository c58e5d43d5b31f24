import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import explode, lit, udf

from formcheck.sources.audited import (
    ColumnRule,
    audit_and_publish_loads,
    audit_load,
    read_published_rows,
    read_rejected_rows,
)
from formcheck.sources.audited_sql import AUDIT_AND_PUBLISH_LOADS
from tests.results import assert_matches_sql, as_multiset, read_csv
from tests.tables import OCT_9, SEP_1, vehicle_row, write_tables

TOTAL_RULE = ColumnRule("total_is_ten", "sum(`a.b`)", "observed = 10")


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        audit_and_publish_loads(spark, data_dir), AUDIT_AND_PUBLISH_LOADS, data_dir
    )


def test_bounds_are_exact_and_null_measure_fails_its_rule(spark, tmp_path):
    rows = [{"report_year": 2020, "total_facilities": 0.1, "agency": ""}] * 49
    rows += [{"report_year": 2020, "total_facilities": 0.1, "over_300_vehicles": 4.75}]
    rows += [
        rows[0]
        | {"report_year": 2021, "total_facilities": 0.2, "under_200_vehicles": 0.21}
    ]
    data_dir = write_tables(tmp_path, a10_facilities=[*rows, {"report_year": 2022}])
    assert sorted(audit_and_publish_loads(spark, data_dir).collect()) == [
        (2020, "agency_filled", 0.98, "pass", 50, 50),
        (2020, "none_negative", 0.1, "pass", 50, 50),
        (2020, "parts_match_total", 0.95, "pass", 50, 50),
        (2020, "sum_is_whole", 5.0, "pass", 50, 50),
        (2021, "agency_filled", 1.0, "pass", 1, 1),
        (2021, "none_negative", 0.2, "pass", 1, 1),
        (2021, "parts_match_total", 1.05, "pass", 1, 1),
        (2021, "sum_is_whole", 0.2, "warning", 1, 1),
        (2022, "agency_filled", 0.0, "fail", 1, 0),
        (2022, "none_negative", None, "fail", 1, 0),
        (2022, "parts_match_total", None, "fail", 1, 0),
        (2022, "sum_is_whole", 0.0, "pass", 1, 0),
    ]


def test_publishes_only_latest_attempt_that_passed_audit(spark, stop_at, tmp_path):
    def run_load(*values):
        df = spark.range(1, numPartitions=1).select(
            explode(lit(list(values))).alias("a.b")
        )
        return (
            audit_load(df, [TOTAL_RULE], str(tmp_path), "2023/24").first().check_status
        )

    def read_published_values():
        return sorted(
            value for (value,) in read_published_rows(spark, str(tmp_path)).collect()
        )

    with stop_at("verdicts"):
        run_load(5, 5)
    assert read_published_values() == []
    assert [run_load(5, 5), run_load(5, 5), run_load(5, 50)] == ["pass", "pass", "fail"]
    assert read_published_values() == [5, 5]
    assert all(
        "attempt=2" in path
        for path in read_published_rows(spark, str(tmp_path)).inputFiles()
    )

    ((rejected_df, failed_rules),) = read_rejected_rows(spark, str(tmp_path))
    assert (sorted(rejected_df.collect()), failed_rules) == (
        [(5,), (50,)],
        ["total_is_ten"],
    )
    _, (verdict,) = read_csv(tmp_path / "load=2023%2F24/attempt=4/verdicts")
    assert (verdict["observed_text"], verdict["condition"]) == ("55", "observed = 10")
    run_load(1, 9)
    assert read_published_values() == [1, 9]


def test_detects_incorrect_total_in_a_single_scan(spark, monkeypatch, tmp_path):
    n_rows_read = spark.sparkContext.accumulator(0)

    @udf("long")
    def count_reads(value):
        n_rows_read.add(1)
        return value

    df = spark.range(6, numPartitions=2).select(count_reads("id").alias("a.b"))
    monkeypatch.delattr("pyspark.sql.DataFrameReader.parquet")
    rules = [TOTAL_RULE, ColumnRule("small", "max(`a.b`)", "observed < 9")]
    verdicts = audit_load(df, rules, str(tmp_path), None).collect()
    assert [row[1:4] for row in verdicts] == [(15, "fail", 6), (5, "pass", 6)]
    assert n_rows_read.value == 6


def test_audits_custom_table_with_rules_from_csv(spark, tmp_path):
    vehicles = [
        vehicle_row("a", "X"),
        vehicle_row("a", "X"),
        vehicle_row("a", "Y", date_uploaded=OCT_9),
    ]
    data_dir = write_tables(tmp_path, vehicle_inventory=vehicles)
    (tmp_path / "rules.csv").write_text(
        "name,measure,condition,severity\n"
        "no_repeats,count(vin) - count(DISTINCT vin),observed = 0,fail\n"
        "recent,max(date_uploaded),observed >= DATE '2023-10-01',warning\n"
    )
    options = {"table": "vehicle_inventory", "load_column": "date_uploaded"}
    result = audit_and_publish_loads(
        spark, data_dir, rules_path=f"{tmp_path}/rules.csv", **options
    )
    assert as_multiset(result.collect()) == as_multiset(
        [
            (SEP_1, "no_repeats", 1.0, "fail", 2, 0),
            (SEP_1, "recent", None, "warning", 2, 0),
            (OCT_9, "no_repeats", 0.0, "pass", 1, 1),
            (OCT_9, "recent", None, "pass", 1, 1),
        ]
    )


@pytest.mark.parametrize(
    "rules",
    [
        [],
        [TOTAL_RULE, TOTAL_RULE],
        [TOTAL_RULE._replace(severity="fatal")],
        [TOTAL_RULE._replace(measure="`a.b`")],
    ],
)
def test_rejects_invalid_rules_before_writing(spark, tmp_path, rules):
    with pytest.raises((ValueError, AnalysisException)):
        audit_load(spark.range(3).toDF("a.b"), rules, str(tmp_path), "2023")
    assert not list(tmp_path.iterdir())

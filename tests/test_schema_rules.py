import pytest
from pyspark.sql.functions import col, length, lit

from formcheck.plans import schema_rules, schema_rules_sql
from formcheck.plans.schema_rules import Schema, explode_rule_violations
from tests.results import assert_matches_sql, as_multiset, read_csv
from tests.tables import OCT_9, vehicle_row, write_tables

SQL_BY_JOB = {
    schema_rules.validate_a10_schema: schema_rules_sql.VALIDATE_A10_SCHEMA,
    schema_rules.validate_a30_schema: schema_rules_sql.VALIDATE_A30_SCHEMA,
    schema_rules.profile_a10_columns: schema_rules_sql.PROFILE_A10_COLUMNS,
    schema_rules.profile_a30_columns: schema_rules_sql.PROFILE_A30_COLUMNS,
    schema_rules.check_against_inferred_schema: schema_rules_sql.CHECK_AGAINST_INFERRED_SCHEMA,
    schema_rules.infer_and_enforce_schemas: schema_rules_sql.INFER_AND_ENFORCE_SCHEMAS,
    schema_rules.custom_rule_check: schema_rules_sql.CUSTOM_RULE_CHECK,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_values_are_validated_as_their_declared_type(spark):
    schema = Schema(
        {"seats": "bigint"}, False, not_null=("seats",), ranges={"seats": (4, 49)}
    )
    df = spark.createDataFrame([("5",), ("100",), ("many",), (None,)], "seats string")
    assert set(df.select(explode_rule_violations(df, schema)).collect()) == {
        ("seats", "range", "100"),
        ("seats", "type", "many"),
        ("seats", "not_null", None),
    }


def test_only_a30_schema_allows_extra_columns(spark, messy_dir, tmp_path):
    for table in ("a10_facilities.parquet", "a30_vehicles.parquet"):
        df = spark.read.parquet(f"{messy_dir}/{table}")
        df.withColumn("note", lit("")).write.parquet(f"{tmp_path}/extra/{table}")
        df.drop("city", "vin").write.parquet(f"{tmp_path}/lacking/{table}")

    with pytest.raises(ValueError, match="undeclared.*note"):
        schema_rules.validate_a10_schema(spark, f"{tmp_path}/extra")
    with pytest.raises(ValueError, match="lacks.*city"):
        schema_rules.validate_a10_schema(spark, f"{tmp_path}/lacking")
    with pytest.raises(ValueError, match="lacks.*vin"):
        schema_rules.validate_a30_schema(spark, f"{tmp_path}/lacking")
    failures_df = schema_rules.validate_a30_schema(spark, f"{tmp_path}/extra")
    assert_matches_sql(failures_df, schema_rules_sql.VALIDATE_A30_SCHEMA, messy_dir)


def test_table_level_rule_is_reported(spark, tmp_path):
    data_dir = write_tables(tmp_path, a10_facilities=[{"total_facilities": 1.55}, {}])
    schema_rules.validate_a10_schema(spark, data_dir, str(tmp_path))
    _, (record,) = read_csv(tmp_path / "a10_table_rules")
    assert (record["total_facilities"], record["check_status"]) == ("1.55", "pass")


def test_saved_bounds_are_reusable_and_accept_baseline_year(
    spark, sample_dir, tmp_path
):
    check = schema_rules.check_against_inferred_schema
    expected_rows = check(spark, sample_dir, str(tmp_path)).collect()
    bounds_path = f"{tmp_path}/inferred_bounds/2020"
    assert as_multiset(
        check(spark, sample_dir, bounds_path=bounds_path).collect()
    ) == as_multiset(expected_rows)
    assert check(spark, sample_dir, this_year=2020, bounds_path=bounds_path).isEmpty()


def test_custom_rules_are_applied_and_require_unique_names(spark, tmp_path):
    cities = [("a", "Elm"), ("a", ""), ("a", ""), (None, ""), ("b", None)]
    rows = [
        {"report_year": 2021, "agency": agency, "city": city} for agency, city in cities
    ]
    data_dir = write_tables(tmp_path, a10_facilities=rows)
    rule = ("has_city", length("city") > 0)
    result_df = schema_rules.custom_rule_check(spark, data_dir, [rule])
    assert result_df.collect() == [(2021, "has_city", 1, 3, 1, 1)]
    with pytest.raises(ValueError, match="its own name"):
        schema_rules.custom_rule_check(spark, data_dir, [rule, rule])


def test_rule_result_is_unknown_if_any_referenced_column_is_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, a10_facilities=[{"report_year": 2021, "do_owned": 1.0}]
    )
    column_rule = ("either", (col("pt_owned") > 0) | (col("do_owned") > 0))
    sql_rules = [
        "both: pt_owned > 0 AND do_owned > 5",
        "one: do_owned > length('city')",
    ]
    result_df = schema_rules.custom_rule_check(
        spark, data_dir, [column_rule], sql_rules
    )
    assert sorted(row[1:5] for row in result_df.collect()) == [
        ("both", 0, 0, 1),
        ("either", 0, 0, 1),
        ("one", 0, 1, 0),
    ]


def test_edited_schema_is_enforced_in_later_run(spark, tmp_path):
    rows = [
        vehicle_row("a", "V", seating_capacity=8.0),
        vehicle_row("b", None, seating_capacity=8.0, date_uploaded=OCT_9),
        vehicle_row("c", "V", seating_capacity=20.0, date_uploaded=OCT_9),
    ]
    data_dir = write_tables(tmp_path, a30_vehicles=rows)

    def collect_failures(schema_dir=None):
        args = (spark, data_dir, data_dir, ["a30_vehicles"])
        schema_rules.infer_and_enforce_schemas(*args, schema_dir=schema_dir)
        return sorted(
            spark.read.parquet(f"{data_dir}/schema_failures/a30_vehicles").collect()
        )

    null_vin_failure = ("a30_vehicles", "b", "vin", "not_null", None)
    assert collect_failures() == [
        null_vin_failure,
        ("a30_vehicles", "c", "seating_capacity", "at_most", "20.0"),
    ]

    (saved_path,) = tmp_path.glob("schemas/a30_vehicles/*.csv")
    edited_path = tmp_path / "edited/a30_vehicles/schema.csv"
    edited_path.parent.mkdir(parents=True)
    edited_path.write_text(saved_path.read_text().replace("8.0,8.0", "8.0,49"))
    assert collect_failures(f"{tmp_path}/edited") == [null_vin_failure]

    edited_path.write_text(f"{saved_path.read_text()}color,string,true,,\n")
    with pytest.raises(ValueError, match="lacks.*color"):
        collect_failures(f"{tmp_path}/edited")


def test_schema_inference_handles_dotted_column_names_and_timestamps(spark, tmp_path):
    # Both timestamps are 01:30 in the session time zone because DST ends between them.
    early_ts, late_ts = 1_699_162_200, 1_699_165_800
    spark.sql(f"""
        SELECT years AS `avg. years`, timestamp_seconds(seen) AS seen, agency,
            to_date(day) AS date_uploaded
        FROM VALUES (8, {early_ts}, 'a', '2023-09-01'), (9, {late_ts}, 'a', '2023-09-01'),
            (7, {late_ts}, 'a', '2023-10-01'), (7, {late_ts + 1}, 'b', '2023-10-01')
            AS uploads(years, seen, agency, day)
        """).write.parquet(f"{tmp_path}/leases.parquet")
    result_df = schema_rules.infer_and_enforce_schemas(
        spark, str(tmp_path), tables=["leases"], organization_columns=["agency"]
    )
    assert sorted(row[1:] for row in result_df.collect()) == [
        ("agency", False, None, None, 2, 0, 0, 0, 0),
        ("avg. years", False, 8.0, 9.0, 2, 0, 2, 0, 2),
        ("seen", False, early_ts, late_ts, 2, 0, 0, 1, 1),
    ]
    profile_df = schema_rules.profile_columns(
        spark.read.parquet(f"{tmp_path}/leases.parquet")
    )
    assert ("avg. years", "int", 4, 0, False, 3, 7.0, 9.0) in profile_df.collect()

"""Jobs for tuning check thresholds and estimating the resulting review workload.

The regulator does not publish its thresholds. These jobs backtest the checks against historical
issues, learn thresholds from those issues, and compute approximate statistics on year-over-year
changes, fleet sizes and frequent issue sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    regexp_replace,
    rint,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from formcheck.functions.arithmetic import yearly_change
from formcheck.operators.uploads import get_latest_upload
from formcheck.plans.fleet import ACTIVE_STATUS
from formcheck.plans.issues import REPORTER_CODE
from formcheck.plans.service import (
    RATIO_THRESHOLDS,
    read_latest_sheets,
    compute_min_metrics,
    service_findings,
)
from formcheck.sources.folders import ensure_checkpoint_dir
from formcheck.sources.forms import (
    ANNUAL_REPORT_KEY,
    CLOSED_YEAR,
    OPEN_YEAR,
    REQUIRED_MEASURES,
)
from formcheck.sources.tables import read_table

# Maps the regulator's check IDs to the service checks that predict them.
METRIC_BY_CHECK_ID = {
    "RR20F-005": "cost_per_hr",
    "RR20F-143": "annual_vrm",
    "RR20F-146": "miles_per_veh",
}
# HyperLogLog precision: 2^14 registers, for a standard error of about 0.8%.
SKETCH_BITS = 14
SOURCE_BUCKETS = 2**14


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    this_year: int = OPEN_YEAR,
    last_year: int = CLOSED_YEAR,
    percents: Sequence[int] = tuple(range(5, 101, 5)),
) -> DataFrame:
    """Count the findings and organizations each ratio check would flag per candidate threshold."""
    sheets = read_latest_sheets(
        spark, data_dir, [this_year, last_year], open_year=this_year
    )
    findings = service_findings(compute_min_metrics(*sheets), [(this_year, last_year)])

    # Use one aggregate column per threshold to avoid exploding the findings by threshold.
    org_counts = (
        findings.filter(col("check_name").isin(*RATIO_THRESHOLDS))
        .withColumn("change", yearly_change(col("value_this"), col("value_last")))
        .groupBy("organization", "report_year", "check_name")
        .agg(
            count("*").alias("n_checked"),
            *[
                count_if(col("change") >= p / 100).alias(f"n_fail_{p}")
                for p in percents
            ],
        )
    )
    threshold_aggs = [
        struct(
            lit(p).cast("bigint").alias("threshold_pct"),
            F.sum("n_checked").alias("n_checked"),
            F.sum(f"n_fail_{p}").alias("n_fail"),
            count_if(col(f"n_fail_{p}") > 0).alias("n_organizations"),
        )
        for p in percents
    ]
    return (
        org_counts.groupBy("check_name")
        .agg(array(*threshold_aggs).alias("outcomes"))
        .select("check_name", inline("outcomes"))
    )


def distinct_service_issues(issues: DataFrame) -> DataFrame:
    """Return service issues deduplicated by organization, ``report_year`` and ``check_name``."""
    check_names = map_from_arrays(
        lit([*METRIC_BY_CHECK_ID]), lit([*METRIC_BY_CHECK_ID.values()])
    )
    return (
        issues.filter(col("issue_check_id").isin(*METRIC_BY_CHECK_ID))
        .select(
            regexp_replace("reporter", f"^{REPORTER_CODE}", "").alias("organization"),
            "report_year",
            check_names[col("issue_check_id")].alias("check_name"),
        )
        .distinct()
        .withColumn("was_flagged", lit(True))
    )


def yearly_changes_by_mode(service: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Compute each metric's absolute relative year-over-year change per organization and mode.

    Each metric is aggregated to its minimum per mode and year, and the change is reported under
    the later year. The change is null if either year's value is missing or the prior value is 0.
    """
    yearly_metrics = service.groupBy(
        col("organization_legal_name").alias("organization"),
        "mode_name",
        col("fiscal_year").alias("report_year"),
    ).agg(*[F.min(metric).alias(name) for name, metric in metrics.items()])
    year_window = Window.partitionBy("organization", "mode_name").orderBy("report_year")
    has_prior_year = lag("report_year").over(year_window) == col("report_year") - 1
    changes = {}
    for name in metrics:
        prior = lag(name).over(year_window)
        changes[name] = when(
            has_prior_year, F.abs(try_divide(prior - col(name), prior))
        )
    return yearly_metrics.withColumns(changes)


def backtest_checks_against_issues(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2021, 2022)
) -> DataFrame:
    """Backtest three service checks against the issues raised in closed years.

    Returns the confusion matrix, precision (``hit_rate``) and recall per year and check.
    """
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")
    year_pairs = [(year, year - 1) for year in years]
    all_years = sorted({year for pair in year_pairs for year in pair})
    sheets = read_latest_sheets(spark, data_dir, all_years, open_year=None)

    join_keys = ["organization", "report_year", "check_name"]
    labeled_predictions = (
        service_findings(compute_min_metrics(*sheets), year_pairs)
        .filter(col("check_name").isin(*METRIC_BY_CHECK_ID.values()))
        .groupBy(*join_keys)
        .agg(bool_or(col("check_status") == "fail").alias("was_predicted"))
        .join(distinct_service_issues(issues), join_keys, "left")
    )
    predicted = col("was_predicted")
    flagged = col("was_flagged").isNotNull()
    n_true_positives = count_if(predicted & flagged)
    return labeled_predictions.groupBy("report_year", "check_name").agg(
        n_true_positives.alias("n_both"),
        count_if(predicted & ~flagged).alias("n_predicted_only"),
        count_if(~predicted & flagged).alias("n_flagged_only"),
        count_if(~predicted & ~flagged).alias("n_neither"),
        try_divide(n_true_positives, count_if(predicted)).alias("hit_rate"),
        try_divide(n_true_positives, count_if(flagged)).alias("recall"),
    )


def learn_flag_thresholds(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2021, 2022)
) -> DataFrame:
    """Find the integer percent threshold that best separates flagged from unflagged reports.

    Covers the ``annual_vrm`` and ``miles_per_veh`` checks.
    """
    service = read_table(spark, data_dir, "service_data")
    issues = spark.read.parquet(f"{data_dir}/issue_log.parquet")

    miles = col("annual_vrm")
    vehicles = col("vomx")
    metrics = {"annual_vrm": miles, "miles_per_veh": miles / vehicles}
    service = service.filter(col("fiscal_year").between(min(years) - 1, max(years)))
    active_modes = get_latest_upload(service, ANNUAL_REPORT_KEY).filter(
        (miles > 0) & (vehicles > 0)
    )
    join_keys = ["organization", "report_year", "check_name"]
    examples = (
        yearly_changes_by_mode(active_modes, metrics)
        .filter(col("report_year").isin(*years))
        .unpivot(["organization", "report_year"], list(metrics), "check_name", "change")
        .groupBy(*join_keys)
        .agg(F.max("change").alias("change"))
        .filter(col("change").isNotNull())
        .join(distinct_service_issues(issues), join_keys, "left")
    )

    # Pre-aggregate the examples by the highest threshold they meet, so the threshold search runs
    # on at most 202 rows per check.
    change = col("change")
    flagged = col("was_flagged").isNotNull()
    rounded_pct = rint(least(change, lit(1.0)) * 100)
    max_threshold_met = when(change >= rounded_pct / 100, rounded_pct).otherwise(
        rounded_pct - 1
    )
    is_misclassified = (col("reached") >= col("threshold_pct")) != flagged
    threshold_errors = (
        examples.groupBy(
            "check_name", "was_flagged", max_threshold_met.alias("reached")
        )
        .count()
        .withColumn("threshold_pct", explode(sequence(lit(1), lit(100).cast("bigint"))))
        .groupBy("check_name", "threshold_pct")
        .agg(
            F.sum("count").alias("n_examples"),
            F.sum(when(flagged, col("count")).otherwise(0)).alias("n_flagged"),
            F.sum(when(is_misclassified, col("count")).otherwise(0)).alias("n_errors"),
        )
    )
    rank_window = Window.partitionBy("check_name").orderBy("n_errors", "threshold_pct")
    check_ids = map_from_arrays(
        lit([*METRIC_BY_CHECK_ID.values()]), lit([*METRIC_BY_CHECK_ID])
    )
    return (
        threshold_errors.withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .withColumn("issue_check_id", check_ids[col("check_name")])
        .select(
            "issue_check_id", "threshold_pct", "n_examples", "n_flagged", "n_errors"
        )
    )


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 year-over-year change of each service metric."""
    service = read_table(spark, data_dir, "service_data")
    metrics = {name: col(name) for name in REQUIRED_MEASURES}
    quantiles = percentile_approx("change", [0.5, 0.9, 0.99], accuracy=2000)
    return (
        yearly_changes_by_mode(get_latest_upload(service, ANNUAL_REPORT_KEY), metrics)
        .unpivot("report_year", list(metrics), "column_name", "change")
        .filter(col("change").isNotNull())
        .groupBy("column_name", col("report_year").alias("fiscal_year"))
        .agg(
            count("*").alias("n_changes"),
            *[quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
        )
    )


def approx_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of vehicles ever reported active, per organization and overall.

    The grand total row has a null organization. Only HyperLogLog sketches are shuffled, a few
    kilobytes per task for even the largest fleet.
    """
    inventory = read_table(spark, data_dir, "vehicle_inventory")
    # Hash the VINs first because the sketch ignores empty strings.
    fleet_sketches = (
        inventory.filter(
            (col("vehicle_status") == ACTIVE_STATUS) & col("vin").isNotNull()
        )
        .groupBy("organization")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(xxhash64("vin"), SKETCH_BITS).alias("sketch"),
        )
    )
    grand_total = fleet_sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return fleet_sketches.unionByName(grand_total, allowMissingColumns=True).select(
        "organization", "n_rows", hll_sketch_estimate("sketch").alias("approx_vehicles")
    )


def approx_frequent_issue_sources(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find the (reporter, check) pairs that account for at least ``1 / one_in`` of all issues.

    Most pairs are rare, so grouping by pair would shuffle nearly every issue. The first pass counts
    hash buckets instead. A frequent pair always hashes to a frequent bucket, so the second pass
    can prune all other buckets and still return exact counts.
    """
    ensure_checkpoint_dir(spark)
    source_keys = ["reporter", "issue_check_id"]
    issues = (
        spark.read.parquet(f"{data_dir}/issue_log.parquet")
        .dropna(subset=source_keys)
        .withColumn("bucket", pmod(xxhash64(*source_keys), lit(SOURCE_BUCKETS)))
    )
    bucket_counts = issues.groupBy("bucket").count().checkpoint()
    (n_total,) = bucket_counts.agg(F.sum("count")).first()
    is_frequent = col("count") * one_in >= n_total
    # Safe to broadcast: at most one_in buckets can meet the frequency threshold.
    frequent_buckets = broadcast(bucket_counts.filter(is_frequent))
    return (
        issues.join(frequent_buckets, "bucket", "left_semi")
        .groupBy(*source_keys)
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "approx_issues")
        .withColumn("n_total", lit(n_total).cast("bigint"))
    )

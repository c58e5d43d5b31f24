import os
from bisect import bisect_left, bisect_right

import pytest

from formcheck.plans import tuning, tuning_sql
from tests.results import assert_matches_sql, run_sql
from tests.tables import issue_rows, report_row, write_tables

SQL_BY_JOB = {
    tuning.threshold_sweep: tuning_sql.THRESHOLD_SWEEP,
    tuning.backtest_checks_against_issues: tuning_sql.BACKTEST_CHECKS_AGAINST_ISSUES,
    tuning.learn_flag_thresholds: tuning_sql.LEARN_FLAG_THRESHOLDS,
    tuning.approx_frequent_issue_sources: tuning_sql.FREQUENT_ISSUE_SOURCES,
}


@pytest.fixture(params=["large", "messy"])
def sketched_dir(request, messy_dir):
    """Return the data directory for approximate aggregation tests.

    Sketches are exact on small inputs, so only the large sample exposes approximation error.
    """
    large_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return large_dir if request.param == "large" else messy_dir


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_learn_flag_thresholds_recovers_known_threshold(spark, tmp_path):
    rows = []
    for pct_change in range(60):
        rows.append(report_row(f"org {pct_change}", 2020, annual_vrm=100.0, vomx=1.0))
        rows.append(
            report_row(
                f"org {pct_change}", 2021, annual_vrm=100.0 + pct_change, vomx=1.0
            )
        )
    flags = [
        {"issue_check_id": "RR20F-143", "reporter": f"12345 - org {n}"}
        for n in range(29, 60)
    ]
    data_dir = write_tables(tmp_path, service_data=rows, issue_log=issue_rows(*flags))
    assert sorted(tuning.learn_flag_thresholds(spark, data_dir).collect()) == [
        ("RR20F-143", 29, 60, 31, 0),
        ("RR20F-146", 60, 60, 0, 0),
    ]


def test_approx_fleet_counts_are_within_three_percent(spark, sketched_dir):
    _, exact_rows = run_sql(tuning_sql.EXACT_FLEET_COUNTS, sketched_dir)
    estimates = {
        row[0]: row for row in tuning.approx_fleet_counts(spark, sketched_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for organization, n_rows, n_vehicles in exact_rows:
        assert estimates[organization].n_rows == n_rows
        assert estimates[organization].approx_vehicles == pytest.approx(
            n_vehicles, rel=0.03
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, sketched_dir
):
    _, exact_rows = run_sql(tuning_sql.SORTED_YEARLY_CHANGES, sketched_dir)
    rows = tuning.approx_change_quantiles(spark, sketched_dir).collect()
    estimates = {(row.column_name, row.fiscal_year): row for row in rows}
    assert len(estimates) == len(exact_rows)
    for column_name, year, changes in exact_rows:
        row = estimates[column_name, year]
        assert row.n_changes == len(changes)
        tolerance = 0.005 * len(changes) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(changes, value) + 1
            max_rank = bisect_right(changes, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(changes) <= max_rank + tolerance
            )

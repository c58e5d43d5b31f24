import math
import random
from collections import Counter, defaultdict
from itertools import combinations, product
from statistics import median

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from formcheck.plans import models
from tests.brute_force import area_under_curve
from tests.results import run_sql
from tests.tables import SCHEMAS, issue_rows, report_row, write_tables


def copy_with_masked_labels(data_dir, output_dir, table_name, year, **overrides):
    """Copy all tables, overwriting the given columns for one year of `table_name`."""
    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    for row in tables[table_name]:
        if row.get("report_year", row.get("fiscal_year")) == year:
            row.update(overrides)
    return write_tables(output_dir, **tables)


def test_flag_risk_meets_holdout_auc_without_label_leakage(spark, sample_dir, tmp_path):
    scores = models.predict_flagged_organizations(spark, sample_dir).collect()
    assert area_under_curve([row[1:] for row in scores]) >= 0.8

    masked_dir = copy_with_masked_labels(
        sample_dir, tmp_path, "issue_log", 2022, reporter=None
    )
    masked_scores = models.predict_flagged_organizations(spark, masked_dir).collect()
    assert dict(row[:2] for row in masked_scores) == pytest.approx(
        dict(row[:2] for row in scores)
    )


def test_flag_risk_scoring_works_in_session_with_observed_metrics(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    annual_miles = {"steady": (100.0, 100.0, 200.0), "jumpy": (100.0, 200.0, 200.0)}
    data_dir = write_tables(
        tmp_path,
        service_data=[
            report_row(name, year, annual_vrm=value)
            for name, values in annual_miles.items()
            for year, value in zip((2020, 2021, 2022), values)
        ],
        issue_log=issue_rows(
            {"report_year": 2021, "reporter": "jumpy", "issue_check_id": "RR20F-005"}
        ),
    )
    risks = dict(
        row[:2]
        for row in models.predict_flagged_organizations(spark, data_dir).collect()
    )
    assert 0 < risks["jumpy"] < 0.5 < risks["steady"] < 1


def test_comment_trail_risk_meets_holdout_auc_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores = models.predict_long_comment_trail(spark, sample_dir).collect()
    assert area_under_curve([row[1:] for row in scores]) >= 0.75

    masked_dir = copy_with_masked_labels(
        sample_dir, tmp_path, "issue_log", 2022, comment_history=None
    )
    masked_scores = models.predict_long_comment_trail(spark, masked_dir).collect()
    assert dict(row[:2] for row in masked_scores) == pytest.approx(
        dict(row[:2] for row in scores)
    )


def test_issue_classifier_meets_holdout_accuracy_without_label_leakage(
    spark, sample_dir, tmp_path
):
    _, known_labels = run_sql(
        "SELECT issue_check_id FROM issue_log WHERE report_year < 2022 AND issue_check_id NOT NULL "
        "GROUP BY ALL HAVING count(description) >= 5",
        sample_dir,
    )
    predictions = models.classify_unlabelled_issues(spark, sample_dir).collect()
    is_correct = [
        predicted == actual
        for _, predicted, actual in predictions
        if (actual,) in known_labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0

    masked_dir = copy_with_masked_labels(
        sample_dir, tmp_path, "issue_log", 2022, issue_check_id="?"
    )
    masked_predictions = models.classify_unlabelled_issues(spark, masked_dir).collect()
    assert {row[:2] for row in masked_predictions} == {row[:2] for row in predictions}


def test_estimated_hours_beat_median_speed_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    _, ((median_speed,),) = run_sql(
        "SELECT median(annual_vrm / annual_vrh) FROM service_data "
        "WHERE fiscal_year < 2023 AND annual_vrm > 0 AND annual_vrh > 0",
        sample_dir,
    )
    estimates = models.estimate_missing_hours(spark, sample_dir).collect()
    labeled_rows = [row for row in estimates if (row.reported_vrh or 0) > 0]
    model_error = median(
        abs(row.estimated_vrh / row.reported_vrh - 1) for row in labeled_rows
    )
    baseline_error = median(
        abs(row.annual_vrm / median_speed / row.reported_vrh - 1)
        for row in labeled_rows
    )
    assert model_error <= 0.5 * baseline_error

    masked_dir = copy_with_masked_labels(
        sample_dir, tmp_path, "service_data", 2023, annual_vrh=None
    )
    masked_estimates = models.estimate_missing_hours(spark, masked_dir).collect()
    assert {row[:2]: row[4] for row in masked_estimates} == {
        row[:2]: row[4] for row in estimates
    }


def test_models_return_valid_predictions_for_messy_data(spark, messy_dir):
    _, ((n_issues, n_described, n_organizations),) = run_sql(
        """SELECT count(*) FILTER (report_year = 2022),
            count(description) FILTER (report_year = 2022 OR issue_check_id IS NULL),
            (SELECT count(*) FROM (
                SELECT organization_legal_name FROM service_data WHERE fiscal_year IN (2021, 2022)
                GROUP BY ALL HAVING count(DISTINCT fiscal_year) = 2))
        FROM issue_log""",
        messy_dir,
    )
    trail_scores = models.predict_long_comment_trail(spark, messy_dir).collect()
    flag_scores = models.predict_flagged_organizations(spark, messy_dir).collect()
    labels = models.classify_unlabelled_issues(spark, messy_dir).collect()
    hour_estimates = models.estimate_missing_hours(spark, messy_dir).collect()
    assert (len(trail_scores), len(labels), len(flag_scores)) == (
        n_issues,
        n_described,
        n_organizations,
    )
    assert all(0 <= row.risk <= 1 for row in trail_scores + flag_scores)
    assert all(row.predicted_check_id is not None for row in labels)
    assert hour_estimates and all(
        0 < row.estimated_vrh < math.inf for row in hour_estimates
    )


def test_models_handle_empty_training_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        service_data=[
            report_row("a", year, annual_vrm=10.0) for year in (2021, 2022, 2023)
        ],
        issue_log=issue_rows({"report_year": 2022, "description": "Why?"}),
    )
    assert models.predict_flagged_organizations(spark, data_dir).collect() == [
        ("a", 0.5, False)
    ]
    assert models.predict_long_comment_trail(spark, data_dir).collect() == [
        (1, 0.5, None)
    ]
    assert models.classify_unlabelled_issues(spark, data_dir).collect() == [
        (1, None, "C-1")
    ]
    assert models.estimate_missing_hours(spark, data_dir).first().estimated_vrh > 0


def test_models_handle_single_class_training_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        service_data=[report_row("a", year) for year in (2020, 2021, 2022)],
        issue_log=issue_rows(
            {"description": ""}, {"issue_check_id": None, "description": "Why?"}
        ),
    )
    assert models.predict_flagged_organizations(spark, data_dir).collect() == [
        ("a", 0.0, False)
    ]
    assert models.classify_unlabelled_issues(spark, data_dir).collect() == [
        (2, "C-1", None)
    ]


def test_groups_reworded_messages_without_merging_topics(spark, tmp_path):
    # Synthetic messages, keyed by the topic they ask about.
    messages_by_topic = {
        "fuel": [
            ("F-1", "The cost of diesel fuel moved by {12} percent. Please explain."),
            ("F-1", "The cost of diesel fuel moved by {3.5} percent. Please explain."),
            ("F-1", "The cost of diesel fuel moved by {40} percent. Send a note."),
            ("F-1", "Diesel fuel cost is {9} percent higher."),
            ("F-1", "The cost of d"),
            ("F-9", "THE COST OF DIESEL FUEL MOVED BY {1} PERCENT! Send a note."),
            (None, "By {2} percent the cost of diesel fuel moved. Please explain."),
        ],
        "depots": [
            ("D-1", "The cost of depot leases moved by {12} percent. Please explain."),
            ("D-1", "The cost of depot leases moved by {12} percent. Send a note."),
            ("D-1", "The cost of d"),
        ],
        "injuries": [("D-1", "No injuries were entered. Please explain.")],
        "seats": [("S-1", "Vans have {70} seats. Send a note.")],
        "no words": [("N-1", "{1}")],
    }
    labeled = [
        (topic, *message)
        for topic, messages in messages_by_topic.items()
        for message in messages
    ]
    rows = issue_rows(
        *[{"issue_check_id": c, "description": text} for _, c, text in labeled]
    )
    templates_df = models.group_reworded_messages(
        spark, write_tables(tmp_path, issue_log=rows)
    )

    groups = defaultdict(list)
    for row in templates_df.collect():
        groups[labeled[row.group_id - 1][0], row.group_issues].append(row)
    assert set(groups) == {
        (topic, len(messages)) for topic, messages in messages_by_topic.items()
    }
    assert {row.issue_check_id for row in groups["fuel", 7]} == {"F-1", "F-9", None}
    assert groups["fuel", 7][0].group_message.endswith(
        "moved by {} percent. Please explain."
    )


def test_message_groups_cover_all_issues_with_descriptions(spark, data_dir):
    _, ((n_described,),) = run_sql("SELECT count(description) FROM issue_log", data_dir)
    templates = models.group_reworded_messages(spark, data_dir).collect()
    assert sum(row.n_issues for row in templates) == n_described
    assert (
        sum({row.group_id: row.group_issues for row in templates}.values())
        == n_described
    )


def test_classifies_rare_checks_with_large_vocabulary(spark, tmp_path):
    filler = " ".join(map("".join, product("abcdefghijklmn", repeat=4)))
    topics = ["fuel", "depots", "injuries", "seats", "ferries", "tolls"]
    issues = [
        {"issue_check_id": "long", "description": f"{filler} {suffix}"}
        for suffix in "yz"
    ]
    issues += [
        {
            "issue_check_id": topic,
            "description": f"Explain {topic} {{7}}.",
            "report_year": year,
        }
        for topic in topics
        for year in (2021, 2022)
    ]
    data_dir = write_tables(tmp_path, issue_log=issue_rows(*issues))
    predictions = models.classify_unlabelled_issues(spark, data_dir).collect()
    assert {row[1:] for row in predictions} == {(topic, topic) for topic in topics}


def test_groups_reworded_messages_when_unrelated_message_is_more_frequent(
    spark, tmp_path
):
    messages = ["No injuries were entered."] * 3 + [
        "Diesel fuel cost per gallon moved by {1} percent.",
        "Diesel fuel cost per gallon rose by {2} percent.",
        "Tolls came to {1,204,000,000.55",
        "Tolls came to {3}",
    ]
    data_dir = write_tables(
        tmp_path, issue_log=issue_rows(*[{"description": m} for m in messages])
    )
    templates = models.group_reworded_messages(spark, data_dir).collect()
    assert {
        (row.group_id, row.group_wordings, row.group_issues) for row in templates
    } == {
        (1, 1, 3),
        (4, 2, 2),
        (6, 1, 2),
    }


def test_skewed_block_grouping_matches_brute_force_without_duplicate_pairs(
    spark, monkeypatch, tmp_path
):
    rng = random.Random(4)
    vocabulary = ["".join(word) for word in product("abcdefghij", repeat=2)]
    templates = [
        (rng.choice(["A", "A", "A", None]), rng.sample(vocabulary, 10))
        for _ in range(300)
    ]
    templates += [("B", words[1:]) for _, words in templates[:20]]
    doc_freq = Counter(word for _, words in templates for word in words)

    def sum_squared_idf(words):
        return sum(math.log1p(len(templates) / doc_freq[word]) ** 2 for word in words)

    group_ids = list(range(1, len(templates) + 1))
    for (a, (a_check, a_words)), (b, (b_check, b_words)) in combinations(
        enumerate(templates), 2
    ):
        overlap = sum_squared_idf(set(a_words) & set(b_words))
        weights = (sum_squared_idf(a_words), sum_squared_idf(b_words))
        is_reworded = a_check and a_check == b_check and overlap >= min(weights) / 2
        if is_reworded or overlap >= 0.8 * (sum(weights) - overlap):
            min_id, max_id = sorted([group_ids[a], group_ids[b]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]

    captured_dfs = []
    original_fn = models._further_pairs
    monkeypatch.setattr(models, "SLICE_WORDINGS", 8)
    monkeypatch.setattr(
        models,
        "_further_pairs",
        lambda *args: captured_dfs.append(original_fn(*args)) or captured_dfs[0],
    )
    rows = issue_rows(
        *[{"issue_check_id": c, "description": " ".join(w)} for c, w in templates]
    )
    result = models.group_reworded_messages(
        spark, write_tables(tmp_path, issue_log=rows)
    ).collect()
    assert {row.template: row.group_id for row in result} == {
        " ".join(words): group_id for (_, words), group_id in zip(templates, group_ids)
    }
    pairs = [frozenset(pair) for pair in captured_dfs[0].collect()]
    assert len(pairs) == len(set(pairs)) < len(templates) ** 2 / 8

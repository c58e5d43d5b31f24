from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, repeat, when

from formcheck.llm import mixing
from formcheck.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    add_sampling_columns,
    plan_mix,
    source_mix,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    sample_rows,
    with_conflicting_columns,
    words_of,
)

DOCUMENTS = "doc_id long, source string, text string"


def capped_targets(sizes, weights, budget):
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(weights[s] for s in unallocated)
        capped = {
            s: 3 * sizes[s] for s in unallocated if scale * weights[s] > 3 * sizes[s]
        }
        targets |= capped or {source: scale * weights[source] for source in unallocated}
    return targets


def test_sample_mix_meets_targets_within_tolerance(spark, sample_dir):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for source, text in sample_rows(sample_dir, "documents", "source", "text"):
        sizes[source] += len(words_of(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(words_of(text)))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = capped_targets(sizes, weights, sizes.total())

    result = source_mix(spark, sample_dir).collect()
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[s] - targets[s]) <= max_doc_sizes[s] / 2 for s in sizes
    )
    assert sorted(source_mix(spark, sample_dir).collect()) == sorted(result)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_threshold_samples_match_sorted_selection_and_nest_across_budgets(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", broadcast_rows)
    doc_id = col("id")
    source = when(doc_id % 50 == 0, "a").when(doc_id % 3 == 0, "b").otherwise("c")
    text = repeat(lit("word "), (doc_id % 17 + 1).cast("int"))
    documents = add_sampling_columns(
        spark.range(20_000)
        .select(doc_id, source, text)
        .toDF("doc_id", "source", "text")
    )
    plan = plan_mix(
        documents,
        assign_round_robin_weights(documents, (5, 2, 1)),
        budgets=(0.05, 0.4, 1.0, 9.0),
    )
    groups = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in apply_mix(documents, plan).orderBy("budget", "draw").collect():
        groups[row.source, row.budget].append(row)
        copies_by_doc[row.doc_id].append(row.copies)

    assert len(groups) == 12
    assert all(
        copies == sorted(copies) and copies[-1] == 3
        for copies in copies_by_doc.values()
    )
    for rows in groups.values():
        epochs, remaining = divmod(rows[0].target, rows[0].source_size)
        for row in rows:
            assert row.copies == epochs + (2 * remaining > row.size)
            remaining -= row.size


def test_edge_case_rows(spark):
    rows = [
        (1, "a", "one two"),
        (1, "a", "one two"),
        (2, "b", None),
        (3, "b", ""),
        (None, None, "word " * 199_996),
    ]
    documents = add_sampling_columns(
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS))
    )
    result = apply_mix(
        documents, plan_mix(documents, assign_round_robin_weights(documents, (5, 2, 1)))
    ).collect()
    assert Counter(
        (r.doc_id, r.size, r.source_size, r.target, r.copies) for r in result
    ) == {
        (1, 2, 4, 12.0, 3): 2,
        (2, 0, 0, 0.0, 0): 1,
        (3, 0, 0, 0.0, 0): 1,
        (None, 199_996, 199_996, 199_988.0, 1): 1,
    }
    assert_extra_columns_preserved(result, {"size", "draw", "target", "copies"})


def test_source_without_weight_is_not_sampled(spark):
    documents = add_sampling_columns(
        spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], DOCUMENTS)
    )
    weights = spark.createDataFrame(
        [("a", 0.1), ("absent", 5.0)], "source string, weight double"
    )
    result = apply_mix(documents, plan_mix(documents, weights)).collect()
    assert {row.source: row.copies for row in result} == {"a": 2, "b": 0}


def test_empty_table(spark):
    documents = add_sampling_columns(spark.createDataFrame([], DOCUMENTS))
    assert (
        apply_mix(
            documents, plan_mix(documents, assign_round_robin_weights(documents, (1,)))
        ).collect()
        == []
    )

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.corpus import (
    random_text,
    sample_rows,
    with_conflicting_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = random_text(900, 30)
    footer = "\n".join(random_text(n, 5) for n in (901, 902, 903))
    texts = {n: random_text(n, 200) for n in range(60)}
    paragraphs = [random_text(n, 60) for n in range(910, 916)]
    texts |= {
        100: "12345 67890",
        101: "Совсем другая письменность",
        102: f"{random_text(102, 200)}\n{footer}",
        103: f"{random_text(103, 200)}\n{footer}",
        104: footer,
        105: f"{texts[5]} {random_text(105, 3)}",
        106: f"{random_text(106, 200)} {benchmark_text}",
        107: "\n".join(paragraphs),
        # Line dedup leaves only the two edited paragraphs of this near-duplicate.
        108: "\n".join(
            paragraphs[:4] + [f"{paragraph} edited" for paragraph in paragraphs[4:]]
        ),
    }
    rows = [
        (n, text, "xx" if n < 50 else None, f"s{n % 3}", None)
        for n, text in texts.items()
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = spark.createDataFrame(
        [(1, benchmark_text)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    mix = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()

    remaining_ids = set(texts)
    for (name, _), dropped_ids in zip(STAGES, [{100, 101}, {104}, {105, 108}, {106}]):
        remaining_ids -= dropped_ids
        stage_rows = sample_rows(f"{tmp_path}/out", name, *DOCUMENT_COLUMNS)
        assert sorted(row[0] for row in stage_rows) == sorted(remaining_ids)
    assert (
        103,
        random_text(103, 200),
        "xx",
        "s1",
        len(random_text(103, 200)),
    ) in stage_rows

    total_words = sum(len(words_of(row[1])) for row in stage_rows)
    words_by_source = Counter()
    for row in mix:
        words_by_source[row.source] += len(words_of(row.text))
    targets = {
        "s0": total_words * 5 / 8,
        "s1": total_words * 2 / 8,
        "s2": total_words / 8,
    }
    assert words_by_source == pytest.approx(targets, abs=110)
    assert len({(row.doc_id, row.epoch) for row in mix}) == len(mix)
    assert {row.doc_id for row in mix} < remaining_ids


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("line_dedup", [1, 2, None, 3, 3, 4]),
        ("near_dedup", [1, 2, None, 3, 4]),
        ("decontamination", [1, 2, None, 3, 3, 4]),
        ("source_mix", [2, None, 3, 3] * 3 + [4]),
    ],
)
def test_edge_case_rows_and_empty_tables(spark, sample_dir, name, expected):
    rows = [
        (1, None, None, None, None),
        (2, "", "xx", "a", 0),
        (None, random_text(1, 20), None, "a", None),
        (3, random_text(2, 20), "xx", "a", 139),
        (3, random_text(2, 20), "xx", "a", 139),
        (4, random_text(3, 200_000), "xx", "b", None),
    ]
    stage = dict(STAGES)[name]
    result = stage(
        spark,
        with_conflicting_columns(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)),
        sample_dir,
    )
    assert result.drop("epoch").columns == DOCUMENT_COLUMNS
    assert Counter(row.doc_id for row in result.collect()) == Counter(expected)
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), sample_dir).collect()
        == []
    )


def test_near_dedup_avoids_partition_skew_on_null_ids(spark, sample_dir, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(None, random_text(n, 8), "xx", "a", None) for n in range(400)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, sample_dir)
    partition_sizes = Counter(
        row.task
        for row in deduplicated.withColumn("task", spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 400
    assert max(partition_sizes.values()) < 100

import random
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from formcheck.operators import uploads
from formcheck.operators.matching import connected_components, match_within_one_edit
from formcheck.operators.ranking import rank_with_totals
from formcheck.operators.uploads import (
    compare_submissions,
    get_latest_upload,
    read_upserted_table,
)
from tests.brute_force import edit_distance
from tests.results import as_multiset
from tests.tables import OCT_9, SEP_1


def test_latest_upload_keeps_ties_and_treats_null_date_as_oldest(spark):
    rows = [
        ("a", None, 1),
        ("a", SEP_1, 2),
        ("a", OCT_9, 3),
        ("a", OCT_9, 3),
        ("a", OCT_9, 4),
        ("b", None, 5),
        (None, SEP_1, 6),
    ]
    uploads_df = spark.createDataFrame(rows, "name string, date_uploaded date, n int")
    assert sorted(
        row.n for row in get_latest_upload(uploads_df, ["name"]).collect()
    ) == [3, 3, 4, 5, 6]

    duplicate_keys_df = spark.createDataFrame([("b",), ("b",)], "name string")
    assert [
        row.n
        for row in get_latest_upload(
            uploads_df, ["name"], among=duplicate_keys_df
        ).collect()
    ] == [5]


@pytest.mark.parametrize("count_stored_repeats", [False, True])
def test_submissions_are_compared_as_multisets(spark, count_stored_repeats):
    incoming = [
        ("same", None),
        ("same", -0.0),
        ("new", 1.0),
        ("edit", 1.0),
        ("once", 1.0),
    ]
    stored = [
        ("same", 0.0),
        ("same", None),
        ("gone", 1.0),
        ("edit", 1.01),
        *[("once", 1.0)] * 2,
    ]
    duplicates = [("twice", 1.0)] * 2
    schema = "k string, x double"
    input_dfs = [
        spark.createDataFrame(rows + duplicates, schema) for rows in (incoming, stored)
    ]
    result = compare_submissions(*input_dfs, ["k"], count_stored_repeats).collect()
    assert {row.k: row.verdict for row in result} == {
        "same": "unchanged",
        "new": "new",
        "gone": "no_incoming",
        "edit": "changed",
        "once": "changed" if count_stored_repeats else "unchanged",
        "twice": "unchanged" if count_stored_repeats else "changed",
    }


def test_upserted_table_returns_latest_committed_version_per_key(spark, tmp_path):
    schema = "k string, x int"
    assert read_upserted_table(spark, str(tmp_path), schema, ["k"]).isEmpty()
    versions = {2: [("a", 1), ("a", 2), ("b", 3)], 10: [("a", 4)], 11: [("b", 5)]}
    for version, rows in versions.items():
        writer = spark.createDataFrame(rows, schema).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", version < 11
        )
        writer.parquet(f"{tmp_path}/version={version}")
    current_rows = read_upserted_table(spark, str(tmp_path), schema, ["k"]).collect()
    assert sorted(current_rows) == [("a", 4, 10), ("b", 3, 2)]


@pytest.mark.parametrize("n_rows", [0, 1, 500])
def test_ranks_and_running_totals_are_global_across_partitions(spark, settings, n_rows):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(0)
    rows = [(key, rng.choice([0, 1, 1, 2**40])) for key in range(n_rows)]
    df = spark.createDataFrame(rows, "key int, n bigint")
    ranked_df = rank_with_totals(df, [desc("n"), asc("key")], ["n"])

    rows.sort(key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(n for _, n in rows))
    expected = [
        (*row, i + 1, running_totals[i], running_totals[-1])
        for i, row in enumerate(rows)
    ]
    assert ranked_df.orderBy("rank_no").collect() == expected


def test_pairs_within_one_edit_match_brute_force(spark):
    words = [
        "".join(letters) for n in range(6) for letters in product("aé🚌", repeat=n)
    ]
    rng = random.Random(0)
    texts = [(key, word) for key in range(40) for word in rng.sample(words, 2)] + [
        (0, "")
    ]
    candidates = [(key, word) for key in range(40) for word in words]
    pairs_df = match_within_one_edit(
        spark.createDataFrame(texts, "key int, text string"),
        spark.createDataFrame(candidates, "key int, candidate string"),
        ["key"],
    )
    all_pairs = {(key, a, b, edit_distance(a, b)) for key, a in texts for b in words}
    assert as_multiset(pairs_df.collect()) == as_multiset(
        [pair for pair in all_pairs if pair[3] <= 1]
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(0).sample(range(200, 300), 100)
    components = [list(range(100)), shuffled_nodes, [402, 401, 403, 402]]
    edges = [edge for nodes in components for edge in zip(nodes, nodes[1:])]
    edges += [(599, leaf) for leaf in range(500, 599)] + [(700, 700), (1, 0)]
    roots = connected_components(spark.createDataFrame(edges, "a int, b int")).collect()

    components.append(list(range(500, 600)))
    expected = {
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node > min(nodes)
    }
    assert as_multiset(roots) == as_multiset(expected)


def test_compaction_preserves_rows_and_avoids_scanning_old_versions(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(uploads, "VERSIONS_PER_SNAPSHOT", 2)
    table_args = (spark, f"{tmp_path}/table", "k bigint, x int", ["k"])
    for version in range(5):
        uploads.compact_upserts(*table_args, before=version)
        updates_df = (
            spark.range(version, 5, numPartitions=1)
            .select("id", lit(version))
            .toDF("k", "x")
        )
        updates_df.write.parquet(f"{tmp_path}/table/version={version}")
    current_df = read_upserted_table(*table_args)
    assert sorted(current_df.collect()) == [(n, n, n) for n in range(5)]
    assert {path.split("/")[-2] for path in current_df.inputFiles()} == {
        "version=3",
        "version=4",
    }
    assert sorted(
        row.x for row in read_upserted_table(*table_args, before=3).collect()
    ) == [0, 1, 2, 2, 2]


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_filter_by_names_avoids_partition_skew_on_hot_key(
    spark, settings, monkeypatch, broadcast_bytes
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(uploads, "MAX_BROADCAST_BYTES", broadcast_bytes)
    df = spark.range(9000, numPartitions=8).withColumn(
        "name", (col("id") % 3).cast("string")
    )
    filtered_df = uploads.filter_by_names(
        df, "name", spark.createDataFrame([("0",), ("0",), ("7",)])
    )
    assert sorted(filtered_df.collect()) == [(n, "0") for n in range(0, 9000, 3)]
    assert (
        max(
            row["count"]
            for row in filtered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 900
    )

"""Skew-safe aggregation and set similarity matching for groups too large for a single task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from formcheck.llm.words import expand_ranges
from formcheck.operators.matching import connected_components
from formcheck.session import clean_up_shuffle_files

NUM_SALTS = 4096
# The bitmap that prefilters rows before a join is broadcast, so cap it at 16 MB.
MAX_BITMAP_WORDS = 1 << 21
# Approximate limits on the number of hashes and members on each side of a tile.
TILE_HASHES = 500_000
TILE_MEMBERS = 500

# Maps each content value, such as a text, to its distinct 64-bit hashes.
SetExtractor = Callable[[pa.Array], pa.ListArray]


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: Column, aggregates: list[Column], having: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only the groups that satisfy ``having``.

    A window would send a whole group to one task, and a single boilerplate line or duplicate
    cluster can account for a third of all rows. Instead, partial aggregates are merged and joined
    back with one row per salt the group uses, so a hot key is split up to ``NUM_SALTS`` ways and a
    small group is not replicated. ``spread_by`` determines a row's salt. The key must not be null.
    """
    salted = df.withColumn("salt", pmod(F.hash(spread_by), lit(NUM_SALTS)))
    groups = (
        salted.groupBy(key)
        .agg(*aggregates, collect_set("salt").alias("salt"))
        .filter(having)
        .withColumn("salt", explode("salt"))
    )
    # Spark underestimates exploded rows, so force a sort-merge join to prevent a broadcast.
    return salted.join(groups.hint("merge"), [key, "salt"]).drop("salt")


def filter_by_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the rows whose ``node`` is in ``nodes``, dropping most others before the shuffle.

    A bitmap of node hashes prefilters the rows map-side, and a semi join removes false positives.
    At a few hundred million nodes the bitmap saturates and the join does all the filtering.
    """
    nodes = nodes.select("node").distinct().checkpoint()
    bitmap = np.zeros(min(nodes.count() // 2 + 1, MAX_BITMAP_WORDS), np.int64)
    bit_position = pmod(xxhash64("node"), lit(64 * len(bitmap)))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), (bit_position % 64).cast("int")
    )
    word_idx, words = (
        nodes.groupBy(shiftright(bit_position, 6)).agg(bit_or(mask)).toArrow().columns
    )
    bitmap[word_idx.to_numpy()] = words
    broadcast_bitmap = df.sparkSession.sparkContext.broadcast(bitmap)

    @arrow_udf("boolean")
    def is_bit_set(positions: pa.Array) -> pa.Array:
        word_idx, bit_idx = np.divmod(positions.to_numpy(), 64)
        return pa.array(broadcast_bitmap.value[word_idx] >> bit_idx & 1 == 1)

    return df.filter(is_bit_set(bit_position)).join(nodes, "node", "left_semi")


def complete_components(
    edges: DataFrame,
    members: DataFrame,
    contents: DataFrame,
    extract_sets: SetExtractor,
    min_jaccard_pct: int,
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    Nodes are connected by the known ``edges`` (two node columns), and whenever two ``members``
    (``bucket``, ``node``) of a bucket have sets with a Jaccard similarity of at least
    ``min_jaccard_pct`` percent. The sets are extracted from ``contents`` (a node column and a
    content column). Buckets that the known edges already connect need no comparisons.
    """
    components = connected_components(edges.toDF("a", "b"))
    component = coalesce("root", "node").alias("component")
    labelled = members.join(components, "node", "left").select(
        "bucket", "node", component
    )
    missing_edges = _find_missing_edges(
        labelled, contents.toDF("node", "content"), extract_sets, min_jaccard_pct
    )
    merged_roots = connected_components(missing_edges)
    return (
        components.join(merged_roots.toDF("root", "new_root"), "root", "left")
        .select("node", coalesce("new_root", "root").alias("root"))
        .unionByName(merged_roots)
    )


def _find_missing_edges(
    members: DataFrame,
    contents: DataFrame,
    extract_sets: SetExtractor,
    min_jaccard_pct: int,
) -> DataFrame:
    """Return edges between components that have similar members in the same bucket.

    Each member outside the largest component of its ``family`` (a group of buckets) must be
    compared with the whole family. The cost is the product of those two counts, so candidates are
    pruned and then split into bounded tiles, which emit only edges that merge two components.
    Tiles receive no text, only each set's symmetric difference from its family's majority set,
    which is small for pages built from the same template.
    """
    node = col("node")
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    unresolved = with_group_aggregates(
        members, "bucket", node, [is_mixed], col("is_mixed")
    )
    unresolved = unresolved.checkpoint()

    # A widely quoted passage fills buckets with unrelated documents. Counting the hashes that a
    # document shares with any other component prunes them without pairwise comparisons.
    extract_set_udf = arrow_udf(lambda content: extract_sets(content), "array<long>")
    hashes = (
        contents.join(unresolved.select("node", "component").distinct(), "node")
        .withColumn("set", extract_set_udf("content"))
        .select("node", "component", size("set").alias("size"), "set")
        .select(explode_outer("set").alias("hash"), "node", "component", "size")
    )
    candidates = (
        with_group_aggregates(hashes, "hash", node, [is_mixed], col("is_mixed"))
        .groupBy("node")
        .agg(count("*").alias("n_shared"), F.min("size").cast("long").alias("size"))
        .filter(100 * col("n_shared") >= min_jaccard_pct * col("size"))
        .join(unresolved, "node")
        .select("bucket", "node", "component")
        .checkpoint()
    )
    clean_up_shuffle_files(members.sparkSession)

    sets = (
        _group_overlapping_buckets(candidates)
        .join(contents.hint("merge"), "node")
        .select(
            "family",
            "n_members",
            "node",
            "component",
            extract_set_udf("content").alias("set"),
        )
        .checkpoint()
    )
    majority_sets = (
        sets.select("family", "n_members", explode("set").alias("hash"))
        .groupBy("family", "hash")
        .agg((2 * count("*") > F.max("n_members")).alias("is_usual"))
        .filter(col("is_usual"))
        .groupBy("family")
        .agg(collect_list("hash").alias("usual"))
        .checkpoint()
    )
    symmetric_diff = concat(array_except("set", "usual"), array_except("usual", "set"))
    member_diffs = (
        sets.join(majority_sets.hint("merge"), "family", "left")
        .withColumns(
            {"size": size("set"), "deviations": coalesce(symmetric_diff, "set")}
        )
        .select("family", "node", "component", "size", "deviations")
        .checkpoint()
    )
    return (
        _tiles(member_diffs)
        .groupBy("family", "row", "column")
        .applyInArrow(
            lambda tile: _compare_tile(tile, min_jaccard_pct), "a long, b long"
        )
    )


def _group_overlapping_buckets(members: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, its ``family`` and the family's ``n_members``.

    Similar documents collide in many buckets, so buckets that share members are merged into one
    family, in which each pair is compared once. If they overlap so little that merging would add
    comparisons, each bucket remains its own family.
    """
    node, n_nodes = col("node"), col("n_nodes")
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    aggregates = [is_mixed, F.min(node).alias("hub"), count("*").alias("n_in_bucket")]
    members = with_group_aggregates(
        members, "bucket", node, aggregates, col("is_mixed")
    )
    members = members.checkpoint()
    roots = connected_components(members.select("node", "hub").toDF("a", "b"))
    members = with_group_aggregates(
        members.join(roots, "node", "left").withColumn("root", coalesce("root", node)),
        "root",
        spread_by=node,
        aggregates=[
            count_distinct(node).alias("n_nodes"),
            F.sum(col("n_in_bucket").cast("double")).alias("n_pairs"),
        ],
        having=lit(True),
    )
    should_merge = n_nodes <= greatest(sqrt("n_pairs"), lit(TILE_MEMBERS))
    return members.select(
        when(should_merge, xxhash64("root")).otherwise(col("bucket")).alias("family"),
        when(should_merge, n_nodes).otherwise(col("n_in_bucket")).alias("n_members"),
        "node",
        "component",
    ).distinct()


def _tiles(members: DataFrame) -> DataFrame:
    """Partition each family into blocks and assign each pair of blocks to compare to a tile.

    Blocks of members outside the largest component are numbered first. A tile's ``row`` is one of
    those blocks, and its ``column`` is the same block or a later one.
    """
    load = greatest(size("deviations") / TILE_HASHES, lit(1 / TILE_MEMBERS))
    total_load = F.sum("load")
    largest_load = F.max("load")
    grids = (
        members.groupBy("family", "component")
        .agg(F.sum(load).alias("load"))
        .groupBy("family")
        .agg(
            F.max(struct("load", "component"))["component"].alias("home"),
            ceil(total_load - largest_load).alias("n_rows"),
            ceil(largest_load).alias("n_at_home"),
        )
        .checkpoint()
    )
    node_hash = xxhash64("node")
    n_rows = col("n_rows")
    block = col("block")
    outside_largest = col("component") != col("home")
    block_id = when(outside_largest, pmod(node_hash, n_rows)).otherwise(
        n_rows + pmod(node_hash, "n_at_home")
    )
    n_paired_blocks = when(outside_largest, n_rows + col("n_at_home")).otherwise(n_rows)
    return (
        members.join(grids, "family")
        .withColumn("block", block_id)
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumns(
            {"row": least(block, "partner"), "column": greatest(block, "partner")}
        )
        .select("family", "row", "column", "block", "component", "size", "deviations")
    )


def _compare_tile(tile: pa.Table, min_jaccard_pct: int) -> pa.Table:
    """Compare row and column members by exact Jaccard and return the edges that merge components.

    Each set is stored as a diff against the majority set. The size of two sets' symmetric
    difference is the sum of their diff sizes minus twice the overlap of their diffs.
    """
    tile = tile.sort_by("block")
    blocks, components = tile["block"].to_numpy(), tile["component"].to_numpy()
    diffs = tile["deviations"].combine_chunks()
    sizes = np.array(tile["size"], np.int64)
    diff_sizes = diffs.value_lengths().to_numpy()
    hash_ids = diffs.flatten().dictionary_encode().indices.to_numpy()
    postings = diffs.value_parent_indices().to_numpy()[np.argsort(hash_ids)]
    posting_counts = np.bincount(hash_ids)
    posting_offsets = np.cumsum(posting_counts) - posting_counts

    is_pending = blocks == tile["column"][0].as_py()
    edges = []
    probes = np.flatnonzero(blocks == tile["row"][0].as_py())
    for probe, probe_hash_ids in zip(probes, np.split(hash_ids, np.cumsum(diff_sizes))):
        is_pending[probe] = False
        candidates = np.flatnonzero(is_pending & (components != components[probe]))
        _, posting_idx = expand_ranges(
            posting_offsets[probe_hash_ids], posting_counts[probe_hash_ids]
        )
        overlap = np.bincount(postings[posting_idx], minlength=len(tile))[candidates]
        n_different = diff_sizes[candidates] + diff_sizes[probe] - 2 * overlap
        union_sizes = (n_different + sizes[candidates] + sizes[probe]) // 2
        is_similar = 100 * (
            union_sizes - n_different
        ) >= min_jaccard_pct * union_sizes.clip(min=1)
        if len(matched := np.unique(components[candidates[is_similar]])):
            edges += [(components[probe], component) for component in matched]
            components = np.where(
                np.isin(components, matched), components[probe], components
            )
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})

"""Record linkage: fuzzy matching within edit distance 1, and connected components."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    when,
    xxhash64,
)

from formcheck.sources.folders import ensure_checkpoint_dir, new_run_folder


def match_within_one_edit(
    texts: DataFrame, candidates: DataFrame, keys: list[str]
) -> DataFrame:
    """Join each ``text`` to every ``candidate`` with the same keys and edit ``distance`` 0 or 1.

    Two such strings become equal after deleting at most one character from each. Joining on these
    deletion variants therefore finds every match without a cross join of an entire fleet: the
    number of distinct strings sharing a variant is bounded by their length times the alphabet size.
    Neither input may contain duplicate rows. Their other columns are preserved.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    text = col("text")
    candidate = col("candidate")

    # A single edit leaves one half of a candidate intact. Most candidates share neither half with
    # any text, so filter them out before exploding to one row per character.
    affix_hashes = [
        _prefix_suffix_hashes(text, F.length(text) + delta, keys)
        for delta in (-1, 0, 1)
    ]
    blocking_keys = texts.select(
        explode(concat(*affix_hashes)).alias("wanted_half")
    ).distinct()
    filtered_candidates = (
        candidates.withColumn(
            "half", explode(_prefix_suffix_hashes(candidate, F.length(candidate), keys))
        )
        .join(blocking_keys, col("half").eqNullSafe(col("wanted_half")), "left_semi")
        .drop("half")
        .distinct()
        .checkpoint()
    )

    # Only hashes are exploded and shuffled; the strings are joined back to verify each pair. Spark
    # estimates both sides' sizes before the explode, so a merge hint is needed to avoid a broadcast.
    pairs = (
        _deletion_variants(texts, "text", keys)
        .join(
            _deletion_variants(filtered_candidates, "candidate", keys).hint("merge"),
            "form_hash",
        )
        .select("text_hash", "candidate_hash")
        .distinct()
    )
    filtered_candidates = filtered_candidates.withColumn(
        "candidate_hash", xxhash64(*keys, candidate)
    )
    return (
        texts.withColumn("text_hash", xxhash64(*keys, text))
        .join(pairs, "text_hash")
        .join(filtered_candidates, [*keys, "candidate_hash"])
        .withColumn("distance", levenshtein(text, candidate, threshold=1))
        .filter(col("distance") >= 0)
        .drop("text_hash", "candidate_hash")
    )


def _prefix_suffix_hashes(text: Column, length: Column, keys: list[str]) -> Column:
    """Hash the prefix and suffix of ``text``, sized as the two halves of a string of ``length``."""
    midpoint = floor(length / 2)
    return array(
        xxhash64(*keys, length, lit("start"), left(text, midpoint)),
        xxhash64(*keys, length, lit("end"), right(text, length - midpoint)),
    )


def _deletion_variants(df: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """Pair each string's hash with a ``form_hash`` for itself and each one-character deletion."""
    text, position = col(column), col("position")
    past_the_end = F.length(text) + 1
    is_run_end = text.substr(position, lit(1)) != text.substr(position + 1, lit(1))
    # An explicit partition count prevents AQE from coalescing partitions before the explode.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.withColumn(f"{column}_hash", xxhash64(*keys, text))
        .repartition(n_partitions, f"{column}_hash")
        .withColumn("position", explode(sequence(lit(1), past_the_end)))
        .filter(is_run_end | (position == past_the_end))
        .withColumn("form_hash", xxhash64(*keys, overlay(text, lit(""), position, 1)))
        .select(f"{column}_hash", "form_hash")
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges (``a``, ``b``) to its component's minimum node.

    That node is the ``root`` and has no row of its own. Implements the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never increases, and the number of iterations is logarithmic in the path length.
    """
    spark = input_edges.sparkSession
    run_dir = new_run_folder(spark, "components")
    node = col("node")
    root = col("root")
    min_neighbor = col("lowest")
    edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )

    for iteration in count():
        # Materializing to Parquet truncates the lineage and, unlike a checkpoint, also resets the
        # size estimates, which would otherwise multiply with every join.
        edges.distinct().write.parquet(f"{run_dir}/pass_{iteration}")
        edges = spark.read.schema(edges.schema).parquet(f"{run_dir}/pass_{iteration}")

        endpoints = edges.unpivot([], ["node", "root"], "role", "end")
        degrees = endpoints.groupBy("end").agg(
            F.count("*").alias("n_edges"),
            bool_or(col("role") == "node").alias("has_root"),
        )
        if degrees.filter(col("has_root") & (col("n_edges") > 1)).isEmpty():
            return edges

        # Large-star: point each edge at the minimum neighbor of its smaller endpoint. The join
        # keys are null-safe so that AQE can split partitions skewed by high-degree nodes.
        neighbors = edges.groupBy(node.alias("hub")).agg(F.min(root).alias("lowest"))
        edges = edges.join(neighbors, root.eqNullSafe(col("hub")), "left").select(
            node, coalesce(min_neighbor, root).alias("root")
        )
        # Small-star: connect each node and its other smaller neighbors to its minimum neighbor.
        neighbors = edges.groupBy(node.alias("hub")).agg(F.min(root).alias("lowest"))
        edges = edges.join(neighbors, node.eqNullSafe(col("hub"))).select(
            when(root == min_neighbor, node).otherwise(root).alias("node"),
            min_neighbor.alias("root"),
        )

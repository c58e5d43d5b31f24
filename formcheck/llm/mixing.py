"""Mix sources to target weights using hash-threshold sampling, without sorting the documents.

Each source is repeated for as many full epochs as its target allows. The remainder is sampled in
order of a hash, the ``draw`` column. The threshold that fills the remainder is found from a
histogram of word counts by hash prefix, in which only the boundary bucket is refined with further
bits. Applying the mix is then a filter, and a smaller budget's mix is a subset of a larger one's.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    get,
    inline,
    lead,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from formcheck.operators.ranking import rank_with_totals
from formcheck.sources.folders import ensure_checkpoint_dir

SAMPLE_HASH_BITS = 60
BITS_PER_LEVEL = 12
MAX_BROADCAST_ROWS = 200_000


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix with weights 5, 2, 1."""
    ensure_checkpoint_dir(spark)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized_docs = (
        add_sampling_columns(documents)
        .select("doc_id", "source", "size", "draw")
        .checkpoint()
    )
    plan = plan_mix(sized_docs, assign_round_robin_weights(sized_docs, (5, 2, 1)))
    return apply_mix(sized_docs, plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "source",
        "copies",
    )


def add_sampling_columns(documents: DataFrame, seed: int = 0) -> DataFrame:
    """Add or replace ``size`` (word count of ``text``, 0 if null) and ``draw`` (sampling hash).

    The hash depends only on the seed, ``doc_id`` and ``text``, so sampling is deterministic and
    rows with the same id and text are included or excluded together.
    """
    n_words = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0))
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - SAMPLE_HASH_BITS
    )
    return documents.withColumns({"size": n_words.cast("long"), "draw": sample_hash})


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = documents.select("source").distinct()
    ranked = rank_with_totals(sources, [col("source").asc_nulls_last()], [])
    weight_idx = ((col("rank_no") - 1) % len(weights)).cast("int")
    return ranked.select("source", get(lit(list(weights)), weight_idx).alias("weight"))


def plan_mix(
    sized_docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Return the ``target``, full ``epochs`` and hash ``threshold`` for each source and budget.

    A budget is a multiple of the corpus size, allocated by ``weights`` (``source``, ``weight``).
    Targets are capped at ``max_epochs`` times the source size, and the excess is redistributed by
    weight. A null source is treated like any other, and a source with no weight gets a zero target.
    The sampled word count is off target by at most half the boundary document, including its
    duplicate rows. ``sized_docs`` is scanned once per histogram level, so materialize it first.
    """
    ensure_checkpoint_dir(sized_docs.sparkSession)
    targets = _compute_capped_targets(sized_docs, weights, budgets, max_epochs)
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    # The boundary bucket holds the hashes that start with the prefix and must supply the remainder.
    plan = targets.withColumns(
        {
            "epochs": epochs,
            "rest": col("target") - epochs * col("source_size"),
            "prefix": lit(0).cast("long"),
        }
    )
    can_broadcast = plan.count() <= MAX_BROADCAST_ROWS

    bucket_window = Window.partitionBy("source", "budget").orderBy("bucket")
    for shift in range(SAMPLE_HASH_BITS - BITS_PER_LEVEL, -1, -BITS_PER_LEVEL):
        doc_hashes = sized_docs.select(
            col("source").alias("own_source"), "size", "draw"
        )
        in_boundary_bucket = col("own_source").eqNullSafe(col("source")) & (
            shiftright("draw", shift + BITS_PER_LEVEL) == col("prefix")
        )
        histogram = (
            doc_hashes.join(
                plan.hint("broadcast" if can_broadcast else "merge"), in_boundary_bucket
            )
            .groupBy(*plan.columns, shiftright("draw", shift).alias("bucket"))
            .agg(
                F.sum("size").alias("words"),
                (F.min("draw") < F.max("draw")).alias("can_split"),
            )
            .withColumn("before", F.sum("words").over(bucket_window) - col("words"))
        )
        boundaries = (
            histogram.filter(col("before") <= col("rest"))
            .withColumn("is_last", lead("bucket").over(bucket_window).isNull())
            .filter(col("is_last"))
            .withColumns({"prefix": col("bucket"), "rest": col("rest") - col("before")})
            .checkpoint()
        )
        plan = boundaries.select(plan.columns)
        if boundaries.filter(col("can_split") & (col("rest") > 0)).isEmpty():
            break

    include_boundary = (2 * col("rest") > col("words")).cast("long")
    has_remainder = col("target") > col("epochs") * col("source_size")
    threshold = when(has_remainder, shiftleft(col("prefix") + include_boundary, shift))
    return boundaries.select(
        *targets.columns, "epochs", threshold.otherwise(0).alias("threshold")
    )


def apply_mix(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row per document and budget, with the number of ``copies`` to include in the mix.

    Also adds ``budget``, ``source_size`` and ``target``. Existing columns with these names are
    replaced, and the others pass through. Empty input returns no rows.
    """
    join_strategy = "broadcast" if plan.count() <= MAX_BROADCAST_ROWS else "merge"
    docs = sized_docs.drop("budget", "source_size", "target", "copies").alias("doc")
    same_source = col("doc.source").eqNullSafe(col("plan.source"))
    copies = col("plan.epochs") + (col("doc.draw") < col("plan.threshold")).cast("long")
    return docs.join(plan.alias("plan").hint(join_strategy), same_source).select(
        "doc.*",
        "plan.budget",
        "plan.source_size",
        "plan.target",
        copies.alias("copies"),
    )


def _compute_capped_targets(
    sized_docs: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Allocate each budget by weight, redistributing capped sources' excess (water-filling)."""
    sizes = sized_docs.select("source", "size", lit(0.0).alias("weight"))
    sources = (
        sizes.unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.max("weight").alias("weight"))
        .filter(col("source_size").isNotNull())
        .checkpoint()
    )
    size = col("source_size")
    weight = col("weight")
    cap = max_epochs * size

    budget_levels = []
    for budget in sorted(set(budgets)):
        words_per_weight = 0.0
        while True:
            is_capped = weight * words_per_weight > cap
            remaining_words, remaining_weight = sources.agg(
                F.sum(size) * budget - F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            if (
                not remaining_weight
                or remaining_words / remaining_weight <= words_per_weight
            ):
                break
            words_per_weight = remaining_words / remaining_weight
        budget_levels.append(
            struct(
                lit(float(budget)).alias("budget"), lit(words_per_weight).alias("level")
            )
        )

    target = least(weight * col("level"), cap.cast("double"))
    return sources.select("*", inline(array(*budget_levels))).select(
        "source", "budget", "source_size", target.alias("target")
    )

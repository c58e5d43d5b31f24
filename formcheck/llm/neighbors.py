"""Pair each document with the next one by id, without using a single-partition window."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lead,
    lit,
    pmod,
    spark_partition_id,
    when,
)


def with_next_text(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``next_text`` for each row, wrapping from last to first.

    Null texts are treated as empty, and null ids sort first. Rows that share an id are ordered by
    text. A single document is its own neighbor, and an empty input returns no rows. Only ``doc_id``
    and ``text`` are read.
    """
    documents = documents.select(
        "doc_id",
        coalesce("text", lit("")).alias("text"),
        coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("place"),
    )

    # Find neighbors within range partitions. Only the minimum id of each range is collected.
    n_ranges = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = documents.select("place").repartitionByRange(n_ranges, "place")
    lower_bounds = (
        ranges.groupBy(spark_partition_id())
        .agg(F.min("place").alias("place"))
        .collect()
    )
    lower_bounds = np.array(sorted(row.place for row in lower_bounds), np.int64)

    @arrow_udf("range_no long, is_first boolean")
    def assign_range(sort_keys: pa.Array) -> pa.Array:
        range_idx = (
            np.searchsorted(lower_bounds, sort_keys.to_numpy(), side="right") - 1
        )
        is_first = lower_bounds[range_idx] == sort_keys.to_numpy()
        return pa.StructArray.from_arrays(
            [range_idx, is_first], ["range_no", "is_first"]
        )

    # Replicate each range's first document to the previous range so lead() works at the boundary.
    is_replica = explode(when(col("at.is_first"), lit([0, 1])).otherwise(lit([0])))
    range_idx = pmod(
        col("at.range_no") - col("is_visitor"), lit(max(1, len(lower_bounds)))
    )
    range_window = Window.partitionBy("range_no").orderBy("is_visitor", "place", "text")
    return (
        documents.withColumn("at", assign_range("place"))
        .withColumn("is_visitor", is_replica)
        .select(
            "doc_id",
            "text",
            "place",
            "is_visitor",
            range_idx.cast("int").alias("range_no"),
        )
        .repartitionById(n_ranges, "range_no")
        .withColumn("next_text", lead("text").over(range_window))
        .filter(col("is_visitor") == 0)
        .select("doc_id", "text", "next_text")
    )

"""Global ranks and running totals without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, spark_partition_id

from formcheck.sources.folders import ensure_checkpoint_dir


def rank_with_totals(
    df: DataFrame, order_by: list[Column], count_cols: list[str]
) -> DataFrame:
    """Add ``rank_no`` and the running and overall totals of each integer column in ``count_cols``.

    The totals are named ``running_<column>`` and ``overall_<column>``. ``order_by`` must have no
    ties. Rows are range-partitioned, and each partition's running totals are offset by the
    subtotals of preceding partitions. Only those subtotals, one row per partition, are collected.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Range boundaries are sampled, so checkpoint to give both uses the same partitioning.
    partitioned = (
        df.repartitionByRange(*order_by)
        .withColumns({"range_no": spark_partition_id(), "row": lit(1)})
        .checkpoint()
    )
    sum_cols = ["row", *count_cols]
    subtotals = (
        partitioned.groupBy("range_no")
        .agg(*[F.sum(c).alias(c) for c in sum_cols])
        .collect()
    )
    subtotals_by_range = {subtotal.range_no: subtotal for subtotal in subtotals}
    range_ids = range(max(subtotals_by_range, default=0) + 1)

    window = Window.partitionBy("range_no").orderBy(*order_by)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {}
    for name in sum_cols:
        sums = [
            subtotals_by_range[n][name] if n in subtotals_by_range else 0
            for n in range_ids
        ]
        *offsets, grand_total = accumulate(sums, initial=0)
        totals[f"running_{name}"] = get(lit(offsets), "range_no") + F.sum(name).over(
            window
        )
        totals[f"overall_{name}"] = lit(grand_total).cast("bigint")
    return (
        partitioned.withColumns(totals)
        .withColumnRenamed("running_row", "rank_no")
        .drop("range_no", "row", "overall_row")
    )

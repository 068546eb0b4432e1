"""Distributed numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, order_by: list[str], name: str = "row_no") -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... in ascending order of ``order_by``, without one big task.

    A global ``row_number()`` window moves every row into a single partition. Instead rows are
    range-partitioned and sorted, each row gets its position inside its partition, and a tiny
    table of per-partition counts (one row per partition, so its size is bounded) supplies the
    offsets. The partitioned rows are checkpointed first so that the counts and the positions
    come from the very same partitioning. Ties in ``order_by`` get distinct numbers in an
    arbitrary order; pass a unique key for a deterministic numbering.
    """
    cols = list(df.columns)
    laid_out = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    laid_out = laid_out.checkpoint(eager=True)
    counts = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition: a single-task window over it is cheap and bounded.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset", "_first")
    numbered = laid_out.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("long")
    )
    return numbered.select(*cols, name)

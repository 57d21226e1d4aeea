"""Dense surrogate ids in a sort order, computed without a single-task window.

A global `row_number()` would pull every row into one task. Instead the rows
are range-partitioned on the sort key (Spark samples the key to pick balanced
bounds, so a hot prefix is split too), numbered inside each partition, and
shifted by the running total of the partition sizes. The size table has one
row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, shuffle_partitions


def dense_ids(df: DataFrame, order_col: str, id_col: str, start: int | Column = 0) -> DataFrame:
    """Number the rows 1, 2, 3 ... (plus `start`) in ascending binary order of
    `order_col`, which must be unique. Returns the rows with `id_col` added.

    The numbered rows are checkpointed, so the partition sizes and the numbers
    come from the same materialized data even if a task is retried.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(1, shuffle_partitions(spark))
    tagged = (
        df.repartitionByRange(parts, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
        .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (start_col + F.col("_offset") + local + 1).cast("long")
    )
    return numbered.drop("_part", "_mono", "_offset")


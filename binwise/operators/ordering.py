"""Ranking over a whole table without funnelling it through one task.

A window with ORDER BY but no PARTITION BY moves every row into a single
partition.  :func:`global_row_number` instead range-partitions the rows by the
order, numbers them inside each partition, and adds the row counts of the
partitions before it.  The per-partition table it builds has one row per
partition, so its size is bounded by the partition count and it is safe to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwise.session import checkpoint_root


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based, gap-free position of every row in ``order``.

    ``order`` should be total (ties only between interchangeable rows).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count AQE may coalesce neighbouring ranges, which
    # keeps every partition a contiguous range in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    numbered = (ranged.sortWithinPartitions(*order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_mono", F.monotonically_increasing_id()))
    # Materialise once so the numbering is computed a single time and both
    # uses below see the same rows; checkpoint() writes to the shared folder
    # named by spark.checkpoint.dir, so a lost executor does not lose it.
    numbered = numbered.checkpoint(eager=True)
    per_part = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"),
                                             F.min("_mono").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
            .withColumn(name, (F.col("_mono") - F.col("_first") + F.col("_offset") + 1).cast("bigint"))
            .drop("_part", "_mono", "_first", "_offset"))

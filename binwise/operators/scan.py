"""Ordered scans within a key that stay parallel when one key is huge.

Running sums, positions and forward fills could be window functions
partitioned by a key, but a window puts each key in one task, and one key can
hold a large share of the rows.  :func:`segmented_scan` gives the same columns
without that limit:

1. rows are range-partitioned by (key, order), so a large key is spread over
   consecutive partitions, and numbered inside each partition;
2. each (partition, key) run is scanned locally;
3. a run that continues a key from earlier partitions takes an offset (rows
   and sums before it) and a carried fill value.  Only the first run of a
   partition can continue a key, so the offsets table has at most one row per
   partition: its size is bounded by the partition count, and it is
   broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from binwise.session import checkpoint_root


def _running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def segmented_scan(df: DataFrame, key: str, order: Sequence[Column], sums: dict[str, str],
                   fills: dict[str, str], position: str | None = None,
                   partitions: int | None = None) -> DataFrame:
    """The scan over range partitions, parallel even within one key.

    ``order`` must be total within a key (ties only between rows that are
    interchangeable).  The numbered rows are checkpointed to the shared
    checkpoint folder, so both uses below read the same numbering.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    # Without an explicit count AQE may coalesce neighbouring ranges, which
    # keeps every partition a contiguous range in order.
    ranged = (df.repartitionByRange(partitions, F.col(key), *order) if partitions
              else df.repartitionByRange(F.col(key), *order))
    numbered = (ranged.sortWithinPartitions(F.col(key), *order)
                .withColumn("_part", F.spark_partition_id())
                .withColumn("_seq", F.monotonically_increasing_id())
                .checkpoint(eager=True))

    w = Window.partitionBy("_part", key).orderBy("_seq")
    local = {}
    if position:
        local["_l_pos"] = F.row_number().over(w)
    for out, src in sums.items():
        local[f"_l_{out}"] = F.sum(src).over(_running(w))
    for out, src in fills.items():
        local[f"_l_{out}"] = F.last(src, ignorenulls=True).over(_running(w))
    scanned = numbered.withColumns(local)

    aggs = [F.count(F.lit(1)).alias("_t_pos")]
    aggs += [F.sum(src).alias(f"_t_{out}") for out, src in sums.items()]
    aggs += [F.max_by(F.col(src), F.when(F.col(src).isNotNull(), F.col("_seq"))).alias(f"_t_{out}")
             for out, src in fills.items()]
    runs = numbered.groupBy("_part", key).agg(*aggs)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.sum("_t_pos").over(before).alias("_o_pos")]
    offs += [F.sum(f"_t_{out}").over(before).alias(f"_o_{out}") for out in sums]
    offs += [F.last(f"_t_{out}", ignorenulls=True).over(before).alias(f"_o_{out}") for out in fills]
    offsets = runs.select(F.col("_part").alias("_o_part"), F.col(key).alias("_o_key"), *offs).where("_o_pos is not null")

    out = scanned.join(F.broadcast(offsets), (F.col("_part") == F.col("_o_part"))
                       & F.col(key).eqNullSafe(F.col("_o_key")), "left")
    final = {}
    if position:
        final[position] = (F.col("_l_pos") + F.coalesce("_o_pos", F.lit(0))).cast("bigint")
    for name in sums:
        final[name] = F.col(f"_l_{name}") + F.coalesce(f"_o_{name}", F.lit(0))
    for name in fills:
        final[name] = F.coalesce(f"_l_{name}", f"_o_{name}")
    helper = [c for c in out.columns if c.startswith(("_l_", "_o_"))] + ["_part", "_seq"]
    return out.withColumns(final).drop(*helper)

"""Relational steps the jobs are made of.

Each is a thin, named composition of DataFrame operations so that the jobs
read like the business rules they implement.  Keys always join with SQL
semantics: a NULL key matches nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from binwise.session import checkpoint_root


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def anti_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left rows whose key occurs in no right row (NOT EXISTS)."""
    keys = _keys(keys)
    return left.join(right.select(*keys), keys, "left_anti")


def semi_join(left: DataFrame, right: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Left rows whose key occurs in some right row (EXISTS), never multiplied."""
    keys = _keys(keys)
    return left.join(right.select(*keys), keys, "left_semi")


def anti_join_on_payload(left: DataFrame, right: DataFrame,
                         keys: str | Sequence[str], payload: str) -> DataFrame:
    """Left rows without a right match, or with one whose ``payload`` is NULL.

    This is the "left join, then keep rows where the payload is NULL" rule
    written as an anti join, so left rows are never multiplied: a key is
    blocked only if it has matches and all of them have the payload set.
    """
    keys = _keys(keys)
    blocking = (right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.count(payload).alias("_set"))
                .where("_n = _set").select(*keys))
    return left.join(blocking, keys, "left_anti")


def update_by_key(target: DataFrame, changes: DataFrame, keys: str | Sequence[str],
                  set_cols: Sequence[str], order_col: str) -> DataFrame:
    """Set ``set_cols`` on target rows whose key has a change; insert nothing.

    When several changes share a key, the one with the greatest ``order_col``
    wins.  Target rows without a change, and changes without a target row,
    leave the target as it is; the row count never changes.
    """
    keys = _keys(keys)
    latest = (changes
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in set_cols]), F.col(order_col)).alias("_new"))
              .withColumn("_hit", F.lit(True)))
    joined = target.join(latest, keys, "left")
    out = [F.when(F.col("_hit"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
           if c in set_cols else F.col(c)
           for c in target.columns]
    return joined.select(*out)


def nth_largest(df: DataFrame, col: str, n: int, partitions: int | None = None):
    """The value of the n-th row in descending order of ``col``, counting repeats.

    Distinct values with their counts are range-partitioned in descending
    order; one row per partition (rows, highest and lowest value) reaches
    the driver, which finds the range holding the n-th row.  Only the values
    of that one range are then ordered, with a running count.  With fewer than
    n rows the smallest value is returned, so a ``>=`` filter on it keeps every
    row; without any value the result is None.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    ranges = (counts.repartitionByRange(p, F.col(col).desc())
              .groupBy(F.spark_partition_id())
              .agg(F.sum("_n").alias("rows"), F.max(col).alias("hi"), F.min(col).alias("lo"))
              .collect())
    ranges = sorted(ranges, key=lambda r: r["hi"], reverse=True)
    seen = 0
    for r in ranges:
        if seen + r["rows"] >= n:
            w = Window.orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
            return (counts.where(F.col(col).between(r["lo"], r["hi"]))
                    .withColumn("_run", F.sum("_n").over(w))
                    .where(F.col("_run") >= n - seen).agg(F.max(col)).first()[0])
        seen += r["rows"]
    return ranges[-1]["lo"] if ranges else None


def keep_latest(df: DataFrame, col: str, n: int | None) -> DataFrame:
    """Rows whose ``col`` is at least that of the n-th row in descending order.

    Ties at the cut are kept.  ``n=None`` keeps everything.  The cut becomes a
    literal filter, which Parquet and JDBC scans can push down.
    """
    if n is None:
        return df
    cut = nth_largest(df, col, n)
    if cut is None:
        return df.where(F.lit(False))
    return df.where(F.col(col) >= F.lit(cut))

"""The routes that pieces take through the read transactions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.operators.scan import segmented_scan
from binwise.plans.orders import own
from binwise.session import checkpoint_root


def _next_reads(reads: DataFrame, kinds: list[int]) -> DataFrame:
    """For every piece and time of a read, when the next read of each transaction comes after it.

    One backward scan gives all of them.  It is spread over tasks, so a tag with very many
    reads is no longer a task than others.
    """
    times = reads.groupBy("barcode", "read_at").agg(F.collect_set("txn").alias("txns"))
    # The question of what comes later stands before the reads of its own time, which are not later.
    rows = times.select("barcode", "read_at", F.explode(F.array(F.lit(True), F.lit(False))).alias("asks"), "txns")
    seen = {f"seen_{i}": F.when(~F.col("asks") & F.array_contains("txns", k), F.col("read_at")) for i, k in enumerate(kinds)}
    scanned = segmented_scan(rows.withColumns(seen).drop("txns"), "barcode", [F.desc("read_at"), F.desc("asks")], sums={},
                             fills={f"next_{i}": f"seen_{i}" for i in range(len(kinds))})
    later = F.array(*[F.struct(F.lit(k).alias("txn"), F.col(f"next_{i}").alias("read_at")) for i, k in enumerate(kinds)])
    return (scanned.where("asks").select("barcode", "read_at", F.filter(later, lambda x: x["read_at"].isNotNull()).alias("later"))
            .where(F.size("later") > 0))


def read_path_patterns(reads: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sequences of two or more transactions that at least ``min_share`` of the pieces, and two of them, go through.

    A piece goes through a path if it was read at these transactions in this order, each
    time later than before, whatever was read in between.  Paths grow by one transaction
    a round from those that enough pieces follow, since a longer path never has more
    pieces.  For each piece and path only the earliest end is kept, from which every
    possible next step can still be reached.
    """
    checkpoint_root(reads.sparkSession)
    reads = own(reads).select("barcode", "txn", "read_at").dropna()
    pieces = reads.agg(F.count_distinct("barcode")).first()[0]
    enough = (F.col("pieces") >= 2) & (F.col("pieces") / F.lit(pieces) >= min_share)
    ends = (reads.groupBy("barcode", "txn").agg(F.min("read_at").alias("read_at"))
            .select("barcode", F.array("txn").alias("path"), "read_at").checkpoint())
    frequent = ends.groupBy("path").agg(F.count("*").alias("pieces")).where(enough).checkpoint()
    # Each piece counts for a few transactions only, so few of them reach the share, however many pieces there are.
    kinds = sorted(r[0][0] for r in frequent.select("path").collect())
    following = _next_reads(reads.where(F.col("txn").isin(kinds)), kinds).checkpoint() if kinds else None
    found = [frequent.where(F.lit(False))]
    while not frequent.isEmpty():
        ends = (ends.join(frequent.select("path"), "path").join(following, ["barcode", "read_at"])
                .select("barcode", "path", F.explode("later").alias("step"))
                .select("barcode", F.concat("path", F.array("step.txn")).alias("path"), "step.read_at").checkpoint())
        frequent = ends.groupBy("path").agg(F.count("*").alias("pieces")).where(enough).checkpoint()
        found.append(frequent)
    return reduce(DataFrame.unionByName, found).select("path", "pieces", (F.col("pieces") / F.lit(pieces)).alias("share"))

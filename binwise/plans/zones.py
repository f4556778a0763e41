"""Storage zones: SKUs that are ordered together, shelved close to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.operators.ordering import global_row_number
from binwise.session import shared_path

#: Shares of the nodes that may move one after the other.  Nodes that move at once don't see each other's moves.
TURNS = 6
#: A division is finished when letting every node move raises its quality by less than this share.
LEAST_GAIN = 0.02


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder.

    Many rounds build on each other here.  Files tell the next round their true size, where
    the estimates of checkpoints multiply with every join.
    """
    path = shared_path(df.sparkSession, "zones")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def division_quality(nodes: DataFrame, links: DataFrame, total: int) -> float:
    """How much more of the weight lies within zones than by chance (the modularity).

    ``nodes`` (node, degree, zone) holds each node's weight of links, ``links`` (a, b, weight)
    each link once and ``total`` is the weight of all links.
    """
    zone = lambda end: nodes.select(F.col("node").alias(end), F.col("zone").alias(f"zone_{end}"))
    inside = (links.join(zone("a"), "a").join(zone("b"), "b").where("zone_a = zone_b")
              .agg((F.coalesce(F.sum("weight"), F.lit(0)) / float(total)).alias("part")))
    chance = (nodes.groupBy("zone").agg((F.sum("degree") / (2.0 * total)).alias("share"))
              .agg((-F.sum(F.col("share") * F.col("share"))).alias("part")))
    return sum(r["part"] for r in inside.unionByName(chance).collect())


def _move(nodes: DataFrame, ends: DataFrame, total: int, chosen) -> DataFrame:
    """Every chosen node in the zone of a linked node that raises the quality most, if one does."""
    totals = nodes.groupBy("zone").agg(F.sum("degree").alias("zone_degree"))
    beside = (ends.where(chosen).join(nodes.select(F.col("node").alias("to"), "zone"), "to")
              .groupBy("node", "zone").agg(F.sum("weight").alias("near")))
    movers = nodes.where(chosen).select("node", "degree", F.col("zone").alias("own"))
    stays = F.col("zone") == F.col("own")
    others = F.col("zone_degree") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("near") * 2.0 * total - F.col("degree").cast("double") * others
    # The own zone is always among the choices, also where no link leads into it.
    choices = (beside.unionByName(movers.select("node", F.col("own").alias("zone"), F.lit(0).cast("long").alias("near")))
               .groupBy("node", "zone").agg(F.sum("near").alias("near")).join(movers, "node").join(totals, "zone"))
    best = choices.groupBy("node").agg(F.max_by("zone", F.struct(gain, stays, "zone")).alias("new"))
    return nodes.join(best, "node", "left").select("node", "degree", F.coalesce("new", "zone").alias("zone"))


def _improve(nodes: DataFrame, links: DataFrame, total: int, turns: int) -> tuple[DataFrame, float]:
    """Lets all nodes move, turn by turn, until that no longer pays; the best division and its quality."""
    # Links of a node with itself stay inside wherever it goes.
    between = links.where("a != b")
    ends = _written(between.select(F.col("a").alias("node"), F.col("b").alias("to"), "weight")
                    .unionByName(between.select(F.col("b").alias("node"), F.col("a").alias("to"), "weight")))
    best, quality, sweep = nodes, division_quality(nodes, links, total), 0
    while True:
        for turn in range(turns):
            nodes = _written(_move(nodes, ends, total, F.pmod(F.xxhash64("node", F.lit(sweep)), F.lit(turns)) == turn))
        before, reached, sweep = quality, division_quality(nodes, links, total), sweep + 1
        if reached > quality:
            best, quality = nodes, reached
        if reached <= before + LEAST_GAIN * abs(before):
            return best, quality


def sku_zones(affinity: DataFrame, turns: int = TURNS) -> DataFrame:
    """The zone of every SKU that is ordered with another one more often than by chance.

    ``affinity`` holds pairs of SKUs with their common orders and lift.  SKUs move to the
    zone where most of their links lead, compared with chance; then whole zones move in
    the same way, as long as that pays, and last single SKUs once more.  Zones only grow
    along links, so SKUs that no chain of links connects never share one.
    """
    pairs = _written(affinity.where("lift > 1").select("sku_a", "sku_b", F.col("orders_together").alias("weight")))
    skus = (pairs.select(F.col("sku_a").alias("sku"), "weight").unionByName(pairs.select(F.col("sku_b").alias("sku"), "weight"))
            .groupBy("sku").agg(F.sum("weight").alias("degree")))
    skus = _written(global_row_number(skus, [F.col("sku")], "node"))
    total = pairs.agg(F.sum("weight")).first()[0]
    if not total:
        return skus.select("sku", F.col("node").alias("zone_id"))
    number = lambda sku, end: skus.select(F.col("sku").alias(sku), F.col("node").alias(end))
    first = _written(pairs.join(number("sku_a", "a"), "sku_a").join(number("sku_b", "b"), "sku_b").select("a", "b", "weight"))
    single = skus.select("node", "degree", F.col("node").alias("zone"))
    nodes, links, division, quality = single, first, single, float("-inf")
    while True:
        moved, reached = _improve(nodes, links, total, turns)
        if reached <= quality:
            break
        quality = reached
        zone = lambda end, name: moved.select(F.col("node").alias(end), F.col("zone").alias(name))
        division = _written(division.join(zone("zone", "new"), "zone").select("node", "degree", F.col("new").alias("zone")))
        links = _written(links.join(zone("a", "za"), "a").join(zone("b", "zb"), "b")
                         .groupBy(F.least("za", "zb").alias("a"), F.greatest("za", "zb").alias("b")).agg(F.sum("weight").alias("weight")))
        nodes = _written(moved.groupBy("zone").agg(F.sum("degree").alias("degree")).select(F.col("zone").alias("node"), "degree", "zone"))
    division, _ = _improve(division, first, total, turns)
    return division.join(skus.select("node", "sku"), "node").select("sku", F.col("zone").alias("zone_id"))

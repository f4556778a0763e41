"""Connected components of a large graph, as rounds of joins.

Alternates two steps until nothing changes: every node hands its larger
neighbours to the smallest node it knows, then every node links its smaller
neighbours and itself to the smallest of them.  Links only ever move towards the
smallest node, and the rounds needed grow with the logarithm of a component.
No component is held in one task, and a node with very many links is one row
on the small side of a join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binwise.session import checkpoint_root


def _small_to_root(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
             .where("a != b").distinct())
    # Below, every link's larger end is its first: its neighbours here are all smaller.
    root = large.groupBy("a").agg(F.min("b").alias("m"))
    moved = large.join(root, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(root.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b).

    The component is its smallest node.  Links with a null end or between a
    node and itself are ignored; repeated links count once.  Each round is
    written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state == before or not state["n"]:
            break
        before, links = state, _small_to_root(links).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

"""How many tags were read, queued, shelved or counted, from small stored summaries.

Each day and set of tags is kept as a theta sketch: a sample of the tags' hashes of bounded
size.  Sketches of any days can be put together and compared, so a question about a
period, or about tags found in two sets, is answered without reading the scans again.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwise.functions.columns import parse_stamp
from binwise.plans.orders import own
from binwise.plans.stock import count_rows, shelf_rows

#: The sets of tags, in the order in which pairs name them.
TAG_SETS = ("read", "queued", "shelved", "counted")
#: A sketch keeps up to 2^SKETCH_SIZE hashes; its standard error is then 0.8 %.
SKETCH_SIZE = 14


def daily_tag_summaries(reads: DataFrame, tag_queue: DataFrame, bin_tags: DataFrame) -> DataFrame:
    """One row (day, tag_set, tags) for each day and set with a tag."""
    sources = ((own(reads), F.col("read_at")), (tag_queue, parse_stamp("loaded_at")),
               (shelf_rows(bin_tags), F.col("scanned_at")), (count_rows(bin_tags), F.col("scanned_at")))
    rows = [df.select(at.cast("date").alias("day"), F.lit(name).alias("tag_set"), "barcode")
            for name, (df, at) in zip(TAG_SETS, sources)]
    every = rows[0].unionByName(rows[1]).unionByName(rows[2]).unionByName(rows[3])
    return (every.where("day is not null and barcode is not null").groupBy("day", "tag_set")
            .agg(F.theta_sketch_agg("barcode", SKETCH_SIZE).alias("tags")))


def tags_in_sets(summaries: DataFrame, period: Column) -> DataFrame:
    """Estimated tags in each pair of sets, for every value of ``period``, a function of day.

    A set paired with itself gives the tags in that set.  Pairs of which neither set has a
    tag in the period are left out.  Days outside all periods have a null ``period``.
    """
    whole = lambda name: F.theta_union_agg(F.when(F.col("tag_set") == name, F.col("tags")), F.lit(SKETCH_SIZE)).alias(name)
    held = lambda name: F.max(F.col("tag_set") == name).alias(f"has_{name}")
    sets = (summaries.select(period.alias("period"), "tag_set", "tags").where("period is not null")
            .groupBy("period").agg(*map(whole, TAG_SETS), *map(held, TAG_SETS)))
    pairs = [F.struct(F.lit(a).alias("set_a"), F.lit(b).alias("set_b"), (F.col(f"has_{a}") | F.col(f"has_{b}")).alias("found"),
                      F.theta_sketch_estimate(F.col(a) if a == b else F.theta_intersection(a, b)).cast("double").alias("est_tags"))
             for a, b in combinations_with_replacement(TAG_SETS, 2)]
    return (sets.select("period", F.explode(F.array(*pairs)).alias("pair")).where("pair.found")
            .select("period", "pair.set_a", "pair.set_b", "pair.est_tags"))

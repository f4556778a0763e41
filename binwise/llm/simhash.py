"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles of a text.  Documents whose fingerprints differ in few bits are
linked, and linked documents form a group.

Pairs of close fingerprints come from a vantage-point tree.  Each inner node
holds a fingerprint and a radius, and splits the others into those within the
radius and those beyond it; the leaves are shards.  The circle of the largest
allowed distance around a fingerprint decides which shards it can have partners
in: by the triangle inequality a side that the circle does not reach is pruned,
and a circle that crosses the border visits both sides.  So every close pair
meets in the shard of one of the two.  The tree only steers work, which is why
it can be built from a bounded sample; every fingerprint passes through it.

Inside a shard close fingerprints are merged as they are found, and only links
to the head of each merged set leave the task: a large group of copies costs
one link for each member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.llm.arrow import add_text_columns
from binwise.llm.components import connected_components
from binwise.session import checkpoint_root

#: Shingles hashed at once.
HASH_SHINGLES = 100_000
#: Bit values of each byte, highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of all shingles of ``text``, repeats included.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    text with fewer words than a shingle counts as one shingle, a text without
    words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n], ends[min(shingle, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASH_SHINGLES):
        spans = zip(starts[at:at + HASH_SHINGLES].tolist(), ends[at:at + HASH_SHINGLES].tolist())
        hashes = b"".join(map(xxhash.xxh64_digest, [joined[i:j] for i, j in spans], repeat(seed)))
        values = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        ones += (np.bincount(values.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def add_fingerprints(docs: DataFrame, shingle: int, text_col: str = "text",
                     out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of every whole text as a signed 64-bit integer."""
    return add_text_columns(docs, text_col, [T.StructField(out_col, T.LongType())],
                            lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def bits_apart(a: np.ndarray, b) -> np.ndarray:
    """Differing bits of signed 64-bit fingerprints.  numpy counts the bits of the absolute value of a signed number."""
    return np.bitwise_count(np.bitwise_xor(a, b).view(np.uint64))


class VantageTree:
    """A tree over sampled fingerprints whose leaves number the shards from 0."""

    def __init__(self, sample: np.ndarray, leaves: int):
        self.shards = 0
        self.root = self._grow(np.asarray(sample, np.int64), leaves)

    def _grow(self, points: np.ndarray, leaves: int):
        if leaves > 1 and len(points) > 1:
            vantage = points[len(points) // 2]
            away = bits_apart(points, vantage)
            radius = int(np.sort(away)[(len(away) - 1) // 2])
            near = away <= radius
            if not near.all():
                share = min(leaves - 1, max(1, round(leaves * near.mean())))
                return vantage, radius, self._grow(points[near], share), self._grow(points[~near], leaves - share)
        self.shards += 1
        return self.shards - 1

    def route(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index of the point, shard, whether it lives there) for every shard to visit.

        Two close points visit each other's shards, so each visits only those
        with a higher number than its own.
        """
        home = np.zeros(len(points), np.int64)
        visits: list[tuple[np.ndarray, int]] = []

        def walk(node, index: np.ndarray, living: np.ndarray) -> None:
            if not len(index):
                return
            if isinstance(node, int):
                home[index[living]] = node
                visits.append((index, node))
                return
            vantage, radius, inner, outer = node
            away = bits_apart(points[index], vantage).astype(np.int64)
            inside, left, right = away <= radius, away - reach <= radius, away + reach > radius
            walk(inner, index[left], (living & inside)[left])
            walk(outer, index[right], (living & ~inside)[right])

        walk(self.root, np.arange(len(points)), np.ones(len(points), bool))
        index = np.concatenate([i for i, _ in visits]) if visits else np.zeros(0, np.int64)
        shard = np.concatenate([np.full(len(i), s) for i, s in visits]) if visits else np.zeros(0, np.int64)
        kept = shard >= home[index]
        index, shard = index[kept], shard[kept]
        return index, shard, shard == home[index]


def merge_close(living: np.ndarray, points: np.ndarray, reach: int, leaf: int = 1024) -> np.ndarray:
    """For each point the index of the head of its merged set.

    ``living`` marks the shard's own points; visitors are compared with these only.
    The shard is split further by the same rule as the tree above it, down to leaves of
    ``leaf`` points, and each point is compared with the leaves that it can reach.
    """
    head = np.arange(len(points))

    def walk(own: np.ndarray, asking: np.ndarray) -> None:
        if not len(own) or not len(asking):
            return
        if len(own) > leaf:
            vantage = points[own[len(own) // 2]]
            away, asked = bits_apart(points[own], vantage), bits_apart(points[asking], vantage).astype(np.int64)
            radius = int(np.partition(away, (len(away) - 1) // 2)[(len(away) - 1) // 2])
            near = away <= radius
            if not near.all():
                walk(own[near], asking[asked - reach <= radius])
                walk(own[~near], asking[asked + reach > radius])
                return
        for start in range(0, len(asking), 512):
            some = asking[start:start + 512]
            close = bits_apart(points[some][:, None], points[own][None, :]) <= reach
            for row in np.flatnonzero(close.any(axis=1)):
                heads = head[own[close[row]]]
                first = head[some[row]]
                for other in [first] if (heads == first).all() else np.unique(heads):
                    if other != first:
                        head[head == other] = first

    walk(np.flatnonzero(living), np.arange(len(points)))
    return head


def close_links(points: DataFrame, reach: int, shard_rows: int = 32_768, sample_rows: int = 20_000) -> DataFrame:
    """Links (a, b) of ids that join all fingerprints within ``reach`` bits of each other.

    ``points`` has one row (id, fingerprint) for each distinct fingerprint.
    Not every close pair is a link, but its two ends are always connected.  The
    tree that deals the points out is built from about ``sample_rows`` of them, drawn by hash.
    """
    spark = points.sparkSession
    total = points.count()
    leaves = -(-total // shard_rows)
    drawn = points if total <= sample_rows else points.where(
        F.abs(F.xxhash64("fingerprint", F.lit(7)) / 2.0**63) < sample_rows / total)
    sample = drawn.select("fingerprint").sort("fingerprint").toPandas()
    tree = VantageTree(sample["fingerprint"].to_numpy(np.int64), leaves)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(i).to_numpy() for i in (0, 1))
            index, shard, living = tree.route(prints, reach)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (shard, living, ids[index], prints[index])],
                                             names=["shard", "living", "id", "fingerprint"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["living", "id"], ascending=[False, True], kind="stable")
        ids = group["id"].to_numpy()
        head = merge_close(group["living"].to_numpy(), group["fingerprint"].to_numpy(), reach)
        moved = head != np.arange(len(head))
        return pd.DataFrame({"a": ids[moved], "b": ids[head[moved]]})

    routed = points.select("id", "fingerprint").mapInArrow(
        route, "shard long, living boolean, id long, fingerprint long")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return routed.repartition(max(parts, min(leaves, 10 * parts)), "shard").groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int, reach: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Rows (doc id, fingerprint, component_id) for every document.

    Documents are linked if their fingerprints differ in at most ``reach`` bits;
    component_id is the smallest id that links lead to, the own one included.
    Null and blank texts have fingerprint 0 and are linked like any other.  A row
    with a null id keeps its row and can take, but not give, a component_id.
    """
    checkpoint_root(docs.sparkSession)
    prints = add_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), shingle)
    prints = prints.select("id", "fingerprint").checkpoint()
    # Equal fingerprints are one point, so copies cost nothing below.
    points = prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
    groups = connected_components(close_links(points, reach))
    named = (points.join(groups.withColumnRenamed("node", "id"), "id", "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint", "left").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int, reach: int, id_col: str = "doc_id",
                            text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows with the same id one stays.  Rows with a null id can't be told apart and stay.
    """
    groups = near_duplicates(docs, shingle, reach, id_col, text_col)
    ids = groups.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n")).checkpoint()
    kept = docs.join(ids.where(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti")
    repeated = ids.where("n > 1").select(id_col)
    if not repeated.isEmpty():
        once = kept.join(repeated, id_col, "left_semi").dropDuplicates([id_col])
        kept = kept.join(repeated, id_col, "left_anti").unionByName(once)
    return kept.select(*docs.columns)

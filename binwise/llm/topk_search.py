"""Exact search for the highest inner products with the MaxScore algorithm.

Vectors are kept as postings: for each dimension and sign, the vectors that have a
value there.  Only dimensions where a query and a vector have the same sign can raise
the score, so the largest value in a posting list bounds what it can add for a query.

Once a query has its k candidates, the lists with the smallest bounds are
non-essential: together they can't lift a vector above the k-th score.  The essential
lists are traversed; the vectors found there are probed in the other lists, from the
largest bound on, and given up as soon as what is left can't make them competitive.

Vectors are dealt into shards and queries into blocks, each pair of which is one
task's work, and the best of all shards are merged for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors scored together against the current k-th score.
BLOCK = 1024


class PostingIndex:
    """The postings of integer vectors (row x dimension) with ids in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.blocks = ids, []
        for start in range(0, len(ids), BLOCK):
            part = np.ascontiguousarray(vectors[start:start + BLOCK].T)
            # Largest value of either sign in each list of this block.
            highest = np.stack((np.maximum(part.max(axis=1), 0), np.maximum(-part.min(axis=1), 0)))
            self.blocks.append((start, part, highest))

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; ties go to smaller ids."""
        best_ids, best = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start, part, highest in self.blocks:
            bounds = np.abs(query) * np.where(query > 0, highest[0], highest[1])
            order = np.argsort(-bounds, kind="stable")
            left = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)  # what the lists from here on can add
            # A score below zero bounds nothing: vectors without any common sign may beat it.
            floor = best[-1] if len(best) == k and best[-1] >= 0 else None
            if floor is not None and left[0] <= floor:
                continue  # later ids lose ties, so no vector of this block is competitive
            essential = len(order) if floor is None else max(1, int(np.searchsorted(-left, -floor)))
            # Vectors without a value of the query's sign in an essential list can't compete.
            raised = np.zeros(part.shape[1], bool)
            for d in order[:essential]:
                if raised.all():
                    break
                raised |= part[d] * np.sign(query[d]) > 0
            rows = np.flatnonzero(raised) if floor is not None else np.arange(part.shape[1])
            score = np.zeros(len(rows), np.int64)
            for at in range(0, len(order), 8):
                some = order[at:at + 8]
                score += query[some] @ (part[some] if len(rows) == part.shape[1] else part[np.ix_(some, rows)])
                if floor is not None:
                    kept = score + left[min(at + 8, len(order))] > floor
                    if not kept.all():
                        rows, score = rows[kept], score[kept]
                        if not len(rows):
                            break
            found = self.ids[start + rows]
            other = found != query_id
            best_ids, best = np.append(best_ids, found[other]), np.append(best, score[other])
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[first], best[first]
        return best_ids, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
          shard_rows: int = 2048, query_rows: int = 4096) -> DataFrame:
    """Rows (query_id, rank, id, score) with the k highest inner products of each query.

    Both tables hold ids and vectors of whole numbers.  A vector with the id of the
    query is the query's own and left out.  Rows with a null id or vector take no part,
    and repeated ids count once, with their smallest vector.  Vectors of another length
    than the query's are not compared with it.  Fewer than k others give fewer rows.
    """
    clean = lambda df: (df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v"))
                        .where("id is not null and v is not null and size(v) > 0 and not exists(v, x -> x is null)")
                        .groupBy("id").agg(F.min("v").alias("v")))
    vectors, queries = clean(vectors), clean(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = vectors.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
                          every(blocks).alias("block"), "id", "v")
    asked = queries.select(every(shards).alias("shard"),
                           F.pmod(F.xxhash64("id", F.lit(3)), F.lit(blocks)).cast("int").alias("block"), "id", "v")

    def search(candidates: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        out = []
        sizes = candidates["v"].map(len)
        for size, some in questions.groupby(questions["v"].map(len)):
            same = candidates[sizes == size].sort_values("id")
            if not len(same):
                continue
            index = PostingIndex(same["id"].to_numpy(), np.stack(same["v"].to_numpy()).astype(np.int64))
            for query_id, v in zip(some["id"], some["v"]):
                ids, scores = index.search(query_id, np.asarray(v, np.int64), k)
                out.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")

    found = (held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
             .applyInPandas(search, "query_id long, id long, score long"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", place.alias("rank"), F.col("id").alias(id_col), "score").where(F.col("rank") <= k)

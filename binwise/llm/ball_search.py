"""Exact ranked search for documents by their words, with a ball tree over sparse vectors.

A document is a vector with a value for each of its terms, and a query has a weight for
each of its terms; the score is their inner product, in whole numbers.  Documents are
dealt into shards.  Each shard puts its vectors into a tree whose nodes know

* the centroid of their documents and the radius of the ball that holds them: no document
  scores higher than the centroid's product plus the query's length times the radius.
  This is floating-point arithmetic, so the bound is rounded up by more than its error;
* the highest value of each term.  A query touches few of the terms that make up a
  radius, and for sparse vectors this second bound is often the lower one.

The search goes to the node with the highest bound first and ends when no bound reaches
the k-th score.  Only documents in the leaves reached are scored, exactly.  The best of
all shards are merged for each query.
"""

from __future__ import annotations

import heapq
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.llm.arrow import add_text_columns
from binwise.session import shared_path

#: Digits, letters (A-Z in lower case) and everything beyond ASCII belong to terms; other bytes become blanks.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Documents in a leaf.
LEAF = 12
#: Share by which a bound is raised: far above the error of a sum of some million products.
SLACK = 1e-8


def count_terms(text: str | None) -> tuple[list[str], list[int]]:
    """The distinct terms of a text and how often each occurs."""
    counts = Counter((text or "").encode("utf-8", "replace").translate(TERM_BYTES).decode().split(" "))
    counts.pop("", None)
    return list(counts), list(counts.values())


class BallTree:
    """A tree over sparse vectors with non-negative whole values.

    ``ids`` has the id of each vector, ``sizes`` its number of values; ``terms`` and
    ``values`` hold these one vector after the other.  Terms are numbers below ``width``.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.width, self.leaves, self.children, self.radius = width, {}, {}, []
        self._parts: list[tuple[np.ndarray, ...]] = []
        if len(kept := np.flatnonzero(sizes)):
            self._grow(ids[kept], sizes[kept], terms, values)
        node, term, centre, top = (np.concatenate(x) for x in zip(*self._parts)) if self._parts else [np.zeros(0, int)] * 4
        order = np.argsort(term, kind="stable")
        self.node, self.centre, self.top = node[order], centre[order], top[order]
        self.first = np.searchsorted(term[order], np.arange(width + 1))
        del self._parts

    def _grow(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray) -> int:
        me = len(self.radius)
        starts = np.cumsum(sizes) - sizes
        squares = np.add.reduceat(values.astype(float) ** 2, starts)

        def away(vector: np.ndarray) -> np.ndarray:
            return squares - 2 * np.add.reduceat(values * vector[terms], starts) + vector @ vector

        centre, top = np.bincount(terms, values, self.width) / len(ids), np.zeros(self.width, np.int64)
        np.maximum.at(top, terms, values)
        present = np.flatnonzero(top)
        distance = away(centre)
        # The squares cancel, so their error counts against the largest of them.
        self.radius.append(float(np.sqrt(max(distance.max(), 0) + SLACK * squares.max())))
        self._parts.append((np.full(len(present), me), present, centre[present], top[present]))
        if len(ids) <= LEAF:
            self.leaves[me] = ids, starts, terms, values
            return me

        def vector(i: int) -> np.ndarray:
            own = slice(starts[i], starts[i] + sizes[i])
            return np.bincount(terms[own], values[own], self.width)

        one = away(vector(int(distance.argmax())))
        nearer = one - away(vector(int(one.argmax())))
        near = nearer < 0
        if not 0.1 < near.mean() < 0.9:  # keeps the tree flat
            near = np.argsort(np.argsort(nearer, kind="stable")) < len(ids) // 2
        which = np.repeat(near, sizes)
        self.children[me] = [self._grow(ids[a], sizes[a], terms[b], values[b]) for a, b in ((near, which), (~near, ~which))]
        return me

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """For each node a number that no score in it exceeds."""
        ball, box = np.zeros(len(self.radius)), np.zeros(len(self.radius), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist()):
            part = slice(self.first[term], self.first[term + 1])
            ball[self.node[part]] += weight * self.centre[part]
            box[self.node[part]] += weight * self.top[part]
        ball += np.sqrt((weights.astype(float) ** 2).sum()) * np.array(self.radius)
        return np.minimum(np.ceil(ball * (1 + SLACK)), box)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[list[tuple[int, int]], int]:
        """The k best (score, id) with a score above 0, smaller ids first among equals, and how many were scored."""
        best: list[tuple[int, int]] = []  # a heap of (score, -id): the worst comes first
        scored = 0
        if not self.radius:
            return best, scored
        bounds = self.bounds(terms, weights).tolist()
        weight_of = np.zeros(self.width, np.int64)
        weight_of[terms] = weights
        open_nodes = [(-bounds[0], 0)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < (best[0][0] if len(best) == k else 1):
                break
            if node in self.children:
                for child in self.children[node]:
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            ids, starts, own, values = self.leaves[node]
            scored += len(ids)
            for score, i in zip(np.add.reduceat(values * weight_of[own], starts).tolist(), ids.tolist()):
                if score > 0 and (len(best) < k or (score, -i) > best[0]):
                    (heapq.heappush if len(best) < k else heapq.heappushpop)(best, (score, -i))
        return [(score, -i) for score, i in sorted(best, reverse=True)], scored


def _by_number(lists: pa.ChunkedArray, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Which of all terms in ``lists`` are in the vocabulary, and their numbers there (-1: none)."""
    number = pc.fill_null(pc.index_in(pc.list_flatten(lists), value_set=vocabulary), -1)
    number = number.to_numpy(zero_copy_only=False) if isinstance(number, pa.Array) else number.to_numpy()
    return number >= 0, number


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", query_col: str = "item_id",
                  text_col: str = "text", shard_docs: int = 4096, block_queries: int = 4096) -> DataFrame:
    """Rows (query id, rank, doc id, score): the ``k`` documents with the highest scores above 0 for each query.

    N documents have a term, L is the number of all their terms.  A term in df of them
    weighs floor(1000 ln((2N + 2) / (2 df + 1))).  A term that occurs tf times among the n
    of a document has the value 10^9 tf / (1000 tf + 8 m) there, with m = 10 + 90 n N / L
    for its length, both rounded down.

    Null and empty texts have no terms and are never found.  A document with a null id
    counts for the weights but is not found; rows that repeat an id are ranked one by
    one.  Queries with a null id are left out, and texts of equal query ids count as one
    query.  Further columns are ignored.
    """
    spark = docs.sparkSession
    fields = [T.StructField("terms", T.ArrayType(T.StringType())), T.StructField("counts", T.ArrayType(T.IntegerType()))]

    def with_terms(df: DataFrame, key: str) -> DataFrame:
        texts = df.select(F.col(key).cast("long").alias("id"), F.col(text_col).alias("text"))
        count = lambda: lambda rows: list(map(list, zip(*map(count_terms, rows)))) or [[], []]
        return add_text_columns(texts, "text", fields, count).drop("text").where("size(terms) > 0")

    path = shared_path(spark, "document-terms")
    (with_terms(docs, id_col).withColumn("n", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))
     .write.parquet(path))
    index = spark.read.parquet(path)
    total = index.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = total["docs"], total["terms"] or 1

    asked = with_terms(queries, query_col).where("id is not null").select("id", F.explode("terms").alias("term")).distinct()
    frequency = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    asked = (asked.join(frequency, "term").groupBy("id")
             .agg(F.collect_list(F.struct("term", weight.alias("weight"))).alias("t"))
             .select("id", F.col("t.term").alias("terms"), F.col("t.weight").alias("weights"))).checkpoint()

    shards, blocks = max(1, -(-n_docs // shard_docs)), max(1, -(-asked.count() // block_queries))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id", F.lit(5)), F.lit(n)).cast("int")
    held = index.where("id is not null").select(dealt(shards).alias("shard"), every(blocks).alias("block"), "id", "n", "terms", "counts")
    asked = asked.select(every(shards).alias("shard"), dealt(blocks).alias("block"), "id", "terms", "weights")

    def search(found: pa.Table, questions: pa.Table) -> pa.Table:
        vocabulary = pc.unique(pc.list_flatten(questions["terms"]))
        if isinstance(vocabulary, pa.ChunkedArray):
            vocabulary = vocabulary.combine_chunks()
        known, number = _by_number(found["terms"], vocabulary)
        n, sizes = found["n"].to_numpy(), pc.list_value_length(found["terms"]).to_numpy()
        owner = np.repeat(np.arange(len(n)), sizes)[known]
        tf = pc.list_flatten(found["counts"]).to_numpy()[known].astype(np.int64)
        values = 10**9 * tf // (1000 * tf + 8 * (10 + 90 * n * n_docs // n_terms)[owner])
        tree = BallTree(found["id"].to_numpy(), np.bincount(owner, minlength=len(n)), number[known], values, len(vocabulary))
        _, number = _by_number(questions["terms"], vocabulary)
        weights = pc.list_flatten(questions["weights"]).to_numpy()
        ends = np.cumsum(pc.list_value_length(questions["terms"]).to_numpy())
        rows = [(query, score, doc) for query, a, b in zip(questions["id"].to_pylist(), [0, *ends.tolist()], ends.tolist())
                for score, doc in tree.search(number[a:b], weights[a:b], k)[0]]
        return pa.table({name: pa.array(column, pa.int64()) for name, column in
                         zip(("query", "score", "doc"), zip(*rows) if rows else [[]] * 3)})

    best = (held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
            .applyInArrow(search, "query long, score long, doc long"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc"))
    return (best.withColumn("rank", place).where(F.col("rank") <= k)
            .select(F.col("query").alias(query_col), "rank", F.col("doc").alias(id_col), "score"))

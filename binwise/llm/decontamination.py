"""Finding benchmark passages in a corpus with spaced-seed hashing.

A seed is the hash of a few words at fixed offsets; the words between them are
ignored.  A copied passage in which some words were replaced still shares seeds
with the original wherever the replaced words fall on ignored places or between
seeds.  The two masks below share at least one seed with any copy of 15 or more
words of which a fifth is replaced.

The seeds of the benchmark are joined with those of the corpus.  Around each hit
the passage and the document are laid side by side, and the passage counts as
leaked if enough of its words are in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The word offsets that each mask looks at.
MASKS = ((0, 1, 3, 4), (0, 1, 2, 4))
SPAN = 5
#: Benchmark seeds that are sent to every executor at once, at some 50 bytes each.
SENT_SEEDS = 1_000_000


def word_hashes(text: str | Column) -> Column:
    """The hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def _with_seeds(df: DataFrame, hashes: str, at: str) -> DataFrame:
    """A row (``at``, seed) for each mask at each word of the array ``hashes``."""
    shifted = [F.slice(hashes, i + 1, F.size(hashes)) for i in range(SPAN)]
    rows = df.select("*", F.posexplode(F.arrays_zip(*[s.alias(f"w{i}") for i, s in enumerate(shifted)])).alias(at, "w"))
    seeds = [F.xxhash64(F.lit(n), *[F.col("w")[f"w{i}"] for i in mask]) for n, mask in enumerate(MASKS)]
    return rows.select("*", F.explode(F.array(*seeds)).alias("seed")).drop("w")


def leaked_passages(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, min_words: int = 8,
                    id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Rows (doc id, item id, first_word, matched, words) for each benchmark passage in a document.

    A passage is leaked if at least ``share`` of its words stand in the document
    in their places; first_word is where it begins and matched the number of
    words in place, for the best place in the document.  Passages of fewer than
    ``min_words`` words are too short to tell from chance and are not searched.
    Null or empty texts and rows with a null id match nothing; repeated rows
    count once.
    """
    items = (benchmark.select(F.col(item_col).alias("item"), word_hashes(item_text_col).alias("passage"))
             .where(F.col("item").isNotNull() & (F.size("passage") >= min_words)).distinct()
             .withColumn("number", F.xxhash64("item", "passage")))
    # Seeds carry no more than where they are from; the passages join the few hits.
    seeds = (_with_seeds(items, "passage", "item_at").where(F.col("item_at") <= F.size("passage") - SPAN)
             .select("seed", "number", "item_at", F.size("passage").alias("length")))
    parts = 1 + seeds.count() // SENT_SEEDS

    texts = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
             .select(F.col(id_col).alias("doc"), word_hashes(text_col).alias("h")))
    found = []
    for part in range(parts):  # each part of the seeds is small enough to be sent out
        some = seeds.where(F.pmod("seed", F.lit(parts)) == part)
        hits = _with_seeds(texts, "h", "at").join(F.broadcast(some), "seed")
        begin = F.col("at") - F.col("item_at")
        beside = F.slice("h", F.greatest(begin, F.lit(0)) + 1, F.col("length") + F.least(begin, F.lit(0)))
        found.append(hits.select("doc", "number", begin.alias("begin"), beside.alias("beside")))
    # All hits that lay a passage in the same place are one comparison.
    places = (reduce(DataFrame.unionByName, found).groupBy("doc", "number", "begin")
              .agg(F.first("beside").alias("beside")).join(items, "number"))
    # A passage that begins before the document is compared from where the document begins.
    skipped = F.greatest(-F.col("begin"), F.lit(0))
    same = F.zip_with(F.slice("passage", skipped + 1, F.size("beside")), "beside", lambda a, b: F.when(a == b, 1))
    matched = F.size(F.array_compact(same))
    leaks = (places.select("doc", "item", "begin", matched.alias("matched"), F.size("passage").alias("words"))
             .where(F.col("matched") >= share * F.col("words")))
    best = F.max_by(F.struct("begin", "matched", "words"), F.struct("matched", -F.col("begin"))).alias("best")
    return (leaks.groupBy("doc", "item").agg(best)
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), F.col("best.begin").alias("first_word"),
                    F.col("best.matched").alias("matched"), F.col("best.words").alias("words")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that hold no benchmark passage."""
    leaked = leaked_passages(docs, benchmark, id_col=id_col, **options).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)

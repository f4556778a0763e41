"""The corpus jobs: each reads whole tables from a folder and returns its result.

Every job takes ``(spark, folder)``, where the folder holds one Parquet table per name.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.llm import (ball_search, bpe, decontamination, language_id, passages, prefix_bpe, pseudonyms, quality,
                         secret_scan, simhash, vector_codes)
from binwise.llm.topk_search import top_k
from binwise.llm.url_rules import judge_urls
from binwise.session import checkpoint_root, shared_path

#: Hosts (with their subdomains) and beginnings of paths that are allowed or blocked.
URL_RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block"))
#: Words in a shingle and bits that may differ between near duplicates.
SIMHASH_SHINGLE, SIMHASH_BITS = 4, 4
#: Vectors are compared as whole numbers of this fraction.
VECTOR_STEPS = 256
#: A document is taken as good from this probability on.
GOOD_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_remainder(n: int) -> Column:
    """The group of a document when ids are dealt into n groups by their checksum; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors without a missing component, as whole numbers."""
    x = F.col("embedding")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    return (_table(spark, folder, "embeddings").where(x.isNotNull() & F.forall(x, finite))
            .withColumn("embedding", F.transform(x, lambda v: F.floor(v.cast("double") * VECTOR_STEPS))))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every fiftieth vector."""
    vectors = _whole_vectors(spark, folder).select("vec_id", "embedding")
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def pseudonymized_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Documents with personal data replaced, and how many values that were.

    Pass the key from a secret store; the default only makes runs repeatable.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key, count_col="n_replaced")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", (_id_remainder(4) == 2).alias("held_out"))
    model = language_id.fit_language_model(docs.where("not held_out"))
    asked = docs.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "text")
    return language_id.add_language(asked, model).drop("text")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the decoded texts."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return bpe.round_trip(docs, bpe.read_tokenizer()).drop("text")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the rules for its URL."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    judged = judge_urls(pages, rules).withColumnRenamed("url", "judged")
    return (pages.join(judged, F.col("url").eqNullSafe(F.col("judged")))
            .select("page_id", "host", "path", "rule", "verdict"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur in more than one document."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items whose text occurs in a document."""
    return decontamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it is in."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), SIMHASH_SHINGLE, SIMHASH_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    checkpoint_root(spark)
    rows = quality.add_features(docs, quality.word_vectors(docs)).drop("text").checkpoint()
    model = quality.fit_quality_model(rows.where(_id_remainder(5) != 0).join(labels, "doc_id"))
    return (quality.add_scores(rows, model)
            .select("doc_id", F.coalesce(_id_remainder(5) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")))


def document_secrets(spark: SparkSession, folder: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document.

    ``ledger`` names the folder of an earlier run's ledger, so that only new texts are
    scanned; by default the job begins a new one.  The counts and base_sha256 cover the
    first three kinds of rules, spans all of them.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.scan_versions(docs, ledger or shared_path(spark, "secret-ledger"))
    kinds = [r.kind for r in secret_scan.RULES]
    ordered = F.array_sort(F.transform("found", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("place"),
        s["end"].alias("end"), s["kind"].alias("kind"))))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (found.select("doc_id", ordered.alias("spans"))
            .select("doc_id", *map(count, kinds[:3]),
                    F.sha2(line(F.filter("spans", lambda s: s["place"] <= 3)), 256).alias("base_sha256"),
                    line("spans").alias("spans")))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with its squared error and the error of all vectors of its label."""
    coded, books = vector_codes.compress(_whole_vectors(spark, folder).select("vec_id", "label", "embedding"))
    numbers = ",".join(str(x) for book in books for x in book.ravel().tolist())
    coded = coded.select("vec_id", "label", F.aggregate("errors", F.lit(0).cast("long"), lambda a, b: a + b).alias("error"),
                         F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))


def multilingual_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Like `token_round_trip`, with the vocabulary for many languages."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return prefix_bpe.round_trip(docs, prefix_bpe.read_ranks()).drop("text")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that share the most telling words with each benchmark item."""
    return ball_search.ranked_search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), 10)

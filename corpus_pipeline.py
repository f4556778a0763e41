"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, folder), works on all documents that the stage before
kept, and returns documents with the same columns; the last returns their token ids.
The result of a stage is written as Parquet before the next one reads it, so a run can
go on after a failure and no stage is computed twice.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binwise.llm import bpe, decontamination, jobs, language_id, pseudonyms, simhash
from binwise.llm.arrow import free_name
from binwise.session import shared_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose language can't be told, those without a letter, and fills in missing languages."""
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found, score = free_name(docs, "_found"), free_name(docs, "_score")
    labelled = language_id.add_language(docs, model, lang_col=found, score_col=score)
    return (labelled.where(F.col(found) != language_id.UNDETERMINED)
            .select(*[F.coalesce(c, found).alias(c) if c == "lang" else c for c in docs.columns]))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, jobs.SIMHASH_SHINGLE, jobs.SIMHASH_BITS)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a benchmark passage."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by pseudonyms.

    The setting ``binwise.pseudonym.key`` of the session holds the secret key.  Without it each
    run draws one of its own, so values are linked within the run and can't be traced back.
    """
    return pseudonyms.pseudonymize(docs, spark.conf.get("binwise.pseudonym.key", None) or secrets.token_hex(16))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    encoded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), bpe.read_tokenizer())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``."""
    out = shared_path(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs

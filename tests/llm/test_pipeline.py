"""All stages of the corpus pipeline on a small corpus."""

from __future__ import annotations

import corpus_pipeline

from binwise.llm import bpe


def test_stages_keep_clean_documents(spark, tmp_path):
    # The address is made up for the test.
    passage = " ".join(f"question{i}" for i in range(20))
    rows = [(1, "the cat sat on a mat with two dogs", "en"), (2, "The cat sat on a  mat with two dogs", "en"),
            (7, "le chat et la souris écrivent à la maison", None), (3, "12 34", None), (4, None, "en"), (5, "well " + passage, "en"), (6, "le chien écrit à jo.5@mail.example.com", "fr")]
    rows = [(i, text, lang, "web", len(text or ""), "x") for i, text, lang in rows]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _found string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows_out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    out = {r["doc_id"]: r["token_ids"] for r in rows_out}
    assert sorted(out) == [1, 6, 7] and {r["lang"] for r in rows_out} <= {"en", "fr"}
    coder = bpe.ByteBpe(bpe.read_tokenizer())
    assert coder.decode(out[1]) == rows[0][1]
    text = coder.decode(out[6])
    assert text.startswith("le chien écrit à ") and "jo.5" not in text


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "a cat", None), (2, "12 34", None), (3, None, None), (4, "é", None)],
                                 "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_languages(spark, docs, "").collect()) == [1, 4]


def test_no_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Operators that look at one text at a time, against plain versions and other libraries."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from binwise.llm import bpe, language_id, pseudonyms, quality, secret_scan, simhash


def test_encoder_equals_the_tokenizer_library():
    tokenizers = pytest.importorskip("tokenizers")
    ours = bpe.ByteBpe(bpe.read_tokenizer())
    theirs = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(3)
    parts = ["a", "aa", "the", " ", "  ", "\n", "é", "<|endoftext|>", "1", "½", "'s", "x" * 50, "\x1c", "\xa0", "🙂", "==", "\t"]
    texts = ["", "the " * 5000, "a" * 3000]
    texts += ["".join(draw.choice(parts) for _ in range(draw.randrange(40))) for _ in range(1500)]
    for text in texts:
        ids = theirs.encode(text, add_special_tokens=False).ids
        assert ours.encode(text) == ids
        assert ours.decode(ids) == text


def test_round_trip_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "née\n", 5), (1, "née\n", 5), (2, "", None), (3, None, 1)],
                                 "doc_id long, text string, n_tokens int")
    rows = bpe.round_trip(docs, bpe.read_tokenizer()).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
        assert (r["n_tokens"] == 0) == (not r["text"])
    encoded = bpe.encode_documents(docs, bpe.read_tokenizer())
    back = bpe.decode_documents(encoded, bpe.read_tokenizer()).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in back)
    assert bpe.encode_documents(docs.limit(0), bpe.read_tokenizer()).count() == 0


def plain_fingerprint(text, shingle):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one Two  three", "É a B c d e\x0bf g h", "a b c d " * 300])
def test_fingerprint(text):
    assert simhash.fingerprint(text, 4) % 2**64 == plain_fingerprint(text, 4)


def test_pseudonyms(spark):
    # All personal data here is made up for the test.
    text = ("mail a.b@mail.example.com, A.B@mail.example.com; +1 (017) 555-7713; 4845 1681 1440 7329 4845168114407320; "
            "1987-03-14 31/02/1999; 161.17.88.162 300.1.1.1; 123-45-6789 000-12-3456")
    docs = spark.createDataFrame([(1, text, "x"), (2, "see 4845 1681 1440 7329", "x"), (3, None, None), (4, "", "")],
                                 "doc_id long, text string, _found string")
    one, two, three, four = pseudonyms.pseudonymize(docs, "key", count_col="n").orderBy("doc_id").collect()
    for gone in ("a.b@", "A.B@", "555-7713", "4845 1681 1440 7329", "1987-03-14", "161.17.88.162", "123-45-6789"):
        assert gone not in one["text"]
    for kept in ("4845168114407320", "31/02/1999", "300.1.1.1", "000-12-3456", "+1 ("):
        assert kept in one["text"]
    card = two["text"][4:]
    assert card in one["text"] and re.fullmatch(r"(\d{4} ){3}\d{4}", card)
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert (one["n"], three["text"], three["n"], four["text"], one["_found"]) == (7, None, 0, "", "x")


def test_layouts_and_neighbours_of_personal_data(spark):
    # All personal data here is made up for the test.
    card = "4111 1111 1111 1111"
    same = {  # texts whose marked value is the same, each between blanks
        "card": [card, "4111111111111111", "4111-1111-1111-1111", card + " 12/27", card + " 737", "12 " + card, "123456 " + card,
                 "1234 " + card, card + " 1980-12-25", "5500 0000 0000 0004 " + card],
        "phone": ["+491511234567", "+49 1511234567", "+49 151 1234567", "+49-151-123-4567"],
        "us": ["555-123-4567", "(555) 123-4567", "phone 5551234567", "Tel.: 555 123 4567", "call 555 123 4567", "+1 555 123 4567"],
        "ssn": ["123-45-6789", "SSN 123 45 6789", "ssn: 123456789", "social security number is 123-45-6789"],
        "date": ["25/12/1980", "12/25/1980", "1980-12-25", "25.12.1980"]}
    rows = [(kind, n, f"x {text} y") for kind, texts in same.items() for n, text in enumerate(texts)]
    found = pseudonyms.pseudonymize(spark.createDataFrame(rows, "kind string, n int, text string"), "key", count_col="count")
    texts = {(r["kind"], r["n"]): r["text"] for r in found.collect()}
    only = lambda text: re.sub(r"\D", "", text)
    plain = only(texts["card", 0])
    assert all(plain in only(texts["card", n]) and "4111" not in texts["card", n] for n in range(10)) and len(plain) == 16
    assert "1980" not in texts["card", 8] and "5500" not in texts["card", 9] and texts["card", 3].endswith(" 12/27 y")
    assert len({only(texts["phone", n]) for n in range(4)}) == 1 and texts["phone", 0].startswith("x +49")
    assert len({only(texts["us", n])[-10:] for n in range(6)}) == 1 and "5551234567" not in only(texts["us", 2])
    assert len({only(texts["ssn", n]) for n in range(4)}) == 1 and only(texts["ssn", 0]) != "123456789"
    day, month, year = re.findall(r"\d+", texts["date", 0])
    assert [texts["date", n] for n in (1, 2, 3)] == [f"x {month}/{day}/{year} y", f"x {year}-{month}-{day} y", f"x {day}.{month}.{year} y"]
    clean = ["years 2018 2019 2020 2021 2022 2023 2024 2025", "5551234567 pieces", "lot 123 45 6789", "31/31/1980", "1 2 3 4 5 6 7 8 9",
             "total 4111 1111 1111 1112", "recall 5551234567"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(clean)], "doc_id long, text string")
    assert [r["text"] for r in pseudonyms.pseudonymize(docs, "key").orderBy("doc_id").collect()] == clean


def test_permutation_has_no_collisions(spark):
    image = spark.range(73_000).select(pseudonyms.permute(F.col("id"), F.lit(250), F.lit(292), "k", "t").alias("p"))
    assert image.agg(F.countDistinct("p"), F.min("p"), F.max("p")).first() == (73_000, 0, 72_999)


def test_language_slopes_match_differences():
    model = language_id.train(["ab" * 40, "cd" * 40], ["x", "y"], hidden=3, steps=1)
    for name in ("inputs", "state", "output", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    codes = np.random.default_rng(0).integers(97, 100, (6, 4)).astype(np.uint8)
    truth = np.array([0, 1, 1, 0])
    slopes = language_id._slopes(model, codes, truth)

    def loss():
        return -np.mean(np.log(language_id.label_positions(model, codes)[:, truth, np.arange(4)]))

    for weights, slope in zip((model.inputs, model.state, model.output, model.bias), slopes):
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        old = weights[at]
        weights[at] = old + 1e-2
        up = loss()
        weights[at] = old - 1e-2
        assert (up - loss()) / 2e-2 == pytest.approx(slope[at], rel=0.05, abs=1e-4)
        weights[at] = old


def test_languages_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    apart = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~apart))
    found = language_id.add_language(docs.where(apart), model)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.add_language(odd, model).orderBy("doc_id").collect()] == [True] * 3 + [False]
    nothing = language_id.fit_language_model(docs.limit(0))
    assert language_id.add_language(odd, nothing).where("lang_pred = 'und'").count() == 4


def test_quality_of_unseen_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    rows = quality.add_features(docs, quality.word_vectors(docs)).join(labels, "doc_id")
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_quality_model(rows.where(~apart))
    scored = quality.add_scores(rows.where(apart), model).select("label", "score").toPandas()
    good, bad = (scored.score[scored.label == k].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.8
    assert np.all((scored.score >= 0) & (scored.score <= 1))
    empty = quality.add_features(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), np.ones((quality.BUCKETS, 32)))
    assert quality.add_scores(empty, model).where("score between 0 and 1").count() == 2
    assert quality.add_scores(empty, quality.fit_quality_model(rows.limit(0))).where("score = 0.5").count() == 2


def test_ledger_scans_only_what_is_new(spark, tmp_path):
    # The credentials are made up for the test.
    ledger = str(tmp_path / "ledger")
    first = [(1, 'Password: "abc123" é AKIA' + "A1" * 8), (2, "x " + "0af" * 8), (3, None), (4, "x " + "0af" * 8), (5, "token=ab")]
    schema = "doc_id long, text string"
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["found"]]
             for r in secret_scan.scan_versions(spark.createDataFrame(first, schema), ledger).collect()}
    assert found == {1: [("assign", 0, 17), ("access", 21, 41)], 2: [("hex", 2, 26)], 3: [], 4: [("hex", 2, 26)], 5: []}
    assert spark.read.parquet(ledger).count() == 4
    secret_scan.scan_versions(spark.createDataFrame([*first, (6, "new")], schema), ledger)
    assert spark.read.parquet(ledger).count() == 5
    more = (*secret_scan.RULES, secret_scan.Rule("new", "new"))
    again = secret_scan.scan_versions(spark.createDataFrame([(7, "new")], schema), ledger, more).first()
    assert [s["kind"] for s in again["found"]] == ["new"]
    assert spark.read.parquet(ledger).where("size(rules) = 1").count() == 1

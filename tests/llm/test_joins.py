"""Operators that compare rows with each other, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from binwise.llm import decontamination, passages, simhash
from binwise.llm.components import connected_components
from binwise.llm.topk_search import PostingIndex, top_k
from binwise.llm.url_rules import judge_urls


def words(draw, n):
    return ["".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def test_top_k_equals_brute_force():
    draw = np.random.default_rng(2)
    for low in (-9, -1, 0):  # the last two have many ties
        vectors = draw.integers(low, 4, (3000, 6))
        vectors[100:400] = vectors[7]
        index = PostingIndex(np.arange(3000), vectors)
        for q in (0, 7, 150, 2999):
            scores = vectors @ vectors[q]
            scores[q] = -10**6
            best = np.lexsort((np.arange(3000), -scores))[:5]
            ids, found = index.search(q, vectors[q], 5)
            assert ids.tolist() == best.tolist() and found.tolist() == scores[best].tolist()


def test_top_k_of_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, 0]), (3, None), (4, [1, None]), (None, [9, 9]), (5, [3, 0]), (6, [1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<int>")
    got = [tuple(r) for r in top_k(df, df.where("vec_id = 1"), 5, shard_rows=2).orderBy("rank").collect()]
    assert got == [(1, 1, 2, 3), (1, 2, 5, 3)]
    assert top_k(df.limit(0), df, 5).count() == 0


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("w.a.com", "/x/", "allow"), ("a.com", "/x/y", "allow"), (None, "/", "block")]
    urls = ["http://a.com/x/1", "http://W.A.com/x/1?q", "http://b.a.com/x/y/z", "http://ba.com/x/", "http://a.com", "http://a.org/x/", "x", None]
    want = [("a.com/x/", "block"), ("w.a.com/x/", "allow"), ("a.com/x/y", "allow"), ("com/", "allow")] + [(None, "allow")] * 4
    got = judge_urls(spark.createDataFrame([(u,) for u in urls * 2], "url string"),
                     spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got.collect()} == dict(zip(urls, want))


@pytest.mark.parametrize("leaves", [1, 7])
def test_close_fingerprints_are_joined(spark, leaves):
    draw = random.Random(5)
    points = {draw.getrandbits(64) for _ in range(300)}
    for p in list(points)[:40]:
        for _ in range(4):
            for bit in draw.sample(range(63), 2) + [draw.choice([62, 63])]:
                p ^= 1 << bit
            points.add(p)
    points = sorted(points)
    group = list(range(len(points)))
    for i, p in enumerate(points):
        for j in range(i):
            if (p ^ points[j]).bit_count() <= 4 and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    signed = [p - 2**64 if p >> 63 else p for p in points]
    df = spark.createDataFrame(list(enumerate(signed)), "id long, fingerprint long")
    links = simhash.close_links(df, 4, shard_rows=-(-len(points) // leaves))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(points))] == group


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (5, 5), (None, 3)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_near_duplicates_of_odd_rows(spark):
    text = " ".join(words(random.Random(1), 60))
    rows = [(3, text), (2, text), (2, text), (7, None), (6, ""), (9, "other words here now"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs, 4, 4).collect()}
    assert groups == {(3, 2), (2, 2), (7, 6), (6, 6), (9, 9), (None, 2)}
    kept = simhash.without_near_duplicates(docs.where("doc_id is not null"), 4, 4)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 6, 9]


def test_benchmark_passages_with_replaced_words(spark):
    draw = random.Random(4)
    items = [words(draw, n) for n in (15, 20, 40, 4)]
    docs = [(99, None), (98, ""), (97, " ".join(words(draw, 300)))]
    for n, item in enumerate(items[:3]):
        for k in range(12):
            copy = list(item)
            for i in draw.sample(range(len(item)), len(item) // 5):
                copy[i] = "zz"
            docs.append((n * 12 + k, " ".join(words(draw, k) + copy + words(draw, 5 * (k % 3))).upper()))
    docs.append((60, " ".join(items[2][:20])))
    bench = spark.createDataFrame([(n, " ".join(i)) for n, i in enumerate(items)] + [(9, None)], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"]) for r in decontamination.leaked_passages(docs, bench).collect()}
    assert found == {(n * 12 + k, n, k) for n in range(3) for k in range(12)}
    clean = decontamination.without_leaks(docs, bench)
    assert sorted(r["doc_id"] for r in clean.collect()) == [60, 97, 98, 99]


def test_passages_in_other_documents(spark):
    draw = random.Random(6)
    shared, edited = words(draw, 80), None
    edited = list(shared)
    for i in (30, 55):
        edited[i] = "zz"
    del edited[40]
    docs = [(1, words(draw, 50) + shared + words(draw, 30)), (2, words(draw, 10) + edited), (3, words(draw, 200)),
            (4, shared[:40]), (5, ["of"] * 90), (6, ["of"] * 70), (7, [])]
    docs = [(i, " ".join(w)) for i, w in docs]
    df = spark.createDataFrame([*docs, docs[2], (8, None), (None, docs[0][1])], "doc_id long, text string")
    found = {r["doc_id"]: (r["first_word"], r["last_word"]) for r in passages.repeated_passages(df).collect()}
    assert found[1] == (50, 129) and found[2] == (10, 88)
    assert set(found) == {1, 2, 5, 6}


@pytest.mark.parametrize("changed, size", [(0.1, 50), (0.2, 50), (0.2, 60)])
def test_passages_with_many_replaced_words(spark, changed, size):
    draw, docs = random.Random(8), []
    for i in range(200):
        shared = words(draw, size)
        edited = list(shared)
        for at in draw.sample(range(size), round(size * changed)):
            edited[at] = "zz%d" % draw.randrange(10**6)
        docs += [(2 * i, words(draw, 40) + shared + words(draw, 40)), (2 * i + 1, words(draw, 30) + edited + words(draw, 50))]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    found = {r["doc_id"]: r["other_id"] for r in passages.repeated_passages(df).collect()}
    assert all(other == doc ^ 1 for doc, other in found.items())
    assert len(found) >= (0.97 if size > 50 else 0.9) * len(docs)


def test_too_short_and_too_different_passages_are_left_alone(spark):
    draw, docs = random.Random(11), []
    for size, changed in ((38, 0), (50, 14), (70, 25)):
        for _ in range(50):
            shared = words(draw, size)
            edited = list(shared)
            for at in range(0, 2 * changed, 2):
                edited[at] = "zz%d" % draw.randrange(10**6)
            docs += [words(draw, 40) + shared + words(draw, 40), words(draw, 30) + edited + words(draw, 50)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    assert all(r["doc_id"] >= 200 for r in passages.repeated_passages(df).collect())


def test_passages_when_an_id_has_several_texts(spark):
    draw = random.Random(12)
    shared = words(draw, 60)
    rows = [(1, " ".join(["a0", *words(draw, 9), *shared])), (1, "b0 " + " ".join(words(draw, 90))), (2, " ".join(shared))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_word"], r["last_word"]) for r in found} == {(1, 10, 69), (2, 0, 59)}
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert passages.repeated_passages(nothing).count() == 0


def test_passage_made_of_phrases_from_other_documents(spark):
    draw = random.Random(9)
    shared = words(draw, 55)
    # Every run of six words also stands alone in an earlier and in a later document.
    phrases = [(i + side, words(draw, 20) + shared[i:i + 6] + words(draw, 20)) for i in range(50) for side in (0, 1000)]
    docs = [*phrases, (500, words(draw, 30) + shared + words(draw, 9)), (501, words(draw, 12) + shared)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    found = {r["doc_id"]: (r["first_word"], r["last_word"], r["other_id"]) for r in passages.repeated_passages(df).collect()}
    assert found == {500: (30, 84, 501), 501: (12, 66, 500)}


@pytest.mark.parametrize("few", [passages.FEW, 3])
def test_best_match_of_all_occurrences(monkeypatch, few):
    monkeypatch.setattr(passages, "FEW", few)
    monkeypatch.setattr(passages, "PAIRS", 1000)
    draw, n = np.random.default_rng(1), 2000
    seed, doc, marks = draw.integers(0, 4, n).astype(np.uint64), np.sort(draw.integers(0, 300, n)), draw.integers(0, 4, (n, 8))
    around = (marks << np.arange(0, 32, 4)).sum(1).astype(np.uint32)
    agree = ((marks[:, None] == marks) & (marks > 0)).sum(2)
    agree[(seed[:, None] != seed) | (doc[:, None] == doc)] = -1
    to, most = passages.match_seeds(seed, doc, around)
    assert (agree[np.arange(n), to] == most)[to >= 0].all()
    enough = agree.max(1) >= passages.AGREE
    assert enough.sum() > n / 2 and (most == agree.max(1))[enough].all()


def test_changed_passage_among_many_documents_with_its_phrases(spark):
    draw = random.Random(13)
    shared = words(draw, 66)
    edited = ["zz%d" % i if i % 6 == 5 else w for i, w in enumerate(shared)]
    # Each run of four words also stands alone in documents before, between and after the two.
    docs = [(i + at, words(draw, 20) + shared[i:i + 4] + words(draw, 20)) for i in range(63) for at in (0, 100, 300, 500, 600)]
    docs += [(200, words(draw, 30) + shared + words(draw, 9)), (400, words(draw, 12) + edited)]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    found = {r["doc_id"]: (r["first_word"], r["last_word"], r["other_id"]) for r in passages.repeated_passages(df).collect()}
    assert found == {200: (30, 94, 400), 400: (12, 76, 200)}


def test_every_copy_of_a_passage_in_one_document(spark):
    draw = random.Random(10)
    shared = words(draw, 60)
    docs = [(1, words(draw, 20) + shared), (2, [w for _ in range(4) for w in words(draw, 40) + shared])]
    df = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    found = sorted((r["doc_id"], r["first_word"], r["last_word"]) for r in passages.repeated_passages(df).collect())
    assert found == [(1, 20, 79), *[(2, 100 * i + 40, 100 * i + 99) for i in range(4)]]

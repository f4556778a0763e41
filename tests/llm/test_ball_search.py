"""Ranked search against scores computed for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from binwise.llm import ball_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs, items, k):
    found = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, total = len(found), sum(c.total() for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in found.items():
            m = 100 - 90 + 90 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            scores += [(-score, i)] if score > 0 else []
        out |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_terms():
    for text in (None, "", " -_", "It's É_x² 10,5\xa0a b\x7fc🙂D"):
        names, counts = ball_search.count_terms(text)
        assert dict(zip(names, counts)) == Counter(terms(text))


def test_search_equals_scoring_everything(spark):
    draw = random.Random(2)
    common = ["the", "of", "a"]
    text = lambda n, topic: " ".join(draw.choice(common + [f"{topic}{draw.randrange(60)}"] * 3) for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60), "abc"[i % 3])) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, "!"), (2003, "The " * 30_000)]
    items = [(i, text(15, "abc"[i % 3])) for i in range(30)] + [(50, None), (51, "unknown"), (52, docs[5][1]), (53, "the")]
    schema = "string, extra int"
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id long, text " + schema).repartition(4)
    q = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text " + schema)
    for shard, block in ((10_000, 10_000), (200, 9)):
        got = ball_search.ranked_search(d, q, 10, shard_docs=shard, block_queries=block).collect()
        assert {tuple(r) for r in got} == plain_search(docs, items, 10) and len(got) == len({(r[0], r[1]) for r in got})


def test_subtrees_are_pruned_and_bounds_hold():
    draw = np.random.default_rng(3)
    rows = [np.sort(draw.choice(np.arange(40) + 40 * (i % 8), 12, replace=False)) for i in range(2000)]
    values = draw.integers(1, 10**6, (2000, 12))
    tree = ball_search.BallTree(np.arange(2000), np.full(2000, 12), np.concatenate(rows), values.ravel(), 320)
    dense = np.zeros((2000, 320), np.int64)
    for i, r in enumerate(rows):
        dense[i, r] = values[i]
    for i in range(8):
        query, weights = rows[i], draw.integers(1, 10**4, 12)
        scores = dense[:, query] @ weights
        best, scored = tree.search(query, weights, 5)
        assert best == [(int(scores[j]), int(j)) for j in np.lexsort((np.arange(2000), -scores))[:5]]
        assert scored < 400
        bounds = tree.bounds(query, weights)
        for node, (ids, *_) in tree.leaves.items():
            assert bounds[node] >= scores[ids].max()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "A"), (7, "b"), (None, "a")], "item_id long, text string")
    got = ball_search.ranked_search(docs, items).orderBy("rank").collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [(7, 1, 1), (7, 2, 1), (7, 3, 2)]
    assert ball_search.ranked_search(docs.limit(0), items).count() == 0
    assert ball_search.ranked_search(docs, items.limit(0)).count() == 0

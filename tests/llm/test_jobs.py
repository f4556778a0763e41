"""The corpus jobs on whole tables, odd rows included, against plain versions of what they promise."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from test_ball_search import plain_search
from test_text_operators import plain_fingerprint
from test_vector_codes import plain_codes

from binwise.llm import jobs


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request):
    root = os.environ.get("TEST_DATA_DIR")
    if not root or not os.path.isdir(path := os.path.join(root, request.param)):
        pytest.skip("no tables")
    return path


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def whole_vectors(folder):
    """(id, label, whole numbers) of complete vectors by id."""
    rows = [(i, None if pd.isna(label) else label, np.floor(256 * np.asarray(v, float)).astype(int))
            for i, v, label in table(folder, "embeddings")[["vec_id", "embedding", "label"]].itertuples(index=False)
            if v is not None and np.isfinite(np.asarray(v, float)).all()]
    return sorted(rows, key=lambda r: r[0])


def test_nearest_vectors(spark, folder):
    rows = whole_vectors(folder)
    ids, vectors = np.array([r[0] for r in rows]), np.stack([r[2] for r in rows])
    want = set()
    for at in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[at]
        best = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        want |= {(ids[at], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)}
    got = jobs.nearest_vectors(spark, folder).select("query_id", "rank", "vec_id", "score").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_compressed_vectors(spark, folder):
    rows = whole_vectors(folder)
    codes, errors, books = plain_codes(np.stack([r[2] for r in rows]), 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    by_label = defaultdict(int)
    for (_, label, _), error in zip(rows, errors.sum(axis=1)):
        by_label[label] += error
    want = {(i, "".join(f"{c:02x}" for c in code), error.sum(), by_label[label], digest)
            for (i, label, _), code, error in zip(rows, codes, errors)}
    got = jobs.compressed_vectors(spark, folder).select("vec_id", "code", "error", "label_error", "codebooks_sha256").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_documents_for_items(spark, folder):
    docs, items = (list(table(folder, name)[[key, "text"]].itertuples(index=False, name=None))
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    got = jobs.documents_for_items(spark, folder).select("item_id", "rank", "doc_id", "score").collect()
    assert {tuple(r) for r in got} == plain_search(docs, items, 10)


def test_near_duplicate_groups(spark, folder):
    docs = table(folder, "documents")
    prints = {i: plain_fingerprint(t, 4) for i, t in zip(docs["doc_id"], docs["text"])}
    values = np.array(list(prints.values()), np.uint64)
    group = dict.fromkeys(prints)
    for start in sorted(prints):
        if group[start] is None:
            group[start], waiting = start, [start]
            while waiting:
                close = np.bitwise_count(values ^ np.uint64(prints[waiting.pop()])) <= 4
                for i in np.array(list(prints))[close].tolist():
                    if group[i] is None:
                        group[i] = start
                        waiting.append(i)
    got = jobs.near_duplicate_groups(spark, folder).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}


def test_multilingual_round_trip(spark, folder):
    tiktoken = pytest.importorskip("tiktoken")
    from test_prefix_bpe import library_encoder
    coder, docs = library_encoder(tiktoken), table(folder, "documents")
    want = set()
    for i, text in zip(docs["doc_id"], docs["text"]):
        ids = coder.encode_ordinary(text or "")
        want.add((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = jobs.multilingual_round_trip(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert len(got) == len(docs) and {tuple(r) for r in got} == want

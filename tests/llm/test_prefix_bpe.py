"""The prefix encoder against the library that defines the rank files."""

from __future__ import annotations

import base64
import hashlib
import random
import unicodedata

import numpy as np
import pytest

from binwise.llm import prefix_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "aa", "the", " ", "  ", "\n", "é", "<|endoftext|>", "1", "½", "'s", "x" * 50, "\x1c", "\xa0", "🙂", "==",
         "\t", "猫", "हिन्दी", " ", "ab", "aba"]


@pytest.fixture(scope="module")
def ours():
    return prefix_bpe.RankBpe(prefix_bpe.read_ranks())


def library_encoder(tiktoken):
    ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, prefix_bpe.read_ranks().splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def theirs():
    return library_encoder(pytest.importorskip("tiktoken"))


def random_text(draw, n):
    return "".join(draw.choice(PARTS) for _ in range(draw.randrange(n)))


def test_encoder_equals_the_library(ours, theirs):
    draw = random.Random(3)
    texts = ["", "the " * 5000, "a" * 3000, *(random_text(draw, 40) for _ in range(1500))]
    for text in texts:
        ids = theirs.encode_ordinary(text)
        assert ours.encode(text) == ids
        assert ours.decode(np.array(ids)) == text.encode()


def test_every_character_is_split_alike(ours, theirs):
    # Characters that are newer than Python's own table may count as letters in one library and not in the other.
    points = [c for c in map(chr, range(1, 0x32000)) if unicodedata.category(c) not in ("Cn", "Cs")]
    for start in range(0, len(points), 50):
        text = "".join(f"a{c}a 1{c}1 .{c}. {c} " for c in points[start:start + 50])
        assert ours.encode(text) == theirs.encode_ordinary(text), start


def test_appending_and_replacing_bytes(ours):
    draw = random.Random(4)
    for _ in range(300):
        text = bytearray(draw.choices(b"abeht n", k=draw.randrange(200)))
        table = prefix_bpe.PrefixTable(ours)
        for at in range(0, len(text), 17):
            table.append(bytes(text[at:at + 17]))
        a, b = sorted(draw.choices(range(len(text) + 1), k=2))
        b, new = min(b, a + 5), bytes(draw.choices(b"abeht", k=draw.randrange(4)))
        table.replace(a, b, new)
        text[a:b] = new
        whole = prefix_bpe.PrefixTable(ours)
        whole.append(bytes(text))
        assert (table.text, table.last, table.tokens()) == (whole.text, whole.last, whole.tokens())


def test_tokens_near_a_change(ours):
    draw = random.Random(5)
    for _ in range(1500):
        old = random_text(draw, 30)
        a, b = sorted(draw.choices(range(len(old) + 1), k=2))
        new = old[:a] + random_text(draw, 4) + old[draw.choice([a, b]):]
        assert ours.reencode(old, np.array(ours.encode(old), np.int64), new).tolist() == ours.encode(new)


def test_odd_rows(spark):
    ranks = prefix_bpe.read_ranks()
    docs = spark.createDataFrame([(1, "née\n", 5), (1, "née\n", 5), (2, "", None), (3, None, 1)],
                                 "doc_id long, text string, n_tokens int")
    rows = prefix_bpe.round_trip(docs, ranks).collect()
    assert len(rows) == 4
    for r in rows:
        assert r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
        assert (r["n_tokens"] == 0) == (not r["text"])
    assert prefix_bpe.round_trip(docs.limit(0), ranks).count() == 0


def test_updated_documents(spark, ours):
    ranks = prefix_bpe.read_ranks()
    rows = [(1, "one two three"), (2, None), (3, ""), (4, "four")]
    old = prefix_bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, old_text string"), ranks, "old_text")
    new = spark.createDataFrame([(1, "one 2 three"), (2, "new"), (3, None), (4, "fours")], "doc_id long, text string")
    found = prefix_bpe.update_encodings(old.join(new, "doc_id"), ranks)
    assert {r["text"]: r["token_ids"] for r in found.collect()} == {
        t: ours.encode(t or "") for t in ("one 2 three", "new", None, "fours")}

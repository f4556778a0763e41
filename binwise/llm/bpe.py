"""Byte-level BPE encoding in linear time, and decoding by an offset table.

Merging pairs by rank costs more than linear time in the length of a piece.
This encoder finds the same tokens from the left instead:

* one Aho-Corasick pass over a piece gives the longest token that starts at
  each position;
* two neighbouring tokens can stand side by side in a merged sequence only if
  merging their joined bytes gives back exactly these two.  That is read from
  the ranks of the merges along their touching edges and kept in a table of
  pairs;
* a token that fits neither its left neighbour nor any continuation gives way to
  the next shorter token, and then to another left neighbour.  A position that
  failed once is never tried again, so the work stays linear.

Decoding copies each token's bytes from one buffer at the token's offset.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterable

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from binwise.llm.arrow import add_text_columns

#: Where a piece of text ends: contractions, words, numbers, other signs, white space.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encoded pieces that one worker remembers, and the longest piece it remembers.
KEPT_PIECES, KEPT_LENGTH = 300_000, 40
#: Tokens decoded at once.
DECODE_TOKENS = 1_000_000


def byte_of_sign() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in visible)
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes and decodes with the vocabulary of a ``tokenizer.json`` text."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        signs = byte_of_sign()
        vocab = {bytes(signs[c] for c in word).decode("latin-1"): i
                 for word, i in spec["model"]["vocab"].items() if all(c in signs for c in word)}
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *added.values()], default=-1) + 1
        words = [b""] * size
        for word, i in vocab.items():
            words[i] = word.encode("latin-1")
        for word, i in added.items():
            words[i] = word.encode()
        self.added = added
        self.split_added = (regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")")
                            if added else None)
        # The merge that makes each token: its rank (-1: a single byte) and its two parts.
        self.rank, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.pair_rank: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            parts = merge.split(" ") if isinstance(merge, str) else merge
            a, b = (bytes(signs[c] for c in part).decode("latin-1") for part in parts)
            self.pair_rank[vocab[a], vocab[b]] = rank
            made = vocab[a + b]
            if self.rank[made] < 0:
                self.rank[made], self.left[made], self.right[made] = rank, vocab[a], vocab[b]
        # Only tokens that merging can reach take part in the search.
        usable = {w: i for w, i in vocab.items() if len(w) == 1 or self.rank[i] >= 0}
        self.length = list(map(len, words))
        self.shorter = [next((usable[w[:n]] for n in range(len(w) - 1, 0, -1) if w[:n] in usable), -1)
                        for w in (x.decode("latin-1") for x in words)]
        self.finder = ahocorasick.Automaton()
        for word, i in usable.items():
            self.finder.add_word(word, i)
        self.finder.make_automaton()
        self.fits = functools.lru_cache(maxsize=1 << 18)(self._fits)
        self.pieces = _Remembered(self._encode_piece)
        self.find_pieces = regex.compile(PIECES).findall
        self.bytes = np.frombuffer(b"".join(words), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum(self.length))).astype(np.int64)

    def _fits(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` together gives ``a`` and ``b``.

        Goes back in time: takes the later of the two tokens apart and looks
        at the parts that touch.  A merge across the border that was due
        earlier would have come first.  Equal ranks go from left to right.
        """
        due = len(self.pair_rank)
        while True:
            if self.pair_rank.get((a, b), due) < due:
                return False
            if self.rank[a] > self.rank[b]:
                due, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                due, b = self.rank[b] + 1, self.left[b]
            else:
                return True

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "replace").decode("latin-1")
        longest = [0] * len(text)
        for end, token in self.finder.iter(text):
            longest[end + 1 - self.length[token]] = token  # later ends are longer
        tokens: list[int] = []
        failed: set[int] = set()
        at, token, end = 0, longest[0], len(text)
        while at < end:
            after = at + self.length[token]
            if after not in failed and (not tokens or self.fits(tokens[-1], token)):
                tokens.append(token)
                at = after
                token = longest[at] if at < end else -1
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:
                failed.add(at)
                token = tokens.pop()
                at -= self.length[token]
        return np.array(tokens, "<u4").tobytes()

    def encode_bytes(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.split_added is None:
            return b"".join(map(self.pieces.__getitem__, self.find_pieces(text)))
        out = []
        for i, part in enumerate(self.split_added.split(text)):
            if i % 2:
                out.append(np.array([self.added[part]], "<u4").tobytes())
            elif part:
                out.extend(map(self.pieces.__getitem__, self.find_pieces(part)))
        return b"".join(out)

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    def decode(self, ids: Iterable[int] | np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters."""
        ids = np.asarray(ids, np.int64)
        parts = []
        for start in range(0, len(ids), DECODE_TOKENS):
            some = ids[start:start + DECODE_TOKENS]
            first, size = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            before = np.cumsum(size) - size
            at = np.repeat(first - before, size) + np.arange(size.sum())
            parts.append(self.bytes[at].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class _Remembered(dict):
    """Encoded pieces by text; starts anew when it is full."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece)
        if len(piece) <= KEPT_LENGTH:
            if len(self) >= KEPT_PIECES:
                self.clear()
            self[piece] = ids
        return ids


@functools.lru_cache(maxsize=2)
def _loaded(spec: str) -> ByteBpe:
    return ByteBpe(spec)


def read_tokenizer(path: str | None = None) -> str:
    """The text of a tokenizer file, by default the byte-level one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer: str, text_col: str = "text",
                     ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text as an array of int.

    ``tokenizer`` is the text of a ``tokenizer.json`` file.  A null text counts
    as empty and has no tokens.  Other columns and repeated rows stay.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        bpe = _loaded(spec.value)
        return lambda texts: [[np.frombuffer(bpe.encode_bytes(t or ""), "<i4") for t in texts]]

    return add_text_columns(docs, text_col, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], make)


def decode_documents(docs: DataFrame, tokenizer: str, ids_col: str = "token_ids",
                     text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text of their token ids; null ids give an empty text."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        bpe = _loaded(spec.value)
        return lambda rows: [[bpe.decode(ids or []) for ids in rows]]

    return add_text_columns(docs, ids_col, [T.StructField(text_col, T.StringType())], make)


def round_trip(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a record of each text's way through the tokenizer and back.

    New columns: n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded text in UTF-8).  Comparing the last
    with the hash of the text shows whether anything was lost.  A null text counts as
    empty.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def make():
        bpe = _loaded(spec.value)

        def record(texts):
            ids = [bpe.encode_bytes(t or "") for t in texts]
            decoded = (bpe.decode(np.frombuffer(x, "<u4")) for x in ids)
            return [[len(x) // 4 for x in ids], list(map(digest, ids)), [digest(t.encode()) for t in decoded]]
        return record

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return add_text_columns(docs, text_col, fields, make)

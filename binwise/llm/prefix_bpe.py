"""Byte-level BPE from ranks by dynamic programming over prefixes.

Merging is deterministic, so the tokens of any beginning of a piece of text end in one
certain token.  Storing that *last token* for every prefix is enough to encode:

* the last token of a prefix is the one token that ends there and can stand behind the
  last token of what is left when it is cut off.  There is always exactly one;
* the tokens of the piece are read from its end, one last token after the other;
* more bytes at the end leave all earlier entries as they are, so text can be appended
  without encoding anything again;
* behind a change the entries soon agree with the old ones.  Once they have agreed over
  the length of the longest token, all later entries are the old ones.

Text is cut into pieces by a pattern first, and a piece always ends where white space
begins.  So a changed document needs new tokens only between two such places around its
change (`reencode`).
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.llm.arrow import add_text_columns, free_name
from binwise.llm.bpe import PIECES

#: A place where a piece ends whatever follows: white space behind another character.
BORDER = r"(?<=\P{White_Space})(?=\p{White_Space})"
FIRST_BORDER, LAST_BORDER = regex.compile(BORDER), regex.compile("(?r)" + BORDER)
#: Encoded pieces that one worker remembers, and the longest piece it remembers.
KEPT_PIECES, KEPT_LENGTH = 300_000, 40
#: Tokens decoded at once.
DECODE_TOKENS = 1_000_000


class RankBpe:
    """The tokens of a rank file: a line for each token, its bytes in base 64 and its rank."""

    def __init__(self, ranks: str):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        self.ranks = {base64.b64decode(word).decode("latin-1"): int(rank) for word, rank in pairs}
        size = max(self.ranks.values(), default=-1) + 1
        self.words = [""] * size
        for word, rank in self.ranks.items():
            self.words[rank] = word
        self.length = list(map(len, self.words))
        self.longest = max(self.length, default=0)
        # The two tokens whose merge makes each longer token.
        self.halves = {rank: self._halves(word, rank) for word, rank in self.ranks.items() if len(word) > 1}
        self.endings = ahocorasick.Automaton()
        for word, rank in self.ranks.items():
            self.endings.add_word(word, rank)
        self.endings.make_automaton()
        self.can_follow = functools.lru_cache(maxsize=1 << 18)(self._can_follow)
        self.bytes = np.frombuffer("".join(self.words).encode("latin-1"), np.uint8)
        self.offsets = np.concatenate(([0], np.cumsum(self.length))).astype(np.int64)
        self.find_pieces = regex.compile(PIECES).findall
        self.known: dict[str, bytes] = {}

    def _halves(self, word: str, rank: int) -> tuple[int, int]:
        parts = list(word)
        while len(parts) > 2:
            lowest, at = min((self.ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if lowest >= rank:
                raise ValueError(f"Token {rank} can't be made by merging two tokens of lower rank.")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens ends with just these two.

        It does unless, at some moment, the parts that touch had a merge due before the
        next merge of either.  The moments are visited from the last one backwards.  Of
        equal ranks the merge further left comes first.
        """
        due = len(self.words)
        while self.ranks.get(self.words[left] + self.words[right], due) >= due:
            made_left = left if left in self.halves else -1
            made_right = right if right in self.halves else -1
            if made_left > made_right:
                due, left = made_left, self.halves[left][1]
            elif made_right >= 0:
                due, right = made_right + 1, self.halves[right][0]
            else:
                return True
        return False

    def _piece(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            table = PrefixTable(self)
            table.append(piece.encode("utf-8", "replace"))
            found = np.array(table.tokens(), "<u4").tobytes()
            if len(piece) <= KEPT_LENGTH:
                if len(self.known) >= KEPT_PIECES:
                    self.known.clear()
                self.known[piece] = found
        return found

    def encode_bytes(self, text: str) -> bytes:
        """The token ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._piece, self.find_pieces(text)))

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_bytes(text), "<u4").tolist()

    def reencode(self, old: str, ids: np.ndarray, new: str) -> np.ndarray:
        """The tokens of ``new``, given the tokens ``ids`` of ``old``.

        Only the text between the nearest borders around the change is encoded.
        """
        a, b = (np.frombuffer(t.encode("utf-32-le", "replace"), "<u4") for t in (old, new))
        size = min(len(a), len(b))
        before = _equal(a[:size], b[:size])
        after = _equal(a[len(a) - size + before:][::-1], b[len(b) - size + before:][::-1])
        first = LAST_BORDER.search(old, 0, before)
        start = first.start() if first else 0
        last = FIRST_BORDER.search(old, len(old) - after + 1) if after else None
        end = last.start() if last else len(old)
        ends = np.cumsum(self.offsets[ids + 1] - self.offsets[ids])
        kept = np.searchsorted(ends, len(old[:start].encode("utf-8", "replace")), "right")
        rest = np.searchsorted(ends, len(old[:end].encode("utf-8", "replace")), "right")
        middle = self.encode_bytes(new[start:len(new) - (len(old) - end)])
        return np.concatenate((ids[:kept], np.frombuffer(middle, "<u4").astype(np.int64), ids[rest:]))

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, copied from one buffer."""
        parts = []
        for start in range(0, len(ids), DECODE_TOKENS):
            some = np.asarray(ids[start:start + DECODE_TOKENS], np.int64)
            first, size = self.offsets[some], self.offsets[some + 1] - self.offsets[some]
            at = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
            parts.append(self.bytes[at].tobytes())
        return b"".join(parts)


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many values are equal from the start on."""
    other = a != b
    return int(other.argmax()) if other.any() else len(a)


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, bpe: RankBpe):
        self.bpe, self.text, self.last = bpe, "", []

    def append(self, more: bytes) -> None:
        last, length, can_follow = self.last, self.bpe.length, self.bpe.can_follow
        start = max(0, len(last) - self.bpe.longest + 1)
        self.text += more.decode("latin-1")
        for end, token in self.bpe.endings.iter(self.text, start):
            if end == len(last):
                at = end - length[token]
                if at < 0 or can_follow(last[at], token):
                    last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in the place of the bytes from ``start`` to ``end``."""
        text, last, longest = self.text, self.last, self.bpe.longest
        self.text, self.last = text[:start], last[:start]
        self.append(new)
        at = end
        while at < len(text):
            before, at = at, min(len(text), at + longest)
            self.append(text[before:at].encode("latin-1"))
            if self.last[-longest:] == last[before:at] and at - before == longest:
                self.text += text[at:]
                self.last += last[at:]
                break

    def tokens(self) -> list[int]:
        found, at = [], len(self.last)
        while at:
            found.append(self.last[at - 1])
            at -= self.bpe.length[found[-1]]
        return found[::-1]


@functools.lru_cache(maxsize=2)
def _loaded(ranks: str) -> RankBpe:
    return RankBpe(ranks)


def read_ranks(path: str | None = None) -> str:
    """The text of a rank file, by default the multilingual one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as f:
        return f.read()


def encode_documents(docs: DataFrame, ranks: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of every whole text as an array of int.

    A null text counts as empty and has no tokens.  Other columns and repeated rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def make():
        bpe = _loaded(shared.value)
        return lambda texts: [[np.frombuffer(bpe.encode_bytes(t or ""), "<i4") for t in texts]]

    return add_text_columns(docs, text_col, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], make)


def update_encodings(docs: DataFrame, ranks: str, text_col: str = "text", old_text_col: str = "old_text",
                     ids_col: str = "token_ids") -> DataFrame:
    """``docs`` whose ``ids_col``, the tokens of the old text, becomes that of the present text.

    Only the surroundings of a change are encoded.  A row with a null old text or null
    ids is encoded whole; a null present text has no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    both = free_name(docs, "versions")

    def make():
        bpe = _loaded(shared.value)

        def update(row):
            new = row["new"] or ""
            if row["old"] is None or row["ids"] is None:
                return bpe.encode(new)
            return bpe.reencode(row["old"], np.array(row["ids"], np.int64), new)
        return lambda rows: [list(map(update, rows))]

    versions = docs.withColumn(both, F.struct(F.col(old_text_col).alias("old"), F.col(ids_col).alias("ids"),
                                              F.col(text_col).alias("new")))
    return add_text_columns(versions, both, [T.StructField(ids_col, T.ArrayType(T.IntegerType()))], make).drop(both)


def round_trip(docs: DataFrame, ranks: str, text_col: str = "text") -> DataFrame:
    """``docs`` with a record of each text's way into tokens and back.

    New columns: n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (of the decoded bytes).  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    digest = lambda data: hashlib.sha256(data).hexdigest()

    def make():
        bpe = _loaded(shared.value)

        def record(texts):
            ids = [bpe.encode_bytes(t or "") for t in texts]
            decoded = (bpe.decode(np.frombuffer(x, "<u4")) for x in ids)
            return [[len(x) // 4 for x in ids], list(map(digest, ids)), list(map(digest, decoded))]
        return record

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]
    return add_text_columns(docs, text_col, fields, make)

"""A quality score for documents from random-indexing word vectors and a small network.

Every word has a fixed random index vector with a few entries of 1 and -1.  The vector
of a word is the mean of the index vectors around all its occurrences in the corpus, so
words used alike get alike vectors, without a matrix of all pairs of words.  Words are
runs of letters, of digits or of other signs, hashed into a fixed number of buckets;
that keeps the table of vectors small whatever the size of the corpus.

A document is the mean of its word vectors.  A network with one hidden layer turns that
into a probability, and a temperature fitted on rows kept out of its training makes the
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.llm.arrow import add_text_columns

BUCKETS, SIZE, ENTRIES, AROUND = 1 << 13, 32, 2, 2
#: Bytes hashed together; longer texts are taken in pieces of this size.
PIECE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_KINDS = np.array([0 if b <= 32 else 1 if chr(b).isalpha() or b >= 128 else 2 if 48 <= b < 58 else 3
                   for b in range(256)], np.uint8)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = int(_FACTOR)
    steps = np.full((2, n), 1, np.uint64)
    steps[0, 1:], steps[1, 1:] = base, pow(base, -1, 1 << 64)
    return np.multiply.accumulate(steps[0]), np.multiply.accumulate(steps[1])


class WordHasher:
    """Finds the words of many texts at once and gives each its bucket."""

    def __init__(self):
        self.up, self.down = _powers(PIECE + 1)
        random = np.random.default_rng(5)
        self.places = random.integers(0, SIZE, (BUCKETS, ENTRIES))
        self.signs = random.choice((-1.0, 1.0), (BUCKETS, ENTRIES))

    def pieces(self, texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(number of the text, bucket) for all words, in order, a piece at a time."""
        parts, numbers, size = [], [], 0
        for number, text in enumerate(texts):
            data = (text or "").encode("utf-8", "replace")
            for start in range(0, len(data), PIECE - 1):
                part = data[start:start + PIECE - 1] + b" "
                if size + len(part) > PIECE:
                    yield self._words(parts, numbers)
                    parts, numbers, size = [], [], 0
                parts.append(part)
                numbers.append(number)
                size += len(part)
        if parts:
            yield self._words(parts, numbers)

    def _words(self, parts: list[bytes], numbers: list[int]) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(b"".join(parts), np.uint8)
        kinds = _KINDS[data]
        starts = np.flatnonzero(np.diff(kinds, prepend=0))
        ends = np.append(starts[1:], len(data))
        word = kinds[starts] > 0
        starts, ends = starts[word], ends[word]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.up[:len(data)])))
        hashes = (sums[ends] - sums[starts]) * self.down[starts] * _FACTOR
        owner = np.searchsorted(np.cumsum([len(p) for p in parts]), starts, side="right")
        return np.asarray(numbers)[owner], (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)

    def contexts(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Sums of the index vectors around each bucket's words, and how many there were."""
        sums, counts = np.zeros(BUCKETS * SIZE), np.zeros(BUCKETS)
        for owner, word in self.pieces(texts):
            for apart in range(1, AROUND + 1):
                same = owner[apart:] == owner[:-apart]
                left, right = word[:-apart][same], word[apart:][same]
                for a, b in ((left, right), (right, left)):
                    counts += np.bincount(a, minlength=BUCKETS)
                    for k in range(ENTRIES):
                        sums += np.bincount(a * SIZE + self.places[b, k], self.signs[b, k], BUCKETS * SIZE)
        return sums.reshape(BUCKETS, SIZE), counts

    def pool(self, texts: Sequence[str | None], vectors: np.ndarray) -> np.ndarray:
        """The mean word vector of each text; zeros without a word."""
        sums, counts = np.zeros((len(texts), vectors.shape[1])), np.zeros(len(texts))
        for owner, word in self.pieces(texts):
            if len(word):
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                sums[owner[first]] += np.add.reduceat(vectors[word], first, axis=0)
                counts += np.bincount(owner, minlength=len(texts))
        return sums / np.maximum(counts, 1)[:, None]


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """The vector of every bucket, from all words of all texts."""
    names = ["bucket", "n", *(f"c{i}" for i in range(SIZE))]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, sums, counts = WordHasher(), np.zeros((BUCKETS, SIZE)), np.zeros(BUCKETS)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                more = hasher.contexts(batch.column(0).slice(start, 1000).to_pylist())
                sums += more[0]
                counts += more[1]
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (used, counts[used], *sums[used].T)], names)

    parts = docs.select(text_col).mapInArrow(gather, ", ".join(f"{n} long" for n in names))
    total = parts.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names[1:]]).toPandas()
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[total["bucket"]] = total[names[2:]].to_numpy() / total["n"].to_numpy()[:, None]
    return vectors


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    hidden: tuple[np.ndarray, np.ndarray]
    output: tuple[np.ndarray, float]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh((features - self.center) / self.scale @ self.hidden[0] + self.hidden[1])
        return inner @ self.output[0] + self.output[1]

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(features) / self.temperature, -30, 30)))


def _loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, logits) - labels * logits))


def train_quality(features: np.ndarray, labels: np.ndarray, width: int = 16, rounds: int = 60,
                  batch: int = 128, rate: float = 0.01, decay: float = 1e-4, seed: int = 0) -> QualityModel:
    """Fits the network on four fifths of the rows and the temperature on the others."""
    random = np.random.default_rng(seed)
    size = features.shape[1]
    center = features.mean(axis=0) if len(features) else np.zeros(size)
    scale = features.std(axis=0) + 1e-9 if len(features) else np.ones(size)
    weights = [random.normal(0, size ** -0.5, (size, width)), np.zeros(width), np.zeros(width), np.zeros(1)]
    model = lambda t=1.0: QualityModel(center, scale, (weights[0], weights[1]), (weights[2], weights[3][0]), t)
    if not len(features):
        return model()
    order = random.permutation(len(features))
    apart = order[:len(order) // 5]
    used = order[len(apart):]
    x, y = (features - center) / scale, labels.astype(float)
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    steps = rounds * -(-len(used) // batch)
    for _ in range(rounds):
        random.shuffle(used)
        for start in range(0, len(used), batch):
            rows, step = used[start:start + batch], step + 1
            inner = np.tanh(x[rows] @ weights[0] + weights[1])
            error = (1 / (1 + np.exp(-(inner @ weights[2] + weights[3]))) - y[rows]) / len(rows)
            back = error[:, None] * weights[2] * (1 - inner ** 2)
            slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ error, error.sum(keepdims=True)]
            for w, g, m, s in zip(weights, slopes, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8) + decay * w)
    logits = model().logits(features[apart])
    choices = np.geomspace(0.25, 8, 61)
    return model(float(choices[np.argmin([_loss(logits / t, y[apart]) for t in choices])]) if len(apart) else 1.0)


def add_features(docs: DataFrame, vectors: np.ndarray, text_col: str = "text", out_col: str = "features") -> DataFrame:
    """``docs`` with the mean word vector of every whole text."""
    sent = docs.sparkSession.sparkContext.broadcast(vectors)

    def make():
        hasher = WordHasher()
        return lambda texts: [list(hasher.pool(texts, sent.value))]

    return add_text_columns(docs, text_col, [T.StructField(out_col, T.ArrayType(T.DoubleType()))], make)


def fit_quality_model(labelled: DataFrame, label_col: str = "label", features_col: str = "features",
                      id_col: str = "doc_id", most_rows: int = 20_000, **training) -> QualityModel:
    """Trains on about ``most_rows`` labelled rows, or all if they are fewer, chosen by a hash of their id.

    Labels other than 0 and 1 and null labels are left out.  Without any row every
    score is 0.5.
    """
    rows = (labelled.where(F.col(label_col).isin(0, 1) & F.col(features_col).isNotNull())
            .select(features_col, label_col, F.xxhash64(id_col, F.lit(9)).alias("order")))
    share = most_rows / max(1, rows.count())
    if share < 1:
        rows = rows.where(F.abs(F.col("order") / 2.0**63) < share)
    rows = rows.toPandas().sort_values("order", kind="stable")
    features = np.stack(rows[features_col].to_numpy()) if len(rows) else np.zeros((0, SIZE))
    return train_quality(features, rows[label_col].to_numpy(), **training)


def add_scores(docs: DataFrame, model: QualityModel, features_col: str = "features", out_col: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1."""
    def score(features: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(features.to_numpy())))

    return docs.withColumn(out_col, F.pandas_udf(score, T.DoubleType())(features_col))

"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of a text's UTF-8 bytes from both ends and gives every
position a probability for each language; a document's probabilities are the
means over all its positions.  It is written in numpy and trained by
backpropagation through time.

Windows lie side by side as columns, so one step of the network handles the same
position of all of them at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from binwise.llm.arrow import add_text_columns

#: The answer for texts without a letter, or when no language was learned.
UNDETERMINED = "und"
HAS_LETTER = regex.compile(r"\p{L}")
#: Bytes in a window, and windows that pass through the network together.
WINDOW, TOGETHER = 64, 1024
PAD = 0


@dataclass
class LanguageModel:
    """``inputs`` and ``state`` hold the gates (reset, update, candidate) of each direction."""

    languages: list[str]
    inputs: np.ndarray   # 2 x 3H x 256
    state: np.ndarray    # 2 x 3H x H
    output: np.ndarray   # 2 x L x H
    bias: np.ndarray     # L x 1


def _gates(inputs: np.ndarray, state: np.ndarray, codes: np.ndarray, h: np.ndarray):
    size = len(h)
    x = np.take(inputs, codes, axis=1)
    u = state @ h
    gates = x[:2 * size]
    gates += u[:2 * size]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate = gates[:size] * u[2 * size:]
    candidate += x[2 * size:]
    np.tanh(candidate, out=candidate)
    return gates[:size], gates[size:], candidate, u[2 * size:]


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Over the second last axis."""
    scores = np.exp(scores - scores.max(axis=-2, keepdims=True))
    scores /= scores.sum(axis=-2, keepdims=True)
    return scores


def label_positions(model: LanguageModel, codes: np.ndarray) -> np.ndarray:
    """Probabilities (position x language x window) for ``codes`` (position x window)."""
    steps, width = codes.shape
    scores = np.empty((steps, len(model.languages), width), np.float32)
    scores[:] = model.bias
    for way in (0, 1):
        h = np.zeros((model.state.shape[2], width), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            _, z, c, _ = _gates(model.inputs[way], model.state[way], codes[t], h)
            h -= c
            h *= z
            h += c
            scores[t] += model.output[way] @ h
    return _softmax(scores)


def windows_of(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in padded windows (window x byte), and each text's number of windows."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    flat = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist()))
    return np.frombuffer(flat, np.uint8).reshape(-1, WINDOW), counts


def predict(model: LanguageModel, texts: Sequence[str | None]) -> tuple[list[str], list[float]]:
    """The language and its probability for every whole text."""
    found = [UNDETERMINED] * len(texts), [0.0] * len(texts)
    asked = [i for i, t in enumerate(texts) if model.languages and t and HAS_LETTER.search(t)]
    data = [texts[i].encode("utf-8", "replace") for i in asked]
    windows, counts = windows_of(data)
    pooled = np.zeros((len(windows), len(model.languages)))
    for start in range(0, len(windows), TOGETHER):
        codes = np.ascontiguousarray(windows[start:start + TOGETHER].T)
        labels = label_positions(model, codes)
        labels *= (codes != PAD)[:, None, :]
        pooled[start:start + TOGETHER] = labels.sum(axis=0).T
    if asked:
        totals = np.add.reduceat(pooled, np.cumsum(counts) - counts, axis=0)
        totals /= np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
        for i, row in zip(asked, totals):
            best = int(row.argmax())
            found[0][i], found[1][i] = model.languages[best], min(1.0, float(row[best]))
    return found


def train(texts: Sequence[str], labels: Sequence[str], hidden: int = 8, steps: int = 300,
          batch: int = 256, rate: float = 0.02, seed: int = 0) -> LanguageModel:
    """Fits the network to labelled texts by Adam steps on random batches of windows."""
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    windows, counts = windows_of([t.encode("utf-8", "replace") for t in texts])
    truth = np.repeat([languages.index(x) for x in labels], counts) if len(labels) else np.zeros(0, int)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, draw(2, 3 * hidden, 256), draw(2, 3 * hidden, hidden),
                          draw(2, len(languages), hidden), np.zeros((len(languages), 1), np.float32))
    if len(languages) < 2 or not len(windows):
        return model
    # Each language is drawn equally often, however many windows it has.
    by_language = [np.flatnonzero(truth == k) for k in range(len(languages))]
    by_language = [x for x in by_language if len(x)]
    weights = [model.inputs, model.state, model.output, model.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([random.choice(x, -(-batch // len(by_language))) for x in by_language])
        slopes = _slopes(model, np.ascontiguousarray(windows[chosen].T), truth[chosen])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, s in zip(weights, slopes, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-6)
    return model


def _slopes(model: LanguageModel, codes: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross entropy over all positions that hold a byte."""
    steps, width = codes.shape
    size = model.state.shape[2]
    scores = np.empty((steps, len(model.languages), width), np.float32)
    scores[:] = model.bias
    kept = []
    for way in (0, 1):
        order = range(steps) if way == 0 else range(steps - 1, -1, -1)
        h, trace = np.zeros((size, width), np.float32), []
        for t in order:
            r, z, c, u = _gates(model.inputs[way], model.state[way], codes[t], h)
            trace.append((t, h, r, z, c, u))
            h = c + z * (h - c)
            scores[t] += model.output[way] @ h
        kept.append((trace, h))
    error = _softmax(scores)
    error[:, truth, np.arange(width)] -= 1
    error *= (codes != PAD)[:, None, :] / max(1, np.count_nonzero(codes))
    d_inputs, d_state, d_output = (np.zeros_like(w) for w in (model.inputs, model.state, model.output))
    for way, (trace, h_next) in enumerate(kept):
        dh = np.zeros((size, width), np.float32)
        dx = np.empty((3 * size, steps, width), np.float32)
        for t, h, r, z, c, u in reversed(trace):
            d_output[way] += error[t] @ h_next.T
            dh = dh + model.output[way].T @ error[t]
            dc = dh * (1 - z) * (1 - c * c)
            dz = dh * (h - c) * z * (1 - z)
            dr = dc * u * r * (1 - r)
            dx[:, t] = np.concatenate((dr, dz, dc))
            du = np.concatenate((dr, dz, dc * r))
            d_state[way] += du @ h.T
            dh, h_next = dh * z + model.state[way].T @ du, h
        flat = codes.ravel()
        for k in range(3 * size):
            d_inputs[way, k] = np.bincount(flat, dx[k].ravel(), minlength=256)
    return [d_inputs, d_state, d_output, error.sum(axis=(0, 2))[:, None]]


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", texts_per_language: int = 250, **training) -> LanguageModel:
    """Trains on a sample of labelled texts.

    About ``texts_per_language`` whole texts of each language are drawn by a hash of their
    id, so the driver's share stays the same at any size.  Rows with a null text or
    language are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    share = {r["lang"]: min(1.0, texts_per_language / r["n"])
             for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not share:
        return train([], [])
    drawn = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1_000_000)) / 1_000_000
    limit: Column = F.coalesce(*[F.when(F.col("lang") == k, F.lit(v)) for k, v in sorted(share.items())])
    sample = rows.where(drawn < limit).toPandas().sort_values(["id", "text"], kind="stable")
    return train(sample["text"].tolist(), sample["lang"].tolist(), **training)


def add_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                 lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language of every whole text and its probability.

    Null texts and texts without a letter are ``und`` with probability 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    fields = [T.StructField(lang_col, T.StringType()), T.StructField(score_col, T.DoubleType())]
    return add_text_columns(docs, text_col, fields, lambda: lambda texts: list(predict(sent.value, texts)))

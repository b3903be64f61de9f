"""Language identification from averaged embeddings of hashed byte n-grams."""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import hashed_sample, map_columns, with_carried

BUCKET_BITS = 13
NGRAMS = (2, 3, 4)
CHUNK_BYTES = 1000
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
#: ASCII letters are lower-cased and other ASCII bytes become blanks, which mark the ends of words.
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def ngram_counts(text: bytes) -> np.ndarray:
    """How often each hash bucket is hit by the byte n-grams of a text."""
    data = np.frombuffer(b" " + text.translate(_FOLD) + b" ", dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    gram = data
    for n in range(2, NGRAMS[-1] + 1):
        if len(data) < n:
            break
        gram = gram[:-1] * np.uint32(257) + data[n - 1 :]
        buckets = (gram * np.uint32(2654435769)) >> np.uint32(32 - BUCKET_BITS)
        counts += np.bincount(buckets, minlength=len(counts))
    return counts


def _averages(texts: list[bytes]) -> np.ndarray:
    counts = np.array([ngram_counts(t) for t in texts], dtype=np.float32).reshape(len(texts), -1)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket language weights (embedding times output layer), the temperature that calibrates the
    scores, and the score below which a prediction is rejected."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    least_score: float

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each whole text and its probability."""
        names, scores = [], []
        for text in texts:
            if not text or not _LETTER.search(text) or not self.languages:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            counts = ngram_counts(text.encode("utf-8", "surrogatepass"))
            logits = counts @ self.weights / max(1, counts.sum()) + self.bias
            p = _softmax(logits[None] / self.temperature)[0]
            names.append(self.languages[int(p.argmax())])
            scores.append(float(p.max()))
        return names, scores


def train(texts: list[bytes], labels: list[str], dims: int = 16, epochs: int = 12, precision: float = 0.99) -> LanguageModel:
    """Train embeddings and a linear softmax together by stochastic gradient descent.

    A fifth of the texts is held back. It sets the temperature with the best log-likelihood, and the
    lowest score at which ``precision`` of the accepted predictions are right.
    """
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels], dtype=int)
    rng = np.random.default_rng(7)
    order = rng.permutation(len(texts))
    held, fit = order[: len(order) // 5], order[len(order) // 5 :]
    embedding = rng.normal(0, 1 / dims, (1 << BUCKET_BITS, dims)).astype(np.float32)
    output = np.zeros((dims, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        fit = rng.permutation(fit)
        for batch in np.array_split(fit, max(1, len(fit) // 32)):
            x = _averages([texts[i] for i in batch]) * 30
            hidden = x @ embedding
            error = _softmax(hidden @ output + bias)
            error[np.arange(len(batch)), y[batch]] -= 1
            error *= rate / max(1, len(batch))
            step = x.T @ (error @ output.T)
            output -= hidden.T @ error
            bias -= error.sum(axis=0)
            embedding -= step
    weights = embedding @ output * 30
    logits = _averages([texts[i] for i in held]) @ weights + bias
    truth = y[held]
    grid = np.geomspace(0.05, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(held)), truth] + 1e-12).sum() for t in grid]
    temperature = float(grid[int(np.argmin(loss))]) if len(held) else 1.0
    scores = _softmax(logits / temperature)
    top, right = scores.max(axis=1), scores.argmax(axis=1) == truth
    falling = np.argsort(-top)
    good = np.flatnonzero(np.cumsum(right[falling]) >= precision * np.arange(1, len(held) + 1))
    least = float(top[falling[good[-1]]]) if len(good) else 0.0
    return LanguageModel(languages, weights, bias, temperature, least)


def fit_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_rows: int = 6000
) -> LanguageModel:
    """Train on at most ``sample_rows`` rows with a language, taken from every language in turn by a hash of the
    id, so that rare languages are learned too; each sends one random chunk of ``CHUNK_BYTES`` bytes to the driver. Without any such row, the model knows no
    language and predicts ``und``."""

    def chunk(ids, texts, langs):
        out = []
        for i, t in zip(ids.to_pylist(), texts):
            data = t.as_py().encode("utf-8", "surrogatepass")
            at = random.Random(i).randrange(max(1, len(data) - CHUNK_BYTES))
            out.append(data[at : at + CHUNK_BYTES])
        return {"id": ids, "chunk": out, "lang": langs}

    known = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")).where("lang is not null")
    sample = hashed_sample(docs, known, sample_rows, id_col, text_col, by="lang")
    rows = map_columns(sample, ["id", "text", "lang"], chunk, "id long, chunk binary, lang string").orderBy("id").limit(sample_rows).collect()
    if not rows:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0, 0.0)
    rows.sort(key=lambda r: (r.id, r.lang))
    return train([bytes(r.chunk) for r in rows], [r.lang for r in rows])


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Predict every whole text: ``(id_col, lang_pred, score, accepted)``, one row per input row.

    A null text or one without letters is ``und`` with score 0. ``accepted`` is false where the score is
    too low to trust the prediction.
    """

    def predict(ids, texts):
        names, scores = model.predict(texts.to_pylist())
        accepted = [n != UNKNOWN and s >= model.least_score for n, s in zip(names, scores)]
        return {id_col: ids, "lang_pred": names, "score": scores, "accepted": accepted}

    schema = f"`{id_col}` long, lang_pred string, score double, accepted boolean"
    return map_columns(with_carried(docs, id_col, text_col, None), ["id", "text"], predict, schema)

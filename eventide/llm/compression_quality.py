"""A text quality classifier that asks which dictionary compresses a text better."""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import hashed_sample, map_columns, with_carried

BLOCK_BYTES = 2000
LEVEL = 3
SHORT_BYTES = 100


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    """A dictionary trained on the blocks, or their plain text where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:size]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    options = {"level": LEVEL, "write_content_size": False}
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(**options)
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, **options)


def _features(texts: list[list[bytes]], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: the bytes that the good dictionary saves over the bad one, per byte of text; how short
    the text is, since a short one says little either way; and a constant."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    sizes = np.array([sum(map(len, t)) for t in texts], dtype=float)
    saved = np.array([sum(len(by_bad.compress(b)) - len(by_good.compress(b)) for b in t) for t in texts], dtype=float)
    return np.stack([saved / np.maximum(sizes, 1), SHORT_BYTES / (sizes + SHORT_BYTES), np.ones(len(texts))], axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the logistic curve that turns their difference into a score."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance, 0 to 1, that each whole text is good."""
        return _logistic(_features([_blocks(t) for t in texts], self.good, self.bad) @ np.array(self.weights))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _calibrate(features: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of the logistic curve of y over the features: Newton's method with a weak pull to zero."""
    scale = np.abs(features).mean(axis=0) + 1e-9
    x = features / scale
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _logistic(x @ w)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return tuple((w / scale).tolist())


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample_rows: int = 4000,
    blocks_per_row: int = 8,
    dictionary_bytes: int = 1 << 16,
) -> QualityModel:
    """Fit the classifier on a bounded sample of labelled documents (label 1: good, 0: bad).

    At most ``sample_rows`` labels of each kind are taken, by a hash of the id, and their documents
    send up to ``blocks_per_row`` random blocks of ``BLOCK_BYTES`` bytes each to the driver.
    Dictionaries are trained on two thirds of the documents, and the score is calibrated on the others.
    Rows without text or label are left out. If a label has no documents, every score is the share of
    good ones, or a half.
    """

    def pick(ids, texts, goods):
        blocks = []
        for i, t in zip(ids.to_pylist(), texts):
            own = _blocks(t.as_py())
            blocks.append(random.Random(i).sample(own, min(len(own), blocks_per_row)))
        return {"id": ids, "blocks": blocks, "good": goods}

    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
    rows = []
    for good in (0, 1):
        sample = hashed_sample(docs, known.where(F.col("good") == good), sample_rows, id_col, text_col)
        picked = map_columns(sample, ["id", "text", "good"], pick, "id long, blocks array<binary>, good int")
        rows += picked.orderBy("id").limit(sample_rows).collect()
    rows.sort(key=lambda r: r.id)
    picked = [[r for r in rows if r.good == g] for g in (0, 1)]
    if not all(picked):
        n_bad, n_good = map(len, picked)
        share = (n_good + 1) / (n_good + n_bad + 2)
        return QualityModel(b"", b"", (0.0, 0.0, float(np.log(share / (1 - share)))))
    bad, good = (
        _dictionary([bytes(b) for k, r in enumerate(rows) if k % 3 or len(rows) < 3 for b in r.blocks], dictionary_bytes)
        for rows in picked
    )
    rest = [r for rows in picked for k, r in enumerate(rows) if k % 3 == 0 or len(rows) < 3]
    features = _features([[bytes(b) for b in r.blocks] for r in rest], good, bad)
    return QualityModel(good, bad, _calibrate(features, np.array([r.good for r in rest], dtype=float)))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: list[str] | None = None,
) -> DataFrame:
    """Score every whole text: ``(id_col, score)``, one row per input row; null counts as empty.

    Columns named in ``carry`` are returned in a struct ``carried``.
    """
    return map_columns(
        with_carried(docs, id_col, text_col, carry),
        ["id", "text"],
        lambda ids, texts: {id_col: ids, "score": model.scores(texts.to_pylist())},
        f"`{id_col}` long, score double",
        keep=("carried",) if carry else (),
    )

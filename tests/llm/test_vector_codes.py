"""Codes and codebooks against a direct computation with every distance."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm import vector_codes as V


def _direct(rows: np.ndarray, parts: int, entries: int, rounds: int):
    """Lloyd's rounds with all distances, on rows in the order of their ids."""
    cut = rows.reshape(len(rows), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()

    def nearest():
        gaps = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        return gaps.argmin(axis=2), gaps.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        code, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                own = cut[code[:, p] == e, p]
                if len(own):
                    books[p, e] = own.sum(axis=0) // len(own)
    return *nearest(), books


def test_tree_covers_its_points():
    points = np.random.default_rng(1).integers(-40, 40, (700, 3))
    tree = V.CoverTree(points)
    assert (tree.points[tree.place] == points).all() and tree.weights.sum() == 700
    for level in tree.levels:
        for start, end, reach in level[["start", "end", "reach"]]:
            gaps = np.sqrt(((tree.points[start:end] - tree.points[start]) ** 2).sum(axis=1))
            assert gaps.max() == reach
    for above, level in zip(tree.levels, tree.levels[1:]):
        assert (above["start"][level["parent"]] <= level["start"]).all() and (level["end"] <= above["end"][level["parent"]]).all()


@pytest.mark.parametrize("spread", [3, 200])
def test_codes_equal_all_distances(spark, spread):
    rng = np.random.default_rng(2)
    rows = rng.integers(-spread, spread, (900, 8))
    rows[300:600] = rows[300]
    data = [(i, i % 3 or None, (r / V.SCALE).tolist(), "x") for i, r in enumerate(rows)]
    odd = [(-1, 0, None, "x"), (-2, 0, [None] + [1.0] * 7, "x"), (-3, 0, [float("nan")] * 8, "x"), (-4, 0, [float("inf")] * 8, "x"), (-5, 1, [], "x")]
    schema = "vec_id long, label int, embedding array<double>, v string"
    found, books = V.compress_vectors(spark.createDataFrame(data + odd, schema).repartition(4), parts=4, entries=10)
    codes, errors, want = _direct(rows, 4, 10, 2)
    assert (books == want).all()
    got = {x.vec_id: x for x in found.collect()}
    assert len(got) == 900
    assert all((got[i].code, got[i].error, got[i].label) == (c.tolist(), e, i % 3 or None) for i, (c, e) in enumerate(zip(codes, errors)))


def test_small_and_empty_tables(spark):
    schema = "vec_id long, label int, embedding array<float>"
    rows = [(5, 1, [1.0, 2.0]), (5, 1, [1.0, 2.0]), (None, None, [0.0, 2.0])]
    docs = spark.createDataFrame(rows, schema)
    found, books = V.compress_vectors(docs, parts=2)
    assert books.shape == (2, 2, 1) and found.count() == 3
    found, books = V.compress_vectors(docs.limit(0), parts=2)
    assert books.size == 0 and found.count() == 0

"""Mined negatives against a direct ranking of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives as H

SCHEMA = "vec_id long, label int, embedding array<double>, id string, tile int"


def _direct(rows: dict, anchors, k: int = 5):
    """Every mined row by sorting all scores of each anchor."""
    for a in anchors:
        if a not in rows:
            continue
        label, v = rows[a]
        ranked = sorted((-int(v @ w), i, other) for i, (other, w) in rows.items() if i != a)
        for minus, p, _ in [x for x in ranked if x[2] == label][:k]:
            fits = [(i, -s) for s, i, other in ranked if other != label and -80 * minus <= -100 * s <= -100 * minus]
            for rank, (n, score) in enumerate(fits[:k], 1):
                yield a, p, rank, n, -minus, score


@pytest.mark.parametrize("tile_rows", [150, 100_000])
def test_negatives_equal_a_direct_ranking(spark, monkeypatch, tile_rows):
    rng = np.random.default_rng(1)
    whole = rng.integers(-6, 7, (1500, 6))
    whole[500:900] = whole[500]
    rows = {i: (int(rng.integers(4)), v) for i, v in enumerate(whole)}
    data = [(i, label, (v / 256).tolist(), "x", 7) for i, (label, v) in rows.items()]
    data += data[:50]
    odd = [None, [], [float("nan")] * 6, [float("inf")] * 6, [None] + [9.0] * 5]
    data += [(9000 + i, 1, v, "x", 7) for i, v in enumerate(odd)] + [(9100, None, [9.0] * 6, "x", 7), (None, 1, [9.0] * 6, "x", 7)]
    table = spark.createDataFrame(data, SCHEMA)
    found = H.mine_hard_negatives(table, table.where(F.col("vec_id") % 100 == 0), tile_rows=tile_rows)
    want = sorted(_direct(rows, range(0, 10_000, 100)))
    assert sorted(map(tuple, found.collect())) == want and len(want) > 200


def test_deep_tree_passes_over_boxes_and_finds_the_same():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-50, 50, (H.LEAF * H.FAN * 3, 3)).astype(float)
    ids, labels = rng.permutation(len(vectors)), rng.integers(0, 2, len(vectors))
    tree = H.PackedTree(ids, labels, vectors)
    assert len(tree.low) == 3
    queries = vectors[:40]
    of, most = np.arange(40), np.full(40, 900)
    query, found, score = tree.search(queries, of, ids[:40], labels[:40], False, np.full(40, 100), most, 3)
    for q in range(40):
        s = vectors @ queries[q]
        fits = (labels != labels[q]) & (s >= 100) & (s <= 900)
        want = sorted(zip(-s[fits], ids[fits]))[:3]
        assert [(-b, a) for a, b in zip(found[query == q], score[query == q])] == want


def test_tables_without_pairs(spark):
    one = spark.createDataFrame([(100, 1, [1.0, 2.0], None, None)], SCHEMA)
    assert H.mine_hard_negatives(one, one).count() == 0
    assert H.mine_hard_negatives(one.limit(0), one).count() == 0

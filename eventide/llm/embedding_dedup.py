"""Near-duplicate vectors by sorted random projections and blockwise comparison."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import map_columns, saved
from eventide.llm.components import connected_components

#: Random projections per pass; their signs, in order, are a vector's sort key.
KEY_BITS = 32


def _usable(values: list[float | None] | None) -> np.ndarray | None:
    """The vector with length 1 in double precision, or None if it is null, empty or zero, or holds a null
    or non-finite number."""
    if not values or None in values:
        return None
    x = np.array(values, dtype=np.float64)
    top = np.abs(x).max()
    if not np.isfinite(top) or top == 0:
        return None
    x /= top
    return x / np.sqrt(x @ x)


def _group_labels(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest position reachable from each of ``size`` positions over the links a-b."""
    label = np.arange(size)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def plan_passes(rows: int, block_rows: int, threshold: float, recall: float) -> tuple[int, int]:
    """The number of passes, and how many first signs of a key make two vectors meet.

    Two vectors at an angle get equal signs from a random projection with probability 1 - angle / pi, whatever
    the other rows are. There are enough passes for a pair at ``threshold`` to meet in one of them with
    probability ``recall`` or more. Vectors at a right angle or more are no near-duplicates, and no number of
    passes finds them all, so the threshold must lie above 0.
    """
    if threshold <= 0:
        raise ValueError(f"the threshold must lie above 0, not at {threshold}")
    blocks = max(1, rows / block_rows)
    bits = min(KEY_BITS - 1, 2 + math.ceil(math.log2(blocks)))
    meet = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    if meet >= recall:
        return 1, bits
    return math.ceil(math.log(1 - recall) / math.log1p(-meet)), bits


def _compare(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Compare the vectors of two blocks of one pass, or of one block with itself.

    Each link is counted in the first pass that brings its ends together, so counts add up over passes.
    Instead of pairs, every linked vector gets its number of partners and one link into its group."""
    cell = cell.sort_values("node")
    turn, left, right = cell[["turn", "left", "right"]].iloc[0]
    x = np.frombuffer(b"".join(cell["vector"]), dtype=np.float64).reshape(len(cell), -1)
    blocks, prefixes = np.stack(cell["blocks"]), np.stack(cell["prefixes"])
    first = np.flatnonzero(blocks[:, turn] == left)
    second = np.flatnonzero(blocks[:, turn] == right)
    a, b = np.nonzero(x[first] @ x[second].T >= threshold)
    a, b = first[a], second[b]
    if left == right:
        a, b = a[a < b], b[a < b]
    for t in range(turn):
        new = (np.abs(blocks[a, t] - blocks[b, t]) > 1) & (prefixes[a, t] != prefixes[b, t])
        a, b = a[new], b[new]
    copies = cell["copies"].to_numpy()
    partners = np.bincount(a, copies[b], len(cell)) + np.bincount(b, copies[a], len(cell))
    linked = np.flatnonzero(partners)
    nodes = cell["node"].to_numpy()
    group = _group_labels(a, b, len(cell))
    return pd.DataFrame({"node": nodes[linked], "partners": partners[linked].astype(np.int64), "other": nodes[group[linked]]})


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.99,
    block_rows: int = 512,
    seed: int = 11,
) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more: ``(id_col, n_links, component_id)``.

    Equal vectors are compared as one. In each pass the vectors are ordered by the signs of other random
    projections and cut into blocks of ``block_rows``. A vector meets those of its own and the
    neighbouring blocks, and however many more share the first signs of its key; their number grows
    with the table, so that only a dense group exceeds a block. Every link found is verified in double
    precision. Close vectors miss each other only if every pass parts them; the number of passes grows with
    the table, so that a pair at ``threshold`` is found with probability ``recall`` or more at every size, and
    closer pairs more surely.

    ``n_links`` counts the vectors linked directly, copies included, and ``component_id`` is the smallest
    id reachable. Unusable vectors (null, zero, or with a null or non-finite number) and rows with a null
    id link with nothing. Vectors must have one length.
    """

    def unify(ids, found):
        rows = [(i, u) for i, v in zip(ids.to_pylist(), found.to_pylist()) if i is not None and (u := _usable(v)) is not None]
        data = [u.tobytes() for _, u in rows]
        return {"id": [i for i, _ in rows], "digest": [hashlib.md5(d).digest() for d in data], "vector": data}

    named = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("v"))
    usable = saved(map_columns(named, ["id", "v"], unify, "id long, digest binary, vector binary"), "vectors")
    distinct = usable.groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    distinct = saved(distinct, "distinct-vectors")
    rows = distinct.count()
    passes, prefix_bits = plan_passes(rows, block_rows, threshold, recall)

    def keys(nodes, data):
        x = np.frombuffer(b"".join(data.to_pylist()), dtype=np.float64).reshape(len(data), -1)
        rng = np.random.default_rng(seed)
        key = np.empty((len(x), passes), dtype=np.int64)
        for t in range(passes):
            signs = x @ rng.normal(size=(x.shape[1], KEY_BITS)) > 0
            key[:, t] = np.packbits(signs, axis=1).view(">u4").ravel()
        return {"node": np.repeat(nodes.to_numpy(), passes), "turn": np.tile(np.arange(passes), len(x)), "key": key.ravel()}

    ordered = map_columns(distinct, ["node", "vector"], keys, "node long, turn int, key long")
    # Ties are broken by a hash, so that a dense group is cut into ranges like any other rows.
    place = F.shiftleft("key", 31).bitwiseOR(F.shiftrightunsigned(F.xxhash64("node", "turn"), 33))
    ordered = saved(ordered.withColumn("place", place), "projections")
    ranges = 64 + rows // 1_000_000
    steps = [k / ranges for k in range(1, ranges)]
    cuts = {r[0]: r[1] for r in ordered.groupBy("turn").agg(F.percentile_approx("place", steps)).collect()}

    def find_range(nodes, turns, found, places):
        at = np.zeros(len(nodes), dtype=np.int64)
        for t, edges in cuts.items():
            own = turns.to_numpy() == t
            at[own] = np.searchsorted(np.array(edges), places.to_numpy()[own])
        prefix = found.to_numpy() >> (KEY_BITS - prefix_bits)
        return {"node": nodes, "turn": turns, "place": places, "prefix": prefix, "range": at}

    ranged = map_columns(
        ordered, ["node", "turn", "key", "place"], find_range, "node long, turn int, place long, prefix int, range int"
    )
    within = Window.partitionBy("turn", "range").orderBy("place", "node")
    before = Window.partitionBy("turn").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("turn", "range").agg(F.count("*").alias("n"))
    sizes = sizes.select("turn", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    numbered = ranged.withColumn("row", F.row_number().over(within) - 1).join(sizes, ["turn", "range"])
    blocks = saved(
        numbered.select("node", "turn", "prefix", F.floor((F.col("before") + F.col("row")) / block_rows).cast("int").alias("block")),
        "blocks",
    )
    runs = blocks.groupBy("turn", "prefix").agg(F.min("block").alias("from"), F.max("block").alias("to"))
    spread = blocks.join(runs, ["turn", "prefix"])
    per_node = spread.groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("turn", "block", "prefix", "from", "to"))).alias("turns")
    )
    met = distinct.join(per_node, "node").select(
        "node",
        "copies",
        "vector",
        F.col("turns.block").alias("blocks"),
        F.col("turns.prefix").alias("prefixes"),
        F.explode("turns").alias("t"),
    )
    until = lambda name: F.slice(name, 1, F.col("t.turn") + 1).alias(name)
    block = F.col("t.block")
    pairs = F.concat(
        F.transform(F.sequence(block, F.greatest(block + 1, "t.to")), lambda j: F.struct(block.alias("left"), j.alias("right"))),
        F.transform(
            F.filter(F.sequence(F.least(block - 1, "t.from"), block), lambda i: i < block),
            lambda i: F.struct(i.alias("left"), block.alias("right")),
        ),
    )
    cells = met.select("node", "copies", "vector", until("blocks"), until("prefixes"), F.col("t.turn").alias("turn"), F.inline(pairs))
    found = cells.groupBy("turn", "left", "right").applyInPandas(
        lambda cell: _compare(cell, threshold), "node long, partners long, other long"
    )
    found = saved(found, "vector-links")
    groups = connected_components(found, "node", "other")
    counts = found.groupBy("node").agg(F.sum("partners").alias("partners"))
    labels = (
        distinct.select("digest", "node", "copies")
        .join(counts, "node", "left")
        .join(groups, "node", "left")
        .select(
            "digest",
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    labelled = usable.select("id", "digest").join(labels, "digest").drop("digest").dropDuplicates(["id"])
    return named.select("id").join(labelled, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )

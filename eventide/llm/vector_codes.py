"""Product codes for vectors, fitted by Lloyd's algorithm over cover trees.

Vectors are cut into parts, and each part gets the number of the nearest entry in its own codebook. Every
task keeps its rows' parts in cover trees. A node knows how far its points reach from its centre, so where
one entry is nearest by more than twice that reach, the whole subtree goes to it, and running sums over the
tree's points give the subtree's share of the new entry. Only the other nodes are opened.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.llm.common import saved

#: Components are multiplied by this and rounded down, so that all sums and distances are whole numbers.
SCALE = 256


#: A level's nodes: the stretch of points that each covers, its reach and its parent's number.
NODE = [("start", "i4"), ("end", "i4"), ("reach", "f8"), ("parent", "i4")]


class CoverTree:
    """A cover tree over distinct points of whole numbers.

    Points are ordered so that every node covers a stretch of them and its centre is the first. From one
    level to the next the radius halves, and each node's children cover its points: a child's centre lies
    further than the radius from its siblings' earlier centres.
    """

    def __init__(self, rows: np.ndarray):
        points, place, weights = np.unique(rows, axis=0, return_inverse=True, return_counts=True)
        order = np.arange(len(points))
        reach = np.sqrt(((points - points[0]) ** 2).sum(axis=1).max())
        self.levels = [np.array([(0, len(points), reach, 0)], dtype=NODE)]
        radius = reach
        while (wide := self.levels[-1]["reach"] > 0).any():
            radius /= 2
            last = self.levels[-1]
            sizes = (last["end"] - last["start"])[wide]
            parent = np.repeat(np.flatnonzero(wide), sizes)
            at = np.repeat(last["start"][wide] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(parent))
            near = points[order[at]]
            child, away = np.empty(len(at), dtype=np.int64), np.empty(len(at))
            left, made = np.arange(len(at)), 0
            while len(left):
                # The first point that a node has left becomes its next centre.
                new = np.diff(parent[left], prepend=-1) > 0
                which = np.cumsum(new) - 1
                gap = np.sqrt(((near[left] - near[left[new]][which]) ** 2).sum(axis=1))
                covered = gap <= radius
                child[left[covered]], away[left[covered]] = made + which[covered], gap[covered]
                made += which[-1] + 1
                left = left[~covered]
            within = np.lexsort((child, parent))
            order[at] = order[at[within]]
            first = np.flatnonzero(np.diff(child[within], prepend=-1))
            counts = np.diff(first, append=len(at))
            start = at[first]
            fields = [start, start + counts, np.maximum.reduceat(away[within], first), parent[first]]
            self.levels.append(np.rec.fromarrays(fields, dtype=NODE).view(np.ndarray))
        self.points, self.weights = points[order], weights[order]
        position = np.empty_like(order)
        position[order] = np.arange(len(order))
        self.place = position[place.ravel()].astype(np.int32)

    @classmethod
    def restore(cls, fields: dict) -> "CoverTree":
        """The tree whose ``vars`` were ``fields``."""
        tree = object.__new__(cls)
        vars(tree).update(fields)
        return tree

    def assign(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of points with one nearest entry each, as starts, ends and entry numbers.

        Distances are exact, and ties go to the lower number."""
        found, opened = [], np.array([True])
        for level in self.levels:
            nodes = np.flatnonzero(opened[level["parent"]])
            gaps = ((self.points[level["start"][nodes], None] - entries) ** 2).sum(axis=2)
            best = gaps.argmin(axis=1)
            if len(entries) > 1:
                closest, second = np.sqrt(np.partition(gaps, 1, axis=1)[:, :2]).T
                reach = level["reach"][nodes]
                settled = (reach == 0) | (second > closest + 2 * reach + 1e-6)
            else:
                settled = np.ones(len(nodes), dtype=bool)
            done = nodes[settled]
            found.append((level["start"][done], level["end"][done], best[settled]))
            opened = np.zeros(len(level["start"]), dtype=bool)
            opened[nodes[~settled]] = True
            if not opened.any():
                break
        return tuple(np.concatenate(c) for c in zip(*found))

    def totals(self, entries: np.ndarray) -> np.ndarray:
        """For each entry, the number of its rows and their sums."""
        rows = np.column_stack([self.weights, self.points * self.weights[:, None]])
        running = np.vstack([np.zeros_like(rows[:1]), np.cumsum(rows, axis=0)])
        start, end, entry = self.assign(entries)
        out = np.zeros((len(entries), rows.shape[1]), dtype=np.int64)
        np.add.at(out, entry, running[end] - running[start])
        return out

    def codes(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every row, in the rows' first order, and the squared distance to it."""
        start, end, entry = self.assign(entries)
        by_start = np.argsort(start)
        code = np.repeat(entry[by_start], (end - start)[by_start])
        error = ((self.points - entries[code]) ** 2).sum(axis=1)
        return code[self.place], error[self.place]


def whole_number_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows with a usable vector, and the vector in whole numbers as column ``v``: ``SCALE`` times each
    component, rounded down. Null and empty vectors and those with a null or non-finite component go."""
    v = F.col(f"`{vector_col}`")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(v) > 0) & finite).withColumn("v", F.transform(v, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(values: pa.ListArray) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    flat = values.flatten().to_numpy()
    if len(flat) % len(values) or (np.diff(values.offsets.to_numpy()) != len(flat) // len(values)).any():
        raise ValueError("vectors must have one length")
    return flat.reshape(len(values), -1)


def _build(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        rows = matrix(batch.column("v"))
        width, rest = divmod(rows.shape[1], parts)
        if rest or width * (2.0 * np.abs(rows).max()) ** 2 >= 2**62:
            raise ValueError("vectors must divide into the parts, and squared distances must fit 64 bits")
        trees = [vars(CoverTree(rows[:, p * width : (p + 1) * width])) for p in range(parts)]
        yield pa.RecordBatch.from_pydict({"rows": [pickle.dumps((batch.select(["id", "grp"]), trees))]})


def _saved_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[CoverTree]]]:
    for batch in batches:
        for row in batch.column(0):
            head, trees = pickle.loads(row.as_py())
            yield head, [CoverTree.restore(t) for t in trees]


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Code every usable vector by its parts' nearest codebook entries.

    Returns ``(id_col, group_col, code, error)``, where ``code`` holds one number for each part and
    ``error`` the squared distances summed over the parts, and the codebooks as an array by part, entry and
    position. The codebooks start as the vectors with the smallest ids. Each round replaces an entry by the
    mean of its rows, rounded down; an entry without rows stays.

    A tree holds the rows of one Arrow batch, and trees are saved, so that later rounds read them instead of
    the vectors. The driver receives one sum for each codebook number in every round.

    Null and empty vectors and those with a null or non-finite component are left out. Of rows that share an
    id, all are coded, and those with the smaller vectors come first at the start. Rows without an id are
    coded, but never start a codebook. With fewer rows than ``entries``, codebooks are shorter. Vectors must
    have one length, a multiple of ``parts``. Other columns are ignored.
    """
    named = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{group_col}`").alias("grp"), F.col(f"`{vector_col}`").alias("x"))
    usable = whole_number_vectors(named, "x").select("id", "grp", "v")
    first = usable.where("id is not null").orderBy("id", "v").limit(entries).collect()
    trees = saved(usable.mapInArrow(lambda b: _build(b, parts), "rows binary"), "cover-trees")
    width = len(first[0]["v"]) // parts if first else 0
    books = np.array([r["v"] for r in first], dtype=np.int64).reshape(len(first), parts, width).swapaxes(0, 1)

    def totals(batches):
        found = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
        for _, forest in _saved_trees(batches):
            found += np.stack([t.totals(b) for t, b in zip(forest, books)])
        yield pa.RecordBatch.from_pydict({"place": np.arange(found.size), "total": found.ravel()})

    for _ in range(rounds if first else 0):
        sums = trees.mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        found = np.zeros((*books.shape[:2], width + 1), dtype=np.int64)
        for place, total in sums.collect():
            found.flat[place] = total
        count = found[..., :1]
        books = np.where(count > 0, found[..., 1:] // np.maximum(count, 1), books)

    schema = T.StructType([usable.schema["id"], usable.schema["grp"]]).add("code", T.ArrayType(T.IntegerType())).add("error", "long")
    arrow = to_arrow_schema(schema)

    def code(batches):
        for head, forest in _saved_trees(batches):
            codes, errors = zip(*(t.codes(b) for t, b in zip(forest, books)))
            columns = [*head.columns, pa.array(list(np.stack(codes, axis=1)), arrow.field("code").type), pa.array(sum(errors))]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    coded = trees if first else trees.limit(0)
    coded = coded.mapInArrow(code, schema)
    return coded.withColumnsRenamed({"id": id_col, "grp": group_col}), books

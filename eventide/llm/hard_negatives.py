"""Hard negatives for training embeddings, found through packed R-trees.

A tree's boxes bound every coordinate of the vectors in them, and with that their inner products with a
query. Boxes are opened in the order of the best score that they can hold. A box is passed over if it lies
outside the wanted range of scores, or strictly below the worst row that a full result holds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import saved
from eventide.llm.vector_codes import matrix, whole_number_vectors

LEAF = 512
FAN = 8
#: Queries that go through a tree together.
BLOCK = 256


class PackedTree:
    """An R-tree over vectors, packed by sort, tile and repeat.

    Each level sorts a node's rows by the next coordinate and cuts them into ``FAN`` slabs of equal size,
    until slabs hold ``LEAF`` rows or fewer."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order, cuts = np.arange(len(ids)), np.array([0, len(ids)])
        starts = [cuts[:-1]]
        while np.diff(cuts).max() > LEAF:
            slab = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
            order = order[np.lexsort((vectors[order, len(starts) % vectors.shape[1]], slab))]
            cuts = np.append(np.linspace(cuts[:-1], cuts[1:], FAN, endpoint=False).T.astype(np.int64).ravel(), len(ids))
            starts.append(cuts[:-1])
        self.ids, self.labels, self.vectors, self.cuts = ids[order], labels[order], vectors[order], cuts
        self.low = [np.minimum.reduceat(self.vectors, s) for s in starts]
        self.high = [np.maximum.reduceat(self.vectors, s) for s in starts]

    def search(self, vectors, of, ids, labels, same: bool, least, most, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query the best ``k`` rows with a score from ``least`` to ``most``, ties by smaller id.

        Query q has the vector ``vectors[of[q]]``; ``same`` says whether rows must share its label or must
        not. A row with the query's own id never fits. Returns query numbers, ids and scores."""
        positive, negative = np.maximum(vectors, 0), np.minimum(vectors, 0)
        worst = least.astype(np.float64)
        query, found, score = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
        turn = count()
        queue = [(0.0, next(turn), 0, 0, np.full(len(vectors), np.inf), np.full(len(vectors), -np.inf))]
        while queue:
            _, _, level, node, top, bottom = heapq.heappop(queue)
            open_ = np.flatnonzero((top[of] >= worst) & (bottom[of] <= most))
            if not len(open_):
                continue
            if level + 1 < len(self.low):
                children = slice(node * FAN, (node + 1) * FAN)
                low, high = self.low[level + 1][children].T, self.high[level + 1][children].T
                tops, bottoms = positive @ high + negative @ low, positive @ low + negative @ high
                for j, best in enumerate(tops[of[open_]].max(axis=0)):
                    heapq.heappush(queue, (-best, next(turn), level + 1, node * FAN + j, tops[:, j], bottoms[:, j]))
                continue
            rows = slice(self.cuts[node], self.cuts[node + 1])
            scores = (vectors @ self.vectors[rows].T)[of[open_]]
            fits = (scores >= worst[open_, None]) & (scores <= most[open_, None])
            fits &= ((self.labels[rows] == labels[open_, None]) == same) & (self.ids[rows] != ids[open_, None])
            q, r = np.nonzero(fits)
            query, found, score = np.append(query, open_[q]), np.append(found, self.ids[rows][r]), np.append(score, scores[q, r])
            order = np.lexsort((found, -score, query))
            query, found, score = query[order], found[order], score[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            worst[query[place == k - 1]] = score[place == k - 1]
            query, found, score = query[place < k], found[place < k], score[place < k]
        return query, found, score.astype(np.int64)


_ROW = "tile int, query boolean, id long, label long, v array<long>, ranges array<struct<target:long,least:long,most:long>>"
_FOUND = "id long, target long, target_score long, other long, score long"


def _search_tiles(batches: Iterator[pa.RecordBatch], same: bool, k: int) -> Iterator[pa.RecordBatch]:
    """Build each tile's tree from its rows, which come first, and send the queries after them through it."""
    tile, waiting, tree = None, [], None
    for batch in batches:
        tiles, is_query = batch.column("tile").to_numpy(), batch.column("query").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(tiles, prepend=-1) != 0) | (np.diff(is_query.astype(int), prepend=-1) != 0))
        for start, end in zip(edges, np.append(edges[1:], len(batch))):
            part = batch.slice(start, end - start)
            if tiles[start] != tile:
                tile, waiting, tree = tiles[start], [], None
            if not is_query[start]:
                waiting.append((part.column("id").to_numpy(), part.column("label").to_numpy(), matrix(part.column("v")).astype(np.float64)))
                continue
            if waiting:
                tree, waiting = PackedTree(*(np.concatenate(c) for c in zip(*waiting))), []
            if tree is None:
                continue
            for at in range(0, len(part), BLOCK):
                block = part.slice(at, BLOCK)
                vectors = matrix(block.column("v")).astype(np.float64)
                if vectors.shape[1] * np.abs(vectors).max() * max(np.abs(tree.low[0]).max(), np.abs(tree.high[0]).max()) >= 2**53:
                    raise ValueError("inner products must stay below 2**53")
                ranges = block.column("ranges")
                of = np.repeat(np.arange(len(block)), np.diff(ranges.offsets.to_numpy()))
                target, least, most = (ranges.flatten().field(i).to_numpy() for i in range(3))
                ids, labels = block.column("id").to_numpy()[of], block.column("label").to_numpy()[of]
                query, other, score = tree.search(vectors, of, ids, labels, same, least, most, k)
                columns = {"id": ids[query], "target": target[query], "target_score": most[query], "other": other, "score": score}
                yield pa.RecordBatch.from_pydict(columns)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    tile_rows: int = 1 << 15,
) -> DataFrame:
    """For every anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` rows
    of other labels that score from ``least_percent`` of the positive's score up to that score.

    ``anchors`` holds ids of ``vectors`` in ``id_col``. Scores are inner products of vectors in whole numbers
    (256 times each component, rounded down); higher ones come first, ties by smaller id. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The vectors are dealt into tiles of about ``tile_rows`` rows along their first coordinate, and equal
    vectors are split by id. All anchors pass every tile's tree in blocks, first for positives, then for
    negatives; a tile gives at most ``k`` rows for each query, so no group holds all rows of a label.

    Rows without an id or label, and those with a null, empty or partly null or non-finite vector, take no
    part. Of rows that share an id, the one with the smallest label and vector counts. An anchor without a
    fitting positive or negative gives no row. Vectors must have one length. Other columns are ignored.
    """
    named = vectors.select(
        F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"), F.col(f"`{vector_col}`").alias("x")
    ).where("id is not null and label is not null")
    usable = whole_number_vectors(named, "x").groupBy("id").agg(F.min(F.struct("label", "v")).alias("row"))
    usable = saved(usable.select("id", "row.label", "row.v"), "labelled-vectors")
    tiles = usable.count() // tile_rows + 1
    dealt = usable.repartitionByRange(tiles, F.col("v")[0], "id")
    rows = saved(dealt.select(F.spark_partition_id().alias("tile"), F.lit(False).alias("query"), "*"), "vector-tiles")
    last = rows.agg(F.max("tile")).first()[0] or 0
    chosen = anchors.select(F.col(f"`{id_col}`").cast("long").alias("id")).distinct()
    chosen = saved(usable.join(chosen, "id"), "anchors")

    def search(queries: DataFrame, same: bool, k: int) -> DataFrame:
        """The best ``k`` rows over all tiles for each target of each query."""
        everywhere = queries.withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(last)))).withColumn("query", F.lit(True))
        met = rows.unionByName(everywhere, allowMissingColumns=True).to(named.sparkSession.createDataFrame([], _ROW).schema)
        met = met.repartition(last + 1, "tile").sortWithinPartitions("tile", "query")
        found = met.mapInArrow(lambda batches: _search_tiles(batches, same, k), _FOUND)
        best = Window.partitionBy("id", "target").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    everything = F.struct(F.lit(0).cast("long").alias("target"), F.lit(-(2**53)).alias("least"), F.lit(2**53).alias("most"))
    near = search(chosen.withColumn("ranges", F.array(everything)), True, positives)
    # The least score is the share of the positive's, rounded up.
    least = -F.floor(-F.col("score") * least_percent / F.lit(100))
    wanted = near.groupBy("id").agg(
        F.collect_list(F.struct(F.col("other").alias("target"), least.cast("long").alias("least"), F.col("score").alias("most"))).alias("ranges")
    )
    hard = search(chosen.join(wanted, "id"), False, negatives)
    return hard.select(
        F.col("id").alias("anchor_id"), F.col("target").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        F.col("target_score").alias("positive_score"), F.col("score").alias("negative_score"),
    )

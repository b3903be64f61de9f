"""Repeated lines across documents, found with levelled runs of line digests."""

from __future__ import annotations

import uuid

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import map_columns, with_carried
from eventide.session import ensure_checkpoint_dir

SPACE = " \t\n\v\f\r"


def line_digest(line: str, min_chars: int) -> bytes | None:
    """A digest of the line without ASCII white space at its ends and with A-Z lower-cased, or None if
    fewer than ``min_chars`` code points are left."""
    key = line.strip(SPACE)
    return xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass").lower()) if len(key) >= min_chars else None


class LineRuns:
    """The lines seen so far, as runs of ``(digest, owner)`` sorted by digest.

    A run is a Parquet table under ``path``. Each batch adds one run of the digests that no earlier run
    holds. When a level has ``fanout`` runs, they are merged into one run of the next level, so a
    lookup reads few runs however many batches came before. No digest is in two live runs.
    """

    SCHEMA = "digest binary, owner long"

    def __init__(self, spark: SparkSession, path: str | None = None, fanout: int = 3):
        self.spark = spark
        self.path = path or f"{ensure_checkpoint_dir(spark).rstrip('/')}/line-runs-{uuid.uuid4().hex}"
        self.fanout = fanout
        self.levels: list[list[str]] = [[]]

    def _read(self, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).parquet(*runs)

    def owners(self) -> DataFrame:
        """Every digest seen, with the smallest id of the batch that brought it."""
        return self._read([r for level in self.levels for r in level])

    def _write(self, rows: DataFrame, level: int) -> None:
        run = f"{self.path}/level{level}-{uuid.uuid4().hex}"
        rows.sortWithinPartitions("digest").write.parquet(run)
        if len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``(digest, id)`` rows, all with larger ids than the batches before."""
        fresh = lines.groupBy("digest").agg(F.min("id").alias("owner"))
        if any(self.levels):
            fresh = fresh.join(self.owners(), "digest", "left_anti")
        self._write(fresh, 0)
        level = 0
        while len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._read(merged).repartition("digest"), level + 1)
            level += 1


def dedup_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_chars: int = 10,
    batches: int = 4,
    carry: list[str] | None = None,
) -> DataFrame:
    """Drop lines that an earlier document holds; the smallest id keeps all its copies.

    A text splits at line feeds (null or empty: one empty line), and lines are equal if their
    ``line_digest`` is. Only keys of ``min_chars`` code points or more count. Documents arrive in
    ``batches`` ranges of ascending ids, each checked against the runs of the ranges before it.

    Returns ``(id_col, kept_text, n_lines, n_dropped)`` for every input row. Rows that share an id are
    one document for the rule; rows with a null id keep all their lines and own none. Columns named in
    ``carry`` are returned in a struct ``carried``.
    """
    spark = docs.sparkSession

    def digests(ids, texts):
        out_ids, out = [], []
        for i, t in zip(ids.to_pylist(), texts):
            if i is None:
                continue
            found = {d for line in (t.as_py() or "").split("\n") if (d := line_digest(line, min_chars))}
            out_ids += [i] * len(found)
            out += found
        return {"id": pa.array(out_ids, pa.int64()), "digest": pa.array(out, pa.binary())}

    lines = map_columns(docs, [id_col, text_col], digests, "id long, digest binary")
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/lines-{uuid.uuid4().hex}"
    cuts = docs.agg(F.percentile_approx(id_col, [k / batches for k in range(1, batches)])).first()[0] or []
    batch = sum((F.when(F.col("id") > c, 1).otherwise(0) for c in sorted(set(cuts))), F.lit(0))
    lines.withColumn("batch", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema("id long, digest binary, batch int").parquet(path)

    runs = LineRuns(spark)
    for k in range(len(set(cuts)) + 1):
        runs.add(lines.where(F.col("batch") == k))
    repeated = (
        lines.join(runs.owners(), "digest").where("id <> owner").groupBy("id").agg(F.collect_list("digest").alias("gone"))
    )

    def rebuild(ids, texts, gone):
        kept, n, dropped = [], [], []
        for t, g in zip(texts, gone):
            parts = (t.as_py() or "").split("\n")
            n.append(len(parts))
            if g.is_valid:
                drop = set(g.as_py())
                parts = [p for p in parts if line_digest(p, min_chars) not in drop]
            kept.append("\n".join(parts))
            dropped.append(n[-1] - len(parts))
        return {id_col: ids, "kept_text": kept, "n_lines": n, "n_dropped": dropped}

    joined = with_carried(docs, id_col, text_col, carry).join(repeated, "id", "left")
    schema = f"`{id_col}` long, kept_text string, n_lines long, n_dropped long"
    return map_columns(joined, ["id", "text", "gone"], rebuild, schema, keep=("carried",) if carry else ())

"""Explicit redistribution of rows over partitions: by key, at random, round-robin, rescaled, or
copied to every partition.

Rows are never changed, only placed. Where a placement must be exact (round-robin balance, one full
copy per partition) the target partition is turned into a value that Spark's hash partitioner sends
to exactly that partition, so no per-row Python is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType, BooleanType, DateType, IntegerType, NumericType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

_PLAIN = (NumericType, StringType, BinaryType, BooleanType, DateType, TimestampType, TimestampNTZType)


def by_key(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """All rows of a key in one partition (hash partitioning on the key)."""
    return df.repartition(partitions, key) if partitions else df.repartition(key)


def at_random(df: DataFrame, partitions: int, seed: int = 42) -> DataFrame:
    """Rows spread at random with a fixed seed: the placement hashes each row's content with the seed,
    so it does not depend on the input's partitioning or order."""
    return df.repartition(partitions, F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed)))


def _to_partition(df: DataFrame, target: Column, partitions: int) -> DataFrame:
    """Send each row to the partition numbered ``target``.

    Spark places a row in ``pmod(murmur3(value), n)``. The smallest value that lands in each partition is
    found with Spark's own hash over a small range, and joined to the rows from a table of n rows.
    """
    probe = df.sparkSession.range(0, 64 * partitions + 64)
    places = probe.groupBy(F.pmod(F.hash("id"), F.lit(partitions)).cast("long").alias("_target")).agg(F.min("id").alias("_place"))
    placed = df.withColumn("_target", target.cast("long")).join(F.broadcast(places), "_target", "left")
    return placed.repartition(partitions, "_place").drop("_target", "_place")


def round_robin(df: DataFrame, partitions: int) -> DataFrame:
    """Rows dealt round-robin so partition sizes differ by at most one.

    Each row's global position is its input partition's offset (a running sum over a table of one row per
    input partition) plus its place within the partition.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_offset") + F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid")
    return _to_partition(out, F.pmod(position, F.lit(partitions)), partitions).drop("_pid", "_mid", "_offset")


def rescale(df: DataFrame, partitions: int) -> DataFrame:
    """Change the partition count, moving rows only between neighbouring partitions.

    Shrinking merges neighbours without a shuffle. Growing deals each partition's rows in turn to a group of
    new partitions that it shares with no other, so sizes within a group differ by at most one."""
    current = df.rdd.getNumPartitions()
    if partitions <= current:
        return df.coalesce(partitions)
    if not current:
        return df.repartition(partitions)
    own, place = F.spark_partition_id().cast("long"), F.monotonically_increasing_id()
    placed = df.withColumn("_own", own).withColumn("_at", place.bitwiseAND(F.lit((1 << 33) - 1)))
    first = lambda p: F.floor(p * partitions / F.lit(current))
    target = first(F.col("_own")) + F.pmod(F.col("_at"), first(F.col("_own") + 1) - first(F.col("_own")))
    return _to_partition(placed, target, partitions).drop("_own", "_at")


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of rows as one compressed value. Whole numbers and times are stored as differences, since
    neighbouring rows of a log are mostly close in number and time."""
    for batch in batches:
        near = [f.name for f in batch.schema if pa.types.is_integer(f.type) or pa.types.is_temporal(f.type)]
        packed = pa.BufferOutputStream()
        pq.write_table(
            pa.Table.from_batches([batch]), packed, compression="zstd",
            use_dictionary=[name for name in batch.schema.names if name not in near],
            column_encoding={name: "DELTA_BINARY_PACKED" for name in near},
        )
        yield pa.RecordBatch.from_arrays([pa.array([packed.getvalue().to_pybytes()])], ["_rows"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each packed batch, with the number of their copy in front."""
    for batch in batches:
        name = batch.schema.names[0]
        for copy, packed in zip(*batch.columns):
            for rows in pq.ParquetFile(pa.BufferReader(packed.as_buffer())).iter_batches(use_threads=False):
                yield pa.RecordBatch.from_arrays([pa.repeat(copy, len(rows)), *rows.columns], [name, *rows.schema.names])


def copies(df: DataFrame, partitions: int, copy: str = "copy") -> DataFrame:
    """Every one of ``partitions`` partitions receives a full copy of the rows, tagged ``copy``.

    Each partition has to read the whole table, so rows are sent in compressed batches. Rows with nested
    columns, intervals or variants are sent one by one.
    """
    numbers = F.explode(F.sequence(F.lit(0), F.lit(partitions - 1))).alias(copy)
    if not all(isinstance(field.dataType, _PLAIN) for field in df.schema):
        return _to_partition(df.select(numbers, *df.columns), F.col(copy), partitions)
    packed = df.mapInArrow(_pack, "_rows binary").select(numbers, "_rows")
    schema = StructType([StructField(copy, IntegerType(), False), *df.schema])
    return _to_partition(packed, F.col(copy), partitions).mapInArrow(_unpack, schema)

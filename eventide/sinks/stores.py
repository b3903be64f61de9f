"""Sinks that call external stores from the executors: key-value upserts, document indexing, relational
appends and user-written sinks.

Each task opens its own connection through a factory (called on the executor, never on the driver),
writes in batches and closes the connection, also when a write fails. Writes are idempotent, keyed
by the row's own identity, so a retried task or a replayed micro-batch leaves the store as one clean
run would.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import Protocol

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Sink(Protocol):
    """A user-written sink: one instance per task."""

    def open(self, partition_id: int, epoch_id: int) -> bool: ...

    def process(self, row) -> None: ...

    def close(self, error: BaseException | None) -> None: ...


def latest_per_key(df: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """The ``value`` of each key's row with the largest ``order`` (aggregated before the shuffle)."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def deliver(df: DataFrame, sink_factory: Callable[[], Sink], epoch_id: int = 0) -> None:
    """Send every row to a user sink: ``open`` once per task, ``process`` per row, ``close`` always."""

    def run(partition_id_rows):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId() if TaskContext.get() else 0
        sink = sink_factory()
        error = None
        try:
            if sink.open(pid, epoch_id):
                for row in partition_id_rows:
                    sink.process(row)
        except BaseException as exc:
            error = exc
            raise
        finally:
            sink.close(error)

    if df.isStreaming:
        return df.writeStream.foreach(_StreamSink(sink_factory))
    df.foreachPartition(run)
    return None


class FolderSink:
    """A sink that writes each task's rows as lines of JSON into one file of a shared folder.

    The file gets its final name only after the last row, so a task that fails leaves nothing to be read,
    and one that runs again replaces what it wrote before."""

    def __init__(self, folder: str):
        self.folder, self.file = folder, None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.files, root = FileSystem.from_uri(self.folder if "://" in self.folder else "file://" + self.folder.removeprefix("file:"))
        self.files.create_dir(root)
        self.target, self.temporary = (f"{root}/{prefix}{epoch_id}-{partition_id}" for prefix in ("part-", f"_open-{uuid.uuid4().hex}-"))
        self.file = self.files.open_output_stream(self.temporary)
        return True

    def process(self, row) -> None:
        self.file.write(json.dumps(row.asDict()).encode() + b"\n")

    def close(self, error: BaseException | None) -> None:
        if self.file:
            self.file.close()
            if error is None:
                self.files.move(self.temporary, self.target)


class _StreamSink:
    """Adapter giving ``writeStream.foreach`` a fresh user sink per task."""

    def __init__(self, factory):
        self.factory = factory
        self.sink = None

    def open(self, partition_id, epoch_id):
        self.sink = self.factory()
        return self.sink.open(partition_id, epoch_id)

    def process(self, row):
        self.sink.process(row)

    def close(self, error):
        self.sink.close(error)


def _batched(rows: Iterable, size: int):
    batch = []
    for r in rows:
        batch.append(r)
        if len(batch) >= size:
            yield batch
            batch = []
    if batch:
        yield batch


def upsert_key_values(df: DataFrame, client_factory: Callable, key: str, value: str, batch_size: int = 500) -> None:
    """``SET key value`` for every row, pipelined in batches; the last write per key wins, so rows
    should be reduced to one per key first (``latest_per_key``)."""

    def run(rows):
        client = client_factory()
        try:
            for batch in _batched(rows, batch_size):
                client.set_many([(r[key], r[value]) for r in batch])
        finally:
            client.close()

    df.select(key, value).foreachPartition(run)


def index_documents(df: DataFrame, client_factory: Callable, doc_id: str, document: str, batch_size: int = 500) -> None:
    """Index documents in bulk requests of ``batch_size``; the id comes from a column, so replays
    overwrite documents instead of adding new ones."""

    def run(rows):
        client = client_factory()
        try:
            for batch in _batched(rows, batch_size):
                client.bulk_index([(r[doc_id], r[document]) for r in batch])
        finally:
            client.close()

    df.select(doc_id, document).foreachPartition(run)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000, mode: str = "append") -> None:
    """Append rows to a relational table through Spark's JDBC writer, ``batch_size`` rows per round trip.

    The address and credentials come in ``url`` and ``properties``.
    """
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)


def append_jdbc_once(
    df: DataFrame, url: str, table: str, properties: dict, key: str, batch_size: int = 1000, among: Column | None = None
) -> None:
    """Append rows so that a rerun after a stop adds no row twice and loses none.

    ``among`` limits the table's rows to those that an earlier run of the same append can have written.

    Copies of a row (equal ``key``) are numbered, the table's rows are numbered the same way, and only
    rows whose (key, copy number) the table lacks are appended. Copies of one key are few, so the
    numbering windows stay small.
    """
    from pyspark.sql import SparkSession, Window

    spark = SparkSession.getActiveSession()
    w = Window.partitionBy(key).orderBy(key)
    numbered = df.withColumn("_copy", F.row_number().over(w))
    try:
        existing = spark.read.jdbc(url, table, properties=properties).select(key)
        existing.schema  # resolves the table now, so a missing table is found here
    except Exception as exc:
        text = str(exc).lower()
        if "does not exist" not in text and "not found" not in text and "no such table" not in text:
            raise
        append_jdbc(df, url, table, properties, batch_size)
        return
    if among is not None:
        existing = spark.read.jdbc(url, table, properties=properties).where(among).select(key)
    have = existing.withColumn("_copy", F.row_number().over(w))
    fresh = numbered.join(have, [key, "_copy"], "left_anti").drop("_copy")
    append_jdbc(fresh, url, table, properties, batch_size)


def start_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, every: str | None = None,
    output_mode: str = "append",
):
    """Run ``write(batch, batch_id)`` for every micro-batch, with progress saved in ``checkpoint``.

    ``foreachBatch`` is at-least-once: after a failure the last batch runs again, so ``write`` must be
    idempotent (all writers in this module are).
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()


def start_jdbc_append(stream: DataFrame, url: str, table: str, properties: dict, key: str, checkpoint: str,
                      batch_size: int = 1000, every: str | None = None):
    """Append a stream to a relational table; a replayed batch adds no row twice.

    The table has a column ``batch_id`` besides the stream's. A batch is compared only with the rows under
    its own number, which the database filters, so a copy that arrives in a later batch is a row of its own.
    Batch numbers belong to ``checkpoint``: a stream with a new one needs a table of its own.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        append_jdbc_once(rows, url, table, properties, key, batch_size, F.col("batch_id") == batch_id)

    return start_batches(stream, write, checkpoint, every)


def start_key_value_upserts(stream: DataFrame, client_factory: Callable, key: str, order: str, value: str,
                            checkpoint: str, batch_size: int = 500, every: str | None = None):
    """Keep the latest value per key of a stream in a key-value store, one upsert per changed key per batch.

    The row with the largest ``order`` of each key stays in the stream's state, so an older row that
    arrives again in a later batch does not replace it.
    """

    def write(batch: DataFrame, _: int) -> None:
        upsert_key_values(batch, client_factory, key, value, batch_size)

    return start_batches(latest_per_key(stream, key, order, value), write, checkpoint, every, "update")

"""Sources that users write themselves, read by offset and in parts.

A source says which parts hold the rows of a range of offsets and reads one part at a time. Spark reads the
parts side by side, each in a task of its own, and reads a part again if its executor is lost.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.dataset as pds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class OffsetSource(DataSource):
    """Base of a source with offsets. A subclass gives ``name``, ``schema``, ``parts`` and ``rows``.

    The options ``from`` (inclusive) and ``to`` (exclusive) bound the offsets that are read; without them all
    rows are. A read up to some offset and one from it on together give every row once."""

    def parts(self, first: int | None, end: int | None) -> Sequence[object]:
        """Descriptions of the parts that can hold offsets from ``first`` to before ``end``."""
        raise NotImplementedError

    def rows(self, part: object, first: int | None, end: int | None) -> Iterator[tuple | pa.RecordBatch]:
        """The rows of one part with offsets from ``first`` to before ``end``, as tuples or Arrow batches."""
        raise NotImplementedError

    def reader(self, schema) -> DataSourceReader:
        bounds = tuple(int(v) if (v := self.options.get(name)) is not None else None for name in ("from", "to"))
        return _PartReader(self, bounds)


class _PartReader(DataSourceReader):
    def __init__(self, source: OffsetSource, bounds: tuple[int | None, int | None]):
        self.source, self.bounds = source, bounds

    def partitions(self) -> list[InputPartition]:
        # Spark asks for one partition at least.
        return [InputPartition(p) for p in self.source.parts(*self.bounds)] or [InputPartition(None)]

    def read(self, partition: InputPartition):
        if partition.value is not None:
            yield from self.source.rows(partition.value, *self.bounds)


class ReadingLog(OffsetSource):
    """Replays stored sensor readings by ``seq``: one part for each row group that can hold wanted offsets."""

    @classmethod
    def name(cls) -> str:
        return "reading_log"

    def schema(self) -> str:
        return "seq bigint, id string, ts bigint, vc int"

    @staticmethod
    def _wanted(first: int | None, end: int | None):
        wanted = pds.scalar(True)
        if first is not None:
            wanted = wanted & (pds.field("seq") >= first)
        return wanted if end is None else wanted & (pds.field("seq") < end)

    def parts(self, first, end):
        files = pds.dataset(self.options["path"]).get_fragments()
        groups = (g for f in files for g in f.split_by_row_group(self._wanted(first, end)))
        return [(g.path, [r.id for r in g.row_groups]) for g in groups]

    def rows(self, part, first, end):
        path, groups = part
        (fragment,) = pds.dataset(path).get_fragments()
        columns = ["seq", "id", "ts", "vc"]
        kinds = pa.schema([("seq", pa.int64()), ("id", pa.string()), ("ts", pa.int64()), ("vc", pa.int32())])
        for batch in fragment.subset(row_group_ids=groups).to_batches(columns=columns, filter=self._wanted(first, end)):
            yield batch.cast(kinds)


def read_offsets(
    spark: SparkSession, source: type[OffsetSource], path: str, first: int | None = None, end: int | None = None
) -> DataFrame:
    """Read a user's source from offset ``first`` to before ``end``."""
    spark.dataSource.register(source)
    bounds = {k: str(v) for k, v in (("from", first), ("to", end)) if v is not None}
    return spark.read.format(source.name()).options(**bounds).load(path)

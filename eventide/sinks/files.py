"""File sinks: delimited text lines and one folder per route, batch or streaming.

Streaming writes commit each micro-batch's files together with the saved progress in the checkpoint
folder, so a restarted query neither loses nor repeats a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(cols: list[str], sep: str) -> Column:
    """Fields joined by ``sep``; a null field is written as an empty one."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def write_lines(df: DataFrame, path: str, line: str = "line", mode: str = "overwrite", checkpoint: str | None = None):
    """Write the ``line`` column as text files under ``path``; a stream needs a checkpoint folder."""
    out = df.select(F.col(line).alias("value"))
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming file sink needs a checkpoint location")
        return out.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint).start()
    out.write.mode(mode).text(path)
    return None


def write_routes(df: DataFrame, path: str, route: str = "route", mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write each route's rows to its own folder ``path/route=<name>``."""
    df.write.mode(mode).partitionBy(route).format(fmt).save(path)

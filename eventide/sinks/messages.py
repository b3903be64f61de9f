"""Message payloads for topics: JSON and CSV encoding, and the topic writer.

Payloads are built with ``to_json`` / ``to_csv`` inside the JVM. ``to_json`` leaves null fields out
and escapes strings. The Kafka writer needs the Kafka connector on the cluster's classpath; the payload
columns it writes (``value``, optional ``key`` and ``partition``) are plain DataFrame columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_payload(cols: list[str]) -> Column:
    """A JSON object with ``cols`` as fields in that order; null fields are left out."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def csv_payload(cols: list[str]) -> Column:
    """Fields joined by commas; a null field is written as an empty one."""
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def spread_partition(order: Column, partitions: int) -> Column:
    """Topic partition for keyless messages, spread round-robin over ``partitions`` by ``order``."""
    return F.pmod(order, F.lit(partitions)).cast("int")


def publish(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None, extra: dict | None = None):
    """Write ``value`` (and ``key`` / ``partition`` when present) to a Kafka topic."""
    cols = [c for c in ("key", "value", "partition") if c in df.columns]
    out = df.select(*cols)
    opts = {"kafka.bootstrap.servers": servers, "topic": topic, **(extra or {})}
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming topic sink needs a checkpoint location")
        return out.writeStream.format("kafka").options(**opts).option("checkpointLocation", checkpoint).start()
    out.write.format("kafka").options(**opts).save()
    return None

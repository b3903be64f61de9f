"""Message topics as tables: read raw message values, then decode them with a fixed schema.

``read_topic`` needs the Kafka connector on the cluster's classpath. Decoding is independent of the
transport: any DataFrame with a string ``value`` column (and an offset column) can be decoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READING_SCHEMA = "id string, ts long, vc int"


def read_topic(
    spark: SparkSession, servers: str, topic: str, starting: str = "latest", group: str | None = None,
    extra: dict | None = None,
) -> DataFrame:
    """Stream a topic's messages as ``offset, value`` strings; with no committed group offsets the
    stream starts at ``starting`` (the latest offset by default)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if group:
        reader = reader.option("kafka.group.id", group)
    for k, v in (extra or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("offset"), F.col("value").cast("string").alias("value"))


def decode(messages: DataFrame, fmt: str, schema: str = READING_SCHEMA, value: str = "value") -> DataFrame:
    """Decode ``value`` (``csv`` or ``json``) into the schema's columns, keeping the other columns."""
    if fmt == "csv":
        parsed = F.from_csv(F.col(value), schema, {"mode": "PERMISSIVE"})
    elif fmt == "json":
        parsed = F.from_json(F.col(value), schema)
    else:
        raise ValueError("message format must be csv or json")
    rest = [c for c in messages.columns if c != value]
    return messages.select(*rest, parsed.alias("_m")).select(*rest, "_m.*")


def filter_to_topic(messages: DataFrame, sensor: str, source_topic: str, sink_topic: str) -> DataFrame:
    """Decode CSV readings, keep one sensor's, and re-encode them as CSV for a different topic.

    Writing back to the source topic would feed the job its own output, so the topics must differ.
    """
    from eventide.sinks.messages import csv_payload

    if source_topic == sink_topic:
        raise ValueError("the sink topic must differ from the source topic")
    rows = decode(messages, "csv").where(F.col("id") == sensor)
    return rows.withColumn("value", csv_payload(["id", "ts", "vc"]))


TOPIC_FILTER_SQL = """SELECT offset, id, ts, vc, concat_ws(',', id, CAST(ts AS STRING), COALESCE(CAST(vc AS STRING), '')) AS value
FROM {source} WHERE id = :sensor"""


def filter_to_topic_sql(
    spark, messages: DataFrame, sensor: str, source_topic: str, sink_topic: str, view: str = "source_topic"
) -> DataFrame:
    """The topic filter as a SQL statement over a view of the decoded source topic: the ``SELECT``
    part of ``INSERT INTO sink SELECT ... FROM source WHERE id = :sensor``. ``messages`` needs an
    ``offset`` column; the result goes to the sink topic with ``sinks.messages.publish``."""
    if source_topic == sink_topic:
        raise ValueError("the sink topic must differ from the source topic")
    decode(messages, "csv").createOrReplaceTempView(view)
    return spark.sql(TOPIC_FILTER_SQL.format(source=view), args={"sensor": sensor})

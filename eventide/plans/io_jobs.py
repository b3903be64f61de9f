"""Reading and writing jobs over sensor readings: files, topics, stores, databases, the catalog, and
explicit partitioning.

Each job returns the rows its sink receives; the ``sinks`` and ``sources`` modules do the writing and
reading, with the destination (folder, topic, store client, database address) as an argument.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import partitioning as PT
from eventide.session import ensure_checkpoint_dir, use_utc
from eventide.sinks import files, messages, stores
from eventide.sources import catalog
from eventide.sources.replay import ReadingLog, read_offsets
from eventide.sources.tables import read_table, table_path

DEFAULT_SENSOR = "ws_0000001"
PARTITIONS = 8


def readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_readings")


_R = "WITH r AS (SELECT DISTINCT seq, id, ts, vc FROM sensor_readings)"


def sensor_csv_export(spark: SparkSession, base: str, sensor: str = DEFAULT_SENSOR) -> DataFrame:
    """One sensor's readings with the ``|``-delimited line written for each (``sinks.files.write_lines``)."""
    r = readings(spark, base).where(F.col("id") == sensor)
    return r.withColumn("line", files.delimited_line(["id", "ts", "vc"], "|"))


SENSOR_CSV_EXPORT_SQL = f"""SELECT seq, id, ts, vc, id || '|' || CAST(ts AS VARCHAR) || '|' || COALESCE(CAST(vc AS VARCHAR), '') AS line
FROM sensor_readings WHERE id = '{DEFAULT_SENSOR}'"""


def sensor_json_publish(spark: SparkSession, base: str) -> DataFrame:
    """Every reading as a keyless JSON message (``sinks.messages.publish`` writes them to a topic)."""
    return readings(spark, base).select("seq", messages.json_payload(["id", "ts", "vc"]).alias("value"))


def sensor_latest_key_value(spark: SparkSession, base: str) -> DataFrame:
    """The latest reading per sensor as a JSON value under the sensor id (``sinks.stores.upsert_key_values``)."""
    r = readings(spark, base).withColumn("value", messages.json_payload(["id", "ts", "vc"]))
    return stores.latest_per_key(r, "id", "seq", "value")


def sensor_document_index(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct reading as a JSON document with its ``seq`` as id (``sinks.stores.index_documents``)."""
    r = readings(spark, base).distinct()
    return r.select(F.col("seq").cast("string").alias("doc_id"), messages.json_payload(["id", "ts", "vc"]).alias("document"))


def sensor_jdbc_append(spark: SparkSession, base: str) -> DataFrame:
    """The rows appended to the database table (``sinks.stores.append_jdbc_once``): every reading."""
    return readings(spark, base).select("seq", "id", "ts", "vc")


SENSOR_JDBC_APPEND_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"


def sensor_custom_sink(spark: SparkSession, base: str) -> DataFrame:
    """Every reading sent through a sink written in Python, as the sink's folder holds them afterwards."""
    rows = readings(spark, base).select("seq", "id", "ts", "vc")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/sink-{uuid.uuid4().hex}"
    stores.deliver(rows, lambda: stores.FolderSink(folder))
    return spark.read.schema(rows.schema).json(folder)


SENSOR_CUSTOM_SINK_SQL = SENSOR_JDBC_APPEND_SQL


def src_user_defined(spark: SparkSession, base: str, first: int | None = None, end: int | None = None) -> DataFrame:
    """Stored readings through a source written in Python, from offset ``first`` to before ``end``."""
    return read_offsets(spark, ReadingLog, table_path(base, "sensor_readings"), first, end)


SRC_USER_DEFINED_SQL = "SELECT seq, id, ts, vc FROM sensor_readings"


def src_catalog_table(spark: SparkSession, base: str, database: str = "sensors", table: str = "readings") -> DataFrame:
    """The readings registered as a catalog table in a named database, then read by name."""
    use_utc(spark)
    catalog.register_table(spark, database, table, table_path(base, "sensor_readings"))
    return catalog.read_catalog_table(spark, database, table).select("seq", "id", "ts", "vc")


SRC_CATALOG_TABLE_SQL = SENSOR_JDBC_APPEND_SQL


def partition_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Readings redistributed so that each sensor's rows share a partition."""
    return PT.by_key(readings(spark, base), "id", PARTITIONS)


def partition_random(spark: SparkSession, base: str) -> DataFrame:
    """Readings redistributed at random with a fixed seed."""
    return PT.at_random(readings(spark, base), PARTITIONS, seed=42)


def partition_rebalance(spark: SparkSession, base: str) -> DataFrame:
    """Readings dealt round-robin over all partitions."""
    return PT.round_robin(readings(spark, base), PARTITIONS)


def partition_rescale(spark: SparkSession, base: str) -> DataFrame:
    """Readings moved to a different partition count, merging neighbouring partitions."""
    return PT.rescale(readings(spark, base), PARTITIONS)


def partition_broadcast(spark: SparkSession, base: str) -> DataFrame:
    """A full copy of the readings in every one of the partitions."""
    return PT.copies(readings(spark, base), PARTITIONS).select("copy", "seq", "id", "ts", "vc")


PARTITION_BY_KEY_SQL = SENSOR_JDBC_APPEND_SQL
PARTITION_RANDOM_SQL = SENSOR_JDBC_APPEND_SQL
PARTITION_REBALANCE_SQL = SENSOR_JDBC_APPEND_SQL
PARTITION_RESCALE_SQL = SENSOR_JDBC_APPEND_SQL
PARTITION_BROADCAST_SQL = f"""SELECT CAST(c AS INTEGER) AS copy, seq, id, ts, vc FROM sensor_readings, range({PARTITIONS}) t(c)"""


_JSON = "CASE WHEN vc IS NULL THEN to_json({'id': id, 'ts': ts}) ELSE to_json({'id': id, 'ts': ts, 'vc': vc}) END"

SENSOR_JSON_PUBLISH_SQL = f"SELECT seq, CAST({_JSON} AS VARCHAR) AS value FROM sensor_readings"

SENSOR_LATEST_KEY_VALUE_SQL = f"""{_R}
SELECT id, CAST(arg_max({_JSON}, seq) AS VARCHAR) AS value FROM r GROUP BY id"""

SENSOR_DOCUMENT_INDEX_SQL = f"""{_R}
SELECT CAST(seq AS VARCHAR) AS doc_id, CAST({_JSON} AS VARCHAR) AS document FROM r"""

"""Typed readers for the raw event tables.

Every table is read with a fixed schema rather than an inferred one, so that a reader fails loudly when
a landing job changes a column type. Parquet scans keep Spark's column pruning and filter pushdown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import clustered

SCHEMAS: dict[str, str] = {
    "user_behavior": "user_id long, item_id long, category_id int, behavior string, ts long",
    "sensor_readings": "seq long, id string, ts long, vc int",
    "feed_lines": "line_id long, feed string, line string, arrived_at timestamp",
    "login_events": "seq long, user_id long, ip string, event_type string, ts long",
    "order_events": "seq long, order_id long, event_type string, tx_id string, ts long",
    "receipts": "seq long, tx_id string, pay_channel string, ts long",
    "ad_click_log": "user_id long, ad_id long, province string, city string, ts long",
    "marketing_events": "user_id long, behavior string, channel string, ts long",
    "page_visits": "user string, url string, ts long",
    "control_updates": "seq long, ts long, setting string",
    "level_limits": "seq long, id string, ts long, max_level int",
    "flow_readings": "seq long, id string, ts long, flow int",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one event table from ``base_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_path(base_dir: str, name: str) -> str:
    """A glob naming exactly ``name.parquet``: a file stream accepts it whether the table is one file
    or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table as an unbounded source; new files are picked up as they land."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(base_dir, name))


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """Keep one row per delivery.

    Message transports redeliver: rows sharing ``seq`` are identical copies of one delivery and must
    count once. Dropping whole-row duplicates is a hash aggregate on all columns (no sort), and its
    shuffle spreads evenly whatever the key skew.
    """
    return clustered(df, *df.columns).distinct()


def epoch_ms_to_ts(col) -> F.Column:
    return F.timestamp_millis(col)


def epoch_s_to_ts(col) -> F.Column:
    return F.timestamp_seconds(col)

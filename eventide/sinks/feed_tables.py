"""Landed text lines kept as typed tables by day, with bad lines in quarantine.

Every load writes its rows under a number of its own and then records which days it covers. Readers take
each day from the last load that recorded it. So loading a day again replaces its rows, also in tables for
which the day has none left, a load that fails half-way is never seen, and no file is deleted.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.monitoring import utc_day
from eventide.sources import lines as L

QUARANTINE = "rejected"
TABLES = {
    "words": "line_id long, line string",
    "sensor": f"line_id long, {L.SENSOR_SCHEMA}",
    "behavior": f"line_id long, {L.BEHAVIOR_SCHEMA}",
    QUARANTINE: "line_id long, feed string, line string",
}
_LOADS = "day date, load long"


def load_lines(lines: DataFrame, path: str) -> None:
    """Parse ``(line_id, feed, line, arrived_at)`` rows into the tables under ``path``.

    ``lines`` holds every line of the UTC days it covers. Word lines always load; lines of an unknown feed
    are rejected.
    """
    rows = lines.select("line_id", "feed", "line", utc_day(F.unix_timestamp("arrived_at")).alias("day"))
    of = lambda name: rows.where(F.col("feed") == name)
    sensor, bad_sensor = L.parse_sensor_lines(of("sensor"))
    behavior, bad_behavior = L.parse_behavior_lines(of("behavior"))
    unknown = rows.where(~F.coalesce(F.col("feed").isin("words", "sensor", "behavior"), F.lit(False)))
    parsed = {
        "words": of("words"),
        "sensor": sensor,
        "behavior": behavior,
        QUARANTINE: bad_sensor.unionByName(bad_behavior).unionByName(unknown),
    }
    load = F.lit(time.time_ns()).alias("load")
    for name, df in parsed.items():
        columns = [c.split()[0] for c in TABLES[name].split(", ")]
        out = df.select(*columns, "day", load)
        out.write.mode("append").partitionBy("day", "load").parquet(f"{path}/{name}")
    rows.select("day", load).distinct().write.mode("append").parquet(f"{path}/loads")


def read_loaded(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A feed's table, or the quarantine, with the ``day`` of each row."""
    last = spark.read.schema(_LOADS).parquet(f"{path}/loads").groupBy("day").agg(F.max("load").alias("load"))
    rows = spark.read.schema(f"{TABLES[name]}, {_LOADS}").parquet(f"{path}/{name}")
    last = last.select(F.col("day").alias("_day"), F.col("load").alias("_load"))
    current = F.col("day").eqNullSafe(F.col("_day")) & (F.col("load") == F.col("_load"))
    return rows.join(last, current, "left_semi").drop("load")


def daily_load(spark: SparkSession, path: str) -> DataFrame:
    """Lines, loaded and rejected, per feed and day."""
    counts = [
        read_loaded(spark, path, name).select("feed" if name == QUARANTINE else F.lit(name).alias("feed"), "day", F.lit(name != QUARANTINE).alias("ok"))
        for name in TABLES
    ]
    every = counts[0].union(counts[1]).union(counts[2]).union(counts[3])
    return every.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("ok").alias("loaded"), F.count_if(~F.col("ok")).alias("rejected")
    )

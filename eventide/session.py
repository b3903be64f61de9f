"""Spark session settings the library relies on.

Event times are epoch numbers read as UTC, so reports pin the session time zone to UTC. Adaptive
execution stays on so that Spark can coalesce small shuffle partitions, broadcast sides that turn out
small at run time, and split skewed join partitions.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
}

DEFAULT_SETTINGS = {
    **UTC_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "eventide",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's settings.

    ``master`` and ``shuffle_partitions`` are left to the cluster when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Read and show timestamps in UTC, as every report here defines its clock."""
    for k, v in UTC_SETTINGS.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must name a shared file system, which is used as it is. Only a local run
    without it gets a fresh folder for its session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="eventide-ckpt-", dir=os.environ.get("TMPDIR", "/tmp"))
    spark.sparkContext.setCheckpointDir(local)
    try:
        spark.conf.set("spark.checkpoint.dir", local)
    except Exception:
        # Some sessions refuse core settings at run time; the context's folder is what counts.
        pass
    return spark.sparkContext.getCheckpointDir() or local


# Rows that one task gets at most on average, once a table is too large to give each core one such share.
TASK_ROWS = 1 << 18
# Their limit in tables that would need more partitions than a shuffle writes directly.
LARGE_TASK_ROWS = 1 << 22


def clustered(df: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many partitions as the number of rows calls for.

    Adaptive execution merges partitions by their compressed bytes, which puts millions of narrow rows into one
    task. Sorts and aggregates there need memory for every row, so large tables get a partition count of their own.

    Up to ``spark.shuffle.sort.bypassMergeThreshold`` partitions, a shuffle writes each row straight to its partition's
    file. Beyond that it first gathers a scan task's rows in memory to sort them, which takes far more than somewhat
    larger partitions do."""
    context = df.sparkSession.sparkContext
    rows = df.count()
    partitions = rows // TASK_ROWS
    if partitions <= context.defaultParallelism:
        return df.repartition(*keys)
    direct = int(context.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if partitions > direct:
        partitions = max(direct, context.defaultParallelism, rows // LARGE_TASK_ROWS)
    return df.repartition(partitions, *keys)


def saved_table(df: DataFrame) -> DataFrame:
    """Write a small intermediate table under the shared checkpoint folder and read it back, so that it is
    computed once and its size is known to the planner."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Physical plans: built-in jobs stay inside the JVM, ordered scans shuffle the rows once, and no
window over raw rows runs in a single partition."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from eventide import session
from eventide.operators.lateness import prior_max
from eventide.operators.pattern_matcher import begin, match_pattern
from eventide.operators.sequence import keyed_blocks
from eventide.plans import monitoring_jobs, pattern_jobs, running_jobs, sensor_jobs, shop_reports, window_jobs
from eventide.sources.tables import distinct_deliveries

from conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BUILT_IN = [
    shop_reports.hourly_traffic_report, shop_reports.unique_visitors, shop_reports.marketing_funnel_by_channel,
    running_jobs.running_sum, running_jobs.running_max_by, running_jobs.group_agg, running_jobs.top_n_per_key,
    window_jobs.window_session, window_jobs.over_range, window_jobs.over_named, window_jobs.window_count_slide,
    monitoring_jobs.login_fail_runs, monitoring_jobs.order_receipt_reconcile, monitoring_jobs.payment_daily_summary,
    pattern_jobs.pattern_followed_by, pattern_jobs.pattern_one_or_more, pattern_jobs.pattern_until,
    sensor_jobs.udf_scalar_length, sensor_jobs.split_id_lateral, sensor_jobs.udf_aggregate_mean,
    sensor_jobs.sensor_control_modes, sensor_jobs.dedup_values,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BUILT_IN, ids=[j.__name__ for j in BUILT_IN])
def test_built_in_jobs_have_no_python_stage(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("job", [running_jobs.running_sum, pattern_jobs.pattern_next, window_jobs.over_rows])
def test_ordered_scans_shuffle_rows_once(spark, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, sf_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1, plan
    assert "SinglePartition" not in plan, plan


def test_heavy_keys_reuse_the_one_shuffle_of_the_rows(spark):
    from eventide.operators.running import running_sum
    from eventide.sources.tables import read_table

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = read_table(spark, sf_dir("sf0.01"), "sensor_readings")
        plan = _plan(running_sum(df, hot_rows=2000))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"\+- Exchange hashpartitioning\(id#\d+, _blk#\d+L", plan)) == 1, plan
    assert "ReusedExchange" in plan, plan


@pytest.mark.parametrize("scan", ["deliveries", "arrivals", "keys", "patterns"])
def test_large_tables_get_partitions_of_bounded_size(spark, monkeypatch, scan):
    monkeypatch.setattr(session, "TASK_ROWS", 500)
    rows = spark.range(50_000).select(
        F.col("id").alias("seq"), F.concat(F.lit("s"), F.col("id") % 900).alias("id"), (F.col("id") * 100).alias("ts"), (F.col("id") % 3).cast("int").alias("vc")
    )
    if scan == "deliveries":
        out = distinct_deliveries(rows)
    elif scan == "arrivals":
        out = prior_max(rows, bucket_rows=100)
    elif scan == "keys":
        out = keyed_blocks(rows, "id", F.col("ts"), dedup_on="seq").df
    else:
        out = match_pattern(rows, begin("a", F.col("vc") >= 0).within(1000), "id", "ts", "seq")
    sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 50_000 and max(sizes) < 2_500


@pytest.mark.parametrize("most_rows, partitions", [(1 << 22, 200), (125, 400)])
def test_partitions_of_large_tables_stay_few_enough_to_be_written_directly(spark, monkeypatch, most_rows, partitions):
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(session, "LARGE_TASK_ROWS", most_rows)
    placed = session.clustered(spark.range(50_000), "id")
    assert placed.rdd.getNumPartitions() == partitions
    assert placed.distinct().count() == 50_000

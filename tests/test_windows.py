"""Window jobs match their SQL statements; blocked forms give the same result for any cut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.operators import windows as W
from eventide.plans import window_jobs as J
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, sf_dir

JOBS = [
    "window_tumble", "window_slide", "window_reduce_sum", "window_aggregate_mean", "window_apply_rows",
    "table_tumble_sum", "table_slide_sum", "sql_tumble_sum", "sql_hop_sum", "window_session", "session_sum",
    "window_session_dynamic", "window_count_tumble", "window_count_slide", "over_unbounded", "over_range",
    "over_rows", "over_named", "event_time_column", "event_time_computed", "window_tumble_ingest",
    "window_slide_ingest", "window_session_ingest", "sensor_daily_levels", "sql_session_sum",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, name):
    base = sf_dir("sf0.01")
    job = getattr(J, name)
    assert_same_as_sql(job(spark, base), getattr(J, name.upper() + "_SQL"), base)


CUT = dict(hot_rows=0, block_ms=4_000)


def test_sessions_cut_into_blocks(spark):
    base = sf_dir("sf0.01")
    r = read_table(spark, base, "sensor_readings").withColumn("t", F.timestamp_millis("ts"))
    out = W.sessions(r, "id", "t", gap_ms=5_000, dedup_on="seq", **CUT)
    assert_same_as_sql(out, J.WINDOW_SESSION_SQL, base)


def test_sessions_of_heavy_sensors(spark):
    base = sf_dir("sf0.01")
    r = read_table(spark, base, "sensor_readings").withColumn("t", F.timestamp_millis("ts"))
    out = W.sessions(r, "id", "t", gap_ms=2_000, dedup_on="seq", hot_rows=300, aggs={"vc_sum": F.sum(F.col("vc").cast("long"))})
    assert_same_as_sql(out, J.SESSION_SUM_SQL, base)


def test_dynamic_sessions_cut_into_blocks(spark):
    base = sf_dir("odd")
    r = read_table(spark, base, "sensor_readings").withColumn("t", F.timestamp_millis("ts"))
    gap = F.coalesce(F.floor(F.col("vc") / 10) + 1, F.lit(5)) * 1000
    out = W.sessions(r, "id", "t", gap_expr_ms=gap, dedup_on="seq", hot_rows=0, block_ms=3_000)
    assert_same_as_sql(out, J.WINDOW_SESSION_DYNAMIC_SQL, base)


def test_over_forms_cut_into_blocks(spark):
    base = sf_dir("sf0.01")
    r = read_table(spark, base, "sensor_readings")
    cum = W.over_cumulative(r, [("cum_vc", "sum", F.col("vc").cast("long"))], **CUT)
    assert_same_as_sql(cum.select("seq", "id", "ts", "vc", "cum_vc"), J.OVER_UNBOUNDED_SQL, base)
    rng = W.over_range(r, 2_000, hot_rows=0, block_ms=2_500)
    assert_same_as_sql(rng.select("seq", "id", "ts", "vc", "range_vc"), J.OVER_RANGE_SQL, base)
    rows = W.over_rows(r, 2, hot_rows=0, block_ms=1_000)
    assert_same_as_sql(rows.select("seq", "id", "ts", "vc", "rows_vc"), J.OVER_ROWS_SQL, base)
    assert_same_as_sql(J.over_named(spark, base, **CUT), J.OVER_NAMED_SQL, base)


def test_count_windows_cut_into_blocks(spark):
    base = sf_dir("odd")
    r = read_table(spark, base, "sensor_readings")
    assert_same_as_sql(W.count_window_tumble(r, 5, hot_rows=0, block_rows=7), J.WINDOW_COUNT_TUMBLE_SQL, base)
    assert_same_as_sql(W.count_window_slide(r, 5, 2, hot_rows=0, block_rows=3), J.WINDOW_COUNT_SLIDE_SQL, base)


def test_ingest_sessions_cut_into_blocks(spark):
    base = sf_dir("sf0.01")
    lines = read_table(spark, base, "feed_lines")
    out = W.sessions(lines, "feed", "arrived_at", gap_ms=5_000, aggs={"lines": F.count(F.lit(1))}, hot_rows=0, block_ms=20_000)
    assert_same_as_sql(out, J.WINDOW_SESSION_INGEST_SQL, base)


def test_processing_time_is_within_the_run(spark):
    import datetime as dt

    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = J.processing_time_column(spark, sf_dir("sf0.001")).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) + dt.timedelta(seconds=1)
    assert rows and all(before <= r.pt <= after for r in rows)


def test_heavy_sensors_get_blocks_of_their_own_size(spark):
    base = sf_dir("odd")
    r = read_table(spark, base, "sensor_readings")
    heavy = dict(hot_rows=300)
    cum = W.over_cumulative(r, [("cum_vc", "sum", F.col("vc").cast("long"))], **heavy)
    assert_same_as_sql(cum.select("seq", "id", "ts", "vc", "cum_vc"), J.OVER_UNBOUNDED_SQL, base)
    rows = W.over_rows(r, 2, **heavy)
    assert_same_as_sql(rows.select("seq", "id", "ts", "vc", "rows_vc"), J.OVER_ROWS_SQL, base)
    kb = W.event_blocks(r, "id", F.col("ts"), dedup_on="seq", **heavy)
    assert kb.split
    sizes = kb.df.groupBy("id", "_blk").count().agg(F.max("count")).first()[0]
    assert sizes < 3 * 300

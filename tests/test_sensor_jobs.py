"""Per-reading transforms, alerts, timers, user functions and control modes."""

from __future__ import annotations

import pytest

from eventide.operators import alerts as A
from eventide.plans import sensor_jobs as J
from eventide.sources.tables import read_table

from conftest import assert_same_as_sql, duck, sf_dir

JOBS = [
    "project_map", "connect_co_map", "side_output_copies", "table_where_select", "sql_over_view",
    "split_id_lateral", "udf_scalar_length", "udf_aggregate_mean", "dedup_values", "level_jump_alert",
    "timer_event_time", "timer_processing_time", "sensor_control_modes",
]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, scale):
    base = sf_dir(scale)
    assert_same_as_sql(getattr(J, name)(spark, base), getattr(J, name.upper() + "_SQL"), base)


def test_view_and_inline_table_agree(spark):
    base = sf_dir("sf0.01")
    assert sorted(J.sql_over_view(spark, base).collect()) == sorted(J.sql_over_table(spark, base).collect())


def test_functions_are_called_case_insensitively(spark):
    from eventide.functions import udfs

    udfs.register_id_length(spark, "IdLength")
    udfs.register_split_pieces(spark, "SplitPieces")
    assert spark.sql("SELECT IDLENGTH('ab_c') AS n").first().n == 4
    # Trailing empty pieces are dropped, leading and inner ones kept.
    rows = spark.sql("SELECT * FROM splitPIECES('_a__b__')").collect()
    assert [(r.pos, r.word) for r in rows] == [(1, ""), (2, "a"), (3, ""), (4, "b")]


def brute_force_alarms(rows, delay=5_000):
    """Direct replay of the rising-level timer rules, one key at a time."""
    by_key = {}
    for seq, key, ts, vc in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        by_key.setdefault(key, []).append((ts, seq, vc))
    alarms = []
    for key, rs in by_key.items():
        prev, deadline, started = None, None, None
        for ts, seq, vc in rs:
            if deadline is not None and ts >= deadline:
                alarms.append((key, started, deadline))
                deadline = None
            rising = prev is None or vc > prev
            prev = vc
            if rising:
                if deadline is None:
                    deadline, started = ts + delay, seq
            else:
                deadline = None
        if deadline is not None:
            alarms.append((key, started, deadline))
    return sorted(alarms)


@pytest.mark.parametrize("cut", [dict(), dict(hot_rows=0, block_ms=7_000)], ids=["whole", "cut"])
def test_rising_alarms_match_a_direct_replay(spark, cut):
    base = sf_dir("odd")
    want = brute_force_alarms(
        duck(base).sql("SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE vc IS NOT NULL").fetchall()
    )
    got = A.rising_alarms(read_table(spark, base, "sensor_readings"), 5_000, **cut)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert want


def test_level_jumps_cut_into_blocks(spark):
    base = sf_dir("odd")
    got = A.level_jumps(read_table(spark, base, "sensor_readings"), 10, hot_rows=0, block_rows=50)
    assert_same_as_sql(got, J.LEVEL_JUMP_ALERT_SQL, base)


def test_control_modes_without_broadcast(spark):
    base = sf_dir("sf0.01")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        got = A.modes_in_force(read_table(spark, base, "sensor_readings"), read_table(spark, base, "control_updates"))
        assert_same_as_sql(got, J.SENSOR_CONTROL_MODES_SQL, base)
    finally:
        spark.conf.set(setting, before)
